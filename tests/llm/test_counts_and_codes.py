"""Token counts, the audit of filters and vector codes, against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter
from itertools import permutations

import numpy as np

from ledgerlake.llm import filter_audit, token_counts, vector_codes
from tests.llm.conftest import prose

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_parts_have_the_tokens_of_the_whole_text():
    tokenizer = token_counts.tokenizer_at(TOKENIZER)
    # Made-up texts of pieces that the tokenizer treats in different ways.
    pieces = ["word", " ", "  ", "\n", "\t", "'s", "don't", "<|endoftext|>", "12", "é", "日本語", "。", "，", ".", "!?", "_", "|", " ", "　", "é", "🙂", "А", "\x1c", "\x85"]
    for seed in range(1500):
        chance = random.Random(seed)
        texts = ["".join(chance.choices(pieces, k=chance.randint(0, 60))) for _ in range(4)]
        whole = [len(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]
        assert token_counts.count_tokens(texts, tokenizer, size=chance.randint(1, 20), batch=50) == whole


def test_token_counts_of_odd_rows(odd_docs, odd_rows):
    tokenizer = token_counts.tokenizer_at(TOKENIZER)
    found = sorted(tuple(row) for row in token_counts.token_counts(odd_docs.union(odd_docs.where("doc_id = 3")), TOKENIZER).collect())
    expected = []
    for doc, text, *_ in odd_rows + odd_rows[3:4]:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        expected.append((doc, len((text or "").encode()), n, n > 1024))
    assert found == sorted(expected)
    assert token_counts.token_counts(odd_docs.limit(0), TOKENIZER).collect() == []


def plain_audit(docs: list[tuple], labels: dict[int, tuple]) -> dict:
    """Every order applied to every document, one by one."""
    failed = []
    for doc, text, lang in docs:
        text = text or ""
        words = text.replace("\x0b", " ").replace("\x0c", " ").replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ")
        words = [word for word in words if word]
        own = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": any((other or "") == text and number < doc for number, other, _ in docs),
        }
        failed.append((lang or "", {name for name in own if own[name]}, labels.get(doc, (None, None))))
    counts = Counter()
    shapley = Counter()
    for order in map("".join, permutations("ABCDE")):
        for part, fails, (quality, toxic) in failed:
            gone = False
            for step, name in enumerate(order, 1):
                key = (part, order, step)
                out = not gone and name in fails
                counts[key, "redundant"] += gone and name in fails
                gone = gone or out
                counts[key, "kept"] += not gone
                counts[key, "removed"] += out
                counts[key, "unique_fails"] += fails == {name}
                counts[key, "good_lost"] += out and quality == 1
                counts[key, "toxic_lost"] += out and toxic == 1
                shapley[part, name] += out
    return {
        key: tuple(counts[key, name] for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")) + (shapley[key[0], key[1][key[2] - 1]],)
        for key, _ in counts
    }


def test_audit_matches_every_order_played_out(spark, odd_docs, odd_rows):
    docs = [row[:3] for row in odd_rows]
    docs += [(40 + k, text, lang) for k, (text, lang) in enumerate([
        (prose(3, 110), "de"), (prose(60, 250), "en"), (prose(60, 250), "de"), ("SHOUT " * 250, ""), (prose(61, 220) + " $", None), ("", None), ("a b\x1cc " * 5, "en"),
    ])]
    labels = [(1, 1, 0), (2, 1, 1), (21, 0, 1), (42, 1, None), (43, None, 1), (44, 1, 1), (999, 1, 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string").selectExpr("*", "'x' AS failed", "1 AS n").repartition(3)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {tuple(row[:3]): tuple(row[3:]) for row in filter_audit.audit_filters(frame, marks).collect()}
    assert found == plain_audit(docs, {doc: own for doc, *own in labels})
    assert filter_audit.audit_filters(frame.limit(0), marks).collect() == []


def plain_codes(rows: list[tuple]) -> tuple[dict, list]:
    """Codes by comparing every part with every entry in every round."""
    rows = [(doc, [math.floor(4096 * x) for x in vector]) for doc, vector in rows]
    width = len(rows[0][1]) // 8
    codes, errors, books = {doc: "" for doc, _ in rows}, Counter(), []
    for part in range(8):
        values = [(doc, vector[part * width:(part + 1) * width]) for doc, vector in rows]
        book = [value for _, value in sorted(values)[:16]]
        for turn in range(7):
            chosen = []
            for doc, value in values:
                far = [sum((a - b) ** 2 for a, b in zip(value, entry)) for entry in book]
                chosen.append((far.index(min(far)), min(far)))
            if turn == 6:
                break
            for k in range(len(book)):
                own = [value for (_, value), (entry, _) in zip(values, chosen) if entry == k]
                if own:
                    book[k] = [sum(column) // len(own) for column in zip(*own)]
        for (doc, _), (entry, far) in zip(values, chosen):
            codes[doc] += f"{entry:02x}"
            errors[doc] += far
        books += [str(x) for entry in book for x in entry]
    return {doc: (codes[doc], errors[doc]) for doc in codes}, books


def test_codes_match_full_comparison(spark):
    chance = np.random.default_rng(5)
    vectors = chance.normal(size=(700, 24)).astype(np.float32) * 0.2
    vectors[100:200] = np.round(vectors[100:200] * 4)  # many equal distances
    vectors[200:300] = vectors[5]
    rows = [(k, vector.tolist(), None if k % 3 else k % 5) for k, vector in enumerate(vectors)]
    odd = [(-1, None, 1), (-2, [None] + [0.5] * 23, 1), (-3, [math.nan] * 24, None), (-4, [math.inf] + [0.5] * 23, None), (-5, [], 2)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 AS state").repartition(4)
    codes, book = vector_codes.encode_vectors(frame)
    expected, components = plain_codes([row[:2] for row in rows])
    assert {row["vec_id"]: (row["code"], row["error"]) for row in codes.collect()} == expected
    assert vector_codes.digest_codebooks(book) == hashlib.sha256(",".join(components).encode()).hexdigest()


def test_codes_of_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(7, [0.25] * 8, None), (7, [0.25] * 8, None), (9, [-0.5] * 8, 1)], "vec_id long, embedding array<float>, label int")
    codes, book = vector_codes.encode_vectors(frame)
    assert book.shape == (8, 3, 1) and sorted((row["vec_id"], row["code"], row["error"]) for row in codes.collect()) == [(7, "00" * 8, 0)] * 2 + [(9, "02" * 8, 0)]
    codes, book = vector_codes.encode_vectors(frame.limit(0))
    assert codes.collect() == [] and vector_codes.digest_codebooks(book) == hashlib.sha256(b"").hexdigest()


def test_bounds_spare_most_comparisons():
    chance = np.random.default_rng(6)
    centres = chance.normal(size=(16, 16))
    state = vector_codes.scale_rows(np.concatenate([centres, centres[chance.integers(0, 16, 3000)] + chance.normal(size=(3000, 16)) * 0.05]))
    history = state["values"][:16].transpose(1, 0, 2).astype(np.int64)[None]
    rescans = []
    for _ in range(4):
        rescans.append(vector_codes.move_to_nearest(state, history)[1])
        book = np.array([[state["values"][state["entry"][:, part] == k, part].mean(0) for k in range(16)] for part in range(8)]).astype(np.int64)
        history = np.concatenate([history, book[None]])
    assert rescans[0] == 8 * len(state) and rescans[-1] < len(state)
