"""Operators that match texts with each other, against plain versions on odd rows; and the whole pipeline."""

from __future__ import annotations

import random
import re
from collections import Counter

import corpus_pipeline
from ledgerlake.llm import decontaminate, near_duplicates, repeats
from ledgerlake.llm.tables import save_table
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_repeated_windows_go_from_later_documents(odd_docs, odd_rows):
    seen, expected = {}, {}
    for doc, text, *_ in sorted(odd_rows):
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - 49):
            if seen.setdefault(tuple(words[at:at + 50]), doc) < doc:
                gone.update(range(at, at + 50))
        if gone:
            expected[doc] = (len(gone), [word for k, word in enumerate(words) if k not in gone])
    for first in (13, 25, 50):
        found = {row["doc_id"]: (row["n_removed"], WORD.findall(row["text"])) for row in repeats.remove_repeats(odd_docs, first=first).collect()}
        assert found == expected and {24, 27} <= set(found)


def test_repeated_ids_keep_their_own_texts(spark):
    passage = prose(600, 60)
    rows = [(1, passage), (2, "new " + passage), (2, passage[:900] + " other " + prose(601, 70)), (2, None), (None, passage), (3, passage), (3, passage)]
    found = repeats.report_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row["doc_id"] or 0, row["n_words"], row["n_removed"]) for row in found)[:2] == [(0, 60, 0), (1, 60, 0)]
    assert {(row["doc_id"], row["n_words"], row["n_removed"]) for row in found} >= {(2, 61, 60), (2, 0, 0), (3, 60, 60)} and len(found) == len(rows)


def test_groups_match_exhaustive_comparison(spark, medium_tables, odd_docs):
    # Texts with a common start and ends of their own: overlaps lie on both sides of the limit.
    alike = [(k, prose(200, 200) + " " + prose(300 + k, 14 + k % 12)) for k in range(150)]
    alike += [(1000 + k, prose(400, 90) + " " + prose(500 + k % 3, 12)) for k in range(40)]
    alike = spark.createDataFrame(alike, "doc_id long, text string")
    for docs in (odd_docs, alike, spark.read.parquet(f"{medium_tables}/documents.parquet")):
        bags = {}
        for row in docs.select("doc_id", "text").collect():
            words = WORD.findall(row["text"] or "")
            size = min(5, len(words))
            bags[row["doc_id"]] = Counter(tuple(words[k:k + size]) for k in range(len(words) - size + 1)) if words else Counter()
        root = {doc: doc for doc in bags}

        def find(doc: int) -> int:
            while root[doc] != doc:
                doc = root[doc]
            return doc

        order = sorted(bags)
        for k, one in enumerate(order):
            for two in order[k + 1:]:
                a, b = bags[one], bags[two]
                small, large = sorted((a.total(), b.total()))
                if small and small >= 0.8 * large and len(a.keys() & b.keys()):
                    common = (a & b).total()
                    if common >= 0.8 * (small + large - common):
                        low, high = sorted((find(one), find(two)))
                        root[high] = low
        found = {row["doc_id"]: row["group_id"] for row in near_duplicates.near_duplicates(docs).collect()}
        assert found == {doc: find(doc) for doc in bags}


def test_large_groups_need_few_comparisons(spark, monkeypatch):
    # Copies of one text with up to 20 words replaced: many overlaps lie just below the limit.
    rows, words = [], prose(800, 300).split()
    for k in range(400):
        places = random.Random(k).sample(range(300), k % 21)
        rows.append((k, " ".join(f"new{k}" if at in places else word for at, word in enumerate(words))))
    compared, verified = [], near_duplicates.verified

    def counted(pairs, bags):
        compared.append(pairs.count())
        return verified(pairs, bags)

    monkeypatch.setattr(near_duplicates, "verified", counted)
    groups = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert groups.where("group_id = 0").count() > 100
    assert sum(compared) < 8 * len(rows), compared


def test_chains_of_links_become_one_group(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(100, 101)], "a long, b long")
    roots = {row["node"]: row["root"] for row in near_duplicates.components(links).collect()}
    assert roots == {k: 1 for k in range(1, 41)} | {100: 100, 101: 100}


def test_all_benchmark_windows_are_found(spark, odd_docs, odd_rows):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    texts = {row[0]: row[1] for row in odd_rows}
    passage = texts[5].split()
    items = [
        (1, " ".join(passage[20:30])), (2, " ".join(passage[40:75]).upper()), (3, "One"), (4, None), (5, "  "), (6, "not there at all"),
        (7, " ".join(texts[29].split()[-12:])), (7, " ".join(texts[29].split()[-12:])), (8, " ".join(passage[3:7])),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {row["doc_id"]: row for row in decontaminate.find_leaks(odd_docs, benchmark).collect()}
    assert len(found) == len(texts)
    for doc, text in texts.items():
        words, hit, names = pattern.findall((text or "").lower()), set(), set()
        for item, own in items:
            own = pattern.findall((own or "").lower())
            wide = min(10, len(own))
            windows = {tuple(own[k:k + wide]) for k in range(len(own) - wide + 1)} if own else set()
            for at in range(len(words) - wide + 1):
                if tuple(words[at:at + wide]) in windows:
                    hit.update(range(at, at + wide))
                    names.add(str(item))
        assert (found[doc]["n_words"], found[doc]["n_hit"], found[doc]["items"]) == (len(words), len(hit), sorted(names)), doc


def test_pipeline_stages_take_odd_and_no_rows(spark, medium_tables, odd_docs):
    real = spark.read.parquet(f"{medium_tables}/documents.parquet")
    mixed = real.unionByName(odd_docs.drop("items", "score").selectExpr("doc_id + 1000000 AS doc_id", "text", "lang", "source", "n_chars"))
    for docs in (mixed, real.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = save_table(stage(spark, docs, medium_tables))
            if name != "packing":
                assert out.columns == docs.columns and out.count() <= docs.count()
                docs = out
        assert out.select("doc_id").distinct().count() == docs.count()


def test_items_without_id_hit_but_are_not_listed(spark):
    passage = prose(700, 12)
    items = spark.createDataFrame([(None, passage), ("b", prose(701, 3))], "item_id string, text string")
    docs = spark.createDataFrame([(1, f"x {passage} y"), (2, prose(701, 3)), (3, None)], "doc_id long, text string")
    found = {row["doc_id"]: (row["n_hit"], row["items"]) for row in decontaminate.find_leaks(docs, items).collect()}
    assert found == {1: (12, []), 2: (3, ["b"]), 3: (0, [])}
