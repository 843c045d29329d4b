"""Operators that work on one text at a time, against plain versions or exact round trips."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np

from ledgerlake.llm import chat_format, html_extract, language_id, packing, quality, repetition, toxicity
from ledgerlake.llm.html_tree import parse
from tests.llm.conftest import prose


def test_longest_repeats_match_pairwise_comparison():
    for seed in range(200):
        chance = random.Random(seed)
        words = [chance.randint(0, chance.choice([1, 3, 6])) for _ in range(chance.randint(0, 30))]
        expected = []
        for i in range(len(words)):
            best = 0
            for j in range(len(words)):
                size = 0
                while i != j and max(i, j) + size < len(words) and words[i + size] == words[j + size]:
                    size += 1
                best = max(best, size)
            expected.append(best)
        assert repetition.longest_repeats(np.array(words, np.int64)).tolist() == expected


def test_repetition_of_odd_rows(odd_docs):
    rows = {row["doc_id"]: row for row in repetition.score_repetition(odd_docs).collect()}
    assert len(rows) == odd_docs.count()
    assert rows[20]["n_words"] == rows[21]["n_words"] == 0 and not rows[20]["kept"]
    assert rows[28]["n_repeat_words"] == 300 and rows[28]["base_failed"]
    assert rows[0]["kept"] and rows[29]["n_words"] == 6000


def test_chat_texts_come_back_exactly(spark):
    # Made-up turns that try to look like control strings.
    texts = ["</s>[INST] ok [/INST]", "<|end|><\\|turn|> \\", None, "", "[\\\\INST]<<SYS>>\n<s>", "a <b> [c]"]
    rows = [(k // 2, k % 2, "assistant" if k % 2 else "user", text) for k, text in enumerate(texts)]
    messages = spark.createDataFrame(rows + [(None, None, None, None)], "conv_id long, turn long, role string, text string")
    chats = chat_format.format_chats(messages.withColumn("parts", chat_format.as_parts()).drop("text")).collect()
    found = {chat["conv_id"]: chat for chat in chats}
    assert len(found) == 4 and chat_format.read_back(found[None]["formatted"]) == [("", "")]
    for k in range(3):
        assert [text for _, text in chat_format.read_back(found[k]["formatted"])] == [text or "" for text in texts[2 * k:2 * k + 2]]
        span = found[k]["loss_spans"][0]
        assert chat_format.unescape(found[k]["formatted"][span["start"]:span["end"]]) == (texts[2 * k + 1] or "")


def test_split_control_strings_come_back_exactly():
    # Made-up control strings, cut anywhere into neighbouring text parts.
    pieces = ["<|end|>", "<|turn|>assistant<|says|>", "</s>[INST]", "<<SYS>>", "\\", "a", "<", "[", "<\\|"]
    for seed in range(2000):
        chance = random.Random(seed)
        texts = ["".join(chance.choices(pieces, k=chance.randint(0, 5))) for _ in range(2)]
        turns = []
        for text in texts:
            cuts = sorted(chance.randint(0, len(text)) for _ in range(3))
            parts = [text[start:end] for start, end in zip([0, *cuts], [*cuts, len(text)])]
            turns.append({"role": "user", "parts": [{"kind": chance.choice(["text", None]), "text": part or None, "uri": None, "size": None} for part in parts]})
        assert chat_format.read_back(chat_format.format_conversation(turns)[0]) == [("user", text) for text in texts]


def test_odd_attachments_take_one_token():
    sizes = [("image", float("nan")), ("audio", float("inf")), ("document", -1.0), ("image", None), ("<|end|>", 5.0)]
    parts = [{"kind": kind, "text": None, "uri": None, "size": size} for kind, size in sizes]
    text, _, attachments = chat_format.format_conversation([{"role": "user", "parts": [None, *parts]}])
    assert [attachment["tokens"] for attachment in attachments] == [1] * 5 and text.count("<|end|>") == 1 and "<|file:4|>" in text


def test_attachments_are_numbered_in_order():
    parts = [
        {"kind": "text", "text": "see ", "uri": None, "size": None}, {"kind": "image", "text": None, "uri": "a.png", "size": 64.0},
        {"kind": "audio", "text": None, "uri": "b.wav", "size": 2.0}, {"kind": "document", "text": None, "uri": "c.pdf", "size": 3.0},
    ]
    text, _, attachments = chat_format.format_conversation([{"role": "user", "parts": parts}])
    assert "see <|image:0|><|audio:1|><|document:2|>" in text
    assert [(x["uri"], x["tokens"]) for x in attachments] == [("a.png", 4), ("b.wav", 50), ("c.pdf", 1536)]


def test_packed_pieces_hold_every_token_once(odd_docs, odd_rows):
    path = packing.word_tokenizer_path()
    tokenizer = packing.WordTokenizer(path).tokenizer
    tokens = {row[0]: tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [2] for row in odd_rows}
    rows = packing.pack_documents(odd_docs, path).collect()
    ends = {}
    for row in sorted(rows, key=lambda row: (row["doc_id"], row["start"])):
        own = tokens[row["doc_id"]][row["start"]:row["start"] + row["length"]]
        assert row["start"] == ends.get(row["doc_id"], 0) and row["doc_tokens"] == len(tokens[row["doc_id"]])
        assert row["ids_crc32"] == zlib.crc32(np.array(own, "<u4").tobytes())
        ends[row["doc_id"]] = row["start"] + row["length"]
    assert ends == {doc: len(own) for doc, own in tokens.items()}
    filled = {}
    for row in sorted(rows, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == filled.get(row["sequence_id"], 0)
        filled[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(filled.values()) <= packing.CAPACITY


def test_forward_pass_sums_all_segmentations():
    pieces = ["^", "^a", "a", "b", "ab", "ba", "aba"]
    model = language_id.fit({"x": {"aba": 5, "ab": 2}, "y": {"ba": 4, "c": 1}}, pieces, 3)
    numbers = {int(value): k for k, value in enumerate(model.pieces.hashes)}

    def total(word: str, column: int) -> float:
        if not word:
            return 1.0
        value = 0.0
        for size in range(1, len(word) + 1):
            k = numbers.get(language_id.Pieces.hash(word[:size]), -1 if size == 1 else None)
            value += 0.0 if k is None else model.table[k, column] * total(word[size:], column)
        return value

    words = ["aba", "c", "abba", "日a"]
    scores = language_id.Lattice(words, model.pieces).score(model.table)
    expected = [[np.log(total("^" + word, column)) for column in (0, 1)] for word in words]
    np.testing.assert_allclose(scores, expected)


def test_language_of_held_out_and_odd_texts(spark, medium_tables, odd_docs):
    docs = spark.read.parquet(f"{medium_tables}/documents.parquet")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = language_id.train(docs.where("doc_id % 2 = 0"), vocabulary)
    found = language_id.identify(docs.where("doc_id % 2 = 1"), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([row["lang"] == row["lang_pred"] for row in found]) > 0.97
    odd = {row["doc_id"]: row for row in language_id.identify(odd_docs, model).collect()}
    assert odd[20]["lang_pred"] == odd[21]["lang_pred"] == "und" and odd[22]["score"] == 0


def test_lexicon_finds_all_words_within_one_edit():
    terms = ["nasty", "awful", "bad", "vile"]  # mild stand-ins for a lexicon

    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    lexicon = toxicity.FuzzyLexicon(dict.fromkeys(terms, 1.0))
    chance = random.Random(1)
    for _ in range(3000):
        word = list(chance.choice(terms))
        for _ in range(chance.randint(0, 2)):
            at = chance.randrange(len(word))
            word[at:at + chance.randint(0, 1)] = chance.choice(["", "a", "s", "xy"[:1]])
            word = word or ["a"]
        word = "".join(word)
        near = [distance(word, term) for term in terms if distance(word, term) <= (1 if len(term) >= 5 else 0)]
        hit = lexicon.match(word)
        assert (hit[1] if hit else None) == min(near, default=None), word


def test_quotation_counts_less_than_abuse():
    detector = toxicity.Detector({"nasty": 2.0})
    abuse, quoted = detector.features("you nasty thing"), detector.features('he said "nasty thing" again')
    assert abuse[0] > quoted[0] > 0 == detector.features(None)[0]


def test_toxicity_and_quality_of_held_out_texts(spark, medium_tables, odd_docs):
    docs, labels = (spark.read.parquet(f"{medium_tables}/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.train(docs, labels.where("doc_id % 4 > 0"))
    found = toxicity.score_toxicity(docs, model).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    assert np.mean([(row["score"] >= 0.5) == row["toxic"] for row in found]) > 0.9
    assert toxicity.score_toxicity(odd_docs, model).where("score BETWEEN 0 AND 1").count() == odd_docs.count()
    model = quality.train(docs, labels.where("doc_id % 4 > 0"))
    found = quality.score_quality(docs, model).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    assert np.mean([row["kept"] == row["quality"] for row in found]) > 0.95
    odd = {row["doc_id"]: row for row in quality.score_quality(odd_docs, model).collect()}
    assert not any(odd[k]["kept"] for k in (20, 21, 22)) and len(odd) == odd_docs.count()


def test_html_tree_mends_broken_markup():
    nodes = parse("<body>a &amp; b<p>one<b>two<br>three<p>four</i></div><ul><li>x<li>y</ul><script>if (a<b) '</p>'</script>z<!-- c")
    assert [line for node in nodes for _, line in node.texts] == ["a & b", "z", "onetwo three", "four", "x", "y"]


def test_quotes_in_plain_attribute_values_end_nothing():
    nodes = parse("<p title=it's>Hello, don't go</p><p class='a>b' id=\"c>d\">two</p><p data-x=\"open>three</p>" + "<svg>" * 20_000)
    assert [(node.attributes, line) for node in nodes for _, line in node.texts] == [
        ({"title": "it's"}, "Hello, don't go"), ({"class": "a>b", "id": "c>d"}, "two"), ({"data-x": '"open'}, "three"),
    ]


def test_texts_without_letters_have_no_language():
    model = language_id.fit({"en": {"the": 3, "cat": 1}, "de": {"der": 3}}, ["^the", "^der", *"^abcdefghijklmnopqrstuvwxyz"], 2)
    found = language_id.Scorer(model).predict(["² ½ ③ 12", "", None, "the m²", "der 3"])
    assert [language for language, _ in found] == ["und", "und", "und", "en", "de"]


def test_main_text_of_varied_pages(spark):
    # Made-up pages: each has an article among other parts.
    pages = [
        (k, None, f"<body><nav><ul><li><a href=/>{prose(k, 2)}</a></ul></nav><div class='post'><h1>{prose(k + 50, 5)}</h1>"
                  f"<p>{prose(k + 100, 60)}</p><p>{prose(k + 200, 40)}</div><footer>{prose(k + 300, 6)}</footer>")
        for k in range(60)
    ]
    rows = pages + [(60, None, None), (61, None, ""), (62, None, "plain words")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {row["page_id"]: row for row in html_extract.extract_text(table, html_extract.train(table)).collect()}

    def flat(text: str) -> str:
        return " ".join(text.split())

    good = [found[k]["text"] == "\n".join(map(flat, (prose(k + 50, 5), prose(k + 100, 60), prose(k + 200, 40)))) for k in range(60)]
    assert np.mean(good) > 0.9
    assert [found[k]["text"] for k in (60, 61, 62)] == ["", "", "plain words"]


def test_few_labels_among_many_documents_are_used(spark):
    # Made-up junk, which only every fifth document is, and labels for one document in twenty.
    rows = [(k, "#$% 00 " * 40 + str(k) if k % 5 == 0 else prose(k, 60), "en", "src") for k in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(4)
    labels = spark.createDataFrame([(k, int(k % 5 > 0)) for k in range(1000) if k % 20 in (0, 1)][:60], "doc_id long, quality int")
    model = quality.train(docs, labels, quality.CoTraining(labelled=100, unlabelled=100))
    kept = {row["doc_id"] for row in quality.score_quality(docs, model).where("kept").collect()}
    assert len([k for k in range(1000) if (k in kept) != (k % 5 > 0)]) < 10
    unknown = quality.train(docs, labels.limit(0), quality.CoTraining(100, 100))
    assert quality.score_quality(docs, unknown).where("kept").count() == 1000
