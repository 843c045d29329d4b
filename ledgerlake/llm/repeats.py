"""Removal of passages that an earlier document already has, by doubling windows level by level.

A window of 50 words that two documents share consists of shorter windows that
they share as well. The first level therefore looks at windows of half the
length only, and of these only at the one with the least hash in each 50 words.
Those found in two documents are candidates: the windows of twice the length
around them go to the next level. Levels go on until the full length is
reached or no candidate survives. Each level groups hashes with partial sums,
so a passage that a third of all documents share stays cheap.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.shingles import WORD, run_hashes, word_hashes
from ledgerlake.llm.tables import map_columns, read_table, save_table

WINDOW = 50
FIRST = 25

WINDOWS = "doc_id long, version long, start int, hash long"


def sampled(hashes: np.ndarray, span: int) -> np.ndarray:
    """Places of the least hash among every ``span`` neighbours, the first of equals."""
    if len(hashes) < span:
        return np.empty(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, span)
    return np.unique(views.argmin(1) + np.arange(len(views)))


def first_windows(docs: DataFrame, size: int, window: int) -> DataFrame:
    """Sampled windows of ``size`` words: one at least in each ``window`` words of every document."""
    def work(ids: list, versions: list, texts: list) -> dict:
        out = {"doc_id": [], "version": [], "start": [], "hash": []}
        for doc, version, text in zip(ids, versions, texts):
            hashes = run_hashes(word_hashes(text), size)
            starts = sampled(hashes, window - size + 1)
            out["doc_id"] += [doc] * len(starts)
            out["version"] += [version] * len(starts)
            out["start"] += starts.tolist()
            out["hash"] += hashes[starts].view(np.int64).tolist()
        return out

    return map_columns(docs, ["doc_id", "version", "text"], work, WINDOWS)


def longer_windows(candidates: DataFrame, size: int, longer: int) -> DataFrame:
    """Windows of ``longer`` words around each candidate window of ``size`` words (doc_id, version, text, starts)."""
    def work(ids: list, versions: list, texts: list, starts: list) -> dict:
        out = {"doc_id": [], "version": [], "start": [], "hash": []}
        for doc, version, text, own in zip(ids, versions, texts, starts):
            hashes = run_hashes(word_hashes(text), longer)
            around = (np.array(own)[:, None] - np.arange(longer - size + 1)).ravel()
            around = np.unique(around[(around >= 0) & (around < len(hashes))])
            out["doc_id"] += [doc] * len(around)
            out["version"] += [version] * len(around)
            out["start"] += around.tolist()
            out["hash"] += hashes[around].view(np.int64).tolist()
        return out

    return map_columns(candidates, ["doc_id", "version", "text", "starts"], work, WINDOWS)


def shared_windows(windows: DataFrame, later_only: bool) -> DataFrame:
    """Starts, per document, of the windows that stand in another document too.

    With ``later_only``, only those that a smaller doc_id has.
    """
    found = windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    # Written, so that the join can split a window that very many documents share.
    shared = windows.join(save_table(found.drop("last")), "hash")
    if later_only:
        shared = shared.where("first < doc_id")
    return shared.groupBy("doc_id", "version").agg(F.collect_set("start").alias("starts"))


def repeated_windows(docs: DataFrame, window: int = WINDOW, first: int = FIRST) -> DataFrame:
    """Documents with windows that a smaller doc_id has: ``doc_id``, ``version``, ``text`` and the ``starts`` of those windows.

    Windows are judged on the texts as given. Rows that repeat a doc_id count as
    one document and do not repeat each other; ``version``, a hash of the text,
    tells them apart if their texts differ. Rows without a doc_id are left out.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    size, windows = first, save_table(first_windows(texts, first, window))
    while True:
        found = shared_windows(windows, later_only=size == window)
        candidates = save_table(texts.join(found, ["doc_id", "version"]))
        if size == window or candidates.isEmpty():
            return candidates
        texts = candidates.select("doc_id", "version", "text")
        longer = min(2 * size, window)
        windows = save_table(longer_windows(candidates, size, longer))
        size = longer


def cut_words(text: str, starts: list[int], window: int) -> tuple[str, int]:
    """``text`` without the words inside the windows that begin at ``starts``, and how many went.

    White space before a removed word goes with it; the rest stays as it is.
    """
    spans = [found.span() for found in WORD.finditer(text)]
    edges = np.zeros(len(spans) + 1, np.int64)
    np.add.at(edges, np.array(starts), 1)
    np.add.at(edges, np.minimum(np.array(starts) + window, len(spans)), -1)
    removed = np.cumsum(edges[:-1]) > 0
    pieces, at = [], 0
    for (_, end), gone in zip(spans, removed.tolist()):
        if not gone:
            pieces.append(text[at:end])
        at = end
    return "".join(pieces) + text[at:], int(removed.sum())


def remove_repeats(docs: DataFrame, window: int = WINDOW, first: int = FIRST) -> DataFrame:
    """The documents that lose words: ``doc_id``, ``version``, their new ``text`` and ``n_removed``.

    ``version`` is the hash (xxhash64) of the text as it was, since a repeated
    doc_id may come with another text. Documents that are not in the result stay
    as they are; null and short texts, and rows without a doc_id, are never in
    it. Further columns are ignored. An empty table gives no rows.
    """
    def work(ids: list, versions: list, texts: list, starts: list) -> dict:
        cut = [cut_words(text, own, window) for text, own in zip(texts, starts)]
        return {"doc_id": ids, "version": versions, "text": [x[0] for x in cut], "n_removed": [x[1] for x in cut]}

    repeated = repeated_windows(docs, window, first)
    cut = map_columns(repeated, ["doc_id", "version", "text", "starts"], work, "doc_id long, version long, text string, n_removed long")
    return cut.dropDuplicates(["doc_id", "version"])


def digest_words(docs: DataFrame) -> DataFrame:
    """Word count of each text, and the SHA-256 of its words joined by single spaces."""
    def work(ids: list, versions: list, texts: list) -> dict:
        words = [WORD.findall(text or "") for text in texts]
        return {
            "doc_id": ids, "version": versions, "n_words": list(map(len, words)),
            "kept_sha256": [hashlib.sha256(" ".join(own).encode()).hexdigest() for own in words],
        }

    return map_columns(docs, ["doc_id", "version", "text"], work, "doc_id long, version long, n_words long, kept_sha256 string")


def report_repeats(docs: DataFrame) -> DataFrame:
    """For every row, its words, how many an earlier document already has, and a digest of the rest."""
    changed = save_table(remove_repeats(docs))
    new = digest_words(changed).withColumnRenamed("kept_sha256", "new_sha256").drop("n_words")
    new = new.join(changed.select("doc_id", "version", "n_removed"), ["doc_id", "version"])
    own = digest_words(docs.select("doc_id", F.xxhash64("text").alias("version"), "text"))
    return own.join(new, ["doc_id", "version"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("new_sha256", "kept_sha256").alias("kept_sha256")
    )


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report on all documents."""
    return report_repeats(read_table(spark, folder, "documents"))
