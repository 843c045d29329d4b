"""Repetition rules from a suffix array over the words of each document.

Suffixes that begin with the same words stand next to each other in a suffix
array, and the longest common prefix (LCP) of neighbours tells how far they
agree. The deepest LCP interval that holds a suffix gives the longest repeat
starting at that word; repeats that an earlier start cannot lengthen are
maximal. The union of their spans says how much of a text is repeated.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.tables import map_columns, read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
WINDOW = 5


@dataclass(frozen=True)
class Limits:
    """What a kept text may repeat.

    ``min_repeat``: shortest repeat that counts, in words. ``max_covered``:
    largest share of the words inside such repeats. ``max_longest``: longest
    single repeat allowed, in words, and ``long_share``: the share of the text
    that it must exceed as well, so that a long text may quote itself once.
    """

    min_words: int = 10
    min_repeat: int = 3
    max_covered: float = 0.3
    max_longest: int = 50
    long_share: float = 0.1


def suffix_array(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of ``ids`` and the LCP of each suffix with the next in order.

    Ranks by 1, 2, 4, ... leading words come from sorting pairs of ranks. The
    same ranks, taken from the longest down, give every LCP at once.
    """
    n = len(ids)
    if n == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    levels = [np.append(np.unique(ids, return_inverse=True)[1].astype(np.int64) + 1, 0)]
    width = 1
    while True:
        rank = levels[-1]
        after = np.zeros(n, np.int64)
        after[: max(n - width, 0)] = rank[width:n]
        key = rank[:n] * (n + 1) + after
        order = np.argsort(key, kind="stable")
        steps = np.diff(key[order]) != 0
        if steps.all():
            break
        finer = np.zeros(n + 1, np.int64)
        finer[order] = np.append(1, 1 + np.cumsum(steps))
        levels.append(finer)
        width *= 2
    left, right = order[:-1].copy(), order[1:].copy()
    lcp = np.zeros(n - 1, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        rank, step = levels[level], 1 << level
        same = (rank[left] == rank[right]) & (left + step <= n) & (right + step <= n)
        lcp += same * step
        left = np.where(same, left + step, left)
        right = np.where(same, right + step, right)
    return order, lcp


def longest_repeats(ids: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest repeated run of words that starts there."""
    order, lcp = suffix_array(ids)
    longest = np.zeros(len(ids), np.int64)
    if len(lcp):
        longest[order] = np.maximum(np.append(lcp, 0), np.append(0, lcp))
    return longest


def maximal_repeats(longest: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of repeats of at least ``shortest`` words that cannot grow to the left."""
    grown = np.append(0, longest[:-1]) == longest + 1
    starts = np.flatnonzero((longest >= shortest) & ~grown)
    return starts, longest[starts]


def covered_words(n: int, starts: np.ndarray, lengths: np.ndarray) -> int:
    """Size of the union of word spans."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return int(np.count_nonzero(np.cumsum(edges[:n])))


def measure(text: str | None, limits: Limits) -> tuple:
    """The figures of one text, in the order of ``COLUMNS`` after the id."""
    text = text or ""
    words = WORD.findall(text)
    n = len(words)
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line in seen:
            repeated_lines += 1
        elif WORD.search(line):
            seen.add(line)
    numbers: dict[str, int] = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, n)
    longest = longest_repeats(ids)
    in_windows = covered_words(n, *maximal_repeats(longest, WINDOW))
    repeated = covered_words(n, *maximal_repeats(longest, limits.min_repeat))
    top = int(longest.max(initial=0))
    failed = n < limits.min_words or 100 * in_windows > 20 * n
    too_much = repeated > limits.max_covered * n or (top > limits.max_longest and top > limits.long_share * n)
    return (
        n, sum(map(len, words)), len(SYMBOL.findall(text)), repeated_lines, in_windows,
        failed, not failed and not too_much, repeated / n if n else 0.0, top,
    )


COLUMNS = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "base_failed": "boolean", "kept": "boolean", "repeated_share": "double", "longest_repeat": "long",
}


def score_repetition(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row per document with its repetition figures and whether it is kept.

    A null or empty text has no words and is not kept. Repeated rows each get
    their own result; further columns of ``docs`` are ignored.
    """
    def work(ids: list, texts: list) -> dict:
        rows = [measure(text, limits) for text in texts]
        columns = zip(*rows) if rows else [[] for _ in COLUMNS]
        return {"doc_id": ids} | dict(zip(COLUMNS, map(list, columns)))

    schema = "doc_id long, " + ", ".join(f"{name} {kind}" for name, kind in COLUMNS.items())
    return map_columns(docs, ["doc_id", "text"], work, schema)


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition figures and verdict for every row of ``documents``."""
    return score_repetition(read_table(spark, folder, "documents"))
