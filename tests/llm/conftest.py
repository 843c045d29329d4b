"""Small tables with odd rows for the text operators."""

from __future__ import annotations

import random

import pytest

# All texts here are made up for the tests.
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "ru", "te", "vo", "za") for b in ("n", "r", "s", "ta", "du", "pel")]


def prose(seed: int, words: int) -> str:
    chosen = random.Random(seed).choices(VOCABULARY, k=words)
    return " ".join(word + (".\n" if k % 9 == 8 else "") for k, word in enumerate(chosen))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """(doc_id, text, lang, source): nulls, empty and long texts, ties, copies and repeated passages."""
    passage = prose(100, 60)
    rows = [(k, prose(k, 80 + 10 * k), "en" if k % 3 else None, "src") for k in range(12)]
    rows += [
        (20, None, None, None), (21, "", "en", "src"), (22, " \n\t ", "en", None), (23, "one", "en", "src"),
        (24, prose(3, 110), "en", "src"), (25, prose(4, 120) + " extra", "en", "src"),
        (26, prose(50, 30) + " " + passage, "en", "src"), (27, passage + " " + prose(51, 40), "en", "src"),
        (28, "same " * 300, "en", "src"), (29, prose(52, 6000), "en", "src"), (30, "日本語 ñandú Ünïcode 'quote' \\ <|end|>", "en", "src"),
    ]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows with further columns named like results of the operators."""
    rows = [(*row, len(row[1] or ""), "x", -1.0) for row in odd_rows]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, items string, score double"
    ).repartition(3)
