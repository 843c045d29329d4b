"""How quality filters overlap, for every order in which they can be applied.

Each filter is judged on all documents once. A document is then described by the
set of filters that it fails, and these sets are counted. What any order of the
filters removes at each step follows from the few counts, without another look
at the documents.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import map_columns, read_table, save_table

FILTERS = "ABCDE"
FEW_WORDS, REPETITIVE, CAPITALS, SYMBOLS, COPY = (1 << k for k in range(len(FILTERS)))

CAPITAL_LETTERS = bytes(range(ord("A"), ord("Z") + 1))
MARKS = b"#$%&*|"


def failures_of(text: str) -> int:
    """The filters that a text fails on its own, as bits."""
    raw = text.encode()
    words = raw.split()  # bytes are split at ASCII white space only
    failed = FEW_WORDS * (len(words) < 200)
    failed |= REPETITIVE * (100 * len(set(words)) < 50 * len(words))
    failed |= CAPITALS * (100 * (len(raw) - len(raw.translate(None, CAPITAL_LETTERS))) > 3 * len(text))
    return failed | SYMBOLS * (len(raw.translate(None, MARKS)) < len(raw))


def text_failures(docs: DataFrame) -> DataFrame:
    """The filters that each text fails on its own: ``doc_id``, ``lang`` and ``failed``."""
    def work(ids: list, texts: list, langs: list) -> dict:
        return {"doc_id": ids, "part": [lang or "" for lang in langs], "failed": [failures_of(text or "") for text in texts]}

    return map_columns(docs, ["doc_id", "text", "lang"], work, "doc_id long, part string, failed int")


def later_copies(docs: DataFrame) -> DataFrame:
    """The ids of documents whose whole text a smaller doc_id has.

    A document is a copy if an equal text with a smaller id exists, so it only
    needs to meet the smallest id of its text. Those ids come from partial
    sums, and the semi join makes no pairs. A text that very many documents
    share is split over tasks by adaptive execution, since both sides of the
    join are plain shuffles.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    first = texts.groupBy("hash", "text").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    first = save_table(first.where("first < last").drop("last")).alias("b")
    texts = texts.alias("a")
    smaller = (F.col("a.hash") == F.col("b.hash")) & (F.col("a.text") == F.col("b.text")) & (F.col("b.first") < F.col("a.doc_id"))
    return texts.join(first, smaller, "left_semi").select("doc_id")


def combinations(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and by the set of filters they fail, with how many are good and toxic.

    Rows that repeat an id, and all rows without one, are one document, which
    fails what any of its rows fails. Labels of other documents do not count.
    """
    none = F.lit(None).cast("string")
    copies = later_copies(docs).select("doc_id", none.alias("part"), F.lit(COPY).alias("failed"), F.lit(0).alias("good"), F.lit(0).alias("toxic"))
    marks = labels.select(
        "doc_id", none.alias("part"), F.lit(0).alias("failed"),
        F.coalesce((F.col("quality") == 1).cast("int"), F.lit(0)).alias("good"), F.coalesce((F.col("toxic") == 1).cast("int"), F.lit(0)).alias("toxic"),
    )
    own = text_failures(docs).withColumns({"good": F.lit(0), "toxic": F.lit(0)})
    documents = own.unionByName(copies).unionByName(marks).groupBy("doc_id").agg(
        F.min("part").alias("part"), F.bit_or("failed").alias("failed"), F.max("good").alias("good"), F.max("toxic").alias("toxic")
    ).where("part IS NOT NULL")
    return documents.groupBy("part", "failed").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))


def step_outcomes() -> list[tuple]:
    """What each step of each order does to a document that fails a given set of filters.

    The last number is how many of all orders remove it by the step's filter:
    each filter that it fails comes first equally often.
    """
    rows = []
    for order in permutations(range(len(FILTERS))):
        name, before = "".join(FILTERS[k] for k in order), 0
        for step, k in enumerate(order, 1):
            for failed in range(1 << len(FILTERS)):
                fails, gone = failed >> k & 1, bool(failed & before)
                share = fails * factorial(len(FILTERS)) // max(failed.bit_count(), 1)
                rows.append((failed, name, step, int(not gone and not fails), int(fails and not gone), int(fails and gone), int(failed == 1 << k), share))
            before |= 1 << k
    return rows


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part (``lang``, null as empty text), order and step: what the step's filter keeps, removes and costs.

    ``docs`` has doc_id, text (null: empty) and lang; ``labels`` has doc_id,
    quality and toxic. Further columns are ignored; an empty table gives no rows.
    """
    outcomes = docs.sparkSession.createDataFrame(
        step_outcomes(), "failed int, filter_order string, step int, stays int, goes int, late int, alone int, share int"
    )
    # The outcomes are the same few thousand rows for any input.
    found = combinations(docs, labels).join(F.broadcast(outcomes), "failed")
    return found.groupBy("part", "filter_order", "step").agg(
        F.sum(F.col("n") * F.col("stays")).alias("kept"),
        F.sum(F.col("n") * F.col("goes")).alias("removed"),
        F.sum(F.col("n") * F.col("late")).alias("redundant"),
        F.sum(F.col("n") * F.col("alone")).alias("unique_fails"),
        F.sum(F.col("good") * F.col("goes")).alias("good_lost"),
        F.sum(F.col("toxic") * F.col("goes")).alias("toxic_lost"),
        F.sum(F.col("n") * F.col("share")).alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents by language."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
