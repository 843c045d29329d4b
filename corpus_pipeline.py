"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, sf_dir). It takes the documents that
the stage before it kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import decontaminate, near_duplicates, packing, quality, repeats
from ledgerlake.llm.tables import read_table, save_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, and those without text."""
    return quality.keep_good(docs, quality.train(docs, read_table(spark, sf_dir, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates.

    Of rows with the same id and text one stays. Rows without an id have no group and stay.
    """
    groups = near_duplicates.near_duplicates(docs)
    others = save_table(groups.where("group_id < doc_id").select("doc_id"))
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has; a document with nothing left goes."""
    old, new = docs.alias("old"), repeats.remove_repeats(docs).alias("new")
    same = (F.col("old.doc_id") == F.col("new.doc_id")) & (F.xxhash64("old.text") == F.col("new.version"))
    rows = old.join(new, same, "left").where("new.doc_id IS NULL OR trim(BOTH ' \t\n' FROM new.text) <> ''")
    text = F.coalesce("new.text", "old.text")
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*(changed.get(name, F.col(f"old.`{name}`")).alias(name) for name in docs.columns))


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    leaks = decontaminate.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(save_table(leaks.where("n_hit > 0").select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack what is left into sequences of 4,096 tokens."""
    return packing.pack_documents(docs, packing.word_tokenizer_path())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir))
    return docs
