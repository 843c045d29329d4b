"""Keyed tables stored merge-on-read, for loads that arrive batch by batch.

A batch appends, into a folder named after its batch id, the rows that can
still win their key: the first landed row per key, unless an earlier landed
row of that key is already stored. Readers keep the earliest landed row per
key across all folders. Rewriting a batch's folder replaces it, so a
retried batch never writes a row twice, and batches that arrive out of
order still resolve to the earliest landed row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import clean
from ledgerlake.schemas import INGEST_ORDER
from ledgerlake.sources import tables

EPOCH = "batch_id"


def read_keyed(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """A merge-on-read table: the earliest landed row per key across all batch folders."""
    stored = tables.read_table(spark, path)
    return clean.keep_first(stored.drop(EPOCH), keys).select(*columns)


def write_batch(df: DataFrame, path: str, epoch: int) -> DataFrame:
    """Write a batch's rows as its own folder of a keyed table; returns them as stored.

    A batch without rows leaves a readable folder as well.
    """
    folder = f"{path}/{EPOCH}={epoch}"
    tables.write_table(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def append_winners(
    spark: SparkSession, coerced: DataFrame, keys: Sequence[str], path: str, epoch: int
) -> DataFrame:
    """Append the rows of a micro-batch that may win their key; returns the appended rows.

    Only the folders of other batches are read, so the batch's own folder can
    be replaced by the same job.
    """
    first = clean.keep_first(coerced, keys)
    if tables.table_exists(spark, path):
        stored = tables.read_table(spark, path).where(F.col(EPOCH) != epoch).select(*keys, *INGEST_ORDER)
        stored = stored.toDF(*[f"_s_{c}" for c in stored.columns])
        cond = None
        for k in keys:
            c = first[k].eqNullSafe(stored[f"_s_{k}"])
            cond = c if cond is None else cond & c
        earlier = F.struct(stored["_s_src_file"], stored["_s_line_no"]) < F.struct(first["src_file"], first["line_no"])
        first = first.join(stored, cond & earlier, "left_anti")
    return write_batch(first, path, epoch)
