"""Write the silver and gold tables of a ledger.

Each builder writes its table once, replacing the old copy, and returns the
table read back from storage, so later steps start from the written files
instead of recomputing the plan (which also cuts the lineage).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import calendar, clean, facts, quality, scd
from ledgerlake.plans.model import Ledger
from ledgerlake.schemas import DIM_DATE_KEY, DIM_ENTITY_KEY, FACT_KEY, FEEDS
from ledgerlake.sources import tables


@dataclass
class DedupCounts:
    table_name: str
    rows_before: int
    rows_after: int

    @property
    def rows_removed(self) -> int:
        return self.rows_before - self.rows_after


def write_silver(ledger: Ledger, feed_name: str, store_dir: str, fmt: str = tables.DEFAULT_FORMAT):
    """Build, write and read back one silver table; also report the deduplication counts.

    The counts come from two observation points on the write itself, so no
    extra pass over the data is made.
    """
    feed = FEEDS[feed_name]
    before, after = Observation(f"{feed.silver_table}_in"), Observation(f"{feed.silver_table}_out")
    landed = ledger.landed(feed_name).observe(before, F.count(F.lit(1)).alias("rows"))
    silver = clean.build_silver(landed, feed).observe(after, F.count(F.lit(1)).alias("rows"))
    path = f"{store_dir}/{feed.silver_table}"
    tables.write_table(silver, path, fmt)
    counts = DedupCounts(feed.silver_table, before.get["rows"], after.get["rows"])
    return tables.read_table(ledger.spark, path, fmt), counts


def write_checked(df: DataFrame, table_name: str, keys, path: str, fmt: str = tables.DEFAULT_FORMAT) -> DataFrame:
    """Write a gold table only if its key has no NULL and no repeat.

    The key check is one aggregation; the table is written only after it
    passes, so a failing table never replaces a good one.
    """
    check = quality.key_check(df, table_name, keys).first()
    if not check["success"]:
        raise quality.KeyCheckFailed(
            f"{table_name}: {check['null_key_rows']} rows with a NULL key, "
            f"{check['duplicate_key_rows']} rows with a repeated key; not written"
        )
    tables.write_table(df, path, fmt)
    return tables.read_table(df.sparkSession, path, fmt)


def write_fact_transactions(deposits: DataFrame, withdrawals: DataFrame, store_dir: str, fmt=tables.DEFAULT_FORMAT):
    path = f"{store_dir}/fact_transactions"
    tables.write_table(facts.fact_transactions(deposits, withdrawals), path, fmt)
    return tables.read_table(deposits.sparkSession, path, fmt)


def write_dim_entity(
    users: DataFrame,
    levels: DataFrame,
    store_dir: str,
    timeline=scd.PER_USER,
    name: str = "dim_entity",
    fmt=tables.DEFAULT_FORMAT,
) -> DataFrame:
    dim = scd.dim_entity(users, levels, timeline)
    return write_checked(dim, name, DIM_ENTITY_KEY, f"{store_dir}/{name}", fmt)


def write_dim_date(spark: SparkSession, store_dir: str, fmt=tables.DEFAULT_FORMAT) -> DataFrame:
    return write_checked(calendar.dim_date(spark), "dim_date", DIM_DATE_KEY, f"{store_dir}/dim_date", fmt)


def write_fact_checked(fact: DataFrame, store_dir: str, fmt=tables.DEFAULT_FORMAT) -> DataFrame:
    return write_checked(fact, "fact_transactions", FACT_KEY, f"{store_dir}/fact_transactions", fmt)
