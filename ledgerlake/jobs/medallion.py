"""Refresh every layer, from landing files to gold, and publish the tables.

Tables are written in dependency order, each once, each replacing its old
copy: bronze, silver, the fact table, the entity dimension and the
calendar. Later steps read the tables earlier steps wrote, so every step
starts from stored files. Row counts come from observations on the writes.
Silver and gold tables are also exported as headed CSV, and gold tables are
published by name for SQL users, who read the stored files themselves. A run stopped part-way and started again
ends in the same state, since every write replaces its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake.jobs import landing
from ledgerlake.operators import calendar, clean, facts, scd
from ledgerlake.schemas import FEEDS
from ledgerlake.sources import tables

GOLD_TABLES = ("fact_transactions", "dim_entity", "dim_date")


def _write_counted(df: DataFrame, path: str, name: str, fmt: str) -> int:
    seen = Observation(f"{name}_rows")
    tables.write_table(df.observe(seen, F.count(F.lit(1)).alias("rows")), path, fmt)
    return seen.get["rows"]


def refresh_all(
    spark: SparkSession,
    base: str,
    store_dir: str,
    publish_prefix: str | None = "ledger_",
    export: bool = True,
    fmt: str = tables.DEFAULT_FORMAT,
) -> DataFrame:
    """Run bronze, silver and gold builds over the landing files under ``base``.

    Returns one row per written table with its row count.
    """
    counts: list[tuple[str, int]] = []
    bronze = {}
    for name, feed in FEEDS.items():
        table, rows = landing.land_feed(spark, base, name, f"{store_dir}/bronze", fmt)
        bronze[name] = table
        counts.append((feed.bronze_table, rows))

    silver = {}
    for name, feed in FEEDS.items():
        path = f"{store_dir}/silver/{feed.silver_table}"
        counts.append((feed.silver_table, _write_counted(clean.build_silver(bronze[name], feed), path, feed.silver_table, fmt)))
        silver[name] = tables.read_table(spark, path, fmt)

    gold_plans = {
        "fact_transactions": lambda: facts.fact_transactions(silver["deposit"], silver["withdrawals"]),
        "dim_entity": lambda: scd.dim_entity(silver["user_id"], silver["user_level"]),
        "dim_date": lambda: calendar.dim_date(spark),
    }
    gold = {}
    for name, plan in gold_plans.items():
        path = f"{store_dir}/gold/{name}"
        counts.append((name, _write_counted(plan(), path, name, fmt)))
        gold[name] = tables.read_table(spark, path, fmt)

    if export:
        for name, feed in FEEDS.items():
            tables.export_csv(silver[name], f"{store_dir}/export/{feed.silver_table}")
        for name, df in gold.items():
            tables.export_csv(df, f"{store_dir}/export/{name}")
    if publish_prefix is not None:
        for name in gold:
            tables.register(spark, f"{publish_prefix}{name}", f"{store_dir}/gold/{name}", fmt)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
