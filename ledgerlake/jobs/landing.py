"""Land raw CSV feeds as bronze tables.

Bronze keeps every landed row exactly: every field as text, no trimming,
casting or deduplication, plus the landing position. A run replaces each
bronze table, so running it again over the same files gives the same
tables, never doubled ones.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schemas import FEEDS
from ledgerlake.sources import tables
from ledgerlake.sources.landing import read_landing


def land_feed(spark: SparkSession, base: str, feed_name: str, bronze_dir: str, fmt: str = tables.DEFAULT_FORMAT):
    """Write one feed's landed rows as its bronze table; returns (table, rows written)."""
    feed = FEEDS[feed_name]
    seen = Observation(f"{feed.bronze_table}_rows")
    rows = read_landing(spark, base, feed).observe(seen, F.count(F.lit(1)).alias("rows"))
    path = f"{bronze_dir}/{feed.bronze_table}"
    tables.write_table(rows, path, fmt)
    return tables.read_table(spark, path, fmt), seen.get["rows"]


def land_feeds(spark: SparkSession, base: str, bronze_dir: str, fmt: str = tables.DEFAULT_FORMAT) -> DataFrame:
    """Land all five feeds; one summary row per feed and landing file with its row count."""
    # All feeds at once: while one is listed, or waits for its last tasks, others use the free cores.
    with ThreadPoolExecutor(len(FEEDS)) as pool:
        landed = list(pool.map(lambda name: land_feed(spark, base, name, bronze_dir, fmt), FEEDS))
    out = None
    for name, (bronze, _) in zip(FEEDS, landed):
        part = bronze.groupBy("src_file").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("feed"), "src_file", "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out
