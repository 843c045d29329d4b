"""Deposit totals per day and currency, kept current from the stream of deposit files.

A micro-batch adds what it changes: the rows that it brings into silver, and, if
such a row landed earlier than the stored one of its id, the stored row with its
sign turned. Totals are the sums of these changes. Each micro-batch writes its
own folder, so one that is repeated after a stop counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.coerce import utc_date
from ledgerlake.jobs.keyed import EPOCH, read_keyed, write_batch
from ledgerlake.operators import clean
from ledgerlake.schemas import DEPOSIT
from ledgerlake.sources import tables
from ledgerlake.sources.landing import stream_landing
from ledgerlake.streaming.ingest import ingest_feed_batch, run_available

LATENESS = dt.timedelta(days=45)


def displaced_rows(stored: DataFrame, appended: DataFrame) -> DataFrame:
    """The rows that stood for the ids of ``appended`` until now."""
    ids = appended.select("id").withColumnRenamed("id", "_id")
    return clean.keep_first(stored.join(ids, stored["id"].eqNullSafe(ids["_id"]), "left_semi"), DEPOSIT.keys)


def changed_totals(added: DataFrame, removed: DataFrame) -> DataFrame:
    """What rows that come and go change in the totals; rows without a time are left out."""
    columns = [utc_date("event_timestamp").alias("day"), "currency"]
    rows = added.select(*columns, F.lit(1).alias("n"), "amount").unionByName(removed.select(*columns, F.lit(-1).alias("n"), (-F.col("amount")).alias("amount")))
    return rows.where("day IS NOT NULL").groupBy("day", "currency").agg(F.sum("n").alias("deposit_count"), F.sum("amount").alias("total_amount"))


def stream_daily_totals(
    spark: SparkSession, base: str, store_dir: str, checkpoint: str, lateness: dt.timedelta = LATENESS, files_per_batch: int | None = None
) -> DataFrame:
    """Process all deposit files not yet taken; returns the stored totals.

    ``closed`` marks the days that ended ``lateness`` before the latest deposit.
    Rows that arrive later than that still count.
    """
    silver_path, changes_path, totals_path = (f"{store_dir}/{name}" for name in ("silver_deposit", "daily_total_changes", "daily_currency_totals"))

    def each(batch: DataFrame, epoch: int) -> None:
        appended = ingest_feed_batch(spark, batch, epoch, DEPOSIT, silver_path)
        earlier = tables.read_table(spark, silver_path).where(F.col(EPOCH) != epoch).drop(EPOCH)
        write_batch(changed_totals(appended, displaced_rows(earlier, appended)), changes_path, epoch)

    run_available(stream_landing(spark, base, DEPOSIT, files_per_batch).writeStream.foreachBatch(each), checkpoint)
    latest = read_keyed(spark, silver_path, DEPOSIT.keys, ["event_timestamp"]).agg(F.max("event_timestamp")).first()[0]
    totals = tables.read_table(spark, changes_path).groupBy("day", "currency").agg(
        F.sum("deposit_count").alias("deposit_count"), F.sum("total_amount").alias("total_amount")
    ).where("deposit_count > 0")
    # A day is over with the midnight after it.
    closed = F.lit(False) if latest is None else F.date_add("day", 1).cast("timestamp") <= F.lit(latest - lateness)
    tables.write_table(totals.withColumn("closed", closed), totals_path)
    return tables.read_table(spark, totals_path)
