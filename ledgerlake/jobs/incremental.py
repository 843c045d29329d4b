"""Watermark-based incremental loads of a feed, one arrival day at a time.

The daily rule, for one feed and one batch (all rows whose landing file
carries one arrival date), given the watermark ``M`` before the batch:

1. coerce the rows as for the silver table;
2. keep rows with ``event_timestamp > M - lookback`` (every row if ``M`` is
   NULL; otherwise rows without a time are dropped);
3. keep the first row per key in ingest order (NULL keys are one key);
4. drop rows whose key is already stored (NULL matches NULL);
5. append; ``M`` becomes the larger of ``M`` and the appended times.

``load_batch`` runs that rule for one batch against stored tables: it reads
the stored watermark, appends, and only then advances the watermark.

``replay`` computes the outcome of running ``load_batch`` for every batch in
arrival order without running the batches one after another. Which row of a
key is appended depends only on the watermark before each batch; the
watermark before each batch depends only on which rows were appended
earlier. Both are computed for all batches at once and refined until they
agree: a fixed point of that pair equals the sequential outcome (the first
``k`` batches are settled after ``k`` rounds), and in practice a few rounds
settle all of them. Every round is one distributed pass over the rows; only
the per-batch watermark table (one row per arrival day) is broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators import clean
from ledgerlake.schemas import INGEST_ORDER, SRC_FILE, WATERMARK, Feed
from ledgerlake.session import ensure_checkpoint_dir, new_store
from ledgerlake.sources import tables
from ledgerlake.sources.landed import arrival_date

BATCH = "batch_date"


def coerced_batches(landed: DataFrame, feed: Feed) -> DataFrame:
    """Landed rows coerced to the silver schema, with ingest position and arrival day."""
    conformed = clean.conform_to_schema(landed.select(*INGEST_ORDER, *feed.columns), feed.schema)
    return conformed.withColumn(BATCH, arrival_date(SRC_FILE))


def _candidate(ts: Column, mark: Column, lookback: dt.timedelta) -> Column:
    floor = mark - F.make_dt_interval(F.lit(lookback.days), F.lit(0), F.lit(0), F.lit(lookback.seconds))
    return mark.isNull() | (ts.isNotNull() & (ts > floor))


def _appended(rows: DataFrame, marks: DataFrame, keys: Sequence[str], lookback: dt.timedelta) -> DataFrame:
    """Rows the daily rule appends, given the watermark before each batch.

    The appended row of a key is its first candidate in (batch, ingest order):
    later candidates of the key are either later in the same batch or find
    the key already stored.
    """
    joined = rows.join(marks, BATCH, "left")
    cand = joined.where(_candidate(F.col("event_timestamp"), F.col("mark_before"), lookback)).drop("mark_before")
    return clean.keep_first(cand, keys, order=(BATCH, *INGEST_ORDER))


def _marks_from(appended: DataFrame, batches: DataFrame) -> DataFrame:
    """Watermark before each batch: the running maximum of appended times of earlier batches.

    The table has one row per arrival day, so the ordered window over it is
    small whatever the volume of rows.
    """
    per_batch = batches.join(
        appended.groupBy(BATCH).agg(F.max("event_timestamp").alias("batch_max")), BATCH, "left"
    )
    earlier = Window.orderBy(BATCH).rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select(BATCH, F.max("batch_max").over(earlier).alias("mark_before"))


@dataclass
class Replay:
    appended: DataFrame  # the stored table after the last batch, with BATCH and ingest position
    marks: DataFrame  # watermark before and after each batch
    rounds: int


def replay(
    spark: SparkSession,
    rows: DataFrame,
    keys: Sequence[str],
    lookback: dt.timedelta = dt.timedelta(0),
) -> Replay:
    """Outcome of loading every batch of ``rows`` in arrival order with the daily rule.

    ``rows`` are coerced rows with ``BATCH`` and ingest position (see
    ``coerced_batches``). The rounds see keys and times only, which are coerced
    once and stored. Of rows whose key no other row has, the latest of each
    batch settles the marks, so that a round passes over repeated keys alone.
    Each round's watermark table is checkpointed, so the lineage stays one
    round deep.
    """
    ensure_checkpoint_dir(spark)
    path = f"{new_store(spark)}/times"
    tables.write_table(rows.select(BATCH, *INGEST_ORDER, *{*keys, "event_timestamp"}), path)
    times = tables.read_table(spark, path)
    per_key = times.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct(F.col(BATCH), F.col("event_timestamp").alias("_at"))).alias("_row")
    )
    alone = per_key.where("_n = 1").groupBy(f"_row.{BATCH}").agg(F.max("_row._at").alias("event_timestamp")).checkpoint()
    shared = per_key.where("_n > 1").select(*keys)
    repeated = times.join(shared, clean.same_key(times, shared, keys), "left_semi").checkpoint()

    def appended_times(marks: DataFrame) -> DataFrame:
        latest = alone.join(marks, BATCH, "left").where(_candidate(F.col("event_timestamp"), F.col("mark_before"), lookback))
        return _appended(repeated, marks, keys, lookback).select(BATCH, "event_timestamp").union(latest.select(BATCH, "event_timestamp"))

    batches = times.select(BATCH).distinct().checkpoint()
    marks = batches.select(BATCH, F.lit(None).cast("timestamp").alias("mark_before")).checkpoint()
    # Each round settles the mark of one more batch at least, so this always ends.
    rounds, changed = 0, 1
    while changed:
        rounds += 1
        new_marks = _marks_from(appended_times(marks), batches).checkpoint()
        changed = (
            new_marks.alias("n")
            .join(marks.alias("o"), BATCH)
            .where(~F.col("n.mark_before").eqNullSafe(F.col("o.mark_before")))
            .count()
        )
        marks = new_marks
    history = marks.join(
        appended_times(marks).groupBy(BATCH).agg(F.max("event_timestamp").alias("batch_max")), BATCH, "left"
    ).select(
        BATCH,
        "mark_before",
        F.greatest(F.col("mark_before"), F.col("batch_max")).alias("mark_after"),
    )
    return Replay(_appended(rows, marks, keys, lookback), history, rounds)


def final_watermark(history: DataFrame, dataset: str) -> DataFrame:
    """One row: the feed's watermark after its last batch (NULL if nothing was appended)."""
    return history.agg(F.max("mark_after").alias("watermark")).select(F.lit(dataset).alias("dataset"), "watermark")


# ---------------------------------------------------------------- daily job


def read_watermark(spark: SparkSession, path: str, dataset: str):
    """Stored watermark of a feed; None if the feed was never loaded."""
    if not tables.table_exists(spark, path):
        return None
    row = tables.read_table(spark, path).where(F.col("dataset") == dataset).agg(F.max("watermark")).first()
    return row[0]


def advance_watermark(spark: SparkSession, path: str, dataset: str, batch_max) -> None:
    """Move a feed's mark forward to ``batch_max``; it never moves back.

    The table is small (one row per feed) and is read completely before it
    is rewritten, so the write never deletes its own input.
    """
    old = (
        tables.read_table(spark, path)
        if tables.table_exists(spark, path)
        else spark.createDataFrame([], WATERMARK)
    )
    update = spark.createDataFrame([(dataset, batch_max)], WATERMARK)
    merged = old.unionByName(update).groupBy("dataset").agg(F.max("watermark").alias("watermark"))
    rows = merged.collect()
    tables.write_table(spark.createDataFrame(rows, WATERMARK).coalesce(1), path)


def load_batch(
    spark: SparkSession,
    batch: DataFrame,
    feed: Feed,
    table_path: str,
    watermark_path: str,
    lookback: dt.timedelta = dt.timedelta(0),
) -> int:
    """Append one batch of coerced rows to a stored silver table with the daily rule.

    Reads the stored watermark first, appends, and advances the watermark
    only after the append has been written. The mark follows from the batch's
    rows that are stored, whichever run stored them, so a load that stopped
    before moving the mark is completed by running it again. Returns the rows
    appended.
    """
    mark = read_watermark(spark, watermark_path, feed.name)
    mark_col = F.lit(mark).cast("timestamp")
    cand = batch.where(_candidate(F.col("event_timestamp"), mark_col, lookback))
    chosen = first = clean.keep_first(cand.select(*INGEST_ORDER, *feed.columns), feed.keys)
    if tables.table_exists(spark, table_path):
        stored = tables.read_table(spark, table_path).select(*feed.keys)
        cond = None
        for k in feed.keys:
            c = first[k].eqNullSafe(stored[k])
            cond = c if cond is None else cond & c
        first = first.join(stored, cond, "left_anti")
    seen = Observation(f"{feed.name}_appended")
    new_rows = first.select(*feed.columns).observe(seen, F.count(F.lit(1)).alias("n"))
    tables.write_table(new_rows, table_path, mode="append")
    appended = seen.get["n"]
    stored = tables.read_table(spark, table_path).select(*feed.keys, F.col("event_timestamp").alias("_stored_at"))
    same = chosen["event_timestamp"] == stored["_stored_at"]
    for k in feed.keys:
        same = same & chosen[k].eqNullSafe(stored[k])
    batch_max = chosen.join(stored, same, "left_semi").agg(F.max("event_timestamp")).first()[0]
    if batch_max is not None:
        advance_watermark(spark, watermark_path, feed.name, batch_max)
    return appended
