"""As-of join: the latest of one table's instants at or before each row of another.

Both tables are merged in time order instead of being paired. A key's rows are
first cut into time ranges, so that a key with very many rows is spread over as
many tasks as it has ranges. Within a range the latest instant is a running
maximum. What a range doesn't know is carried over from the ranges before it:
one row for each key and range is enough for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, instants: DataFrame, key: str, time: str, name: str, unit: str = "DAY") -> DataFrame:
    """Add ``name`` to ``rows``: the latest ``time`` in ``instants`` with the same ``key``, at or before the row's.

    Every row stays, and stays single. ``name`` is NULL where there is no such
    instant, or the key or time of the row is NULL. ``unit`` is the length of a
    time range, as ``date_trunc`` names it; a shorter one splits keys further.
    """
    span = F.date_trunc(unit, "_time")
    left = rows.select(F.struct(*[F.col(c) for c in rows.columns]).alias("_row"), F.col(key).alias("_key"), F.col(time).alias("_time"))
    known = instants.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(F.col(key).alias("_key"), F.col(time).alias("_time"))
    left, known = left.withColumn("_span", span), known.withColumn("_span", span).withColumn("_at", F.col("_time"))

    # The default frame ends with all rows of the same time, so an instant counts for rows made at it.
    so_far = Window.partitionBy("_key", "_span").orderBy("_time")
    merged = left.unionByName(known, allowMissingColumns=True).withColumn("_within", F.max("_at").over(so_far))
    merged = merged.where("_row IS NOT NULL").select("_row", "_key", "_span", "_within")

    spans = left.select("_key", "_span").unionByName(known.select("_key", "_span", "_at"), allowMissingColumns=True)
    earlier = Window.partitionBy("_key").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.groupBy("_key", "_span").agg(F.max("_at").alias("_at")).withColumn("_before", F.max("_at").over(earlier))
    found = merged.join(carried.where("_before IS NOT NULL").drop("_at"), ["_key", "_span"], "left")
    return found.select("_row.*", F.coalesce("_within", "_before").alias(name))
