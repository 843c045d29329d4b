"""The calendar dimension.

Generated from a date range with ``sequence`` and ``explode``; the range is
a parameter, and the rows are spread over several partitions so the table
builds in parallel however wide the range is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default span of the calendar, both ends included.
CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_END = dt.date(2090, 12, 31)

# Full English weekday names, as stored in day_of_week.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def dim_date(
    spark: SparkSession,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    years_per_slice: int = 1,
) -> DataFrame:
    """One row per day from ``start`` to ``end``: weekday name, month, quarter, year.

    The range is cut into slices of ``years_per_slice`` years; each slice is
    exploded in its own task.
    """
    slices = spark.range(start.year, end.year + 1, years_per_slice).select(
        F.greatest(F.make_date(F.col("id").cast("int"), F.lit(1), F.lit(1)), F.lit(start)).alias("lo"),
        F.least(
            F.make_date((F.col("id") + years_per_slice - 1).cast("int"), F.lit(12), F.lit(31)),
            F.lit(end),
        ).alias("hi"),
    )
    days = slices.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    return days.select(
        F.col("full_date"),
        F.date_format("full_date", "EEEE").alias("day_of_week"),
        F.month("full_date").alias("month"),
        F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year"),
    )
