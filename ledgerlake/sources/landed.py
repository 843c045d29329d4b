"""Read landed feed rows.

A landed table holds the rows of a feed exactly as they arrived from the
daily CSV exports: every data field as text, plus the landing file
(``src_file``) and the line in it (``line_no``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.schemas import FEEDS, LINE_NO, SRC_FILE, Feed

# Arrival date of a landing file: landing/<feed>/dt=YYYY-MM-DD/<file>.
ARRIVAL_DATE_PATTERN = r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})"


def landed_path(tables_dir: str, feed: Feed) -> str:
    return f"{tables_dir.rstrip('/')}/{feed.landed_table}.parquet"


def landed_schema(feed: Feed) -> T.StructType:
    """Landing position plus every data field as text."""
    return T.StructType(
        [T.StructField(SRC_FILE, T.StringType()), T.StructField(LINE_NO, T.LongType())]
        + [T.StructField(c, T.StringType()) for c in feed.columns]
    )


def read_landed(spark: SparkSession, tables_dir: str, feed: Feed | str) -> DataFrame:
    """Landed rows of one feed, stored as a Parquet table in ``tables_dir``.

    The schema is declared, so no file footer is read to infer it.
    """
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    return spark.read.schema(landed_schema(feed)).parquet(landed_path(tables_dir, feed))


def arrival_date(src_file: Column | str = SRC_FILE) -> Column:
    """The ``dt`` date a landing file carries in its path."""
    c = F.col(src_file) if isinstance(src_file, str) else src_file
    return F.regexp_extract(c, ARRIVAL_DATE_PATTERN, 1).try_cast("date")
