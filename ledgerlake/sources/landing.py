"""Read landing CSV files as text, keeping each row's landing position.

Files land as ``<base>/landing/<feed>/dt=YYYY-MM-DD/<name>.csv``, headed,
one record per line. Every field is read as text: an unquoted empty field
is NULL and a quoted empty field ("") is the empty string; nothing is
trimmed. Each row keeps ``src_file`` (the file's path from ``landing/`` on)
and ``line_no`` (its line in the file; the header is line 1).

Line numbers are found without sorting a file in one task: Spark reads
each file split in order, so a row's index inside its split follows from
its position in the read, and per-split row counts (a small table, one row
per split) give each split's first line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.schemas import INGEST_ORDER, Feed

# A quoted empty field is read as this marker and turned back into ''.
EMPTY_MARKER = "\u0000\u0001empty\u0001\u0000"

# How much of a feed a micro-batch takes, unless a number of files is given.
BYTES_PER_BATCH = 1024**3

READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "false",
    "nullValue": "",
    "emptyValue": EMPTY_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def text_schema(feed: Feed) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in feed.columns])


def feed_landing_path(base: str, feed: Feed) -> str:
    return f"{base.rstrip('/')}/landing/{feed.landing_folder}"


def _restore_empty(df: DataFrame, columns) -> DataFrame:
    return df.withColumns(
        {c: F.when(F.col(c) == EMPTY_MARKER, F.lit("")).otherwise(F.col(c)) for c in columns}
    )


def with_landing_position(df: DataFrame, first_line: int = 2) -> DataFrame:
    """Add ``src_file`` (the path from ``landing/`` on) and ``line_no`` to rows read from landing CSV files.

    ``df`` must carry ``_path``, ``_block`` (the split's start offset) and
    ``_pos`` (a per-task increasing row number) from the read.
    ``first_line`` is the line of a file's first row (2 below a header).
    """
    splits = df.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # One row per split, so it goes to every task and the landed rows stay where they were read.
    positioned = df.join(F.broadcast(splits.select("_path", "_block", "_offset", "_first")), ["_path", "_block"])
    located = positioned.withColumns(
        {
            "src_file": F.concat(F.lit("landing/"), F.substring_index(F.col("_path"), "/landing/", -1)),
            "line_no": F.col("_offset") + (F.col("_pos") - F.col("_first")) + F.lit(first_line),
        }
    )
    return located.select(*INGEST_ORDER, *[c for c in df.columns if not c.startswith("_")])


def _unquote(line) -> F.Column:
    """One CSV field: '' is NULL, a quoted field loses its quotes and doubled quotes."""
    quoted = line.startswith(F.lit('"')) & line.endswith(F.lit('"')) & (F.length(line) >= 2)
    inner = F.regexp_replace(F.expr("substring(value, 2, length(value) - 2)"), '""', '"')
    return F.when(line == "", F.lit(None).cast("string")).when(quoted, inner).otherwise(line)


def _day_filter(df: DataFrame, days) -> DataFrame:
    """Keep some arrival days; ``dt`` is a partition column, so other days' files are never listed."""
    if days is None:
        return df
    return df.where(F.col("dt").isin([str(d) for d in days]))


def _read_single_column(spark: SparkSession, base: str, feed: Feed, days=None) -> DataFrame:
    """A one-column feed read line by line: a NULL value is an empty line, which
    the CSV reader would skip."""
    root = feed_landing_path(base, feed)
    lines = spark.read.option("pathGlobFilter", "*.csv").option("basePath", root).text(root)
    lines = _day_filter(lines, days).select(
        F.col("value"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    located = with_landing_position(lines, first_line=1)
    return located.where(F.col("line_no") > 1).select(*INGEST_ORDER, _unquote(F.col("value")).alias(feed.columns[0]))


def read_landing(spark: SparkSession, base: str, feed: Feed, days=None) -> DataFrame:
    """Landed rows of one feed as text, with landing position.

    ``days`` limits the read to some arrival days: the ``dt=`` folders are
    partitions, so the filter prunes whole folders before any file is opened.
    """
    if len(feed.columns) == 1:
        return _read_single_column(spark, base, feed, days)
    root = feed_landing_path(base, feed)
    schema = T.StructType(text_schema(feed).fields + [T.StructField("dt", T.StringType())])
    raw = (
        spark.read.options(**READ_OPTIONS)
        .option("pathGlobFilter", "*.csv")
        .option("basePath", root)
        .schema(schema)
        .csv(root)
    )
    raw = _day_filter(raw, days).select(
        *feed.columns,
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    return with_landing_position(_restore_empty(raw, feed.columns))


def stream_landing(spark: SparkSession, base: str, feed: Feed, files_per_batch: int | None = None) -> DataFrame:
    """Landing files of one feed as a stream of text rows, oldest arrival first.

    A micro-batch is measured by its volume, since landing files may be many and small.
    Line numbers need whole files, so they are added per micro-batch with
    ``position_batch`` (every file falls in exactly one micro-batch).
    """
    size = ("maxBytesPerTrigger", BYTES_PER_BATCH) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    if len(feed.columns) == 1:
        lines = (
            spark.readStream.option(*size)
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.csv")
            .text(feed_landing_path(base, feed))
        )
        return lines.select(
            F.col("value"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
        )
    raw = (
        spark.readStream.options(**READ_OPTIONS)
        .option(*size)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .schema(text_schema(feed))
        .csv(feed_landing_path(base, feed))
    )
    return _restore_empty(raw, feed.columns).select(
        *feed.columns,
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def position_batch(batch: DataFrame, feed: Feed) -> DataFrame:
    """Rows of one micro-batch of ``stream_landing`` with their landing position."""
    positioned = with_landing_position(
        batch.withColumn("_pos", F.monotonically_increasing_id()), first_line=1 if len(feed.columns) == 1 else 2
    )
    if len(feed.columns) == 1:
        return positioned.where(F.col("line_no") > 1).select(
            *INGEST_ORDER, _unquote(F.col("value")).alias(feed.columns[0])
        )
    return positioned
