"""Stored tables: replace, read back, export as CSV, publish by name.

A write always replaces the whole table (or, for a partitioned table, the
partitions present in the written DataFrame). A table is never overwritten
by a plan that reads it: Spark would delete the input before reading it.
Callers that update a table in place write to a new location and switch
to it (see ``ledgerlake.jobs.dimension``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_FORMAT = "parquet"
# Keys and times fill most of a table; this codec stores them in less room than the default.
PARQUET_CODEC = "zstd"

# CSV options that keep every value: microsecond timestamps, quoted text with
# commas, quotes or line breaks, and '' apart from NULL.
# Exports hold all columns as text, so they are compressed; a CSV file that may
# have line breaks in its fields is read by one task either way.
CSV_WRITE_OPTIONS = {
    "compression": "gzip",
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}
# A quoted empty field ("") is read as this marker and turned back into '',
# so that it stays apart from an unquoted empty field, which is NULL.
EMPTY_MARKER = "\u0000\u0001empty\u0001\u0000"
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "emptyValue": EMPTY_MARKER,
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = DEFAULT_FORMAT,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write ``df`` to ``path``, replacing what was there."""
    writer = df.write.format(fmt).mode(mode)
    if fmt == "parquet":
        writer = writer.option("compression", PARQUET_CODEC)
    if partition_by:
        # Replace only the partitions present in ``df``.
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    return spark.read.format(fmt).load(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """A table has been written at ``path``: the folder holds data files or partition folders.

    Writes commit by renaming finished files into place, so a visible entry
    only appears once a write has committed.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return False
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p))


def export_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV files that read back to the same values."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def import_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``export_csv`` with the table's schema."""
    raw = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
    fixed = {
        f.name: F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name))
        for f in schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    return raw.withColumns(fixed)


def register(spark: SparkSession, name: str, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Publish the table stored at ``path`` as ``name`` without a copy, in place of an older table of that name."""
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.catalog.createTable(name, path, fmt)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def publish(df: DataFrame, name: str, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Save ``df`` as catalog table ``name`` stored at ``path``, replacing an older copy.

    The table's files live in the shared store, not in a session-local
    warehouse, so every session of the cluster that registers the name sees
    the same data. Publishing again replaces both files and catalog entry.
    """
    spark = df.sparkSession
    df.write.format(fmt).mode("overwrite").option("path", path).saveAsTable(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)
