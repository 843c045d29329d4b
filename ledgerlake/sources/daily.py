"""Tables that keep the arrival day of every row, written load by load.

The table as of any day is a filter on ``arrival_date``, whose rows lie together
within the files. Each load has its own folder, be it for one day or for years of
pending ones. Running a load again replaces its folder and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources import tables

DAY = "arrival_date"
LOAD = "load"


def read_loads(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored rows with their ``arrival_date`` and ``load``; no rows if nothing has been written yet."""
    schema = T.StructType([*schema.fields, T.StructField(DAY, T.DateType()), T.StructField(LOAD, T.StringType())])
    if not tables.table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_load(rows: DataFrame, path: str, load: str) -> None:
    """Write the rows of one load, in place of what an earlier run of it has written.

    Each task sorts its own rows by day, which lets readers skip most of a file
    without a shuffle of the table.
    """
    tables.write_table(rows.sortWithinPartitions(DAY), f"{path}/{LOAD}={load}")


def keep_rows(stored: DataFrame, kept: DataFrame, path: str) -> None:
    """Write the loads of the table ``stored`` at ``path`` that lose rows again, with only their ``kept`` rows.

    ``kept`` is derived from ``stored``. New files are moved into place only after
    all of them have been written.
    """
    counts = stored.groupBy(LOAD).agg(F.count("*").alias("n")).join(kept.groupBy(LOAD).agg(F.count("*").alias("left")), LOAD, "left")
    changed = {row[LOAD]: row["left"] for row in counts.where("left IS NULL OR left < n").collect()}
    if any(changed.values()):
        rows = kept.where(F.col(LOAD).isin([load for load, left in changed.items() if left]))
        tables.write_table(rows.sortWithinPartitions(LOAD, DAY), path, partition_by=[LOAD])
    for load, left in changed.items():
        if not left:
            tables.write_table(stored.sparkSession.createDataFrame([], stored.drop(LOAD).schema), f"{path}/{LOAD}={load}")


def days_of(*frames: DataFrame) -> list:
    """All arrival days in some tables, in order."""
    found = None
    for frame in frames:
        own = frame.select(DAY).distinct()
        found = own if found is None else found.union(own)
    return sorted(row[0] for row in found.distinct().collect() if row[0] is not None)
