"""Reading the text tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import store_root


# Folders made by save_table in this run, by name.
_saved: dict[str, str] = {}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def save_table(df: DataFrame) -> DataFrame:
    """Write ``df`` once into a new folder of the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, and nothing
    upstream runs twice.
    """
    spark = df.sparkSession
    name = f"llm-{uuid.uuid4().hex}"
    _saved[name] = path = f"{store_root(spark)}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_saved(table: DataFrame) -> None:
    """Delete the folder that ``save_table`` made for ``table`` in this run; nothing may read it afterwards."""
    spark = table.sparkSession
    for name in {file.rsplit("/", 2)[-2] for file in table.inputFiles()} & _saved.keys():
        path = spark._jvm.org.apache.hadoop.fs.Path(_saved.pop(name))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def send_if_small(df: DataFrame, most: int) -> DataFrame:
    """A stored table, marked for sending to all executors if it has at most ``most`` rows."""
    return F.broadcast(df) if df.count() <= most else df


def map_columns(df: DataFrame, columns: list[str], work: Callable, schema: str) -> DataFrame:
    """Apply ``work`` to the named columns, batch by batch.

    ``work`` takes one Python list per column and returns a dict of output
    columns; only the named columns leave the JVM.
    """
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            # Views of 1,000 rows bound the Python objects alive at one time.
            for start in range(0, part.num_rows, 1000):
                rows = part.slice(start, 1000)
                out = work(*(column.to_pylist() for column in rows.columns))
                yield pa.RecordBatch.from_pydict(out, schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))
    return df.select(*(F.col(f"`{name}`") for name in columns)).mapInArrow(batches, schema)
