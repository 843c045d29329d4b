"""Bronze to silver: coerce landed text to a declared schema, then deduplicate.

``conform_to_schema`` is a single projection (no shuffle). ``keep_first`` is
one hash-partitioned aggregation on the key: the smallest ingest position
per key is found with a partial aggregate on the map side, so a key that
holds a large share of the rows (the NULL key of junk ids, a hot account)
reaches the shuffle as one row per map task, never as one huge group.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark import SparkContext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.coerce import to_amount, to_instant, to_text, to_whole_number
from ledgerlake.schemas import FEEDS, INGEST_ORDER, Feed


class SchemaMismatch(ValueError):
    """A declared column is missing or has a type the coercer cannot produce."""


def _coercion(column: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.LongType):
        return to_whole_number(column, "bigint")
    if isinstance(data_type, T.IntegerType):
        return to_whole_number(column, "int")
    if isinstance(data_type, T.DoubleType):
        return to_amount(column)
    if isinstance(data_type, T.StringType):
        return to_text(column)
    if isinstance(data_type, T.TimestampType):
        return to_instant(column)
    raise SchemaMismatch(f"unsupported declared type {data_type.simpleString()}")


@functools.lru_cache(maxsize=512)
def _named_coercion(name: str, type_name: str, context: int) -> Column:
    return _coercion(F.col(name), _TYPES_BY_NAME[type_name])


_TYPES_BY_NAME = {
    t.simpleString(): t for t in (T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampType())
}


def _context() -> int:
    active = SparkContext._active_spark_context
    return id(active) if active is not None else 0


def coerce_column(column: Column | str, data_type: T.DataType) -> Column:
    """Coercion of one landed text column to a declared type, as one expression.

    Expressions for named columns are built once per session and reused:
    each is a few hundred nodes, and building one costs a round trip to the
    JVM per node.
    """
    if isinstance(column, str) and data_type.simpleString() in _TYPES_BY_NAME:
        return _named_coercion(column, data_type.simpleString(), _context())
    c = F.col(column) if isinstance(column, str) else column
    return _coercion(c, data_type)


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Coerce every declared column; leave undeclared columns untouched.

    Fails before any data is read if a declared column is absent or has an
    unsupported type.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"declared columns missing from input: {missing}")
    unsupported = [f for f in schema.fields if f.dataType.simpleString() not in _TYPES_BY_NAME]
    if unsupported:
        raise SchemaMismatch(f"unsupported declared type {unsupported[0].dataType.simpleString()}")
    return df.withColumns({f.name: coerce_column(f.name, f.dataType) for f in schema.fields})


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = INGEST_ORDER,
) -> DataFrame:
    """Keep, per key, the row that comes first in ``order``.

    NULL keys compare equal, so all rows with a NULL key form one group.
    ``order`` must be unique per row (the landing position is), which makes
    the choice independent of partitioning and task order.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload]))
    out = df.groupBy(*keys).agg(first.alias("_first"))
    kept = [*order, *payload]
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in kept]).select(*df.columns)


def first_landed(landed: DataFrame, feed: Feed, wanted: DataFrame | None = None) -> DataFrame:
    """The first landed row per key, coerced, with its landing position; only for the keys in ``wanted`` if given.

    All columns are coerced before the shuffle, since numbers and times take
    less room there than their text. Coercion is row by row, so the order of
    the two steps does not matter.
    """
    key_schema = T.StructType([f for f in feed.schema.fields if f.name in feed.keys])
    rest_schema = T.StructType([f for f in feed.schema.fields if f.name not in feed.keys])
    keyed = conform_to_schema(landed.select(*INGEST_ORDER, *feed.columns), key_schema)
    if wanted is not None:
        keyed = keyed.join(wanted, same_key(keyed, wanted, feed.keys), "left_semi")
    return keep_first(conform_to_schema(keyed, rest_schema), feed.keys)


def build_silver(landed: DataFrame, feed: Feed) -> DataFrame:
    """Silver table of a feed: coerce, keep the first landed row per key."""
    return first_landed(landed, feed).select(*feed.columns)


def same_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition on keys whose NULLs count as equal."""
    return functools.reduce(Column.__and__, [left[k].eqNullSafe(right[k]) for k in keys])


def dedup_counts(landed: DataFrame, silver: DataFrame, table_name: str) -> DataFrame:
    """Rows before, after and removed by deduplication, as one row."""
    tagged = landed.select(F.lit(1).alias("_in"), F.lit(0).alias("_out")).unionByName(
        silver.select(F.lit(0).alias("_in"), F.lit(1).alias("_out"))
    )
    counts = tagged.agg(
        F.coalesce(F.sum("_in"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum("_out"), F.lit(0)).cast("bigint").alias("rows_after"),
    )
    return counts.select(
        F.lit(table_name).alias("table_name"),
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
    )


def _unreadable(column: Column, data_type: T.DataType) -> Column:
    """The raw value is present but coercion cannot read it."""
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        return coerce_column(column, data_type).isNull()
    if isinstance(data_type, T.TimestampType):
        return coerce_column(column, data_type).isNull()
    if isinstance(data_type, T.DoubleType):
        # Readable means decimal notation with a finite value; 'NaN' is not.
        t = F.btrim(column, F.lit(" \t\n\r\f\u000b"))
        value = t.try_cast("double")
        finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
        return ~(finite & t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"))
    return F.lit(False)


def readable_values(landed: DataFrame, feed: Feed) -> DataFrame:
    """Landed rows with silver types, and NULL where a value is missing or cannot be read."""
    def value(f: T.StructField) -> Column:
        c = F.col(f.name)
        return F.when(~_unreadable(c, f.dataType), c if isinstance(f.dataType, T.StringType) else coerce_column(f.name, f.dataType))

    return landed.select(*INGEST_ORDER, *[value(f).alias(f.name) for f in feed.schema.fields])


def coercion_losses(landed_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Per feed and typed column: landed rows, raw NULLs and raw values coercion cannot read.

    One aggregation pass per feed computes every column's counts together.
    """
    out = None
    for name, landed in landed_by_feed.items():
        feed = FEEDS[name]
        typed = [f for f in feed.schema.fields if not isinstance(f.dataType, T.StringType)]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for f in typed:
            c = F.col(f.name)
            aggs.append(F.count_if(c.isNull()).alias(f"_null_{f.name}"))
            aggs.append(F.count_if(c.isNotNull() & _unreadable(c, f.dataType)).alias(f"_bad_{f.name}"))
        counts = landed.agg(*aggs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col(f"_null_{f.name}").alias("null_values"),
                    F.col(f"_bad_{f.name}").alias("bad_values"),
                )
                for f in typed
            ]
        )
        part = counts.select(F.lit(name).alias("feed"), F.col("_rows").alias("row_count"), F.inline(rows)).select(
            "feed", "column_name", "row_count", "null_values", "bad_values"
        )
        out = part if out is None else out.unionByName(part)
    return out
