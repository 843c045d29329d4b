"""Coercion of landed text, deduplication and the deduplication audit, on hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import to_amount, to_instant, to_text, to_whole_number
from ledgerlake.operators import clean
from ledgerlake.schemas import DEPOSIT

INTEGERS = [
    ("7.0", 7),
    ("1e3", 1000),
    ("9007199254740993", 9007199254740993),
    ("7.5", None),
    ("x", None),
    ("#N/A", None),
    ("", None),
    (None, None),
    (" 42 ", 42),
    ("1,000", None),
    ("-12", -12),
    ("+7", 7),
    ("9223372036854775807", 9223372036854775807),
    ("9223372036854775808", None),
    ("1e-30", None),
    ("0.0005e4", 5),
    ("123.0", 123),
    ("9007199254741597.0", 9007199254741597),
]

AMOUNTS = [
    ("NaN", 0.0),
    ("1,000", 0.0),
    (None, 0.0),
    ("", 0.0),
    ("-3.5", -3.5),
    ("12.30", 12.3),
    ("1.234e+03", 1234.0),
    ("5e-05", 5e-05),
    ("inf", 0.0),
    ("Infinity", 0.0),
    ("1d", 0.0),
    ("0.00365632", 0.00365632),
    (" 15 ", 15.0),
]

TIMES = [
    ("2020-01-02 03:04:05.123456789+00:00", dt.datetime(2020, 1, 2, 3, 4, 5, 123456)),
    ("2020-01-02T23:30:00-06:00", dt.datetime(2020, 1, 3, 5, 30)),
    ("2022-01-10T04:44:23.398856Z", dt.datetime(2022, 1, 10, 4, 44, 23, 398856)),
    ("2022-01-26T10:20:14.381-03:00", dt.datetime(2022, 1, 26, 13, 20, 14, 381000)),
    ("2022-02-10 11:24:30+00:00", dt.datetime(2022, 2, 10, 11, 24, 30)),
    ("2023-05-14 10:14:16.000001", dt.datetime(2023, 5, 14, 10, 14, 16, 1)),
    ("2020-01-02", dt.datetime(2020, 1, 2)),
    ("2020-01-02 10:00", dt.datetime(2020, 1, 2, 10)),
    ("2020-02-30", None),
    ("2023-02-30 10:00:00.000000", None),
    ("12:00:00", None),
    ("31/12/2022 10:00", None),
    ("n/a", None),
    ("", None),
    (None, None),
    ("0000-00-00 00:00:00", None),
    ("2022-13-01 00:00:00", None),
    ("2020-01-02 24:00:00", None),
    ("2020-01-02 10:00:60", None),
    ("2020-01-02Z", None),
    ("2020-01-02 10:00:00\n", None),
    ("2020-01-02 10:00:00.1234567", dt.datetime(2020, 1, 2, 10, 0, 0, 123456)),
    ("2020-01-02 10:00:00+17:59", dt.datetime(2020, 1, 1, 16, 1)),
    ("2020-01-02 10:00:00-23:59", dt.datetime(2020, 1, 3, 9, 59)),
]


def _apply(spark, values, fn, in_type="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {in_type}")
    return [r[0] for r in df.select(fn("s")).collect()]


def test_whole_numbers(spark):
    got = _apply(spark, [v for v, _ in INTEGERS], to_whole_number)
    assert got == [w for _, w in INTEGERS]


def test_level_is_32_bit(spark):
    got = _apply(spark, ["2.0", "two", "", None, "0", "4", "2147483648"], lambda c: to_whole_number(c, "int"))
    assert got == [2, None, None, None, 0, 4, None]


def test_amounts(spark):
    got = _apply(spark, [v for v, _ in AMOUNTS], to_amount)
    assert got == [w for _, w in AMOUNTS]


def test_text_keeps_every_byte(spark):
    got = _apply(spark, ["ABC", "abc ", None, "", " x"], to_text)
    assert got == ["ABC", "abc ", "", "", " x"]


def test_instants(spark):
    got = _apply(spark, [v for v, _ in TIMES], to_instant)
    assert got == [w for _, w in TIMES]


def test_instants_do_not_depend_on_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _apply(spark, [v for v, _ in TIMES], lambda c: F.unix_micros(to_instant(c)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    epoch = dt.datetime(1970, 1, 1)
    assert got == [w and (w - epoch) // dt.timedelta(microseconds=1) for _, w in TIMES]


def test_conform_fails_on_missing_or_unsupported_columns(spark):
    df = spark.createDataFrame([("1",)], "id string")
    with pytest.raises(clean.SchemaMismatch):
        clean.conform_to_schema(df, DEPOSIT.schema)
    with pytest.raises(clean.SchemaMismatch):
        clean.conform_to_schema(df, T.StructType([T.StructField("id", T.DecimalType(10, 2))]))


def test_conform_leaves_other_columns(spark):
    df = spark.createDataFrame([("f", 2, "7.0", "keep")], "src_file string, line_no bigint, id string, note string")
    out = clean.conform_to_schema(df, T.StructType([T.StructField("id", T.LongType())])).collect()[0]
    assert (out.src_file, out.line_no, out.id, out.note) == ("f", 2, 7, "keep")


def test_keep_first_by_landing_order(spark):
    # Rows in landing order: '1' and '1.0' are one key; 'x' and 'y' are both NULL keys.
    rows = [("a.csv", 2, "1", "10"), ("a.csv", 3, "1.0", "20"), ("a.csv", 4, "x", "30"), ("b.csv", 2, "y", "40"), ("b.csv", 3, "2", "50")]
    landed = spark.createDataFrame(rows, "src_file string, line_no bigint, id string, amount string")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("amount", T.DoubleType())])
    conformed = clean.conform_to_schema(landed, schema)
    # Shuffle the input so that the choice cannot depend on physical order.
    kept = clean.keep_first(conformed.repartition(5).orderBy("amount", ascending=False), ["id"])
    got = sorted((r.id if r.id is not None else -1, r.amount) for r in kept.collect())
    assert got == [(-1, 30.0), (1, 10.0), (2, 50.0)]
    again = clean.keep_first(kept, ["id"])
    assert sorted(map(repr, again.collect())) == sorted(map(repr, kept.collect()))
    audit = clean.dedup_counts(landed, kept, "t").collect()[0]
    assert (audit.rows_before, audit.rows_after, audit.rows_removed) == (5, 3, 2)
