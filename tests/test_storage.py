"""Stored tables, CSV exports and published tables read back unchanged."""

from __future__ import annotations

import datetime as dt
from threading import Barrier

import pyarrow.parquet as pq

from ledgerlake.jobs import landing
from ledgerlake.schemas import FACT_TRANSACTIONS, FEEDS
from ledgerlake.sources import tables

ROWS = [
    # Made-up fact rows with awkward text: commas, quotes, a line break, '' and NULL.
    (9007199254740993, dt.datetime(2020, 1, 2, 3, 4, 5, 123456), 'a,"b"', 0.1 + 0.2, "", "deposit"),
    (None, None, "line\nbreak", -1234567.875, None, "withdrawal"),
    (7, dt.datetime(2023, 12, 31, 23, 59, 59, 999999), " spaced ", 5e-05, "complete", "deposit"),
]


def test_csv_roundtrip_keeps_every_value(spark, tmp_path):
    df = spark.createDataFrame(ROWS, FACT_TRANSACTIONS)
    path = str(tmp_path / "export")
    tables.export_csv(df, path)
    tables.export_csv(df, path)
    back = tables.import_csv(spark, path, FACT_TRANSACTIONS)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_overwrite_replaces_table(spark, tmp_path):
    df = spark.createDataFrame(ROWS, FACT_TRANSACTIONS)
    path = str(tmp_path / "t")
    tables.write_table(df, path)
    tables.write_table(df, path)
    assert sorted(map(repr, tables.read_table(spark, path).collect())) == sorted(map(repr, df.collect()))
    assert tables.table_exists(spark, path)


def test_publish_twice_leaves_one_copy(spark, tmp_path):
    df = spark.createDataFrame(ROWS, FACT_TRANSACTIONS)
    first = tables.publish(df, "published_facts_test", str(tmp_path / "pub")).count()
    again = tables.publish(df, "published_facts_test", str(tmp_path / "pub"))
    assert first == again.count() == len(ROWS)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, df.collect()))


def test_registered_table_is_the_stored_one(spark, tmp_path):
    path = tmp_path / "gold"
    for rows in (ROWS, ROWS[:1]):  # the second time an older table has the name
        tables.write_table(spark.createDataFrame(rows, FACT_TRANSACTIONS), str(path))
        named = tables.register(spark, "registered_facts_test", str(path))
        assert sorted(map(repr, named.collect())) == sorted(map(repr, spark.createDataFrame(rows, FACT_TRANSACTIONS).collect()))
        assert all(str(path) in file for file in named.inputFiles())


def test_tables_and_exports_are_compressed(spark, tmp_path):
    df = spark.createDataFrame(ROWS, FACT_TRANSACTIONS).coalesce(1)
    tables.write_table(df, str(tmp_path / "t"))
    (file,) = (tmp_path / "t").glob("*.parquet")
    assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"
    tables.export_csv(df, str(tmp_path / "export"))
    assert list((tmp_path / "export").glob("*.csv.gz"))


def test_feeds_land_side_by_side(spark, tmp_path, monkeypatch):
    files = {}
    for rows, (name, feed) in enumerate(FEEDS.items(), 1):
        files[name] = f"landing/{feed.landing_folder}/dt=2023-01-01/batch-000.csv"
        lines = [",".join(feed.columns)] + [",".join("1" for _ in feed.columns)] * rows
        (tmp_path / files[name]).parent.mkdir(parents=True)
        (tmp_path / files[name]).write_text("\n".join(lines) + "\n")
    together, land_feed = Barrier(len(FEEDS), timeout=20), landing.land_feed

    def land_with_others(*args):
        together.wait()
        return land_feed(*args)

    monkeypatch.setattr(landing, "land_feed", land_with_others)
    landed = landing.land_feeds(spark, str(tmp_path), str(tmp_path / "bronze")).collect()
    assert sorted(map(tuple, landed)) == sorted((name, files[name], rows) for rows, name in enumerate(FEEDS, 1))
