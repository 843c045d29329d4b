"""Batches that bring nothing new, and batches that run again after a stop."""

from __future__ import annotations

import datetime as dt

from ledgerlake.jobs import dimension, incremental
from ledgerlake.jobs.keyed import append_winners, read_keyed
from ledgerlake.operators import clean
from ledgerlake.schemas import FEEDS, INGEST_ORDER
from ledgerlake.sources import tables

DEPOSIT = FEEDS["deposit"]


def deposits(spark, rows):
    """Made-up deposits from (arrival day, line, id, time)."""
    landed = [
        (f"landing/deposit/dt={day}/batch-000.csv", line, key, time, "u1", "5.0", "mxn", "complete") for day, line, key, time in rows
    ]
    frame = spark.createDataFrame(landed, "src_file string, line_no bigint, id string, event_timestamp string, user_id string, amount string, currency string, tx_status string")
    return clean.conform_to_schema(frame.select(*INGEST_ORDER, *DEPOSIT.columns), DEPOSIT.schema)


def test_batch_of_repeats_and_retry(spark, tmp_path):
    path = str(tmp_path / "silver")
    first = deposits(spark, [("2023-01-01", 2, "1", "2023-01-01 10:00:00"), ("2023-01-01", 3, "2", "2023-01-01 11:00:00")])
    repeats = deposits(spark, [("2023-01-02", 2, "1", "2023-01-01 10:00:00")])
    for _ in range(2):
        assert append_winners(spark, first, DEPOSIT.keys, path, 0).count() == 2
        assert append_winners(spark, repeats, DEPOSIT.keys, path, 1).count() == 0
    assert read_keyed(spark, path, DEPOSIT.keys, DEPOSIT.columns).count() == 2


def test_retried_dimension_batch_starts_from_the_batch_before(spark, tmp_path):
    store = str(tmp_path / "dimension")
    users = spark.createDataFrame([("landing/user/dt=2023-01-01/batch-000.csv", 2, "u1")], "src_file string, line_no bigint, user_id string")
    levels = spark.createDataFrame(
        [("landing/level/dt=2023-01-01/batch-000.csv", 2, "u1", "mx", "1", "2023-01-01 10:00:00")],
        "src_file string, line_no bigint, user_id string, jurisdiction string, level string, event_timestamp string",
    )
    for _ in range(2):  # the second run stands for a retry after the commit
        dimension.write_state(dimension.merge_batch(dimension.state_before(spark, store, 5), users, levels), store, 5)
        tables.write_table(spark.createDataFrame([(5,)], "day bigint"), f"{store}/{dimension.COMMIT_LOG}", mode="append")
    assert dimension.read_state(spark, store, 5).dim.count() == 1


def test_mark_moves_when_a_stopped_load_runs_again(spark, tmp_path):
    table, marks = str(tmp_path / "table"), str(tmp_path / "marks")
    batch = deposits(spark, [("2023-01-01", 2, "1", "2023-01-01 10:00:00")])
    assert incremental.load_batch(spark, batch, DEPOSIT, table, str(tmp_path / "lost")) == 1  # the mark of this run is lost
    assert incremental.load_batch(spark, batch, DEPOSIT, table, marks) == 0
    assert incremental.read_watermark(spark, marks, "deposit") == dt.datetime(2023, 1, 1, 10)


def test_replay_settles_after_many_rounds(spark):
    # Each day's only candidate depends on the mark of the day before.
    start = dt.date(2023, 1, 1)
    rows = []
    for day in range(70):
        arrival = start + dt.timedelta(days=day)
        rows.append((str(arrival), 2, str(day), f"{start + dt.timedelta(days=day + (1 if day % 2 else -1) * 2)} 10:00:00"))
    batches = deposits(spark, rows).withColumn(incremental.BATCH, incremental.arrival_date("src_file"))
    mark, expected = None, 0
    for *_, time in rows:
        if mark is None or time > mark:
            mark, expected = time, expected + 1
    assert incremental.replay(spark, batches, DEPOSIT.keys).appended.count() == expected
