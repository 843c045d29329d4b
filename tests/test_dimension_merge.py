"""Daily merges of the entity dimension equal a rebuild over the rows arrived so far."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake import queries
from ledgerlake.jobs import dimension
from ledgerlake.operators import scd
from ledgerlake.plans.model import Ledger
from ledgerlake.sources.landed import arrival_date


def _rows(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def _arrived_by(df, day):
    return df.where(arrival_date("src_file") <= F.lit(day))


def test_each_day_equals_rebuild_and_replay_changes_nothing(spark, small_tables, tmp_path):
    lg = queries.ledger(spark, small_tables)
    registry, levels = lg.landed("user_id"), lg.landed("user_level")
    days = sorted(
        {r[0] for r in levels.select(arrival_date("src_file")).distinct().collect()}
        | {r[0] for r in registry.select(arrival_date("src_file")).distinct().collect()}
    )[:8]
    store = str(tmp_path / "dim")
    for day in days:
        dim = dimension.run_daily_merges(spark, registry, levels, store, days=[day])
        arrived = Ledger(spark, {"user_id": _arrived_by(registry, day), "user_level": _arrived_by(levels, day)}.get)
        assert _rows(dim) == _rows(arrived.dim_entity()), day
    # Running the last day again is skipped by the commit log and changes nothing.
    again = dimension.run_daily_merges(spark, registry, levels, store, days=[days[-1]])
    assert _rows(again) == _rows(dim)


def test_merge_handles_late_event_and_late_registration(spark):
    # Made-up rows: user 'a' gets a late event inside its timeline; user 'b' registers after its level row.
    reg_schema = "src_file string, line_no bigint, user_id string"
    lvl_schema = "src_file string, line_no bigint, user_id string, jurisdiction string, level string, event_timestamp string"
    day1_reg = spark.createDataFrame([("landing/user_id/dt=2020-01-01/b.csv", 2, "a")], reg_schema)
    day1_lvl = spark.createDataFrame(
        [
            ("landing/user_level/dt=2020-01-01/b.csv", 2, "a", "mx", "1", "2020-01-01 08:00:00"),
            ("landing/user_level/dt=2020-01-01/b.csv", 3, "a", "mx", "2", "2020-01-09 00:00:00"),
            ("landing/user_level/dt=2020-01-01/b.csv", 4, "b", "mx", "2", "2020-01-03 00:00:00"),
        ],
        lvl_schema,
    )
    day2_reg = spark.createDataFrame([("landing/user_id/dt=2020-01-02/b.csv", 2, "b")], reg_schema)
    day2_lvl = spark.createDataFrame(
        [
            ("landing/user_level/dt=2020-01-02/b.csv", 2, "a", "ar", "1", "2020-01-05 00:00:00"),
            ("landing/user_level/dt=2020-01-02/b.csv", 3, "a", "mx", "3", "2020-01-01 08:00:00"),
        ],
        lvl_schema,
    )
    state = dimension.empty_state(spark)
    state = dimension.merge_batch(state, day1_reg, day1_lvl)
    state = dimension.merge_batch(state, day2_reg, day2_lvl)
    got = {(r.entity_id, r.event_timestamp): r for r in state.dim.collect()}
    assert len(got) == 4
    a1 = got[("a", dt.datetime(2020, 1, 1, 8))]
    assert a1.user_level == 1 and a1.end_date == dt.date(2020, 1, 5) and not a1.is_current
    assert got[("a", dt.datetime(2020, 1, 5))].end_date == dt.date(2020, 1, 9)
    assert got[("a", dt.datetime(2020, 1, 9))].is_current
    assert got[("b", dt.datetime(2020, 1, 3))].is_current
    # Replaying the second day changes nothing.
    again = dimension.merge_batch(state, day2_reg, day2_lvl)
    assert _rows(again.dim) == _rows(state.dim)


def test_day_before_rule(spark, small_tables):
    dim = queries.scd2_merge_day_before(spark, small_tables)
    closed = dim.where(~F.col("is_current")).collect()
    nxt = {(r.entity_id, r.event_timestamp): r for r in queries.scd2_merge(spark, small_tables).collect()}
    for r in closed:
        assert r.end_date == nxt[(r.entity_id, r.event_timestamp)].end_date - dt.timedelta(days=1)
    assert all(r.end_date == scd.OPEN_END for r in dim.where("is_current").collect())
