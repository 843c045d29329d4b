"""The entity dimension and the business questions on small hand-written tables."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake import queries
from ledgerlake.operators.scd import OPEN_END
from tests.handmade import ledger_tables

D = dt.date
T = dt.datetime
DAY = D(2020, 1, 2)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return ledger_tables(spark, str(tmp_path_factory.mktemp("handmade")))


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][0]


def test_dimension_per_user(spark, tables):
    dim = {(r.entity_id, r.event_timestamp): r for r in queries.dim_entity_scd2(spark, tables).collect()}
    assert set(e for e, _ in dim) == {"a", "b"}
    ends = {k: r.end_date for k, r in dim.items()}
    assert ends[("a", T(2020, 1, 1, 8))] == D(2020, 1, 1)
    assert ends[("a", T(2020, 1, 1, 12))] == D(2020, 1, 5)
    assert ends[("a", T(2020, 1, 5))] == D(2020, 1, 9)
    assert ends[("a", T(2020, 1, 9))] == OPEN_END
    assert ends[("b", T(2020, 1, 3))] == OPEN_END
    assert sorted(k for k, r in dim.items() if r.is_current) == [("a", T(2020, 1, 9)), ("b", T(2020, 1, 3))]


def test_dimension_per_jurisdiction(spark, tables):
    dim = {(r.entity_id, r.event_timestamp): r for r in queries.dim_entity_scd2_by_jurisdiction(spark, tables).collect()}
    ends = {k: r.end_date for k, r in dim.items()}
    assert ends[("a", T(2020, 1, 1, 8))] == D(2020, 1, 1)
    assert ends[("a", T(2020, 1, 1, 12))] == D(2020, 1, 9)
    assert ends[("a", T(2020, 1, 5))] == OPEN_END
    assert sum(r.is_current for r in dim.values()) == 3
    repaired = {(r.entity_id, r.event_timestamp): r.is_current for r in queries.scd2_repair_current(spark, tables).collect()}
    assert sorted(k for k, v in repaired.items() if v) == [("a", T(2020, 1, 9)), ("b", T(2020, 1, 3))]


def test_fill_defaults_adds_unversioned_users(spark, tables):
    rows = {r.entity_id: r for r in queries.dimension_fill_defaults(spark, tables).collect() if r.entity_id == "c"}
    c = rows["c"]
    assert (c.entity_type, c.jurisdiction, c.user_level, c.is_current) == ("unknown", "unknown", 0, False)
    assert (c.start_date, c.end_date, c.event_timestamp) == (D(1970, 1, 1), OPEN_END, T(1970, 1, 1))


def test_day_questions(spark, tables):
    assert _one(queries.active_users_on_day(spark, tables, day=DAY)) == 3
    assert _one(queries.currencies_deposited_on_day(spark, tables, day=DAY)) == 2
    assert _one(queries.currencies_withdrawn_on_day(spark, tables, day=DAY)) == 1
    assert _one(queries.total_deposited_on_day(spark, tables, day=DAY, currency="mxn")) == 20.0
    assert _one(queries.total_deposited_on_day(spark, tables, day=DAY, currency="btc")) is None
    assert [r.user_id for r in queries.users_without_deposit(spark, tables).collect()] == ["c"]


def test_level_questions(spark, tables):
    assert _one(queries.avg_deposit_by_level(spark, tables)) == pytest.approx(30.0)
    assert _one(queries.avg_deposit_point_in_time(spark, tables)) == pytest.approx(20.0)


def test_frequent_depositors(spark, tables):
    assert queries.frequent_depositors_on_day(spark, tables, day=DAY, n=1).collect() == []
    got = [r.entity_id for r in queries.frequent_depositors_to_date(spark, tables, day=DAY, n=1).collect()]
    assert got == ["a"]


def test_logins(spark, tables):
    count = queries.login_count_between(spark, tables, user="u", start="2020-01-10 00:00:00", end="2020-01-20 00:00:00")
    assert _one(count) == 2
    last = queries.last_login(spark, tables, user="u").collect()[0]
    assert (last.user_id, last.last_login) == ("u", T(2020, 1, 21) - dt.timedelta(days=1))
    nobody = queries.last_login(spark, tables, user="v").collect()[0]
    assert (nobody.user_id, nobody.last_login) == (None, None)
    assert _one(queries.login_count_between(spark, tables, user="v", start="2020-01-01", end="2020-12-31")) == 0


def test_as_of(spark, tables):
    rows = {r.entity_id: r for r in queries.dim_entity_as_of(spark, tables, instant=T(2020, 1, 6)).collect()}
    assert (rows["a"].jurisdiction, rows["a"].user_level) == ("ar", 1)
    assert (rows["b"].jurisdiction, rows["b"].user_level) == ("mx", 2)
    early = {r.entity_id for r in queries.dim_entity_as_of(spark, tables, instant=T(2020, 1, 2)).collect()}
    assert early == {"a"}
