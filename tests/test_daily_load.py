"""Tables stored by arrival day: loads, repeated and stopped runs, and retractions equal rebuilds."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlake.jobs import daily_load, retract
from ledgerlake.jobs.daily_load import TABLES, DayStore, load_days
from ledgerlake.plans.model import Ledger
from ledgerlake.schemas import FEEDS
from ledgerlake.sources.landed import arrival_date
from tests.handmade import write_tables

# Made-up rows: keys that come again with other values, a late registration, and level events out of order.
ROWS = {
    "user_id": [("2023-01-01", "a"), ("2023-01-02", "a"), ("2023-01-03", "b"), ("2023-01-02", "c"), ("2023-01-04", "c")],
    "user_level": [
        ("2023-01-01", "a", "mx", "1", "2022-12-01 00:00:00"), ("2023-01-01", "b", "mx", "1", "2022-12-05 00:00:00"),
        ("2023-01-02", "a", "mx", "2", "2022-12-20 00:00:00"), ("2023-01-03", "a", "mx", "3", "2022-12-20 00:00:00"),
        ("2023-01-02", "c", "ar", "1", "2022-12-07 00:00:00"), ("2023-01-04", "a", "mx", "2", "2022-12-10 00:00:00"),
    ],
    "deposit": [
        ("2023-01-01", "1", "2023-01-01 09:00:00", "a", "10", "btc", "pending"), ("2023-01-02", "2", "2023-01-02 09:00:00", "a", "20", "btc", "pending"),
        ("2023-01-02", "1", "2023-01-01 09:00:00", "a", "10", "btc", "complete"), ("2023-01-03", "2", "2023-01-02 09:00:00", "a", "20", "btc", "complete"),
        ("2023-01-02", "3", "2023-01-02 10:00:00", "b", "5", "usd", "failed"), ("2023-01-04", "3", "2023-01-02 10:00:00", "b", "5", "eth", "failed"),
        ("2023-01-02", "x", None, "b", "7", "usd", "failed"), ("2023-01-04", None, None, "b", "8", "usd", "failed"), ("2023-01-02", "4", None, None, None, None, None),
    ],
    "withdrawals": [("2023-01-02", "1", "2023-01-02 09:00:00", "a", "3", "app", "btc", "complete")],
    "event": [("2023-01-01", "1", "2023-01-01 00:00:00", "a", "login"), ("2023-01-04", "1", "2023-01-01 00:00:00", "a", "login")],
}
DAYS = ["2023-01-01", "2023-01-02", "2023-01-03", "2023-01-04"]


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    folder = write_tables(spark, str(tmp_path_factory.mktemp("landed")), ROWS)
    ledger = Ledger.from_tables(spark, folder)
    return {name: ledger.landed(name).cache() for name in FEEDS}


def on(landed, condition):
    return {name: rows.where(condition) for name, rows in landed.items()}


def contents(table_of) -> dict[str, Counter]:
    return {name: Counter(map(tuple, table_of(name).collect())) for name in TABLES}


def rebuilt(spark, landed) -> dict[str, Counter]:
    """All tables derived at once from landed rows."""
    ledger = Ledger(spark, landed.__getitem__)
    silver = {feed.silver_table: feed.name for feed in FEEDS.values()}

    def table_of(name):
        return ledger.silver(silver[name]) if name in silver else ledger.dim_entity() if name == "dim_entity" else ledger.fact_transactions

    return contents(table_of)


def test_days_in_one_load_or_many_give_the_same_tables(spark, landed, tmp_path, monkeypatch):
    at_once, by_day = DayStore(spark, f"{tmp_path}/once"), DayStore(spark, f"{tmp_path}/daily")
    ledger = Counter(load_days(at_once, landed).collect())
    load_days(by_day, on(landed, arrival_date() <= F.lit(DAYS[1])))
    middle = contents(by_day.table)
    assert middle == rebuilt(spark, on(landed, arrival_date() <= F.lit(DAYS[1]))) == contents(lambda name: at_once.table(name, DAYS[1]))

    rest = on(landed, arrival_date() > F.lit(DAYS[1]))
    with monkeypatch.context() as stopped:
        stopped.setattr(daily_load, "dimension_changes", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load_days(by_day, rest)
    log = load_days(by_day, rest)
    last = contents(by_day.table)
    assert last == rebuilt(spark, landed) == contents(at_once.table)
    assert Counter(log.collect()) == ledger and len(ledger) == len(DAYS) * len(TABLES)
    for name in TABLES:
        own = [row for row in ledger if row["table_name"] == name]
        assert max(own)["row_count"] == last[name].total() == sum(row["rows_inserted"] for row in own)
        assert name == "dim_entity" or not any(row["rows_updated"] for row in own)

    assert Counter(load_days(by_day, landed).collect()) == ledger  # nothing is pending
    with pytest.raises(ValueError, match="arrived before"):
        older = spark.createDataFrame([("landing/user_id/dt=2022-12-31/a.csv", 2, "z")], "src_file string, line_no long, user_id string")
        load_days(by_day, {"user_id": older})


def test_retraction_equals_a_load_without_the_day(spark, landed, tmp_path, monkeypatch):
    day = dt.date.fromisoformat(DAYS[1])
    store, anew = DayStore(spark, f"{tmp_path}/store"), DayStore(spark, f"{tmp_path}/anew")
    load_days(store, landed)
    before = contents(store.table)
    with monkeypatch.context() as stopped:
        stopped.setattr(retract, "keep_rows", stop_after(retract.keep_rows, 4))
        with pytest.raises(ZeroDivisionError):
            retract.retract_day(store, day)
    report = {row["table_name"]: tuple(row)[1:] for row in retract.retract_day(store, day).collect()}
    log = load_days(anew, on(landed, arrival_date() != F.lit(day)))
    after = contents(anew.table)
    assert contents(store.table) == after and Counter(store.ledger().collect()) == Counter(log.collect())
    for name in TABLES:
        removed = before[name].total() - after[name].total()
        assert report[name] == (before[name].total(), removed, (before[name] - after[name]).total() - removed, after[name].total())
    assert not any(rows.where(F.col("arrival_date") == F.lit(day)).count() for rows in map(store.bronze, FEEDS.values()))


def stop_after(work, calls: int):
    """``work``, which fails after so many calls."""
    made = []

    def once_more(*args):
        made.append(1)
        if len(made) > calls:
            raise ZeroDivisionError
        return work(*args)

    return once_more
