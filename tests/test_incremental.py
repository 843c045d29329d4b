"""The watermark replay equals loading the batches one after another.

The sequential reference runs the daily rule batch by batch in plain
Python over rows coerced by the reference SQL, so it shares no code with
the Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from ledgerlake import queries
from ledgerlake.jobs import incremental
from ledgerlake.plans import oracle
from ledgerlake.schemas import FEEDS
from tests.compare import duckdb_rows

COERCED = {
    "deposit": ("silver_deposit_coerced", ("id",)),
    "withdrawals": ("silver_withdrawals_coerced", ("id",)),
    "event": ("silver_event_coerced", ("id",)),
    "user_level": ("silver_user_level_coerced", ("user_id", "event_timestamp")),
}


def sequential_load(rows: list[dict], keys, lookback=dt.timedelta(0)):
    """Run the daily rule batch by batch; returns the stored rows and the final mark."""
    batches: dict[str, list[dict]] = {}
    for r in rows:
        batches.setdefault(r["src_file"].split("dt=")[1][:10], []).append(r)
    stored, stored_keys, mark = [], set(), None
    for day in sorted(batches):
        batch = sorted(batches[day], key=lambda r: (r["src_file"], r["line_no"]))
        if mark is None:
            cand = batch
        else:
            cand = [r for r in batch if r["event_timestamp"] is not None and r["event_timestamp"] > mark - lookback]
        seen, appended = set(), []
        for r in cand:
            k = tuple(r[c] for c in keys)
            if k in seen or k in stored_keys:
                continue
            seen.add(k)
            appended.append(r)
        stored += appended
        stored_keys |= seen
        times = [r["event_timestamp"] for r in appended if r["event_timestamp"] is not None]
        if times:
            mark = max([mark, *times]) if mark is not None else max(times)
    return stored, mark


def _coerced_rows(tables_dir: str, feed: str) -> list[dict]:
    prelude = oracle.statement("silver_deposit").rsplit("SELECT * FROM silver_deposit", 1)[0]
    cols, rows = duckdb_rows(tables_dir, prelude + f" SELECT * FROM {COERCED[feed][0]}")
    return [dict(zip(cols, r)) for r in rows]


def _key(r, keys):
    return tuple(r[k] for k in keys)


@pytest.mark.parametrize("lookback_days", [0, 2])
def test_deposit_replay_matches_sequential_load(spark, small_tables, lookback_days):
    lookback = dt.timedelta(days=lookback_days)
    expected, _ = sequential_load(_coerced_rows(small_tables, "deposit"), ("id",), lookback)
    fn = queries.incremental_load if lookback_days == 0 else queries.incremental_load_lookback
    got = fn(spark, small_tables).collect()
    cols = FEEDS["deposit"].columns

    def norm(rows):
        return sorted(
            (tuple(("nan" if isinstance(v, float) and math.isnan(v) else v) for v in (r[c] for c in cols)) for r in rows),
            key=repr,
        )

    assert norm(got) == norm(expected)


def test_watermarks_match_sequential_load(spark, small_tables):
    got = {r["dataset"]: r["watermark"] for r in queries.watermark_advance(spark, small_tables).collect()}
    for feed, (_, keys) in COERCED.items():
        _, mark = sequential_load(_coerced_rows(small_tables, feed), keys)
        assert got[feed] == mark, feed


def test_lookback_load_contains_plain_load(spark, small_tables):
    plain = {r["id"] for r in queries.incremental_load(spark, small_tables).collect()}
    wide = {r["id"] for r in queries.incremental_load_lookback(spark, small_tables).collect()}
    assert plain <= wide


def test_missed_rows_are_silver_minus_loaded(spark, small_tables):
    silver = {r["id"] for r in queries.silver_deposit(spark, small_tables).collect()}
    loaded = {r["id"] for r in queries.incremental_load(spark, small_tables).collect()}
    missed = [r["id"] for r in queries.late_rows_missed_by_watermark(spark, small_tables).collect()]
    assert len(missed) == len(set(missed))
    assert set(missed) == silver - loaded


def test_daily_job_matches_replay(spark, small_tables, tmp_path):
    """Run the operational daily job for the first batches and compare with the replay."""
    feed = FEEDS["deposit"]
    rows = incremental.coerced_batches(queries.ledger(spark, small_tables).landed("deposit"), feed)
    days = sorted(r[0] for r in rows.select(incremental.BATCH).distinct().collect())[:12]
    table, marks = str(tmp_path / "silver"), str(tmp_path / "watermark")
    for day in days:
        batch = rows.where(rows[incremental.BATCH] == day)
        incremental.load_batch(spark, batch, feed, table, marks)
    first_days = rows.where(rows[incremental.BATCH].isin(days))
    replayed = incremental.replay(spark, first_days, feed.keys).appended.select(*feed.columns)
    stored = spark.read.parquet(table)
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, replayed.collect()))
