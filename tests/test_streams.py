"""Streams of landing files that are many and small, or that arrive out of order."""

from __future__ import annotations

import datetime as dt
import os

from ledgerlake.jobs.keyed import EPOCH
from ledgerlake.schemas import FEEDS
from ledgerlake.sources import tables
from ledgerlake.sources.landing import stream_landing
from ledgerlake.streaming import ingest


def land(base, feed, day, lines, landed_at):
    """Write a made-up landing file."""
    folder = base / "landing" / FEEDS[feed].landing_folder / f"dt={day}"
    folder.mkdir(parents=True)
    file = folder / "batch-000.csv"
    file.write_text("\n".join([",".join(FEEDS[feed].columns), *lines]) + "\n")
    os.utime(file, (landed_at, landed_at))


def batches(spark, path):
    return tables.read_table(spark, str(path)).select(EPOCH).distinct().count()


def test_many_small_files_make_one_batch(spark, tmp_path):
    for i in range(220):
        day = dt.date(2023, 1, 1) + dt.timedelta(days=i)
        land(tmp_path, "deposit", day, [f"{i},{day} 10:00:00,u1,5.0,mxn,complete"], 1_600_000_000 + i)
    silver = ingest.stream_silver(spark, str(tmp_path), "deposit", f"{tmp_path}/silver", f"{tmp_path}/checkpoint")
    assert silver.count() == 220
    assert batches(spark, tmp_path / "silver") == 1


def test_dimension_takes_the_earliest_row_whenever_it_lands(spark, tmp_path):
    land(tmp_path, "user_id", "2023-01-02", ['"u1"'], 1_600_000_000)
    land(tmp_path, "user_level", "2023-01-02", ["u1,mx,2,2023-01-01 10:00:00"], 1_600_000_000)
    land(tmp_path, "user_level", "2023-01-03", ["u1,mx,3,2023-01-03 10:00:00", "u2,mx,1,2023-01-03 10:00:00"], 1_600_000_100)
    land(tmp_path, "user_level", "2023-01-01", ["u1,br,1,2023-01-01 10:00:00"], 1_600_000_200)
    for _ in range(2):  # a second run finds nothing new
        dim = ingest.stream_dimension(spark, str(tmp_path), f"{tmp_path}/store", f"{tmp_path}/checkpoint", files_per_batch=1)
        rows = dim.orderBy("event_timestamp").select("entity_id", "jurisdiction", "user_level", "is_current").collect()
        assert [tuple(r) for r in rows] == [("u1", "br", 1, False), ("u1", "mx", 3, True)]
    assert batches(spark, tmp_path / "store" / "dim_entity") >= 1
    # Only the users of a micro-batch are written with it.
    assert tables.read_table(spark, f"{tmp_path}/store/silver_user_level").count() == 4


def test_last_logins_and_facts_of_many_files(spark, tmp_path):
    for i in range(210):
        day = dt.date(2023, 1, 1) + dt.timedelta(days=i)
        land(tmp_path, "event", day, [f"{i},{day} 10:00:00,u1,login"], 1_600_000_000 + i)
        land(tmp_path, "withdrawals", day, [f"{i % 209},{day} 10:00:00,u1,5.0,app,mxn,complete"], 1_600_000_000 + i)
    land(tmp_path, "deposit", "2023-01-01", ["1,2023-01-01 10:00:00,u1,5.0,mxn,complete"], 1_600_000_000)
    logins = ingest.stream_last_logins(spark, str(tmp_path), f"{tmp_path}/store", f"{tmp_path}/checkpoint")
    assert [tuple(r) for r in logins.collect()] == [("u1", dt.datetime(2023, 7, 29, 10))]
    assert batches(spark, tmp_path / "store" / "last_login_updates") == 1
    facts = ingest.stream_facts(spark, str(tmp_path), f"{tmp_path}/facts", f"{tmp_path}/checkpoints")
    assert facts.count() == 210
    assert batches(spark, tmp_path / "facts" / "silver_withdrawals") == 1


def test_many_files_are_listed_in_few_tasks(spark, tmp_path):
    for i in range(80):
        day = dt.date(2023, 1, 1) + dt.timedelta(days=i)
        land(tmp_path, "deposit", day, [f"{i},{day} 10:00:00,u1,5.0,mxn,complete"], 1_600_000_000 + i)
    context = spark.sparkContext
    context.setJobGroup("listing", "list landing files")
    stream_landing(spark, str(tmp_path), FEEDS["deposit"])
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup("listing") for stage in tracker.getJobInfo(job).stageIds]
    assert 0 < sum(tracker.getStageInfo(stage).numTasks for stage in stages) < 80
