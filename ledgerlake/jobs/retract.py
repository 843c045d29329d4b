"""Take one arrival day's landing files back out of tables that keep each row's arrival day.

Where a row of that day was the first of its key, the key's next landed row takes
its place. These rows are added as a load of their own. Of the earlier loads,
only those that hold rows of the day are written again.

A retraction first writes down what it will change, then changes it. Every change
follows from these notes and replaces whole folders, so a retraction that was
stopped carries on from its notes and ends with the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.jobs.daily_load import DayStore, facts_by_day, first_rows, ledger_rows
from ledgerlake.operators.clean import same_key
from ledgerlake.operators.history import dimension_changes, dimension_on
from ledgerlake.schemas import DIM_ENTITY_KEY, FACT_KEY, FEEDS
from ledgerlake.sources import tables
from ledgerlake.sources.daily import DAY, LOAD, days_of, keep_rows, write_load


class Notes:
    """The tables in which one retraction writes down its changes."""

    def __init__(self, store: DayStore, day: dt.date):
        self.spark, self.number = store.spark, 0
        self.root = f"{store.folder}/retractions/{day}"
        while self.has("done"):  # a finished retraction of the same day stays on record
            self.number += 1
        self.load = f"retracted-{day}-{self.number}"

    def path(self, name: str) -> str:
        return f"{self.root}/{self.number}/{name}"

    def has(self, name: str) -> bool:
        return tables.table_exists(self.spark, self.path(name))

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        tables.write_table(rows, self.path(name))
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.path(name))


def _difference(name: str, keys, before: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """A report row: ``old`` rows of the table ``before`` give way to ``new`` ones."""
    columns = [c for c in old.columns if c not in (DAY, LOAD)]
    old, new = old.select(F.struct(*columns).alias("old"), *keys), new.select(F.struct(*columns).alias("new"), *keys)
    pairs = old.join(new, same_key(old, new, keys), "left")
    gone, none = F.col("new").isNull(), F.lit(0)
    counted = pairs.select(none.alias("before"), gone.cast("int").alias("removed"), (~gone & ~F.col("old").eqNullSafe(F.col("new"))).cast("int").alias("changed"))
    total = [F.coalesce(F.sum(c), none).cast("long").alias(f"rows_{c}") for c in counted.columns]
    counts = before.select(F.lit(1), none, none).union(counted).toDF("before", "removed", "changed").agg(*total)
    return counts.select(F.lit(name).alias("table_name"), "*", (F.col("rows_before") - F.col("rows_removed")).alias("rows_after"))


def plan_retraction(store: DayStore, day: dt.date, notes: Notes) -> None:
    """Write down the rows that go, those that take their place, and the report. Changes no table."""
    that_day: Column = F.col(DAY) == F.lit(day)
    reports, old, new, after = [], {}, {}, {}
    for name, feed in FEEDS.items():
        silver = store.silver(feed)
        old[name] = notes.write(f"old/{name}", silver.where(that_day).drop(LOAD))
        later, gone = store.bronze(feed).where(F.col(DAY) > F.lit(day)), old[name].select(*feed.keys)
        new[name] = notes.write(f"new/{name}", first_rows(later, feed, gone))
        after[name] = silver.where(~that_day).drop(LOAD).unionByName(new[name])
        reports.append(_difference(feed.silver_table, feed.keys, silver, old[name], new[name]))
    old_facts = facts_by_day(old["deposit"], old["withdrawals"])
    reports.append(_difference("fact_transactions", FACT_KEY, store.facts(), old_facts, facts_by_day(new["deposit"], new["withdrawals"])))

    users = notes.write("users", old["user_id"].select("user_id").union(old["user_level"].select("user_id")).distinct())
    rebuilt = dimension_changes(*(after[name].join(users, "user_id", "left_semi") for name in ("user_id", "user_level")))
    rebuilt = notes.write("new/dim_entity", rebuilt)
    replaced = store.changes().join(users, F.col("entity_id") == users["user_id"], "left_semi")
    reports.append(_difference("dim_entity", DIM_ENTITY_KEY, store.table("dim_entity"), dimension_on(replaced), dimension_on(rebuilt)))

    report = reports[0]
    for part in reports[1:]:
        report = report.union(part)
    notes.write("report", report)


def apply_retraction(store: DayStore, day: dt.date, notes: Notes) -> None:
    """Make the noted changes. What was noted is enough, so it may be stopped anywhere and run again."""
    other_day = F.col(DAY) != F.lit(day)
    new = {name: notes.read(f"new/{name}") for name in FEEDS}
    added = {feed.silver_table: new[name] for name, feed in FEEDS.items()}
    added["fact_transactions"] = facts_by_day(new["deposit"], new["withdrawals"])
    stored = {feed.silver_table: store.silver(feed) for feed in FEEDS.values()} | {"fact_transactions": store.facts()}
    for name, rows in stored.items():
        keep_rows(rows, rows.where(other_day), store.path(name))
        write_load(added[name], store.path(name), notes.load)

    # All rows of the users concerned are replaced, apart from those that an earlier run of this has added.
    changes, users = store.changes().where(F.col(LOAD) != notes.load), notes.read("users")
    keep_rows(changes, changes.join(users, changes["entity_id"] == users["user_id"], "left_anti"), store.path("dim_entity"))
    write_load(notes.read("new/dim_entity"), store.path("dim_entity"), notes.load)

    for feed in FEEDS.values():
        rows = store.bronze(feed)
        keep_rows(rows, rows.where(other_day), store.path(feed.bronze_table))
    left = days_of(*(store.bronze(feed) for feed in FEEDS.values()))
    write_load(notes.write("ledger", ledger_rows(store, left)), store.path("load_ledger"), notes.load)
    replaced = store.ledger_loads().where(F.col(LOAD) != notes.load)
    keep_rows(replaced, replaced.limit(0), store.path("load_ledger"))


def retract_day(store: DayStore, day: dt.date) -> DataFrame:
    """Remove everything that landed on ``day``; returns rows before, removed, changed and after for each table.

    Afterwards the tables equal those built without that day's files. A day
    without files, or one that was retracted before, changes nothing. A load that
    was stopped must be finished first.
    """
    if unfinished := set(days_of(*map(store.bronze, FEEDS.values()))) - set(days_of(store.ledger())):
        raise ValueError(f"the load of {min(unfinished)} has not been finished")
    notes = Notes(store, day)
    if not notes.has("report"):
        plan_retraction(store, day, notes)
    apply_retraction(store, day, notes)
    notes.write("done", store.spark.createDataFrame([(day,)], "day date"))
    return notes.read("report")
