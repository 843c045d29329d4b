"""Load newly arrived days into bronze, silver and gold tables that keep each row's arrival day.

The first landed row of a key stays its row for good, since later days can only
bring later rows. Silver and fact rows are therefore written once, with the day
they came with. The entity dimension is stored as what each day inserted or
updated (``operators.history``). One run takes all pending days, and writes the
same rows for each as a run of its own would.

The ledger of loads is written last. Days in it are done and are skipped. What a
stopped load has left has no effect: a load is named by the last day before it, so
the next one replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators import clean, facts, history
from ledgerlake.operators.history import dimension_changes, dimension_on
from ledgerlake.schemas import DIM_ENTITY, FACT_TRANSACTIONS, FEEDS, Feed
from ledgerlake.sources.daily import DAY, LOAD, days_of, read_loads, write_load
from ledgerlake.sources.landed import arrival_date, landed_schema

TABLES = (*(feed.silver_table for feed in FEEDS.values()), "fact_transactions", "dim_entity")
CHANGES = T.StructType([T.StructField("change_type", T.StringType()), *DIM_ENTITY.fields])
LEDGER = T.StructType(
    [T.StructField("table_name", T.StringType())] + [T.StructField(c, T.LongType()) for c in ("rows_inserted", "rows_updated", "row_count")]
)


class DayStore:
    """The tables under one folder, each with the arrival day and the load of its rows."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def path(self, name: str) -> str:
        layer = "bronze" if name.startswith("bronze_") else "silver" if name.startswith("silver_") else "gold"
        return f"{self.folder}/{layer}/{name}"

    def bronze(self, feed: Feed) -> DataFrame:
        return read_loads(self.spark, self.path(feed.bronze_table), landed_schema(feed))

    def silver(self, feed: Feed) -> DataFrame:
        return read_loads(self.spark, self.path(feed.silver_table), feed.schema)

    def facts(self) -> DataFrame:
        return read_loads(self.spark, self.path("fact_transactions"), FACT_TRANSACTIONS)

    def changes(self) -> DataFrame:
        return read_loads(self.spark, self.path("dim_entity"), CHANGES)

    def ledger_loads(self) -> DataFrame:
        return read_loads(self.spark, self.path("load_ledger"), LEDGER)

    def ledger(self) -> DataFrame:
        return self.ledger_loads().select(DAY, *LEDGER.fieldNames())

    def table(self, name: str, day=None) -> DataFrame:
        """A silver or gold table as of the end of an arrival day, by default the last."""
        if name == "dim_entity":
            return dimension_on(self.changes(), day)
        feed = next((feed for feed in FEEDS.values() if feed.silver_table == name), None)
        rows = self.facts() if feed is None else self.silver(feed)
        return (rows if day is None else rows.where(F.col(DAY) <= F.lit(day))).drop(DAY, LOAD)


def facts_by_day(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Fact rows of silver rows, with the arrival day of each."""
    parts = []
    for silver, kind in ((deposits, facts.DEPOSIT), (withdrawals, facts.WITHDRAWAL)):
        parts.append(silver.select(
            F.col("id").alias("transaction_id"), F.col("event_timestamp").alias("transaction_timestamp"), F.col("user_id").alias("entity_id"),
            "amount", "tx_status", F.lit(kind).alias("transaction_type"), DAY,
        ))
    return parts[0].unionByName(parts[1])


def first_rows(landed: DataFrame, feed: Feed, wanted: DataFrame | None = None) -> DataFrame:
    """The first landed row per key (of those in ``wanted``, if given), coerced, with its arrival day."""
    return clean.first_landed(landed, feed, wanted).select(*feed.columns, arrival_date().alias(DAY))


def load_days(store: DayStore, landed: dict[str, DataFrame]) -> DataFrame:
    """Load the days of ``landed`` (feed name to landed rows) that have not been loaded; returns the ledger.

    A new day needs only its own landed rows. Days must come in order: one that
    lies before a loaded day is refused, because that day's rows may have taken
    the place of its own.
    """
    done = days_of(store.ledger())
    load = f"after-{done[-1]}" if done else "first"
    bronze = {}
    for name, rows in landed.items():
        feed = FEEDS[name]
        write_load(rows.withColumn(DAY, arrival_date()).where(~F.col(DAY).isin(done)), store.path(feed.bronze_table), load)
        bronze[name] = store.bronze(feed).where(F.col(LOAD) == load)
    new = days_of(*bronze.values())
    if not new:
        return store.ledger()
    if done and new[0] < done[-1]:
        raise ValueError(f"{new[0]} arrived before {done[-1]}, which is loaded already")
    earlier, pending = F.col(DAY) < F.lit(new[0]), F.col(DAY).isin(new)

    for name, rows in bronze.items():
        feed = FEEDS[name]
        first = first_rows(rows, feed)
        if done:
            stored = store.silver(feed).where(earlier).select(*feed.keys)
            first = first.join(stored, clean.same_key(first, stored, feed.keys), "left_anti")
        write_load(first, store.path(feed.silver_table), load)

    silver = {name: store.silver(feed).where(pending) for name, feed in FEEDS.items()}
    write_load(facts_by_day(silver["deposit"], silver["withdrawals"]), store.path("fact_transactions"), load)

    users, levels = (store.silver(FEEDS[name]).where(earlier | pending) for name in ("user_id", "user_level"))
    if done:
        # Changes of other users were written when they happened.
        touched = silver["user_id"].select("user_id").union(silver["user_level"].select("user_id")).distinct()
        users, levels = users.join(touched, "user_id", "left_semi"), levels.join(touched, "user_id", "left_semi")
    write_load(dimension_changes(users, levels).where(pending), store.path("dim_entity"), load)

    write_load(ledger_rows(store, new), store.path("load_ledger"), load)
    return store.ledger()


def table_counts(store: DayStore) -> DataFrame:
    """Rows of every silver and gold table after the last loaded day."""
    return store.ledger().groupBy("table_name").agg(F.max_by("row_count", DAY).alias("row_count"))


def ledger_rows(store: DayStore, days: list) -> DataFrame:
    """What each of ``days`` inserted and updated in every table, and the rows after it.

    ``days`` follow those in the ledger, or begin with the first day of all.
    """
    spark = store.spark
    inserted, updated = F.lit(1).alias("inserted"), F.lit(0).alias("updated")
    is_update = F.col("change_type") == history.UPDATE
    rows = store.changes().select(DAY, F.lit("dim_entity").alias("table_name"), (~is_update).cast("int").alias("inserted"), is_update.cast("int").alias("updated"))
    rows = rows.union(store.facts().select(DAY, F.lit("fact_transactions"), inserted, updated))
    for feed in FEEDS.values():
        rows = rows.union(store.silver(feed).select(DAY, F.lit(feed.silver_table), inserted, updated))
    grid = spark.createDataFrame([(day, name) for day in days for name in TABLES], f"{DAY} date, table_name string")
    counts = rows.where(F.col(DAY).isin(days)).groupBy(DAY, "table_name").agg(F.sum("inserted").alias("inserted"), F.sum("updated").alias("updated"))
    before = store.ledger().where(F.col(DAY) < F.lit(days[0])).groupBy("table_name").agg(F.sum("rows_inserted").alias("before"))
    so_far = Window.partitionBy("table_name").orderBy(DAY)
    zero = F.lit(0)
    return grid.join(counts, [DAY, "table_name"], "left").join(before, "table_name", "left").select(
        DAY, "table_name",
        F.coalesce("inserted", zero).cast("long").alias("rows_inserted"),
        F.coalesce("updated", zero).cast("long").alias("rows_updated"),
        (F.coalesce("before", zero) + F.sum(F.coalesce("inserted", zero)).over(so_far)).cast("long").alias("row_count"),
    )
