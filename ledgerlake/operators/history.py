"""What each arrival day adds to or changes in the entity dimension, for all days at once.

A version belongs to the dimension from the day on which both its level row and
its user's registration have arrived. On that day it is inserted, and the version
before it, if older, gets a new end. So the whole history has at most two rows
for each version.

To find the neighbours that a version had on its day, later arrivals must be
passed over. The arrival days of a user are numbered, and blocks of 1, 2, 4, ...
days are formed over them. The days up to any number are a few such blocks, and
within a block the neighbours in event time follow from running extremes. A
user with many versions thus costs n log n steps and no pairs of versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.coerce import utc_date
from ledgerlake.operators import scd
from ledgerlake.schemas import DIM_ENTITY
from ledgerlake.sources.daily import DAY

INSERT, UPDATE = "insert", "update"

# Rows of a block: questions about the days before a version's own or up to it, and the block's versions.
EARLIER, BY_NOW, MEMBER = 0, 1, 2


def arrived_versions(users: DataFrame, levels: DataFrame) -> DataFrame:
    """Versions with the day on which each became part of the dimension.

    ``users`` and ``levels`` are silver rows with their ``arrival_date``.
    """
    registered = users.select("user_id", F.col(DAY).alias("_registered"))
    known = levels.where(F.col("event_timestamp").isNotNull()).join(registered, "user_id")
    return known.select(
        F.col("user_id").alias("entity_id"),
        "event_timestamp",
        F.greatest(DAY, "_registered").alias(DAY),
        "jurisdiction",
        F.col("level").alias("user_level"),
    )


def _blocks(n: Column, number_of, kind: int) -> Column:
    """One block for each binary digit of ``n`` to which ``number_of`` gives an even number."""
    digits = F.sequence(F.lit(0), F.length(F.bin(n)) - 1)
    blocks = F.transform(digits, lambda power: F.struct(power.alias("power"), number_of(power).alias("number"), F.lit(kind).alias("kind")))
    return F.filter(blocks, lambda block: block["number"] % 2 == 0)


def _block_number(n: Column, power: Column) -> Column:
    return F.call_function("shiftright", n, power)


def _first_days(n: Column, kind: int) -> Column:
    """Days 0 to n - 1 as blocks: for each 1 among the binary digits of n, the one before the digit's own."""
    return _blocks(n, lambda power: _block_number(n, power) - 1, kind)


def with_neighbours(versions: DataFrame) -> DataFrame:
    """Each ``version`` with its neighbours on the day it arrived.

    ``previous`` and ``next_timestamp`` are the versions around it that had
    arrived by that day; ``replaced_timestamp`` is the next one among those that
    arrived earlier, to which the previous version ended until then. All steps
    need a user's rows together, so one shuffle serves them.
    """
    user = Window.partitionBy("entity_id")
    numbered = versions.withColumn("_n", F.dense_rank().over(user.orderBy(DAY)) - 1).withColumn("_days", F.max("_n").over(user) + 1)
    n = F.col("_n")
    members = _blocks(F.col("_days"), lambda power: _block_number(n, power), MEMBER)
    version = F.struct("event_timestamp", DAY, "jurisdiction", "user_level").alias("version")
    rows = numbered.select("entity_id", version, F.explode(F.concat(members, _first_days(n + 1, BY_NOW), _first_days(n, EARLIER))).alias("_block"))
    rows = rows.select("*", F.col("version.event_timestamp").alias("_at"), F.col("_block.kind").alias("_kind"))
    member = F.col("_kind") == MEMBER
    rows = rows.withColumn("_member", F.when(member, F.col("version")))

    # Questions come before the version of the same time, so that no version is its own neighbour.
    block = Window.partitionBy("entity_id", "_block.power", "_block.number")
    upwards = block.orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    downwards = block.orderBy(F.desc("_at"), "_kind").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_lower", F.max("_member").over(upwards)).withColumn("_upper", F.min("_member.event_timestamp").over(downwards))
    return rows.groupBy("entity_id", "_at").agg(
        F.max("version").alias("version"),
        F.max(F.when(F.col("_kind") == BY_NOW, F.col("_lower"))).alias("previous"),
        F.min(F.when(F.col("_kind") == BY_NOW, F.col("_upper"))).alias("next_timestamp"),
        F.min(F.when(F.col("_kind") == EARLIER, F.col("_upper"))).alias("replaced_timestamp"),
    ).drop("_at")


def dimension_changes(users: DataFrame, levels: DataFrame, end_rule: str = scd.NEXT_START) -> DataFrame:
    """One row for each version that an arrival day inserts, or updates with another end.

    The rows up to a day, taken together with ``dimension_on``, are the
    dimension of all rows that had arrived by that day.
    """
    def change(kind: str, version: str, end: Column, is_current: Column) -> Column:
        return F.struct(F.lit(kind).alias("change_type"), F.col(version).alias("version"), end.alias("end_date"), is_current.alias("is_current"))

    day, following, replaced = F.col(f"version.{DAY}"), F.col("next_timestamp"), F.col("replaced_timestamp")
    end = scd.end_date(F.col("version.event_timestamp"), end_rule)
    updates = (F.col(f"previous.{DAY}") < day) & (replaced.isNull() | (scd.end_date(replaced, end_rule) != end))
    inserted = change(INSERT, "version", scd.end_date(following, end_rule), following.isNull())
    updated = F.when(updates, change(UPDATE, "previous", end, F.lit(False)))
    found = with_neighbours(arrived_versions(users, levels))
    changes = found.select("entity_id", day.alias(DAY), F.explode(F.array_compact(F.array(inserted, updated))).alias("_change"))
    return changes.select(DAY, "entity_id", "_change.*").select(DAY, "change_type", "entity_id", "version.jurisdiction", "version.user_level", "version.event_timestamp", "end_date", "is_current").withColumns(
        {"entity_type": F.lit(scd.ENTITY_TYPE), "start_date": utc_date("event_timestamp")}
    ).select(DAY, "change_type", *DIM_ENTITY.fieldNames())


def dimension_on(changes: DataFrame, day=None) -> DataFrame:
    """The dimension as of the end of an arrival day (the last one by default): the latest row of each version."""
    if day is not None:
        changes = changes.where(F.col(DAY) <= F.lit(day))
    keys = ("entity_id", "event_timestamp")
    rest = [c for c in DIM_ENTITY.fieldNames() if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max(F.struct(DAY, *rest)).alias("_latest"))
    return latest.select(*keys, *[f"_latest.{c}" for c in rest]).select(*DIM_ENTITY.fieldNames())
