"""Type-2 slowly changing entity dimension.

A version is one level event of a registered user. Versions are ordered by
event time within a timeline (a user, or a user and jurisdiction); a
version is valid from the date of its event to the date of the next
version's event, and the last version is current.

Plans: a semi join on ``user_id`` and a ``lead`` window partitioned by the
timeline key. Both need the rows clustered by user, so Spark shuffles the
level rows once and the window reuses that partitioning. A user has few level
events, however many transactions the account makes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.coerce import timestamp_literal, utc_date
from ledgerlake.schemas import DIM_ENTITY

# End date of a version that is still open.
OPEN_END = dt.date(9999, 12, 31)
ENTITY_TYPE = "human"

# Timelines: one per user, or one per user and jurisdiction.
PER_USER = ("entity_id",)
PER_USER_AND_JURISDICTION = ("entity_id", "jurisdiction")

# How a replaced version ends: on the date its successor starts, or the day before.
NEXT_START = "next_start"
DAY_BEFORE = "day_before"


def versions_of_registered_users(users: DataFrame, levels: DataFrame) -> DataFrame:
    """One candidate version per level row of a registered user with a known time."""
    registered = users.select("user_id")
    kept = levels.where(F.col("event_timestamp").isNotNull()).join(registered, "user_id", "left_semi")
    return kept.select(
        F.col("user_id").alias("entity_id"),
        F.lit(ENTITY_TYPE).alias("entity_type"),
        F.col("jurisdiction"),
        F.col("level").alias("user_level"),
        F.col("event_timestamp"),
    )


def end_date(next_ts: Column, end_rule: str = NEXT_START) -> Column:
    """End date of a version whose successor starts at ``next_ts`` (NULL: it is still open)."""
    if end_rule == NEXT_START:
        end = utc_date(next_ts)
    elif end_rule == DAY_BEFORE:
        end = F.date_sub(utc_date(next_ts), 1)
    else:
        raise ValueError(f"unknown end rule {end_rule!r}")
    return F.coalesce(end, F.lit(OPEN_END))


def close_versions(
    versions: DataFrame,
    timeline: Sequence[str] = PER_USER,
    end_rule: str = NEXT_START,
) -> DataFrame:
    """Validity dates and current flag for each version of each timeline."""
    following = Window.partitionBy(*timeline).orderBy("event_timestamp")
    with_next = versions.withColumn("_next_ts", F.lead("event_timestamp").over(following))
    return with_next.select(
        "entity_id",
        "entity_type",
        "jurisdiction",
        "user_level",
        "event_timestamp",
        utc_date("event_timestamp").alias("start_date"),
        end_date(F.col("_next_ts"), end_rule).alias("end_date"),
        F.col("_next_ts").isNull().alias("is_current"),
    )


def dim_entity(
    users: DataFrame,
    levels: DataFrame,
    timeline: Sequence[str] = PER_USER,
    end_rule: str = NEXT_START,
) -> DataFrame:
    """Rebuild the dimension from the silver registry and level tables."""
    return close_versions(versions_of_registered_users(users, levels), timeline, end_rule)


def fill_defaults(dim: DataFrame, users: DataFrame) -> DataFrame:
    """Give every registered user a row and replace NULLs with fixed defaults.

    Users without a version get one row with only ``entity_id`` set before the
    defaults are applied.
    """
    missing = users.select(F.col("user_id").alias("entity_id")).join(
        dim.select("entity_id"), "entity_id", "left_anti"
    )
    rows = dim.unionByName(missing, allowMissingColumns=True)
    defaults = {
        "entity_type": F.lit("unknown"),
        "jurisdiction": F.lit("unknown"),
        "user_level": F.lit(0),
        "event_timestamp": timestamp_literal(dt.datetime(1970, 1, 1)),
        "start_date": F.lit(dt.date(1970, 1, 1)),
        "end_date": F.lit(OPEN_END),
        "is_current": F.lit(False),
    }
    return rows.select(
        "entity_id",
        *[F.coalesce(F.col(c), v).alias(c) for c, v in defaults.items()],
    )


def repair_current(dim: DataFrame) -> DataFrame:
    """Mark as current exactly the versions with the latest event time of their entity."""
    latest = F.max("event_timestamp").over(Window.partitionBy("entity_id"))
    return dim.withColumn("is_current", F.coalesce(F.col("event_timestamp") == latest, F.lit(False))).select(
        *DIM_ENTITY.fieldNames()
    )


def as_of(dim: DataFrame, instant) -> DataFrame:
    """The version of every entity in effect at ``instant``.

    A grouped maximum over (event time, attributes): partial aggregation on
    the map side keeps a busy entity to one row per task before the shuffle.
    """
    at = timestamp_literal(instant)
    latest = F.max(F.struct("event_timestamp", "jurisdiction", "user_level")).alias("v")
    return (
        dim.where(F.col("event_timestamp") <= at)
        .groupBy("entity_id")
        .agg(latest)
        .select("entity_id", "v.jurisdiction", "v.user_level", "v.event_timestamp")
    )


def version_spans(dim: DataFrame) -> DataFrame:
    """Each version with the event time of its successor in the per-user timeline.

    Spans are half-open, ``[event_timestamp, next_timestamp)``, and cover the
    whole timeline from the first version on, so any instant falls in at
    most one span. Computed from event times, never from the cut dates.
    """
    w = Window.partitionBy("entity_id").orderBy("event_timestamp")
    spans = dim.select("entity_id", "jurisdiction", "user_level", "event_timestamp")
    return spans.withColumn("next_timestamp", F.lead("event_timestamp").over(w))


def hot_entities(rows: DataFrame, shares: int) -> DataFrame:
    """Entities that hold more than one part in ``shares`` of the rows, as (entity_id, salts).

    ``salts`` is how many such parts an entity fills. Fewer than ``shares``
    entities can qualify, whatever the number of rows.
    """
    total = max(rows.count(), 1)
    parts = F.ceil(F.count(F.lit(1)) * shares / F.lit(total)).alias("salts")
    return rows.groupBy("entity_id").agg(parts).where("salts > 1")


def at_time_of(facts: DataFrame, dim: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Attach to each fact the version its entity held at the fact's time.

    An equi join on the entity plus a range condition on time. Facts with a
    NULL time or made before the entity's first version get no match and
    are dropped. ``hot`` (see ``hot_entities``) lists entities with very many
    facts; by default they are counted. Their facts are spread over as many
    join keys as they fill tasks, and their few versions are repeated for each.
    """
    if hot is None:
        hot = hot_entities(facts.select("entity_id"), int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    spans = version_spans(dim).select(
        F.col("entity_id"),
        F.col("jurisdiction"),
        F.col("user_level"),
        F.col("event_timestamp").alias("_from"),
        F.col("next_timestamp").alias("_to"),
    )
    salts = F.coalesce("salts", F.lit(1).cast("bigint"))
    # Bounded by the number of shuffle partitions, so it may be sent to every task.
    hot = F.broadcast(hot)
    salted_facts = facts.join(hot, "entity_id", "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), salts)
    )
    salted_spans = spans.join(hot, "entity_id", "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), salts - 1))
    )
    ts = F.col("transaction_timestamp")
    joined = salted_facts.drop("salts").join(salted_spans.drop("salts"), ["entity_id", "_salt"])
    held = joined.where((ts >= F.col("_from")) & (F.col("_to").isNull() | (ts < F.col("_to"))))
    return held.select(*facts.columns, "jurisdiction", "user_level")
