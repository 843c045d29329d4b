"""Merge daily batches of registrations and level events into the stored dimension.

The merge is defined by one law: merging a batch into the dimension built
from the rows arrived so far gives the dimension built from those rows plus
the batch. Late events therefore split a timeline, a user registered late
gains the versions of earlier level rows, and the row that arrived first
wins a repeated (user, time).

``merge_batch`` rebuilds only the timelines a batch touches: the users with
new level rows and the users registered by the batch. Every other entity's
rows pass through unchanged, so a day's merge costs in proportion to the
day's activity plus one pass over the stored table.

``run_daily_merges`` applies ``merge_batch`` day by day. Each day's state
(the dimension and the silver registry and level tables it is built from)
is written to its own folder, and the day is then recorded in a commit log;
a restart resumes after the last recorded day, and a day already recorded
is not merged again.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators import clean, scd
from ledgerlake.schemas import DIM_ENTITY, INGEST_ORDER, USER_ID, USER_LEVEL
from ledgerlake.sources import tables
from ledgerlake.sources.landed import arrival_date

COMMIT_LOG = "_commits"


@dataclass
class DimensionState:
    dim: DataFrame
    users: DataFrame  # silver registry so far
    levels: DataFrame  # silver level rows so far, with ingest position


def empty_state(spark: SparkSession) -> DimensionState:
    level_schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in INGEST_ORDER[:1]]
        + [T.StructField(INGEST_ORDER[1], T.LongType())]
        + list(USER_LEVEL.schema.fields)
    )
    return DimensionState(
        spark.createDataFrame([], DIM_ENTITY),
        spark.createDataFrame([], USER_ID.schema),
        spark.createDataFrame([], level_schema),
    )


def _keep_unseen(batch: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the batch whose key is not stored yet (NULL matches NULL)."""
    cond = None
    for k in keys:
        c = batch[k].eqNullSafe(stored[k])
        cond = c if cond is None else cond & c
    return batch.join(stored.select(*keys), cond, "left_anti")


def merge_batch(
    state: DimensionState,
    batch_users: DataFrame,
    batch_levels: DataFrame,
    end_rule: str = scd.NEXT_START,
) -> DimensionState:
    """Merge one batch of landed registry and level rows into the stored state.

    ``batch_*`` are landed rows (text fields with ingest position). Stored
    rows arrived earlier and win repeated keys; within the batch the first
    landed row wins.
    """
    new_users = _keep_unseen(clean.build_silver(batch_users, USER_ID), state.users, USER_ID.keys)
    conformed = clean.conform_to_schema(batch_levels.select(*INGEST_ORDER, *USER_LEVEL.columns), USER_LEVEL.schema)
    first_levels = clean.keep_first(conformed, USER_LEVEL.keys)
    new_levels = _keep_unseen(first_levels, state.levels, USER_LEVEL.keys)

    users = state.users.unionByName(new_users)
    levels = state.levels.unionByName(new_levels.select(*state.levels.columns))
    touched = new_levels.select("user_id").unionByName(new_users.select("user_id")).distinct()

    rebuilt = scd.dim_entity(
        users.join(touched, "user_id", "left_semi"),
        levels.join(touched, "user_id", "left_semi"),
        scd.PER_USER,
        end_rule,
    )
    untouched = state.dim.join(touched.withColumnRenamed("user_id", "entity_id"), "entity_id", "left_anti")
    return DimensionState(untouched.unionByName(rebuilt), users, levels)


def _day_folder(store_dir: str, day) -> str:
    return f"{store_dir}/day={day}"


def committed_days(spark: SparkSession, store_dir: str) -> list:
    path = f"{store_dir}/{COMMIT_LOG}"
    if not tables.table_exists(spark, path):
        return []
    return sorted(r[0] for r in tables.read_table(spark, path).select("day").distinct().collect())


def read_state(spark: SparkSession, store_dir: str, day) -> DimensionState:
    folder = _day_folder(store_dir, day)
    return DimensionState(
        tables.read_table(spark, f"{folder}/dim"),
        tables.read_table(spark, f"{folder}/users"),
        tables.read_table(spark, f"{folder}/levels"),
    )


def state_before(spark: SparkSession, store_dir: str, day) -> DimensionState:
    """The last stored state of an earlier batch, so that a retried batch never reads what it replaces."""
    earlier = [done for done in committed_days(spark, store_dir) if done < day]
    return read_state(spark, store_dir, earlier[-1]) if earlier else empty_state(spark)


def write_state(state: DimensionState, store_dir: str, day) -> None:
    folder = _day_folder(store_dir, day)
    tables.write_table(state.dim, f"{folder}/dim")
    tables.write_table(state.users, f"{folder}/users")
    tables.write_table(state.levels, f"{folder}/levels")


def run_daily_merges(
    spark: SparkSession,
    registry: DataFrame,
    levels: DataFrame,
    store_dir: str,
    days: Iterable | None = None,
    end_rule: str = scd.NEXT_START,
) -> DataFrame:
    """Merge each arrival day of the landed feeds in order; returns the stored dimension.

    Days already in the commit log are skipped, so a rerun or a restart
    continues after the last completed day. ``days`` limits the run to some
    arrival days (all pending days by default).
    """
    done = committed_days(spark, store_dir)
    state = read_state(spark, store_dir, done[-1]) if done else empty_state(spark)
    if days is None:
        arrivals = registry.select(arrival_date("src_file").alias("d")).unionByName(
            levels.select(arrival_date("src_file").alias("d"))
        )
        days = [r[0] for r in arrivals.distinct().orderBy("d").collect()]
    for day in sorted(days):
        if done and day <= done[-1]:
            continue
        day_users = registry.where(arrival_date("src_file") == F.lit(day))
        day_levels = levels.where(arrival_date("src_file") == F.lit(day))
        merged = merge_batch(state, day_users, day_levels, end_rule)
        write_state(merged, store_dir, day)
        tables.write_table(spark.createDataFrame([(day,)], "day date"), f"{store_dir}/{COMMIT_LOG}", mode="append")
        state = read_state(spark, store_dir, day)
        done.append(day)
    return state.dim
