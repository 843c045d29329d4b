"""Business questions over the fact table, the dimensions and silver tables.

Each function takes DataFrames and typed parameters and returns a lazy
DataFrame. Day filters are written as UTC timestamp ranges so that they
reach the Parquet scan of a stored table. Aggregations that meet a hot
account (one user can own a large share of the rows) aggregate on the map
side before any shuffle or join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.coerce import on_utc_day, timestamp_literal, utc_date, utc_day_start
from ledgerlake.operators import facts, scd

# Defaults of the parameterised questions.
DEFAULT_DAY = dt.date(2023, 3, 15)
DEFAULT_LEVEL = 2
DEFAULT_JURISDICTION = "mx"
DEFAULT_CURRENCY = "mxn"
DEFAULT_MIN_DEPOSITS = 5
DEFAULT_AS_OF = dt.datetime(2023, 6, 30, 23, 59, 59, 999999)
DEFAULT_LOGIN_WINDOW = (dt.datetime(2023, 1, 1), dt.datetime(2023, 6, 30, 23, 59, 59, 999999))
LOGIN = "login"


def _ts(value) -> F.Column:
    return timestamp_literal(value)


def active_users_on_day(fact: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Distinct users with a deposit or withdrawal (any status) on a UTC day."""
    on_day = fact.where(on_utc_day("transaction_timestamp", day))
    return on_day.agg(F.count_distinct("entity_id").alias("active_users"))


def users_without_deposit(users: DataFrame, fact: DataFrame) -> DataFrame:
    """Registered users that no deposit row names.

    Depositors are made distinct first (partial aggregation on the map side),
    so a hot account reaches the anti join as one row, not as its deposits.
    """
    depositors = facts.facts_of_type(fact, facts.DEPOSIT).select(F.col("entity_id").alias("user_id")).distinct()
    return users.select("user_id").join(depositors, "user_id", "left_anti")


def avg_deposit_by_level(
    fact: DataFrame, dim: DataFrame, level: int = DEFAULT_LEVEL, jurisdiction: str = DEFAULT_JURISDICTION
) -> DataFrame:
    """Mean deposit over (deposit, matching version) pairs, whenever the deposit was made.

    A deposit counts once per version of its user with the given level and
    jurisdiction. Instead of materialising the pairs, deposits are summed per
    user and versions counted per user; the two per-user tables are joined
    and weighted, so no pair is ever emitted and a hot user is one row.
    """
    matching = (
        dim.where((F.col("user_level") == level) & (F.col("jurisdiction") == jurisdiction))
        .groupBy("entity_id")
        .agg(F.count(F.lit(1)).alias("versions"))
    )
    per_user = (
        facts.facts_of_type(fact, facts.DEPOSIT)
        .groupBy("entity_id")
        .agg(F.sum("amount").alias("amount_sum"), F.count(F.lit(1)).alias("deposits"))
    )
    pairs = per_user.join(matching, "entity_id")
    return pairs.agg(
        (F.sum(F.col("amount_sum") * F.col("versions")) / F.sum(F.col("deposits") * F.col("versions"))).alias(
            "average_deposit"
        )
    )


def deposits_with_level(fact: DataFrame, dim: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Deposits with the jurisdiction and level their user held when they were made.

    ``hot`` optionally lists accounts with very many deposits (see
    ``scd.at_time_of``); by default they are counted from the deposits.
    """
    return scd.at_time_of(facts.facts_of_type(fact, facts.DEPOSIT), dim, hot=hot)


def avg_deposit_point_in_time(
    fact: DataFrame,
    dim: DataFrame,
    level: int = DEFAULT_LEVEL,
    jurisdiction: str = DEFAULT_JURISDICTION,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Mean deposit of users who held the level and jurisdiction at the time of the deposit."""
    held = deposits_with_level(fact, dim, hot).where(
        (F.col("user_level") == level) & (F.col("jurisdiction") == jurisdiction)
    )
    return held.agg(F.avg("amount").alias("average_deposit"))


def deposits_by_level_point_in_time(fact: DataFrame, dim: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Deposit count and mean amount per jurisdiction and level held at deposit time."""
    return (
        deposits_with_level(fact, dim, hot)
        .groupBy("jurisdiction", "user_level")
        .agg(F.count(F.lit(1)).alias("deposit_count"), F.avg("amount").alias("average_deposit"))
    )


def latest_level_event(levels: DataFrame) -> DataFrame:
    """Time of the latest level event per user and jurisdiction (the level is not returned)."""
    return levels.groupBy("user_id", "jurisdiction").agg(F.max("event_timestamp").alias("latest_event"))


def latest_level(levels: DataFrame) -> DataFrame:
    """Latest level per user and jurisdiction, with the time it was set."""
    latest = levels.groupBy("user_id", "jurisdiction").agg(F.max(F.struct("event_timestamp", "level")).alias("v"))
    return latest.select(
        "user_id",
        "jurisdiction",
        F.col("v.event_timestamp").alias("latest_event"),
        F.when(F.col("v.event_timestamp").isNotNull(), F.col("v.level")).cast("int").alias("level"),
    )


def frequent_depositors_on_day(fact: DataFrame, day=DEFAULT_DAY, n: int = DEFAULT_MIN_DEPOSITS) -> DataFrame:
    """Users with more than ``n`` deposits on a UTC day, with their first deposit time that day."""
    on_day = facts.facts_of_type(fact, facts.DEPOSIT).where(on_utc_day("transaction_timestamp", day))
    counted = on_day.groupBy("entity_id").agg(
        F.count("transaction_id").alias("_n"), F.min("transaction_timestamp").alias("transaction_timestamp")
    )
    return counted.where(F.col("_n") > n).select("entity_id", "transaction_timestamp")


def frequent_depositors_to_date(fact: DataFrame, day=DEFAULT_DAY, n: int = DEFAULT_MIN_DEPOSITS) -> DataFrame:
    """Users with more than ``n`` deposits up to the end of a UTC day."""
    end = utc_day_start(day) + F.expr("INTERVAL 1 DAY")
    upto = facts.facts_of_type(fact, facts.DEPOSIT).where(F.col("transaction_timestamp") < end)
    counted = upto.groupBy("entity_id").agg(F.count("transaction_id").alias("deposit_count"))
    return counted.where(F.col("deposit_count") > n)


def logins(events: DataFrame) -> DataFrame:
    """The events that are logins."""
    return events.where(F.col("event_name") == LOGIN)


def last_login(events: DataFrame, user: str) -> DataFrame:
    """One row: the user (NULL if they never logged in) and their last login time."""
    mine = logins(events).where(F.col("user_id") == user)
    return mine.agg(F.max("user_id").alias("user_id"), F.max("event_timestamp").alias("last_login"))


def login_count_between(events: DataFrame, user: str, start, end) -> DataFrame:
    """Logins of one user with ``start <= time <= end``."""
    mine = logins(events).where((F.col("user_id") == user) & F.col("event_timestamp").between(_ts(start), _ts(end)))
    return mine.agg(F.count(F.lit(1)).alias("login_count"))


def last_login_all_users(events: DataFrame) -> DataFrame:
    """Last login time of every user who ever logged in."""
    return (
        logins(events)
        .where(F.col("event_timestamp").isNotNull())
        .groupBy("user_id")
        .agg(F.max("event_timestamp").alias("last_login"))
    )


def login_counts_all_users(events: DataFrame, start=DEFAULT_LOGIN_WINDOW[0], end=DEFAULT_LOGIN_WINDOW[1]) -> DataFrame:
    """Logins per user with ``start <= time <= end``."""
    inside = logins(events).where(F.col("event_timestamp").between(_ts(start), _ts(end)))
    return inside.groupBy("user_id").agg(F.count(F.lit(1)).alias("login_count"))


def _transactions_on_day(silver: DataFrame, day) -> DataFrame:
    """Silver deposits or withdrawals with an id, on one UTC day."""
    return silver.where(F.col("id").isNotNull() & on_utc_day("event_timestamp", day))


def currencies_deposited_on_day(deposits: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Distinct currencies deposited on a UTC day."""
    return _transactions_on_day(deposits, day).agg(F.count_distinct("currency").alias("unique_currencies_deposited"))


def currencies_withdrawn_on_day(withdrawals: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Distinct currencies withdrawn on a UTC day."""
    return _transactions_on_day(withdrawals, day).agg(F.count_distinct("currency").alias("unique_currencies_withdrawn"))


def total_deposited_on_day(deposits: DataFrame, day=DEFAULT_DAY, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Sum of deposits in one currency on a UTC day; NULL if none."""
    on_day = _transactions_on_day(deposits, day).where(F.col("currency") == currency)
    return on_day.agg(F.sum("amount").alias("total_deposited"))


def daily_active_users(fact: DataFrame) -> DataFrame:
    """Distinct active users per UTC day over the whole history."""
    return (
        fact.where(F.col("transaction_timestamp").isNotNull())
        .groupBy(utc_date("transaction_timestamp").alias("day"))
        .agg(F.count_distinct("entity_id").alias("active_users"))
    )


def approx_daily_active_users(fact: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Estimated active users per UTC day from HyperLogLog sketches.

    A sketch starts as a short list and grows with the users of its day, so
    tasks ship little for quiet days. Users are hashed first, because a sketch
    ignores the empty string. The default standard error is under 1%.
    """
    user = F.when(F.col("entity_id").isNotNull(), F.xxhash64("entity_id"))
    return (
        fact.where(F.col("transaction_timestamp").isNotNull())
        .groupBy(utc_date("transaction_timestamp").alias("day"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(user, F.lit(log_buckets))).cast("double").alias("active_users_estimate"))
    )


def daily_deposit_totals(deposits: DataFrame) -> DataFrame:
    """Deposit count and total per UTC day and currency."""
    return (
        deposits.where(F.col("event_timestamp").isNotNull())
        .groupBy(utc_date("event_timestamp").alias("day"), "currency")
        .agg(F.count(F.lit(1)).alias("deposit_count"), F.sum("amount").alias("total_amount"))
    )


def daily_currency_counts(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Distinct currencies per UTC day, separately for deposits and withdrawals."""
    both = deposits.select("id", "event_timestamp", "currency", F.lit(facts.DEPOSIT).alias("transaction_type")).unionByName(
        withdrawals.select("id", "event_timestamp", "currency", F.lit(facts.WITHDRAWAL).alias("transaction_type"))
    )
    return (
        both.where(F.col("id").isNotNull() & F.col("event_timestamp").isNotNull())
        .groupBy(utc_date("event_timestamp").alias("day"), "transaction_type")
        .agg(F.count_distinct("currency").alias("unique_currencies"))
    )


def transactions_with_calendar(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Every fact row with the calendar attributes of its UTC day.

    The calendar's size is fixed by its date range, not by the data, so it
    is broadcast and the fact side is never shuffled.
    """
    cal = dim_date.select(F.col("full_date").alias("_day"), "day_of_week", "month", "quarter", "year")
    joined = fact.join(F.broadcast(cal), utc_date("transaction_timestamp") == F.col("_day"), "left")
    return joined.drop("_day")


def transactions_by_calendar_period(with_calendar: DataFrame) -> DataFrame:
    """Counts, totals and distinct users per year, quarter, month and type."""
    return (
        with_calendar.where(F.col("year").isNotNull())
        .groupBy("year", "quarter", "month", "transaction_type")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("amount").alias("total_amount"),
            F.count_distinct("entity_id").alias("distinct_entities"),
        )
    )


def shared_transaction_ids(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Ids used by both a deposit and a withdrawal, with both users."""
    d = deposits.where(F.col("id").isNotNull()).select("id", F.col("user_id").alias("deposit_user"))
    w = withdrawals.where(F.col("id").isNotNull()).select("id", F.col("user_id").alias("withdrawal_user"))
    return d.join(w, "id").withColumn("same_user", F.col("deposit_user") == F.col("withdrawal_user"))


def orphan_user_references(silver_by_feed: dict[str, DataFrame], users: DataFrame) -> DataFrame:
    """Users named by activity feeds but absent from the registry, with row counts per feed.

    Rows are counted per (feed, user) first; only those counts meet the
    registry in the anti join.
    """
    counted = None
    for feed, df in silver_by_feed.items():
        part = df.groupBy("user_id").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(feed).alias("feed"), "user_id", "row_count"
        )
        counted = part if counted is None else counted.unionByName(part)
    return counted.join(users.select("user_id"), "user_id", "left_anti").select("feed", "user_id", "row_count")


def retention_cohorts(fact: DataFrame) -> DataFrame:
    """Users active in each month, by the month of their first transaction.

    Facts are first reduced to one row per user and month. A user's first month
    and the sizes of cohorts follow from these rows.
    """
    month = F.trunc(utc_date("transaction_timestamp"), "month").alias("month")
    active = fact.where(F.col("transaction_timestamp").isNotNull()).select("entity_id", month).distinct()
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("entity_id")))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = active.groupBy("cohort_month", since).agg(F.count("*").alias("active_users"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", size.alias("cohort_size"), "active_users")


def status_corrections(copies: DataFrame) -> DataFrame:
    """Transactions whose last landed copy has another status than the first, which silver keeps.

    ``copies`` holds all landed rows (id, transaction_type, tx_status, landing
    position and arrival_date). Partial sums keep a row per transaction and task.
    """
    copy = F.struct("src_file", "line_no", "tx_status", "arrival_date")
    ends = copies.where("id IS NOT NULL").groupBy("id", "transaction_type").agg(F.min(copy).alias("first"), F.max(copy).alias("last"))
    return ends.where("first.tx_status <> last.tx_status").select(
        F.col("id").alias("transaction_id"), "transaction_type", F.col("first.tx_status").alias("kept_status"),
        F.col("last.tx_status").alias("latest_status"), F.col("last.arrival_date").alias("corrected_on"),
    )
