"""Ready-to-run questions over a folder of landed feed tables.

Each function takes a session and the folder holding the landed tables
(``deposit_feed``, ``withdrawal_feed``, ``user_event_feed``, ``level_feed``,
``user_registry``, one Parquet table each), plus the question's parameters,
and returns a lazy DataFrame. The silver and gold tables they need are
derived in the same plan, so Spark reads only the columns a question uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.jobs import daily_load, declared, incremental, refresh, retract
from ledgerlake.operators import clean, history, quality, scd
from ledgerlake.operators.asof import latest_before
from ledgerlake.plans import analytics as A
from ledgerlake.plans.declared import GOLD_TABLES
from ledgerlake.plans.model import Ledger
from ledgerlake.schemas import (
    DEPOSIT,
    DIM_DATE_KEY,
    DIM_ENTITY_KEY,
    FACT_KEY,
    FACT_TRANSACTIONS,
    FEEDS,
    INGEST_ORDER,
    SRC_FILE,
)
from ledgerlake.session import configure, dataset_store, new_store
from ledgerlake.sources import daily, tables
from ledgerlake.sources.landed import arrival_date

# A user with logins in the landed data, used when no user is given.
DEFAULT_USER = "cc0d212c8cdd22fb2a8fea25c9d46e75"
DEFAULT_LOGIN_RANGE = ("2023-01-01 00:00:00", "2023-06-30 23:59:59.999999")


def ledger(spark: SparkSession, tables_dir: str) -> Ledger:
    configure(spark)
    return Ledger.from_tables(spark, tables_dir)


def active_users_on_day(spark: SparkSession, tables_dir: str, day=A.DEFAULT_DAY) -> DataFrame:
    """Distinct users with a deposit or withdrawal on a UTC day."""
    return A.active_users_on_day(ledger(spark, tables_dir).fact_transactions, day)


def users_without_deposit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered users who never made a deposit."""
    lg = ledger(spark, tables_dir)
    return A.users_without_deposit(lg.silver("user_id"), lg.fact_transactions)


def avg_deposit_by_level(
    spark: SparkSession, tables_dir: str, level: int = A.DEFAULT_LEVEL, jurisdiction: str = A.DEFAULT_JURISDICTION
) -> DataFrame:
    """Mean deposit paired with every matching version of its user."""
    lg = ledger(spark, tables_dir)
    return A.avg_deposit_by_level(lg.fact_transactions, lg.dim_entity(), level, jurisdiction)


def _hot_depositors(lg: Ledger) -> DataFrame:
    """Accounts with a large share of the landed deposit rows.

    Counted on the landed text, one column and no coercion, which is far
    cheaper than counting the deduplicated facts.
    """
    landed = lg.landed("deposit").select(F.coalesce(F.col("user_id"), F.lit("")).alias("entity_id"))
    return scd.hot_entities(landed, int(landed.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def avg_deposit_point_in_time(
    spark: SparkSession, tables_dir: str, level: int = A.DEFAULT_LEVEL, jurisdiction: str = A.DEFAULT_JURISDICTION
) -> DataFrame:
    """Mean deposit of users holding the level and jurisdiction when they deposited."""
    lg = ledger(spark, tables_dir)
    return A.avg_deposit_point_in_time(lg.fact_transactions, lg.dim_entity(), level, jurisdiction, _hot_depositors(lg))


def deposits_by_level_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposit count and mean per jurisdiction and level held at deposit time."""
    lg = ledger(spark, tables_dir)
    return A.deposits_by_level_point_in_time(lg.fact_transactions, lg.dim_entity(), _hot_depositors(lg))


def latest_level_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest level event time per user and jurisdiction."""
    return A.latest_level_event(ledger(spark, tables_dir).silver("user_level"))


def latest_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest level per user and jurisdiction with its time."""
    return A.latest_level(ledger(spark, tables_dir).silver("user_level"))


def frequent_depositors_on_day(
    spark: SparkSession, tables_dir: str, day=A.DEFAULT_DAY, n: int = A.DEFAULT_MIN_DEPOSITS
) -> DataFrame:
    """Users with more than ``n`` deposits on a UTC day."""
    return A.frequent_depositors_on_day(ledger(spark, tables_dir).fact_transactions, day, n)


def frequent_depositors_to_date(
    spark: SparkSession, tables_dir: str, day=A.DEFAULT_DAY, n: int = A.DEFAULT_MIN_DEPOSITS
) -> DataFrame:
    """Users with more than ``n`` deposits up to the end of a UTC day."""
    return A.frequent_depositors_to_date(ledger(spark, tables_dir).fact_transactions, day, n)


def last_login(spark: SparkSession, tables_dir: str, user: str = DEFAULT_USER) -> DataFrame:
    """A user's last login."""
    return A.last_login(ledger(spark, tables_dir).silver("event"), user)


def login_count_between(
    spark: SparkSession,
    tables_dir: str,
    user: str = DEFAULT_USER,
    start: str = DEFAULT_LOGIN_RANGE[0],
    end: str = DEFAULT_LOGIN_RANGE[1],
) -> DataFrame:
    """A user's logins between two instants, both included."""
    return A.login_count_between(ledger(spark, tables_dir).silver("event"), user, start, end)


def last_login_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last login of every user who ever logged in."""
    return A.last_login_all_users(ledger(spark, tables_dir).silver("event"))


def login_counts_all_users(
    spark: SparkSession, tables_dir: str, start: str = DEFAULT_LOGIN_RANGE[0], end: str = DEFAULT_LOGIN_RANGE[1]
) -> DataFrame:
    """Logins per user between two instants, both included."""
    return A.login_counts_all_users(ledger(spark, tables_dir).silver("event"), start, end)


def currencies_deposited_on_day(spark: SparkSession, tables_dir: str, day=A.DEFAULT_DAY) -> DataFrame:
    """Distinct currencies deposited on a UTC day."""
    return A.currencies_deposited_on_day(ledger(spark, tables_dir).silver("deposit"), day)


def currencies_withdrawn_on_day(spark: SparkSession, tables_dir: str, day=A.DEFAULT_DAY) -> DataFrame:
    """Distinct currencies withdrawn on a UTC day."""
    return A.currencies_withdrawn_on_day(ledger(spark, tables_dir).silver("withdrawals"), day)


def total_deposited_on_day(
    spark: SparkSession, tables_dir: str, day=A.DEFAULT_DAY, currency: str = A.DEFAULT_CURRENCY
) -> DataFrame:
    """Total deposited in one currency on a UTC day."""
    return A.total_deposited_on_day(ledger(spark, tables_dir).silver("deposit"), day, currency)


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active users per UTC day."""
    return A.daily_active_users(ledger(spark, tables_dir).fact_transactions)


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated active users per UTC day."""
    return A.approx_daily_active_users(ledger(spark, tables_dir).fact_transactions)


def daily_deposit_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposit count and total per UTC day and currency."""
    return A.daily_deposit_totals(ledger(spark, tables_dir).silver("deposit"))


def daily_currency_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct currencies per UTC day and transaction type."""
    lg = ledger(spark, tables_dir)
    return A.daily_currency_counts(lg.silver("deposit"), lg.silver("withdrawals"))


def transactions_with_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with the calendar attributes of their UTC day."""
    lg = ledger(spark, tables_dir)
    return A.transactions_with_calendar(lg.fact_transactions, lg.dim_date)


def transactions_by_calendar_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction counts, totals and distinct users per calendar month and type."""
    lg = ledger(spark, tables_dir)
    return A.transactions_by_calendar_period(A.transactions_with_calendar(lg.fact_transactions, lg.dim_date))


def shared_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids used by both a deposit and a withdrawal."""
    lg = ledger(spark, tables_dir)
    return A.shared_transaction_ids(lg.silver("deposit"), lg.silver("withdrawals"))


def orphan_user_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users named by activity feeds but absent from the registry."""
    lg = ledger(spark, tables_dir)
    feeds = {name: lg.silver(name) for name in ("deposit", "withdrawals", "event", "user_level")}
    return A.orphan_user_references(feeds, lg.silver("user_id"))


def dim_entity_as_of(spark: SparkSession, tables_dir: str, instant=A.DEFAULT_AS_OF) -> DataFrame:
    """The version of every entity in effect at an instant."""
    return scd.as_of(ledger(spark, tables_dir).dim_entity(), instant)


def dim_entity_scd2_by_jurisdiction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and write the entity dimension with one timeline per user and jurisdiction."""
    lg = ledger(spark, tables_dir)
    return refresh.write_dim_entity(
        lg.silver("user_id"), lg.silver("user_level"), _store(spark, tables_dir), scd.PER_USER_AND_JURISDICTION, "dim_entity_by_jurisdiction"
    )


def dimension_fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entity dimension with a row for every registered user and no NULLs."""
    lg = ledger(spark, tables_dir)
    return scd.fill_defaults(lg.dim_entity(), lg.silver("user_id"))


def scd2_repair_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-jurisdiction dimension with the current flag reset per user."""
    return scd.repair_current(ledger(spark, tables_dir).dim_entity(scd.PER_USER_AND_JURISDICTION))


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coerced deposit feed with one row per id, the first landed, with its position."""
    lg = ledger(spark, tables_dir)
    conformed = clean.conform_to_schema(lg.landed("deposit"), DEPOSIT.schema)
    return clean.keep_first(conformed, DEPOSIT.keys).select(*INGEST_ORDER, *DEPOSIT.columns)


def _coerced_values(lg: Ledger, feeds, column: str, data_type) -> DataFrame:
    """Raw text and coerced value of one column, for every landed row of some feeds."""
    out = None
    for name in feeds:
        part = lg.landed(name).select(*INGEST_ORDER, F.col(column).alias("raw"))
        part = part.withColumn("value", clean.coerce_column("raw", data_type))
        out = part if out is None else out.unionByName(part)
    return out


def coerce_integer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed transaction and event id, as text and as a 64-bit integer."""
    return _coerced_values(ledger(spark, tables_dir), ("deposit", "withdrawals", "event"), "id", T.LongType())


def coerce_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed deposit and withdrawal amount, as text and as a double."""
    return _coerced_values(ledger(spark, tables_dir), ("deposit", "withdrawals"), "amount", T.DoubleType())


def coerce_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed user key, as text and with NULL turned into ''."""
    return _coerced_values(ledger(spark, tables_dir), tuple(FEEDS), "user_id", T.StringType())


def standardize_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed event time, as text and as a UTC timestamp."""
    timed = tuple(name for name, feed in FEEDS.items() if feed.time_column)
    return _coerced_values(ledger(spark, tables_dir), timed, "event_timestamp", T.TimestampType())


def conform_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed deposit feed coerced to its silver types, row for row."""
    lg = ledger(spark, tables_dir)
    return clean.conform_to_schema(lg.landed("deposit"), DEPOSIT.schema).select(*INGEST_ORDER, *DEPOSIT.columns)


def dedup_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before, after and removed by deduplication for each silver table."""
    lg = ledger(spark, tables_dir)
    out = None
    for name, feed in FEEDS.items():
        part = clean.dedup_counts(lg.landed(name), lg.silver(name), feed.silver_table)
        out = part if out is None else out.unionByName(part)
    return out


def coercion_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and unreadable raw values per feed and typed column."""
    return clean.coercion_losses({name: ledger(spark, tables_dir).landed(name) for name in FEEDS if name != "user_id"})


def _store(spark: SparkSession, tables_dir: str) -> str:
    return dataset_store(spark, tables_dir)


def _write_silver(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """Write a silver table, and beside it how many rows deduplication took."""
    store = _store(spark, tables_dir)
    table, counts = refresh.write_silver(ledger(spark, tables_dir), feed, store)
    report = [(counts.table_name, counts.rows_before, counts.rows_after, counts.rows_removed)]
    schema = "table_name string, rows_before long, rows_after long, rows_removed long"
    tables.write_table(spark.createDataFrame(report, schema), f"{store}/deduplication/{counts.table_name}")
    return table


def silver_deposit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the silver deposit table; returns it as written."""
    return _write_silver(spark, tables_dir, "deposit")


def silver_withdrawals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the silver withdrawal table; returns it as written."""
    return _write_silver(spark, tables_dir, "withdrawals")


def silver_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the silver user-event table; returns it as written."""
    return _write_silver(spark, tables_dir, "event")


def silver_user_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the silver user registry; returns it as written."""
    return _write_silver(spark, tables_dir, "user_id")


def silver_user_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the silver level table; returns it as written."""
    return _write_silver(spark, tables_dir, "user_level")


def fact_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the transaction fact table; returns it as written."""
    lg = ledger(spark, tables_dir)
    return refresh.write_fact_transactions(lg.silver("deposit"), lg.silver("withdrawals"), _store(spark, tables_dir))


def dim_entity_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and write the type-2 entity dimension (one timeline per user)."""
    lg = ledger(spark, tables_dir)
    return refresh.write_dim_entity(lg.silver("user_id"), lg.silver("user_level"), _store(spark, tables_dir))


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the calendar dimension."""
    configure(spark)
    return refresh.write_dim_date(spark, _store(spark, tables_dir))


def _silver_tables(lg: Ledger) -> dict[str, DataFrame]:
    return {FEEDS[name].silver_table: lg.silver(name) for name in FEEDS}


def _gold_tables(lg: Ledger) -> dict[str, DataFrame]:
    return {"fact_transactions": lg.fact_transactions, "dim_entity": lg.dim_entity(), "dim_date": lg.dim_date}


def _rules_of_kind(kind: str):
    return [r for r in (*quality.SILVER_RULES, *quality.GOLD_RULES) if r.kind == kind]


def _quality(spark: SparkSession, tables_dir: str, rules) -> DataFrame:
    lg = ledger(spark, tables_dir)
    return quality.validate({**_silver_tables(lg), **_gold_tables(lg)}, rules)


def dq_column_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column-exists rules of the silver and gold suites."""
    return _quality(spark, tables_dir, _rules_of_kind(quality.COLUMN_EXISTS))


def dq_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-null rules of the silver and gold suites."""
    return _quality(spark, tables_dir, _rules_of_kind(quality.NOT_NULL))


def dq_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniqueness rules of the silver and gold suites."""
    return _quality(spark, tables_dir, _rules_of_kind(quality.UNIQUE))


def dq_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range rules of the silver and gold suites."""
    return _quality(spark, tables_dir, _rules_of_kind(quality.BETWEEN))


def dq_in_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allowed-set rules of the silver and gold suites."""
    return _quality(spark, tables_dir, _rules_of_kind(quality.IN_SET))


def _write_report(spark: SparkSession, tables_dir: str, report: DataFrame, name: str) -> DataFrame:
    path = f"{_store(spark, tables_dir)}/{name}"
    tables.write_table(report, path)
    return tables.read_table(spark, path)


def dq_silver_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the five silver suites and write the report."""
    lg = ledger(spark, tables_dir)
    report = quality.validate(_silver_tables(lg), quality.SILVER_RULES)
    return _write_report(spark, tables_dir, report, "dq_silver_report")


def dq_gold_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the fact, entity and calendar suites and write the report."""
    lg = ledger(spark, tables_dir)
    report = quality.validate(_gold_tables(lg), quality.GOLD_RULES)
    return _write_report(spark, tables_dir, report, "dq_gold_report")


def dq_failing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row that breaks a row-level rule, written to a quarantine table."""
    lg = ledger(spark, tables_dir)
    rows = quality.failing_rows(
        {**_silver_tables(lg), **_gold_tables(lg)}, [*quality.SILVER_RULES, *quality.GOLD_RULES]
    )
    return _write_report(spark, tables_dir, rows, "dq_quarantine")


def dq_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the real keys of the gold tables; write only the tables that pass."""
    lg = ledger(spark, tables_dir)
    store = _store(spark, tables_dir)
    gold = {
        "dim_entity": (lg.dim_entity(), DIM_ENTITY_KEY),
        "dim_date": (lg.dim_date, DIM_DATE_KEY),
        "fact_transactions": (lg.fact_transactions, FACT_KEY),
    }
    results = []
    for name, (df, keys) in gold.items():
        check = quality.key_check(df, name, keys)
        row = check.first()
        if row["success"]:
            tables.write_table(df, f"{store}/checked/{name}")
        results.append(row)
    return spark.createDataFrame(results, schema=check.schema)


def table_overwrite_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver deposits twice to one location, each write replacing the last; read it back."""
    lg = ledger(spark, tables_dir)
    path = f"{_store(spark, tables_dir)}/roundtrip/silver_deposit"
    silver = lg.silver("deposit")
    tables.write_table(silver, path)
    tables.write_table(silver, path)
    return tables.read_table(spark, path)


def csv_export_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the fact table as headed CSV and read it back with its schema."""
    lg = ledger(spark, tables_dir)
    path = f"{_store(spark, tables_dir)}/export/fact_transactions"
    tables.export_csv(lg.fact_transactions, path)
    return tables.import_csv(spark, path, FACT_TRANSACTIONS)


def serving_table_publish(spark: SparkSession, tables_dir: str, name: str = "dim_entity") -> DataFrame:
    """Publish the entity dimension as a catalog table and read it by name."""
    path = f"{_store(spark, tables_dir)}/published/{name}"
    return tables.publish(ledger(spark, tables_dir).dim_entity(), name, path)


LOOKBACK = dt.timedelta(days=2)


def _replayed(spark: SparkSession, tables_dir: str, feed_name: str, lookback=dt.timedelta(0)) -> incremental.Replay:
    lg = ledger(spark, tables_dir)
    feed = FEEDS[feed_name]
    rows = incremental.coerced_batches(lg.landed(feed_name), feed)
    return incremental.replay(spark, rows, feed.keys, lookback)


def _write_loaded(spark: SparkSession, tables_dir: str, name: str, result: incremental.Replay, feed_name: str) -> DataFrame:
    store = _store(spark, tables_dir)
    path = f"{store}/incremental/{name}"
    columns = FEEDS[feed_name].columns
    # Rows keep the day whose batch appended them, so the table after every batch can be read.
    daily.write_load(result.appended.select(*columns, F.col(incremental.BATCH).alias(daily.DAY)), path, "all")
    tables.write_table(result.marks, f"{store}/incremental/{name}_watermarks")
    return daily.read_loads(spark, path, FEEDS[feed_name].schema).select(*columns)


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver deposits as loaded day by day behind the watermark (late rows are missed)."""
    return _write_loaded(spark, tables_dir, "silver_deposit", _replayed(spark, tables_dir, "deposit"), "deposit")


def incremental_load_lookback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver deposits loaded day by day with a two-day look-back behind the watermark."""
    result = _replayed(spark, tables_dir, "deposit", LOOKBACK)
    return _write_loaded(spark, tables_dir, "silver_deposit_lookback", result, "deposit")


def watermark_advance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest event time loaded per feed, after loading every batch with the watermark rule."""
    store = _store(spark, tables_dir)
    out = None
    for name in ("deposit", "withdrawals", "event", "user_level"):
        result = _replayed(spark, tables_dir, name)
        history = result.marks.select(F.lit(name).alias("dataset"), "*")
        tables.write_table(history, f"{store}/incremental/watermark_history/{name}")
        part = incremental.final_watermark(tables.read_table(spark, f"{store}/incremental/watermark_history/{name}"), name)
        out = part if out is None else out.unionByName(part)
    path = f"{store}/incremental/watermark"
    tables.write_table(out, path)
    return tables.read_table(spark, path)


def late_rows_missed_by_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver deposits that the watermark load never took, with the day their kept row arrived."""
    lg = ledger(spark, tables_dir)
    conformed = clean.conform_to_schema(lg.landed("deposit"), DEPOSIT.schema)
    kept = clean.keep_first(conformed, DEPOSIT.keys)
    loaded = incremental_load(spark, tables_dir).select("id")
    missed = kept.join(loaded, kept["id"].eqNullSafe(loaded["id"]), "left_anti")
    return missed.select("id", "event_timestamp", arrival_date(SRC_FILE).alias("arrival_date"))


def _written_changes(spark: SparkSession, tables_dir: str, end_rule: str, name: str) -> DataFrame:
    """What each arrival day changes in the dimension, stored by that day."""
    lg = ledger(spark, tables_dir)
    store = new_store(spark)
    silver = []
    for feed in (FEEDS["user_id"], FEEDS["user_level"]):
        daily.write_load(daily_load.first_rows(lg.landed(feed.name), feed), f"{store}/{feed.silver_table}", "all")
        silver.append(daily.read_loads(spark, f"{store}/{feed.silver_table}", feed.schema))
    path = f"{store}/{name}"
    daily.write_load(history.dimension_changes(*silver, end_rule), path, "all")
    return daily.read_loads(spark, path, daily_load.CHANGES)


def dim_entity_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension versions that each arrival day inserted or updated."""
    changes = _written_changes(spark, tables_dir, scd.NEXT_START, "dim_entity_changes")
    return changes.select(daily.DAY, *daily_load.CHANGES.fieldNames())


def scd2_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension after the last arrival day, from a table that holds it as of every day."""
    return history.dimension_on(_written_changes(spark, tables_dir, scd.NEXT_START, "dim_entity"))


def scd2_merge_day_before(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``scd2_merge``, with a replaced version ending the day before its successor starts."""
    return history.dimension_on(_written_changes(spark, tables_dir, scd.DAY_BEFORE, "dim_entity_day_before"))


def _loaded_days(spark: SparkSession, tables_dir: str) -> daily_load.DayStore:
    """A new store with every arrival day of the landed tables."""
    lg = ledger(spark, tables_dir)
    store = daily_load.DayStore(spark, new_store(spark))
    daily_load.load_days(store, {name: lg.landed(name) for name in FEEDS})
    return store


def daily_load_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that each arrival day inserted and updated in every silver and gold table."""
    return _loaded_days(spark, tables_dir).ledger()


def retract_landing_day(spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2023, 3, 15)) -> DataFrame:
    """Rows removed and changed in every table when one arrival day's files are taken back."""
    return retract.retract_day(_loaded_days(spark, tables_dir), day)


def transactions_with_last_login(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction with its user's latest login at or before it."""
    lg = ledger(spark, tables_dir)
    facts = lg.fact_transactions.select("transaction_id", "transaction_type", "transaction_timestamp", "entity_id")
    logins = A.logins(lg.silver("event")).select(F.col("user_id").alias("entity_id"), F.col("event_timestamp").alias("transaction_timestamp"))
    return latest_before(facts, logins, "entity_id", "transaction_timestamp", "last_login")


def gold_table_from_sql(spark: SparkSession, tables_dir: str, name: str = "user_currency_flows") -> DataFrame:
    """A gold table that is declared as SQL text, built, exported and published under its name."""
    lg = ledger(spark, tables_dir)
    return declared.build(GOLD_TABLES[name], {feed.silver_table: lg.silver(feed.name) for feed in FEEDS.values()}, _store(spark, tables_dir))


def monthly_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users of each starting month are active in each later month."""
    return A.retention_cohorts(ledger(spark, tables_dir).fact_transactions)


def status_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose status was corrected after their first row landed."""
    lg = ledger(spark, tables_dir)
    copies = []
    for name, kind in (("deposit", "deposit"), ("withdrawals", "withdrawal")):
        values = [clean.coerce_column(c, FEEDS[name].schema[c].dataType).alias(c) for c in ("id", "tx_status")]
        copies.append(lg.landed(name).select(*INGEST_ORDER, *values, F.lit(kind).alias("transaction_type"), arrival_date().alias("arrival_date")))
    return A.status_corrections(copies[0].unionByName(copies[1]))


def dq_report_by_arrival_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of the landed rows of every feed and arrival day, from before they enter silver."""
    lg = ledger(spark, tables_dir)
    report = None
    for name, feed in FEEDS.items():
        rules = [r for r in quality.SILVER_RULES if r.table == feed.silver_table and r.kind != quality.COLUMN_EXISTS]
        rows = clean.readable_values(lg.landed(name), feed).withColumn(daily.DAY, arrival_date())
        part = quality.validate_days(rows, daily.DAY, rules).select(F.lit(name).alias("feed"), "*")
        report = part if report is None else report.unionByName(part)
    return _write_report(spark, tables_dir, report, "dq_report_by_arrival_day")
