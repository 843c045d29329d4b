"""Plan checks: filters reach the Parquet scan of stored tables; no Python UDF or pairwise join anywhere."""

from __future__ import annotations

import pytest

from ledgerlake import queries
from ledgerlake.plans import analytics as A
from ledgerlake.plans.model import Ledger
from ledgerlake.sources import tables

LAZY_QUERIES = [
    "active_users_on_day",
    "users_without_deposit",
    "avg_deposit_by_level",
    "avg_deposit_point_in_time",
    "deposits_by_level_point_in_time",
    "latest_level",
    "frequent_depositors_on_day",
    "frequent_depositors_to_date",
    "last_login",
    "login_count_between",
    "currencies_deposited_on_day",
    "total_deposited_on_day",
    "daily_active_users",
    "approx_daily_active_users",
    "daily_currency_counts",
    "transactions_by_calendar_period",
    "shared_transaction_ids",
    "orphan_user_references",
    "dim_entity_as_of",
    "dimension_fill_defaults",
    "coerce_integer",
    "standardize_timestamp",
    "dq_not_null",
    "dq_unique",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_python_udf_or_pairwise_join(spark, small_tables, name):
    plan = _physical(getattr(queries, name)(spark, small_tables))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_day_filter_and_columns_reach_the_scan(spark, small_tables, tmp_path):
    store = str(tmp_path)
    tables.write_table(queries.ledger(spark, small_tables).fact_transactions, f"{store}/fact_transactions")
    fact = Ledger.from_store(spark, store).fact_transactions
    plan = _physical(A.active_users_on_day(fact, "2023-03-15"))
    assert "PushedFilters: [IsNotNull(transaction_timestamp), GreaterThanOrEqual(transaction_timestamp" in plan
    assert "ReadSchema: struct<transaction_timestamp:timestamp,entity_id:string>" in plan


def test_calendar_is_broadcast_and_facts_are_not_shuffled_for_it(spark, small_tables):
    plan = _physical(queries.transactions_with_calendar(spark, small_tables))
    assert "BroadcastHashJoin" in plan
