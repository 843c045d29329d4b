"""The transaction fact table: deposits and withdrawals in one table.

Two projections and a ``UNION ALL``: a map-only plan with no shuffle. A
filter on ``transaction_type`` removes the other branch at planning time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEPOSIT = "deposit"
WITHDRAWAL = "withdrawal"


def _as_facts(silver: DataFrame, transaction_type: str) -> DataFrame:
    return silver.select(
        F.col("id").alias("transaction_id"),
        F.col("event_timestamp").alias("transaction_timestamp"),
        F.col("user_id").alias("entity_id"),
        F.col("amount"),
        F.col("tx_status"),
        F.lit(transaction_type).alias("transaction_type"),
    )


def fact_transactions(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """One row per silver deposit and per silver withdrawal, tagged by type.

    Nothing is filtered: every status, negative amounts, NULL ids and times.
    ``currency`` and ``interface`` are dropped.
    """
    return _as_facts(deposits, DEPOSIT).unionByName(_as_facts(withdrawals, WITHDRAWAL))


def facts_of_type(fact: DataFrame, transaction_type: str) -> DataFrame:
    return fact.where(F.col("transaction_type") == F.lit(transaction_type))
