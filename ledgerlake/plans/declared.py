"""Gold tables declared as SQL text over stored tables.

To add one, add an entry: ``jobs.declared`` builds, checks, exports and publishes
whatever is declared here.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class GoldTable:
    name: str
    reads: tuple[str, ...]  # tables that the SQL text reads by name
    keys: tuple[str, ...]  # columns that identify a row
    sql: str


USER_CURRENCY_FLOWS = GoldTable(
    "user_currency_flows",
    reads=("silver_deposit", "silver_withdrawals"),
    keys=("user_id", "currency"),
    sql="""
        SELECT user_id, currency, sum(deposited) AS deposited, sum(withdrawn) AS withdrawn,
               sum(deposited) - sum(withdrawn) AS net_amount
        FROM (SELECT user_id, currency, amount AS deposited, 0D AS withdrawn FROM silver_deposit
              UNION ALL
              SELECT user_id, currency, 0D, amount FROM silver_withdrawals)
        GROUP BY user_id, currency
    """,
)

GOLD_TABLES: dict[str, GoldTable] = {table.name: table for table in (USER_CURRENCY_FLOWS,)}
