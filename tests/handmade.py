"""Small landed tables written by tests, with the odd rows the cleaning rules care about.

All rows are made up for the tests.
"""

from __future__ import annotations

import os

from ledgerlake.schemas import FEEDS
from ledgerlake.sources.landed import landed_schema


def _file(feed: str, day: str) -> str:
    return f"landing/{feed}/dt={day}/batch-000.csv"


def write_tables(spark, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write landed tables; ``rows`` maps a feed name to (day, data fields...) tuples."""
    for name, feed in FEEDS.items():
        lines: dict[str, int] = {}
        out = []
        for day, *fields in rows.get(name, []):
            src = _file(feed.landing_folder, day)
            lines[src] = lines.get(src, 1) + 1
            out.append((src, lines[src], *fields))
        spark.createDataFrame(out, landed_schema(feed)).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{feed.landed_table}.parquet")
        )
    return folder


# Registry a, b, c; level events of a, b and the unregistered z.
REGISTRY = [("2020-01-01", "a"), ("2020-01-01", "b"), ("2020-01-01", "c")]
LEVELS = [
    ("2020-01-01", "a", "mx", "1", "2020-01-01 08:00:00"),
    ("2020-01-01", "a", "mx", "2", "2020-01-01 12:00:00"),
    ("2020-01-05", "a", "ar", "1", "2020-01-05 00:00:00"),
    ("2020-01-09", "a", "mx", "2", "2020-01-09 00:00:00"),
    ("2020-01-03", "b", "mx", "2", "2020-01-03 00:00:00"),
    ("2020-01-02", "z", "mx", "3", "2020-01-02 00:00:00"),
]
DEPOSITS = [
    ("2020-01-01", "1", "2020-01-01 09:00:00", "a", "10", "btc", "complete"),
    ("2020-01-02", "2", "2020-01-02 00:00:00", "a", "20", "mxn", "failed"),
    ("2020-01-03", "3", "2020-01-02 23:59:59.999999", "b", "90", "usd", "complete"),
]
WITHDRAWALS = [
    ("2020-01-02", "2", "2020-01-02 10:00:00", "c", "5", "app", "eth", "complete"),
    ("2020-01-03", "3", "2020-01-03 00:00:00", "a", "7", "web", "mxn", "complete"),
]
EVENTS = [
    ("2020-01-10", "1", "2020-01-10 00:00:00", "u", "login"),
    ("2020-01-20", "2", "2020-01-20 00:00:00", "u", "login"),
    ("2020-01-21", "3", "2020-01-21 00:00:00", "u", "login_api"),
    ("2020-01-21", "4", "2020-01-21 00:00:00", "u", "Login"),
    ("2020-01-21", "5", "2020-01-21 00:00:00", "v", "logout"),
]


def ledger_tables(spark, folder: str) -> str:
    return write_tables(
        spark,
        folder,
        {
            "user_id": REGISTRY,
            "user_level": LEVELS,
            "deposit": DEPOSITS,
            "withdrawals": WITHDRAWALS,
            "event": EVENTS,
        },
    )
