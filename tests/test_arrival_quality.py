"""The quality report by arrival day, on made-up landed rows with a bad second day."""

from __future__ import annotations

import datetime as dt

from ledgerlake import queries
from tests.handmade import write_tables

GOOD, BAD = dt.date(2023, 1, 1), dt.date(2023, 1, 2)
DEPOSITS = [
    ("2023-01-01", "1", "2023-01-01 09:00:00", "a", "10", "btc", "complete"), ("2023-01-01", "2", "2023-01-01 09:00:00", "", "0", "", "complete"),
    # An id comes twice, once written as 1.0; "x" is no id, and neither NaN nor a word is an amount.
    ("2023-01-02", "1", "12:00:00", "a", "-5", "btc", None), ("2023-01-02", "1.0", None, None, "NaN", "btc", "failed"),
    ("2023-01-02", "x", "2023-01-02 00:00:00", "a", "much", "btc", "failed"), ("2023-01-02", "x", "2023-01-02 00:00:00", "a", None, "btc", "failed"),
]
LEVELS = [("2023-01-02", "a", None, "2.0", "2023-01-01 00:00:00"), ("2023-01-02", "a", "mx", "4", None), ("2023-01-02", "a", "mx", "two", None)]


def test_a_bad_day_stands_out(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), {"deposit": DEPOSITS, "user_level": LEVELS, "user_id": [("2023-01-02", "a"), ("2023-01-02", "a")]})
    rows = queries.dq_report_by_arrival_day(spark, folder).collect()
    failed = {(row["feed"], row["rule"], row["column_name"]): row["unexpected_count"] for row in rows if not row["success"]}
    assert failed == {
        ("deposit", "not_null", "id"): 2, ("deposit", "not_null", "event_timestamp"): 2, ("deposit", "not_null", "user_id"): 1,
        ("deposit", "not_null", "amount"): 3, ("deposit", "not_null", "tx_status"): 1, ("deposit", "unique", "id"): 2, ("deposit", "between", "amount"): 1,
        ("user_level", "not_null", "jurisdiction"): 1, ("user_level", "in_set", "level"): 1, ("user_id", "unique", "user_id"): 2,
    }
    assert {row["arrival_date"] for row in rows if not row["success"]} == {BAD}
    assert {row["row_count"] for row in rows if row["feed"] == "deposit" and row["arrival_date"] == GOOD} == {2}
