"""Column-level functions: coercion of landed text and UTC calendar helpers."""

from ledgerlake.functions.coerce import (
    on_utc_day,
    strip_blanks,
    to_amount,
    to_instant,
    to_text,
    to_whole_number,
    utc_date,
    utc_day_start,
)

__all__ = [
    "on_utc_day",
    "strip_blanks",
    "to_amount",
    "to_instant",
    "to_text",
    "to_whole_number",
    "utc_date",
    "utc_day_start",
]
