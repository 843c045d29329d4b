"""Column expressions that turn landed text into typed values.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation; none is a Python UDF. Each is exact: numbers
never pass through floating point on their way to an integer, and
timestamps are assembled from their fields rather than guessed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal notation with optional sign, fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NUMBER_PARTS = r"^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$"

# ISO-8601 calendar date, optionally 'T' or a space and a time with optional
# seconds, fraction and zone ('Z' or +HH:MM / -HH:MM).
TIMESTAMP_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    ``body`` reads its argument many times; binding keeps the (regular
    expression) work behind ``value`` from being repeated per reference.
    """
    return F.transform(F.array(value), body)[0]


# Characters removed from both ends before a number is read.
BLANKS = " \t\n\r\f\u000b"
DIGITS = "0123456789"


def strip_blanks(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(BLANKS))


def number_parts(c: Column | str) -> Column:
    """Split decimal text into [sign, integer digits, fraction digits, exponent].

    NULL when the trimmed text is not in decimal notation. One regular
    expression pass per row; the pieces are then read by cheap array access.
    """
    t = strip_blanks(c)
    return F.when(t.rlike(NUMBER_PATTERN), F.split(F.regexp_replace(t, _NUMBER_PARTS, "$1|$2|$3|$4"), r"\|"))


def whole_number_from_parts(parts: Column | str, data_type: str = "bigint") -> Column:
    """Integer value of split decimal text, NULL unless it is a whole number in range.

    The digits are shifted by the exponent as text and only the resulting
    integer text is cast, so no value passes through floating point.
    """
    p = _col(parts)
    sign, int_part, frac_part, exp_text = p[0], p[1], p[2], p[3]
    exponent = F.when(exp_text == "", F.lit(0)).otherwise(exp_text.try_cast("int"))
    int_digits = F.regexp_replace(int_part, "^0+", "")
    significant = F.regexp_replace(F.concat(int_digits, frac_part), "0+$", "")
    pad = F.length(int_digits) + exponent - F.length(significant)
    int_text = F.concat(
        F.when(sign == "-", F.lit("-")).otherwise(F.lit("")),
        significant,
        F.repeat(F.lit("0"), F.greatest(pad, F.lit(0))),
    )
    return (
        F.when(p.isNull(), F.lit(None).cast(data_type))
        .when(significant == "", F.lit(0).cast(data_type))
        .when(exponent.isNull() | (pad < 0) | (pad > 40), F.lit(None).cast(data_type))
        .otherwise(int_text.try_cast(data_type))
    )


PLAIN_INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def to_whole_number(c: Column | str, data_type: str = "bigint") -> Column:
    """Parse text to an integer type, NULL unless it is a whole number in range.

    Accepts decimal or exponent notation after trimming ('7.0' is 7, '1e3' is
    1000) and keeps every digit ('9007199254740993' stays exact). Plain digit
    strings, the common case, are cast directly; only other notations are
    split into their pieces.
    """
    t = strip_blanks(c)
    # Plain digits with an optional sign cast directly; ``coalesce`` only
    # evaluates the general path for text the direct cast rejects.
    return F.coalesce(t.try_cast(data_type), _bind(number_parts(t), lambda p: whole_number_from_parts(p, data_type)))


def to_amount(c: Column | str) -> Column:
    """Parse decimal text to the nearest double; anything else becomes 0.0.

    NaN, infinities, thousands separators, letters, empty text and NULL all
    give 0.0, so the result is never NULL and never NaN.
    """
    t = strip_blanks(c)
    value = t.try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    # Digits, one point and a leading sign need no pattern match: the cast
    # has already checked their order. Anything else ('1e3', '1d', 'NaN')
    # is matched against the decimal pattern.
    plain = F.translate(t, DIGITS + ".+-", "") == ""
    return F.when(finite & (plain | t.rlike(NUMBER_PATTERN)), value).otherwise(F.lit(0.0))


def to_text(c: Column | str) -> Column:
    """Missing text becomes ''; all other text is kept byte for byte."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def instant_parts(c: Column | str) -> Column:
    """Split ISO-8601 text into [year, month, day, hour, minute, second, fraction, zone].

    NULL when the text does not have the ISO-8601 layout; absent pieces are ''.
    """
    t = _col(c)
    pieces = "$1|$2|$3|$4|$5|$6|$7|$8"
    return F.when(t.rlike(TIMESTAMP_PATTERN), F.split(F.regexp_replace(t, TIMESTAMP_PATTERN, pieces), r"\|"))


def instant_from_parts(parts: Column | str) -> Column:
    """UTC timestamp of split ISO-8601 text, floored to microseconds; NULL if impossible."""
    p = _col(parts)

    def number(text: Column) -> Column:
        return text.try_cast("int")

    year, month, day = number(p[0]), number(p[1]), number(p[2])
    has_time = p[3] != ""
    hour = F.when(has_time, number(p[3])).otherwise(F.lit(0))
    minute = F.when(has_time, number(p[4])).otherwise(F.lit(0))
    second_text = F.when(p[5] == "", F.lit("00")).otherwise(p[5])
    micros_text = F.substring(F.concat(p[6], F.lit("000000")), 1, 6)
    seconds = F.concat(second_text, F.lit("."), micros_text).try_cast("decimal(8,6)")
    zone = p[7]
    zone_hours = number(F.substring(zone, 2, 2))
    zone_minutes = number(F.substring(zone, 5, 2))
    fixed_zone = (zone == "") | (zone == "Z")
    offset_minutes = F.when(fixed_zone, F.lit(0)).otherwise(
        F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1)) * (zone_hours * 60 + zone_minutes)
    )
    zone_ok = fixed_zone | ((zone_hours < 24) & (zone_minutes < 60))
    valid = (year >= 1) & (hour < 24) & (minute < 60) & (number(second_text) < 60) & zone_ok
    local = F.try_make_timestamp(year, month, day, hour, minute, seconds, F.lit("UTC"))
    utc_micros = F.unix_micros(local) - offset_minutes.cast("long") * F.lit(60_000_000)
    return F.when(p.isNotNull() & valid & local.isNotNull(), F.timestamp_micros(utc_micros))


# Times that Spark's own cast reads in the same way: seconds are given, with six digits of
# a fraction at most, and an offset is under 18 hours.
CASTABLE_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
    r"(?:Z|[+-](?:0[0-9]|1[0-7]):[0-5][0-9])?\z"
)


def cast_instant(t: Column) -> Column:
    """Text that matches ``CASTABLE_PATTERN`` as a UTC timestamp, whatever the session time zone."""
    zoned = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
    return F.when(zoned, t).otherwise(F.concat(t, F.lit("Z"))).try_cast("timestamp")


def to_instant(c: Column | str) -> Column:
    """Parse ISO-8601 text to a UTC timestamp, floored to microseconds.

    A calendar date, optionally followed by 'T' or a space and a time with
    optional seconds and fraction, optionally followed by 'Z' or an offset.
    No zone means UTC; an offset is converted, which may move the date.
    Impossible dates, a time without a date, other layouts, empty text and
    NULL give NULL. For many rows prefer ``conform_to_schema``, which splits
    the text once per row.
    """
    t = _col(c)
    return F.when(t.rlike(CASTABLE_PATTERN), cast_instant(t)).otherwise(_bind(instant_parts(t), instant_from_parts))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_start(day) -> Column:
    """Timestamp of 00:00 UTC on ``day`` (a date or 'YYYY-MM-DD' text)."""
    return F.timestamp_micros(
        F.unix_date(F.lit(str(day)).cast("date")).cast("long") * F.lit(MICROS_PER_DAY)
    )


def on_utc_day(ts: Column | str, day) -> Column:
    """``ts`` falls on the UTC date ``day``.

    Written as a half-open timestamp range so the Parquet scan can skip row
    groups; NULL times are on no day.
    """
    start = utc_day_start(day)
    return (_col(ts) >= start) & (_col(ts) < start + F.expr("INTERVAL 1 DAY"))


def timestamp_literal(value) -> Column:
    """A UTC timestamp literal from a datetime (read as UTC wall time) or ISO text."""
    if isinstance(value, Column):
        return value
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp")
