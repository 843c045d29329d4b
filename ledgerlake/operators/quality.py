"""Data-quality rules over the silver and gold tables.

Rules are data. For each table, every not-null, range and set rule is
compiled into one aggregation, so a table is scanned once whatever the
number of rules; each uniqueness rule adds one grouped count, aggregated on
the map side before its shuffle. The report has one row per rule;
failing rules are reported, never raised.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.calendar import WEEKDAYS

COLUMN_EXISTS = "column_exists"
NOT_NULL = "not_null"
UNIQUE = "unique"
BETWEEN = "between"
IN_SET = "in_set"

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("unexpected_count", T.LongType()),
        T.StructField("success", T.BooleanType()),
    ]
)


@dataclass(frozen=True)
class Rule:
    table: str
    kind: str
    column: str
    min_value: float | None = None
    max_value: float | None = None
    values: tuple = ()


def _exists_and_filled(table: str, columns: Iterable[str]) -> list[Rule]:
    rules = []
    for c in columns:
        rules += [Rule(table, COLUMN_EXISTS, c), Rule(table, NOT_NULL, c)]
    return rules


SILVER_RULES: tuple[Rule, ...] = (
    *_exists_and_filled("silver_deposit", ["id", "event_timestamp", "user_id", "amount", "currency", "tx_status"]),
    Rule("silver_deposit", UNIQUE, "id"),
    Rule("silver_deposit", BETWEEN, "amount", min_value=0),
    *_exists_and_filled("silver_event", ["id", "event_timestamp", "user_id", "event_name"]),
    Rule("silver_event", UNIQUE, "id"),
    *_exists_and_filled("silver_user_id", ["user_id"]),
    Rule("silver_user_id", UNIQUE, "user_id"),
    *_exists_and_filled("silver_user_level", ["user_id", "jurisdiction"]),
    Rule("silver_user_level", COLUMN_EXISTS, "level"),
    Rule("silver_user_level", IN_SET, "level", values=(1, 2, 3)),
    *_exists_and_filled("silver_withdrawals", ["id", "event_timestamp", "user_id", "amount", "currency"]),
    Rule("silver_withdrawals", UNIQUE, "id"),
    Rule("silver_withdrawals", BETWEEN, "amount", min_value=0),
)

GOLD_RULES: tuple[Rule, ...] = (
    *_exists_and_filled("fact_transactions", ["transaction_id", "transaction_timestamp", "entity_id", "amount"]),
    Rule("fact_transactions", UNIQUE, "transaction_id"),
    Rule("fact_transactions", BETWEEN, "amount", min_value=0),
    *_exists_and_filled("dim_entity", ["entity_id", "jurisdiction", "user_level"]),
    Rule("dim_entity", UNIQUE, "entity_id"),
    *_exists_and_filled("dim_date", ["full_date"]),
    Rule("dim_date", IN_SET, "day_of_week", values=WEEKDAYS),
    Rule("dim_date", BETWEEN, "month", min_value=1, max_value=12),
    Rule("dim_date", BETWEEN, "year", min_value=2000, max_value=2100),
)


def _outside(rule: Rule, c: Column) -> Column:
    """A non-NULL value breaks a range or set rule (NaN is outside every range)."""
    if rule.kind == BETWEEN:
        bad = F.lit(False)
        if rule.min_value is not None:
            bad = bad | (c < F.lit(rule.min_value))
        if rule.max_value is not None:
            bad = bad | (c > F.lit(rule.max_value))
        bad = bad | F.isnan(c.cast("double"))
        return c.isNotNull() & bad
    if rule.kind == IN_SET:
        return c.isNotNull() & ~c.isin(*rule.values)
    raise ValueError(rule.kind)


def failing(rule: Rule, c: Column) -> Column:
    """Row-level test of a not-null, range or set rule."""
    if rule.kind == NOT_NULL:
        return c.isNull()
    return _outside(rule, c)


def validate_table(df: DataFrame, table: str, rules: Sequence[Rule]) -> DataFrame:
    """One report row per rule of one table.

    With at most one uniqueness rule, the whole suite is one shuffle: rows
    are grouped by the unique column (partial aggregation on the map side
    keeps a hot value to one row per task), every other rule is counted per
    group, and a second aggregation adds the groups up.
    """
    present = set(df.columns)
    scalar = [r for r in rules if r.kind in (NOT_NULL, BETWEEN, IN_SET) and r.column in present]
    unique = [r for r in rules if r.kind == UNIQUE and r.column in present]

    partial = [F.count(F.lit(1)).alias("_rows")]
    partial += [F.count_if(failing(r, F.col(r.column))).alias(f"_r{i}") for i, r in enumerate(scalar)]
    if len(unique) == 1:
        u = unique[0].column
        per_value = df.groupBy(u).agg(*partial)
        repeated = F.when(F.col(u).isNotNull() & (F.col("_rows") > 1), F.col("_rows"))
        counts = per_value.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("_rows"),
            *[F.coalesce(F.sum(f"_r{i}"), F.lit(0)).alias(f"_r{i}") for i in range(len(scalar))],
            F.coalesce(F.sum(repeated), F.lit(0)).alias(f"_u_{u}"),
        )
        separate = []
    else:
        counts = df.agg(*partial)
        separate = unique

    def report_row(rule: Rule, unexpected: Column) -> Column:
        return F.struct(
            F.lit(rule.kind).alias("rule"),
            F.lit(rule.column).alias("column_name"),
            unexpected.cast("bigint").alias("unexpected_count"),
        )

    rows = []
    for rule in rules:
        if rule.column not in present:
            rows.append(report_row(rule, F.lit(None)))
        elif rule.kind == COLUMN_EXISTS:
            rows.append(report_row(rule, F.lit(0)))
        elif rule.kind == UNIQUE:
            if rule not in separate:
                rows.append(report_row(rule, F.col(f"_u_{rule.column}")))
        else:
            rows.append(report_row(rule, F.col(f"_r{scalar.index(rule)}")))
    report = None
    if rows:
        report = counts.select(F.col("_rows").cast("bigint").alias("row_count"), F.inline(F.array(*rows)))

    for rule in separate:
        per_value = df.groupBy(rule.column).agg(F.count(F.lit(1)).alias("_n"))
        repeated = F.when(F.col(rule.column).isNotNull() & (F.col("_n") > 1), F.col("_n"))
        part = per_value.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.lit(rule.kind).alias("rule"),
            F.lit(rule.column).alias("column_name"),
            F.coalesce(F.sum(repeated), F.lit(0)).cast("bigint").alias("unexpected_count"),
        )
        report = part if report is None else report.unionByName(part)

    return report.select(
        F.lit(table).alias("table_name"),
        "rule",
        "column_name",
        "row_count",
        "unexpected_count",
        F.coalesce(F.col("unexpected_count") == 0, F.lit(False)).alias("success"),
    )


def validate(tables: dict[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Report for several tables; rules of tables not given are skipped."""
    out = None
    for table in dict.fromkeys(r.table for r in rules):
        if table not in tables:
            continue
        part = validate_table(tables[table], table, [r for r in rules if r.table == table])
        out = part if out is None else out.unionByName(part)
    return out


def value_text(c: Column, data_type: T.DataType) -> Column:
    """A value as text: timestamps with six fraction digits, doubles in shortest round-trip form."""
    if isinstance(data_type, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return shortest_double_text(c)
    return c.cast("string")


def shortest_double_text(c: Column) -> Column:
    """Shortest round-trip text of a double, positional for exponents -4 to 15.

    Spark prints doubles with Java's rules (scientific below 1e-3 and from
    1e7 on); this rewrites those into positional or 'd.ddde+XX' form.
    """
    s = c.cast("string")
    mantissa = F.substring_index(s, "E", 1)
    exponent = F.substring_index(s, "E", -1).try_cast("int")
    negative = F.startswith(mantissa, F.lit("-"))
    sign = F.when(negative, F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"[-.]", ""), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    n = F.length(digits)
    int_len = exponent + 1
    positive_exp = F.concat(
        F.rpad(digits, F.greatest(int_len, F.lit(0)), "0").substr(F.lit(1), int_len),
        F.lit("."),
        F.when(n > int_len, digits.substr(int_len + 1, F.lit(1000))).otherwise(F.lit("0")),
    )
    negative_exp = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    scientific = F.concat(
        F.substring(digits, 1, 1),
        F.when(n > 1, F.concat(F.lit("."), digits.substr(F.lit(2), F.lit(1000)))).otherwise(F.lit("")),
        F.lit("e"),
        F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exponent).cast("string"), 2, "0"),
    )
    rewritten = F.concat(
        sign,
        F.when((exponent >= 0) & (exponent < 16), positive_exp)
        .when((exponent < 0) & (exponent >= -4), negative_exp)
        .otherwise(scientific),
    )
    special = s.isin("NaN", "Infinity", "-Infinity")
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(special, F.when(s == "NaN", "nan").when(s == "Infinity", "inf").otherwise("-inf"))
        .when(F.contains(s, F.lit("E")), rewritten)
        .otherwise(s)
    )


def failing_rows(tables: dict[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Every (rule, table row) pair that breaks a row-level rule, with the value as text.

    All rules that look at one row at a time share one pass over their table. A
    uniqueness rule lists every row whose value repeats: a grouped count finds the
    repeated values, and each is listed as often as it was counted.
    """
    parts = []
    for table in dict.fromkeys(r.table for r in rules if r.table in tables):
        df = tables[table]
        own = [r for r in rules if r.table == table and r.kind != COLUMN_EXISTS and r.column in df.columns]
        single = [F.when(failing(r, F.col(r.column)), finding(r, df)) for r in own if r.kind != UNIQUE]
        if single:
            parts.append(df.select(F.lit(table).alias("table_name"), F.inline(F.array_compact(F.array(*single)))))
        for rule in (r for r in own if r.kind == UNIQUE):
            values = df.select(rule.column).where(F.col(rule.column).isNotNull())
            repeated = values.groupBy(rule.column).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
            bad = as_often(repeated.select(finding(rule, df).alias("_found"), "_n"), "_n")
            parts.append(bad.select(F.lit(table).alias("table_name"), "_found.*"))
    return reduce(DataFrame.unionByName, parts) if parts else None


def as_often(rows: DataFrame, count: str, at_once: int = 10_000) -> DataFrame:
    """Each row as many times as its ``count`` says, in steps that stay small for a very frequent value."""
    starts = F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1, F.lit(at_once).cast("bigint"))
    steps = rows.withColumn("_start", F.explode(starts))
    size = F.least(F.col(count) - F.col("_start"), F.lit(at_once)).cast("int")
    return steps.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), size))).drop(count, "_start", "_copy")


def finding(rule: Rule, df: DataFrame) -> Column:
    """What is reported of a row that breaks ``rule``."""
    value = F.lit(None) if rule.kind == NOT_NULL else value_text(F.col(rule.column), df.schema[rule.column].dataType)
    return F.struct(
        F.lit(rule.kind).alias("rule"), F.lit(rule.column).alias("column_name"), value.cast("string").alias("value")
    )


def key_check(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Rows with a NULL in the key, and rows whose complete key repeats."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = (
        df.select(*keys, any_null.alias("_null"))
        .groupBy(*keys, "_null")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    counts = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.coalesce(F.sum(F.when(~F.col("_null") & (F.col("_n") > 1), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("duplicate_key_rows"),
    )
    return counts.select(
        F.lit(table).alias("table_name"),
        "row_count",
        "null_key_rows",
        "duplicate_key_rows",
        ((F.col("null_key_rows") == 0) & (F.col("duplicate_key_rows") == 0)).alias("success"),
    )


class KeyCheckFailed(ValueError):
    """A table's key has NULLs or repeats; the table was not written."""


def validate_days(rows: DataFrame, day: str, rules: Sequence[Rule]) -> DataFrame:
    """One report row per value of ``day`` and rule; values repeat only within a day.

    ``rules`` may hold one uniqueness rule. As in ``validate_table``, rows are
    first counted per unique value, which keeps a hot value small.
    """
    unique = [r for r in rules if r.kind == UNIQUE]
    others = [r for r in rules if r.kind in (NOT_NULL, BETWEEN, IN_SET)]
    failures = [F.count_if(failing(r, F.col(r.column))).alias(f"_r{i}") for i, r in enumerate(others)]
    counts = rows.groupBy(day, *[r.column for r in unique]).agg(F.count("*").alias("_rows"), *failures)
    repeated = [F.sum(F.when(F.col(r.column).isNotNull() & (F.col("_rows") > 1), F.col("_rows")).otherwise(0)).alias("_u") for r in unique]
    counts = counts.groupBy(day).agg(F.sum("_rows").alias("row_count"), *[F.sum(f"_r{i}").alias(f"_r{i}") for i in range(len(others))], *repeated)
    names = [(r, f"_r{i}") for i, r in enumerate(others)] + [(r, "_u") for r in unique]
    report = F.array(*[
        F.struct(F.lit(r.kind).alias("rule"), F.lit(r.column).alias("column_name"), F.col(name).alias("unexpected_count")) for r, name in names
    ])
    return counts.select(day, "row_count", F.inline(report)).select(
        day, "rule", "column_name", "row_count", "unexpected_count", (F.col("unexpected_count") == 0).alias("success")
    )
