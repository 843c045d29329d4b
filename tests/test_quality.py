"""Each kind of quality rule catches a planted fault; key checks refuse bad gold tables."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake.jobs import refresh
from ledgerlake.operators import quality as Q


@pytest.fixture(scope="module")
def deposits(spark):
    # Made-up silver deposits: a NULL id, a repeated id, a negative and a NaN amount.
    rows = [
        (1, dt.datetime(2020, 1, 1), "a", 10.0, "mxn", "complete"),
        (2, dt.datetime(2020, 1, 2), "b", -3.5, "usd", "failed"),
        (2, dt.datetime(2020, 1, 3), "c", float("nan"), "usd", "complete"),
        (None, None, "d", 12345678.0, "mxn", "complete"),
    ]
    return spark.createDataFrame(
        rows,
        "id bigint, event_timestamp timestamp, user_id string, amount double, currency string, tx_status string",
    )


def _report(df, rules):
    return {(r.rule, r.column_name): r for r in Q.validate({"silver_deposit": df}, rules).collect()}


def test_rules_count_planted_faults(deposits):
    rules = [r for r in Q.SILVER_RULES if r.table == "silver_deposit"] + [Q.Rule("silver_deposit", Q.COLUMN_EXISTS, "missing")]
    rep = _report(deposits, rules)
    assert rep[("not_null", "id")].unexpected_count == 1
    assert rep[("not_null", "event_timestamp")].unexpected_count == 1
    assert rep[("unique", "id")].unexpected_count == 2
    assert rep[("between", "amount")].unexpected_count == 2
    assert rep[("column_exists", "id")].success
    missing = rep[("column_exists", "missing")]
    assert missing.unexpected_count is None and not missing.success
    assert all(r.row_count == 4 for r in rep.values())


def test_in_set_rule(spark):
    levels = spark.createDataFrame([(1,), (2,), (4,), (None,), (0,)], "level int")
    rep = {r.rule: r for r in Q.validate({"silver_user_level": levels}, [Q.Rule("silver_user_level", Q.IN_SET, "level", values=(1, 2, 3))]).collect()}
    assert rep["in_set"].unexpected_count == 2


def test_failing_rows_list_each_offending_row(deposits):
    rules = [r for r in Q.SILVER_RULES if r.table == "silver_deposit"]
    rows = Q.failing_rows({"silver_deposit": deposits}, rules).collect()
    got = sorted((r.rule, r.column_name, r.value) for r in rows if r.rule != "not_null")
    assert got == sorted(
        [("unique", "id", "2"), ("unique", "id", "2"), ("between", "amount", "-3.5"), ("between", "amount", "nan")]
    )
    assert Q.failing_rows({"silver_deposit": deposits}, rules).where("rule = 'not_null'").count() == 2


def test_shortest_double_text(spark):
    values = [12345678.0, -3.5, 5e-05, 0.00012, 1e16, 1234.5, 0.1]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(Q.shortest_double_text(df.x)).collect()]
    assert got == [repr(v) for v in values]


def test_key_check_refuses_to_write(spark, tmp_path):
    df = spark.createDataFrame([(1, "deposit"), (1, "deposit"), (None, "withdrawal")], "transaction_id bigint, transaction_type string")
    check = Q.key_check(df, "fact_transactions", ("transaction_id", "transaction_type")).collect()[0]
    assert (check.row_count, check.null_key_rows, check.duplicate_key_rows, check.success) == (3, 1, 2, False)
    with pytest.raises(Q.KeyCheckFailed):
        refresh.write_checked(df, "fact_transactions", ("transaction_id", "transaction_type"), str(tmp_path / "t"))
    assert not (tmp_path / "t").exists()


def test_failing_rows_read_a_table_as_often_for_many_rules_as_for_few(deposits):
    def scans(rules):
        found = Q.failing_rows({"silver_deposit": deposits}, rules)
        return found._jdf.queryExecution().optimizedPlan().collectLeaves().size()

    unique = Q.Rule("silver_deposit", Q.UNIQUE, "id")
    not_null = [Q.Rule("silver_deposit", Q.NOT_NULL, column) for column in deposits.columns]
    assert scans([unique, *not_null]) == scans([unique, not_null[0]]) == 2
