"""Steps that must not move or join whole tables."""

from __future__ import annotations

from ledgerlake.operators import quality
from ledgerlake.sources import daily, tables


def test_repeated_values_are_listed_from_their_counts(spark):
    rows = spark.range(0, 25_003).selectExpr("if(id < 25000, 'a', if(id < 25002, 'b', 'c')) AS user_id")
    found = quality.failing_rows({"users": rows}, [quality.Rule("users", quality.UNIQUE, "user_id")])
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {r["value"]: r["count"] for r in found.groupBy("value").count().collect()} == {"a": 25_000, "b": 2}


def test_a_load_is_written_where_its_rows_are(spark, tmp_path):
    rows = spark.range(0, 40, 1, 4).selectExpr("id", f"date_add(DATE '2023-01-01', CAST(id % 2 AS int)) AS {daily.DAY}")
    daily.write_load(rows, str(tmp_path / "table"), "first")
    stored = tables.read_table(spark, str(tmp_path / "table"))
    assert stored.count() == 40
    assert len(stored.inputFiles()) == 4
