"""Point-in-time joins with accounts spread over several join keys."""

from __future__ import annotations

from ledgerlake import queries
from ledgerlake.operators import facts, scd


def test_salted_point_in_time_join_equals_plain(spark, small_tables):
    lg = queries.ledger(spark, small_tables)
    deposits = facts.facts_of_type(lg.fact_transactions, facts.DEPOSIT)
    dim = lg.dim_entity()
    hot = scd.hot_entities(deposits, 50)
    assert hot.count() > 0
    plain = scd.at_time_of(deposits, dim, hot.limit(0))
    salted = scd.at_time_of(deposits, dim, hot)
    assert sorted(map(repr, plain.collect())) == sorted(map(repr, salted.collect()))


def test_estimated_users_are_close_on_every_day(spark, small_tables):
    exact = {row["day"]: row["active_users"] for row in queries.daily_active_users(spark, small_tables).collect()}
    found = {row["day"]: row["active_users_estimate"] for row in queries.approx_daily_active_users(spark, small_tables).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[day] - exact[day]) <= 0.05 * exact[day] for day in exact)
