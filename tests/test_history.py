"""The as-of join and the history of the dimension, against plain loops over made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from ledgerlake.operators import history, scd
from ledgerlake.operators.asof import latest_before

START = dt.datetime(2023, 1, 1)


def test_latest_before_matches_a_plain_loop(spark):
    chance = random.Random(1)

    def at() -> dt.datetime | None:
        return None if chance.random() < 0.05 else START + dt.timedelta(hours=chance.randint(0, 24 * 12))

    # "hot" holds most rows, and others have gaps of many days between logins.
    users = ["hot"] * 8 + ["a", "b", "", None]
    facts = [(k % 400, chance.choice(users), at()) for k in range(800)]
    logins = [(user, time) for user in users for time in (at() for _ in range(3 if user != "hot" else 40))]
    rows = spark.createDataFrame(facts, "id int, user string, made timestamp")
    instants = spark.createDataFrame(logins, "user string, made timestamp")
    expected = Counter()
    for number, user, made in facts:
        known = [time for other, time in logins if made and user is not None and other == user and time and time <= made]
        expected[number, user, made, max(known, default=None)] += 1
    for unit in ("HOUR", "DAY", "YEAR"):
        found = latest_before(rows, instants, "user", "made", "last_login", unit)
        assert Counter(map(tuple, found.collect())) == expected


def test_changes_replay_the_dimension_of_every_day(spark):
    chance = random.Random(2)
    days = [dt.date(2023, 3, 1) + dt.timedelta(days=k) for k in range(6)]
    users = [(f"u{k}", chance.choice(days[:4])) for k in range(30)]
    levels = []
    for k in range(33):
        # u0 has very many versions; three users are never registered.
        for hours in chance.sample(range(400), 120 if k == 0 else chance.randint(0, 9)):
            levels.append((f"u{k}", "mx", chance.randint(1, 3), START + dt.timedelta(hours=hours), chance.choice(days)))
    users = spark.createDataFrame(users, "user_id string, arrival_date date").cache()
    levels = spark.createDataFrame(levels, "user_id string, jurisdiction string, level int, event_timestamp timestamp, arrival_date date").cache()
    for rule in (scd.NEXT_START, scd.DAY_BEFORE):
        changes = history.dimension_changes(users, levels, rule).cache()
        before: dict = {}
        for day in days:
            arrived = [table.where(f"arrival_date <= '{day}'").drop("arrival_date") for table in (users, levels)]
            expected = scd.dim_entity(*arrived, end_rule=rule).collect()
            assert Counter(history.dimension_on(changes, day).collect()) == Counter(expected)
            now = {(row["entity_id"], row["event_timestamp"]): tuple(row) for row in expected}
            fresh = {(key, "update" if key in before else "insert") for key in now if now[key] != before.get(key)}
            own = changes.where(f"arrival_date = '{day}'").collect()
            assert Counter(((row["entity_id"], row["event_timestamp"]), row["change_type"]) for row in own) == Counter(fresh)
            before = now
