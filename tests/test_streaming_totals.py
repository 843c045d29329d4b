"""Streamed deposit totals equal those of all files, also when files land out of order or a batch is repeated."""

from __future__ import annotations

from collections import Counter

from ledgerlake.plans.analytics import daily_deposit_totals
from ledgerlake.operators.clean import build_silver
from ledgerlake.schemas import DEPOSIT
from ledgerlake.sources.landing import read_landing
from ledgerlake.streaming.totals import stream_daily_totals

HEADER = "id,event_timestamp,user_id,amount,currency,tx_status\n"
# Made-up files. The second comes later but landed earlier, so its row for id 1 counts.
LATER = "1,2023-01-05 10:00:00,a,10,usd,complete\n2,2023-01-05 11:00:00,a,-4,usd,complete\n3,,a,5,usd,complete\n"
EARLIER = "1,2023-01-04 10:00:00,a,12.5,btc,pending\n4,2023-03-05 00:00:00,b,1,usd,complete\nx,2023-01-05 00:00:00,b,2,usd,failed\n"


def land(folder, day: str, rows: str) -> None:
    path = folder / "landing" / "deposit" / f"dt={day}"
    path.mkdir(parents=True)
    (path / "batch-000.csv").write_text(HEADER + rows)


def test_totals_follow_the_files(spark, tmp_path):
    for day, rows, closed in (("2023-01-09", LATER, 0), ("2023-01-06", EARLIER, 2), (None, None, 2)):
        if day:
            land(tmp_path, day, rows)
        found = stream_daily_totals(spark, str(tmp_path), str(tmp_path / "store"), str(tmp_path / "progress")).collect()
        silver = build_silver(read_landing(spark, str(tmp_path), DEPOSIT), DEPOSIT)
        assert Counter(tuple(row)[:4] for row in found) == Counter(map(tuple, daily_deposit_totals(silver).collect()))
        assert sum(row["closed"] for row in found) == closed
