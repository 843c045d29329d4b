"""The ledger's silver and gold tables as lazy DataFrames.

``Ledger`` derives every table from the landed feeds on demand, so a query
that needs only the fact table reads only the columns the fact table needs.
The same object can instead be pointed at stored tables (``from_store``),
which is how analysts query a published ledger without recomputing it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import calendar, clean, facts, scd
from ledgerlake.schemas import FEEDS
from ledgerlake.sources.landed import read_landed


class Ledger:
    """Silver and gold tables over one set of landed feeds."""

    def __init__(self, spark: SparkSession, landed: Callable[[str], DataFrame], stored: Callable[[str], DataFrame] | None = None):
        self.spark = spark
        self._landed = landed
        self._stored = stored
        self._silver: dict[str, DataFrame] = {}

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> Ledger:
        """A ledger over landed feed tables kept as Parquet in ``tables_dir``."""
        return cls(spark, lambda name: read_landed(spark, tables_dir, name))

    @classmethod
    def from_store(cls, spark: SparkSession, store_dir: str, fmt: str = "parquet") -> Ledger:
        """A ledger over silver and gold tables written by the refresh job."""

        def stored(name: str) -> DataFrame:
            return spark.read.format(fmt).load(f"{store_dir.rstrip('/')}/{name}")

        return cls(spark, lambda name: stored(FEEDS[name].bronze_table), stored)

    def landed(self, feed: str) -> DataFrame:
        return self._landed(feed)

    def silver(self, feed: str) -> DataFrame:
        if feed not in self._silver:
            spec = FEEDS[feed]
            if self._stored is not None:
                self._silver[feed] = self._stored(spec.silver_table)
            else:
                self._silver[feed] = clean.build_silver(self.landed(feed), spec)
        return self._silver[feed]

    @cached_property
    def fact_transactions(self) -> DataFrame:
        if self._stored is not None:
            return self._stored("fact_transactions")
        return facts.fact_transactions(self.silver("deposit"), self.silver("withdrawals"))

    def dim_entity(self, timeline: Sequence[str] = scd.PER_USER, end_rule: str = scd.NEXT_START) -> DataFrame:
        if self._stored is not None and tuple(timeline) == scd.PER_USER and end_rule == scd.NEXT_START:
            return self._stored("dim_entity")
        return scd.dim_entity(self.silver("user_id"), self.silver("user_level"), timeline, end_rule)

    @cached_property
    def dim_date(self) -> DataFrame:
        if self._stored is not None:
            return self._stored("dim_date")
        return calendar.dim_date(self.spark)

    def deposits(self) -> DataFrame:
        return facts.facts_of_type(self.fact_transactions, facts.DEPOSIT)

    def withdrawals(self) -> DataFrame:
        return facts.facts_of_type(self.fact_transactions, facts.WITHDRAWAL)
