"""ledgerlake: an account-activity ledger built on Spark DataFrames.

Raw feeds of deposits, withdrawals, user events, a user registry and user
level changes are landed as text (bronze), coerced and deduplicated (silver),
and modelled as a star schema (gold): a transaction fact table, a type-2
slowly changing entity dimension and a calendar. Business queries, quality
reports and incremental loads (batch or Structured Streaming) run on top.

Every operator is a function from DataFrames to a DataFrame, so Catalyst sees
one declarative plan and can prune columns, push filters into the Parquet
scan and reuse partitionings.
"""

from ledgerlake.session import configure, store_root

__all__ = ["configure", "store_root"]
