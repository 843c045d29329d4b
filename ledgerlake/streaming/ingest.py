"""Keep silver and gold tables current from streams of landing files.

Landing files are read with Structured Streaming's file source, which
records in its checkpoint which files were processed: each file is taken
once, and a restart continues with the files not yet taken. Every
micro-batch goes through ``foreachBatch``:

* Keyed tables are stored merge-on-read. A micro-batch appends, into a
  folder named after its batch id, its first landed row per key. Readers keep
  the earliest landed row per key. A retried micro-batch rewrites its own
  folder, so it never writes a row twice, and files that arrive out of order
  still resolve to the earliest landed row. What is stored already is not read
  again, so a micro-batch costs the same however many came before it.
* The entity dimension is stored in the same way: a micro-batch appends the
  whole timelines of the users it touches, and readers take each user's latest.
* Last logins are kept from the merged silver event table; each
  micro-batch also appends the latest login of each user it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.jobs.keyed import EPOCH, append_winners, read_keyed, write_batch
from ledgerlake.operators import clean, facts, scd
from ledgerlake.schemas import DIM_ENTITY, FEEDS, INGEST_ORDER, USER_ID, USER_LEVEL, Feed
from ledgerlake.session import ensure_checkpoint_dir
from ledgerlake.sources import tables
from ledgerlake.sources.landing import position_batch, stream_landing


def ingest_feed_batch(spark: SparkSession, batch: DataFrame, epoch: int, feed: Feed, silver_path: str) -> DataFrame:
    """Coerce one micro-batch of a feed and append its possible winners to the silver store."""
    coerced = clean.conform_to_schema(position_batch(batch, feed), feed.schema)
    return append_winners(spark, coerced.select(*INGEST_ORDER, *feed.columns), feed.keys, silver_path, epoch)


def store_feed_batch(batch: DataFrame, epoch: int, feed: Feed, silver_path: str) -> DataFrame:
    """Append the first landed row per key of one micro-batch to the silver store; returns them as stored."""
    return write_batch(clean.first_landed(position_batch(batch, feed), feed), silver_path, epoch)


def run_available(query_builder, checkpoint: str) -> None:
    """Run a stream over all files that it hasn't taken yet, then stop."""
    ensure_checkpoint_dir(query_builder._df.sparkSession)
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_silver(
    spark: SparkSession, base: str, feed_name: str, silver_path: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Process all landed files of a feed not yet taken; returns the silver table."""
    feed = FEEDS[feed_name]

    def each(batch: DataFrame, epoch: int) -> None:
        store_feed_batch(batch, epoch, feed, silver_path)

    run_available(stream_landing(spark, base, feed, files_per_batch).writeStream.foreachBatch(each), checkpoint)
    return read_keyed(spark, silver_path, feed.keys, feed.columns)


def stream_facts(
    spark: SparkSession, base: str, store_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep silver deposits, silver withdrawals and the fact table current; returns the fact table.

    Each micro-batch appends the fact rows of the silver rows it appended,
    under the same batch id, so the fact table never runs ahead of silver.
    """
    for feed_name, kind in (("deposit", facts.DEPOSIT), ("withdrawals", facts.WITHDRAWAL)):
        feed = FEEDS[feed_name]
        silver_path = f"{store_dir}/{feed.silver_table}"
        fact_path = f"{store_dir}/fact_transactions/transaction_type={kind}"

        def each(batch: DataFrame, epoch: int, feed=feed, silver_path=silver_path, fact_path=fact_path, kind=kind):
            appended = store_feed_batch(batch, epoch, feed, silver_path)
            positioned = appended.select(
                F.col("id").alias("transaction_id"),
                F.col("event_timestamp").alias("transaction_timestamp"),
                F.col("user_id").alias("entity_id"),
                "amount",
                "tx_status",
                *INGEST_ORDER,
            )
            write_batch(positioned, fact_path, epoch)

        run_available(
            stream_landing(spark, base, feed, files_per_batch).writeStream.foreachBatch(each),
            f"{checkpoint_dir}/{feed_name}",
        )
    stored = tables.read_table(spark, f"{store_dir}/fact_transactions").drop(EPOCH)
    latest = clean.keep_first(stored, ("transaction_id", "transaction_type"))
    return latest.select("transaction_id", "transaction_timestamp", "entity_id", "amount", "tx_status", "transaction_type")


def merge_timelines(spark: SparkSession, store_dir: str, epoch: int, new_users: DataFrame, new_levels: DataFrame) -> None:
    """Write the timelines of all users in a micro-batch, whose rows are in the silver store already."""
    touched = new_users.select("user_id").union(new_levels.select("user_id")).distinct()
    silver = []
    for feed in (USER_ID, USER_LEVEL):
        stored = tables.read_table(spark, f"{store_dir}/{feed.silver_table}").where(F.col(EPOCH) <= epoch).drop(EPOCH)
        silver.append(clean.keep_first(stored.join(touched, "user_id", "left_semi"), feed.keys))
    write_batch(scd.dim_entity(*silver), f"{store_dir}/dim_entity", epoch)


def read_timelines(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored dimension: of each user, the versions that the latest micro-batch has written."""
    path = f"{store_dir}/dim_entity"
    if not tables.table_exists(spark, path):
        return spark.createDataFrame([], DIM_ENTITY)
    latest = F.max(EPOCH).over(Window.partitionBy("entity_id"))
    stored = tables.read_table(spark, path).withColumn("_latest", latest)
    return stored.where(F.col(EPOCH) == F.col("_latest")).select(*DIM_ENTITY.fieldNames())


def stream_dimension(
    spark: SparkSession, base: str, store_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Merge streams of registry and level files into the stored dimension; returns it.

    Both feeds are read as one stream (a union of two file sources) so that
    one ``foreachBatch`` sees a micro-batch's registrations and level events
    together and merges them into one state.
    """
    shape = ["kind", "value", *USER_LEVEL.columns, "_path", "_block"]
    registry = stream_landing(spark, base, USER_ID, files_per_batch).select(
        F.lit("user_id").alias("kind"),
        F.col("value"),
        *[F.lit(None).cast("string").alias(c) for c in USER_LEVEL.columns],
        "_path",
        "_block",
    )
    levels = stream_landing(spark, base, USER_LEVEL, files_per_batch).select(
        F.lit("user_level").alias("kind"), F.lit(None).cast("string").alias("value"), *USER_LEVEL.columns, "_path", "_block"
    )
    both = registry.select(*shape).unionByName(levels.select(*shape))

    def each(batch: DataFrame, epoch: int) -> None:
        new = []
        for feed, columns in ((USER_ID, ["value"]), (USER_LEVEL, USER_LEVEL.columns)):
            rows = batch.where(F.col("kind") == feed.name).select(*columns, "_path", "_block")
            new.append(store_feed_batch(rows, epoch, feed, f"{store_dir}/{feed.silver_table}"))
        merge_timelines(spark, store_dir, epoch, *new)

    run_available(both.writeStream.foreachBatch(each), checkpoint)
    return read_timelines(spark, store_dir)


def stream_last_logins(
    spark: SparkSession, base: str, store_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Every user's last login from the stream of event files; returns the table.

    Each micro-batch merges its events into the stored silver event table
    (file-tracked, earliest landed row per id) and appends, per user it
    touched, the latest login among the rows it appended. A row that a
    late-arriving earlier copy of its id displaces is left out when the
    table is read, so the result equals the last logins over silver events;
    late rows count whenever they arrive.
    """
    feed = FEEDS["event"]
    silver_path = f"{store_dir}/{feed.silver_table}"
    updates_path = f"{store_dir}/last_login_updates"

    def each(batch: DataFrame, epoch: int) -> None:
        appended = store_feed_batch(batch, epoch, feed, silver_path)
        logins = appended.where((F.col("event_name") == "login") & F.col("event_timestamp").isNotNull())
        latest = logins.groupBy("user_id").agg(F.max("event_timestamp").alias("last_login"))
        write_batch(latest, updates_path, epoch)

    run_available(stream_landing(spark, base, feed, files_per_batch).writeStream.foreachBatch(each), checkpoint)
    events = read_keyed(spark, silver_path, feed.keys, feed.columns)
    return (
        events.where((F.col("event_name") == "login") & F.col("event_timestamp").isNotNull())
        .groupBy("user_id")
        .agg(F.max("event_timestamp").alias("last_login"))
    )
