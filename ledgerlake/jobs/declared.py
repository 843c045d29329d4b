"""Build gold tables from their declarations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerlake import configure
from ledgerlake.jobs.refresh import write_checked
from ledgerlake.plans.declared import GoldTable
from ledgerlake.sources import tables


def build(table: GoldTable, sources: Mapping[str, DataFrame], store_dir: str) -> DataFrame:
    """Build a declared table; returns it as SQL users see it, read by its name.

    The tables that it reads are taken from ``sources``, stored, and made readable
    by name in a session of their own, so no view of the caller is replaced. The
    result replaces an older copy only if its keys are neither NULL nor
    repeated. It is exported as headed CSV and published by name.
    """
    spark = next(iter(sources.values())).sparkSession
    own = configure(spark.newSession())
    for name in table.reads:
        path = f"{store_dir}/{name}"
        tables.write_table(sources[name], path)
        tables.read_table(own, path).createOrReplaceTempView(name)
    built = write_checked(own.sql(table.sql), table.name, table.keys, f"{store_dir}/{table.name}")
    tables.export_csv(built, f"{store_dir}/export/{table.name}")
    tables.publish(built, table.name, f"{store_dir}/published/{table.name}")
    spark.catalog.refreshTable(table.name)
    return spark.table(table.name)
