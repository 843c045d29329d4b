"""Session settings the library relies on, and where it keeps its tables."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Settings every job needs. Days are UTC days and stored timestamps keep
# microseconds; INT96 would lose neither but blocks timestamp pushdown.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Landing files are many and small; by default each of them is listed in a task of its own.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Only partitions present in the written DataFrame are replaced.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to a session (idempotent)."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions expose no SparkContext
        return None


def store_root(spark: SparkSession) -> str:
    """Shared folder for written tables: the cluster's checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is shared by every executor
    on a cluster. If a session has none (a local test session), one is set
    under the session's warehouse folder.
    """
    root = _checkpoint_dir(spark)
    if root is None:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_ledgerlake"
        spark.conf.set("spark.checkpoint.dir", root)
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable; returns the folder."""
    root = store_root(spark)
    try:
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    except Exception:
        pass
    return root


def dataset_store(spark: SparkSession, source: str, *parts: str) -> str:
    """Folder for tables derived from the input at ``source``.

    Tables built from different inputs never share a folder, so two inputs can
    be processed side by side; the same input always maps to the same folder,
    so a rerun replaces its earlier tables.
    """
    key = source if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(key.encode()).hexdigest()[:12]
    name = os.path.basename(key.rstrip("/")) or "input"
    return "/".join([store_root(spark), "ledgerlake", f"{name}-{tag}", *parts])


def new_store(spark: SparkSession) -> str:
    """A new folder for tables that one run builds from scratch."""
    return f"{store_root(spark)}/ledgerlake/run-{uuid.uuid4().hex}"
