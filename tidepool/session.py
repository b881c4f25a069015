"""Session settings shared by every job.

Timestamps in the raw layer are zone-less wall-clock values, so the session
zone is pinned to UTC before any date or hour is derived.  Jobs that store
tables put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

DEFAULT_AS_OF = dt.datetime(2025, 7, 1)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.parquet.inferTimestampNTZ.enabled", "true")
    # JSON with a repeated key is valid; the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Coalescing keeps at least this much per task, so small jobs still use every
    # core while large shuffles stay bounded by the advisory partition size.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k")
    # Listing many partition folders runs as a Spark job; one task per core
    # lists many folders each instead of one tiny task per folder.
    spark.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        str(max(8, spark.sparkContext.defaultParallelism)),
    )
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/tidepool/{job}-{uuid.uuid4().hex[:12]}"


def as_timestamp(value: dt.datetime | str | None) -> dt.datetime:
    """Normalise an ``as_of`` argument to a naive UTC datetime."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    return value
