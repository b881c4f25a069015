"""Hourly event counts maintained continuously, each event id counted once.

The first arrival of every event id is kept in Spark's streaming state as
``min(struct(arrival time, landing path, row, date, hour, type))`` — an
aggregation whose result does not depend on the order rows meet inside a
micro-batch.  In update mode a batch emits every event id it touched; an id
is new exactly when its first arrival is in this batch (first == latest
arrival), and only new ids add to the counts.  There is no watermark: late
events always count, so the state grows with the number of distinct ids
(use the RocksDB state store provider at scale).  Every batch opens and
commits all partitions of that state, however few ids it brings, so batches
are bounded by bytes and not by a number of files.

Per-batch count deltas are written under the batch id, so a replayed batch
replaces its own delta; the counts are the sum of all deltas.  Every
``fold_every`` batches the deltas of committed batches are folded into one
segment, so readers never face one folder per batch.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions import lower_trim
from tidepool.sources.landing import FILE_COL, ROW_COL
from tidepool.sources.store import TableStore
from tidepool.streaming.ingest import landing_stream

STATE, DELTAS = "state", "hourly_event_deltas"
GROUP = ["event_date", "event_hour", "event_type"]


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Per event id: its first arrival (by batch time, path, row) and its latest arrival time."""
    valid = stream.where(
        F.col("event_id").isNotNull() & F.col("user_id").isNotNull() & F.col("received_at").isNotNull()
    ).withColumn("_arrived_at", F.current_timestamp())
    arrival = F.col("_arrived_at")
    return valid.groupBy("event_id").agg(
        F.min(
            F.struct(
                arrival.alias("at"),
                F.col(FILE_COL).alias("file"),
                F.col(ROW_COL).alias("row"),
                F.to_date("received_at").alias("event_date"),
                F.hour("received_at").cast("bigint").alias("event_hour"),
                lower_trim("event_type").alias("event_type"),
            )
        ).alias("first"),
        F.max(arrival).alias("latest"),
    )


_BATCH_SEGMENT = re.compile(r"/seg=(batch-(\d+)|folded-(\d+))\.")


def fold_hourly_deltas(store: TableStore, through_batch: int) -> None:
    """Merge the delta segments of batches up to ``through_batch`` into one summed segment.

    Only batches the stream has already committed may be folded: a replay can
    only re-deliver the batch in flight, whose segment is left alone.
    """
    current = store.current(STATE, DELTAS)
    if current is None:
        return
    folders = []
    for f in current.folders:
        m = _BATCH_SEGMENT.search(f + "/")
        if m and int(m.group(2) or m.group(3)) <= through_batch:
            folders.append(f)
    if len(folders) < 2:
        return

    def total(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*GROUP).agg(F.sum("events").cast("bigint").alias("events"))

    store.rewrite_folders(STATE, DELTAS, folders, total, f"folded-{through_batch:09d}")


def start_hourly_event_counts(
    spark: SparkSession, store: TableStore, landing_root: str, checkpoint: str, prefix: str = "",
    max_bytes_per_trigger: int = 1 << 30, available_now: bool = True, fold_every: int = 20,
) -> StreamingQuery:
    def each(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first.at") == F.col("latest"))
        delta = new.groupBy(*[F.col(f"first.{c}").alias(c) for c in GROUP]).agg(F.count(F.lit(1)).alias("events"))
        store.append(STATE, DELTAS, delta, segment=f"batch-{batch_id:09d}")
        if fold_every and batch_id and batch_id % fold_every == 0:
            fold_hourly_deltas(store, batch_id - 1)  # every earlier batch is committed

    stream = first_arrivals(landing_stream(spark, "events", landing_root, prefix, max_bytes_per_trigger))
    writer = stream.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_event_counts(store: TableStore) -> DataFrame:
    """Current counts per (event_date, event_hour, event_type)."""
    return (
        store.read(STATE, DELTAS)
        .groupBy(*GROUP)
        .agg(F.sum("events").cast("bigint").alias("events"))
        .where(F.col("events") > 0)
    )
