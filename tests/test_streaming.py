"""Streaming staging upsert: the drained stream equals the batch model."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidepool.sources.landing import load_folder
from tidepool.sources.store import TableStore
from tidepool.streaming.events import hourly_event_counts, start_hourly_event_counts


def test_folding_deltas_keeps_the_counts(spark, tmp_path):
    import datetime as dt

    from tidepool.streaming.events import DELTAS, STATE, fold_hourly_deltas, hourly_event_counts

    store = TableStore(spark, str(tmp_path / "wh"), new=True)
    schema = "event_date date, event_hour bigint, event_type string, events bigint"
    day = dt.date(2025, 1, 1)
    for b, rows in enumerate([[(day, 1, "click", 2)], [(day, 1, "click", 1), (day, 2, None, 4)], [(day, 2, None, 1)]]):
        store.append(STATE, DELTAS, spark.createDataFrame(rows, schema), segment=f"batch-{b:09d}")
    before = sorted(tuple(r) for r in hourly_event_counts(store).collect())
    fold_hourly_deltas(store, 1)
    assert len(store.current(STATE, DELTAS).folders) == 2
    store.append(STATE, DELTAS, spark.createDataFrame([(day, 2, None, 1)], schema), segment="batch-000000002")
    assert sorted(tuple(r) for r in hourly_event_counts(store).collect()) == before


@pytest.fixture(scope="module")
def many_small_files(tmp_path_factory):
    """Landing files of one made-up event each."""
    root = tmp_path_factory.mktemp("many-small-files")
    at = pa.array([dt.datetime(2025, 1, 1, 10)], pa.timestamp("us"))
    for i in range(1001):
        pq.write_table(pa.table({"event_id": [f"e{i}"], "user_id": ["u"], "event_type": ["view"], "received_at": at}), root / f"{i:04d}.parquet")
    return str(root)


def _batches(query) -> int:
    query.awaitTermination()
    return len({p.batchId for p in query.recentProgress if p.numInputRows})


def test_hourly_counts_take_many_small_files_in_one_batch(spark, tmp_path, many_small_files):
    store = TableStore(spark, str(tmp_path / "store"))
    assert _batches(start_hourly_event_counts(spark, store, many_small_files, str(tmp_path / "checkpoint"))) == 1
    assert [r.events for r in hourly_event_counts(store).collect()] == [1001]


def test_tasks_of_a_load_read_many_small_files(spark, tmp_path, many_small_files):
    store, context = TableStore(spark, str(tmp_path / "store")), spark.sparkContext
    context.setJobGroup("small files", "load of many small files")
    try:
        load_folder(spark, store, "events", many_small_files, "")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("small files") for s in tracker.getJobInfo(job).stageIds]
    tasks = [info.numTasks for s in stages if (info := tracker.getStageInfo(s))]
    assert tasks and max(tasks) <= 2 * context.defaultParallelism
    assert store.read("raw", "events").select("event_id").distinct().count() == 1001
