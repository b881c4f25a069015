"""The versioned Parquet store: overwrite, partition replacement, idempotent appends."""

from __future__ import annotations

import datetime as dt

from tidepool.sources.store import TableStore

SCHEMA = "k string, d date, v long"


def _rows(store_df):
    return sorted(tuple(r) for r in store_df.collect())


def test_overwrite_then_read_keeps_schema_and_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), new=True)
    df = spark.createDataFrame([("a", dt.date(2024, 1, 1), 1), ("b", None, 2)], SCHEMA)
    v = store.overwrite("s", "t", df, partition_by="d")
    assert v.version == 1 and set(v.partition_values) == {"2024-01-01", None}
    got = store.read("s", "t")
    assert got.columns == ["k", "d", "v"]
    assert _rows(got) == [("a", dt.date(2024, 1, 1), 1), ("b", None, 2)]


def test_replace_partitions_rewrites_only_affected_and_drops_emptied(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), new=True)
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    first = store.overwrite("s", "t", spark.createDataFrame([("a", d1, 1), ("b", d2, 2), ("c", d3, 3)], SCHEMA), "d")
    untouched = [f for f, p in zip(first.folders, first.partition_values) if p == "2024-01-03"]
    second = store.replace_partitions(
        "s", "t", spark.createDataFrame([("a", d1, 10)], SCHEMA), "d", ["2024-01-01", "2024-01-02"]
    )
    assert set(second.partition_values) == {"2024-01-01", "2024-01-03"}
    assert untouched[0] in second.folders  # the untouched date is not rewritten
    assert _rows(store.read("s", "t")) == [("a", d1, 10), ("c", d3, 3)]
    # The previous version is still readable: nothing was deleted.
    assert _rows(store.read("s", "t", first)) == [("a", d1, 1), ("b", d2, 2), ("c", d3, 3)]


def test_replayed_append_is_idempotent(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), new=True)
    batch = spark.createDataFrame([("a", dt.date(2024, 1, 1), 1)], SCHEMA)
    store.append("s", "t", batch, segment="batch-000000001")
    store.append("s", "t", spark.createDataFrame([("b", dt.date(2024, 1, 2), 2)], SCHEMA), segment="batch-000000002")
    store.append("s", "t", batch, segment="batch-000000001")
    assert _rows(store.read("s", "t")) == [("a", dt.date(2024, 1, 1), 1), ("b", dt.date(2024, 1, 2), 2)]


def test_reopened_store_finds_latest_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), new=True)
    store.overwrite("s", "t", spark.createDataFrame([("a", dt.date(2024, 1, 1), 1)], SCHEMA))
    store.overwrite("s", "t", spark.createDataFrame([("b", dt.date(2024, 1, 1), 2)], SCHEMA))
    again = TableStore(spark, str(tmp_path))
    assert again.current("s", "t").version == 2
    assert _rows(again.read("s", "t")) == [("b", dt.date(2024, 1, 1), 2)]
    assert again.current("s", "missing") is None


def test_compact_keeps_rows_in_fewer_folders(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), new=True)
    for i in range(4):
        store.append("s", "t", spark.createDataFrame([(f"k{i}", dt.date(2024, 1, 1), i)], SCHEMA), segment=f"b{i}")
    before = store.current("s", "t")
    after = store.compact("s", "t")
    assert len(before.folders) == 4 and len(after.folders) == 1
    assert _rows(store.read("s", "t")) == _rows(store.read("s", "t", before))



def test_two_open_stores_keep_each_others_appends(spark, tmp_path):
    one, other = TableStore(spark, str(tmp_path)), TableStore(spark, str(tmp_path))
    day = dt.date(2024, 1, 1)
    one.append("s", "t", spark.createDataFrame([("a", day, 1)], SCHEMA))
    assert other.exists("s", "t")
    one.append("s", "t", spark.createDataFrame([("b", day, 2)], SCHEMA))
    other.append("s", "t", spark.createDataFrame([("c", day, 3)], SCHEMA))
    assert _rows(TableStore(spark, str(tmp_path)).read("s", "t")) == [("a", day, 1), ("b", day, 2), ("c", day, 3)]


def test_small_merge_runs_no_jobs_beside_writing_its_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), new=True)
    rows = spark.createDataFrame([("a", dt.date(2024, 1, 1), 1)], SCHEMA)
    store.overwrite("s", "t", rows)

    def jobs(group, action):
        spark.sparkContext.setJobGroup(group, group)
        action()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    plain = jobs("plain write", lambda: rows.write.parquet(str(tmp_path / "plain")))
    assert jobs("small merge", lambda: store.add_changes("s", "t", rows, "k", "batch-1")) == plain
    spark.sparkContext.setJobGroup("other", "other")
    assert TableStore(spark, str(tmp_path / "store")).current("s", "t").changes == store.current("s", "t").changes
