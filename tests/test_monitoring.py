"""Load monitoring on hand-built listings and load logs (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from tidepool.plans import monitoring

D = dt.datetime
LISTING = "file_path string, table_name string, size_bytes bigint, last_modified timestamp_ntz"
HISTORY = (
    "file_name string, table_name string, status string, row_count bigint, "
    "first_error_message string, last_load_time timestamp_ntz"
)
AS_OF = D(2025, 3, 15)


def test_list_new_files_excludes_the_exact_cutoff(spark):
    listing = spark.createDataFrame(
        [
            ("raw/events/a.parquet", "events", 10, AS_OF - dt.timedelta(hours=1)),
            ("raw/events/b.parquet", "events", 10, AS_OF - dt.timedelta(minutes=59)),
            ("raw/events/_SUCCESS", "events", 0, AS_OF + dt.timedelta(hours=2)),
            ("raw/transactions/c.parquet", "transactions", 10, AS_OF),
        ],
        LISTING,
    )
    got = {r.file_path for r in monitoring.list_new_files(listing, "raw/events/", 1, AS_OF).collect()}
    assert got == {"raw/events/b.parquet", "raw/events/_SUCCESS"}


def test_ingest_status_uses_latest_attempt(spark):
    listing = spark.createDataFrame(
        [
            ("e/1.parquet", "events", 10, AS_OF), ("e/2.parquet", "events", 10, AS_OF),
            ("e/3.parquet", "events", 10, AS_OF), ("e/_SUCCESS", "events", 0, AS_OF),
        ],
        LISTING,
    )
    history = spark.createDataFrame(
        [
            ("e/1.parquet", "events", "LOAD_FAILED", None, "row 3: event_id is null", D(2025, 3, 1)),
            ("e/1.parquet", "events", "LOADED", 10, None, D(2025, 3, 2)),
            ("e/2.parquet", "events", "LOAD_FAILED", None, "bad", D(2025, 3, 3)),
            ("e/gone.parquet", "events", "LOADED", 5, None, D(2025, 3, 4)),
        ],
        HISTORY,
    )
    r = monitoring.ingest_status(listing, history).first()
    assert (r.pending_files, r.loaded_files, r.failed_files) == (1, 2, 1)
    assert r.last_load_time == D(2025, 3, 4)
    unloaded = {u.file_path: u for u in monitoring.unloaded_files(listing, history).collect()}
    assert set(unloaded) == {"e/2.parquet", "e/3.parquet"}
    assert (unloaded["e/2.parquet"].attempts, unloaded["e/2.parquet"].last_error) == (1, "bad")
    assert (unloaded["e/3.parquet"].attempts, unloaded["e/3.parquet"].last_error) == (0, None)


def test_error_kinds_group_messages_that_differ_in_numbers_and_values(spark):
    history = spark.createDataFrame(
        [
            ("a", "events", "LOAD_FAILED", None, "row 12: value 'x1' too long", D(2025, 3, 1)),
            ("b", "events", "LOAD_FAILED", None, "row 7: value 'abc' too long", D(2025, 3, 2)),
            ("b", "events", "LOADED", 3, None, D(2025, 3, 3)),
        ],
        HISTORY,
    )
    rows = monitoring.load_error_summary(history).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.error_kind, r.failures, r.files, r.retried_ok) == ("row #: value ? too long", 2, 2, 1)
    assert (r.first_seen, r.last_seen) == (D(2025, 3, 1), D(2025, 3, 2))
