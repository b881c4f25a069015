"""Scheduled jobs: freshness, staging merges, data tests and idempotent re-runs."""

from __future__ import annotations

import datetime as dt

import pytest

from tidepool.plans import checks, jobs
from tidepool.plans.models import STAGING
from tidepool.sources.raw import RAW_SCHEMAS
from tidepool.sources.store import TableStore


def test_refresh_incremental_rerun_rewrites_nothing(spark, data_root, tmp_path):
    tables = str(data_root / "sf0.001")
    store = TableStore(spark, str(tmp_path / "wh"), new=True)
    first = sorted(tuple(r) for r in jobs.refresh_incremental(spark, tables, store).collect())
    versions = {t: store.current(STAGING, t).version for t in ("stg_events", "stg_transactions")}
    second = sorted(tuple(r) for r in jobs.refresh_incremental(spark, tables, store).collect())
    assert first == second
    assert versions == {t: store.current(STAGING, t).version for t in versions}
    assert [r[0] for r in first] == ["stg_events", "stg_transactions"]


def test_refresh_full_writes_all_four_tables(spark, data_root, tmp_path):
    tables = str(data_root / "sf0.001")
    store = TableStore(spark, str(tmp_path / "wh"), new=True)
    counts = dict(jobs.refresh_full(spark, tables, store).collect())
    assert set(counts) == {"stg_events", "stg_transactions", "fct_daily_revenue", "dim_users"}
    assert all(n > 0 for n in counts.values())
    stats = jobs.table_stats(store).collect()
    assert {(r.table_schema, r.table_name) for r in stats} >= {("staging", "stg_events"), ("marts", "dim_users")}


def test_failed_data_test_fails_the_run(spark):
    # Made-up staged rows: a duplicated key and an unknown tier.
    stg = spark.createDataFrame(
        [("t1", dt.datetime(2024, 1, 1), "high"), ("t1", dt.datetime(2024, 1, 1), "huge")],
        "txn_id string, created_at timestamp_ntz, amount_tier string",
    )
    events = spark.createDataFrame([], RAW_SCHEMAS["events"]).select("event_id", "user_id", "received_at")
    tables = {"stg_events": events, "stg_transactions": stg}
    rows = {(t, c, k): n for t, c, k, n in checks.count_failures(tables, checks.STAGING_CHECKS)}
    assert rows[("stg_transactions", "txn_id", "unique")] == 2
    assert rows[("stg_transactions", "amount_tier", "accepted")] == 1
    with pytest.raises(checks.DataTestFailure):
        checks.run_data_tests(spark, tables, checks.STAGING_CHECKS)
