"""Erasing users leaves what a build without them gives; daily runs repeat safely.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidepool.plans import jobs, marts, models
from tidepool.plans.checks import DataTestFailure
from tidepool.plans.erasure import LAYERS, erase_users, row_counts, run_erase_users
from tidepool.plans.staging import stage_events, stage_transactions
from tidepool.sources.raw import read_raw
from tidepool.sources.store import TableStore

AS_OF = dt.datetime(2025, 7, 1)


def same(one, other) -> bool:
    other = other.select(*one.columns)
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_erased_store_equals_a_build_without_the_users(spark, data_root, tmp_path, folder):
    tables = str(data_root / folder)
    store = TableStore(spark, str(tmp_path / "store"), new=True)
    some = [r.user_id for r in read_raw(spark, tables, "transactions").select("user_id").dropna().distinct().orderBy("user_id").limit(5).collect()]
    counts = {r.table_name: (r.rows_before, r.rows_after) for r in run_erase_users(spark, tables, some, AS_OF, store).collect()}
    assert len(counts) == len(LAYERS) and counts["transactions"][0] > counts["transactions"][1]

    left = {t: read_raw(spark, tables, t).filter(f"user_id IS NULL OR user_id NOT IN ({', '.join(map(repr, some))})") for t in ("events", "transactions", "users")}
    staged = stage_transactions(left["transactions"])
    assert same(store.read("staging", "stg_events"), stage_events(left["events"], AS_OF))
    assert same(models.read_stg_transactions(store), staged)
    assert same(models.read_fct_daily_revenue(store), marts.fct_daily_revenue(staged, AS_OF))
    assert same(store.read("marts", "dim_users"), marts.dim_users(left["users"], staged, AS_OF))
    for table, rows in left.items():
        assert same(store.read("raw", table), rows)

    versions = [store.current(*layer).version for layer in LAYERS]
    erase_users(spark, store, some, AS_OF)
    erase_users(spark, store, [], AS_OF)
    assert [store.current(*layer).version for layer in LAYERS] == versions


def test_a_remaining_version_takes_the_place_of_an_erased_one(spark, tmp_path):
    at = [dt.datetime(2025, 1, day) for day in (1, 2, 3)]

    def write(name, columns):
        times = {c: pa.array(v, pa.timestamp("us")) for c, v in columns.items() if isinstance(v[0], dt.datetime)}
        pq.write_table(pa.table({**columns, **times}), str(tmp_path / f"{name}.parquet"))

    write("raw_transactions", {
        "txn_id": ["shared", "shared", "gone"], "user_id": ["stays", "leaves", "leaves"], "amount": [1.0, 2.0, 3.0],
        "currency": ["USD"] * 3, "status": ["completed"] * 3, "type": ["purchase"] * 3, "metadata": ["{}"] * 3,
        "created_at": [at[0], dt.datetime(2025, 3, 1), at[0]], "updated_at": at, "_ingested_at": at,
    })
    write("raw_events", {
        "event_id": ["e", "e"], "user_id": ["stays", "leaves"], "event_type": ["click"] * 2, "session_id": ["s"] * 2,
        "properties": ["{}"] * 2, "received_at": at[:2], "server_time": at[:2], "_ingested_at": at[:2],
        "_source_file": ["f"] * 2, "_row_number": [1, 2],
    })
    write("raw_users", {
        "user_id": ["stays", "leaves"], "email": ["a@example.com"] * 2, "properties": ["{}"] * 2,
        "created_at": at[:2], "updated_at": at[:2], "_ingested_at": at[:2],
    })
    store = TableStore(spark, str(tmp_path / "store"), new=True)
    run_erase_users(spark, str(tmp_path), ["leaves"], AS_OF, store)
    assert [(r.txn_id, r.user_id, float(r.amount)) for r in models.read_stg_transactions(store).collect()] == [("shared", "stays", 1.0)]
    assert [(r.event_id, r.user_id) for r in store.read("staging", "stg_events").collect()] == [("e", "stays")]
    assert row_counts(store) == {
        "events": 1, "transactions": 1, "users": 1, "stg_events": 1, "stg_transactions": 1, "fct_daily_revenue": 1, "dim_users": 1,
    }


def test_daily_run_repeats_and_fails_on_a_failed_test(spark, tmp_path):
    landing = tmp_path / "landing"
    moment = pa.array([dt.datetime(2025, 1, 1)], pa.timestamp("us"))

    def deliver(table, name, columns):
        (landing / table).mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), str(landing / table / f"{name}.parquet"))

    assert not any(df.count() for df in jobs.daily_run(spark, TableStore(spark, str(tmp_path / "none")), str(landing), AS_OF).values())
    deliver("events", "a", {"event_id": ["e1"], "user_id": ["u1"], "received_at": moment})
    deliver("transactions", "a", {"txn_id": ["t1"], "user_id": ["u1"], "amount": [5.0], "status": ["completed"], "created_at": moment})
    deliver("users", "a", {"user_id": ["u1"], "email": ["a@example.com"]})
    store = TableStore(spark, str(tmp_path / "store"))
    first = {name: df.count() for name, df in jobs.daily_run(spark, store, str(landing), AS_OF).items()}
    assert first == {"stg_events": 1, "stg_transactions": 1, "fct_daily_revenue": 1, "dim_users": 1}
    assert {name: df.count() for name, df in jobs.daily_run(spark, store, str(landing), AS_OF).items()} == first
    deliver("transactions", "b", {"txn_id": ["t2"], "user_id": ["u1"], "amount": [7.0], "status": ["completed"], "created_at": moment})
    grown = jobs.daily_run(spark, TableStore(spark, str(tmp_path / "store")), str(landing), AS_OF)
    assert [(r.txn_count, float(r.gross_revenue)) for r in grown["fct_daily_revenue"].collect()] == [(2, 12.0)]
    store.overwrite("marts", "dim_users", grown["dim_users"])
    broken = TableStore(spark, str(tmp_path / "store"))
    twice = models.with_txn_month(models.read_stg_transactions(broken))
    broken.overwrite("staging", "stg_transactions", twice.unionByName(twice), "txn_month")
    with pytest.raises(DataTestFailure):
        jobs.daily_run(spark, broken, str(landing), AS_OF)


def test_rows_of_users_are_found_without_a_shuffle(spark):
    from tidepool.plans.erasure import rows_of

    rows = spark.createDataFrame([("u1", 1), (None, 2), ("u2", 3)], "user_id string, v int")
    users = spark.createDataFrame([("u1",)], "user_id string")
    left = rows_of(rows, users, "left_anti")
    assert sorted(r.v for r in left.collect()) == [2, 3] and [r.v for r in rows_of(rows, users).collect()] == [1]
    assert "SortMergeJoin" not in left._jdf.queryExecution().toString()
