"""Erase users from every stored layer, as if their rows had never been loaded.

Raw rows are deleted by user.  A transaction or event can have versions of several users,
so deleting a staged row is not enough: another version may take its place.  Each staged row
whose id lost a raw version is decided anew from the versions that remain.  The raw tables
are read once for that, by ids that the erased rows name; staged rows of other ids stay as
they are.  The marts add up over users and are rebuilt from staging.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.plans.jobs import rebuild_marts
from tidepool.plans.models import MARTS, STAGING, TXN_MONTH, open_store, with_txn_month
from tidepool.plans.staging import stage_events, stage_transactions
from tidepool.session import as_timestamp
from tidepool.sources.landing import RAW
from tidepool.sources.raw import RAW_KEYS, RAW_SCHEMAS, clustering, read_raw
from tidepool.sources.store import TableStore, partition_value

LOAD_TEST_ACCOUNT = "U000000000000"
LAYERS = (
    (RAW, "events"), (RAW, "transactions"), (RAW, "users"), (STAGING, "stg_events"), (STAGING, "stg_transactions"),
    (MARTS, "fct_daily_revenue"), (MARTS, "dim_users"),
)


def restage(
    store: TableStore, table: str, ids: DataFrame, rows: DataFrame, stage: Callable[[DataFrame], DataFrame],
    partition_by: str, sort_by: tuple[str, ...],
) -> None:
    """Decide the staged rows of ``ids`` anew from the raw ``rows`` that remain, and rewrite the partitions they touch."""
    key = ids.columns[0]
    before = store.current(STAGING, table)
    anew = stage(rows.join(ids, key, "left_semi")).checkpoint()
    old = store.read(STAGING, table, before).select(key, partition_by).join(ids, key, "left_semi")
    touched = old.select(partition_by).union(anew.select(partition_by)).distinct().collect()
    if touched:
        affected = [partition_value(row[0]) for row in touched]
        kept = store.read_partitions(STAGING, table, affected, before).join(ids, key, "left_anti")
        content = kept.unionByName(anew.select(*kept.columns))
        store.replace_partitions(STAGING, table, content, partition_by, affected, sort_by, ("_ingested_at",))


def rows_of(rows: DataFrame, users: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of the listed users, or all others (``left_anti``).  The list is sent to every task, so no row is shuffled."""
    return rows.join(F.broadcast(users), "user_id", how).select(*rows.columns)


def erase_users(spark: SparkSession, store: TableStore, user_ids: Iterable[str], as_of: dt.datetime) -> None:
    """Erase ``user_ids`` (matched exactly) from the store's raw, staging and mart tables.

    Afterwards staging and marts hold what a build from the remaining raw rows gives.  Rows
    without a user stay.  Nothing is written if no raw row belongs to a listed user.  Files
    of earlier table versions keep the erased rows until the storage expires them.
    """
    users = spark.createDataFrame([(user,) for user in user_ids], "user_id string").distinct()
    erased, left = {}, {}
    for table, key in RAW_KEYS.items():
        rows = store.read(RAW, table)
        erased[table] = rows_of(rows, users).select(key).distinct().persist()
        left[table] = rows_of(rows, users, "left_anti")
    # Counting fills the cache, so that later joins know how few the ids are.
    found = {table for table, ids in erased.items() if ids.count()}
    if not found:
        return
    for table in found:
        store.overwrite(RAW, table, left[table], sort_by=clustering(table))
    if "events" in found:
        restage(
            store, "stg_events", erased["events"], store.read(RAW, "events"), lambda rows: stage_events(rows, as_of),
            "event_date", ("event_type",),
        )
    if "transactions" in found:
        restage(
            store, "stg_transactions", erased["transactions"], store.read(RAW, "transactions"),
            lambda rows: with_txn_month(stage_transactions(rows)), TXN_MONTH, ("txn_date",),
        )
    rebuild_marts(spark, store, store.read(RAW, "users"), as_of)


def row_counts(store: TableStore) -> dict[str, int]:
    """Rows of each stored table."""
    return {name: store.read(namespace, name).count() for namespace, name in LAYERS}


def run_erase_users(
    spark: SparkSession, tables_dir: str, user_ids: Iterable[str] = (LOAD_TEST_ACCOUNT,),
    as_of: dt.datetime | None = None, store: TableStore | None = None,
) -> DataFrame:
    """Store all layers of the given raw tables, erase users, and report each table's rows before and after."""
    store, as_of = open_store(spark, "erase_users", store), as_timestamp(as_of)
    for table in RAW_SCHEMAS:
        store.overwrite(RAW, table, read_raw(spark, tables_dir, table), sort_by=clustering(table))
    store.overwrite(STAGING, "stg_events", stage_events(store.read(RAW, "events"), as_of), "event_date", ("event_type",))
    staged = with_txn_month(stage_transactions(store.read(RAW, "transactions")))
    store.overwrite(STAGING, "stg_transactions", staged, TXN_MONTH, ("txn_date",))
    rebuild_marts(spark, store, store.read(RAW, "users"), as_of)
    before = row_counts(store)
    erase_users(spark, store, user_ids, as_of)
    after = row_counts(store)
    rows = [(name, count, after[name]) for name, count in before.items()]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")
