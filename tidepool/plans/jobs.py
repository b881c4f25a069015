"""The scheduled jobs: the 15-minute staging refresh and the daily full refresh.

Both are straight-line Spark jobs over a :class:`TableStore`: freshness report,
incremental staging merges, mart rebuilds, then data tests after the writes.
A failed data test fails the job.  Re-running with no new raw rows rewrites
nothing.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.plans import checks, incremental, marts
from tidepool.plans.models import (
    MARTS,
    STAGING,
    open_store,
    read_fct_daily_revenue,
    read_stg_transactions,
    write_fct_daily_revenue,
)
from tidepool.plans.monitoring import source_freshness
from tidepool.session import as_timestamp
from tidepool.sources.landing import RAW, load_folder
from tidepool.sources.raw import RAW_SCHEMAS, clustering, read_raw
from tidepool.sources.store import TableStore

log = logging.getLogger(__name__)

STAGING_SUMMARY = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("max_ingested_at", T.TimestampNTZType()),
    ]
)
TABLE_COUNTS = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])


def _staging_tables(store: TableStore) -> dict[str, DataFrame]:
    return {
        "stg_events": store.read(STAGING, "stg_events"),
        "stg_transactions": read_stg_transactions(store),
    }


def update_staging(
    spark: SparkSession, tables_dir: str, store: TableStore, as_of: dt.datetime, rebuild: bool = False
):
    """Merge newly loaded raw rows into both staging tables (or rebuild them)."""
    raw_events = read_raw(spark, tables_dir, "events")
    raw_txns = read_raw(spark, tables_dir, "transactions")
    if rebuild:
        from tidepool.plans.models import with_txn_month
        from tidepool.plans.staging import stage_events, stage_transactions

        store.overwrite(STAGING, "stg_events", stage_events(raw_events, as_of), partition_by="event_date")
        store.overwrite(
            STAGING, "stg_transactions", with_txn_month(stage_transactions(raw_txns)), partition_by="txn_month"
        )
        return None
    incremental.refresh_stg_events(store, raw_events, as_of)
    return incremental.refresh_stg_transactions(store, raw_txns)


def refresh_incremental(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None, as_of: dt.datetime | None = None
) -> DataFrame:
    """Freshness report, staging merges, staging data tests; the marts are left alone."""
    store = open_store(spark, "refresh_incremental", store)
    as_of = as_timestamp(as_of)
    raw = {t: read_raw(spark, tables_dir, t) for t in RAW_SCHEMAS}
    for row in source_freshness(raw, as_of).collect():
        log.info("freshness %s: %s (newest %s)", row.source_name, row.status, row.max_loaded_at)
    update_staging(spark, tables_dir, store, as_of)
    staged = _staging_tables(store)
    checks.run_data_tests(spark, staged, checks.STAGING_CHECKS)
    rows = []
    for name, df in staged.items():
        n, newest = df.agg(F.count(F.lit(1)), F.max("_ingested_at")).first()
        rows.append((name, int(n), newest))
    return spark.createDataFrame(rows, STAGING_SUMMARY)


def refresh_full(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None, as_of: dt.datetime | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Staging merges (or a rebuild), both marts rebuilt from stored staging, then every data test."""
    store = open_store(spark, "refresh_full", store)
    as_of = as_timestamp(as_of)
    update_staging(spark, tables_dir, store, as_of, rebuild)
    tables = rebuild_marts(spark, store, read_raw(spark, tables_dir, "users"), as_of)
    rows = [(name, int(df.count())) for name, df in tables.items()]
    return spark.createDataFrame(rows, TABLE_COUNTS)


def load_new_files(
    spark: SparkSession, store: TableStore, landing_root: str, load_time: dt.datetime | None = None, dated: bool = False
) -> None:
    """Load what has arrived in ``{landing_root}/{table}`` into each raw table, every file once."""
    for table in RAW_SCHEMAS:
        load_folder(spark, store, table, f"{landing_root.rstrip('/')}/{table}", "", load_time, dated=dated)


def daily_run(
    spark: SparkSession, store: TableStore, landing_root: str, as_of: dt.datetime,
    staged_at: dt.datetime | None = None, dated: bool = False,
) -> dict[str, DataFrame]:
    """From new landing files to tested marts: load, merge into staging, rebuild the marts, test.

    Everything after the load reads stored tables only.  A raw table that has no rows yet
    counts as empty.  ``staged_at`` marks the rows that this run stages and is ``as_of``
    where it isn't given.  Returns the stored tables; fails if any data test does.
    """
    load_new_files(spark, store, landing_root, dated=dated)
    raw = {
        table: store.read(RAW, table) if store.exists(RAW, table) else spark.createDataFrame([], schema)
        for table, schema in RAW_SCHEMAS.items()
    }
    incremental.refresh_stg_events(store, raw["events"], staged_at or as_of)
    incremental.refresh_stg_transactions(store, raw["transactions"])
    return rebuild_marts(spark, store, raw["users"], as_of)


def rebuild_marts(spark: SparkSession, store: TableStore, raw_users: DataFrame, as_of: dt.datetime) -> dict[str, DataFrame]:
    """Overwrite both marts from stored staging and run every data test; returns the stored tables."""
    stg = read_stg_transactions(store)
    write_fct_daily_revenue(store, marts.fct_daily_revenue(stg, as_of))
    store.overwrite(MARTS, "dim_users", marts.dim_users(raw_users, stg, as_of))
    tables = {
        **_staging_tables(store),
        "fct_daily_revenue": read_fct_daily_revenue(store),
        "dim_users": store.read(MARTS, "dim_users"),
    }
    checks.run_data_tests(spark, tables, checks.ALL_CHECKS)
    return tables


def data_tests(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None, as_of: dt.datetime | None = None
) -> DataFrame:
    """Build and write all four models, then count failures of every check (failing on any)."""
    store = open_store(spark, "data_tests", store)
    as_of = as_timestamp(as_of)
    update_staging(spark, tables_dir, store, as_of, rebuild=True)
    stg = read_stg_transactions(store)
    write_fct_daily_revenue(store, marts.fct_daily_revenue(stg, as_of))
    store.overwrite(MARTS, "dim_users", marts.dim_users(read_raw(spark, tables_dir, "users"), stg, as_of))
    tables = {
        **_staging_tables(store),
        "fct_daily_revenue": read_fct_daily_revenue(store),
        "dim_users": store.read(MARTS, "dim_users"),
    }
    return checks.run_data_tests(spark, tables, checks.ALL_CHECKS)


TABLE_STATS_SCHEMA = T.StructType(
    [
        T.StructField("table_schema", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("size_gb", T.DoubleType()),
        T.StructField("last_altered", T.TimestampNTZType()),
    ]
)
STORED_TABLES = (
    ("raw", "events"), ("raw", "transactions"), ("raw", "users"),
    (STAGING, "stg_events"), (STAGING, "stg_transactions"),
    (MARTS, "fct_daily_revenue"), (MARTS, "dim_users"),
)


def table_stats(store: TableStore) -> DataFrame:
    """Rows, stored size and last write of every raw, staging and mart table in the store."""
    spark = store.spark
    rows = []
    for namespace, name in STORED_TABLES:
        version = store.current(namespace, name)
        if version is None:
            continue
        n = store.read(namespace, name, version).count()
        size = store.stored_bytes(namespace, name)
        rows.append((namespace, name, int(n), round(size / 1e9, 3), version.written_at))
    df = spark.createDataFrame(rows, TABLE_STATS_SCHEMA)
    return df.orderBy(F.asc("table_schema"), F.desc("size_gb"))


def refresh_full_with_stats(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Store the raw tables as given, run the full refresh, and report every stored table."""
    store = open_store(spark, "table_stats")
    for table in RAW_SCHEMAS:
        store.overwrite("raw", table, read_raw(spark, tables_dir, table), sort_by=clustering(table))
    refresh_full(spark, tables_dir, store, as_of)
    return table_stats(store)
