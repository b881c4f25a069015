"""Build jobs for the staging tables and marts.

Each ``build_*`` function reads the raw tables from a folder, runs its model,
stores the result in a :class:`~tidepool.sources.store.TableStore` and returns
the stored table, so downstream readers see exactly what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.plans import marts, staging
from tidepool.session import as_timestamp, configure, work_root
from tidepool.sources.raw import read_raw
from tidepool.sources.store import TableStore

STAGING, MARTS = "staging", "marts"


def open_store(spark: SparkSession, job: str, store: TableStore | None = None) -> TableStore:
    """The given store, or a fresh one for this run under the shared checkpoint folder."""
    configure(spark)
    return store or TableStore(spark, work_root(spark, job), new=True)


def staged_events(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, with_properties: bool = True
) -> DataFrame:
    """Staged events as a plan over the raw table (not stored); see ``stage_events`` for the lean form."""
    configure(spark)
    return staging.stage_events(read_raw(spark, tables_dir, "events"), as_of_value(as_of), with_properties)


def staged_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged transactions as a plan over the raw table (not stored)."""
    configure(spark)
    return staging.stage_transactions(read_raw(spark, tables_dir, "transactions"))


def as_of_value(as_of: dt.datetime | str | None) -> dt.datetime:
    return as_timestamp(as_of)


def build_stg_events(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, store: TableStore | None = None
) -> DataFrame:
    """Write the staged events table, laid out by event_date, and return it."""
    store = open_store(spark, "stg_events", store)
    store.overwrite(
        STAGING, "stg_events", staged_events(spark, tables_dir, as_of), partition_by="event_date",
        sort_by=("event_type",),
    )
    return store.read(STAGING, "stg_events")


TXN_MONTH = "txn_month"


def with_txn_month(stg: DataFrame) -> DataFrame:
    """Add the month folder column staged transactions are stored under.

    Months, not days: the table spans years of creation dates, and one folder
    per day would mean thousands of small files per rewrite.
    """
    return stg.withColumn(TXN_MONTH, F.trunc("txn_date", "month"))


def read_stg_transactions(store: TableStore) -> DataFrame:
    return store.read(STAGING, "stg_transactions").drop(TXN_MONTH)


def build_stg_transactions(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Write the staged transactions table, laid out by month of txn_date, and return it."""
    store = open_store(spark, "stg_transactions", store)
    store.overwrite(
        STAGING, "stg_transactions", with_txn_month(staged_transactions(spark, tables_dir)), partition_by=TXN_MONTH,
        sort_by=("txn_date",),
    )
    return read_stg_transactions(store)


def write_fct_daily_revenue(store: TableStore, fact: DataFrame):
    """Store the fact in month folders, rows sorted by txn_date (a few thousand rows per
    currency-year never justify one folder per day)."""
    return store.overwrite(
        MARTS, "fct_daily_revenue", with_txn_month(fact), partition_by=TXN_MONTH, sort_by=("txn_date", "currency")
    )


def read_fct_daily_revenue(store: TableStore) -> DataFrame:
    return store.read(MARTS, "fct_daily_revenue").drop(TXN_MONTH)


def build_fct_daily_revenue(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, store: TableStore | None = None
) -> DataFrame:
    """Overwrite the daily revenue fact (laid out by txn_date) and return it."""
    store = open_store(spark, "fct_daily_revenue", store)
    fact = marts.fct_daily_revenue(staged_transactions(spark, tables_dir), as_of_value(as_of))
    write_fct_daily_revenue(store, fact)
    return read_fct_daily_revenue(store)


def build_dim_users(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, store: TableStore | None = None
) -> DataFrame:
    """Overwrite the user dimension and return it."""
    store = open_store(spark, "dim_users", store)
    dim = marts.dim_users(
        read_raw(spark, tables_dir, "users"), staged_transactions(spark, tables_dir), as_of_value(as_of)
    )
    store.overwrite(MARTS, "dim_users", dim)
    return store.read(MARTS, "dim_users")
