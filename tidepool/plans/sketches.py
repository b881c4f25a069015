"""Approximate dashboards: distinct users and customers, order-value quantiles, top pages.

Each trades exactness for fixed-size, mergeable per-group state, so a day
holding a third of all rows costs the same memory as any other day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.approx import approx_distinct, approx_quantiles, heavy_hitters
from tidepool.plans.events import page_views
from tidepool.plans.marts import completed
from tidepool.plans.models import staged_events, staged_transactions

TOP_PAGES = 100
HEAVY_HITTER_CAPACITY = 2000


def approx_daily_active_users(staged: DataFrame) -> DataFrame:
    """Events and HLL-estimated distinct users per event date."""
    return staged.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"), approx_distinct("user_id").cast("bigint").alias("approx_active_users")
    )


def approx_unique_customers_daily(stg: DataFrame) -> DataFrame:
    """Completed count and HLL-estimated distinct customers per (txn_date, currency)."""
    return completed(stg).groupBy("txn_date", "currency").agg(
        F.count(F.lit(1)).alias("txn_count"), approx_distinct("user_id").cast("bigint").alias("approx_customers")
    )


def approx_order_value_quantiles(stg: DataFrame) -> DataFrame:
    """Completed count and approximate median / p95 order value per (txn_date, currency)."""
    agg = completed(stg).groupBy("txn_date", "currency").agg(
        F.count(F.lit(1)).alias("txn_count"),
        approx_quantiles(F.col("amount").cast("double"), [0.5, 0.95]).alias("_q"),
    )
    return agg.select(
        "txn_date", "currency", "txn_count", F.col("_q")[0].alias("approx_median"), F.col("_q")[1].alias("approx_p95")
    )


def approx_top_pages(staged: DataFrame, k: int = TOP_PAGES, capacity: int = HEAVY_HITTER_CAPACITY) -> DataFrame:
    """Most viewed pages from a Misra-Gries summary; estimates are within N/(capacity+1) views."""
    hitters = heavy_hitters(page_views(staged), "page", capacity)
    top = hitters.orderBy(F.desc("est"), F.asc("item")).limit(k)
    return top.select(F.col("item").alias("page"), F.col("est").cast("bigint").alias("est_views"))


def run_approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_active_users(staged_events(spark, tables_dir, with_properties=False))


def run_approx_unique_customers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_unique_customers_daily(staged_transactions(spark, tables_dir))


def run_approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_order_value_quantiles(staged_transactions(spark, tables_dir))


def run_approx_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_pages(staged_events(spark, tables_dir))


__all__ = [
    "approx_daily_active_users", "approx_order_value_quantiles", "approx_top_pages",
    "approx_unique_customers_daily",
]
