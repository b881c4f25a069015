"""Reporting marts: the daily revenue fact and the user dimension."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions import HIGH_VALUE_TIER, calendar_days, user_tier
from tidepool.plans.staging import STG_TRANSACTIONS_SQL

FCT_DAILY_REVENUE_COLUMNS = [
    "txn_date", "currency", "txn_count", "unique_customers", "gross_revenue", "avg_order_value",
    "median_order_value", "p95_order_value", "high_value_revenue", "high_value_count",
    "cumulative_revenue", "revenue_growth_rate", "_updated_at",
]
DAILY_MEASURES = FCT_DAILY_REVENUE_COLUMNS[2:10]


def completed(stg_transactions: DataFrame) -> DataFrame:
    return stg_transactions.where(F.col("is_completed"))


def daily_measures(completed_txns: DataFrame) -> DataFrame:
    """Per (txn_date, currency): counts, sums, exact median and p95, high-value share.

    Both percentiles come from one ``percentile`` call so they share a buffer.
    """
    high = F.col("amount_tier") == HIGH_VALUE_TIER
    agg = completed_txns.groupBy("txn_date", "currency").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_distinct("user_id").alias("unique_customers"),
        F.sum("amount").cast("decimal(28,4)").alias("gross_revenue"),
        F.avg("amount").cast("decimal(22,8)").alias("avg_order_value"),
        F.percentile(F.col("amount").cast("double"), [0.5, 0.95]).alias("_pct"),
        F.sum(F.when(high, F.col("amount")).otherwise(F.lit(0))).cast("decimal(28,4)").alias(
            "high_value_revenue"
        ),
        F.count_if(high).alias("high_value_count"),
    )
    return agg.select(
        "txn_date", "currency", "txn_count", "unique_customers", "gross_revenue", "avg_order_value",
        F.col("_pct")[0].alias("median_order_value"),
        F.col("_pct")[1].alias("p95_order_value"),
        "high_value_revenue", "high_value_count",
    )


def growth(current: Column, previous: Column) -> Column:
    """current / previous - 1 in double; NULL without a previous value."""
    return F.try_divide(current.cast("double"), previous.cast("double")) - F.lit(1.0)


def with_running_totals(daily: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Add the per-currency running revenue and growth over the previous sales day.

    The window is keyed by currency over one row per day, so its partitions stay
    small however many transactions a day holds.
    """
    w = Window.partitionBy("currency").orderBy("txn_date")
    return daily.select(
        "txn_date", "currency", *DAILY_MEASURES,
        F.sum("gross_revenue").over(w.rowsBetween(Window.unboundedPreceding, 0))
        .cast("decimal(38,4)").alias("cumulative_revenue"),
        growth(F.col("gross_revenue"), F.lag("gross_revenue").over(w)).alias("revenue_growth_rate"),
        F.lit(as_of).cast("timestamp_ntz").alias("_updated_at"),
    )


def fct_daily_revenue(stg_transactions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Daily revenue fact per currency from completed staged transactions."""
    return with_running_totals(daily_measures(completed(stg_transactions)), as_of)


def user_purchase_stats(stg_transactions: DataFrame) -> DataFrame:
    """Completed-purchase statistics per user_id (all currencies added together)."""
    return completed(stg_transactions).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").alias("lifetime_value"),
        F.min("created_at").alias("first_transaction_at"),
        F.max("created_at").alias("last_transaction_at"),
    )


def mean_cents(total: str, count: str) -> Column:
    """``total`` (4 decimal places, positive) over ``count``, rounded half up to cents once and exactly."""
    cents = F.expr(
        f"(CAST({total} * 10000 AS DECIMAL(34)) * 2 + CAST({count} AS DECIMAL(20)) * 100) DIV (CAST({count} AS DECIMAL(20)) * 200)"
    )
    return (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(22,2)")


def dim_users(raw_users: DataFrame, stg_transactions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every raw user row with lifetime value, tenure, tier and recency.

    Repeated user rows stay repeated; users without completed purchases get NULL
    statistics and the base tier.
    """
    stats = user_purchase_stats(stg_transactions)
    users = raw_users.select("user_id", "email", F.col("created_at").alias("signup_date"))
    joined = users.join(stats, "user_id", "left")
    return joined.select(
        "user_id",
        "email",
        F.col("signup_date").cast("timestamp_ntz").alias("signup_date"),
        "total_transactions",
        F.round("lifetime_value", 2).cast("decimal(28,2)").alias("lifetime_value"),
        "first_transaction_at",
        "last_transaction_at",
        calendar_days("first_transaction_at", "last_transaction_at").alias("tenure_days"),
        mean_cents("lifetime_value", "total_transactions").alias("avg_order_value"),
        user_tier("lifetime_value").alias("user_tier"),
        calendar_days("last_transaction_at", F.lit(as_of)).alias("days_since_last_txn"),
        F.lit(as_of).cast("timestamp_ntz").alias("_updated_at"),
    )


def _completed_sql() -> str:
    return f"SELECT * FROM ({STG_TRANSACTIONS_SQL}) WHERE is_completed"


# Reference SQL (DuckDB dialect) for the marts.  Averages are computed exactly in
# integer units of 1e-4 and rounded half up, since DuckDB averages decimals in double.
FCT_DAILY_REVENUE_SQL = f"""
WITH daily AS (
    SELECT txn_date, currency, CAST(count(*) AS BIGINT) AS txn_count,
           CAST(count(DISTINCT user_id) AS BIGINT) AS unique_customers,
           CAST(sum(amount) AS DECIMAL(28, 4)) AS gross_revenue,
           CAST(CAST((sum(CAST(CAST(amount AS DECIMAL(38, 4)) * 10000 AS HUGEINT)) * 20000 + count(*)) // (2 * count(*)) AS DECIMAL(38, 0))
                * CAST(0.00000001 AS DECIMAL(18, 8)) AS DECIMAL(22, 8)) AS avg_order_value,
           quantile_cont(CAST(amount AS DOUBLE), 0.5) AS median_order_value,
           quantile_cont(CAST(amount AS DOUBLE), 0.95) AS p95_order_value,
           CAST(sum(CASE WHEN amount_tier = 'high' THEN amount ELSE 0 END) AS DECIMAL(28, 4)) AS high_value_revenue,
           CAST(count_if(amount_tier = 'high') AS BIGINT) AS high_value_count
    FROM ({_completed_sql()}) GROUP BY 1, 2
)
SELECT *, CAST(sum(gross_revenue) OVER (PARTITION BY currency ORDER BY txn_date
                                        ROWS UNBOUNDED PRECEDING) AS DECIMAL(38, 4)) AS cumulative_revenue,
       CAST(gross_revenue AS DOUBLE) / CAST(lag(gross_revenue) OVER (PARTITION BY currency ORDER BY txn_date) AS DOUBLE)
           - 1 AS revenue_growth_rate,
       TIMESTAMP '2025-07-01 00:00:00' AS _updated_at
FROM daily
"""

DIM_USERS_SQL = f"""
WITH stats AS (
    SELECT user_id, count(*) AS n, sum(amount) AS ltv, sum(CAST(CAST(amount AS DECIMAL(38, 4)) * 10000 AS HUGEINT)) AS units,
           min(created_at) AS first_at, max(created_at) AS last_at
    FROM ({_completed_sql()}) GROUP BY 1
)
SELECT u.user_id, u.email, u.created_at AS signup_date, CAST(s.n AS BIGINT) AS total_transactions,
       CAST(round(s.ltv, 2) AS DECIMAL(28, 2)) AS lifetime_value, s.first_at AS first_transaction_at,
       s.last_at AS last_transaction_at,
       CAST(CAST(s.last_at AS DATE) - CAST(s.first_at AS DATE) AS BIGINT) AS tenure_days,
       CAST(CAST((s.units * 2 + 100 * s.n) // (200 * s.n) AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(18, 2))
            AS DECIMAL(22, 2)) AS avg_order_value,
       CASE WHEN s.ltv >= 10000 THEN 'platinum' WHEN s.ltv >= 1000 THEN 'gold'
            WHEN s.ltv >= 100 THEN 'silver' ELSE 'bronze' END AS user_tier,
       CAST(DATE '2025-07-01' - CAST(s.last_at AS DATE) AS BIGINT) AS days_since_last_txn,
       TIMESTAMP '2025-07-01 00:00:00' AS _updated_at
FROM raw_users u LEFT JOIN stats s USING (user_id)
"""
