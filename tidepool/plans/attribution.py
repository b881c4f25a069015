"""Credit revenue to what brought the customer: the last referrer, or the first channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions import is_completed, json_text, json_value, month_start
from tidepool.plans.marts import completed
from tidepool.plans.models import staged_events, staged_transactions
from tidepool.plans.staging import STG_EVENTS_SQL, STG_TRANSACTIONS_SQL, latest_transactions
from tidepool.session import configure
from tidepool.sources.raw import read_raw


def revenue_by_last_referrer(stg_events: DataFrame, stg_transactions: DataFrame) -> DataFrame:
    """Completed sales per month, currency and the referrer that last brought the buyer before the sale.

    Of events at the same time the smallest referrer counts.  Sales without an earlier event
    that names a referrer, or without a user, have a null one.

    Events and sales of a user meet hour by hour, so that one busy account is spread over
    many tasks.  What an hour inherits is looked up among one row per user and hour.
    """
    # The smallest value is that of the latest event, and of the smallest referrer among equals.
    latest = F.struct((-F.unix_micros(F.col("received_at").cast("timestamp"))).alias("since"), "referrer")
    events = stg_events.filter("referrer IS NOT NULL").select("user_id", F.col("received_at").alias("at"), latest.alias("seen"))
    sales = completed(stg_transactions).select(
        "user_id", F.col("created_at").alias("at"), month_start("txn_date").alias("month"), "currency", "amount"
    )
    timeline = events.unionByName(sales, allowMissingColumns=True).withColumn("hour", F.date_trunc("hour", F.col("at").cast("timestamp")))

    within = Window.partitionBy("user_id", "hour").orderBy("at")
    sold = timeline.withColumn("inside", F.min("seen").over(within)).filter("amount IS NOT NULL")
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = timeline.groupBy("user_id", "hour").agg(F.min("seen").alias("last"), F.count("amount").alias("sales"))
    inherited = hours.withColumn("before", F.min("last").over(earlier)).filter("sales > 0").select("user_id", "hour", "before")
    return (
        sold.join(inherited, ["user_id", "hour"], "left")
        .groupBy("month", "currency", F.coalesce("inside", "before")["referrer"].alias("referrer"))
        .agg(F.count("*").alias("txn_count"), F.sum("amount").cast("decimal(28,4)").alias("gross_revenue"))
    )


def user_lifetime_value_by_channel(raw_transactions: DataFrame) -> DataFrame:
    """Buyers and completed revenue per acquisition channel, that of a user's earliest sale which names one.

    The channel is read from the metadata of the transaction version that counts.  All of a
    user's sales belong to their acquisition channel; users whose sales name none have a null one.
    """
    sales = latest_transactions(raw_transactions, "metadata").filter(is_completed("status") & F.col("user_id").isNotNull())
    named = sales.withColumn("json", json_value("metadata")).select(
        "user_id", "amount", "created_at", json_text(F.col("json"), "$.channel").alias("channel")
    )
    first = F.min(F.when(F.col("channel").isNotNull(), F.struct("created_at", "channel")))
    users = named.groupBy("user_id").agg(
        first["channel"].alias("channel"), F.count("*").alias("txn_count"), F.sum("amount").alias("value")
    )
    totals = users.groupBy("channel").agg(
        F.count("*").alias("users"), F.sum("txn_count").alias("txn_count"),
        F.sum("value").cast("decimal(28,4)").alias("lifetime_value"),
    )
    return totals.withColumn("avg_lifetime_value", F.col("lifetime_value").cast("double") / F.col("users"))


def run_revenue_by_last_referrer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_last_referrer(staged_events(spark, tables_dir), staged_transactions(spark, tables_dir))


def run_user_lifetime_value_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return user_lifetime_value_by_channel(read_raw(spark, tables_dir, "transactions"))


REVENUE_BY_LAST_REFERRER_SQL = f"""
WITH named AS (
    SELECT user_id, received_at, min(referrer) AS referrer FROM ({STG_EVENTS_SQL}) WHERE referrer IS NOT NULL GROUP BY ALL
), sales AS (SELECT * FROM ({STG_TRANSACTIONS_SQL}) WHERE is_completed)
SELECT CAST(date_trunc('month', s.txn_date) AS DATE) AS month, s.currency, n.referrer, count(*) AS txn_count,
       CAST(sum(s.amount) AS DECIMAL(28, 4)) AS gross_revenue
FROM sales s ASOF LEFT JOIN named n ON s.user_id = n.user_id AND s.created_at >= n.received_at
GROUP BY ALL
"""

USER_LIFETIME_VALUE_BY_CHANNEL_SQL = f"""
WITH kept AS (
    SELECT *, row_number() OVER (
        PARTITION BY txn_id ORDER BY _ingested_at DESC, updated_at DESC NULLS LAST, user_id DESC NULLS LAST,
            amount DESC NULLS LAST, currency DESC NULLS LAST, status DESC NULLS LAST, type DESC NULLS LAST,
            created_at DESC NULLS LAST, metadata DESC NULLS LAST) AS rn
    FROM raw_transactions WHERE txn_id IS NOT NULL AND created_at IS NOT NULL AND amount > 0
), sales AS (
    SELECT user_id, amount, created_at,
           json_extract_string(CASE WHEN json_valid(metadata) THEN metadata END, '$.channel') AS channel
    FROM kept WHERE rn = 1 AND status = 'completed' AND user_id IS NOT NULL
), acquired AS (
    SELECT user_id, channel, row_number() OVER (PARTITION BY user_id ORDER BY created_at, channel) AS k
    FROM sales WHERE channel IS NOT NULL
), users AS (SELECT user_id, count(*) AS n, sum(amount) AS value FROM sales GROUP BY 1)
SELECT a.channel, count(*) AS users, CAST(sum(u.n) AS BIGINT) AS txn_count,
       CAST(sum(u.value) AS DECIMAL(28, 4)) AS lifetime_value, CAST(sum(u.value) AS DOUBLE) / count(*) AS avg_lifetime_value
FROM users u LEFT JOIN acquired a ON u.user_id = a.user_id AND a.k = 1 GROUP BY 1
"""
