"""Revenue analytics over staged transactions and the daily revenue fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions import lower_trim, month_start, week_start
from tidepool.operators.dedup import latest_per_key
from tidepool.plans import marts
from tidepool.plans.marts import completed, growth
from tidepool.plans.models import as_of_value, staged_events, staged_transactions
from tidepool.plans.staging import STG_EVENTS_SQL, STG_TRANSACTIONS_SQL
from tidepool.session import configure
from tidepool.sources.raw import read_raw, read_table

REFUNDED_STATUS = "refunded"
ANOMALY_WINDOW_DAYS = 28
ANOMALY_MIN_HISTORY = 7
ANOMALY_Z = 3.0
TREND_ORIGIN = dt.date(2023, 1, 1)


def revenue_by_tier(stg: DataFrame) -> DataFrame:
    """Completed revenue and count per (txn_date, currency, amount_tier)."""
    return completed(stg).groupBy("txn_date", "currency", "amount_tier").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast("decimal(28,4)").alias("revenue")
    )


def monthly_revenue(stg: DataFrame) -> DataFrame:
    """Completed revenue per (month, currency) with customers, running total and growth over the previous month with sales."""
    monthly = completed(stg).groupBy(month_start("txn_date").alias("month"), "currency").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_distinct("user_id").alias("unique_customers"),
        F.sum("amount").cast("decimal(28,4)").alias("gross_revenue"),
    )
    w = Window.partitionBy("currency").orderBy("month")
    return monthly.select(
        "month", "currency", "txn_count", "unique_customers", "gross_revenue",
        F.sum("gross_revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(38,4)").alias(
            "cumulative_revenue"
        ),
        growth(F.col("gross_revenue"), F.lag("gross_revenue").over(w)).alias("mom_growth"),
    )


def status_breakdown(stg: DataFrame) -> DataFrame:
    """Staged transactions per (currency, normalised status), with amounts and how many count as completed."""
    return stg.groupBy("currency", "status").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast("decimal(28,4)").alias("amount"),
        F.count_if(F.col("is_completed")).alias("completed_count"),
    )


def refund_summary(stg: DataFrame) -> DataFrame:
    """Per (month, currency): refunded count and amount against completed sales, and the refund rate."""
    refunded = F.col("status") == REFUNDED_STATUS
    agg = stg.groupBy(month_start("txn_date").alias("month"), "currency").agg(
        F.count_if(refunded).alias("refunded_txns"),
        F.sum(F.when(refunded, F.col("amount")).otherwise(F.lit(0))).cast("decimal(28,4)").alias("refunded_amount"),
        F.count_if(F.col("is_completed")).alias("completed_txns"),
    )
    both = F.col("refunded_txns") + F.col("completed_txns")
    return agg.where(both > 0).select(
        "month", "currency", "refunded_txns", "refunded_amount", "completed_txns",
        (F.col("refunded_txns") / both).cast("double").alias("refund_rate"),
    )


def weekly_revenue_growth(stg: DataFrame) -> DataFrame:
    """Completed revenue per (Monday week, currency) and growth against the calendar week before."""
    weekly = completed(stg).groupBy(week_start("txn_date").alias("week"), "currency").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast("decimal(28,4)").alias("gross_revenue")
    )
    w = Window.partitionBy("currency").orderBy("week")
    prev_week, prev_gross = F.lag("week").over(w), F.lag("gross_revenue").over(w)
    return weekly.select(
        "week", "currency", "txn_count", "gross_revenue",
        F.when(prev_week == F.date_sub("week", 7), growth(F.col("gross_revenue"), prev_gross)).alias("wow_growth"),
    )


def daily_revenue_anomalies(fact: DataFrame) -> DataFrame:
    """Days whose gross departs > 3 population std-devs from the previous 28 sales days."""
    w = Window.partitionBy("currency").orderBy("txn_date").rowsBetween(-ANOMALY_WINDOW_DAYS, -1)
    y = F.col("gross_revenue").cast("double")
    scored = fact.select(
        "txn_date", "currency", "gross_revenue",
        F.count(F.lit(1)).over(w).alias("_history"),
        F.avg(y).over(w).alias("trailing_mean"),
        F.stddev_pop(y).over(w).alias("trailing_std"),
    ).withColumn("z_score", (F.col("gross_revenue").cast("double") - F.col("trailing_mean")) / F.col("trailing_std"))
    return scored.where(
        (F.col("_history") >= ANOMALY_MIN_HISTORY) & (F.col("trailing_std") > 0) & (F.abs("z_score") > ANOMALY_Z)
    ).select("txn_date", "currency", "gross_revenue", "trailing_mean", "trailing_std", "z_score")


def arpu_daily(staged_evts: DataFrame, stg: DataFrame) -> DataFrame:
    """Per (day, currency): active users, paying users, revenue per active user and paying conversion."""
    active = staged_evts.groupBy(F.col("event_date").alias("day")).agg(F.count_distinct("user_id").alias("active_users"))
    paying = completed(stg).groupBy(F.col("txn_date").alias("day"), "currency").agg(
        F.count_distinct("user_id").alias("paying_users"),
        F.sum("amount").cast("decimal(28,4)").alias("gross_revenue"),
    )
    return paying.join(active, "day").select(
        "day", "currency", "active_users", "paying_users", "gross_revenue",
        (F.col("gross_revenue").cast("double") / F.col("active_users")).alias("arpu"),
        (F.col("paying_users") / F.col("active_users")).cast("double").alias("conversion"),
    )


def latest_transaction_state(raw: DataFrame) -> DataFrame:
    """Newest raw version of every transaction, valid or not, with its history span."""
    whole = F.struct(*[F.col(c) for c in raw.columns])
    newest = F.struct("_ingested_at", "updated_at", whole.alias("row"))
    agg = raw.groupBy("txn_id").agg(
        F.max(newest).alias("_cur"),
        F.count_distinct(whole).alias("versions"),
        F.min("_ingested_at").alias("first_ingested_at"),
        F.max("_ingested_at").alias("last_ingested_at"),
    )
    cur = F.col("_cur.row")
    return agg.select(
        "txn_id",
        lower_trim(cur["status"]).alias("status"),
        cur["amount"].alias("amount"),
        F.upper(cur["currency"]).alias("currency"),
        cur["created_at"].alias("created_at"),
        cur["updated_at"].alias("updated_at"),
        "versions", "first_ingested_at", "last_ingested_at",
    )


def txn_status_history(raw: DataFrame) -> DataFrame:
    """Per transaction: the ordered path of states and whether loads came out of order.

    Identical versions are collapsed first (map-side), so a transaction sent a
    million times costs one row per distinct version.
    """
    versions = (
        raw.select(
            "txn_id",
            F.col("updated_at").alias("u"),
            F.col("_ingested_at").alias("i"),
            F.coalesce(lower_trim("status"), F.lit("null")).alias("s"),
        )
        .groupBy("txn_id", "u", "i", "s")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Out of order: a version with a later updated_at was loaded before another.
    per_update = versions.where(F.col("u").isNotNull()).groupBy("txn_id", "u").agg(
        F.min("i").alias("min_i"), F.max("i").alias("max_i")
    )
    earlier = Window.partitionBy("txn_id").orderBy("u").rowsBetween(Window.unboundedPreceding, -1)
    disorder = (
        per_update.select("txn_id", (F.col("min_i") < F.max("max_i").over(earlier)).alias("bad"))
        .groupBy("txn_id")
        .agg(F.max(F.coalesce("bad", F.lit(False))).alias("out_of_order"))
    )
    paths = versions.groupBy("txn_id").agg(
        F.sum("n").alias("versions"),
        F.array_sort(F.collect_list(F.struct("u", "i", "s"))).alias("_v"),
    )
    states = F.transform("_v", lambda x: x["s"])
    changes = F.filter(states, lambda x, i: (i == 0) | (x != F.element_at(states, i)))
    return paths.join(disorder, "txn_id", "left").select(
        "txn_id",
        F.col("versions").cast("bigint").alias("versions"),
        F.array_join(changes, ">").alias("status_path"),
        F.element_at(states, 1).alias("first_status"),
        F.element_at(states, -1).alias("last_status"),
        F.coalesce("out_of_order", F.lit(False)).alias("out_of_order"),
    )


def revenue_trend_fit(fact: DataFrame) -> DataFrame:
    """Least-squares line of daily gross revenue over days since the trend origin."""
    x = F.datediff("txn_date", F.lit(TREND_ORIGIN)).cast("double")
    y = F.col("gross_revenue").cast("double")
    pts = fact.select("currency", x.alias("x"), y.alias("y"))
    fit = pts.groupBy("currency").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("x").alias("_xs"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("_r2"),
        F.var_pop("y").alias("_vy"),
    )
    return fit.where(F.col("_xs") >= 2).select(
        "currency", "n", "slope", "intercept", F.when(F.col("_vy") > 0, F.col("_r2")).alias("r2")
    )


FORECAST_HORIZON_DAYS = 28
FORECAST_HALF_LIFE_DAYS = 28
FORECAST_Z = 1.96


def revenue_forecast(
    fact: DataFrame, horizon: int = FORECAST_HORIZON_DAYS, half_life: float = FORECAST_HALF_LIFE_DAYS
) -> DataFrame:
    """Daily gross revenue for the next ``horizon`` days per currency.

    Model: over all calendar days from the currency's first to its latest sales
    day (days without sales count as zero), a least-squares trend plus an additive
    day-of-week effect (mean residual per weekday).  A day weighs half as much as one
    ``half_life`` days later, so recent sales count most and none is left out.  The
    band is the forecast +/- 1.96 residual standard deviations, floored at zero.
    Every step is an aggregate or join over one row per currency and day.
    """
    daily = fact.select("currency", "txn_date", F.col("gross_revenue").cast("double").alias("y"))
    last = daily.groupBy("currency").agg(F.min("txn_date").alias("first_date"), F.max("txn_date").alias("last_date"))
    spine = last.select("currency", "last_date", F.explode(F.sequence("first_date", "last_date")).alias("day"))
    hist = spine.join(daily, (spine["currency"] == daily["currency"]) & (spine["day"] == daily["txn_date"]), "left").select(
        spine["currency"], "last_date", "day", F.coalesce("y", F.lit(0.0)).alias("y"),
        F.datediff("day", "last_date").cast("double").alias("t"), F.dayofweek("day").alias("dow"),
    ).withColumn("w", F.pow(F.lit(2.0), F.col("t") / half_life))

    def mean(value) -> Column:
        return F.sum(F.col("w") * value) / F.sum("w")

    t, y = F.col("t"), F.col("y")
    slope = F.try_divide(mean(t * y) - mean(t) * mean(y), mean(t * t) - mean(t) * mean(t))
    fit = hist.groupBy("currency").agg(slope.alias("slope"), mean(t).alias("_t"), mean(y).alias("_y")).select(
        "currency", "slope", (F.col("_y") - F.coalesce("slope", F.lit(0.0)) * F.col("_t")).alias("intercept")
    )
    resid = hist.join(fit, "currency").withColumn(
        "r", F.col("y") - (F.col("intercept") + F.coalesce("slope", F.lit(0.0)) * F.col("t"))
    )
    season = resid.groupBy("currency", "dow").agg(mean(F.col("r")).alias("season"))
    spread = resid.join(season, ["currency", "dow"]).groupBy("currency").agg(
        F.sqrt(mean(F.pow(F.col("r") - F.col("season"), 2))).alias("sigma")
    )
    future = last.select(
        "currency", "last_date",
        F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon))).alias("forecast_date"),
    ).select(
        "currency", "forecast_date", F.datediff("forecast_date", "last_date").cast("int").alias("horizon_day"),
        F.dayofweek("forecast_date").alias("dow"),
    )
    pred = (
        future.join(fit, "currency").join(season, ["currency", "dow"], "left").join(spread, "currency", "left")
        .withColumn(
            "_p",
            F.col("intercept") + F.coalesce("slope", F.lit(0.0)) * F.col("horizon_day") + F.coalesce("season", F.lit(0.0)),
        )
    )
    band = F.lit(FORECAST_Z) * F.coalesce("sigma", F.lit(0.0))
    return pred.select(
        "currency", "forecast_date", "horizon_day",
        F.greatest(F.col("_p"), F.lit(0.0)).alias("forecast_revenue"),
        F.greatest(F.col("_p") - band, F.lit(0.0)).alias("lower_bound"),
        F.greatest(F.col("_p") + band, F.lit(0.0)).alias("upper_bound"),
    )


# -- jobs over a folder of tables ------------------------------------------------------------
def currency_normalised_revenue(stg: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Completed revenue per day in US dollars, at each currency's latest rate on or before the day.

    Of several rates for one day the last loaded counts, then the highest.  Sales in a
    currency without such a rate are counted as unconverted.  Sales are added up per day and
    currency first, so rates meet a few thousand rows.
    """
    usable = exchange_rates.filter("rate_to_usd > 0").select("date", F.upper("currency").alias("currency"), "_ingested_at", "rate_to_usd")
    rates = latest_per_key(usable, ["date", "currency"], ["_ingested_at", "rate_to_usd"])
    daily = completed(stg).groupBy(F.col("txn_date").alias("date"), "currency").agg(
        F.count("*").alias("sales"), F.sum("amount").alias("amount")
    )
    known = Window.partitionBy("currency").orderBy("date")
    rated = (
        daily.unionByName(rates.select("date", "currency", "rate_to_usd"), allowMissingColumns=True)
        .withColumn("found", F.last("rate_to_usd", ignorenulls=True).over(known)).filter("sales IS NOT NULL")
        .withColumn("rate", F.when(F.col("currency") == "USD", F.lit(1)).otherwise(F.col("found")).cast("decimal(18,8)"))
    )
    # Whole dollars and their fraction are added up apart, since a product of both has too many
    # digits for one decimal.  Amounts and rates are positive, so only the fraction needs rounding.
    whole = F.floor("rate").cast("decimal(10,0)")
    fraction = (F.col("rate") - F.floor("rate")).cast("decimal(8,8)")
    return rated.groupBy(F.col("date").alias("txn_date")).agg(
        F.sum("sales").alias("txn_count"),
        F.sum(F.col("amount") * whole).alias("whole"), F.sum(F.col("amount") * fraction).alias("fraction"),
        F.sum(F.when(F.col("rate").isNull(), F.col("sales")).otherwise(0)).alias("unconverted_txns"),
    ).select(
        "txn_date", "txn_count",
        F.coalesce(F.col("whole") + F.round("fraction", 4), F.lit(0)).cast("decimal(38,4)").alias("revenue_usd"), "unconverted_txns",
    )


def _stg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_transactions(spark, tables_dir)


def _fact(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return marts.fct_daily_revenue(_stg(spark, tables_dir), as_of_value(as_of))


def run_revenue_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_tier(_stg(spark, tables_dir))


def run_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_revenue(_stg(spark, tables_dir))


def run_status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_breakdown(_stg(spark, tables_dir))


def run_refund_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refund_summary(_stg(spark, tables_dir))


def run_weekly_revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_revenue_growth(_stg(spark, tables_dir))


def run_daily_revenue_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_revenue_anomalies(_fact(spark, tables_dir))


def run_arpu_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arpu_daily(staged_events(spark, tables_dir, with_properties=False), _stg(spark, tables_dir))


def run_latest_transaction_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return latest_transaction_state(read_raw(spark, tables_dir, "transactions"))


def run_txn_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return txn_status_history(read_raw(spark, tables_dir, "transactions"))


def run_revenue_trend_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_trend_fit(_fact(spark, tables_dir))


def run_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_forecast(_fact(spark, tables_dir))


# Reference SQL (DuckDB dialect) for the revenue reports; the test suite
# compares each Spark report with it over the same raw tables.
def run_currency_normalised_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return currency_normalised_revenue(_stg(spark, tables_dir), read_table(spark, tables_dir, "exchange_rates"))


def _stg_sql() -> str:
    return f"({STG_TRANSACTIONS_SQL})"


def _stg_events_sql() -> str:
    return f"({STG_EVENTS_SQL})"


REVENUE_BY_TIER_SQL = f"""
SELECT txn_date, currency, amount_tier, CAST(count(*) AS BIGINT) AS txn_count,
       CAST(sum(amount) AS DECIMAL(28, 4)) AS revenue
FROM {_stg_sql()} WHERE is_completed GROUP BY 1, 2, 3
"""

MONTHLY_REVENUE_SQL = f"""
WITH m AS (
    SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, currency, count(*) AS txn_count,
           count(DISTINCT user_id) AS unique_customers, CAST(sum(amount) AS DECIMAL(28, 4)) AS gross_revenue
    FROM {_stg_sql()} WHERE is_completed GROUP BY 1, 2
)
SELECT month, currency, CAST(txn_count AS BIGINT) AS txn_count, CAST(unique_customers AS BIGINT) AS unique_customers,
       gross_revenue,
       CAST(sum(gross_revenue) OVER (PARTITION BY currency ORDER BY month ROWS UNBOUNDED PRECEDING) AS DECIMAL(38, 4))
           AS cumulative_revenue,
       CAST(gross_revenue AS DOUBLE) / CAST(lag(gross_revenue) OVER (PARTITION BY currency ORDER BY month) AS DOUBLE) - 1
           AS mom_growth
FROM m
"""

STATUS_BREAKDOWN_SQL = f"""
SELECT currency, status, CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(amount) AS DECIMAL(28, 4)) AS amount,
       CAST(count_if(is_completed) AS BIGINT) AS completed_count
FROM {_stg_sql()} GROUP BY 1, 2
"""

REFUND_SUMMARY_SQL = f"""
WITH m AS (
    SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, currency,
           count_if(status = 'refunded') AS r, sum(CASE WHEN status = 'refunded' THEN amount ELSE 0 END) AS ra,
           count_if(is_completed) AS c
    FROM {_stg_sql()} GROUP BY 1, 2
)
SELECT month, currency, CAST(r AS BIGINT) AS refunded_txns, CAST(ra AS DECIMAL(28, 4)) AS refunded_amount,
       CAST(c AS BIGINT) AS completed_txns, CAST(r AS DOUBLE) / (r + c) AS refund_rate
FROM m WHERE r + c > 0
"""

WEEKLY_REVENUE_GROWTH_SQL = f"""
WITH w AS (
    SELECT CAST(date_trunc('week', txn_date) AS DATE) AS week, currency, count(*) AS txn_count,
           CAST(sum(amount) AS DECIMAL(28, 4)) AS gross_revenue
    FROM {_stg_sql()} WHERE is_completed GROUP BY 1, 2
)
SELECT a.week, a.currency, CAST(a.txn_count AS BIGINT) AS txn_count, a.gross_revenue,
       CAST(a.gross_revenue AS DOUBLE) / CAST(b.gross_revenue AS DOUBLE) - 1 AS wow_growth
FROM w a LEFT JOIN w b ON b.currency = a.currency AND b.week = a.week - 7
"""

ARPU_DAILY_SQL = f"""
WITH a AS (SELECT event_date AS day, count(DISTINCT user_id) AS active_users FROM
               {_stg_events_sql()} GROUP BY 1),
p AS (SELECT txn_date AS day, currency, count(DISTINCT user_id) AS paying_users,
             CAST(sum(amount) AS DECIMAL(28, 4)) AS gross_revenue
      FROM {_stg_sql()} WHERE is_completed GROUP BY 1, 2)
SELECT day, currency, CAST(active_users AS BIGINT) AS active_users, CAST(paying_users AS BIGINT) AS paying_users,
       gross_revenue, CAST(gross_revenue AS DOUBLE) / active_users AS arpu,
       CAST(paying_users AS DOUBLE) / active_users AS conversion
FROM p JOIN a USING (day)
"""

LATEST_TRANSACTION_STATE_SQL = """
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY _ingested_at DESC, updated_at DESC NULLS LAST,
        user_id DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, status DESC NULLS LAST,
        type DESC NULLS LAST, metadata DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM raw_transactions
), v AS (SELECT txn_id, count(*) AS versions FROM (SELECT DISTINCT * FROM raw_transactions) GROUP BY 1),
span AS (SELECT txn_id, min(_ingested_at) AS f, max(_ingested_at) AS l FROM raw_transactions GROUP BY 1)
SELECT r.txn_id, lower(trim(status, ' ')) AS status, amount, upper(currency) AS currency, created_at, updated_at,
       CAST(v.versions AS BIGINT) AS versions, span.f AS first_ingested_at, span.l AS last_ingested_at
FROM r JOIN v USING (txn_id) JOIN span USING (txn_id) WHERE rn = 1
"""

REVENUE_TREND_FIT_SQL = f"""
WITH d AS (
    SELECT currency, CAST(txn_date - DATE '2023-01-01' AS DOUBLE) AS x, CAST(sum(amount) AS DOUBLE) AS y
    FROM {_stg_sql()} WHERE is_completed GROUP BY currency, txn_date
)
SELECT currency, CAST(count(*) AS BIGINT) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM d GROUP BY 1 HAVING count(DISTINCT x) >= 2
"""

TXN_STATUS_HISTORY_SQL = """
WITH v AS (
    SELECT txn_id, updated_at AS u, _ingested_at AS i, coalesce(lower(trim(status, ' ')), 'null') AS s
    FROM raw_transactions
), o AS (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY u NULLS FIRST, i, s) AS rn,
           lag(s) OVER (PARTITION BY txn_id ORDER BY u NULLS FIRST, i, s) AS prev
    FROM v
), late AS (
    SELECT DISTINCT a.txn_id FROM v a JOIN v b ON a.txn_id = b.txn_id AND a.u > b.u AND a.i < b.i
)
SELECT txn_id, CAST(count(*) AS BIGINT) AS versions,
       string_agg(CASE WHEN prev IS NULL OR prev <> s THEN s END, '>' ORDER BY rn) AS status_path,
       arg_min(s, rn) AS first_status, arg_max(s, rn) AS last_status,
       txn_id IN (SELECT txn_id FROM late) AS out_of_order
FROM o GROUP BY txn_id
"""

DAILY_REVENUE_ANOMALIES_SQL = f"""
WITH f AS ({marts.FCT_DAILY_REVENUE_SQL}), w AS (
    SELECT txn_date, currency, gross_revenue,
           count(*) OVER t AS h, avg(CAST(gross_revenue AS DOUBLE)) OVER t AS trailing_mean,
           stddev_pop(CAST(gross_revenue AS DOUBLE)) OVER t AS trailing_std
    FROM f WINDOW t AS (PARTITION BY currency ORDER BY txn_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT txn_date, currency, gross_revenue, trailing_mean, trailing_std,
       (CAST(gross_revenue AS DOUBLE) - trailing_mean) / trailing_std AS z_score
FROM w WHERE h >= 7 AND trailing_std > 0 AND abs((CAST(gross_revenue AS DOUBLE) - trailing_mean) / trailing_std) > 3
"""

CURRENCY_NORMALISED_REVENUE_SQL = f"""
WITH rates AS (
    SELECT date, upper(currency) AS currency, CAST(CAST(arg_max(rate_to_usd, (_ingested_at, rate_to_usd)) AS DECIMAL(38, 8)) * 100000000 AS HUGEINT) AS rate
    FROM exchange_rates WHERE rate_to_usd > 0 GROUP BY 1, 2
), sales AS (
    SELECT txn_date, currency, count(*) AS n, sum(CAST(CAST(amount AS DECIMAL(38, 4)) * 10000 AS HUGEINT)) AS amount
    FROM ({STG_TRANSACTIONS_SQL}) WHERE is_completed GROUP BY 1, 2
), rated AS (
    SELECT s.*, CASE WHEN s.currency = 'USD' THEN 100000000 ELSE r.rate END AS rate
    FROM sales s ASOF LEFT JOIN rates r ON s.currency = r.currency AND s.txn_date >= r.date
)
SELECT txn_date, CAST(sum(n) AS BIGINT) AS txn_count,
       CAST(coalesce((sum(amount * rate) + 50000000) // 100000000, 0) AS DECIMAL(38, 0)) * CAST(0.0001 AS DECIMAL(4, 4)) AS revenue_usd,
       CAST(coalesce(sum(n) FILTER (rate IS NULL), 0) AS BIGINT) AS unconverted_txns
FROM rated GROUP BY 1
"""
