"""Event analytics over staged (valid, de-duplicated, flattened) events.

Every report is one aggregation plan.  Per-user work aggregates before any
join, so the load-test account (a tenth of all events) is one row by the time
rows are shuffled by user; windows only run over already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions import json_kind, json_value, week_start, whole_seconds
from tidepool.functions.json import json_number_problem
from tidepool.plans.models import staged_events
from tidepool.plans.staging import STG_EVENTS_SQL, valid_events
from tidepool.session import configure
from tidepool.sources.raw import read_raw

PAGE_VIEW = "page_view"
LATE_AFTER_SECONDS = 24 * 3600
VERY_LATE_AFTER_DAYS = 7


def _pct(c: str, ps: list[float]):
    return F.percentile(F.col(c).cast("double"), ps)


# -- per-day reports ----------------------------------------------------------------------
def daily_active_users(staged: DataFrame) -> DataFrame:
    """Active users, events, sessions and first-time users per event date."""
    daily = staged.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
    )
    first_day = staged.groupBy("user_id").agg(F.min("event_date").alias("event_date"))
    new_users = first_day.groupBy("event_date").agg(F.count(F.lit(1)).alias("new_users"))
    return daily.join(new_users, "event_date", "left").select(
        "event_date", "active_users", "events", "sessions",
        F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"),
    )


def hourly_event_volume(staged: DataFrame) -> DataFrame:
    """Events and distinct users per (event_date, event_hour, event_type); a NULL type is its own group."""
    return staged.groupBy("event_date", "event_hour", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


def event_type_daily_mix(staged: DataFrame) -> DataFrame:
    """Each event type's share of its day's events; the window runs over the per-day counts only."""
    per_type = staged.groupBy("event_date", "event_type").agg(F.count(F.lit(1)).alias("events"))
    day = Window.partitionBy("event_date")
    return per_type.select(
        "event_date", "event_type", "events",
        (F.col("events") / F.sum("events").over(day)).cast("double").alias("share"),
    )


def referrer_breakdown(staged: DataFrame) -> DataFrame:
    """Events, users and sessions per (event_date, referrer); events without a referrer form one group."""
    return staged.groupBy("event_date", "referrer").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
    )


# -- pages ------------------------------------------------------------------------------
def page_views(staged: DataFrame) -> DataFrame:
    """Staged page_view events that name a page."""
    return staged.where((F.col("event_type") == PAGE_VIEW) & F.col("page").isNotNull())


def top_pages(staged: DataFrame, k: int = 100) -> DataFrame:
    """The k most viewed pages (views desc, then page by code point)."""
    per_page = page_views(staged).groupBy("page").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("viewers")
    )
    top = per_page.orderBy(F.desc("views"), F.asc("page")).limit(k)
    rank = Window.orderBy(F.desc("views"), F.asc("page"))
    return top.select(F.row_number().over(rank).cast("int").alias("page_rank"), "page", "views", "viewers")


def page_duration_stats(staged: DataFrame) -> DataFrame:
    """Per page: samples, mean, exact median and p95 of time on page, and the longest visit."""
    timed = staged.where(F.col("page").isNotNull() & F.col("duration_ms").isNotNull())
    agg = timed.groupBy("page").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg(F.col("duration_ms").cast("double")).alias("mean_ms"),
        _pct("duration_ms", [0.5, 0.95]).alias("_p"),
        F.max("duration_ms").alias("max_ms"),
    )
    return agg.select(
        "page", "samples", "mean_ms",
        F.col("_p")[0].alias("median_ms"), F.col("_p")[1].alias("p95_ms"), "max_ms",
    )


# -- sessions and users -------------------------------------------------------------------
def session_summary(staged: DataFrame) -> DataFrame:
    """One row per client-assigned session."""
    agg = staged.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.count_distinct("user_id").alias("users"),
        F.min("received_at").alias("started_at"),
        F.max("received_at").alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == PAGE_VIEW).alias("page_views"),
        F.count_distinct("page").alias("distinct_pages"),
        F.sum("duration_ms").cast("decimal(38,0)").alias("total_duration_ms"),
    )
    return agg.select(
        "session_id", "user_id", "users", "started_at", "ended_at",
        whole_seconds("started_at", "ended_at").alias("length_seconds"),
        "events", "page_views", "distinct_pages", "total_duration_ms",
    )


def known_users(raw_users: DataFrame) -> DataFrame:
    """Distinct user ids of the users table, flagged as known."""
    return raw_users.select("user_id").where(F.col("user_id").isNotNull()).distinct().withColumn(
        "_known", F.lit(True)
    )


def user_activity_profile(staged: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Per user: first and last seen, volume, active days, sessions, most frequent type, known to users."""
    per_user = staged.groupBy("user_id").agg(
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_date").alias("active_days"),
        F.count_distinct("session_id").alias("sessions"),
    )
    per_type = (
        staged.where(F.col("event_type").isNotNull())
        .groupBy("user_id", "event_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Most frequent type; ties go to the smallest type: min over (-count, type).
    top_type = per_type.groupBy("user_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("event_type").alias("t"))).alias("_top")
    ).select("user_id", F.col("_top.t").alias("top_event_type"))
    return (
        per_user.join(top_type, "user_id", "left")
        .join(known_users(raw_users), "user_id", "left")
        .select(
            "user_id", "first_seen", "last_seen", "events", "active_days", "sessions", "top_event_type",
            F.coalesce("_known", F.lit(False)).alias("known_user"),
        )
    )


def heavy_users(staged: DataFrame, k: int = 100) -> DataFrame:
    """The k users with the most events and their share of all events.

    The per-user counts are checkpointed once so the total and the top-k both
    read them instead of recomputing the staging plan.
    """
    per_user = staged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("event_date").alias("active_days")
    ).checkpoint()
    total = per_user.agg(F.sum("events")).first()[0] or 0
    top = per_user.orderBy(F.desc("events"), F.asc("user_id")).limit(k)
    rank = Window.orderBy(F.desc("events"), F.asc("user_id"))
    return top.select(
        F.row_number().over(rank).cast("int").alias("user_rank"),
        "user_id",
        "events",
        (F.col("events") / F.lit(total) if total else F.lit(None)).cast("double").alias("share"),
        "active_days",
    )


def user_retention_cohorts(staged: DataFrame) -> DataFrame:
    """Of users first seen in a week, how many are active k weeks later."""
    user_weeks = staged.select("user_id", week_start("event_date").alias("week")).distinct()
    cohort = user_weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        user_weeks.join(cohort, "user_id")
        .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size")).cast("double").alias("retention"),
    )


FUNNEL_STEPS = ("page_view", "add_to_cart", "checkout", "purchase")


def session_funnel(staged: DataFrame) -> DataFrame:
    """Sessions per start date reaching each funnel step in order.

    A session reaches step k when it has each of steps 1..k, each first
    happening no earlier than the previous step's first time.  One grouped
    pass per session, then a count per start date.
    """
    s = staged.where(F.col("session_id").isNotNull())
    firsts = [
        F.min(F.when(F.col("event_type") == step, F.col("received_at"))).alias(f"_t{i}")
        for i, step in enumerate(FUNNEL_STEPS)
    ]
    per_session = s.groupBy("session_id").agg(F.min("event_date").alias("session_date"), *firsts)
    reached, cond = [], None
    for i in range(len(FUNNEL_STEPS)):
        step = F.col(f"_t{i}").isNotNull() if i == 0 else F.col(f"_t{i}") >= F.col(f"_t{i - 1}")
        cond = step if cond is None else cond & step
        reached.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"reached_{FUNNEL_STEPS[i]}"))
    agg = per_session.groupBy("session_date").agg(F.count(F.lit(1)).alias("sessions"), *reached)
    last, first = F.col(f"reached_{FUNNEL_STEPS[-1]}"), F.col(f"reached_{FUNNEL_STEPS[0]}")
    return agg.withColumn("view_to_purchase", F.try_divide(last.cast("double"), first.cast("double")))


# -- raw-level event reports ---------------------------------------------------------------
def late_arrivals(raw_events: DataFrame) -> DataFrame:
    """Per event date: valid raw rows, rows loaded a day or more later, more than a week later, load days, last load."""
    rows = valid_events(raw_events).select(
        F.to_date("received_at").alias("event_date"),
        F.to_date("_ingested_at").alias("load_date"),
        "_ingested_at",
    )
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(F.col("load_date") > F.col("event_date")).alias("late_rows"),
        F.count_if(F.datediff("load_date", "event_date") > VERY_LATE_AFTER_DAYS).alias("very_late_rows"),
        F.count_distinct("load_date").alias("load_days"),
        F.max("_ingested_at").alias("last_ingested_at"),
    )


def ingest_lag_report(raw_events: DataFrame) -> DataFrame:
    """Per event date: delay from event time to load in seconds, with exact median and p95."""
    lag = (
        (F.unix_micros(F.col("_ingested_at").cast("timestamp")) - F.unix_micros(F.col("received_at").cast("timestamp")))
        / F.lit(1_000_000.0)
    )
    rows = raw_events.where(F.col("received_at").isNotNull()).select(
        F.to_date("received_at").alias("event_date"), lag.alias("lag")
    )
    agg = rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile("lag", [0.5, 0.95]).alias("_p"),
        F.max("lag").alias("max_lag_seconds"),
        F.count_if(F.col("lag") > LATE_AFTER_SECONDS).alias("late_events"),
        F.count_if(F.col("lag") < 0).alias("early_events"),
    )
    return agg.select(
        "event_date", "events", F.col("_p")[0].alias("p50_lag_seconds"), F.col("_p")[1].alias("p95_lag_seconds"),
        "max_lag_seconds", "late_events", "early_events",
    )


def duplicate_event_report(raw_events: DataFrame) -> DataFrame:
    """Event ids with two or more raw rows, how the copies differ and where they came from.

    Repeated ids are found from the id column alone (a narrow shuffle), and
    only their rows go on to the distinct counts, so the wide rows of the
    vast majority of events, which occur once, are never expanded.
    """
    repeated = raw_events.groupBy("event_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    copies = raw_events.join(repeated.select("event_id"), "event_id", "left_semi")
    whole = F.struct(*[F.col(c) for c in raw_events.columns])
    content = F.struct("user_id", "event_type", "session_id", "properties", "received_at")
    agg = copies.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(whole).alias("_distinct_rows"),
        F.count_distinct("_source_file").alias("files"),
        F.min("_ingested_at").alias("first_ingested_at"),
        F.max("_ingested_at").alias("last_ingested_at"),
        F.count_distinct(content).alias("_contents"),
    )
    return agg.select(
        "event_id", "copies", (F.col("copies") - F.col("_distinct_rows")).alias("exact_copies"), "files",
        "first_ingested_at", "last_ingested_at", (F.col("_contents") > 1).alias("content_differs"),
    )


PROPERTY_PROBLEMS = (
    "null_properties", "malformed_json", "not_object", "page_missing",
    "duration_missing", "duration_not_numeric", "referrer_missing",
)


def property_parse_errors(raw_events: DataFrame) -> DataFrame:
    """Raw events whose properties cannot supply page, duration or referrer, by problem."""
    v = json_value("properties")
    rows = raw_events.select(F.col("properties"), v.alias("v"))
    is_obj = json_kind(F.col("v")).startswith("OBJECT")

    def missing(path: str):
        kind = json_kind(F.col("v"), path)
        return is_obj & (kind.isNull() | (kind == "VOID"))

    dur = json_number_problem(F.col("v"), "$.duration_ms")
    flags = {
        "null_properties": F.col("properties").isNull(),
        "malformed_json": F.col("properties").isNotNull() & F.col("v").isNull(),
        "not_object": F.col("v").isNotNull() & ~is_obj,
        "page_missing": missing("$.page"),
        "duration_missing": is_obj & (dur == "missing"),
        "duration_not_numeric": is_obj & (dur == "not_numeric"),
        "referrer_missing": missing("$.referrer"),
    }
    counts = rows.agg(*[F.count_if(flags[k]).alias(k) for k in PROPERTY_PROBLEMS])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("problem"), F.col(k).alias("row_count")) for k in PROPERTY_PROBLEMS])).alias("p")
    ).select("p.problem", "p.row_count")
    return stacked.where(F.col("row_count") > 0)


# -- jobs over a folder of tables ------------------------------------------------------------
def _staged(spark: SparkSession, tables_dir: str, with_properties: bool = False) -> DataFrame:
    """Staged events; the lean form unless the report reads page, duration or referrer."""
    return staged_events(spark, tables_dir, with_properties=with_properties)


def run_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_active_users(_staged(spark, tables_dir))


def run_hourly_event_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_event_volume(_staged(spark, tables_dir))


def run_event_type_daily_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_type_daily_mix(_staged(spark, tables_dir))


def run_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_pages(_staged(spark, tables_dir, with_properties=True))


def run_page_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_duration_stats(_staged(spark, tables_dir, with_properties=True))


def run_referrer_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return referrer_breakdown(_staged(spark, tables_dir, with_properties=True))


def run_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_summary(_staged(spark, tables_dir, with_properties=True))


def run_user_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_activity_profile(_staged(spark, tables_dir), read_raw(spark, tables_dir, "users"))


def run_session_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_funnel(_staged(spark, tables_dir))


def run_heavy_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_users(_staged(spark, tables_dir))


def run_user_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_retention_cohorts(_staged(spark, tables_dir))


def run_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return late_arrivals(read_raw(spark, tables_dir, "events"))


def run_ingest_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return ingest_lag_report(read_raw(spark, tables_dir, "events"))


def run_duplicate_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return duplicate_event_report(read_raw(spark, tables_dir, "events"))


def run_property_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return property_parse_errors(read_raw(spark, tables_dir, "events"))


# Reference SQL (DuckDB dialect) for the event reports; the test suite compares
# each Spark report with it over the same raw tables.
def _stg_sql() -> str:
    return f"({STG_EVENTS_SQL})"


DAILY_ACTIVE_USERS_SQL = f"""
WITH s AS (SELECT * FROM {_stg_sql()}),
firsts AS (SELECT user_id, min(event_date) AS d FROM s GROUP BY 1)
SELECT event_date, CAST(count(DISTINCT user_id) AS BIGINT) AS active_users, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       CAST((SELECT count(*) FROM firsts f WHERE f.d = s.event_date) AS BIGINT) AS new_users
FROM s GROUP BY event_date
"""

HOURLY_EVENT_VOLUME_SQL = f"""
SELECT event_date, event_hour, event_type, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM {_stg_sql()} GROUP BY 1, 2, 3
"""

EVENT_TYPE_DAILY_MIX_SQL = f"""
WITH t AS (SELECT event_date, event_type, count(*) AS events FROM {_stg_sql()} GROUP BY 1, 2)
SELECT event_date, event_type, CAST(events AS BIGINT) AS events,
       CAST(events AS DOUBLE) / sum(events) OVER (PARTITION BY event_date) AS share
FROM t
"""

TOP_PAGES_SQL = f"""
WITH p AS (
    SELECT page, count(*) AS views, count(DISTINCT user_id) AS viewers
    FROM {_stg_sql()} WHERE event_type = 'page_view' AND page IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY views DESC, page) AS INTEGER) AS page_rank, page,
       CAST(views AS BIGINT) AS views, CAST(viewers AS BIGINT) AS viewers
FROM p ORDER BY views DESC, page LIMIT 100
"""

PAGE_DURATION_STATS_SQL = f"""
SELECT page, CAST(count(*) AS BIGINT) AS samples, avg(CAST(duration_ms AS DOUBLE)) AS mean_ms,
       quantile_cont(CAST(duration_ms AS DOUBLE), 0.5) AS median_ms,
       quantile_cont(CAST(duration_ms AS DOUBLE), 0.95) AS p95_ms, max(duration_ms) AS max_ms
FROM {_stg_sql()} WHERE page IS NOT NULL AND duration_ms IS NOT NULL GROUP BY 1
"""

REFERRER_BREAKDOWN_SQL = f"""
SELECT event_date, referrer, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions
FROM {_stg_sql()} GROUP BY 1, 2
"""

SESSION_SUMMARY_SQL = f"""
SELECT session_id, min(user_id) AS user_id, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       min(received_at) AS started_at, max(received_at) AS ended_at,
       CAST(trunc((epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1000000) AS BIGINT) AS length_seconds,
       CAST(count(*) AS BIGINT) AS events, CAST(count_if(coalesce(event_type = 'page_view', false)) AS BIGINT) AS page_views,
       CAST(count(DISTINCT page) AS BIGINT) AS distinct_pages,
       CAST(sum(duration_ms) AS DECIMAL(38, 0)) AS total_duration_ms
FROM {_stg_sql()} WHERE session_id IS NOT NULL GROUP BY 1
"""

USER_ACTIVITY_PROFILE_SQL = f"""
WITH s AS (SELECT * FROM {_stg_sql()}),
types AS (
    SELECT user_id, event_type, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, event_type) AS r
    FROM s WHERE event_type IS NOT NULL GROUP BY 1, 2
)
SELECT s.user_id, min(received_at) AS first_seen, max(received_at) AS last_seen, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT event_date) AS BIGINT) AS active_days,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       (SELECT t.event_type FROM types t WHERE t.user_id = s.user_id AND t.r = 1) AS top_event_type,
       s.user_id IN (SELECT user_id FROM raw_users WHERE user_id IS NOT NULL) AS known_user
FROM s GROUP BY s.user_id
"""

HEAVY_USERS_SQL = f"""
WITH u AS (SELECT user_id, count(*) AS events, count(DISTINCT event_date) AS active_days
           FROM {_stg_sql()} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS user_rank, user_id,
       CAST(events AS BIGINT) AS events, CAST(events AS DOUBLE) / (SELECT sum(events) FROM u) AS share,
       CAST(active_days AS BIGINT) AS active_days
FROM u ORDER BY events DESC, user_id LIMIT 100
"""

USER_RETENTION_COHORTS_SQL = f"""
WITH uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week FROM {_stg_sql()}),
c AS (SELECT user_id, min(week) AS cohort_week FROM uw GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST((uw.week - c.cohort_week) // 7 AS INTEGER) AS week_offset,
       CAST(any_value(sizes.cohort_size) AS BIGINT) AS cohort_size, CAST(count(*) AS BIGINT) AS active_users,
       count(*) / any_value(sizes.cohort_size) AS retention
FROM uw JOIN c USING (user_id) JOIN sizes USING (cohort_week) GROUP BY 1, 2
"""

LATE_ARRIVALS_SQL = """
SELECT CAST(received_at AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS all_rows,
       CAST(count_if(CAST(_ingested_at AS DATE) > CAST(received_at AS DATE)) AS BIGINT) AS late_rows,
       CAST(count_if(CAST(_ingested_at AS DATE) - CAST(received_at AS DATE) > 7) AS BIGINT) AS very_late_rows,
       CAST(count(DISTINCT CAST(_ingested_at AS DATE)) AS BIGINT) AS load_days,
       max(_ingested_at) AS last_ingested_at
FROM raw_events WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND received_at IS NOT NULL GROUP BY 1
"""

INGEST_LAG_REPORT_SQL = """
WITH l AS (SELECT CAST(received_at AS DATE) AS event_date,
                  (epoch_us(_ingested_at) - epoch_us(received_at)) / 1000000.0 AS lag
           FROM raw_events WHERE received_at IS NOT NULL)
SELECT event_date, CAST(count(*) AS BIGINT) AS events, quantile_cont(lag, 0.5) AS p50_lag_seconds,
       quantile_cont(lag, 0.95) AS p95_lag_seconds, max(lag) AS max_lag_seconds,
       CAST(count_if(lag > 86400) AS BIGINT) AS late_events, CAST(count_if(lag < 0) AS BIGINT) AS early_events
FROM l GROUP BY 1
"""

DUPLICATE_EVENT_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM raw_events),
dc AS (SELECT event_id, count(*) AS distinct_rows FROM d GROUP BY 1),
cc AS (SELECT event_id, count(*) AS contents FROM
        (SELECT DISTINCT event_id, user_id, event_type, session_id, properties, received_at FROM raw_events) GROUP BY 1)
SELECT r.event_id, CAST(count(*) AS BIGINT) AS copies, CAST(count(*) - any_value(dc.distinct_rows) AS BIGINT) AS exact_copies,
       CAST(count(DISTINCT _source_file) AS BIGINT) AS files, min(_ingested_at) AS first_ingested_at,
       max(_ingested_at) AS last_ingested_at, any_value(cc.contents) > 1 AS content_differs
FROM raw_events r JOIN dc USING (event_id) JOIN cc USING (event_id)
GROUP BY r.event_id HAVING count(*) >= 2
"""

PROPERTY_PARSE_ERRORS_SQL = """
WITH p AS (
    SELECT properties, CASE WHEN json_valid(properties) THEN properties END AS js FROM raw_events
), k AS (
    SELECT properties, js, json_type(js) = 'OBJECT' AS obj, json_type(js, '$.page') AS page_t,
           json_type(js, '$.duration_ms') AS dur_t, json_type(js, '$.referrer') AS ref_t,
           TRY_CAST(json_extract_string(js, '$.duration_ms') AS DECIMAL(38, 6)) AS dur_n
    FROM p
), c AS (
    SELECT 'null_properties' AS problem, count_if(properties IS NULL) AS n FROM k
    UNION ALL SELECT 'malformed_json', count_if(properties IS NOT NULL AND js IS NULL) FROM k
    UNION ALL SELECT 'not_object', count_if(js IS NOT NULL AND NOT obj) FROM k
    UNION ALL SELECT 'page_missing', count_if(obj AND (page_t IS NULL OR page_t = 'NULL')) FROM k
    UNION ALL SELECT 'duration_missing', count_if(obj AND (dur_t IS NULL OR dur_t = 'NULL')) FROM k
    UNION ALL SELECT 'duration_not_numeric', count_if(obj AND dur_t IS NOT NULL AND dur_t <> 'NULL'
                                                     AND (dur_t IN ('BOOLEAN', 'ARRAY', 'OBJECT') OR dur_n IS NULL)) FROM k
    UNION ALL SELECT 'referrer_missing', count_if(obj AND (ref_t IS NULL OR ref_t = 'NULL')) FROM k
)
SELECT problem, CAST(n AS BIGINT) AS row_count FROM c WHERE n > 0
"""

SESSION_FUNNEL_SQL = f"""
WITH p AS (
    SELECT session_id, min(event_date) AS session_date,
           min(CASE WHEN event_type = 'page_view' THEN received_at END) AS t0,
           min(CASE WHEN event_type = 'add_to_cart' THEN received_at END) AS t1,
           min(CASE WHEN event_type = 'checkout' THEN received_at END) AS t2,
           min(CASE WHEN event_type = 'purchase' THEN received_at END) AS t3
    FROM {_stg_sql()} WHERE session_id IS NOT NULL GROUP BY 1
)
SELECT session_date, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count_if(coalesce(t0 IS NOT NULL, false)) AS BIGINT) AS reached_page_view,
       CAST(count_if(coalesce(t0 IS NOT NULL AND t1 >= t0, false)) AS BIGINT) AS reached_add_to_cart,
       CAST(count_if(coalesce(t0 IS NOT NULL AND t1 >= t0 AND t2 >= t1, false)) AS BIGINT) AS reached_checkout,
       CAST(count_if(coalesce(t0 IS NOT NULL AND t1 >= t0 AND t2 >= t1 AND t3 >= t2, false)) AS BIGINT) AS reached_purchase,
       CASE WHEN count_if(coalesce(t0 IS NOT NULL, false)) > 0
            THEN CAST(count_if(coalesce(t0 IS NOT NULL AND t1 >= t0 AND t2 >= t1 AND t3 >= t2, false)) AS DOUBLE)
                 / count_if(coalesce(t0 IS NOT NULL, false)) END AS view_to_purchase
FROM p GROUP BY 1
"""
