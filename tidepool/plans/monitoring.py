"""Load monitoring and raw-data quality: listings, load log, freshness, constraints.

The landing listing (one row per object: file_path, table_name, size_bytes,
last_modified) and the load log (one row per load attempt: file_name,
table_name, status, row_count, first_error_message, last_load_time) are
ordinary tables, so every report here is a join or aggregation over them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import is_json_text, whole_seconds
from tidepool.session import as_timestamp, configure
from tidepool.sources.raw import JSON_COLUMNS, MAX_LENGTHS, RAW_KEYS, read_raw, read_table

LOADED, LOAD_FAILED = "LOADED", "LOAD_FAILED"
DATA_SUFFIX = ".parquet"
RAW_SOURCES = ("events", "transactions", "users")


def is_data_file(path) -> F.Column:
    """Landing objects that hold data: Parquet files (not markers, temp files or manifests)."""
    return F.col(path).endswith(DATA_SUFFIX) if isinstance(path, str) else path.endswith(DATA_SUFFIX)


# -- listings ---------------------------------------------------------------------------------
def list_new_files(listing: DataFrame, prefix: str, since_hours: float, as_of: dt.datetime) -> DataFrame:
    """Objects under ``prefix`` modified strictly after ``as_of - since_hours``."""
    cutoff = as_of - dt.timedelta(hours=since_hours)
    return listing.where(
        F.col("file_path").startswith(prefix) & (F.col("last_modified") > F.lit(cutoff).cast("timestamp_ntz"))
    ).select("file_path")


def landing_file_summary(listing: DataFrame) -> DataFrame:
    """Per (table, upload day): data files, other objects, empty files, bytes and data-file sizes."""
    data = is_data_file("file_path")
    size = F.col("size_bytes")
    return listing.groupBy("table_name", F.to_date("last_modified").alias("upload_date")).agg(
        F.count_if(data).alias("data_files"),
        F.count_if(~data).alias("other_objects"),
        F.count_if(data & (size == 0)).alias("empty_files"),
        F.sum(size).cast("bigint").alias("total_bytes"),
        F.avg(F.when(data, size)).cast("double").alias("avg_data_bytes"),
        F.max(F.when(data, size)).alias("max_data_bytes"),
    )


# -- load log -----------------------------------------------------------------------------------
def latest_attempts(history: DataFrame) -> DataFrame:
    """Per (table_name, file_name): the status and error of the latest attempt.

    Ties on last_load_time favour a successful load.
    """
    latest = F.max(
        F.struct(
            "last_load_time",
            (F.col("status") == LOADED).alias("ok"),
            "status",
            "first_error_message",
            "row_count",
        )
    )
    return history.groupBy("table_name", "file_name").agg(
        latest.alias("_l"), F.count(F.lit(1)).alias("attempts")
    ).select(
        "table_name", "file_name", "attempts",
        F.col("_l.status").alias("status"),
        F.col("_l.first_error_message").alias("last_error"),
        F.col("_l.last_load_time").alias("last_load_time"),
    )


def load_history_report(
    history: DataFrame, table: str, hours: float, as_of: dt.datetime, limit: int = 100
) -> DataFrame:
    """The latest ``limit`` loads into ``table`` within ``hours`` before ``as_of``, newest first."""
    start = as_of - dt.timedelta(hours=hours)
    t = F.col("last_load_time")
    return (
        history.where(
            (F.col("table_name") == table)
            & (t >= F.lit(start).cast("timestamp_ntz"))
            & (t <= F.lit(as_of).cast("timestamp_ntz"))
        )
        .orderBy(F.desc("last_load_time"), F.asc("file_name"))
        .limit(limit)
        .select("file_name", "status", "row_count", "first_error_message", "last_load_time")
    )


def ingest_status(listing: DataFrame, history: DataFrame) -> DataFrame:
    """Pending, loaded and failed data files per raw table, and the last load time."""
    listed = listing.where(is_data_file("file_path")).select(
        "table_name", F.col("file_path").alias("file_name")
    )
    attempted = history.select("table_name", "file_name")
    files = listed.unionByName(attempted).distinct()
    state = files.join(latest_attempts(history), ["table_name", "file_name"], "left")
    per_table = state.groupBy("table_name").agg(
        F.count_if(F.col("status").isNull()).alias("pending_files"),
        F.count_if(F.col("status") == LOADED).alias("loaded_files"),
        F.count_if(F.col("status") == LOAD_FAILED).alias("failed_files"),
    )
    last = history.groupBy("table_name").agg(F.max("last_load_time").alias("last_load_time"))
    return per_table.join(last, "table_name", "left")


def unloaded_files(listing: DataFrame, history: DataFrame) -> DataFrame:
    """Listed data files with no successful load, oldest first, with their last failure."""
    per_file = history.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == LOADED).alias("_loads"),
        F.max(F.struct("last_load_time", "first_error_message")).alias("_last"),
    )
    data = listing.where(is_data_file("file_path"))
    joined = data.join(per_file, data["file_path"] == per_file["file_name"], "left")
    return (
        joined.where(F.coalesce("_loads", F.lit(0)) == 0)
        .select(
            "file_path", "table_name", "size_bytes", "last_modified",
            F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
            F.col("_last.first_error_message").alias("last_error"),
        )
        .orderBy("last_modified", "file_path")
    )


def error_kind(message) -> F.Column:
    """A load error with quoted values turned into '?' and digit runs into '#'."""
    m = F.col(message) if isinstance(message, str) else message
    return F.regexp_replace(F.regexp_replace(m, r"'[^']*'", "?"), r"[0-9]+", "#")


def load_error_summary(history: DataFrame) -> DataFrame:
    """Failed loads per (table, error kind) with file counts, first and last failure, and later successes."""
    loaded = history.where(F.col("status") == LOADED).select("file_name").distinct().withColumn("_ok", F.lit(True))
    failed = history.where(F.col("status") == LOAD_FAILED).join(loaded, "file_name", "left")
    return failed.groupBy("table_name", error_kind("first_error_message").alias("error_kind")).agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("file_name").alias("files"),
        F.min("last_load_time").alias("first_seen"),
        F.max("last_load_time").alias("last_seen"),
        F.count_distinct(F.when(F.col("_ok"), F.col("file_name"))).alias("retried_ok"),
    )


def load_reconciliation(history: DataFrame, raw_events: DataFrame, table: str = "events") -> DataFrame:
    """Rows the load log reports per events file against the rows the raw table holds."""
    logged = (
        history.where((F.col("table_name") == table) & (F.col("status") == LOADED))
        .groupBy("file_name")
        .agg(F.max(F.struct("last_load_time", "row_count")).alias("_l"))
        .select("file_name", F.col("_l.row_count").alias("logged_rows"))
    )
    held = (
        raw_events.where(F.col("_source_file").isNotNull())
        .groupBy(F.col("_source_file").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("table_rows"), F.count_distinct("_row_number").alias("distinct_rows"))
    )
    both = logged.join(held, "file_name", "full_outer")
    table_rows = F.coalesce("table_rows", F.lit(0)).cast("bigint")
    distinct_rows = F.coalesce("distinct_rows", F.lit(0)).cast("bigint")
    logged_rows = F.col("logged_rows")
    verdict = (
        F.when(logged_rows == table_rows, "match")
        .when((table_rows > logged_rows) & (distinct_rows == logged_rows), "duplicated")
        .when(logged_rows.isNull(), "missing_log")
        .otherwise("mismatch")
    )
    return both.select(
        "file_name", logged_rows.alias("logged_rows"), table_rows.alias("table_rows"),
        distinct_rows.alias("distinct_rows"), verdict.alias("verdict"),
    )


# -- freshness and constraints ----------------------------------------------------------------
def loads_per_file(load_history: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Per events file that a load has tried: its successful loads, the rows these logged, and its rows in the table."""
    loaded = F.col("status") == LOADED
    logged = load_history.filter("table_name = 'events'").groupBy("file_name").agg(
        F.count_if(loaded).alias("loads"), F.sum(F.when(loaded, F.col("row_count"))).alias("logged_rows")
    )
    stored = raw_events.groupBy(F.col("_source_file").alias("file_name")).agg(F.count("*").alias("table_rows"))
    return logged.join(stored, "file_name", "left").select(
        "file_name", "loads", "logged_rows", F.coalesce("table_rows", F.lit(0)).alias("table_rows")
    )


def source_freshness(
    raw_tables: dict[str, DataFrame], as_of: dt.datetime, warn_after_hours: float = 12, error_after_hours: float = 24
) -> DataFrame:
    """Grade each raw source by the age of its newest loaded row."""
    newest = [
        df.agg(F.max("_ingested_at").alias("max_loaded_at")).select(F.lit(name).alias("source_name"), "max_loaded_at")
        for name, df in raw_tables.items()
    ]
    rows = reduce(DataFrame.unionByName, newest)
    age = whole_seconds("max_loaded_at", F.lit(as_of).cast("timestamp_ntz"))
    status = (
        F.when(F.col("max_loaded_at").isNull(), "error")
        .when(F.col("age_seconds") > error_after_hours * 3600, "error")
        .when(F.col("age_seconds") > warn_after_hours * 3600, "warn")
        .otherwise("pass")
    )
    return rows.withColumn("age_seconds", age).withColumn("status", status)


def constraint_violations(table: str, df: DataFrame) -> DataFrame:
    """One row per (key, column, rule) broken by a raw row of ``table``, with a row count."""
    key = RAW_KEYS[table]
    checks = [F.when(F.col(key).isNull(), F.struct(F.lit(key).alias("c"), F.lit("not_null").alias("r")))]
    for column, limit in MAX_LENGTHS[table].items():
        checks.append(
            F.when(F.length(column) > limit, F.struct(F.lit(column).alias("c"), F.lit("max_length").alias("r")))
        )
    json_col = JSON_COLUMNS[table]
    checks.append(
        F.when(~is_json_text(json_col), F.struct(F.lit(json_col).alias("c"), F.lit("valid_json").alias("r")))
    )
    broken = df.select(
        F.col(key).alias("key_value"),
        F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v"),
    )
    return broken.groupBy("key_value", F.col("v.c").alias("column_name"), F.col("v.r").alias("rule")).agg(
        F.count(F.lit(1)).alias("violations")
    ).select(F.lit(table).alias("table_name"), "key_value", "column_name", "rule", "violations")


def validate_raw_rows(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Every broken constraint of the three raw tables, per (table, key, column, rule)."""
    return reduce(DataFrame.unionByName, [constraint_violations(t, df) for t, df in raw_tables.items()])


# -- jobs over a folder of tables ------------------------------------------------------------
LISTING_TABLE, HISTORY_TABLE = "landing_files", "load_history"


def _raw_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    configure(spark)
    return {t: read_raw(spark, tables_dir, t) for t in RAW_SOURCES}


def run_list_new_files(
    spark: SparkSession, tables_dir: str, prefix: str = "raw/events/", since_hours: float = 1,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    configure(spark)
    listing = read_table(spark, tables_dir, LISTING_TABLE)
    return list_new_files(listing, prefix, since_hours, as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))


def run_landing_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return landing_file_summary(read_table(spark, tables_dir, LISTING_TABLE))


def run_load_history_report(
    spark: SparkSession, tables_dir: str, table: str = "events", hours: float = 1,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    configure(spark)
    history = read_table(spark, tables_dir, HISTORY_TABLE)
    return load_history_report(history, table, hours, as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))


def run_ingest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return ingest_status(read_table(spark, tables_dir, LISTING_TABLE), read_table(spark, tables_dir, HISTORY_TABLE))


def run_unloaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return unloaded_files(read_table(spark, tables_dir, LISTING_TABLE), read_table(spark, tables_dir, HISTORY_TABLE))


def run_load_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return load_error_summary(read_table(spark, tables_dir, HISTORY_TABLE))


def run_load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return load_reconciliation(read_table(spark, tables_dir, HISTORY_TABLE), read_raw(spark, tables_dir, "events"))


def run_source_freshness(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
    warn_after_hours: float = 12, error_after_hours: float = 24,
) -> DataFrame:
    return source_freshness(_raw_tables(spark, tables_dir), as_timestamp(as_of), warn_after_hours, error_after_hours)


def run_validate_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_raw_rows(_raw_tables(spark, tables_dir))


# Reference SQL (DuckDB dialect) for the monitoring reports; the test suite
# compares each Spark report with it over the same tables.
LIST_NEW_FILES_SQL = """
SELECT file_path FROM landing_files
WHERE starts_with(file_path, 'raw/events/') AND last_modified > TIMESTAMP '2025-03-15 00:00:00' - INTERVAL 720 HOUR
"""

LANDING_FILE_SUMMARY_SQL = """
SELECT table_name, CAST(last_modified AS DATE) AS upload_date,
       CAST(count_if(ends_with(file_path, '.parquet')) AS BIGINT) AS data_files,
       CAST(count_if(NOT ends_with(file_path, '.parquet')) AS BIGINT) AS other_objects,
       CAST(count_if(ends_with(file_path, '.parquet') AND size_bytes = 0) AS BIGINT) AS empty_files,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       avg(CASE WHEN ends_with(file_path, '.parquet') THEN size_bytes END) AS avg_data_bytes,
       max(CASE WHEN ends_with(file_path, '.parquet') THEN size_bytes END) AS max_data_bytes
FROM landing_files GROUP BY 1, 2
"""

LOAD_HISTORY_REPORT_SQL = """
SELECT file_name, status, row_count, first_error_message, last_load_time FROM load_history
WHERE table_name = 'events' AND last_load_time >= TIMESTAMP '2025-03-15 00:00:00' - INTERVAL 720 HOUR
  AND last_load_time <= TIMESTAMP '2025-03-15 00:00:00'
ORDER BY last_load_time DESC, file_name LIMIT 100
"""

INGEST_STATUS_SQL = """
WITH files AS (
    SELECT table_name, file_path AS file_name FROM landing_files WHERE ends_with(file_path, '.parquet')
    UNION SELECT table_name, file_name FROM load_history
), latest AS (
    SELECT table_name, file_name, status, row_number() OVER (PARTITION BY table_name, file_name
        ORDER BY last_load_time DESC, status = 'LOADED' DESC) AS rn FROM load_history
)
SELECT f.table_name, CAST(count_if(l.status IS NULL) AS BIGINT) AS pending_files,
       CAST(count_if(l.status = 'LOADED') AS BIGINT) AS loaded_files,
       CAST(count_if(l.status = 'LOAD_FAILED') AS BIGINT) AS failed_files,
       (SELECT max(last_load_time) FROM load_history h WHERE h.table_name = f.table_name) AS last_load_time
FROM files f LEFT JOIN latest l ON l.table_name = f.table_name AND l.file_name = f.file_name AND l.rn = 1
GROUP BY f.table_name
"""

UNLOADED_FILES_SQL = """
WITH h AS (
    SELECT file_name, count(*) AS attempts, count_if(status = 'LOADED') AS loads,
           arg_max(first_error_message, last_load_time) AS last_error
    FROM load_history GROUP BY 1
)
SELECT l.file_path, l.table_name, l.size_bytes, l.last_modified, CAST(coalesce(h.attempts, 0) AS BIGINT) AS attempts,
       h.last_error
FROM landing_files l LEFT JOIN h ON h.file_name = l.file_path
WHERE ends_with(l.file_path, '.parquet') AND coalesce(h.loads, 0) = 0
ORDER BY l.last_modified, l.file_path
"""

LOAD_ERROR_SUMMARY_SQL = """
SELECT table_name, regexp_replace(regexp_replace(first_error_message, '''[^'']*''', '?', 'g'), '[0-9]+', '#', 'g')
           AS error_kind,
       CAST(count(*) AS BIGINT) AS failures, CAST(count(DISTINCT file_name) AS BIGINT) AS files,
       min(last_load_time) AS first_seen, max(last_load_time) AS last_seen,
       CAST(count(DISTINCT CASE WHEN file_name IN (SELECT file_name FROM load_history WHERE status = 'LOADED')
                                THEN file_name END) AS BIGINT) AS retried_ok
FROM load_history WHERE status = 'LOAD_FAILED' GROUP BY 1, 2
"""

LOAD_RECONCILIATION_SQL = """
WITH logged AS (
    SELECT file_name, arg_max(row_count, last_load_time) AS logged_rows FROM load_history
    WHERE table_name = 'events' AND status = 'LOADED' GROUP BY 1
), held AS (
    SELECT _source_file AS file_name, count(*) AS table_rows, count(DISTINCT _row_number) AS distinct_rows
    FROM raw_events WHERE _source_file IS NOT NULL GROUP BY 1
)
SELECT file_name, logged_rows, CAST(coalesce(table_rows, 0) AS BIGINT) AS table_rows,
       CAST(coalesce(distinct_rows, 0) AS BIGINT) AS distinct_rows,
       CASE WHEN logged_rows = coalesce(table_rows, 0) THEN 'match'
            WHEN coalesce(table_rows, 0) > logged_rows AND coalesce(distinct_rows, 0) = logged_rows THEN 'duplicated'
            WHEN logged_rows IS NULL THEN 'missing_log' ELSE 'mismatch' END AS verdict
FROM logged FULL OUTER JOIN held USING (file_name)
"""

SOURCE_FRESHNESS_SQL = """
WITH m AS (
    SELECT 'events' AS source_name, max(_ingested_at) AS max_loaded_at FROM raw_events
    UNION ALL SELECT 'transactions', max(_ingested_at) FROM raw_transactions
    UNION ALL SELECT 'users', max(_ingested_at) FROM raw_users
), a AS (
    SELECT *, CAST(trunc((epoch_us(TIMESTAMP '2025-07-01 00:00:00') - epoch_us(max_loaded_at)) / 1000000) AS BIGINT)
        AS age_seconds FROM m
)
SELECT *, CASE WHEN max_loaded_at IS NULL OR age_seconds > 24 * 3600 THEN 'error'
               WHEN age_seconds > 12 * 3600 THEN 'warn' ELSE 'pass' END AS status
FROM a
"""


def _violation_selects() -> str:
    parts = []
    for table, key in RAW_KEYS.items():
        src = f"raw_{table}"
        parts.append(f"SELECT '{table}' AS t, {key} AS k, '{key}' AS c, 'not_null' AS r FROM {src} WHERE {key} IS NULL")
        for column, limit in MAX_LENGTHS[table].items():
            parts.append(
                f"SELECT '{table}', {key}, '{column}', 'max_length' FROM {src} WHERE length({column}) > {limit}"
            )
        js = JSON_COLUMNS[table]
        parts.append(
            f"SELECT '{table}', {key}, '{js}', 'valid_json' FROM {src} WHERE {js} IS NOT NULL AND NOT json_valid({js})"
        )
    return "\n    UNION ALL ".join(parts)


VALIDATE_RAW_ROWS_SQL = f"""
WITH v AS (
    {_violation_selects()}
)
SELECT t AS table_name, k AS key_value, c AS column_name, r AS rule, CAST(count(*) AS BIGINT) AS violations
FROM v GROUP BY 1, 2, 3, 4
"""
