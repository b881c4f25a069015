"""Staging models: validated, de-duplicated, normalised copies of the raw tables.

``stage_events`` and ``stage_transactions`` are pure DataFrame -> DataFrame
functions shared by the full build, the incremental merge and the streaming
upsert.  Filters run before versions are chosen, so an invalid later version
leaves the earlier valid one in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions import (
    amount_tier,
    is_completed,
    json_number,
    json_text,
    json_value,
    lower_trim,
    upper_coalesce,
)
from tidepool.operators.dedup import latest_per_key

STG_EVENTS_COLUMNS = [
    "event_id", "user_id", "event_type", "session_id", "properties", "received_at",
    "event_date", "event_hour", "page", "duration_ms", "referrer", "_ingested_at",
    "_source_file", "_transformed_at",
]
STG_TRANSACTIONS_COLUMNS = [
    "txn_id", "user_id", "amount", "currency", "status", "txn_type", "created_at",
    "updated_at", "txn_date", "is_completed", "amount_tier", "_ingested_at",
]


def valid_events(raw_events: DataFrame) -> DataFrame:
    """Raw events that carry an id, a user and an event time."""
    return raw_events.where(
        F.col("event_id").isNotNull() & F.col("user_id").isNotNull() & F.col("received_at").isNotNull()
    )


def stage_events(raw_events: DataFrame, as_of: dt.datetime, with_properties: bool = True) -> DataFrame:
    """Validate, keep the latest copy of each event and flatten its properties.

    ``with_properties=False`` gives the lean form for reports that never read
    page, duration or referrer: the JSON text (the widest column) and the
    source path are not read from storage at all, and the output lacks
    properties, page, duration_ms, referrer and _source_file.  The surviving
    row per event is the same as in the full form for every remaining column.
    """
    wide = ["properties", "_source_file"] if with_properties else []
    kept = valid_events(raw_events).select(
        "event_id", "user_id", "event_type", "session_id", *wide, "received_at", "_ingested_at",
    )
    latest = latest_per_key(kept, "event_id", ["_ingested_at", "received_at"])
    if with_properties:
        # Parse once per row, then read the fields from the parsed value.
        latest = latest.withColumn("_v", json_value("properties"))
    props = F.col("_v")
    fields = [
        F.col("event_id"),
        F.col("user_id"),
        lower_trim("event_type").alias("event_type"),
        F.col("session_id"),
        F.col("properties") if with_properties else None,
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        F.to_date("received_at").alias("event_date"),
        F.hour("received_at").cast("bigint").alias("event_hour"),
        json_text(props, "$.page").alias("page") if with_properties else None,
        json_number(props, "$.duration_ms").alias("duration_ms") if with_properties else None,
        json_text(props, "$.referrer").alias("referrer") if with_properties else None,
        F.col("_ingested_at"),
        F.col("_source_file") if with_properties else None,
        F.lit(as_of).cast("timestamp_ntz").alias("_transformed_at"),
    ]
    return latest.select(*[f for f in fields if f is not None])


def valid_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Raw transaction versions with an id, a creation time and a positive amount."""
    return raw_transactions.where(
        F.col("txn_id").isNotNull() & F.col("created_at").isNotNull() & (F.col("amount") > 0)
    )


def clean_transactions(rows: DataFrame, *more: Column) -> DataFrame:
    """Normalise codes and derive the date, completion flag and amount tier; ``more`` columns follow.

    The flag reads the raw status, so ``' Completed '`` is shown as
    ``completed`` but does not count as a sale.
    """
    return rows.select(
        "txn_id",
        "user_id",
        F.round("amount", 4).cast("decimal(18,4)").alias("amount"),
        upper_coalesce("currency").alias("currency"),
        lower_trim("status").alias("status"),
        lower_trim("type").alias("txn_type"),
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"),
        F.to_date("created_at").alias("txn_date"),
        is_completed("status").alias("is_completed"),
        amount_tier("amount").alias("amount_tier"),
        "_ingested_at",
        *more,
    )


def latest_transactions(raw_transactions: DataFrame, *more: str) -> DataFrame:
    """The valid version of each transaction that counts, uncleaned, with ``more`` of its columns."""
    kept = valid_transactions(raw_transactions).select(
        "txn_id", "user_id", "amount", "currency", "status", "type",
        "created_at", "updated_at", "_ingested_at", *more,
    )
    return latest_per_key(kept, "txn_id", ["_ingested_at", "updated_at"])


def transaction_versions(raw_transactions: DataFrame) -> DataFrame:
    """Every valid version, cleaned, with its ``_rank`` among those of its transaction.

    Works row by row, so a stream can do it once for all its batches.  The version of the
    highest rank is the one that ``stage_transactions`` keeps.
    """
    rank = F.struct("_ingested_at", "updated_at", "user_id", "amount", "currency", "status", "type", "created_at")
    return clean_transactions(valid_transactions(raw_transactions), rank.alias("_rank"))


def stage_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Validate, keep the latest version of each transaction, then clean it."""
    return clean_transactions(latest_transactions(raw_transactions))


# Reference SQL (DuckDB dialect, raw tables registered as views) stating what
# the staged tables hold; the test suite compares the Spark models with it.
# Rows tied on the ordering keys are broken by the remaining columns, greatest
# first with NULL lowest, exactly as ``latest_per_key`` does.
STG_EVENTS_SQL = """
WITH kept AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_id ORDER BY _ingested_at DESC, received_at DESC, user_id DESC NULLS LAST,
            event_type DESC NULLS LAST, session_id DESC NULLS LAST, properties DESC NULLS LAST,
            _source_file DESC NULLS LAST) AS rn
    FROM raw_events
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND received_at IS NOT NULL
), latest AS (
    SELECT *, CASE WHEN json_valid(properties) THEN properties END AS js FROM kept WHERE rn = 1
)
SELECT event_id, user_id, lower(trim(event_type, ' ')) AS event_type, session_id, properties,
       received_at, CAST(received_at AS DATE) AS event_date, CAST(hour(received_at) AS BIGINT) AS event_hour,
       json_extract_string(js, '$.page') AS page,
       CASE WHEN json_type(js, '$.duration_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
            THEN CAST(round(TRY_CAST(json_extract_string(js, '$.duration_ms') AS DECIMAL(38, 6))) AS DECIMAL(38, 0))
       END AS duration_ms,
       json_extract_string(js, '$.referrer') AS referrer,
       _ingested_at, _source_file, TIMESTAMP '2025-07-01 00:00:00' AS _transformed_at
FROM latest
"""

STG_TRANSACTIONS_SQL = """
WITH kept AS (
    SELECT *, row_number() OVER (
        PARTITION BY txn_id ORDER BY _ingested_at DESC, updated_at DESC NULLS LAST, user_id DESC NULLS LAST,
            amount DESC NULLS LAST, currency DESC NULLS LAST, status DESC NULLS LAST, type DESC NULLS LAST,
            created_at DESC NULLS LAST) AS rn
    FROM raw_transactions
    WHERE txn_id IS NOT NULL AND created_at IS NOT NULL AND amount > 0
)
SELECT txn_id, user_id, CAST(round(amount, 4) AS DECIMAL(18, 4)) AS amount,
       upper(coalesce(currency, 'USD')) AS currency,
       lower(trim(status, ' ')) AS status, lower(trim(type, ' ')) AS txn_type,
       created_at, updated_at, CAST(created_at AS DATE) AS txn_date,
       coalesce(status = 'completed', false) AS is_completed,
       CASE WHEN amount > 1000 THEN 'high' WHEN amount > 100 THEN 'medium' ELSE 'low' END AS amount_tier,
       _ingested_at
FROM kept WHERE rn = 1
"""
