"""Raw-layer table definitions and readers.

The raw layer holds three append-only tables (events, transactions, users) with
fixed column lists.  JSON columns are kept as text and parsed on read.  The
declared constraints (non-null keys, maximum string lengths in characters,
valid JSON) are checked by the loaders and by the raw-row validation report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _TS = T.StringType(), T.TimestampNTZType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    "events": T.StructType(
        [
            T.StructField("event_id", _S),
            T.StructField("user_id", _S),
            T.StructField("event_type", _S),
            T.StructField("session_id", _S),
            T.StructField("properties", _S),
            T.StructField("received_at", _TS),
            T.StructField("server_time", _TS),
            T.StructField("_ingested_at", _TS),
            T.StructField("_source_file", _S),
            T.StructField("_row_number", T.DecimalType(38, 0)),
        ]
    ),
    "transactions": T.StructType(
        [
            T.StructField("txn_id", _S),
            T.StructField("user_id", _S),
            T.StructField("amount", T.DecimalType(18, 4)),
            T.StructField("currency", _S),
            T.StructField("status", _S),
            T.StructField("type", _S),
            T.StructField("metadata", _S),
            T.StructField("created_at", _TS),
            T.StructField("updated_at", _TS),
            T.StructField("_ingested_at", _TS),
        ]
    ),
    "users": T.StructType(
        [
            T.StructField("user_id", _S),
            T.StructField("email", _S),
            T.StructField("properties", _S),
            T.StructField("created_at", _TS),
            T.StructField("updated_at", _TS),
            T.StructField("_ingested_at", _TS),
        ]
    ),
}

# Key column of each raw table (declared NOT NULL).
RAW_KEYS = {"events": "event_id", "transactions": "txn_id", "users": "user_id"}

# Declared maximum lengths, in characters, of the string columns.
MAX_LENGTHS = {
    "events": {"event_id": 64, "user_id": 32, "event_type": 64, "session_id": 64, "_source_file": 512},
    "transactions": {"txn_id": 64, "user_id": 32, "currency": 3, "status": 32, "type": 32},
    "users": {"user_id": 32, "email": 256},
}

# JSON text columns of each raw table.
JSON_COLUMNS = {"events": "properties", "transactions": "metadata", "users": "properties"}

# Columns a loader fills itself rather than reading from a landing file.
LOADER_COLUMNS = {
    "events": ("_ingested_at", "_source_file", "_row_number"),
    "transactions": ("_ingested_at",),
    "users": ("_ingested_at",),
}

# Defaults for columns a landing file lacks.
COLUMN_DEFAULTS = {"transactions": {"currency": "USD"}}

# Names of the raw tables as stored next to each other in one folder.
RAW_TABLE_FILES = {
    "events": "raw_events",
    "transactions": "raw_transactions",
    "users": "raw_users",
}


def clustering(table: str) -> tuple[Column, ...]:
    """Row order of a stored raw table: events by event date then type, transactions
    by creation date, so date filters skip row groups by their statistics."""
    if table == "events":
        return F.to_date("received_at"), F.col("event_type")
    if table == "transactions":
        return (F.to_date("created_at"),)
    return ()


def landing_schema(table: str, dated: bool = False) -> T.StructType:
    """Columns a landing file may carry for ``table``: the raw columns minus loader-stamped ones.

    ``dated`` files carry the load time of each row too.
    """
    skip = set(LOADER_COLUMNS[table]) - ({"_ingested_at"} if dated else set())
    return T.StructType([f for f in RAW_SCHEMAS[table].fields if f.name not in skip])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table stored as ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_raw(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read a raw table (``events``, ``transactions`` or ``users``) with its declared types."""
    df = read_table(spark, tables_dir, RAW_TABLE_FILES[table])
    schema = RAW_SCHEMAS[table]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
