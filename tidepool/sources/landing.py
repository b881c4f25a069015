"""Load landing-area Parquet files into the raw tables, one load-log row per file.

Columns bind by name without regard to case; extra columns are ignored and
missing ones read as NULL.  Every file is validated as a whole: a NULL key, a
string over its declared length, or JSON text that does not parse rejects the
file, records its first error (lowest row), and leaves the other files to load.
Accepted rows are stamped with the load time, their landing path and 1-based
row position.  Files already loaded (a LOADED row in the load log) are skipped.

A column with a default (currency) that a file lacks altogether is filled
with the default; a NULL value in a file that has the column stays NULL.
Which files lack it comes from their Parquet footers, read in the executors.

Work is chunked: at most ``chunk_size`` paths are planned at once, and only a
chunk's per-file verdicts (one small row per file) reach the driver.  A file
that is no Parquet, or whose physical types differ from the declared ones (say,
amount stored as a double), fails the shared read.  The chunk is then halved until
such files stand alone; their columns are cast, or the file is logged as failed.

Batch loads and streams share this code and one load log, so a file that one of
them has loaded is skipped by the other.  Files marked ``dated`` bring the load
time of their rows along, as copies of a table do.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions import is_json_text
from tidepool.sources.raw import (
    COLUMN_DEFAULTS,
    JSON_COLUMNS,
    MAX_LENGTHS,
    RAW_KEYS,
    RAW_SCHEMAS,
    clustering,
    landing_schema,
)
from tidepool.sources.store import TableStore

log = logging.getLogger(__name__)

RAW, AUDIT, LOAD_HISTORY = "raw", "audit", "load_history"
LOADED, LOAD_FAILED = "LOADED", "LOAD_FAILED"
CHUNK_SIZE = 5000  # files planned at once
OPEN_COST = 1 << 18  # bytes that could be read while a landing file is opened
FILE_COL, ROW_COL = "_file", "_row"

LOAD_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("first_error_message", T.StringType()),
        T.StructField("last_load_time", T.TimestampNTZType()),
    ]
)


@contextmanager
def small_files_together(spark: SparkSession) -> Iterator[None]:
    """Within it, a task reads many small files rather than a few.

    Spark plans a task's share of files by their bytes and adds 4 MB for opening each.  Landing
    files are far smaller, so with that estimate starting tasks takes longer than reading.
    """
    setting = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(OPEN_COST))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _decoded(file_uri: str) -> Column:
    """The plain path in a column of file URIs, which Spark percent-encodes; a plus sign stands for itself."""
    return F.url_decode(F.replace(F.col(file_uri), F.lit("+"), F.lit("%2B")))


def _relative(path: Column, landing_root: str) -> Column:
    """Landing path of a file relative to the landing root, from its full plain path."""
    root = "/" + landing_root.rstrip("/").split(":", 1)[-1].lstrip("/")
    return F.substr(path, F.instr(path, root) + len(root) + 1)


def _relative_path(path: str, landing_root: str) -> str:
    """The same for one path."""
    root, plain = (("/" + p.split(":", 1)[-1].lstrip("/")) for p in (landing_root.rstrip("/"), path))
    return plain[len(root) + 1:] if plain.startswith(f"{root}/") else path


def row_errors(table: str) -> Column:
    """The first constraint a row breaks, as a message, or NULL for a clean row."""
    key = RAW_KEYS[table]
    msg = (
        F.when(F.col(key).isNull(), F.format_string("row %d: %s is null", F.col(ROW_COL), F.lit(key)))
    )
    for column, limit in MAX_LENGTHS[table].items():
        if column.startswith("_"):
            continue
        msg = msg.when(
            F.length(column) > limit,
            F.format_string("row %d: %s longer than %d characters", F.col(ROW_COL), F.lit(column), F.lit(limit)),
        )
    js = JSON_COLUMNS[table]
    msg = msg.when(~is_json_text(js), F.format_string("row %d: %s is not valid JSON", F.col(ROW_COL), F.lit(js)))
    return msg


def literal_path(path: str) -> str:
    """``path`` for Spark's readers, which take ``[ ] { } * ?`` and the backslash for patterns."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def _with_position(rows: DataFrame) -> DataFrame:
    return rows.select("*", F.col("_metadata.file_path").alias(FILE_COL), (F.col("_metadata.row_index") + 1).alias(ROW_COL))


def read_landing(spark: SparkSession, table: str, paths: list[str], dated: bool = False) -> DataFrame:
    """Rows of the given files bound to the landing schema, with file URI and 1-based row."""
    return _with_position(spark.read.schema(landing_schema(table, dated)).parquet(*map(literal_path, paths)))


def conform(df: DataFrame, table: str, dated: bool = False) -> DataFrame:
    """Bind a file read with its own schema to the landing columns by name, casting types."""
    by_lower = {c.lower(): c for c in df.columns}
    defaults = COLUMN_DEFAULTS.get(table, {})
    cols = []
    for f in landing_schema(table, dated).fields:
        src = by_lower.get(f.name.lower())
        if src is not None:
            cols.append(F.col(f"`{src}`").cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def validate(rows: DataFrame, table: str) -> DataFrame:
    """Per file: row count and the first error (by row position), NULL when the file is clean.

    A hash over all columns makes the scan read every one of them, so that a file with a
    column of another type fails here and not when its rows are stored.
    """
    first_error = F.min(F.when(F.col("_err").isNotNull(), F.struct(F.col(ROW_COL), F.col("_err"))))
    return (
        rows.select(FILE_COL, ROW_COL, row_errors(table).alias("_err"), F.xxhash64("*").alias("_all"))
        .groupBy(FILE_COL)
        .agg(F.count("_all").alias("rows"), F.max("_all").alias("_read"), first_error.alias("_first"))
        .filter("_read IS NOT NULL")
        .select(FILE_COL, "rows", F.col("_first._err").alias("error"))
    )


def stamp(rows: DataFrame, table: str, landing_root: str, load_time: dt.datetime) -> DataFrame:
    """Add the loader columns and put the row in the raw table's column order."""
    loaded_at = F.lit(load_time).cast("timestamp_ntz")
    stamped = rows.withColumn("_ingested_at", F.coalesce("_ingested_at", loaded_at) if "_ingested_at" in rows.columns else loaded_at)
    if table == "events":
        stamped = stamped.withColumn("_source_file", _relative(_decoded(FILE_COL), landing_root)).withColumn(
            "_row_number", F.col(ROW_COL).cast("decimal(38,0)")
        )
    return stamped.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[table].fields])


def _arrow_location(uri: str):
    """A pyarrow filesystem and path for a file URI as Spark reports it."""
    from pyarrow import fs

    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + unquote(uri.split(":", 1)[1]).lstrip("/")
    if uri.startswith("s3a://") or uri.startswith("s3n://"):
        uri = "s3://" + uri.split("://", 1)[1]
    return fs.FileSystem.from_uri(uri)


def missing_default_columns(spark: SparkSession, table: str, uris: list[str]) -> DataFrame | None:
    """Per file URI, which defaulted columns its Parquet schema lacks (footers only).

    A shared read cannot tell an absent column from NULL values, so each file's
    footer is read (in the executors, one small read per file) to decide where
    the column default applies.  None when the table has no defaults.
    """
    defaults = list(COLUMN_DEFAULTS.get(table, {}))
    if not defaults or not uris:
        return None

    def probe(batches):
        import pandas as pd
        import pyarrow.parquet as pq

        for pdf in batches:
            missing = []
            for uri in pdf["_uri"]:
                filesystem, path = _arrow_location(uri)
                names = {n.lower() for n in pq.read_schema(path, filesystem=filesystem).names}
                missing.append([c for c in defaults if c.lower() not in names])
            yield pd.DataFrame({"_uri": pdf["_uri"], "_missing": missing})

    frame = spark.createDataFrame([(u,) for u in uris], "_uri string")
    return frame.mapInPandas(probe, "_uri string, _missing array<string>")


def apply_defaults(spark: SparkSession, table: str, rows: DataFrame, uris: list[str]) -> DataFrame:
    """Fill defaulted columns for rows of files whose schema lacks them."""
    flags = missing_default_columns(spark, table, uris)
    if flags is None:
        return rows
    # Spark reports file URIs as file:/x while callers may pass /x: compare by path only.
    flags = flags.withColumn("_key", F.regexp_replace("_uri", r"^[a-z0-9]+:/+", "/"))
    joined = rows.withColumn("_key", F.regexp_replace(FILE_COL, r"^[a-z0-9]+:/+", "/")).join(
        F.broadcast(flags.drop("_uri")), "_key", "left"
    )
    for column, value in COLUMN_DEFAULTS[table].items():
        joined = joined.withColumn(
            column,
            F.when(F.array_contains(F.coalesce("_missing", F.array().cast("array<string>")), column), F.lit(value))
            .otherwise(F.col(column)),
        )
    return joined.drop("_key", "_missing")


def _verdicts(spark, table, rows, landing_root):
    """Collect one verdict per file of a chunk: (uri, relative path, rows, error)."""
    v = validate(rows, table).withColumn("_rel", _relative(_decoded(FILE_COL), landing_root))
    return [(r[FILE_COL], r["_rel"], int(r["rows"]), r["error"]) for r in v.collect()]


def _readable(
    spark: SparkSession, table: str, landing_root: str, paths: list[str], dated: bool
) -> tuple[list[DataFrame], list[tuple]]:
    """The rows of ``paths`` in as few frames as their types allow, and a verdict per file."""
    try:
        rows = read_landing(spark, table, paths, dated)
        verdicts = _verdicts(spark, table, rows, landing_root)
        return [apply_defaults(spark, table, rows, [uri for uri, _, _, err in verdicts if err is None])], verdicts
    except Exception as exc:
        log.warning("%d files can't be read together (%s)", len(paths), type(exc).__name__)
    if len(paths) > 1:
        halves = [_readable(spark, table, landing_root, half, dated) for half in (paths[::2], paths[1::2])]
        return halves[0][0] + halves[1][0], halves[0][1] + halves[1][1]
    try:
        one = _with_position(conform(spark.read.parquet(literal_path(paths[0])), table, dated))
        return [one], _verdicts(spark, table, one, landing_root)
    except Exception as bad:  # unreadable: recorded, while the other files load
        return [], [(paths[0], _relative_path(paths[0], landing_root), 0, f"file could not be read: {bad}")]


def _load_chunk(
    spark: SparkSession, store: TableStore, table: str, landing_root: str, paths: list[str],
    load_time: dt.datetime, segment: str, dated: bool = False,
) -> None:
    """Validate and load one chunk of files, then log it; both under the name ``segment``.

    The log is written last, so a chunk that has its log rows is complete.
    """
    frames, verdicts = _readable(spark, table, landing_root, paths, dated)
    seen = {rel for _, rel, _, _ in verdicts}
    empty = [rel for rel in (_relative_path(p, landing_root) for p in paths) if rel not in seen]
    accepted = [uri for uri, _, _, err in verdicts if err is None]
    if accepted:
        ok = spark.createDataFrame([(u,) for u in accepted], f"{FILE_COL} string")
        clean = reduce(DataFrame.unionByName, frames).join(F.broadcast(ok), FILE_COL, "left_semi")
        store.append(
            RAW, table, stamp(clean, table, landing_root, load_time), segment=segment, cluster_by=clustering(table)
        )
    history = [
        (table, rel, LOADED if err is None else LOAD_FAILED, n if err is None else None, err, load_time)
        for _, rel, n, err in [*verdicts, *((None, rel, 0, None) for rel in empty)]
    ]
    # One file a chunk: every later load reads the whole log.
    logged = spark.createDataFrame(history, LOAD_HISTORY_SCHEMA).coalesce(1)
    store.append(AUDIT, LOAD_HISTORY, logged, segment=segment)


def loaded_files(store: TableStore, table: str) -> DataFrame:
    """Landing paths with a LOADED row for ``table`` in the load log."""
    if store.refresh(AUDIT, LOAD_HISTORY) is None:
        return store.spark.createDataFrame([], "file_name string")
    h = store.read(AUDIT, LOAD_HISTORY)
    return h.where((F.col("table_name") == table) & (F.col("status") == LOADED)).select("file_name").distinct()


def _chunks(items: Iterable[str], size: int) -> Iterator[list[str]]:
    chunk: list[str] = []
    for item in items:
        chunk.append(item)
        if len(chunk) == size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def load_files(
    spark: SparkSession, store: TableStore, table: str, landing_root: str, paths: Iterable[str],
    load_time: dt.datetime | None = None, chunk_size: int = CHUNK_SIZE, dated: bool = False,
) -> DataFrame:
    """Load named landing files (paths relative to ``landing_root``) into ``raw.<table>``.

    Files already loaded are skipped; an empty list does nothing.  Returns the
    load-log rows this call wrote (also appended to ``audit.load_history``).
    """
    load_time = load_time or now_utc()
    wanted = spark.createDataFrame([(p,) for p in paths], "file_name string")
    todo = wanted.join(loaded_files(store, table), "file_name", "left_anti").distinct()
    return _load_paths(spark, store, table, landing_root, todo, load_time, chunk_size, dated)


def load_folder(
    spark: SparkSession, store: TableStore, table: str, landing_root: str, prefix: str,
    load_time: dt.datetime | None = None, chunk_size: int = CHUNK_SIZE, dated: bool = False,
) -> DataFrame:
    """Load every not-yet-loaded ``.parquet`` object under ``landing_root/prefix``.

    The folder is listed by Spark (no file contents are read for the listing)
    and compared with the load log as DataFrames.  A folder that doesn't exist yet
    holds no files.
    """
    load_time = load_time or now_utc()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    try:
        listing = files.load(f"{landing_root.rstrip('/')}/{prefix}").select(
            _relative(F.col("path"), landing_root).alias("file_name")
        )
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        listing = spark.createDataFrame([], "file_name string")
    todo = listing.join(loaded_files(store, table), "file_name", "left_anti")
    return _load_paths(spark, store, table, landing_root, todo, load_time, chunk_size, dated)


def _load_paths(spark, store, table, landing_root, todo: DataFrame, load_time, chunk_size, dated) -> DataFrame:
    """Load the listed paths chunk by chunk; each chunk's load-log rows are appended as it
    finishes, so the driver never holds more than one chunk of paths or verdicts."""
    root = landing_root.rstrip("/")
    segments = []
    with small_files_together(spark):
        names = (r["file_name"] for r in todo.orderBy("file_name").toLocalIterator())
        for i, chunk in enumerate(_chunks(names, chunk_size)):
            segment = f"load-{load_time:%Y%m%d%H%M%S%f}-{i:05d}-{uuid.uuid4().hex[:6]}"
            _load_chunk(spark, store, table, root, [f"{root}/{p}" for p in chunk], load_time, segment, dated)
            segments.append(segment)
    columns = ["file_name", "status", "row_count", "first_error_message", "last_load_time"]
    if not segments:
        return spark.createDataFrame([], LOAD_HISTORY_SCHEMA).select(*columns)
    logged = store.read(AUDIT, LOAD_HISTORY)
    return logged.where(
        (F.col("table_name") == table) & (F.col("last_load_time") == F.lit(load_time).cast("timestamp_ntz"))
    ).select(*columns)


def load_batch(
    spark: SparkSession, store: TableStore, table: str, landing_root: str, batch: DataFrame,
    load_time: dt.datetime, segment: str,
) -> None:
    """Load the files that one micro-batch has found, given by their URI.

    Writes under a fixed ``segment``, so the rows of a replayed batch replace those of its
    first attempt.  A batch that has its log rows is complete and is left alone.  Files
    that another load has brought in are skipped.
    """
    logged = store.refresh(AUDIT, LOAD_HISTORY)
    if logged and any(f"/seg={segment}." in folder for folder in logged.folders):
        return
    found = batch.select(_relative(_decoded(FILE_COL), landing_root).alias("file_name")).distinct()
    todo = found.join(loaded_files(store, table), "file_name", "left_anti")
    root = landing_root.rstrip("/")
    paths = sorted(f"{root}/{row['file_name']}" for row in todo.collect())
    if paths:
        with small_files_together(spark):
            _load_chunk(spark, store, table, root, paths, load_time, segment)
