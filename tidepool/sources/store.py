"""Parquet tables with an append-only version log.

Plain Parquet has no MERGE, and overwriting a folder that the same job reads
fails half way with the old files gone.  So a stored table is a set of
immutable *segments* plus a log:

``{root}/{namespace}/{table}/seg={id}/[{part}={value}/]part-*.parquet``
``{root}/{namespace}/{table}/_log/v={version}.{id}/part-*.json``

Each log version lists every folder that makes up the table at that version
(one per partition value for partitioned tables).  A writer adds a new segment,
then commits a version that keeps the untouched folders of the previous
version and swaps in the new ones.  Rewriting a few dates therefore writes
only those dates; a date that became empty simply leaves the list.  Readers
see either the old or the new version, never a half-written one.  Nothing is
ever deleted, so a reader of an older version keeps working.

Many small merges would rewrite a table again and again.  So a version can also
list folders of *changes*, rows that replace those of the same key; readers take
each key's newest row, and a compaction works the changes into the table.

Assumes one writer per table at a time (the scheduled jobs guarantee this).
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import uuid
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("partition_value", T.StringType()),
        T.StructField("partition_column", T.StringType()),
        T.StructField("table_schema", T.StringType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("operation", T.StringType()),
        T.StructField("marks", T.StringType()),
        T.StructField("merge_key", T.StringType()),
    ]
)
_VERSION_DIR = re.compile(r"/_log/(v=(\d+)\.[0-9a-f]+)/")
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableVersion:
    """One committed state of a stored table."""

    version: int
    folders: tuple[str, ...]
    partition_values: tuple[str | None, ...]
    partition_column: str | None
    schema: T.StructType
    written_at: dt.datetime
    marks: dict | None = None
    changes: tuple[str, ...] = ()
    merge_key: str | None = None


class TableStore:
    """Tables under ``root``, grouped in namespaces such as raw, staging, marts and audit."""

    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        """``new=True`` declares a folder this run just chose, so no table exists yet."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._new = new
        self._versions: dict[tuple[str, str], TableVersion | None] = {}

    # -- locations -----------------------------------------------------------------
    def path(self, namespace: str, table: str) -> str:
        return f"{self.root}/{namespace}/{table}"

    def _log_path(self, namespace: str, table: str) -> str:
        return f"{self.path(namespace, table)}/_log"

    # -- reading -------------------------------------------------------------------
    def current(self, namespace: str, table: str) -> TableVersion | None:
        """The latest committed version, or None for a table never written."""
        key = (namespace, table)
        if key not in self._versions:
            self._versions[key] = None if self._new else self._load_current(namespace, table)
        return self._versions[key]

    def refresh(self, namespace: str, table: str) -> TableVersion | None:
        """The latest version as stored now, with what other writers have committed."""
        self._versions[(namespace, table)] = latest = self._load_current(namespace, table)
        return latest

    def _load_current(self, namespace: str, table: str) -> TableVersion | None:
        log = self._log_path(namespace, table)
        try:
            files = self.spark.read.schema(_LOG_SCHEMA).json(log).inputFiles()
        except Exception as exc:  # a missing log folder means no table yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        found = sorted({(int(m.group(2)), m.group(1)) for f in files if (m := _VERSION_DIR.search(f))})
        if not found:
            return None
        latest, folder = found[-1]
        rows = self.spark.read.schema(_LOG_SCHEMA).json(f"{log}/{folder}").collect()
        meta = next(r for r in rows if r.table_schema)
        live = [r for r in rows if r.folder is not None and r.merge_key is None]
        changes = [r for r in rows if r.merge_key is not None]
        return TableVersion(
            version=latest,
            folders=tuple(r.folder for r in live),
            partition_values=tuple(r.partition_value for r in live),
            partition_column=meta.partition_column,
            schema=T.StructType.fromJson(json.loads(meta.table_schema)),
            written_at=meta.written_at,
            marks=json.loads(meta.marks) if meta.marks else {},
            changes=tuple(r.folder for r in changes),
            merge_key=changes[0].merge_key if changes else None,
        )

    def exists(self, namespace: str, table: str) -> bool:
        return self.current(namespace, table) is not None

    def read(self, namespace: str, table: str, version: TableVersion | None = None) -> DataFrame:
        """The table's rows at its latest (or the given) version."""
        v = version or self.current(namespace, table)
        if v is None:
            raise FileNotFoundError(f"table {namespace}.{table} has never been written")
        return self._with_changes(namespace, table, v, self._read_folders(namespace, table, v, v.folders))

    def read_partitions(
        self, namespace: str, table: str, values: list[str], version: TableVersion | None = None
    ) -> DataFrame:
        """Only the given partitions (by their folder value); the others are never listed."""
        v = version or self.current(namespace, table)
        if v is None:
            raise FileNotFoundError(f"table {namespace}.{table} has never been written")
        wanted = set(values)
        folders = [f for f, p in zip(v.folders, v.partition_values) if p in wanted]
        return self._with_changes(namespace, table, v, self._read_folders(namespace, table, v, folders), wanted)

    def read_changes(self, namespace: str, table: str, v: TableVersion, folders: tuple[str, ...]) -> DataFrame:
        """The newest row of each key in some of a version's change folders."""
        fields = [*v.schema.fields, T.StructField("seg", T.StringType())]
        rows = self.spark.read.schema(T.StructType(fields)).option("basePath", self.path(namespace, table)).parquet(*folders)
        if len(folders) > 1:
            newest = Window.partitionBy(v.merge_key).orderBy(F.desc("seg"))
            rows = rows.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1")
        return rows.select(v.schema.names)

    def _with_changes(
        self, namespace: str, table: str, v: TableVersion, rows: DataFrame, values: set[str | None] | None = None
    ) -> DataFrame:
        """``rows`` of a version (or of its partitions ``values``) with its changes applied."""
        if not v.changes:
            return rows
        new = self.read_changes(namespace, table, v, v.changes)
        kept = rows.join(new.select(v.merge_key), v.merge_key, "left_anti").select(v.schema.names)
        if values is not None and v.partition_column:
            part = F.col(v.partition_column)
            inside = part.cast("string").isin([x for x in values if x is not None])
            new = new.where(inside | part.isNull() if None in values else inside)
        return kept.unionByName(new)

    def _read_folders(self, namespace, table, v: TableVersion, folders) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], v.schema)
        full = T.StructType(list(v.schema.fields) + [T.StructField("seg", T.StringType())])
        if v.partition_column:
            data_fields = [f for f in v.schema.fields if f.name != v.partition_column]
            part_field = v.schema[v.partition_column]
            full = T.StructType(data_fields + [T.StructField("seg", T.StringType()), part_field])
        df = (
            self.spark.read.schema(full)
            .option("basePath", self.path(namespace, table))
            .parquet(*folders)
        )
        return df.select([f.name for f in v.schema.fields])

    # -- writing -------------------------------------------------------------------
    def _write_segment(
        self, namespace: str, table: str, df: DataFrame, partition_by: str | None, segment: str,
        sort_by: tuple = (), cluster: bool = False,
    ) -> tuple[list[str], list[str | None]]:
        seg_path = f"{self.path(namespace, table)}/seg={segment}"
        if partition_by:
            # Rebalance on the partition column so each task writes few partition
            # folders (files stay near tasks + partitions, not tasks x partitions).
            # Adaptive execution splits a hot partition value over several tasks
            # and merges small ones, with no sampling pass over the input.
            df = df.hint("rebalance", partition_by).sortWithinPartitions(partition_by, *sort_by)
        elif sort_by and cluster:
            # Rows meet by the first sort column; adaptive execution splits a value that many rows share.
            first, *others = sort_by
            df = df.withColumn("_first", first).hint("rebalance", "_first").sortWithinPartitions("_first", *others).drop("_first")
        elif sort_by:
            df = df.sortWithinPartitions(*sort_by)
        # Segment folders are always new, so nothing already stored is touched.
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(seg_path)
        if not partition_by:
            return [seg_path], [None]
        files = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option(
            "recursiveFileLookup", "true"
        ).load(seg_path).inputFiles()
        folders = sorted({os.path.dirname(f) for f in files})
        found = [unquote(folder.rsplit("/", 1)[-1].split("=", 1)[1]) for folder in folders]
        return folders, [None if value == NULL_PARTITION else value for value in found]

    def _commit(
        self,
        namespace: str,
        table: str,
        schema: T.StructType,
        partition_by: str | None,
        folders: list[str],
        values: list[str | None],
        operation: str,
        previous: TableVersion | None,
        marks: dict | None = None,
        changes: tuple[str, ...] = (),
        merge_key: str | None = None,
    ) -> TableVersion:
        version = (previous.version + 1) if previous else 1
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entries = [{"folder": f, "partition_value": v} for f, v in zip(folders, values)]
        entries = entries + [{"folder": f, "merge_key": merge_key} for f in changes] or [{}]
        # What holds for the whole version stands in its first row only.
        entries[0] |= {"table_schema": schema.json(), "marks": json.dumps(marks or {}, default=str)}
        common = {
            "version": version, "partition_column": partition_by,
            "written_at": now.isoformat(timespec="milliseconds"), "operation": operation,
        }
        # A unique folder per commit: nothing an earlier run left behind is touched.
        self._write_log(
            f"{self._log_path(namespace, table)}/v={version:012d}.{uuid.uuid4().hex[:8]}",
            "".join(json.dumps(entry | common) + "\n" for entry in entries),
        )
        live = [(f, v) for f, v in zip(folders, values)]
        self._versions[(namespace, table)] = committed = TableVersion(
            version=version,
            folders=tuple(f for f, _ in live),
            partition_values=tuple(v for _, v in live),
            partition_column=partition_by,
            schema=schema,
            written_at=now,
            marks=marks or {},
            changes=changes,
            merge_key=merge_key if changes else None,
        )
        return committed

    def _write_log(self, folder: str, lines: str) -> None:
        """Write one small log file; a Spark job for it would take longer than many a commit's data.

        Readers skip the file until it is complete and has its final name.
        """
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path
        pending, final = path(f"{folder}/_part-00000.json"), path(f"{folder}/part-00000.json")
        files = final.getFileSystem(context._jsc.hadoopConfiguration())
        out = files.create(pending, False)
        try:
            out.write(lines.encode())
        finally:
            out.close()
        if not files.rename(pending, final):
            raise OSError(f"{final} could not be written")

    def _marks(
        self, namespace: str, table: str, schema, partition_by, folders, mark_columns, previous: dict | None
    ) -> dict:
        """Largest value of each ``mark_columns`` over the newly written folders, kept
        at least as large as the previous marks (rows are only ever replaced by newer ones)."""
        if not mark_columns:
            return dict(previous or {})
        probe = TableVersion(0, tuple(folders), (), partition_by, schema, dt.datetime.min)
        row = self._read_folders(namespace, table, probe, folders).agg(
            *[F.max(c).alias(c) for c in mark_columns]
        ).first()
        marks = dict(previous or {})
        for c in mark_columns:
            new = row[c].isoformat() if row is not None and row[c] is not None else None
            old = marks.get(c)
            marks[c] = max(v for v in (old, new) if v is not None) if (old or new) else None
        return marks

    def mark(self, namespace: str, table: str, column: str):
        """The recorded largest value of ``column``; KeyError when the table never recorded it."""
        v = self.current(namespace, table)
        if v is None or not v.marks or column not in v.marks:
            raise KeyError(column)
        value = v.marks[column]
        return None if value is None else dt.datetime.fromisoformat(value)

    def overwrite(
        self, namespace: str, table: str, df: DataFrame, partition_by: str | None = None,
        sort_by: tuple = (), mark_columns: tuple[str, ...] = (),
    ) -> TableVersion:
        """Replace the whole table with ``df`` (rows sorted by ``sort_by`` within each file).

        ``mark_columns`` (timestamp columns) get their largest value recorded in
        the version, so incremental readers need not scan the table for it.
        """
        previous = self.current(namespace, table)
        folders, values = self._write_segment(namespace, table, df, partition_by, _segment_id(), sort_by)
        marks = self._marks(namespace, table, df.schema, partition_by, folders, mark_columns, None)
        return self._commit(
            namespace, table, df.schema, partition_by, folders, values, "overwrite", previous, marks
        )

    def append(
        self, namespace: str, table: str, df: DataFrame, segment: str | None = None,
        partition_by: str | None = None, cluster_by: tuple = (),
    ) -> TableVersion:
        """Add rows, brought together and sorted by ``cluster_by``.

        A fixed ``segment`` name makes a replayed append idempotent: the replay
        writes a fresh folder and the new version swaps it in for the folder an
        earlier attempt of the same segment left, so its rows appear once.  The rows
        join the version found once they are written, so that what other stores
        appended in the meantime stays.  Two commits at the same instant can still
        hide one another.
        """
        name = f"{segment}.{uuid.uuid4().hex[:8]}" if segment else _segment_id()
        folders, values = self._write_segment(namespace, table, df, partition_by, name, cluster_by, cluster=True)
        previous = self._settled(namespace, table, self.refresh(namespace, table))
        if previous is not None:
            same = f"/seg={segment}." if segment else None
            kept = [
                (f, v) for f, v in zip(previous.folders, previous.partition_values)
                if not (same and same in f + "/")
            ]
            folders = [f for f, _ in kept] + folders
            values = [v for _, v in kept] + values
            schema = previous.schema
        else:
            schema = df.schema
        return self._commit(namespace, table, schema, partition_by, folders, values, "append", previous)

    def replace_partitions(
        self, namespace: str, table: str, df: DataFrame, partition_by: str, affected: list[str | None],
        sort_by: tuple = (), mark_columns: tuple[str, ...] = (),
    ) -> TableVersion:
        """Rewrite only the ``affected`` partition values with the rows of ``df``.

        ``df`` must hold the complete new content of those partitions and nothing
        else.  Affected values with no rows in ``df`` disappear from the table.
        """
        previous = self._settled(namespace, table, self.current(namespace, table))
        if previous is None:
            return self.overwrite(namespace, table, df, partition_by, sort_by, mark_columns)
        hit = set(affected)
        folders, values = self._write_segment(namespace, table, df, partition_by, _segment_id(), sort_by)
        marks = self._marks(namespace, table, previous.schema, partition_by, folders, mark_columns, previous.marks)
        kept = [
            (f, v)
            for f, v in zip(previous.folders, previous.partition_values)
            if v not in hit
        ]
        return self._commit(
            namespace,
            table,
            previous.schema,
            partition_by,
            [f for f, _ in kept] + folders,
            [v for _, v in kept] + values,
            "replace_partitions",
            previous,
            marks,
        )

    def add_changes(self, namespace: str, table: str, df: DataFrame, key: str, segment: str) -> TableVersion:
        """Replace or add the rows of ``df`` by ``key`` (one row each) without rewriting the table.

        If the last change came under the same ``segment``, it was an earlier attempt at this
        one and leaves the table.  Marks are not recorded until the table is compacted.
        """
        previous = self.without_attempt(self.current(namespace, table), segment)
        # Names sort by version, which tells the newest row of a key.
        name = f"change-{previous.version + 1:012d}-{segment}.{uuid.uuid4().hex[:8]}"
        folders, _ = self._write_segment(namespace, table, df.select(previous.schema.names), None, name)
        return self._commit(
            namespace, table, previous.schema, previous.partition_column, list(previous.folders),
            list(previous.partition_values), "add_changes", previous, None, (*previous.changes, *folders), key,
        )

    @staticmethod
    def without_attempt(version: TableVersion, segment: str) -> TableVersion:
        """The version without its last change if that came under ``segment``."""
        tried = version.changes and f"-{segment}." in version.changes[-1]
        return replace(version, changes=version.changes[:-1]) if tried else version

    def _settled(self, namespace: str, table: str, version: TableVersion | None) -> TableVersion | None:
        """The version itself, or a compacted one if it lists changes."""
        return self.compact(namespace, table) if version and version.changes else version

    def compact(
        self, namespace: str, table: str, sort_by: tuple = (), mark_columns: tuple[str, ...] = ()
    ) -> TableVersion | None:
        """Rewrite the current rows into one new segment (keeping the partition layout).

        Appends add one segment per load, so a table loaded every few minutes
        collects many small folders; a periodic compaction keeps reads to one
        folder per partition.  The old files stay in place for readers of
        older versions.
        """
        current = self.current(namespace, table)
        if current is None:
            return None
        rows = self.read(namespace, table, current)
        return self.overwrite(namespace, table, rows, current.partition_column, sort_by, mark_columns)

    def rewrite_folders(
        self, namespace: str, table: str, folders: list[str], transform, segment: str
    ) -> TableVersion | None:
        """Replace some of the current folders by ``transform`` of their rows, in one new segment.

        Used to fold many small appended segments into one; the other folders of
        the version are kept as they are, and the old files stay on disk.
        """
        current = self._settled(namespace, table, self.current(namespace, table))
        wanted = [f for f in current.folders if f in set(folders)] if current else []
        if not wanted:
            return None
        rows = transform(self._read_folders(namespace, table, current, wanted))
        new_folders, new_values = self._write_segment(
            namespace, table, rows, current.partition_column, f"{segment}.{uuid.uuid4().hex[:8]}"
        )
        kept = [(f, v) for f, v in zip(current.folders, current.partition_values) if f not in set(wanted)]
        return self._commit(
            namespace, table, current.schema, current.partition_column,
            [f for f, _ in kept] + new_folders, [v for _, v in kept] + new_values,
            "rewrite_folders", current, current.marks,
        )

    # -- statistics ----------------------------------------------------------------
    def stored_bytes(self, namespace: str, table: str) -> int:
        v = self.current(namespace, table)
        if v is None or not (v.folders or v.changes):
            return 0
        sizes = (
            self.spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.parquet")
            .load([*v.folders, *v.changes])
            .agg(F.sum("length"))
            .first()[0]
        )
        return int(sizes or 0)


def _segment_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S") + "-" + uuid.uuid4().hex[:8]


def partition_value(value) -> str | None:
    """Folder value of a partition key as Spark writes it (dates as ISO text)."""
    if value is None:
        return None
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()[:10] if type(value) is dt.date else value.isoformat()
    return str(value)
