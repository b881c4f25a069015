"""Count the tokens of each document in flat token files without an index.

A token file is one stream of fixed-width ids in which an end-of-document id closes each
document.  Files are scanned in blocks: each block reports where its first and last
end-of-document ids stand and the lengths between them.  A running scan over these short
reports tells each block how many documents ended before it and where the last one did,
which gives the lengths of documents that cross block borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20


def block_reports(spark: SparkSession, folder: str, end_id: int, dtype: str, block: int) -> DataFrame:
    """One row per block of each file under ``folder``; positions count tokens from the file's start."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                tokens = np.frombuffer(content.as_buffer(), dtype)
                for number, start in enumerate(range(0, len(tokens), block)):
                    data = tokens[start : start + block]
                    ends = np.flatnonzero(data == end_id) + start
                    edges = [int(ends[0]), int(ends[-1])] if len(ends) else [None, None]
                    yield pa.RecordBatch.from_pylist([{
                        "file": path, "block": number, "ends": len(ends), "first_end": edges[0], "last_end": edges[1],
                        "stop": start + len(data), "between": (np.diff(ends) - 1).tolist(),
                    }], schema=schema)

    schema = pa.schema([
        ("file", pa.string()), ("block", pa.int64()), ("ends", pa.int64()), ("first_end", pa.int64()),
        ("last_end", pa.int64()), ("stop", pa.int64()), ("between", pa.list_(pa.int64())),
    ])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    return files.mapInArrow(
        scan, "file string, block long, ends long, first_end long, last_end long, stop long, between array<long>"
    )


def token_counts(
    spark: SparkSession, folder: str, end_id: int, dtype: str = "<u2", block: int = BLOCK_TOKENS
) -> DataFrame:
    """The length of each document in the ``part-*`` token files under ``folder``.

    Returns file, document (its place in the file, from 0) and n_tokens, without the
    end-of-document id.  Tokens after a file's last end-of-document id are a document
    too.  An empty file has none.  Spark hands a file over whole, so a file must fit in
    a task's memory and may not exceed 2 GB.
    """
    reports = block_reports(spark, folder, end_id, dtype, block)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    closing = Window.partitionBy("file").orderBy(F.col("block").desc())
    scanned = (
        reports.withColumn("document", F.coalesce(F.sum("ends").over(before), F.lit(0)))
        .withColumn("ended", F.coalesce(F.max("last_end").over(before), F.lit(-1)))
        .withColumn("is_last", F.row_number().over(closing) == 1)
    )
    first = F.when(F.col("ends") > 0, F.array(F.col("first_end") - F.col("ended") - 1)).otherwise(F.array().cast("array<bigint>"))
    open_tokens = F.col("stop") - F.coalesce("last_end", "ended") - 1
    rest = F.when(F.col("is_last") & (open_tokens > 0), F.array(open_tokens)).otherwise(F.array().cast("array<bigint>"))
    lengths = scanned.select("file", "document", F.posexplode(F.concat(first, "between", rest)).alias("at", "n_tokens"))
    return lengths.select("file", (F.col("document") + F.col("at")).alias("document"), "n_tokens")
