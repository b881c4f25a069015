"""Global rank over a whole table without funnelling it into one task.

``rank() OVER (ORDER BY v)`` with no partition key runs in a single task.  Here
the rows are first collapsed to a histogram of distinct values (map-side
combine), the histogram is range-partitioned so each task holds a contiguous
run of values, ranks are computed inside each task, and each task's starting
offset comes from the per-task totals (one number per partition, a bounded
list).  Ties share the lowest rank, like SQL ``rank()``.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(df: DataFrame, value: str | Column, descending: bool = False, name: str = "rank") -> DataFrame:
    """Add ``name``: 1 + number of rows strictly before this row's value in the order."""
    spark = df.sparkSession
    v = F.col(value) if isinstance(value, str) else value
    key = "_rank_key"
    keyed = df.withColumn(key, -v if descending else v)
    hist = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    ranged = hist.repartitionByRange(key).withColumn("_pid", F.spark_partition_id())
    local = ranged.withColumn(
        "_before",
        F.sum("_n").over(Window.partitionBy("_pid").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)),
    ).checkpoint()
    totals = sorted((r["_pid"], r["total"]) for r in local.groupBy("_pid").agg(F.sum("_n").alias("total")).collect())
    starts = [0, *accumulate(t for _, t in totals)][:-1]
    offsets = spark.createDataFrame([(pid, int(s)) for (pid, _), s in zip(totals, starts)], "_pid int, _offset long")
    ranks = local.join(F.broadcast(offsets), "_pid").select(
        key, (F.col("_offset") + F.coalesce("_before", F.lit(0)) + 1).alias(name)
    )
    return keyed.join(ranks, key).drop(key)
