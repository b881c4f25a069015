"""Bounded-memory approximate aggregates for dashboards at scale.

* Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``):
  mergeable partial aggregates of fixed size, exact while a sketch is still in
  its list/set mode (small cardinalities), about 0.8% relative standard error
  at ``lg_k=14`` beyond that.
* Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary): the answer
  is always an actual value whose rank is within ``1/accuracy`` of the target.
* Heavy hitters use mergeable Misra-Gries summaries of ``capacity`` counters:
  each Arrow batch is counted with pandas, each task keeps at most
  ``capacity`` counters, and the summaries are merged by a grouped sum
  followed by subtracting the (capacity+1)-th largest total.  Every estimate
  undercounts by at most N / (capacity + 1) (Agarwal et al., "Mergeable
  Summaries", PODS 2012).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_K = 14
DEFAULT_ACCURACY = 20000


def approx_distinct(c: Column | str, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct non-null values (HLL sketch)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_quantiles(c: Column | str, ps: list[float], accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Array of approximate quantiles; each is a value of the group."""
    col = F.col(c) if isinstance(c, str) else c
    return F.percentile_approx(col, ps, accuracy)


def _summarise(column: str, capacity: int):
    """Misra-Gries summary of one task's rows, counted batch by batch with pandas."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for pdf in batches:
            counts = counts.add(pdf[column].value_counts(dropna=True), fill_value=0)
            if len(counts) > capacity:
                cut = counts.nlargest(capacity + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        yield pd.DataFrame({"item": counts.index, "n": counts.to_numpy(dtype="int64")})

    return run


def heavy_hitters(df: DataFrame, column: str, capacity: int = 2000) -> DataFrame:
    """Items with estimated counts ``est`` (``true - N/(capacity+1) <= est <= true``).

    Only items that may exceed N/(capacity+1) survive; memory per task is
    bounded by ``capacity`` counters regardless of the number of items.
    """
    item_type = df.schema[column].dataType.simpleString()
    partial = df.select(column).mapInPandas(_summarise(column, capacity), f"item {item_type}, n long")
    merged = partial.groupBy("item").agg(F.sum("n").alias("n")).checkpoint()
    ranked = merged.orderBy(F.desc("n")).limit(capacity + 1).collect()
    cut = ranked[capacity]["n"] if len(ranked) > capacity else 0
    return merged.where(F.col("n") > cut).select(F.col("item"), (F.col("n") - F.lit(cut)).alias("est"))
