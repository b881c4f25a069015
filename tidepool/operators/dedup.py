"""Keep one row per key: the latest (or first) by a list of ordering columns.

Implemented as ``row_number() = 1`` over a window keyed by the key.  Spark
plans this with a *partial* ``WindowGroupLimit`` before the shuffle: each map
task already keeps a single row per key, so a key with millions of copies (a
replayed file, a hot id) ships one row per task instead of piling into one
sorted partition.  Rows still tied on the ordering columns are broken by the
remaining columns (greatest first, NULL lowest), which keeps the choice
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, key, order_by, latest: bool) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    named = {c for c in order_by if isinstance(c, str)}
    rest = [F.col(c) for c in df.columns if c not in keys and c not in named]
    if latest:
        sort = [c.desc_nulls_last() for c in order + rest]
    else:
        sort = [c.asc_nulls_first() for c in order + rest]
    w = Window.partitionBy(*keys).orderBy(*sort)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One row per ``key``: the one with the greatest ``order_by`` tuple (NULLs lose)."""
    return _pick(df, key, order_by, latest=True)


def first_per_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One row per ``key``: the one with the smallest ``order_by`` tuple (NULLs first)."""
    return _pick(df, key, order_by, latest=False)
