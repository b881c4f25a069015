"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each id of ``links`` (a, b) can reach, as ``id`` and ``component``.

    Each round hangs every id and its larger neighbours below its smallest neighbour, first
    for all neighbours and then for the smaller ones only, until nothing moves.  A round
    shuffles each link a few times and at least halves the length of the longest chain in
    practice; ids with very many links are aggregated before they are shuffled.  Links of an
    id with itself keep that id in the result.
    """
    checkpoint_dir(links.sparkSession)
    ends = links.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct().checkpoint()
    alone = ends.filter("low = high").select(F.col("low").alias("id"))
    current = ends.filter("low < high")
    state = None
    while True:
        both = current.select(F.col("high").alias("id"), F.col("low").alias("near")).unionByName(
            current.select(F.col("low").alias("id"), F.col("high").alias("near"))
        )
        smallest = both.groupBy("id").agg(F.min("near").alias("near")).select("id", F.least("id", "near").alias("top"))
        larger = both.filter("near > id").join(smallest, "id").select(F.col("near").alias("high"), F.col("top").alias("low"))
        larger = larger.filter("low < high").distinct()
        roots = larger.groupBy("high").agg(F.min("low").alias("root"))
        moved = larger.join(roots, "high").select(
            F.when(F.col("low") == F.col("root"), F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("root").alias("low"),
        ).distinct().checkpoint()
        counts = moved.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        current = moved
        if counts == state:
            break
        state = counts
    found = current.select(F.col("high").alias("id"), F.col("low").alias("component"))
    tops = current.select(F.col("low").alias("id")).distinct().unionByName(alone.join(found, "id", "left_anti")).distinct()
    return found.unionByName(tops.select("id", F.col("id").alias("component")))
