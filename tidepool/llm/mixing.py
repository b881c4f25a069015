"""Mix sources to target weights by repeating or leaving out whole documents.

Each source gets a target number of words.  Its documents then all have the same
expected number of copies, ``target / size of the source``; the whole part of it is
given to each document, and the fractions are rounded by the pivotal method: two
documents with fractions trade words until one of them is fully in or fully out, and
the other meets the next document with what is left.  The words taken from a source
never change in a trade, so a source misses its target by less than one document.

The trades form a tree: blocks of documents are settled side by side, each leaves at
most one document with a fraction, and those meet again in the blocks of the next
level until one is left for each source.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.text import WORD, stored

BLOCK = 100
CHANCES = 1 << 40


def source_targets(sources: DataFrame, weights: Sequence[float], total_share: float, max_repeats: float) -> DataFrame:
    """Add ``target`` and a number for the ``group`` to ``sources`` (source, source_size).

    Sources in code point order, null last, take the weights in turn and share
    ``total_share`` times all sizes.  No target exceeds ``max_repeats`` times its
    source's size; what is cut off is shared by weight among the others.

    The sources with the least room for their weight are full first, so one running
    sum finds how many are full.  It runs over one row per source in one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int"))
    room = F.col("source_size") * float(max_repeats)
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.col("asked") - F.coalesce(F.sum("room").over(earlier), F.lit(0.0))) / F.sum("weight").over(onwards)
    return (
        sources.withColumn("weight", weight)
        .withColumn("room", room)
        .withColumn("asked", F.sum("source_size").over(everything) * float(total_share))
        .withColumn("level", level)
        .withColumn("full", F.col("level") * F.col("weight") >= F.col("room"))
        .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .withColumn("target", F.when(F.col("full"), F.col("room")).otherwise(F.col("level") * F.col("weight")))
        .select("source", "source_size", "target", F.row_number().over(by_name).alias("group"))
    )


def _luck(seed: int, *ties: Column) -> Column:
    """A number from 0 to 1 that depends on nothing but the seed and the rows' hashes."""
    return F.pmod(F.xxhash64(F.lit(seed), *ties), F.lit(CHANCES)) / float(CHANCES)


def _trade(state: Column, doc: Column, seed: int) -> Column:
    """Let the open row of ``state`` and ``doc`` trade words until one is in or out."""
    held = state["open"]
    a, b = held["size"] * held["share"], doc["size"] * doc["share"]
    a_room, b_room = held["size"] - a, doc["size"] - b
    up, down = F.least(a_room, b), F.least(a, b_room)

    def done(row: Column, taken: bool) -> Column:
        return F.struct(row["doc_id"].alias("doc_id"), row["size"].alias("size"), F.lit(taken).alias("taken"))

    def still_open(row: Column, words: Column) -> Column:
        share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), words / row["size"]))
        return F.struct(row["tie"].alias("tie"), row["doc_id"].alias("doc_id"), row["size"].alias("size"), share.alias("share"))

    def outcome(settled: Column, opened: Column) -> Column:
        return F.struct(F.array_append(state["done"], settled).alias("done"), opened.alias("open"))

    held_gains = _luck(seed, held["tie"], doc["tie"]) * (up + down) < down
    return (
        F.when(held_gains & (a_room <= b), outcome(done(held, True), still_open(doc, b - a_room)))
        .when(held_gains, outcome(done(doc, False), still_open(held, a + b)))
        .when(a <= b_room, outcome(done(held, False), still_open(doc, a + b)))
        .otherwise(outcome(done(doc, True), still_open(held, a - b_room)))
    )


def pivotal_rounding(rows: DataFrame, seed: int = 0, block: int = BLOCK) -> DataFrame:
    """Take rows of ``rows`` (group, members, tie, doc_id, size, share) with probability ``share``.

    ``members`` is the number of rows in the group or more, ``tie`` a hash that places a
    row among the others, ``size`` is positive and ``share`` lies between 0 and 1.
    Returns group, doc_id, size and ``taken``.  The sum of ``size * share`` over a group
    is kept, but for the last row that stays open.

    Each block leaves one open row at most, so the number of blocks bounds the members of
    the next level.  Rows carry it along and go straight to their blocks; a large group
    never meets in one task.
    """
    fields = ("tie", "doc_id", "size", "share")
    nothing = F.array().cast("array<struct<doc_id:bigint,size:bigint,taken:boolean>>")
    settled, level = [], 0
    most = rows.agg(F.max("members")).first()[0] or 1
    while level == 0 or most > 1:
        most = -(-most // block)
        blocks = F.ceil(F.col("members") / F.lit(block))
        dealt = rows.groupBy(
            "group", blocks.alias("members"), F.pmod(F.xxhash64(F.lit(seed + level), "tie"), blocks).alias("block")
        ).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("rows"))
        folded = F.aggregate(
            F.slice("rows", F.lit(2), F.size("rows")),
            F.struct(nothing.alias("done"), F.col("rows")[0].alias("open")),
            lambda state, row: _trade(state, row, seed),
        )
        folded = stored(dealt.select("group", "members", folded.alias("f")))
        settled.append(folded.select("group", F.inline("f.done")))
        rows = folded.select("group", "members", "f.open.*")
        level += 1
    last = rows.select("group", "doc_id", "size", (_luck(seed, F.col("tie")) < F.col("share")).alias("taken"))
    return reduce(DataFrame.unionByName, settled, last)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    total_share: float,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """How many words of each document a mix of ``docs`` (doc_id, text, source) takes.

    See ``source_targets`` for the targets.  Returns one row per row of ``docs``:
    doc_id, size (words), source_size, target of its source, and taken, a whole multiple
    of size.  A null text has no words; documents without words are taken as they are.
    Rows that repeat an id are documents of their own.  The same rows and seed give the
    same mix; other columns are ignored.
    """
    sizes = stored(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    ))
    sources = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("members")))
    targets = source_targets(sources.drop("members"), weights, total_share, max_repeats)
    counted = sources.select(F.col("source").alias("counted"), "members")
    targets = stored(targets.join(counted, F.col("source").eqNullSafe(F.col("counted"))).drop("counted"))
    copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = targets.withColumn("whole", F.floor(copies)).withColumn("share", copies - F.col("whole"))

    known = sizes.withColumnRenamed("source", "own").join(targets, F.col("own").eqNullSafe(F.col("source")))
    open_rows = (F.col("size") > 0) & (F.col("share") > 0)
    rounded = pivotal_rounding(
        known.filter(open_rows).select(
            "group", "members", F.xxhash64("doc_id", "size").alias("tie"), "doc_id", "size", "share"
        ), seed
    )
    plain = known.filter(~open_rows).select("group", "doc_id", "size", F.lit(False).alias("taken"))
    return rounded.unionByName(plain).join(targets, "group").select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * (F.col("whole") + F.col("taken").cast("long"))).alias("taken"),
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float], total_share: float, max_repeats: float = 2.0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with all its columns.

    Rows that repeat an id are taken alike; rows without an id are left out.
    """
    copies = F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(1).cast("int")
    taken = mix_sources(docs, weights, total_share, max_repeats).groupBy("doc_id").agg(F.max(copies).alias("_copies"))
    repeated = docs.join(taken.filter("_copies > 0"), "doc_id")
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents: weights 5, 2, 1 in turn, 150 % of all words, no document more than twice."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"), (5, 2, 1), 1.5, 2.0)
