"""Link documents whose sets of word n-grams are alike, without comparing all pairs.

Every set is put into one global order: rare n-grams first, frequent ones last.  Two sets
that are alike share an n-gram among their first few, their prefixes.

* A rare n-gram is indexed alone.  Pairs that meet in the index are counted, and pairs
  that share too few n-grams of their prefixes to be alike are dropped.
* A document with too few rare n-grams for a full prefix has its prefix extended by
  frequent ones.  Such documents come from large groups of near copies.  Those that share
  a frequent n-gram of their prefixes, directly or through others, form a group.  Each two
  blocks of a group are compared, which grows with the square of the group's size, and
  report only the links that connect their documents.

Remaining pairs are verified on the whole sets.  Documents with equal sets are compared
once, by the smallest id among them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.text import columns_of, sent_if_few, stored, window_hashes, word_hashes
from tidepool.operators.components import connected_components

FREQUENT = 10
MOST_FREQUENT = 500_000
KEY_SHIFT = np.uint64(24)
BLOCK = 400


@dataclass(frozen=True)
class Alike:
    """Sets of ``words``-word n-grams are alike when 100 * common >= ``percent`` * all."""

    words: int = 5
    percent: int = 80

    def ngrams(self, text: str | None) -> np.ndarray:
        """Sorted hashes of the text's distinct n-grams; a shorter text is one n-gram."""
        hashes = word_hashes((text or "").encode().translate(LOWER).split())
        return np.unique(window_hashes(hashes, min(self.words, len(hashes))) if len(hashes) else hashes)

    def prefix(self, size: int) -> int:
        """How many n-grams of a set must be looked at to meet one of any set alike."""
        return size - -(-self.percent * size // 100) + 1 if size else 0

    def holds(self, common: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether sets with ``sizes`` n-grams in total and ``common`` shared ones are alike."""
        return 100 * common >= self.percent * (sizes - common)


LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def listed(grams: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Which of ``grams`` have their key in ``frequent``, sorted keys that end with a larger one than any."""
    keys = grams >> KEY_SHIFT
    return frequent[np.searchsorted(frequent, keys)] == keys


def frequent_ngrams(texts: DataFrame, alike: Alike) -> np.ndarray:
    """Sorted keys of the n-grams that matter to prefixes and stand in more than ``FREQUENT`` documents.

    All documents count: first with the start of their sets, then, where frequent n-grams
    leave too few others there, with their whole sets.  A key is the first 40 bits of the
    hash, which keeps the counted rows short.  Each list is cut at the most frequent
    ``MOST_FREQUENT``, which bounds what each task holds; it decides the order only, so any
    list gives right results.
    """
    frequent = np.array([1 << 63], np.uint64)
    for whole in (False, True):
        known = texts.sparkSession.sparkContext.broadcast(frequent)

        def count(batches: Iterator[pa.RecordBatch], whole=whole, known=known) -> Iterator[pa.RecordBatch]:
            for (bodies,) in columns_of(batches, "text"):
                found = [np.empty(0, np.uint64)]
                for grams in map(alike.ngrams, bodies):
                    needed = alike.prefix(len(grams))
                    start = grams[: 3 * needed // 2]
                    if not whole:
                        found.append(start)
                    elif len(start) - listed(start, known.value).sum() < needed:
                        found.append(grams[~listed(grams, known.value)])
                values, counts = np.unique(np.concatenate(found) >> KEY_SHIFT, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["gram", "n"])

        counted = texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
        top = counted.filter(F.col("n") > FREQUENT).orderBy(F.desc("n"), "gram").limit(MOST_FREQUENT)
        keys = top.select("gram").toPandas()["gram"].to_numpy(np.int64).view(np.uint64)
        frequent = np.union1d(frequent, keys)
    return frequent


def prefixes(texts: DataFrame, alike: Alike, frequent: np.ndarray) -> DataFrame:
    """For each document: size and key of its set, and its prefix, split into rare and frequent n-grams."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, bodies in columns_of(batches, "doc_id", "text"):
            rows = []
            for doc_id, text in zip(doc_ids, bodies):
                grams = alike.ngrams(text)
                needed = alike.prefix(len(grams))
                is_frequent = listed(grams, shared.value)
                rare = grams[~is_frequent][:needed]
                more = grams[is_frequent][: needed - len(rare)]
                rows.append((
                    doc_id, len(grams), hashlib.md5(grams.tobytes()).digest(), rare.view(np.int64), more.view(np.int64)
                ))
            ids, sizes, keys, rares, mores = zip(*rows) if rows else ((), (), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(rares, pa.list_(pa.int64())), pa.array(mores, pa.list_(pa.int64()))],
                ["doc_id", "size", "key", "rare", "frequent"],
            )

    return texts.mapInArrow(
        find, "doc_id long, size long, key binary, rare array<long>, frequent array<long>"
    )


def rare_pairs(sets: DataFrame, alike: Alike) -> DataFrame:
    """Pairs (a, b) that share enough rare n-grams of their prefixes to be alike.

    Of two prefixes, all that the pair shares of the one that ends first was counted, so
    only the ``rest`` of that set can add to it.  A prefix with frequent n-grams never ends
    before one without; such sets have a negative ``size`` here.  Two of them have all their
    rare n-grams counted, so the smaller rest limits what they share besides.  Those that
    share no rare n-gram are left to ``frequent_links``.
    """
    signed = F.when(F.size("frequent") > 0, -F.col("size")).otherwise(F.col("size"))
    rest = F.col("size") - F.size("rare")
    index = sets.select(
        "doc_id", signed.cast("int").alias("size"), rest.cast("int").alias("rest"), F.explode("rare").alias("gram")
    )
    a, b = index.alias("a"), index.alias("b")
    size_a, size_b = F.abs("a.size"), F.abs("b.size")
    met = a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.doc_id") < F.col("b.doc_id"))).filter(
        (size_a * 100 >= size_b * alike.percent) & (size_b * 100 >= size_a * alike.percent)
    )

    def ends_in_rare(side):
        return F.when(F.col(f"{side}.size") > 0, F.col(f"{side}.rest"))

    unseen = F.coalesce(F.greatest(ends_in_rare("a"), ends_in_rare("b")), F.least("a.rest", "b.rest"))
    least_common = F.ceil((size_a + size_b) * alike.percent / (100 + alike.percent))
    lacking = least_common - unseen
    return (
        met.groupBy(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))
        .agg(F.count("*").alias("common"), F.first(lacking.cast("int")).alias("lacking"))
        .filter("common >= lacking").select("a", "b")
    )


def verified(pairs: DataFrame, texts: DataFrame, alike: Alike) -> DataFrame:
    """The ``pairs`` (a, b) whose whole sets are alike."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lefts, rights, left_texts, right_texts in columns_of(batches, "a", "b", "left", "right"):
            kept = []
            for pair in zip(lefts, rights, left_texts, right_texts):
                one, other = alike.ngrams(pair[2]), alike.ngrams(pair[3])
                common = len(np.intersect1d(one, other, assume_unique=True))
                if alike.holds(common, len(one) + len(other)):
                    kept.append(pair[:2])
            a, b = zip(*kept) if kept else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    # Joined under its own column names, so that all joins with the texts share one shuffle of them.
    half = pairs.join(texts, pairs.a == texts.doc_id).select("a", "b", F.col("text").alias("left"))
    both = half.join(texts, half.b == texts.doc_id).select("a", "b", "left", F.col("text").alias("right"))
    return both.mapInArrow(compare, "a long, b long")


def links_in_block(ids: np.ndarray, sets: list[np.ndarray], alike: Alike) -> list[tuple[int, int]]:
    """Links that connect all alike sets of a block, at most one fewer than there are sets."""
    sizes = np.array([len(grams) for grams in sets])
    grams, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(column, minlength=len(grams)) > 1
    place = np.cumsum(shared) - 1
    row, column = row[shared[column]], place[column[shared[column]]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        inside = (column >= start) & (column < start + 4096)
        held = np.zeros((len(sets), 4096), np.float32)
        held[row[inside], column[inside] - start] = 1
        common += held @ held.T
    near = alike.holds(common.astype(np.int64), sizes[:, None] + sizes)
    links, waiting = [], set(range(len(sets)))
    while waiting:
        reached = [waiting.pop()]
        while reached:
            one = reached.pop()
            for other in [o for o in np.flatnonzero(near[one]).tolist() if o in waiting]:
                waiting.discard(other)
                reached.append(other)
                links.append((int(ids[one]), int(ids[other])))
    return links


def frequent_links(sets: DataFrame, texts: DataFrame, alike: Alike) -> DataFrame:
    """Links among documents whose prefixes hold frequent n-grams.

    Documents that share such n-grams, directly or through others, form a group.  A group
    is dealt into blocks, and every two blocks of it meet in one task.
    """
    index = stored(sets.select("doc_id", F.explode("frequent").alias("gram")))
    leaders = index.groupBy("gram").agg(F.min("doc_id").alias("a"))
    groups = connected_components(index.join(leaders, "gram").select("a", F.col("doc_id").alias("b")).distinct())
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("blocks"))
    dealt = groups.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    meetings = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.col("id").alias("doc_id"), "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = links_in_block(group["doc_id"].to_numpy(), [alike.ngrams(text) for text in group["text"]], alike)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return meetings.join(texts, "doc_id").groupBy("component", "low", "high").applyInPandas(compare, "a long, b long")


def alike_components(docs: DataFrame, alike: Alike = Alike()) -> DataFrame:
    """Group ``docs`` (doc_id, text, ...) by links between alike sets of n-grams.

    Returns one row per document: doc_id, n_shingles (size of its set) and component_id,
    the smallest id that it reaches through links, itself included.  Case of A-Z is
    ignored.  A null text, or one without words, has an empty set and no links.  Ids must
    be unique; rows without one are left out.
    """
    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")
    sets = stored(prefixes(texts, alike, frequent_ngrams(texts, alike)))
    firsts = stored(sets.filter("size > 0").groupBy("key").agg(F.min("doc_id").alias("first_id")))
    different = sets.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id")
    links = verified(rare_pairs(different, alike), texts, alike).unionByName(
        frequent_links(different.filter(F.size("frequent") > 0), texts, alike)
    )
    found = connected_components(links).withColumnRenamed("id", "first_id")
    return (
        sets.select("doc_id", "size", "key").join(firsts, "key", "left").join(found, "first_id", "left")
        .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "first_id", "doc_id").alias("component_id"))
    )


def without_near_copies(docs: DataFrame, alike: Alike = Alike()) -> DataFrame:
    """The rows of ``docs`` that stay when each component keeps its smallest id only."""
    dropped = alike_components(docs, alike).filter("component_id <> doc_id").select("doc_id")
    return docs.join(sent_if_few(dropped), "doc_id", "left_anti")


def run_alike_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by 85 % of their four-word sequences."""
    return alike_components(spark.read.parquet(f"{tables_dir}/documents.parquet"), Alike(words=4, percent=85))
