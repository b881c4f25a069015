"""Remove passages that occur more than once anywhere in a corpus.

A passage counts when a window of a given number of words repeats.  Shorter windows are
checked first: where a shorter window does not repeat, no window around it can, so only
windows that repeat at one length are extended to twice that length.  Of the shorter
windows inside a full one, only that with the smallest hash is looked up; equal windows
hold the same one, so nothing is missed and few rows are shuffled.

At full length, neighbouring windows that share this shorter window travel as one
stretch.  Copies of a stretch are counted together, and window by window only against
the different stretches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.text import columns_of, window_hashes, word_hashes

SHORTEST = 16


def window_lengths(words: int, shortest: int = SHORTEST) -> list[int]:
    """Lengths that about double up to ``words``: one shorter one at least, others from ``shortest`` on."""
    lengths = [math.ceil(words / 2), words]
    while math.ceil(lengths[0] / 2) >= shortest:
        lengths.insert(0, math.ceil(lengths[0] / 2))
    return lengths


def sampled_starts(hashes: np.ndarray, words: int, length: int) -> np.ndarray:
    """For each window of ``words`` words, where its smallest-hashed window of ``length`` words starts."""
    within = np.lib.stride_tricks.sliding_window_view(hashes, words - length + 1)
    return within.argmin(1) + np.arange(len(within))


def _survivors(text: str | None, words: int, length: int, repeated: list[int] | None) -> tuple:
    """Word hashes, starts of full windows still in question, and each one's sampled shorter window."""
    hashes = word_hashes((text or "").encode().split())
    if len(hashes) < words:
        return hashes, np.empty(0, np.int64), np.empty(0, np.int64)
    shorter = window_hashes(hashes, length)
    sampled = sampled_starts(shorter, words, length)
    alive = np.isin(shorter[sampled], np.array(repeated, np.int64).view(np.uint64))
    return hashes, np.flatnonzero(alive), sampled[alive]


def _sampled_windows(texts: DataFrame, words: int, length: int, before: int | None) -> DataFrame:
    """The sampled windows of ``length`` words of each document, with how often each occurs in it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, bodies, found in columns_of(batches, "doc_id", "text", "repeated"):
            ids, values, counts = [], [], []
            for doc_id, text, repeated in zip(doc_ids, bodies, found):
                if before and not repeated:
                    continue
                if before:
                    hashes, starts, _ = _survivors(text, words, before, repeated)
                else:
                    hashes = word_hashes((text or "").encode().split())
                    starts = np.arange(max(0, len(hashes) - words + 1))
                if not len(starts):
                    continue
                windows = window_hashes(hashes, length)
                value, n = np.unique(windows[np.unique(sampled_starts(windows, words, length)[starts])], return_counts=True)
                ids.append(np.full(len(value), doc_id))
                values.append(value)
                counts.append(n)
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(values).view(np.int64)), pa.array(np.concatenate(ids)), pa.array(np.concatenate(counts))],
                    ["hash", "doc_id", "n"],
                )

    return texts.mapInArrow(find, "hash long, doc_id long, n long")


def _stretches(texts: DataFrame, words: int, before: int) -> DataFrame:
    """Runs of neighbouring full windows that share a sampled shorter window, with their hashes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, bodies, found in columns_of(batches, "doc_id", "text", "repeated"):
            ids, firsts, sizes, values = [], [], [], []
            for doc_id, text, repeated in zip(doc_ids, bodies, found):
                if not repeated:
                    continue
                hashes, starts, sampled = _survivors(text, words, before, repeated)
                if not len(starts):
                    continue
                cuts = np.flatnonzero(np.diff(sampled)) + 1
                edges = np.concatenate([[0], cuts, [len(starts)]])
                ids.append(np.full(len(edges) - 1, doc_id))
                firsts.append(starts[edges[:-1]])
                sizes.append(np.diff(edges))
                values.append(window_hashes(hashes, words)[starts])
            if ids:
                offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
                windows = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(ids)), pa.array(np.concatenate(firsts)), windows], ["doc_id", "start", "windows"]
                )

    return texts.mapInArrow(find, "doc_id long, start long, windows array<long>")


def repeated_spans(docs: DataFrame, words: int) -> DataFrame:
    """Where windows of ``words`` words of ``docs`` (doc_id, text, ...) start that occur elsewhere too.

    Returns doc_id and ``spans``, a list of the first and last start of each run of such
    windows, for the documents that have any.  Ids must be unique; rows without one are
    left out.
    """
    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")
    *shorter, _ = window_lengths(words)
    current, before = texts.withColumn("repeated", F.lit(None).cast("array<long>")), None
    for length in shorter:
        windows = _sampled_windows(current, words, length, before)
        repeated = windows.groupBy("hash").agg(F.sum("n").alias("n")).filter("n > 1").select("hash")
        by_doc = windows.join(repeated, "hash").groupBy("doc_id").agg(F.collect_list("hash").alias("repeated"))
        current, before = texts.join(by_doc, "doc_id", "left"), length

    stretches = _stretches(current, words, before).withColumn("key", F.xxhash64("windows"))
    different = stretches.groupBy("key").agg(
        F.count("*").alias("copies"), F.first(F.struct("doc_id", "start", "windows")).alias("one")
    )
    copied = different.filter("copies > 1").select("key")
    last = F.col("start") + F.size("windows") - 1
    whole = stretches.select("key", "doc_id", "start", last.alias("last")).join(copied, "key")
    windows = different.select("copies", "one.doc_id", "one.start", F.posexplode("one.windows").alias("at", "hash"))
    elsewhere = windows.groupBy("hash").agg(F.sum("copies").alias("n")).filter("n > 1").select("hash")
    partial = windows.filter("copies = 1").join(elsewhere, "hash").withColumn("start", F.col("start") + F.col("at"))
    spans = whole.select("doc_id", "start", "last").unionByName(partial.select("doc_id", "start", F.col("start").alias("last")))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "last")).alias("spans"))


def without_repeats(docs: DataFrame, words: int) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the words that a repeated window of ``words`` words covers.

    Returns doc_id, n_words, n_removed and the kept words joined by single spaces as
    ``text``.  Every occurrence goes, the first one too; windows are judged on the input.
    A null text has no words, and a text shorter than a window is kept.
    """
    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, bodies, found in columns_of(batches, "doc_id", "text", "spans"):
            sizes, removed, kept = [], [], []
            for text, spans in zip(bodies, found):
                body = (text or "").encode().split()
                edges = np.zeros(len(body) + 1, np.int64)
                for span in spans or ():
                    edges[span["start"]] += 1
                    edges[span["last"] + words] -= 1
                keep = np.cumsum(edges[:-1]) == 0
                sizes.append(len(body))
                removed.append(len(body) - int(keep.sum()))
                kept.append(b" ".join(compress(body, keep.tolist()) if spans else body))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    spans = repeated_spans(docs, words)
    return texts.join(spans, "doc_id", "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut every passage of 35 words or more that repeats across or within documents."""
    kept = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
