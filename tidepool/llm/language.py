"""Tell the language of a text from the character n-grams it shares with each language.

The frequent n-grams of every language stand in one bit-sliced Bloom filter: a slot
holds one bit for each language, so a lookup returns all languages that contain the
n-gram at once.  For each language the n-grams found are counted, the share that the
filter finds by mistake is taken off, and the language with the largest share wins.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.text import columns_of, combine, slices

MAX_TRAINING_DOCS = 1000
MIN_SHARE = 0.04
PROBES = 3
SLOTS_PER_GRAM = 16
UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")


def gram_hashes(text: str | None) -> np.ndarray:
    """A hash of each run of four letters and word boundaries in ``text``; empty without letters."""
    words = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, words)):
        return np.empty(0, np.uint64)
    codes = np.frombuffer(f"  {words}  ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    pairs = codes[:-1] << np.uint64(32) | codes[1:]
    return combine(pairs[:-2], pairs[2:])


@dataclass(frozen=True)
class LanguageFilter:
    """``slots`` has a row for each hash value and a column for each eight languages."""

    languages: list[str]
    slots: np.ndarray
    mistaken: np.ndarray

    @classmethod
    def of(cls, grams: dict[str, np.ndarray]) -> LanguageFilter:
        """A filter over the n-gram hashes of each language."""
        languages = sorted(grams)
        size = 1 << int(max(map(len, grams.values()), default=1) * SLOTS_PER_GRAM).bit_length()
        slots = np.zeros((size, (len(languages) + 7) // 8), np.uint8)
        mistaken = np.zeros(len(languages))
        for i, language in enumerate(languages):
            rows = np.unique(np.concatenate([*cls._rows(grams[language], size)]))
            slots[rows, i // 8] |= np.uint8(1 << i % 8)
            mistaken[i] = (len(rows) / size) ** PROBES
        return cls(languages, slots, mistaken)

    @staticmethod
    def _rows(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
        step = grams >> np.uint64(32) | np.uint64(1)
        for probe in range(PROBES):
            yield ((grams + np.uint64(probe) * step) & np.uint64(size - 1)).astype(np.int64)

    def shares(self, grams: np.ndarray) -> np.ndarray:
        """For each language, the corrected share of ``grams`` that it contains."""
        first, *others = self._rows(grams, len(self.slots))
        masks = self.slots[first]
        for rows in others:
            masks &= self.slots[rows]
        bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
        found = np.concatenate([np.bincount(masks[:, i], minlength=256) @ bits for i in range(masks.shape[1])])
        share = found[: len(self.languages)] / len(grams)
        return np.clip((share - self.mistaken) / (1 - self.mistaken), 0, 1)

    def judge(self, text: str | None) -> tuple[str, float]:
        """The language of ``text`` and its share; ``und`` and 0 for a text without letters."""
        grams = gram_hashes(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        shares = self.shares(grams)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def learn_languages(labelled: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> LanguageFilter:
    """Learn from ``labelled`` (doc_id, text, lang), about ``max_docs`` texts of each language.

    The texts are chosen by a hash of their id.  An n-gram counts as one of the language's
    when at least ``MIN_SHARE`` of its texts have it, which bounds the filter's size.
    Rows without a text or language are left out.
    """
    labelled = labelled.select("doc_id", "text", "lang").filter("lang IS NOT NULL AND text IS NOT NULL")
    totals = labelled.groupBy("lang").agg(F.count("*").alias("total"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.join(F.broadcast(totals), "lang").filter(draw * F.col("total") < max_docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for languages, texts in columns_of(batches, "lang", "text"):
            seen = defaultdict(list)
            for language, text in zip(languages, texts):
                seen[language].append(np.unique(gram_hashes(text)))
            for language, grams in seen.items():
                values, counts = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(values), pa.string()), pa.array(values.view(np.int64)), pa.array(counts),
                     pa.array(np.full(len(values), len(grams)))],
                    ["lang", "gram", "docs", "of"],
                )

    sizes = {row["lang"]: row["n"] for row in sample.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    least = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, MIN_SHARE * n)]) if sizes else None
    grams: dict[str, list[int]] = {lang: [] for lang in sizes}
    if sizes:
        counted = sample.select("lang", "text").mapInArrow(count, "lang string, gram long, docs long, of long")
        frequent = counted.groupBy("lang", "gram").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= least[F.col("lang")])
        for lang, found in frequent.groupBy("lang").agg(F.collect_list("gram")).toLocalIterator():
            grams[lang] = found
    return LanguageFilter.of({lang: np.array(found, np.int64).view(np.uint64) for lang, found in grams.items()})


def with_language(docs: DataFrame, languages: LanguageFilter) -> DataFrame:
    """``docs`` (doc_id, text, ...) as doc_id, lang_pred and score.

    ``score`` is the share of the text's n-grams that the language contains.  A null
    text, or one without letters, is ``und`` with score 0.  Whole texts are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in columns_of(batches, "doc_id", "text"):
            languages, scores = zip(*map(shared.value.judge, texts)) if texts else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(judged, "doc_id long, lang_pred string, score double")


def in_known_language(docs: DataFrame, languages: LanguageFilter, least_score: float) -> DataFrame:
    """The rows of ``docs`` (text, ...) whose text scores at least ``least_score``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = [shared.value.judge(text)[1] for text in batch.column("text").to_pylist()]
            yield batch.filter(pa.array([score >= least_score for score in scores], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of all documents that no language is learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    judged = with_language(docs, learn_languages(docs.filter(~held_out())))
    return judged.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
