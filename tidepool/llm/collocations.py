"""Mine phrases whose words occur together more often than chance would have it.

Counting every pair and triple of words is out of reach for a large corpus, as most occur
once.  After Toivonen, a sample of the documents proposes phrases.  A full pass then counts
these exactly together with their negative border: phrases that were not proposed though
all their parts were.  Where a phrase of the border turns out frequent, longer phrases that
hold it may be frequent too; further passes count those, until none is left.

What is proposed or found frequent reaches the tasks as a bitmap of fixed size.  A phrase
that it lets through by mistake is counted in vain, so its size never affects the result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.text import columns_of, combine, stored, word_hashes

MIN_COUNT = 10
MAX_WORDS = 3
TOP = 2000
COVERED_PERCENT = 50
UNKNOWN = "und"

SAMPLE_SHARE = 0.1
MIN_SAMPLE_COUNT = 2
BITMAP_BITS = 1 << 27
PIECE_BITS = 1 << 15
CHUNK_BYTES = 4_000_000

#: Ends a piece of text.  The byte stands in no UTF-8 text.
END = b"\xff"
FOLDED = bytes(
    END[0] if byte in b".,;:!?\n\x0b\x0c\r" else byte + 32 if 65 <= byte <= 90 else byte for byte in range(256)
)


def slots(lang: str, hashes: np.ndarray) -> np.ndarray:
    """The bits that stand for phrases of ``lang``, given by their hashes."""
    return combine(np.broadcast_to(word_hashes([lang.encode()]), hashes.shape), hashes) % np.uint64(BITMAP_BITS)


def phrase_hashes(words: list[np.ndarray]) -> np.ndarray:
    """Hashes of phrases from those of their first, second, ... words."""
    hashes = words[0]
    for following in words[1:]:
        hashes = combine(hashes, following)
    return hashes


@dataclass(frozen=True)
class Bitmap:
    """A set of phrases that may hold some more than were put in."""

    bits: np.ndarray

    @classmethod
    def of(cls, phrases: DataFrame) -> Bitmap:
        """The set of ``phrases`` (lang, phrase).  Tasks set the bits; the driver receives at most the whole bitmap."""

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for langs, texts in columns_of(batches, "lang", "phrase"):
                grouped = defaultdict(list)
                for lang, phrase in zip(langs, texts):
                    grouped[lang, phrase.count(b" ")].append(phrase.split(b" "))
                for (lang, _), split in grouped.items():
                    places = slots(lang, phrase_hashes([word_hashes(list(words)) for words in zip(*split)]))
                    yield pa.RecordBatch.from_arrays([pa.array(places.astype(np.int64))], ["slot"])

        # Spark numbers the bits of a bitmap from 1.
        slot = F.col("slot") + 1
        pieces = phrases.select("lang", "phrase").mapInArrow(place, "slot long").groupBy(
            F.bitmap_bucket_number(slot).alias("piece")
        ).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        bits = np.zeros(BITMAP_BITS // 8, np.uint8)
        for row in pieces.collect():
            start = (row["piece"] - 1) * PIECE_BITS // 8
            bits[start : start + PIECE_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
        return cls(bits)

    def __or__(self, other: Bitmap) -> Bitmap:
        return Bitmap(self.bits | other.bits)

    def has(self, lang: str, hashes: np.ndarray) -> np.ndarray:
        places = slots(lang, hashes)
        return (self.bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def phrase_counts(words: pa.Array, codes: np.ndarray, starts: np.ndarray, length: int) -> tuple[pa.Array, np.ndarray]:
    """The different phrases of ``length`` words that begin at ``starts``, and how often each does."""
    keys = codes[starts]
    for offset in range(1, length):
        if offset > 1:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * len(words) + codes[starts + offset]
    _, first, counts = np.unique(keys, return_index=True, return_counts=True)
    parts = [words.take(pa.array(codes[starts[first] + offset])) for offset in range(length)]
    return pc.binary_join_element_wise(*parts, b" ") if length > 1 else parts[0], counts


def counted(docs: DataFrame, known: Bitmap | None, before: Bitmap | None, every: bool = False) -> DataFrame:
    """Exact counts (lang, phrase, words, n) of phrases in ``docs`` (lang, text).

    A phrase is counted if all its parts that are one word shorter are in ``known``, unless
    they were in ``before`` already.  Without ``before``, single words are counted too, and
    so is the empty phrase, once for each word.  ``every`` counts all phrases.
    """
    shared = docs.sparkSession.sparkContext.broadcast((known, before))

    def of_texts(lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        known, before = shared.value
        tokens = pa.array((b" " + END + b" ").join(texts).split() + [END] * MAX_WORDS, pa.binary()).dictionary_encode()
        words, codes = tokens.dictionary, tokens.indices.to_numpy().astype(np.int64)
        hashes = word_hashes(words.to_pylist())
        end = codes[-1]
        inside = codes != end
        starts = np.flatnonzero(inside)
        found = []
        if before is None:
            found = [(pa.array([b""], pa.binary()), np.array([len(starts)])), phrase_counts(words, codes, starts, 1)]

        def parts_in(bitmap: Bitmap, starts: np.ndarray, length: int) -> np.ndarray:
            """Whether the phrases at ``starts`` have both parts in ``bitmap``."""
            at = [hashes[codes[starts + offset]] for offset in range(length)]
            both = bitmap.has(lang, phrase_hashes(at[:-1]))
            both[both] = bitmap.has(lang, phrase_hashes([part[both] for part in at[1:]]))
            return both

        for length in range(2, MAX_WORDS + 1):
            starts = starts[inside[starts + length - 1]]
            chosen = starts
            if not every:
                chosen = chosen[parts_in(known, chosen, length)]
                if before is not None:
                    chosen = chosen[~parts_in(before, chosen, length)]
            if len(chosen):
                found.append(phrase_counts(words, codes, chosen, length))
        for phrases, counts in found:
            langs = pa.DictionaryArray.from_arrays(pa.array(np.zeros(len(phrases), np.int8)), [lang]).dictionary_decode()
            yield pa.RecordBatch.from_arrays([langs, phrases, pa.array(counts)], ["lang", "phrase", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = defaultdict(list), 0
        for langs, texts in columns_of(batches, "lang", "text"):
            for lang, text in zip(langs, texts):
                waiting[lang].append(text.encode().translate(FOLDED).replace(END, b" " + END + b" "))
                held += len(text)
                if held > CHUNK_BYTES:
                    for pending in waiting.items():
                        yield from of_texts(*pending)
                    waiting, held = defaultdict(list), 0
        for pending in waiting.items():
            yield from of_texts(*pending)

    rows = docs.mapInArrow(count, "lang string, phrase binary, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    words = F.when(F.octet_length("phrase") > 0, F.size(F.split(F.col("phrase").cast("string"), " "))).otherwise(0)
    return rows.withColumn("words", words)


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """All phrases of up to three words that occur ``min_count`` times in a language, with exact counts.

    ``docs`` has doc_id, lang and text.  Returns lang, phrase (bytes), words and n; the empty
    phrase carries the number of all words.
    """
    texts = docs.select(
        "doc_id", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text")
    )
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < SAMPLE_SHARE * 1_000_000
    proposed = counted(texts.filter(drawn).select("lang", "text"), None, None, every=True)
    known, before = Bitmap.of(proposed.filter((F.col("n") >= MIN_SAMPLE_COUNT) & F.col("words").between(1, MAX_WORDS - 1))), None
    found = None
    while True:
        latest = stored(counted(texts.select("lang", "text"), known, before).filter((F.col("n") >= min_count) | (F.octet_length("phrase") == 0)))
        found = latest if found is None else found.unionByName(latest)
        grown = known | Bitmap.of(latest.filter(F.col("words").between(1, MAX_WORDS - 1)))
        if np.array_equal(grown.bits, known.bits):
            return found
        known, before = grown, known


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language whose parts attract each other most.

    ``docs`` has doc_id, lang and text.  A phrase of two or three words that occurs
    ``min_count`` times is cut in two at each place; its score is a million times its count
    squared over the product of the counts of both parts, for the cut where that is least.
    Phrases that occur mostly inside one longer phrase are left out.

    Returns lang, rank, phrase, a (the phrase's count), l and r (those of its parts), n (all
    words of the language) and score.  Null languages are ``und``; null or empty texts hold
    no words; every row counts, repeated or not.
    """
    found = frequent_phrases(docs, min_count)
    parts = found.filter("words > 0").select("lang", F.col("phrase").cast("string").alias("phrase"), "words", "n")
    split = parts.filter("words > 1").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    first = F.call_function("substring_index", F.col("phrase"), F.lit(" "), F.col("cut"))
    rest = F.call_function("substring_index", F.col("phrase"), F.lit(" "), F.col("cut") - F.col("words"))
    cuts = split.select("lang", "phrase", "words", F.col("n").alias("a"), "cut", first.alias("first"), rest.alias("rest"))
    lefts = parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rights = parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    # Counts below 10^15 keep these products within the 38 digits of a decimal.
    score = F.expr("1000000BD * CAST(a AS DECIMAL(15)) * CAST(a AS DECIMAL(15)) DIV (CAST(l AS DECIMAL(15)) * CAST(r AS DECIMAL(15)))")
    scored = (
        cuts.join(lefts, ["lang", "first"]).join(rights, ["lang", "rest"])
        .withColumn("score", score.cast("long"))
        .groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
        .select("lang", "phrase", "a", "least.l", "least.r", "least.score")
    )
    longer = parts.filter(F.col("words") == MAX_WORDS).select(
        "lang", F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase"), "n"
    )
    covered = longer.groupBy("lang", "phrase").agg(F.max("n").alias("inside"))
    kept = scored.join(covered, ["lang", "phrase"], "left").filter(
        F.col("inside").isNull() | (F.col("inside") * 100 < F.col("a") * COVERED_PERCENT)
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = found.filter("words = 0").select("lang", F.col("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the document table."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
