"""Fingerprints that tell how alike two documents are: one-permutation MinHash.

Every run of five words is hashed once.  The top bits of a hash choose one of 128 bins,
and each bin keeps its smallest hash.  An empty bin borrows from a filled one, which it
picks by a hash of the two bins' numbers: every filled bin is equally likely, and the
same bins are filled alike in every document.  Only the low byte of each bin is stored;
two different hashes share it once in 256 cases, and the likeness is corrected for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.text import WHITE_SPACE, stored

SHINGLE = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS


def _bin(value: Column) -> Column:
    return F.shiftright(value, 63 - BIN_BITS).cast("int")


def with_signature(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, the fingerprint of the column ``text`` as an array of signed bytes.

    A text with fewer than five words counts as one run of words.  A text without words
    has an empty fingerprint.
    """
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    runs = F.greatest(F.size("_words") - (SHINGLE - 1), F.least(F.size("_words"), F.lit(1)))
    hashes = F.transform(
        F.slice("_words", F.lit(1), runs),
        lambda _, i: F.shiftrightunsigned(F.xxhash64(*(F.get("_words", i + k) for k in range(SHINGLE))), 1),
    )
    smallest = F.filter(
        "_hashes", lambda h, i: (i == 0) | (_bin(h) != _bin(F.get("_hashes", F.greatest(i - 1, F.lit(0)))))
    )
    filled = F.map_from_arrays(F.transform("_smallest", _bin), F.transform("_smallest", lambda h: h.bitwiseAND(255)))

    def borrowed(empty: Column) -> Column:
        offers = F.transform(
            "_smallest", lambda h: F.shiftleft(F.xxhash64(empty, _bin(h)), 8).bitwiseOR(h.bitwiseAND(255))
        )
        return F.array_min(offers).bitwiseAND(255)

    bins = F.when(F.size("_smallest") > 0, F.sequence(F.lit(0), F.lit(BINS - 1))).otherwise(F.array().cast("array<int>"))
    # The outer transform binds the map once; named inside the inner one, it would be built for each bin.
    signature = F.transform(
        F.array(filled),
        lambda low_bytes: F.transform(
            bins, lambda b: (F.coalesce(F.try_element_at(low_bytes, b), borrowed(b)) - 128).cast("tinyint")
        ),
    )[0]
    return (
        docs.withColumn("_words", words)
        .withColumn("_hashes", F.sort_array(hashes))
        .withColumn("_smallest", smallest)
        .withColumn(name, signature)
        .drop("_words", "_hashes", "_smallest")
    )


def likeness(left: Column, right: Column) -> Column:
    """The estimated share of word runs that two signatures' texts have in common, 0 to 1.

    Two texts without words are alike; one without words is like no other.
    """
    equal = F.size(F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda same: same)) / BINS
    by_chance = 1 / 256
    corrected = F.greatest(F.lit(0.0), (equal - by_chance) / (1 - by_chance))
    return F.when(left == right, 1.0).when((F.size(left) == 0) | (F.size(right) == 0), 0.0).otherwise(corrected)


def packed(signature: Column) -> Column:
    """The signature as a string of two hexadecimal digits for each bin."""
    return F.lower(F.array_join(
        F.transform(signature, lambda b: F.lpad(F.hex(b.cast("int") + 128), 2, "0")), ""
    ))


def with_next_id(ids: DataFrame) -> DataFrame:
    """``ids`` (doc_id, ...) with ``next_id``, the next smaller id; the smallest gets the largest.

    Each task orders one range of ids; the driver passes on one id for each range.
    """
    ranged = stored(ids.repartitionByRange(F.col("doc_id").desc()).withColumn("_range", F.spark_partition_id()))
    largest = sorted(ranged.groupBy("_range").agg(F.max("doc_id")).collect())
    following = [(part, largest[(i + 1) % len(largest)][1]) for i, (part, _) in enumerate(largest)]
    heads = ids.sparkSession.createDataFrame(following, "_range int, _head long")
    within = Window.partitionBy("_range").orderBy(F.col("doc_id").desc())
    return ranged.withColumn("next_id", F.lead("doc_id").over(within)).join(F.broadcast(heads), "_range").select(
        *ids.columns, F.coalesce("next_id", "_head").alias("next_id")
    )


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint ``docs`` (doc_id, text, ...) and an edited copy of each text.

    The edit replaces the last half of a text's characters (rounded down) by as many from
    the start of the next document, in falling order of ids; the last document is followed
    by the first.  Returns doc_id, n_chars, edited_sha256, both fingerprints, and how like
    the text is to the edited text and to the next document.  A null text counts as empty,
    rows without an id are left out, and ids must be unique.
    """
    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    links = stored(with_next_id(texts.select("doc_id", F.floor(F.char_length("text") / 2).cast("int").alias("half"))))
    endings = texts.join(links.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("before"), "half"), "doc_id")
    endings = endings.select(F.col("before").alias("doc_id"), "half", F.expr("left(text, half)").alias("ending"))
    edited = texts.join(endings, "doc_id").select(
        "doc_id", "text", F.concat(F.expr("left(text, char_length(text) - half)"), "ending").alias("edited")
    )
    signed = with_signature(with_signature(edited, "text", "own"), "edited", "other")
    signed = stored(signed.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "own", "other"
    ))
    following = signed.select(F.col("doc_id").alias("next_id"), F.col("own").alias("next"))
    return signed.join(links.select("doc_id", "next_id"), "doc_id").join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256",
        packed(F.col("own")).alias("fingerprint"), packed(F.col("other")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def run_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and its edited copy."""
    return fingerprint_edits(spark.read.parquet(f"{tables_dir}/documents.parquet"))
