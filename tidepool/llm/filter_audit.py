"""Audit how text filters interact: what each removes alone, together and in every order.

Each document gets the set of filters that it fails, as bits.  Copies are found by a
semi-join: a document fails when another one with the same hash, the same text and a
smaller id exists.  The ids found so are united with what the other filters say of each
text, and documents are counted for each combination of failed filters.  All orders are
then played on these few counts and never on the documents.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.text import WHITE_SPACE, stored

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
MARKUP = r"[#$%&*|]"

#: Each filter's bit in a document's combination of failures.
FILTERS = {"A": 1, "B": 2, "C": 4, "D": 8, "E": 16}
COPY = FILTERS["E"]


def text_failures(text: Column) -> Column:
    """The bits of the filters that look at one text only.

    A: fewer than 100 words.  B: under 80 % of the words are distinct.  C: more than 10 % of
    the characters are A-Z.  D: holds a character common in markup and code.
    """
    words = F.array_remove(F.split(text, WHITE_SPACE), "")

    def failures(words: Column) -> Column:
        distinct = F.size(F.array_distinct(words))
        few = F.when(F.size(words) < MIN_WORDS, FILTERS["A"]).otherwise(0)
        return few + F.when(distinct * 100 < F.size(words) * MIN_DISTINCT_PERCENT, FILTERS["B"]).otherwise(0)

    # The words are bound once, since each mention of a column's expression may compute it anew.
    of_words = F.transform(F.array(words), failures)[0]
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return (
        of_words
        + F.when(capitals * 100 > F.length(text) * MAX_CAPITALS_PERCENT, FILTERS["C"]).otherwise(0)
        + F.when(text.rlike(MARKUP), FILTERS["D"]).otherwise(0)
    )


def later_copies(docs: DataFrame) -> DataFrame:
    """The ids of ``docs`` (doc_id, text) whose text a smaller id has too.

    Texts are fetched only for hashes that occur more than once.  Each different text of
    those is reduced to its smallest id before it is shuffled, so a text that a large part of
    all documents share is one row on that side.
    """
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"))
    repeated = hashed.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash")
    candidates = stored(hashed.join(repeated, "hash", "left_semi"))
    smallest = candidates.groupBy("hash", "text").agg(F.min("doc_id").alias("doc_id"))
    one, other = candidates.alias("one"), smallest.alias("other")
    same_text = (F.col("one.hash") == F.col("other.hash")) & (F.col("one.text") == F.col("other.text"))
    return one.join(other, same_text & (F.col("other.doc_id") < F.col("one.doc_id")), "left_semi").select("doc_id")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each language by the combination of filters that they fail.

    ``docs`` has doc_id, text and lang; ``labels`` has doc_id, quality and toxic.  Returns
    part, failed (bits), n, good and toxic.  A null text counts as empty, a null language as
    the empty string.  Rows with one id are one document, which fails what any of them
    fails; rows without an id are left out, and so are labels without a document.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")
    )
    none = F.lit(None).cast("string")
    judged = texts.select("doc_id", "part", text_failures(F.col("text")).alias("failed"), F.lit(0).alias("marks"))
    copies = later_copies(texts).select("doc_id", none.alias("part"), F.lit(COPY).alias("failed"), F.lit(0).alias("marks"))
    marks = F.when(F.col("quality") == 1, 1).otherwise(0) + F.when(F.col("toxic") == 1, 2).otherwise(0)
    marked = labels.select("doc_id", none.alias("part"), F.lit(0).alias("failed"), marks.alias("marks")).filter("marks > 0")
    by_document = judged.unionByName(copies).unionByName(marked).groupBy("doc_id").agg(
        F.max("part").alias("part"), F.bit_or("failed").alias("failed"), F.bit_or("marks").alias("marks")
    )
    return by_document.filter("part IS NOT NULL").groupBy("part", "failed").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("marks").bitwiseAND(1) > 0).alias("good"),
        F.count_if(F.col("marks").bitwiseAND(2) > 0).alias("toxic"),
    )


def played_in_all_orders(counts: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, from the counts of ``failure_counts``.

    Returns a row per part, filter_order and step: documents kept after the step, removed by
    it, redundant (failing its filter but gone already), unique_fails (failing its filter
    only), good_lost and toxic_lost (removed and so labelled), and shapley, the filter's
    removals added up over all orders.
    """
    orders = ["".join(order) for order in permutations(FILTERS)]
    bits = F.create_map(*[F.lit(x) for pair in FILTERS.items() for x in pair])
    failing = [F.when(F.col("failed").bitwiseAND(bit) > 0, F.instr("filter_order", letter)) for letter, bit in FILTERS.items()]
    played = (
        counts.withColumn("filter_order", F.explode(F.array(*map(F.lit, orders))))
        .withColumn("removed_at", F.coalesce(F.least(*failing), F.lit(len(FILTERS) + 1)))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
        .withColumn("filter", F.substr("filter_order", F.col("step"), F.lit(1)))
        .withColumn("bit", bits[F.col("filter")])
    )
    fails = F.col("failed").bitwiseAND(F.col("bit")) > 0
    removed = F.col("removed_at") == F.col("step")

    def total(of: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(of)).otherwise(0))

    steps = played.groupBy("part", "filter_order", "step", "filter").agg(
        total("n", F.col("removed_at") > F.col("step")).alias("kept"),
        total("n", removed).alias("removed"),
        total("n", fails & (F.col("removed_at") < F.col("step"))).alias("redundant"),
        total("n", F.col("failed") == F.col("bit")).alias("unique_fails"),
        total("good", removed).alias("good_lost"),
        total("toxic", removed).alias("toxic_lost"),
    )
    return steps.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def run_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five filters on the document table, for each language and in all 120 orders."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return played_in_all_orders(failure_counts(docs, labels))
