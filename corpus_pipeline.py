"""Prepare a document table for language-model training, stage by stage.

Each stage takes the documents that its predecessor kept and returns the documents that
stay, with the columns of the input; the last one returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.bpe import default_vocabulary, encode_documents
from tidepool.llm.exact_dedup import without_exact_duplicates
from tidepool.llm.jaccard_join import Alike, without_near_copies
from tidepool.llm.language import in_known_language, learn_languages
from tidepool.llm.mixing import mixed_documents
from tidepool.session import work_root

LEAST_LANGUAGE_SCORE = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or whose letters fit none of the languages.

    Where ``docs`` has no labelled text to learn a language from, all with letters stay.
    """
    languages = learn_languages(docs)
    if not languages.slots.any():
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return in_known_language(docs, languages, LEAST_LANGUAGE_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest id of each group of equal texts."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest id of each group linked by 80 % of its five-word sequences."""
    return without_near_copies(docs, Alike(words=5, percent=80))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources stand in their target proportions."""
    return mixed_documents(docs, SOURCE_WEIGHTS, MIX_SHARE)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_documents(docs, default_vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_to_weights),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the document table; each one's result is stored before the next starts."""
    folder = work_root(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
