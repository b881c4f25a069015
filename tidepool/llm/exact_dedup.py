"""Exact duplicates: one document of each group of equal texts stays.

Documents are grouped by a 128-bit hash of their normalised text.  Only ids and
hashes are shuffled for that.  Texts are fetched for hashes that occur more than
once and compared byte by byte with the text of the group's representative, so
two different texts with one hash never count as copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.text import ascii_lower, stored


def md5_bytes(text: Column) -> Column:
    """128-bit content hash."""
    return F.unhex(F.md5(text))


def exact_duplicates(
    docs: DataFrame, keep: str = "min", content_hash: Callable[[Column], Column] = md5_bytes
) -> DataFrame:
    """Group ``docs`` (doc_id, text, ...) by equal text, ignoring the case of A-Z.

    ``keep`` says whether the smallest (``min``) or largest (``max``) id of a group
    stays.  Returns one row per input row: doc_id, keep_id, group_size, kept and
    text_sha256 of the normalised text.  A null text counts as empty, and empty
    texts are equal.  Rows that repeat an id count separately in ``group_size`` and
    share its verdict; a null id stays only where its group has no other id.  Other
    columns are ignored; an empty table gives no rows.
    """
    pick = {"min": F.min, "max": F.max}[keep]
    text = ascii_lower(F.coalesce("text", F.lit("")))
    texts = docs.select("doc_id", text.alias("text")).withColumn("hash", content_hash(F.col("text")))
    rows = stored(texts.select("doc_id", "hash", F.unhex(F.sha2("text", 256)).alias("sha256")))

    repeated = rows.groupBy("hash").agg(F.count("*").alias("n"), pick("sha256").alias("first")).filter("n > 1")
    members = stored(
        texts.join(repeated.select("hash", "first"), "hash").withColumn("sha256", F.unhex(F.sha2("text", 256)))
    )
    representatives = (
        members.filter(F.col("sha256") == F.col("first"))
        .groupBy("hash").agg(F.first("text").alias("first_text"))
    )
    collided = (
        members.join(representatives, "hash")
        .filter(F.col("text") != F.col("first_text"))
        .select("hash", "sha256", F.concat(F.lit("="), "text").alias("other_text"))
        .distinct()
    )

    keyed = rows.join(collided, ["hash", "sha256"], "left").withColumn(
        "other_text", F.coalesce("other_text", F.lit(""))
    )
    groups = keyed.groupBy("hash", "other_text").agg(
        pick("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return keyed.join(groups, ["hash", "other_text"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def without_exact_duplicates(docs: DataFrame, keep: str = "min") -> DataFrame:
    """One row of ``docs`` for each group of equal texts, with all its columns.

    Other texts under the id of a dropped copy stay.  Of rows that repeat both id and
    text, any one stays.
    """
    copies = exact_duplicates(docs, keep).filter("group_size > 1")
    verdicts = stored(
        copies.groupBy("doc_id", "text_sha256").agg(F.first("kept").alias("kept"), F.count("*").alias("n"))
        .filter("NOT kept OR n > 1")
    )
    text_sha256 = F.sha2(ascii_lower(F.coalesce("docs.text", F.lit(""))), 256)
    same = F.col("docs.doc_id").eqNullSafe(F.col("verdicts.doc_id")) & (text_sha256 == F.col("verdicts.text_sha256"))
    docs = docs.alias("docs")
    repeated = docs.join(verdicts.filter("kept").alias("verdicts"), same, "left_semi")
    once = repeated.groupBy("docs.doc_id", text_sha256).agg(F.first(F.struct("docs.*")).alias("row")).select("row.*")
    return docs.join(verdicts.alias("verdicts"), same, "left_anti").unionByName(once)


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies in the document table; the newest (largest) id of each group stays."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), keep="max")
