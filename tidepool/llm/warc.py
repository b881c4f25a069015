"""WARC records in a content-addressed archive.

The archive is two Parquet tables in one folder.  ``payloads`` holds the bytes of
each distinct payload once, under their SHA-256 digest.  ``headers`` holds the exact
header of every record, with the digest of its payload.  Joining them gives the
original records back, byte for byte; the digest is recomputed on the way out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.text import stored
from tidepool.session import work_root

MIN_SHARED_BYTES = 100
#: What the WARC standard calls a revisit whose payload equals that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def with_headers(pages: DataFrame, archived_at: dt.datetime, min_shared_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """One WARC header per row of ``pages`` (page_id, url, digest, payload_bytes).

    Of the records with equal payloads of at least ``min_shared_bytes`` bytes, the one
    with the smallest page_id is a ``response`` and the others are ``revisit`` records
    that refer to it; shorter payloads are always a ``response``.
    """
    firsts = pages.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    revisit = (F.col("payload_bytes") >= min_shared_bytes) & (F.col("page_id") != F.col("first_id"))
    clean_url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.format_string("WARC-Record-ID: <urn:page:%d>", "page_id"),
        F.lit(f"WARC-Date: {archived_at:%Y-%m-%dT%H:%M:%SZ}"),
        F.concat(F.lit("WARC-Target-URI: "), clean_url),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.lower(F.hex("digest"))),
        F.when(revisit, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.when(revisit, F.format_string("WARC-Refers-To: <urn:page:%d>", "first_id")),
        F.concat(F.lit("Content-Length: "), F.col("payload_bytes").cast("string")),
    ]
    header = F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))
    return pages.join(firsts, "digest").select(
        "page_id", "digest", header.alias("header"), (F.col("page_id") == F.col("first_id")).alias("holds_payload")
    )


def write_archive(
    pages: DataFrame, folder: str, min_shared_bytes: int = MIN_SHARED_BYTES, archived_at: dt.datetime | None = None
) -> None:
    """Archive ``pages`` (page_id, url, html) under the new folder ``folder``.

    The payload is the html in UTF-8, a null html an empty payload and a null url an
    empty target.  page_id must be unique and not null.  Other columns are ignored.
    Pages carry no time of their own, so all records are dated ``archived_at`` (UTC), now
    where it isn't given.
    """
    archived_at = archived_at or dt.datetime.now(dt.timezone.utc)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    content = pages.select("page_id", "url", payload.alias("payload"))
    digests = content.select(
        "page_id", "url", F.unhex(F.sha2("payload", 256)).alias("digest"),
        F.length("payload").cast("long").alias("payload_bytes"),
    )
    headers = stored(with_headers(digests, archived_at, min_shared_bytes))
    headers.select("page_id", "digest", "header").write.parquet(f"{folder}/headers")
    holders = headers.filter("holds_payload").select("page_id", "digest")
    content.select("page_id", "payload").join(holders, "page_id").select("digest", "payload").write.option(
        "compression", "zstd"
    ).parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archived records: ``header`` text, ``payload`` bytes and their recomputed ``digest``.

    A header whose payload is missing, or whose payload no longer has its digest, fails the read.
    """
    payloads = spark.read.parquet(f"{folder}/payloads").withColumn(
        "found", F.unhex(F.sha2("payload", 256))
    )
    records = spark.read.parquet(f"{folder}/headers").join(payloads, "digest", "left")
    damaged = F.concat(F.lit("archive payload missing or damaged: "), F.hex("digest"))
    digest = F.when(F.col("digest") == F.col("found"), F.col("digest")).otherwise(
        F.raise_error(damaged).cast("binary")
    )
    return records.select("header", "payload", digest.alias("digest"))


def record_bytes(records: DataFrame) -> DataFrame:
    """``record``: each archived record as it stands in a WARC file."""
    return records.select(
        F.concat(F.encode("header", "UTF-8"), "payload", F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record")
    )


def parsed(records: DataFrame) -> DataFrame:
    """The fields of each archived record, read from its header and payload.

    Only a line feed ends a header line (``d``), as a url may hold other line separators.
    """

    def page_in(field: str):
        found = F.regexp_extract("header", rf"(?md)^{field}: <urn:page:(-?\d+)>\r?$", 1)
        return F.when(found != "", found.cast("long"))

    return records.select(
        page_in("WARC-Record-ID").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.lower(F.hex("digest")).alias("payload_digest"),
        F.regexp_extract("header", r"(?md)^WARC-Type: (\w+)\r?$", 1).alias("record_type"),
        page_in("WARC-Refers-To").alias("refers_to"),
    )


def run_warc_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every crawled page, then read the records back from the archive."""
    folder = work_root(spark, "warc")
    write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return parsed(read_archive(spark, folder))
