"""Users' profiles over time, and accounts tied together by the email addresses they have shared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions import lower_trim
from tidepool.operators.components import connected_components
from tidepool.operators.dedup import latest_per_key
from tidepool.session import configure
from tidepool.sources.raw import read_raw


def user_profile_history(raw_users: DataFrame) -> DataFrame:
    """Every version of a user's email and properties, with the time span it held.

    One row counts per user and dump.  A version starts where either value differs from the
    dump before, so a value that returns later is a new version.  Spans follow one another
    without gaps; the last one is open.
    """
    rows = raw_users.select("user_id", "_ingested_at", "updated_at", "email", "properties")
    dumps = latest_per_key(rows, ["user_id", "_ingested_at"], ["updated_at", "email", "properties"])
    in_time = Window.partitionBy("user_id").orderBy("_ingested_at")
    profile = F.struct("email", "properties")
    starts = dumps.withColumn("before", F.lag(profile).over(in_time)).filter(
        F.col("before").isNull() | ~F.col("before.email").eqNullSafe(F.col("email"))
        | ~F.col("before.properties").eqNullSafe(F.col("properties"))
    )
    until = F.lead("_ingested_at").over(in_time)
    return starts.select(
        "user_id", F.row_number().over(in_time).cast("bigint").alias("version"), "email", "properties",
        F.col("_ingested_at").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"),
    )


def linked_accounts(raw_users: DataFrame) -> DataFrame:
    """Groups of two or more users tied together, directly or through others, by a shared email.

    Emails are compared without regard to case and outer spaces; null and empty ones tie
    nobody.  The users of one email are each linked with the smallest of them, so an address
    that many share gives as many links as it has users and not all pairs.
    """
    emails = raw_users.select("user_id", lower_trim("email").alias("email")).filter("email <> ''").distinct()
    smallest = emails.groupBy("email").agg(F.min("user_id").alias("a"), F.count("*").alias("users")).filter("users > 1")
    links = emails.join(smallest, "email").filter("user_id <> a").select("a", F.col("user_id").alias("b"))
    groups = connected_components(links)
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component").select(F.col("id").alias("user_id"), F.col("component").alias("group_id"), "group_size")


def run_user_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return user_profile_history(read_raw(spark, tables_dir, "users"))


def run_linked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return linked_accounts(read_raw(spark, tables_dir, "users"))


USER_PROFILE_HISTORY_SQL = """
WITH dumps AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, _ingested_at ORDER BY updated_at DESC NULLS LAST,
                                                email DESC NULLS LAST, properties DESC NULLS LAST) AS k FROM raw_users)
    WHERE k = 1
), starts AS (
    SELECT *, row_number() OVER w AS position, lag(email) OVER w AS old_email, lag(properties) OVER w AS old_properties
    FROM dumps WINDOW w AS (PARTITION BY user_id ORDER BY _ingested_at)
)
SELECT user_id, row_number() OVER w AS version, email, properties, _ingested_at AS valid_from,
       lead(_ingested_at) OVER w AS valid_to, lead(_ingested_at) OVER w IS NULL AS is_current
FROM starts WHERE position = 1 OR email IS DISTINCT FROM old_email OR properties IS DISTINCT FROM old_properties
WINDOW w AS (PARTITION BY user_id ORDER BY _ingested_at)
"""

LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE emails AS (
    SELECT DISTINCT user_id, lower(trim(email, ' ')) AS email FROM raw_users WHERE trim(email, ' ') <> ''
), links AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM emails a JOIN emails b USING (email)),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT a AS user_id, min(b) AS group_id, count(*) AS group_size FROM reached GROUP BY 1 HAVING count(*) > 1
"""
