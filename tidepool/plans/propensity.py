"""Score users by how likely they are to buy in the next four weeks.

The model learns from the past: at earlier moments, what was known then about each user is
set against what the user bought in the four weeks that followed.  "Known" goes by load
time, so rows that were loaded later never shape a score, whatever time they speak of.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import calendar_days
from tidepool.plans.marts import completed
from tidepool.plans.staging import stage_events, stage_transactions
from tidepool.session import as_timestamp, configure
from tidepool.sources.raw import read_raw

SCORED_AT = dt.datetime(2025, 3, 1)
HORIZON = dt.timedelta(days=28)
#: How many earlier moments, a horizon apart, the model learns from.
LESSONS = 2
SALES_INTENT = ("add_to_cart", "checkout", "purchase")
REGULARISATION = 0.001
DIGITS = 6

COUNTS = ("events", "recent_events", "intents", "purchases", "recent_purchases", "spent")
DAYS = ("days_since_event", "days_since_purchase", "days_since_signup")


def moment(at: dt.datetime) -> Column:
    return F.lit(at).cast("timestamp_ntz")


def known_before(raw: DataFrame, at: dt.datetime) -> DataFrame:
    return raw.filter(F.col("_ingested_at") < moment(at))


def buyers(stg_transactions: DataFrame, since: dt.datetime) -> DataFrame:
    """Users with a completed purchase created within the horizon from ``since`` on."""
    inside = (F.col("created_at") >= moment(since)) & (F.col("created_at") < moment(since + HORIZON))
    return completed(stg_transactions).filter(inside & F.col("user_id").isNotNull()).select("user_id").distinct()


def features(raw: dict[str, DataFrame], at: dt.datetime) -> DataFrame:
    """What was known at ``at`` about each user known by then, as one row of numbers per user."""
    recent = moment(at - HORIZON)
    events = stage_events(known_before(raw["events"], at), at, with_properties=False).groupBy("user_id").agg(
        F.count("*").alias("events"), F.count_if(F.col("received_at") >= recent).alias("recent_events"),
        F.count_if(F.col("event_type").isin(*SALES_INTENT)).alias("intents"), F.max("received_at").alias("last_event"),
    )
    purchases = completed(stage_transactions(known_before(raw["transactions"], at))).groupBy("user_id").agg(
        F.count("*").alias("purchases"), F.count_if(F.col("created_at") >= recent).alias("recent_purchases"),
        F.sum("amount").cast("double").alias("spent"), F.max("created_at").alias("last_purchase"),
    )
    users = known_before(raw["users"], at).groupBy("user_id").agg(F.min("created_at").alias("signup"))

    def fading(since: str) -> Column:
        """1 for today, falling towards 0 with the days since; 0 if it never happened."""
        days = F.greatest(calendar_days(since, moment(at)), F.lit(0))
        return F.coalesce(1 / (1 + days / 28), F.lit(0.0))

    return users.join(events, "user_id", "left").join(purchases, "user_id", "left").select(
        "user_id", *[F.log1p(F.coalesce(F.col(name).cast("double"), F.lit(0.0))).alias(name) for name in COUNTS],
        fading("last_event").alias(DAYS[0]), fading("last_purchase").alias(DAYS[1]), fading("signup").alias(DAYS[2]),
    )


def purchase_propensity(raw: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """Every user known at ``as_of`` with a score from 0 to 1 and whether they then bought.

    ``raw`` holds the raw events, transactions and users.  Without any user to learn from all
    scores are 0.  Scores are rounded, as sums in another order differ in their last digits.
    """
    vector = VectorAssembler(inputCols=[*COUNTS, *DAYS], outputCol="features")
    past = stage_transactions(known_before(raw["transactions"], as_of))
    lessons = None
    for number in range(1, LESSONS + 1):
        at = as_of - number * HORIZON
        bought = buyers(past, at).withColumn("label", F.lit(1.0))
        lesson = features(raw, at).join(bought, "user_id", "left").fillna(0.0, ["label"])
        lessons = lesson if lessons is None else lessons.unionByName(lesson)
    lessons = vector.transform(lessons).select("features", "label").checkpoint()
    now = vector.transform(features(raw, as_of))
    if lessons.isEmpty():
        scored = now.select("user_id", F.lit(0.0).alias("score"))
    else:
        model = LogisticRegression(regParam=REGULARISATION).fit(lessons)
        scored = model.transform(now).select("user_id", F.round(vector_to_array("probability")[1], DIGITS).alias("score"))
    then = buyers(stage_transactions(raw["transactions"]), as_of).withColumn("bought", F.lit(True))
    return scored.join(then, "user_id", "left").fillna(False, ["bought"])


def run_purchase_propensity(spark: SparkSession, tables_dir: str, as_of: dt.datetime = SCORED_AT) -> DataFrame:
    configure(spark)
    raw = {table: read_raw(spark, tables_dir, table) for table in ("events", "transactions", "users")}
    return purchase_propensity(raw, as_timestamp(as_of))
