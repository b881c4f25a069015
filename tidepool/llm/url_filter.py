"""Judge URLs by listed rules, and by a model of their wording where no rule fits.

The model is a set of gradient-boosted trees over lexical features of the URL: its
length, depth, share of digits, character entropy, parameters, and how often labelled
URLs with the same suffix were blocked.  It is trained from labelled URLs.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.text import stored

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
MAX_TRAINING_URLS = 20_000
MAX_BROADCAST_SUFFIXES = 100_000
LEXICAL = ("url_length", "host_length", "path_length", "depth", "host_labels", "digit_share", "entropy", "parameters")
SUFFIXES = ("last_label", "last_two_labels", "folder")


def with_parts(urls: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` to ``urls`` (url, ...).

    The host lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z
    lower-cased; the path goes on to ``?`` or ``#``.  Both are empty for a null url or
    one without ``://``.
    """
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return urls.withColumn("host", host).withColumn("path", F.regexp_extract(url, pattern, 2))


def matching_rule(rules: Mapping[str, str]) -> Column:
    """The longest of ``rules`` (host suffix and path prefix, like ``example.net/en/``) that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, _, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")
        found = F.when(fits, rule).otherwise(found)
    return found


def with_features(urls: DataFrame) -> DataFrame:
    """Add the lexical features and the suffixes of ``urls`` (url, host, path, ...)."""
    url = F.coalesce("url", F.lit(""))
    length = F.char_length(url)

    def occurrences(character: Column) -> Column:
        return (length - F.char_length(F.replace(url, character, F.lit("")))) / length

    characters = F.array_distinct(F.split(url, ""))
    entropy = F.aggregate(
        F.filter(characters, lambda c: c != ""), F.lit(0.0),
        lambda total, c: total - occurrences(c) * F.log2(occurrences(c)),
    )
    digits = length - F.char_length(F.translate(url, string.digits, ""))
    return urls.select(
        "*",
        length.alias("url_length"),
        F.char_length("host").alias("host_length"),
        F.char_length("path").alias("path_length"),
        F.regexp_count("path", F.lit("/[^/]")).alias("depth"),
        F.size(F.split("host", r"\.")).alias("host_labels"),
        F.when(length > 0, digits / length).otherwise(0.0).alias("digit_share"),
        entropy.alias("entropy"),
        F.regexp_count(url, F.lit(r"[?&][^&#]")).alias("parameters"),
        F.substring_index("host", ".", -1).alias("last_label"),
        F.substring_index("host", ".", -2).alias("last_two_labels"),
        F.concat_ws("/", F.substring_index("host", ".", -1), F.split_part("path", F.lit("/"), F.lit(2))).alias("folder"),
    )


class UrlModel:
    """Trees over lexical features, with the suffix statistics they were trained on."""

    def __init__(self, trees: GBTClassificationModel, statistics: dict[str, DataFrame], usual: float):
        self.trees, self.statistics, self.usual = trees, statistics, usual

    def with_verdict(self, urls: DataFrame) -> DataFrame:
        """Add ``predicted`` (allow or block) to ``urls`` (url, host, path, ...)."""
        judged = self.trees.transform(_assembled(with_features(urls), self.statistics, self.usual))
        verdict = F.when(F.col("prediction") > 0.5, "block").otherwise("allow")
        return judged.select(*urls.columns, verdict.alias("predicted"))


def _assembled(urls: DataFrame, statistics: dict[str, DataFrame], usual: float) -> DataFrame:
    """``urls`` with all features in one vector."""
    for suffix, table in statistics.items():
        urls = urls.join(table, suffix, "left").fillna({f"{suffix}_blocked": usual})
    return VectorAssembler(
        inputCols=[*LEXICAL, *(f"{s}_blocked" for s in SUFFIXES)], outputCol="features"
    ).transform(urls)


def train(labelled: DataFrame, max_urls: int = MAX_TRAINING_URLS) -> UrlModel | None:
    """Fit a model to ``labelled`` (url, host, path, blocked).

    One half of a sample of about ``max_urls`` rows, chosen by a hash of the URL, trains the
    trees.  All other rows give the suffix statistics, so that no URL is seen with its own
    label among them.  Returns None where there is nothing to learn from.
    """
    total = labelled.count()
    draw = F.pmod(F.xxhash64("url"), F.lit(1_000_000))
    trains = (draw < 1_000_000 * min(1.0, max_urls / max(1, total))) & (draw % 2 == 1)
    known = labelled.withColumn("label", F.col("blocked").cast("double"))
    counted, fitted = with_features(known.filter(~trains)), stored(with_features(known.filter(trains)))
    usual = counted.agg(F.avg("label")).first()[0]
    if usual is None or fitted.isEmpty():
        return None
    statistics = {}
    for suffix in SUFFIXES:
        share = (F.sum("label") + usual) / (F.count("*") + 1)
        table = stored(counted.groupBy(suffix).agg(share.alias(f"{suffix}_blocked")))
        statistics[suffix] = F.broadcast(table) if table.count() <= MAX_BROADCAST_SUFFIXES else table
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=1).fit(
        stored(_assembled(fitted, statistics, usual).select("features", "label"))
    )
    return UrlModel(trees, statistics, usual)


def judge_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, max_training_urls: int = MAX_TRAINING_URLS) -> DataFrame:
    """``pages`` (page_id, url, ...) as page_id, host, path, rule and verdict.

    URLs that a rule fits get its verdict and are the labelled ones; the model learned
    from them judges the rest.  Where no rule fits any URL, nothing is known against
    the others and they are allowed.  A null url has an empty host and path.
    """
    parts = with_parts(pages.select("page_id", "url")).withColumn("rule", matching_rule(rules))
    listed = F.create_map(*[F.lit(x) for item in rules.items() for x in item])[F.col("rule")]
    parts = stored(parts.withColumn("listed", listed))
    labelled = parts.filter("rule IS NOT NULL").select("url", "host", "path", (F.col("listed") == "block").alias("blocked"))
    model = train(labelled, max_training_urls)
    judged = model.with_verdict(parts) if model else parts.withColumn("predicted", F.lit("allow"))
    return judged.select("page_id", "host", "path", "rule", F.coalesce("listed", "predicted").alias("verdict"))


def run_url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every crawled page's url."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
