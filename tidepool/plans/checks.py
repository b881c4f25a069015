"""Data tests run after the models are written: not-null, unique and accepted values.

Each table is checked with one aggregation for its column checks plus one
grouped count per uniqueness check; only the failure counts reach the driver.
A run fails when any check has failures.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.rules import AMOUNT_TIERS, BASE_USER_TIER, LOW_TIER, USER_TIERS

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("failures", T.LongType()),
    ]
)


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    kind: str  # not_null | unique | accepted
    columns: tuple[str, ...] = ()
    values: tuple[str, ...] = ()


AMOUNT_TIER_VALUES = tuple(name for name, _ in AMOUNT_TIERS) + (LOW_TIER,)
USER_TIER_VALUES = tuple(name for name, _ in USER_TIERS) + (BASE_USER_TIER,)

STAGING_CHECKS = (
    Check("stg_events", "event_id", "not_null"),
    Check("stg_events", "event_id", "unique", ("event_id",)),
    Check("stg_events", "user_id", "not_null"),
    Check("stg_events", "received_at", "not_null"),
    Check("stg_transactions", "txn_id", "not_null"),
    Check("stg_transactions", "txn_id", "unique", ("txn_id",)),
    Check("stg_transactions", "created_at", "not_null"),
    Check("stg_transactions", "amount_tier", "accepted", values=AMOUNT_TIER_VALUES),
)
MART_CHECKS = (
    Check("fct_daily_revenue", "txn_date_currency", "unique", ("txn_date", "currency")),
    Check("dim_users", "user_id", "not_null"),
    Check("dim_users", "user_tier", "accepted", values=USER_TIER_VALUES),
)
ALL_CHECKS = STAGING_CHECKS + MART_CHECKS


class DataTestFailure(RuntimeError):
    """Raised when a data test finds failing rows."""


def count_failures(tables: dict[str, DataFrame], checks=ALL_CHECKS) -> list[tuple[str, str, str, int]]:
    """Failure count of every check over the given tables."""
    results: dict[Check, int] = {}
    for name, df in tables.items():
        mine = [c for c in checks if c.table == name]
        column_checks = [c for c in mine if c.kind != "unique"]
        if column_checks:
            exprs = []
            for c in column_checks:
                col = F.col(c.column)
                if c.kind == "not_null":
                    exprs.append(F.count_if(col.isNull()))
                else:
                    exprs.append(F.count_if(col.isNotNull() & ~col.isin(*c.values)))
            row = df.agg(*exprs).first()
            results.update({c: int(v or 0) for c, v in zip(column_checks, row)})
        for c in (c for c in mine if c.kind == "unique"):
            dupes = df.groupBy(*c.columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            results[c] = int(dupes.agg(F.sum("n")).first()[0] or 0)
    return [(c.table, c.column, c.kind, results[c]) for c in checks if c in results]


def run_data_tests(
    spark: SparkSession, tables: dict[str, DataFrame], checks=ALL_CHECKS, fail: bool = True
) -> DataFrame:
    """Count failures of ``checks``; raise :class:`DataTestFailure` if any fails and ``fail``."""
    rows = count_failures(tables, checks)
    bad = [r for r in rows if r[3] > 0]
    if fail and bad:
        raise DataTestFailure("data tests failed: " + ", ".join(f"{t}.{c} {k}={n}" for t, c, k, n in bad))
    return spark.createDataFrame(rows, CHECK_SCHEMA)
