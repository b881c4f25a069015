"""Approximate reports stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidepool.operators.approx import heavy_hitters
from tidepool.plans import events, marts, models, sketches


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


def test_distinct_users_within_bounds(spark, tables):
    staged = models.staged_events(spark, tables)
    approx = sketches.approx_daily_active_users(staged)
    exact = events.daily_active_users(staged).select("event_date", "active_users", F.col("events").alias("n"))
    for r in approx.join(exact, "event_date").collect():
        assert r.events == r.n
        if r.active_users < 100:
            assert r.approx_active_users == r.active_users
        else:
            assert abs(r.approx_active_users - r.active_users) <= 0.05 * r.active_users


def test_distinct_customers_within_bounds(spark, tables):
    stg = models.staged_transactions(spark, tables)
    approx = sketches.approx_unique_customers_daily(stg)
    exact = marts.daily_measures(marts.completed(stg)).select("txn_date", "currency", "unique_customers")
    rows = approx.join(exact, ["txn_date", "currency"]).collect()
    assert rows
    for r in rows:
        if r.unique_customers < 100:
            assert r.approx_customers == r.unique_customers
        else:
            assert abs(r.approx_customers - r.unique_customers) <= 0.05 * r.unique_customers


def test_quantiles_are_group_values_near_target_rank(spark, tables):
    stg = models.staged_transactions(spark, tables)
    approx = {(r.txn_date, r.currency): r for r in sketches.approx_order_value_quantiles(stg).collect()}
    amounts = (
        marts.completed(stg).groupBy("txn_date", "currency")
        .agg(F.sort_array(F.collect_list(F.col("amount").cast("double"))).alias("v"))
        .collect()
    )
    for g in amounts:
        r = approx[(g.txn_date, g.currency)]
        values, n = g.v, len(g.v)
        assert r.txn_count == n
        for p, est in ((0.5, r.approx_median), (0.95, r.approx_p95)):
            positions = [i + 1 for i, x in enumerate(values) if x == est]
            assert positions, (g.txn_date, g.currency, est)
            target, slack = p * (n - 1) + 1, math.ceil(0.01 * n)
            assert min(abs(pos - target) for pos in positions) <= slack


def test_top_pages_within_bounds(spark, tables):
    staged = models.staged_events(spark, tables)
    views = events.page_views(staged)
    truth = {r.page: r.n for r in views.groupBy("page").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_total = sum(truth.values())
    got = {r.page: r.est_views for r in sketches.approx_top_pages(staged).collect()}
    assert len(got) <= 100
    ranked = sorted(truth.values(), reverse=True)
    v100 = ranked[99] if len(ranked) >= 100 else 0
    for page, est in got.items():
        assert abs(est - truth[page]) <= 0.001 * n_total
        assert truth[page] >= v100 - 0.002 * n_total
    for page, n in truth.items():
        if n >= 0.01 * n_total:
            assert page in got


def test_heavy_hitters_bound_on_skewed_items(spark):
    # Made-up items: one very hot key, a few warm ones and a long tail of singletons.
    rows = [("hot",)] * 3000 + [(f"warm{i}",) for i in range(20) for _ in range(50)] + [(f"t{i}",) for i in range(5000)]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["item"])).repartition(7)
    n = len(rows)
    got = {r.item: r.est for r in heavy_hitters(df, "item", capacity=100).collect()}
    assert n / 101 >= 3000 - got["hot"] >= 0
    for i in range(20):
        est = got.get(f"warm{i}", 0)
        assert 0 <= 50 - est <= n / 101
