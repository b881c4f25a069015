"""Hand-built rows exercising the staging, mart and merge rules one case at a time.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tidepool.plans import marts, staging
from tidepool.plans.models import STAGING, TXN_MONTH, read_stg_transactions, with_txn_month
from tidepool.sources.raw import RAW_SCHEMAS
from tidepool.sources.store import TableStore

D = dt.datetime
BATCH1 = D(2024, 3, 6)
AS_OF = D(2024, 3, 10)


def _events(spark, rows):
    full = [(e, u, t, "s1", p, r, r, i, "f.parquet", Decimal(1)) for e, u, t, p, r, i in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["events"])


def _txns(spark, rows):
    full = [(t, u, Decimal(a) if a is not None else None, c, s, "purchase", None, cr, cr, i) for t, u, a, c, s, cr, i in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["transactions"])


EVENTS = [
    ("e1", "u1", " Click ", '{"page":"/home","duration_ms":1200,"referrer":"search"}', D(2024, 3, 1, 9, 30), BATCH1),
    ("e2", "u1", "VIEW", '{"duration_ms":12.5,"referrer":null}', D(2024, 3, 1, 23, 59), BATCH1),
    ("e3", "u2", None, '{"Page":"/x","duration_ms":"7"}', D(2024, 3, 2, 0, 0), BATCH1),
    ("e4", None, "view", "{}", D(2024, 3, 2, 1, 0), BATCH1),
    ("e5", "u2", "view", "{}", None, BATCH1),
    (None, "u2", "view", "{}", D(2024, 3, 2, 1, 0), BATCH1),
    ("e6", "u3", "view\t", '{"duration_ms":true,"page":5}', D(2024, 3, 2, 2, 0), BATCH1),
    ("e7", "u3", "view", '{"page":"/a"} trailing', D(2024, 3, 2, 3, 0), BATCH1),
    ("e8", "u3", "view", '{"page":"/b","duration_ms":"n/a","referrer":"ad"', D(2024, 3, 2, 4, 0), BATCH1),
]


def test_stage_events_rules(spark):
    got = {r.event_id: r for r in staging.stage_events(_events(spark, EVENTS), AS_OF).collect()}
    assert set(got) == {"e1", "e2", "e3", "e6", "e7", "e8"}
    e1, e2, e3 = got["e1"], got["e2"], got["e3"]
    assert (e1.event_type, e1.event_hour, e1.page, e1.duration_ms, e1.referrer) == ("click", 9, "/home", 1200, "search")
    assert (e2.event_type, e2.event_hour, e2.page, e2.duration_ms, e2.referrer) == ("view", 23, None, 13, None)
    assert (e3.event_type, e3.event_hour, e3.page, e3.duration_ms) == (None, 0, None, 7)
    assert got["e6"].event_type == "view\t" and got["e6"].duration_ms is None and got["e6"].page == "5"
    assert got["e7"].page is None  # trailing text after the object: not JSON
    assert got["e8"].page is None and got["e8"].referrer is None  # truncated JSON
    assert e1._transformed_at == AS_OF and e1.event_date == dt.date(2024, 3, 1)


TXNS = [
    ("t1", "u1", "100.0000", None, "completed", D(2024, 3, 1, 23, 59), BATCH1),
    ("t2", "u1", "1000.0000", "usd", "completed", D(2024, 3, 2, 0, 1), BATCH1),
    ("t3", "u2", "1000.0001", "USD", "completed", D(2024, 3, 2, 10, 0), BATCH1),
    ("t4", None, "200.0000", "USD", "completed", D(2024, 3, 2, 11, 0), BATCH1),
    ("t5", "u2", "8999.9999", "eur", "completed", D(2024, 3, 5, 8, 0), BATCH1),
    ("t6", "u3", "99.9960", "USD", "completed", D(2024, 3, 5, 9, 0), BATCH1),
    ("t7", "u4", "50.0000", "USD", " Completed ", D(2024, 3, 5, 10, 0), BATCH1),
    ("t8", "u5", "100.0000", "gbp", "completed", D(2024, 3, 5, 11, 0), BATCH1),
    ("t9", "u1", "0.0000", "USD", "completed", D(2024, 3, 5, 12, 0), BATCH1),
    ("t10", "u1", "5.0000", "USD", "completed", None, BATCH1),
]


def test_stage_transactions_rules(spark):
    got = {r.txn_id: r for r in staging.stage_transactions(_txns(spark, TXNS)).collect()}
    assert set(got) == {f"t{i}" for i in range(1, 9)}
    expect = {
        "t1": ("USD", "low", True), "t2": ("USD", "medium", True), "t3": ("USD", "high", True),
        "t4": ("USD", "medium", True), "t5": ("EUR", "high", True), "t6": ("USD", "low", True),
        "t7": ("USD", "low", False), "t8": ("GBP", "low", True),
    }
    for k, (cur, tier, done) in expect.items():
        assert (got[k].currency, got[k].amount_tier, got[k].is_completed) == (cur, tier, done), k
    assert got["t7"].status == "completed"  # shown normalised, not counted


def test_daily_revenue_fact(spark):
    fact = marts.fct_daily_revenue(staging.stage_transactions(_txns(spark, TXNS)), AS_OF)
    rows = {(r.txn_date.day, r.currency): r for r in fact.collect()}
    usd2 = rows[(2, "USD")]
    assert (usd2.txn_count, usd2.unique_customers) == (3, 2)
    assert usd2.gross_revenue == Decimal("2200.0001")
    assert usd2.avg_order_value == Decimal("733.33336667")
    assert usd2.median_order_value == pytest.approx(1000.0)
    assert usd2.p95_order_value == pytest.approx(1000.00009)
    assert (usd2.high_value_revenue, usd2.high_value_count) == (Decimal("1000.0001"), 1)
    assert usd2.cumulative_revenue == Decimal("2300.0001")
    assert usd2.revenue_growth_rate == pytest.approx(21.000001, abs=1e-6)
    assert rows[(1, "USD")].revenue_growth_rate is None
    assert rows[(5, "USD")].revenue_growth_rate == pytest.approx(-0.954547, abs=1e-6)
    assert rows[(5, "EUR")].revenue_growth_rate is None and rows[(5, "GBP")].high_value_revenue == 0
    last = fact.where("currency = 'USD'").orderBy(F.desc("txn_date")).first()
    assert last.cumulative_revenue == Decimal("2399.9961")  # the last running total is the currency total


def test_user_dimension(spark):
    users = spark.createDataFrame(
        [(u, f"{u}@example.com", None, D(2024, 1, 1), D(2024, 1, 1), BATCH1) for u in ["u1", "u2", "u3", "u4", "u5"]],
        RAW_SCHEMAS["users"],
    )
    dim = {r.user_id: r for r in marts.dim_users(users, staging.stage_transactions(_txns(spark, TXNS)), AS_OF).collect()}
    assert (dim["u1"].total_transactions, dim["u1"].lifetime_value, dim["u1"].tenure_days) == (2, Decimal("1100.00"), 1)
    assert (dim["u1"].user_tier, dim["u1"].days_since_last_txn) == ("gold", 8)
    assert (dim["u2"].lifetime_value, dim["u2"].tenure_days, dim["u2"].user_tier) == (Decimal("10000.00"), 3, "platinum")
    assert (dim["u3"].lifetime_value, dim["u3"].user_tier) == (Decimal("100.00"), "bronze")  # unrounded 99.996
    assert dim["u4"].total_transactions is None and dim["u4"].user_tier == "bronze"
    assert dim["u5"].user_tier == "silver"  # inclusive bound


def test_month_layout_round_trip(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), new=True)
    stg = staging.stage_transactions(_txns(spark, TXNS))
    store.overwrite(STAGING, "stg_transactions", with_txn_month(stg), partition_by=TXN_MONTH)
    assert store.current(STAGING, "stg_transactions").partition_values == ("2024-03-01",)
    assert sorted(read_stg_transactions(store).columns) == sorted(stg.columns)


def test_revenue_forecast_uses_days_older_than_a_quarter(spark):
    """Made-up sales: the same last 100 days after a dear or a cheap year give different forecasts."""
    from tidepool.plans.revenue import revenue_forecast

    def forecast(early: float) -> list[float]:
        start = dt.date(2024, 1, 1)
        rows = [("USD", start + dt.timedelta(d), early if d < 300 else 100.0) for d in range(400)]
        fact = spark.createDataFrame(rows, "currency string, txn_date date, gross_revenue double")
        return [r["forecast_revenue"] for r in revenue_forecast(fact).orderBy("forecast_date").collect()]

    steady, fallen = forecast(100.0), forecast(5000.0)
    assert len(steady) == 28 and all(abs(v - 100) < 1e-6 for v in steady)
    assert abs(fallen[0] - steady[0]) > 1


def test_average_order_value_is_rounded_once(spark):
    """149.9999 over 30000 sales is 0.00499..., which rounding in two steps would turn into 0.01."""
    from decimal import Decimal

    from tidepool.plans.marts import mean_cents

    rows = [("149.9999", 30000), ("150.0000", 30000), ("10.0000", 3), ("99999999999999.9999", 1), (None, None)]
    sums = spark.createDataFrame([(t and Decimal(t), n) for t, n in rows], "total decimal(28,4), n bigint")
    got = [r[0] for r in sums.select(mean_cents("total", "n")).collect()]
    assert got == [Decimal("0.00"), Decimal("0.01"), Decimal("3.33"), Decimal("100000000000000.00"), None]
