"""Laws of the customer reports on made-up rows: hot accounts, ties, chains and later data."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidepool.plans.accounts import linked_accounts, user_profile_history
from tidepool.plans.attribution import revenue_by_last_referrer
from tidepool.plans.propensity import SCORED_AT, purchase_propensity
from tidepool.plans.revenue import currency_normalised_revenue
from tidepool.sources.raw import read_raw

DAY = dt.datetime(2025, 1, 1)
SALE = "user_id string, created_at timestamp_ntz, txn_date date, currency string, amount decimal(18,4), is_completed boolean"


def test_last_referrer_of_a_busy_account(spark):
    """One account has nearly all events; each sale finds the latest referrer, however long before."""
    events = [("busy", DAY + dt.timedelta(minutes=7 * i), f"r{i:05d}") for i in range(6000)]
    events += [("busy", DAY, "a tie"), ("rare", DAY, "old"), ("rare", DAY + dt.timedelta(days=40), None), ("late", DAY + dt.timedelta(days=9), "after")]
    minutes = [0, 6, 7, 90, 1441, 50_000]
    sales = [("busy", DAY + dt.timedelta(minutes=m)) for m in minutes]
    sales += [("rare", DAY + dt.timedelta(days=50)), ("late", DAY), (None, DAY), ("nobody", DAY)]
    stg = spark.createDataFrame([(u, t, t.date(), "USD", Decimal(1), True) for u, t in sales], SALE)
    seen = spark.createDataFrame(events, "user_id string, received_at timestamp_ntz, referrer string")
    got = {}
    for row in revenue_by_last_referrer(seen, stg).collect():
        got[row.referrer] = got.get(row.referrer, 0) + row.txn_count
    want = {"old": 1, None: 3, "a tie": 2}
    for m in minutes[2:]:
        want[f"r{min(m // 7, 5999):05d}"] = 1
    assert got == want


def test_profile_that_returns_is_a_new_version(spark):
    rows = [
        ("u", "a", None, DAY), ("u", "a", None, DAY), ("u", "a", None, DAY + dt.timedelta(1)), ("u", "b", None, DAY + dt.timedelta(2)),
        ("u", "a", None, DAY + dt.timedelta(3)), ("u", None, None, DAY + dt.timedelta(4)), ("u", None, "{}", DAY + dt.timedelta(5)),
    ]
    users = spark.createDataFrame(rows, "user_id string, email string, properties string, _ingested_at timestamp_ntz")
    users = users.withColumn("updated_at", F.lit(None).cast("timestamp_ntz"))
    got = [(r.version, r.email, r.valid_from, r.valid_to, r.is_current) for r in user_profile_history(users).orderBy("version").collect()]
    days = [DAY + dt.timedelta(n) for n in (0, 2, 3, 4, 5)]
    assert got == [
        (n + 1, email, days[n], days[n + 1] if n < 4 else None, n == 4) for n, email in enumerate(["a", "b", "a", None, None])
    ]


def test_long_chains_and_shared_addresses(spark):
    chain = [(f"c{i:03d}", f"mail{i + k}@x") for i in range(60) for k in (0, 1)]
    hub = [(f"h{i:04d}", " Shared@X " if i % 2 else "shared@x") for i in range(3000)]
    alone = [("z1", None), ("z2", None), ("z3", "  "), ("z4", ""), ("z5", "own@x"), ("z5", "own@x"), ("z6", "\tshared@x")]
    got = linked_accounts(spark.createDataFrame(chain + hub + alone, "user_id string, email string")).collect()
    assert {tuple(r) for r in got} == {(u, "c000", 60) for u, _ in chain} | {(u, "h0000", 3000) for u, _ in hub}
    assert len(got) == 3060


def test_conversion_rounds_once_and_counts_sales_without_a_rate(spark):
    amounts = [("EUR", "0.0001")] * 3 + [("EUR", "12345678901234.0001"), ("USD", "2.5"), ("JPY", "9"), (" EUR", "1")]
    stg = spark.createDataFrame([("u", DAY, DAY.date(), c, Decimal(a), True) for c, a in amounts], SALE)
    rates = [
        (dt.date(2024, 12, 1), "eur", "1.23456789", DAY), (dt.date(2024, 12, 1), "EUR", "1.1", DAY - dt.timedelta(1)),
        (dt.date(2025, 1, 1), "EUR", "0", DAY), (dt.date(2025, 1, 2), "JPY", "0.01", DAY), (dt.date(2024, 1, 1), "USD", "7", DAY),
    ]
    table = spark.createDataFrame([(d, c, Decimal(r), t) for d, c, r, t in rates], "date date, currency string, rate_to_usd decimal(18,8), _ingested_at timestamp_ntz")
    row = currency_normalised_revenue(stg, table.union(table)).first()
    exact = (3 * Decimal("0.0001") + Decimal("12345678901234.0001")) * Decimal("1.23456789") + Decimal("2.5")
    assert (row.txn_count, row.unconverted_txns) == (7, 2)
    assert row.revenue_usd == exact.quantize(Decimal("0.0001"), "ROUND_HALF_UP")


def test_propensity_ranks_regular_buyers_first(spark):
    """Every third user buys every twelve days; the others looked around once."""
    start = SCORED_AT - dt.timedelta(days=120)
    users, events, sales = [], [], []
    for i in range(300):
        user, signup = f"u{i:03d}", start + dt.timedelta(hours=i)
        users.append((user, signup, signup))
        events.append((f"e{i}", user, "page_view", signup, signup))
        for n in range(12 if i % 3 == 0 else 0):
            at = signup + dt.timedelta(days=12 * n)
            events.append((f"e{i}-{n}", user, "checkout", at, at))
            sales.append((f"t{i}-{n}", user, Decimal(20), "completed", at, at))
    times = "created_at timestamp_ntz, _ingested_at timestamp_ntz"
    raw = {
        "users": spark.createDataFrame(users, f"user_id string, {times}"),
        "events": spark.createDataFrame(events, "event_id string, user_id string, event_type string, received_at timestamp_ntz, _ingested_at timestamp_ntz")
        .withColumn("session_id", F.lit("s")),
        "transactions": spark.createDataFrame(sales, f"txn_id string, user_id string, amount decimal(18,4), status string, {times}")
        .selectExpr("*", "'USD' AS currency", "'purchase' AS type", "created_at AS updated_at"),
    }
    scored = {r.user_id: (r.score, r.bought) for r in purchase_propensity(raw, SCORED_AT).collect()}
    assert len(scored) == 300
    regular = [score for i, (score, _) in enumerate(map(scored.get, sorted(scored))) if i % 3 == 0]
    others = [score for i, (score, _) in enumerate(map(scored.get, sorted(scored))) if i % 3]
    assert min(regular) > max(others) and min(regular) > 0.5 > max(others)
    assert {bought for user, (_, bought) in scored.items() if int(user[1:]) % 3 == 0} == {True}


def test_later_rows_change_no_propensity(spark, data_root):
    raw = {t: read_raw(spark, str(data_root / "sf0.01"), t) for t in ("events", "transactions", "users")}
    scored = purchase_propensity(raw, SCORED_AT).toPandas().set_index("user_id").sort_index()
    assert scored.index.is_unique and scored.score.between(0, 1).all() and scored.score.nunique() > 10 and scored.bought.any()
    before = F.col("_ingested_at") < F.lit(SCORED_AT).cast("timestamp_ntz")
    again = purchase_propensity({t: rows.filter(before) for t, rows in raw.items()}, SCORED_AT).toPandas()
    assert (again.set_index("user_id").sort_index().score == scored.score).all() and not again.bought.any()


def test_propensity_without_a_past(spark, data_root):
    raw = {t: read_raw(spark, str(data_root / "sf0.001"), t) for t in ("events", "transactions", "users")}
    early = purchase_propensity(raw, raw["users"].agg(F.min("_ingested_at")).first()[0] + dt.timedelta(1))
    assert early.count() > 0 and early.filter("score <> 0").count() == 0
