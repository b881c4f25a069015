"""Column expressions: JSON validity and extraction, text rules, calendar helpers, global rank."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidepool.functions import calendar_days, is_json_text, json_number, json_text, json_value, lower_trim, week_start
from tidepool.functions.time import months_between_starts, whole_seconds
from tidepool.operators.ranking import with_rank

JSON_CASES = [
    ('{"a":1}', True),
    ('  {"a":1}\n', True),
    ("[1,2]", True),
    ('"text"', True),
    ("12.5", True),
    ("null", True),
    ('{"a":1,"a":2}', True),
    ('{"a":1} x', False),
    ('{"a":1} {"b":2}', False),
    ("[1] [2]", False),
    ('{"page":"/x"} junk}', False),
    ('1,"x"', False),
    ('{"a":1', False),
    ("", False),
    ("nope", False),
]


@pytest.mark.parametrize("text,ok", JSON_CASES)
def test_is_json_text(spark, text, ok):
    assert spark.createDataFrame([(text,)], "t string").select(is_json_text("t")).first()[0] is ok


def test_json_fields(spark):
    rows = [
        ('{"page":"/a","duration_ms":12.5}',),
        ('{"Page":"/b","duration_ms":"-2.5"}',),
        ('{"page":null,"duration_ms":true}',),
        ('{"page":{"x":1},"duration_ms":"n/a"}',),
        (None,),
    ]
    df = spark.createDataFrame(rows, "p string").withColumn("v", json_value("p"))
    got = df.select(json_text(F.col("v"), "$.page").alias("page"), json_number(F.col("v"), "$.duration_ms").alias("d")).collect()
    assert [(r.page, None if r.d is None else int(r.d)) for r in got] == [
        ("/a", 13), (None, -3), (None, None), ('{"x":1}', None), (None, None),
    ]


def test_text_and_calendar_rules(spark):
    df = spark.createDataFrame(
        [(" Click\t ", dt.datetime(2024, 3, 1, 23, 59), dt.datetime(2024, 3, 2, 0, 1))], "s string, a timestamp_ntz, b timestamp_ntz"
    )
    r = df.select(
        lower_trim("s").alias("s"), calendar_days("a", "b").alias("days"), whole_seconds("a", "b").alias("secs"),
        whole_seconds("b", "a").alias("neg"), week_start(F.lit(dt.date(2024, 3, 3))).alias("wk"),
        months_between_starts(F.lit(dt.date(2023, 12, 31)), F.lit(dt.date(2024, 2, 1))).alias("m"),
    ).first()
    assert r.s == "click\t" and r.days == 1 and r.secs == 120 and r.neg == -120
    assert r.wk == dt.date(2024, 2, 26) and r.m == 2


def test_global_rank_matches_sql_rank(spark):
    # Made-up values with ties, spread over several partitions.
    values = [(i, (i * 7919) % 53) for i in range(2000)]
    df = spark.createDataFrame(values, "id long, v long").repartition(6)
    got = {r.id: r.rank for r in with_rank(df, "v", descending=True).collect()}
    ordered = sorted(values, key=lambda x: -x[1])
    expect, rank = {}, 0
    for pos, (i, v) in enumerate(ordered, start=1):
        if pos == 1 or v != ordered[pos - 2][1]:
            rank = pos
        expect[i] = rank
    assert got == expect
