"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ("raw_events", "raw_transactions", "raw_users", "landing_files", "load_history", "exchange_rates")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, int):
        return v
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def compare(spark_df, tables_dir: str, sql: str, float_rel: float = 1e-7) -> list[str]:
    """Return a list of differences (empty when the results agree)."""
    cols, ref_rows = duckdb_rows(tables_dir, sql)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark={spark_df.columns} ref={cols}")
        return problems
    got = sorted(
        (tuple(_canon(v) for v in r) for r in spark_df.collect()), key=_sort_key
    )
    want = sorted((tuple(_canon(v) for v in r) for r in ref_rows), key=_sort_key)
    if len(got) != len(want):
        problems.append(f"row counts differ: spark={len(got)} ref={len(want)}")
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) and isinstance(b, float):
                if not math.isclose(a, b, rel_tol=float_rel, abs_tol=1e-9):
                    problems.append(f"{c}: {a} != {b} in {g}")
            elif a != b:
                problems.append(f"{c}: {a!r} != {b!r} in {g}")
        if len(problems) > 10:
            break
    return problems
