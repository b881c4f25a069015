"""The landing-file loader on hand-made files: binding by name, drift, rejects, re-runs.

Every file here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidepool.sources.landing import AUDIT, LOAD_HISTORY, RAW, load_files, load_folder
from tidepool.sources.store import TableStore

T0 = dt.datetime(2024, 3, 1, 12, 0)


def _write(root, name, columns: dict):
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), str(path))
    return name


@pytest.fixture()
def landing(tmp_path):
    root = tmp_path / "landing"
    dec = pa.array([Decimal("10.5000"), Decimal("20.0000")], pa.decimal128(18, 4))
    names = [
        # Upper-case, reordered columns plus an extra one.
        _write(root, "transactions/a.parquet", {
            "AMOUNT": dec, "TXN_ID": ["a1", "a2"], "User_Id": ["u1", "u2"], "Currency": ["USD", "EUR"],
            "status": ["completed", "pending"], "type": ["purchase", "purchase"], "metadata": ['{"x":1}', None],
            "created_at": pa.array([T0, T0], pa.timestamp("us")), "updated_at": pa.array([T0, T0], pa.timestamp("us")),
            "extra": [1, 2],
        }),
        # Amount stored as a double and no currency column: cast, and the default applies.
        _write(root, "transactions/b.parquet", {
            "txn_id": ["b1"], "user_id": ["u3"], "amount": [12.25], "status": ["completed"], "type": ["refund"],
            "metadata": [None], "created_at": pa.array([T0], pa.timestamp("us")),
            "updated_at": pa.array([T0], pa.timestamp("us")),
        }),
        # No currency column at all, same types as the declared ones: the default applies.
        _write(root, "transactions/e.parquet", {
            "txn_id": ["e1"], "amount": pa.array([Decimal("3.0000")], pa.decimal128(18, 4)), "status": ["completed"],
        }),
        # A NULL key in the second row rejects the whole file.
        _write(root, "transactions/c.parquet", {"txn_id": ["c1", None], "amount": pa.array([Decimal("1"), Decimal("2")], pa.decimal128(18, 4))}),
        # A four-letter currency rejects the file.
        _write(root, "transactions/d.parquet", {"txn_id": ["d1"], "currency": ["USDT"]}),
    ]
    _write(root, "transactions/_SUCCESS.parquet.tmp", {"x": [1]})
    return root, names


def test_load_binds_by_name_casts_drift_and_rejects_whole_files(spark, tmp_path, landing):
    root, names = landing
    store = TableStore(spark, str(tmp_path / "wh"), new=True)
    history = {r.file_name: r for r in load_folder(spark, store, "transactions", str(root), "transactions").collect()}
    assert set(history) == set(names)
    assert (history["transactions/a.parquet"].status, history["transactions/a.parquet"].row_count) == ("LOADED", 2)
    assert (history["transactions/b.parquet"].status, history["transactions/b.parquet"].row_count) == ("LOADED", 1)
    c, d = history["transactions/c.parquet"], history["transactions/d.parquet"]
    assert c.status == "LOAD_FAILED" and c.row_count is None and "row 2" in c.first_error_message
    assert d.status == "LOAD_FAILED" and "currency" in d.first_error_message
    raw = {r.txn_id: r for r in store.read(RAW, "transactions").collect()}
    assert set(raw) == {"a1", "a2", "b1", "e1"}
    assert raw["a2"].currency == "EUR" and raw["a1"].amount == Decimal("10.5000")
    assert raw["b1"].amount == Decimal("12.2500") and raw["b1"].currency == "USD"
    assert len({r._ingested_at for r in raw.values()}) == 1


def test_reoffered_files_skip_loaded_and_retry_rejected(spark, tmp_path, landing):
    root, names = landing
    store = TableStore(spark, str(tmp_path / "wh"), new=True)
    load_files(spark, store, "transactions", str(root), names)
    second = {r.file_name: r.status for r in load_files(spark, store, "transactions", str(root), names).collect()}
    assert second == {"transactions/c.parquet": "LOAD_FAILED", "transactions/d.parquet": "LOAD_FAILED"}
    assert load_files(spark, store, "transactions", str(root), []).count() == 0
    assert store.read(RAW, "transactions").count() == 4
    assert store.read(AUDIT, LOAD_HISTORY).count() == 7


def test_chunked_load_matches_single_chunk(spark, tmp_path, landing):
    root, names = landing
    one = TableStore(spark, str(tmp_path / "one"), new=True)
    many = TableStore(spark, str(tmp_path / "many"), new=True)
    a = sorted((r.file_name, r.status, r.row_count) for r in load_files(spark, one, "transactions", str(root), names).collect())
    b = sorted(
        (r.file_name, r.status, r.row_count)
        for r in load_files(spark, many, "transactions", str(root), names, chunk_size=1).collect()
    )
    assert a == b
    assert sorted(r.txn_id for r in many.read(RAW, "transactions").collect()) == ["a1", "a2", "b1", "e1"]


def test_missing_currency_column_gets_default_in_shared_read(spark, tmp_path, landing):
    root, names = landing
    store = TableStore(spark, str(tmp_path / "wh"), new=True)
    clean = [n for n in names if n in ("transactions/a.parquet", "transactions/e.parquet")]
    load_files(spark, store, "transactions", str(root), clean)
    raw = {r.txn_id: r.currency for r in store.read(RAW, "transactions").collect()}
    assert raw == {"a1": "USD", "a2": "EUR", "e1": "USD"}


def test_replayed_stream_batch_lands_once(spark, tmp_path, landing):
    from tidepool.sources.landing import load_batch, read_landing

    root, names = landing
    store = TableStore(spark, str(tmp_path / "wh"), new=True)
    clean = [str(root / n) for n in ("transactions/a.parquet", "transactions/e.parquet")]
    batch = read_landing(spark, "transactions", clean)
    for _ in range(2):  # the same micro-batch delivered twice, as after a restart
        load_batch(spark, store, "transactions", str(root), batch, T0, "stream-transactions-000000007")
    assert sorted(r.txn_id for r in store.read(RAW, "transactions").collect()) == ["a1", "a2", "e1"]
    assert store.read(AUDIT, LOAD_HISTORY).count() == 2


def test_odd_names_drifted_amounts_and_empty_files_load_once(spark, tmp_path):
    root = tmp_path / "landing"
    amount = pa.array([Decimal("1.0000")], pa.decimal128(18, 4))
    for name in ("part 1", "a+b", "50%"):
        _write(root, f"transactions/{name}.parquet", {"txn_id": [name], "amount": amount, "currency": ["USD"]})
    _write(root, "transactions/drifted.parquet", {"txn_id": ["drifted"], "amount": [2.5], "currency": ["USD"]})
    _write(root, "transactions/no rows.parquet", {"txn_id": pa.array([], pa.string()), "amount": amount[:0]})
    (root / "transactions/no bytes.parquet").write_bytes(b"")
    store = TableStore(spark, str(tmp_path / "store"))
    for _ in range(2):
        load_folder(spark, store, "transactions", str(root), "transactions/")
        ids = sorted(r["txn_id"] for r in store.read(RAW, "transactions").select("txn_id").collect())
        assert ids == ["50%", "a+b", "drifted", "part 1"]
        log = [r["file_name"].split("/")[-1] for r in store.read(AUDIT, LOAD_HISTORY).filter("status = 'LOADED'").collect()]
        assert sorted(log) == sorted(set(log)) and {"part 1.parquet", "a+b.parquet", "50%.parquet", "no rows.parquet"} <= set(log)


def test_names_with_pattern_signs_load_once(spark, tmp_path):
    root = tmp_path / "landing"
    names = ["part[1]", "part1", "a{b}", "a{b,c}", "ab", "x*", "what?", "whats"]
    for name in names:
        _write(root, f"transactions/{name}.parquet", {"txn_id": [name], "currency": ["USD"]})
    store = TableStore(spark, str(tmp_path / "store"))
    load_folder(spark, store, "transactions", str(root), "transactions/")
    assert sorted(r.txn_id for r in store.read(RAW, "transactions").collect()) == sorted(names)
    log = {r.file_name: (r.status, r.row_count) for r in store.read(AUDIT, LOAD_HISTORY).collect()}
    assert log == {f"transactions/{name}.parquet": ("LOADED", 1) for name in names}


def test_loaded_rows_are_sorted_by_event_date_and_type(spark, tmp_path):
    root = tmp_path / "landing"
    days = [T0 + dt.timedelta(days=i * 7 % 5) for i in range(40)]
    kinds = [f"type{i * 3 % 4}" for i in range(40)]
    for i in range(4):
        part = slice(i * 10, i * 10 + 10)
        _write(root, f"{i}.parquet", {
            "event_id": [f"e{k}" for k in range(40)][part], "event_type": kinds[part],
            "received_at": pa.array(days[part], pa.timestamp("us")),
        })
    store = TableStore(spark, str(tmp_path / "store"))
    load_folder(spark, store, "events", str(root), "")
    files = [pq.ParquetFile(path).read() for path in (tmp_path / "store/raw/events").rglob("*.parquet")]
    assert sum(len(file) for file in files) == 40
    for file in files:
        order = list(zip([t.date() for t in file["received_at"].to_pylist()], file["event_type"].to_pylist()))
        assert order == sorted(order)
