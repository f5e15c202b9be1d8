"""Cash loads into tables that an earlier session stored."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import cash, jobs
from ledgerloom.plans.cash_load import load_cash_uploads
from ledgerloom.plans.common import new_store
from ledgerloom.sources.raw import RawTables
from ledgerloom.sources.store import Store
from sample_tables import write_tables
from test_edge_cases import A, _pay, _upload


def everything(store: Store) -> dict[str, Counter]:
    """All rows of the stored tables but the outcomes."""
    return {name: Counter(map(repr, store.read(name).collect())) for name in store.tables if name != "load_outcomes"}


def files(store: Store, name: str) -> set[str]:
    return set(store.read(name).select(F.input_file_name()).distinct().toPandas().iloc[:, 0])


@pytest.fixture(scope="module")
def at_once(spark, mid_dir):
    raw = RawTables(spark, mid_dir)
    return load_cash_uploads(new_store(spark, "at-once"), raw, raw.uploads).store


@pytest.mark.parametrize("since", [dt.datetime(2024, 9, 1), dt.datetime(2025, 7, 1), dt.datetime(2030, 1, 1)])
def test_loading_in_two_sessions_equals_loading_at_once(spark, mid_dir, at_once, since):
    raw = RawTables(spark, mid_dir)
    new = F.col("uploaded_at") >= F.lit(since)
    first = load_cash_uploads(new_store(spark, "two-sessions"), raw, raw.uploads.filter(~new)).store
    before = {name: files(first, name) for name in ("transactions", "penalties", "shipments", "catalogue")}
    second = Store(spark, first.root)
    outcomes = load_cash_uploads(second, raw, raw.uploads.filter(new)).outcomes
    assert everything(second) == everything(at_once)
    assert all(kept <= files(second, name) for name, kept in before.items()), "old rows stay where they were"
    wrong = outcomes.join(raw.uploads.filter(new), "upload_id", "left_anti")
    assert wrong.isEmpty() and outcomes.filter("skipped < 0").isEmpty()


def test_new_uploads_are_marked(spark, mid_dir, at_once):
    rows = jobs.import_new_uploads(spark, mid_dir)
    assert rows.columns == ["table", "upload_id", "sheet_no", "row_no", "shop", "day", "amount", "added"]
    late = {r[0] for r in RawTables(spark, mid_dir).uploads.filter("uploaded_at >= '2025-07-01'").select("upload_id").collect()}
    got = rows.collect()
    assert all(r["added"] == (r["upload_id"] in late) for r in got)
    sizes = Counter(r["table"] for r in got)
    assert sizes == {name: at_once.read(name).count() for name in ("transactions", "penalties", "shipments")}


def test_importing_twice_adds_only_lines_without_a_day(spark, mid_dir):
    store = new_store(spark, "twice")
    jobs.cash_import(spark, mid_dir, store)
    before = everything(store)
    jobs.cash_import(spark, mid_dir, Store(spark, store.root))
    after = everything(Store(spark, store.root))
    for name, rows in after.items():
        added = rows - before[name]
        assert before[name] - rows == Counter()
        assert all("day=None" in row for row in added), name
    assert after["shipments"] == before["shipments"] and after["daily_summary"] == before["daily_summary"]


def test_untouched_months_keep_their_summary_files(spark, tmp_path):
    """Invented lines of April and May; the second upload touches only May."""
    uploads = [_upload(1, A, "settlement", 20), _upload(2, A, "settlement", 21)]
    orders = {1: ["WB250410000001", "WB250510000001"], 2: ["WB250510000002"]}
    pays = [_pay(u, n + 2, order, f"SKU-{u}", "销售回款", "10") for u, some in orders.items() for n, order in enumerate(some)]
    raw = RawTables(spark, write_tables(spark, str(tmp_path / "months"), uploads, [], pays, []))
    store = new_store(spark, "months")
    load_cash_uploads(store, raw, raw.uploads.filter("upload_id = 1"))
    before = files(store, "daily_summary")
    load_cash_uploads(store, raw, raw.uploads.filter("upload_id = 2"))
    after = files(store, "daily_summary")
    kept = [f for f in before & after if "month=2025-04" in f]
    assert kept and not any("month=2025-05" in f for f in before & after)
    sums = {(r["shop"], r["day"].month): r["total_sales"] for r in store.read("daily_summary").collect()}
    assert sums == {(A, 4): 10, (None, 4): 10, (A, 5): 20, (None, 5): 20}


def test_a_failed_load_leaves_the_store_as_it_was(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.write("numbers", spark.range(3))
    with pytest.raises(ZeroDivisionError), store.one_commit():
        store.append("numbers", spark.range(5))
        store.write("others", spark.range(5))
        1 / 0
    for seen in (store, Store(spark, str(tmp_path))):
        assert seen.read("numbers").count() == 3 and not seen.has("others")
    overtaken = Store(spark, str(tmp_path))
    store.append("numbers", spark.range(1))
    with pytest.raises(RuntimeError):
        overtaken.append("numbers", spark.range(1))


def test_posting_times_stay_as_exported(spark, tmp_path):
    """Invented lines that differ only in white space around the posting time."""
    uploads = [_upload(1, A, "settlement", 20), _upload(2, A, "settlement", 21), _upload(3, A, "settlement", 22)]
    pays = [_pay(u, 2, "NOORDER", "SKU-A", "销售回款", "10") for u in (1, 2, 3)]
    times = {1: " 2025-04-10 08:00:00", 2: "2025-04-10 08:00:00 ", 3: " 2025-04-10 08:00:00"}
    folder = write_tables(spark, str(tmp_path / "times"), uploads, [], pays, [])
    rows = spark.read.parquet(f"{folder}/payout_rows.parquet")
    posted = F.create_map(*[F.lit(x) for pair in times.items() for x in pair])[F.col("upload_id").cast("int")]
    padded = f"{tmp_path}/padded"
    for table in ("uploads", "shops", "fine_rows", "shipment_rows", "product_prices"):
        spark.read.parquet(f"{folder}/{table}.parquet").write.parquet(f"{padded}/{table}.parquet")
    rows.withColumn("posted_at", posted).write.parquet(f"{padded}/payout_rows.parquet")
    loaded = {r["upload_id"]: (r["posted_at"], str(r["day"])) for r in cash.load_cash_transactions(spark, padded).collect()}
    assert loaded == {1: (times[1], "2025-04-10"), 2: (times[2], "2025-04-10")}
