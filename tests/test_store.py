"""Stored tables outlive the object that wrote them."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerloom.sources.store import Store


def test_a_second_store_reads_and_extends_the_first(spark, tmp_path):
    rows = spark.createDataFrame([(1, dt.date(2025, 1, 2)), (2, None)], "id int, day date")
    first = Store(spark, str(tmp_path))
    first.write_facts("facts", rows)
    first.write_facts("empty", rows.limit(0))
    second = Store(spark, str(tmp_path))
    assert second.has("facts") and not second.has("other")
    assert second.read("empty").count() == 0
    assert {r["id"] for r in second.read("facts").collect()} == {1, 2}
    second.write_facts("facts", second.read("facts").drop("month").filter("id = 1"))
    assert [r["id"] for r in Store(spark, str(tmp_path)).read("facts").collect()] == [1]


def test_an_unfinished_version_is_never_read(spark, tmp_path):
    numbers = spark.range(3)
    Store(spark, str(tmp_path)).write("numbers", numbers)
    numbers.limit(1).write.parquet(f"{tmp_path}/numbers/version=2")
    store = Store(spark, str(tmp_path))
    assert store.read("numbers").count() == 3
    assert store.write("numbers", numbers.limit(2)).count() == 2


@pytest.mark.parametrize("kind", ["shipment", "settlement"])
def test_an_upload_job_records_only_its_own_files(spark, small_dir, kind):
    from ledgerloom.plans.common import new_store
    from ledgerloom.plans.jobs import run_margin_load

    load = run_margin_load(spark, small_dir, new_store(spark, kind), shipments=kind == "shipment", ledger=kind == "settlement")
    assert {r["kind"] for r in load.records.select("kind").distinct().collect()} == {kind}
