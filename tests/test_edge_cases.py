"""Edge cases of the two rule sets on small hand-made tables.

Shop names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.operators import dashboard, margin as margin_ops
from ledgerloom.plans import cash, margin, profit
from ledgerloom.plans.common import cash_facts
from sample_tables import SHOPS, write_tables

A, B = SHOPS[0], SHOPS[1]


def _upload(uid, shop, kind, day, hour=9):
    return (uid, f"f{uid}.xlsx", shop, kind, dt.datetime(2025, 4, day, hour), "xlsx", None, 0, None)


def _ship(uid, row, order, spu, skc, spec, sku=None, name="商品", qty=None):
    return (uid, 1, row, order, sku, spu, skc, f"SKU{row}", name, spec, qty, None, None, None)


def _pay(uid, row, order, sku, txn, amount, posted="2025-04-10 08:00:00"):
    return (uid, 1, row, order, None, None, None, sku, None, "商品", None, "1", None, None, None, txn, amount, None, posted)


def _product(pid, shop, spu, skc, spec, declared, cost):
    return (pid, shop, spu, skc, f"K{pid}", "商品", spec, Decimal(declared), Decimal(cost), dt.datetime(2025, 1, 1))


def _daily(eid, shop, day, cost=None, activity=None):
    return (eid, dt.datetime(2025, 4, 30, 10, eid), shop, day, activity, None, None, None, cost)


def test_manual_cost_replaces_the_day_but_not_the_month(spark, tmp_path):
    uploads = [_upload(1, A, "shipment", 20), _upload(2, B, "shipment", 20)]
    ships = [_ship(1, 2, "WB250410000001，1件", "SPU-A", "SKC-A", "红"), _ship(2, 2, "WB250410000002，1件", "SPU-B", "SKC-B", "蓝")]
    products = [_product(1, A, "SPU-A", "SKC-A", "红", "150", "100"), _product(2, B, "SPU-B", "SKC-B", "蓝", "150", "100")]
    daily = [_daily(1, A, "2025-04-10", cost=Decimal("30"))]
    folder = write_tables(spark, str(tmp_path / "manual-cost"), uploads, ships, [], [], products=products, daily=daily)
    day = profit.shipment_profit_daily(spark, folder, "", 2025, 4).first()
    month = profit.shipment_profit_monthly(spark, folder, "", 2025).first()
    assert (day.day, day.cost) == (dt.date(2025, 4, 10), 30)
    assert month.cost == 200


def test_refund_magnitude_is_taken_after_summing(spark, tmp_path):
    uploads = [_upload(1, A, "settlement", 20)]
    pays = [_pay(1, 2, "WB250410000001", "SKU-A", "销售冲回", "-10"), _pay(1, 3, "WB250410000002", "SKU-B", "销售冲回", "4")]
    folder = write_tables(spark, str(tmp_path / "refund-magnitude"), uploads, [], pays, [])
    mix = {r.component: r.amount for r in margin.funds_mix(spark, folder, 2025, 4).collect()}
    assert mix == {"income": 0, "refunds": 6, "fines": 0}


def test_new_variant_prices_cash_zero_margin_inherited(spark, tmp_path):
    uploads = [_upload(1, A, "shipment", 20)]
    ships = [_ship(1, 2, "WB250410000001，1件", "SPU-A", "SKC-A", "新规格")]
    products = [_product(1, A, "SPU-A", "SKC-A", "旧规格", "10", "4")]
    folder = write_tables(spark, str(tmp_path / "new-variant"), uploads, ships, [], [], products=products)
    cash_ship = cash.load_cash_shipments(spark, folder).first()
    margin_ship = margin.price_shipments(spark, folder).first()
    assert cash_ship.unit_price == 0
    assert (margin_ship.unit_declared, margin_ship.unit_cost) == (10, 4)
    new = margin.inherit_prices(spark, folder).first()
    assert (new.spec, new.declared_price, new.cost_price) == ("新规格", 10, 4)


def test_slash_fine_amount_is_rejected_under_cash_and_zero_under_margin(spark, tmp_path):
    uploads = [_upload(1, A, "settlement", 20)]
    fines = [(1, 2, 2, "VIOL-A", "SKU-A", "商品", "/", None, "2025-04-10 08:00:00"),
             (1, 2, 3, "VIOL-B", "SKU-A", "商品", "-5", None, "2025-04-10 08:00:00")]
    folder = write_tables(spark, str(tmp_path / "slash-amount"), uploads, [], [], fines)
    assert [r.violation_id for r in cash.load_cash_penalties(spark, folder).collect()] == ["VIOL-B"]
    got = {r.violation_id: r.amount for r in margin.load_margin_fines(spark, folder).collect()}
    assert got == {"VIOL-A": 0, "VIOL-B": -5}


def test_same_line_twice_and_same_file_for_a_second_shop(spark, tmp_path):
    uploads = [_upload(1, A, "settlement", 20), _upload(2, B, "settlement", 21)]
    line = ("WB250410000001", "SKU-A", "销售回款", "100")
    pays = [_pay(1, 2, *line), _pay(1, 3, *line), _pay(2, 2, *line), _pay(2, 3, *line)]
    folder = write_tables(spark, str(tmp_path / "repeats"), uploads, [], pays, [])
    cash_rows = cash.load_cash_transactions(spark, folder).collect()
    margin_rows = margin.load_margin_transactions(spark, folder).collect()
    # Cash keeps both lines of the first file and loads the second shop's copy;
    # margin keeps one line in all.
    assert sorted((r.upload_id, r.row_no) for r in cash_rows) == [(1, 2), (1, 3), (2, 2), (2, 3)]
    assert [(r.upload_id, r.row_no) for r in margin_rows] == [(1, 2)]


def test_undatable_margin_line_gets_the_as_of_day(spark, tmp_path):
    uploads = [_upload(1, A, "settlement", 20)]
    pays = [_pay(1, 2, "NOORDER", "SKU-A", "销售回款", "10")]
    folder = write_tables(spark, str(tmp_path / "as-of-day"), uploads, [], pays, [])
    r = margin.load_margin_transactions(spark, folder, as_of=dt.date(2026, 1, 5)).first()
    assert (r.day, r.day_defaulted) == (dt.date(2026, 1, 5), True)
    assert cash.load_cash_transactions(spark, folder).first().day == dt.date(2025, 4, 10)


def test_unknown_shop_loads_nothing_under_cash(spark, tmp_path):
    uploads = [_upload(1, "不在名单的店", "settlement", 20), _upload(2, "所有店铺", "settlement", 21)]
    pays = [_pay(1, 2, "WB250410000001", "SKU-A", "销售回款", "100"), _pay(2, 2, "WB250410000002", "SKU-A", "销售回款", "100")]
    folder = write_tables(spark, str(tmp_path / "unknown-shop"), uploads, [], pays, [])
    assert cash.load_cash_transactions(spark, folder).count() == 0
    known = {r.upload_id: r.accepted_cash for r in cash.attach_shops(spark, folder).collect()}
    assert known == {1: False, 2: False}
    assert margin.load_margin_transactions(spark, folder).count() == 2


def test_trailing_window_bounds(spark):
    ships = spark.createDataFrame([(dt.date(2025, 4, 30),), (dt.date(2025, 3, 1),)], "day date")
    w = dashboard.trailing_window(ships, dt.date(2026, 1, 1)).first()
    assert (w.start, w.end, w.latest) == (dt.date(2025, 4, 1), dt.date(2025, 4, 30), dt.date(2025, 4, 30))
    given = dashboard.trailing_window(ships.filter(F.lit(False)), dt.date(2026, 1, 1), start=dt.date(2025, 1, 1)).first()
    assert (given.start, given.end) == (dt.date(2025, 1, 1), dt.date(2026, 1, 1))


def test_filler_rows_are_dropped_and_blank_custom_skus_never_dedupe(spark):
    rows = spark.createDataFrame(
        [(1, 1, 2, "WB250410000001", "-", "nan"), (1, 1, 3, "WB250410000001", " ", "商品"),
         (1, 1, 4, "WB250410000001", None, "商品"), (1, 1, 5, "WB250410000001", "CZ1", "商品"),
         (1, 1, 6, "WB250410000001", "CZ1 ", "商品")],
        "upload_id long, sheet_no int, row_no long, order_cell string, custom_sku string, goods_name string",
    )
    for c in ["spu_id", "skc_id", "sku_id", "spec", "qty_text", "shop_cell"]:
        rows = rows.withColumn(c, F.lit(None).cast("string"))
    uploads = spark.createDataFrame([_upload(1, A, "shipment", 20)], "upload_id long, filename string, shop_name string, upload_type string, uploaded_at timestamp, file_format string, encoding string, header_variant int, revoked_at timestamp")
    kept = margin_ops.dedupe_shipments(margin_ops.shipment_lines(rows, uploads)).collect()
    assert sorted(r.row_no for r in kept) == [3, 4, 5]
