"""Totals at the prices of the shipping day, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.price_history import price_history, ship_date_prices
from ledgerloom.plans import jobs, margin
from ledgerloom.plans.common import margin_facts
from ledgerloom.sources.raw import RawTables
from sample_tables import EDITS_DDL

KEY = ["shop", "spu_id", "skc_id", "spec"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ship_date_prices(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    edits = defaultdict(list)
    for e in RawTables(spark, data_dir).price_edits.collect():
        product = (e["shop_name"], e["spu_id"] or "", e["skc_id"] or "", e["spec"] or "")
        for price in ("declared", "cost"):
            if e[f"{price}_price"] is not None:
                edits[product, price].append((e["edited_at"], e["edit_id"], e[f"{price}_price"]))
    now = {(r["upload_id"], r["sheet_no"], r["row_no"]): r for r in jobs.reprice_field(spark, data_dir).collect()}
    expected, repriced = defaultdict(lambda: [0] * 6), 0
    for line in margin_facts(spark, data_dir).shipments.collect():
        then = []
        for price in ("declared", "cost"):
            held = [e for e in sorted(edits[tuple(line[c] for c in KEY), price]) if e[0].date() <= line["day"]]
            repriced += bool(held)
            then.append(line["quantity"] * held[-1][2] if held else line[f"{price}_total"])
        today = now[line["upload_id"], line["sheet_no"], line["row_no"]]
        values = [line["quantity"], *then, today["declared_total"], today["cost_total"], then[1] != today["cost_total"]]
        sums = expected[line["shop"], line["day"].replace(day=1)]
        for i, value in enumerate(values):
            sums[i] += value or 0
    got = {tuple(r)[:2]: [v or 0 for v in tuple(r)[2:]] for r in margin.ship_date_prices(spark, data_dir).collect()}
    assert got == expected and (repriced or folder == "odd")


def test_an_edit_leaves_earlier_days_alone(spark):
    at = lambda day, hour=9: dt.datetime(2025, 3, day, hour)
    product = ("店", "P", None, "红")
    edits = spark.createDataFrame(
        [(1, at(5), *product, Decimal(3), None, None), (2, at(5, 8), *product, Decimal(4), Decimal(0), None), (3, at(9), *product, None, Decimal(2), None), (4, at(9), *product, None, None, "名")],
        EDITS_DDL,
    )
    history = price_history(edits)
    day = lambda d: dt.date(2025, 3, d)
    assert {(r["price"], r["value"], r["first_day"], r["last_day"]) for r in history.collect()} == {
        ("declared", 3, day(5), None), ("cost", 0, day(5), day(8)), ("cost", 2, day(9), None)
    }
    lines = spark.createDataFrame(
        [("店", "P", "", "红", day(d), 10, Decimal(70), Decimal(50)) for d in (4, 5, 8, 9)] + [("店", "Q", "", "红", day(4), 1, Decimal(7), None)],
        "shop string, spu_id string, skc_id string, spec string, day date, quantity long, declared_total decimal(18,4), cost_total decimal(18,4)",
    )
    row = ship_date_prices(lines, history, edits).collect()
    # Days 4, 5, 8 and 9, then the other product.  The last edit entered holds today.
    assert [tuple(r) for r in row] == [("店", day(1), 41, 70 + 3 * 30 + 7, 50 + 0 + 0 + 20, 4 * 40 + 7, 4 * 20, 3)]
    assert ship_date_prices(lines.filter(F.lit(False)), history, edits).count() == 0
