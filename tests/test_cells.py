"""Cell cleaning rules on hand-made cells, including awkward ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom import functions as L

AS_OF = dt.date(2026, 6, 1)


def one_col(spark, values, expr_fn):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r[0] for r in df.select(expr_fn(F.col("c"))).collect()]


def test_amounts_blank_slash_separator_sign(spark):
    got = one_col(spark, ["/", "", None, "1,200.5", "-3.5", " 12.00 ", "1e3", "+.5", "12."], L.amount_or_zero)
    assert got == [Decimal("0"), Decimal("0"), Decimal("0"), Decimal("0"), Decimal("-3.5"), Decimal("12"),
                   Decimal("0"), Decimal("0.5"), Decimal("12")]


def test_quantities_cash_and_margin(spark):
    values = ["2.9", "3件", "/", None, "-2.5", "1.0", " 7 "]
    assert one_col(spark, values, L.quantity_cash) == [2, 1, 1, 1, -2, 1, 7]
    assert one_col(spark, values, L.quantity_margin) == [2, 3, 1, 1, -2, 1, 7]


@pytest.mark.parametrize(
    "cell,cash,margin",
    [
        ("WB2510161，2件", ("WB2510161", 2), ("WB2510161", 2)),
        ("WB2510161, 2件", ("WB2510161, 2件", 1), ("WB2510161", 2)),
        ("WB2510161，2", ("WB2510161", 2), ("WB2510161，2", 1)),
        ("X/WB2510161，2件", ("X/WB2510161", 2), ("WB2510161", 2)),
        ("WB2510161", ("WB2510161", 1), ("WB2510161", 1)),
        ("  WB2510161，3件\t", ("WB2510161", 3), ("WB2510161", 3)),
    ],
)
def test_split_order_cells(spark, cell, cash, margin):
    df = spark.createDataFrame([(cell,)], "c string")
    cs, cq = L.split_order_cash("c")
    ms, mq = L.split_order_margin("c")
    row = df.select(cs, cq, ms, mq).first()
    assert (row[0], row[1]) == cash
    assert (row[2], row[3]) == margin


def test_order_dates(spark):
    values = ["WB-2510161", "x2025-10-16", "WB9810031", "WB2502311", "WB_2510161", "", "JIT/WB2509120000016"]
    cash = one_col(spark, values, L.order_day_cash)
    margin = one_col(spark, values, lambda c: F.coalesce(L.order_day_margin(c), F.lit(AS_OF)))
    assert cash == [dt.date(2025, 10, 16), dt.date(2025, 10, 16), dt.date(2098, 10, 3), None,
                    dt.date(2025, 10, 16), None, dt.date(2025, 9, 12)]
    assert margin == [AS_OF, AS_OF, dt.date(1998, 10, 3), AS_OF, AS_OF, AS_OF, dt.date(2025, 9, 12)]


def test_invalid_wb_date_falls_back_to_embedded_date(spark):
    assert one_col(spark, ["WB250231-2025-02-28"], L.order_day_cash) == [dt.date(2025, 2, 28)]


def test_posting_dates(spark):
    values = ["2025-10-16 10:30:00", "2025/10/16 10:30", "45581.4375", "", None, "2025-02-31 00:00:00", "2025/10/16"]
    cash = one_col(spark, values, L.posting_day_cash)
    margin = one_col(spark, values, L.posting_day_margin)
    assert cash == [dt.date(2025, 10, 16), None, None, None, None, None, None]
    assert margin == [dt.date(2025, 10, 16), dt.date(2025, 10, 16), dt.date(2024, 10, 16), None, None, None,
                      dt.date(2025, 10, 16)]


def test_transaction_classes(spark):
    types = ["销售回款", "销售冲回", "非商责补贴", "售后补贴", "其他", ""]
    assert one_col(spark, types, L.cash_class) == ["sale", "refund", "subsidy", "ignored", "ignored", "ignored"]
    assert one_col(spark, types, L.margin_class) == ["income", "refund", "subsidy", "refund", "income", "income"]


def test_normalize_ids_is_idempotent(spark):
    values = ["5000000001.0", "SPU1.0a", "12.00", " 77.0 ", "8"]
    once = one_col(spark, values, L.normalize_id)
    twice = one_col(spark, once, L.normalize_id)
    assert once == ["5000000001", "SPU1.0a", "12.00", "77", "8"]
    assert twice == once


def test_unicode_whitespace_trim(spark):
    values = ["\u3000 ab c\t\n", "\xa0x\u2009", None, "  "]
    assert one_col(spark, values, L.clean_text) == ["ab c", "x", "", ""]
    assert one_col(spark, values, L.strip_ws) == ["ab c", "x", None, ""]


def test_filler_values(spark):
    values = ["-", "NaN", " nan ", "", None, "CZ1", "-1"]
    assert one_col(spark, values, L.is_filler) == [True, True, True, True, True, False, False]


def test_safe_ratio(spark):
    df = spark.createDataFrame([(1.0, 0.0), (3.0, -2.0), (None, 2.0)], "a double, b double")
    got = [r[0] for r in df.select(L.ratio("a", "b")).collect()]
    assert got == [0.0, -1.5, 0.0]


def test_periods(spark):
    days = [dt.date(2025, 10, 1), dt.date(2025, 10, 31), dt.date(2025, 11, 1), dt.date(2024, 10, 5), dt.date(2025, 3, 5)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    month = [r[0] for r in df.filter(L.in_period("d", 2025, 10)).collect()]
    year_dom = [r[0] for r in df.filter(L.in_period("d", 2025, None, 5)).collect()]
    assert month == [dt.date(2025, 10, 1), dt.date(2025, 10, 31)]
    assert year_dom == [dt.date(2025, 3, 5)]
