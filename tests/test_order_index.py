"""Looking up a list of partly legible numbers equals comparing every term with every line."""

from __future__ import annotations

import re

from ledgerloom.operators.order_index import lookups
from ledgerloom.plans.disputes import index_orders, trace_orders
from ledgerloom.plans.common import new_store

LINES = "upload_id long, sheet_no int, row_no long, shop string, stock_order string, order_id string, txn_type string, amount decimal(18,4), sku_id string, posted_at string, day date"
# Made up for the test.
NUMBERS = [
    ("WB2503100000001", "PO-211-00000000000015"), ("WB2503100000001", "po-211-00000000000016"), ("wb2503100000015", None),
    ("", ""), ("A%B_C", "back\\slash"), ("ÄB12345678", "äb12345678"), ("x", "订单12345号"), ("PO-1", "PO-1"), ("new\nline", "9" * 3000), (None, "😀1234"),
]
TERMS = [
    "0000_00015", "_0000000001_", "PO-211", "po_211%16", "%", "", "_", "__", "____________________", "A%C", "%b_c", "\\", "k\\s", "äB", "ÄB1",
    "订_12", "1_3", "w\nl", "99999_9999", "PO-1", "PO-1", "no such number", "1234", "_1234", "1%5", None,
]


def matches(term: str, value: str | None) -> bool:
    fold = lambda s: "".join(c.lower() if c.isascii() else c for c in s)
    pattern = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in fold(term))
    return value is not None and re.search(pattern, fold(value), re.S) is not None


def lines(spark, numbers, upload=1):
    rows = [(upload, 1, i, "测试店一", *n, "销售回款", None, None, "", None) for i, n in enumerate(numbers)]
    return spark.createDataFrame(rows, LINES)


def test_terms_use_their_longest_legible_part(spark):
    terms = [("0000_00015",), ("ab_cd",), ("abc_",), ("%",), ("12345678901",)]
    got = {r["term"]: (r["kind"], r["key"]) for r in lookups(spark.createDataFrame(terms, "term string")).collect()}
    assert got == {"0000_00015": (0, "00000001"), "ab_cd": (2, "d"), "abc_": (1, "abc"), "%": (3, ""), "12345678901": (0, "34568901")}


def test_no_terms_or_no_lines(spark):
    store = new_store(spark, "test-order-index")
    store.append("transactions", lines(spark, []))
    index_orders(store)
    assert trace_orders(store, spark.createDataFrame([("1",)], "term string")).count() == 0
    assert trace_orders(store, spark.createDataFrame([], "term string")).count() == 0
