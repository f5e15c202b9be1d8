"""Shipment order cells such as 'WB…，2件': stock order plus quantity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerloom.functions.text import strip_ws
from ledgerloom.labels import FULLWIDTH_COMMA, PIECES, WHITESPACE

_WS_CLASS = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in WHITESPACE) + "]"


def split_order_cash(cell: Column | str) -> tuple[Column, Column]:
    """Cash rule: split on the first full-width comma only.

    Returns (stock_order, quantity).  The quantity is the leading digits after
    the comma, else 1.
    """
    t = F.coalesce(strip_ws(cell), F.lit(""))
    has_comma = F.instr(t, FULLWIDTH_COMMA) > 0
    before = strip_ws(F.substring_index(t, FULLWIDTH_COMMA, 1))
    after = strip_ws(F.split_part(t, F.lit(FULLWIDTH_COMMA), F.lit(2)))
    qty = F.regexp_extract(after, r"^([0-9]+)", 1).try_cast(LongType())
    stock_order = F.when(has_comma, before).otherwise(t)
    quantity = F.when(has_comma, F.coalesce(qty, F.lit(1).cast(LongType()))).otherwise(F.lit(1).cast(LongType()))
    return stock_order, quantity


def split_order_margin(cell: Column | str) -> tuple[Column, Column]:
    """Margin rule: keep the text after the last '/'; when a comma (either
    width), optional spaces, digits, optional spaces and '件' follow, the
    stock order is the text before the first comma and the quantity those
    digits; otherwise the whole text and 1.
    """
    t = strip_ws(F.substring_index(F.coalesce(strip_ws(cell), F.lit("")), "/", -1))
    pattern = f"[,{FULLWIDTH_COMMA}]{_WS_CLASS}*([0-9]+){_WS_CLASS}*{PIECES}"
    digits = F.regexp_extract(t, pattern, 1)
    matched = digits != ""
    before = strip_ws(F.regexp_extract(t, f"^([^,{FULLWIDTH_COMMA}]*)", 1))
    qty = digits.try_cast(LongType())
    stock_order = F.when(matched & qty.isNotNull(), before).otherwise(t)
    quantity = F.coalesce(F.when(matched, qty), F.lit(1).cast(LongType()))
    return stock_order, quantity
