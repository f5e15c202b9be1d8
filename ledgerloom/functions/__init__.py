"""Column expressions that clean exported cells; all run inside the JVM."""

from ledgerloom.functions.classify import cash_class, margin_class, ratio
from ledgerloom.functions.dates import (
    in_period,
    month_start,
    order_day_cash,
    order_day_margin,
    posting_day_cash,
    posting_day_margin,
    strict_day,
)
from ledgerloom.functions.numbers import (
    MONEY,
    MONEY_SUM,
    amount_or_zero,
    money,
    plain_decimal,
    quantity_cash,
    quantity_margin,
)
from ledgerloom.functions.orders import split_order_cash, split_order_margin
from ledgerloom.functions.text import (
    clean_text,
    filler_to_null,
    is_filler,
    normalize_id,
    strip_ws,
)

__all__ = [
    "MONEY",
    "MONEY_SUM",
    "amount_or_zero",
    "cash_class",
    "clean_text",
    "filler_to_null",
    "in_period",
    "is_filler",
    "margin_class",
    "money",
    "month_start",
    "normalize_id",
    "order_day_cash",
    "order_day_margin",
    "plain_decimal",
    "posting_day_cash",
    "posting_day_margin",
    "quantity_cash",
    "quantity_margin",
    "ratio",
    "split_order_cash",
    "split_order_margin",
    "strict_day",
    "strip_ws",
]
