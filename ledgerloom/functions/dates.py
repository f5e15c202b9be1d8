"""Dates read from stock order numbers and from posting-time text.

Stock orders look like ``WB`` + ``yyMMdd`` + serial.  The cash rules read the
two-digit year as 20yy; the margin rules follow the C library convention
(69-99 is 19yy, 00-68 is 20yy).  An impossible date never becomes a date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import strip_ws

# Spreadsheet serial day 0.  Serial numbers count days from here, with the
# fraction giving the time of day.
SERIAL_EPOCH = _dt.date(1899, 12, 30)
# Largest serial day that still falls in year 9999.
_MAX_SERIAL = 2958465

# Posting-time layouts the margin rules accept, most common first.
MARGIN_POSTING_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd",
    "yyyy/MM/dd HH:mm",
    "yyyy/MM/dd",
)


def _ymd(text: Column) -> Column:
    """'yyyyMMdd' text to a date, NULL if the date does not exist."""
    return F.try_to_date(text, "yyyyMMdd")


def _wb_day_20yy(so: Column, pattern: str) -> Column:
    g = F.regexp_extract(so, pattern, 1)
    return F.when(g != "", _ymd(F.concat(F.lit("20"), g)))


def order_day_cash(stock_order: Column | str) -> Column:
    """Cash rule: WB / WB- / WB_ + yyMMdd as 20yy, else an embedded
    yyyy-MM-dd, each taken only if it is a real date, else NULL."""
    so = strip_ws(stock_order)
    embedded = F.filter(
        F.transform(
            F.regexp_extract_all(so, F.lit(r"([0-9]{4}-[0-9]{2}-[0-9]{2})"), F.lit(1)),
            lambda x: F.try_to_date(x, "yyyy-MM-dd"),
        ),
        lambda d: d.isNotNull(),
    )
    return F.coalesce(
        _wb_day_20yy(so, r"WB([0-9]{6})"),
        _wb_day_20yy(so, r"WB-([0-9]{6})"),
        _wb_day_20yy(so, r"WB_([0-9]{6})"),
        F.get(embedded, 0),
    )


def order_day_margin(stock_order: Column | str) -> Column:
    """Margin rule: the first WB + yyMMdd, 69-99 as 19yy; NULL if missing
    or impossible (callers substitute their as-of day)."""
    so = F.coalesce(F.col(stock_order) if isinstance(stock_order, str) else stock_order, F.lit(""))
    g = F.regexp_extract(so, r"WB([0-9]{6})", 1)
    century = F.when(F.substring(g, 1, 2).cast("int") >= 69, F.lit("19")).otherwise(F.lit("20"))
    return F.when(g != "", _ymd(F.concat(century, g)))


def posting_day_cash(posted_at: Column | str) -> Column:
    """Cash rule: the first ten characters of the trimmed text as yyyy-MM-dd."""
    t = strip_ws(posted_at)
    return F.when(F.length(t) >= 10, F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def posting_day_margin(posted_at: Column | str) -> Column:
    """Margin rule: a date or date-time in the accepted layouts, or a
    spreadsheet serial day number; NULL otherwise."""
    t = strip_ws(posted_at)
    parsed = [F.to_date(F.try_to_timestamp(t, F.lit(fmt))) for fmt in MARGIN_POSTING_FORMATS]
    serial = F.when(t.rlike(r"^[0-9]+(\.[0-9]+)?$"), F.floor(t.try_cast("double")))
    serial_day = F.when(
        serial <= _MAX_SERIAL, F.date_add(F.lit(SERIAL_EPOCH), serial.cast("int"))
    )
    return F.coalesce(*parsed, serial_day)


def strict_day(text: Column | str) -> Column:
    """Text that is exactly a valid yyyy-MM-dd date, else NULL."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def month_start(day: Column | str) -> Column:
    return F.trunc(F.col(day) if isinstance(day, str) else day, "month")


def in_period(day: Column | str, year: int, month: int | None = None, dom: int | None = None) -> Column:
    """Rows whose day lies in a year, optional month and optional day of month.

    Expressed as a half-open date range so Parquet statistics can prune it;
    a day of month without a month keeps that day in every month.
    """
    d = F.col(day) if isinstance(day, str) else day
    if month:
        start = _dt.date(year, month, 1)
        end = _dt.date(year + (month == 12), month % 12 + 1, 1)
        cond = (d >= F.lit(start)) & (d < F.lit(end))
        if dom:
            cond = d == F.lit(_dt.date(year, month, dom))
        return cond
    cond = (d >= F.lit(_dt.date(year, 1, 1))) & (d < F.lit(_dt.date(year + 1, 1, 1)))
    if dom:
        cond = cond & (F.dayofmonth(d) == dom)
    return cond
