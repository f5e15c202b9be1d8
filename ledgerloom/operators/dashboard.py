"""Dashboard figures over margin facts: headline, trends, shares, alerts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerloom.functions import MONEY_SUM, in_period, money
from ledgerloom.labels import FINE_MARK

TRAILING_DAYS = 30
LATEST_FINES = 5


def headline_kpis(shipments: DataFrame, ledger: DataFrame, daily_inputs: DataFrame, as_of: _dt.date) -> DataFrame:
    """Today's activity, units and income, and pending = all-time activity
    minus all-time income; one row over all shops, empty sums 0.

    The three inputs are stacked and summed in one global aggregate."""
    today = F.col("day") == F.lit(as_of)
    zero = money(0)
    d = daily_inputs.select(
        F.when(today, F.col("activity")).otherwise(zero).alias("today_activity"),
        F.lit(0).cast(LongType()).alias("today_units"),
        zero.alias("today_income"),
        F.col("activity").alias("activity"),
        zero.alias("income"),
    )
    s = shipments.select(
        zero.alias("today_activity"),
        F.when(today, F.col("quantity")).otherwise(F.lit(0)).cast(LongType()).alias("today_units"),
        zero.alias("today_income"), zero.alias("activity"), zero.alias("income"),
    )
    l = ledger.select(
        zero.alias("today_activity"), F.lit(0).cast(LongType()).alias("today_units"),
        F.when(today, F.col("income")).otherwise(zero).alias("today_income"),
        zero.alias("activity"), F.col("income").alias("income"),
    )
    t = d.unionByName(s).unionByName(l).agg(
        F.coalesce(F.sum("today_activity"), zero).cast(MONEY_SUM).alias("today_activity"),
        F.coalesce(F.sum("today_units"), F.lit(0)).cast(LongType()).alias("today_units"),
        F.coalesce(F.sum("today_income"), zero).cast(MONEY_SUM).alias("today_income"),
        F.coalesce(F.sum("activity"), zero).alias("_activity"),
        F.coalesce(F.sum("income"), zero).alias("_income"),
    )
    return t.select(
        "today_activity", "today_units", "today_income",
        (F.col("_activity") - F.col("_income")).cast(MONEY_SUM).alias("pending"),
    )


def trailing_window(
    shipments: DataFrame, as_of: _dt.date, start: _dt.date | None = None, end: _dt.date | None = None
) -> DataFrame:
    """The default range: 30 days ending at the latest shipment day (else
    as_of); each given bound is kept and does not move the other."""
    latest = shipments.agg(F.max("day").alias("m")).select(F.coalesce("m", F.lit(as_of)).alias("latest"))
    end_c = F.lit(end) if end is not None else F.col("latest")
    start_c = F.lit(start) if start is not None else F.date_sub(F.col("latest"), TRAILING_DAYS - 1)
    return latest.select(start_c.alias("start"), end_c.alias("end"), "latest")


def volume_income_trend(shipments: DataFrame, ledger: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Units and income per day from ``start`` to ``end`` inclusive; a day
    appears when either side has rows, the missing side 0."""
    in_range = F.col("day").between(F.lit(start), F.lit(end))
    s = shipments.filter(in_range).select(
        "day", F.col("quantity").cast(LongType()).alias("units"), money(0).alias("income")
    )
    l = ledger.filter(in_range).select("day", F.lit(0).cast(LongType()).alias("units"), F.col("income"))
    return s.unionByName(l).groupBy("day").agg(
        F.sum("units").cast(LongType()).alias("units"),
        F.sum("income").cast(MONEY_SUM).alias("income"),
    ).orderBy("day")


def shop_volume_share(shipments: DataFrame, period) -> DataFrame:
    """Units per shop within ``period`` (a day predicate), largest first."""
    return (
        shipments.filter(period)
        .groupBy("shop")
        .agg(F.sum("quantity").cast(LongType()).alias("units"))
        .orderBy(F.col("units").desc(), "shop")
    )


def _trend(df: DataFrame, value: str, out: str, cast, year: int, month: int | None, shop: str | None) -> DataFrame:
    df = df.filter(in_period("day", year, month))
    if shop:
        df = df.filter(F.col("shop") == shop)
    label = F.date_format("day", "yyyy-MM-dd" if month else "yyyy-MM")
    return df.groupBy(label.alias("label")).agg(F.sum(value).cast(cast).alias(out)).orderBy("label")


def shipment_trend(shipments: DataFrame, year: int, month: int | None = None, shop: str | None = None) -> DataFrame:
    """Units by month of a year, or by day of a chosen month."""
    return _trend(shipments, "quantity", "units", LongType(), year, month, shop)


def income_trend(ledger: DataFrame, year: int, month: int | None = None, shop: str | None = None) -> DataFrame:
    """Ledger income by month of a year, or by day of a chosen month."""
    return _trend(ledger, "income", "income", MONEY_SUM, year, month, shop)


def filter_period(ledger: DataFrame, year: int, month: int | None = None, day: int | None = None, shop: str | None = None) -> DataFrame:
    """Ledger rows in a year, optional month and day of month, optional shop."""
    df = ledger.filter(in_period("day", year, month or None, day or None))
    if shop:
        df = df.filter(F.col("shop") == shop)
    return df


def funds_mix(ledger_rows: DataFrame, spark) -> DataFrame:
    """Income, |Σ refunds| and |Σ fines| as three rows, 0 when empty."""
    t = ledger_rows.agg(
        F.coalesce(F.sum("income"), F.lit(0)).alias("income"),
        F.abs(F.coalesce(F.sum("refund"), F.lit(0))).alias("refunds"),
        F.abs(F.coalesce(F.sum("fine"), F.lit(0))).alias("fines"),
    )
    return t.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(n).alias("component"), F.col(n).cast(MONEY_SUM).alias("amount")) for n in ("income", "refunds", "fines")]
            )
        ).alias("c")
    ).select("c.component", "c.amount")


def latest_fines(ledger: DataFrame, n: int = LATEST_FINES) -> DataFrame:
    """The newest fine-like ledger rows (fine < 0 or a fine type), ties in
    arrival order, labelled by order or else SKU."""
    fines = ledger.filter((F.col("fine") < 0) | F.col("txn_type").contains(FINE_MARK))
    top = fines.orderBy(F.col("day").desc(), "uploaded_at", "upload_id", "sheet_no", "row_no").limit(n)
    label = F.when(F.col("stock_order") != "", F.col("stock_order")).otherwise(F.col("sku_id"))
    w = Window.orderBy(F.col("day").desc(), "uploaded_at", "upload_id", "sheet_no", "row_no")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "upload_id", "sheet_no", "row_no", "shop", "day", label.alias("label"), "amount",
    )
