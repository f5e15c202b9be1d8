"""Profit reports on the shipment basis and on the payout basis.

Each report needs three independent inputs per period: shipments (units,
declared value, cost), the ledger (income, refunds, subsidies, fines and row
count) and the hand-entered daily figures (activity revenue, service, ads,
delivery fines, manual cost).  Joining raw rows would multiply amounts, so
each input is projected onto one shared set of columns, the three
projections are stacked, and a single aggregate sums them per period.  That
is one shuffle of pre-aggregated partial sums instead of three aggregates
and two joins.

Manual cost applies by day only: on a daily row the chosen shops' summed
manual cost replaces the computed cost when it is above 0; monthly rows
always use the computed cost.  Months are summed straight from the facts,
never from daily rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerloom.functions import MONEY, MONEY_SUM, month_start, ratio, strip_ws

AMOUNTS = [
    "declared", "cost", "activity", "service", "ad", "delivery_fine", "manual_cost",
    "income", "subsidy", "refund_sum", "fine",
]
COUNTS = ["qty", "ship_rows", "n"]

SHIPMENT_REPORT = [
    "qty", "declared", "cost", "activity", "service", "ad", "fine", "refund", "gross_profit",
    "roi", "declared_per_ticket", "profit_per_ticket", "refund_rate", "actual_discount_rate",
    "ad_sales_ratio", "ad_profit_ratio", "cost_sales_ratio", "sales_profit_rate",
]
PAYOUT_REPORT = [
    "qty", "declared", "cost", "activity", "service", "ad", "delivery_fine", "income", "subsidy",
    "refund", "fine", "n", "gross_profit", "roi", "declared_per_ticket", "profit_per_ticket",
    "refund_rate", "activity_discount", "settle_count_ratio", "settle_amount_discount",
    "settle_amount_progress", "discount_diff", "after_sales_rate", "delivery_fine_rate",
]
SHOP_MONTH_REPORT = [
    "shop", "month", "qty", "income", "refund", "fine", "cost", "ad", "gross_profit", "roi",
    "refund_rate", "settle_count_ratio",
]


def _zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def _project(df: DataFrame, period: Column, values: dict[str, Column]) -> DataFrame:
    cols = [F.col("shop"), period.alias("period")]
    for c in COUNTS:
        cols.append(values.get(c, F.lit(0).cast(LongType())).cast(LongType()).alias(c))
    for c in AMOUNTS:
        default = F.lit(None).cast(MONEY) if c == "manual_cost" else _zero_money()
        cols.append(values.get(c, default).cast(MONEY).alias(c))
    return df.select(*cols)


def stacked_inputs(
    shipments: DataFrame,
    ledger: DataFrame,
    daily_inputs: DataFrame,
    grain: str,
    period_filter: Column | None = None,
    shop: str | None = None,
) -> DataFrame:
    """The three inputs projected onto shared columns, one row per fact.

    ``grain`` is 'day' or 'month'; ``period_filter`` applies to the fact's
    day (pushed down to each scan); ``shop`` None or blank means all shops.
    """

    def period(df: DataFrame) -> Column:
        return F.col("day") if grain == "day" else month_start("day")

    def restrict(df: DataFrame) -> DataFrame:
        if period_filter is not None:
            df = df.filter(period_filter)
        if shop:
            df = df.filter(F.col("shop") == shop)
        return df

    s = restrict(shipments)
    l = restrict(ledger)
    d = restrict(daily_inputs)
    parts = [
        _project(s, period(s), {
            "qty": F.col("quantity"), "ship_rows": F.lit(1),
            "declared": F.col("declared_total"), "cost": F.col("cost_total"),
        }),
        _project(l, period(l), {
            "n": F.lit(1), "income": F.col("income"), "subsidy": F.col("subsidy"),
            "refund_sum": F.col("refund"), "fine": F.col("fine"),
        }),
        _project(d, period(d), {
            "activity": F.col("activity"), "service": F.col("service"), "ad": F.col("ad"),
            "delivery_fine": F.col("delivery_fine"), "manual_cost": F.col("manual_cost"),
        }),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _sums() -> list[Column]:
    aggs = [F.sum(c).cast(LongType()).alias(c) for c in COUNTS]
    for c in AMOUNTS:
        if c == "manual_cost":
            aggs.append(F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(c))
        else:
            aggs.append(F.sum(c).cast(MONEY_SUM).alias(c))
    return aggs


def period_sums(stacked: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Sum the stacked inputs per period (and any extra keys)."""
    return stacked.groupBy(*by).agg(*_sums())


def _m(c: str) -> Column:
    return F.col(c).cast(MONEY_SUM)


def shipment_metrics(df: DataFrame) -> DataFrame:
    """Shipment-basis profit and ratios from summed inputs.

    Expects qty, declared, cost, activity, service, ad, fine and refund.
    """
    gp = (
        F.col("activity") - F.col("cost") - F.col("service") - F.col("fine") - F.col("refund") - F.col("ad")
    ).cast(MONEY_SUM)
    df = df.withColumn("gross_profit", gp)
    return df.select("*", *_shipment_ratios(F.col("gross_profit")))


def _shipment_ratios(gp: Column) -> list[Column]:
    return [
        ratio(gp, "cost").alias("roi"),
        ratio("declared", "qty").alias("declared_per_ticket"),
        ratio(gp, "qty").alias("profit_per_ticket"),
        ratio("refund", "activity").alias("refund_rate"),
        ratio("activity", "declared").alias("actual_discount_rate"),
        ratio("ad", "activity").alias("ad_sales_ratio"),
        ratio("ad", gp).alias("ad_profit_ratio"),
        ratio("cost", "activity").alias("cost_sales_ratio"),
        ratio(gp, "activity").alias("sales_profit_rate"),
    ]


def payout_metrics(df: DataFrame, with_discount_diff: bool, gross_profit: bool = True) -> DataFrame:
    """Payout-basis profit and ratios from summed inputs.

    Expects qty, declared, cost, activity, service, ad, delivery_fine,
    income, subsidy, refund, fine and n.  ``gross_profit`` False keeps an
    existing gross_profit column (totals sum it over listed rows).
    """
    if gross_profit:
        gp = (
            F.col("income") - F.col("ad") - F.col("cost") - F.col("service") - F.col("refund")
            - F.col("subsidy") - F.abs(F.col("fine")) - F.col("delivery_fine")
        ).cast(MONEY_SUM)
        df = df.withColumn("gross_profit", gp)
    diff = (ratio("income", "declared") - ratio("activity", "declared")) if with_discount_diff else F.lit(0.0)
    gpc = F.col("gross_profit")
    return df.select(
        "*",
        ratio(gpc, F.col("cost") + F.col("service")).alias("roi"),
        ratio("declared", "qty").alias("declared_per_ticket"),
        ratio(gpc, "qty").alias("profit_per_ticket"),
        ratio("refund", "income").alias("refund_rate"),
        ratio("activity", "declared").alias("activity_discount"),
        ratio("n", "qty").alias("settle_count_ratio"),
        ratio("income", "declared").alias("settle_amount_discount"),
        ratio("income", "activity").alias("settle_amount_progress"),
        diff.alias("discount_diff"),
        ratio(F.abs(F.col("fine")), F.col("income")).alias("after_sales_rate"),
        ratio("delivery_fine", "income").alias("delivery_fine_rate"),
    )


def _finish_inputs(sums: DataFrame, use_manual: bool) -> DataFrame:
    """Refund magnitude after summing, manual-cost override, money types."""
    cost = F.col("cost")
    if use_manual:
        cost = F.when(F.col("manual_cost") > 0, F.col("manual_cost")).otherwise(cost)
    money_cols = ["declared", "activity", "service", "ad", "delivery_fine", "income", "subsidy", "fine"]
    keep = [c for c in sums.columns if c not in money_cols + ["cost"]]
    return sums.select(
        *keep,
        cost.cast(MONEY_SUM).alias("cost"),
        *[_m(c).alias(c) for c in money_cols],
        F.abs(F.col("refund_sum")).cast(MONEY_SUM).alias("refund"),
    )


def shipment_report(stacked: DataFrame, grain: str) -> DataFrame:
    """Shipment-basis rows, newest first.

    Daily: one row per day with shipments, manual cost applied.  Monthly:
    one row per month with units or activity above 0.
    """
    sums = _finish_inputs(period_sums(stacked), use_manual=(grain == "day"))
    if grain == "day":
        sums = sums.filter(F.col("ship_rows") > 0)
    else:
        sums = sums.filter((F.col("qty") > 0) | (F.col("activity") > 0))
    label = "day" if grain == "day" else "month"
    return shipment_metrics(sums).select(F.col("period").alias(label), *SHIPMENT_REPORT).orderBy(F.col(label).desc())


def payout_report(stacked: DataFrame, grain: str) -> DataFrame:
    """Payout-basis rows, newest first.

    Daily: one row per day with ledger rows, manual cost applied.  Monthly:
    one row per month with income or units other than 0, discount_diff 0.
    """
    sums = _finish_inputs(period_sums(stacked), use_manual=(grain == "day"))
    if grain == "day":
        sums = sums.filter(F.col("n") > 0)
    else:
        sums = sums.filter((F.col("income") != 0) | (F.col("qty") != 0))
    label = "day" if grain == "day" else "month"
    return payout_metrics(sums, with_discount_diff=(grain == "day")).select(
        F.col("period").alias(label), *PAYOUT_REPORT
    ).orderBy(F.col(label).desc())


_SHIPMENT_SUMMED = ["qty", "declared", "cost", "activity", "service", "ad", "fine", "refund", "gross_profit"]
_PAYOUT_SUMMED = [
    "qty", "declared", "cost", "activity", "service", "ad", "delivery_fine", "income", "subsidy",
    "refund", "fine", "n", "gross_profit",
]


def _total(report: DataFrame, summed: Sequence[str]) -> DataFrame:
    aggs = []
    for c in summed:
        if c in ("qty", "n"):
            aggs.append(F.sum(c).cast(LongType()).alias(c))
        else:
            aggs.append(F.sum(c).cast(MONEY_SUM).alias(c))
    aggs.append(F.count(F.lit(1)).alias("_rows"))
    # A global aggregate always yields a row; an empty report has no total.
    return report.agg(*aggs).filter(F.col("_rows") > 0).drop("_rows")


def shipment_total(report: DataFrame) -> DataFrame:
    """Total row over listed shipment-basis rows, ratios recomputed."""
    totals = _total(report, _SHIPMENT_SUMMED)
    return totals.select("*", *_shipment_ratios(F.col("gross_profit"))).select(*SHIPMENT_REPORT)


def payout_total(report: DataFrame) -> DataFrame:
    """Total row over listed payout-basis rows, ratios recomputed,
    discount_diff 0."""
    totals = _total(report, _PAYOUT_SUMMED)
    return payout_metrics(totals, with_discount_diff=False, gross_profit=False).select(*PAYOUT_REPORT)


def payout_by_shop_month(stacked_by_month: DataFrame) -> DataFrame:
    """Payout-basis monthly rows per shop, plus an all-shops row per month
    (shop NULL) computed from every shop's facts."""
    sums = stacked_by_month.groupingSets([["shop", "period"], ["period"]], "shop", "period").agg(
        *_sums(), F.grouping_id().alias("_g")
    )
    sums = sums.withColumn("shop", F.when(F.col("_g") == 0, F.col("shop")))
    df = _finish_inputs(sums, use_manual=False).filter((F.col("income") != 0) | (F.col("qty") != 0))
    return payout_metrics(df, with_discount_diff=False).select(
        "shop", F.col("period").alias("month"), *SHOP_MONTH_REPORT[2:]
    )


def product_profit(shipments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Payout-basis profit per shop and SKU over all days.

    Costs that belong to a shop (ads, service, delivery fines) are left out.
    Lines without an SKU form the row ``''``.
    """
    sku = F.regexp_replace(F.coalesce(strip_ws("sku_id"), F.lit("")), r"^([0-9]+)\.0$", "$1").alias("sku_id")
    arrival = F.struct("uploaded_at", "upload_id", "sheet_no", "row_no").alias("arrival")
    shipped = shipments.select("shop", sku, "name", arrival, F.col("quantity").alias("qty"), F.col("cost_total").alias("cost"))
    paid = ledger.select("shop", sku, "income", "subsidy", "refund", "fine")
    total = {c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM) for c in ("cost", "income", "refund", "subsidy", "fine")}
    sums = shipped.unionByName(paid, allowMissingColumns=True).groupBy("shop", "sku_id").agg(
        F.min_by("name", "arrival").alias("name"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast(LongType()).alias("qty"),
        *[(F.abs(t) if c in ("refund", "fine") else t).alias(c) for c, t in total.items()],
    )
    gross = F.col("income") - F.col("cost") - F.col("refund") - F.col("subsidy") - F.col("fine")
    return sums.withColumn("gross_profit", gross.cast(MONEY_SUM)).select(
        "*", ratio("gross_profit", "cost").alias("roi"), ratio("refund", "income").alias("refund_rate")
    )
