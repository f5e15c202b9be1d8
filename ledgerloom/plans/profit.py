"""Profit report jobs (margin rules) over a folder of raw tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions import in_period
from ledgerloom.operators import profit
from ledgerloom.plans.common import AS_OF, MONTH, YEAR, MarginFacts, margin_facts


def _check_period(month: int | None, day: int | None) -> None:
    if day and not month:
        raise ValueError("a day of month needs a month")


def _stacked(facts: MarginFacts, grain: str, shop: str, year: int, month: int | None, day: int | None):
    cond = in_period("day", year, month, day)
    return profit.stacked_inputs(facts.shipments, facts.ledger, facts.daily_inputs, grain, cond, shop or None)


def shipment_profit_rows(
    facts: MarginFacts, shop: str = "", year: int = YEAR, month: int | None = None, day: int | None = None
) -> DataFrame:
    """Shipment-basis rows: daily when a month is given, else monthly."""
    _check_period(month, day)
    grain = "day" if month else "month"
    return profit.shipment_report(_stacked(facts, grain, shop, year, month, day), grain)


def payout_profit_rows(
    facts: MarginFacts, shop: str = "", year: int = YEAR, month: int | None = None, day: int | None = None
) -> DataFrame:
    """Payout-basis rows: daily when a month is given, else monthly."""
    _check_period(month, day)
    grain = "day" if month else "month"
    return profit.payout_report(_stacked(facts, grain, shop, year, month, day), grain)


def shipment_profit_daily(
    spark: SparkSession, data_dir: str, shop: str = "", year: int = YEAR, month: int = MONTH,
    as_of: _dt.date = AS_OF,
) -> DataFrame:
    """Daily shipment-basis profit for a shop (blank: all) in one month."""
    return shipment_profit_rows(margin_facts(spark, data_dir, as_of), shop, year, month)


def shipment_profit_monthly(
    spark: SparkSession, data_dir: str, shop: str = "", year: int = YEAR, as_of: _dt.date = AS_OF
) -> DataFrame:
    """Monthly shipment-basis profit for a shop (blank: all) in one year."""
    return shipment_profit_rows(margin_facts(spark, data_dir, as_of), shop, year)


def shipment_profit_total(
    spark: SparkSession, data_dir: str, shop: str = "", year: int = YEAR, month: int | None = None,
    as_of: _dt.date = AS_OF,
) -> DataFrame:
    """Total row of the shipment-basis report (monthly unless a month is given)."""
    return profit.shipment_total(shipment_profit_rows(margin_facts(spark, data_dir, as_of), shop, year, month))


def payout_profit_daily(
    spark: SparkSession, data_dir: str, shop: str = "", year: int = YEAR, month: int = MONTH,
    as_of: _dt.date = AS_OF,
) -> DataFrame:
    """Daily payout-basis profit for a shop (blank: all) in one month."""
    return payout_profit_rows(margin_facts(spark, data_dir, as_of), shop, year, month)


def payout_profit_monthly(
    spark: SparkSession, data_dir: str, shop: str = "", year: int = YEAR, as_of: _dt.date = AS_OF
) -> DataFrame:
    """What the seller earned each month of a year on the payout basis."""
    return payout_profit_rows(margin_facts(spark, data_dir, as_of), shop, year)


def payout_profit_total(
    spark: SparkSession, data_dir: str, shop: str = "", year: int = YEAR, month: int | None = None,
    as_of: _dt.date = AS_OF,
) -> DataFrame:
    """Total row of the payout-basis report (monthly unless a month is given)."""
    return profit.payout_total(payout_profit_rows(margin_facts(spark, data_dir, as_of), shop, year, month))


def payout_profit_by_shop_month(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Payout-basis profit for every shop and month, plus all-shop rows."""
    facts = margin_facts(spark, data_dir, as_of)
    stacked = profit.stacked_inputs(facts.shipments, facts.ledger, facts.daily_inputs, "month")
    return profit.payout_by_shop_month(stacked)


def product_profit(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Payout-basis profit of every product, per shop and SKU."""
    f = margin_facts(spark, data_dir, as_of)
    return profit.product_profit(f.shipments, f.ledger)
