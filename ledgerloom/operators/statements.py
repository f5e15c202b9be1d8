"""Cash-rule daily summaries, statements and the shop board.

Transactions and penalties are projected onto one set of columns (signed
sums and counts per kind) and stacked, so each summary is a single
aggregate over both tables.  Only the three exact transaction types count;
other types still make their day appear, with zeros.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerloom.functions import MONEY, MONEY_SUM, in_period, money, month_start
from ledgerloom.labels import REFUND, SALE, SUBSIDY
from ledgerloom.operators.shops import shop_list

SUMMARY_COLUMNS = ["shop", "day", "total_sales", "total_refunds", "total_subsidies", "total_after_sales"]
STATEMENT_SUMS = ["sales", "refunds", "subsidies", "penalties"]
STATEMENT_COUNTS = ["n_sales", "n_refunds", "n_subsidies", "n_penalties"]


def stacked_cash_facts(transactions: DataFrame, penalties: DataFrame) -> DataFrame:
    """One row per transaction or penalty with non-NULL day: shop, day and
    per-kind amounts and counts (0 where the row is another kind)."""
    t = transactions.filter(F.col("day").isNotNull())
    p = penalties.filter(F.col("day").isNotNull())
    zero = money(0)

    def kind(label: str):
        return F.col("txn_type") == label

    tx = t.select(
        "shop", "day",
        F.when(kind(SALE), F.col("amount")).otherwise(zero).alias("sales"),
        F.when(kind(REFUND), F.col("amount")).otherwise(zero).alias("refunds"),
        F.when(kind(SUBSIDY), F.col("amount")).otherwise(zero).alias("subsidies"),
        zero.alias("penalties"),
        kind(SALE).cast(LongType()).alias("n_sales"),
        kind(REFUND).cast(LongType()).alias("n_refunds"),
        kind(SUBSIDY).cast(LongType()).alias("n_subsidies"),
        F.lit(0).cast(LongType()).alias("n_penalties"),
    )
    px = p.select(
        "shop", "day",
        zero.alias("sales"), zero.alias("refunds"), zero.alias("subsidies"),
        F.col("amount").cast(MONEY).alias("penalties"),
        F.lit(0).cast(LongType()).alias("n_sales"),
        F.lit(0).cast(LongType()).alias("n_refunds"),
        F.lit(0).cast(LongType()).alias("n_subsidies"),
        F.lit(1).cast(LongType()).alias("n_penalties"),
    )
    return tx.unionByName(px)


def _sum_aggs(with_counts: bool = True) -> list:
    aggs = [F.sum(c).cast(MONEY_SUM).alias(c) for c in STATEMENT_SUMS]
    if with_counts:
        aggs += [F.sum(c).cast(LongType()).alias(c) for c in STATEMENT_COUNTS]
    return aggs


def _net(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "net", (F.col("sales") + F.col("subsidies") - F.col("refunds") - F.col("penalties")).cast(MONEY_SUM)
    )


def daily_summary(stacked: DataFrame) -> DataFrame:
    """Per (shop, day): signed sums of sales, refunds, subsidies and penalties."""
    agg = stacked.groupBy("shop", "day").agg(*_sum_aggs(with_counts=False))
    return agg.select(
        "shop", "day",
        F.col("sales").alias("total_sales"),
        F.col("refunds").alias("total_refunds"),
        F.col("subsidies").alias("total_subsidies"),
        F.col("penalties").alias("total_after_sales"),
    )


def all_shop_summary(stacked: DataFrame) -> DataFrame:
    """daily_summary rows plus, per day, a row with shop NULL summing all shops."""
    agg = stacked.groupingSets([["shop", "day"], ["day"]], "shop", "day").agg(
        *_sum_aggs(with_counts=False), F.grouping_id().alias("_g")
    )
    return agg.select(
        F.when(F.col("_g") == 0, F.col("shop")).alias("shop"),
        "day",
        F.col("sales").alias("total_sales"),
        F.col("refunds").alias("total_refunds"),
        F.col("subsidies").alias("total_subsidies"),
        F.col("penalties").alias("total_after_sales"),
    )


def daily_net_income(summary: DataFrame) -> DataFrame:
    """Income (sales + subsidies), expense (refunds + penalties) and net per
    summary row."""
    income = (F.col("total_sales") + F.col("total_subsidies")).cast(MONEY_SUM)
    expense = (F.col("total_refunds") + F.col("total_after_sales")).cast(MONEY_SUM)
    return summary.select("shop", "day", income.alias("income"), expense.alias("expense"), (income - expense).cast(MONEY_SUM).alias("net"))


def monthly_statement(stacked: DataFrame, shop: str | None, year: int, month: int) -> DataFrame:
    """One row per day of a shop-month (shop None: all shops together) with
    sums, counts and net, ascending."""
    df = stacked.filter(in_period("day", year, month))
    if shop is not None:
        df = df.filter(F.col("shop") == shop)
    return _net(df.groupBy("day").agg(*_sum_aggs())).orderBy("day")


def monthly_totals(statement: DataFrame) -> DataFrame:
    """Totals of a statement: one row, zeros when it has no days."""
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(c) for c in STATEMENT_SUMS]
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast(LongType()).alias(c) for c in STATEMENT_COUNTS]
    t = statement.agg(*sums, *counts)
    income = (F.col("sales") + F.col("subsidies")).cast(MONEY_SUM)
    expense = (F.col("refunds") + F.col("penalties")).cast(MONEY_SUM)
    return t.select(
        *STATEMENT_SUMS,
        (F.col("n_sales") + F.col("n_refunds") + F.col("n_subsidies")).cast(LongType()).alias("n_transactions"),
        "n_penalties",
        income.alias("income"),
        expense.alias("expense"),
        (income - expense).cast(MONEY_SUM).alias("net"),
    )


def statement_all_shops(stacked: DataFrame) -> DataFrame:
    """Every shop's statement at once: a row per (shop, day) and a month
    total per (shop, month) with day NULL."""
    df = stacked.withColumn("month", month_start("day"))
    agg = df.groupingSets([["shop", "month", "day"], ["shop", "month"]], "shop", "month", "day").agg(
        *_sum_aggs(), F.grouping_id().alias("_g")
    )
    agg = agg.withColumn("day", F.when(F.col("_g") == 0, F.col("day")))
    return _net(agg).select("shop", "month", "day", *STATEMENT_SUMS, *STATEMENT_COUNTS, "net")


def shop_board(summary: DataFrame, shops: DataFrame, day: _dt.date | None = None) -> DataFrame:
    """Every listed shop on one day, zero-filled, in display order, with net,
    then a total row (shop and display_order NULL).  Without a day, the
    latest day of the summary."""
    if day is not None:
        today = summary.filter(F.col("day") == F.lit(day))
    else:
        # A global aggregate has exactly one row, so broadcasting it is safe.
        latest = summary.agg(F.max("day").alias("day"))
        today = summary.join(F.broadcast(latest), "day")
    board = shop_list(shops).join(today, F.col("_shop") == F.col("shop"), "left")
    zero = money(0)
    rows = board.select(
        F.col("_shop").alias("shop"),
        F.col("display_order").cast("int").alias("display_order"),
        *[F.coalesce(c, zero).cast(MONEY_SUM).alias(c) for c in SUMMARY_COLUMNS[2:]],
    )
    agg = rows.rollup("shop", "display_order").agg(
        *[F.sum(c).cast(MONEY_SUM).alias(c) for c in SUMMARY_COLUMNS[2:]], F.grouping_id().alias("_g")
    ).filter((F.col("_g") == 0) | (F.col("_g") == 3))
    net = (F.col("total_sales") + F.col("total_subsidies") - F.col("total_refunds") - F.col("total_after_sales")).cast(MONEY_SUM)
    return agg.withColumn("net", net).orderBy(F.col("_g"), F.col("display_order")).drop("_g")


def active_days(transactions: DataFrame, penalties: DataFrame) -> DataFrame:
    """Distinct (shop, day) with any transaction or penalty."""
    t = transactions.filter(F.col("day").isNotNull()).select("shop", "day")
    p = penalties.filter(F.col("day").isNotNull()).select("shop", "day")
    return t.union(p).distinct()


def available_dates(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL days per fact table, newest first."""
    parts = [df.filter(F.col("day").isNotNull()).select(F.lit(name).alias("table"), "day") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out.distinct().orderBy("table", F.col("day").desc())
