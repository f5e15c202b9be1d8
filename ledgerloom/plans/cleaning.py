"""Cleaning steps as jobs over the raw export tables.

Each job applies one cleaning rule to every row of the tables it reads, so a
data team can inspect what a rule does to the whole export history.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import (
    amount_or_zero,
    cash_class,
    clean_text,
    filler_to_null,
    is_filler,
    margin_class,
    normalize_id,
    order_day_cash,
    order_day_margin,
    posting_day_cash,
    posting_day_margin,
    quantity_cash,
    quantity_margin,
    split_order_cash,
    split_order_margin,
    strip_ws,
)
from ledgerloom.labels import DEFAULT_CURRENCY, DEFAULT_ORDER_TYPE, DEFAULT_TXN_TYPE
from ledgerloom.operators import margin
from ledgerloom.operators.ordering import first_row_per_key
from ledgerloom.plans.common import AS_OF
from ledgerloom.sources.raw import RawTables, distinct_lines, uploads_arrival

def coerce_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity text of payout and shipment lines as whole units, both rules."""
    raw = RawTables(spark, data_dir)
    parts = []
    for table, name in (("payout", "payout_rows"), ("shipment", "shipment_rows")):
        both = F.array(*[
            F.struct(F.lit(rules).alias("rules"), fn("qty_text").alias("quantity"))
            for rules, fn in (("cash", quantity_cash), ("margin", quantity_margin))
        ])
        lines = raw.rows(name).select(F.lit(table).alias("table"), "upload_id", "sheet_no", "row_no", F.inline(both))
        parts.append(lines.select("rules", "table", "upload_id", "sheet_no", "row_no", "quantity"))
    return parts[0].unionByName(parts[1])


def split_order_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment order cells split into stock order and quantity, both rules."""
    rows = RawTables(spark, data_dir).rows("shipment_rows").filter(F.col("order_cell").isNotNull())
    parts = []
    for rules, fn in (("cash", split_order_cash), ("margin", split_order_margin)):
        so, qty = fn("order_cell")
        parts.append(rows.select(F.lit(rules).alias("rules"), "upload_id", "row_no", so.alias("stock_order"), qty.alias("quantity")))
    return parts[0].unionByName(parts[1])


def derive_order_dates(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Order dates read from every distinct stock order, both rules."""
    orders = RawTables(spark, data_dir).table("payout_rows").select(
        F.coalesce(strip_ws("stock_order"), F.lit("")).alias("stock_order")
    ).distinct()
    cash_day = order_day_cash("stock_order")
    margin_day = order_day_margin("stock_order")
    cash = orders.select(F.lit("cash").alias("rules"), "stock_order", cash_day.alias("day"), F.lit(False).alias("defaulted"))
    marg = orders.select(
        F.lit("margin").alias("rules"), "stock_order",
        F.coalesce(margin_day, F.lit(as_of)).alias("day"), margin_day.isNull().alias("defaulted"),
    )
    return cash.unionByName(marg)


def derive_posting_dates(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Posting dates read from every distinct posting time, both rules."""
    raw = RawTables(spark, data_dir)
    texts = (
        raw.table("payout_rows").select("posted_at")
        .union(raw.table("fine_rows").select("posted_at"))
        .select(F.coalesce("posted_at", F.lit("")).alias("posted_at"))
        .distinct()
    )
    cash_day = posting_day_cash("posted_at")
    margin_day = posting_day_margin("posted_at")
    cash = texts.select(F.lit("cash").alias("rules"), "posted_at", cash_day.alias("day"), F.lit(False).alias("defaulted"))
    marg = texts.select(
        F.lit("margin").alias("rules"), "posted_at",
        F.coalesce(margin_day, F.lit(as_of)).alias("day"), margin_day.isNull().alias("defaulted"),
    )
    return cash.unionByName(marg)


def classify_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every distinct transaction type, both rules."""
    types = RawTables(spark, data_dir).table("payout_rows").select(
        F.coalesce(strip_ws("txn_type"), F.lit("")).alias("txn_type")
    ).distinct()
    cash = types.select(F.lit("cash").alias("rules"), "txn_type", cash_class("txn_type").alias("class"))
    marg = types.select(F.lit("margin").alias("rules"), "txn_type", margin_class("txn_type").alias("class"))
    return cash.unionByName(marg)


def normalize_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw product id with its normalised form."""
    raw = RawTables(spark, data_dir)
    parts = []
    for table, cols in (("shipment_rows", ("spu_id", "skc_id", "sku_id")), ("payout_rows", ("sku_id",))):
        t = raw.table(table)
        for c in cols:
            parts.append(t.select(F.lit(c).alias("column"), F.col(c).alias("raw")).filter(F.col("raw").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct().select("column", "raw", normalize_id("raw").alias("id"))


def drop_filler_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment rows that are not pure filler, with cleaned custom SKU and name."""
    rows = RawTables(spark, data_dir).rows("shipment_rows")
    sku = filler_to_null("custom_sku")
    kept = rows.filter(~(sku.isNull() & is_filler("goods_name")))
    return kept.select("upload_id", "sheet_no", "row_no", sku.alias("custom_sku"), clean_text("goods_name").alias("goods_name"))


def fill_merged_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and shop cells carried down over merged (NULL) cells per file."""
    rows = RawTables(spark, data_dir).rows("shipment_rows")
    return margin.fill_merged_cells(rows).select("upload_id", "sheet_no", "row_no", "order_cell", "shop_cell")


def keep_first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest-arriving shipment row per custom SKU; rows without one kept."""
    raw = RawTables(spark, data_dir)
    rows = distinct_lines(raw.table("shipment_rows")).join(uploads_arrival(raw.uploads), "upload_id")
    cleaned = rows.select("upload_id", "sheet_no", "row_no", "uploaded_at", filler_to_null("custom_sku").alias("custom_sku"))
    return first_row_per_key(cleaned, ["custom_sku"]).select("upload_id", "sheet_no", "row_no", "custom_sku")


# Text columns of the transaction export and the value a missing column takes.
TRANSACTION_TEXT_DEFAULTS = {
    "stock_order": "", "order_id": "", "after_sale_id": "", "order_type": DEFAULT_ORDER_TYPE,
    "sku_id": "", "sku_code": "", "goods_name": "", "spec": "", "txn_type": DEFAULT_TXN_TYPE,
    "currency": DEFAULT_CURRENCY, "posted_at": "",
}


def clean_text_cells(rows: DataFrame) -> DataFrame:
    """Every text cell of a transaction export trimmed; NULL cells become '';
    a column the file lacks takes its default."""
    cols = []
    for c, default in TRANSACTION_TEXT_DEFAULTS.items():
        cols.append(clean_text(c).alias(c) if c in rows.columns else F.lit(default).alias(c))
    return rows.select("upload_id", "sheet_no", "row_no", *cols)


def clean_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction export cells trimmed of white space."""
    return clean_text_cells(RawTables(spark, data_dir).rows("payout_rows"))


def coerce_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount cells of the transaction export as exact signed decimals."""
    rows = RawTables(spark, data_dir).rows("payout_rows")
    return rows.select(
        "upload_id", "sheet_no", "row_no",
        amount_or_zero("amount_text").alias("amount"),
        amount_or_zero("coupon_text").alias("coupon"),
        amount_or_zero("store_coupon_text").alias("store_coupon"),
        amount_or_zero("declared_discount_text").alias("declared_discount"),
    )
