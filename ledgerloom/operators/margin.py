"""Loading exports under the margin rules.

The margin rules are tolerant: merged cells are filled down, quantities are
read from order cells or quantity columns, placeholder rows are dropped,
undatable lines get the as-of day, and each kind of line is deduplicated
across all shops in arrival order:

* shipments by custom SKU (lines without one are never deduplicated),
* transactions by (sku_id, day, txn_type, stock_order, amount),
* fines by violation id.

Shipments are priced from the catalogue at load time; a variant the
catalogue lacks inherits the prices of the first priced sibling with the same
shop and SKC and joins the catalogue.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerloom.functions import (
    MONEY,
    amount_or_zero,
    filler_to_null,
    is_filler,
    margin_class,
    money,
    order_day_margin,
    posting_day_margin,
    quantity_margin,
    split_order_margin,
    strip_ws,
)
from ledgerloom.labels import FINE_TYPE
from ledgerloom.operators.ordering import fill_down, first_row_per_key
from ledgerloom.sources.raw import with_upload

SHIPMENT_COLUMNS = [
    "upload_id", "sheet_no", "row_no", "shop", "stock_order", "custom_sku", "spu_id", "skc_id",
    "name", "spec", "quantity", "declared_total", "cost_total", "day", "day_defaulted",
]
LEDGER_COLUMNS = [
    "upload_id", "sheet_no", "row_no", "shop", "stock_order", "sku_id", "day", "txn_type",
    "amount", "income", "refund", "subsidy", "fine", "violation_id", "day_defaulted",
]
VARIANT_KEY = ["shop", "spu_id", "skc_id", "spec"]


def _blank_null(c: str):
    return F.coalesce(F.col(c), F.lit(""))


def _dated(df: DataFrame, day, as_of: _dt.date) -> DataFrame:
    """Add ``day`` (``as_of`` when undatable) and ``day_defaulted``."""
    with_d = df.select("*", day.alias("_d"))
    return with_d.select(
        *[c for c in df.columns if c != "day"],
        F.coalesce(F.col("_d"), F.lit(as_of)).alias("day"),
        F.col("_d").isNull().alias("day_defaulted"),
    )


# --------------------------------------------------------------------------
# Shipments
# --------------------------------------------------------------------------


def fill_merged_cells(shipment_rows: DataFrame) -> DataFrame:
    """Carry order and shop cells down over the NULLs of merged ranges,
    within each file sheet."""
    return fill_down(shipment_rows, ["upload_id", "sheet_no"], "row_no", ["order_cell", "shop_cell"])


def shipment_lines(shipment_rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Every shipment line cleaned, with ``rejected`` true on filler rows.

    The shop is the upload's shop; the file's own shop column is only filled
    down, never used.  Repeated copies of a file line are not removed here
    (the load collapses them).
    """
    filled = fill_merged_cells(shipment_rows)
    tagged = with_upload(filled, uploads)
    stock_order, cell_qty = split_order_margin("order_cell")
    qty = F.when(F.col("qty_text").isNotNull(), quantity_margin("qty_text")).otherwise(cell_qty)
    sku = filler_to_null("custom_sku")
    name = F.coalesce(strip_ws("goods_name"), F.lit(""))
    return tagged.select(
        "upload_id", "sheet_no", "row_no", "uploaded_at",
        F.col("upload_shop").alias("shop"),
        stock_order.alias("stock_order"),
        sku.alias("custom_sku"),
        _blank_null("spu_id").alias("spu_id"),
        _blank_null("skc_id").alias("skc_id"),
        _blank_null("sku_id").alias("sku_id"),
        name.alias("name"),
        _blank_null("spec").alias("spec"),
        qty.alias("quantity"),
        (sku.isNull() & is_filler("goods_name")).alias("rejected"),
    )


def dedupe_shipments(lines: DataFrame) -> DataFrame:
    """Loaded shipment lines: fillers dropped, and only the first line of
    each custom SKU (across all shops, in arrival order) kept."""
    kept = lines.filter(~F.col("rejected")).drop("rejected")
    return first_row_per_key(kept, ["custom_sku"])


def catalogue_by_variant(products: DataFrame) -> DataFrame:
    """One catalogue row per (shop, spu_id, skc_id, spec), lowest product_id."""
    keyed = products.select(
        "product_id",
        F.col("shop_name").alias("shop"),
        _blank_null("spu_id").alias("spu_id"),
        _blank_null("skc_id").alias("skc_id"),
        _blank_null("spec").alias("spec"),
        "declared_price",
        "cost_price",
    )
    return keyed.groupBy(*VARIANT_KEY).agg(
        F.min_by(F.struct("declared_price", "cost_price", "product_id"), F.col("product_id")).alias("_p")
    ).select(*VARIANT_KEY, "_p.declared_price", "_p.cost_price", "_p.product_id")


def price_donors(products: DataFrame) -> DataFrame:
    """Per (shop, skc_id): prices of the lowest product_id with either
    price above 0."""
    priced = products.filter((F.col("declared_price") > 0) | (F.col("cost_price") > 0))
    return (
        priced.select(
            F.col("shop_name").alias("shop"),
            _blank_null("skc_id").alias("skc_id"),
            "product_id",
            "declared_price",
            "cost_price",
        )
        .groupBy("shop", "skc_id")
        .agg(F.min_by(F.struct("declared_price", "cost_price"), F.col("product_id")).alias("_d"))
        .select(
            "shop", "skc_id",
            F.col("_d.declared_price").alias("donor_declared"),
            F.col("_d.cost_price").alias("donor_cost"),
        )
    )


def catalogue_table(products: DataFrame, new_products: DataFrame) -> DataFrame:
    """The margin catalogue after a load: product_prices rows (keys with NULL
    as '') followed by the variants the load registered (no product_id)."""
    known = products.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("shop_name").alias("shop"),
        _blank_null("spu_id").alias("spu_id"),
        _blank_null("skc_id").alias("skc_id"),
        F.col("sku_id"),
        F.col("name"),
        _blank_null("spec").alias("spec"),
        F.col("declared_price").cast(MONEY).alias("declared_price"),
        F.col("cost_price").cast(MONEY).alias("cost_price"),
    )
    new = new_products.select(
        F.lit(None).cast("bigint").alias("product_id"), "shop", "spu_id", "skc_id",
        F.lit(None).cast("string").alias("sku_id"), "name", "spec", "declared_price", "cost_price",
    )
    return known.unionByName(new)


def inherit_prices(loaded: DataFrame, products: DataFrame) -> DataFrame:
    """Variants of loaded shipments that the catalogue lacks, with the prices
    they inherit and the name of their first line."""
    first_seen = loaded.groupBy(*VARIANT_KEY).agg(
        F.min(F.struct("uploaded_at", "upload_id", "sheet_no", "row_no", "name")).alias("_f")
    )
    unseen = first_seen.join(catalogue_by_variant(products).select(*VARIANT_KEY), VARIANT_KEY, "left_anti")
    return unseen.join(price_donors(products), ["shop", "skc_id"], "left").select(
        *VARIANT_KEY,
        F.col("_f.name").alias("name"),
        F.coalesce("donor_declared", money(0)).cast(MONEY).alias("declared_price"),
        F.coalesce("donor_cost", money(0)).cast(MONEY).alias("cost_price"),
    )


def price_lines(loaded: DataFrame, products: DataFrame) -> DataFrame:
    """Unit prices and totals for loaded lines.

    A variant in the catalogue takes its prices (lowest product_id); an
    unseen variant takes its shop-and-SKC donor's prices, the same values
    it is registered with; otherwise 0.  Totals are quantity x unit price.
    """
    known = catalogue_by_variant(products).select(
        *VARIANT_KEY,
        F.col("declared_price").alias("cat_declared"),
        F.col("cost_price").alias("cat_cost"),
        F.lit(True).alias("_known"),
    )
    priced = loaded.join(known, VARIANT_KEY, "left").join(price_donors(products), ["shop", "skc_id"], "left")
    unit_declared = F.coalesce(
        F.when(F.col("_known"), F.col("cat_declared")).otherwise(F.col("donor_declared")), money(0)
    ).cast(MONEY)
    unit_cost = F.coalesce(
        F.when(F.col("_known"), F.col("cat_cost")).otherwise(F.col("donor_cost")), money(0)
    ).cast(MONEY)
    units = priced.select(*loaded.columns, unit_declared.alias("unit_declared"), unit_cost.alias("unit_cost"))
    return units.select(
        "*",
        (F.col("quantity") * F.col("unit_declared")).try_cast(MONEY).alias("declared_total"),
        (F.col("quantity") * F.col("unit_cost")).try_cast(MONEY).alias("cost_total"),
    )


def load_shipments(
    shipment_rows: DataFrame, uploads: DataFrame, products: DataFrame, as_of: _dt.date
) -> DataFrame:
    """Loaded, priced and dated shipments (SHIPMENT_COLUMNS plus
    sku_id, uploaded_at, unit_declared and unit_cost)."""
    loaded = dedupe_shipments(shipment_lines(shipment_rows, uploads))
    priced = price_lines(loaded, products)
    dated = _dated(priced, order_day_margin("stock_order"), as_of)
    return dated.select(*SHIPMENT_COLUMNS, "sku_id", "uploaded_at", "unit_declared", "unit_cost")


# --------------------------------------------------------------------------
# Ledger: transactions and fines
# --------------------------------------------------------------------------

TRANSACTION_KEY = ["sku_id", "day", "txn_type", "stock_order", "amount"]


def transaction_lines(payout_rows: DataFrame, uploads: DataFrame, as_of: _dt.date) -> DataFrame:
    """Transaction lines cleaned, dated and classified (before dedup)."""
    tagged = with_upload(payout_rows, uploads)
    cleaned = tagged.select(
        "upload_id", "sheet_no", "row_no", "uploaded_at",
        F.col("upload_shop").alias("shop"),
        F.coalesce(strip_ws("stock_order"), F.lit("")).alias("stock_order"),
        _blank_null("sku_id").alias("sku_id"),
        F.coalesce(strip_ws("txn_type"), F.lit("")).alias("txn_type"),
        amount_or_zero("amount_text").alias("amount"),
    )
    dated = _dated(cleaned, order_day_margin("stock_order"), as_of)
    cls = margin_class("txn_type")
    zero = money(0)
    return dated.select(
        "upload_id", "sheet_no", "row_no", "uploaded_at", "shop", "stock_order", "sku_id", "day",
        "txn_type", "amount",
        F.when(cls == "income", F.col("amount")).otherwise(zero).alias("income"),
        F.when(cls == "refund", F.col("amount")).otherwise(zero).alias("refund"),
        F.when(cls == "subsidy", F.col("amount")).otherwise(zero).alias("subsidy"),
        zero.alias("fine"),
        F.lit(None).cast(StringType()).alias("violation_id"),
        "day_defaulted",
    )


def fine_lines(fine_rows: DataFrame, uploads: DataFrame, as_of: _dt.date) -> DataFrame:
    """Fine lines cleaned and dated (before dedup); ``violation_id`` is NULL
    on lines without one, which are rejected."""
    tagged = with_upload(fine_rows, uploads)
    vid = strip_ws("violation_id")
    cleaned = tagged.select(
        "upload_id", "sheet_no", "row_no", "uploaded_at",
        F.col("upload_shop").alias("shop"),
        F.when(vid != "", vid).alias("violation_id"),
        _blank_null("sku_id").alias("sku_id"),
        amount_or_zero("amount_text").alias("amount"),
        "posted_at",
    )
    dated = _dated(cleaned, posting_day_margin("posted_at"), as_of)
    zero = money(0)
    return dated.select(
        "upload_id", "sheet_no", "row_no", "uploaded_at", "shop",
        F.lit("").alias("stock_order"),
        "sku_id", "day",
        F.lit(FINE_TYPE).alias("txn_type"),
        "amount",
        zero.alias("income"), zero.alias("refund"), zero.alias("subsidy"),
        F.col("amount").alias("fine"),
        "violation_id",
        "day_defaulted",
    )


def load_transactions(payout_rows: DataFrame, uploads: DataFrame, as_of: _dt.date) -> DataFrame:
    """Loaded transaction lines: the first line of each (sku_id, day,
    txn_type, stock_order, amount) across all shops (LEDGER_COLUMNS plus
    uploaded_at)."""
    return first_row_per_key(transaction_lines(payout_rows, uploads, as_of), TRANSACTION_KEY)


def load_fines(fine_rows: DataFrame, uploads: DataFrame, as_of: _dt.date) -> DataFrame:
    """Loaded fine lines: the first line of each violation id; lines without
    one are rejected (LEDGER_COLUMNS plus uploaded_at)."""
    lines = fine_lines(fine_rows, uploads, as_of)
    return first_row_per_key(lines.filter(F.col("violation_id").isNotNull()), ["violation_id"])


def unified_ledger(
    payout_rows: DataFrame, fine_rows: DataFrame, uploads: DataFrame, as_of: _dt.date
) -> DataFrame:
    """Transactions and fines as one ledger with income, refund, subsidy and
    fine columns (plus uploaded_at for arrival order)."""
    return load_transactions(payout_rows, uploads, as_of).unionByName(load_fines(fine_rows, uploads, as_of))


# --------------------------------------------------------------------------
# Hand-entered daily figures
# --------------------------------------------------------------------------

DAILY_FIELDS = ["activity", "service", "ad", "delivery_fine", "manual_cost"]


def daily_entry_status(entries: DataFrame) -> DataFrame:
    """Entries with their day and a ``rejected`` flag (all-shop or blank shop,
    or a day that is not a valid yyyy-MM-dd date)."""
    from ledgerloom.functions import strict_day
    from ledgerloom.labels import ALL_SHOPS

    day = strict_day("day_text")
    shop = F.col("shop_name")
    bad_shop = shop.isNull() | (shop == ALL_SHOPS) | (strip_ws(shop) == "")
    return entries.withColumn("day", day).withColumn("rejected", bad_shop | day.isNull())


def upsert_daily_inputs(entries: DataFrame) -> DataFrame:
    """Per (shop, day): the last supplied value of each field, in entry order.

    Unsupplied fields are 0, except manual cost which stays NULL.
    """
    ok = daily_entry_status(entries).filter(~F.col("rejected"))
    order = F.struct("entered_at", "entry_id")
    latest = [
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in DAILY_FIELDS
    ]
    agg = ok.groupBy(F.col("shop_name").alias("shop"), "day").agg(*latest)
    return agg.select(
        "shop",
        "day",
        *[F.coalesce(c, money(0)).cast(MONEY).alias(c) for c in DAILY_FIELDS[:4]],
        F.col("manual_cost").cast(MONEY).alias("manual_cost"),
    )
