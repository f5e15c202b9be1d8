"""Loading exports under the cash rules.

The cash rules are strict: only uploads of a known shop load, text cells are
trimmed (but for a transaction's posting time, which stays as exported), amounts must be plain decimals, dates come from the stock order or
the posting time, and duplicates are judged per upload -- a line is skipped
when an earlier upload already loaded an equal key, while lines of one upload
never skip each other (except shipments, where the first line of a key wins
outright).

Keys:

* transactions (shop, sku_id, posted_at, txn_type, day),
* penalties (shop, violation_id, sku_id, posted_at, day),
* shipments (shop, stock_order, sku_id).

A NULL day never equals anything, so such lines always load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import (
    MONEY,
    amount_or_zero,
    clean_text,
    money,
    order_day_cash,
    plain_decimal,
    posting_day_cash,
    quantity_cash,
    split_order_cash,
    strip_ws,
)
from ledgerloom.operators.ordering import ARRIVAL, earliest_upload_per_key, first_row_per_key
from ledgerloom.operators.shops import attach_shops
from ledgerloom.sources.raw import distinct_lines, with_upload

TRANSACTION_COLUMNS = [
    "upload_id", "sheet_no", "row_no", "shop", "stock_order", "order_id", "after_sale_id",
    "order_type", "sku_id", "sku_code", "name", "spec", "quantity", "coupon", "store_coupon",
    "declared_discount", "txn_type", "amount", "currency", "posted_at", "day",
]
PENALTY_COLUMNS = [
    "upload_id", "sheet_no", "row_no", "shop", "violation_id", "sku_id", "name", "amount",
    "currency", "posted_at", "day",
]
SHIPMENT_COLUMNS = [
    "upload_id", "sheet_no", "row_no", "shop", "stock_order", "spu_id", "skc_id", "sku_id",
    "name", "spec", "quantity", "unit_price", "total_amount", "day",
]
PRODUCT_KEY = ["shop", "spu_id", "spec"]
CATALOGUE_VALUES = ["skc_id", "sku_id", "name", "unit_price", "cost_price"]
TRANSACTION_KEY = ["shop", "sku_id", "posted_at", "txn_type", "day"]
PENALTY_KEY = ["shop", "violation_id", "sku_id", "posted_at", "day"]
SHIPMENT_KEY = ["shop", "stock_order", "sku_id"]


def _tagged(rows: DataFrame, uploads: DataFrame, shops: DataFrame) -> DataFrame:
    """Lines with the upload's trimmed shop, arrival time and whether the shop is
    known.  Repeated copies of a file line are still there: finding the first line or
    upload of a key drops them without moving all lines once more."""
    lines = with_upload(rows, uploads)
    return attach_shops(lines.withColumn("shop", strip_ws("upload_shop")), shops)


# --------------------------------------------------------------------------
# Transactions
# --------------------------------------------------------------------------


def transaction_lines(payout_rows: DataFrame, uploads: DataFrame, shops: DataFrame) -> DataFrame:
    """Cleaned transaction lines of every upload, with ``known`` (shop)."""
    t = _tagged(payout_rows, uploads, shops)
    text = {
        c: clean_text(c)
        for c in ["stock_order", "order_id", "after_sale_id", "order_type", "sku_id", "sku_code", "spec", "txn_type", "currency"]
    }
    day = F.coalesce(order_day_cash(text["stock_order"]), posting_day_cash(clean_text("posted_at")))
    return t.select(
        "upload_id", "sheet_no", "row_no", "uploaded_at", "known", "shop",
        text["stock_order"].alias("stock_order"),
        text["order_id"].alias("order_id"),
        text["after_sale_id"].alias("after_sale_id"),
        text["order_type"].alias("order_type"),
        text["sku_id"].alias("sku_id"),
        text["sku_code"].alias("sku_code"),
        clean_text("goods_name").alias("name"),
        text["spec"].alias("spec"),
        quantity_cash("qty_text").alias("quantity"),
        amount_or_zero("coupon_text").alias("coupon"),
        amount_or_zero("store_coupon_text").alias("store_coupon"),
        amount_or_zero("declared_discount_text").alias("declared_discount"),
        text["txn_type"].alias("txn_type"),
        amount_or_zero("amount_text").alias("amount"),
        text["currency"].alias("currency"),
        F.coalesce("posted_at", F.lit("")).alias("posted_at"),
        day.alias("day"),
    )


def load_transactions(payout_rows: DataFrame, uploads: DataFrame, shops: DataFrame) -> DataFrame:
    """Loaded transactions (TRANSACTION_COLUMNS plus uploaded_at)."""
    lines = transaction_lines(payout_rows, uploads, shops).filter(F.col("known")).drop("known")
    return earliest_upload_per_key(lines, TRANSACTION_KEY).select(*TRANSACTION_COLUMNS, "uploaded_at")


# --------------------------------------------------------------------------
# Penalties
# --------------------------------------------------------------------------


def penalty_lines(fine_rows: DataFrame, uploads: DataFrame, shops: DataFrame) -> DataFrame:
    """Cleaned penalty lines with ``known`` and ``bad_amount`` (text that is
    neither blank nor a plain decimal rejects the line)."""
    t = _tagged(fine_rows, uploads, shops)
    amount_text = clean_text("amount_text")
    parsed = plain_decimal(amount_text)
    posted = clean_text("posted_at")
    return t.select(
        "upload_id", "sheet_no", "row_no", "uploaded_at", "known", "shop",
        clean_text("violation_id").alias("violation_id"),
        clean_text("sku_id").alias("sku_id"),
        clean_text("goods_name").alias("name"),
        F.when(amount_text == "", money(0)).otherwise(parsed).cast(MONEY).alias("amount"),
        clean_text("currency").alias("currency"),
        posted.alias("posted_at"),
        posting_day_cash(posted).alias("day"),
        ((amount_text != "") & parsed.isNull()).alias("bad_amount"),
    )


def load_penalties(fine_rows: DataFrame, uploads: DataFrame, shops: DataFrame) -> DataFrame:
    """Loaded penalties (PENALTY_COLUMNS plus uploaded_at)."""
    lines = penalty_lines(fine_rows, uploads, shops).filter(F.col("known") & ~F.col("bad_amount"))
    return earliest_upload_per_key(lines, PENALTY_KEY).select(*PENALTY_COLUMNS, "uploaded_at")


# --------------------------------------------------------------------------
# Shipments and the product catalogue
# --------------------------------------------------------------------------


def shipment_lines(shipment_rows: DataFrame, uploads: DataFrame, shops: DataFrame) -> DataFrame:
    """Cleaned shipment lines with ``known`` and the prices written in the file."""
    # Dealt out first, so that no scan sorts a whole file to find the first lines.
    t = _tagged(distinct_lines(shipment_rows), uploads, shops)
    stock_order, qty = split_order_cash("order_cell")
    return t.select(
        "upload_id", "sheet_no", "row_no", "uploaded_at", "known", "shop",
        stock_order.alias("stock_order"),
        clean_text("spu_id").alias("spu_id"),
        clean_text("skc_id").alias("skc_id"),
        clean_text("sku_id").alias("sku_id"),
        clean_text("goods_name").alias("name"),
        clean_text("spec").alias("spec"),
        qty.alias("quantity"),
        order_day_cash(stock_order).alias("day"),
        F.coalesce(plain_decimal("declared_price_text"), money(0)).alias("file_declared"),
        F.coalesce(plain_decimal("cost_price_text"), money(0)).alias("file_cost"),
    )


def catalogue(products: DataFrame) -> DataFrame:
    """product_prices keyed by trimmed (shop, spu_id, spec), lowest product_id."""
    keyed = products.select(
        "product_id",
        clean_text("shop_name").alias("shop"),
        clean_text("spu_id").alias("spu_id"),
        clean_text("spec").alias("spec"),
        F.struct(
            clean_text("skc_id").alias("skc_id"),
            clean_text("sku_id").alias("sku_id"),
            clean_text("name").alias("name"),
            F.col("declared_price").cast(MONEY).alias("unit_price"),
            F.col("cost_price").cast(MONEY).alias("cost_price"),
            F.col("product_id"),
        ).alias("_p"),
    )
    return keyed.groupBy(*PRODUCT_KEY).agg(F.min_by("_p", "product_id").alias("_p")).select(
        *PRODUCT_KEY, "_p.skc_id", "_p.sku_id", "_p.name", "_p.unit_price", "_p.cost_price", "_p.product_id"
    )


def discover_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Product keys seen in known-shop shipment lines (duplicates included)
    but absent from product_prices, each from its first line in arrival order."""
    return unseen_products(lines, catalogue(products))


def unseen_products(lines: DataFrame, known_products: DataFrame) -> DataFrame:
    """Product keys of known-shop lines that ``known_products`` lacks."""
    known = lines.filter(F.col("known"))
    first = known.groupBy(*PRODUCT_KEY).agg(
        F.min(F.struct(*[F.col(c) for c in ARRIVAL], "skc_id", "sku_id", "name", "file_declared", "file_cost")).alias("_f")
    )
    unseen = first.join(known_products.select(*PRODUCT_KEY), PRODUCT_KEY, "left_anti")
    return unseen.select(
        *PRODUCT_KEY,
        F.col("_f.skc_id").alias("skc_id"),
        F.col("_f.sku_id").alias("sku_id"),
        F.col("_f.name").alias("name"),
        F.col("_f.file_declared").cast(MONEY).alias("declared_price"),
        F.col("_f.file_cost").cast(MONEY).alias("cost_price"),
    )


def registered_products(products: DataFrame) -> DataFrame:
    """product_prices as a catalogue with nothing discovered yet."""
    return catalogue(products).select(*PRODUCT_KEY, *CATALOGUE_VALUES, F.lit(False).alias("discovered"))


def discovered_products(lines: DataFrame, known_products: DataFrame) -> DataFrame:
    """Catalogue rows for the products that ``lines`` add to ``known_products``."""
    return unseen_products(lines, known_products).withColumnRenamed("declared_price", "unit_price").select(
        *PRODUCT_KEY, *CATALOGUE_VALUES, F.lit(True).alias("discovered")
    )


def full_catalogue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """The catalogue after a load: product_prices plus discovered products,
    one row per (shop, spu_id, spec)."""
    known = registered_products(products)
    return known.unionByName(discovered_products(lines, known))


def load_shipments(
    shipment_rows: DataFrame, uploads: DataFrame, shops: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(loaded shipments, catalogue after the load).

    Shipments have SHIPMENT_COLUMNS plus uploaded_at; unit_price is the
    catalogue's declared price and total_amount quantity x unit_price.
    """
    lines = shipment_lines(shipment_rows, uploads, shops)
    cat = full_catalogue(lines, products)
    return price_shipments(lines, cat), cat


def price_shipments(lines: DataFrame, cat: DataFrame) -> DataFrame:
    """The first line of each shipment key of known shops, priced from the
    catalogue after the load."""
    return price_lines(first_row_per_key(lines.filter(F.col("known")), SHIPMENT_KEY), cat)


def price_lines(first: DataFrame, cat: DataFrame) -> DataFrame:
    """Shipment lines with their price in ``cat``, 0 if it has none."""
    priced = first.join(cat.select(*PRODUCT_KEY, F.col("unit_price").alias("_unit")), PRODUCT_KEY, "left")
    unit = F.coalesce(F.col("_unit"), money(0)).cast(MONEY)
    shipments = priced.withColumn("unit_price", unit).withColumn(
        "total_amount", (F.col("quantity") * F.col("unit_price")).try_cast(MONEY)
    )
    return shipments.select(*SHIPMENT_COLUMNS, "uploaded_at")
