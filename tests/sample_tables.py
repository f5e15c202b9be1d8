"""Tiny raw tables for golden tests.

Shop names, ids and amounts below are made up for the tests; they follow the
shape of the marketplace exports (sheet 1 transactions, sheet 2 fines).
"""

from __future__ import annotations

import datetime as dt
import os

SHOPS = ["测试店一", "测试店二", "测试店三", "测试店四", "测试店五", "测试店六", "测试店七", "测试店八", "测试店九"]
SHOP = SHOPS[0]

UPLOADS_DDL = (
    "upload_id bigint, filename string, shop_name string, upload_type string, uploaded_at timestamp, "
    "file_format string, encoding string, header_variant int, revoked_at timestamp"
)
SHIPMENT_DDL = (
    "upload_id bigint, sheet_no int, row_no bigint, order_cell string, custom_sku string, spu_id string, "
    "skc_id string, sku_id string, goods_name string, spec string, qty_text string, shop_cell string, "
    "declared_price_text string, cost_price_text string"
)
PAYOUT_DDL = (
    "upload_id bigint, sheet_no int, row_no bigint, stock_order string, order_id string, after_sale_id string, "
    "order_type string, sku_id string, sku_code string, goods_name string, spec string, qty_text string, "
    "coupon_text string, store_coupon_text string, declared_discount_text string, txn_type string, "
    "amount_text string, currency string, posted_at string"
)
FINE_DDL = (
    "upload_id bigint, sheet_no int, row_no bigint, violation_id string, sku_id string, goods_name string, "
    "amount_text string, currency string, posted_at string"
)
PRODUCTS_DDL = (
    "product_id bigint, shop_name string, spu_id string, skc_id string, sku_id string, name string, spec string, "
    "declared_price decimal(18,4), cost_price decimal(18,4), updated_at timestamp"
)
EDITS_DDL = (
    "edit_id bigint, edited_at timestamp, shop_name string, spu_id string, skc_id string, spec string, "
    "declared_price decimal(18,4), cost_price decimal(18,4), new_name string"
)
DAILY_DDL = (
    "entry_id bigint, entered_at timestamp, shop_name string, day_text string, activity decimal(18,4), "
    "service decimal(18,4), ad decimal(18,4), delivery_fine decimal(18,4), manual_cost decimal(18,4)"
)


def _ts(day: int, hour: int = 10) -> dt.datetime:
    return dt.datetime(2025, 10, day, hour, 0, 0)


def sample_rows(copies: int = 1):
    """Rows of the sample: one shipment and one settlement upload, repeated
    ``copies`` times as later uploads of the same files."""
    uploads, ships, pays, fines = [], [], [], []
    for k in range(copies):
        ship_id, settle_id = 1 + 2 * k, 2 + 2 * k
        uploads += [
            (ship_id, f"ship_{k}.xlsx", SHOP, "shipment", _ts(18 + k), "xlsx", None, 0, None),
            (settle_id, f"settle_{k}.xlsx", SHOP, "settlement", _ts(18 + k, 11), "xlsx", None, 0, None),
        ]
        ships += [
            (ship_id, 1, 2, "WB2510162836467，1件", None, "SPU001", "SKC001", "SKU001", "商品A", "红色,M", None, None, None, None),
            (ship_id, 1, 3, "WB2510162836468，2件", None, "SPU002", "SKC002", "SKU002", "商品B", "蓝色,L", None, None, None, None),
            (ship_id, 1, 4, "WB2510171234567，1件", None, "SPU003", "SKC003", "SKU003", "商品C", "黑色,XL", None, None, None, None),
        ]
        pays += [
            (settle_id, 1, 2, "WB2510162836467", "ORD001", None, None, "SKU001", None, "商品A", None, "1",
             None, None, None, "销售回款", "100.0", None, "2025-10-16 10:30:00"),
            (settle_id, 1, 3, "WB2510162836468", "ORD002", None, None, "SKU002", None, "商品B", None, "2",
             None, None, None, "销售回款", "200.0", None, "2025-10-16 14:20:00"),
            (settle_id, 1, 4, "WB2510171234567", "ORD003", None, None, "SKU003", None, "商品C", None, "1",
             None, None, None, "销售冲回", "150.0", None, "2025-10-17 09:15:00"),
        ]
        fines += [
            (settle_id, 2, 2, "VIOL001", "SKU001", "商品A", "50.0", None, "2025-10-16 16:45:00"),
            (settle_id, 2, 3, "VIOL002", "SKU002", "商品B", "30.0", None, "2025-10-17 11:20:00"),
        ]
    return uploads, ships, pays, fines


def write_tables(spark, folder: str, uploads, ships, pays, fines, products=(), edits=(), daily=()):
    """Write the raw tables of a data folder."""
    tables = {
        "shops": ([(s, i + 1) for i, s in enumerate(SHOPS)], "shop_name string, display_order int"),
        "uploads": (uploads, UPLOADS_DDL),
        "shipment_rows": (ships, SHIPMENT_DDL),
        "payout_rows": (pays, PAYOUT_DDL),
        "fine_rows": (fines, FINE_DDL),
        "product_prices": (list(products), PRODUCTS_DDL),
        "price_edits": (list(edits), EDITS_DDL),
        "daily_entries": (list(daily), DAILY_DDL),
    }
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def write_sample(spark, folder: str, copies: int = 1, edits=()):
    uploads, ships, pays, fines = sample_rows(copies)
    return write_tables(spark, folder, uploads, ships, pays, fines, edits=edits)
