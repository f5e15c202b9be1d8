"""Settlement lines that a load would misread, set aside with reasons.

The loaders never fail on a cell: they count unreadable money as 0, date undatable
lines on the day of the load, and pass over unknown shops.  These checks find such
lines beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import MONEY, clean_text, order_day_margin, plain_decimal, posting_day_margin
from ledgerloom.sources.raw import POSITION

# A signed decimal whose whole part has a comma before every three digits.
GROUPED_DECIMAL = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?$"


def intended_amount(cell: Column | str) -> Column:
    """The number a cell means: a plain decimal, or one with thousands commas."""
    text = clean_text(cell)
    grouped = F.when(text.rlike(GROUPED_DECIMAL), F.replace(text, F.lit(","), F.lit("")))
    return F.coalesce(plain_decimal(text), grouped.try_cast(MONEY))


def check_settlements(rows: DataFrame, uploads: DataFrame, shops: DataFrame, fines: bool) -> DataFrame:
    """``rows`` with ``reasons``, a sorted array, and ``amount``, the number meant.

    Reasons are ``amount`` (neither blank, ``/`` nor a plain decimal), ``currency``
    (another than CNY), ``day`` (no date in posting time or stock order), ``id`` (a fine
    without violation id), ``shop`` (upload or shop unknown) and ``sku`` (no SKU).
    """
    money = clean_text("amount_text")
    undated = posting_day_margin("posted_at").isNull()
    if not fines:
        undated &= order_day_margin(clean_text("stock_order")).isNull()
    known_shops = shops.select(clean_text("shop_name").alias("_shop")).distinct()
    placed = uploads.select("upload_id", clean_text("shop_name").alias("_shop")).join(known_shops, "_shop", "left_semi")
    tagged = rows.join(placed.select("upload_id", F.lit(True).alias("_placed")).dropDuplicates(["upload_id"]), "upload_id", "left")
    checks = {
        "amount": ~money.isin("", "/") & plain_decimal(money).isNull(),
        "currency": ~F.upper(clean_text("currency")).isin("", "CNY"),
        "day": undated,
        "id": (clean_text("violation_id") == "") if fines else F.lit(False),
        "shop": F.col("_placed").isNull(),
        "sku": clean_text("sku_id") == "",
    }
    reasons = F.array_compact(F.array(*[F.when(found, reason) for reason, found in checks.items()]))
    return tagged.select(*rows.columns, reasons.alias("reasons"), intended_amount("amount_text").alias("amount"))


def quarantined(table: str, checked: DataFrame) -> DataFrame:
    """Place, reasons and amount of the lines set aside."""
    return checked.filter(F.size("reasons") > 0).select(F.lit(table).alias("table"), *POSITION, "reasons", "amount")
