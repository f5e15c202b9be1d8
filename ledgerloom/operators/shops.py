"""Resolving upload shops against the seller's shop list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import strip_ws


def shop_list(shops: DataFrame) -> DataFrame:
    """The seller's shops.  The list is fixed and small (one row per shop), so
    it is broadcast to every join that needs it."""
    return F.broadcast(shops.select(F.col("shop_name").alias("_shop"), F.col("display_order")))


def attach_shops(df: DataFrame, shops: DataFrame, shop_col: str = "shop") -> DataFrame:
    """Add ``known`` (the shop is on the list, exact match) and
    ``display_order`` to rows with a ``shop`` column."""
    joined = df.join(shop_list(shops), F.col(shop_col) == F.col("_shop"), "left")
    return joined.withColumn("known", F.col("_shop").isNotNull()).drop("_shop")


def resolve_uploads(uploads: DataFrame, shops: DataFrame) -> DataFrame:
    """One row per upload: trimmed shop, whether it is known, its display
    order, and whether the cash loaders accept it."""
    u = uploads.select("upload_id", strip_ws("shop_name").alias("shop"))
    resolved = attach_shops(u, shops)
    return resolved.select(
        "upload_id", "shop", "known", F.col("display_order").cast("int").alias("display_order"),
        F.col("known").alias("accepted_cash"),
    )
