"""Corrections applied as tables of changes.

Parquet tables are never edited in place: each correction joins the current
table with its changes and returns the complete new version, which the
caller writes to a new location.  For every key and field the last change
(highest entry id) with a value wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerloom.functions import MONEY, clean_text, money
from ledgerloom.operators import margin

PRICE_FIELDS = ["declared_price", "cost_price", "new_name"]


def _latest(field: str, order: str = "edit_id"):
    return F.max_by(F.col(field), F.when(F.col(field).isNotNull(), F.col(order))).alias(field)


def cash_price_changes(catalogue: DataFrame, edits: DataFrame) -> DataFrame:
    """Per targeted catalogue key (shop, spu_id, spec): the winning
    declared_price, cost_price and new_name.  A blank spec in an edit
    targets every variant of the SPU."""
    e = edits.select(
        "edit_id",
        clean_text("shop_name").alias("shop"),
        clean_text("spu_id").alias("spu_id"),
        clean_text("spec").alias("_spec"),
        "declared_price", "cost_price", "new_name",
    ).filter(F.col("declared_price").isNotNull() | F.col("cost_price").isNotNull() | F.col("new_name").isNotNull())
    targets = catalogue.select("shop", "spu_id", "spec").join(e, ["shop", "spu_id"]).filter(
        (F.col("_spec") == "") | (F.col("_spec") == F.col("spec"))
    )
    return targets.groupBy("shop", "spu_id", "spec").agg(*[_latest(c) for c in PRICE_FIELDS])


def reprice_products(catalogue: DataFrame, shipments: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(new catalogue with ``restated`` counts, restated shipments, changes).

    ``catalogue`` has shop, spu_id, spec, name, unit_price, cost_price;
    shipments of a changed product get unit_price and total restated.
    """
    changes = cash_price_changes(catalogue, edits).withColumn("_changed", F.lit(True))
    new_cat = _apply_cash_changes(catalogue, changes)
    price = new_cat.filter("_changed").select("shop", "spu_id", "spec", F.col("unit_price").alias("_new_unit"))
    s = shipments.join(price, ["shop", "spu_id", "spec"], "left")
    restated = s.withColumn("_restated", F.col("_new_unit").isNotNull()).withColumn(
        "unit_price", F.coalesce("_new_unit", "unit_price").cast(MONEY)
    ).withColumn("total_amount", (F.col("quantity") * F.col("unit_price")).try_cast(MONEY)).drop("_new_unit")
    counts = restated.filter("_restated").groupBy("shop", "spu_id", "spec").agg(
        F.count(F.lit(1)).cast(LongType()).alias("restated")
    )
    out_cat = new_cat.join(counts, ["shop", "spu_id", "spec"], "left").withColumn(
        "restated", F.coalesce("restated", F.lit(0)).cast(LongType())
    ).drop("_changed")
    return out_cat, restated.drop("_restated"), changes


def _apply_cash_changes(catalogue: DataFrame, changes: DataFrame) -> DataFrame:
    ch = changes.select(
        "shop", "spu_id", "spec",
        F.col("declared_price").cast(MONEY).alias("_d"),
        F.col("cost_price").cast(MONEY).alias("_c"),
        F.col("new_name").alias("_n"),
        "_changed",
    )
    cat = catalogue.join(ch, ["shop", "spu_id", "spec"], "left")
    return (
        cat.withColumn("name", F.coalesce("_n", "name"))
        .withColumn("unit_price", F.coalesce("_d", "unit_price").cast(MONEY))
        .withColumn("cost_price", F.coalesce("_c", "cost_price").cast(MONEY))
        .withColumn("_changed", F.coalesce("_changed", F.lit(False)))
        .drop("_d", "_c", "_n")
    )


def margin_field_changes(edits: DataFrame) -> DataFrame:
    """Per exact product key (shop, spu_id, skc_id, spec): the winning
    declared_price and cost_price (NULL when no edit sets the field)."""
    e = edits.select(
        "edit_id",
        F.col("shop_name").alias("shop"),
        F.coalesce("spu_id", F.lit("")).alias("spu_id"),
        F.coalesce("skc_id", F.lit("")).alias("skc_id"),
        F.coalesce("spec", F.lit("")).alias("spec"),
        "declared_price", "cost_price",
    ).filter(F.col("declared_price").isNotNull() | F.col("cost_price").isNotNull())
    return e.groupBy(*margin.VARIANT_KEY).agg(_latest("declared_price"), _latest("cost_price"))


def reprice_field(catalogue: DataFrame, shipments: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new catalogue, restated shipments) under the margin rules: a new
    declared price restates declared_total only, a new cost cost_total only;
    names never change.  ``catalogue`` is keyed like margin.VARIANT_KEY."""
    ch = margin_field_changes(edits).select(
        *margin.VARIANT_KEY,
        F.col("declared_price").cast(MONEY).alias("_d"),
        F.col("cost_price").cast(MONEY).alias("_c"),
    )
    cat = catalogue.join(ch, margin.VARIANT_KEY, "left")
    new_cat = (
        cat.withColumn("declared_price", F.coalesce("_d", "declared_price").cast(MONEY))
        .withColumn("cost_price", F.coalesce("_c", "cost_price").cast(MONEY))
        .select(*catalogue.columns)
    )
    s = shipments.join(ch, margin.VARIANT_KEY, "left")
    restated = (
        s.withColumn("declared_total", F.when(F.col("_d").isNotNull(), (F.col("quantity") * F.col("_d")).try_cast(MONEY)).otherwise(F.col("declared_total")))
        .withColumn("cost_total", F.when(F.col("_c").isNotNull(), (F.col("quantity") * F.col("_c")).try_cast(MONEY)).otherwise(F.col("cost_total")))
        .drop("_d", "_c")
    )
    return new_cat, restated


def resync_shipment_prices(
    shipments: DataFrame, catalogue: DataFrame, shop: str, spu_id: str | None = None, spec: str | None = None
) -> DataFrame:
    """Shipments with current catalogue price and name copied onto the
    in-scope ones; ``changed`` marks rows whose values moved."""
    scope = F.col("shop") == shop
    if spu_id:
        scope = scope & (F.col("spu_id") == spu_id)
        if spec:
            scope = scope & (F.col("spec") == spec)
    cat = catalogue.select("shop", "spu_id", "spec", F.col("name").alias("_name"), F.col("unit_price").alias("_unit"))
    s = shipments.join(cat, ["shop", "spu_id", "spec"], "left")
    hit = scope & F.col("_unit").isNotNull()
    name = F.when(hit, F.col("_name")).otherwise(F.col("name"))
    unit = F.when(hit, F.col("_unit")).otherwise(F.col("unit_price")).cast(MONEY)
    total = F.when(hit, (F.col("quantity") * F.col("_unit")).try_cast(MONEY)).otherwise(F.col("total_amount"))
    out = s.select(
        *[c for c in shipments.columns if c not in ("name", "unit_price", "total_amount")],
        name.alias("name"), unit.alias("unit_price"), total.alias("total_amount"),
        F.col("name").alias("_old_name"), F.col("unit_price").alias("_old_unit"), F.col("total_amount").alias("_old_total"),
    )
    changed = ~(
        F.col("name").eqNullSafe(F.col("_old_name"))
        & F.col("unit_price").eqNullSafe(F.col("_old_unit"))
        & F.col("total_amount").eqNullSafe(F.col("_old_total"))
    )
    return out.withColumn("changed", changed).drop("_old_name", "_old_unit", "_old_total")


def add_products(products: DataFrame, edits: DataFrame) -> DataFrame:
    """Catalogue (one row per trimmed (shop, spu_id, spec)) with product
    entries applied: the last entry per key wins; an existing key takes its
    name and non-NULL prices, a new key is added with 0 for missing prices."""
    entries = edits.select(
        "edit_id",
        clean_text("shop_name").alias("shop"),
        clean_text("spu_id").alias("spu_id"),
        clean_text("spec").alias("spec"),
        clean_text("new_name").alias("name"),
        F.col("new_name").isNotNull().alias("_has_name"),
        "declared_price", "cost_price",
    ).filter(F.col("_has_name") & (F.col("spec") != "") & (F.col("shop") != "") & (F.col("spu_id") != "") & (F.col("name") != ""))
    last = entries.groupBy("shop", "spu_id", "spec").agg(
        F.max_by(F.struct("name", "declared_price", "cost_price"), "edit_id").alias("_e")
    )
    cat = products.select(
        "product_id",
        clean_text("shop_name").alias("shop"),
        clean_text("spu_id").alias("spu_id"),
        clean_text("spec").alias("spec"),
        F.struct("name", "declared_price", "cost_price").alias("_p"),
    ).groupBy("shop", "spu_id", "spec").agg(F.min_by("_p", "product_id").alias("_p"))
    both = cat.join(last, ["shop", "spu_id", "spec"], "full")
    exists = F.col("_p").isNotNull()
    return both.select(
        "shop", "spu_id", "spec",
        F.coalesce("_e.name", "_p.name").alias("name"),
        F.coalesce(F.col("_e.declared_price"), F.col("_p.declared_price"), money(0)).cast(MONEY).alias("declared_price"),
        F.coalesce(F.col("_e.cost_price"), F.col("_p.cost_price"), money(0)).cast(MONEY).alias("cost_price"),
        (~exists).alias("added"),
    )


def drop_uploads(df: DataFrame, revoked: DataFrame) -> DataFrame:
    """Rows whose upload is not in ``revoked`` (a table of upload_id)."""
    return df.join(revoked.select("upload_id"), "upload_id", "left_anti")
