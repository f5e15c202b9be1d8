"""Balances per stock order, kept up to date as margin facts change.

The stored balances are never summed afresh.  Every change of the facts, be it a load,
a price edit or a revoked upload, is summed per order and added to them.  Facts and
balances are partitioned by month, and only months that a change touches are rewritten.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import MONEY_SUM, month_start, order_day_margin
from ledgerloom.operators import corrections, margin
from ledgerloom.operators.reconcile import band_of
from ledgerloom.plans.common import AS_OF, new_store
from ledgerloom.sources.raw import RawTables
from ledgerloom.sources.store import Store, in_months, months_of

ORDER = ["shop", "stock_order"]
SUMS = ["shipped", "income", "refund", "subsidy"]
FACTS = ("shipments", "ledger")


def order_sums(shipments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per order: units, money and number of lines of the given facts.  Lines without
    a stock order belong to none."""
    zero = F.lit(0)
    shipped = shipments.select(*ORDER, F.col("quantity").alias("qty"), F.col("declared_total").alias("shipped"), *[zero.alias(c) for c in SUMS[1:]])
    paid = ledger.select(*ORDER, zero.alias("qty"), zero.alias("shipped"), *SUMS[1:])
    lines = shipped.unionByName(paid).filter("stock_order <> ''")
    return lines.groupBy(*ORDER).agg(
        F.coalesce(F.sum("qty"), zero).cast("long").alias("qty"),
        *[F.coalesce(F.sum(c), zero).cast(MONEY_SUM).alias(c) for c in SUMS],
        F.count("*").alias("lines"),
    )


def change_balances(store: Store, added: DataFrame | None, removed: DataFrame | None = None) -> None:
    """Add ``order_sums`` of new lines to the stored balances and take off those of
    lines that went.  Orders without a line left are removed."""
    numbers = ["qty", *SUMS, "lines"]
    parts = [] if added is None else [added]
    if removed is not None:
        parts.append(removed.select(*ORDER, *[(-F.col(c)).alias(c) for c in numbers]))
    changes = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    changes = store.stage(changes.withColumn("day", order_day_margin("stock_order")))
    months = months_of(changes)
    rows = changes.withColumn("month", month_start("day")).drop("day")
    if store.has("order_balances"):
        rows = rows.unionByName(store.read("order_balances").filter(in_months(months)))
    sums = [F.sum(c).cast("long" if c in ("qty", "lines") else MONEY_SUM).alias(c) for c in numbers]
    store.replace_partitions("order_balances", rows.groupBy(*ORDER, "month").agg(*sums).filter("lines > 0"), "month", months)


def load_uploads(store: Store, raw: RawTables, uploads: DataFrame, as_of: _dt.date) -> None:
    """Load uploads that arrived after those already stored, under the margin rules."""
    shipments = margin.load_shipments(raw.table("shipment_rows"), uploads, raw.products, as_of)
    payouts = margin.load_transactions(raw.table("payout_rows"), uploads, as_of)
    fines = margin.load_fines(raw.table("fine_rows"), uploads, as_of)
    if store.has("ledger"):
        # A NULL custom SKU equals none.  Equal transactions have equal days; SKUs and
        # violations may return in any month, so their one column is read whole.
        payouts = store.stage(payouts)
        ledger = store.read("ledger")
        known = ledger.filter(in_months(months_of(payouts)) & F.col("violation_id").isNull())
        shipments = shipments.join(store.read("shipments").select("custom_sku"), "custom_sku", "left_anti")
        payouts = payouts.join(known.select(*margin.TRANSACTION_KEY), margin.TRANSACTION_KEY, "left_anti")
        fines = fines.join(ledger.select("violation_id"), "violation_id", "left_anti")
    with store.one_commit():
        added = store.append_facts("shipments", shipments)
        change_balances(store, order_sums(added, store.append_facts("ledger", payouts.unionByName(fines))))


def apply_price_edits(store: Store, edits: DataFrame) -> None:
    """Restate the totals of shipments whose prices were edited."""
    changes = corrections.margin_field_changes(edits).select(*margin.VARIANT_KEY)
    months = months_of(store.read("shipments").join(changes, margin.VARIANT_KEY, "left_semi"))
    before = store.read("shipments").filter(in_months(months))
    no_catalogue = before.select(*margin.VARIANT_KEY, F.col("unit_declared").alias("declared_price"), F.col("unit_cost").alias("cost_price"))
    _, restated = corrections.reprice_field(no_catalogue, before, edits)
    nothing = store.read("ledger").limit(0)
    edited = order_sums(before.join(changes, margin.VARIANT_KEY, "left_semi"), nothing)
    with store.one_commit():
        after = store.replace_partitions("shipments", restated, "month", months).filter(in_months(months))
        change_balances(store, order_sums(after.join(changes, margin.VARIANT_KEY, "left_semi"), nothing), edited)


def revoke(store: Store, uploads: DataFrame) -> None:
    """Remove the lines that ``uploads`` loaded."""
    ids = uploads.select("upload_id")
    gone = {name: store.read(name).join(ids, "upload_id", "left_semi") for name in FACTS}
    sums = order_sums(gone["shipments"], gone["ledger"])
    with store.one_commit():
        change_balances(store, None, sums)
        for name, lines in gone.items():
            months = months_of(lines)
            kept = store.read(name).filter(in_months(months)).join(ids, "upload_id", "left_anti")
            store.replace_partitions(name, kept, "month", months)


def order_balances(
    spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF, since: _dt.datetime = _dt.datetime(2025, 7, 1)
) -> DataFrame:
    """What was shipped and what was paid per stock order, after loading the uploads
    before ``since``, then the others, applying price edits and dropping revoked uploads."""
    raw, store = RawTables(spark, data_dir), new_store(spark, "order-balances")
    new = F.col("uploaded_at") >= F.lit(since)
    load_uploads(store, raw, raw.uploads.filter(~new), as_of)
    load_uploads(store, raw, raw.uploads.filter(new), as_of)
    apply_price_edits(store, raw.price_edits)
    revoke(store, raw.uploads.filter("revoked_at IS NOT NULL"))
    return balance_report(store.read("order_balances"))


def balance_report(balances: DataFrame) -> DataFrame:
    """Balances with the share of the shipped value that was paid, and its band."""
    paid = F.lit(100.0) * F.col("income").cast("double") / F.col("shipped").cast("double")
    rated = balances.withColumn("rate", F.when(F.col("shipped") > 0, paid).otherwise(F.lit(0.0)))
    return rated.select(*ORDER, "qty", *SUMS, "rate", band_of(F.col("rate")).alias("band"))
