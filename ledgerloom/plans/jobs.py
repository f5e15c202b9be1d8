"""End-to-end jobs that write stored tables.

Each job writes its tables to a store, as a rule a fresh one under the session's
shared folder: facts are partitioned by month, other tables are plain.
Reading a written table back cuts the plan's lineage, so later steps (and a
lost executor) restart from the written files, not from the raw exports.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerloom.functions import clean_text
from ledgerloom.operators import cash, corrections, margin, profit, uploads
from ledgerloom.operators.ordering import ARRIVAL, first_row_per_key
from ledgerloom.plans.cash_load import CashLoad, load_cash_uploads
from ledgerloom.plans.common import AS_OF, cash_facts, new_store
from ledgerloom.sources.raw import RawTables
from ledgerloom.sources.store import Store

# --------------------------------------------------------------------------
# Margin loads
# --------------------------------------------------------------------------


@dataclass
class MarginLoad:
    """Tables written by a margin load."""

    store: Store
    shipments: DataFrame
    ledger: DataFrame
    catalogue: DataFrame
    records: DataFrame


def run_margin_load(
    spark: SparkSession, data_dir: str, store: Store, as_of: _dt.date = AS_OF,
    shipments: bool = True, ledger: bool = True,
) -> MarginLoad:
    """Load every upload under the margin rules and write shipments, ledger,
    catalogue and one upload record per file of the kinds loaded."""
    raw = RawTables(spark, data_dir)
    ship = led = cat = None
    accepted = []
    if shipments:
        loaded = margin.load_shipments(raw.table("shipment_rows"), raw.uploads, raw.products, as_of)
        ship = store.write_facts("shipments", loaded)
        new = margin.inherit_prices(ship, raw.products)
        cat = store.write("catalogue", margin.catalogue_table(raw.products, new))
        accepted.append(uploads.count_per_upload(ship, "n"))
    if ledger:
        tx = margin.load_transactions(raw.table("payout_rows"), raw.uploads, as_of)
        fx = margin.load_fines(raw.table("fine_rows"), raw.uploads, as_of)
        led = store.write_facts("ledger", tx.unionByName(fx))
        accepted.append(uploads.count_per_upload(led, "n"))
    counts = accepted[0]
    for a in accepted[1:]:
        counts = counts.unionByName(a)
    per_upload = counts.groupBy("upload_id").agg(F.sum("n").cast(LongType()).alias("accepted"))
    kinds = ["shipment"] * shipments + ["settlement"] * ledger
    files = raw.uploads.filter(F.col("upload_type").isin(kinds))
    records = store.write("uploads", uploads.register_uploads(files, per_upload))
    return MarginLoad(store, ship, led, cat, records)


def _records_of(load: MarginLoad, kind: str) -> DataFrame:
    r = load.records.filter(F.col("kind") == kind)
    return r.select(
        "upload_id", "filename", "shop", "uploaded_at", "row_count",
        uploads.status_of(F.col("row_count")).alias("status"),
    ).orderBy("uploaded_at", "upload_id")


def margin_shipment_upload(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """The shipment upload job: load every shipment file, register new
    products, record each file's accepted-line count."""
    load = run_margin_load(spark, data_dir, new_store(spark, "shipment-upload"), as_of, ledger=False)
    return _records_of(load, "shipment")


def margin_settlement_upload(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """The settlement upload job: load transaction and fine sheets into the
    ledger and record each file's accepted-line count (-1 when none)."""
    load = run_margin_load(spark, data_dir, new_store(spark, "settlement-upload"), as_of, shipments=False)
    return _records_of(load, "settlement")


def register_uploads(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """One lineage row per upload with its accepted-line count."""
    load = run_margin_load(spark, data_dir, new_store(spark, "register-uploads"), as_of)
    return load.records.select(*uploads.UPLOAD_RECORD)


def upload_history(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Upload records newest first with their status."""
    load = run_margin_load(spark, data_dir, new_store(spark, "upload-history"), as_of)
    return uploads.upload_history(load.records.select(*uploads.UPLOAD_RECORD))


def revoke_uploads(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Remove revoked uploads and everything they loaded; keep the catalogue.

    Rows that later uploads skipped as duplicates of a revoked row stay
    absent, exactly as after deleting the upload in place.
    """
    store = new_store(spark, "revoke-uploads")
    load = run_margin_load(spark, data_dir, store, as_of)
    revoked = RawTables(spark, data_dir).uploads.filter(F.col("revoked_at").isNotNull()).select("upload_id")
    ship = store.write_facts("shipments", corrections.drop_uploads(load.shipments, revoked))
    led = store.write_facts("ledger", corrections.drop_uploads(load.ledger, revoked))
    store.write("uploads", corrections.drop_uploads(load.records, revoked))
    keys = ["upload_id", "sheet_no", "row_no"]
    return ship.select(F.lit("shipments").alias("table"), *keys).unionByName(
        led.select(F.lit("ledger").alias("table"), *keys)
    )


def monthly_close(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Month-end run: load everything, drop revoked uploads, apply price
    edits (restating shipment totals) and daily figures, then report
    payout-basis profit per shop and month (written partitioned by month)."""
    store = new_store(spark, "monthly-close")
    raw = RawTables(spark, data_dir)
    load = run_margin_load(spark, data_dir, store, as_of)
    revoked = raw.uploads.filter(F.col("revoked_at").isNotNull()).select("upload_id")
    ship = corrections.drop_uploads(load.shipments, revoked)
    led = store.write_facts("ledger", corrections.drop_uploads(load.ledger, revoked))
    store.write("uploads", corrections.drop_uploads(load.records, revoked))
    new_cat, restated = corrections.reprice_field(load.catalogue, ship, raw.price_edits)
    store.write("catalogue", new_cat)
    ship = store.write_facts("shipments", restated)
    daily = store.write("daily_inputs", margin.upsert_daily_inputs(raw.daily_entries))
    stacked = profit.stacked_inputs(ship, led, daily, "month")
    report = profit.payout_by_shop_month(stacked)
    return store.write("payout_by_shop_month", report, partition_by=["month"])


# --------------------------------------------------------------------------
# Cash loads
# --------------------------------------------------------------------------


def cash_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """(upload_id, target, inserted, skipped, rejected) of the three cash
    loaders over all uploads."""
    raw = RawTables(spark, data_dir)
    return load_cash_uploads(new_store(spark, "cash-outcomes"), raw, raw.uploads, summary=False).outcomes


def margin_outcomes(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """(upload_id, target, inserted, skipped, rejected) of the three margin
    loaders over all uploads."""
    raw = RawTables(spark, data_dir)
    # Counting needs only the keys of a line and its place in the order of arrival.
    ship_lines = margin.shipment_lines(raw.table("shipment_rows"), raw.uploads).select(*ARRIVAL, "custom_sku", "rejected")
    tx_lines = margin.transaction_lines(raw.table("payout_rows"), raw.uploads, as_of).select(*ARRIVAL, *margin.TRANSACTION_KEY)
    fine_lines = margin.fine_lines(raw.table("fine_rows"), raw.uploads, as_of).select(*ARRIVAL, "violation_id")
    fines = first_row_per_key(fine_lines.filter("violation_id IS NOT NULL"), ["violation_id"])
    return (
        uploads.outcomes("shipments", ship_lines, margin.dedupe_shipments(ship_lines), ship_lines.filter("rejected"))
        .unionByName(uploads.outcomes("transactions", tx_lines, first_row_per_key(tx_lines, margin.TRANSACTION_KEY)))
        .unionByName(uploads.outcomes("fines", fine_lines, fines, fine_lines.filter("violation_id IS NULL")))
    )


def load_outcomes(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Inserted, skipped and rejected lines per upload and target under both
    rule sets."""
    c = cash_outcomes(spark, data_dir).withColumn(
        "target", F.when(F.col("target") == "penalties", "fines").otherwise(F.col("target"))
    )
    m = margin_outcomes(spark, data_dir, as_of)
    cols = ["upload_id", "target", "inserted", "skipped", "rejected"]
    return c.select(F.lit("cash").alias("rules"), *cols).unionByName(m.select(F.lit("margin").alias("rules"), *cols))


def run_cash_load(spark: SparkSession, data_dir: str, store: Store) -> CashLoad:
    """Load every upload under the cash rules into ``store``: fact tables,
    catalogue, daily summary and outcomes."""
    raw = RawTables(spark, data_dir)
    return load_cash_uploads(store, raw, raw.uploads)


def cash_import(spark: SparkSession, data_dir: str, store: Store | None = None) -> DataFrame:
    """The cash import job: load shipments, transactions and penalties of
    every upload, refresh the stored daily summaries, and report per upload
    and target the inserted, skipped and rejected lines.

    With the ``store`` of an earlier run, only lines it lacks are added.
    """
    return run_cash_load(spark, data_dir, store or new_store(spark, "cash-import")).outcomes


def import_new_uploads(
    spark: SparkSession, data_dir: str, since: _dt.datetime = _dt.datetime(2025, 7, 1)
) -> DataFrame:
    """Add the uploads that arrived from ``since`` on to tables that an earlier
    session stored, and return every stored line, ``added`` or not.

    The earlier session is the cash import of the older uploads; this job only
    opens its store.
    """
    raw = RawTables(spark, data_dir)
    new = F.col("uploaded_at") >= F.lit(since)
    root = load_cash_uploads(new_store(spark, "import-new-uploads"), raw, raw.uploads.filter(~new)).store.root
    load = load_cash_uploads(Store(spark, root), raw, raw.uploads.filter(new))
    ids = raw.uploads.filter(new).select("upload_id", F.lit(True).alias("added"))
    stored = None
    for name, amount in (("transactions", "amount"), ("penalties", "amount"), ("shipments", "unit_price")):
        lines = load.table(name).select(
            F.lit(name).alias("table"), "upload_id", "sheet_no", "row_no", "shop", "day", F.col(amount).alias("amount")
        )
        stored = lines if stored is None else stored.unionByName(lines)
    return stored.join(ids, "upload_id", "left").select(
        "table", "upload_id", "sheet_no", "row_no", "shop", "day", "amount", F.coalesce("added", F.lit(False)).alias("added")
    )


def refresh_summary(spark: SparkSession, data_dir: str, window_days: int = 30) -> DataFrame:
    """The stored summary after loading the latest uploads: days they touch are
    worked out anew, others stay as stored.

    The latest uploads are those of the final ``window_days`` of upload time.
    """
    raw = RawTables(spark, data_dir)
    store = new_store(spark, "refresh-summary")
    latest = raw.uploads.agg(F.max("uploaded_at")).first()[0]
    new = F.col("uploaded_at") > F.lit(latest) - F.expr(f"INTERVAL {window_days} DAYS")
    for uploads_then in (raw.uploads.filter(~new), raw.uploads.filter(new)):
        load = load_cash_uploads(store, raw, uploads_then, targets=("transactions", "penalties"))
    return load.table("daily_summary")


# --------------------------------------------------------------------------
# Corrections
# --------------------------------------------------------------------------


def reprice_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the price edits to the cash catalogue (a blank spec means the
    whole SPU) and restate every past shipment of a changed product."""
    store = new_store(spark, "reprice-products")
    load = run_cash_load(spark, data_dir, store)
    edits = RawTables(spark, data_dir).price_edits
    new_cat, restated, _ = corrections.reprice_products(load.table("catalogue"), load.table("shipments"), edits)
    cat = store.write("catalogue", new_cat)
    store.write_facts("shipments", restated)
    return cat.select("shop", "spu_id", "spec", "name", "unit_price", "cost_price", "restated")


def reprice_field(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Apply the price edits field by field to exact margin variants and
    restate only that field's total on their shipments."""
    store = new_store(spark, "reprice-field")
    load = run_margin_load(spark, data_dir, store, as_of, ledger=False)
    edits = RawTables(spark, data_dir).price_edits
    new_cat, restated = corrections.reprice_field(load.catalogue, load.shipments, edits)
    store.write("catalogue", new_cat)
    ship = store.write_facts("shipments", restated)
    return ship.select(
        "upload_id", "sheet_no", "row_no", "shop", "spu_id", "skc_id", "spec", "quantity", "declared_total", "cost_total"
    )


def resync_shipment_prices(
    spark: SparkSession, data_dir: str, shop: str | None = None, spu_id: str | None = None, spec: str | None = None
) -> DataFrame:
    """Copy current catalogue price and name onto the chosen stored cash
    shipments (default: every product of the first shop) and recompute totals."""
    store = new_store(spark, "resync-prices")
    load = run_cash_load(spark, data_dir, store)
    if shop is None:
        shop = RawTables(spark, data_dir).shops.orderBy("display_order").select("shop_name").first()[0]
    synced = corrections.resync_shipment_prices(load.table("shipments"), load.table("catalogue"), shop, spu_id, spec)
    out = store.write_facts("shipments", synced)
    return out.select("upload_id", "sheet_no", "row_no", "name", "unit_price", "total_amount", "changed")


def add_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert catalogue rows entered as new products."""
    raw = RawTables(spark, data_dir)
    store = new_store(spark, "add-products")
    return store.write("catalogue", corrections.add_products(raw.products, raw.price_edits))


# --------------------------------------------------------------------------
# Store administration and profiles
# --------------------------------------------------------------------------

STORED_TABLES = {
    "shops": "shop string, display_order int",
    "uploads": "upload_id bigint, filename string, shop string, kind string, uploaded_at timestamp, row_count bigint",
    "products": "shop string, spu_id string, skc_id string, sku_id string, name string, spec string, "
    "declared_price decimal(18,4), cost_price decimal(18,4), updated_at timestamp",
    "shipments": "shop string, stock_order string, custom_sku string, spu_id string, skc_id string, sku_id string, "
    "name string, spec string, quantity bigint, unit_price decimal(18,4), declared_total decimal(18,4), "
    "cost_total decimal(18,4), day date",
    "transactions": "shop string, order_id string, after_sale_id string, stock_order string, order_type string, "
    "sku_id string, sku_code string, name string, spec string, quantity bigint, coupon decimal(18,4), "
    "store_coupon decimal(18,4), declared_discount decimal(18,4), txn_type string, amount decimal(18,4), "
    "currency string, posted_at string, day date",
    "penalties": "shop string, violation_id string, sku_id string, name string, amount decimal(18,4), "
    "currency string, posted_at string, day date",
    "ledger": "shop string, stock_order string, sku_id string, day date, txn_type string, amount decimal(18,4), "
    "income decimal(18,4), refund decimal(18,4), subsidy decimal(18,4), fine decimal(18,4), violation_id string",
    "daily_inputs": "shop string, day date, activity decimal(18,4), service decimal(18,4), ad decimal(18,4), "
    "delivery_fine decimal(18,4), manual_cost decimal(18,4)",
    "daily_summary": "shop string, day date, total_sales decimal(38,4), total_refunds decimal(38,4), "
    "total_subsidies decimal(38,4), total_after_sales decimal(38,4)",
}


def init_tables(spark: SparkSession, store: Store, shops: DataFrame) -> None:
    """Create missing stored tables with their schemas and seed the shop list
    once (shops already present are not added again)."""
    for name, ddl in STORED_TABLES.items():
        if not store.has(name):
            store.write(name, spark.createDataFrame([], ddl))
    current = store.read("shops")
    seed = shops.select(F.col("shop_name").alias("shop"), F.col("display_order").cast("int"))
    missing = seed.join(current, "shop", "left_anti")
    store.write("shops", current.unionByName(missing).select("shop", "display_order"))


def clear_tables(spark: SparkSession, store: Store) -> None:
    """Empty every stored table except the shop list."""
    for name, ddl in STORED_TABLES.items():
        if name != "shops":
            store.write(name, spark.createDataFrame([], ddl))


def table_rows(spark: SparkSession, store: Store) -> DataFrame:
    parts = [store.read(n).select(F.lit(n).alias("table")) for n in STORED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table").agg(F.count(F.lit(1)).cast(LongType()).alias("rows"))


def reset_tables(spark: SparkSession, data_dir: str, mode: str = "clear") -> DataFrame:
    """Create the stored tables and seed shops ('init'), or also empty all
    but shops ('clear'); row count per table afterwards."""
    store = new_store(spark, "reset-tables")
    shops = RawTables(spark, data_dir).shops
    init_tables(spark, store, shops)
    init_tables(spark, store, shops)
    if mode == "clear":
        clear_tables(spark, store)
    counts = table_rows(spark, store)
    names = spark.createDataFrame([(n,) for n in STORED_TABLES], "table string")
    return names.join(counts, "table", "left").select(
        "table", F.coalesce("rows", F.lit(0)).cast(LongType()).alias("rows")
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the cash fact and catalogue tables, per shop and in total.  Products
    are counted as registered, repeats included, with those that shipments add."""
    f = cash_facts(spark, data_dir)
    products = f.raw.products.select(clean_text("shop_name").alias("shop"))
    products = products.unionByName(cash.discover_products(f.shipment_lines, f.raw.products).select("shop"))
    parts = [
        f.raw.shops.select(F.lit("shops").alias("table"), F.col("shop_name").alias("shop")),
        f.transactions.select(F.lit("transactions").alias("table"), "shop"),
        f.penalties.select(F.lit("penalties").alias("table"), "shop"),
        f.shipments.select(F.lit("shipments").alias("table"), "shop"),
        products.select(F.lit("products").alias("table"), "shop"),
    ]
    # One row of no weight per table, so that an empty one has its total of 0.
    names = [(n, None, 0) for n in ("shops", "transactions", "penalties", "shipments", "products")]
    tagged = spark.createDataFrame(names, "table string, shop string, weight int")
    for p in parts:
        tagged = tagged.unionByName(p.withColumn("weight", F.lit(1)))
    agg = tagged.groupingSets([["table", "shop"], ["table"]], "table", "shop").agg(
        F.sum("weight").cast(LongType()).alias("rows"), F.grouping_id().alias("_g")
    )
    return agg.filter((F.col("rows") > 0) | (F.col("_g") > 0)).select("table", F.when(F.col("_g") == 0, F.col("shop")).alias("shop"), "rows")


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First day, last day, distinct days and undated rows per cash fact table."""
    f = cash_facts(spark, data_dir)
    parts = [
        f.transactions.select(F.lit("transactions").alias("table"), "day"),
        f.penalties.select(F.lit("penalties").alias("table"), "day"),
        f.shipments.select(F.lit("shipments").alias("table"), "day"),
    ]
    # One row of no weight per table, so that an empty one is listed as well.
    names = [(n, None, 0) for n in ("transactions", "penalties", "shipments")]
    tagged = spark.createDataFrame(names, "table string, day date, weight int")
    for p in parts:
        tagged = tagged.unionByName(p.withColumn("weight", F.lit(1)))
    return tagged.groupBy("table").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.countDistinct("day").cast(LongType()).alias("days"),
        F.sum(F.when(F.col("day").isNull(), F.col("weight")).otherwise(0)).cast(LongType()).alias("rows_without_day"),
    )
