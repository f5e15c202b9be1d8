"""Margin-rule jobs over a folder of raw tables: loaders, catalogue views,
dashboard figures and order tracing."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerloom.functions import MONEY, MONEY_SUM, in_period
from ledgerloom.operators import cash, catalog, dashboard, margin, price_history, restatements, uploads
from ledgerloom.plans.common import AS_OF, MONTH, YEAR, cash_facts, margin_facts, new_store
from ledgerloom.sources.raw import RawTables

# Page of the catalogue shown by default.
PAGE = 1


def load_margin_shipments(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Load, deduplicate and price shipment lines under margin rules; writes the
    shipments table and the catalogue with the products they add."""
    f = margin_facts(spark, data_dir, as_of)
    store = new_store(spark, "load-shipments")
    loaded = store.write_facts("shipments", f.shipments)
    store.write("catalogue", margin.catalogue_table(f.raw.products, margin.inherit_prices(loaded, f.raw.products)))
    return loaded.select(*margin.SHIPMENT_COLUMNS)


def load_margin_transactions(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Load transaction lines into the stored ledger under margin rules."""
    loaded = margin_facts(spark, data_dir, as_of).transactions
    return new_store(spark, "load-transactions").write_facts("ledger", loaded).select(*margin.LEDGER_COLUMNS)


def load_margin_fines(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Load fine lines into the stored ledger under margin rules, with the
    outcome per upload (lines without a violation id are rejected) beside it."""
    f = margin_facts(spark, data_dir, as_of)
    store = new_store(spark, "load-fines")
    loaded = store.write_facts("ledger", f.fines)
    lines = margin.fine_lines(f.raw.fine_rows_raw, f.raw.uploads, as_of)
    store.write("load_outcomes", uploads.outcomes("fines", lines, loaded, lines.filter(F.col("violation_id").isNull())))
    return loaded.select(*margin.LEDGER_COLUMNS)


def unified_ledger(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Transactions and fines as one ledger."""
    return margin_facts(spark, data_dir, as_of).ledger.select(*margin.LEDGER_COLUMNS[:-1])


def inherit_prices(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Newly seen variants with the prices they inherit."""
    f = margin_facts(spark, data_dir, as_of)
    loaded = margin.dedupe_shipments(margin.shipment_lines(f.raw.table("shipment_rows"), f.raw.uploads))
    return margin.inherit_prices(loaded, f.raw.products).select(
        "shop", "spu_id", "skc_id", "spec", "name", "declared_price", "cost_price"
    )


def margin_catalogue(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """The catalogue after a margin load: product_prices rows and the
    variants the load registered (those have no product_id yet)."""
    f = margin_facts(spark, data_dir, as_of)
    loaded = margin.dedupe_shipments(margin.shipment_lines(f.raw.table("shipment_rows"), f.raw.uploads))
    return margin.catalogue_table(f.raw.products, margin.inherit_prices(loaded, f.raw.products))


def ledger_daily_summary(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Per shop and day of the margin ledger: income, refunds, subsidies,
    fines and line count -- the summary the landing-folder stream keeps."""
    led = margin_facts(spark, data_dir, as_of).ledger
    return led.groupBy("shop", "day").agg(
        *[F.sum(c).cast(MONEY_SUM).alias(c) for c in ("income", "refund", "subsidy", "fine")],
        F.count(F.lit(1)).cast(LongType()).alias("n"),
    )


def price_shipments(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Unit prices and totals of every margin-loaded shipment line."""
    s = margin_facts(spark, data_dir, as_of).shipments
    return s.select(
        "upload_id", "sheet_no", "row_no", "quantity", "unit_declared", "unit_cost", "declared_total", "cost_total"
    )


def upsert_daily_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply hand-entered figures to the stored daily inputs; the entries refused
    are written beside them."""
    entries = RawTables(spark, data_dir).daily_entries
    store = new_store(spark, "daily-inputs")
    store.write("rejected_entries", margin.daily_entry_status(entries).filter("rejected").drop("rejected"))
    return store.write("daily_inputs", margin.upsert_daily_inputs(entries))


# --------------------------------------------------------------------------
# Catalogue
# --------------------------------------------------------------------------


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue variants nested under their SPU."""
    return catalog.product_groups(RawTables(spark, data_dir).products)


def page_results(spark: SparkSession, data_dir: str, page: int = PAGE, per_page: int = 10) -> DataFrame:
    """One page of product groups with the total count."""
    return catalog.page_results(catalog.product_groups(RawTables(spark, data_dir).products), page, per_page)


def search_products(spark: SparkSession, data_dir: str, shop: str | None = None, q: str | None = "6000000") -> DataFrame:
    """Catalogue rows whose SPU, SKC or name contains a keyword."""
    return catalog.search_products(RawTables(spark, data_dir).products, shop, q)


def unpriced_products(spark: SparkSession, data_dir: str, shop: str | None = None) -> DataFrame:
    """Catalogue rows missing a price, with per-shop counts."""
    return catalog.unpriced_products(RawTables(spark, data_dir).products, shop)


def product_variants(spark: SparkSession, data_dir: str, shop: str | None = None, spu_id: str | None = None) -> DataFrame:
    """Variants of one SPU in one shop (default: the catalogue's first product)."""
    products = RawTables(spark, data_dir).products
    if shop is None or spu_id is None:
        first = products.orderBy("product_id").select("shop_name", "spu_id").first()
        shop, spu_id = first[0], first[1]
    return catalog.product_variants(products, shop, spu_id)


# --------------------------------------------------------------------------
# Dashboard
# --------------------------------------------------------------------------


def headline_kpis(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Today's activity, units and income, and pending revenue."""
    f = margin_facts(spark, data_dir, as_of)
    return dashboard.headline_kpis(f.shipments, f.ledger, f.daily_inputs, as_of)


def trailing_window(
    spark: SparkSession, data_dir: str, start: _dt.date | None = None, end: _dt.date | None = None,
    as_of: _dt.date = AS_OF,
) -> DataFrame:
    """The default 30-day dashboard range."""
    return dashboard.trailing_window(margin_facts(spark, data_dir, as_of).shipments, as_of, start, end)


def volume_income_trend(
    spark: SparkSession, data_dir: str, start: _dt.date | None = None, end: _dt.date | None = None,
    as_of: _dt.date = AS_OF,
) -> DataFrame:
    """Units and income per day over the dashboard range."""
    f = margin_facts(spark, data_dir, as_of)
    if start is None or end is None:
        # The default range needs the latest shipment day: one value, read
        # once, so the report's own plan filters on plain dates.
        window = dashboard.trailing_window(f.shipments, as_of, start, end).first()
        start, end = window["start"], window["end"]
    return dashboard.volume_income_trend(f.shipments, f.ledger, start, end)


def shop_volume_share(
    spark: SparkSession, data_dir: str, start: _dt.date | None = None, end: _dt.date | None = None,
    year: int | None = YEAR, month: int | None = None, as_of: _dt.date = AS_OF,
) -> DataFrame:
    """Units per shop in a range (or a year and optional month)."""
    s = margin_facts(spark, data_dir, as_of).shipments
    if start is not None or end is not None:
        cond = F.lit(True)
        if start is not None:
            cond = cond & (F.col("day") >= F.lit(start))
        if end is not None:
            cond = cond & (F.col("day") <= F.lit(end))
    elif year is not None:
        cond = in_period("day", year, month)
    else:
        cond = F.lit(True)
    return dashboard.shop_volume_share(s, cond)


def shipment_trend(
    spark: SparkSession, data_dir: str, year: int = YEAR, month: int | None = None, shop: str | None = None,
    as_of: _dt.date = AS_OF,
) -> DataFrame:
    """Units by month of a year, or by day of a month."""
    return dashboard.shipment_trend(margin_facts(spark, data_dir, as_of).shipments, year, month, shop)


def income_trend(
    spark: SparkSession, data_dir: str, year: int = YEAR, month: int | None = None, shop: str | None = None,
    as_of: _dt.date = AS_OF,
) -> DataFrame:
    """Ledger income by month of a year, or by day of a month."""
    return dashboard.income_trend(margin_facts(spark, data_dir, as_of).ledger, year, month, shop)


def filter_period(
    spark: SparkSession, data_dir: str, year: int = YEAR, month: int | None = MONTH, day: int | None = None,
    shop: str | None = None, as_of: _dt.date = AS_OF,
) -> DataFrame:
    """Keys of the ledger rows in a period."""
    led = margin_facts(spark, data_dir, as_of).ledger
    return dashboard.filter_period(led, year, month, day, shop).select("upload_id", "sheet_no", "row_no", "shop", "day")


def funds_mix(
    spark: SparkSession, data_dir: str, year: int = YEAR, month: int | None = None, day: int | None = None,
    shop: str | None = None, as_of: _dt.date = AS_OF,
) -> DataFrame:
    """Income, refunds and fines of a period as positive magnitudes."""
    led = margin_facts(spark, data_dir, as_of).ledger
    return dashboard.funds_mix(dashboard.filter_period(led, year, month, day, shop), spark)


def latest_fines(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """The five newest fine-like ledger rows."""
    return dashboard.latest_fines(margin_facts(spark, data_dir, as_of).ledger)


def trace_order(spark: SparkSession, data_dir: str, q: str = "WB2504", as_of: _dt.date = AS_OF) -> DataFrame:
    """One keyword traced across shipments and ledger rows, newest first."""
    if not q or not q.strip():
        return spark.createDataFrame(
            [], "side string, upload_id bigint, sheet_no int, row_no bigint, shop string, stock_order string, "
            "sku_or_skc string, day date, amount decimal(18,4)"
        )
    f = margin_facts(spark, data_dir, as_of)
    needle = q.lower()

    def has(c):
        return F.instr(F.lower(F.col(c)), needle) > 0

    s = f.shipments.filter(has("stock_order") | has("custom_sku") | has("skc_id") | has("spu_id")).select(
        F.lit("shipment").alias("side"), "upload_id", "sheet_no", "row_no", "shop", "stock_order",
        F.col("skc_id").alias("sku_or_skc"), "day", F.col("declared_total").cast(MONEY).alias("amount"),
    )
    l = f.ledger.filter(has("stock_order") | has("sku_id")).select(
        F.lit("ledger").alias("side"), "upload_id", "sheet_no", "row_no", "shop", "stock_order",
        F.col("sku_id").alias("sku_or_skc"), "day", F.col("amount").cast(MONEY).alias("amount"),
    )
    return s.unionByName(l).orderBy(F.col("day").desc(), "side", "upload_id", "sheet_no", "row_no")


# --------------------------------------------------------------------------
# Restatements
# --------------------------------------------------------------------------


def restated_months(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """How far months already reported still moved, by when it became known."""
    facts = margin_facts(spark, data_dir, as_of)
    return restatements.restated_months(facts.shipments, facts.ledger, facts.raw.uploads)


def explain_book_gap(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Why cash and margin books show different payout money, per shop and cause."""
    facts, cash_side = margin_facts(spark, data_dir, as_of), cash_facts(spark, data_dir)
    raw = facts.raw
    lines = cash.transaction_lines(raw.payout_rows_raw, raw.uploads, raw.shops)
    return restatements.explain_book_gap(lines, cash_side.transactions, facts.transactions)


def ship_date_prices(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """What shipped goods were worth at the prices of their own day, beside today's.
    Writes the price history."""
    facts = margin_facts(spark, data_dir, as_of)
    edits = facts.raw.price_edits
    history = new_store(spark, "ship-date-prices").write("price_history", price_history.price_history(edits))
    return price_history.ship_date_prices(facts.shipments, history, edits)
