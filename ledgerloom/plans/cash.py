"""Cash-rule jobs over a folder of raw tables: statements, reconciliation,
searches and the product catalogue."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import catalog, cash, forecast, quarantine, reconcile, search, statements, uploads
from ledgerloom.operators.shops import resolve_uploads
from ledgerloom.plans.cash_load import load_cash_uploads
from ledgerloom.plans.common import AS_OF, MONTH, YEAR, cash_facts, new_store
from ledgerloom.session import run_dir
from ledgerloom.sources.raw import RawTables

def _biggest_shop(spark: SparkSession, data_dir: str) -> str:
    """The first shop of the board (display order 1): the default shop of
    single-shop reports."""
    shops = RawTables(spark, data_dir).shops
    return shops.orderBy("display_order").select("shop_name").first()[0]


# --------------------------------------------------------------------------
# Loaders
# --------------------------------------------------------------------------


def _stored_load(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    load = load_cash_uploads(new_store(spark, f"load-{target}"), raw, raw.uploads, targets=[target], summary=False)
    return load.table(target)


def load_cash_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transaction lines under cash rules into the stored transactions
    table, with the outcome per upload beside it."""
    return _stored_load(spark, data_dir, "transactions").select(*cash.TRANSACTION_COLUMNS)


def load_cash_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load after-sales fine lines under cash rules into the stored penalties
    table, with the outcome per upload beside it."""
    return _stored_load(spark, data_dir, "penalties").select(*cash.PENALTY_COLUMNS)


def load_cash_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and price shipment lines under cash rules; writes the catalogue with
    the products they add, then the shipments table."""
    return _stored_load(spark, data_dir, "shipments").select(*cash.SHIPMENT_COLUMNS)


def discover_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product keys seen in shipments but missing from the catalogue."""
    f = cash_facts(spark, data_dir)
    return cash.discover_products(f.shipment_lines, f.raw.products)


def cash_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cash catalogue after a load: one row per (shop, spu_id, spec),
    product_prices first, discovered products flagged."""
    return cash_facts(spark, data_dir).catalogue


def attach_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each upload's shop resolved against the shop list."""
    raw = RawTables(spark, data_dir)
    return resolve_uploads(raw.uploads, raw.shops)


# --------------------------------------------------------------------------
# Summaries and statements
# --------------------------------------------------------------------------


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop and day: sales, refunds, subsidies and penalties, written as the
    stored daily summary."""
    summary = statements.daily_summary(cash_facts(spark, data_dir).stacked)
    return new_store(spark, "daily-summary").write("daily_summary", summary)


def all_shop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """daily_summary plus an all-shops row per day."""
    return statements.all_shop_summary(cash_facts(spark, data_dir).stacked)


def daily_net_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income, expense and net per shop-day of the summary."""
    return statements.daily_net_income(statements.daily_summary(cash_facts(spark, data_dir).stacked))


def monthly_statement(
    spark: SparkSession, data_dir: str, shop: str | None = None, year: int = YEAR, month: int = MONTH
) -> DataFrame:
    """Per-day statement of a shop-month (shop None: all shops together)."""
    return statements.monthly_statement(cash_facts(spark, data_dir).stacked, shop, year, month)


def monthly_totals(
    spark: SparkSession, data_dir: str, shop: str | None = None, year: int = YEAR, month: int = MONTH
) -> DataFrame:
    """Totals of a shop-month statement."""
    return statements.monthly_totals(monthly_statement(spark, data_dir, shop, year, month))


def statement_all_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shop's monthly statement at once, with month totals."""
    return statements.statement_all_shops(cash_facts(spark, data_dir).stacked)


def shop_board(spark: SparkSession, data_dir: str, day: _dt.date | None = None) -> DataFrame:
    """Every shop on one day (default: the latest day of the summary) with a
    total row."""
    f = cash_facts(spark, data_dir)
    summary = statements.daily_summary(f.stacked)
    return statements.shop_board(summary, f.raw.shops, day)


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (shop, day) with any cash transaction or penalty."""
    f = cash_facts(spark, data_dir)
    return statements.active_days(f.transactions, f.penalties)


def available_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct days per cash fact table, newest first."""
    f = cash_facts(spark, data_dir)
    return statements.available_dates(
        {"transactions": f.transactions, "penalties": f.penalties, "shipments": f.shipments}
    )


# --------------------------------------------------------------------------
# Reconciliation
# --------------------------------------------------------------------------


def _reconciled(spark, data_dir, shop, start, end):
    f = cash_facts(spark, data_dir)
    shop = shop if shop is not None else _biggest_shop(spark, data_dir)
    return reconcile.reconcile_shipments(f.shipments, f.transactions, shop, start, end)


def reconcile_shipments(
    spark: SparkSession, data_dir: str, shop: str | None = None,
    start: _dt.date | None = None, end: _dt.date | None = None,
) -> DataFrame:
    """Shipped versus paid per order line group for a shop and range."""
    return _reconciled(spark, data_dir, shop, start, end)


def reconciliation_totals(
    spark: SparkSession, data_dir: str, shop: str | None = None,
    start: _dt.date | None = None, end: _dt.date | None = None,
) -> DataFrame:
    """Total shipped, paid and rate, each order's payment counted once."""
    return reconcile.reconciliation_totals(_reconciled(spark, data_dir, shop, start, end))


def reconciliation_status(
    spark: SparkSession, data_dir: str, shop: str | None = None,
    start: _dt.date | None = None, end: _dt.date | None = None,
) -> DataFrame:
    """Orders per payment band with low-paid flags."""
    return reconcile.reconciliation_status(_reconciled(spark, data_dir, shop, start, end), spark)


def unpaid_orders(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Shipped stock orders with no sale payout, across all shops."""
    f = cash_facts(spark, data_dir)
    return reconcile.unpaid_orders(f.shipments, f.transactions, as_of)


def payout_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each shop-month's shipped value paid out after so many months."""
    f = cash_facts(spark, data_dir)
    return reconcile.payout_cohorts(f.shipments, f.transactions)


def forecast_payouts(spark: SparkSession, data_dir: str, cut: _dt.date = _dt.date(2025, 6, 1)) -> DataFrame:
    """Payouts expected in the year after the month of ``cut`` for goods shipped by then,
    beside what came."""
    # A few rows per shop and month, which the forecast reads several times.
    cohorts = new_store(spark, "forecast-payouts").write("payout_cohorts", payout_cohorts(spark, data_dir))
    return forecast.forecast_payouts(cohorts, cut)


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads that repeat lines of earlier files, under another shop above all."""
    raw = RawTables(spark, data_dir)
    return uploads.repeated_uploads([raw.shipment_rows_raw, raw.payout_rows_raw, raw.fine_rows_raw], raw.uploads)


# --------------------------------------------------------------------------
# Searches
# --------------------------------------------------------------------------


def search_transactions(
    spark: SparkSession, data_dir: str, shop: str | None = None, stock_order: str | None = "WB25",
    order_id: str | None = None, day: _dt.date | None = None,
) -> DataFrame:
    """Loaded cash transactions matching the filters, newest first."""
    f = cash_facts(spark, data_dir)
    return search.search_transactions(f.transactions, shop, stock_order, order_id, day)


def search_penalties(
    spark: SparkSession, data_dir: str, shop: str | None = None, violation_id: str | None = "vl",
    day: _dt.date | None = None,
) -> DataFrame:
    """Loaded cash penalties matching the filters, newest first."""
    return search.search_penalties(cash_facts(spark, data_dir).penalties, shop, violation_id, day)


def search_shipments(
    spark: SparkSession, data_dir: str, shop: str | None = None, spu: str | None = None,
    sku: str | None = None, stock_order: str | None = "WB25", start: _dt.date | None = None,
    end: _dt.date | None = None, name: str | None = None,
) -> DataFrame:
    """Loaded cash shipments matching the filters, newest first."""
    return search.search_shipments(
        cash_facts(spark, data_dir).shipments, shop=shop, spu=spu, sku=sku,
        stock_order=stock_order, start=start, end=end, name=name,
    )


def shipment_stats(
    spark: SparkSession, data_dir: str, shop: str | None = None, spu: str | None = None,
    sku: str | None = None, stock_order: str | None = "WB25", start: _dt.date | None = None,
    end: _dt.date | None = None, name: str | None = None,
) -> DataFrame:
    """Headline figures over a shipment search."""
    return search.shipment_stats(
        cash_facts(spark, data_dir).shipments, shop=shop, spu=spu, sku=sku,
        stock_order=stock_order, start=start, end=end, name=name,
    )


def search_by_keyword(spark: SparkSession, data_dir: str, kind: str = "shipments", keyword: str = "WB2504") -> DataFrame:
    """One keyword routed by the markers it contains to the matching cash search."""
    f = cash_facts(spark, data_dir)
    searches = {
        "transactions": lambda: search.search_transactions(f.transactions),
        "penalties": lambda: search.search_penalties(f.penalties),
        "shipments": lambda: search.search_shipments(f.shipments),
        "products": lambda: catalog.product_sales(f.catalogue, f.shipments),
    }
    columns = search.keyword_columns(kind, keyword)
    rows = searches[kind]()
    for column in columns:
        rows = rows.filter(search.contains_arg(column, keyword.strip()))
    place = [("upload_id", "bigint"), ("sheet_no", "int"), ("row_no", "bigint")]
    return rows.select(
        F.lit(kind).alias("kind"),
        *[F.lit(None).cast(t).alias(c) if kind == "products" else F.col(c) for c, t in place],
        (F.col(columns[0]) if columns else F.lit(None).cast("string")).alias("matched"),
    )


# --------------------------------------------------------------------------
# Catalogue (cash rules)
# --------------------------------------------------------------------------


def product_sales(
    spark: SparkSession, data_dir: str, shop: str | None = None, spu: str | None = None, name: str | None = None
) -> DataFrame:
    """Each catalogue variant with lifetime units and value shipped."""
    f = cash_facts(spark, data_dir)
    return catalog.product_sales(f.catalogue, f.shipments, shop, spu, name)


def monthly_product_sales(
    spark: SparkSession, data_dir: str, shop: str | None = None, year: int = YEAR, month: int = MONTH
) -> DataFrame:
    """Per product and spec of a shop-month: units, value, cost, orders."""
    f = cash_facts(spark, data_dir)
    if shop is None:
        shop = catalog.top_shop(f.shipments, year, month)
    return catalog.monthly_product_sales(f.shipments, f.catalogue, shop, year, month)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten dated (stock order, day) pairs of loaded cash transactions."""
    t = cash_facts(spark, data_dir).transactions.filter(F.col("day").isNotNull())
    return t.select("stock_order", "day").distinct().orderBy(F.col("day").desc(), "stock_order").limit(10)


def export_csv(
    spark: SparkSession, data_dir: str, kind: str = "transactions", shop: str | None = None,
    keyword: str | None = "WB25",
) -> DataFrame:
    """Write a search result as a UTF-8 CSV file with byte-order mark under
    the shared folder and return the file read back line by line.

    ``keyword`` filters the stock order of transactions and shipments, the
    violation id of penalties and the SPU of products.
    """
    from ledgerloom.sources.sheets import export_csv as write_csv

    f = cash_facts(spark, data_dir)
    if kind == "transactions":
        result = search.search_transactions(f.transactions, shop, stock_order=keyword)
    elif kind == "penalties":
        result = search.search_penalties(f.penalties, shop, violation_id=keyword)
    elif kind == "shipments":
        result = search.search_shipments(f.shipments, shop=shop, stock_order=keyword)
    else:
        result = catalog.product_sales(f.catalogue, f.shipments, shop, spu=keyword)
    return write_csv(spark, result, run_dir(spark, f"export-{kind}"))


# --------------------------------------------------------------------------
# Checks before a load
# --------------------------------------------------------------------------


def quarantine_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlement lines that the loaders would misread, with reasons.

    Writes the sound lines (``clean_payouts``, ``clean_fines``) and those set aside, with
    all their cells, to a store.
    """
    raw, store = RawTables(spark, data_dir), new_store(spark, "quarantine-settlements")
    found = None
    for table, rows in (("payouts", "payout_rows"), ("fines", "fine_rows")):
        checked = store.stage(quarantine.check_settlements(raw.table(rows), raw.uploads, raw.shops, table == "fines"))
        store.write(f"clean_{table}", checked.filter(F.size("reasons") == 0).drop("reasons", "amount"))
        aside = quarantine.quarantined(table, store.write(f"quarantined_{table}", checked.filter(F.size("reasons") > 0)))
        found = aside if found is None else found.unionByName(aside)
    return found
