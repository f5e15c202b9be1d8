"""Spark jobs against the DuckDB reference SQL, on generated and odd tables."""

from __future__ import annotations

import pytest

from compare import diff_rows, duck_rows
from ledgerloom.plans import cash, cleaning, jobs, margin, profit
from ledgerloom.plans import reference_sql as ref

CASES = {
    "payout_profit_monthly": (profit.payout_profit_monthly, ref.payout_profit_monthly_sql),
    "payout_profit_daily": (profit.payout_profit_daily, ref.payout_profit_daily_sql),
    "shipment_profit_monthly": (profit.shipment_profit_monthly, ref.shipment_profit_monthly_sql),
    "shipment_profit_daily": (profit.shipment_profit_daily, ref.shipment_profit_daily_sql),
    "load_margin_shipments": (margin.load_margin_shipments, ref.load_margin_shipments_sql),
    "unified_ledger": (margin.unified_ledger, ref.unified_ledger_sql),
    "upsert_daily_inputs": (margin.upsert_daily_inputs, ref.upsert_daily_inputs_sql),
    "load_cash_transactions": (cash.load_cash_transactions, ref.load_cash_transactions_sql),
    "load_cash_penalties": (cash.load_cash_penalties, ref.load_cash_penalties_sql),
    "daily_summary": (cash.daily_summary, ref.daily_summary_sql),
    "statement_all_shops": (cash.statement_all_shops, ref.statement_all_shops_sql),
    "load_cash_shipments": (cash.load_cash_shipments, ref.load_cash_shipments_sql),
    "reconcile_shipments": (cash.reconcile_shipments, ref.reconcile_shipments_sql),
    "unpaid_orders": (cash.unpaid_orders, ref.unpaid_orders_sql),
    "all_shop_summary": (cash.all_shop_summary, ref.all_shop_summary_sql),
    "daily_net_income": (cash.daily_net_income, ref.daily_net_income_sql),
    "monthly_statement": (cash.monthly_statement, ref.monthly_statement_sql),
    "active_days": (cash.active_days, ref.active_days_sql),
    "classify_transactions": (cleaning.classify_transactions, ref.classify_transactions_sql),
    "coerce_amounts": (cleaning.coerce_amounts, ref.coerce_amounts_sql),
    "monthly_totals": (cash.monthly_totals, ref.monthly_totals_sql),
    "search_transactions": (cash.search_transactions, ref.search_transactions_sql),
    "search_penalties": (cash.search_penalties, ref.search_penalties_sql),
    "date_coverage": (jobs.date_coverage, ref.date_coverage_sql),
    "available_dates": (cash.available_dates, ref.available_dates_sql),
    "preview_rows": (cash.preview_rows, ref.preview_rows_sql),
    "shipment_trend": (margin.shipment_trend, ref.shipment_trend_sql),
    "income_trend": (margin.income_trend, ref.income_trend_sql),
    "shop_volume_share": (margin.shop_volume_share, ref.shop_volume_share_sql),
    "funds_mix": (margin.funds_mix, ref.funds_mix_sql),
    "filter_period": (margin.filter_period, ref.filter_period_sql),
    "headline_kpis": (margin.headline_kpis, ref.headline_kpis_sql),
    "payout_profit_by_shop_month": (profit.payout_profit_by_shop_month, ref.payout_profit_by_shop_month_sql),
    "coerce_quantities": (cleaning.coerce_quantities, ref.coerce_quantities_sql),
    "normalize_ids": (cleaning.normalize_ids, ref.normalize_ids_sql),
    "drop_filler_rows": (cleaning.drop_filler_rows, ref.drop_filler_rows_sql),
    "fill_merged_cells": (cleaning.fill_merged_cells, ref.fill_merged_cells_sql),
    "keep_first_per_key": (cleaning.keep_first_per_key, ref.keep_first_per_key_sql),
    "clean_text": (cleaning.clean_text_job, ref.clean_text_sql),
    "derive_order_dates": (cleaning.derive_order_dates, ref.derive_order_dates_sql),
    "derive_posting_dates": (cleaning.derive_posting_dates, ref.derive_posting_dates_sql),
    "attach_shops": (cash.attach_shops, ref.attach_shops_sql),
    "unpriced_products": (margin.unpriced_products, ref.unpriced_products_sql),
    "search_products": (margin.search_products, ref.search_products_sql),
    "product_profit": (profit.product_profit, ref.product_profit_sql),
    "repeated_uploads": (cash.repeated_uploads, ref.repeated_uploads_sql),
    "payout_cohorts": (cash.payout_cohorts, ref.payout_cohorts_sql),
    "load_margin_transactions": (margin.load_margin_transactions, ref.load_margin_transactions_sql),
    "load_margin_fines": (margin.load_margin_fines, ref.load_margin_fines_sql),
    "price_shipments": (margin.price_shipments, ref.price_shipments_sql),
    "inherit_prices": (margin.inherit_prices, ref.inherit_prices_sql),
    "latest_fines": (margin.latest_fines, ref.latest_fines_sql),
    "trailing_window": (margin.trailing_window, ref.trailing_window_sql),
    "shipment_profit_total": (profit.shipment_profit_total, ref.shipment_profit_total_sql),
    "payout_profit_total": (profit.payout_profit_total, ref.payout_profit_total_sql),
    "table_counts": (jobs.table_counts, ref.table_counts_sql),
    "shop_board": (cash.shop_board, ref.shop_board_sql),
    "reconciliation_totals": (cash.reconciliation_totals, ref.reconciliation_totals_sql),
    "reconciliation_status": (cash.reconciliation_status, ref.reconciliation_status_sql),
    "search_shipments": (cash.search_shipments, ref.search_shipments_sql),
    "shipment_stats": (cash.shipment_stats, ref.shipment_stats_sql),
    "volume_income_trend": (margin.volume_income_trend, ref.volume_income_trend_sql),
    "split_order_cells": (cleaning.split_order_cells, ref.split_order_cells_sql),
    "register_uploads": (jobs.register_uploads, ref.register_uploads_sql),
    "upload_history": (jobs.upload_history, ref.upload_history_sql),
    "revoke_uploads": (jobs.revoke_uploads, ref.revoke_uploads_sql),
    "product_variants": (margin.product_variants, ref.product_variants_sql),
    "refresh_summary": (jobs.refresh_summary, ref.refresh_summary_sql),
    "margin_shipment_upload": (jobs.margin_shipment_upload, ref.margin_shipment_upload_sql),
    "margin_settlement_upload": (jobs.margin_settlement_upload, ref.margin_settlement_upload_sql),
    "discover_products": (cash.discover_products, ref.discover_products_sql),
    "ledger_daily_summary": (margin.ledger_daily_summary, ref.ledger_daily_summary_sql),
    "monthly_close": (jobs.monthly_close, ref.monthly_close_sql),
    "page_results": (margin.page_results, ref.page_results_sql),
    "trace_order": (margin.trace_order, ref.trace_order_sql),
    "add_products": (jobs.add_products, ref.add_products_sql),
    "reprice_field": (jobs.reprice_field, ref.reprice_field_sql),
    "cash_catalogue": (cash.cash_catalogue, ref.cash_catalogue_sql),
    "product_sales": (cash.product_sales, ref.product_sales_sql),
    "search_by_keyword": (cash.search_by_keyword, ref.search_by_keyword_sql),
    "reset_tables": (jobs.reset_tables, ref.reset_tables_sql),
    "reprice_products": (jobs.reprice_products, ref.reprice_products_sql),
    "resync_shipment_prices": (jobs.resync_shipment_prices, ref.resync_shipment_prices_sql),
    "monthly_product_sales": (cash.monthly_product_sales, ref.monthly_product_sales_sql),
    "cash_import": (jobs.cash_import, ref.cash_import_sql),
    "load_outcomes": (jobs.load_outcomes, ref.load_outcomes_sql),
    "margin_catalogue": (margin.margin_catalogue, ref.margin_catalogue_sql),
}


# Jobs whose input handling the odd tables (NULLs, repeated rows and keys)
# exercise most; they are also compared there.
ODD_CASES = [
    "load_margin_shipments", "unified_ledger", "upsert_daily_inputs", "load_cash_transactions",
    "load_cash_penalties", "load_cash_shipments", "daily_summary", "statement_all_shops",
    "payout_profit_monthly", "payout_profit_daily", "shipment_profit_monthly", "reconcile_shipments",
    "unpaid_orders", "drop_filler_rows", "fill_merged_cells", "keep_first_per_key", "clean_text",
    "coerce_amounts", "coerce_quantities", "split_order_cells", "discover_products", "monthly_close",
]
PAIRS = [(name, "sf0.01") for name in sorted(CASES)] + [(name, "odd") for name in ODD_CASES]


@pytest.mark.parametrize("name,folder", PAIRS)
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    df = job(spark, data_dir)
    cols, expected = duck_rows(data_dir, sql())
    assert df.columns == cols
    assert diff_rows([tuple(r) for r in df.collect()], expected) == []
