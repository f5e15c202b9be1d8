"""Physical plans of the reporting jobs: shapes that would not scale are absent."""

from __future__ import annotations

import re

import pytest

from ledgerloom.plans import cash, cleaning, jobs, margin, profit
from ledgerloom.plans.common import cash_facts, margin_facts

JOBS = {
    "payout_profit_monthly": profit.payout_profit_monthly,
    "payout_profit_daily": profit.payout_profit_daily,
    "shipment_profit_daily": profit.shipment_profit_daily,
    "payout_profit_by_shop_month": profit.payout_profit_by_shop_month,
    "load_margin_shipments": lambda spark, folder: margin_facts(spark, folder).shipments,
    "unified_ledger": margin.unified_ledger,
    "headline_kpis": margin.headline_kpis,
    "shop_volume_share": margin.shop_volume_share,
    "trace_order": margin.trace_order,
    "product_groups": margin.product_groups,
    "load_cash_transactions": lambda spark, folder: cash_facts(spark, folder).transactions,
    "load_cash_shipments": lambda spark, folder: cash_facts(spark, folder).shipments,
    "daily_net_income": cash.daily_net_income,
    "statement_all_shops": cash.statement_all_shops,
    "shop_board": cash.shop_board,
    "reconcile_shipments": cash.reconcile_shipments,
    "unpaid_orders": cash.unpaid_orders,
    "monthly_product_sales": cash.monthly_product_sales,
    "keep_first_per_key": cleaning.keep_first_per_key,
    "fill_merged_cells": cleaning.fill_merged_cells,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, small_dir, name):
    plan = _plan(JOBS[name](spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} uses {node}"
    assert not _unpartitioned_windows(plan), f"{name} has an unpartitioned window"


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window definitions that start with a sort key instead of a partition key."""
    specs = re.findall(r"windowspecdefinition\(([^)]*)", plan)
    return [s for s in specs if " ASC " in s.split(",")[0] + " " or " DESC " in s.split(",")[0] + " "]


def test_the_window_check_sees_a_window_without_keys(spark, small_dir):
    # The five newest fines are ranked after a top-5 limit: a keyless window
    # over at most five rows, which the check must notice.
    assert _unpartitioned_windows(_plan(margin.latest_fines(spark, small_dir)))


def test_fill_down_windows_are_bucketed(spark, small_dir):
    plan = _plan(cleaning.fill_merged_cells(spark, small_dir))
    assert "_bucket" in plan


def test_both_quantity_rules_share_one_read_of_each_table(spark, small_dir):
    plan = _plan(cleaning.coerce_quantities(spark, small_dir))
    assert plan.count("FileScan parquet") == 2


def test_lines_are_not_sorted_before_they_are_dealt_out(spark, small_dir):
    plan = _plan(cleaning.clean_text_job(spark, small_dir))
    assert plan.index("SortAggregate") < plan.index("Exchange hashpartitioning")
    assert "SortAggregate" not in plan[plan.index("Exchange hashpartitioning"):]


def test_counting_outcomes_reads_only_keys(spark, small_dir):
    assert "spec#" not in _plan(jobs.margin_outcomes(spark, small_dir))
