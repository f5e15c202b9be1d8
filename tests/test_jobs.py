"""Laws of the store-writing jobs and of the summary reports."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from ledgerloom.plans import cash, jobs, margin, profit
from ledgerloom.sources.raw import RawTables
from sample_tables import write_sample


def test_revoked_uploads_leave_no_rows(spark, small_dir):
    revoked = {r.upload_id for r in RawTables(spark, small_dir).uploads.filter(F.col("revoked_at").isNotNull()).collect()}
    assert revoked, "the smallest folder holds a revoked upload"
    rows = jobs.revoke_uploads(spark, small_dir).collect()
    assert rows and not any(r.upload_id in revoked for r in rows)
    full = margin.load_margin_shipments(spark, small_dir).count() + margin.unified_ledger(spark, small_dir).count()
    kept_full = (
        margin.load_margin_shipments(spark, small_dir).filter(~F.col("upload_id").isin(list(revoked))).count()
        + margin.unified_ledger(spark, small_dir).filter(~F.col("upload_id").isin(list(revoked))).count()
    )
    assert len(rows) == kept_full <= full


def test_refreshed_summary_equals_full_recompute(spark, mid_dir):
    refreshed = sorted((tuple(r) for r in jobs.refresh_summary(spark, mid_dir).collect()), key=repr)
    full = sorted((tuple(r) for r in cash.all_shop_summary(spark, mid_dir).collect()), key=repr)
    assert refreshed == full


def test_monthly_close_is_repeatable(spark, small_dir):
    first = sorted(map(tuple, jobs.monthly_close(spark, small_dir).collect()), key=repr)
    second = sorted(map(tuple, jobs.monthly_close(spark, small_dir).collect()), key=repr)
    assert first == second and first


def test_reset_tables_keeps_only_shops(spark, small_dir):
    counts = {r.table: r.rows for r in jobs.reset_tables(spark, small_dir).collect()}
    assert counts.pop("shops") == 9
    assert set(counts.values()) == {0}


def test_all_shop_rows_are_sums_of_shop_rows(spark, mid_dir):
    rows = cash.all_shop_summary(spark, mid_dir).collect()
    totals, parts = {}, defaultdict(lambda: [0, 0, 0, 0])
    for r in rows:
        vals = [r.total_sales, r.total_refunds, r.total_subsidies, r.total_after_sales]
        if r.shop is None:
            totals[r.day] = vals
        else:
            parts[r.day] = [a + b for a, b in zip(parts[r.day], vals)]
    assert totals and totals == dict(parts)


def test_statement_month_rows_are_sums_of_day_rows(spark, mid_dir):
    rows = cash.statement_all_shops(spark, mid_dir).collect()
    month_rows, day_sums = {}, defaultdict(lambda: [0] * 9)
    for r in rows:
        vals = [r.sales, r.refunds, r.subsidies, r.penalties, r.n_sales, r.n_refunds, r.n_subsidies, r.n_penalties, r.net]
        if r.day is None:
            month_rows[(r.shop, r.month)] = vals
        else:
            assert r.month == r.day.replace(day=1)
            day_sums[(r.shop, r.month)] = [a + b for a, b in zip(day_sums[(r.shop, r.month)], vals)]
    assert month_rows == dict(day_sums)


def test_ledger_columns_split_the_amount(spark, odd_dir):
    for r in margin.unified_ledger(spark, odd_dir).collect():
        parts = [r.income, r.refund, r.subsidy, r.fine]
        if r.amount != 0:
            assert sorted(parts, key=abs)[-1] == r.amount and sum(1 for p in parts if p != 0) == 1
        if r.violation_id is not None:
            assert r.txn_type == "售后罚款"


def test_all_shop_months_match_the_all_shop_report(spark, mid_dir):
    by_month = {r.month: r for r in profit.payout_profit_by_shop_month(spark, mid_dir).collect() if r.shop is None}
    report = {r.month: r for r in profit.payout_profit_monthly(spark, mid_dir, year=2025).collect()}
    assert report
    for month, r in report.items():
        assert (by_month[month].qty, by_month[month].income, by_month[month].gross_profit) == (r.qty, r.income, r.gross_profit)


def test_cash_import_twice_loads_nothing_new(spark, tmp_path):
    folder = write_sample(spark, str(tmp_path / "twice"), copies=2)
    out = {(r.upload_id, r.target): r for r in jobs.cash_import(spark, folder).collect()}
    for (upload_id, target), r in out.items():
        assert r.inserted + r.skipped + r.rejected > 0
        if upload_id > 2:
            assert r.inserted == 0


def test_upload_history_is_newest_first(spark, small_dir):
    rows = jobs.upload_history(spark, small_dir).collect()
    stamps = [(r.uploaded_at, r.upload_id) for r in rows]
    assert stamps == sorted(stamps, reverse=True)
    assert {r.status for r in rows} <= {"failed", "empty", "loaded"}
