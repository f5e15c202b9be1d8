"""Golden results on the three-shipment sample, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from ledgerloom.plans import cash, jobs, margin, profit
from ledgerloom.plans.common import cash_facts
from sample_tables import SHOP, write_sample

D16, D17 = dt.date(2025, 10, 16), dt.date(2025, 10, 17)


@pytest.fixture(scope="module")
def sample_dir(spark, tmp_path_factory):
    return write_sample(spark, str(tmp_path_factory.mktemp("sample")))


@pytest.fixture(scope="module")
def reloaded_dir(spark, tmp_path_factory):
    return write_sample(spark, str(tmp_path_factory.mktemp("reloaded")), copies=2)


def by_day(df, key="day"):
    return {r[key]: r for r in df.collect()}


def test_monthly_statement_and_totals(spark, sample_dir):
    days = by_day(cash.monthly_statement(spark, sample_dir, SHOP, 2025, 10))
    assert sorted(days) == [D16, D17]
    d16, d17 = days[D16], days[D17]
    assert (d16.sales, d16.refunds, d16.subsidies, d16.penalties) == (300, 0, 0, 50)
    assert (d16.n_sales, d16.n_refunds, d16.n_subsidies, d16.n_penalties) == (2, 0, 0, 1)
    assert (d17.sales, d17.refunds, d17.subsidies, d17.penalties) == (0, 150, 0, 30)
    assert (d16.net, d17.net) == (250, -180)
    t = cash.monthly_totals(spark, sample_dir, SHOP, 2025, 10).first()
    assert (t.sales, t.refunds, t.subsidies, t.penalties) == (300, 150, 0, 80)
    assert (t.n_transactions, t.n_penalties) == (3, 2)
    assert t.net == 70


def test_all_shops_statement_matches_single_shop(spark, sample_dir):
    rows = cash.statement_all_shops(spark, sample_dir).collect()
    month_row = [r for r in rows if r.day is None]
    assert len(month_row) == 1 and month_row[0].net == 70
    assert sum(r.net for r in rows if r.day is not None) == month_row[0].net


def test_shipment_profit(spark, sample_dir):
    days = by_day(profit.shipment_profit_daily(spark, sample_dir, SHOP, 2025, 10))
    assert (days[D16].qty, days[D17].qty) == (3, 1)
    assert (days[D16].gross_profit, days[D17].gross_profit) == (-50, -180)
    total = profit.shipment_profit_total(spark, sample_dir, SHOP, 2025, 10).first()
    assert (total.qty, total.gross_profit) == (4, -230)


def test_payout_profit(spark, sample_dir):
    days = by_day(profit.payout_profit_daily(spark, sample_dir, SHOP, 2025, 10))
    assert (days[D16].gross_profit, days[D17].gross_profit) == (250, -180)
    assert (days[D16].settle_count_ratio, days[D17].settle_count_ratio) == (1.0, 2.0)
    assert (days[D16].refund_rate, days[D17].refund_rate) == (0.0, 0.0)
    total = profit.payout_profit_total(spark, sample_dir, SHOP, 2025, 10).first()
    assert (total.qty, total.n, total.gross_profit) == (4, 5, 70)
    assert total.settle_count_ratio == pytest.approx(1.25)
    assert total.refund_rate == pytest.approx(0.5)
    months = profit.payout_profit_monthly(spark, sample_dir, SHOP, 2025).collect()
    assert [(m.month, m.gross_profit, m.discount_diff) for m in months] == [(dt.date(2025, 10, 1), 70, 0.0)]


def test_reload_adds_nothing_under_cash(spark, sample_dir, reloaded_dir):
    once = cash_facts(spark, sample_dir)
    twice = cash_facts(spark, reloaded_dir)
    assert twice.transactions.count() == once.transactions.count() == 3
    assert twice.penalties.count() == once.penalties.count() == 2
    assert twice.shipments.count() == once.shipments.count() == 3
    outcomes = {(r.upload_id, r.target): r for r in jobs.cash_outcomes(spark, reloaded_dir).collect()}
    assert (outcomes[(4, "transactions")].inserted, outcomes[(4, "transactions")].skipped) == (0, 3)
    assert (outcomes[(4, "penalties")].inserted, outcomes[(4, "penalties")].skipped) == (0, 2)
    assert (outcomes[(3, "shipments")].inserted, outcomes[(3, "shipments")].skipped) == (0, 3)


def test_reload_under_margin(spark, reloaded_dir):
    # Shipments without a custom SKU are never deduplicated; ledger lines are.
    assert margin.load_margin_shipments(spark, reloaded_dir).count() == 6
    assert margin.load_margin_transactions(spark, reloaded_dir).count() == 3
    assert margin.load_margin_fines(spark, reloaded_dir).count() == 2
    outcomes = {(r.rules, r.upload_id, r.target): r for r in jobs.load_outcomes(spark, reloaded_dir).collect()}
    assert outcomes[("margin", 4, "transactions")].skipped == 3
    assert outcomes[("margin", 3, "shipments")].inserted == 3
    records = {r.upload_id: r.row_count for r in jobs.register_uploads(spark, reloaded_dir).collect()}
    assert records == {1: 3, 2: 5, 3: 3, 4: -1}


def test_shop_board_on_a_sample_day(spark, sample_dir):
    rows = cash.shop_board(spark, sample_dir, D16).collect()
    assert len(rows) == 10
    assert rows[0].shop == SHOP and rows[0].net == 250
    assert rows[-1].shop is None and rows[-1].net == 250
