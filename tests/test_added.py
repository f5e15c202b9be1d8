"""Catalogue and ledger-summary jobs against brute-force Python versions."""

from __future__ import annotations

from collections import defaultdict

from ledgerloom.plans import cash, margin
from ledgerloom.sources.raw import RawTables


def test_ledger_daily_summary_matches_python_sums(spark, mid_dir):
    expected = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in margin.unified_ledger(spark, mid_dir).collect():
        acc = expected[(r.shop, r.day)]
        for i, v in enumerate((r.income, r.refund, r.subsidy, r.fine)):
            acc[i] += v
        acc[4] += 1
    got = {(r.shop, r.day): [r.income, r.refund, r.subsidy, r.fine, r.n] for r in margin.ledger_daily_summary(spark, mid_dir).collect()}
    assert got == dict(expected)


def test_margin_catalogue_adds_exactly_the_inherited_variants(spark, mid_dir):
    products = RawTables(spark, mid_dir).products.count()
    new = margin.inherit_prices(spark, mid_dir).collect()
    cat = margin.margin_catalogue(spark, mid_dir).collect()
    assert len(cat) == products + len(new)
    registered = {(r.shop, r.spu_id, r.skc_id, r.spec): (r.declared_price, r.cost_price) for r in cat if r.product_id is None}
    assert registered == {(r.shop, r.spu_id, r.skc_id, r.spec): (r.declared_price, r.cost_price) for r in new}


def test_cash_catalogue_has_one_row_per_key(spark, mid_dir):
    rows = cash.cash_catalogue(spark, mid_dir).collect()
    keys = [(r.shop, r.spu_id, r.spec) for r in rows]
    assert len(keys) == len(set(keys))
    discovered = {(r.shop, r.spu_id, r.spec) for r in cash.discover_products(spark, mid_dir).collect()}
    assert {(r.shop, r.spu_id, r.spec) for r in rows if r.discovered} == discovered


def test_product_groups_match_python_grouping(spark, mid_dir):
    products = RawTables(spark, mid_dir).products.collect()
    by_spu = defaultdict(list)
    for p in products:
        by_spu[p.spu_id].append(p)
    got = margin.product_groups(spark, mid_dir).collect()
    assert [g.spu_id for g in got] == sorted(by_spu, reverse=True)
    for g in got:
        rows = sorted(by_spu[g.spu_id], key=lambda p: p.product_id, reverse=True)
        assert (g.shop, g.name, g.skc_id, g.n_variants) == (rows[0].shop_name, rows[0].name, rows[0].skc_id, len(rows))
        assert [(v.product_id, v.shop, v.spec, v.declared_price, v.cost_price) for v in g.variants] == [
            (p.product_id, p.shop_name, p.spec, p.declared_price, p.cost_price) for p in rows
        ]
