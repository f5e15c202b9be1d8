"""Balances kept through every change equal sums over the final facts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import corrections, margin
from ledgerloom.plans.balances import balance_report, order_balances, order_sums
from ledgerloom.plans.common import AS_OF, margin_facts


@pytest.mark.parametrize("folder,since", [("sf0.001", dt.datetime(2025, 3, 1)), ("odd", dt.datetime(2025, 7, 1))])
def test_kept_balances_equal_fresh_sums(spark, data_root, folder, since):
    facts = margin_facts(spark, f"{data_root}/{folder}")
    revoked = facts.raw.uploads.filter("revoked_at IS NOT NULL").select("upload_id")
    catalogue = margin.catalogue_table(facts.raw.products, margin.inherit_prices(facts.shipments, facts.raw.products))
    _, shipments = corrections.reprice_field(catalogue, facts.shipments, facts.raw.price_edits)
    final = order_sums(corrections.drop_uploads(shipments, revoked), corrections.drop_uploads(facts.ledger, revoked))
    expected = {(r["shop"], r["stock_order"]): r for r in balance_report(final).collect()}
    got = order_balances(spark, f"{data_root}/{folder}", AS_OF, since).collect()
    assert expected and {(r["shop"], r["stock_order"]): r for r in got} == expected and len(got) == len(expected)
