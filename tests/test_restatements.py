"""Late changes of reported months, and the gap between the books, in plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from ledgerloom.operators import cash
from ledgerloom.plans import margin
from ledgerloom.plans.common import cash_facts, margin_facts
from ledgerloom.sources.raw import distinct_lines


def place(row) -> tuple:
    return row["upload_id"], row["sheet_no"], row["row_no"]


def test_restated_months(spark, small_dir):
    facts = margin_facts(spark, small_dir)
    uploads = {u["upload_id"]: u for u in facts.raw.uploads.collect()}
    sums = defaultdict(lambda: [0] * 5)
    for table in (facts.shipments, facts.ledger):
        for r in table.collect():
            row = r.asDict()
            if row["day_defaulted"]:
                continue
            upload = uploads[row["upload_id"]]
            values = [row.get(c) or 0 for c in ("quantity", "cost_total", "income", "refund", "fine")]
            known = upload["uploaded_at"].date().replace(day=1)
            events = [(known, 1)]
            if upload["revoked_at"]:
                events.append((max(known, upload["revoked_at"].date().replace(day=1)), -1))
            for when, sign in events:
                key = (row["shop"], row["day"].replace(day=1), when)
                sums[key] = [a + sign * b for a, b in zip(sums[key], values, strict=True)]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in margin.restated_months(spark, small_dir).collect()}
    assert got.keys() == sums.keys()
    for key, values in sums.items():
        month = {k: v for k, v in sums.items() if k[:2] == key[:2]}
        to_date, final = sum(v[2] for k, v in month.items() if k[2] <= key[2]), sum(v[2] for v in month.values())
        assert list(got[key][:6]) == [*values, to_date]
        assert got[key][6] == pytest.approx(100 * float(to_date) / float(final) if final else 0)


def test_every_line_explains_its_part_of_the_gap(spark, small_dir):
    raw = cash_facts(spark, small_dir).raw
    in_cash = {place(r): r for r in cash_facts(spark, small_dir).transactions.collect()}
    in_margin = {place(r): r["amount"] for r in margin_facts(spark, small_dir).transactions.collect()}
    expected = defaultdict(lambda: [0, 0, 0])
    for r in cash.transaction_lines(distinct_lines(raw.payout_rows_raw), raw.uploads, raw.shops).collect():
        line = in_cash.get(place(r))
        counts = line is not None and line["txn_type"] in ("销售回款", "销售冲回", "非商责补贴")
        a, b = line["amount"] if counts else 0, in_margin.get(place(r), 0)
        cause = "none" if a == b else "margin_skipped" if place(r) not in in_margin else "unknown_shop" if not r["known"] else "cash_skipped" if line is None else "ignored_type"
        total = expected[r["shop"], cause]
        expected[r["shop"], cause] = [total[0] + 1, total[1] + a, total[2] + b]
    got = {(r["shop"], r["cause"]): [r["lines"], r["cash"], r["margin"]] for r in margin.explain_book_gap(spark, small_dir).collect()}
    assert got == expected and {cause for _, cause in got} >= {"none", "margin_skipped", "ignored_type"}
