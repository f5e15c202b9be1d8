"""Expected payouts against plain Python over the same cohorts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.forecast import forecast_payouts
from ledgerloom.plans import cash

CUT = dt.date(2025, 6, 1)


def months(day: dt.date) -> int:
    return day.year * 12 + day.month - 1


def by_hand(rows, cut: dt.date) -> dict:
    last = months(cut)
    shipped = {(r["shop"], months(r["month"])): r["shipped"] or 0 for r in rows if r["month"] <= cut}
    paid = {(r["shop"], months(r["month"]), r["lag"]): r["paid"] or 0 for r in rows if r["lag"] is not None}
    out = {}
    for shop in {s for s, _ in shipped}:
        mine = [(m, v) for (s, m), v in shipped.items() if s == shop]
        for ahead in range(1, 13):
            expected, actual = 0.0, 0
            for month, value in mine:
                lag = last + ahead - month
                old = [(m, v) for m, v in mine if m + lag <= last]
                base = sum(v for _, v in old)
                curve = float(sum(paid.get((shop, m, lag), 0) for m, _ in old)) / float(base) if base > 0 else 0.0
                expected += float(value) * curve
                actual += paid.get((shop, month, lag), 0)
            at = last + ahead
            out[shop, dt.date(at // 12, at % 12 + 1, 1)] = (pytest.approx(expected), actual)
    return out


def as_dict(df) -> dict:
    return {(r["shop"], r["pay_month"]): (r["expected"], r["actual"]) for r in df.collect()}


def test_forecast_equals_plain_python(spark, mid_dir):
    cohorts = cash.payout_cohorts(spark, mid_dir).collect()
    got = as_dict(cash.forecast_payouts(spark, mid_dir))
    assert got == by_hand(cohorts, CUT)
    assert any(e > 0 and a > 0 for e, a in got.values())


def test_later_payouts_do_not_change_what_was_expected(spark, small_dir):
    cohorts = spark.createDataFrame(cash.payout_cohorts(spark, small_dir).collect())
    posted_later = F.expr("add_months(month, lag)") > F.lit(CUT)
    unpaid_yet = cohorts.withColumn("paid", F.when(posted_later, F.lit(0).cast("decimal(38,4)")).otherwise(F.col("paid")))
    now, then = as_dict(forecast_payouts(cohorts, CUT)), as_dict(forecast_payouts(unpaid_yet, CUT))
    assert {k: pytest.approx(v[0]) for k, v in now.items()} == {k: v[0] for k, v in then.items()}
    assert {v[1] for v in then.values()} == {0} and len({v[1] for v in now.values()}) > 1
    assert forecast_payouts(cohorts, dt.date(2000, 1, 1)).count() == 0
