"""Money still to come for goods already shipped."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import MONEY_SUM


def forecast_payouts(cohorts: DataFrame, cut: _dt.date, months: int = 12) -> DataFrame:
    """Expected and actual payouts per shop for each of the ``months`` after ``cut``.

    ``cohorts`` are payout cohorts; ``cut`` is the first day of the last month whose
    payouts are known.  Each shop has a curve: the share of shipped value that is paid
    so many months later, over all of its cohorts old enough to tell.  Payouts after
    ``cut`` only count as ``actual``, so a past ``cut`` tests the forecast.
    """
    known = cohorts.filter((F.col("month") <= F.lit(cut)) & F.col("lag").isNotNull())
    age = (F.lit(cut.year) - F.year("month")) * 12 + F.lit(cut.month) - F.month("month")
    known = known.withColumn("age", age.cast("int"))
    # Every cohort has one row for its own month, paid or not.
    shipped = known.filter("lag = 0").select("shop", "month", "age", F.coalesce("shipped", F.lit(0)).alias("shipped"))

    zero = F.lit(0).cast(MONEY_SUM)
    could_pay = shipped.filter("age > 0").select(
        "shop", F.explode(F.sequence(F.lit(1), "age")).alias("lag"), "shipped", zero.alias("paid")
    )
    did_pay = known.filter("lag BETWEEN 1 AND age").select("shop", "lag", zero.alias("shipped"), "paid")
    sums = could_pay.unionByName(did_pay).groupBy("shop", "lag").agg(F.sum("shipped").alias("base"), F.sum("paid").alias("came"))
    curve = sums.filter("base > 0").select("shop", "lag", (F.col("came").cast("double") / F.col("base").cast("double")).alias("part"))

    ahead = shipped.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(months)))).withColumn("lag", F.col("age") + F.col("ahead"))
    due = ahead.join(curve, ["shop", "lag"], "left").join(known.select("shop", "month", "lag", "paid"), ["shop", "month", "lag"], "left")
    expected = F.col("shipped").cast("double") * F.coalesce("part", F.lit(0.0))
    return due.groupBy("shop", F.add_months(F.lit(cut), F.col("ahead")).alias("pay_month")).agg(
        F.sum(expected).alias("expected"), F.coalesce(F.sum("paid"), zero).cast(MONEY_SUM).alias("actual")
    )
