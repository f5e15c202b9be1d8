"""How reported figures move afterwards, and why two sets of books disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import MONEY_SUM, money, month_start, strip_ws
from ledgerloom.labels import REFUND, SALE, SUBSIDY
from ledgerloom.sources.raw import POSITION

PERIOD = ["shop", "month", "known"]
MOVED = ["cost", "income", "refund", "fine"]


def restated_months(shipments: DataFrame, ledger: DataFrame, uploads: DataFrame) -> DataFrame:
    """What each month of upload time added to each month of business, per shop.

    Lines of a revoked upload are taken off again in the month of the revocation.
    Lines without a date of their own are left out.  ``share`` is the part of the
    month's income, as known last, that was known by then.
    """
    zero = money(0)
    shipped = shipments.select("upload_id", "shop", "day", "day_defaulted", F.col("quantity").alias("qty"), F.col("cost_total").alias("cost"), *[zero.alias(c) for c in MOVED[1:]])
    paid = ledger.select("upload_id", "shop", "day", "day_defaulted", F.lit(0).cast("long").alias("qty"), zero.alias("cost"), *MOVED[1:])
    dated = shipped.unionByName(paid).filter("NOT day_defaulted").withColumn("month", month_start("day"))
    # Summed per upload first, so that few rows are matched with the uploads.
    sums = [F.coalesce(F.sum("qty"), F.lit(0)).alias("qty"), *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(c) for c in MOVED]]
    per_upload = dated.groupBy("upload_id", "shop", "month").agg(*sums)
    arrived = month_start(F.col("uploaded_at").cast("date"))
    revoked = F.greatest(arrived, month_start(F.col("revoked_at").cast("date")))
    events = F.array(
        F.struct(arrived.alias("known"), F.lit(1).alias("sign")),
        F.struct(F.when(F.col("revoked_at").isNotNull(), revoked).alias("known"), F.lit(-1).alias("sign")),
    )
    known = uploads.dropDuplicates(["upload_id"]).select("upload_id", F.inline(F.filter(events, lambda e: e["known"].isNotNull())))
    signed = [F.sum(F.col(c) * F.col("sign")).cast("long" if c == "qty" else MONEY_SUM).alias(c) for c in ("qty", *MOVED)]
    moved = per_upload.join(known, "upload_id").groupBy(*PERIOD).agg(*signed)
    month = Window.partitionBy("shop", "month")
    to_date = moved.withColumn("income_to_date", F.sum("income").over(month.orderBy("known")).cast(MONEY_SUM))
    final = F.sum("income").over(month)
    share = F.when(final != 0, F.lit(100.0) * F.col("income_to_date").cast("double") / final.cast("double"))
    return to_date.select(*PERIOD, "qty", *MOVED, "income_to_date", F.coalesce(share, F.lit(0.0)).alias("share"))


def explain_book_gap(cash_lines: DataFrame, cash_loaded: DataFrame, margin_loaded: DataFrame) -> DataFrame:
    """Payout money in the margin books but not in the cash books, by cause.

    ``cash_lines`` are all cleaned transaction lines (with ``known``, whether the shop
    is), the others those that each set of rules loads.  Every line has one cause:
    ``none``, ``margin_skipped``, ``unknown_shop``, ``cash_skipped`` or ``ignored_type``.
    """
    nothing, no = F.lit(None).cast("decimal(18,4)"), F.lit(False)
    counted = F.when(F.col("txn_type").isin(SALE, REFUND, SUBSIDY), F.col("amount")).otherwise(money(0))
    parts = [
        cash_lines.select(*POSITION, strip_ws("shop").alias("shop"), "known", no.alias("in_cash"), nothing.alias("cash"), nothing.alias("margin")),
        cash_loaded.select(*POSITION, F.lit(None).cast("string").alias("shop"), no.alias("known"), F.lit(True).alias("in_cash"), counted.alias("cash"), nothing.alias("margin")),
        margin_loaded.select(*POSITION, F.lit(None).cast("string").alias("shop"), no.alias("known"), no.alias("in_cash"), nothing.alias("cash"), F.col("amount").alias("margin")),
    ]
    # Each line is at most once in each part, so the largest value is the only one.
    lines = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy(*POSITION).agg(
        *[F.max(c).alias(c) for c in ("shop", "known", "in_cash", "cash", "margin")]
    )
    cash, margin = F.coalesce("cash", money(0)), F.coalesce("margin", money(0))
    cause = (
        F.when(cash == margin, "none").when(F.col("margin").isNull(), "margin_skipped").when(~F.col("known"), "unknown_shop")
        .when(~F.col("in_cash"), "cash_skipped").otherwise("ignored_type")
    )
    sums = lines.groupBy("shop", cause.alias("cause")).agg(
        F.count("*").alias("lines"), F.sum(cash).cast(MONEY_SUM).alias("cash"), F.sum(margin).cast(MONEY_SUM).alias("margin")
    )
    return sums.withColumn("gap", (F.col("margin") - F.col("cash")).cast(MONEY_SUM))
