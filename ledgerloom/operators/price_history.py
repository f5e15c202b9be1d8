"""What shipped goods were worth at the prices of their own day.

Price edits restate all past shipments, so reports of closed months change with them.
The price history keeps what each product was priced at on every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import MONEY, MONEY_SUM, month_start
from ledgerloom.operators.corrections import margin_field_changes
from ledgerloom.operators.margin import VARIANT_KEY

PRICES = ["declared", "cost"]


def price_history(edits: DataFrame) -> DataFrame:
    """Per product and ``price`` (declared or cost): each edited ``value`` with its
    first and last day, NULL for the value that still holds.

    Of several edits on one day the last holds.  An edit without a value changes nothing.
    """
    product = [F.col("shop_name").alias("shop"), *[F.coalesce(c, F.lit("")).alias(c) for c in VARIANT_KEY[1:]]]
    values = F.array(*[F.struct(F.lit(p).alias("price"), F.col(f"{p}_price").cast(MONEY).alias("value")) for p in PRICES])
    edited = edits.select(*product, "edited_at", "edit_id", F.inline(values)).filter("value IS NOT NULL")
    daily = edited.groupBy(*VARIANT_KEY, "price", F.to_date("edited_at").alias("first_day")).agg(
        F.max_by("value", F.struct("edited_at", "edit_id")).alias("value")
    )
    next_day = F.lead("first_day").over(Window.partitionBy(*VARIANT_KEY, "price").orderBy("first_day"))
    return daily.withColumn("last_day", F.date_sub(next_day, 1))


def _with_held_price(lines: DataFrame, history: DataFrame, price: str) -> DataFrame:
    """Add ``<price>_held``, the edited price that holds on the line's day, if any."""
    held = history.filter(F.col("price") == price).select(
        *[F.col(c).alias(f"_{c}") for c in VARIANT_KEY], "first_day", "last_day", F.col("value").alias(f"{price}_held")
    )
    same_product = [F.col(c) == F.col(f"_{c}") for c in VARIANT_KEY]
    in_time = (F.col("day") >= F.col("first_day")) & (F.col("last_day").isNull() | (F.col("day") <= F.col("last_day")))
    return lines.join(held, [*same_product, in_time], "left").select(*lines.columns, f"{price}_held")


def ship_date_prices(shipments: DataFrame, history: DataFrame, edits: DataFrame) -> DataFrame:
    """Per shop and month: totals at the prices of each line's day (``_then``), totals
    with all price edits applied to all history (``_now``), and how many lines cost
    something else in the two.

    Before a product's first edit, and without any, the loaded total stands.
    """
    # Equal lines are priced once, so a product that sells a lot is no hot key below.
    totals = [f"{p}_total" for p in PRICES]
    lines = shipments.groupBy(*VARIANT_KEY, "day", "quantity", *totals).agg(F.count("*").alias("lines"))
    for price in PRICES:
        lines = _with_held_price(lines, history, price)
    latest = margin_field_changes(edits).select(*VARIANT_KEY, *[F.col(f"{p}_price").cast(MONEY).alias(f"{p}_latest") for p in PRICES])
    priced = lines.join(latest, VARIANT_KEY, "left")

    def total(price: str, edited: str):
        at_price = (F.col("quantity") * F.col(f"{price}_{edited}")).try_cast(MONEY)
        return F.when(F.col(f"{price}_{edited}").isNull(), F.col(f"{price}_total")).otherwise(at_price)

    valued = priced.withColumns(
        {f"{p}_{name}": total(p, edited) for name, edited in (("then", "held"), ("now", "latest")) for p in PRICES}
    )
    sums = [f"{p}_{name}" for name in ("then", "now") for p in PRICES]
    moved = F.when(~F.col("cost_then").eqNullSafe(F.col("cost_now")), F.col("lines")).otherwise(0)
    return valued.groupBy("shop", month_start("day").alias("month")).agg(
        F.sum(F.col("quantity") * F.col("lines")).cast("long").alias("qty"),
        *[F.sum(F.col(c) * F.col("lines")).cast(MONEY_SUM).alias(c) for c in sums],
        F.sum(moved).cast("long").alias("changed"),
    )
