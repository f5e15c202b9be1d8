"""Loading uploads under the cash rules into stored tables, new or old.

A load cleans the lines of its uploads once, writes them, and works out facts and
outcomes from what it wrote.  What is stored already is neither loaded nor rewritten:

* facts are partitioned by month, and every duplicate key fixes the line's day, so new
  lines are only compared with stored keys of the months that they fall in;
* new facts and newly seen products are appended;
* the daily summary is worked out anew for the touched days and rewritten in the
  partitions of their months; other months keep their files.

All changes of a load become visible with one commit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import month_start
from ledgerloom.operators import cash, statements
from ledgerloom.operators.ordering import earliest_upload_per_key, first_row_per_key
from ledgerloom.sources.raw import POSITION, RawTables
from ledgerloom.sources.store import Store, in_months, months_of

TARGETS = ("shipments", "transactions", "penalties")
ROWS = {"shipments": "shipment_rows", "transactions": "payout_rows", "penalties": "fine_rows"}


@dataclass
class CashLoad:
    """A store after a cash load.  ``outcomes``: inserted, skipped and rejected lines
    per upload and target."""

    store: Store
    outcomes: DataFrame

    def table(self, name: str) -> DataFrame:
        return self.store.read(name).drop("month")


def load_cash_uploads(store: Store, raw: RawTables, uploads: DataFrame, targets: Sequence[str] = TARGETS, summary: bool = True) -> CashLoad:
    """Load ``uploads`` into ``store``, after all uploads loaded there before.

    The result is that of loading everything at once, provided that earlier loads held
    the uploads that arrived earlier.  Loading uploads again adds only transactions and
    penalties without a day, which equal no others.
    """
    loaders = {"shipments": _add_shipments, "transactions": _add_transactions, "penalties": _add_penalties}
    outcomes, touched = None, []
    with store.one_commit():
        for target in targets:
            added, lines = loaders[target](store, raw, uploads)
            counted = _outcomes(target, lines, added)
            outcomes = counted if outcomes is None else outcomes.unionByName(counted)
            if target != "shipments":
                touched.append(added.select("day"))
        if summary and touched:
            refresh_daily_summary(store, touched[0] if len(touched) == 1 else touched[0].union(touched[1]))
        counts = store.append("load_outcomes", outcomes)
    return CashLoad(store, counts)


def _new_lines(store: Store, raw: RawTables, uploads: DataFrame, target: str, clean: Callable[..., DataFrame]) -> DataFrame:
    """Cleaned lines of ``uploads``, written once."""
    rows = raw.table(ROWS[target])
    first, last = uploads.agg(F.min("upload_id"), F.max("upload_id")).first()
    # Lets the scan pass over files and row groups of other uploads.
    mine = rows.filter(F.col("upload_id").between(first, last)) if first is not None else rows.limit(0)
    return store.stage(clean(mine, uploads, raw.shops))


def _unseen(store: Store, target: str, lines: DataFrame, key: list[str]) -> DataFrame:
    """``lines`` whose key no stored line has.  Equal keys have equal days, so only the
    months of ``lines`` are read; a NULL in a key equals nothing."""
    if not store.has(target):
        return lines
    stored = store.read(target).filter(in_months(months_of(lines))).select(*key)
    return lines.join(stored, key, "left_anti")


def _add_transactions(store: Store, raw: RawTables, uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    lines = _new_lines(store, raw, uploads, "transactions", cash.transaction_lines).withColumn("rejected", ~F.col("known"))
    new = _unseen(store, "transactions", lines.filter("NOT rejected"), cash.TRANSACTION_KEY)
    first = earliest_upload_per_key(new, cash.TRANSACTION_KEY)
    return store.append_facts("transactions", first.select(*cash.TRANSACTION_COLUMNS, "uploaded_at")), lines


def _add_penalties(store: Store, raw: RawTables, uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    lines = _new_lines(store, raw, uploads, "penalties", cash.penalty_lines)
    lines = lines.withColumn("rejected", ~F.col("known") | F.col("bad_amount"))
    new = _unseen(store, "penalties", lines.filter("NOT rejected"), cash.PENALTY_KEY)
    first = earliest_upload_per_key(new, cash.PENALTY_KEY)
    return store.append_facts("penalties", first.select(*cash.PENALTY_COLUMNS, "uploaded_at")), lines


def _add_shipments(store: Store, raw: RawTables, uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Also adds the products that the lines name first to the catalogue."""
    lines = _new_lines(store, raw, uploads, "shipments", cash.shipment_lines).withColumn("rejected", ~F.col("known"))
    if not store.has("catalogue"):
        store.write("catalogue", cash.registered_products(raw.products))
    store.append("catalogue", cash.discovered_products(lines, store.read("catalogue")))
    first = first_row_per_key(lines.filter("NOT rejected"), cash.SHIPMENT_KEY)
    priced = cash.price_lines(_unseen(store, "shipments", first, cash.SHIPMENT_KEY), store.read("catalogue"))
    return store.append_facts("shipments", priced), lines


def _outcomes(target: str, lines: DataFrame, added: DataFrame) -> DataFrame:
    """(upload_id, target, inserted, skipped, rejected), from one count of each table.
    Repeated copies of a file line count once."""
    seen = lines.select(*POSITION, "rejected").dropDuplicates(POSITION).select("upload_id", F.lit(1).alias("line"), F.col("rejected").cast("int").alias("rejected"), F.lit(0).alias("inserted"))
    kept = added.select("upload_id", F.lit(0).alias("line"), F.lit(0).alias("rejected"), F.lit(1).alias("inserted"))
    counts = seen.unionByName(kept).groupBy("upload_id").agg(*[F.sum(c).alias(c) for c in ("line", "rejected", "inserted")])
    return counts.select(
        "upload_id", F.lit(target).alias("target"), "inserted",
        (F.col("line") - F.col("inserted") - F.col("rejected")).alias("skipped"), "rejected",
    )


def refresh_daily_summary(store: Store, touched: DataFrame) -> DataFrame:
    """Bring the stored daily summary up to date for the days in ``touched``.

    Shop rows and the all-shop row (shop NULL) of these days are summed from all
    stored lines of their months; no other month is read or written.
    """
    days = store.stage(touched.filter("day IS NOT NULL").distinct())
    months = months_of(days)
    facts = [store.read(name).filter(in_months(months)) for name in ("transactions", "penalties") if store.has(name)]
    stacked = statements.stacked_cash_facts(facts[0], facts[1])
    if store.has("daily_summary"):
        stacked = stacked.join(days, "day", "left_semi")
        kept = store.read("daily_summary").filter(in_months(months)).join(days, "day", "left_anti").drop("month")
        summary = kept.unionByName(statements.all_shop_summary(stacked))
    else:
        summary = statements.all_shop_summary(stacked)
    return store.replace_partitions("daily_summary", summary.withColumn("month", month_start("day")), "month", months).drop("month")
