"""Defaults and shared building blocks of the end-to-end jobs.

Every job takes a data folder of raw tables.  Parameters a seller would pick
on a report page (shop, year, month, as-of day) are keyword arguments; the
defaults below describe the standard month-end view of the data.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import cash, margin, statements
from ledgerloom.sources.raw import RawTables
from ledgerloom.sources.store import Store
from ledgerloom.session import run_dir

# "Today" for jobs that need one.  Lines whose date cannot be read are dated
# on this day (margin rules), and ages are counted up to it.
AS_OF = _dt.date(2026, 6, 1)
# Default report period.
YEAR = 2025
MONTH = 4


def new_store(spark: SparkSession, label: str) -> Store:
    """A fresh store for one run of a job, under the shared folder."""
    return Store(spark, run_dir(spark, label))


@dataclass
class MarginFacts:
    """Shipments, ledger and daily inputs as the margin loaders give them."""

    raw: RawTables
    as_of: _dt.date

    @cached_property
    def shipments(self) -> DataFrame:
        return margin.load_shipments(
            self.raw.table("shipment_rows"), self.raw.uploads, self.raw.products, self.as_of
        )

    @cached_property
    def transactions(self) -> DataFrame:
        return margin.load_transactions(self.raw.table("payout_rows"), self.raw.uploads, self.as_of)

    @cached_property
    def fines(self) -> DataFrame:
        return margin.load_fines(self.raw.table("fine_rows"), self.raw.uploads, self.as_of)

    @property
    def ledger(self) -> DataFrame:
        return self.transactions.unionByName(self.fines)

    @property
    def daily_inputs(self) -> DataFrame:
        return margin.upsert_daily_inputs(self.raw.daily_entries)


def margin_facts(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF) -> MarginFacts:
    return MarginFacts(RawTables(spark, data_dir), as_of)


@dataclass
class CashFacts:
    """Transactions, penalties, shipments and catalogue as the cash loaders
    give them."""

    raw: RawTables

    @cached_property
    def transactions(self) -> DataFrame:
        return cash.load_transactions(self.raw.payout_rows_raw, self.raw.uploads, self.raw.shops)

    @cached_property
    def penalties(self) -> DataFrame:
        return cash.load_penalties(self.raw.fine_rows_raw, self.raw.uploads, self.raw.shops)

    @cached_property
    def shipment_lines(self) -> DataFrame:
        return cash.shipment_lines(self.raw.shipment_rows_raw, self.raw.uploads, self.raw.shops)

    @cached_property
    def _shipment_load(self):
        return cash.load_shipments(self.raw.shipment_rows_raw, self.raw.uploads, self.raw.shops, self.raw.products)

    @property
    def shipments(self) -> DataFrame:
        return self._shipment_load[0]

    @property
    def catalogue(self) -> DataFrame:
        return self._shipment_load[1]

    @property
    def stacked(self) -> DataFrame:
        return statements.stacked_cash_facts(self.transactions, self.penalties)


def cash_facts(spark: SparkSession, data_dir: str) -> CashFacts:
    return CashFacts(RawTables(spark, data_dir))
