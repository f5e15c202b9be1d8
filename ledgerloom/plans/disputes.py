"""Tracing lists of disputed orders in stored cash transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.operators.order_index import KINDS, index_numbers, numbers_of, trace_numbers
from ledgerloom.sources.store import Store

INDEX = "order_number_index"


def index_orders(store: Store) -> None:
    """Add the order numbers of stored transactions that the index lacks, after a load."""
    numbers = numbers_of(store.read("transactions"))
    if store.has(INDEX):
        # The last kind of key has one row for each number.
        numbers = numbers.join(store.read(INDEX).filter(f"kind = {len(KINDS) - 1}").select("number"), "number", "left_anti")
    store.append(INDEX, index_numbers(numbers), ["kind"])


def trace_orders(store: Store, terms: DataFrame) -> DataFrame:
    """Every stored payout line of the orders on a list (column ``term``), whose numbers
    may be partly illegible."""
    return trace_numbers(store.read("transactions"), store.read(INDEX), terms)
