"""Single clauses of the cell, search and file rules."""

from __future__ import annotations

import csv
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from ledgerloom import functions as L
from ledgerloom.operators import corrections


def test_quantities_are_cut_not_rounded(spark):
    cells = {"2.99999": 2, "0.99999": 0, "-1.99999": -1, ".5": 0, "+3.0": 3, "7": 7}
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    for rule in (L.quantity_cash, L.quantity_margin):
        assert {r[0]: r[1] for r in df.select("c", rule("c")).collect()} == cells


def test_cash_quantity_is_the_leading_digits(spark):
    df = spark.createDataFrame([("WB1，2件装",), ("WB1， 3",), ("WB1，x4",), ("WB1",)], "c string")
    order, quantity = L.split_order_cash("c")
    assert [tuple(r) for r in df.select(order, quantity).collect()] == [("WB1", 2), ("WB1", 3), ("WB1", 1), ("WB1", 1)]


def test_a_total_too_large_for_money_is_unknown_and_stops_nothing(spark):
    # The first quantity is a barcode that slipped into the quantity column.
    columns = "shop string, spu_id string, spec string, name string, quantity bigint, unit_price decimal(18,4), total_amount decimal(18,4)"
    lines = spark.createDataFrame([("s", "1", "a", "n", 6901234567890123, None, None), ("s", "1", "a", "n", 2, None, None)], columns)
    catalogue = spark.createDataFrame([("s", "1", "a", "n", 10)], "shop string, spu_id string, spec string, name string, unit_price int")
    catalogue = catalogue.withColumn("unit_price", F.col("unit_price").cast("decimal(18,4)"))
    rows = corrections.resync_shipment_prices(lines, catalogue, "s").orderBy("quantity").collect()
    assert [r["total_amount"] for r in rows] == [20, None]
