"""Settlement lines set aside before a load."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ledgerloom.operators.quarantine import check_settlements
from ledgerloom.plans import cash
from ledgerloom.sources.raw import RawTables

FIELDS = "upload_id long, sheet_no int, row_no long, stock_order string, sku_id string, amount_text string, currency string, posted_at string"


def test_reasons_and_amounts(spark):
    """Invented lines, each with what should be found."""
    cases = [
        (1, "WB250410000001", "S", " 12.50 ", "cny", None, [], 12.5),
        (1, "NOORDER", "S", "-1,280.50", "USD", "soon", ["amount", "currency", "day"], -1280.5),
        (2, "NOORDER", " ", "/", None, "2025-04-10 08:00:00", ["shop", "sku"], None),
        (3, "WB250410000001", None, "12,80", "", "", ["amount", "shop", "sku"], None),
        (1, "WB250410000001", "S", "1,2345", "CNY ", None, ["amount"], None),
    ]
    rows = spark.createDataFrame([(c[0], 1, i, *c[1:6]) for i, c in enumerate(cases)], FIELDS)
    uploads = spark.createDataFrame([(1, " shop "), (2, "other")], "upload_id long, shop_name string")
    shops = spark.createDataFrame([("shop",)], "shop_name string")
    got = {r["row_no"]: r for r in check_settlements(rows, uploads, shops, fines=False).collect()}
    for i, case in enumerate(cases):
        assert (got[i]["reasons"], None if got[i]["amount"] is None else float(got[i]["amount"])) == case[6:], case


def test_every_line_goes_to_one_side(spark, data_root):
    raw = RawTables(spark, f"{data_root}/odd")
    found = Counter((r["table"], r["upload_id"], r["row_no"]) for r in cash.quarantine_settlements(spark, f"{data_root}/odd").collect())
    checked = check_settlements(raw.table("fine_rows"), raw.uploads, raw.shops, fines=True)
    expected = Counter(("fines", r["upload_id"], r["row_no"]) for r in checked.filter(F.size("reasons") > 0).collect())
    assert Counter({k: n for k, n in found.items() if k[0] == "fines"}) == expected
    assert checked.count() == raw.table("fine_rows").count()
