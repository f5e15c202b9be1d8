"""Fill-down and first-row-per-key against brute-force Python versions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerloom.operators.ordering import earliest_upload_per_key, fill_down, first_row_per_key


def _rows(seed: int, files: int = 4, lines: int = 60):
    rnd = random.Random(seed)
    out = []
    for f in range(files):
        for r in range(2, 2 + lines):
            order = rnd.choice([None, None, f"WB{f}{r}"])
            shop = rnd.choice([None, "shop-a", "shop-b"])
            out.append((f, 1, r, order, shop))
    rnd.shuffle(out)
    return out


def _brute_fill(rows):
    by_file = {}
    for row in rows:
        by_file.setdefault((row[0], row[1]), []).append(row)
    out = {}
    for key, lines in by_file.items():
        last = [None, None]
        for row in sorted(lines, key=lambda x: x[2]):
            for i in (0, 1):
                if row[3 + i] is not None:
                    last[i] = row[3 + i]
            out[(row[0], row[1], row[2])] = tuple(last)
    return out


def test_fill_down_matches_brute_force_across_buckets(spark):
    rows = _rows(7)
    df = spark.createDataFrame(rows, "upload_id long, sheet_no int, row_no long, order_cell string, shop_cell string")
    # Tiny buckets force values to be carried across bucket boundaries.
    for bucket in (4, 16, 1 << 16):
        got = fill_down(df.repartition(5), ["upload_id", "sheet_no"], "row_no", ["order_cell", "shop_cell"], bucket)
        result = {(r.upload_id, r.sheet_no, r.row_no): (r.order_cell, r.shop_cell) for r in got.collect()}
        assert result == _brute_fill(rows)


def test_fill_down_keeps_leading_nulls_and_never_crosses_files(spark):
    rows = [(1, 1, 2, None, None), (1, 1, 3, "A", None), (2, 1, 2, None, None), (2, 1, 5, None, "x")]
    df = spark.createDataFrame(rows, "upload_id long, sheet_no int, row_no long, order_cell string, shop_cell string")
    got = {(r.upload_id, r.row_no): r.order_cell for r in fill_down(df, ["upload_id", "sheet_no"], "row_no", ["order_cell"], 2).collect()}
    assert got == {(1, 2): None, (1, 3): "A", (2, 2): None, (2, 5): None}


def _arrival_rows(seed: int):
    rnd = random.Random(seed)
    out = []
    for u in range(6):
        at = f"2025-0{rnd.randint(1, 9)}-1{rnd.randint(0, 9)} 00:00:00"
        for r in range(2, 30):
            out.append((at, u, 1, r, rnd.choice([None, "key-a", "key-b", "key-c", f"own-{u}"])))
    return out


def test_first_row_per_key_matches_brute_force(spark):
    rows = _arrival_rows(3)
    df = spark.createDataFrame(rows, "uploaded_at string, upload_id long, sheet_no int, row_no long, custom_sku string")
    df = df.withColumn("uploaded_at", F.to_timestamp("uploaded_at"))
    # A repeated copy of one file line must collapse to one row.
    df = df.unionByName(df.limit(3))
    got = sorted((r.upload_id, r.row_no) for r in first_row_per_key(df.repartition(7), ["custom_sku"]).collect())
    best = {}
    expect = set()
    for at, u, s, r, k in rows:
        if k is None:
            expect.add((u, r))
        elif k not in best or (at, u, s, r) < best[k]:
            best[k] = (at, u, s, r)
    expect |= {(v[1], v[3]) for v in best.values()}
    assert got == sorted(expect)


def test_earliest_upload_keeps_all_lines_of_the_winning_upload(spark):
    rows = [
        ("2025-01-02 00:00:00", 5, 1, 2, "k"), ("2025-01-02 00:00:00", 5, 1, 3, "k"),
        ("2025-01-01 00:00:00", 9, 1, 2, "k"), ("2025-01-01 00:00:00", 9, 1, 3, "k"),
        ("2025-01-03 00:00:00", 7, 1, 2, None),
    ]
    df = spark.createDataFrame(rows, "uploaded_at string, upload_id long, sheet_no int, row_no long, key string")
    df = df.withColumn("uploaded_at", F.to_timestamp("uploaded_at"))
    got = sorted((r.upload_id, r.row_no) for r in earliest_upload_per_key(df, ["key"]).collect())
    assert got == [(7, 2), (9, 2), (9, 3)]


def test_earliest_upload_moves_rows_once_and_drops_copies_of_a_line(spark):
    rows = [("2025-01-01", 9, 1, 2, "k"), ("2025-01-01", 9, 1, 2, "k"), ("2025-01-03", 7, 1, 2, None), ("2025-01-03", 7, 1, 2, None)]
    df = spark.createDataFrame(rows, "uploaded_at string, upload_id long, sheet_no int, row_no long, key string")
    first = earliest_upload_per_key(df, ["key"])
    assert sorted((r.upload_id, r.row_no) for r in first.collect()) == [(7, 2), (9, 2)]
    plan = earliest_upload_per_key(df, ["key"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
