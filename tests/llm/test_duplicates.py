"""Duplicate removal against brute-force versions on small tables."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import passages, simhash
from ledgerloom.llm.components import components
from ledgerloom.llm.copies import find_copies
from ledgerloom.llm.hashtable import HashTable
from ledgerloom.llm.lines import drop_repeated_lines
from ledgerloom.llm.suffixes import repeated_starts

SPACES = " \t\n\x0b\x0c\r"


def test_copies_match_grouping_by_squeezed_text(docs, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = {
        i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    for support in (0.005, 0.5):
        assert {r[0]: tuple(r[1:]) for r in find_copies(docs, support=support).collect()} == want


def test_lines_match_brute_force(docs, texts):
    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACES))

    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    keeper = {k: max(ids) for k, ids in holders.items() if len(ids) >= 3}
    assert keeper
    got = drop_repeated_lines(docs.withColumn("n_dropped", F.lit("mine")))
    for r in got.collect():
        lines = (texts[r["doc_id"]] or "").split("\n")
        left = [x for x in lines if keeper.get(key(x), r["doc_id"]) == r["doc_id"]]
        assert (r["text"], r["n_lines"], r["n_dropped"]) == ("\n".join(left), len(lines), len(lines) - len(left))


def test_lines_held_only_by_rows_without_id_stay(spark):
    # Ids above 2**53 would not survive a detour through floating point either.
    shared, unnamed = "a line that several documents share", "a line of documents without an id"
    rows = [(2**60 + i, f"{shared}\nown {i}") for i in range(3)] + [(None, unnamed)] * 3
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    want = [(2**60, "own 0"), (2**60 + 1, "own 1"), (2**60 + 2, f"{shared}\nown 2")] + [(None, unnamed)] * 3
    assert sorted(map(str, want)) == sorted(str((r["doc_id"], r["text"])) for r in got)


def test_lookup_table_finds_its_keys_only():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 2**63, 5000).astype(np.uint64))
    check, value = rng.integers(0, 2**62, len(keys)), np.arange(len(keys))
    table = HashTable.build(keys, check, value)
    assert (table.value[table.find(keys, check)] == value).all()
    assert (table.find(keys, check + 1) == -1).all()
    # Strangers hash to other keys' places, where their own fingerprint tells them apart.
    assert (table.find(keys + np.uint64(1), rng.integers(0, 2**62, len(keys))) == -1).all()
    none = np.zeros(0, np.int64)
    assert (HashTable.build(none.view(np.uint64), none, none).find(keys, check) == -1).all()


def test_masks_cover_every_pair_within_the_radius():
    rng = np.random.default_rng(2)
    for radius in (1, 3, 4):
        masks = simhash.covering_masks(radius)
        for _ in range(2000):
            differing = sum(1 << int(b) for b in rng.choice(64, radius, replace=False))
            assert any(not differing & m for m in masks)


def test_near_duplicates_match_all_pairs(docs, texts, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 3)
    prints = {i: simhash.fingerprint((t or "").encode(), 4) for i, t in texts.items()}
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, pa in prints.items():
            low = min(label[b] for b, pb in prints.items() if (pa ^ pb).bit_count() <= 4)
            changed |= low != label[a]
            label[a] = min(low, label[a])
    got = simhash.near_duplicates(docs).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == {i: (f"{p:016x}", label[i]) for i, p in prints.items()}


def test_large_buckets_are_split_without_losing_links(monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    rng = np.random.default_rng(3)
    members = np.unique(rng.integers(0, 2**12, 300).astype(np.uint64))
    found = np.concatenate(simhash.link_members(members, 2**64 - 1, 2))
    parent = {int(m): int(m) for m in members}

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in found.tolist():
        parent[root(a)] = root(b)
    for a in members.tolist():
        for b in members.tolist():
            assert (a ^ b).bit_count() > 2 or root(a) == root(b)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 20)] + [(7, 7)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(1, 31)} | {100 + i: 100 for i in range(1, 20)}


def without_repeats(texts: dict[int, str | None], length: int) -> dict[int, bytes]:
    seen, left = set(), {}
    for i in sorted(texts):
        raw = (texts[i] or "").encode()
        gone = np.zeros(len(raw), bool)
        for s in range(len(raw) - length + 1):
            if raw[s : s + length] in seen:
                gone[s : s + length] = True
            seen.add(raw[s : s + length])
        left[i] = bytes(np.frombuffer(raw, np.uint8)[~gone])
    return left


@pytest.mark.parametrize(("length", "most"), [(100, 20_000), (40, 2)])
def test_passages_match_brute_force(spark, docs, texts, length, most):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        got = passages.drop_repeated_passages(docs, length=length, most=most).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = without_repeats(texts, length)
    assert {r["doc_id"]: bytes(r["left"]) for r in got} == want
    assert all(r["n_removed"] == len((r["text"] or "").encode()) - len(r["left"]) for r in got)


def test_repeated_starts_of_periodic_text():
    segments = [b"abababababababab", b"xbababababababab"]
    seen, want = set(), []
    for segment in segments:
        for s in range(5):
            want.append(segment[s : s + 12] in seen)
            seen.add(segment[s : s + 12])
    assert repeated_starts(segments, np.array([5, 5]), 12).tolist() == want


def test_equal_rows_leave_each_other_alone(spark, docs):
    text = " ".join(f"word{i}" for i in range(60))
    twice = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id bigint, text string")
    left = sorted((r["doc_id"] or 0, len(r["left"])) for r in passages.drop_repeated_passages(twice).collect())
    assert left == [(0, len(text)), (1, len(text)), (1, len(text)), (2, 0)]


def test_empty_tables_give_empty_results(nothing):
    for job in (find_copies, drop_repeated_lines, simhash.near_duplicates, passages.drop_repeated_passages):
        assert job(nothing).count() == 0
