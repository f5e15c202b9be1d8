"""Rows that share an id but not the text lose nothing that is theirs alone."""

from __future__ import annotations

import pytest

from ledgerloom.llm.lines import drop_repeated_lines
from ledgerloom.llm.passages import drop_repeated_passages

MENU = "a menu that many pages share"


def test_lines_of_another_row_with_the_same_id_stay(spark):
    rows = [(1, f"{MENU}\nfirst"), (1, f"a line that nobody else has\n{MENU}\nsecond"), (1, f"{MENU}\nfirst"), (2, MENU), (3, MENU)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted((r["doc_id"], r["text"]) for r in drop_repeated_lines(docs).collect())
    assert got == [(1, "a line that nobody else has\nsecond"), (1, "first"), (1, "first"), (2, ""), (3, MENU)]


@pytest.mark.parametrize("parts", [1, 4])
def test_passages_of_another_row_with_the_same_id_stay(spark, parts):
    def words(name: str) -> str:
        return " ".join(f"{name}{i}" for i in range(60))

    rows = [(1, words("a")), (5, f"{words('a')} {words('b')}"), (5, f"{words('c')} {words('d')}"), (7, words("e")), (7, words("e"))]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n_spans int, left string").repartition(parts)
    left = drop_repeated_passages(docs).collect()
    kept = " ".join(bytes(r["left"]).decode() for r in left)
    assert all(name in kept for name in (words("b"), words("c"), words("d")))
    assert sum(r["n_removed"] for r in left if r["doc_id"] == 7) == 0
    removed = {r["text"][:2]: r["n_removed"] for r in left if r["doc_id"] == 5}
    assert removed["c0"] == 0 and removed["a0"] in (0, len(words("a")), len(words("a")) + 1)
