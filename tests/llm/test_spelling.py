"""Near words of small invented vocabularies, compared with all pairs."""

from __future__ import annotations

import random

import pytest

from ledgerloom.llm.spelling import count_words, group_spellings, letter_runs


def near(a: str, b: str) -> bool:
    """Whether one code point inserted, deleted or replaced makes ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def by_comparison(counts: dict[str, int], ratio: int = 5):
    forms, rows = {}, {}
    for word, n in counts.items():
        found = sorted((-m, other) for other, m in counts.items() if near(word, other))
        if found and -found[0][0] >= ratio * n:
            forms[word] = found[0][1]
        rows[word] = len(found)
    out = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        out.add((word, form, root, n, rows[word], counts.get(form)))
    return out


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(5)
    base = ["".join(rng.choices("abcéÿ", k=rng.randint(1, 9))) for _ in range(120)]
    base += ["x" * 3000, "x" * 2999, "x" * 1500 + "y" + "x" * 1499, "aaaa", "aaaaa", "aaaaaa", "漢字", "漢", "漢🙂"]
    return {w: 5 ** rng.randint(1, 7) + rng.randint(0, 2) for w in base}


@pytest.mark.parametrize("max_filter_bytes", [1 << 28, 100])
def test_forms_equal_a_comparison_of_all_pairs(spark, counts, max_filter_bytes):
    rows = [*counts.items(), (None, 7), ("", 3)]
    vocabulary = spark.createDataFrame(rows, "word string, n long").repartition(5)
    got = group_spellings(vocabulary, max_filter_bytes=max_filter_bytes).collect()
    assert len(got) == len(counts)
    assert {tuple(r) for r in got} == by_comparison(counts)


def test_chains_of_forms_end_at_one_root(spark):
    chain = {"a" * 6 + "b" * i: 5 ** (i + 1) for i in range(9)}
    got = group_spellings(spark.createDataFrame(list(chain.items()), "word string, n long")).collect()
    assert {r["root"] for r in got} == {"a" * 6 + "b" * 8}


def test_words_are_runs_of_latin_letters(spark):
    rows = [("Färbung färbung FÄRBUNG it's ÷×naïve_Naïve 漢字abcdef",), (None,), ("",)]
    texts = spark.createDataFrame(rows, "text string")
    runs = [r[0] for r in texts.select(letter_runs(texts["text"])).collect()]
    assert runs == [["färbung", "färbung", "fÄrbung", "it", "s", "÷×naïve", "naïve", "abcdef"], None, []]
    words = texts.select(letter_runs(texts["text"]).alias("w")).selectExpr("explode(w) AS word")
    assert {tuple(r) for r in count_words(words, min_count=2).collect()} == {("färbung", 2)}


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], "word string, n long")).collect() == []
