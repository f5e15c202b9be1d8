"""Small tables of documents, invented for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def invented_texts() -> list[str | None]:
    """Texts with copies, near copies, shared lines and passages, and odd ones."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghinorstué", k=rng.randint(2, 8))) for _ in range(400)]

    def sentence(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    base = ["\n".join(sentence(rng.randint(3, 25)) for _ in range(rng.randint(1, 6))) for _ in range(40)]
    passage, footer = sentence(40), "All Rights Reserved by the invented Press"
    texts: list[str | None] = [*base, *base[:6], base[0], base[0].upper()]
    texts += [f"{b}\n{footer}" for b in base[6:12]] + [f"{b} {passage} {b[::-1]}" for b in base[12:18]]
    texts += [b.replace(b.split()[2], "changed", 1) for b in base[18:24]]
    texts += [None, "", " ", "\n\n", "12 !?", "漢字 🙂🙂 <|endoftext|> x́", "a b\tc  d\x0be", "ab" * 300, sentence(6000)]
    return texts


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    rows = invented_texts()
    ids = random.Random(4).sample(range(-50, 1000), len(rows))
    return dict(zip(ids, rows, strict=True))


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, f"host{i % 2}", len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
