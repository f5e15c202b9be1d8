"""Stages of the corpus pipeline on small invented tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint"


def test_only_texts_in_learned_languages_stay(spark):
    rng = np.random.default_rng(6)
    kinds = {"aa": ["tra", "lo", "mi"], "bb": ["sch", "und", "ei"]}
    rows = [(i, " ".join("".join(rng.choice(kinds[k], 3)) for _ in range(60)), k, 0) for i, k in enumerate(["aa", "bb"] * 1000)]
    # Made up for the test: sentences in other languages, and noise with letters in it.
    others = ["Каждое утро мы пьём чай на кухне и читаем газету.", "毎朝、台所でお茶を飲みながら新聞を読みます。", "Joka aamu juomme teetä keittiössä ja luemme lehteä."]
    others.append("".join(map(chr, rng.integers(33, 127, 300))))
    docs = spark.createDataFrame(rows + [(-1 - i, t, None, 0) for i, t in enumerate(others)], SCHEMA)
    kept = {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == set(range(2000))


def test_one_of_each_group_stays_with_or_without_ids(spark):
    def text(name: str) -> str:
        return " ".join(f"{name}{i}" for i in range(50))

    rows = [(7, "a"), (3, "a"), (None, "a"), (None, "b"), (None, "b"), (None, "c"), (4, "d"), (4, "d"), (4, "e")]
    docs = spark.createDataFrame([(i, text(name), None, 0) for i, name in rows], SCHEMA)
    kept = [(r["doc_id"], r["text"][0]) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=lambda x: x[1]) == [(3, "a"), (None, "b"), (None, "c"), (4, "d"), (4, "e")]


def test_removed_passages_take_only_halved_characters_along(spark):
    passage = " ".join(f"word{i}" for i in range(40))
    # Made up for the test: texts that held a replacement character from the start.
    # The last bytes of "é" and "è" differ, so the passage ends inside a character.
    rows = [(1, f"{passage}é"), (2, f"\ufffd before {passage}è after \ufffd"), (3, "odd \ufffd text")]
    docs = spark.createDataFrame([(i, t, None, 0) for i, t in rows], SCHEMA)
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.without_repeated_passages(spark, docs, "").collect()}
    assert got == {1: rows[0][1], 2: "\ufffd before  after \ufffd", 3: rows[2][1]}


@pytest.mark.parametrize("stage", [corpus_pipeline.without_repeated_lines, corpus_pipeline.without_repeated_passages])
def test_texts_are_cut_once_each(spark, docs, stage):
    """A filter on the new text does not make Python cut it a second time."""
    cut = stage(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    plan = cut._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_the_whole_pipeline_packs_and_cleans_up(spark, texts, docs, tmp_path):
    """Texts without known language all stay; every stage's leftovers go."""
    folder = str(tmp_path / "corpus")
    docs.withColumn("lang", F.lit(None).cast("string")).withColumn("_row", F.lit("kept")).write.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p["doc_id"] for p in pieces} <= set(texts) and len({p["doc_id"] for p in pieces}) > 40
    assert all(len(p["ids"]) == 4 * p["length"] for p in pieces)
    left = {f.rsplit("/", 1)[1].rsplit("-", 1)[0] for f in corpus_pipeline._folders}
    assert "pipeline-passages" in left and not left & {"pipeline-lines", "line-hashes", "numbered-documents", "text-segments"}


def test_an_empty_corpus(spark, nothing, tmp_path):
    nothing.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
