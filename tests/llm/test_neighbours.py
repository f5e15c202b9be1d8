"""Quality votes: held-out accuracy, plain cosines, and odd texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.neighbours import NEIGHBOURS, LabelledTexts, learn_quality, quality_score, term_counts
from ledgerloom.llm.queries import scored_documents
from ledgerloom.llm.sampling import below_share, first_by_hash, most_frequent


def test_held_out_documents_are_judged_as_labelled(spark, data_root):
    scores = scored_documents(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", "quality")
    held = scores.filter("held_out").join(labels, "doc_id").groupBy("quality").agg(F.avg("predicted").alias("kept"))
    kept = {r["quality"]: r["kept"] for r in held.collect()}
    assert kept[1] > 0.99 and kept[0] < 0.1
    assert scores.filter("score IS NULL OR score NOT BETWEEN 0 AND 1").isEmpty()
    assert scores.count() == 10_000


def test_votes_equal_plain_cosines():
    rng = np.random.default_rng(2)
    texts = ["".join(rng.choice(list("abC 1.|\n"), 60)) for _ in range(700)]
    counts = np.stack([term_counts(t) for t in texts])
    labels = rng.random(700) < 0.6
    model = LabelledTexts.fit(counts, labels)
    scores = model.vote(model.place(counts))
    vectors = model.place(counts)
    for i in (0, 13, 511, 512, 699):
        near = [float(vectors[i] @ v) for v in model.vectors]
        nearest = sorted(range(700), key=lambda j: -near[j])[:NEIGHBOURS]
        votes = [max(near[j], 0) ** 4 for j in nearest]
        expected = sum(v for v, j in zip(votes, nearest, strict=True) if labels[j]) / sum(votes)
        assert scores[i] == pytest.approx(expected, abs=1e-6)


def test_repeated_words_and_long_texts_are_seen_whole():
    assert not np.array_equal(term_counts("one two six"), term_counts("one one one"))
    long = "word " * 500_000
    assert term_counts(long).sum() == len(long) + 1
    assert term_counts(None).sum() == 1 and np.array_equal(term_counts(None), term_counts(""))


def test_odd_rows_and_no_labels(spark, docs, nothing):
    labelled = docs.withColumn("quality", F.when(F.col("doc_id") % 3 > 0, 1))
    model = learn_quality(labelled)
    assert docs.select(quality_score(F.col("text"), model, docs).alias("s")).filter("s IS NULL").isEmpty()
    empty = learn_quality(nothing.withColumn("quality", F.lit(1)))
    assert {r[0] for r in docs.select(quality_score(F.col("text"), empty, docs)).collect()} == {0.5}


def test_samples_send_little_more_than_they_hold(spark):
    """From 300 tasks, of which each could fill the sample."""
    rows = spark.range(600_000, numPartitions=300).select("id", F.xxhash64("id").alias("mark"))
    wanted = [r["id"] for r in rows.orderBy("mark").limit(1000).collect()]
    assert [r["id"] for r in first_by_hash(rows, "mark", 1000).collect()] == wanted
    assert below_share(rows, "mark", 1000).count() < 1700


def test_most_frequent_takes_whole_grades(spark):
    counts = spark.createDataFrame([(f"w{i}", n) for i, n in enumerate([1000, 900, 50, 50, 50, 1, 1, 1, 1])], "w string, n long")
    assert sorted(r["n"] for r in most_frequent(counts, "n", 4).collect()) == [900, 1000]
    assert most_frequent(counts, "n", 9).count() == 9
    assert most_frequent(counts.filter("n = 1"), "n", 3).count() == 0
