"""Shard choice, quality verdict and language scores, worked out in plain Python."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerloom.llm.language import FILTERS, WINDOW, identify_language, train_network
from ledgerloom.llm.quality import judge_quality
from ledgerloom.llm.sharding import assign_shards

SPACES = r"[\x20\x09-\x0D]+"


def score(key: int, shard: int, weight: float) -> float:
    seed = xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)
    value = xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed)
    return -weight / math.log(((value >> 11) + 0.5) / 2**53)


def test_every_record_is_in_its_best_shard(spark):
    weights = [1.0, 0.5, 3.0, 1.0]
    keys = spark.range(-200, 1800).select(F.col("id").alias("key"))
    for r in assign_shards(keys, "key", weights[:3], added_weight=weights[3]).collect():
        scores = [score(r["key"], shard, weight) for shard, weight in enumerate(weights)]
        assert r["shard"] == scores.index(max(scores[:3]))
        assert r["grown_shard"] == scores.index(max(scores))


@pytest.mark.parametrize("limit", [1, 3])
def test_verdict_and_kept_text(docs, texts, limit):
    rows = judge_quality(docs, max_docs_per_host=limit).collect()
    hosts = {r["doc_id"]: r["source"] for r in docs.select("doc_id", "source").collect()}

    def key(line: str) -> str:
        return re.sub(SPACES, " ", line.strip(" ")).lower()

    def words(text: str) -> int:
        return len([w for w in re.split(SPACES, text) if w])

    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            if words(line):
                holders[hosts[i], key(line)].add(text)
    verdicts = set()
    for r in rows:
        lines = (texts[r["doc_id"]] or "").split("\n")
        common = [bool(words(x)) and len(holders[hosts[r["doc_id"]], key(x)]) > limit for x in lines]
        gone = sum(words(x) for x, c in zip(lines, common, strict=True) if c)
        left = r["n_words"] - gone
        kept = not r["base_failed"] and left >= 20 and 100 * left >= 30 * r["n_words"]
        verdicts.add((kept, gone > 0))
        assert (r["kept"], r["boilerplate_words"]) == (kept, gone)
        assert r["text"] == ("\n".join(x for x, c in zip(lines, common, strict=True) if not c) if kept else None)
    assert len(rows) == len(texts) and {(True, True), (True, False), (False, False)} <= verdicts


def test_language_scores_of_whole_texts(spark):
    samples = [b"the cat sat on the mat and the dog ran " * 9, b"der hund und die katze sitzen auf dem dach " * 9]
    network = train_network(samples * 20, ["en", "de"] * 20, epochs=2)

    def probabilities(window: bytes) -> np.ndarray:
        pooled = []
        for taps in network.filters:
            for f in range(FILTERS):
                places = range(WINDOW - len(taps) + 1)
                pooled.append(max(sum(float(taps[k][window[p + k]][f]) for k in range(len(taps))) for p in places))
        hidden = np.maximum(np.array(pooled) + network.bias, 0)
        e = np.exp(hidden @ network.weights.astype(float) + network.offset)
        return e / e.sum()

    texts = ["The Cat", "der hund " * 70, "the cat sat " * 21 + "é 漢字", "x" * WINDOW]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in table.select("text", identify_language(F.col("text"), network).alias("found")).collect():
        raw = r["text"].encode()
        pieces = [raw[i : i + WINDOW] for i in range(0, len(raw), WINDOW)]
        mean = sum(len(p) * probabilities(p.lower().ljust(WINDOW, b"\0")) for p in pieces) / len(raw)
        assert r["found"]["lang"] == network.languages[int(mean[:-1].argmax())]
        assert r["found"]["score"] == pytest.approx(mean[:-1].max(), abs=1e-4)
