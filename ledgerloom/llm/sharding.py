"""Stable assignment of records to weighted shards by rendezvous hashing.

Every shard scores every key with a hash of (key, shard); the best score wins.
A shard's score never depends on the other shards, so adding one moves only the
records it wins, and removing one moves only the records it held.  With
``score = -weight / ln(u)`` for a uniform hash ``u``, a shard wins a share of
the keys in proportion to its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Slots are numbered in so many independent pieces per shard, which keeps a
# shard of any size out of a single task.
PIECES = 1024


def shard_score(key: Column, shard: Column, weight: Column) -> Column:
    """Score of ``shard`` for ``key``; larger is better."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return -weight / F.log(uniform)


def best_shard(key: Column, weights: Sequence[float]) -> Column:
    """Struct (score, shard) of the winning shard for ``key``."""
    scores = F.transform(
        F.array(*[F.lit(float(w)) for w in weights]),
        lambda weight, shard: F.struct(
            shard_score(key, shard, weight).alias("score"), shard.cast("int").alias("shard")
        ),
    )
    return F.array_max(scores)


def assign_shards(
    records: DataFrame,
    key: str,
    weights: Sequence[float],
    added_weight: float | None = None,
) -> DataFrame:
    """Add ``shard`` (0 to ``len(weights) - 1``) and ``slot`` (the record's
    place in its shard, gapless from 0) to ``records``.

    With ``added_weight``, also add ``grown_shard``: the shard once one more
    shard of that weight exists.  Equal keys share a shard, as do NULL keys.
    Columns of ``records`` with the names added here are replaced.
    """
    k = F.col(key)
    best = F.struct(best_shard(k, weights).alias("best"), F.pmod(F.xxhash64(k), F.lit(PIECES)).alias("piece"))
    kept = [c for c in records.columns if c not in ("shard", "slot", "grown_shard")]
    placed = records.select(F.struct(*kept).alias("record"), best.alias("at")).select(
        "record", F.col("at.best.shard").alias("shard"), F.col("at.piece").alias("piece"),
        F.col("at.best.score").alias("score"),
    )
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "piece")
        .agg(F.count("*").alias("n"))
        .select("shard", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("shard", "piece").orderBy(F.col("record")[key])
    out = placed.withColumn("rank", F.row_number().over(within) - 1).join(starts, ["shard", "piece"])
    columns = [F.col("record")[c].alias(c) for c in kept]
    columns += [F.col("shard"), (F.col("start") + F.col("rank")).alias("slot")]
    if added_weight is not None:
        new = F.lit(len(weights))
        score = shard_score(F.col("record")[key], new, F.lit(float(added_weight)))
        columns.append(F.when(score > F.col("score"), new).otherwise(F.col("shard")).alias("grown_shard"))
    return out.select(*columns)
