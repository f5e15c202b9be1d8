"""Exact duplicates among documents, with frequent texts split off.

Texts count as equal when they are the same after replacing every run of ASCII
white space by one space.  A text copied very often would send all its rows to
one shuffle partition.  So a Misra-Gries pass first finds candidates for
frequent digests (every digest above the support is among them), one aggregate
verifies them, and the few winners are broadcast: their rows are resolved where
they are read.  All other digests take the ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.staging import staged

SPACES = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of a text with white space squeezed; NULL counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ").cast("binary"), 256)


def find_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = 0.005
) -> DataFrame:
    """One row per document: ``id_col``, ``keep_id`` (smallest id of its group
    of equal texts), ``group_size``, ``kept`` and ``text_sha256``.

    ``support`` is the share of rows from which a text counts as frequent; at
    most ``1 / support`` digests are broadcast.  Empty, blank and NULL texts
    form groups like any other.  Rows that repeat a kept id are kept as well;
    a group whose ids are all NULL keeps all its rows.
    """
    digests = staged(
        docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
        .withColumn("mark", F.xxhash64("digest")),
        "text-digests",
    )
    group = (F.min("id").alias("keep_id"), F.count("*").alias("group_size"))

    candidates = digests.stat.freqItems(["mark"], support).select(F.explode("mark_freqItems").alias("mark"))
    frequent = (
        digests.join(F.broadcast(candidates), "mark", "left_semi").groupBy("digest").agg(*group)
    )
    split = digests.select("id", "digest").join(
        F.broadcast(frequent.withColumn("frequent", F.lit(True))), "digest", "left"
    )
    rest = split.filter(F.col("frequent").isNull()).select("id", "digest")
    resolved = split.filter("frequent").select("id", "digest", "keep_id", "group_size").unionByName(
        rest.join(rest.groupBy("digest").agg(*group), "digest").select("id", "digest", "keep_id", "group_size")
    )
    return resolved.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
