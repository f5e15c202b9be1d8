"""Removal of lines that repeat across documents.

A first pass hashes every line.  The hashes of repeated lines are dealt to
shards; each shard becomes one minimal perfect hash with two compact arrays, a
fingerprint and the document that keeps the line.  Documents then probe those
arrays with their line hashes and learn which lines to drop.  A very common line
would send a probe from every document to one shard, so each shard's arrays are
copied to several lanes and its probes are spread over them by document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ledgerloom.llm.hashtable import HashTable
from ledgerloom.llm.staging import staged

SPACES = b" \t\n\x0b\x0c\r"

# Keys per shard and probes per lane: what one task holds at a time.
SHARD_KEYS = 100_000
LANE_PROBES = 200_000


def line_hashes(min_chars: int) -> Column:
    """UDF: for each text (as binary), structs (no, key, check) of the lines
    whose key has at least ``min_chars`` characters.

    A line's key is the line without surrounding ASCII white space, with A-Z
    lower-cased; ``key`` and ``check`` are the halves of its 128-bit hash.
    """

    @F.arrow_udf("array<struct<no: int, key: bigint, check: bigint>>")
    def hashes(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            ends, numbers, digests = [0], [], []
            for text in batch:
                for no, line in enumerate((text.as_py() or b"").split(b"\n")):
                    key = line.strip(SPACES).lower()
                    if len(key) >= min_chars and (key.isascii() or len(key.decode(errors="replace")) >= min_chars):
                        numbers.append(no)
                        digests.append(xxhash.xxh3_128_digest(key))
                ends.append(len(numbers))
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            fields = [pa.array(numbers, pa.int32()), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())]
            yield pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["no", "key", "check"])
            )

    # Marked so, or Spark would run it again for a filter on its result.
    return hashes.asNondeterministic()


def _pack_shard(key: tuple, rows: pa.Table) -> pa.Table:
    """One shard's repeated lines as the arrays of a ``HashTable``."""
    columns = {c: rows[c].to_numpy() for c in ("key", "check", "keeper")}
    order = np.argsort(columns["key"], kind="stable")
    same = np.flatnonzero(np.diff(columns["key"][order]) == 0)
    if len(same):
        raise ValueError("two different lines share a 64-bit hash in one shard; use other shard sizes")
    table = HashTable.build(columns["key"].view(np.uint64), columns["check"], columns["keeper"])
    return pa.table(
        {
            "shard": pa.array([key[0].as_py()], pa.int32()),
            **{f: pa.array([getattr(table, f).tobytes()], pa.binary()) for f in ("sizes", "bits")},
            "fingerprints": pa.array([table.check.tobytes()], pa.binary()),
            "keepers": pa.array([table.value.tobytes()], pa.binary()),
        }
    )


DROPS = "doc bigint, mark bigint, no int"


def _probe(key: tuple, probes: pa.Table, shards: pa.Table) -> pa.Table:
    """Lines of one lane that another document keeps."""
    drops = np.zeros(probes.num_rows, bool)
    docs = probes["doc"].to_numpy()
    if shards.num_rows and probes.num_rows:
        blob = {c: shards[c][0].as_py() for c in ("sizes", "bits", "fingerprints", "keepers")}
        table = HashTable(
            np.frombuffer(blob["sizes"], np.int64),
            np.frombuffer(blob["bits"], np.uint8),
            np.frombuffer(blob["fingerprints"], np.int64),
            np.frombuffer(blob["keepers"], np.int64),
        )
        found = table.find(probes["key"].to_numpy().view(np.uint64), probes["check"].to_numpy())
        known = found >= 0
        drops[known] = table.value[found[known]] != docs[known]
    return pa.table({c: probes[c].to_numpy()[drops] for c in ("doc", "mark", "no")})


def _repeated_lines(hashed: DataFrame, min_docs: int) -> DataFrame:
    """Hashes of lines found in at least ``min_docs`` documents, with the
    largest document id among them.  Lines that only rows without an id hold are
    left out, as those rows lose no line."""
    per_doc = hashed.select("doc", F.explode(F.array_distinct(
        F.transform("lines", lambda x: F.struct(x["key"].alias("key"), x["check"].alias("check")))
    )).alias("line"))
    return (
        per_doc.groupBy("line.key", "line.check")
        .agg(F.count("*").alias("n_docs"), F.max("doc").alias("keeper"))
        .filter((F.col("n_docs") >= min_docs) & F.col("keeper").isNotNull())
        .select("key", "check", "keeper")
    )


def dropped_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int, min_docs: int) -> DataFrame:
    """Per document that loses lines: ``doc``, ``mark`` (a hash of its text, as ids may
    repeat) and ``drops`` (line numbers from 0)."""
    hashed = staged(
        docs.select(
            F.col(id_col).cast("long").alias("doc"),
            F.xxhash64(text_col).alias("mark"),
            line_hashes(min_chars)(F.col(text_col).cast("binary")).alias("lines"),
        ).filter(F.size("lines") > 0),
        "line-hashes",
    )
    repeated = staged(_repeated_lines(hashed, min_docs), "repeated-lines")
    n_shards = max(1, -(-repeated.count() // SHARD_KEYS))

    # The check half deals out shards, so it is independent of the hash inside.
    shard = F.pmod(F.col("check"), F.lit(n_shards)).cast("int")
    loose = hashed.filter("doc IS NOT NULL").select("doc", "mark", F.inline("lines")).withColumn("shard", shard)
    # One row per shard, so its size is known before it is broadcast.
    lanes = F.broadcast(
        loose.groupBy("shard").agg(F.ceil(F.count("*") / LANE_PROBES).cast("int").alias("lanes"))
    )
    arrays = (
        repeated.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(_pack_shard, "shard int, sizes binary, bits binary, fingerprints binary, keepers binary")
        .join(lanes, "shard")
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
    )
    probes = loose.join(lanes, "shard").select(
        "shard", F.pmod(F.xxhash64("doc"), "lanes").cast("int").alias("lane"), "doc", "mark", "no", "key", "check"
    )
    drops = probes.groupBy("shard", "lane").cogroup(arrays.groupBy("shard", "lane")).applyInArrow(_probe, DROPS)
    return staged(drops.groupBy("doc", "mark").agg(F.collect_set("no").alias("drops")), "dropped-lines")


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Remove from every text the lines that repeat across documents.

    A line whose key (see ``line_hashes``) has at least ``min_chars`` characters
    and occurs in at least ``min_docs`` rows of ``docs`` stays only in the
    document with the largest id holding it, every time it occurs there.  Adds
    ``n_lines`` (before dropping) and ``n_dropped``; columns of those names are
    replaced.  NULL text counts as one empty line and becomes empty.  Rows with
    a NULL id count as holders but lose no line.  Rows that share an id each keep
    the lines that their id keeps.
    """
    drops = dropped_lines(docs, id_col, text_col, min_chars, min_docs)
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(id_col).cast("long").alias("doc"), F.xxhash64(text_col).alias("mark"))
    # The drops grow with the corpus, so the join is planned alike at every size.
    joined = rows.join(drops.hint("merge"), ["doc", "mark"], "left")
    lines = F.split(F.coalesce(F.col("row")[text_col], F.lit("")), "\n")
    n_dropped = F.greatest(F.coalesce(F.size("drops"), F.lit(0)), F.lit(0))
    # Only texts that lose lines travel to Python.
    changed = F.when(n_dropped > 0, F.col("row")[text_col].cast("binary"))
    # Marked so, or Spark would run it again for a filter on the new text.
    without = _without.asNondeterministic()
    text = F.coalesce(without(changed, F.col("drops")).cast("string"), F.col("row")[text_col], F.lit(""))
    columns = [text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in kept]
    return joined.select(
        *columns, F.size(lines).cast("long").alias("n_lines"), n_dropped.cast("long").alias("n_dropped")
    )


@F.arrow_udf(BinaryType())
def _without(texts: pa.Array, drops: pa.Array) -> pa.Array:
    """Texts without the lines whose numbers are listed; NULL stays NULL."""
    out = []
    for text, numbers in zip(texts, drops, strict=True):
        if not text.is_valid:
            out.append(None)
            continue
        gone = set(numbers.as_py())
        out.append(b"\n".join(x for no, x in enumerate(text.as_py().split(b"\n")) if no not in gone))
    return pa.array(out, pa.binary())
