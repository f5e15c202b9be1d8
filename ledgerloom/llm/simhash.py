"""Near duplicates by SimHash, found without missing any pair.

A text's fingerprint has a bit for each bit position set in most of its shingle
hashes, so similar texts differ in few bits.  To find all pairs within a radius
``r``, the 64 bit positions get vectors over r + 1 bits; each non-zero vector
``v`` defines a mask that drops the positions whose vector is orthogonal to it.
For any r differing positions some ``v`` is orthogonal to all of them, so every
pair within the radius agrees under one of the 2^(r+1) - 1 masks and meets in
that mask's table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import components
from ledgerloom.llm.staging import staged

BITS = 64
SEED = 42
# Buckets up to this size are compared pair by pair.
BLOCK = 512


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of ``text`` as an unsigned number.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text of
    fewer words than ``shingle`` is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    hashes = b"".join(
        [xxhash.xxh64_digest(joined[a : b - 1], SEED) for a, b in zip(starts, starts[shingle:], strict=False)]
    )
    n = len(hashes) // 8
    ones = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(n, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def simhash(text: Column, shingle: int = 4) -> Column:
    """Fingerprint of each text as a (signed) long; NULL counts as empty."""

    @F.arrow_udf("bigint")
    def of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [fingerprint(t.as_py() or b"", shingle) for t in batch]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return of(text.cast("binary"))


def covering_masks(radius: int) -> list[int]:
    """Masks under one of which any two fingerprints within ``radius`` agree."""
    n = 2 ** (radius + 1) - 1
    vectors = [i % n + 1 for i in range(BITS)]
    return [
        sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, n + 1)
    ]


def link_members(members: np.ndarray, free: int, radius: int) -> list[np.ndarray]:
    """Links (rows of two) that connect what is within ``radius`` in a bucket.

    ``members`` are distinct and agree outside the bits of ``free``.  A small
    bucket is compared completely and each of its groups becomes a star.  A
    large one is split: two members within the radius agree in at least one of
    radius + 1 blocks of free bits.
    """
    if len(members) < 2:
        return []
    if len(members) <= BLOCK:
        near = np.bitwise_count(members[:, None] ^ members[None, :]) <= radius
        label = np.arange(len(members))
        while True:
            lower = np.where(near, label[None, :], len(members)).min(axis=1)
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        moved = label != np.arange(len(members))
        return [np.stack([members[moved], members[label[moved]]], axis=1)] if moved.any() else []
    positions = [i for i in range(BITS) if free >> i & 1]
    links = []
    for k in range(radius + 1):
        block = sum(1 << i for i in positions[k :: radius + 1])
        key = members & np.uint64(block)
        order = np.argsort(key, kind="stable")
        cuts = np.flatnonzero(np.diff(key[order])) + 1
        for part in np.split(members[order], cuts):
            links += link_members(part, free & ~block, radius)
    return links


def near_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between the distinct longs of ``fingerprint``.

    Not every pair within ``radius`` is listed, but every such pair is connected.
    """
    masks = covering_masks(radius)
    tables = F.array(*[F.struct(F.lit(i).alias("mask"), F.lit(m - 2**64 if m >= 2**63 else m).alias("bits")) for i, m in enumerate(masks)])
    dealt = (
        fingerprints.select("fingerprint", F.inline(tables))
        .select("mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("key"), "fingerprint")
        .repartition("mask", "key")
        .sortWithinPartitions("mask", "key")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = np.zeros(0, np.int64)
        held = (empty, empty, empty)  # the last bucket may go on in the next batch
        for batch in chain(batches, [None]):
            if batch is None:
                mask, key, member = held
                ends = [len(mask)] if len(mask) else []
            else:
                mask, key, member = (np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns, strict=True))
                ends = np.flatnonzero((np.diff(mask) != 0) | (np.diff(key) != 0)) + 1
                last = ends[-1] if len(ends) else 0
                held = (mask[last:], key[last:], member[last:])
            starts = np.concatenate([[0], ends[:-1]]).astype(int) if len(ends) else []
            found = []
            members = member.view(np.uint64)
            for start, end in zip(starts, ends, strict=True):
                if end - start > 1:
                    found += link_members(members[start:end], ~masks[mask[start]] & (2**64 - 1), radius)
            if found:
                pairs = np.concatenate(found).view(np.int64)
                yield pa.record_batch({"a": pairs[:, 0].copy(), "b": pairs[:, 1].copy()})

    return dealt.mapInArrow(link, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links between fingerprints
    that differ in at most ``max_bits`` bits.

    NULL, empty and blank texts have fingerprint 0 and are linked like others.
    """
    prints = staged(
        docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), shingle).alias("fingerprint")), "fingerprints"
    )
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = labelled.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
