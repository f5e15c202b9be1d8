"""Removal of long byte strings that occur earlier in the corpus.

Texts are cut into segments by content: every string of ``length`` bytes belongs
to the anchor (the short gram with the smallest hash) inside it, so equal strings
meet under equal anchors wherever they stand.  Anchors that occur once are done.
Equal segments are counted once, by their first occurrence; the later ones are
repeats as a whole.  The first occurrences of all repeated anchors are dealt by
anchor into blocks of text, and suffix sorting finds the strings they share (see
``suffixes``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.staging import staged
from ledgerloom.llm.suffixes import repeated_starts

# Bytes hashed at a time (small enough for processor caches), and bytes of
# segments that are sorted together.
SLICE = 1 << 18
BLOCK = 1 << 20
# Segments of one anchor that may meet in a block; beyond, the anchor is split.
ANCHOR_SEGMENTS = 20_000

BYTE_HASHES = np.random.default_rng(17).integers(0, 2**64, 256, dtype=np.uint64)


def gram_size(length: int) -> int:
    """Bytes of an anchor: the largest power of two up to a third of ``length``."""
    return 1 << max(0, (length // 3).bit_length() - 1)


def anchor_places(data: np.ndarray, length: int) -> np.ndarray:
    """For each start of ``length`` bytes in ``data``: where its anchor stands.

    Among equal hashes the leftmost wins, so the choice depends on the string
    alone.  ``data`` must be shorter than 16 MB.
    """
    gram = gram_size(length)
    hashes, step, factor = BYTE_HASHES[data], 1, 0x9E3779B97F4A7C15
    while step < gram:
        hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
        hashes ^= hashes >> np.uint64(31)
        step, factor = 2 * step, (factor * 0xD1342543DE82EF95 + 2) % 2**64 | 1
    low = hashes >> np.uint64(24) << np.uint64(24) | np.arange(len(hashes), dtype=np.uint64)
    width, span = length - gram + 1, 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if width > span:
        low = np.minimum(low[: span - width], low[width - span :])
    return (low & np.uint64(0xFFFFFF)).astype(np.int64)


def cut_segments(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Segments of ``texts``: text number, first start, number of starts, where
    the anchor stands in the segment, and the hashes of anchor and content."""
    gram, out, held, size = gram_size(length), [], [], 0
    for number, text in enumerate(texts):
        # Slices of a long text overlap, so that every start is in one of them.
        for at in range(0, max(1, len(text) - length + 1), SLICE):
            piece = text[at : at + SLICE + length - 1]
            if len(piece) >= length:
                held.append((number, at, piece))
                size += len(piece)
            if size >= SLICE:
                out.append(_cut(held, length, gram))
                held, size = [], 0
    if held:
        out.append(_cut(held, length, gram))
    if not out:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    return tuple(np.concatenate(c) for c in zip(*out, strict=True))


def _cut(pieces: list[tuple[int, int, bytes]], length: int, gram: int) -> tuple[np.ndarray, ...]:
    data = b"".join([p for _, _, p in pieces])
    place = anchor_places(np.frombuffer(data, np.uint8), length)
    sizes = np.array([len(p) for _, _, p in pieces])
    begins = np.cumsum(sizes) - sizes
    change = np.append(True, place[1:] != place[:-1])
    change[begins] = True
    # Starts whose string would run into the next piece belong to no segment.
    past = (begins + sizes - length + 1)[:-1]
    change[past] = True
    first = np.flatnonzero(change)
    count = np.diff(np.append(first, len(place)))
    owner = np.searchsorted(begins, first, "right") - 1
    inside = first + length <= begins[owner] + sizes[owner]
    first, count, owner = first[inside], count[inside], owner[inside]
    numbers, offsets = (np.array([p[i] for p in pieces], np.int64) for i in (0, 1))
    anchors = [xxhash.xxh3_64_digest(data[p : p + gram]) for p in place[first].tolist()]
    contents = [
        xxhash.xxh3_64_digest(data[a:b]) for a, b in zip(first.tolist(), (first + count + length - 1).tolist(), strict=True)
    ]
    as_hashes = [np.frombuffer(b"".join(h), np.int64) for h in (anchors, contents)]
    return numbers[owner], offsets[owner] + first - begins[owner], count, place[first] - first, *as_hashes


def _lists(owner: np.ndarray, rows: int, fields: dict[str, np.ndarray]) -> pa.ListArray:
    """Structs of ``fields``, gathered by their (sorted) ``owner`` row."""
    ends = np.searchsorted(owner, np.arange(rows + 1))
    return pa.ListArray.from_arrays(
        pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(v) for v in fields.values()], list(fields))
    )


SPANS = "array<struct<start: int, n: int>>"
# ``shared``: where the anchor stands in the segment.
SEGMENT = "anchor: bigint, content: bigint, start: int, n: int, shared: int"


def sampler(length: int) -> Callable[..., Column]:
    """UDF from (id, text as binary) to a text's segments.

    ``open`` lists segments to compare with other tasks'; ``copies`` those equal
    to an earlier one in the same batch, which are repeats already.
    """

    @F.arrow_udf(f"struct<open: array<struct<{SEGMENT}>>, copies: {SPANS}>")
    def sample(ids: pa.Array, texts: pa.Array) -> pa.Array:
        known = ids.to_numpy(zero_copy_only=False)
        order = np.argsort(known, kind="stable")
        # A row that repeats an id shares the spans of the first one.
        again = np.append(False, known[order][1:] == known[order][:-1])
        held = [b"" if a else texts[i].as_py() or b"" for i, a in zip(order.tolist(), again.tolist(), strict=True)]
        number, start, n, shared, anchor, content = cut_segments(held, length)
        by_content = np.lexsort((content, anchor))
        same = (np.diff(anchor[by_content]) == 0) & (np.diff(content[by_content]) == 0)
        copy = np.zeros(len(number), bool)
        copy[by_content[1:][same]] = True
        fields = {"anchor": anchor, "content": content}
        fields |= {k: v.astype(np.int32) for k, v in (("start", start), ("n", n), ("shared", shared))}
        spans = {"start": fields["start"], "n": fields["n"]}
        both = [
            _lists(number[~copy], len(order), {k: v[~copy] for k, v in fields.items()}),
            _lists(number[copy], len(order), {k: v[copy] for k, v in spans.items()}),
        ]
        back = pa.array(np.argsort(order))
        return pa.StructArray.from_arrays([b.take(back) for b in both], ["open", "copies"])

    return sample


def slicer(length: int) -> Callable[..., Column]:
    """UDF that adds to each listed segment its bytes."""

    @F.arrow_udf("array<struct<anchor: bigint, start: int, n: int, shared: int, bytes: binary>>")
    def cut(texts: pa.Array, listed: pa.Array) -> pa.Array:
        out = []
        for text, segments in zip(texts, listed, strict=True):
            raw = text.as_py() or b""
            out.append([{**s, "bytes": raw[s["start"] : s["start"] + s["n"] + length - 1]} for s in segments.as_py()])
        kind = [("anchor", pa.int64()), *((c, pa.int32()) for c in ("start", "n", "shared")), ("bytes", pa.binary())]
        return pa.array(out, pa.list_(pa.struct(kind)))

    return cut


def sort_out(segments: DataFrame) -> DataFrame:
    """Keep the segments that need a closer look, by streaming over each anchor.

    Of equal segments all but the earliest come out with ``repeated`` set.  The
    earliest ones come out only if their anchor has several contents: otherwise
    there is nothing left to compare them with.
    """
    columns = ["anchor", "content", "id", "start", "n", "shared"]

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = {c: np.zeros(0, np.int64) for c in columns}  # the last row so far
        waiting = last  # the only content so far of the last anchor
        several = False  # whether the last anchor has shown several contents
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = dict(zip(columns, (c.to_numpy() for c in batch.columns), strict=True))
            before = {c: np.append(last[c], rows[c])[-len(rows[c]) - 1 : -1] for c in columns}
            opening = len(rows["id"]) - len(before["id"])  # 1 for the very first row
            same = {c: np.append(np.zeros(opening, bool), rows[c][opening:] == before[c]) for c in columns}
            new_anchor = ~same["anchor"]
            new_content = new_anchor | ~same["content"]
            group = np.cumsum(new_anchor)
            contents = np.bincount(group, new_content, group[-1] + 1)
            contents[0] += 2 * several + len(waiting["id"])
            keep = new_content & (contents[group] > 1)
            repeated = ~new_content & ~(same["id"] & same["start"])
            if len(waiting["id"]) and contents[0] > 1:
                yield _marked(waiting, np.ones(1, bool), np.zeros(1, bool))
            if group[-1] or contents[0] > 1:
                waiting = {c: v[:0] for c, v in rows.items()}
            several = bool(contents[-1] > 1)
            if contents[-1] == 1 and group[-1]:
                waiting = {c: v[new_content][-1:] for c, v in rows.items()}
            last = {c: v[-1:] for c, v in rows.items()}
            yield _marked(rows, keep | repeated, repeated)

    dealt = segments.select(*columns).repartition("anchor").sortWithinPartitions("anchor", "content", "id", "start")
    return dealt.mapInArrow(stream, "anchor bigint, id bigint, start int, n int, shared int, repeated boolean")


def _marked(rows: dict[str, np.ndarray], chosen: np.ndarray, repeated: np.ndarray) -> pa.RecordBatch:
    out = {c: pa.array(rows[c][chosen]) for c in ("anchor", "id", "start", "n", "shared")}
    return pa.record_batch(out | {"repeated": pa.array(repeated[chosen])})


def compare_segments(segments: DataFrame, length: int, most: int) -> DataFrame:
    """Repeated starts (``id``, ``start``, ``n``) among segments with bytes.

    ``common`` bytes from ``shared`` on are part of every string of a segment.
    Anchors with more than ``most`` segments are split first: each string also
    holds half of the remaining ``length - common`` bytes to the left of the
    common part, or else to its right.  A key for each case, made of the longer
    common part, leaves fewer segments per key; after a few rounds the common
    part is the whole string, and equal keys are equal strings.
    """
    large = staged(
        segments.groupBy("anchor").agg(F.count("*").alias("size")).filter(F.col("size") > most).select("anchor"),
        "large-anchors",
    )
    if not large.head(1):
        return find_repeats(segments, length)
    more = F.ceil((length - F.col("common")) / 2).cast("int")
    common = F.col("common") + more
    lefts = F.greatest(F.lit(0), F.least("n", F.col("shared") - more + 1))

    def part(side: int, skip: Column, count: Column, shared: Column) -> Column:
        return F.struct(
            F.xxhash64("anchor", F.lit(side), F.substring("bytes", shared + 1, common)).alias("anchor"),
            (F.col("start") + skip).alias("start"),
            count.alias("n"),
            (shared - skip).alias("shared"),
            F.substring("bytes", skip + 1, count + length - 1).alias("bytes"),
            common.alias("common"),
        )

    parts = F.array(part(0, F.lit(0), lefts, F.col("shared") - more), part(1, lefts, F.col("n") - lefts, F.col("shared")))
    split = staged(
        segments.join(large, "anchor", "left_semi").select("id", F.inline(F.filter(parts, lambda p: p["n"] > 0))),
        "split-anchors",
    )
    whole = split.filter(F.col("common") >= length)
    earliest = whole.groupBy("anchor").agg(F.min(F.struct("id", "start")).alias("earliest"))
    equal = whole.join(earliest, "anchor").filter(F.struct("id", "start") != F.col("earliest")).select("id", "start", "n")
    return (
        find_repeats(segments.join(large, "anchor", "left_anti"), length)
        .unionByName(equal)
        .unionByName(compare_segments(split.filter(F.col("common") < length), length, most))
    )


def find_repeats(segments: DataFrame, length: int) -> DataFrame:
    """Starts (``id``, ``start``, ``n``) of strings that another segment of the
    same anchor holds earlier."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= BLOCK:
                rows = pa.Table.from_batches(held).combine_chunks()
                anchor = rows["anchor"].to_numpy()
                # The last anchor may go on in the next batch.
                whole = int(np.searchsorted(np.flip(anchor != anchor[-1]), True))
                whole = len(anchor) - whole
                if whole:
                    yield from _compare(rows.slice(0, whole), length)
                held = rows.slice(whole).to_batches()
                size = sum(b.nbytes for b in held)
        if held:
            yield from _compare(pa.Table.from_batches(held), length)

    dealt = segments.select("anchor", "id", "start", "n", "bytes").repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(compare, "id bigint, start int, n int")


def _compare(rows: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """Compare whole anchors, about ``BLOCK`` bytes at a time."""
    anchor = rows["anchor"].to_numpy()
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    ends = np.append(first[1:], len(anchor))
    total = np.cumsum(rows["n"].to_numpy() + (length - 1))
    at = 0
    while at < len(anchor):
        done = total[at - 1] if at else 0
        to = int(ends[min(np.searchsorted(total[ends - 1], done + BLOCK), len(ends) - 1)])
        yield _repeats(rows.slice(at, to - at), length)
        at = to


def _repeats(rows: pa.Table, length: int) -> pa.RecordBatch:
    ids, start, n = (rows[c].to_numpy() for c in ("id", "start", "n"))
    order = np.lexsort((start, ids))
    ids, start, n = ids[order], start[order].astype(np.int64), n[order].astype(np.int64)
    flags = repeated_starts(rows["bytes"].take(pa.array(order)).to_pylist(), n, length)
    # Runs of repeated starts, cut where a segment ends.
    begins = np.cumsum(n) - n
    edge = np.append(True, flags[1:] != flags[:-1])
    edge[begins] = True
    run = np.flatnonzero(edge)
    size = np.diff(np.append(run, len(flags)))
    run, size = run[flags[run]], size[flags[run]]
    owner = np.searchsorted(begins, run, "right") - 1
    return pa.record_batch(
        {
            "id": ids[owner],
            "start": (start[owner] + run - begins[owner]).astype(np.int32),
            "n": size.astype(np.int32),
        }
    )


def _character_edge(raw: bytes, at: int, step: int) -> int:
    """The nearest start of a UTF-8 character from ``at`` on, in steps of ``step``."""
    while 0 < at < len(raw) and raw[at] & 0xC0 == 0x80:
        at += step
    return at


def cutter(length: int, whole_characters: bool = False) -> Callable[..., Column]:
    """UDF from (text as binary, spans of repeated starts) to what is left."""

    @F.arrow_udf("struct<left: binary, n_removed: bigint, n_spans: bigint>")
    def cut(texts: pa.Array, listed: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts, listed, strict=True):
            raw = text.as_py() or b""
            left, at, end, n_spans = [], 0, -1, 0
            for start, n in sorted((s["start"], s["n"]) for s in spans.as_py() or ()):
                to = start + n + length - 1
                if whole_characters:
                    start, to = _character_edge(raw, start, -1), _character_edge(raw, to, 1)
                if start > end:
                    left.append(raw[at:start])
                    n_spans += 1
                at = end = max(end, to)
            kept = b"".join([*left, raw[at:]])
            out.append({"left": kept, "n_removed": len(raw) - len(kept), "n_spans": n_spans})
        return pa.array(out, pa.struct([("left", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    # Marked so, or Spark would run it again for a filter on what is left.
    return cut.asNondeterministic()


def _with_clear_ids(rows: DataFrame, text_col: str) -> DataFrame:
    """``rows`` (``row``, ``id``) with an id for one text only; others lose theirs."""
    mark = F.xxhash64(F.col("row")[text_col])
    marks = rows.filter("id IS NOT NULL").groupBy("id").agg(F.min(mark).alias("first"), F.max(mark).alias("last"))
    shared = staged(marks.filter("first < last").select("id", "first"), "shared-ids")
    if not shared.head(1):
        return rows
    known = rows.join(shared.hint("merge"), "id", "left")
    return known.select("row", F.when(F.col("first").isNull() | (F.col("first") == mark), F.col("id")).alias("id"))


def drop_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 100,
    most: int = ANCHOR_SEGMENTS,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also
    starts earlier: in a row with a smaller id, or earlier in the same text.

    Adds ``left`` (binary: the bytes that stay), ``n_removed`` and ``n_spans`` to
    ``docs``; columns of those names are replaced.  NULL text counts as empty.
    Rows with a NULL id stay whole and do not count as occurrences, and so do, of
    rows that share an id and not the text, all but those with one of the texts.
    Equal rows leave each other alone.  With ``whole_characters``, a character of
    which a removed passage holds some bytes is removed with it.
    """
    kept = [c for c in docs.columns if c not in ("left", "n_removed", "n_spans")]
    whole = _with_clear_ids(docs.select(F.struct(*kept).alias("row"), F.col(id_col).cast("long").alias("id")), text_col)
    plain = whole.select("id", F.col("row")[text_col].cast("binary").alias("text")).filter("id IS NOT NULL")
    sampled = staged(
        plain.select("id", sampler(length)("id", "text").alias("found")).select("id", "found.open", "found.copies"),
        "text-segments",
    )
    found = staged(sort_out(sampled.select("id", F.inline("open"))), "repeated-segments")
    firsts = (
        found.filter("NOT repeated")
        .groupBy("id")
        .agg(F.collect_list(F.struct("anchor", "start", "n", "shared")).alias("listed"))
    )
    segments = staged(
        plain.join(firsts.hint("merge"), "id")
        .select("id", F.inline(slicer(length)("text", "listed")))
        .withColumn("common", F.lit(gram_size(length))),
        "segment-bytes",
    )
    spans = staged(
        sampled.select("id", F.inline("copies"))
        .unionByName(found.filter("repeated").select("id", "start", "n"))
        .unionByName(compare_segments(segments, length, most))
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "n")).alias("spans")),
        "repeated-spans",
    )
    rows = whole.join(spans.hint("merge"), "id", "left")
    cut = rows.select("row", cutter(length, whole_characters)(F.col("row")[text_col].cast("binary"), F.col("spans")).alias("cut"))
    return cut.select(*[F.col("row")[c].alias(c) for c in kept], "cut.left", "cut.n_removed", "cut.n_spans")
