"""Packing documents into training sequences of a fixed number of tokens.

The histogram of document lengths has at most one entry per possible length, so
it is small however many documents there are.  From it, patterns of a few
lengths that fill a sequence are enumerated, non-negative least squares fits how
often each pattern should be used, the counts are rounded down, and whatever is
left is packed best-fit into remaining gaps and new sequences.  The resulting
plan lists, for each length, runs of places; every document then takes the place
of its rank among the documents of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.staging import staged
from ledgerloom.llm.vocabulary import PieceEncoder, TextEncoder, portions

# Lengths are grouped into this many classes when patterns are enumerated.
CLASSES = 128
# Documents of one length are ranked in so many independent parts.
PARTS = 256


def cut_documents(docs: DataFrame, tokenizer_file: str, length: int, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0) -> DataFrame:
    """Encode every document, end it with ``end_id`` and cut it into pieces.

    One row per piece: ``id_col``, ``piece`` (from 0), ``start``, ``length`` and
    ``ids`` (unsigned 32-bit little-endian).  Only documents of more than
    ``length`` tokens have several pieces.  NULL text counts as empty.
    """

    @F.arrow_udf("array<struct<piece: int, start: bigint, length: bigint, ids: binary>>")
    def cut(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = TextEncoder(PieceEncoder(tokenizer_file).encode)
        for batch in texts:
            yield pa.concat_arrays([_cut_ids(*encode(some), length, end_id) for some in portions(batch)])

    return docs.select(F.col(id_col), F.inline(cut(F.col(text_col))))


def _cut_ids(ids: np.ndarray, begins: np.ndarray, length: int, end_id: int) -> pa.ListArray:
    """Pieces of each text, whose ids start at ``begins``, with ``end_id`` added."""
    ended = np.insert(ids, begins[1:], end_id).astype("<u4")
    begins = begins + np.arange(len(begins))
    n_pieces = -(-np.diff(begins) // length)
    ends = np.cumsum([0, *n_pieces])
    piece = np.arange(ends[-1]) - np.repeat(ends[:-1], n_pieces)
    start = piece * length
    at = np.append(np.repeat(begins[:-1], n_pieces) + start, len(ended))
    # The pieces lie one after the other in ``ended``, so they share its memory.
    binary = pa.Array.from_buffers(pa.binary(), len(piece), [None, pa.py_buffer((4 * at).astype(np.int32)), pa.py_buffer(ended)])
    columns = [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(np.diff(at), pa.int64()), binary]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["piece", "start", "length", "ids"]))


def fit_nonnegative(a: np.ndarray, b: np.ndarray, rounds: int) -> np.ndarray:
    """Non-negative least squares by the active-set method of Lawson and Hanson:
    x >= 0 with small ``|a x - b|``, at most ``rounds`` columns entering."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], bool)
    gram, ab = a.T @ a, a.T @ b
    for _ in range(rounds):
        gain = ab - gram[:, active] @ x[active]
        gain[active] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= 1e-9 * max(1.0, np.abs(ab).max()):
            break
        active[best] = True
        while True:
            on = np.flatnonzero(active)
            s = np.linalg.lstsq(gram[np.ix_(on, on)], ab[on], rcond=None)[0]
            if (s > 0).all():
                x[:] = 0
                x[on] = s
                break
            # Go from x towards s only until the first entry reaches zero.
            falling = s <= 0
            step = np.min(x[on][falling] / np.maximum(x[on][falling] - s[falling], 1e-300))
            x[on] += step * (s - x[on])
            active[on[x[on] <= 1e-12]] = False
            active[on[falling & (x[on] <= 1e-9)]] = False
            x[~active] = 0
    return x


def class_patterns(classes: int) -> list[tuple[int, ...]]:
    """Multisets of two or three length classes that fill a sequence exactly.

    The shortest sixteenth of the classes is left out: short documents are worth
    more as fillings for the gaps that remain.
    """
    shortest = classes // 16 + 1
    pairs = [(i, classes - i) for i in range(-(-classes // 2), classes - shortest + 1)]
    triples = [
        (i, j, classes - i - j)
        for i in range(shortest, classes)
        for j in range(shortest, i + 1)
        if shortest <= classes - i - j <= j
    ]
    return pairs + triples


class SequencePlan:
    """Places for documents of each length, as runs of equal sequences."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.n_sequences = 0
        # (length, sequences in the run, first sequence, offset in each)
        self.runs: list[tuple[int, int, int, int]] = []
        self.gaps: list[tuple[int, int, int]] = []  # (room left, first sequence, sequences)

    def place(self, length: int, count: int, first: int, room: int) -> None:
        """Put one document of ``length`` into each of ``count`` sequences."""
        self.runs.append((length, count, first, self.capacity - room))
        if room > length:
            insort(self.gaps, (room - length, first, count))

    def open(self, count: int) -> int:
        self.n_sequences += count
        return self.n_sequences - count

    def best_fit(self, length: int, count: int) -> None:
        """Place ``count`` documents where they leave the least room."""
        while count:
            at = bisect_left(self.gaps, (length, 0, 0))
            if at < len(self.gaps):
                room, first, n = self.gaps.pop(at)
                if n > count:
                    insort(self.gaps, (room, first + count, n - count))
                    n = count
            else:
                # New sequences take as many documents of this length as fit.
                room, n = self.capacity, -(-count // (self.capacity // length))
                first = self.open(n)
            self.place(length, n, first, room)
            count -= n


def plan_sequences(histogram: dict[int, int], capacity: int) -> SequencePlan:
    """Plan places for ``histogram[length]`` documents of each length."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan = SequencePlan(capacity)
    classes = min(CLASSES, capacity)
    width = capacity / classes
    of = np.ceil(np.arange(capacity + 1) / width).astype(int)  # rounded up, so patterns always fit
    wanted = np.bincount(of, weights=left, minlength=classes + 1)[1:classes]
    patterns = class_patterns(classes)
    if patterns and wanted.any():
        a = np.zeros((classes - 1, len(patterns)))
        for column, pattern in enumerate(patterns):
            for c in pattern:
                a[c - 1, column] += 1
        repeats = np.floor(fit_nonnegative(a, wanted, 3 * classes) + 1e-6).astype(np.int64)
        for column in np.argsort(-repeats, kind="stable"):
            _use_pattern(plan, patterns[column], int(repeats[column]), left, of)
    for length in range(capacity, 0, -1):
        if left[length]:
            plan.best_fit(length, int(left[length]))
    return plan


def _use_pattern(plan: SequencePlan, pattern: tuple[int, ...], repeats: int, left: np.ndarray, of: np.ndarray) -> None:
    """Fill up to ``repeats`` sequences by ``pattern``, as far as documents are left.

    All but the shortest class give their longest documents; the last place goes
    to the longest document that the sequence still has room for, so what the
    classes rounded away is not lost.
    """
    options = [np.flatnonzero(of == c)[::-1] for c in pattern[:-1]]
    while repeats > 0:
        chosen: list[int] = []
        for lengths in options:
            free = next((int(x) for x in lengths if left[x] > chosen.count(x)), None)
            if free is None:
                return
            chosen.append(free)
        room = plan.capacity - sum(chosen)
        free = next((x for x in range(room, 0, -1) if left[x] > chosen.count(x)), None)
        if free is None:
            return
        chosen.append(free)
        n = min(repeats, *(int(left[x]) // chosen.count(x) for x in chosen))
        first, offset = plan.open(n), 0
        for x in chosen:
            plan.runs.append((x, n, first, offset))
            left[x] -= n
            offset += x
        if offset < plan.capacity:
            insort(plan.gaps, (plan.capacity - offset, first, n))
        repeats -= n


def pack_pieces(pieces: DataFrame, capacity: int, keys: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (with a ``length`` from 1
    to ``capacity``): each sequence holds its pieces without gaps from 0.

    ``keys`` identify a piece; rows that repeat them get places of their own.
    ``pieces`` is read twice, so it should be a stored table.
    """
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_sequences(histogram, capacity)
    runs = np.array(sorted(plan.runs, key=lambda r: r[0]), np.int64).reshape(-1, 4)
    # Where each run begins, counted over all places in order of length.
    begins = np.concatenate([[0], np.cumsum(runs[:, 1])]) if len(runs) else np.zeros(1, np.int64)
    first_of = np.zeros(capacity + 2, np.int64)
    first_of[:] = begins[np.searchsorted(runs[:, 0], np.arange(capacity + 2))]

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        number = first_of[length.to_numpy(zero_copy_only=False)] + rank.to_numpy(zero_copy_only=False)
        run = np.searchsorted(begins, number, "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(runs[run, 2] + number - begins[run]), pa.array(runs[run, 3])], ["sequence_id", "offset"]
        )

    part = F.pmod(F.xxhash64(*keys), F.lit(PARTS))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        pieces.groupBy("length", part.alias("part"))
        .agg(F.count("*").alias("n"))
        .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("length", "part").orderBy(*keys)
    ranked = (
        pieces.withColumn("part", part)
        .withColumn("rank", F.row_number().over(within) - 1)
        .join(starts, ["length", "part"])
        .withColumn("place", place("length", F.col("before") + F.col("rank")))
    )
    return ranked.select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    One row per piece as ``cut_documents`` gives it, with its place: the ``ids``
    of a sequence's rows, joined in order of ``offset``, are the sequence.  Empty
    and NULL texts are one token long.
    """
    pieces = staged(cut_documents(docs, tokenizer_file, capacity, id_col, text_col), "document-pieces")
    return pack_pieces(pieces, capacity, [id_col, "piece"])
