"""Repeated strings of a fixed length in a block of text, by suffix sorting.

The block's suffixes are sorted and transformed (Burrows-Wheeler).  Intervals of
suffixes with a common prefix are then extended backwards, breadth first: all
common prefixes of length l are known before any of length l + 1, and every
border between two suffixes is set once, by the shortest prefix that tells them
apart.  The search stops at the wanted length; suffixes without a border between
them share at least that many bytes.
"""

from __future__ import annotations

import numpy as np

# Bytes compared at once by the first sort.
HEAD = 8


def sort_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rotations of ``text`` (uint8) by their first ``depth`` bytes
    at least, and, in that order, where the first ``HEAD`` bytes change."""
    n = len(text)
    round_text = np.concatenate([text, np.resize(text, HEAD)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(HEAD):
        key = key << np.uint64(8) | round_text[k : k + n]
    heads, known = None, HEAD
    while True:
        order = np.argsort(key)
        ordered = key[order]
        change = np.ones(n, bool)
        change[1:] = ordered[1:] != ordered[:-1]
        heads = change if heads is None else heads
        if known >= depth or change.all():
            return order, heads
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(change) - 1
        key = rank * n + np.roll(rank, -known)
        known *= 2


def borders(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of ``text``, and in that order a flag for every suffix whose
    first ``length`` bytes differ from those of the suffix before it."""
    order, border = sort_suffixes(text, length)
    n = len(text)
    last = text[order - 1]  # the transform: the byte before each suffix
    first = text[order]
    back = np.empty(n, np.int64)
    back[np.argsort(last, kind="stable")] = np.arange(n)  # where the suffix one byte longer stands
    border = np.append(border, True)
    first = np.append(first.astype(np.int16), -1)
    owner = np.full(n + 1, -1, np.int64)
    starts = np.flatnonzero(border[:-1])
    ends = np.append(starts[1:], n)
    named = 0
    for _ in range(HEAD, length):
        if not len(starts):
            break
        sizes = ends - starts
        offsets = np.cumsum(sizes) - sizes
        interval = np.repeat(np.arange(len(starts)), sizes)
        members = np.arange(len(interval)) + (starts - offsets)[interval]
        to = back[members]
        owner[to] = interval + named
        named += len(starts)
        # Members with one byte before them land side by side: that is the
        # extended interval.  Those whose end is no border yet are new.
        is_end = (owner[to + 1] != owner[to]) | (first[to + 1] != first[to])
        is_end &= ~border[to + 1]
        new_ends = np.sort(to[is_end]) + 1
        border[new_ends] = True
        starts, ends = _intervals_at(new_ends, owner, first, to)
    return order, border[:-1]


def _intervals_at(ends: np.ndarray, owner: np.ndarray, first: np.ndarray, to: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the extended intervals that stop at ``ends``."""
    if not len(ends):
        return ends, ends
    is_start = (owner[to - 1] != owner[to]) | (first[to - 1] != first[to]) | (to == 0)
    begin = np.sort(to[is_start])
    return begin[np.searchsorted(begin, ends, "left") - 1], ends


def repeated_starts(segments: list[bytes], counts: np.ndarray, length: int) -> np.ndarray:
    """For segments in order of precedence, flags for their first ``counts``
    start positions, one after the other: whether the ``length`` bytes there also
    start at an earlier flagged position.

    Each segment holds ``counts - 1 + length`` bytes.
    """
    text = np.frombuffer(b"".join(segments), np.uint8)
    sizes = counts + (length - 1)
    begins = np.cumsum(sizes) - sizes
    wanted = np.zeros(len(text) + 1, np.int8)
    np.add.at(wanted, begins, 1)
    np.add.at(wanted, begins + counts, -1)
    valid = np.cumsum(wanted[:-1]).astype(bool)
    order, border = borders(text, length)
    group = np.cumsum(border) - 1
    chosen = valid[order]
    order, group = order[chosen], group[chosen]
    earliest = np.full(group[-1] + 1, len(text))
    np.minimum.at(earliest, group, order)
    repeated = np.zeros(len(text), bool)
    repeated[order] = earliest[group] != order
    return repeated[valid]
