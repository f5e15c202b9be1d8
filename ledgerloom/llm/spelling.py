"""Groups of words that differ in one letter and so may be spellings of one word.

Near words are not searched by comparing words.  Every word's single edits are
generated as numbers, never as text, and probed against Bloom filters of the whole
vocabulary, one for each word length.  Only edits that pass are written out, shuffled
and joined with the vocabulary, which removes the few that passed by chance.

A filter's bits for one word lie in one 64-bit block, so a probe reads one number.  The
filters take 3 bytes a word; a vocabulary too large to broadcast is split by hash, and
its parts are broadcast and probed one after the other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.staging import staged

BITS_PER_WORD = 24
CHUNK = 1 << 13  # blocks of a filter that one task builds together
EDITS_AT_ONCE = 1 << 22
BASE = 0x9E3779B97F4A7C15  # of the polynomial that hashes a word

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column) -> Column:
    """All runs of Latin letters in a text, A-Z lower-cased; NULL if it is NULL."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def count_words(words: DataFrame, word_col: str = "word", min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n`` for words of enough letters that occur often enough."""
    long = words.select(F.col(word_col).alias("word")).filter(F.length("word") >= min_letters)
    return long.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


# --------------------------------------------------------------------------
# Hashes and filters
# --------------------------------------------------------------------------


def _powers(n: int) -> np.ndarray:
    """BASE to the powers n-1 ... 0, modulo 2**64."""
    return np.append(np.cumprod(np.full(n - 1, BASE, np.uint64), dtype=np.uint64)[::-1], np.uint64(1))


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return codes.reshape(len(words), -1).astype(np.uint64)


def _spread(hashes: np.ndarray) -> np.ndarray:
    """Mix hashes so that all their bits depend on all letters."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def _block(mixed: np.ndarray, blocks: int) -> np.ndarray:
    return ((mixed >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def _bits(mixed: np.ndarray) -> np.ndarray:
    """The word's five bits in its block."""
    out = np.zeros(len(mixed), np.uint64)
    for shift in range(0, 30, 6):
        out |= np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
    return out


def _part(mixed: np.ndarray, parts: int) -> np.ndarray:
    """Which part of a split vocabulary a hash belongs to."""
    return _spread(mixed) % np.uint64(parts)


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of the words of each length."""
    lengths = np.array([len(w) for w in words], np.int64)
    for length in np.unique(lengths):
        yield int(length), np.flatnonzero(lengths == length)


def build_filters(vocabulary: DataFrame, sizes: dict[int, int], parts: int, part: int) -> dict[int, np.ndarray]:
    """Bloom filters of one part of the vocabulary, by word length.

    ``sizes``: blocks of each length's filter.  Tasks build pieces of 64 KB; the driver
    only puts them together.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            for length, at in _by_length(words):
                mixed = _spread((_letters([words[i] for i in at]) * _powers(length)).sum(axis=1, dtype=np.uint64))
                mixed = mixed[_part(mixed, parts) == part]
                block = _block(mixed, sizes[length])
                columns = (np.full(len(block), length), block // CHUNK, block % CHUNK, _bits(mixed).view(np.int64))
                yield pa.record_batch([pa.array(c) for c in columns], ["length", "chunk", "block", "bits"])

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        blocks = np.zeros(CHUNK, np.uint64)
        np.bitwise_or.at(blocks, rows["block"].to_numpy(), rows["bits"].to_numpy().view(np.uint64))
        return pd.DataFrame({"length": [key[0]], "chunk": [key[1]], "data": [blocks.tobytes()]})

    placed = vocabulary.select("word").mapInArrow(place, "length long, chunk long, block long, bits long")
    pieces = placed.groupBy("length", "chunk").applyInPandas(fill, "length long, chunk long, data binary").collect()
    filters = {length: np.zeros(-(-blocks // CHUNK) * CHUNK, np.uint64) for length, blocks in sizes.items()}
    for piece in pieces:
        at = piece["chunk"] * CHUNK
        filters[piece["length"]][at : at + CHUNK] = np.frombuffer(piece["data"], np.uint64)
    return filters


# --------------------------------------------------------------------------
# Edits
# --------------------------------------------------------------------------


def _deletions(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words without one letter, and which of them count: of equal
    neighbours only the last is taken out, as the result is the same."""
    length = letters.shape[1]
    after = letters * _powers(length)
    before = letters[:, :-1] * _powers(length - 1)
    before = np.cumsum(np.pad(before, ((0, 0), (1, 0))), axis=1, dtype=np.uint64)
    after = after.sum(axis=1, dtype=np.uint64, keepdims=True) - np.cumsum(after, axis=1, dtype=np.uint64)
    counts = np.pad(letters[:, 1:] != letters[:, :-1], ((0, 0), (0, 1)), constant_values=True)
    return before + after, counts


def _edits_in(words: list[str], alphabet: np.ndarray, filters: dict[int, np.ndarray], sizes: dict[int, int], parts: int, part: int) -> Iterator[tuple[int, str]]:
    """(word, edit) for edits of equally long words that the filters let pass.

    Letters are left out or replaced by later ones of the alphabet: that finds every
    pair of near words from one of its sides.
    """

    def passing(hashes: np.ndarray, length: int, counts: np.ndarray) -> np.ndarray:
        """Flat places of the hashes that count and are in the filter."""
        at = np.flatnonzero(counts)
        mixed = _spread(hashes.reshape(-1)[at])
        bits = _bits(mixed)
        found = filters[length][_block(mixed, sizes[length])] & bits == bits
        if parts > 1:
            found &= _part(mixed, parts) == part
        return at[found]

    letters = _letters(words)
    length = letters.shape[1]
    if length - 1 in filters:
        hashes, counts = _deletions(letters)
        for place in passing(hashes, length - 1, counts):
            word, i = divmod(int(place), length)
            yield word, words[word][:i] + words[word][i + 1 :]
    powers = _powers(length)
    whole = (letters * powers).sum(axis=1, dtype=np.uint64)
    for letter in alphabet:
        hashes = whole[:, None] + (letter - letters) * powers
        for place in passing(hashes, length, letters < letter):
            word, i = divmod(int(place), length)
            yield word, words[word][:i] + chr(int(letter)) + words[word][i + 1 :]


def near_words(vocabulary: DataFrame, max_filter_bytes: int = 1 << 28) -> DataFrame:
    """Pairs of words of ``vocabulary`` (distinct ``word``, and ``n``) that differ by
    one inserted, deleted or replaced code point.

    Returns ``word``, ``n``, ``near`` and ``near_n``, each pair once.  At most
    ``max_filter_bytes`` are broadcast at a time.
    """
    spark = vocabulary.sparkSession
    counts = {r["length"]: r["count"] for r in vocabulary.groupBy(F.length("word").alias("length")).count().collect()}
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(r["letter"]) for r in letters if r["letter"]), np.uint64)
    parts = max(1, -(-sum(counts.values()) * BITS_PER_WORD // 8 // max_filter_bytes))
    sizes = {length: -(-n * BITS_PER_WORD // 64 // parts) for length, n in counts.items()}
    found = None
    for part in range(parts):
        shared = spark.sparkContext.broadcast(build_filters(vocabulary, sizes, parts, part))

        def probe(batches: Iterator[pa.RecordBatch], part: int = part, shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words, n = batch.column(0).to_pylist(), batch.column(1).to_numpy()
                for length, at in _by_length(words):
                    step = max(1, EDITS_AT_ONCE // length)
                    for some in (at[i : i + step] for i in range(0, len(at), step)):
                        edits = list(_edits_in([words[i] for i in some], alphabet, shared.value, sizes, parts, part))
                        of = [some[i] for i, _ in edits]
                        columns = [pa.array([words[i] for i in of], pa.string()), pa.array(n[of] if of else [], pa.int64())]
                        yield pa.record_batch([*columns, pa.array([e for _, e in edits], pa.string())], ["word", "n", "near"])

        passed = staged(vocabulary.select("word", "n").mapInArrow(probe, "word string, n bigint, near string"), "spelling-edits")
        found = passed if found is None else found.unionByName(passed)
        shared.destroy()
    known = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    return found.join(known, "near").select("word", "n", "near", "near_n")


# --------------------------------------------------------------------------
# Forms
# --------------------------------------------------------------------------


def group_spellings(vocabulary: DataFrame, ratio: int = 5, max_filter_bytes: int = 1 << 28) -> DataFrame:
    """For every word, the much more frequent near word it is likely a variant of.

    ``vocabulary`` has distinct words (``word``) and how often they occur (``n``).
    ``form`` is the near word of largest ``n``, the first in code-point order if several
    have it, provided that it occurs at least ``ratio`` times as often; else NULL.
    ``root`` is where following forms ends, the word itself if it has none.  ``n_near``
    counts all near words, ``form_n`` is the form's ``n``.  NULL and empty words are
    left out, other columns too.
    """
    if ratio < 2:
        raise ValueError("a form must occur at least twice as often")
    words = staged(vocabulary.filter("word <> ''").select("word", F.col("n").cast("long").alias("n")), "vocabulary")
    pairs = near_words(words, max_filter_bytes)
    swapped = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    alone = words.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    grouped = alone.unionByName(pairs).unionByName(swapped).groupBy("word", "n").agg(F.count("near").alias("n_near"), best.alias("best"))
    variant = -F.col("best.less") >= ratio * F.col("n")
    forms = staged(
        grouped.select(
            "word", "n", "n_near",
            F.when(variant, F.col("best.near")).alias("form"),
            F.when(variant, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _last_forms(forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), _longest_chain(words, ratio))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _longest_chain(words: DataFrame, ratio: int) -> int:
    """Most forms that can follow one another, each ``ratio`` times as frequent."""
    least, most = words.agg(F.min("n"), F.max("n")).first()
    return int(math.log(max(most or 1, 1) / max(least or 1, 1), ratio) + 1e-9)


def _last_forms(links: DataFrame, longest: int) -> DataFrame:
    """Follow ``word`` to ``root`` links to their ends, twice as far each time."""
    reach = 1
    while reach < longest:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        links = staged(links.join(ahead, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")), "spelling-roots")
        reach *= 2
    return links
