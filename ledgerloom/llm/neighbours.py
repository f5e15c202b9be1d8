"""A quality score for texts by the votes of similar labelled texts.

What tells poor texts from good ones is less their words than their make-up: tables
cut to pieces, shouting, symbols in place of punctuation, words over and over.  So
terms are triples of character classes.  Latent semantic analysis of labelled texts
turns term counts into short vectors; every text is compared with all labelled ones,
and its nearest neighbours vote, weighted by their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ledgerloom.llm.sampling import first_by_hash

TERMS = 2048
DIMENSIONS = 32
NEIGHBOURS = 15
BLOCK = 512  # texts compared with all labelled ones at a time
PIECE = 1 << 20  # bytes of one text looked at together

# Character classes: lower-case and other letters 1, capitals 2, digits 3, letters of
# a repeated word 4, and every other ASCII character by itself.
_CLASS = np.ones(256, np.uint32)
_CLASS[:128] = [1 if chr(b).islower() else 2 if chr(b).isupper() else 3 if chr(b).isdigit() else 5 + b for b in range(128)]
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_WEIGHT = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)


def _classes(data: np.ndarray) -> np.ndarray:
    """Class of every byte; words made of the bytes of the word before are repeated."""
    found = _CLASS[data]
    cuts = np.concatenate([[-1], np.flatnonzero(_SPACE[data]), [len(data)]])
    running = np.concatenate([[0], np.cumsum(np.where(_SPACE[data], 0, _WEIGHT[data]), dtype=np.uint64)])
    words = running[cuts[1:]] - running[cuts[:-1] + 1]
    again = np.append(False, (words[1:] == words[:-1]) & (words[1:] > 0))
    found[np.repeat(again, np.diff(cuts))[: len(data)] & (found < 3)] = 4
    return found


def term_counts(text: str | None) -> np.ndarray:
    """How often each of ``TERMS`` hashed triples occurs in the whole text."""
    data = np.frombuffer(f"\n{text or ''}\n\n".encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(TERMS, np.int64)
    for at in range(0, len(data) - 2, PIECE):
        c = _classes(data[at : at + PIECE + 2])
        triples = (c[:-2] * np.uint32(133) + c[1:-1]) * np.uint32(133) + c[2:]
        counts += np.bincount(triples * np.uint32(2654435761) >> np.uint32(21), minlength=TERMS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class LabelledTexts:
    """``weights``: of each term; ``axes``: (terms, dimensions) of the latent space;
    ``vectors``: unit vectors of the labelled texts; ``labels``: 0 or 1."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @staticmethod
    def fit(counts: np.ndarray, labels: np.ndarray) -> LabelledTexts:
        """Analyse the (texts, terms) ``counts`` of labelled texts."""
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
        rows = _unit(np.log1p(counts) * weights)
        _, axes = np.linalg.eigh(rows.T @ rows)
        out = LabelledTexts(weights, axes[:, -DIMENSIONS:], rows[:0, :DIMENSIONS], labels.astype(float))
        out.vectors = out.place(counts)
        return out

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of texts in the latent space."""
        return _unit(_unit(np.log1p(counts) * self.weights) @ self.axes)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts, by similarity.

        Texts as near as the last neighbour all vote.  Without labelled texts, or if
        none is similar at all, the score is 0.5.
        """
        score = np.full(len(vectors), 0.5)
        if not len(self.labels):
            return score
        k = min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(vectors), BLOCK):
            near = vectors[at : at + BLOCK] @ self.vectors.T
            last = np.partition(near, -k, axis=1)[:, -k, None]
            votes = np.where(near >= last - 1e-9, np.maximum(near, 0), 0) ** 4
            total = votes.sum(axis=1)
            np.divide(votes @ self.labels, total, out=score[at : at + BLOCK], where=total > 0)
        return np.clip(score, 0, 1)


@F.arrow_udf(BinaryType())
def _packed_counts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        yield pa.array([term_counts(t.as_py()).astype(np.int32).tobytes() for t in batch], pa.binary())


def learn_quality(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_texts: int = 4000
) -> LabelledTexts:
    """Place at most ``max_texts`` labelled texts, chosen by a hash of their id.

    Rows without id or label are passed over; any label but 0 counts as 1.
    """
    known = labelled.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    marked = known.select(F.xxhash64(id_col).alias("mark"), F.col(text_col).alias("text"), (F.col(label_col) != 0).alias("good"))
    chosen = first_by_hash(marked, "mark", max_texts)
    rows = chosen.select("good", _packed_counts("text").alias("counts")).collect()
    counts = np.frombuffer(b"".join(r["counts"] for r in rows), np.int32).reshape(-1, TERMS)
    return LabelledTexts.fit(counts, np.array([r["good"] for r in rows], bool))


def quality_score(text: Column, labelled: LabelledTexts, df: DataFrame) -> Column:
    """Score of each whole text, 0 to 1: the higher, the likelier its label is 1.

    NULL counts as empty; an empty text is scored like any other.  The labelled
    vectors (at most 4000 of 32 numbers) are broadcast to the executors of ``df``.
    """
    shared = df.sparkSession.sparkContext.broadcast(labelled)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in texts:
            found = [np.zeros(0)]
            for at in range(0, len(batch), BLOCK):
                counts = np.stack([term_counts(t.as_py()) for t in batch[at : at + BLOCK]])
                found.append(model.vote(model.place(counts)))
            yield pa.array(np.concatenate(found))

    return score(text)
