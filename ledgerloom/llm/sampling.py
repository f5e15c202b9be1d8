"""Small parts of a table, chosen so that only little more than them is sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def below_share(df: DataFrame, mark: str, rows: int) -> DataFrame:
    """Rows of ``df`` in the lowest share of the 64-bit hashes ``mark`` that is certain
    to hold ``rows`` of them, and few more."""
    total = df.count()
    enough = rows + 8 * rows**0.5 + 64
    return df if total <= enough else df.filter(F.col(mark) <= int(-(2**63) + enough / total * 2**64))


def first_by_hash(df: DataFrame, mark: str, rows: int) -> DataFrame:
    """The ``rows`` rows of ``df`` with the smallest ``mark``, a column of 64-bit hashes.

    Rows that are surely not among them are left out where they are; sorting alone
    would have every task send ``rows`` rows.
    """
    return below_share(df, mark, rows).orderBy(mark).limit(rows)


def most_frequent(counts: DataFrame, n: str, rows: int) -> DataFrame:
    """The rows of ``counts`` with the largest ``n`` (at least 1), at most ``rows``.

    Counts within about 2 % of each other are taken together or not at all, so that
    a long tail of equal counts is never sorted or sent.
    """
    grade = F.floor(F.log2(n) * 32)
    sizes = sorted(counts.groupBy(grade.alias("grade")).count().collect(), reverse=True)
    held, lowest = 0, None
    for size in sizes:
        held += size["count"]
        if held > rows:
            break
        lowest = size["grade"]
    return counts.filter(F.lit(False) if lowest is None else grade >= lowest)
