"""Finding many partly legible order numbers at once.

A search for one number scans all lines; a list of thousands needs an index.  It holds
every distinct stock order and order id under keys made of the characters at fixed
places of each of its parts.  A term is looked up under the longest kind of key that
its legible characters fill, by an ordinary join, and the numbers found are then
compared with the whole term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.search import ascii_lower
from ledgerloom.sources.raw import POSITION

# Kinds of keys: so many characters, a gap, and so many more.  The gap lets a term with
# one illegible character use eight others.  The last kind finds every number, for terms
# without any legible character.
KINDS = [(4, 1, 4), (3, 0, 0), (1, 0, 0), (0, 0, 0)]
RESULT = ["term", *POSITION, "shop", "stock_order", "order_id", "txn_type", "amount"]


def _parts(text: Column, kind: tuple[int, int, int]) -> Column:
    """All parts of ``text`` that are as long as a key of this kind with its gap."""
    width = sum(kind)
    starts = F.sequence(F.lit(1), F.length(text) - width + 1)
    parts = F.transform(starts, lambda i: F.substr(text, i, F.lit(width)))
    return F.when(F.length(text) >= width, parts).otherwise(F.array().cast("array<string>"))


def _key(part: Column, kind: tuple[int, int, int]) -> Column:
    head, gap, tail = kind
    return F.concat(F.substring(part, 1, head), F.substring(part, head + gap + 1, tail))


def numbers_of(transactions: DataFrame) -> DataFrame:
    """The distinct stock orders and order ids, in lower case."""
    both = F.array(ascii_lower(F.col("stock_order")), ascii_lower(F.col("order_id")))
    return transactions.select(F.explode(both).alias("number")).filter("number IS NOT NULL").distinct()


def index_numbers(numbers: DataFrame) -> DataFrame:
    """Index rows (kind, key, number) of distinct ``numbers``."""
    keys = []
    for no, kind in enumerate(KINDS):
        of_kind = F.array_distinct(F.transform(_parts(F.col("number"), kind), lambda part: _key(part, kind)))
        keys.append(F.transform(of_kind, lambda key: F.struct(F.lit(no).alias("kind"), key.alias("key"))))
    return numbers.select("number", F.inline(F.flatten(F.array(*keys)))).select("kind", "key", "number")


def lookups(terms: DataFrame) -> DataFrame:
    """Per distinct ``term``: the kind and key to look it up by, and its LIKE pattern."""
    lower = ascii_lower(F.col("term"))
    found = []
    for no, kind in enumerate(KINDS):
        head, gap, tail = kind
        legible = f"^[^%_]{{{head}}}[^%]{{{gap}}}[^%_]{{{tail}}}$"
        # Numbers differ most at their ends, so the last legible part is the best.
        part = F.try_element_at(F.filter(_parts(lower, kind), lambda p: p.rlike(legible)), F.lit(-1))
        found.append(F.when(part.isNotNull(), F.struct(F.lit(no).alias("kind"), _key(part, kind).alias("key"))))
    pattern = F.concat(F.lit("%"), F.replace(lower, F.lit("\\"), F.lit("\\\\")), F.lit("%"))
    return terms.filter("term IS NOT NULL").select("term").distinct().select(
        "term", pattern.alias("pattern"), F.inline(F.array(F.coalesce(*found)))
    )


def trace_numbers(transactions: DataFrame, index: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per ``term`` and line whose stock order or order id contains it.

    ASCII case is ignored, '%' stands for any characters and '_' for any one, as in the
    other searches.  An empty term finds every line.  Terms may repeat; NULL is none.
    """
    wanted = lookups(terms)
    kinds = [r[0] for r in wanted.select("kind").distinct().collect()]  # at most len(KINDS)
    found = (
        index.filter(F.col("kind").isin(kinds)).join(wanted, ["kind", "key"])
        .filter(F.like("number", F.col("pattern"))).select("term", "number")
    )
    numbers = F.array_distinct(F.array(ascii_lower(F.col("stock_order")), ascii_lower(F.col("order_id"))))
    lines = transactions.select(*RESULT[1:], F.explode(numbers).alias("number"))
    # A line may contain the term in both of its numbers.
    return lines.join(found, "number").select(*RESULT).dropDuplicates(["term", *POSITION])
