"""Quality rules for web text, with boilerplate found across a host's documents.

Base rules look at one document: too few words, or too large a share of its
words in repeated 8-word windows.  The cross-document rule hashes every line,
counts in how many different texts of the same host it occurs, and treats lines
above a limit as boilerplate (menus, footers, licence notes).  A document that
is mostly boilerplate is rejected; the others lose those lines.

Everything is built from DataFrame functions.  Lines are counted and compared by
hash; text is only moved when what is left of it is asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.staging import staged

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8


def words_of(text: Column) -> Column:
    """Words of a text: maximal runs without ASCII white space."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def _covered(window_hashes: Column) -> Column:
    """Words inside windows whose hash occurs at least twice.

    Sorting brings equal hashes together, so one look at both neighbours tells
    a repeated window; its start then covers up to ``WINDOW`` new words.
    """
    repeated = F.filter(
        window_hashes,
        lambda x, i: F.coalesce(F.get(window_hashes, i - 1)["hash"] == x["hash"], F.lit(False))
        | F.coalesce(F.get(window_hashes, i + 1)["hash"] == x["hash"], F.lit(False)),
    )
    starts = F.array_sort(F.transform(repeated, lambda x: x["start"]))
    nothing = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("covered"))
    return F.aggregate(
        starts,
        nothing,
        lambda acc, s: F.struct(
            s.alias("last"), (acc["covered"] + F.least(F.lit(WINDOW), s - acc["last"])).alias("covered")
        ),
        lambda acc: acc["covered"],
    )


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` to ``docs`` (all 0 for NULL text).

    The arrays are built in steps of their own, because an array named inside
    a lambda would otherwise be rebuilt for every element.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    line_list = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    n = F.size("_word_hashes")
    windows = F.when(
        n >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), n - WINDOW),
            lambda i: F.xxhash64(F.slice(F.col("_word_hashes"), i + 1, WINDOW)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    has_repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    by_hash = F.when(
        has_repeats,
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("start")))),
    )
    return (
        docs.withColumn("_words", words_of(text))
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
                "_lines": line_list,
                "_word_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
            }
        )
        .withColumns(
            {
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "_windows": windows,
            }
        )
        .withColumn("_by_hash", by_hash)
        .withColumn("n_repeat_words", F.coalesce(_covered(F.col("_by_hash")), F.lit(0)).cast("long"))
        .drop("_words", "_word_hashes", "_windows", "_by_hash", "_lines")
    )


def judge_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    min_words: int = 20,
    max_repeat_pct: int = 30,
    max_docs_per_host: int = 100,
    min_left_pct: int = 30,
) -> DataFrame:
    """One row per document: its measures, ``base_failed``, ``boilerplate_words``
    (words in lines found in more than ``max_docs_per_host`` different texts of
    its host), ``kept``, and ``text_col``: the text of a kept document without
    those lines, NULL for a rejected one.

    A document is kept if the base rules pass and at least ``min_left_pct``
    percent of its words, and ``min_words`` of them, lie outside boilerplate.
    Copies of one text count once, so a clean text is not rejected for having
    been copied.  NULL and empty texts fail the base rules; a NULL host is a
    host of its own.  Ids may repeat or be NULL.
    """
    lines = F.filter(
        F.transform(
            F.split(F.coalesce(F.col("text"), F.lit("")), "\n"),
            lambda x, i: F.struct(
                i.alias("no"),
                F.xxhash64(F.lower(F.regexp_replace(F.btrim(x), SPACES, " "))).alias("line"),
                F.size(words_of(x)).alias("words"),
            ),
        ),
        lambda x: x["words"] > 0,
    )
    # Names inside are fixed, so that other columns of the input cannot clash.
    plain = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(host_col, F.lit("")).alias("host")
    )
    measured = staged(
        text_measures(plain)
        .withColumns({"lines": lines, "content": F.xxhash64(F.coalesce("text", F.lit("")))})
        # Rows that agree in all three have the same boilerplate.
        .withColumn("row", F.xxhash64("id", "host", "content")),
        "line-hashes",
    )
    texts = measured.select("host", "content", F.array_distinct("lines.line").alias("lines"))
    frequent = (
        texts.dropDuplicates(["host", "content"])
        .select("host", F.explode("lines").alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("n_docs"))
        .filter(F.col("n_docs") > max_docs_per_host)
        .select("host", "line")
    )
    boilerplate = (
        measured.select("row", "host", F.inline("lines"))
        .join(frequent, ["host", "line"])
        .groupBy("row")
        .agg(F.collect_set(F.struct("no", "words")).alias("found"))
        .select(
            "row",
            F.col("found.no").alias("gone"),
            F.aggregate("found", F.lit(0).cast("long"), lambda n, x: n + x["words"]).alias("boilerplate_words"),
        )
    )
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words")
    )
    left = F.col("n_words") - F.col("boilerplate_words")
    other_lines = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("gone", i))
    cleaned = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(other_lines, "\n"))
    return (
        measured.drop("lines", "content", "host")
        .join(boilerplate, "row", "left")
        .fillna(0, ["boilerplate_words"])
        .withColumn("base_failed", base_failed)
        .withColumn(
            "kept", ~F.col("base_failed") & (left >= min_words) & (100 * left >= min_left_pct * F.col("n_words"))
        )
        .withColumn("text", F.when(F.col("kept"), cleaned))
        .drop("row", "gone")
        .withColumnsRenamed({"id": id_col, "text": text_col})
    )
