"""Prepare a table of documents for training a language model.

Five stages, each reading what the one before it wrote: drop texts in no known
language, drop lines repeated across documents, keep one of each group of near
duplicates, drop long passages seen earlier, and pack the rest into sequences.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.language import MIN_SCORE, UNDETERMINED, identify_language, learn_languages
from ledgerloom.llm.lines import drop_repeated_lines
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.passages import drop_repeated_passages
from ledgerloom.llm.queries import read_documents, word_vocabulary
from ledgerloom.llm.simhash import near_duplicates
from ledgerloom.llm.staging import discard, recorded, staged

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """``docs`` with a new text and its length, without those left blank."""
    changed = docs.withColumn("text", text).filter(F.col("text").rlike(r"\S"))
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score less than ``MIN_SCORE`` in every language of the
    labelled ones.  If no document has a language, there is nothing to go by and all
    stay."""
    network = learn_languages(docs)
    if not network.languages:
        return docs
    return docs.filter(identify_language(F.col("text"), network, MIN_SCORE)["lang"] != UNDETERMINED)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines found in several documents from all but the last of them, and
    documents of which nothing is left."""
    return _with_text(drop_repeated_lines(docs), F.col("text"), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the
    smallest id, or any one if several have that id or none has an id."""
    row = "_row"
    while row in docs.columns:
        row += "_"
    # Written first, so that the numbers stay the same whenever they are read.
    numbered = staged(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.col(row).alias("row"))
    groups = near_duplicates(numbered.select(place.alias("place"), "text"), id_col="place", shingle=4, max_bits=4)
    firsts = staged(groups.filter("place = component_id").select(F.col("place.row").alias(row)), "group-firsts")
    return numbered.join(firsts.hint("merge"), row, "left_semi").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop passages of 100 bytes or more that occur earlier, with the characters
    they cut in half; other texts stay as they are."""
    left = drop_repeated_passages(docs, whole_characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("left").cast("string")).otherwise(F.col("text"))
    return _with_text(left, text, docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of every document into training sequences of 2048."""
    return pack_documents(docs, word_vocabulary(), 2048)


# What the stages of the current run wrote for themselves.
_folders: list[str] = []


def _step(stage: Stage, first: bool = False) -> Stage:
    """``stage``, which first deletes what the stages before it no longer need.

    Their results have been written by then, so lost executors can start from those.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if first:
            _folders.clear()
        discard(_folders, docs)
        with recorded(_folders):
            return stage(spark, docs, sf_dir)

    return run_stage


STAGES = [
    ("language", _step(known_language, first=True)),
    ("lines", _step(without_repeated_lines)),
    ("near-duplicates", _step(one_of_each_group)),
    ("passages", _step(without_repeated_passages)),
    ("packing", _step(packed)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        result = stage(spark, docs, sf_dir)
        with recorded(_folders):
            docs = staged(result, f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
