"""The operators applied to a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.bpe import build_lexicon, decoder, encoder
from ledgerloom.llm.copies import find_copies
from ledgerloom.llm.language import identify_language, learn_languages
from ledgerloom.llm.lines import drop_repeated_lines
from ledgerloom.llm.neighbours import learn_quality, quality_score
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.passages import drop_repeated_passages
from ledgerloom.llm.quality import judge_quality
from ledgerloom.llm.sharding import assign_shards
from ledgerloom.llm.simhash import near_duplicates
from ledgerloom.llm.staging import staged
from ledgerloom.llm.warc import (
    base32_sha1,
    index_archives,
    normalise_archives,
    read_records,
    write_archives,
)
from ledgerloom.session import run_dir


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def word_vocabulary() -> str:
    """The word-level BPE vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def hex_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens, with a
    checksum of the token ids there."""
    return pack_documents(read_documents(spark, data_dir), word_vocabulary(), 2048).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    encode = encoder(word_vocabulary(), build_lexicon(docs, word_vocabulary()))
    coded = docs.select("doc_id", encode("text").alias("ids"))
    both = coded.select("doc_id", "ids", decoder(word_vocabulary())("ids").alias("decoded"))
    digests = both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        hex_digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        hex_digest(F.col("decoded")).alias("decoded_sha256"),
    )
    return staged(digests, "encoded-documents")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents over 40 equal shards, and where a 41st shard would move them."""
    text = F.coalesce("text", F.lit(""))
    records = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(records, "doc_id", [1.0] * 40, added_weight=1.0)


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without lines repeated in later ones."""
    return drop_repeated_lines(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", hex_digest(F.col("text")).alias("kept_sha256")
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return find_copies(read_documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return judge_quality(read_documents(spark, data_dir)).drop("text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in few bits."""
    return near_duplicates(read_documents(spark, data_dir), shingle=4, max_bits=4)


def held_out() -> Column:
    """Whether a document is kept back from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read_documents(spark, data_dir)
    network = learn_languages(docs.filter(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), identify_language(F.col("text"), network).alias("found"))
    return staged(found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"), "languages")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four fifths."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    kept_back = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    labelled = learn_quality(docs.join(labels.filter(~kept_back), "doc_id"))
    scores = staged(docs.select("doc_id", kept_back.alias("held_out"), quality_score(F.col("text"), labelled, docs).alias("score")), "quality-scores")
    return scores.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, normalise those, and read them back."""
    folder = run_dir(spark, "web-archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), f"{folder}/crawl")
    normalise_archives(spark, f"{folder}/crawl", f"{folder}/records")
    index_archives(spark, f"{folder}/records", f"{folder}/index")
    records = read_records(spark, f"{folder}/records", spark.read.parquet(f"{folder}/index"))
    number = r"<urn:page:(-?\d+)>"
    pages = records.select(
        F.regexp_extract("record_id", number, 1).try_cast("long").alias("page_id"),
        F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(base32_sha1(F.col("payload")), "payload_digest").alias("payload_digest"),
        "record_type",
        F.regexp_extract("refers_to", number, 1).try_cast("long").alias("refers_to"),
    )
    return staged(pages, "archived-pages")


def passage_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes seen earlier."""
    return drop_repeated_passages(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        hex_digest(F.col("left")).alias("kept_sha256"),
    )
