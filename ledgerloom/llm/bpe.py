"""Encoding and decoding text with a word-level byte-pair vocabulary.

The frequent words of the corpus, counted over all documents, are encoded once
and compiled into a lexicon (see ``lexicon``) that every worker maps into
memory.  Other words go through the merge rules, so the ids are always exactly
those of the vocabulary.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.lexicon import LONGEST, Lexicon, compile_lexicon
from ledgerloom.llm.sampling import most_frequent
from ledgerloom.llm.staging import staged, write_shared_file
from ledgerloom.llm.vocabulary import (
    PieceEncoder,
    TextEncoder,
    WordIds,
    gather,
    portions,
    split_pieces,
)
from ledgerloom.session import run_dir


def count_pieces(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each piece of text (``vocabulary.split_pieces``) occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in portions(batch.column(0)):
                counts = split_pieces(texts).flatten().value_counts()
                yield pa.record_batch({"piece": counts.field("values"), "n": counts.field("counts")})

    parts = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "piece string, n bigint")
    return parts.groupBy("piece").agg(F.sum("n").alias("n"))


def build_lexicon(docs: DataFrame, tokenizer_file: str, text_col: str = "text", max_words: int = 100_000) -> str:
    """Compile the most frequent words of ``docs``, at most ``max_words``, with their ids.

    Writes the lexicon to the shared folder, hands it to every executor, and
    returns the name under which workers find it.
    """
    spark = docs.sparkSession
    usable = F.octet_length("piece").between(1, LONGEST) & ~F.contains("piece", F.lit("\0"))
    counts = staged(count_pieces(docs, text_col).filter(usable), "word-counts")
    words = sorted(r["piece"] for r in most_frequent(counts, "n", max_words).select("piece").collect())
    ids, counts = PieceEncoder(tokenizer_file).encode(words)
    of_words = np.split(ids, np.cumsum(counts)[:-1]) if words else []
    data = io.BytesIO()
    np.save(data, compile_lexicon({w.encode(): i.tolist() for w, i in zip(words, of_words, strict=True)}))
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = f"{run_dir(spark, 'lexicon')}/{name}"
    write_shared_file(spark, path, data.getvalue())
    spark.sparkContext.addFile(path)
    return name


def encoder(tokenizer_file: str, lexicon: str) -> Callable[..., Column]:
    """UDF from a text to its token ids; NULL counts as empty."""

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = Lexicon(np.load(SparkFiles.get(lexicon), mmap_mode="r"))
        merge = PieceEncoder(tokenizer_file).encode

        def look_up(pieces: list[str]) -> WordIds:
            numbers = words.find([p.encode() for p in pieces])
            unseen = np.flatnonzero(numbers < 0)
            ids, counts = merge([pieces[i] for i in unseen])
            numbers[unseen] = len(words.ends) - 1 + np.arange(len(unseen))
            counts = np.concatenate([np.diff(words.ends), counts])
            return gather(np.concatenate([words.ids, ids]), counts, numbers), counts[numbers]

        encode_texts = TextEncoder(look_up)
        for batch in texts:
            coded = [encode_texts(some) for some in portions(batch)]
            yield pa.concat_arrays([pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32())) for ids, at in coded])

    return encode


def decoder(tokenizer_file: str) -> Callable[..., Column]:
    """UDF from token ids to text, special tokens included.

    For vocabularies without a decoding rule of their own, whose text is the
    tokens joined by blanks.
    """

    @F.arrow_udf("string")
    def decode(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tokenizers import Tokenizer

        by_id = {i: token for token, i in Tokenizer.from_file(tokenizer_file).get_vocab(True).items()}
        tokens = pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.string())
        for batch in ids:
            named = pa.ListArray.from_arrays(batch.offsets, tokens.take(batch.values))
            yield pc.binary_join(named, " ")

    return decode
