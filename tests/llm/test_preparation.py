"""Tokens, packing, sharding, quality, language and archives on small tables."""

from __future__ import annotations

import gzip
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import warc
from ledgerloom.llm.bpe import build_lexicon, decoder, encoder
from ledgerloom.llm.language import identify_language, learn_languages, train_network
from ledgerloom.llm.lexicon import Lexicon, compile_lexicon
from ledgerloom.llm.packing import pack_documents, plan_sequences
from ledgerloom.llm.quality import judge_quality
from ledgerloom.llm.queries import archived_pages
from ledgerloom.llm.sharding import assign_shards
from ledgerloom.llm.vocabulary import PieceEncoder, TextEncoder


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def ids(texts, vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def test_ids_and_text_match_the_tokenizer(docs, ids, vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    encode = encoder(vocabulary, build_lexicon(docs, vocabulary, max_words=100))
    coded = docs.select("doc_id", encode("text").alias("ids"))
    for r in coded.withColumn("decoded", decoder(vocabulary)("ids")).collect():
        assert r["ids"] == ids[r["doc_id"]]
        assert r["decoded"] == tokenizer.decode(r["ids"], skip_special_tokens=False)


def test_lexicon_holds_exactly_its_words():
    words = {b"a": [1], b"tap": [2, 3], b"taps": [4], b"top": [5], b"tops": [], "é".encode(): [6]}
    lexicon = Lexicon(compile_lexicon(words))
    found = lexicon.find([*words, b"", b"ta", b"topss", b"b"])
    assert [lexicon.ids_of(n).tolist() for n in found[: len(words)]] == list(words.values())
    assert (found[len(words) :] == -1).all()
    assert (Lexicon(compile_lexicon({})).find([b"a"]) == -1).all()


def test_packing_keeps_every_token_once(docs, ids, vocabulary):
    rows = pack_documents(docs, vocabulary, 256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], bytes(r["ids"])))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, tokens in ids.items():
        raw = np.array([*tokens, 0], "<u4")
        want = [(n, s, len(raw[s : s + 256]), raw[s : s + 256].tobytes()) for n, s in enumerate(range(0, len(raw), 256))]
        assert sorted(pieces[i]) == want
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256


def test_plan_is_dense_and_complete():
    rng = np.random.default_rng(5)
    histogram = Counter(np.minimum(rng.lognormal(6, 1, 20_000).astype(int) + 1, 2048).tolist())
    plan = plan_sequences(histogram, 2048)
    placed = Counter()
    for length, count, _, _ in plan.runs:
        placed[length] += count
    assert placed == histogram
    assert plan.n_sequences <= 1.01 * sum(k * v for k, v in histogram.items()) / 2048 + 1
    assert plan_sequences({}, 2048).n_sequences == 0


def test_growing_moves_records_only_to_the_new_shard(spark):
    records = spark.range(20_000).select(F.col("id").alias("key"), F.lit("mine").alias("slot"))
    rows = assign_shards(records, "key", [1.0, 1.0, 2.0], added_weight=1.0).collect()
    again = {r["key"]: r["shard"] for r in assign_shards(records, "key", [1.0, 1.0, 2.0, 1.0]).collect()}
    shards = defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 3)
        assert r["grown_shard"] == again[r["key"]]
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert abs(len(shards[2]) / 10_000 - 1) < 0.05
    assert abs(sum(r["grown_shard"] == 3 for r in rows) / 4000 - 1) < 0.1


def test_quality_measures_match_brute_force(docs, texts):
    for r in judge_quality(docs).collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[j : j + 8]) for j in range(len(words) - 7)]
        often = Counter(windows)
        covered = {k for j, w in enumerate(windows) if often[w] > 1 for k in range(j, j + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r["n_dup_lines"], r["n_repeat_words"]) == (len(lines) - len(set(lines)), len(covered))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_documents_of_boilerplate_are_rejected(spark):
    menu = " ".join(f"menu{i}" for i in range(30))
    rows = [(i, f"{menu}\nonly {i}", "a") for i in range(6)] + [(9, f"{menu}\nonly 9", "b")]
    rows += [(20 + i, " ".join(f"own{i}" for i in range(30)), "a") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = {r["doc_id"] for r in judge_quality(docs, max_docs_per_host=5).filter("kept").collect()}
    assert kept == {9, *range(20, 26)}


def test_kept_documents_lose_their_boilerplate(spark):
    menu = "Home  News About"
    own = " ".join(f"own{i}" for i in range(30))
    rows = [(i, f"{menu}\n\n{own} {i}\n home news about\nend {i}", "a") for i in (1, 2, 3, 3, None, None)]
    rows += [(3, f"{menu}\n{own}", "b"), (4, f"{menu}\nshort", "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, body string, source string")
    got = judge_quality(docs, text_col="body", max_docs_per_host=3).collect()
    want = [(i, f"\n{own} {i}\nend {i}", 6) for i in (1, 2, 3, 3, None, None)] + [(3, f"{menu}\n{own}", 0), (4, None, 3)]
    assert sorted(map(str, want)) == sorted(str((r["doc_id"], r["body"], r["boilerplate_words"])) for r in got)


def test_languages_are_told_apart(spark):
    rng = np.random.default_rng(6)
    kinds = {"aa": ["tra", "lo", "mi"], "bb": ["sch", "und", "ei"]}
    made = [(i, " ".join("".join(rng.choice(kinds[k], 3)) for _ in range(60)), k) for i, k in enumerate(["aa", "bb"] * 150)]
    docs = spark.createDataFrame(made, "doc_id bigint, text string, lang string")
    network = learn_languages(docs.filter("doc_id < 200"))
    found = docs.filter("doc_id >= 200").select("lang", identify_language(F.col("text"), network).alias("f")).collect()
    assert sum(r["lang"] == r["f"]["lang"] for r in found) >= 0.95 * len(found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {tuple(r["f"]) for r in odd.select(identify_language(F.col("text"), network).alias("f")).collect()} == {("und", 0.0)}
    untrained = train_network([], [])
    assert docs.select(identify_language(F.col("text"), untrained)["lang"].alias("l")).distinct().collect()[0][0] == "und"


def test_archives_round_trip(spark, tmp_path):
    pages = [(5, "http://a/1", "<p>one</p>"), (3, None, "<p>one</p>"), (7, "http://a/2\r\nX: y", None), (8, "u", "é\r\n\r\nz" * 9)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(2)
    crawl, records, index = (str(tmp_path / x) for x in ("crawl", "records", "index"))
    warc.write_archives(table, crawl)
    warc.normalise_archives(spark, crawl, records)
    warc.index_archives(spark, records, index)
    entries = spark.read.parquet(index)
    rows = {r["record_id"]: r for r in warc.read_records(spark, records, entries).collect()}
    assert len(rows) == 4
    assert rows["<urn:page:5>"]["record_type"] == "revisit"
    assert rows["<urn:page:5>"]["refers_to"] == "<urn:page:3>"
    assert rows["<urn:page:5>"]["payload_digest"] == rows["<urn:page:3>"]["payload_digest"]
    assert bytes(rows["<urn:page:8>"]["payload"]).decode() == pages[3][2]
    assert bytes(rows["<urn:page:7>"]["payload"]) == b""
    for entry in entries.collect():
        with open(entry["archive"].removeprefix("file:"), "rb") as f:
            whole = f.read()
        member = gzip.decompress(whole[entry["offset"] : entry["offset"] + entry["length"]])
        assert member.startswith(b"WARC/1.1") and member.endswith(b"\r\n\r\n")
        assert member in gzip.decompress(whole)
    one = warc.read_records(spark, records, entries.filter("record_id = '<urn:page:3>'")).collect()
    assert [bytes(r["payload"]) for r in one] == [b"<p>one</p>"]


def test_archives_hold_every_payload_of_repeated_and_missing_ids(spark, tmp_path):
    same, other = "<p>one</p>", "<p>another</p>"
    pages = [(3, same), (5, same), (5, same), (5, other), (None, same), (None, "")]
    table = spark.createDataFrame([(i, "u", html) for i, html in pages], "page_id bigint, url string, html string")
    table.write.parquet(str(tmp_path / "pages.parquet"))
    got = [(r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"]) for r in archived_pages(spark, str(tmp_path)).collect()]
    want = [(3, "response", None, 10), *[(5, "revisit", 3, 10)] * 2, (5, "response", None, 14)]
    want += [(None, "response", None, 10), (None, "response", None, 0)]
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_empty_tables_give_empty_results(nothing, vocabulary):
    assert pack_documents(nothing, vocabulary).count() == 0
    assert assign_shards(nothing, "doc_id", [1.0] * 4, 1.0).count() == 0
    assert judge_quality(nothing).count() == 0
    assert learn_languages(nothing).languages == []


def test_odd_texts_encode_like_the_tokenizer(vocabulary):
    from tokenizers import Tokenizer

    texts = [
        "", None, "A.B,c;D x1.y", "J̌. x", "<|endoftext|>Hello.<|ENDOFTEXT|> it's I'M don't", "ΣΑΣ. ŒUVRE",
        "a b\tc\x1cd\r\ne  f", "µ ª ß ẞ Ÿ", "日本語。 한국어 3.5, 2nd.", "x" * 5000 + ".", "İx é.", "***a***$b", "\0a\0.",
    ]
    tokenizer = Tokenizer.from_file(vocabulary)
    ids, at = TextEncoder(PieceEncoder(vocabulary).encode)(pa.array(texts).fill_null(""))
    for i, text in enumerate(texts):
        assert ids[at[i] : at[i + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
