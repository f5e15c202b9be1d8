"""Web archives (WARC 1.1): writing, normalising, indexing and reading back.

Spark's text writer produces the files on any store.  A record ends with two
line ends, which serve as the writer's line separator, so a crawl's archive is
one gzip stream over all its records.  Such a monolithic file can only be read
from its start.  The normaliser inflates it once and rewrites every record as a
gzip member of its own, after which each can be read by offset and length from a
sidecar index.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.staging import staged, write_settings

END = "\r\n\r\n"
# An empty gzip member: it separates members where the text writer wants a
# separator, and readers of gzip pass over it.
EMPTY_MEMBER = bytes([31, 139, 8, 0, 0, 0, 0, 0, 0, 255, 3, 0]) + bytes(8)
# Header of a record's member; an extra field "LN" holds the member's length.
MEMBER_HEAD = bytes([31, 139, 8, 4, 0, 0, 0, 0, 0, 255]) + struct.pack("<H2sH", 8, b"LN", 4)
HEAD_SIZE = len(MEMBER_HEAD) + 4

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """SHA-1 of binary data in base 32, as archives write digests."""
    digest = F.sha1(data)
    # Five hexadecimal digits are four digits in base 32.
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``id``, ``digest`` and ``refers_to`` of pages whose payload, of at least
    ``min_bytes``, a page with a smaller id has as well, each once.  ``pages``:
    ``id``, ``payload`` and its ``digest``."""
    digests = staged(
        pages.select("id", F.octet_length("payload").alias("bytes"), "digest"), "payload-digests"
    ).filter(F.col("bytes") >= min_bytes)
    shared = digests.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    # Written first, so that the join with the pages is planned by its real size.
    found = digests.join(shared, "digest").filter("id > refers_to").select("id", "digest", "refers_to")
    return staged(found.distinct(), "revisits")


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_bytes: int = 0
) -> None:
    """Write one record per page to monolithic ``.txt.gz`` archives under ``path``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the smallest id is a response; the others become revisits, which name it and
    leave the payload out.  NULL html is an empty payload; a NULL url is left out.
    Ids may repeat, with equal or different payloads; a page without an id is
    always a response.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    plain = pages.select(F.col(id_col).cast("string").alias("name"), F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    plain = plain.withColumn("digest", F.sha1("payload"))
    joined = plain.join(find_revisits(plain, min_bytes), ["id", "digest"], "left")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(END),
    )
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce("name", F.lit("")),
        F.lit(f">\r\nWARC-Date: {date}\r\n"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", ""), F.lit("\r\n")), F.lit("")),
        F.when(
            revisit,
            F.concat(
                F.lit("WARC-Refers-To: <urn:page:"),
                F.col("refers_to").cast("string"),
                F.lit(f">\r\nWARC-Profile: {REVISIT_PROFILE}\r\n"),
            ),
        ).otherwise(""),
        F.lit("WARC-Payload-Digest: sha1:"),
        base32_sha1(F.col("payload")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.octet_length(body)).cast("string"),
        F.lit(END),
        http,
        body,
    )
    joined.select(record).write.option("lineSep", END).option("compression", "gzip").text(path)


def inflate_records(data: bytes) -> Iterator[bytes]:
    """Records of a gzip archive, in order, inflating it once, piece by piece."""
    held, at = bytearray(), 0
    for piece in _inflate(data):
        held += piece
        while (head := held.find(END.encode(), at)) >= 0:
            end = head + 4 + int(header_fields(bytes(held[at:head]))["content-length"]) + 4
            if len(held) < end:
                break
            yield bytes(held[at:end])
            at = end
        del held[:at]
        at = 0
    if held:
        raise ValueError("archive ends inside a record")


def _inflate(data: bytes) -> Iterator[bytes]:
    view = memoryview(data)
    stream, at = zlib.decompressobj(31), 0
    while at < len(view):
        piece = view[at : at + (1 << 20)]
        yield stream.decompress(piece)
        at += len(piece) - len(stream.unused_data)
        if stream.eof:
            stream = zlib.decompressobj(31)


def header_fields(head: bytes) -> dict[str, str]:
    """Fields of a WARC or HTTP header, by lower-case name."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def as_member(record: bytes) -> bytes:
    """``record`` as one gzip member that states its own length."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    length = HEAD_SIZE + len(body) + 8
    return MEMBER_HEAD + struct.pack("<I", length) + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)


def normalise_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite the archives under ``source`` with one gzip member per record."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                members, size = [], 0
                for record in inflate_records(archive.as_py()):
                    members.append(as_member(record))
                    size += len(members[-1])
                    if size > 1 << 23:
                        yield pa.record_batch({"member": pa.array(members, pa.binary())})
                        members, size = [], 0
                yield pa.record_batch({"member": pa.array(members, pa.binary())})

    members = _archives(spark, source).select("content").mapInArrow(rewrite, "member binary")
    writer = members.select(F.col("member").cast("string")).write.option("encoding", "ISO-8859-1")
    with write_settings(spark):
        writer.option("lineSep", EMPTY_MEMBER.decode("latin-1")).text(target)


def _walk(data: memoryview) -> Iterator[tuple[int, int]]:
    """Offset and length of every record's member."""
    at = 0
    while at < len(data):
        (length,) = struct.unpack_from("<I", data, at + len(MEMBER_HEAD))
        yield at, length
        at += length + len(EMPTY_MEMBER)


def index_archives(spark: SparkSession, path: str, index_path: str) -> None:
    """Write the sidecar index of normalised archives: ``archive``, ``offset``,
    ``length`` and ``record_id`` of every record."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                data = memoryview(content.as_buffer())
                rows = []
                for offset, length in _walk(data):
                    start = zlib.decompressobj(31).decompress(data[offset : offset + length], 2048)
                    identity = header_fields(start.partition(END.encode())[0]).get("warc-record-id")
                    rows.append({"archive": name.as_py(), "offset": offset, "length": length, "record_id": identity})
                yield pa.RecordBatch.from_pylist(rows, INDEX)

    entries = _archives(spark, path).select("path", "content").mapInArrow(walk, INDEX_COLUMNS)
    with write_settings(spark):
        entries.write.parquet(index_path)


INDEX_COLUMNS = "archive string, offset bigint, length bigint, record_id string"
INDEX = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_id", pa.string())])

RECORD_COLUMNS = (
    "record_id string, record_type string, url string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)
RECORD = pa.schema(
    [(c, pa.string()) for c in ("record_id", "record_type", "url", "refers_to", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def parse_record(record: bytes) -> dict:
    """One record as a row of ``RECORD``; a revisit has no payload, but the
    digest and length of the one it refers to."""
    head, _, block = record.partition(END.encode())
    fields = header_fields(head)
    http, _, rest = block.partition(END.encode())
    revisit = fields["warc-type"] == "revisit"
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
        "payload_bytes": int(header_fields(http)["content-length"]),
        "payload": None if revisit else rest[: -len(END)],
    }


def read_records(spark: SparkSession, path: str, index: DataFrame) -> DataFrame:
    """Read the records listed in ``index`` (all or some rows of the sidecar
    index) from the normalised archives under ``path``; others stay compressed."""
    spans = index.groupBy("archive").agg(F.collect_list(F.struct("offset", "length")).alias("spans"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, listed in zip(*batch.columns, strict=True):
                data, rows, size = memoryview(content.as_buffer()), [], 0
                for span in listed.as_py():
                    member = data[span["offset"] : span["offset"] + span["length"]]
                    record = zlib.decompress(member, 31)
                    rows.append(parse_record(record))
                    size += len(record)
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    archives = _archives(spark, path).select(F.col("path").alias("archive"), "content")
    return archives.join(spans.hint("merge"), "archive").select("content", "spans").mapInArrow(read, RECORD_COLUMNS)
