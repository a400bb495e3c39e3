"""Web archives whose records are compressed one by one with a shared dictionary."""

from __future__ import annotations

import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragweave.llm.common import read, staged
from cragweave.session import shared_dir

MIN_REVISIT_BYTES = 100
DICTIONARY_BYTES = 1 << 16
SAMPLE_BYTES = 1 << 22
LEVEL = 3
DICTIONARY_FRAME = 0x184D2A5D
# Spark's text files end each row with a newline; this header makes it the
# one-byte content of a frame that every decoder skips.
SKIP_NEWLINE = struct.pack("<II", 0x184D2A50, 1)
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def with_record_types(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``(page_id, url, payload, digest, refers_to)``: of equal payloads of at
    least ``min_bytes``, all but that of the smallest ``page_id`` refer to it."""
    payload = F.coalesce("html", F.lit(""))
    page = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    firsts = (page.filter(F.octet_length("payload") >= min_bytes).groupBy(F.col("digest").alias("_digest"))
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1"))
    return (page.join(staged(firsts, "payloads"), F.col("digest") == F.col("_digest"), "left")
            .select("page_id", "url", "payload", "digest",
                    F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("refers_to")))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url) if url else name(page_id)[1:-1]
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}",
            f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {name(refers_to)}", f"WARC-Profile: {PROFILE}"]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += payload if refers_to is None else b""
    text = "\r\n".join(["WARC/1.1", *head, f"Content-Length: {len(block)}", "", ""])
    return text.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:  # too few records to learn from
        return None


def compressed(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive: the dictionary, learned from the first
    ``SAMPLE_BYTES`` of records and embedded in a leading skippable frame, then one frame per record."""
    samples, size = [], 0
    for record in records:
        samples.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    learned = _dictionary(samples)
    first = b"" if learned is None else struct.pack("<II", DICTIONARY_FRAME, len(learned)) + learned.as_bytes()
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=learned, write_content_size=True)
    for part in (samples, records):
        for record in part:
            yield first + compressor.compress(record)
            first = b""


def write_archives(pages: DataFrame, path: str, min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as archives into the new folder ``path``, one per partition.

    Spark's own text writer stores the frames, so archives can go to any
    storage that Spark writes to, and a task that is repeated leaves no double
    or half archive.  Null html is an empty payload; a page without an id is never
    a revisit; repeated rows are recorded each.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(r["page_id"], r["url"], r["payload"], r["digest"], r["refers_to"], date)
                   for b in batches for part in range(0, b.num_rows, 256) for r in b.slice(part, 256).to_pylist())
        pending, size = [], 0
        for frame in compressed(records):
            pending.append(frame + SKIP_NEWLINE)
            size += len(frame)
            if size >= SAMPLE_BYTES:
                yield pa.record_batch([pa.array(pending, pa.binary())], ["frame"])
                pending, size = [], 0
        yield pa.record_batch([pa.array(pending, pa.binary())], ["frame"])

    typed = with_record_types(pages, min_bytes).withColumn("payload", F.col("payload").cast("binary"))
    typed.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string")).write.text(path)


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of an archive."""
    learned = None
    if len(archive) >= 8 and struct.unpack("<I", archive[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", archive[4:8])[0]
        learned = zstandard.ZstdCompressionDict(archive[8:8 + size])
    source = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=learned).stream_reader(
        archive, read_across_frames=True), 1 << 20)
    while source.readline():
        fields = {}
        while line := source.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8", "surrogatepass").partition(": ")
            fields[name.lower()] = value
        yield fields, source.read(int(fields["content-length"]))
        source.read(4)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to, url)`` per
    record.  Digests are computed from the payloads read; a revisit, which has
    none, gives those of its header."""
    fields = [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
              ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows = []
                for head, block in records(archive.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    whole = head["warc-type"] == "response"
                    page = lambda name: int(x) if (x := head.get(name, "").strip("<>").rpartition(":")[2]) else None
                    rows.append({
                        "page_id": page("warc-record-id"), "refers_to": page("warc-refers-to"),
                        "payload_bytes": len(payload) if whole else int(http.rpartition(b": ")[2]),
                        "payload_digest": sha256(payload).hexdigest() if whole
                        else head["warc-payload-digest"].partition(":")[2],
                        "record_type": head["warc-type"], "url": head["warc-target-uri"]})
                yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, schema)


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, then list the records as read back from the archives."""
    path = f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(read(spark, base_dir, "pages"), path)
    return read_archives(spark, path)
