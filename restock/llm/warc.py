"""WARC archives of web pages, written and read as rows of payload chunks.

A page travels as rows of page id, chunk number and at most one chunk of its
payload, so no step of the writer or reader needs memory for a whole payload.
A payload of several chunks becomes a segmented record of the WARC standard:
the first segment is the response, the others continue it.  Every chunk carries
the digest of the payload up to its end, which the reader computes again.

Equal payloads are stored once: the page with the largest id holds the
response, the others revisit it.  Each record is a gzip member of its own.
Spark's text writer lays down the files, with an empty gzip member, which
unpacks to nothing, as its line separator.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm.storage import written

# Payload bytes of a chunk, at most.
CHUNK_BYTES = 1 << 20
# Equal payloads below this size are stored again, as a reference would save little.
REVISIT_BYTES = 1000
# Packed records are gathered to rows of this size, and so many rows make a file.
ROW_BYTES = 1 << 20
ROWS_PER_FILE = 48
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
UNSAFE = re.compile(r"[\x00-\x20\x7f]")
RECORD_FIELDS = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string"
CHUNK_FIELDS = f"{RECORD_FIELDS}, record_id string, chunk_no int, digest_so_far string, chunk binary"
RECORD_SCHEMA = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
CHUNK_SCHEMA = pa.schema([*RECORD_SCHEMA, ("record_id", pa.string()), ("chunk_no", pa.int32()), ("digest_so_far", pa.string()), ("chunk", pa.binary())])


def payload_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """The chunk rows of ``pages`` (page_id, url, html); null html is an empty payload.

    A revisit has one row without payload.  Rows that repeat the chosen page's
    id and payload are responses too.  Pages without id refer to one with an id.
    """
    known = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    sized = known.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha1("payload")})
    large = sized.filter(F.col("payload_bytes") >= revisit_bytes).groupBy(F.unhex("payload_digest").alias("digest"))
    shared = written(large.agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).filter("n > 1").select(F.lower(F.hex("digest")).alias("shared_digest"), "holder"), "shared-payloads")
    joined = sized.join(shared, (F.col("payload_digest") == F.col("shared_digest")) & (F.col("payload_bytes") >= revisit_bytes), "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("holder")) & F.col("shared_digest").isNotNull(), F.col("holder"))
    stored = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    numbers = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.octet_length("stored") / chunk_bytes).cast("int") - 1))
    split = joined.withColumn("refers_to", refers_to).withColumn("stored", stored)
    return split.select(
        "page_id", "url", "refers_to", "payload_bytes", "payload_digest", F.size(numbers).alias("n_chunks"), "stored", F.explode(numbers).alias("chunk_no")
    ).withColumn("stored", F.substring("stored", F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes))).withColumnRenamed("stored", "chunk")


def _digest_text(hex_digest: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(hex_digest)).decode()


def _http_head(payload_bytes: int) -> bytes:
    return b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % payload_bytes


def _record(row: dict, record_id: str, origin: str, so_far: str, date: str) -> bytes:
    """One WARC record; the first of a page starts with the head of an HTTP response."""
    chunk, number = row["chunk"], row["chunk_no"]
    kind = "revisit" if row["refers_to"] is not None else "continuation" if number else "response"
    http = _http_head(row["payload_bytes"])
    head = b"" if number else http
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if row["url"] is None else UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", row["url"]),
        "WARC-Payload-Digest": _digest_text(row["payload_digest"]),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if kind == "revisit" else None,
        "Page-ID": row["page_id"],
        "Refers-To-Page-ID": row["refers_to"],
        "Payload-Length": row["payload_bytes"],
        "Content-Type": None if number else "application/http;msgtype=response",
        "Content-Length": len(head) + len(chunk),
    }
    if row["n_chunks"] > 1:
        fields |= {"WARC-Segment-Number": number + 1, "Digest-So-Far": _digest_text(so_far)}
        if number:
            fields["WARC-Segment-Origin-ID"] = f"<urn:uuid:{origin}>"
        if number + 1 == row["n_chunks"]:
            fields["WARC-Segment-Total-Length"] = len(http) + row["payload_bytes"]
    named = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"".join([b"WARC/1.1\r\n", named.encode(), b"\r\n", head, chunk, b"\r\n\r\n"])


def write_archives(chunks: DataFrame, folder: str) -> None:
    """Write chunk rows, those of a page in order and together, as packed WARC files under ``folder``."""
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[bytes] = []
        size, so_far, origin = 0, hashlib.sha1(), ""
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: column[at].as_py() for name, column in zip(batch.schema.names, batch.columns, strict=True)}
                record_id = str(uuid.uuid4())
                if not row["chunk_no"]:
                    so_far, origin = hashlib.sha1(), record_id
                so_far.update(row["chunk"])
                member = gzip.compress(_record(row, record_id, origin, so_far.hexdigest(), date), 3, mtime=0)
                gathered.append(member)
                size += len(member)
                if size >= ROW_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(gathered)], pa.binary())], ["value"])
                    gathered, size = [], 0
        if gathered:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(gathered)], pa.binary())], ["value"])

    rows = chunks.mapInArrow(packed, "value binary").select(F.col("value").cast("string").alias("value"))
    rows.write.option("lineSep", EMPTY_MEMBER.decode("latin-1")).option("encoding", "ISO-8859-1").option("maxRecordsPerFile", ROWS_PER_FILE).text(folder)


def members(content: memoryview) -> Iterator[bytes]:
    """Unpack the gzip members of a file one by one."""
    at = 0
    while at < len(content):
        unpacker = zlib.decompressobj(wbits=31)
        parts, step = [], 1 << 16
        while not unpacker.eof:
            if at >= len(content):
                raise ValueError("the archive is cut short")
            taken = content[at : at + step]
            parts.append(unpacker.decompress(taken))
            at += len(taken)
        at -= len(unpacker.unused_data)
        if record := b"".join(parts):
            yield record


def parsed(record: bytes) -> tuple[dict[str, str], bytes]:
    """The named fields of a record and its part of the payload."""
    named, _, block = record.partition(b"\r\n\r\n")
    version, *lines = named.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    size = int(fields["Content-Length"])
    if version != "WARC/1.1" or block[size:] != b"\r\n\r\n":
        raise ValueError("not a WARC record, or cut short")
    block = block[:size]
    return fields, block.partition(b"\r\n\r\n")[2] if "Content-Type" in fields else block


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _hex_digest(text: str) -> str:
    return base64.b32decode(text.removeprefix("sha1:")).hex()


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The chunk rows of the archives under ``folder``.

    Payloads in one record are checked here and come without their bytes
    (``digest_so_far`` null).  A record whose payload differs from its digest
    is an error.
    """
    whole = re.compile("<urn:uuid:(.*)>")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda text: None if text is None else int(text)
        for batch in batches:
            for content in batch.column("content"):
                out, size = [], 0
                for record in members(memoryview(content.as_buffer())):
                    fields, payload = parsed(record)
                    digest, so_far, kind = _hex_digest(fields["WARC-Payload-Digest"]), fields.get("Digest-So-Far"), fields["WARC-Type"]
                    length = int(fields["Payload-Length"])
                    if so_far is None and kind == "response":
                        length, found = len(payload), hashlib.sha1(payload).hexdigest()
                        if found != digest:
                            raise ValueError(f"payload of page {fields.get('Page-ID')} differs from its digest")
                    origin = whole.match(fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]))[1]
                    out.append((number(fields.get("Page-ID")), kind, number(fields.get("Refers-To-Page-ID")), length, digest, origin, int(fields.get("WARC-Segment-Number", 1)) - 1, so_far and _hex_digest(so_far), payload if so_far else None))
                    size += len(payload) if so_far else 200
                    if size >= ROW_BYTES:
                        yield _batch(out, CHUNK_SCHEMA)
                        out, size = [], 0
                if out:
                    yield _batch(out, CHUNK_SCHEMA)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(rows, CHUNK_FIELDS)


def joined_records(chunks: DataFrame) -> DataFrame:
    """One row per page of the segmented records in ``chunks``: their chunks stream by in order under one digest."""

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        so_far, length, first, wanted = hashlib.sha1(), 0, None, 0

        def finished() -> pa.RecordBatch:
            if so_far.hexdigest() != first["payload_digest"] or length != first["payload_bytes"]:
                raise ValueError(f"chunks of page {first['page_id']} are missing")
            return _batch([tuple(first[n] for n in RECORD_SCHEMA.names)], RECORD_SCHEMA)

        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: column[at].as_py() for name, column in zip(batch.schema.names, batch.columns, strict=True)}
                if not row["chunk_no"]:
                    if first:
                        yield finished()
                    so_far, length, first, wanted = hashlib.sha1(), 0, row, 0
                so_far.update(row["chunk"])
                length += len(row["chunk"])
                if first is None or row["chunk_no"] != wanted or so_far.hexdigest() != row["digest_so_far"]:
                    raise ValueError(f"chunk {row['chunk_no']} of page {row['page_id']} is damaged or out of place")
                wanted += 1
        if first:
            yield finished()

    return chunks.repartition("record_id").sortWithinPartitions("record_id", "chunk_no").mapInArrow(checked, RECORD_FIELDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page in the archives under ``folder``, every stored payload checked.

    page_id, record_type (response or revisit), refers_to (page id, revisits
    only), payload_bytes and payload_digest (SHA-1 in hex) of the full payload.
    """
    chunks = written(read_chunks(spark, folder), "archive-chunks")
    single = chunks.filter("digest_so_far is null").select(*RECORD_SCHEMA.names)
    return single.union(joined_records(chunks.filter("digest_so_far is not null")))
