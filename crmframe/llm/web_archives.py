"""Legacy ARC web archives converted to WARC.

An ARC file starts with a version block that names the fields of the header
lines; each record follows its header line with the declared number of
bytes. The converter parses both versions of the format and makes up what
WARC asks for and ARC lacks: record identifiers, ISO times, record types and
payload digests. Of records with equal payloads only one keeps the payload,
the others become revisits of it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Header fields of either version, if a file does not name them itself.
ARC_FIELDS = {
    b"1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    b"2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename",
           "Archive-length"],
}
RECORD_END = "\r\n\r\n"
ARC_COLUMNS = "archive string, position long, url string, ip string, archived_at string, content_type string, http_headers string, payload binary, problem string"
LONGEST_LINE = 1 << 20


def arc_records(archive: BinaryIO) -> Iterator[tuple[int, dict[str, str], bytes, str | None]]:
    """Position, header fields, content and problem of the records of an ARC file, read one by one.

    The version block gives no record. Where a line is no header line of
    the archive's version, or a record is cut short, one entry tells the
    problem and holds the bytes that were passed over; reading goes on with
    the next header line.
    """
    at, fields, lost, lost_at = 0, ARC_FIELDS[b"1"], [], 0
    while line := archive.readline(LONGEST_LINE):
        header = _arc_header(line, ARC_FIELDS[b"1"] if line.startswith(b"filedesc:") else fields)
        if header is None:
            if lost or line.strip(b"\r\n"):  # line ends alone set records apart
                lost_at = lost_at if lost else at
                lost.append(line)
            at += len(line)
            continue
        if lost:
            yield lost_at, {}, b"".join(lost), "no header line of this archive's version"
            lost = []
        size = int(header["Archive-length"])
        content = archive.read(size)
        if header["URL"].startswith("filedesc:"):
            version, _, named = content.partition(b"\n")
            fields = named.split(b"\n")[0].decode("utf-8", "replace").split() or ARC_FIELDS.get(version[:1], fields)
        else:
            yield at, header, content, None if len(content) == size else "cut short"
        at += len(line) + len(content)
    if lost:
        yield lost_at, {}, b"".join(lost), "no header line of this archive's version"


def _arc_header(line: bytes, names: list[str]) -> dict[str, str] | None:
    """The fields of a header line; None if the line is none."""
    values = line.rstrip(b"\r\n").decode("utf-8", "replace").rsplit(" ", len(names) - 1)  # an address may hold spaces
    header = dict(zip(names, values))
    fits = len(values) == len(names) and re.fullmatch(r"[0-9]{1,18}", header.get("Archive-length", "")) and header.get("Archive-date", "0").isdigit()
    return header if fits else None


def opened(data: bytes) -> BinaryIO:
    """An archive file, gzipped or not, as a stream that is unpacked while it is read."""
    held = io.BytesIO(data)
    return gzip.GzipFile(fileobj=held) if data.startswith(b"\x1f\x8b") else held


def read_whole(records: Iterator[tuple], unreadable: tuple) -> Iterator[tuple]:
    """``records``, then ``unreadable`` if the file's compression breaks off."""
    try:
        yield from records
    except (EOFError, OSError, zlib.error):
        yield unreadable


def record_batches(rows: Iterable[tuple], schema: pa.Schema, payload: int) -> Iterator[pa.RecordBatch]:
    """Rows as batches of at most 500 rows, closed early once their payloads pass 16 MB."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[payload])
        if len(held) == 500 or size > 1 << 24:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def split_http(content: bytes) -> tuple[str, bytes]:
    """Response headers and payload; content without headers is all payload."""
    if not content.startswith(b"HTTP/"):
        return "", content
    head, _, payload = content.partition(b"\r\n\r\n")
    return head.decode("utf-8", "replace"), payload


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all ARC files in a folder, one row each.

    ``problem`` is null for whole records. A damaged record has its reason
    there and what could be read of it as payload; it never stops the job.
    """
    texts = ["url", "ip", "archived_at", "content_type", "http_headers"]
    schema = pa.schema([("archive", pa.string()), ("position", pa.int64()), *[(n, pa.string()) for n in texts],
                        ("payload", pa.binary()), ("problem", pa.string())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, data in zip(batch.column("path"), batch.column("content")):
                found = read_whole(arc_records(opened(data.as_py())), (None, {}, b"", "compressed data broken off"))
                yield from record_batches(((path.as_py(), at, h.get("URL"), h.get("IP-address"), h.get("Archive-date"), h.get("Content-type"),
                                            *split_http(content), problem) for at, h, content, problem in found), schema, 7)

    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select("path", "content").mapInArrow(parse, ARC_COLUMNS))


def with_record_types(records: DataFrame, key: str, least_bytes: int = 100) -> DataFrame:
    """Add ``payload_digest``, ``record_type`` and ``refers_to`` to records.

    Of the records with equal payloads of at least ``least_bytes`` the one
    with the smallest ``key`` is a response, the others are revisits that
    refer to its key. Rows that repeat a key stay single rows, and those with
    the smallest key are all responses. Records without a key are responses.
    """
    marked = records.withColumn("payload_digest", F.sha2("payload", 256))
    narrow = marked.select(F.col(key).alias("_key"), "payload_digest", F.octet_length("payload").alias("_size")).where(F.col("_size") >= least_bytes)
    first = (narrow.groupBy("payload_digest").agg(F.min("_key").alias("refers_to"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
             # Dealt out anew without a key, so that a payload that very many records share can be split in the join.
             .repartition(int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    revisits = (narrow.join(first, "payload_digest").where("_key != refers_to")
                .select("_key", F.col("payload_digest").alias("_digest"), "refers_to").distinct())
    own = (marked[key] == revisits["_key"]) & (marked["payload_digest"] == revisits["_digest"])
    return (marked.join(revisits, own, "left").drop("_key", "_digest")
            .withColumn("record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")))


def warc_record(key: Column) -> Column:
    """The WARC record of a row of ``with_record_types``, without its final line ends."""
    def record_id(of: str) -> str:
        return f"<urn:uuid:{uuid.UUID(bytes=hashlib.sha256(of.encode()).digest()[:16], version=4)}>"

    @arrow_udf("binary")
    def made(keys: pa.Array, urls: pa.Array, ips: pa.Array, dates: pa.Array, http: pa.Array, payloads: pa.Array,
             digests: pa.Array, kinds: pa.Array, originals: pa.Array) -> pa.Array:
        rows = []
        for own, url, ip, date, headers, payload, digest, kind, original in zip(
                *(c.to_pylist() for c in (keys, urls, ips, dates, http, payloads, digests, kinds, originals))):
            d = re.sub(r"\D", "", date or "").ljust(14, "0")
            headers = (headers or "HTTP/1.1 200 OK").encode("utf-8") + b"\r\n\r\n"
            block = headers + (payload if kind == "response" else b"")
            fields = {"WARC-Type": kind, "WARC-Record-ID": record_id(f"{url} {date} {digest}" if own is None else own), "WARC-Target-URI": url, "WARC-IP-Address": ip,
                      "WARC-Date": f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
                      "WARC-Payload-Digest": f"sha256:{digest}", "X-Source-Key": own, "X-Payload-Length": len(payload),
                      "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
            if kind == "revisit":
                fields |= {"WARC-Refers-To": record_id(original), "X-Refers-To-Key": original,
                           "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
            lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v not in (None, ""))
            rows.append(f"WARC/1.1\r\n{lines}\r\n".encode() + block)
        return pa.array(rows, pa.binary())

    return made(key.cast("string"), "url", "ip", "archived_at", "http_headers", "payload", "payload_digest", "record_type",
                F.col("refers_to").cast("string"))


def write_warc(records: DataFrame, key: str, folder: str, records_per_file: int = 2000, compression: str = "gzip") -> None:
    """Write ARC records as WARC files (``compression="none"``: not gzipped) into a new folder.

    Damaged records are left out; ``read_arc`` names them with their reasons.
    Spark's text writer puts the line ends that WARC asks for after each
    record; nothing else is added, so every file is a valid archive.
    """
    (with_record_types(records.where("problem IS NULL"), key).select(warc_record(F.col(key)).cast("string").alias("value"))
     .write.option("lineSep", RECORD_END).option("maxRecordsPerFile", records_per_file)
     .text(folder, compression=compression))


def warc_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    """Header fields, content block and problem of the records of a WARC file, read one by one.

    Bytes outside of records and records that are cut short come with a
    problem; reading goes on with the next record.
    """
    lost = []
    while line := archive.readline(LONGEST_LINE):
        if not line.startswith(b"WARC/"):
            if lost or line.strip(b"\r\n"):
                lost.append(line)
            continue
        if lost:
            yield {}, b"".join(lost), "no record"
            lost = []
        lines = []
        while (line := archive.readline(LONGEST_LINE)).strip(b"\r\n"):
            lines.append(line)
        named = (x.partition(":") for x in b"".join(lines).decode("utf-8", "replace").split("\r\n") if x)
        fields = {name: value.strip() for name, _, value in named}
        size = fields.get("Content-Length", "")
        if not re.fullmatch(r"[0-9]{1,18}", size):
            yield fields, b"", "no length"
            continue
        block = archive.read(int(size))
        yield fields, block, None if len(block) == int(size) else "cut short"
    if lost:
        yield {}, b"".join(lost), "no record"


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all WARC files in a folder: ``fields`` (a map), ``http_headers``, ``payload``, ``problem``.

    ``problem`` is null for whole records, as in ``read_arc``.
    """
    schema = pa.schema([("fields", pa.map_(pa.string(), pa.string())), ("http_headers", pa.string()), ("payload", pa.binary()), ("problem", pa.string())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("content"):
                found = read_whole(warc_records(opened(data.as_py())), ({}, b"", "compressed data broken off"))
                yield from record_batches(((list(fields.items()), *split_http(block), problem) for fields, block, problem in found), schema, 2)

    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select("content").mapInArrow(parse, "fields map<string, string>, http_headers string, payload binary, problem string"))


def payload_summary(records: DataFrame) -> DataFrame:
    """Key, payload size and digest, type and original of whole records that were read from WARC.

    Size and digest of a response come from its payload as read, those of
    a revisit, which has none, from its header.
    """
    field = lambda name: F.col("fields")[name]
    response = field("WARC-Type") == "response"
    return records.where("problem IS NULL").select(
        field("X-Source-Key").alias("key"), field("WARC-Target-URI").alias("url"),
        F.when(response, F.octet_length("payload")).otherwise(field("X-Payload-Length").cast("long")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.regexp_replace(field("WARC-Payload-Digest"), "^sha256:", "")).alias("payload_digest"),
        field("WARC-Type").alias("record_type"), field("X-Refers-To-Key").alias("refers_to"),
        field("WARC-Record-ID").alias("record_id"), field("WARC-Date").alias("recorded_at"))
