"""Legacy web archives (ARC) converted to WARC, written and read back.

An ARC file is a run of records, each a header line and as many bytes as the
line declares. The first record describes the file and states which fields the
header lines have: version 1 ends them with the content type and the length,
version 2 puts a result code, checksum, location, offset and file name between.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.frames import stored

#: Fields after the URL in a header line, by archive version.
FIELDS = {
    1: ("ip", "date", "content_type", "length"),
    2: ("ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}
RECORD_SCHEMA = (
    "record_id string, warc_type string, warc_date string, target_uri string, ip string, "
    "payload_digest string, payload_bytes long, refers_to string, refers_to_key string, http_headers string, payload binary"
)
COLUMNS = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
#: Written between HTTP headers and payload.
BLANK = b"\r\n\r\n"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def header_fields(line: str, version: int) -> dict[str, str]:
    """The fields of a header line, read from its right end: an old URL may hold spaces."""
    names = FIELDS[version]
    url, *rest = line.rsplit(" ", len(names))
    if len(rest) != len(names):
        raise ValueError(f"a version {version} header line has {len(names) + 1} fields: {line[:200]!r}")
    return {"url": url} | dict(zip(names, rest))


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record after the one that describes the file."""
    end = content.index(b"\n")
    described = header_fields(content[:end].decode("utf-8", "replace"), 1)
    at = end + 1 + int(described["length"])
    version = int(content[end + 1 : at].split(b" ", 1)[0])
    while at < len(content):
        if content[at : at + 1] in b"\r\n":
            at += 1
            continue
        end = content.index(b"\n", at)
        fields = header_fields(content[at:end].decode("utf-8", "replace").rstrip("\r"), version)
        at = end + 1 + int(fields["length"])
        if at > len(content):
            raise ValueError(f"the archive ends inside the record of {fields['url'][:200]!r}")
        yield fields, content[end + 1 : at]


def converted(fields: dict[str, str], block: bytes) -> tuple:
    """An ARC record as a WARC record's values, in the order of COLUMNS.

    The identifier is derived from URL, time and content, so that converting
    an archive again gives the same records.
    """
    headers, payload = b"", block
    if block.startswith(b"HTTP/") and BLANK in block:
        headers, payload = block.split(BLANK, 1)
    digest = sha1_base32(payload)
    date = datetime.strptime(fields["date"], "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{fields['url']} {date} {sha1_base32(block)}")
    first = f"urn:uuid:{name}", "response", date, fields["url"], fields["ip"]
    return *first, digest, len(payload), None, None, headers.decode("latin-1"), payload


def as_batches(rows: Iterator[tuple], kinds: list[pa.DataType], limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``limit`` bytes of payload."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"")
        if size > limit:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names=COLUMNS)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names=COLUMNS)


KINDS = [{"payload": pa.binary(), "payload_bytes": pa.int64()}.get(c, pa.string()) for c in COLUMNS]


def convert_archives(archives: DataFrame, content_col: str = "content") -> DataFrame:
    """One WARC record per record of the ARC files whose bytes ``content_col`` holds.

    Rows of ``spark.read.format("binaryFile")`` fit as they are; files may be
    gzipped. NULL and empty files have no records, repeated files repeat theirs;
    a record cut off by the end of its file is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contents = (unzipped(x.as_py()) for b in batches for x in b.column(0) if x.is_valid and len(x.as_py()))
        return as_batches((converted(*r) for c in contents for r in arc_records(c)), KINDS)

    return archives.select(content_col).mapInArrow(run, RECORD_SCHEMA)


def unzipped(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def mark_revisits(records: DataFrame, key: Column, least_bytes: int = 0) -> DataFrame:
    """Records whose payload an earlier one has, turned into revisits without payload.

    ``key`` orders the records. Of equal payloads of ``least_bytes`` or more,
    those with the smallest key stay responses; the others name its identifier in
    ``refers_to`` and its key in ``refers_to_key``. A NULL key is never a revisit and never referred to. Payloads
    are joined by the records' own keys, so one payload with very many copies
    does not meet in one task.
    """
    keyed = records.withColumn("_key", key)
    # Written once, so that the archives are not converted again for each of its uses.
    short = stored(keyed.where(F.col("payload_bytes") >= least_bytes).select("_key", "record_id", "payload_digest"), "digests")
    first = F.min(F.when(F.col("_key").isNotNull(), F.struct("_key", "record_id")))
    firsts = short.groupBy("payload_digest").agg(first.alias("_first"), F.max("_key").alias("_last"))
    later = (
        short.join(firsts.where("_first._key < _last"), "payload_digest")
        .where("_key > _first._key")
        .select("_key", "payload_digest", "_first")
        .distinct()
    )
    joined = keyed.join(later, ["_key", "payload_digest"], "left")
    again = F.col("_first").isNotNull()
    values = {
        "warc_type": F.when(again, "revisit").otherwise(F.col("warc_type")),
        "refers_to": F.col("_first.record_id"),
        "refers_to_key": F.col("_first._key").cast("string"),
        "payload": F.when(~again, F.col("payload")),
    }
    return joined.withColumns(values).select(*COLUMNS)


def record_bytes(row: dict) -> bytes:
    """A WARC record but for its last line end, which the writer adds after each row."""
    headers = row["http_headers"].encode("latin-1")
    block = (headers + BLANK if headers else b"") + (row["payload"] or b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {row['warc_type']}",
        f"WARC-Record-ID: <{row['record_id']}>",
        f"WARC-Date: {row['warc_date']}",
        f"WARC-Target-URI: {row['target_uri']}",
        f"WARC-IP-Address: {row['ip']}",
        f"WARC-Payload-Digest: sha1:{row['payload_digest']}",
        f"X-Payload-Bytes: {row['payload_bytes']}",
        *([f"WARC-Refers-To: <{row['refers_to']}>", f"X-Refers-To-Key: {row['refers_to_key']}"] if row["refers_to"] else []),
        "Content-Type: " + ("application/http; msgtype=response" if headers else "application/octet-stream"),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + BLANK + block + b"\r\n"


def write_warc(records: DataFrame, path: str) -> None:
    """Gzipped WARC files of the records, one a task, under ``path``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                made = [record_bytes(row) for row in batch.slice(at, 256).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], names=["record"])

    # The text writer puts a string's bytes out as they are, whatever they hold.
    lines = records.select(*COLUMNS).mapInArrow(run, "record binary")
    lines.select(F.col("record").cast("string")).write.option("lineSep", "\r\n").option("compression", "gzip").text(path)


def warc_records(content: bytes) -> Iterator[tuple]:
    """The records of a WARC file's bytes, found by their declared lengths."""
    at = 0
    while at < len(content):
        end = content.index(BLANK, at)
        version, *lines = content[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record at byte {at}: {version[:80]!r}")
        fields = {name.lower(): value for name, value in (line.split(": ", 1) for line in lines)}
        start = end + len(BLANK)
        at = start + int(fields["content-length"])
        headers, payload = b"", content[start:at]
        if fields["content-type"].startswith("application/http"):
            headers, payload = payload.split(BLANK, 1)
        at += len(BLANK)
        refers = fields.get("warc-refers-to")
        yield (
            fields["warc-record-id"].strip("<>"), fields["warc-type"], fields["warc-date"], fields["warc-target-uri"],
            fields["warc-ip-address"], fields["warc-payload-digest"].removeprefix("sha1:"),
            int(fields["x-payload-bytes"]), refers and refers.strip("<>"), fields.get("x-refers-to-key"), headers.decode("latin-1"), payload,
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files under ``path``; a revisit's payload is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contents = (unzipped(x.as_py()) for b in batches for x in b.column(0))
        return as_batches((r for c in contents if c for r in warc_records(c)), KINDS)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(run, RECORD_SCHEMA)
