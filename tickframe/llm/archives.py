"""Conversion of legacy ARC archives into WARC archives.

An ARC file starts with a `filedesc://` record whose body names the version and
its header fields; every record is one header line with these fields, the last
being the declared length, followed by that many bytes. The converter gives each
record what WARC asks for: a record id derived from its place in the archive (so
a task that runs again makes the same one), an ISO timestamp, a type, and SHA-1
digests of block and payload. Of captures with equal payloads the latest, or the
one with the largest number in a header of choice, becomes a `response`; the others become `revisit` records that refer to it.

WARC files are written by Spark's text writer, whose line separator is the blank
line pair that ends every WARC record, and read back by declared length, so
payloads may hold any bytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.workers import prepare_workers

# Fields of an ARC record's header line, by version.
ARC_FIELDS = {
    b"1": ["url", "ip", "date", "content_type", "length"],
    b"2": ["url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"],
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 4000

_RECORD = "record_id string, uri string, ip string, date string, http string, payload binary, payload_digest string, payload_bytes long, number long"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _opened(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(position, header fields, body) of each record of an ARC file, the file's description left out.

    Blank lines between records are skipped. A record that ends early keeps the
    bytes there are; a damaged header line is passed over, up to the next sound one.
    """
    stream, fields, position = _opened(content), ARC_FIELDS[b"1"], 0
    while line := stream.readline():
        if not line.strip():
            continue
        parts = line.rstrip(b"\r\n").rsplit(b" ", len(fields) - 1)
        if len(parts) < len(fields) or not parts[-1].isdigit():
            continue
        described = line.startswith(b"filedesc://")
        length = int(parts[-1])
        body = stream.read(length)
        if described:
            version = body.split(b" ", 1)[0]
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version {version!r}")
            fields = ARC_FIELDS[version]
            continue
        position += 1
        yield position, dict(zip(fields, (p.decode("utf-8", "replace") for p in parts))), body


def _number(http: bytes, header: str | None) -> int | None:
    """The whole number that `header` gives in an HTTP header."""
    found = header and re.search(rb"(?im)^%s:[ \t]*(-?\d+)[ \t]*\r?$" % re.escape(header.encode()), http)
    return int(found[1]) if found else None


def _converted(batches: Iterator[pa.RecordBatch], payloads: bool, newest_by: str | None) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, {"binary": pa.binary(), "long": pa.int64()}.get(t, pa.string())) for n, t in (f.split() for f in _RECORD.split(", "))])
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            rows = []
            name = path.rsplit("/", 1)[-1]
            for position, header, body in arc_records(content.as_py()):
                http, blank, payload = body.partition(b"\r\n\r\n") if body.startswith(b"HTTP/") else (b"", b"", body)
                d = header["date"]
                rows.append(
                    {
                        "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{position}')}>",
                        "uri": header["url"],
                        "ip": header["ip"],
                        "date": f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
                        # Latin-1 gives every byte a character, so the header comes out as it went in.
                        "http": (http + blank).decode("latin-1"),
                        "payload": payload if payloads else None,
                        "payload_digest": sha1_base32(payload),
                        "payload_bytes": len(payload),
                        "number": _number(http, newest_by),
                    }
                )
                if len(rows) == 1000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)


def _written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as the bytes of a WARC record, without the closing blank lines."""
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            revisit = r["refers_to"] is not None
            block = r["http"].encode("latin-1") + (b"" if revisit else r["payload"])
            lines = [
                "WARC/1.1",
                f"WARC-Type: {'revisit' if revisit else 'response'}",
                f"WARC-Record-ID: {r['record_id']}",
                f"WARC-Target-URI: {r['uri']}",
                f"WARC-Date: {r['date']}",
                f"WARC-IP-Address: {r['ip']}",
                f"WARC-Block-Digest: sha1:{sha1_base32(block)}",
                f"WARC-Payload-Digest: sha1:{r['payload_digest']}",
                "Content-Type: application/http; msgtype=response",
                f"Content-Length: {len(block)}",
            ]
            if revisit:
                lines[2:2] = [f"WARC-Refers-To: {r['refers_to']}", f"WARC-Profile: {REVISIT_PROFILE}"]
            out.append("\r\n".join(lines).encode() + b"\r\n\r\n" + block)
        yield pa.record_batch([pa.array(out, pa.binary())], ["record"])


def convert_arc_files(spark: SparkSession, source: str, target: str, newest_by: str | None = None) -> None:
    """Writes the records of all ARC files (plain or gzip) in folder `source` as WARC files into `target`.

    Of equal payloads the newest stays a response: the one with the largest
    number in the HTTP header `newest_by` (any 64-bit number, none being the
    least), then the latest date, then the largest record id. A file is read by
    one task. A folder without records gives no WARC records.
    """
    prepare_workers(spark)
    files = spark.read.format("binaryFile").load(source).select("path", "content")
    described = files.mapInArrow(partial(_converted, payloads=False, newest_by=newest_by), _RECORD)
    described = described.select("record_id", "number", "date", "payload_digest", "payload_bytes")
    latest = described.groupBy("payload_digest", "payload_bytes").agg(F.max(F.struct("number", "date", "record_id")).getField("record_id").alias("refers_to"))
    revisits = described.join(latest, ["payload_digest", "payload_bytes"]).where("record_id <> refers_to").select("record_id", "refers_to")
    records = files.mapInArrow(partial(_converted, payloads=True, newest_by=None), _RECORD).join(revisits, "record_id", "left")
    written = records.mapInArrow(_written, "record binary").select(F.col("record").cast("string").alias("value"))
    written.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(target)


def _read(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    names = ["record_id", "record_type", "refers_to", "uri", "date", "payload_digest", "http", "payload"]
    schema = pa.schema([*((n, pa.binary() if n == "payload" else pa.string()) for n in names), ("payload_bytes", pa.int64())])
    for batch in batches:
        for content in batch.column(0):
            stream, rows = _opened(content.as_py()), []
            while line := stream.readline():
                if not line.startswith(b"WARC/"):
                    continue
                header = {}
                while (line := stream.readline().rstrip(b"\r\n")):
                    name, _, value = line.decode("utf-8", "replace").partition(":")
                    header[name.lower()] = value.strip()
                http, blank, payload = stream.read(int(header["content-length"])).partition(b"\r\n\r\n")
                rows.append(
                    {
                        "record_id": header["warc-record-id"],
                        "record_type": header["warc-type"],
                        "refers_to": header.get("warc-refers-to"),
                        "uri": header.get("warc-target-uri"),
                        "date": header.get("warc-date"),
                        "payload_digest": header.get("warc-payload-digest", "").removeprefix("sha1:"),
                        "http": http.decode("latin-1"),
                        "payload": payload if payloads and header["warc-type"] == "response" else None,
                        "payload_bytes": len(payload) if header["warc-type"] == "response" else None,
                    }
                )
                if len(rows) == 1000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_warc_files(spark: SparkSession, source: str, payloads: bool = True) -> DataFrame:
    """One row per record of the WARC files (plain or gzip) in folder `source`.

    `http` holds the archived HTTP header, a character per byte; `payload` is
    NULL for revisits, and for all records when `payloads` is false;
    `payload_bytes` is measured, NULL for revisits.
    """
    prepare_workers(spark)
    files = spark.read.format("binaryFile").load(source).select("content")
    schema = "record_id string, record_type string, refers_to string, uri string, date string, payload_digest string, http string, payload binary, payload_bytes long"
    return files.mapInArrow(partial(_read, payloads=payloads), schema)
