"""Convert legacy ARC web archives to WARC, and read both.

An ARC file opens with a version block that names the fields of the record
header lines after it; each line ends with the length of the body that
follows. WARC records made from it get identifiers, dates, types and payload
digests; a payload that was captured before is stored once, and its other
captures become revisits that refer to that record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import logging
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopekit.llm.tables import settled

log = logging.getLogger(__name__)

_ARC_FIELDS = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
_HEADER = re.compile(rb"^[A-Za-z][A-Za-z0-9+.-]*:\S* \S+ \d{8,14} (?:[^\n]* )?\d+\r?$", re.MULTILINE)
_CAPTURE = "record_id string, url string, ip string, captured_at string, mime string, http_header binary, payload binary, digest string, skipped bigint"
_RECORD = (
    "record_id string, record_type string, refers_to string, url string, captured_at string, payload_digest string, "
    "payload_bytes bigint, http_header binary, payload binary"
)
_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_END = "\r\n\r\n"


def _arrow(fields: str) -> pa.Schema:
    kinds = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}
    return pa.schema([(n, kinds[k]) for n, k in (f.split() for f in fields.split(", "))])


def _opened(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def _http(body: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its header, with the empty line, and its payload."""
    end = body.find(b"\r\n\r\n") + 4 if body.startswith(b"HTTP/") else 0
    return (body[:end], body[end:]) if end > 3 else (b"", body)


def _arc_records(content: bytes) -> Iterator[tuple[int, int, list[str], bytes]]:
    """Start, bytes skipped before it, header values and body of every sound record."""
    at = skipped = 0
    while at < len(content):
        if content[at] in b"\r\n":  # records are divided by an empty line
            at += 1
            continue
        end = content.find(b"\n", at)
        values = content[at : end if end >= 0 else len(content)].decode("latin-1").strip().split(" ")
        if end >= 0 and values[-1].isdecimal() and end + 1 + int(values[-1]) <= len(content):
            body = content[end + 1 : end + 1 + int(values[-1])]
            yield at, skipped, values, body
            at, skipped = end + 1 + len(body), 0
        else:  # go on at the next line that looks like a header
            found = _HEADER.search(content, end + 1) if end >= 0 else None
            after = found.start() if found else len(content)
            at, skipped = after, skipped + after - at
    if skipped:
        yield at, skipped, [], b""


def arc_captures(content: bytes, name: str) -> Iterator[dict]:
    """The captures in one ARC file.

    Where a header line is damaged, or its length runs past the end, reading goes on
    at the next line that looks like a header. ``skipped`` counts the bytes left out
    before a capture; what is left out after the last one is logged.
    """
    fields = _ARC_FIELDS
    for at, skipped, values, body in _arc_records(content):
        if not values:
            log.warning("%s: the last %d bytes hold no whole record", name, skipped)
        elif values[0].startswith("filedesc:"):
            lines = body.decode("latin-1").splitlines()
            fields = lines[1].split(" ") if len(lines) > 1 else _ARC_FIELDS
        else:
            line = dict(zip(fields, values, strict=False))
            header, payload = _http(body)
            day = line.get("Archive-date", "").ljust(14, "0")
            yield {
                "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}",
                "url": line.get("URL"),
                "ip": line.get("IP-address"),
                "captured_at": f"{day[:4]}-{day[4:6]}-{day[6:8]}T{day[8:10]}:{day[10:12]}:{day[12:14]}Z",
                "mime": line.get("Content-type"),
                "http_header": header,
                "payload": payload,
                "digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                "skipped": skipped,
            }


def _in_batches(rows: Iterator[dict], schema: pa.Schema, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += len(row["payload"] or b"") + 500
        if weight >= size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, weight = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture in a folder of ARC files, plain or gzipped; a file is read by one task."""

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                yield from _in_batches(arc_captures(_opened(content.as_py()), path.as_py()), _arrow(_CAPTURE))

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(captures, _CAPTURE)


def payload_originals(captures: DataFrame, order: Column) -> DataFrame:
    """``record_id, refers_to``: for each capture the one with the same payload and the greatest ``order``, or null for itself."""
    keyed = settled(captures.select("record_id", "digest", order.alias("order")))
    best = keyed.groupBy("digest").agg(F.max(F.struct("order", "record_id")).alias("best"))
    linked = keyed.join(best, "digest").select("record_id", F.col("best.record_id").alias("refers_to"))
    return linked.withColumn("refers_to", F.nullif("refers_to", "record_id"))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """WARC records without the two line ends that close them."""
    for batch in batches:
        records = []
        for row in batch.to_pylist():
            kind = "revisit" if row["refers_to"] else "response" if row["http_header"] else "resource"
            block = row["http_header"] + (b"" if row["refers_to"] else row["payload"])
            fields = {
                "WARC-Type": kind,
                "WARC-Record-ID": f"<{row['record_id']}>",
                "WARC-Date": row["captured_at"],
                "WARC-Target-URI": row["url"],
                "WARC-IP-Address": row["ip"],
                "WARC-Payload-Digest": f"sha1:{row['digest']}",
                "WARC-Payload-Length": len(row["payload"]),
                "WARC-Refers-To": f"<{row['refers_to']}>" if row["refers_to"] else None,
                "WARC-Profile": _PROFILE if row["refers_to"] else None,
                "Content-Type": "application/http; msgtype=response" if row["http_header"] else row["mime"],
                "Content-Length": len(block),
            }
            head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
            records.append(f"WARC/1.0\r\n{head}\r\n".encode() + block)
        yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])


def convert_archives(spark: SparkSession, arc_folder: str, warc_folder: str, order: Column) -> None:
    """Write the captures of a folder of ARC files as gzipped WARC files.

    Of captures with equal payloads, empty ones included, that with the
    greatest ``order`` (over the columns of ``read_arc``) keeps the payload.
    The target folder must not exist.
    """
    captures = read_arc(spark, arc_folder)
    records = captures.join(payload_originals(captures, order), "record_id").mapInArrow(_records, "record binary")
    lines = records.select(F.col("record").cast("string").alias("value"))
    lines.write.option("lineSep", _END).option("compression", "gzip").text(warc_folder)


def warc_records(content: bytes) -> Iterator[dict]:
    """The records of one WARC file, by their declared lengths."""
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        end = content.find(b"\r\n\r\n", at)
        if end < 0:
            return
        lines = content[at:end].decode().split("\r\n")[1:]
        fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}
        block = content[end + 4 : end + 4 + int(fields["content-length"])]
        header, payload = _http(block)
        refers = fields.get("warc-refers-to")
        yield {
            "record_id": fields["warc-record-id"].strip("<>"),
            "record_type": fields["warc-type"],
            "refers_to": refers.strip("<>") if refers else None,
            "url": fields.get("warc-target-uri"),
            "captured_at": fields.get("warc-date"),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
            "payload_bytes": int(fields.get("warc-payload-length", len(payload))),
            "http_header": header,
            "payload": None if refers else payload,
        }
        at = end + 4 + len(block)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Every record in a folder of WARC files; revisits have no payload of their own."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield from _in_batches(warc_records(_opened(content.as_py())), _arrow(_RECORD))

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(records, _RECORD)
