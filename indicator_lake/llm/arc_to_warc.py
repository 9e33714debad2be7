"""Converting legacy ARC archives to WARC.

ARC files hold a version block that names the fields of all later record headers, then records
of a declared length. Each becomes a WARC record with a derived identifier, timestamp, type and
digests. Captures with equal payloads are stored once; the others become revisit records.

An archive is read by one task, so keep archives within an executor's memory; archives are made
of one to a few hundred megabytes for this reason. Records are written through Spark's text
writer, whose line separator is the end of a WARC record, and both formats may be gzipped.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_lake.llm.storage import stored

ARC_FIELDS = {
    "1": "URL IP-address Archive-date Content-type Archive-length",
    "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
RECORD_END = "\r\n\r\n"
_HEAD_END = b"\r\n\r\n"
MAX_BROADCAST_REVISITS = 200_000
_BATCH_BYTES = 8 << 20

_ARC_SCHEMA = """record_id string, url string, ip string, date string, content_type string, truncated boolean,
    head binary, payload binary, payload_digest string, block_digest string"""
_WARC_SCHEMA = """record_id string, record_type string, url string, date string, refers_to string,
    payload_digest string, head string, payload binary"""


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header and body of a block; anything else is body alone."""
    end = block.find(_HEAD_END) if block.startswith(b"HTTP/") else -1
    return (block[: end + 4], block[end + 4 :]) if end >= 0 else (b"", block)


def _line(data: bytes, at: int) -> tuple[str, int]:
    end = data.find(b"\n", at)
    end = len(data) if end < 0 else end
    return data[at:end].decode("utf-8", "replace").rstrip("\r"), end + 1


def parse_arc(name: str, data: bytes) -> Iterator[tuple]:
    """The records of an archive, without its version block.

    The version block may name the header fields; else its version number tells them. Only the
    URL may contain blanks. A record that ends before its declared length is marked truncated,
    and a header that doesn't fit the version raises ValueError.
    """
    fields, at = None, 0
    while at < len(data):
        if data[at : at + 1] in b"\r\n":
            at += 1
            continue
        offset = at
        line, at = _line(data, at)
        values = line.rsplit(" ", len(fields) - 1) if fields else line.split(" ")
        if not values[-1].isdigit() or fields and len(values) != len(fields):
            raise ValueError(f"{name}: no record header at byte {offset}")
        length = int(values[-1])
        block, at = data[at : at + length], at + length
        if fields is None:
            version, after = _line(block, 0)
            named = _line(block, after)[0]
            fields = (named or ARC_FIELDS[version.split(" ")[0]]).split(" ")
            continue
        record = dict(zip(fields, values))
        head, payload = _split_http(block)
        key = f"{name}#{offset} {record['URL']} {record['Archive-date']}"
        yield (
            f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, key)}>",
            record["URL"],
            record["IP-address"],
            warc_date(record["Archive-date"]),
            record["Content-type"],
            len(block) < length,
            head,
            payload,
            sha1_base32(payload),
            sha1_base32(block),
        )


def warc_date(digits: str) -> str:
    """``YYYYMMDDhhmmss``, or a leading part of it, as a WARC timestamp."""
    full = digits + "00000101000000"[len(digits) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def parse_warc(name: str, data: bytes) -> Iterator[tuple]:
    """The records of a WARC file; the digest of a full payload is taken anew and compared."""
    at = 0
    while at < len(data):
        end = data.index(_HEAD_END, at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        at = end + 4 + int(headers["content-length"])
        head, payload = _split_http(data[end + 4 : at])
        at += len(_HEAD_END)
        digest = headers["warc-payload-digest"].removeprefix("sha1:")
        if headers["warc-type"] != "revisit" and sha1_base32(payload) != digest:
            raise ValueError(f"{name}: the payload of {headers['warc-record-id']} doesn't match its digest")
        yield (
            headers["warc-record-id"],
            headers["warc-type"],
            headers["warc-target-uri"],
            headers["warc-date"],
            headers.get("warc-refers-to"),
            digest,
            head.decode("utf-8", "replace"),
            payload,
        )


def _read(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    names = [c.split()[0] for c in schema.split(",")]

    def records(batches):
        for batch in batches:
            for file in range(len(batch)):
                rows, size = [], 0
                name = batch["path"][file].as_py().rsplit("/", 1)[-1]
                data = batch["content"][file].as_py()
                for row in parse(name, gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    rows.append(row)
                    size += sum(len(v) for v in row if isinstance(v, bytes))
                    if size > _BATCH_BYTES:
                        yield _batch(rows, names)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, names)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(records, schema)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = [pa.array(c, pa.binary()) if n in ("head", "payload") and c and isinstance(c[0], bytes) else pa.array(c) for n, c in zip(names, zip(*rows))]
    columns = [c.cast(pa.string()) if c.type == pa.null() else c for c in columns]
    return pa.RecordBatch.from_arrays(columns, names)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the ARC files in a folder, as WARC records need them."""
    return _read(spark, path, parse_arc, _ARC_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in a folder. A revisit has an empty payload."""
    return _read(spark, path, parse_warc, _WARC_SCHEMA)


def http_header(head: Column, name: str) -> Column:
    """The value of a header of an HTTP head, or null."""
    value = F.regexp_extract(head.cast("string"), rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, order: Column | None = None) -> None:
    """Write the records of the ARC files in one folder as WARC files in another, new one.

    Of captures with equal payloads the first by ``order`` (a column of ``read_arc``; by default
    the capture date), then by record identifier, keeps its payload as a response. The others
    become revisits of it, with their HTTP header alone. Blocks without an HTTP header become
    resource records.
    """
    records = read_arc(spark, arc_path)
    order = F.col("date") if order is None else order
    first = F.struct(order.alias("place"), "record_id", "url", "date").alias("first")
    narrow = stored(records.select("record_id", "payload_digest", first), "captures")
    firsts = narrow.groupBy("payload_digest").agg(F.min("first").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = stored(
        narrow.select("record_id", "payload_digest")
        .join(firsts, "payload_digest")
        .where("record_id <> first.record_id")
        .select("record_id", F.col("first.record_id").alias("to_id"), F.col("first.url").alias("to_url"), F.col("first.date").alias("to_date")),
        "revisits",
    )
    if revisits.count() <= MAX_BROADCAST_REVISITS:
        revisits = F.broadcast(revisits)
    is_revisit, is_http = F.col("to_id").isNotNull(), F.length("head") > 0
    block = F.when(is_revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    kind = F.when(is_revisit, "revisit").when(is_http, "response").otherwise("resource")
    lines = [
        F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: "), "record_id"),
        F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(~is_revisit, F.concat(F.lit("WARC-Block-Digest: sha1:"), "block_digest")),
        F.when(F.col("truncated"), F.lit("WARC-Truncated: unspecified")),
        F.when(is_revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Refers-To: "), "to_id"),
        F.concat(F.lit("WARC-Refers-To-Target-URI: "), "to_url"),
        F.concat(F.lit("WARC-Refers-To-Date: "), "to_date"),
        F.concat(F.lit("Content-Type: "), F.when(is_http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    text = F.concat(F.encode(F.concat_ws("\r\n", *lines, F.lit("\r\n")), "UTF-8"), block)
    records.join(revisits, "record_id", "left").select(text.cast("string").alias("value")).write.options(**FAST_GZIP).text(
        warc_path, lineSep=RECORD_END
    )
