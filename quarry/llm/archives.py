"""Web archives in the old ARC format, turned into WARC files.

An ARC file begins with a record that names its version. Each version has its
own header line, which ends with the number of bytes that follow it. From what
such a line says, and from the content, a WARC record gets its identifier,
time, type and digests. They depend on nothing else, so a task that runs again
writes the same records.

Of records with the same payload one is kept whole; the others become revisits,
which refer to it. WARC records end with two line breaks. Spark's text files can
end their lines in the same way, so they hold WARC records byte by byte.
"""

from __future__ import annotations

import hashlib
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import stored

#: Payloads of fewer bytes are never left out.
LEAST_REPEATED = 100
#: Bytes of the records of one WARC file, about.
FILE_BYTES = 1 << 28
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Header lines by version. Both have URL, IP address, date and type, and end with the length; version 2
#: has result code, checksum, location, offset and file name before it. URLs and types may hold spaces.
ARC_LINES = {
    1: re.compile(rb"(.*) (\S*) (\d{4,14}) (.*) (\d+)"),
    2: re.compile(rb"(.*) (\S*) (\d{4,14}) (.*) \S+ \S+ \S+ \d+ \S+ (\d+)"),
}
_FIRST_RECORD = b"filedesc://"

_FIELDS = [
    ("archive", pa.string()),
    ("nth", pa.int64()),
    ("version", pa.int32()),
    ("url", pa.binary()),
    ("ip", pa.string()),
    ("date", pa.string()),
    ("content_type", pa.binary()),
    ("http_header", pa.binary()),
    ("payload_bytes", pa.int64()),
    ("payload_sha256", pa.string()),
    ("truncated", pa.bool_()),
    ("payload", pa.binary()),
]
_ARC_SCHEMA = (
    "archive string, nth long, version int, url binary, ip string, date string, content_type binary,"
    " http_header binary, payload_bytes long, payload_sha256 string, truncated boolean, payload binary"
)
_WARC_FIELDS = [
    ("record_id", pa.string()),
    ("record_type", pa.string()),
    ("target_uri", pa.string()),
    ("date", pa.string()),
    ("refers_to", pa.string()),
    ("http_header", pa.binary()),
    ("payload_bytes", pa.int64()),
    ("payload_sha256", pa.string()),
    ("payload", pa.binary()),
]
_WARC_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, http_header binary,"
    " payload_bytes long, payload_sha256 string, payload binary"
)
_AT_ONCE = 1 << 16
_BATCH_BYTES = 1 << 22


def _pieces(data: bytes) -> Iterator[bytes]:
    """The bytes of a file; if it is compressed, those of all its gzip members up to the first damage."""
    if data[:2] != b"\x1f\x8b":
        yield data
        return
    at, view = 0, memoryview(data)
    while bytes(view[at : at + 2]) == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        while not member.eof and at < len(data):
            part = view[at : at + _AT_ONCE]
            try:
                piece = member.decompress(part)
            except zlib.error:
                return
            at += len(part) - len(member.unused_data)
            yield piece


class _Joined(io.RawIOBase):
    """Pieces of bytes, read as one file."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.rest = pieces, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, out: memoryview) -> int:
        while not len(self.rest):
            piece = next(self.pieces, None)
            if piece is None:
                return 0
            self.rest = memoryview(piece)
        size = min(len(out), len(self.rest))
        out[:size], self.rest = self.rest[:size], self.rest[size:]
        return size


def opened(data: bytes) -> io.BufferedReader:
    """A file of plain or gzip-compressed records."""
    return io.BufferedReader(_Joined(_pieces(data)), _AT_ONCE)


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """The header of an HTTP response with the empty line after it, and the payload; other content has no header."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    end = re.search(rb"\r?\n\r?\n", content)
    return (content[: end.end()], content[end.end() :]) if end else (content, b"")


def arc_records(data: bytes) -> Iterator[dict]:
    """All records of an ARC file, the one that describes the file included.

    Lines that are no header of the file's version are passed over up to the
    next one. A record whose declared length exceeds the file is truncated.
    """
    file, version, nth = opened(data), 1, 0
    while line := file.readline():
        line = line.rstrip(b"\r\n")
        if line.startswith(_FIRST_RECORD):
            size = int(re.search(rb"(\d*)$", line)[1] or 0)
            content = file.read(size)
            declared = int((re.match(rb"\s*(\d+)", content) or [0, 1])[1])
            version = declared if declared in ARC_LINES else 1
            url, *rest = line.split(b" ")
            date = next((x for x in rest if re.fullmatch(rb"\d{8,14}", x)), b"")
            ip, kind = rest[0] if rest else b"", b""
        elif found := ARC_LINES[version].fullmatch(line):
            url, ip, date, kind, length = found.groups()
            size = int(length)
            content = file.read(size)
        else:
            continue
        header, payload = split_http(content)
        yield {
            "nth": nth,
            "version": version,
            "url": url,
            "ip": ip.decode("ascii", "replace"),
            "date": date.decode(),
            "content_type": kind,
            "http_header": header,
            "payload_bytes": len(payload),
            "payload_sha256": hashlib.sha256(payload).hexdigest(),
            "truncated": len(content) < size,
            "payload": payload,
        }
        nth += 1


def warc_records(data: bytes) -> Iterator[dict]:
    """All records of a WARC file. Digest and size of a revisit's payload are those that it states."""
    file = opened(data)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields: dict[str, str] = {}
        while (line := file.readline().strip(b"\r\n")) and b":" in line:
            name, _, value = line.partition(b":")
            fields[name.decode("ascii", "replace").lower()] = value.strip().decode("utf-8", "replace")
        header, payload = split_http(file.read(int(fields.get("content-length", 0))))
        revisit = fields.get("warc-type") == "revisit"
        stated = fields.get("warc-payload-digest", "").rpartition(":")[2]
        yield {
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "refers_to": fields.get("warc-refers-to"),
            "http_header": header,
            "payload_bytes": int(fields.get("warc-payload-length", 0)) if revisit else len(payload),
            "payload_sha256": stated if revisit else hashlib.sha256(payload).hexdigest(),
            "payload": payload,
        }


def _records(read, fields: list, payloads: bool):
    """Rows of all records of a batch of files (path, content), without payloads if they aren't asked for."""
    schema = pa.schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                rows, size, name = [], 0, path.as_py().rpartition("/")[2]
                for row in read(content.as_py()):
                    size += len(row["payload"]) + len(row["http_header"])
                    rows.append(row | {"archive": name} | ({} if payloads else {"payload": None}))
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return run


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of all ARC files below a folder, plain or compressed, of either version."""
    return _files(spark, path).mapInArrow(_records(arc_records, _FIELDS, payloads), _ARC_SCHEMA)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of all WARC files below a folder, plain or compressed.

    ``payload_bytes`` and ``payload_sha256`` are taken from the payload that was
    read; a revisit states those of the payload it refers to.
    """
    return _files(spark, path).mapInArrow(_records(warc_records, _WARC_FIELDS, payloads), _WARC_SCHEMA)


def record_id() -> Column:
    """An identifier in the form of a UUID, made of what tells an ARC record from all others."""
    own = F.md5(F.concat_ws("|", "archive", F.col("nth").cast("string"), F.hex("url"), "date", "payload_sha256"))
    uuid = F.regexp_replace(own, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-8$3-8$4-$5")
    return F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))


def warc_date() -> Column:
    """The date of an ARC record; what it leaves out counts as the earliest, and a date that doesn't exist as 1970."""
    full = F.concat("date", F.substring(F.lit("00000101000000"), F.length("date") + 1, F.lit(14)))
    time = F.try_to_timestamp(full, F.lit("yyyyMMddHHmmss"))
    shown = F.regexp_replace(full, "^(.{4})(..)(..)(..)(..)(..)$", "$1-$2-$3T$4:$5:$6Z")
    return F.when(time.isNotNull(), shown).otherwise("1970-01-01T00:00:00Z")


def revisits(records: DataFrame, first: Column) -> DataFrame:
    """(archive, nth, refers_to, refers_uri, refers_date) of records whose payload another one holds already.

    Of equal payloads the record with the smallest ``first`` stays whole.
    """
    own = records.where((F.col("payload_bytes") >= LEAST_REPEATED) & ~F.startswith("url", F.lit(_FIRST_RECORD)))
    own = own.select("payload_sha256", first.alias("first"), "archive", "nth", record_id().alias("id"), "url", warc_date().alias("time"))
    kept = own.groupBy("payload_sha256").agg(
        F.min(F.struct("first", "archive", "nth", "id", "url", "time")).alias("kept"), F.count(F.lit(1)).alias("copies")
    )
    both = own.join(kept.where("copies > 1"), "payload_sha256").where("id != kept.id")
    return both.select(
        "archive", "nth", F.col("kept.id").alias("refers_to"), F.col("kept.url").alias("refers_uri"), F.col("kept.time").alias("refers_date")
    )


def _field(name: str, value: Column) -> Column:
    """A line of a record's header, or null (which is left out) if there is no value."""
    return F.concat(F.lit(f"{name}: ").cast("binary"), value.cast("binary"), F.lit("\r\n").cast("binary"))


def warc_text(records: DataFrame) -> DataFrame:
    """The WARC record of each ARC record (with the columns of ``revisits``, null if it stays whole), without its end."""
    about = F.startswith("url", F.lit(_FIRST_RECORD))
    again = F.col("refers_to").isNotNull()
    http = F.length("http_header") > 0
    kind = F.when(about, "warcinfo").when(again, "revisit").when(http, "response").otherwise("resource")
    origin = F.concat(F.lit("format: WARC File Format 1.1\r\nsource: ARC version "), F.col("version").cast("string"), F.lit("\r\n"))
    block = F.when(about, origin.cast("binary")).when(again, F.col("http_header")).otherwise(F.concat("http_header", "payload"))
    unknown = F.lit("application/octet-stream").cast("binary")
    content_type = (
        F.when(about, F.lit("application/warc-fields").cast("binary"))
        .when(http, F.lit("application/http; msgtype=response").cast("binary"))
        .otherwise(F.when(F.length("content_type") > 0, F.col("content_type")).otherwise(unknown))
    )
    whole = records.withColumn("block", block)
    page = F.when(~about, F.lit(""))
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id(),
        "WARC-Date": warc_date(),
        "WARC-Target-URI": F.when(~about, F.col("url")),
        "WARC-IP-Address": F.when(~about & F.col("ip").rlike(r"^[0-9a-fA-F:]*[.:][0-9a-fA-F:.]*$") & (F.col("ip") != "0.0.0.0"), F.col("ip")),
        "WARC-Payload-Digest": F.concat(page, F.lit("sha256:"), "payload_sha256"),
        "WARC-Payload-Length": F.when(again, F.col("payload_bytes").cast("string")),
        "WARC-Profile": F.when(again, F.lit(REVISIT_PROFILE)),
        "WARC-Refers-To": F.col("refers_to"),
        "WARC-Refers-To-Target-URI": F.col("refers_uri"),
        "WARC-Refers-To-Date": F.col("refers_date"),
        "WARC-Truncated": F.when(F.col("truncated"), F.lit("unspecified")),
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2("block", 256)),
        "Content-Type": content_type,
        "Content-Length": F.length("block").cast("string"),
    }
    none = F.lit("").cast("binary")
    lines = [F.coalesce(_field(name, value), none) for name, value in fields.items()]
    text = F.concat(F.lit("WARC/1.1\r\n").cast("binary"), *lines, F.lit("\r\n").cast("binary"), F.col("block"))
    return whole.select(text.cast("string").alias("value"))


def convert_archives(spark: SparkSession, source: str, target: str, first: Column | None = None) -> None:
    """Writes all records of the ARC files below ``source`` as compressed WARC files into the new folder ``target``.

    Records with an HTTP header become responses, others resources, and the
    description of each ARC file a warcinfo record. Of records that share a
    payload of at least 100 bytes, the one with the smallest ``first`` (an
    expression over the columns of :func:`read_arc` but for the payload, by
    default the date) stays whole; the others become revisits. Ties are decided
    by the file's name and the place there. File names must differ from each
    other. Empty files, and folders without any, give no records. An ARC file
    is read by one task, so its size is bounded by a task's memory.
    """
    known = stored(read_arc(spark, source, payloads=False).drop("payload"), "arc-records")
    again = stored(revisits(known, F.col("date") if first is None else first), "revisits")
    total = known.agg(F.count(F.lit(1)).alias("n"), F.sum("payload_bytes").alias("bytes")).first()
    records = read_arc(spark, source).join(again, ["archive", "nth"], "left")
    per_file = max(1, FILE_BYTES * total.n // max(1, total.bytes or 0))
    (
        warc_text(records)
        .write.option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .option("zlib.compress.level", "BEST_SPEED")  # a third of the time for an eighth more bytes
        .option("maxRecordsPerFile", min(per_file, (1 << 31) - 1))
        .text(target)
    )
