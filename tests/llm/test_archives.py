"""ARC files of both versions converted and read back. All records here are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from quarry.llm import archives as A

BODY = b"<p>" + b"many words " * 20
ODD = b"\xff\xfe raw\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" + b"x" * 300


def http(payload: bytes) -> bytes:
    return b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n" + payload


def arc(version: int, records: list[tuple[bytes, bytes, bytes, bytes]]) -> list[bytes]:
    """The parts of an ARC file, from (URL, date, type, content)."""
    more = {1: b"", 2: b"200 - - 0 x.arc "}[version]
    about = b"%d 0 test\nURL ...\n" % version
    parts = [b"filedesc://x.arc 0.0.0.0 20010101000000 text/plain %s%d\n%s" % (more, len(about), about)]
    for url, date, kind, content in records:
        parts.append(b"\n%s 10.1.2.3 %s %s %s%d\n%s" % (url, date, kind, more, len(content), content))
    return parts


@pytest.fixture
def folder(tmp_path):
    source = tmp_path / "arc"
    source.mkdir()
    first = [
        (b"http://a.example/", b"20010203040506", b"text/html", http(BODY)),
        (b"http://a.example/with space", b"200102030405", b"text/html; charset=x", http(ODD)),
        (b"dns:a.example", b"20010203040507", b"text/dns", b"a.example. 10.1.2.3"),
        (b"http://short.example/1", b"20010203040508", b"text/html", http(b"short")),
        (b"http://empty.example/", b"20019999040508", b"no-type", b""),
    ]
    second = [
        (b"http://b.example/", b"20000203040506", b"text/html", http(BODY)),
        (b"http://short.example/2", b"20010203040508", b"text/html", http(b"short")),
        (b"http://b.example/copy", b"20020203040506", b"text/html", http(BODY)),
    ]
    (source / "one.arc").write_bytes(b"".join(arc(1, first)) + b"\nno header line\nhttp://cut.example/ 10.1.2.3 2001 text/plain 99\ncut off")
    (source / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, arc(2, second))))
    (source / "none.arc").write_bytes(b"")
    (source / "damaged.arc.gz").write_bytes(gzip.compress(arc(1, [])[0])[:-12] + b"damage")
    return tmp_path


def test_records_survive_the_conversion(spark, folder):
    A.convert_archives(spark, str(folder / "arc"), str(folder / "warc"))
    rows = A.read_warc(spark, str(folder / "warc")).collect()
    pages = {r.target_uri: r for r in rows if r.record_type != "warcinfo"}
    assert len({r.record_id for r in rows}) == len(rows) == 12 and len(pages) == 9
    kinds = {uri: r.record_type for uri, r in pages.items()}
    assert kinds == {
        "http://a.example/": "revisit",
        "http://a.example/with space": "response",
        "dns:a.example": "resource",
        "http://short.example/1": "response",
        "http://empty.example/": "resource",
        "http://b.example/": "response",
        "http://short.example/2": "response",
        "http://b.example/copy": "revisit",
        "http://cut.example/": "resource",
    }
    first = pages["http://b.example/"]
    for uri in ("http://a.example/", "http://b.example/copy"):
        r = pages[uri]
        assert (r.refers_to, bytes(r.payload), bytes(r.http_header)) == (first.record_id, b"", http(b""))
        assert (r.payload_bytes, r.payload_sha256) == (len(BODY), hashlib.sha256(BODY).hexdigest())
    assert bytes(pages["http://a.example/with space"].payload) == ODD
    assert bytes(pages["http://cut.example/"].payload) == b"cut off"
    assert pages["http://a.example/"].date == "2001-02-03T04:05:06Z"
    assert pages["http://a.example/with space"].date == "2001-02-03T04:05:00Z"
    assert pages["http://empty.example/"].date == "1970-01-01T00:00:00Z"
    assert pages["http://cut.example/"].date == "2001-01-01T00:00:00Z"


def test_same_records_in_each_run(spark, folder):
    ids = []
    for name in ("w1", "w2"):
        A.convert_archives(spark, str(folder / "arc"), str(folder / name), first=-F.col("nth"))
        rows = A.read_warc(spark, str(folder / name), payloads=False).collect()
        ids.append(sorted((r.record_id, r.record_type) for r in rows))
        assert {r.target_uri for r in rows if r.record_type == "revisit"} == {"http://a.example/", "http://b.example/"}
    assert ids[0] == ids[1]


def test_block_digests_cover_the_blocks(spark, folder):
    A.convert_archives(spark, str(folder / "arc"), str(folder / "warc"))
    text = b"".join(gzip.decompress(p.read_bytes()) for p in sorted((folder / "warc").glob("part-*")))
    seen = 0
    while text:
        head, _, rest = text.partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        size = int(fields[b"Content-Length"])
        assert fields[b"WARC-Block-Digest"] == b"sha256:" + hashlib.sha256(rest[:size]).hexdigest().encode()
        assert rest[size : size + 4] == b"\r\n\r\n"
        text, seen = rest[size + 4 :], seen + 1
    assert seen == 12
