"""URL verdicts and archive conversion on rows made up for the test."""

from __future__ import annotations

import os

import pytest

from indicator_lake.llm.arc_to_warc import convert_archives, parse_arc, read_warc, sha1_base32
from indicator_lake.llm.url_filter import Rule, judge_urls


def test_blocks_reach_aliases(spark):
    pages = [
        (1, "http://a.org/x#top", '<link rel="canonical" href="/y">'),
        (2, "http://b.net/bad/1", "<LINK href=http://A.org/y rel=canonical>"),
        (3, None, None),
        (4, "http://c.org/", '<meta http-equiv="refresh" content="0; url=http://ok.com/">'),
        (5, "no url", ""),
        (6, "http://sub.B.net/bad/good/", None),
    ]
    rules = (Rule("block", "b.net", "/bad/"), Rule("allow", "b.net", "/bad/good/"), Rule("allow", "com", "/"))
    rows = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in rows} == {
        1: (None, "block"),
        2: ("b.net/bad/", "block"),
        3: (None, "allow"),
        4: (None, "allow"),
        5: (None, "allow"),
        6: ("b.net/bad/good/", "allow"),
    }


def arc(version: str, fields: str, records: list[tuple[str, bytes]]) -> bytes:
    block = f"{version} 0 Test\n{fields}\n".encode()
    data = b"filedesc://t.arc 0.0.0.0 20010203 text/plain %d\n" % len(block) + block
    return data + b"".join(b"\n" + f"{head} {len(body)}\n".encode() + body for head, body in records) + b"\n"


def test_archives_are_converted(spark, tmp_path):
    body = "<p>é\n\r\n\r\nWARC/1.0</p>".encode() + b"\xff"
    http = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"
    (tmp_path / "arc").mkdir()
    one = arc("1", "URL IP-address Archive-date Content-type Archive-length", [("http://a/ b 1.2.3.4 20010203040506 text/html", http + body), ("dns:a 1.2.3.4 20010203 text/dns", b"")])
    two = arc("2", "", [("http://c/ 1.2.3.4 20020203040506 text/html 200 - - 0 t.arc", http + body)])
    (tmp_path / "arc" / "1.arc").write_bytes(one)
    (tmp_path / "arc" / "2.arc").write_bytes(two)
    convert_archives(spark, str(tmp_path / "arc"), os.path.join(tmp_path, "warc"))
    got = {r.url: r for r in read_warc(spark, os.path.join(tmp_path, "warc")).collect()}
    assert {u: r.record_type for u, r in got.items()} == {"http://a/ b": "response", "dns:a": "resource", "http://c/": "revisit"}
    assert got["http://a/ b"].payload == body and got["http://a/ b"].date == "2001-02-03T04:05:06Z"
    assert got["http://c/"].refers_to == got["http://a/ b"].record_id
    assert got["http://c/"].payload_digest == sha1_base32(body)


def test_a_wrong_header_is_an_error():
    with pytest.raises(ValueError, match="no record header"):
        list(parse_arc("t", arc("1", "", [("http://a/", b"x")])))
