"""Derived archive records: links to their source, digests, round trip."""

import gzip
import zlib

from moodlens.llm import warc

# A made-up page with hidden parts, entities and a relative link.
PAGE = (
    "<!DOCTYPE html><html lang='en'><head><title>A &amp; B</title><style>p{}</style><script>var t='</p>';</script></head>"
    "<body><!-- ad --><p>One <b>bold</b> word<br>next 1 < 2</p><ul><li><a href=\"/x?a=1&amp;b=2\">link</a></li></ul></body></html>"
)
RESPONSE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + PAGE.encode()


def test_text_and_metadata_of_a_page():
    assert warc.plain_text(PAGE) == "A & B\nOne bold word\nnext 1 < 2\nlink"
    (meta, facts), (conversion, text) = warc.derive("<urn:uuid:1>", "http://a.example/b/", "2024-01-01T00:00:00Z", RESPONSE)
    assert b"title: A & B\r\n" in facts and b"outlink: http://a.example/x?a=1&b=2\r\n" in facts
    assert b"language: en\r\n" in facts and b"http-status: HTTP/1.1 200 OK\r\n" in facts
    assert text.decode() == warc.plain_text(PAGE)
    for headers, content in ((meta, facts), (conversion, text)):
        assert headers["WARC-Refers-To"] == "<urn:uuid:1>"
        assert headers["WARC-Block-Digest"] == warc.digest(content)
        assert headers["WARC-Source-Payload-Digest"] == warc.digest(PAGE.encode())


def test_table_round_trip_with_odd_rows(spark):
    rows = [
        ("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", RESPONSE, "x"),
        ("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", RESPONSE, "x"),
        ("<urn:uuid:2>", None, None, None, None),
        (None, "http://[bad", None, b"no headers \xff<a href='http://[worse'>", None),
        ("<urn:uuid:3>", "http://b.example/", None, b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=nope\r\n\r\n<p>" + b"x " * 200_000, None),
    ]
    df = spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary, content string")
    got = warc.derivatives(df).collect()
    assert len(got) == 2 * len(rows)
    archive = b"".join(bytes(r.record) for r in got)
    for r, (headers, content) in zip(got, warc.parse(archive), strict=True):
        assert headers["WARC-Type"] == r.record_type and headers["WARC-Record-ID"] == r.record_id
        assert content.decode() == r.content and len(content) == r.length
        assert headers["WARC-Refers-To"] == r.refers_to and warc.digest(content) == r.block_digest
    assert len({r.record_id for r in got}) == 2 * (len(rows) - 1)
    assert warc.derivatives(df.where("false")).count() == 0


def test_encoded_bodies_and_all_headers(spark):
    # Made-up responses: the same page chunked, compressed in three ways, cut off, and in an unknown coding.
    page = PAGE.encode()
    chunked = lambda data: b"".join(b"%x;n=1\r\n%s\r\n" % (len(p), p) for p in (data[:50], data[50:])) + b"0\r\n\r\n"
    bare = zlib.compressobj(wbits=-15)
    bodies = [
        ("Transfer-Encoding: chunked", chunked(page)), ("Content-Encoding: gzip", gzip.compress(page)), ("Content-Encoding: deflate", zlib.compress(page)),
        ("Content-Encoding: deflate", bare.compress(page) + bare.flush()), ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", chunked(gzip.compress(page))),
        ("Content-Encoding: unheard-of", b"\x01\x02"), ("Content-Encoding: gzip", gzip.compress(page)[:-12]),
    ]
    own = {"WARC-Payload-Digest": "sha1:GIVEN", "WARC-IP-Address": "192.0.2.1", "Empty": None}
    rows = [(f"r{i}", f"HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\n{head}\r\n\r\n".encode() + body, own if i else None) for i, (head, body) in enumerate(bodies)]
    df = spark.createDataFrame(rows, "record_id string, block binary, warc_headers map<string,string>").selectExpr("*", "null as target_uri", "null as date")
    got = {(r.refers_to, r.record_type): r for r in warc.derivatives(df).collect()}
    for i in range(5):
        assert got[f"r{i}", "conversion"].content == warc.plain_text(PAGE)
    assert got["r5", "conversion"].content == "" and got["r6", "conversion"].content.startswith("A & B\nOne bold")
    facts = got["r1", "metadata"].content
    assert "http-set-cookie: a=1\r\nhttp-set-cookie: b=2\r\n" in facts and "source-warc-ip-address: 192.0.2.1\r\n" in facts
    assert got["r1", "metadata"].source_digest == "sha1:GIVEN" and got["r0", "metadata"].source_digest == warc.digest(bodies[0][1])
