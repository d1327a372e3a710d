"""WARC derivative records: linked metadata and plain-text conversions of responses.

Every response record yields a ``metadata`` record about its page (title,
language, links, counts) and a ``conversion`` record with its plain text.  Both
name the response in ``WARC-Refers-To``, keep its target address and date, and
carry digests of their own content and of what they were made from.  Record ids
are derived from the response's id, so a repeated run writes the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.session import ship_package

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
BREAKS = re.compile(
    r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|li|main|nav|ol|option|p"
    r"|pre|section|table|td|th|title|tr|ul)\b[^>]*>",
    re.I,
)
TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)
LANG = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([\w-]+)", re.I)
LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CHUNK = re.compile(rb"([0-9a-fA-F]{1,15})[^\r\n]*\r\n")
CHARSET = re.compile(rb"charset\s*=\s*[\"']?\s*([\w-]+)", re.I)


def digest(data: bytes) -> str:
    """SHA-1 in the form WARC headers use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def plain_text(page: str) -> str:
    """Visible text of a page: one line per block, spaces collapsed, entities resolved."""
    page = BREAKS.sub("\n", HIDDEN.sub(" ", page))
    lines = (" ".join(line.split()) for line in html.unescape(TAG.sub("", page)).split("\n"))
    return "\n".join(line for line in lines if line)


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, all headers in order with lower-case names, and body of an HTTP response."""
    head, gap, body = block.partition(b"\r\n\r\n")
    if not gap:
        head, gap, body = block.partition(b"\n\n")
    status, *lines = head.decode("latin-1").splitlines() or [""]
    return status, [(k.strip().lower(), v.strip()) for k, _, v in (line.partition(":") for line in lines)], body


def joined_chunks(body: bytes) -> bytes:
    """A chunked body without its length lines; what follows a broken one stays as it is."""
    parts, at = [], 0
    while (line := CHUNK.match(body, at)) and (size := int(line[1], 16)):
        parts.append(body[line.end() : line.end() + size])
        at = line.end() + size + 2
    return b"".join(parts) + (b"" if line else body[at:])


def decoded(headers: Mapping[str, str], body: bytes) -> bytes | None:
    """The page itself: chunks joined and compression undone; None for a coding that is not known.

    Of a body that breaks off, what could be read is kept.
    """
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = joined_chunks(body)
    for coding in reversed(headers.get("content-encoding", "").lower().replace(" ", "").split(",")):
        if coding in ("gzip", "x-gzip", "deflate"):
            for form in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):  # with a header, or bare
                try:
                    body = zlib.decompressobj(form).decompress(body)
                    break
                except zlib.error:
                    continue
        elif coding not in ("", "identity"):
            return None
    return body


def page_text(headers: Mapping[str, str], body: bytes) -> str:
    """The body as text, by the charset its headers or first bytes name, else UTF-8."""
    named = CHARSET.search(headers.get("content-type", "").encode()) or CHARSET.search(body[:1024])
    try:
        return body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def record_id(source: str, kind: str) -> str:
    """A stable id for the ``kind`` derived from the record ``source``."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>"


def derive(
    source_id: str, target: str | None, date: str | None, block: bytes, source_headers: Mapping[str, str | None] | None = None
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of the metadata and the conversion record of one response.

    The metadata keep every HTTP header and the source record's own headers.
    """
    status, listed, body = split_response(block)
    headers, source_headers = dict(listed), {k: v for k, v in (source_headers or {}).items() if v}
    page = page_text(headers, decoded(headers, body) or b"")
    text = plain_text(page).encode("utf-8", "replace")
    title, lang = TITLE.search(page), LANG.search(page)
    links = [html.unescape(a or b or c).strip() for a, b, c in LINK.findall(HIDDEN.sub(" ", page))]
    fields = [
        ("http-status", status),
        *((f"http-{k}", v) for k, v in listed if k),
        *((f"source-{k.lower()}", v) for k, v in sorted(source_headers.items())),
        ("title", " ".join(html.unescape(TAG.sub("", title[1])).split()) if title else ""),
        ("language", lang[1] if lang else ""),
        ("text-bytes", str(len(text))),
        *(("outlink", _absolute(target, link)) for link in dict.fromkeys(links)),
    ]
    facts = "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in fields if v).encode("utf-8", "replace")
    for kind, media, content in (
        ("metadata", "application/warc-fields", facts),
        ("conversion", "text/plain; charset=utf-8", text),
    ):
        yield (
            {
                "WARC-Type": kind,
                "WARC-Record-ID": record_id(source_id, kind),
                "WARC-Refers-To": source_id,
                **({"WARC-Target-URI": target} if target else {}),
                **({"WARC-Date": date} if date else {}),
                "WARC-Block-Digest": digest(content),
                "WARC-Source-Payload-Digest": source_headers.get("WARC-Payload-Digest") or digest(body),
                "Content-Type": media,
                "Content-Length": str(len(content)),
            },
            content,
        )


def _absolute(base: str | None, link: str) -> str:
    try:
        return urljoin(base or "", link)
    except ValueError:  # a malformed address stays as written
        return link


def serialize(headers: Mapping[str, str], content: bytes) -> bytes:
    """One record as a gzip member; members in any order form a valid archive file."""
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return gzip.compress(head.encode() + b"\r\n" + content + b"\r\n\r\n", 1, mtime=0)


def parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of every record of an archive file."""
    data = gzip.decompress(archive)
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        size = int(headers["Content-Length"])
        yield headers, rest[:size]
        data = rest[size + 4 :]


def derivatives(responses: DataFrame) -> DataFrame:
    """Two derived records per response, with their headers, content and archive bytes.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` (text) and
    ``block``, the HTTP response as received, and may have ``warc_headers``, a map of
    the source record's own headers; other columns are ignored.  A null
    block counts as empty and still gives both records, a null address or date
    leaves its header out, and a row without a record id is named by a digest of
    its address and block.  Repeated rows give repeated records; an empty table
    none.  ``record`` is the gzip member to append to an archive file.
    """
    ship_package(responses.sparkSession)

    def rows(batch: pd.DataFrame) -> Iterable[tuple]:
        for source, target, date, block, own in batch.itertuples(index=False):
            block = bytes(block) if block is not None else b""
            source = source or f"<urn:sha1:{digest((target or '').encode() + b' ' + block)[5:]}>"
            for headers, content in derive(source, target, date, block, None if own is None else dict(own)):
                yield (
                    headers["WARC-Record-ID"], headers["WARC-Type"], source, target, date,
                    headers["WARC-Block-Digest"], headers["WARC-Source-Payload-Digest"], len(content),
                    content.decode(), serialize(headers, content),
                )

    names = ["record_id", "record_type", "refers_to", "target_uri", "date", "block_digest", "source_digest", "length", "content", "record"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(rows(batch.astype(object).where(batch.notna(), None)), columns=names)

    kinds = ", ".join(f"{n} {'long' if n == 'length' else 'binary' if n == 'record' else 'string'}" for n in names)
    own = F.col("warc_headers") if "warc_headers" in responses.columns else F.lit(None)
    return responses.select("record_id", "target_uri", "date", F.col("block").cast("binary"), own.cast("map<string,string>").alias("own")).mapInPandas(run, kinds)
