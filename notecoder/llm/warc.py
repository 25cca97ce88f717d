"""Text and metadata records derived from archived web responses.

Every response gives a ``metadata`` record, with what its headers and page say, and a
``conversion`` record with its plain text. Both refer to the response by id, keep its
address, date and headers, and carry digests of their own.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD = ("record_id string, record_type string, refers_to string, concurrent_to string, target_uri string, "
          "date string, content_type string, source_headers map<string,string>, source_digest string, "
          "block_digest string, content_length long, content string")

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|td|th|table|section|article|header|footer|nav|title|"
                    r"blockquote|pre|hr|option|dd|dt)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
_TITLE = re.compile(r"<title\b[^>]*>", re.I)
_TITLE_END = re.compile("</title", re.I)
_LINK = re.compile(r"<a\b[^>]*>", re.I)
_HREF = re.compile(r"\shref\s*+=\s*+", re.I)
_VALUE = re.compile(r""""([^"]*+)"|'([^']*+)'|([^\s>"']++)""")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)


def _whole_tags(page: str) -> tuple[str, str]:
    """``page`` without scripts and the like, cut after the last tag that ends.

    Each pattern for tags finds its end in the first part, so none reads the page twice.
    """
    page = _HIDDEN.sub(" ", page)
    end = page.rfind(">") + 1
    return page[:end], page[end:]


def page_title(page: str) -> str | None:
    """The text of the first title, or none."""
    tags, rest = _whole_tags(page)
    start = _TITLE.search(tags)
    end = _TITLE_END.search(tags + rest, start.end()) if start else None
    return page_text((tags + rest)[start.end():end.start()]) if end else None


def page_links(page: str) -> list[str]:
    """The addresses that the links of a page name, in order."""
    page, found = _whole_tags(page)[0], []
    for tag in _LINK.finditer(page):
        name = _HREF.search(page, tag.start(), tag.end())
        value = _VALUE.match(page, name.end()) if name else None
        if value:
            found.append(html.unescape(value[value.lastindex]).strip())
    return found


def page_text(page: str) -> str:
    """What a reader sees of an HTML page, a block element a line."""
    tags, rest = _whole_tags(page)
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", tags)) + rest)
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def digest(content: bytes) -> str:
    """A digest as archives write it: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_response(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, headers by lower-case name, and payload of an HTTP response.

    Headers that come several times are joined by a comma. A block without a status
    line is all payload.
    """
    if not block.startswith(b"HTTP/"):
        return "", {}, block
    head, _, payload = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.strip().lower(), value.strip()
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return status, headers, payload


def decoded(payload: bytes, content_type: str) -> str:
    """The payload in the character set that its header, or else the page, names.

    A page names it in its first 2,048 bytes, if at all: pages must say so in the first 1,024.
    """
    named = _CHARSET.search(content_type.encode("latin-1", "replace")) or _CHARSET.search(payload[:2048])
    try:
        return payload.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def derivatives(response: dict) -> list[dict]:
    """The metadata and conversion records of one response."""
    status, headers, payload = split_response(response["block"] or b"")
    source = response["record_id"]
    page = decoded(payload, headers.get("content-type", ""))
    about = {"status": status, "headers": headers, "payload_length": len(payload),
             "title": page_title(page), "links": page_links(page)}
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {response["target_uri"]} {kind}')}>"
           for kind in ("metadata", "conversion")}
    records = []
    for kind, content_type, content in (
            ("metadata", "application/json", json.dumps(about, ensure_ascii=False)),
            ("conversion", "text/plain; charset=utf-8", page_text(page))):
        block = content.encode("utf-8", "replace")
        records.append({
            "record_id": ids[kind], "record_type": kind, "refers_to": source,
            "concurrent_to": ids["metadata" if kind == "conversion" else "conversion"],
            "target_uri": response["target_uri"], "date": response["date"], "content_type": content_type,
            "source_headers": headers, "source_digest": response["payload_digest"] or digest(payload),
            "block_digest": digest(block), "content_length": len(block), "content": block.decode("utf-8")})
    return records


def derive_records(responses: DataFrame) -> DataFrame:
    """Derive two records from each response.

    ``responses`` has ``record_id, target_uri, date, payload_digest`` (strings) and
    ``block``, the HTTP response as bytes. Where the source has no payload digest, it is
    computed. Null blocks count as empty and give records without text. Ids of new
    records follow from the source's id and address, so a rerun gives the same ones,
    and repeated rows give repeated records. Other columns are passed on unchanged in
    ``source``, so their names never clash.
    """
    needed = ["record_id", "target_uri", "date", "payload_digest", "block"]
    rest = [c for c in responses.columns if c not in needed]

    @F.pandas_udf(f"array<struct<{RECORD.replace(' string', ': string').replace(' long', ': long').replace(' map', ': map')}>>")
    def derive(record_id: pd.Series, uri: pd.Series, date: pd.Series, payload_digest: pd.Series,
               block: pd.Series) -> pd.Series:
        return pd.Series([derivatives(dict(zip(needed, row)))
                          for row in zip(record_id, uri, date, payload_digest, block)])

    source = [F.struct(*rest).alias("source")] if rest else []
    return responses.select(*source, F.explode(derive(*needed)).alias("record")).select(
        *["source"] * bool(rest), "record.*")


def archive_text(records: DataFrame) -> DataFrame:
    """Each record as archive text, in one column ``value``.

    Written with Spark's text writer and the option ``lineSep`` set to two line ends
    (``\\r\\n\\r\\n``), the files are archives of WARC version 1.1.
    """
    def header(name: str, column: str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.regexp_replace(column, r"[\r\n]+", " "), F.lit("\r\n"))

    fields = [("WARC-Type", "record_type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"),
              ("WARC-Concurrent-To", "concurrent_to"), ("WARC-Target-URI", "target_uri"), ("WARC-Date", "date"),
              ("WARC-Block-Digest", "block_digest"), ("WARC-Source-Payload-Digest", "source_digest"),
              ("Content-Type", "content_type")]
    lines = [F.coalesce(header(*field), F.lit("")) for field in fields]
    length = F.concat(F.lit("Content-Length: "), F.col("content_length").cast("string"), F.lit("\r\n\r\n"))
    return records.select(F.concat(F.lit("WARC/1.1\r\n"), *lines, length, "content").alias("value"))
