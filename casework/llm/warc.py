"""Derive metadata and plain-text records from WARC response records.

A web archive keeps each fetched page as a ``response`` record: WARC headers and
the HTTP message as it came.  For each one, a ``metadata`` record (the HTTP
status and headers, and what became of the body) and a ``conversion`` record
(the page's text) are made.  Both name the response in WARC-Refers-To and keep
its target and date.  Their ids follow from the response's id, so a task that
runs again makes the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.blocks import slices

DERIVED = (
    "record_type string, record_id string, refers_to string, target_uri string, date string, content_type string, "
    "source_digest string, block_digest string, headers map<string,string>, content string, problem string"
)
_NAMES = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # ids made from URLs
_SKIPPED = ("script", "style", "noscript", "template", "svg")
#: What a head can hold; anything else ends it, since its closing tag may be left out.
_IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "title", *_SKIPPED[:4]}
_BREAKS = {"p", "div", "br", "li", "tr", "h1", "h2", "h3", "h4", "h5", "h6", "table", "ul", "ol", "section", "article", "nav", "header", "footer", "pre", "blockquote"}
_TAG = re.compile(r"<(!--|/?[A-Za-z][A-Za-z0-9]*)")


def digest(block: bytes) -> str:
    """A WARC digest: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _headers(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name; continued lines are joined and repeated fields put in one."""
    found: dict[str, str] = {}
    for line in re.sub(rb"\r?\n[ \t]+", b" ", lines).splitlines():
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            name, value = name.strip().lower(), value.strip()
            found[name] = f"{found[name]}, {value}" if name in found else value
    return found


def _split(message: bytes) -> tuple[bytes, dict[str, str], bytes]:
    """First line, header fields and body of a WARC record or an HTTP message."""
    end = re.search(rb"\r?\n\r?\n", message)
    head, body = (message[: end.start()], message[end.end() :]) if end else (message, b"")
    first, _, rest = head.partition(b"\n")
    return first.strip(), _headers(rest), body


def _body(headers: dict[str, str], body: bytes) -> bytes:
    """The body without transfer and content encodings."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        parts, at = [], 0
        while (line := body.find(b"\n", at)) >= 0 and (size := int(body[at:line].split(b";")[0].strip() or b"0", 16)):
            parts.append(body[line + 1 : line + 1 + size])
            at = line + 1 + size
            at += 2 if body[at : at + 2] == b"\r\n" else 1
        body = b"".join(parts)
    for encoding in reversed(headers.get("content-encoding", "").lower().split(",")):
        if encoding.strip() in ("gzip", "x-gzip"):
            body = gzip.decompress(body)
        elif encoding.strip() == "deflate":
            body = zlib.decompress(body)
        elif encoding.strip() not in ("", "identity"):
            raise ValueError(f"unknown encoding {encoding.strip()}")
    return body


def _text(headers: dict[str, str], body: bytes) -> str | None:
    """The text of an HTTP body: of a page without its tags, of other text as it is, and None of anything else."""
    kind = headers.get("content-type", "text/html").partition(";")[0].strip().lower()
    page = kind in ("text/html", "application/xhtml+xml")
    if not page and not kind.startswith("text/"):
        return None
    body = _body(headers, body)
    declared = headers.get("content-type", "") + (str(body[:1024], "latin-1") if page else "")
    charset = re.search(r"charset=[\"']?([\w-]+)", declared, re.IGNORECASE)
    text = body.decode(charset[1] if charset else "utf-8", "replace")
    return page_text(text, "xhtml" in kind) if page else text


def page_text(page: str, xml: bool = False) -> str:
    """The text of an HTML page, a line for each block, without its head, scripts, styles and comments.

    Of a skipped element that is never closed, only the tag is left out.  In HTML only ``<svg/>`` can
    close itself, in XHTML (``xml``) every element can.
    """
    pieces, at, head = [], 0, False
    unclosed = set()
    while tag := _TAG.search(page, at):
        text, name = page[at : tag.start()], tag[1].lower()
        pieces.append(text)
        if name == "!--":
            end = page.find("-->", tag.end())
            at = end + 3 if end >= 0 else len(page)
            continue
        end = page.find(">", tag.end())
        at = end + 1 if end >= 0 else len(page)
        head = name == "head" or (head and not text.strip() and name.lstrip("/") in _IN_HEAD)
        closed = page[at - 2 : at] == "/>" and (xml or name == "svg")
        if (name in _SKIPPED or (head and name == "title")) and not closed and name not in unclosed:
            if close := re.compile(f"</{name}\\s*>", re.IGNORECASE).search(page, at):
                at = close.end()
            else:
                unclosed.add(name)  # nor are those that follow
        if name.lstrip("/") in _BREAKS:
            pieces.append("\n")
    pieces.append(page[at:])
    lines = (" ".join(line.split()) for line in html.unescape("".join(pieces)).split("\n"))
    return "\n".join(line for line in lines if line)


def _derive(record: bytes) -> Iterator[dict]:
    version, warc, block = _split(record)
    if not version.startswith(b"WARC/"):
        yield {"record_type": "metadata", "problem": "not a WARC record", "headers": []}
        return
    if warc.get("warc-type", "").lower() != "response":
        return
    if (length := warc.get("content-length", "")).isdecimal():
        block = block[: int(length)]  # two line ends follow it
    source = warc.get("warc-record-id")
    status, headers, body = _split(block)
    text = problem = None
    try:
        text = _text(headers, body)
    except (ValueError, LookupError, EOFError, OSError, zlib.error) as error:
        problem = f"unreadable body: {error}"
    common = {
        "refers_to": source,
        "target_uri": warc.get("warc-target-uri"),
        "date": warc.get("warc-date"),
        "source_digest": warc.get("warc-payload-digest") or warc.get("warc-block-digest") or digest(block),
        "headers": list(headers.items()),
        "problem": problem,
    }
    fields = "".join(f"{name}: {value}\r\n" for name, value in [("http-status", status.decode("latin-1")), *headers.items()])
    for kind, content_type, content in (("metadata", "application/warc-fields", fields), ("conversion", "text/plain", text)):
        if content is not None:
            made = uuid.uuid5(_NAMES, f"{source or common['source_digest']} {kind}").urn
            yield common | {"record_type": kind, "record_id": f"<{made}>", "content_type": content_type, "block_digest": digest(content.encode()), "content": content}


def derivatives(records: DataFrame, record: str = "record") -> DataFrame:
    """Two linked records for every WARC response record in a binary column.

    Other record types and nulls give nothing.  What isn't a WARC record gives one metadata row that
    says so in ``problem``, as does a body that can't be unpacked, which has no conversion.  Nor has one
    that isn't text, such as an image.  Only tags of HTML are left out of a text.  ``headers``
    are the HTTP headers, ``source_digest`` is the response's payload digest.  Repeated records give
    repeated rows with the same ids.  Other columns are ignored.
    """

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for batch in batches:
            for part in slices(pa.Table.from_batches([batch]), "record"):
                rows = [row for record in part["record"].to_pylist() for row in _derive(record)]
                schema = schema or pa.schema([(name, pa.map_(pa.string(), pa.string()) if name == "headers" else pa.string()) for name in names])
                yield pa.RecordBatch.from_pylist(rows, schema)

    names = [column.split()[0] for column in DERIVED.split(", ")]
    return records.select(F.col(record).alias("record")).where("record is not null").mapInArrow(derive, DERIVED)


def warc_record(derived: DataFrame) -> DataFrame:
    """Add ``record``, each derived record as it stands in a WARC file, with the response's digest as a field of its own."""
    lines = [("WARC-Type", "record_type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"), ("WARC-Target-URI", "target_uri")]
    lines += [("WARC-Date", "date"), ("WARC-Block-Digest", "block_digest"), ("WARC-Source-Digest", "source_digest"), ("Content-Type", "content_type")]
    head = F.concat(F.lit("WARC/1.1\r\n"), *(F.coalesce(F.concat(F.lit(f"{name}: "), F.col(column), F.lit("\r\n")), F.lit("")) for name, column in lines))
    content = F.coalesce("content", F.lit(""))
    whole = F.concat(head, F.lit("Content-Length: "), F.octet_length(content).cast("string"), F.lit("\r\n\r\n"), content, F.lit("\r\n\r\n"))
    return derived.withColumn("record", whole.cast("binary"))
