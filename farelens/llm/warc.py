"""Metadata and plain-text records derived from archived web responses (WARC 1.1).

Every response yields a metadata record (its HTTP status and headers, title and outgoing
links) and, if its body is text, a conversion record with the plain text.  Both name the
response in WARC-Refers-To, repeat its URI and date, carry a digest of their own block,
and keep the response's payload digest, which is checked against the payload.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame

RECORDS = ("record_type string, record_id string, refers_to string, target_uri string, date string, "
           "source_digest string, digest_valid boolean, block_digest string, body string, record string")
_NAMES = [c.split()[0] for c in RECORDS.split(", ")]

_BREAKS = frozenset("p div br li ul ol tr table h1 h2 h3 h4 h5 h6 article section nav header footer blockquote pre".split())
# Elements whose content is not part of the visible text.  Without an end tag, the first two
# hide the rest of the page, as browsers have it, and the others nothing.
_HIDDEN = ("script", "style", "template", "noscript", "title")
_ENDS = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in _HIDDEN}
_TAG = re.compile(r"</?([a-z][^\s/>]*)|<[!?/]", re.I)
_LINK = re.compile(r"\shref\s*=\s*[\"']?([^\"'\s>]+)", re.I)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.-]+)", re.I)
_CHUNK = re.compile(rb"([0-9a-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n", re.I)


def read_page(markup: str) -> tuple[str, str, list[str]]:
    """Visible text of a page (one line per block), its title and the links of its anchors.

    The page is read once from left to right, whatever is left open in it.
    """
    text: list[str] = []
    title, links, at, endless = "", {}, 0, set()
    while (start := markup.find("<", at)) >= 0:
        text.append(markup[at:start])
        tag = _TAG.match(markup, start)
        if not tag:
            text.append("<")
            at = start + 1
            continue
        comment = markup.startswith("<!--", start)
        end = markup.find("-->" if comment else ">", start)
        if end < 0:
            at = len(markup)
            break
        at = end + (3 if comment else 1)
        name = (tag[1] or "").lower()
        if name in _BREAKS:
            text.append("\n")
        if markup[start + 1] == "/":
            continue
        if name == "a" and (link := _LINK.search(markup, start, end)):
            links[html.unescape(link[1])] = True
        if name in _HIDDEN and name not in endless:
            closing = _ENDS[name].search(markup, at)
            if name == "title" and closing and not title:
                title = " ".join(html.unescape(markup[at : closing.start()]).split())
            if closing:
                text.append(" ")
                at = closing.start()
            elif name in ("script", "style"):
                at = len(markup)
                break
            else:
                endless.add(name)
    text.append(markup[at:])
    lines = (" ".join(line.split()) for line in html.unescape("".join(text)).split("\n"))
    return "\n".join(line for line in lines if line), title, list(links)


def without_chunks(body: bytes) -> bytes:
    """A chunked body put together; one that holds no chunks, or no more of them, stays as it is."""
    parts, at = [], 0
    while size := _CHUNK.match(body, at):
        at = size.end() + int(size[1], 16)
        parts.append(body[size.end() : at])
        if not int(size[1], 16):
            return b"".join(parts)
        at += 2 if body.startswith(b"\r\n", at) else 1
    return b"".join([*parts, body[at:]])


def decoded(body: bytes, encoding: str) -> bytes | None:
    """A body without its content encodings; None for one that is not known here.

    Crawlers often store the decoded body under the original header, so a body that is not
    encoded as announced stays as it is.  Of a body cut short, the readable part counts.
    """
    for name in reversed([e.strip().lower() for e in encoding.split(",")]):
        if name in ("gzip", "x-gzip", "deflate"):
            for window in (47, -15) if name == "deflate" else (47,):
                try:
                    body = zlib.decompressobj(window).decompress(body)
                    break
                except zlib.error:
                    continue
        elif name not in ("", "identity"):
            return None
    return body


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    """First line, and the named fields by lower-case name; a repeated field is joined."""
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields: dict[str, str] = {}
    for name, _, value in (line.partition(":") for line in lines if ":" in line):
        key = name.strip().lower()
        fields[key] = f"{fields[key]}, {value.strip()}" if key in fields else value.strip()
    return first, fields


def _digest_matches(digest: str, payload: bytes) -> bool | None:
    """Whether a labelled digest (base 32 or hexadecimal) is that of the payload."""
    kind, _, value = digest.partition(":")
    if kind.lower().replace("-", "") not in {"md5", "sha1", "sha256", "sha512"}:
        return None
    found = hashlib.new(kind.lower().replace("-", ""), payload)
    return value.lower() in {found.hexdigest(), base64.b32encode(found.digest()).decode().lower()}


def derive(record: bytes | None) -> list[tuple]:
    """The derived records of one response; none for other record types or broken ones."""
    head, found, block = (record or b"").partition(b"\r\n\r\n")
    version, fields = _fields(head)
    if not found or not version.startswith("WARC/") or fields.get("warc-type") != "response":
        return []
    size = fields.get("content-length", "")
    http, _, payload = (block[: int(size)] if size.isdigit() else block).partition(b"\r\n\r\n")
    status, headers = _fields(http)
    source, uri, date = (fields.get(n, "") for n in ("warc-record-id", "warc-target-uri", "warc-date"))
    digest, kind = fields.get("warc-payload-digest", ""), headers.get("content-type", "text/html")
    # The digest is that of the body without chunks, though some crawlers take them along.
    valid = _digest_matches(digest, payload)
    if "chunked" in headers.get("transfer-encoding", "").lower():
        payload = without_chunks(payload)
        valid = valid or _digest_matches(digest, payload)
    readable = decoded(payload, headers.get("content-encoding", ""))
    charset = _CHARSET.search(kind)
    try:
        text = (readable or b"").decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        text = (readable or b"").decode("utf-8", "replace")
    is_page = "html" in kind.lower()
    visible, title, links = read_page(text) if is_page else (text, "", [])
    about = [("http-status", status), *((f"http-header-{n}", v) for n, v in headers.items())]
    about += [("source-payload-digest", digest), ("title", title)]
    about += [("outlink", _absolute(uri, link)) for link in links]
    bodies = [("metadata", "application/warc-fields", "".join(f"{n}: {v}\r\n" for n, v in about if v))]
    if readable is not None and (is_page or kind.lower().startswith("text/")):
        bodies.append(("conversion", "text/plain; charset=utf-8", visible))
    out = []
    for record_type, content_type, body in bodies:
        raw = body.encode("utf-8", "replace")
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {uri} {date} {record_type}')}>"
        block_digest = "sha1:" + base64.b32encode(hashlib.sha1(raw).digest()).decode()
        lines = [("WARC-Type", record_type), ("WARC-Record-ID", own), ("WARC-Refers-To", source), ("WARC-Target-URI", uri), ("WARC-Date", date),
                 ("WARC-Block-Digest", block_digest), ("Content-Type", content_type), ("Content-Length", str(len(raw)))]
        text_record = "WARC/1.1\r\n" + "".join(f"{n}: {v}\r\n" for n, v in lines if v) + "\r\n" + raw.decode("utf-8")
        out.append((record_type, own, source or None, uri or None, date or None, digest or None, valid, block_digest, raw.decode("utf-8"), text_record))
    return out


def _absolute(base: str, link: str) -> str:
    try:
        return urljoin(base, link)
    except ValueError:  # not a valid address; kept as written
        return link


def derived_records(responses: DataFrame, record: str = "record") -> DataFrame:
    """Metadata and conversion records of all WARC responses in a binary column.

    Null, broken and other records yield nothing.  A repeated response yields the same
    records, with the same ids, again.  ``digest_valid`` is null without a known digest.
    Chunked, gzip and deflate bodies are decoded first; a body in another encoding yields
    metadata only.  Reading takes time in proportion to a page, and memory for a few copies.
    """
    def run(batches):
        for batch in batches:
            rows: list[tuple] = []
            for value in batch.column(0):
                rows += derive(value.as_py())
                if len(rows) >= 1000:
                    yield _batch(rows)
                    rows = []
            if rows:
                yield _batch(rows)

    return responses.select(record).mapInArrow(run, RECORDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.bool_() if n == "digest_valid" else pa.string()) for n, c in zip(_NAMES, zip(*rows))], names=_NAMES)


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records as gzip-compressed WARC files, one per partition."""
    # Each record ends with two line breaks, which stand between the writer's lines.
    records.select("record").write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
