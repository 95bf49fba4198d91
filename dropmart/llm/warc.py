"""Derive plain-text and metadata records from the responses of a web archive.

Each response gives a ``metadata`` record with its source headers and digests and, if it holds text,
a ``conversion`` record with the page's plain text. Both point to the response by WARC-Refers-To, and
the conversion names its metadata record, so any derivative can be traced to the capture.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropmart.llm.markup import text_blocks, tokens

SCHEMA = ("warc_type string, warc_record_id string, warc_refers_to string, warc_concurrent_to string, warc_target_uri string, warc_date string, "
          "content_type string, content_length bigint, warc_block_digest string, source_payload_digest string, block string")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def digest(data: bytes) -> str:
    """SHA-1 in base 32, the usual form in web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and payload of an HTTP response."""
    head, _, payload = block.partition(b"\r\n\r\n")
    lines = head.decode("latin-1").split("\r\n")
    headers = [(name.strip(), value.strip()) for name, colon, value in (line.partition(":") for line in lines[1:]) if colon]
    return lines[0], headers, payload


def _join_chunks(payload: bytes) -> bytes:
    """Data of a chunked body. A cut one gives what it has; one that was stored joined stays as it is."""
    parts, at = [], 0
    while size := _CHUNK_SIZE.match(payload, at):
        n = int(size[1], 16)
        if not n:
            break
        parts.append(payload[size.end():size.end() + n])
        at = size.end() + n + 2
    return b"".join(parts) if at or size else payload


def _inflate(data: bytes) -> bytes:
    """Unpack gzip, all of its members, or deflate with or without its header."""
    parts = []
    while data:
        unpack = zlib.decompressobj(47)
        try:
            parts.append(unpack.decompress(data) + unpack.flush())
        except zlib.error:
            if parts:  # padding after the last member
                break
            unpack = zlib.decompressobj(-15)
            parts.append(unpack.decompress(data) + unpack.flush())
        data = unpack.unused_data
    return b"".join(parts)


def decoded_payload(headers: dict[str, str], payload: bytes) -> bytes | None:
    """The payload without its content and transfer encodings; None if one of them can't be undone."""
    encodings = f"{headers.get('content-encoding', '')},{headers.get('transfer-encoding', '')}".lower().split(",")
    for encoding in reversed([e.strip() for e in encodings]):
        if encoding == "chunked":
            payload = _join_chunks(payload)
        elif encoding in ("gzip", "x-gzip", "deflate"):
            try:
                payload = _inflate(payload)
            except zlib.error:
                return None
        elif encoding not in ("", "identity"):
            return None
    return payload


def plain_text(headers: dict[str, str], payload: bytes) -> str | None:
    """Text of the payload, a line for each block; None if it isn't text or can't be unpacked."""
    kind = headers.get("content-type", "text/html").lower()
    if not (kind.startswith("text/") or "html" in kind):
        return None
    payload = decoded_payload(headers, payload)
    if payload is None:
        return None
    named = _CHARSET.search(kind) or _CHARSET.search(payload[:1024].decode("latin-1"))
    try:
        text = payload.decode(named[1] if named else "utf-8", errors="replace")
    except LookupError:
        text = payload.decode("utf-8", errors="replace")
    return "\n".join(text_blocks(tokens(text))) if "html" in kind else text


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    for batch in batches:
        rows = []
        for source, uri, date, block in zip(*(column.to_pylist() for column in batch.columns)):
            new_id = lambda kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source} {uri} {date}')}>"
            status, headers, payload = split_response(block or b"")
            payload_digest = digest(payload)
            text = plain_text({name.lower(): value for name, value in headers}, payload) if payload else None
            fields = [("source-status", status), *((f"source-header-{name.lower()}", value) for name, value in headers),
                      ("source-block-digest", digest(block or b"")), ("source-payload-digest", payload_digest), ("source-payload-length", str(len(payload)))]
            records = [("metadata", "application/warc-fields", None, "".join(f"{name}: {value}\r\n" for name, value in fields))]
            if text is not None:
                records.append(("conversion", "text/plain; charset=utf-8", new_id("metadata"), text))
            for kind, content_type, concurrent, body in records:
                data = body.encode("utf-8", errors="replace")
                rows.append((kind, new_id(kind), source, concurrent, uri, date, content_type, len(data), digest(data), payload_digest, data.decode()))
        yield pa.RecordBatch.from_arrays([pa.array(column, type=pa.int64() if name == "content_length" else pa.string())
                                          for name, column in zip(names, zip(*rows) if rows else [[]] * len(names))], names)


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of responses.

    ``responses`` has warc_record_id, warc_target_uri, warc_date and block (the HTTP response as
    bytes). A null or empty block gives a metadata record with the digest of nothing, and no
    conversion. Nulls in the other columns stay null. Repeated responses give repeated records.
    """
    return responses.select("warc_record_id", "warc_target_uri", F.col("warc_date").cast("string"), F.col("block").cast("binary")).mapInArrow(_derive, SCHEMA)


def record_text() -> Column:
    """A derived record as it stands in a WARC file, without the blank lines that end it."""
    header = lambda name, column: F.coalesce(F.concat(F.lit(f"{name}: "), F.col(column).cast("string"), F.lit("\r\n")), F.lit(""))
    return F.concat(F.lit("WARC/1.1\r\n"), header("WARC-Type", "warc_type"), header("WARC-Record-ID", "warc_record_id"), header("WARC-Refers-To", "warc_refers_to"),
                    header("WARC-Concurrent-To", "warc_concurrent_to"), header("WARC-Target-URI", "warc_target_uri"), header("WARC-Date", "warc_date"),
                    header("WARC-Block-Digest", "warc_block_digest"), header("Content-Type", "content_type"), header("Content-Length", "content_length"), F.lit("\r\n"), F.col("block"))


def write_records(records: DataFrame, path: str) -> None:
    """Write derived records as WARC files, one for each task."""
    records.select(record_text().alias("value")).write.option("lineSep", "\r\n\r\n").text(path)
