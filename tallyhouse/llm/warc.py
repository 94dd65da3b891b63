"""Derive metadata and plain-text conversion records from WARC (ISO 28500) response records."""

from __future__ import annotations

import base64
import codecs
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, substring

from tallyhouse.llm.html_text import Page, parse_page
from tallyhouse.llm.words import iter_slices

RECORD_END = b"\r\n\r\n"
# Limit on decompressed body size. Exceeding it fails the job with the record id before a task runs out of memory.
MAX_INFLATED_BYTES = 1 << 29

_DERIVED_SCHEMA = pa.schema(
    [
        *(
            (name, pa.string())
            for name in (
                "warc_type",
                "record_id",
                "refers_to",
                "target_uri",
                "warc_date",
            )
        ),
        *(
            (name, pa.string())
            for name in (
                "source_block_digest",
                "source_payload_digest",
                "block_digest",
                "problem",
            )
        ),
        ("record", pa.binary()),
    ]
)
_DERIVED_DDL = ", ".join(f"{field.name} {field.type}" for field in _DERIVED_SCHEMA)
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9A-Fa-f]+)[^\n]*\n")

Headers = list[tuple[str, str]]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files as ``file, position, record``. Each file (up to 2 GB) is read by one task.

    Malformed data is also returned as rows, which ``derive_records`` reports. Truncated files yield what can be read.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_split_files, "file string, position long, record binary")


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the ``record`` column to a new directory of WARC files using Spark's commit protocol, skipping nulls."""
    content = substring("record", 1, octet_length("record") - len(RECORD_END)).cast(
        "string"
    )
    non_null_records = records.filter(col("record").isNotNull()).select(content)
    non_null_records.write.text(
        path, compression=compression, lineSep=RECORD_END.decode()
    )


def derive_records(
    records: DataFrame, max_inflated_bytes: int = MAX_INFLATED_BYTES
) -> DataFrame:
    """Derive metadata and conversion records from the serialised WARC responses in ``record``, without a shuffle.

    Each response produces a ``metadata`` record: JSON with all its WARC and HTTP headers in order, its declared and
    actual digests, and the page's title, meta tags and links. HTML and plain-text responses also produce a
    ``conversion`` record with the full text in UTF-8, which may be empty. Both reference the response in
    ``WARC-Refers-To`` and each other in ``WARC-Concurrent-To``, and include its URI, date and digests. Their ids are
    derived from the response's id and content, so reruns, task retries and duplicate rows produce identical bytes.

    ``problem`` is null or an error code for the response: ``truncated``, ``digest_mismatch``, ``not_http`` or
    ``undecodable_body``. A null or unparseable record produces one row with only ``problem`` set, to ``not_warc``.
    Other record types and empty input produce no rows, and other columns are ignored. Valid bodies are never skipped:
    one that decompresses to more than ``max_inflated_bytes`` raises an error with its record id.
    """
    serialised = records.select(col("record").cast("binary"))
    return serialised.mapInArrow(
        partial(_derive_batches, max_inflated_bytes), _DERIVED_DDL
    )


def serialise_record(headers: Headers, block: bytes) -> bytes:
    """One WARC record. Headers without a value are left out, and ``Content-Length`` is added."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers if value)
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + RECORD_END
    )


def digest(content: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_message(message: bytes) -> tuple[str, Headers, bytes]:
    """Split a WARC record or HTTP message into its start line, headers and body. Folded headers are unfolded."""
    head, *body = _BLANK_LINE_PATTERN.split(message, 1)
    try:
        text = head.decode()
    except UnicodeDecodeError:
        text = head.decode("latin-1")
    start_line, *lines = re.sub(r"\n[ \t]+", " ", text.replace("\r", "")).split("\n")
    fields = (line.partition(":") for line in lines)
    return (
        start_line,
        [(name.strip(), value.strip()) for name, colon, value in fields if colon],
        b"".join(body),
    )


def _derive_batches(
    max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for records in (
        batch["record"][span]
        for batch in batches
        for span in iter_slices(batch["record"])
    ):
        rows = [
            row
            for record in records.to_pylist()
            for row in _derive_from_record(record or b"", max_bytes)
        ]
        yield pa.RecordBatch.from_pylist(rows, _DERIVED_SCHEMA)


def _derive_from_record(record: bytes, max_bytes: int) -> Iterator[dict]:
    version, headers, body = split_message(record)
    source_headers = _headers_to_dict(headers)
    length = source_headers.get("content-length", "")
    if not version.startswith("WARC/") or not re.fullmatch("[0-9]{1,18}", length):
        yield {"problem": "not_warc"}
        return
    if source_headers.get("warc-type", "").lower() != "response":
        return

    block = body[: int(length)]
    status, http_headers, payload = split_message(block)
    if not status.startswith("HTTP/"):
        status, http_headers, payload = None, [], block
    try:
        page, problem = (
            _parse_response_page(_headers_to_dict(http_headers), payload, max_bytes)
            if status
            else (None, "not_http")
        )
    except OverflowError as error:
        raise OverflowError(
            f"the body of {source_headers.get('warc-record-id')} {error}"
        ) from None
    declared_digests = source_headers.get("warc-block-digest"), source_headers.get(
        "warc-payload-digest"
    )
    actual_digests = digest(block), digest(payload)
    if len(block) < int(length):
        problem = "truncated"
    elif any(map(_is_digest_mismatch, declared_digests, (block, payload))):
        problem = "digest_mismatch"

    http_metadata = {
        "Status-Line": status,
        "Headers": http_headers,
        "Entity-Length": len(payload),
    }
    envelope = {
        "WARC-Header-Metadata": headers,
        "Actual-Block-Digest": actual_digests[0],
        "Actual-Payload-Digest": actual_digests[1],
        "Problem": problem,
        "HTTP-Response-Metadata": status and http_metadata,
        "HTML-Metadata": page
        and {"Title": page.title, "Metas": page.metas, "Links": page.links},
    }
    blocks = {
        "metadata": (
            "application/json",
            json.dumps({"Envelope": envelope}, ensure_ascii=False).encode(),
        )
    }
    if page:
        blocks["conversion"] = (
            "text/plain; charset=utf-8",
            page.text.encode(errors="replace"),
        )
    shared_fields = {
        "refers_to": source_headers.get("warc-record-id"),
        "target_uri": source_headers.get("warc-target-uri"),
        "warc_date": source_headers.get("warc-date"),
        "source_block_digest": declared_digests[0] or actual_digests[0],
        "source_payload_digest": declared_digests[1] or actual_digests[1],
        "problem": problem,
    }
    source_key = f"{shared_fields['refers_to']} {shared_fields['target_uri']} {actual_digests[0]}"
    ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_type} {source_key}').urn}>"
        for warc_type in blocks
    }
    for warc_type, (content_type, content) in blocks.items():
        record_fields = {
            "warc_type": warc_type,
            "record_id": ids[warc_type],
            "block_digest": digest(content),
        }
        derived_headers = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", ids[warc_type]),
            ("WARC-Date", shared_fields["warc_date"]),
            ("WARC-Target-URI", shared_fields["target_uri"]),
            ("WARC-Refers-To", shared_fields["refers_to"]),
            *(
                ("WARC-Concurrent-To", ids[other_type])
                for other_type in ids
                if other_type != warc_type
            ),
            ("WARC-Block-Digest", record_fields["block_digest"]),
            ("Source-Block-Digest", shared_fields["source_block_digest"]),
            ("Source-Payload-Digest", shared_fields["source_payload_digest"]),
            ("Content-Type", content_type),
        ]
        yield shared_fields | record_fields | {
            "record": serialise_record(derived_headers, content)
        }


def _headers_to_dict(headers: Headers) -> dict[str, str]:
    return {name.lower(): value for name, value in reversed(headers)}


def _is_digest_mismatch(declared: str | None, content: bytes) -> bool:
    """Return whether a Base32 or hex digest differs from that of ``content``. Unknown algorithms return False."""
    algorithm, _, value = (declared or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, content).digest()
    return value != actual.hex() and value.rstrip("=") != base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def _parse_response_page(
    headers: dict[str, str], payload: bytes, max_bytes: int
) -> tuple[Page | None, str | None]:
    content_type = headers.get("content-type", "text/html").lower()
    if not content_type.startswith(("text/html", "application/xhtml", "text/plain")):
        return None, None
    body = (
        _decode_chunked(payload)
        if "chunked" in headers.get("transfer-encoding", "").lower()
        else payload
    )
    is_compressed = headers.get("content-encoding", "").lower() not in ("", "identity")
    if is_compressed and (body := _decompress_body(body, max_bytes)) is None:
        return None, "undecodable_body"
    text = _decode_body(body, content_type)
    return (
        Page(text, None, [], [])
        if content_type.startswith("text/plain")
        else parse_page(text)
    ), None


def _decode_chunked(payload: bytes) -> bytes:
    """Decode chunked transfer encoding. Some crawlers dechunk the body but keep the header; return those unchanged."""
    chunks, offset = [], 0
    while (match := _CHUNK_SIZE_PATTERN.match(payload, offset)) and (
        size := int(match[1], 16)
    ):
        chunks.append(payload[match.end() : match.end() + size])
        offset = min(match.end() + size, len(payload))
    return b"".join(chunks) if chunks or match else payload


def _decompress_body(body: bytes, max_bytes: int) -> bytes | None:
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            content = decompressor.decompress(body, max_bytes + 1)
        except zlib.error:
            continue
        if len(content) > max_bytes:
            raise OverflowError(
                f"inflates to more than max_inflated_bytes, which is {max_bytes}"
            )
        return content if decompressor.eof else None
    return None


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode using the charset from the BOM, the HTTP header or the page itself, in that order; default to UTF-8."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    charset_match = _CHARSET_PATTERN.search(
        content_type.encode()
    ) or _CHARSET_PATTERN.search(body, 0, 1024)
    if charset_match and not body.startswith(codecs.BOM_UTF8):
        try:
            return (
                body.decode(charset_match[1].decode(), "replace")
                .encode(errors="replace")
                .decode()
            )
        except (LookupError, ValueError):
            pass
    return body.decode("utf-8-sig", "replace")


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            records = _iter_records(
                gzip.GzipFile(fileobj=stream)
                if stream.peek(2)[:2] == b"\x1f\x8b"
                else stream
            )
            rows, batch_bytes = [], 0
            for position, record in enumerate(records):
                rows.append({"file": path, "position": position, "record": record})
                if (batch_bytes := batch_bytes + len(record)) > 1 << 24:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, batch_bytes = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows)


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield records delimited by their ``Content-Length``. After corrupt data, resume at the next ``WARC/`` line."""
    pending = []
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/") and pending:
                yield b"".join(pending)
                pending = []
            if line.strip():
                pending.append(line)
            elif pending and pending[0].startswith(b"WARC/"):
                head = b"".join([*pending, line])
                length_match = re.search(
                    rb"(?im)^content-length:[ \t]*([0-9]{1,9})\s*$", head
                )
                pending = [head]
                if length_match:
                    block = stream.read(int(length_match[1]))
                    yield head + block + (
                        RECORD_END if len(block) == int(length_match[1]) else b""
                    )
                    pending = []
    except (EOFError, zlib.error, gzip.BadGzipFile):
        pending = pending or [b""]
    if pending:
        yield b"".join(pending)
