"""Serialize and parse WARC records (ISO 28500) and the HTTP messages they contain (RFC 9112)."""

import re
import zlib
from collections.abc import Iterator, Mapping
from gzip import BadGzipFile, GzipFile
from io import BytesIO
from uuid import NAMESPACE_URL, uuid5

# Exceptions that can be raised when reading a truncated or corrupt archive.
CORRUPTION_ERRORS = (EOFError, BadGzipFile, zlib.error, ValueError)

_CHUNK_SIZE_LINE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked\s*$")
_READ_BYTES = 1 << 24


def build_http_header(content_type: str) -> bytes:
    """Build the status line and headers of a 200 OK response with a chunked body."""
    lines = (
        "HTTP/1.1 200 OK",
        f"Content-Type: {content_type}",
        "Transfer-Encoding: chunked",
    )
    return "\r\n".join([*lines, "", ""]).encode()


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Apply chunked transfer encoding to a payload."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(body: bytes) -> bytes | None:
    """Decode a chunked body, discarding extensions and trailers. Return None if it is malformed."""
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE_LINE.match(body, position):
        start = size_line.end()
        size = int(size_line[1], 16)
        if not size:
            return b"".join(chunks)
        if not (line_end := _LINE_END.match(body, start + size)):
            break
        chunks.append(body[start : start + size])
        position = line_end.end()
    return None


def split_http(block: bytes) -> tuple[str | None, bytes | None]:
    """Split an HTTP response into header and payload. Return `(None, block)` if it is not HTTP."""
    if not block.startswith(b"HTTP/"):
        return None, block
    header, body = [*_HEAD_END.split(block, maxsplit=1), b""][:2]
    return header.decode("latin-1"), (
        decode_chunked(body) if body and _IS_CHUNKED.search(header) else body
    )


def segment_record(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Serialize a record, splitting it into a first segment and continuation records if needed."""
    if len(block) <= segment_bytes:
        yield _serialize_record(fields, block)
        return
    yield _serialize_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    origin_id = fields["WARC-Record-ID"]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        end = start + segment_bytes
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, f'{origin_id}{segment_number}').urn}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": len(block) if end >= len(block) else None,
        }
        yield _serialize_record(continuation, block[start:end])


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield `(fields, block)` per record of a plain or gzipped file. Field names are lowercased."""
    stream = BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = GzipFile(fileobj=stream)
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            fields = _read_fields(stream)
            yield fields, _read_block(stream, int(fields.get("content-length", "")))
        elif line.strip():
            raise ValueError("there is text between records")


def _read_fields(stream) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip():
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def _read_block(stream, length: int) -> bytes:
    """Read `length` bytes in bounded chunks, so a corrupt length cannot exhaust memory."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise EOFError("a block is shorter than its record says")
    return b"".join(chunks)
