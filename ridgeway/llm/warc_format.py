"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP messages they contain (RFC 9112)."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping

_LINE_END, _BLANK_LINE = b"\r\n", b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WRAPPER = 16 + zlib.MAX_WBITS
_STATUS_LINE = re.compile(rb"HTTP/\d(?:\.\d)? +(\d{3})")
_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_LENGTH = re.compile(r"[0-9]{1,30}")
_READ_BYTES = 1 << 20


class MalformedDataError(ValueError):
    """Raised for malformed WARC or HTTP data. The message is a short error code."""


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def check_digest(payload: bytes, expected: str | None) -> None:
    """Verify the payload against a Base32 or hex SHA-1 digest. Digests using other algorithms are not checked."""
    if expected and expected.lower().startswith("sha1:"):
        if expected.lower() not in (
            payload_digest(payload).lower(),
            f"sha1:{hashlib.sha1(payload).hexdigest()}",
        ):
            raise MalformedDataError("wrong_digest")


def build_http_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build an HTTP 200 response with chunked transfer encoding. The body is omitted if `payload` is None."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if payload is None:
        return header
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(
        [header, *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])]
    )


def parse_http_response(message: bytes) -> tuple[int, bytes]:
    """Return the status code and the de-chunked payload. Content encodings such as gzip are not decoded."""
    status = _STATUS_LINE.match(message)
    header_end = _HEADER_TERMINATOR.search(message)
    if not status or not header_end:
        raise MalformedDataError("bad_http")
    if not _IS_CHUNKED.search(message, 0, header_end.start()):
        return int(status[1]), message[header_end.end() :]
    chunks, position = [], header_end.end()
    while size_line := _CHUNK_SIZE.match(message, position):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return int(status[1]), b"".join(chunks)
        if message[end : end + len(_LINE_END)] != _LINE_END:
            break
        chunks.append(message[size_line.end() : end])
        position = end + len(_LINE_END)
    raise MalformedDataError("bad_chunks")


def build_compressed_record(
    fields: Mapping[str, object], block: bytes, level: int
) -> bytes:
    """Serialize one record as a standalone gzip member. Fields whose value is None are omitted."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _BLANK_LINE
    )
    return zlib.compress(record, level, _GZIP_WRAPPER)


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield `(fields, block)` for each record in a plain or gzipped archive. Field names are lowercased."""
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.strip():
                yield _parse_record(line, stream)
    except (EOFError, OSError, zlib.error) as error:
        raise MalformedDataError("damaged_archive") from error


def _parse_record(
    version: bytes, stream: io.BufferedIOBase
) -> tuple[dict[str, str], bytes]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip()
    if version.startswith(b"WARC/") and _LENGTH.fullmatch(
        fields.get("content-length", "")
    ):
        block = _read_up_to(stream, int(fields["content-length"]))
        if stream.read(len(_BLANK_LINE)) == _BLANK_LINE:
            return fields, block
    raise MalformedDataError("damaged_archive")


def _read_up_to(stream: io.BufferedIOBase, size: int) -> bytes:
    """Read up to `size` bytes in chunks, since a single read would preallocate any length a corrupt header declares."""
    chunks = []
    while size and (chunk := stream.read(min(size, _READ_BYTES))):
        chunks.append(chunk)
        size -= len(chunk)
    return b"".join(chunks)
