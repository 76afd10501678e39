"""WARC record serialization and parsing, with lazy payload reads."""

import gzip
import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from functools import cached_property
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with one extra field, "sl", whose sizes let a reader skip the member.
_SIZED_HEADER, _HEADER_BYTES = "<4s6x6sII", 24
_SIZED_START = b"\x1f\x8b\x08\x04"
_SIZED_FIELD = b"\x0c\x00sl\x08\x00"

_MAX_LINE_BYTES = 2**24


class WarcFormatError(ValueError):
    """Raised when an archive is truncated or malformed."""


def serialize(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, percent-encoding line breaks in headers to prevent header injection."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items()]
    header_text = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    return b"".join(
        [b"WARC/1.1\r\n", header_text.encode(), b"\r\n\r\n", block, b"\r\n\r\n"]
    )


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a standalone gzip member with its size stored in the header."""
    body = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    body += struct.pack("<II", zlib.crc32(record), len(record))
    sizes = _HEADER_BYTES + len(body), len(record)
    return struct.pack(_SIZED_HEADER, _SIZED_START, _SIZED_FIELD, *sizes) + body


class Record:
    """A WARC record with eagerly parsed headers and a lazily read content block."""

    def __init__(self, stream: BinaryIO):
        self.headers = _parse_headers(lambda: stream.readline(_MAX_LINE_BYTES))
        if not self.headers.get("content-length", "").isdecimal():
            raise WarcFormatError("A record has no valid Content-Length")
        self._stream = stream
        self.unread = int(self.headers["content-length"])

    @cached_property
    def http_headers(self) -> dict[str, str]:
        """The HTTP headers in the content block, with a response's status code as ``:status``."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return {}
        version, code, *_ = [*self._line().decode("latin-1").split(), "", ""]
        is_response = (
            version.startswith("HTTP/") and len(code) == 3 and code.isdecimal()
        )
        return _parse_headers(self._line) | ({":status": code} if is_response else {})

    def payload(self) -> bytes:
        """Read the body after any HTTP headers, decoding chunked, gzip and deflate encodings.

        Crawlers often keep the encoding headers after decoding the body, so a decoding step that
        fails leaves the body unchanged.
        """
        http_headers = self.http_headers
        body = self._read(self.unread)
        for field in ("transfer-encoding", "content-encoding"):
            try:
                body = _DECODERS.get(http_headers.get(field, "").lower(), bytes)(body)
            except (ValueError, OverflowError, zlib.error):
                continue
        return body

    def skip(self) -> None:
        if self.unread:
            self._stream.seek(self.unread - 1, io.SEEK_CUR)
            self.unread = 1
            self._read(1)

    def _line(self) -> bytes:
        line = self._stream.readline(self.unread) if self.unread else b""
        self.unread -= len(line)
        return line

    def _read(self, size: int) -> bytes:
        data = self._stream.read(size)
        if len(data) < size:
            raise WarcFormatError("A record is cut short")
        self.unread -= size
        return data


def scan(file: BinaryIO) -> Iterator[Record]:
    """Yield records from a plain or gzipped archive. Each is readable until the iterator advances.

    Unread content is skipped: plain files use a seek, gzip members with a size header are skipped
    without decompression, and other gzip content is decompressed and discarded.
    """
    while header := file.read(_HEADER_BYTES):
        prefix, extra_field, size, uncompressed_size = struct.unpack(
            _SIZED_HEADER, header.ljust(_HEADER_BYTES)
        )
        if (prefix, extra_field) != (_SIZED_START, _SIZED_FIELD) or size <= len(header):
            file.seek(-len(header), io.SEEK_CUR)
            yield from _iter_records(
                gzip.GzipFile(fileobj=file) if header[:2] == _GZIP_MAGIC else file
            )
            return
        member = header + file.read(size - len(header))
        if len(member) < size:
            raise WarcFormatError("A record is cut short")
        yield from _iter_records(
            gzip.GzipFile(fileobj=io.BytesIO(member)), uncompressed_size
        )


def _iter_records(stream: BinaryIO, size: float = float("inf")) -> Iterator[Record]:
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise WarcFormatError(f"Expected a record but found {line[:20]!r}")
        record = Record(stream)
        end = stream.tell() + int(record.headers["content-length"]) + len(b"\r\n\r\n")
        yield record
        # If the content was consumed, read to the end of the member so gzip verifies its checksum.
        if end >= size and record.unread:
            return
        record.skip()


def _parse_headers(read_line) -> dict[str, str]:
    """Parse headers up to a blank line, lowercasing names and joining folded or repeated fields."""
    headers, name = {}, None
    while line := read_line().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name in headers:
            headers[name] = f"{headers[name]} {line.strip()}".lstrip()
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _decode_chunked(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while size := int(stream.readline().partition(b";")[0], 16):
        chunks.append(stream.read(size))
        stream.readline()
    return b"".join(chunks)


def _decompress(body: bytes) -> bytes:
    return zlib.decompress(body, wbits=32 + zlib.MAX_WBITS)


_DECODERS = {
    "chunked": _decode_chunked,
    "gzip": _decompress,
    "x-gzip": _decompress,
    "deflate": _decompress,
}
