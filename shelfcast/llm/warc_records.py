"""Serialization and parsing of WARC records (ISO 28500) and the HTTP messages they contain."""

import gzip
import hashlib
import io
import zlib
from base64 import b32encode
from collections.abc import Iterator
from typing import NamedTuple

_GZIP_MAGIC = b"\x1f\x8b"

Fields = list[tuple[str, str]]


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or is not a valid WARC file."""


class Record(NamedTuple):
    """The header fields and content block of a WARC record. Field names may repeat."""

    fields: Fields
    block: bytes

    def values(self, name: str) -> list[str]:
        name = name.lower()
        return [value for field, value in self.fields if field.lower() == name]

    def compressed(self) -> bytes:
        """Serialize the record as a separate gzip member, so other tools can seek to it."""
        header = format_fields([*self.fields, ("Content-Length", str(len(self.block)))])
        return gzip.compress(
            b"WARC/1.1\r\n" + header + b"\r\n" + self.block + b"\r\n\r\n", 6, mtime=0
        )


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of ``payload`` in uppercase Base32."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def format_fields(fields: Fields) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields).encode()


def parse_fields(header: bytes) -> Fields:
    """Parse 'name: value' lines. An indented line continues the previous field; other lines are ignored."""
    fields: Fields = []
    for line in header.decode(errors="replace").split("\n"):
        name, colon, value = line.partition(":")
        if line.startswith((" ", "\t")) and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        elif colon:
            fields.append((name.strip(), value.strip(" \t\r")))
    return fields


def split_http_message(block: bytes) -> tuple[str, Fields, bytes]:
    """Split an HTTP message into its start line, headers and body. The body is not decoded."""
    stream = io.BytesIO(block)
    start_line = stream.readline().decode(errors="replace").strip()
    return start_line, _read_fields(stream), stream.read()


def read_archive(content: bytes) -> Iterator[Record]:
    """Yield the records of a plain or gzipped archive, raising ``CorruptArchiveError`` at the first corrupt one."""
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in filter(bytes.strip, stream):
            if not line.startswith(b"WARC/"):
                raise CorruptArchiveError(f"A record starts with {line[:40]!r}.")
            fields = _read_fields(stream)
            length = next(iter(Record(fields, b"").values("Content-Length")), "")
            if not length.isdecimal():
                raise CorruptArchiveError("A record has no valid Content-Length.")
            block = _read_block(stream, int(length))
            yield Record(fields, block)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptArchiveError(str(error)) from error


def _read_fields(stream: io.BufferedIOBase) -> Fields:
    header_lines = []
    for line in stream:
        if line in (b"\r\n", b"\n"):
            break
        header_lines.append(line)
    return parse_fields(b"".join(header_lines))


def _read_block(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so an incorrect Content-Length allocates no more than the archive contains."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, 1 << 24)))
        if not chunks[-1]:
            raise CorruptArchiveError("A record is cut off.")
        length -= len(chunks[-1])
    return b"".join(chunks)
