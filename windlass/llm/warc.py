"""Encoding and parsing of WARC 1.1 records and their CDXJ index lines."""

from __future__ import annotations

import gzip
import itertools
import json
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from urllib.parse import quote

from windlass.llm.zip_directory import CorruptArchiveError

# Exceptions that reading a corrupt archive, index or record may raise.
CORRUPTION_ERRORS = (ValueError, KeyError, IndexError, zlib.error)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_FEED_BYTES = 2**14
_PLAIN_START = re.compile(rb"WARC/\d+\.\d+\r\n")
_GZIP_START = re.compile(_GZIP_MAGIC + b"\x08")
_URL_PATTERN = re.compile(r"(?:\w+://)?(?:www\.)?([^/?#]*)([^#]*)")


def header_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header. A null or empty URL becomes ``about:blank``."""
    return quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=")


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a separate gzip member, so that it can be read independently."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, level, mtime=0
    )


def decode_record(raw_record: bytes) -> tuple[dict[str, str], bytes]:
    """Return the headers, keyed by lowercase name, and the payload of a plain or gzipped record.

    The payload is the body as stored for HTTP messages, and the content block for other records.
    """
    record = (
        zlib.decompress(raw_record, _GZIP_WINDOW)
        if raw_record.startswith(_GZIP_MAGIC)
        else raw_record
    )
    headers, start = _parse_headers(record)
    block = record[start : start + int(headers["content-length"])]
    if len(block) != int(headers["content-length"]):
        raise CorruptArchiveError("The record is shorter than its Content-Length")
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, block.partition(_BLANK_LINE)[2] if is_http else block


def format_index_line(uri: str, timestamp: str, fields: Mapping[str, object]) -> str:
    """Format a CDXJ line. The key reverses the host, so that a site's pages sort together."""
    host, path = _URL_PATTERN.match(uri.lower()).groups()
    key = ",".join(reversed(host.split("."))) + ")" + (path or "/")
    return f"{key} {timestamp} {json.dumps({'url': uri, **fields})}\n"


def parse_index_entries(blocks: Iterable[bytes]) -> Iterator[tuple[str, int, int]]:
    """Yield the file name, offset and length of each entry in a CDXJ index."""
    partial_line = b""
    for block in itertools.chain(blocks, [b"\n"]):
        *lines, partial_line = (partial_line + block).split(b"\n")
        for line in lines:
            if line.strip() and not line.startswith(b"!"):
                fields = json.loads(line.split(b" ", 2)[2])
                yield fields["filename"], int(fields["offset"]), int(fields["length"])


def gunzip(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of concatenated gzip members."""
    return (content for content, _ in _inflate(blocks))


def record_extents(blocks: Iterable[bytes], gzipped: bool) -> Iterator[tuple[int, int]]:
    """Yield the offset and length of each record in an unindexed WARC file."""
    start = 0
    for end in (
        (end for _, end in _inflate(blocks) if end)
        if gzipped
        else _uncompressed_record_ends(blocks)
    ):
        yield start, end - start
        start = end


def guess_record_start(block: bytes, gzipped: bool) -> int | None:
    """Return the first candidate record offset. It may be a false positive inside a payload."""
    for match in (_GZIP_START if gzipped else _PLAIN_START).finditer(block):
        prefix = block[match.start() : match.start() + _FEED_BYTES]
        with suppress(zlib.error):
            if (
                not gzipped
                or zlib.decompressobj(_GZIP_WINDOW).decompress(prefix, 5) == b"WARC/"
            ):
                return match.start()
    return None


def _parse_headers(content: bytes, offset: int = 0) -> tuple[dict[str, str], int]:
    """Return the headers of the record at ``offset`` and the start of its content block."""
    end = content.find(_BLANK_LINE, offset)
    if not content.startswith(b"WARC/", offset) or end < 0:
        raise CorruptArchiveError("No WARC record starts here")
    unfolded = re.sub(r"\r\n[ \t]+", " ", content[offset:end].decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    headers = {name.lower(): value.strip() for name, _, value in pairs}
    if not headers.get("content-length", "").isdecimal():
        raise CorruptArchiveError("The record has no Content-Length")
    return headers, end + len(_BLANK_LINE)


def _inflate(blocks: Iterable[bytes]) -> Iterator[tuple[bytes, int | None]]:
    """Yield decompressed chunks, each with the file offset if a gzip member ends there, or None."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    position = 0
    last_end = 0
    for block in blocks:
        offset = 0
        while offset < len(block):
            compressed = block[offset : offset + _FEED_BYTES]
            content = decompressor.decompress(compressed)
            offset += len(compressed) - len(decompressor.unused_data)
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WINDOW)
                last_end = position + offset
                yield content, last_end
            else:
                yield content, None
        position += len(block)
    if last_end != position:
        raise CorruptArchiveError("The last gzip member is cut short")


def _uncompressed_record_ends(blocks: Iterable[bytes]) -> Iterator[int]:
    buffer, position, end = b"", 0, 0
    for block in blocks:
        buffer += block
        while buffer.find(_BLANK_LINE, end - position) >= 0:
            headers, start = _parse_headers(buffer, end - position)
            end = position + start + int(headers["content-length"]) + len(_BLANK_LINE)
            yield end
        consumed = min(end - position, len(buffer))
        buffer = buffer[consumed:]
        position = position + consumed
    if buffer.strip():
        raise CorruptArchiveError("The last record is cut short")
