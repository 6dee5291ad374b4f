"""Read the central directory at the end of a ZIP or ZIP64 file with a few range requests."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8
READ_BYTES = 2**22

# Record layouts from the ZIP specification, limited to the fields used here; x skips a byte.
_END = struct.Struct("<4s6xHIIH")
_END64_LOCATOR = struct.Struct("<4s4xQ4x")
_END64 = struct.Struct("<4s28xQQQ")
_ENTRY = struct.Struct("<4s4xHH8xIIHHH8xI")
_LOCAL_HEADER = struct.Struct("<4s22xHH")
_LONGEST_COMMENT = 0xFFFF
_IN_ZIP64 = 0xFFFFFFFF
_ZIP64_FIELD = 1
_ENCRYPTED = 1


class CorruptArchiveError(ValueError):
    """Raised when an archive or record is malformed."""


@dataclass(frozen=True)
class Member:
    """A file in an archive, occupying ``size`` bytes after the local header at ``header_at``."""

    name: str
    method: int
    header_at: int
    size: int

    def data_start(self, file: pa.NativeFile) -> int:
        """Read the data offset from the local header, whose size the central directory omits."""
        header = file.read_at(_LOCAL_HEADER.size, self.header_at)
        return (
            self.header_at
            + len(header)
            + sum(_fields(_LOCAL_HEADER, header, 0, b"PK\3\4"))
        )

    def blocks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Yield the member's decompressed content, reading it in blocks of bounded size."""
        if self.method not in (STORED, DEFLATED):
            raise CorruptArchiveError(
                f"{self.name} has the unknown compression {self.method}"
            )
        start = self.data_start(file)
        decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
        for block in read_blocks(file, start, start + self.size):
            yield block if self.method == STORED else decompressor.decompress(block)


def read_blocks(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Read a byte range of a file in blocks of at most ``READ_BYTES``."""
    return (
        file.read_at(min(READ_BYTES, end - offset), offset)
        for offset in range(start, end, READ_BYTES)
    )


def read_directory(file: pa.NativeFile) -> list[Member]:
    """List the members of an archive without reading their content."""
    count, size, start = _find_directory(file)
    if start + size > file.size():
        raise CorruptArchiveError("The directory lies beyond the end of the file")
    directory = file.read_at(size, start)
    offset = 0
    members = []
    for _ in range(count):
        flags, method, compressed_size, uncompressed_size, *lengths, header_offset = (
            _fields(_ENTRY, directory, offset, b"PK\1\2")
        )
        name_offset = offset + _ENTRY.size
        extra_offset = name_offset + lengths[0]
        name = directory[name_offset:extra_offset].decode(errors="replace")
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        extra = directory[extra_offset : extra_offset + lengths[1]]
        _, compressed_size, header_offset = _apply_zip64_extra(
            extra, [uncompressed_size, compressed_size, header_offset]
        )
        members.append(Member(name, method, header_offset, compressed_size))
        offset = name_offset + sum(lengths)
    return members


def _fields(
    layout: struct.Struct, content: bytes, offset: int, signature: bytes
) -> tuple[int, ...]:
    if not content.startswith(signature, offset) or offset + layout.size > len(content):
        raise CorruptArchiveError(
            f"A record that starts with {signature!r} is missing or cut short"
        )
    return layout.unpack_from(content, offset)[1:]


def _find_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the entry count, size and offset of the central directory."""
    length = min(file.size(), _END64_LOCATOR.size + _END.size + _LONGEST_COMMENT)
    tail = file.read_at(length, file.size() - length)
    # The signature may also appear in a comment; the real record's comment ends exactly at EOF.
    offset = len(tail) - _END.size + 1
    while (offset := tail.rfind(b"PK\5\6", 0, max(offset + 3, 0))) >= 0:
        *directory, comment_length = _fields(_END, tail, offset, b"PK\5\6")
        if offset + _END.size + comment_length == len(tail):
            break
    else:
        raise CorruptArchiveError("The file has no ZIP directory")
    locator_offset = offset - _END64_LOCATOR.size
    if locator_offset < 0 or not tail.startswith(b"PK\6\7", locator_offset):
        return tuple(directory)
    (end64_offset,) = _fields(_END64_LOCATOR, tail, locator_offset, b"PK\6\7")
    return _fields(
        _END64, file.read_at(_END64.size, min(end64_offset, file.size())), 0, b"PK\6\6"
    )


def _apply_zip64_extra(extra: bytes, values: list[int]) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field, in order."""
    overflow_count = values.count(_IN_ZIP64)
    offset = 0
    while overflow_count and offset + 4 <= len(extra):
        tag, size = struct.unpack_from("<HH", extra, offset)
        if (
            tag == _ZIP64_FIELD
            and 8 * overflow_count <= size <= len(extra) - offset - 4
        ):
            zip64_values = iter(
                struct.unpack_from(f"<{overflow_count}Q", extra, offset + 4)
            )
            return [
                next(zip64_values) if value == _IN_ZIP64 else value for value in values
            ]
        offset += 4 + size
    return values
