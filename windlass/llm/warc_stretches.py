"""Find record boundaries in an unindexed WARC file by scanning its splits in parallel.

A record's offset is only known for certain from the end of the previous record. Each split is
therefore scanned speculatively from its first candidate offset, and the scans are reconciled in
order. A scan is valid only if it starts exactly where the previous one ended. Otherwise the split
is rescanned from there, which only happens when a payload with embedded WARC records crosses a
split boundary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

from windlass.llm import warc
from windlass.llm.zip_directory import read_blocks


class SplitScan(NamedTuple):
    """The ``lengths`` of consecutive records from offset ``entry``, and any terminating error."""

    entry: int
    lengths: list[int]
    error: str | None


class FileSplit(NamedTuple):
    """A byte range of a package ``member``. A record belongs to the split in which it starts."""

    member: str
    start: int
    length: int
    member_end: int

    @property
    def end(self) -> int:
        return self.start + self.length

    def guess(self, file: pa.NativeFile) -> SplitScan:
        """Scan speculatively from the first candidate record offset."""
        position = self.start
        for block in read_blocks(file, self.start, self.end):
            if (
                offset := warc.guess_record_start(block, self.member.endswith(".gz"))
            ) is not None:
                return self.walk(file, position + offset)
            position += len(block)
        return SplitScan(self.end, [], None)

    def walk(self, file: pa.NativeFile, scan_start: int) -> SplitScan:
        blocks = read_blocks(file, scan_start, self.member_end)
        lengths = []
        try:
            for offset, length in warc.record_extents(
                blocks, self.member.endswith(".gz")
            ):
                lengths.append(length)
                if scan_start + offset + length >= self.end:
                    break
        except warc.CORRUPTION_ERRORS as error:
            return SplitScan(scan_start, lengths, repr(error))
        return SplitScan(scan_start, lengths, None)


def split_member(
    member: str, start: int, size: int, split_bytes: int
) -> Iterator[FileSplit]:
    end = start + size
    for offset in range(start, end, split_bytes):
        yield FileSplit(member, offset, min(split_bytes, end - offset), end)


def reconcile_scans(
    file: pa.NativeFile, scans: Iterable[tuple[FileSplit, SplitScan]]
) -> Iterator[SplitScan]:
    """Reconcile a member's speculative scans, given in split order, to match a sequential scan."""
    position = None
    for split, scan in scans:
        position = split.start if position is None else position
        if position < split.end:
            scan = scan if scan.entry == position else split.walk(file, position)
            yield scan
            if scan.error:
                return
            position += sum(scan.lengths)
