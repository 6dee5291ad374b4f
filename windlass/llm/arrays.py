"""Vectorized text processing on flat NumPy arrays, which avoids per-character Python overhead.

Batches are processed in slices that fit the CPU cache. A text is never split across slices, so a
task's memory usage scales with its longest text rather than its partition size.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
_SLICE_BYTES = 2**17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_at_offsets(
    hashes: np.ndarray, offsets: list[int], salt: int = 0
) -> np.ndarray:
    """Combine the hashes at ascending ``offsets`` from each position where all are in bounds."""
    count = max(len(hashes) - offsets[-1], 0)
    combined = np.full(count, salt, np.uint64)
    for offset in offsets:
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + count]
    return mix64(combined)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index repeated by its count, and each repeat's 0-based position in its group."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(counts)[parent_indices],
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For wide keys, sorting is faster than ``np.unique``."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of strings or blobs up to ``max_bytes``. An oversized value gets its own slice."""
    return slice_by_size(pc.binary_length(values).to_numpy() + 2, max_bytes)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices whose sizes sum to at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of non-null strings or blobs."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. The inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text. Texts must be non-null."""
    data, offsets = flatten_bytes(texts)
    _, positions = expand(np.diff(offsets))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix64((positions + 1 << 8 | data).view(np.uint64)), out=prefix_sums[1:])
    return mix64(np.diff(prefix_sums[offsets]))


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


@functools.cache
def build_code_point_table(rule: Callable[[str], int]) -> np.ndarray:
    """Build a lookup table by applying ``rule`` to every Unicode code point."""
    return np.fromiter(map(rule, map(chr, range(sys.maxunicode + 1))), np.uint32)


@dataclass(frozen=True)
class CodePoints:
    """Code points of texts padded with a space on each side. Text ``i`` starts at ``bounds[i]``."""

    rows: slice
    codes: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1


def iter_code_points(texts: pa.Array) -> Iterator[CodePoints]:
    """Yield the code points of non-null texts, one slice at a time."""
    for row_slice in slice_by_bytes(texts, _SLICE_BYTES):
        strings = texts[row_slice].to_pylist()
        codes = np.frombuffer(f" {'  '.join(strings)} ".encode("utf-32-le"), np.uint32)
        yield CodePoints(
            row_slice, codes, lengths_to_offsets([len(text) + 2 for text in strings])
        )


@dataclass(frozen=True)
class Words:
    """Words tokenized from :class:`CodePoints`. The words of text ``i`` start at ``bounds[i]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(
    texts: CodePoints, normalized: np.ndarray, is_standalone: np.ndarray | None = None
) -> Words:
    """Split ``normalized`` codes on spaces and hash the words. Each standalone code is its own word."""
    in_word = normalized != SPACE
    continues_word = in_word[1:] & in_word[:-1]
    if is_standalone is not None:
        continues_word &= ~(is_standalone[1:] | is_standalone[:-1])
    starts = np.flatnonzero(in_word[1:] & ~continues_word) + 1
    ends = np.flatnonzero(in_word[:-1] & ~continues_word) + 1
    word_offsets = lengths_to_offsets(ends - starts)[:-1]
    word_codes = normalized[in_word].astype(np.uint64)
    positions = np.arange(len(word_codes)) - np.repeat(word_offsets, ends - starts)
    word_codes |= positions.view(np.uint64) << np.uint64(32)
    hashes = mix64(np.add.reduceat(mix64(word_codes), word_offsets))
    return Words(hashes, starts, ends, np.searchsorted(starts, texts.bounds))
