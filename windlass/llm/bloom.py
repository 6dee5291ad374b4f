"""A size-bounded Bloom filter that lets tasks drop most non-matching rows before a shuffle.

It can produce false positives but no false negatives, so results are correct for any table size.
A saturated filter only increases the amount of data shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter uses 64 bits per hash, up to 32 MB. Each shift selects a different probe bit for a hash.
_FILTER_BITS = range(16, 29)
_PROBE_SHIFTS = (0, 12, 24, 36)


@dataclass(frozen=True)
class BloomFilter:
    cells: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, column: str, count: int) -> BloomFilter:
        """Build a filter from a column of about ``count`` uniformly distributed 64-bit hashes."""
        index_bits = min(
            max((64 * count).bit_length(), _FILTER_BITS[0]), _FILTER_BITS[-1]
        )
        probes = [
            F.shiftright(column, shift).bitwiseAND(2**index_bits - 1)
            for shift in _PROBE_SHIFTS
        ]
        bits_by_word = rows.select(F.explode(F.array(*probes)).alias("bit")).groupBy(
            F.shiftright("bit", 6).cast("int").alias("word")
        )
        word_masks = bits_by_word.agg(
            F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits")
        ).toArrow()
        bitset = np.zeros(2**index_bits // 64, "<i8")
        bitset[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
        return cls(bitset.view(np.uint8))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of possible matches. Each probe tests only the remaining candidates."""
        hashes, indices = hashes.view(np.int64), None
        for shift in _PROBE_SHIFTS:
            bit = hashes >> shift & len(self.cells) * 8 - 1
            hits = np.flatnonzero(
                self.cells.take(bit >> 3) >> (bit & 7).astype(np.uint8) & 1
            )
            hashes = hashes[hits]
            indices = hits if indices is None else indices[hits]
        return indices
