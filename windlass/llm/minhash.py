"""b-bit MinHash sketches of word shingles (Li and König, 2010)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from windlass.llm.arrays import (
    SPACE,
    build_code_point_table,
    iter_code_points,
    distinct,
    hash_at_offsets,
    mix64,
    matrix_to_list_array,
    split_words,
)
from windlass.llm.frames import map_texts

# The low bits of a bucket key hold its band index.
BAND_MASK = 0xFF
_SHINGLES_PER_STEP = 256
_TOLERANCE_STDDEVS = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for matching texts with Jaccard similarity of at least ``threshold_percent``.

    Texts are split on ASCII whitespace and compared as sets of word shingles. Only ASCII letters
    are lowercased. A text with fewer than ``shingle_words`` words produces a single shingle, and a
    text with no words produces none.

    With the defaults, a pair exactly at the threshold is missed by LSH banding with probability
    5e-6 and by the similarity estimate with probability about 1e-6. Both false negative rates drop
    quickly above the threshold.

    Attributes:
        permutations: Number of MinHash values in a signature; must be a multiple of 64.
        bits: Number of low-order bits stored per MinHash value.
        bands: Number of LSH bands. Each hashes ``band_rows`` full MinHash values to a bucket key.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    permutations: int = 256
    bits: int = 2
    bands: int = 32
    band_rows: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if self.permutations % 64 or self.bands * self.band_rows > self.permutations:
            raise ValueError(
                "permutations must be a multiple of 64 that covers all bands"
            )
        if not (0 < self.bands <= BAND_MASK and 0 < self.threshold_percent <= 100):
            raise ValueError(
                "bands must lie from 1 to 255, and threshold_percent from 1 to 100"
            )

    def sketch(self, text: Column | str = "text") -> Column:
        """Return a struct column of ``n_shingles``, LSH ``buckets`` and packed ``signature``."""
        return_type = (
            "struct<n_shingles long, buckets array<long>, signature array<long>>"
        )
        return map_texts(text, lambda texts: self.sketch_texts(texts), return_type)

    def sketch_texts(self, texts: pa.Array) -> pa.Array:
        multipliers = np.random.default_rng(self.seed).integers(
            2**64, size=self.permutations, dtype=np.uint64
        ) | np.uint64(1)
        shingle_counts = np.zeros(len(texts), np.int64)
        min_hashes = np.full((len(texts), self.permutations), 2**64 - 1, np.uint64)
        for row, hashes in self.shingle_hashes(texts):
            shingle_counts[row] = len(hashes)
            for start in range(0, len(hashes), _SHINGLES_PER_STEP):
                permuted = (
                    hashes[start : start + _SHINGLES_PER_STEP, None] * multipliers
                )
                np.minimum(min_hashes[row], permuted.min(axis=0), out=min_hashes[row])
        # Use the upper 32 bits as the hash value, since only those are well mixed.
        min_hashes >>= np.uint64(32)
        columns = [
            shingle_counts,
            matrix_to_list_array(self._buckets(min_hashes)),
            matrix_to_list_array(self._packed(min_hashes)),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "buckets", "signature"]
        )

    def shingle_hashes(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the row index and sorted distinct shingle hashes of each text that has words."""
        for chunk in iter_code_points(texts):
            words = split_words(
                chunk, build_code_point_table(_lowercase_ascii).take(chunk.codes)
            )
            shingles = hash_at_offsets(words.hashes, list(range(self.shingle_words)))
            for row, (start, end) in enumerate(
                pairwise(words.bounds), chunk.rows.start
            ):
                if end - start >= self.shingle_words:
                    yield row, distinct(shingles[start : end - self.shingle_words + 1])
                elif end > start:
                    yield row, hash_at_offsets(
                        words.hashes[start:end], [*range(end - start)], salt=1
                    )

    def largest_partners(self, size: int) -> np.ndarray:
        """Return the maximum size of a matching set for each prefix position of an ordered set.

        Each bound assumes that the first shared shingle is at that position. Positions with too
        few remaining shingles to reach the threshold are omitted.
        """
        percent = self.threshold_percent
        max_overlap = np.arange(size, -(-percent * size // 100) - 1, -1)
        return (100 + percent) * max_overlap // percent - size

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two signatures, correcting for b-bit collisions."""
        words_per_plane = self.permutations // 64
        mismatch_counts = []
        for word in range(words_per_plane):
            mismatch_bits = F.lit(0)
            for index in range(word, self.bits * words_per_plane, words_per_plane):
                mismatch_bits = mismatch_bits.bitwiseOR(
                    left[index].bitwiseXOR(right[index])
                )
            mismatch_counts.append(F.bit_count(mismatch_bits))
        return self._corrected(sum(mismatch_counts))

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute :meth:`estimate` pairwise between the rows of two signature matrices."""
        planes = (left[:, None] ^ right[None]).reshape(
            len(left), len(right), self.bits, -1
        )
        mismatch_bits = np.bitwise_or.reduce(planes, axis=2).view(np.uint64)
        return self._corrected(np.bitwise_count(mismatch_bits).sum(axis=2))

    @property
    def lowest_plausible_estimate(self) -> float:
        """Minimum estimate for a pair to be verified: the threshold minus an error margin."""
        collision_prob = 0.5**self.bits
        threshold = self.threshold_percent / 100
        match_prob = collision_prob + (1 - collision_prob) * threshold
        stddev = math.sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )
        return threshold - _TOLERANCE_STDDEVS * stddev

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the full shingle set used for exact verification."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*[words[offset:] for offset in range(width)])))

    def linked(self, left: set[bytes], right: set[bytes]) -> bool:
        overlap = len(left & right)
        return (
            100 * overlap
            >= self.threshold_percent * (len(left) + len(right) - overlap)
            > 0
        )

    def _corrected(self, mismatch_count: Column | np.ndarray) -> Column | np.ndarray:
        collision_prob = 0.5**self.bits
        return (1 - mismatch_count / self.permutations - collision_prob) / (
            1 - collision_prob
        )

    def _buckets(self, min_hashes: np.ndarray) -> np.ndarray:
        keys = np.zeros((len(min_hashes), self.bands), np.uint64)
        for row in range(self.band_rows):
            keys = mix64(
                keys + min_hashes[:, row * self.bands : (row + 1) * self.bands]
            )
        return keys.view(np.int64) & ~BAND_MASK | np.arange(self.bands)

    def _packed(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack MinHash values into consecutive bit planes, one per stored bit."""
        planes = [min_hashes.astype(np.uint8) >> bit & 1 for bit in range(self.bits)]
        return np.packbits(np.hstack(planes), axis=1).view(np.int64)


def _lowercase_ascii(character: str) -> int:
    if character in " \t\n\v\f\r":
        return SPACE
    return ord(character.lower() if character.isascii() else character)
