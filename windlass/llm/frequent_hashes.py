"""Prune infrequent items by hash to avoid shuffling their text.

This is the first pass of the Park-Chen-Yu (PCY) algorithm. Items are counted by hash bucket, and a
bucket's count is an upper bound on the count of any item in it. Collisions can therefore cause
false positives, but never false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from windlass.llm.arrays import mix64
from windlass.llm.bloom import BloomFilter
from windlass.llm.frames import Batches, map_batches
from windlass.storage import staged

# Buckets are shuffled and counted in blocks, sized so that an offset within one fits a smallint.
_BLOCK_BUCKETS = 2**15


@dataclass(frozen=True)
class FrequentHashes:
    """The number of hash ``buckets`` and a Bloom filter (``full``) of the frequent ones."""

    buckets: int
    full: BloomFilter

    @classmethod
    def of(
        cls,
        df: DataFrame,
        hash_batches: Callable[[Batches], Iterator],
        max_items: int,
        min_count: int,
    ) -> FrequentHashes:
        """Build a filter that passes all hashes seen at least ``min_count`` times, and few others.

        ``hash_batches`` yields arrays of 64-bit hashes for batches of ``df``, up to ``max_items``
        hashes in total. The number of buckets scales with ``max_items``, so that the average bucket
        count is at most half of ``min_count``.
        """
        num_buckets = _BLOCK_BUCKETS * (
            2 * max_items // (min_count * _BLOCK_BUCKETS) + 1
        )

        def emit_bucket_hits(batches: Batches) -> Batches:
            for hashes in filter(len, hash_batches(batches)):
                yield _group_hits_by_block(hashes % np.uint64(num_buckets), min_count)

        def find_frequent_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(_BLOCK_BUCKETS, np.int64)
            for batch in batches:
                block_start = batch["block"][0].as_py() * _BLOCK_BUCKETS
                np.add.at(counts, batch["hits"].flatten().to_numpy(), 1)
            bucket_ids = block_start + np.flatnonzero(counts >= min_count)
            yield pa.record_batch(
                {"hash": mix64(bucket_ids.astype(np.uint64)).astype(np.int64)}
            )

        hits = map_batches(df, emit_bucket_hits, "block long, hits array<smallint>")
        frequent_buckets = hits.groupBy("block").applyInArrow(
            find_frequent_buckets, "hash long"
        )
        with staged(frequent_buckets, "full-buckets") as staged_df:
            return cls(
                num_buckets, BloomFilter.of(staged_df, "hash", staged_df.count())
            )

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be frequent."""
        return self.full.passing(mix64(hashes % np.uint64(self.buckets)))


def _group_hits_by_block(hits: np.ndarray, min_count: int) -> pa.RecordBatch:
    """Return one row per block with hits, capped per bucket at the ``min_count`` threshold."""
    buckets, counts = np.unique(hits.astype(np.int64), return_counts=True)
    blocks, offsets = np.divmod(
        buckets.repeat(np.minimum(counts, min_count)), _BLOCK_BUCKETS
    )
    starts = np.flatnonzero(np.diff(blocks, prepend=-1))
    hit_lists = pa.ListArray.from_arrays(
        np.append(starts, len(offsets)), offsets.astype(np.int16)
    )
    return pa.record_batch({"block": blocks[starts], "hits": hit_lists})
