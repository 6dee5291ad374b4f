"""Candidate buckets for boilerplate-heavy texts, using prefix filtering (Xiao et al., 2008).

LSH band buckets group texts by shared content, so a common licence puts them all in one bucket.
Prefix filtering instead sorts each shingle set by frequency, rarest first. Any two sets that meet
the similarity threshold share a shingle in their prefixes, so only prefix shingles are used as
bucket keys. Common boilerplate sorts after the prefix and creates no buckets.

Any ordering that is consistent across texts preserves recall. Frequencies are therefore estimated
with a fixed-size counter table, where hash collisions can cost time but cannot change the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windlass.llm.arrays import slice_by_bytes
from windlass.llm.frames import Batches, join_lookup, map_batches, sum_tables
from windlass.llm.minhash import MinHash
from windlass.storage import ScratchScope

_COUNTER_BITS = 20
_SLICE_BYTES = 2**20


def rare_shingle_buckets(
    texts: DataFrame, minhash: MinHash, scratch: ScratchScope
) -> DataFrame:
    """Bucket texts by their rarest shingles, returning ``bucket``, ``node`` and ``n_shingles``.

    ``texts`` must be materialized and have ``node``, ``component`` and ``text`` columns. Any two
    near-duplicate texts in different components share a bucket.
    """

    def count_shingles(batches: Batches, counters: np.ndarray) -> None:
        for batch in batches:
            for _, shingles in minhash.shingle_hashes(batch["text"]):
                counters[_counter_index(shingles)] += 1

    broadcast_counts = texts.sparkSession.sparkContext.broadcast(
        sum_tables(texts, count_shingles, 2**_COUNTER_BITS)
    )

    def extract_prefixes(batch: pa.RecordBatch) -> pa.RecordBatch:
        entries = []
        for row_index, shingles in minhash.shingle_hashes(batch["text"]):
            max_match_sizes = minhash.largest_partners(len(shingles))
            prefix_indices = np.argsort(
                broadcast_counts.value[_counter_index(shingles)], kind="stable"
            )[: len(max_match_sizes)]
            entry_columns = np.broadcast_arrays(
                row_index,
                len(shingles),
                shingles[prefix_indices].view(np.int64),
                max_match_sizes,
            )
            entries.append(np.stack(entry_columns))
        row_indices, *columns = np.hstack(entries)
        prefix_columns = dict(zip(["n_shingles", "bucket", "largest_partner"], columns))
        id_columns = {
            name: batch[name].take(row_indices) for name in ("node", "component")
        }
        return pa.record_batch(id_columns | prefix_columns)

    def iter_prefix_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield from (
                extract_prefixes(batch[row_slice])
                for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES)
            )

    schema = (
        "node long, component long, n_shingles long, bucket long, largest_partner long"
    )
    prefix_entries = scratch.store(
        map_batches(texts, iter_prefix_batches, schema), "early-shingles"
    )
    bucket_stats = prefix_entries.groupBy("bucket").agg(
        F.min("n_shingles").alias("shortest"),
        F.max("largest_partner").alias("reach"),
        (F.min("component") < F.max("component")).alias("mixed"),
    )
    candidate_buckets = bucket_stats.filter("mixed AND shortest <= reach").select(
        "bucket", "shortest"
    )
    members = join_lookup(
        prefix_entries, scratch.store(candidate_buckets, "rare-buckets"), "bucket"
    )
    return members.filter("shortest <= largest_partner").select(
        "bucket", "node", "n_shingles"
    )


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return shingles >> np.uint64(64 - _COUNTER_BITS)
