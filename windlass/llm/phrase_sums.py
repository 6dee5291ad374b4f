"""Aggregate phrase counts across tasks when nearly all phrases are rare.

Most bigrams occur once per task, so partial aggregation still leaves about one row each, and the
per-row JVM and shuffle overhead exceeds the cost of the phrase itself. Instead, each map task sorts
its phrases by hash and packs consecutive phrases into one row. Spark sorts those rows by their
first hash, so a reducer only buffers the phrases whose counts later rows can still increase.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from windlass.functions.times import floor_div
from windlass.llm.arrays import cut_bytes, flatten_bytes, slice_by_bytes, hash_texts
from windlass.llm.frames import Batches, map_batches

_MOST_PHRASES, _PHRASES_PER_ROW = 2**20, 32
_HASH_BITS, _RANGES_PER_TASK = 40, 4
_SLICE_BYTES = 2**18
_KEY_COLUMNS = ["lang", "phrase", "leftward"]
_PACKED_SCHEMA = (
    "lang string, leftward boolean, first_hash long, phrases string, counts binary"
)
_COUNTS_SCHEMA = "lang string, phrase string, leftward boolean, occurrences long"


def sum_counts(
    texts: DataFrame, count_fn: Callable[[Batches], Batches], least: int
) -> DataFrame:
    """Sum ``occurrences`` by ``lang``, ``phrase`` and ``leftward``, keeping totals >= ``least``.

    ``count_fn`` maps batches of ``texts`` to partial counts with those columns.
    """
    num_ranges = _RANGES_PER_TASK * int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    range_width = 2**_HASH_BITS // num_ranges + 1

    def combine_and_pack(batches: Batches) -> Batches:
        buffer: list[pa.Table] = []
        for partial_counts in count_fn(batches):
            buffer.append(pa.table(partial_counts))
            if sum(map(len, buffer)) >= _MOST_PHRASES:
                yield _packed(_merged(buffer), range_width)
                buffer = []
        if sum(map(len, buffer)):
            yield _packed(_merged(buffer), range_width)

    def reduce_counts(batches: Batches) -> Batches:
        buffer = []
        is_frequent = pc.field("occurrences") >= least
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["phrases"], _SLICE_BYTES)
        ):
            buffer.append(_unpack_counts(chunk))
            if sum(map(len, buffer[1:])) >= _MOST_PHRASES:
                sums = _merged(buffer)
                is_complete = (
                    _hash_phrases(sums["phrase"].combine_chunks())
                    < chunk["first_hash"][-1].as_py()
                )
                yield from sums.filter(is_complete).filter(is_frequent).to_batches()
                buffer = [sums.filter(~is_complete)]
        if buffer:
            yield from _merged(buffer).filter(is_frequent).to_batches()

    packed_df = map_batches(texts, combine_and_pack, _PACKED_SCHEMA)
    partitioned_df = packed_df.repartition(
        floor_div(packed_df["first_hash"], range_width)
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("first_hash"), reduce_counts, _COUNTS_SCHEMA
    )


def _merged(tables: Iterable[pa.Table]) -> pa.Table:
    groups = pa.concat_tables(tables).group_by(_KEY_COLUMNS, use_threads=False)
    sums = groups.aggregate([("occurrences", "sum")]).select(
        [*_KEY_COLUMNS, "occurrences_sum"]
    )
    return sums.rename_columns([*_KEY_COLUMNS, "occurrences"])


def _hash_phrases(phrases: pa.Array) -> np.ndarray:
    hashes = [
        hash_texts(phrases[row_slice])
        for row_slice in slice_by_bytes(phrases, _SLICE_BYTES // 4)
    ]
    return (np.concatenate(hashes) >> np.uint64(64 - _HASH_BITS)).view(np.int64)


def _packed(sums: pa.Table, range_width: int) -> pa.RecordBatch:
    """Pack newline-delimited phrases and uint32 counts into rows, each within one hash range."""
    languages, phrases, leftward = (
        sums[name].combine_chunks() for name in _KEY_COLUMNS
    )
    group_ids = (
        2 * languages.dictionary_encode().indices.to_numpy()
        + sums["leftward"].to_numpy()
    )
    hashes = _hash_phrases(phrases)
    order = np.argsort(group_ids.astype(np.int64) << _HASH_BITS | hashes)
    is_row_start = np.arange(len(order)) % _PHRASES_PER_ROW == 0
    is_row_start[1:] |= (np.diff(group_ids[order]) != 0) | (
        np.diff(hashes[order] // range_width) != 0
    )
    first_idx = order[is_row_start]
    offsets = np.append(np.flatnonzero(is_row_start), len(order))
    phrase_lists = pa.ListArray.from_arrays(
        offsets.astype(np.int32), phrases.take(order)
    )
    counts = sums["occurrences"].cast(pa.uint32()).to_numpy()[order]
    return pa.record_batch(
        {
            "lang": languages.take(first_idx),
            "leftward": leftward.take(first_idx),
            "first_hash": hashes[first_idx],
            "phrases": pc.binary_join(phrase_lists, "\n"),
            "counts": cut_bytes(counts, counts.itemsize * offsets),
        }
    )


def _unpack_counts(batch: pa.RecordBatch) -> pa.Table:
    phrase_lists = pc.split_pattern(batch["phrases"], "\n")
    parent_idx = pc.list_parent_indices(phrase_lists)
    counts = flatten_bytes(batch["counts"])[0].view("<u4")
    columns = [
        batch["lang"].take(parent_idx),
        phrase_lists.flatten(),
        batch["leftward"].take(parent_idx),
    ]
    return pa.table([*columns, counts.astype(np.int64)], [*_KEY_COLUMNS, "occurrences"])
