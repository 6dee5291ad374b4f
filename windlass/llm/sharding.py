"""Build sorted, size-balanced shards using histogram sort (Kalé and Krishnan, 1993).

No sampling is used. Each pass counts the exact bytes and rows below a set of probe keys across all
partitions. The next pass refines only the intervals whose splitters are still too far from their
targets. These passes read three numbers per row; the documents themselves are shuffled once.

The same search divides each shard into runs, one per task. The row count below every splitter is
known, so each run numbers its rows independently and no task has to sort a whole shard.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windlass.llm.frames import map_columns
from windlass.storage import staged

# Bytes counted for each row's id, in addition to its text.
ROW_OVERHEAD_BYTES = 8

_PROBES_PER_CELL = 64
# Bounds the number of probes and splitters; larger tables get longer runs instead.
_MAX_RUNS = 2**14

# A row's sort key and its tie-breaker, a non-negative hash of its id.
SortKey = tuple[int, int]


class Splitter(NamedTuple):
    """A range boundary. Rows with a sort key at or after ``place`` fall in the upper range."""

    rows_below: int
    bytes_below: int
    place: SortKey


class SplitTarget(NamedTuple):
    """A splitter's target byte offset (``bytes_below``) and allowed error (``slack``)."""

    bytes_below: Fraction
    slack: float

    def miss(self, splitter: Splitter) -> Fraction:
        return abs(splitter.bytes_below - self.bytes_below)


@dataclass(frozen=True)
class _HistogramCell:
    """The rows between two adjacent probes, bounded by the ``before`` and ``after`` splitters."""

    before: Splitter
    after: Splitter

    def probes(self, max_row_bytes: int) -> list[SortKey]:
        """Return probes that divide the cell evenly by key, or by tie-breaker if it has one key.

        Returns no probes if the rows are indistinguishable, or if they share a key and total at
        most ``max_row_bytes``.
        """
        (first_key, first_tie), (last_key, end_tie) = (
            self.before.place,
            self.after.place,
        )
        if first_key < last_key:
            return [(key, 0) for key in _evenly_spaced(first_key, last_key)]
        if self.after.bytes_below - self.before.bytes_below <= max_row_bytes:
            return []
        return [(first_key, tie) for tie in _evenly_spaced(first_tie, end_tie - 1)]


def document_bytes(text: Column | str = "text") -> Column:
    """Return the row size in bytes: the UTF-8 text length (0 for null) plus the id overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES


def shard_documents(
    documents: DataFrame,
    num_shards: int,
    *,
    key: Column | str | None = None,
    tolerance: float = 0.005,
    run_bytes: int = 2**27,
) -> DataFrame:
    """Assign a ``shard`` and a ``slot`` within it to each row of ``documents`` (``doc_id``, ``text``).

    Shards are range-partitioned by key, and slots are consecutive from 0. Each boundary is within
    ``tolerance`` times the shard size of its target, or as close as row sizes allow. Rows with the
    same key are contiguous, ordered by a hash of their id. They are split across shards only if the
    tolerance requires it and their total size exceeds the largest row, e.g. with many duplicates.

    Null texts count as empty, and a text larger than a shard may leave other shards empty. Rows
    with the same key and id get distinct slots in the same shard. Existing ``shard`` and ``slot``
    columns are overwritten; other columns are unchanged. Empty input gives empty output.
    ``documents`` is read twice.

    Args:
        key: Integer sort key, nulls first. Defaults to a hash of the text, which mixes the sources
            and co-locates identical texts.
        run_bytes: Approximate number of bytes sorted per task. Does not affect the result.
    """
    if num_shards < 1 or tolerance < 0 or run_bytes < 1:
        raise ValueError(
            "shards and run_bytes must be positive, and tolerance not negative"
        )
    spark = documents.sparkSession
    content_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    keyed = documents.select(
        F.coalesce(content_hash if key is None else key, F.lit(-(2**63)))
        .cast("long")
        .alias("key"),
        F.shiftrightunsigned(F.xxhash64("doc_id"), 2).alias("tie"),
        document_bytes().alias("bytes"),
        content_hash.alias("content"),
        F.struct("*").alias("row"),
    )
    with staged(keyed.select("key", "tie", "bytes"), "shard-keys") as keys:
        total_bytes, max_row_bytes = keys.agg(F.sum("bytes"), F.max("bytes")).first()
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_runs = num_shards * math.ceil(
            min(max((total_bytes or 0) / run_bytes, shuffle_partitions), _MAX_RUNS)
            / num_shards
        )
        shard_targets = _build_split_targets(total_bytes, num_shards, tolerance)
        splitters = find_splitters(
            keys,
            shard_targets + _build_split_targets(total_bytes, num_runs, 0.25),
            max_row_bytes,
        )

    run = _assign_run(
        spark, sorted(set(splitters)), sorted(splitters[: len(shard_targets)])
    )
    run_window = Window.partitionBy("run").orderBy("key", "tie", "content")
    numbered = (
        keyed.select("*", F.inline(F.array(run)))
        .repartitionById(len(set(splitters)) + 1, "run")
        .withColumn("slot", F.col("first_slot") + F.row_number().over(run_window) - 1)
    )
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return numbered.select(row.alias("row")).select("row.*")


def find_splitters(
    keys: DataFrame, targets: Sequence[SplitTarget], max_row_bytes: int
) -> list[Splitter]:
    """Find a splitter for each target, given each row's ``key``, ``tie`` and ``bytes``.

    A cell is always subdivided the same way, so each splitter is independent of the other targets.
    """
    resolved: dict[SplitTarget, Splitter] = {}
    probes: set[SortKey] = set()
    while pending := [target for target in targets if target not in resolved]:
        cells, probes = _build_histogram(keys, sorted(probes)), set()
        cell_offsets = [cell.before.bytes_below for cell in cells]
        for target in pending:
            cell = cells[bisect.bisect_right(cell_offsets, target.bytes_below) - 1]
            closest = min(cell.before, cell.after, key=target.miss)
            if target.miss(closest) <= target.slack or not (
                refined_probes := cell.probes(max_row_bytes)
            ):
                resolved[target] = closest
            else:
                probes |= {cell.before.place, *refined_probes, cell.after.place}
    return [resolved[target] for target in targets]


def _build_split_targets(
    total_bytes: int | None, num_partitions: int, tolerance: float
) -> list[SplitTarget]:
    if not total_bytes:
        return []
    partition_bytes = Fraction(total_bytes, num_partitions)
    return [
        SplitTarget(index * partition_bytes, tolerance * partition_bytes)
        for index in range(1, num_partitions)
    ]


def _build_histogram(
    keys: DataFrame, probes: Sequence[SortKey]
) -> list[_HistogramCell]:
    """Return the non-empty cells in key order. Each task shuffles only one row per cell."""
    broadcast_probes = keys.sparkSession.sparkContext.broadcast(
        _encode_sort_keys(probes)
    )
    cell_index = map_columns(
        ["key", "tie"],
        lambda key, tie: _search_sorted_keys(broadcast_probes.value, key, tie),
        "long",
    )
    cell_stats = keys.groupBy((cell_index if probes else F.lit(0)).alias("cell")).agg(
        F.count("*"),
        F.sum("bytes"),
        F.min("key"),
        F.min("tie"),
        F.max("key"),
        F.max("tie"),
    )
    cells, rows_below, bytes_below = [], 0, 0
    for _, num_rows, num_bytes, first_key, first_tie, last_key, last_tie in sorted(
        cell_stats.collect()
    ):
        before = Splitter(rows_below, bytes_below, (first_key, first_tie))
        rows_below = rows_below + num_rows
        bytes_below = bytes_below + num_bytes
        cells.append(
            _HistogramCell(
                before, Splitter(rows_below, bytes_below, (last_key, last_tie + 1))
            )
        )
    broadcast_probes.unpersist()
    return cells


def _assign_run(
    spark: SparkSession,
    splitters: Sequence[Splitter],
    shard_boundaries: Sequence[Splitter],
) -> Column:
    """Return a struct of each row's ``run`` and that run's ``shard`` and ``first_slot``."""
    run_starts = np.array([0, *[splitter.rows_below for splitter in splitters]])
    shard_starts = np.array(
        [0, *[boundary.rows_below for boundary in shard_boundaries]]
    )
    shard_ids = (np.searchsorted(shard_starts, run_starts, "right") - 1).astype(
        np.int32
    )
    columns = [
        np.arange(len(shard_ids), dtype=np.int32),
        shard_ids,
        run_starts - shard_starts[shard_ids],
    ]
    runs = pa.StructArray.from_arrays(columns, ["run", "shard", "first_slot"])
    splitter_keys = _encode_sort_keys([splitter.place for splitter in splitters])
    broadcast_lookup = spark.sparkContext.broadcast((runs, splitter_keys))

    def lookup_run(key: pa.Array, tie: pa.Array) -> pa.Array:
        run_table, sorted_keys = broadcast_lookup.value
        return run_table.take(_search_sorted_keys(sorted_keys, key, tie))

    return map_columns(
        ["key", "tie"], lookup_run, "struct<run int, shard int, first_slot long>"
    )


def _search_sorted_keys(
    sorted_keys: np.ndarray, key: pa.Array, tie: pa.Array
) -> pa.Array:
    """Count the ``sorted_keys`` that are less than or equal to each row's (key, tie) pair."""
    return pa.array(
        np.searchsorted(
            sorted_keys, _encode_sort_keys(np.column_stack([key, tie])), "right"
        )
    )


def _encode_sort_keys(sort_keys: Sequence[SortKey] | np.ndarray) -> np.ndarray:
    """Encode each (key, tie) pair as an order-preserving 16-byte string."""
    unsigned = np.asarray(sort_keys, np.int64).reshape(-1, 2).view(
        np.uint64
    ) ^ np.uint64(2**63)
    return unsigned.astype(">u8").view("S16").ravel()


def _evenly_spaced(first: int, last: int) -> list[int]:
    """Return evenly spaced integers from ``first`` (exclusive) to ``last`` (inclusive)."""
    step = (last - first) // _PROBES_PER_CELL + 1
    return list(range(first + step, last + 1, step))
