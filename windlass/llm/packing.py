"""Pack documents into fixed-length training sequences with a controlled source mixture.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1995).
Every round credits each queue with its share of one sequence. The queue emits as many whole runs
as its credit covers and carries the rest over as its deficit. The output is split into sequences.

A queue's cumulative output after any round can be computed from its own total and weight. A task
can therefore resume the schedule at any document, with exactly the deficit left by all earlier
sequences and partitions. Queue totals are kept in a DataFrame, so there can be as many sources as
documents. Token ids are shuffled once, into round order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windlass.functions.times import floor_div
from windlass.llm.arrays import (
    lengths_to_offsets,
    cut_bytes,
    expand,
    flatten_bytes,
    matrix_to_list_array,
    slice_by_size,
    slice_by_bytes,
)
from windlass.llm.frames import Batches, broadcast_if_small, map_batches, sanitize_text
from windlass.llm.token_ids import get_encoder
from windlass.llm.vocabulary import broadcast_tokenizer
from windlass.operators.skew import with_running_aggregates
from windlass.storage import materialize

# Tokenization needs over 10x the text size in memory, and workers do not release that memory.
_TEXT_SLICE_BYTES, _SLICE_BYTES = 2**21, 2**20
# Rounds are sorted in range buckets ("stretches") of at most this many tokens, several per task.
_STRETCH_TOKENS, _STRETCHES_PER_TASK = 2**22, 16
_QUEUED_SCHEMA = "doc_id long, source string, queue string, block int, ahead long, doc_tokens long, ids binary"
_PART_SCHEMA = "doc_id long, source string, start long, length long, doc_tokens long"
_TURNS_SCHEMA = f"{_PART_SCHEMA}, round long, place long, ids binary"
_PIECES_SCHEMA = f"{_PART_SCHEMA}, sequence_id long, offset long, ids binary"


class QueueParams(NamedTuple):
    """Per-document queue parameters: ``total`` tokens, ``weight`` and initial deficit.

    The initial deficit, ``head_start``, is a fraction of one run. It staggers identical queues so
    they do not all emit in the same round.
    """

    total: np.ndarray
    weight: np.ndarray
    head_start: np.ndarray

    def take(self, indices: np.ndarray) -> QueueParams:
        return QueueParams(*[values[indices] for values in self])


@dataclass(frozen=True)
class DeficitRoundRobinSchedule:
    """Deficit round-robin over queue classes with the given token ``totals`` and ``weights``.

    Queues within a class are weighted by their totals, so they drain at the same time. Their share
    of each round is then redistributed to the remaining queues by weight. Each queue is split into
    the fewest runs of at most ``run_tokens``, all of nearly equal length.
    """

    totals: np.ndarray
    weights: np.ndarray
    sequence_tokens: int
    run_tokens: int = 1

    def sent(self, queues: QueueParams, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue emits in the first ``rounds`` rounds."""
        num_runs = -(-queues.total // self.run_tokens)
        credit = (
            self._credit_per_weight(rounds) * queues.weight * (num_runs / queues.total)
        )
        runs_sent = np.minimum(np.floor(credit + queues.head_start), num_runs).astype(
            np.int64
        )
        return runs_sent * (queues.total // num_runs) + np.minimum(
            runs_sent, queues.total % num_runs
        )

    def round_of(self, queues: QueueParams, offsets: np.ndarray) -> np.ndarray:
        """Binary-search for the round that emits the token at each queue offset."""
        low = np.zeros(len(offsets), np.int64)
        for bit in reversed(
            range(int(self.totals.sum() // self.sequence_tokens).bit_length())
        ):
            low += (self.sent(queues, low + 2**bit) <= offsets) * 2**bit
        return low

    def turns(
        self, queues: QueueParams, offsets: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split documents by round and return each part's document index, round and length."""
        ends = offsets + lengths
        first_round = self.round_of(queues, offsets)
        last_round = self.round_of(queues, ends - 1)
        # If a document spans more rounds than it has tokens, look up each token's round instead.
        is_sparse = last_round - first_round >= lengths
        doc_idx, step = expand(
            np.where(is_sparse, lengths, last_round - first_round + 1)
        )
        rounds = first_round[doc_idx] + step
        sparse_mask = is_sparse[doc_idx]
        part_queues = queues.take(doc_idx)
        rounds[sparse_mask] = self.round_of(
            part_queues.take(sparse_mask),
            offsets[doc_idx[sparse_mask]] + step[sparse_mask],
        )
        start = np.maximum(self.sent(part_queues, rounds), offsets[doc_idx])
        sizes = np.minimum(self.sent(part_queues, rounds + 1), ends[doc_idx]) - start
        is_new_part = (sizes > 0) & ((step == 0) | (rounds != np.roll(rounds, 1)))
        return doc_idx[is_new_part], rounds[is_new_part], sizes[is_new_part]

    def _credit_per_weight(self, rounds: np.ndarray) -> np.ndarray:
        """Return the credit per unit weight once total credit reaches ``rounds`` sequences."""
        drained_at, drained_tokens, active_weight = self._phases
        tokens = rounds * self.sequence_tokens
        phase = np.searchsorted(drained_at[:-1], tokens, "right")
        credit = (tokens - drained_tokens[phase]) / active_weight[phase]
        phase_start_credit = np.append(0, np.sort(self.totals / self.weights))[phase]
        return np.where(
            tokens >= self.totals.sum(), np.inf, np.maximum(credit, phase_start_credit)
        )

    @cached_property
    def _phases(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Schedule phases, each ending when a queue class drains.

        For each phase: the cumulative tokens emitted by its end, the tokens of previously drained
        classes, and the total weight of the classes still active.
        """
        order = np.argsort(self.totals / self.weights, kind="stable")
        totals = self.totals[order]
        weights = self.weights[order]
        drained_tokens = lengths_to_offsets(totals)[:-1]
        active_weight = np.cumsum(weights[::-1])[::-1]
        drained_at = np.maximum.accumulate(
            drained_tokens + active_weight * totals / weights
        )
        return drained_at, drained_tokens, active_weight


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    sequence_tokens: int = 1024,
    shares: Mapping[str, float] | None = None,
    run_tokens: int = 512,
    end_id: int = 0,
) -> DataFrame:
    """Split ``documents`` (``doc_id``, ``text``, ``source``) into pieces of packed sequences.

    Each piece has ``doc_id``, ``source``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and its token ``ids`` as
    little-endian 32-bit integers. Every token belongs to exactly one piece, and only the last
    sequence may be incomplete.

    Every source, including null, has its own queue. Within a round, queues emit in source name
    order, nulls first. A null or empty text is encoded as just ``end_id``, and a long text spans as
    many sequences as needed. All rows, including duplicates, are packed in storage order. Other
    columns are ignored, and empty input produces empty output.

    Args:
        shares: Target fraction of each sequence by source, summing to at most 1. Unlisted sources
            split the remainder in proportion to their size, or are packed last if there is none.
            Defaults to each source's share of the corpus, which keeps the mixture constant.
        run_tokens: Approximate number of tokens a queue's deficit must cover before it emits. Over
            any number of sequences, a source deviates from its share by about one run. A value of
            1 gives every sequence the target mixture, but splits documents in each one.
    """
    shares = dict(shares or {})
    if min(sequence_tokens, run_tokens) < 1:
        raise ValueError("sequence_tokens and run_tokens must be positive")
    if any(share <= 0 for share in shares.values()) or sum(shares.values()) > 1 + 1e-9:
        raise ValueError("Shares must be positive and add up to 1 at most")
    source = F.make_valid_utf8(F.col("source").cast("string"))
    input_df = documents.select(
        F.col("doc_id").cast("long"),
        source.alias("source"),
        _queue_name(source).alias("queue"),
        sanitize_text().alias("text"),
    )
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    queued_df = materialize(
        _tokenize_and_enqueue(input_df, tokenizer, end_id), "token-queues"
    )
    blocks_df = materialize(_compute_block_offsets(queued_df), "queue-blocks")

    # Class 0 holds all sources without an explicit share. A near-zero weight schedules it last.
    explicit_queues = F.array(*[_queue_name(F.lit(name)) for name in shares]).cast(
        "array<string>"
    )
    queue_class = F.array_position(explicit_queues, F.col("queue")).cast("int")
    weights = np.array([max(1 - sum(shares.values()), 1e-18), *shares.values()], float)
    totals = np.zeros(len(weights), np.int64)
    for class_id, num_tokens in blocks_df.groupBy(queue_class).sum("tokens").collect():
        totals[class_id] = num_tokens
    weight_per_token = F.lit((weights / np.maximum(totals, 1)).tolist())[queue_class]
    positioned_df = queued_df.join(
        broadcast_if_small(blocks_df), ["queue", "block"]
    ).select(
        *["doc_id", "source", "doc_tokens", "total", "ids"],
        (F.col("block_start") + F.col("ahead")).alias("place"),
        (F.col("total") * weight_per_token).alias("weight"),
        ((F.pmod(F.xxhash64("queue"), F.lit(2**20)) + 0.5) / 2**20).alias("head_start"),
    )
    schedule = DeficitRoundRobinSchedule(totals, weights, sequence_tokens, run_tokens)
    return _split_into_sequences(
        _schedule_turns(positioned_df, schedule), sequence_tokens
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with padded ``input_ids`` and piece ``offsets``."""

    def concat_and_pad(batches: Batches) -> Batches:
        for batch in batches:
            content, _ = flatten_bytes(batch["blobs"].flatten())
            ids = np.full((len(batch), sequence_tokens), pad_id, np.int32)
            token_mask = (
                np.arange(sequence_tokens) < batch["tokens"].to_numpy()[:, None]
            )
            ids[token_mask] = content.view("<u4")
            yield batch.drop_columns("blobs").append_column(
                "input_ids", matrix_to_list_array(ids)
            )

    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        sorted_pieces["offset"].alias("offsets"),
        sorted_pieces["ids"].alias("blobs"),
    )
    schema = "sequence_id long, tokens long, offsets array<long>, input_ids array<int>"
    return map_batches(sequences_df, concat_and_pad, schema)


def _queue_name(source: Column) -> Column:
    """Return a non-null queue key that distinguishes a null source from an empty string."""
    return F.coalesce(F.concat(F.lit("+"), source), F.lit(""))


def _tokenize_and_enqueue(
    df: DataFrame, tokenizer: Broadcast, end_id: int
) -> DataFrame:
    """Tokenize each document and record its partition-local queue offset in ``ahead``."""

    def tokenize(batches: Batches) -> Batches:
        encoder = get_encoder(tokenizer.value)
        queue_sizes = Counter()
        for batch in _slice_batches(batches, "text", _TEXT_SLICE_BYTES):
            ids = encoder.encode(batch["text"], end_id)
            offsets = []
            token_counts = (
                pc.binary_length(ids).to_numpy().astype(np.int64)
                // encoder.dtype.itemsize
            )
            for queue, count in zip(batch["queue"].to_pylist(), token_counts.tolist()):
                offsets.append(queue_sizes[queue])
                queue_sizes[queue] += count
            partition_ids = np.full(
                len(batch), TaskContext.get().partitionId(), np.int32
            )
            passthrough_columns = {
                name: batch[name] for name in ("doc_id", "source", "queue")
            }
            new_columns = {
                "block": partition_ids,
                "ahead": offsets,
                "doc_tokens": token_counts,
                "ids": ids,
            }
            yield pa.record_batch(passthrough_columns | new_columns)

    return map_batches(df, tokenize, _QUEUED_SCHEMA)


def _compute_block_offsets(queued_df: DataFrame) -> DataFrame:
    """Compute each block's start offset in its queue, windowing over only one row per block."""
    sizes_df = queued_df.groupBy("queue", "block").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    queue_window = Window.partitionBy("queue")
    start = F.sum("tokens").over(queue_window.orderBy("block")) - F.col("tokens")
    return sizes_df.withColumns(
        {"block_start": start, "total": F.sum("tokens").over(queue_window)}
    )


def _schedule_turns(
    positioned_df: DataFrame, schedule: DeficitRoundRobinSchedule
) -> DataFrame:
    """Split documents into per-round parts and assign each its global token ``position``."""
    num_partitions = int(
        positioned_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tokens_per_bucket = min(
        schedule.totals.sum() // (num_partitions * _STRETCHES_PER_TASK), _STRETCH_TOKENS
    )
    rounds_per_bucket = max(int(tokens_per_bucket) // schedule.sequence_tokens, 1)

    def compute_turns(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        queues = QueueParams(*[batch[name].to_numpy() for name in QueueParams._fields])
        return schedule.turns(
            queues, batch["place"].to_numpy(), batch["doc_tokens"].to_numpy()
        )

    def count_bucket_tokens(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["doc_tokens"].to_numpy(), _SLICE_BYTES // 2
            ):
                _, rounds, lengths = compute_turns(batch[row_slice])
                buckets, bucket_idx = np.unique(
                    rounds // rounds_per_bucket, return_inverse=True
                )
                token_counts = np.bincount(bucket_idx, lengths).astype(np.int64)
                yield pa.record_batch({"stretch": buckets, "tokens": token_counts})

    def split_documents(batches: Batches) -> Batches:
        for batch in _slice_batches(batches, "ids", _SLICE_BYTES):
            doc_idx, rounds, lengths = compute_turns(batch)
            sort_columns = {"round": rounds, "place": batch["place"].take(doc_idx)}
            yield _split_into_parts(
                batch,
                np.zeros(len(batch), np.int64),
                "doc_tokens",
                doc_idx,
                lengths,
                sort_columns,
            )

    partial_sizes_df = map_batches(
        positioned_df.drop("ids"), count_bucket_tokens, "stretch long, tokens long"
    )
    sizes_df = materialize(
        partial_sizes_df.groupBy("stretch").agg(F.sum("tokens").alias("tokens")),
        "rounds",
    )
    single_group_df = sizes_df.withColumn("all", F.lit(0))
    block = floor_div(F.col("stretch"), 2**12)
    offsets_df = with_running_aggregates(
        single_group_df,
        ["all"],
        ["stretch"],
        block,
        {"before": ("sum", sizes_df.tokens)},
    )
    offsets_df = materialize(offsets_df.select("stretch", "before"), "stretch-starts")
    bucket_window = Window.partitionBy("stretch").orderBy("round", "source", "place")
    running_total = F.sum("length").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        map_batches(positioned_df, split_documents, _TURNS_SCHEMA)
        .withColumn("stretch", floor_div(F.col("round"), rounds_per_bucket))
        .withColumn("position", running_total - F.col("length"))
        .join(broadcast_if_small(offsets_df), "stretch")
        .withColumn("position", F.col("before") + F.col("position"))
        .drop("stretch", "round", "place", "before")
    )


def _split_into_sequences(turns_df: DataFrame, seq_len: int) -> DataFrame:
    def split_turns(batches: Batches) -> Batches:
        for batch in _slice_batches(batches, "ids", _SLICE_BYTES):
            starts = batch["position"].to_numpy()
            ends = starts + batch["length"].to_numpy()
            parent_idx, step = expand((ends - 1) // seq_len - starts // seq_len + 1)
            sequence_ids = starts[parent_idx] // seq_len + step
            piece_starts = np.maximum(starts[parent_idx], sequence_ids * seq_len)
            lengths = (
                np.minimum(ends[parent_idx], (sequence_ids + 1) * seq_len)
                - piece_starts
            )
            position_columns = {
                "sequence_id": sequence_ids,
                "offset": piece_starts % seq_len,
            }
            yield _split_into_parts(
                batch,
                batch["start"].to_numpy(),
                "length",
                parent_idx,
                lengths,
                position_columns,
                "<u4",
            )

    return map_batches(turns_df, split_turns, _PIECES_SCHEMA)


def _split_into_parts(
    batch: pa.RecordBatch,
    starts: np.ndarray,
    size_column: str,
    parent_idx: np.ndarray,
    lengths: np.ndarray,
    extra_columns: Mapping[str, object],
    id_dtype: str | None = None,
) -> pa.RecordBatch:
    """Split token id rows, beginning at document offsets ``starts``, into parts of ``lengths``."""
    (content, _), offsets = flatten_bytes(batch["ids"]), lengths_to_offsets(lengths)
    ids = content.view(f"<u{len(content) // offsets[-1]}")
    ids = ids if id_dtype is None else ids.astype(id_dtype)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(parent_idx),
            "source": batch["source"].take(parent_idx),
            "start": starts[parent_idx]
            + offsets[:-1]
            - lengths_to_offsets(batch[size_column].to_numpy())[parent_idx],
            "length": lengths,
            "doc_tokens": batch["doc_tokens"].take(parent_idx),
            **extra_columns,
            "ids": cut_bytes(ids, offsets * ids.itemsize),
        }
    )


def _slice_batches(batches: Batches, column: str, max_bytes: int) -> Batches:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch[column], max_bytes)
    )
