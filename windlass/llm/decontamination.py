"""Detect benchmark contamination in training documents using spaced seeds.

A spaced seed hashes the tokens at the 1s of a mask and ignores those at its 0s, so it still matches
a copy with a substituted word. Document seeds are joined to benchmark seeds, and each hit is then
verified by comparing the surrounding tokens.

A size-bounded Bloom filter drops nearly all seeds of clean text within the task that extracts them.
It has no false negatives, so a larger benchmark increases the join size but not the error rate.

Seeds from templated text occur in many items, so each hit would fan out to all of them. These hot
seeds are instead extended to every combination of context tokens that forms an overlap. Matching
extended hashes need no further verification, and items that share one are reported as a group.
"""

from __future__ import annotations

import itertools
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlass.frames import union_all
from windlass.llm.arrays import (
    SPACE,
    CodePoints,
    build_code_point_table,
    iter_code_points,
    hash_at_offsets,
    matrix_to_list_array,
    split_words,
)
from windlass.llm.bloom import BloomFilter
from windlass.llm.frames import (
    Batches,
    broadcast_if_small,
    join_lookup,
    map_batches,
    sanitize_text,
)
from windlass.operators.skew import lookup_join
from windlass.storage import ScratchScope, materialize

# A seed is a hot key if it occurs in the benchmark more than this many times.
_MOST_PLACES = 16
_SEEDS_SCHEMA = (
    "id long, seed long, mask int, position long, span int, tokens long, start long, end long, "
    "context array<int>"
)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Defines an overlap as ``window`` aligned tokens with at most ``substitutions`` mismatches.

    Tokens are lowercased runs of letters and digits; each Han or kana character is its own token.
    The ``masks`` must match every such window wherever the mismatches fall, or ``ValueError`` is
    raised. An item shorter than the required number of matching tokens must match in full, with no
    minimum length.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")

    def __post_init__(self) -> None:
        if not all(mask.startswith("1") and mask.endswith("1") for mask in self.masks):
            raise ValueError("A mask must begin and end with 1")
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in itertools.combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(f"No mask survives substitutions at {replaced}")

    @property
    def lead(self) -> int:
        """Maximum number of tokens that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))

    @property
    def agreeing(self) -> int:
        return self.window - self.substitutions

    def extensions(self, mask: str) -> list[int]:
        """Return a bitmask for each set of context positions extending the seed to an overlap."""
        seed_positions = {self.lead + offset for offset in _mask_offsets(mask)}
        candidates = {
            positions
            for start in range(self.lead + 1)
            for positions in itertools.combinations(
                range(start, start + self.window), self.agreeing
            )
        }
        return sorted(
            sum(1 << i for i in positions)
            for positions in candidates
            if seed_positions.issubset(positions)
        )


def benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find where ``documents`` (``doc_id``, ``text``) match ``benchmark`` (``item_id``, ``text``).

    Returns one row per ``doc_id``, ``item_id`` and alignment, with the overlap's ``start`` and
    ``end`` code point offsets in the document, its length in ``tokens``, and the item's total
    ``item_tokens``. Very short items can match by chance; filter on ``item_tokens`` to ignore them.

    A passage shared by many items produces a single row, with the first ``item_id``, the count
    ``n_items``, and an ``item_group`` whose members are listed by :func:`item_groups`.

    Null and empty texts never match, long texts are not truncated, and duplicate rows count once.
    Other columns are ignored, and empty input gives an empty result.
    """
    with ScratchScope() as scratch:
        index = _BenchmarkIndex(benchmark, seeds, scratch)
        bloom = BloomFilter.of(index.places, "seed", index.count)
        seed_filter = documents.sparkSession.sparkContext.broadcast(bloom)
        doc_seeds = _extract_seeds(
            documents, "doc_id", seeds, index.short_lengths, seed_filter, outside=0
        )
        doc_seeds = scratch.store(doc_seeds, "document-seeds")
        hits = index.hits(doc_seeds)
        alignment = F.col("position") - F.col("item_position")
        overlaps = hits.groupBy(
            "id", "item_id", "n_items", "item_group", alignment
        ).agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max(F.col("position") + F.col("span")) - F.min("position")).alias(
                "tokens"
            ),
            F.max("item_tokens").alias("item_tokens"),
        )
        columns = [
            F.col("id").alias("doc_id"),
            "item_id",
            "start",
            "end",
            "tokens",
            "item_tokens",
        ]
        return materialize(
            overlaps.select(*columns, "n_items", "item_group"), "benchmark-overlaps"
        )


def item_groups(benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()) -> DataFrame:
    """List every ``item_id`` in each ``item_group`` that :func:`benchmark_overlaps` can report."""
    with ScratchScope() as scratch:
        index = _BenchmarkIndex(benchmark, seeds, scratch)
        # Each extended seed of a group maps to all its members, so one seed per group is enough.
        by_group = index.groups.dropna(subset="item_group").groupBy("item_group")
        group_seeds = scratch.store(
            by_group.agg(F.min("seed").alias("seed")), "item-groups"
        )
        members = join_lookup(index.holders, group_seeds, "seed").select(
            "item_group", "item_id"
        )
        return materialize(members, "group-members")


def flag_contaminated(
    documents: DataFrame, overlaps: DataFrame, members: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and ``longest_overlap`` for each input row.

    If any overlap has an ``item_group``, ``members`` (from :func:`item_groups`) is required, and
    omitting it raises ``ValueError``. The member list is built once per distinct set of groups.
    """
    matches = overlaps.groupBy(F.col("doc_id").alias("found_id")).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.sort_array(F.collect_set("item_group")).alias("groups"),
        F.max("tokens").alias("longest"),
    )
    if not overlaps.dropna(subset="item_group").isEmpty():
        if members is None:
            raise ValueError(
                "Some overlaps name an item group; pass item_groups(benchmark) too"
            )
        matches = _expand_item_groups(materialize(matches, "found-items"), members)
    doc_ids = documents.select("doc_id")
    return doc_ids.join(
        matches, F.col("doc_id").eqNullSafe(F.col("found_id")), "left"
    ).select(
        "doc_id",
        F.col("longest").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
        F.coalesce("longest", F.lit(0)).alias("longest_overlap"),
    )


def drop_contaminated(documents: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Drop every row whose ``doc_id`` has an overlap, leaving the other rows unchanged."""
    matched_ids = broadcast_if_small(overlaps.select("doc_id"))
    return documents.join(
        matched_ids, documents["doc_id"].eqNullSafe(matched_ids["doc_id"]), "left_anti"
    )


def _expand_item_groups(matches: DataFrame, members: DataFrame) -> DataFrame:
    """Add the members of each row's ``groups`` to its ``item_ids``."""
    group_sets = (
        matches.select("groups")
        .distinct()
        .withColumn("item_group", F.explode("groups"))
    )
    member_lists = lookup_join(group_sets, members, ["item_group"]).groupBy("groups")
    member_lists = materialize(
        member_lists.agg(F.collect_set("item_id").alias("members")), "shared-items"
    )
    all_ids = F.array_union("item_ids", F.coalesce("members", "item_ids"))
    return lookup_join(matches, member_lists, ["groups"], "left").withColumn(
        "item_ids", F.sort_array(all_ids)
    )


class _BenchmarkIndex:
    """Index of benchmark seed occurrences (``places``) and short item sizes (``short_lengths``)."""

    def __init__(
        self, benchmark: DataFrame, seeds: SpacedSeeds, scratch: ScratchScope
    ) -> None:
        self._seeds, self._scratch = seeds, scratch
        all_seeds = _extract_seeds(
            benchmark, "item_id", seeds, range(1, seeds.agreeing), None, outside=1
        )
        is_spaced = F.col("mask") >= 0
        is_short = F.col("tokens") < seeds.agreeing
        is_applicable = F.when(is_spaced, ~is_short).otherwise(
            F.col("span") == F.col("tokens")
        )
        self.places = scratch.store(
            all_seeds.filter(is_applicable).drop("start", "end"), "benchmark-seeds"
        )
        lengths = F.collect_set(F.when(is_short, F.col("tokens")))
        self.count, self.short_lengths = self.places.agg(F.count("*"), lengths).first()
        hot_seeds = (
            self.places.groupBy("seed").count().filter(F.col("count") > _MOST_PLACES)
        )
        self._crowded = scratch.store(hot_seeds.select("seed"), "crowded-seeds")

    def hits(self, doc_seeds: DataFrame) -> DataFrame:
        """Join materialized document seeds to benchmark items, keeping those within an overlap."""
        item_seeds = self.places.select("id", "seed", "position", "tokens", "context")
        item_seeds = item_seeds.toDF(
            "item_id", "seed", "item_position", "item_tokens", "item_context"
        )
        ungrouped_columns = {
            "n_items": F.lit(1).cast("long"),
            "item_group": F.lit(None).cast("long"),
        }
        hot_seed_hits = []
        if not self._crowded.isEmpty():
            item_seeds = join_lookup(item_seeds, self._crowded, "seed", how="left_anti")
            hot_seed_hits.append(
                lookup_join(self._extended(doc_seeds), self.groups, ["seed"])
            )
        verified = lookup_join(doc_seeds, item_seeds, ["seed"]).filter(
            _has_matching_window(self._seeds)
        )
        return union_all([verified.withColumns(ungrouped_columns), *hot_seed_hits])

    @cached_property
    def holders(self) -> DataFrame:
        """Inverted index from each hot seed extension to the items that contain it."""
        by_item = self._extended(self.places).groupBy(
            "seed", F.col("id").alias("item_id")
        )
        min_exprs = [
            F.min(name).alias(f"item_{name}") for name in ("position", "tokens")
        ]
        return self._scratch.store(by_item.agg(*min_exprs), "extended-seeds")

    @cached_property
    def groups(self) -> DataFrame:
        """One row per hot seed extension, with its first item, item count and group ID."""
        first_item = F.min(F.struct("item_id", "item_position", "item_tokens")).alias(
            "first"
        )
        group_id = F.when(F.count("*") > 1, F.bit_xor(F.xxhash64("item_id"))).alias(
            "item_group"
        )
        by_seed = self.holders.groupBy("seed").agg(
            first_item, F.count("*").alias("n_items"), group_id
        )
        return self._scratch.store(
            by_seed.select("*", "first.*").drop("first"), "seed-groups"
        )

    def _extended(self, rows: DataFrame) -> DataFrame:
        """Keep only hot seeds and explode each into its extensions, rehashing ``seed``."""
        seeds = self._seeds
        by_mask = [
            F.lit(np.array(seeds.extensions(mask), np.int64)) for mask in seeds.masks
        ]
        # A short item's seed already covers the whole item, so it needs no extension.
        extensions = F.coalesce(
            F.get(F.array(*by_mask), "mask"), F.array(F.lit(0).cast("long"))
        )
        masked_context = [
            F.col("context")[i] * F.getbit("choice", F.lit(i))
            for i in range(seeds.lead + seeds.window)
        ]
        return (
            join_lookup(rows, self._crowded, "seed", how="left_semi")
            .withColumn("choice", F.explode(extensions))
            .withColumn("seed", F.xxhash64("seed", *masked_context))
            .drop("context", "choice")
        )


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LMN"
        else SPACE
    )


def _is_han_or_kana(codes: np.ndarray) -> np.ndarray:
    """Flag Han and kana code points, as these scripts are written without spaces."""
    return (codes >= 0x3040) & ((codes <= 0x9FFF) | (codes >= 0x20000))


def _extract_seeds(
    df: DataFrame,
    id_column: str,
    seeds: SpacedSeeds,
    short_lengths: Sequence[int],
    seed_filter: Broadcast | None,
    outside: int,
) -> DataFrame:
    """Extract the seeds that pass ``seed_filter``, with the hashes of their context tokens.

    Positions beyond the text are padded with ``outside``, a sentinel that equals no token hash.
    The contiguous masks for ``short_lengths`` have negative IDs.
    """
    masks = dict(enumerate(seeds.masks)) | {
        -length: "1" * length for length in short_lengths
    }

    def extract_from_chunk(chunk: CodePoints, ids: pa.Array) -> Batches:
        normalized = build_code_point_table(_normalize_char).take(chunk.codes)
        words = split_words(chunk, normalized, _is_han_or_kana(normalized))
        for mask_id, mask in masks.items():
            hashes = hash_at_offsets(
                words.hashes, _mask_offsets(mask), salt=mask_id % 2**32
            ).view(np.int64)
            positions = (
                np.arange(len(hashes))
                if seed_filter is None
                else seed_filter.value.passing(hashes)
            )
            row_indices = np.searchsorted(words.bounds, positions, "right") - 1
            in_bounds = positions + len(mask) <= words.bounds[row_indices + 1]
            positions = positions[in_bounds]
            row_indices = row_indices[in_bounds]
            if not len(positions):
                continue
            row_starts = words.bounds[row_indices]
            row_ends = words.bounds[row_indices + 1]
            context_indices = positions[:, None] + np.arange(-seeds.lead, seeds.window)
            tokens = (
                words.hashes.take(context_indices, mode="clip").astype(np.int32) | 2
            )
            tokens[
                (context_indices < row_starts[:, None])
                | (context_indices >= row_ends[:, None])
            ] = outside
            text_offsets = chunk.bounds[row_indices] + 1
            yield pa.record_batch(
                {
                    "id": ids.take(row_indices),
                    "seed": hashes[positions],
                    "mask": np.full(len(positions), mask_id, np.int32),
                    "position": positions - row_starts,
                    "span": np.full(len(positions), len(mask), np.int32),
                    "tokens": row_ends - row_starts,
                    "start": words.starts[positions] - text_offsets,
                    "end": words.ends[positions + len(mask) - 1] - text_offsets,
                    "context": matrix_to_list_array(tokens),
                }
            )

    def extract_from_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in iter_code_points(batch["text"]):
                yield from extract_from_chunk(chunk, batch["id"][chunk.rows])

    texts = df.select(
        F.col(id_column).cast("long").alias("id"), sanitize_text().alias("text")
    )
    return map_batches(texts, extract_from_batches, _SEEDS_SCHEMA)


def _has_matching_window(seeds: SpacedSeeds) -> Column:
    """Check whether any window containing the seed has enough matching tokens."""
    doc_context = F.col("context")
    item_context = F.col("item_context")
    matches = [
        (doc_context[i] == item_context[i]).cast("int")
        for i in range(seeds.lead + seeds.window)
    ]
    match_counts = [
        sum(matches[start : start + seeds.window]) for start in range(seeds.lead + 1)
    ]
    min_matches = F.least(F.lit(seeds.window - seeds.substitutions), "item_tokens")
    return F.array_max(F.array(*match_counts)) >= min_matches
