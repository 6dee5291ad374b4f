"""Near-duplicate detection using LSH banding, b-bit MinHash estimates and exact verification.

Identical texts are collapsed into one graph node. Edges between nodes that share an LSH bucket are
then found in two passes:

1. Compare each node with the bucket's pivot, its shortest text. This is linear in the bucket size
   and connects even very large groups of near duplicates.
2. Exhaustively search buckets that still span several connected components. Each is partitioned
   into bounded-size tiles, where signatures from different components are compared by popcount.

Buckets are never truncated, and pairs within a component are not rechecked. Texts are fetched only
for pairs that pass the estimate filter, once per tile, and only edges that merge components are
kept.

A skewed bucket with many unconnected members, such as short texts dominated by the same licence,
would make the second pass quadratic. Its members are instead rebucketed by their rarest shingles,
which loses no edges, and the second pass runs on the new buckets.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from windlass.llm.arrays import list_array_to_matrix
from windlass.llm.components import connected_components
from windlass.llm.frames import (
    broadcast_if_small,
    join_lookup,
    text_digest,
    sanitize_text,
    join_findings,
)
from windlass.llm.minhash import BAND_MASK, MinHash
from windlass.llm.rare_shingles import rare_shingle_buckets
from windlass.storage import ScratchScope, materialize

# Minimum weight per text, in shingles, so that blocks are bounded in row count as well as bytes.
_MIN_WEIGHT = 256
_ROWS_PER_STEP = 32
# Maximum rare-shingle bucket keys stored per text, used to deduplicate pairs across tiles.
_KNOWN_RARE_BUCKETS = 32
_REQUESTS_SCHEMA = pa.schema(
    {"tile": pa.int64(), "node": pa.int64(), "partners": pa.list_(pa.int64())}
)
_LINKS_SCHEMA = pa.schema({"node": pa.int64(), "parent": pa.int64()})


def near_duplicate_groups(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    block_shingles: int = 400_000,
    crowd_nodes: int = 128,
) -> DataFrame:
    """Assign each row of ``documents`` (``doc_id``, ``text``) to a near-duplicate group.

    Returns ``doc_id``, the text's ``digest`` and ``n_shingles``, ``component_id`` (the smallest id
    in the connected component) and ``kept`` (whether ``doc_id`` equals ``component_id``).

    Null texts and texts with no words never match. Each row is evaluated on its own text, so
    duplicate input rows produce duplicate output rows. ``component_id`` is null only if the group
    has no non-null id. Extra columns are ignored, and empty input produces empty output.
    ``documents`` is scanned up to four times.

    Args:
        block_shingles: Approximate number of shingles per block (one side of a tile). Bounds task
            memory and does not affect the result.
        crowd_nodes: Skew threshold. Buckets with more than this many texts outside their largest
            component are rebucketed by rare shingles. Only affects how the work is partitioned.
    """
    with ScratchScope() as scratch:
        digest = text_digest().alias("digest")
        sketch = minhash.sketch().alias("sketch")
        with_sketch = documents.select("doc_id", digest, sketch)
        sketches = scratch.store(
            with_sketch.select("doc_id", "digest", "sketch.*"), "sketches"
        )
        nodes = scratch.store(_distinct_texts(sketches), "distinct-texts")
        builder = _SimilarityGraphBuilder(
            documents, nodes, minhash, block_shingles, crowd_nodes, scratch
        )
        min_ids = _min_component_ids(nodes, builder.components(), scratch)
        with_min_id = join_lookup(
            sketches.drop("buckets", "signature"), min_ids, "digest", how="left"
        )
        groups = with_min_id.select(
            "doc_id",
            "digest",
            "n_shingles",
            F.coalesce("first_id", "doc_id").alias("component_id"),
        )
        is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
        return materialize(groups.withColumn("kept", is_kept), "near-duplicate-groups")


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group, choosing the smallest id."""
    groups = near_duplicate_groups(documents, minhash)
    keep_flags = groups.groupBy("doc_id", "digest").agg(F.first("kept").alias("kept"))
    kept_id_counts = (
        groups.where("kept").groupBy(F.col("doc_id").alias("repeated_id")).count()
    )
    repeated_ids = materialize(kept_id_counts.where("count > 1"), "repeats")
    with_counts = keep_flags.join(
        repeated_ids, F.col("doc_id").eqNullSafe(F.col("repeated_id")), "left"
    )
    duplicates = materialize(
        with_counts.where(~F.col("kept") | F.col("count").isNotNull()), "duplicates"
    )
    joined, is_kept = join_findings(documents, duplicates, "kept")
    temp_column = joined.columns[-1]
    unique_docs = joined.where(is_kept.isNull()).drop(temp_column)
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        joined.where(is_kept).drop(temp_column).dropDuplicates(["doc_id"])
    )


def _distinct_texts(sketches: DataFrame) -> DataFrame:
    sketch_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "buckets", "signature")
    ]
    by_digest = sketches.where("n_shingles > 0").groupBy("digest")
    texts = by_digest.agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)
    return texts.withColumns(
        {"node": F.monotonically_increasing_id(), "weight": _weight()}
    )


def _weight() -> Column:
    return F.greatest("n_shingles", F.lit(_MIN_WEIGHT))


def _min_component_ids(
    nodes: DataFrame, components: DataFrame, scratch: ScratchScope
) -> DataFrame:
    """Map each text's ``digest`` to ``first_id``, the smallest document id in its component."""
    roots = nodes.join(broadcast_if_small(components), "node", "left").select(
        "digest", "doc_id", F.coalesce("component", "node").alias("root")
    )
    roots = scratch.store(roots, "roots")
    component_stats = roots.groupBy("root").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("size")
    )
    min_ids = scratch.store(
        component_stats.where("size > 1").drop("size"), "group-names"
    )
    first_id = F.coalesce("first_id", "doc_id").alias("first_id")
    with_min_id = join_lookup(roots, min_ids, "root", how="left")
    return scratch.store(with_min_id.select("digest", first_id), "first-ids")


@dataclass(frozen=True)
class _SimilarityGraphBuilder:
    """Builds the similarity graph over ``nodes`` and computes its connected components.

    A verification request is a row listing the candidate ``partners`` of a ``node`` in a ``tile``.
    """

    documents: DataFrame
    nodes: DataFrame
    minhash: MinHash
    block_shingles: int
    crowd_nodes: int
    scratch: ScratchScope

    def components(self) -> DataFrame:
        members = self.scratch.store(self._bucket_members(), "bucket-members")
        pivot_components = connected_components(
            self._confirm(self._pivot_requests(members)), self.scratch
        )
        null_rare_buckets = F.lit(None).cast("array<long>").alias("rare_buckets")
        members = members.where("size > 2").select(
            "bucket", "node", "weight", null_rare_buckets
        )
        unresolved_buckets = self._unsettled(members, pivot_components)
        is_skewed = F.col("rest_nodes") > self.crowd_nodes
        if (
            skewed_buckets := unresolved_buckets.where(is_skewed).select("bucket")
        ).count():
            rare_members = self._rare_members(
                join_lookup(members, skewed_buckets, "bucket", how="left_semi"),
                pivot_components,
            )
            members = members.unionByName(rare_members)
            unresolved_buckets = unresolved_buckets.where(~is_skewed).union(
                self._unsettled(rare_members, pivot_components)
            )
        new_edges = self._confirm(
            self._tile_requests(members, unresolved_buckets, pivot_components)
        )
        if new_edges.isEmpty():
            return pivot_components
        return connected_components(
            pivot_components.toDF("node", "parent").union(new_edges), self.scratch
        )

    def _bucket_members(self) -> DataFrame:
        node_buckets = self.nodes.select(
            "node", "n_shingles", F.explode("buckets").alias("bucket")
        )
        # Use the shortest text as the pivot: texts that match on boilerplate alone also match the
        # text with the least other content.
        pivot_sort_key = F.shiftleft("n_shingles", 32) + F.shiftrightunsigned(
            F.xxhash64("node"), 32
        )
        bucket_stats = node_buckets.groupBy("bucket").agg(
            F.min_by("node", pivot_sort_key).alias("pivot"), F.count("*").alias("size")
        )
        shared_buckets = self.scratch.store(
            bucket_stats.where("size > 1"), "shared-buckets"
        )
        return join_lookup(
            node_buckets, shared_buckets, "bucket", uses="size"
        ).withColumn("weight", _weight())

    def _rare_members(
        self, skewed_members: DataFrame, components: DataFrame
    ) -> DataFrame:
        texts = self.scratch.store(
            _with_component(self._texts_of(skewed_members), components), "crowd"
        )
        members = rare_shingle_buckets(texts, self.minhash, self.scratch)
        sorted_buckets = F.sort_array(F.collect_list("bucket")).alias("own")
        by_node = members.groupBy("node", _weight().alias("weight")).agg(sorted_buckets)
        lowest_buckets = F.slice("own", 1, _KNOWN_RARE_BUCKETS).alias("rare_buckets")
        exploded = by_node.select("*", lowest_buckets).withColumn(
            "bucket", F.explode("own")
        )
        return self.scratch.store(exploded.drop("own"), "rare-members")

    def _pivot_requests(self, members: DataFrame) -> DataFrame:
        signatures = self.nodes.select("node", "signature")
        candidates = (
            members.where("node != pivot").select("node", "pivot", "weight").distinct()
        )
        candidates = self.scratch.store(candidates, "pivot-candidates")
        with_pivot = join_lookup(
            candidates, signatures.toDF("pivot", "pivot_signature"), "pivot"
        )
        pairs = with_pivot.join(signatures, "node")
        estimate = self.minhash.estimate(F.col("signature"), F.col("pivot_signature"))
        filtered_pairs = pairs.where(estimate >= self.minhash.lowest_plausible_estimate)
        # Each node has at most one pivot per band. Nodes with the same minimum pivot share tiles.
        node_pivots = filtered_pairs.groupBy("node").agg(
            F.collect_list("pivot").alias("partners"),
            F.min("pivot").alias("lowest"),
            (F.first("weight") + F.sum("weight")).alias("load"),
        )
        node_pivots = self.scratch.store(node_pivots, "pivot-pairs")
        block_counts = node_pivots.groupBy("lowest").agg(
            self._blocks(F.sum("load")).alias("blocks")
        )
        tile_id = F.xxhash64("lowest", _block_id(F.col("blocks"))).alias("tile")
        with_block_count = join_lookup(
            node_pivots, self.scratch.store(block_counts, "pivot-blocks"), "lowest"
        )
        requests = with_block_count.select(tile_id, "node", "partners")
        pivot_rows = requests.select(
            "tile", F.explode("partners"), F.array().cast("array<long>")
        )
        by_tile_node = requests.union(pivot_rows).groupBy("tile", "node")
        return by_tile_node.agg(F.max("partners").alias("partners"))

    def _unsettled(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Return the buckets that still span multiple components, with their block counts."""
        by_component = _with_component(members, components).groupBy(
            "bucket", "component"
        )
        component_stats = by_component.agg(
            F.sum("weight").alias("weight"), F.count("*").alias("nodes")
        )
        fits_one_block = F.sum("weight") <= self.block_shingles
        bucket_stats = component_stats.groupBy("bucket").agg(
            (F.sum("nodes") - F.max("nodes")).alias("rest_nodes"),
            F.when(
                ~fits_one_block, F.max_by("component", F.struct("weight", "component"))
            ).alias("main"),
            F.when(fits_one_block, 0)
            .otherwise(self._blocks(F.max("weight")))
            .alias("main_blocks"),
            self._blocks(F.sum("weight") - F.max("weight")).alias("rest_blocks"),
        )
        return self.scratch.store(
            bucket_stats.where("rest_nodes > 0"), "unsettled-buckets"
        )

    def _tile_requests(
        self, members: DataFrame, unresolved_buckets: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Generate verification requests for each unresolved bucket.

        Nodes outside the bucket's main component are compared with each other and with its nodes.
        """
        in_main = F.col("component").eqNullSafe(F.col("main"))
        rest_blocks = F.col("rest_blocks")
        main_blocks = F.col("main_blocks")
        block = F.when(in_main, rest_blocks + _block_id(main_blocks)).otherwise(
            _block_id(rest_blocks)
        )
        paired_block = F.explode(
            F.sequence(
                F.lit(0), rest_blocks + F.when(in_main, 0).otherwise(main_blocks) - 1
            )
        )
        tiled = (
            _with_component(
                join_lookup(members, unresolved_buckets, "bucket"), components
            )
            .join(self.nodes.select("node", "buckets", "signature"), "node")
            .withColumn("block", block)
            .withColumn("opposite", paired_block)
            .select(
                "bucket",
                F.least("block", "opposite").alias("low"),
                F.greatest("block", "opposite").alias("high"),
                *["block", "node", "component", "buckets", "rare_buckets", "signature"],
            )
        )
        minhash = self.minhash
        return tiled.groupBy("bucket", "low", "high").applyInArrow(
            lambda tile: _find_candidate_pairs(tile, minhash),
            from_arrow_schema(_REQUESTS_SCHEMA),
        )

    def _confirm(self, requests: DataFrame) -> DataFrame:
        """Fetch the candidate texts and store the edges that pass exact Jaccard verification."""
        requests = self.scratch.store(requests, "requests")
        if requests.isEmpty():
            return requests.select("node", F.col("node").alias("parent"))
        binary_texts = self._texts_of(requests).select(
            "node", F.col("text").cast("binary")
        )
        tiles = binary_texts.join(requests, "node").groupBy("tile")
        minhash = self.minhash
        edges = tiles.applyInArrow(
            lambda tile: _verify_candidate_pairs(tile, minhash),
            from_arrow_schema(_LINKS_SCHEMA),
        )
        return self.scratch.store(edges.distinct(), "links")

    def _texts_of(self, requested_nodes: DataFrame) -> DataFrame:
        node_keys = self.nodes.join(requested_nodes, "node", "left_semi").select(
            "doc_id", "digest", "node"
        )
        joined, node = join_findings(
            self.documents.select("doc_id", "text"),
            self.scratch.store(node_keys, "needed"),
            "node",
        )
        matched = joined.where(node.isNotNull())
        return matched.select(
            node.alias("node"), sanitize_text().alias("text")
        ).dropDuplicates(["node"])

    def _blocks(self, weight: Column) -> Column:
        return F.ceil(weight / self.block_shingles)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(broadcast_if_small(components), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks)


def _find_candidate_pairs(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return a tile's verification requests, skipping pairs known to share an earlier bucket."""
    bucket, low_block, high_block = (
        tile[name][0].as_py() for name in ("bucket", "low", "high")
    )
    blocks, nodes, components = (
        tile[name].to_numpy() for name in ("block", "node", "component")
    )
    signatures = list_array_to_matrix(tile["signature"])
    rare_buckets = tile["rare_buckets"].to_pylist()
    earlier_band_keys = list_array_to_matrix(tile["buckets"])[
        :, : 0 if any(rare_buckets) else bucket & BAND_MASK
    ]
    earlier_rare_keys = {
        node: {key for key in keys or () if key < bucket}
        for node, keys in zip(nodes.tolist(), rare_buckets)
    }
    left_rows = np.flatnonzero(blocks == low_block)
    right_rows = np.flatnonzero(blocks == high_block)
    candidates: dict[int, list[int]] = defaultdict(list)
    for start in range(0, len(left_rows) if len(right_rows) else 0, _ROWS_PER_STEP):
        batch = left_rows[start : start + _ROWS_PER_STEP]
        similarities = minhash.estimates(signatures[batch], signatures[right_rows])
        is_candidate = similarities >= minhash.lowest_plausible_estimate
        is_candidate &= components[batch, None] != components[right_rows]
        if low_block == high_block:
            is_candidate &= batch[:, None] < right_rows
        left_idx, right_idx = np.nonzero(is_candidate)
        left_idx = batch[left_idx]
        right_idx = right_rows[right_idx]
        is_first_collision = ~(
            earlier_band_keys[left_idx] == earlier_band_keys[right_idx]
        ).any(axis=1)
        for node, candidate in zip(
            nodes[left_idx[is_first_collision]].tolist(),
            nodes[right_idx[is_first_collision]].tolist(),
        ):
            if earlier_rare_keys[node].isdisjoint(earlier_rare_keys[candidate]):
                candidates[node].append(candidate)
                candidates.setdefault(candidate, [])
    tile_id = hash((bucket, low_block, high_block))
    return pa.table(
        [[tile_id] * len(candidates), list(candidates), list(candidates.values())],
        _REQUESTS_SCHEMA,
    )


def _verify_candidate_pairs(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Verify a tile's candidate pairs and return node-to-root edges.

    Uses union-find to skip pairs that are already connected.
    """
    nodes = tile["node"].to_pylist()
    texts = dict(zip(nodes, tile["text"]))
    get_shingles = functools.cache(lambda node: minhash.shingles(texts[node].as_py()))
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for node, candidates in zip(nodes, tile["partners"]):
        for candidate in candidates.as_py():
            low_root, high_root = sorted((find_root(node), find_root(candidate)))
            if low_root != high_root and minhash.linked(
                get_shingles(node), get_shingles(candidate)
            ):
                parents[high_root] = low_root
    non_root_nodes = [node for node in parents if find_root(node) != node]
    return pa.table(
        [non_root_nodes, [find_root(node) for node in non_root_nodes]], _LINKS_SCHEMA
    )
