"""Approximate nearest neighbour search by cosine similarity, using LSH collision counting.

Implements query-aware LSH (Huang et al., 2015). The index holds one sorted array per random
projection. A vector collides with a query in a projection when it falls in a window centred on the
query's projected value, and is scored exactly once it reaches the collision threshold. Virtual
rehashing widens the windows over the same arrays until the search radius covers the current top k.

Every vector is assigned to the cell of its nearest centre, and cells are split into bounded-size
shards. A query first probes one shard of its own cell. The resulting radius prunes more distant
cells and bounds the windows in the remaining shards.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windlass.llm.arrays import lengths_to_offsets, list_array_to_matrix
from windlass.llm.cells import MAX_DISTANCE, Cells, scale_vectors
from windlass.llm.frames import join_lookup, ship_library
from windlass.storage import materialize

_INITIAL_RADIUS = 2**-6
# Scanning one entry incrementally costs as much as this many vectorised rank comparisons.
_RANKS_PER_STEP = 32
_MATCHES_SCHEMA = pa.schema(
    {"asker": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_SHARD_KEY = ["cell", "shard"]


@dataclass(frozen=True)
class CollisionCountingConfig:
    """Configuration for the query-aware LSH index.

    Attributes:
        projections: Number of random projections. More projections improve selectivity, so fewer
            candidates need exact scoring.
        half_width: Half-width of a collision window, in units of the search radius.
        miss_rate: False negative probability for a vector exactly at the search radius.
        growth: Factor by which the radius grows until enough neighbours are found.
    """

    projections: int = 256
    half_width: float = 1.4
    miss_rate: float = 0.02
    growth: float = 2.0
    seed: int = 0

    @property
    def threshold(self) -> int:
        """Minimum number of collisions for a vector to become a candidate."""
        collision_prob = 2 * NormalDist().cdf(self.half_width) - 1
        stddev = math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        return int(
            self.projections * collision_prob
            + NormalDist().inv_cdf(self.miss_rate) * stddev
        )


class ShardIndex:
    """In-memory search index over the sorted projections of up to 65,535 vectors.

    Attributes:
        entries_read: Total number of index entries scanned across all searches.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, method: CollisionCountingConfig
    ) -> None:
        self.entries_read = 0
        self._ids = ids
        self._method = method
        self._threshold = method.threshold
        self._vectors, self._norms = scale_vectors(vectors)
        shape = (method.projections, vectors.shape[1])
        self._directions = np.random.default_rng(method.seed).standard_normal(shape)
        projected = self._directions @ (self._vectors / self._norms[:, None]).T
        order = np.argsort(projected, axis=1)
        self._owners = order.astype(np.uint16).ravel()
        self._ranks = np.empty(order.shape, np.uint16)
        np.put_along_axis(
            self._ranks, order, np.arange(len(ids), dtype=np.uint16)[None], axis=1
        )
        # Offset the projections into disjoint ranges and concatenate them, so that a single
        # searchsorted call finds the bounds of every window.
        max_extent = (
            np.linalg.norm(self._directions, axis=1).max()
            + MAX_DISTANCE * method.half_width
        )
        self._lifts = 2 * max_extent * np.arange(method.projections)
        self._sorted = (
            np.take_along_axis(projected, order, axis=1) + self._lifts[:, None]
        ).ravel()
        self._firsts = len(ids) * np.arange(method.projections)

    def search(
        self, query_id: int, query: np.ndarray, k: int, within: float = MAX_DISTANCE
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine scores of the ``k`` nearest vectors, excluding ``query_id``.

        If ``k`` neighbours are already known from another shard, pass their radius as ``within``
        to search at that radius only.
        """
        (vector,), (norm,) = scale_vectors(query[None])
        centres = self._directions @ (vector / norm) + self._lifts
        bounds = None
        collisions = np.zeros(len(self._ids), np.uint16)
        ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        is_unscored = self._ids != query_id
        radius = within if within < MAX_DISTANCE else _INITIAL_RADIUS
        while True:
            if radius < MAX_DISTANCE:
                bounds = self._widen(collisions, centres, radius, bounds)
            candidates = np.flatnonzero(
                is_unscored & (radius >= MAX_DISTANCE or collisions >= self._threshold)
            )
            if len(candidates):
                is_unscored[candidates] = False
                cosines = (self._vectors[candidates] * vector).sum(axis=1) / (
                    self._norms[candidates] * norm
                )
                ids, scores = _top_k(
                    np.append(ids, self._ids[candidates]), np.append(scores, cosines), k
                )
            target_radius = min(
                _cosine_to_euclidean(scores[-1]) if len(ids) == k else MAX_DISTANCE,
                within,
            )
            if radius >= target_radius:
                return ids, scores
            radius = min(radius * self._method.growth, target_radius)

    def _widen(
        self,
        collisions: np.ndarray,
        centres: np.ndarray,
        radius: float,
        prev_bounds: np.ndarray | None,
    ) -> np.ndarray:
        """Widen the windows to ``radius``, update ``collisions`` in place and return the bounds."""
        half_width = radius * self._method.half_width
        low, high = bounds = np.searchsorted(
            self._sorted, [centres - half_width, centres + half_width]
        )
        prev_low, prev_high = (low, low) if prev_bounds is None else prev_bounds
        starts = np.append(low, prev_high)
        lengths = np.append(prev_low - low, high - prev_high)
        offsets = lengths_to_offsets(lengths)
        if offsets[-1] * _RANKS_PER_STEP < len(self._sorted):
            new_entries = np.repeat(starts - offsets[:-1], lengths) + np.arange(
                offsets[-1]
            )
            np.add.at(collisions, self._owners[new_entries], np.uint16(1))
            self.entries_read += len(new_entries)
        else:
            # Unsigned subtraction wraps ranks below the window, so one comparison checks both ends.
            start_rank, width = np.array([low - self._firsts, high - low], np.uint16)[
                :, :, None
            ]
            (self._ranks - start_rank < width).view(np.uint8).sum(
                axis=0, out=collisions
            )
            self.entries_read += len(self._sorted)
        return bounds


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    method: CollisionCountingConfig = CollisionCountingConfig(),
    *,
    shard_rows: int = 4096,
    block_rows: int = 4096,
    most_cells: int = 2048,
) -> DataFrame:
    """Find the ``k`` nearest ``vectors`` for each row of ``queries``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Returns ``query_id``, 1-based ``rank``,
    ``vec_id`` and the exact cosine similarity as ``score``. Ties are broken by the smaller id. If
    a query has fewer than ``k`` candidates, all of them are returned.

    Rows are dropped if the id is null, or if the vector is null, all zeros, or contains null or
    non-finite values. A query is compared only with vectors of the same dimension and a different
    id. Duplicate ids are deduplicated by best score. Extra columns are ignored, and empty input
    produces empty output.

    Args:
        most_cells: Maximum number of vectors sampled as cell centres. Cells are pruned by an exact
            bound, so the sample affects search cost but never excludes a neighbour.
    """
    if min(k, most_cells) < 1 or not 0 < shard_rows <= 2**15:
        raise ValueError(
            "k and most_cells must be positive, and shard_rows between 1 and 32,768"
        )
    ship_library(vectors.sparkSession)
    valid_vectors = materialize(_filter_valid_vectors(vectors), "vectors")
    cells = Cells.sampled(
        valid_vectors, min(math.ceil(valid_vectors.count() / shard_rows), most_cells)
    )
    indexed = valid_vectors.withColumn("cell", cells.nearest())
    cell_sizes = dict(indexed.groupBy("cell").count().collect())
    shards_per_cell = [
        math.ceil(cell_sizes.get(cell, 0) / shard_rows) for cell in range(cells.count)
    ]
    num_shards = F.greatest(
        F.lit(np.array(shards_per_cell, np.int32))[F.col("cell")], F.lit(1)
    )
    indexed = indexed.withColumn("shard", _hash_partition_id(num_shards))

    valid_queries = _filter_valid_vectors(queries).withColumn("cell", cells.nearest())
    query_columns = {
        "shard": _hash_partition_id(num_shards),
        "asker": F.monotonically_increasing_id(),
    }
    valid_queries = materialize(
        valid_queries.withColumns({**query_columns, "within": F.lit(MAX_DISTANCE)}),
        "queries",
    )
    matches = _search(indexed, valid_queries, k, method, block_rows)
    if sum(shards_per_cell) > 1:
        matches = materialize(matches, "first-matches")
        kth_distance = F.when(
            F.count("*") == k, F.sqrt(F.greatest(2 - 2 * F.min("score"), F.lit(1e-12)))
        )
        radii = matches.groupBy("asker").agg(kth_distance.alias("reach"))
        visits = (
            valid_queries.join(radii, "asker", "left")
            .withColumns(
                {"within": F.least("reach", "within"), "home": F.struct(*_SHARD_KEY)}
            )
            .withColumn("cell", F.explode(cells.within("within")))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), num_shards - 1)))
            .filter(F.struct(*_SHARD_KEY) != F.col("home"))
        )
        visits = materialize(visits.select(valid_queries.columns), "visits")
        matches = matches.union(_search(indexed, visits, k, method, block_rows))
    with_query_id = matches.join(
        valid_queries.select("asker", F.col("vec_id").alias("query_id")), "asker"
    )
    best_scores = with_query_id.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _search(
    indexed: DataFrame,
    visits: DataFrame,
    k: int,
    method: CollisionCountingConfig,
    block_rows: int,
) -> DataFrame:
    """Co-partition shards with their queries and search, replicating hot shards per query block."""
    block_counts = visits.groupBy(*_SHARD_KEY).agg(
        F.ceil(F.count("*") / block_rows).cast("int").alias("n")
    )
    block_counts = materialize(block_counts, "query-blocks")
    tile_key = [*_SHARD_KEY, "block", "dimensions"]
    all_blocks = F.sequence(F.lit(0), F.col("n") - 1)
    query_block = F.array(F.pmod(F.hash("asker"), F.col("n")))
    combined = (
        join_lookup(
            indexed.unionByName(visits, allowMissingColumns=True),
            block_counts,
            *_SHARD_KEY,
        )
        .withColumn(
            "block",
            F.explode(
                F.when(F.col("asker").isNull(), all_blocks).otherwise(query_block)
            ),
        )
        .withColumn("dimensions", F.size("embedding"))
    )
    # Tiles are small but compute-heavy, so set the partition count to prevent AQE coalescing.
    num_partitions = min(2 * (block_counts.agg(F.sum("n")).first()[0] or 1), 100_000)
    return (
        combined.repartition(num_partitions, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(
            lambda table: _search_tile(table, k, method),
            "asker long, vec_id long, score double",
        )
    )


def _hash_partition_id(parts: Column) -> Column:
    return F.pmod(F.xxhash64("embedding", "vec_id"), parts).cast("int")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < math.inf, F.lit(False))

    is_valid = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda value: value != 0
    )
    vectors = df.select(F.col("vec_id").cast("long"), "embedding")
    return vectors.filter(F.col("vec_id").isNotNull() & is_valid).distinct()


def _cosine_to_euclidean(cosine: float) -> float:
    return math.sqrt(max(2 - 2 * cosine, 0))


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))
    top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[top_indices], scores[top_indices]


def _search_tile(tile: pa.Table, k: int, method: CollisionCountingConfig) -> pa.Table:
    is_query = tile["asker"].is_valid().to_numpy()
    if is_query.all() or not is_query.any():
        return _MATCHES_SCHEMA.empty_table()
    ids = tile["vec_id"].to_numpy()
    vectors = list_array_to_matrix(tile["embedding"])
    query_keys, radii = (
        tile[name].filter(is_query).to_numpy() for name in ("asker", "within")
    )
    index = ShardIndex(ids[~is_query], vectors[~is_query], method)
    queries = zip(ids[is_query], vectors[is_query])
    neighbour_ids, scores = zip(
        *[index.search(*query, k, radius) for query, radius in zip(queries, radii)]
    )
    query_keys = np.repeat(
        query_keys, [len(neighbours) for neighbours in neighbour_ids]
    )
    return pa.table(
        [query_keys, np.concatenate(neighbour_ids), np.concatenate(scores)],
        _MATCHES_SCHEMA,
    )
