"""Tests for nearest neighbour search, checked against brute-force cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.builders import frame, collect_rows
from tests.llm.corpus import with_conflicting_columns
from windlass.llm import neighbours, plans
from windlass.llm.neighbours import (
    CollisionCountingConfig,
    ShardIndex,
    nearest_neighbours,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def recall(
    results: list[tuple], vectors: dict[int, list[float]], queries: list[int]
) -> float:
    """Return recall@5, asserting that every score equals the true cosine similarity."""
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()), float)
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    cosines = {
        query: dict(zip(ids, matrix @ matrix[ids == query][0])) for query in queries
    }
    assert [row[:2] for row in results] == [
        (query, n) for query in queries for n in range(1, 6)
    ]
    assert all(
        score == pytest.approx(cosines[query][n], abs=1e-12)
        for query, _, n, score in results
    )
    true_top_k = {
        query: sorted(scores, key=scores.get)[-6:-1]
        for query, scores in cosines.items()
    }
    return np.mean([n in true_top_k[query] for query, _, n, _ in results])


def test_meets_recall_target_across_shards_and_blocks(spark):
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(3000, 32)).tolist()))
    df = frame(spark, VECTORS_SCHEMA, vectors.items())
    results = nearest_neighbours(
        df, df.filter("vec_id < 100"), shard_rows=700, block_rows=30
    )
    assert recall(collect_rows(results), vectors, list(range(100))) >= 0.97


def test_report_meets_recall_target(spark, large_dir):
    vectors = dict(
        collect_rows(
            plans.read_table(spark, large_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    results = collect_rows(plans.similar_embeddings(spark, large_dir))
    assert recall(results, vectors, [n for n in vectors if n % 50 == 0]) >= 0.97


def test_collision_counts_are_exact_and_threshold_is_selective():
    config = CollisionCountingConfig()
    vectors = np.random.default_rng(1).normal(size=(4000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    index = ShardIndex(np.arange(4000), vectors, config)
    projected = vectors @ index._directions.T
    counts, cursors = np.zeros(4000, np.uint16), None
    for radius in (0.01, 0.02, 0.03, 0.99, 1.0):
        cursors = index._widen(counts, projected[0] + index._lifts, radius, cursors)
        in_window = np.abs(projected - projected[0]) < radius * config.half_width
        assert (counts == in_window.sum(axis=1)).all()
    assert 0 < (counts >= config.threshold).mean() < 0.05


def make_manifold_vectors(count: int) -> np.ndarray:
    """Generate 32-D vectors in a 3-D subspace to mimic real embeddings' low intrinsic dimension."""
    rng = np.random.default_rng(2)
    return rng.normal(size=(count, 3)) @ rng.normal(size=(3, 32))


def test_fraction_scanned_per_query_decreases_as_index_grows(spark, monkeypatch):
    original_search = neighbours._search
    probed_shards = []
    scan_fractions = []

    def search_spy(indexed, probes, *settings):
        probed_shards.append(
            indexed.groupBy("cell", "shard").count().join(probes, ["cell", "shard"])
        )
        return original_search(indexed, probes, *settings)

    monkeypatch.setattr(neighbours, "_search", search_spy)
    for count in (1000, 8000):
        vectors = dict(enumerate(make_manifold_vectors(count).tolist()))
        queries = range(0, count, 50)
        df = frame(spark, VECTORS_SCHEMA, vectors.items())
        results = nearest_neighbours(df, df.filter("vec_id % 50 = 0"), shard_rows=400)
        assert recall(collect_rows(results), vectors, list(queries)) >= 0.97
        rows_scanned = sum(
            size
            for shards in probed_shards[-2:]
            for (size,) in collect_rows(shards, "count")
        )
        scan_fractions.append(rows_scanned / len(queries) / count)
    assert scan_fractions[1] < min(scan_fractions[0] / 3, 0.1)


def test_fraction_of_entries_read_decreases_with_shard_density():
    def measure_read_fraction(count: int) -> float:
        vectors = make_manifold_vectors(count)
        config = CollisionCountingConfig()
        index = ShardIndex(np.arange(count), vectors, config)
        for n in range(50):
            index.search(n, vectors[n], 1)
        return index.entries_read / (50 * count * config.projections)

    assert measure_read_fraction(30_000) < min(measure_read_fraction(300) / 10, 0.1)


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (0, [1.0, 0.0]),
        *[(n, [2.0**n, 2.0**n]) for n in (3, 2, 2, 900)],
        (4, [-1e-300, 0.0]),
        (5, [1.0, 0.0, 0.0]),
        *[(6, None), (7, []), (8, [0.0, -0.0]), (9, [1.0, None]), (None, [1.0, 0.0])],
        *[(10, [math.nan, 1.0]), (11, [math.inf, 1.0])],
    ]
    vectors = with_conflicting_columns(frame(spark, VECTORS_SCHEMA, rows))
    results = nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 OR vec_id BETWEEN 5 AND 11")
    )
    tie = pytest.approx(math.sqrt(0.5))
    assert collect_rows(results) == [
        (0, 1, 2, tie),
        (0, 2, 3, tie),
        (0, 3, 900, tie),
        (0, 4, 4, -1.0),
    ]


def test_identical_vectors_are_ranked_by_id(spark):
    vectors = frame(spark, VECTORS_SCHEMA, [(n, [0.1, 0.7, -0.3]) for n in range(2000)])
    results = nearest_neighbours(vectors, vectors.filter("vec_id = 2"), shard_rows=300)
    assert collect_rows(results, "rank", "vec_id") == [
        (1, 0),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
    ]


def test_empty_inputs_return_no_neighbours(spark):
    vectors = frame(spark, VECTORS_SCHEMA, [(0, [1.0])])
    assert nearest_neighbours(vectors.limit(0), vectors).collect() == []
    assert nearest_neighbours(vectors, vectors.limit(0)).collect() == []
