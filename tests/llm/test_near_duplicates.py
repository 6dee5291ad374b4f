"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import collect_row_counts, frame, collect_rows
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_text,
    with_conflicting_columns,
    words,
)
from windlass.llm import near_duplicates, plans, plans_sql
from windlass.llm.arrays import list_array_to_matrix
from windlass.llm.components import connected_components
from windlass.llm.minhash import MinHash
from windlass.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from windlass.storage import ScratchScope, materialize

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text: str | None) -> set[tuple]:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens}


def brute_force_components(rows: list[tuple]) -> list[tuple]:
    sets = {n: shingles(text) for n, text in rows}
    component = {n: n for n in sets}
    for left, right in itertools.combinations(sets, 2):
        if (
            100 * len(sets[left] & sets[right])
            >= 75 * len(sets[left] | sets[right])
            > 0
        ):
            low, high = sorted((component[left], component[right]))
            component = {
                n: low if label == high else label for n, label in component.items()
            }
    return sorted((n, len(sets[n]), component[n], n == component[n]) for n in sets)


def apply_random_edits(base: list[str], edits: int, seed: int) -> str:
    tokens = list(base)
    for i, word in zip(
        random.Random(seed).sample(range(len(tokens)), edits), words(edits, seed)
    ):
        tokens[i] = word
    return " ".join(tokens)


def test_applies_exact_threshold_and_ascii_only_normalization(spark):
    base = words(8, "base")
    rows = [
        (1, " ".join(base)),
        (2, " ".join(base[:7])),
        (3, " ".join(["other", *base[1:]]) + " end"),
        (4, "Two\tWords\r\n"),
        (5, "two words"),
        (6, "two\xa0words"),
        (7, "É"),
        (8, "é"),
        (9, "a a a a a a a a"),
        (10, "a a a a a"),
        (11, "a a a a"),
    ]
    groups = collect_rows(
        near_duplicate_groups(documents(spark, rows)), *RESULT_COLUMNS
    )
    assert [row[2] for row in groups] == [1, 1, 3, 4, 4, 6, 7, 8, 9, 9, 11]
    assert groups == brute_force_components(rows)


@pytest.mark.parametrize(
    ("block_shingles", "crowd"), [(5000, 128), (400_000, 128), (5000, 2)]
)
@pytest.mark.usefixtures("no_broadcasts")
def test_groups_in_hot_buckets_match_brute_force(spark, block_shingles, crowd):
    """Cover variants on both sides of the threshold, a transitive chain and heavy boilerplate."""
    base = words(120, "family")
    chain_tokens = words(600, "road")
    licence = make_text(60, "licence")
    texts = [apply_random_edits(base, 1 + n % 5, n) for n in range(90)]
    texts += [
        " ".join(chain_tokens[start : start + 100]) for start in range(0, 480, 12)
    ]
    texts += [
        f"{licence} {make_text(12 + n // 2 % 9, n // 2)} {'more' * (n % 2)}"
        for n in range(80)
    ]
    rows = list(
        zip(random.Random(0).sample(range(1000), len(texts) + 30), texts + texts[:30])
    )
    corpus = documents(spark, rows)
    groups = near_duplicate_groups(
        corpus, block_shingles=block_shingles, crowd_nodes=crowd
    )
    assert collect_rows(groups, *RESULT_COLUMNS) == brute_force_components(rows)


def test_candidate_pairs_scale_linearly_with_shared_boilerplate(spark, monkeypatch):
    licence = make_text(100, "licence")
    count = 20_000
    pair_counts = []
    rows = [(n, f"{licence} first{n} {make_text(27, n)}") for n in range(count)]
    duplicates = [(count + n, f"{text} postscript") for n, text in rows[:50]]
    original_confirm = near_duplicates._SimilarityGraphBuilder._confirm

    def confirm_spy(builder, requests):
        requests = builder.scratch.store(requests, "counted")
        pair_counts.append(requests.agg(F.sum(F.size("partners"))).first()[0] or 0)
        return original_confirm(builder, requests)

    monkeypatch.setattr(
        near_duplicates._SimilarityGraphBuilder, "_confirm", confirm_spy
    )
    groups = near_duplicate_groups(
        materialize(documents(spark, rows + duplicates), "licensed")
    )
    dropped = collect_rows(groups.filter("NOT kept"), "doc_id", "component_id")
    assert dropped == [(count + n, n) for n in range(50)]
    assert sum(pair_counts) < MinHash.bands * count


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_duplicate = (1, make_text(60_000, "long") + " and more")
    duplicates = [
        (2, make_text(40, 2)),
        (2, make_text(40, 2) + " again"),
        (None, make_text(40, 2)),
    ]
    corpus = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), long_duplicate, *duplicates])
    )
    assert collect_rows(
        near_duplicate_groups(corpus), "doc_id", "component_id", "kept"
    ) == [
        (None, None, True),
        (None, 2, False),
        (1, 1, True),
        *[(2, 2, True)] * 2,
        *[(n, n, True) for n in (9000, 9001, 9002)],
        (9003, 1, False),
        *[(9004, 9004, True)] * 2,
        (9005, 9005, True),
    ]
    deduplicated = drop_near_duplicates(corpus)
    assert [row[0] for row in collect_rows(deduplicated, "doc_id")] == [
        None,
        1,
        2,
        9000,
        9001,
        9002,
        9004,
        9005,
    ]
    assert collect_row_counts(deduplicated) <= collect_row_counts(corpus)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimates_correct_for_random_collisions(spark, bits):
    minhash = MinHash(bits=bits, permutations=2048)
    tokens = words(3000, "road")
    texts = [" ".join(tokens[start : start + 1004]) for start in (0, 111, 500, 1500)]
    signatures = list_array_to_matrix(
        minhash.sketch_texts(pa.array(texts)).field("signature")
    )
    estimates = minhash.estimates(signatures[:1], signatures)[0]
    assert signatures.shape == (4, 32 * bits)
    assert np.abs(estimates - [1, 0.8, 1 / 3, 0]).max() < 0.06
    pair = frame(spark, "one array<long>, other array<long>", [signatures[:2].tolist()])
    assert (
        pair.select(minhash.estimate(pair.one, pair.other)).first()[0] == estimates[1]
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in itertools.pairwise(path)]
    edges += [(200, n) for n in range(100, 200)]
    with ScratchScope() as scratch:
        components = connected_components(
            frame(spark, "node long, parent long", edges), scratch
        )
        assert collect_rows(components) == [
            (n, n // 100 and 100) for n in (*range(1, 60), *range(101, 201))
        ]


def test_report_matches_reference_sql(spark, data_dir):
    groups = plans.near_duplicates(spark, data_dir)
    assert_matches_sql(groups, plans_sql.NEAR_DUPLICATES_SQL, data_dir)
