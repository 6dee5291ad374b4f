"""Test product quantization against a reference implementation that uses Python integers."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import frame, collect_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, with_conflicting_columns
from windlass.llm import plans
from windlass.llm.vector_codes import (
    Codebooks,
    compress_vectors,
    exact_products,
    train_codebooks,
    with_group_errors,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force(
    vectors: list[list[float]], num_subvectors: int, codebook_size: int
) -> tuple[list[tuple], str]:
    """Return each vector's (code, error) and the codebook digest. Vectors must be sorted by ID."""
    width = len(vectors[0]) // num_subvectors
    scaled_vectors = [[math.floor(256 * x) for x in vector] for vector in vectors]
    codes, errors, digest_values = [b""] * len(vectors), [0] * len(vectors), []
    for start in range(0, num_subvectors * width, width):
        subvectors = [vector[start : start + width] for vector in scaled_vectors]
        codebook = subvectors[:codebook_size]
        for is_last_round in (False, False, True):
            distances = [
                [sum((a - b) ** 2 for a, b in zip(v, c)) for c in codebook]
                for v in subvectors
            ]
            assignments = [dists.index(min(dists)) for dists in distances]
            for cluster in () if is_last_round else set(assignments):
                members = [
                    v for v, index in zip(subvectors, assignments) if index == cluster
                ]
                codebook[cluster] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        codes = [code + bytes([index]) for code, index in zip(codes, assignments)]
        errors = [error + min(dists) for error, dists in zip(errors, distances)]
        digest_values += [str(value) for centroid in codebook for value in centroid]
    return (
        list(zip(codes, errors)),
        hashlib.sha256(",".join(digest_values).encode()).hexdigest(),
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.integers(0, 62),
    st.sampled_from([1, 4, 5, 700]),
    st.integers(0, 99),
    st.booleans(),
)
def test_limb_products_are_exact(bits, terms, seed, use_extremes):
    rng = np.random.default_rng(seed)
    left, right = rng.integers(-(2**bits), 2**bits, (2, 3, terms))
    if use_extremes:
        left = np.full_like(left, 2**bits - 1)
        right = np.full_like(right, 1 - 2**bits)
    dtype = np.int64 if terms * 4**bits < 2**63 else object
    expected = left.astype(object) @ right.astype(object).T
    assert (exact_products(left.astype(dtype), right.astype(dtype)) == expected).all()


@pytest.mark.parametrize(
    "offset", [0, 2.0**20, 2.0**43], ids=["one limb", "two", "unlimited"]
)
def test_near_ties_are_resolved_exactly_at_large_magnitudes(spark, offset):
    vectors = (
        offset + np.random.default_rng(1).integers(-3, 3, (150, 8)) / 256
    ).tolist()
    vectors_df = frame(spark, VECTORS_SCHEMA, enumerate(vectors)).repartition(4)
    codebooks = train_codebooks(vectors_df, parts=2, size=9)
    expected, digest = brute_force(vectors, 2, 9)
    assert [
        row[1:] for row in collect_rows(compress_vectors(vectors_df, codebooks))
    ] == expected
    assert codebooks.sha256 == digest


def test_drops_invalid_vectors_pads_short_ones_and_keeps_duplicates(spark):
    valid_rows = [
        (1, [0.5, -0.001, 1.0]),
        (2, []),
        (3, [0.0] * 3),
        (3, [0.0] * 3),
        (None, [1.0]),
    ]
    invalid_rows = [(0, None), (4, [1.0, None]), (5, [math.nan] * 9), (6, [-math.inf])]
    vectors_df = with_conflicting_columns(
        frame(spark, VECTORS_SCHEMA, invalid_rows + valid_rows)
    )
    vectors_df = vectors_df.withColumn("code", vectors_df["label"])
    codebooks = train_codebooks(vectors_df, parts=2)
    expected, digest = brute_force(
        [(vector + [0] * 4)[:4] for _, vector in valid_rows], 2, 64
    )
    codes_df = compress_vectors(vectors_df, codebooks)
    actual = Counter(collect_rows(codes_df, "vec_id", "code", "error"))
    assert actual == Counter(
        (vec_id, *result) for (vec_id, _), result in zip(valid_rows, expected)
    )
    assert codebooks.sha256 == digest and set(CONFLICTING_COLUMNS) < set(
        codes_df.columns
    )
    (decoded,) = codes_df.filter("vec_id = 1").select(codebooks.decode()).first()
    assert decoded == pytest.approx([0.5, -0.001, 1.0, 0.0], abs=1 / 512)


def test_errors_are_null_on_long_overflow_and_summed_for_null_group_keys(spark):
    rows = [
        (0, [0.0], None),
        (1, [2.0], None),
        (2, [3.0], None),
        (3, [1e9], 7),
        (4, [0.0], 7),
    ]
    vectors_df = frame(spark, f"{VECTORS_SCHEMA}, label int", rows)
    codes_df = compress_vectors(
        vectors_df, train_codebooks(vectors_df, parts=1, size=1, rounds=0)
    )
    actual = collect_rows(
        with_group_errors(codes_df, "label", "total"), "vec_id", "error", "total"
    )
    total = 512**2 + 768**2
    expected = [(0, total), (512**2, total), (768**2, total), (None, None), (0, None)]
    assert [row[1:] for row in actual] == expected


def test_null_or_empty_input_produces_no_codes(spark):
    null_df = frame(spark, VECTORS_SCHEMA, [(1, None)])
    assert compress_vectors(null_df, train_codebooks(null_df)).collect() == []
    assert train_codebooks(null_df.limit(0)).entries.size == 0


def test_report_matches_reference_implementation(spark, data_dir):
    rows = collect_rows(
        plans.read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label"
    )
    results, digest = brute_force([vector for _, vector, _ in rows], 16, 64)
    totals = Counter()
    for (_, _, label), (_, error) in zip(rows, results):
        totals[label] += error
    assert collect_rows(plans.vector_codes(spark, data_dir)) == [
        (vec_id, code.hex(), error, totals[label], digest)
        for (vec_id, _, label), (code, error) in zip(rows, results)
    ]


def test_codebooks_saved_with_codes_encode_new_vectors_consistently(spark, tmp_path):
    rows = [
        *enumerate(np.random.default_rng(1).normal(size=(60, 8)).tolist()),
        (60, None),
    ]
    vectors_df = frame(spark, VECTORS_SCHEMA, rows)
    path = str(tmp_path / "codes")
    initial_df = vectors_df.filter("vec_id < 40")
    new_df = vectors_df.filter("vec_id >= 40")
    codebooks = train_codebooks(initial_df, parts=4, size=8)
    compress_vectors(initial_df, codebooks).write.parquet(path)
    codebooks.save(spark, path)
    compress_vectors(new_df, Codebooks.load(spark, path)).write.mode("append").parquet(
        path
    )
    assert collect_rows(spark.read.parquet(path)) == collect_rows(
        compress_vectors(vectors_df, codebooks)
    )


@pytest.mark.parametrize(
    "entries", [np.zeros((16, 0, 1), np.int64), np.array([[[2**62 + 1, -7]]])]
)
def test_saved_codebooks_round_trip_and_cannot_be_overwritten(spark, tmp_path, entries):
    for _ in range(2):
        Codebooks(entries, 256).save(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        Codebooks(entries, 128).save(spark, str(tmp_path))
    loaded = Codebooks.load(spark, str(tmp_path))
    assert loaded.scale == 256 and np.array_equal(loaded.entries, entries)


def test_rejects_codebooks_with_digest_mismatch(spark, tmp_path):
    Codebooks(np.array([[[3, -7]]]), 256).save(spark, str(tmp_path))
    (file,) = tmp_path.glob("*.json")
    file.write_text(file.read_text().replace("-7", "-8"))
    with pytest.raises(ValueError, match="digest"):
        Codebooks.load(spark, str(tmp_path))
