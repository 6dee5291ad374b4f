"""Tests for the toxicity and quality classifiers: holdout accuracy and individual components."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import collect_row_counts, frame, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_text,
    with_conflicting_columns,
    words,
)
from windlass.llm import plans
from windlass.llm.labels import HoldOut, resolve_majority_labels
from windlass.llm.quality import (
    STATISTICS,
    FourierFeatures,
    fit_isotonic_curve,
    text_statistics,
    train_quality_model,
)
from windlass.llm.toxicity import drop_toxic, train_toxicity_model

LABELS_SCHEMA = "doc_id long, label int"
# Made-up insults.
INSULTS = ["grobnik", "splurch", "twazzock"]


def make_toxic_text(seed: int, insult: str | None = None) -> str:
    tokens, rng = words(60, seed), random.Random(seed)
    for _ in range(2):
        tokens.insert(rng.randrange(60), insult or rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def toxicity(spark):
    rows = [
        (n, make_toxic_text(n) if n % 5 == 0 else make_text(60, n)) for n in range(400)
    ]
    labels = frame(spark, LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n in range(400)])
    return train_toxicity_model(
        with_conflicting_columns(documents(spark, rows + make_edge_case_rows())), labels
    )


def test_toxicity_model_generalizes_to_unseen_texts_and_spellings(toxicity):
    toxic = [
        make_toxic_text(1000),
        make_toxic_text(1001, "GROBNIKS"),
        " ".join(map(make_toxic_text, range(800))),
    ]
    clean = [make_text(60, 1002), make_text(50_000, 1) + " splurch", ""]
    assert (toxicity.probabilities(pa.array(toxic + clean)) >= 0.5).tolist() == [
        1,
        1,
        1,
        0,
        0,
        0,
    ]


def test_toxicity_score_is_independent_of_other_texts_in_batch(toxicity):
    texts = ["grob", "nik", "", "splurch", "x"]
    individual_scores = [toxicity.probabilities(pa.array([text]))[0] for text in texts]
    assert toxicity.probabilities(pa.array(texts)).tolist() == individual_scores


def test_drop_toxic_preserves_edge_case_rows(spark, toxicity):
    clean_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    toxic_df = with_conflicting_columns(
        documents(spark, [(1, make_toxic_text(2000)), (None, make_toxic_text(2001))])
    )
    assert collect_row_counts(
        drop_toxic(clean_df.union(toxic_df), toxicity)
    ) == collect_row_counts(clean_df)
    assert drop_toxic(clean_df.limit(0), toxicity).count() == 0


@pytest.mark.parametrize(("labels", "score"), [([], 1 / 3), ([(1, 0), (2, 0)], 1 / 7)])
def test_toxicity_model_returns_prior_when_a_class_is_missing(spark, labels, score):
    corpus = documents(spark, [(1, "one"), (2, None)])
    model = train_toxicity_model(corpus, frame(spark, LABELS_SCHEMA, labels))
    assert collect_rows(corpus.select(model.score())) == [pytest.approx((score,))] * 2


def reference_ngram_features(text: str) -> dict[int, float]:
    """Compute length-normalized, tanh-scaled counts of hashed character n-grams in pure Python."""
    padded, counts = f" {text.lower()} ", Counter()
    for start in range(len(padded)):
        hashed = 1
        for length, character in enumerate(padded[start : start + 8], 1):
            hashed = (hashed ^ ord(character)) * 0x9E3779B1 % 2**32
            hashed ^= hashed >> 15
            counts[hashed >> 10] += length >= 4
    return {
        key: math.tanh(count / (1 + len(padded) / 500)) for key, count in counts.items()
    }


def test_toxicity_model_matches_local_logistic_regression_on_log_count_ratios(toxicity):
    texts = [make_toxic_text(n) if n % 5 == 0 else make_text(60, n) for n in range(400)]
    is_toxic = np.arange(400) % 5 == 0
    doc_ngrams = map(reference_ngram_features, texts)
    features = np.array(
        [
            [ngrams.get(key, 0) for key in toxicity.buckets.tolist()]
            for ngrams in doc_ngrams
        ]
    )
    log_ratios = np.log(
        (features[is_toxic].sum(axis=0) + 1)
        / (features[~is_toxic].sum(axis=0) + 1)
        * 322
        / 82
    )
    design = np.column_stack([features * log_ratios, np.ones(400)])
    sample_weights = np.where(is_toxic, 3, 1)
    weights = np.zeros(design.shape[1])
    penalties = np.append(np.full(len(log_ratios), 3), 0)
    for _ in range(25):
        scores = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ (sample_weights * (scores - is_toxic)) + penalties * weights
        )
        hessian = design.T * (
            sample_weights * scores * (1 - scores)
        ) @ design + np.diag(penalties)
        weights -= np.linalg.solve(hessian, gradient)
    model_scores = 1 / (1 + np.exp(-features @ toxicity.weights - toxicity.intercept))
    assert toxicity.probabilities(pa.array(texts)) == pytest.approx(model_scores)
    assert model_scores == pytest.approx(scores, abs=0.002)
    assert toxicity.weights == pytest.approx(log_ratios * weights[:-1], abs=0.02)


def test_quality_model_matches_local_ridge_regression(spark):
    rows = [(n, make_text(3 + n * n % 200, n)) for n in range(120)]
    stats_df = with_text_statistics(documents(spark, rows).repartition(5))
    labels = np.arange(120) % 2
    model = train_quality_model(
        stats_df, frame(spark, LABELS_SCHEMA, enumerate(labels.tolist()))
    )
    statistics = np.array(
        [stats for _, stats in collect_rows(stats_df, "doc_id", "statistics")]
    )
    design = model.features(statistics)
    kernel = design @ design.T + 0.03 * np.eye(120)
    assert model.weights == pytest.approx(
        design.T @ np.linalg.solve(kernel, labels), abs=1e-6
    )


def test_models_trained_on_empty_corpus_return_priors(spark):
    empty_df = documents(spark, [])
    labels = frame(spark, LABELS_SCHEMA, [(1, 1), (2, 0)])
    toxicity_score = train_toxicity_model(empty_df, labels).score()
    quality_score = train_quality_model(with_text_statistics(empty_df), labels).score(
        "statistics"
    )
    scored_df = with_text_statistics(documents(spark, [(1, "one")])).select(
        toxicity_score, quality_score
    )
    assert tuple(scored_df.first()) == pytest.approx((1 / 3, 0.5))


def test_labels_are_resolved_by_majority_vote(spark):
    votes = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (5, 0),
        (5, 0),
    ]
    assert collect_rows(
        resolve_majority_labels(frame(spark, LABELS_SCHEMA, votes))
    ) == [(1, 1), (5, 0)]


def test_holdout_split_uses_crc32_of_doc_id(spark):
    ids_df = frame(spark, "doc_id long", [(n,) for n in (None, *range(-5, 30))])
    expected = [n for n in range(-5, 30) if zlib.crc32(str(n).encode()) % 3 == 1]
    assert collect_rows(ids_df.filter(HoldOut(3, 1).holds())) == [
        (n,) for n in expected
    ]


def test_text_statistics_match_hand_computed_values(spark):
    corpus = documents(spark, [(1, "No no no 42!\n#"), (2, None), (3, "")])
    stats, *empty_stats = [
        row for _, row in collect_rows(corpus.select("doc_id", text_statistics()))
    ]
    char_stats = np.sqrt(np.array([3, 1, 5, 1, 2, 0, 1, 1]) / 14)
    word_stats = [np.log(6), np.log(3), 4 / 5, np.sqrt(1 / 5), 4 / 5, 1]
    assert stats == pytest.approx([*char_stats, *word_stats], abs=1e-6)
    assert empty_stats == [[0] * len(STATISTICS)] * 2


def test_fourier_features_approximate_the_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(np.zeros(3), np.ones(3), rng.normal(size=(3, 4000)) / 2)(
        points
    )
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert (
        np.abs(features @ features.T - 1 - np.exp(-squared_distances / 8)).max() < 0.05
    )


def test_isotonic_calibration_pools_adjacent_violators():
    knots, rates = fit_isotonic_curve(
        [(0.1, 0, 2), (0.2, 3, 4), (0.3, 1, 4), (0.4, 1, 2), (0.9, 5, 5)]
    )
    assert list(zip(knots, rates)) == [(0.1, 0), (0.2, 0.5), (0.4, 0.5), (0.9, 1)]


def with_text_statistics(df):
    return df.withColumn("statistics", text_statistics())


def test_quality_model_learns_nonlinear_decision_boundary(spark):
    """Only medium-length texts are labeled as high quality."""
    lengths = [(3, 60, 1500)[n % 3] + n % 4 for n in range(240)]
    rows = [(n, make_text(length, n)) for n, length in enumerate(lengths)]
    stats_df = with_text_statistics(
        with_conflicting_columns(documents(spark, rows + make_edge_case_rows()))
    )
    labels = frame(spark, LABELS_SCHEMA, [(n, int(n % 3 == 1)) for n in range(150)])
    model = train_quality_model(stats_df, labels)
    scores = collect_rows(stats_df.select("doc_id", model.score("statistics")))
    assert len(scores) == 248 and all(0 <= score <= 1 for _, score in scores)
    assert all(
        (score >= 0.5) == (n % 3 == 1) for n, score in scores if n in range(150, 240)
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_quality_score_is_constant_when_a_class_is_missing(spark, labels, score):
    stats_df = with_text_statistics(documents(spark, [(1, "one"), (2, None)]))
    model = train_quality_model(stats_df, frame(spark, LABELS_SCHEMA, labels))
    assert collect_rows(stats_df.select(model.score("statistics"))) == [(score,)] * 2
    assert stats_df.limit(0).select(model.score("statistics")).collect() == []


@pytest.mark.parametrize(
    ("plan", "label", "least_recall"),
    [(plans.toxicity_scores, "toxic", 0.9), (plans.quality_scores, "quality", 0.99)],
)
def test_holdout_recall_meets_threshold(spark, large_dir, plan, label, least_recall):
    labels = plans.read_table(spark, large_dir, "labels")
    holdout_df = plan(spark, large_dir).filter("held_out").join(labels, "doc_id")
    fraction_correct = F.avg((F.col("predicted") == F.col(label)).cast("int"))
    recall = dict(holdout_df.groupBy(label).agg(fraction_correct).collect())
    assert recall[1] >= least_recall and recall[0] >= 0.99
