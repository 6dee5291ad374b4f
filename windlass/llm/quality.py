"""Document quality scoring with kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a few hundred
linear features. Each task accumulates the normal equations for its labelled rows, and Spark
aggregates the partial sums. Only the fixed-size totals are collected, so training can use any
number of labels. Isotonic regression on out-of-fold scores calibrates them into probabilities.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlass.llm.arrays import (
    SPACE,
    CodePoints,
    build_code_point_table,
    iter_code_points,
    distinct,
    list_array_to_matrix,
    matrix_to_list_array,
    split_words,
)
from windlass.llm.frames import Batches, map_batches, map_texts, ship_library
from windlass.llm.labels import resolve_majority_labels
from windlass.storage import ScratchScope

_CHARACTER_CLASSES = (
    "space",
    "line_break",
    "lower",
    "upper",
    "digit",
    "stop",
    "shout",
    "symbol",
)
STATISTICS = (
    *[f"{name}_share" for name in _CHARACTER_CLASSES],
    "log_words",
    "log_word_length",
    "distinct_word_share",
    "stutter_share",
    "distinct_pair_share",
    "short_word_share",
)

_NUM_FOLDS = 5
_CALIBRATION_STEPS = 1000
# Clip z-scores to this magnitude so that outliers do not end up far from every other text.
_MAX_Z_SCORE = 4.0


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to random Fourier features for a Gaussian kernel, plus an intercept term."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = np.clip(
            (statistics - self.mean) / self.deviation, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        angles = z_scores @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(features), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` with an isotonic calibration curve defined by ``knots`` and ``rates``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    rates: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Predict the probability of good quality from a :func:`text_statistics` column."""
        return F.arrow_udf(lambda batch: pa.array(self.probabilities(batch)), "double")(
            statistics
        )

    def probabilities(self, statistics: pa.Array) -> np.ndarray:
        ridge_scores = self.features(list_array_to_matrix(statistics)) @ self.weights
        return np.interp(ridge_scores, self.knots, self.rates)


def text_statistics(text: Column | str = "text") -> Column:
    """Compute the :data:`STATISTICS` array over the full text; null or empty text gives zeros."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            np.vstack([_compute_statistics(chunk) for chunk in iter_code_points(texts)])
        )

    return map_texts(text, compute_batch, "array<float>")


def train_quality_model(
    statistics_df: DataFrame,
    labels: DataFrame,
    *,
    frequencies: int = 128,
    bandwidth: float = 4.0,
    penalty: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Train on ``statistics_df`` (``doc_id``, ``statistics``) and ``labels`` (``doc_id``, ``label``).

    Labels are resolved by :func:`~windlass.llm.labels.resolve_majority_labels`, and duplicate rows
    count once per occurrence. With a single class, the model always predicts that class. With no
    labelled examples, including when either table is empty, it predicts 0.5. Other columns are
    ignored.

    Args:
        frequencies: Number of random frequencies, each giving a sine and a cosine feature. Higher
            values approximate the kernel better.
        bandwidth: The kernel's width, in standard deviations of the statistics.
        penalty: The ridge penalty, relative to the squared error of one example.
    """
    ship_library(statistics_df.sparkSession)
    labelled = statistics_df.select("doc_id", "statistics").join(
        resolve_majority_labels(labels), "doc_id"
    )
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(_NUM_FOLDS)).alias("fold")
    with ScratchScope() as scratch:
        examples = scratch.store(
            labelled.select(fold, "statistics", "label"), "quality-examples"
        )
        features = _fit_fourier_features(examples, frequencies, bandwidth, seed)
        fold_sums = _build_normal_equations(examples, features)
        out_of_fold_weights = np.array(
            [
                _solve_ridge(fold_sums.sum(axis=0) - held_out, penalty)
                for held_out in fold_sums
            ]
        )
        knots, rates = fit_isotonic_curve(
            _score_histogram(examples, features, out_of_fold_weights)
        )
    return QualityModel(
        features, _solve_ridge(fold_sums.sum(axis=0), penalty), knots, rates
    )


def fit_isotonic_curve(
    histogram: list[tuple[float, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve with the pool adjacent violators algorithm.

    ``histogram`` holds (score, positive count, total count) tuples in ascending score order.
    Returns the endpoints of each pool and their positive rates.
    """
    pools: list[tuple[float, float, int, int]] = []
    for score, positives, total in histogram:
        min_score = score
        while pools and pools[-1][2] * total >= positives * pools[-1][3]:
            min_score, _, prev_positives, prev_total = pools.pop()
            positives, total = positives + prev_positives, total + prev_total
        pools.append((min_score, score, positives, total))
    curve = {
        knot: positives / total
        for *endpoints, positives, total in pools
        for knot in endpoints
    } or {0.0: 0.5}
    return np.array(list(curve)), np.array(list(curve.values()))


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        name = "line_break" if character == "\n" else "space"
    elif category[0] in "LM":
        name = "upper" if category == "Lu" else "lower"
    elif category[0] == "N":
        name = "digit"
    elif character in ".,;:'\"()-’“”、。":
        name = "stop"
    else:
        name = "shout" if character in "!?" else "symbol"
    return _CHARACTER_CLASSES.index(name)


def _compute_statistics(chunk: CodePoints) -> np.ndarray:
    num_texts = len(chunk)
    text_lengths = np.diff(chunk.bounds)
    classes = build_code_point_table(_character_class).take(chunk.codes)
    bin_indices = (
        np.repeat(np.arange(num_texts) * len(_CHARACTER_CLASSES), text_lengths)
        + classes
    )
    class_counts = np.bincount(
        bin_indices, minlength=num_texts * len(_CHARACTER_CLASSES)
    ).reshape(num_texts, -1)
    class_counts[:, 0] -= 2

    words = split_words(chunk, np.where(classes < 2, SPACE, chunk.codes))
    hashes = words.hashes
    text_indices = words.owners()
    word_lengths = words.ends - words.starts
    is_same_text = text_indices[1:] == text_indices[:-1]
    bigram_hashes = (hashes[:-1] * np.uint64(3) + hashes[1:])[is_same_text]
    word_counts = np.diff(words.bounds)

    def mean_per_word(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, num_texts) / np.maximum(word_counts, 1)

    def distinct_per_word(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
        return mean_per_word(
            distinct(indices << 40 | (values >> np.uint64(24)).view(np.int64)) >> 40
        )

    # The square root transform spreads out small ratios, where most of the variation lies.
    columns = [
        np.sqrt(class_counts / np.maximum(text_lengths - 2, 1)[:, None]),
        np.log1p(word_counts),
        np.log1p(mean_per_word(text_indices, word_lengths)),
        distinct_per_word(hashes, text_indices),
        np.sqrt(
            mean_per_word(text_indices[1:][is_same_text & (hashes[1:] == hashes[:-1])])
        ),
        distinct_per_word(bigram_hashes, text_indices[1:][is_same_text]),
        mean_per_word(text_indices[word_lengths <= 3]),
    ]
    return np.column_stack(columns).astype(np.float32)


def _fit_fourier_features(
    examples: DataFrame, num_frequencies: int, bandwidth: float, seed: int
) -> FourierFeatures:
    stat_columns = [F.col("statistics")[index] for index in range(len(STATISTICS))]
    moments = examples.agg(
        *map(F.avg, stat_columns), *map(F.stddev_pop, stat_columns)
    ).first()
    mean, stddev = np.array([moment or 0.0 for moment in moments]).reshape(2, -1)
    directions = np.random.default_rng(seed).standard_normal(
        (len(STATISTICS), num_frequencies)
    )
    return FourierFeatures(mean, np.maximum(stddev, 0.01), directions / bandwidth)


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute the augmented matrix [Z'Z | Z'y] for each fold."""
    shape = (_NUM_FOLDS, features.width, features.width + 1)

    def compute_partial_sums(batches: Batches) -> Batches:
        sums = np.zeros(shape)
        for batch in batches:
            design_matrix = features(list_array_to_matrix(batch["statistics"]))
            augmented = np.column_stack([design_matrix, batch["label"].to_numpy()])
            for fold in range(_NUM_FOLDS):
                fold_rows = augmented[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        matrix_rows = sums.reshape(-1, shape[2])
        nonzero_indices = np.flatnonzero(matrix_rows.any(axis=1))
        yield pa.record_batch(
            {
                "line": nonzero_indices,
                "cells": matrix_to_list_array(matrix_rows[nonzero_indices]),
            }
        )

    coalesced = examples.coalesce(examples.sparkSession.sparkContext.defaultParallelism)
    partial_sums = map_batches(
        coalesced, compute_partial_sums, "line long, cells array<double>"
    )
    totals = partial_sums.groupBy("line").agg(
        vector_to_array(Summarizer.sum(array_to_vector("cells")))
    )
    sums = np.zeros(shape)
    for row_index, values in totals.collect():
        sums.reshape(-1, shape[2])[row_index] = values
    return sums


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def _score_histogram(
    examples: DataFrame, features: FourierFeatures, out_of_fold_weights: np.ndarray
) -> list[tuple[float, int, int]]:
    """Count positive and total examples by out-of-fold score, using fixed-width bins."""

    def compute_binned_scores(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        ridge_scores = (
            features(list_array_to_matrix(statistics))
            * out_of_fold_weights[folds.to_numpy()]
        ).sum(axis=1)
        return pa.array(
            np.round(np.clip(ridge_scores, -1, 2) * _CALIBRATION_STEPS)
            / _CALIBRATION_STEPS
        )

    score = F.arrow_udf(compute_binned_scores, "double")("statistics", "fold").alias(
        "score"
    )
    counts = (
        examples.select(score, "label")
        .groupBy("score")
        .agg(F.sum("label"), F.count("*"))
    )
    return sorted(map(tuple, counts.collect()))
