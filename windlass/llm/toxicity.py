"""Toxicity classification using character n-grams scaled by naive Bayes log-count ratios.

Implements the classifier from Wang and Manning, "Baselines and Bigrams" (2012): a regularized
logistic regression where each feature is an n-gram's presence times the log ratio of its
frequencies in toxic and clean texts. The scaling lets a rare but discriminative n-gram gain weight
from few examples, and subword features generalize to unseen inflections and misspellings.

Presence is a score from 0 to 1 based on the n-gram's count, normalized by text length. A long text
contains nearly every n-gram once, so its length would otherwise dominate the prediction.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from windlass.llm.arrays import (
    SPACE,
    CodePoints,
    build_code_point_table,
    iter_code_points,
)
from windlass.llm.frames import (
    Batches,
    broadcast_if_small,
    map_batches,
    map_texts,
    release_memory,
    sum_tables,
    text_digest,
    sanitize_text,
)
from windlass.llm.labels import resolve_majority_labels
from windlass.storage import ScratchScope

_BUCKET_BITS, _BUCKETS_PER_STEP = 22, 2**15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Length normalization: an n-gram needs one more occurrence per this many characters to keep the
# same presence score.
_DILUTION_CHARACTERS = 500
# Each training task emits a full bucket table, and the bounded sample needs no more parallelism.
_MAX_TASKS = 64
_EXAMPLES_SCHEMA = StructType(
    [StructField("label", IntegerType()), StructField("x", VectorUDT())]
)


class _Occurrences(NamedTuple):
    """Sorted (text index, value) pairs for the texts in ``part``, with their presence scores."""

    part: CodePoints
    owners: np.ndarray
    values: np.ndarray
    presence: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with ``weights`` for the hash ``buckets`` of n-grams of given ``orders``."""

    orders: tuple[int, ...]
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic.

        Null and empty texts are scored from the intercept alone.
        """
        return map_texts(
            text, lambda texts: pa.array(self.probabilities(texts)), "double"
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        margins = np.full(len(texts), self.intercept)
        for part, text_indices, features, presence in self.occurrences(texts):
            margins[part.rows] += np.bincount(
                text_indices, self.weights[features] * presence, len(part)
            )
        return 0.5 + 0.5 * np.tanh(margins / 2)

    def occurrences(self, texts: pa.Array) -> Iterator[_Occurrences]:
        """Yield the indices of the features in each text, one slice of the batch at a time."""
        bucket_to_feature = np.zeros(2**_BUCKET_BITS, np.uint16)
        bucket_to_feature[self.buckets] = np.arange(1, len(self.buckets) + 1)
        for part in iter_code_points(texts):
            matches = _count_occurrences(
                part, map(bucket_to_feature.take, _ngram_buckets(part, self.orders))
            )
            yield matches._replace(values=matches.values - 1)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 40_000,
    orders: tuple[int, ...] = (4, 5, 6, 7, 8),
    max_features: int = 1024,
    min_evidence: float = 3.84,
    penalty: float = 3.0,
    toxic_weight: float = 3.0,
) -> ToxicityModel:
    """Train on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``).

    Texts are deduplicated so that a frequently copied text does not dominate the features. Labels
    are resolved by :func:`~windlass.llm.labels.resolve_majority_labels`. If either class has no
    examples, every text scores the smoothed fraction of toxic examples. This is 1/3 when there are
    no examples at all, e.g. when either input is empty. Null texts are treated as empty, and other
    columns are ignored.

    Args:
        max_examples: Maximum number of labelled ids to train on, sampled by a hash of the id.
        orders: N-gram lengths, in lowercased characters.
        max_features: Maximum number of top-ranked n-grams to keep. Must be below 65,536.
        min_evidence: Minimum G statistic to keep an n-gram; 3.84 corresponds to a p-value of 0.05.
        penalty: L2 regularization strength, relative to the loss of one clean example.
        toxic_weight: Weight of a toxic example relative to a clean one, to offset class imbalance.
    """
    if not 0 < max_features < 2**16 or min(orders) < 1:
        raise ValueError(
            "max_features must lie between 1 and 65,535, and orders be positive"
        )
    with ScratchScope() as scratch:
        n_partitions = min(
            documents.sparkSession.sparkContext.defaultParallelism, _MAX_TASKS
        )
        examples = _sample_examples(documents, labels, max_examples, scratch).coalesce(
            n_partitions
        )
        class_counts = dict(examples.groupBy("label").count().collect())
        n_toxic = class_counts.get(1, 0)
        n_clean = class_counts.get(0, 0)
        prior_model = ToxicityModel(
            orders,
            np.zeros(0, int),
            np.zeros(0),
            math.log((n_toxic + 0.5) / (n_clean + 1)),
        )
        if not n_toxic or not n_clean:
            return prior_model
        ngram_counts = _count_ngrams(examples, orders)
        buckets = _select_top_features(
            *ngram_counts, n_toxic, n_clean, max_features, min_evidence
        )
        toxic_counts, clean_counts = (
            table[buckets].astype(float) for table in ngram_counts
        )
        del ngram_counts
        release_memory()
        if not len(buckets):
            return prior_model
        log_ratios = np.log((toxic_counts + 1) / (n_toxic + 2)) - np.log(
            (clean_counts + 1) / (n_clean + 2)
        )
        ratio_model = replace(prior_model, buckets=buckets, weights=log_ratios)
        class_weight = F.when(F.col("label") == 1, toxic_weight).otherwise(1.0)
        lr_model = LogisticRegression(
            featuresCol="x",
            weightCol="weight",
            regParam=penalty / (toxic_weight * n_toxic + n_clean),
            standardization=False,
            maxIter=50,
        ).fit(
            _build_feature_vectors(examples, ratio_model).withColumn(
                "weight", class_weight
            )
        )
        weights = log_ratios * lr_model.coefficients.toArray()
        return replace(ratio_model, weights=weights, intercept=lr_model.intercept)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return rows whose ``text`` scores below ``threshold``, unchanged and without a shuffle."""
    return documents.filter(model.score("text") < threshold)


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int, scratch: ScratchScope
) -> DataFrame:
    """Sample training examples, deduplicating by label and digest to avoid shuffling the text."""
    matched_labels = resolve_majority_labels(labels).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = examples.select("label", sanitize_text().alias("text"))
    dedup_columns = {"digest": text_digest(), "row": F.monotonically_increasing_id()}
    examples = scratch.store(examples.withColumns(dedup_columns), "toxicity-examples")
    first_row_ids = (
        examples.groupBy("label", "digest").agg(F.min("row").alias("row")).select("row")
    )
    first_row_ids = broadcast_if_small(
        scratch.store(first_row_ids, "distinct-examples")
    )
    return examples.join(first_row_ids, "row", "left_semi").select("label", "text")


def _lower_case(character: str) -> int:
    return SPACE if character.isspace() else ord(character.lower()[0])


def _ngram_buckets(part: CodePoints, orders: tuple[int, ...]) -> Iterator[np.ndarray]:
    """For each order, yield every position's n-gram bucket, or 0 if it crosses a text boundary."""
    codes = build_code_point_table(_lower_case).take(part.codes)
    hashes = np.ones(len(codes), np.uint32)
    for order in range(1, max(orders) + 1):
        hashes[: max(len(codes) - order + 1, 0)] ^= codes[order - 1 :]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint32(15)
        if order in orders:
            buckets = hashes >> np.uint32(32 - _BUCKET_BITS)
            buckets[np.maximum(part.bounds[1:, None] - np.arange(1, order), 0)] = 0
            yield buckets


def _count_occurrences(
    part: CodePoints, value_arrays: Iterable[np.ndarray]
) -> _Occurrences:
    """Count the non-zero values at each text's positions and convert them to presence scores."""
    pairs = []
    for values in value_arrays:
        positions = np.flatnonzero(values)
        counts = np.diff(np.searchsorted(positions, part.bounds))
        pairs.append(
            np.repeat(np.arange(len(part)) << _BUCKET_BITS, counts) | values[positions]
        )
    pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    text_indices = pairs >> _BUCKET_BITS
    length_norms = 1 + np.diff(part.bounds) / _DILUTION_CHARACTERS
    presence = np.tanh(counts / length_norms[text_indices])
    return _Occurrences(part, text_indices, pairs & 2**_BUCKET_BITS - 1, presence)


def _count_ngrams(
    examples: DataFrame, orders: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Sum presence scores per bucket, separately for toxic and clean examples.

    Clean sums cover only buckets whose toxic sum exceeds 1. The fixed number of buckets bounds the
    size of the data collected and broadcast here.
    """

    def sum_presence(label: int, bucket_mask: Broadcast | None) -> np.ndarray:
        def accumulate(batches: Batches, sums: np.ndarray) -> None:
            for part in (
                part for batch in batches for part in iter_code_points(batch["text"])
            ):
                buckets = _ngram_buckets(part, orders)
                if bucket_mask is not None:
                    buckets = (ids * bucket_mask.value.take(ids) for ids in buckets)
                occurrences = _count_occurrences(part, buckets)
                np.add.at(sums, occurrences.values, occurrences.presence)

        return sum_tables(
            examples.filter(F.col("label") == label), accumulate, 2**_BUCKET_BITS
        )

    toxic_counts = sum_presence(1, None)
    return toxic_counts, sum_presence(
        0, examples.sparkSession.sparkContext.broadcast(toxic_counts > 1)
    )


def _select_top_features(
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
    n_toxic: int,
    n_clean: int,
    max_features: int,
    min_evidence: float,
) -> np.ndarray:
    """Select the buckets with the highest G statistic, ranking in blocks to limit driver memory."""
    top_buckets = np.zeros(0, np.int64)
    for start in range(0, len(toxic_counts), _BUCKETS_PER_STEP):
        eligible = start + np.flatnonzero(
            toxic_counts[start : start + _BUCKETS_PER_STEP] > 1
        )
        candidates = np.append(top_buckets, eligible)
        counts = [
            table[candidates].astype(float) for table in (toxic_counts, clean_counts)
        ]
        scores = _g_statistic(counts[0], n_toxic, counts[1], n_clean)
        top_indices = np.argsort(-scores, kind="stable")[:max_features]
        top_buckets = candidates[top_indices[scores[top_indices] >= min_evidence]]
    return top_buckets


def _g_statistic(
    toxic_counts: np.ndarray, n_toxic: int, clean_counts: np.ndarray, n_clean: int
) -> np.ndarray:
    """Compute each n-gram's G statistic for the null hypothesis of equal rates in both classes."""
    pooled_rate = (toxic_counts + clean_counts) / (n_toxic + n_clean)
    scores = np.zeros(len(toxic_counts))
    for counts, class_size in ((toxic_counts, n_toxic), (clean_counts, n_clean)):
        for observed, expected in (
            (counts, class_size * pooled_rate),
            (class_size - counts, class_size * (1 - pooled_rate)),
        ):
            valid = (observed > 0) & (expected > 0)
            scores[valid] += (
                2 * observed[valid] * np.log(observed[valid] / expected[valid])
            )
    return scores


def _build_feature_vectors(
    examples: DataFrame, ratio_model: ToxicityModel
) -> DataFrame:
    """Convert examples to sparse vectors of each n-gram's presence times its log-count ratio."""

    def vectorize(batches: Batches) -> Batches:
        for batch in batches:
            for part, text_indices, features, presence in ratio_model.occurrences(
                batch["text"]
            ):
                offsets = np.searchsorted(
                    text_indices, np.arange(len(part) + 1)
                ).astype(np.int32)
                values = ratio_model.weights[features] * presence
                vector_fields = {
                    "type": np.zeros(len(part), np.int8),
                    "size": np.full(len(part), len(ratio_model.buckets), np.int32),
                    "indices": pa.ListArray.from_arrays(
                        offsets, features.astype(np.int32)
                    ),
                    "values": pa.ListArray.from_arrays(offsets, values),
                }
                vectors = pa.StructArray.from_arrays(
                    vector_fields.values(), list(vector_fields)
                )
                yield pa.record_batch(
                    {"label": batch["label"][part.rows], "x": vectors}
                )

    return map_batches(examples, vectorize, _EXAMPLES_SCHEMA)
