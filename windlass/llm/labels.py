"""Label preparation and the train/holdout split for the classifiers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class HoldOut:
    """Holds out documents where ``crc32(str(doc_id)) % modulus == remainder``."""

    modulus: int
    remainder: int

    def holds(self) -> Column:
        """Return whether the row's ``doc_id`` is in the holdout set. False for null IDs."""
        checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
        return (checksum % self.modulus).eqNullSafe(self.remainder)

    def training_labels(self, labels: DataFrame, label_column: str) -> DataFrame:
        """Return ``doc_id`` and ``label`` for the rows in the training set."""
        return labels.filter(~self.holds()).select(
            "doc_id", F.col(label_column).alias("label")
        )


def resolve_majority_labels(labels: DataFrame) -> DataFrame:
    """Return the majority 0/1 label per ``doc_id``, dropping null IDs, other values and ties."""
    label = F.col("label").cast("int")
    votes = labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
    vote_shares = (
        votes.groupBy("doc_id").agg(F.avg(label).alias("share")).filter("share != 0.5")
    )
    return vote_shares.select("doc_id", F.round("share").cast("int").alias("label"))


def with_predictions(scores: DataFrame, hold_out: HoldOut) -> DataFrame:
    """Return each document's ``held_out`` flag, ``score`` and ``predicted`` label."""
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", hold_out.holds().alias("held_out"), "score", predicted
    )
