"""Voronoi cells of unit vectors around sampled centres, used to prune nearest-neighbour search.

Each vector is assigned to the cell of its nearest centre. Any other cell lies beyond the hyperplane
midway between the two centres, so the distance to it is an exact lower bound for that whole cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import mode

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlass.llm.arrays import lengths_to_offsets, list_array_to_matrix
from windlass.llm.frames import map_columns

# Radii are Euclidean distances between unit vectors, which cannot exceed this value.
MAX_DISTANCE = 2.0

_ROWS_PER_STEP = 512
_ROUNDING_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Cells:
    """``count`` cells: one per unit vector in ``centres``, and a last for mismatched dimensions."""

    centres: Broadcast | None
    count: int

    @classmethod
    def sampled(cls, vectors: DataFrame, max_centres: int) -> Cells:
        if max_centres < 2:
            return cls(None, 1)
        sample_df = vectors.orderBy(F.xxhash64("vec_id"), "embedding").limit(
            max_centres
        )
        sample = sample_df.toArrow()["embedding"]
        dimensions = pc.list_value_length(sample).to_numpy()
        centres = np.unique(
            _normalize_vectors(sample.filter(dimensions == mode(dimensions))), axis=0
        )
        return cls(
            vectors.sparkSession.sparkContext.broadcast(centres), len(centres) + 1
        )

    def nearest(self) -> Column:
        """Return the ID of the cell that contains the row's ``embedding``."""

        def assign_cells(vectors: pa.Array) -> pa.Array:
            cell_ids = np.full(len(vectors), self.count - 1, np.int32)
            for row_indices, cosines in self._cosines(vectors):
                cell_ids[row_indices] = cosines.argmax(axis=1)
            return pa.array(cell_ids)

        return (
            F.lit(0)
            if self.centres is None
            else map_columns(["embedding"], assign_cells, "int")
        )

    def within(self, radius: Column | str) -> Column:
        """Return the cells that may contain a vector within ``radius`` of the row's ``embedding``."""
        return map_columns(["embedding", radius], self._reached, "array<int>")

    def _reached(self, vectors: pa.Array, radii: pa.Array) -> pa.Array:
        centres = self.centres.value
        is_candidate = np.zeros((len(vectors), self.count), bool)
        is_candidate[:, -1] = True
        for row_indices, cosines in self._cosines(vectors):
            centre_distances = np.sqrt(
                np.maximum(2 - 2 * centres[cosines.argmax(axis=1)] @ centres.T, 0)
            )
            margins = cosines.max(axis=1, keepdims=True) - cosines
            is_candidate[row_indices, :-1] = (
                margins
                <= radii.to_numpy()[row_indices, None] * centre_distances
                + _ROUNDING_TOLERANCE
            )
            is_candidate[row_indices, -1] = False
        offsets = lengths_to_offsets(is_candidate.sum(axis=1)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.nonzero(is_candidate)[1].astype(np.int32)
        )

    def _cosines(self, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        centres = self.centres.value
        same_dim_indices = np.flatnonzero(
            pc.list_value_length(vectors).to_numpy() == centres.shape[1]
        )
        for start in range(0, len(same_dim_indices), _ROWS_PER_STEP):
            row_indices = same_dim_indices[start : start + _ROWS_PER_STEP]
            yield row_indices, _normalize_vectors(vectors.take(row_indices)) @ centres.T


def scale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and norms scaled by powers of two, which is exact and keeps squares finite."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents[:, None])
    return scaled, np.sqrt((scaled * scaled).sum(axis=1))


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    scaled, norms = scale_vectors(list_array_to_matrix(vectors))
    return scaled / norms[:, None]
