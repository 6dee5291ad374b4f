"""Product quantization of vectors in exact integer arithmetic (Jégou et al., 2011).

Components are converted to integers, so every distance is exact. Codes are therefore independent of
the partitioning, the processor and the BLAS library, and task retries are deterministic.

Distances are computed from matrix products, which BLAS supports only for floating point. Integers
are split into limbs small enough that no sum of their products exceeds 2^53, the limit for exact
integers in a double. The limb products are then recombined as integers.

Each training round is a single scan that shuffles only each task's partial sums per centroid.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windlass.llm.arrays import cut_bytes
from windlass.llm.frames import Batches, join_lookup, map_batches, map_columns
from windlass.storage import Folder

_EXACT_BITS = 53
_MAX_LONG = 2**63 - 1
_ROWS_PER_BLOCK = 2048
_CODEBOOKS_FILE = "_codebooks.json"


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T`` exactly for integer matrices. The result must fit their dtype."""
    n_terms = left.shape[1]
    limb_bits = (_EXACT_BITS - (n_terms - 1).bit_length()) // 2
    products = np.zeros((len(left), len(right)), left.dtype)
    right_limbs = list(_split_into_limbs(right, limb_bits))
    for left_shift, left_limb in _split_into_limbs(left, limb_bits):
        for right_shift, right_limb in right_limbs:
            partial = (
                (left_limb @ right_limb.T)
                .astype(np.int64)
                .astype(left.dtype, copy=False)
            )
            products += partial << left_shift + right_shift
    return products


def nearest_entries(
    rows: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest centroid index (the lowest on ties) and squared distance."""
    partial_distances = (entries * entries).sum(axis=1) - 2 * exact_products(
        rows, entries
    )
    nearest = partial_distances.argmin(axis=1)
    return (
        nearest,
        (rows * rows).sum(axis=1) + partial_distances[np.arange(len(rows)), nearest],
    )


@dataclass(frozen=True)
class Codebooks:
    """Product quantization codebooks with integer centroids.

    ``entries`` is indexed by (subspace, centroid, dimension). A component x is represented as
    ``floor(scale * x)``.
    """

    entries: np.ndarray
    scale: int

    @property
    def sha256(self) -> str:
        """Digest of all entries in decimal form, used to link codes to their codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the codebooks to a directory, which may also contain their codes.

        Saving is idempotent. Raises ``FileExistsError`` if different codebooks are already stored,
        since overwriting them would make existing codes decode to the wrong vectors.
        """
        folder = Folder(spark, path)
        metadata = {
            "scale": self.scale,
            "shape": self.entries.shape,
            "sha256": self.sha256,
        }
        payload = json.dumps(metadata | {"entries": self.entries.ravel().tolist()})
        if not folder.exists(_CODEBOOKS_FILE):
            folder.publish_text(_CODEBOOKS_FILE, payload)
        if folder.read_text(_CODEBOOKS_FILE) != payload:
            raise FileExistsError(f"{path} already has other codebooks")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebooks:
        """Load saved codebooks to decode existing codes or encode new vectors consistently."""
        payload = json.loads(Folder(spark, path).read_text(_CODEBOOKS_FILE))
        codebooks = cls(
            np.array(payload["entries"], np.int64).reshape(payload["shape"]),
            payload["scale"],
        )
        if codebooks.sha256 != payload["sha256"]:
            raise ValueError(f"The codebooks in {path} differ from their digest")
        return codebooks

    def encode(self, embedding: Column | str = "embedding") -> Column:
        """Encode finite vectors as structs of ``code`` (a byte per subspace) and squared ``error``.

        The error is null if it overflows a long. Vectors with more dimensions than the codebooks
        raise an error.
        """

        def encode_batch(vectors: pa.Array) -> pa.Array:
            results = []
            for parts in self._blocks(vectors):
                codes, errors = self._assign(parts)
                offsets = len(parts) * np.arange(len(errors) + 1)
                code = cut_bytes(codes.T.astype(np.uint8).ravel(), offsets)
                fits_long = errors <= _MAX_LONG
                error = pa.array(
                    np.where(fits_long, errors, 0).astype(np.int64), mask=~fits_long
                )
                results.append(
                    pa.StructArray.from_arrays([code, error], ["code", "error"])
                )
            return pa.concat_arrays(results)

        return map_columns([embedding], encode_batch, "struct<code binary, error long>")

    def decode(self, code: Column | str = "code") -> Column:
        """Reconstruct a vector from its code, using the midpoint of each quantization step."""
        lookup = F.lit((self.entries + 0.5).ravel() / self.scale)
        hex_code = F.hex(code)
        parts, size, subvector_dim = self.entries.shape

        def get_centroid(part: Column) -> Column:
            index = F.conv(F.substring(hex_code, 2 * part + 1, 2), 16, 10).cast("int")
            return F.slice(
                lookup, (part * size + index) * subvector_dim + 1, subvector_dim
            )

        return F.flatten(
            F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), get_centroid)
        )

    def refined(self, vectors: DataFrame) -> Codebooks:
        """Run one k-means iteration and return the updated codebooks.

        Each centroid becomes the floored mean of its subvectors. Unused centroids are unchanged.
        """
        parts, size, subvector_dim = self.entries.shape

        def sum_partition(batches: Batches) -> Batches:
            sums = np.zeros((parts * size, subvector_dim), object)
            counts = np.zeros(parts * size, np.int64)
            for block in (
                b for batch in batches for b in self._blocks(batch["embedding"])
            ):
                centroid_ids = (
                    self._assign(block)[0] + size * np.arange(parts)[:, None]
                ).ravel()
                block_sums = np.zeros(sums.shape, block.dtype)
                np.add.at(block_sums, centroid_ids, block.reshape(-1, subvector_dim))
                sums += block_sums.astype(object)
                counts += np.bincount(centroid_ids, minlength=len(counts))
            cells = np.flatnonzero(counts.repeat(subvector_dim))
            total = pa.array(sums.ravel()[cells], pa.decimal128(38))
            yield pa.record_batch(
                {"cell": cells, "total": total, "count": counts[cells // subvector_dim]}
            )

        schema = "cell long, total decimal(38,0), count long"
        partial_sums = map_batches(
            filter_finite_vectors(vectors).select("embedding"), sum_partition, schema
        )
        entries = self.entries.copy()
        for cell, total, count in (
            partial_sums.groupBy("cell").sum("total", "count").collect()
        ):
            entries.flat[cell] = int(total) // count
        return replace(self, entries=entries)

    def _blocks(self, vectors: pa.Array) -> Iterator[np.ndarray]:
        """Yield integer blocks indexed by (subspace, row, dimension).

        Uses arbitrary-precision integers where int64 could overflow.
        """
        parts, _, subvector_dim = self.entries.shape
        for start in range(0, len(vectors), _ROWS_PER_BLOCK):
            rows = vectors[start : start + _ROWS_PER_BLOCK]
            block = _to_integer_subvectors(rows, self.scale, parts, subvector_dim)
            max_diff = _max_abs(block) + _max_abs(self.entries)
            yield (
                block
                if parts * subvector_dim * max_diff**2 <= _MAX_LONG
                else block.astype(object)
            )

    def _assign(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        codes, errors = zip(
            *map(nearest_entries, block, self.entries.astype(block.dtype))
        )
        return np.array(codes), sum(errors)


def train_codebooks(
    vectors: DataFrame,
    *,
    parts: int = 16,
    size: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Train codebooks for ``parts`` subspaces on all ``vectors`` (``vec_id``, ``embedding``).

    Centroids are initialized from the ``size`` vectors with the smallest ids, or from all vectors
    if there are fewer. Null ids sort last, and ties are broken by embedding. Rows dropped by
    :func:`filter_finite_vectors` are ignored, duplicate rows each count, and empty input produces
    empty codebooks.

    Vectors are zero-padded to the maximum length, rounded up to a multiple of ``parts``. A scaled
    component that does not fit in 63 bits raises an error; use a smaller ``scale`` for such data.
    """
    if min(parts, size, scale) < 1 or size > 256 or rounds < 0:
        raise ValueError(
            "parts and scale must be positive, rounds not negative, and size 1 to 256"
        )
    valid_vectors = filter_finite_vectors(vectors).select("vec_id", "embedding")
    (max_dim,) = valid_vectors.agg(F.max(F.size("embedding"))).first()
    seeds = (
        valid_vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(size)
        .toArrow()
    )
    subvector_dim = math.ceil((max_dim or 1) / parts)
    entries = _to_integer_subvectors(
        seeds["embedding"].combine_chunks(), scale, parts, subvector_dim
    )
    codebooks = Codebooks(entries, scale)
    for _ in range(rounds if len(seeds) else 0):
        codebooks = codebooks.refined(vectors)
    return codebooks


def compress_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Filter to finite vectors and replace ``embedding`` with ``code`` and ``error`` columns.

    Existing columns with either name are overwritten. Other columns pass through unchanged.
    """
    encoded = filter_finite_vectors(vectors).withColumn("embedding", codebooks.encode())
    output_columns = {name: F.col("embedding")[name] for name in ("code", "error")}
    return encoded.withColumns(output_columns).drop("embedding")


def with_group_errors(
    codes: DataFrame, group_column: str, output_column: str
) -> DataFrame:
    """Add a column with the total ``error`` per ``group_column``, treating nulls as one group.

    The total is null if it, or any of its terms, overflows a long.
    """
    join_key = "_" * max(map(len, codes.columns)) + "group"
    # Wrap the key in a struct to make the join null-safe.
    keyed = codes.drop(output_column).withColumn(join_key, F.struct(group_column))
    total = F.sum(F.col("error").cast("decimal(38,0)")).try_cast("long")
    totals = keyed.groupBy(join_key).agg(
        F.when(F.count("error") == F.count("*"), total).alias(output_column)
    )
    return join_lookup(keyed, totals, join_key).drop(join_key)


def filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Return rows whose ``embedding`` is not null and has no null, infinite or NaN components."""
    return vectors.filter(F.forall("embedding", lambda value: F.abs(value) < math.inf))


def _to_integer_subvectors(
    vectors: pa.Array, scale: int, parts: int, subvector_dim: int
) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    values = np.floor(pc.list_flatten(vectors).to_numpy().astype(np.float64) * scale)
    if (
        lengths.max(initial=0) > parts * subvector_dim
        or np.abs(values).max(initial=0) >= 2.0**63
    ):
        raise ValueError(
            f"Vectors need at most {parts * subvector_dim} components below {2**63 // scale}"
        )
    padded = np.zeros((len(vectors), parts * subvector_dim), np.int64)
    padded[np.arange(parts * subvector_dim) < lengths[:, None]] = values
    return np.ascontiguousarray(
        padded.reshape(len(vectors), parts, subvector_dim).swapaxes(0, 1)
    )


def _max_abs(values: np.ndarray) -> int:
    return int(np.abs(values).max(initial=0))


def _split_into_limbs(
    values: np.ndarray, limb_bits: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Decompose the values into (shift, limb) pairs. Only the most significant limb is signed."""
    *lower_shifts, top_shift = range(
        0, max(_max_abs(values).bit_length(), 1), limb_bits
    )
    for shift in lower_shifts:
        yield shift, (values >> shift & 2**limb_bits - 1).astype(np.float64)
    yield top_shift, (values >> top_shift).astype(np.float64)
