"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windlass.operators.skew import estimate_row_bytes
from windlass.storage import Folder, scratch_path

BROADCAST_BYTES = 16 * 2**20
_HOT_KEY_SALT_BUCKETS = 1000
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 16 * 2**20
_SUMS_PER_BLOCK = 2**14

Batches = Iterator[pa.RecordBatch]

# IDs of the Spark applications that the library has already been shipped to.
_SHIPPED_APPS: set[str] = set()


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def text_digest(text: Column | str = "text") -> Column:
    """Return the SHA-256 digest of the text, used to distinguish rows that share an ID."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its estimated size is small enough."""
    return F.broadcast(df) if _is_broadcastable(df) else df


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    how: str = "inner",
    uses: str | None = None,
) -> DataFrame:
    """Join ``df`` to a materialized lookup table with one narrow row per key, handling key skew.

    A small lookup table is broadcast in full. For a larger one, only the hot keys are broadcast:
    those with over 0.1% of the rows, so fewer than 1,000 keys. The other rows use a shuffle join.
    Spark's skew join optimization is not a substitute, as it does not apply to aggregated input.

    Args:
        uses: Lookup table column with the row count for each key, to avoid recomputing it here.
    """
    if _is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    key_hash = F.xxhash64(*keys)
    if uses is None:
        counts = df.groupBy(key_hash).count()
        total = df.count()
    else:
        counts = lookup_df.select(key_hash, uses)
        total = lookup_df.agg(F.sum(uses)).first()[0] or 0
    hot_counts = counts.toDF("hot_key", "rows").filter(
        F.col("rows") > total // _HOT_KEY_SALT_BUCKETS
    )
    hot_keys = F.broadcast(hot_counts.select("hot_key"))

    def join_hot_keys(input_df: DataFrame, join_type: str) -> DataFrame:
        return input_df.join(hot_keys, key_hash == F.col("hot_key"), join_type)

    hot_df = join_hot_keys(df, "left_semi").join(
        F.broadcast(join_hot_keys(lookup_df, "left_semi")), list(keys), how
    )
    return hot_df.union(join_hot_keys(df, "left_anti").join(lookup_df, list(keys), how))


def _is_broadcastable(df: DataFrame) -> bool:
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    return (df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0) <= BROADCAST_BYTES


def join_findings(
    documents: DataFrame, findings: DataFrame, column: str
) -> tuple[DataFrame, Column]:
    """Left-join documents to materialized ``findings``, unique on ``doc_id`` and ``digest``.

    Returns the joined DataFrame and the requested findings ``column``, which is null for unmatched
    documents. It is nested under an alias that cannot collide with any document column.
    """
    alias = "_" * max(map(len, documents.columns)) + column
    nested = broadcast_if_small(findings).select(
        F.struct("doc_id", "digest", column).alias(alias)
    )
    same_id = F.col("doc_id").eqNullSafe(F.col(alias)["doc_id"])
    joined = documents.join(
        nested, same_id & (text_digest() == F.col(alias)["digest"]), "left"
    )
    return joined, F.col(alias)[column]


def replace_text(df: DataFrame, text: Column, is_changed: Column) -> DataFrame:
    """Replace ``text`` where ``is_changed`` is true, and update ``n_chars`` if it exists."""
    result = df.withColumn("text", F.when(is_changed, text).otherwise(F.col("text")))
    if "n_chars" in df.columns:
        length = F.length("text").cast(df.schema["n_chars"].dataType)
        result = result.withColumn(
            "n_chars", F.when(is_changed, length).otherwise(F.col("n_chars"))
        )
    return result


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow``, making this library available on the executors."""

    def wrapper(batches: Batches) -> Batches:
        yield from function(batches)
        release_memory()

    ship_library(df.sparkSession)
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(wrapper, schema)


def map_texts(
    text: Column | str, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``function`` as an Arrow UDF to arrays of complete, non-null texts."""
    return map_columns([sanitize_text(text)], function, return_type)


def map_columns(
    columns: Sequence[Column | str], function: Callable[..., pa.Array], return_type: str
) -> Column:
    """Apply a function from this library as an Arrow UDF, passing one array per input column."""

    def wrapper(*arrays: pa.Array) -> pa.Array:
        result = function(*arrays)
        release_memory()
        return result

    ship_library(SparkSession.active())
    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(wrapper, return_type)(*columns)


def sum_tables(
    df: DataFrame, accumulate: Callable[[Batches, np.ndarray], None], size: int
) -> np.ndarray:
    """Sum, element-wise, the arrays of length ``size`` that ``accumulate`` fills per partition.

    Arrays are serialized as binary blocks to avoid creating one JVM row per element.
    """

    def compute_partial_sums(batches: Batches) -> Batches:
        acc = np.zeros(size)
        accumulate(batches, acc)
        for offset in range(0, size, _SUMS_PER_BLOCK):
            if (
                block := acc[offset : offset + _SUMS_PER_BLOCK].astype(np.float32)
            ).any():
                yield pa.record_batch({"first": [offset], "sums": [block.tobytes()]})

    def merge_partial_sums(batches: Batches) -> Batches:
        totals = {}
        for batch in batches:
            for offset, sums in zip(*batch.to_pydict().values()):
                totals[offset] = totals.get(offset, 0) + np.frombuffer(
                    sums, np.float32
                ).astype(float)
        for offset, total in totals.items():
            yield pa.record_batch(
                {"first": [offset], "sums": [total.astype(np.float32).tobytes()]}
            )

    schema = "first long, sums binary"
    result = np.zeros(size, np.float32)
    partial_sums = map_batches(df, compute_partial_sums, schema).repartition("first")
    for offset, sums in map_batches(partial_sums, merge_partial_sums, schema).collect():
        result[offset : offset + _SUMS_PER_BLOCK] = np.frombuffer(sums, np.float32)
    return result


def limit_arrow_batch_size(spark: SparkSession, max_bytes: int = _BATCH_BYTES) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Several copies of each batch are held off-heap. The setting is left on the session because it is
    only read at execution time. It does not affect results, and a longer text is not truncated.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, max_bytes)


def release_memory() -> None:
    """Release unused Arrow memory, so reused Python workers do not stay at their peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def trigger_executor_gc(spark: SparkSession) -> None:
    """Request a full GC on the executors. Without one, the JVM does not release unused heap."""
    num_executors = spark.sparkContext._jsc.sc().getExecutorMemoryStatus().size()
    gc_call = F.reflect(F.lit("java.lang.System"), F.lit("gc"))
    spark.range(num_executors, numPartitions=num_executors).select(gc_call).collect()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors so they can import it without installing it."""
    sc, buffer = spark.sparkContext, io.BytesIO()
    if sc.applicationId in _SHIPPED_APPS:
        return
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_module_files(resources.files("windlass"), "windlass"):
            archive.writestr(name, source)
    folder = Folder(spark, scratch_path(spark, "library"))
    name = folder.path.rpartition("/")[2] + ".zip"
    folder.write_bytes(name, buffer.getvalue())
    sc.addPyFile(f"{folder.uri()}/{name}")
    _SHIPPED_APPS.add(sc.applicationId)


def _iter_module_files(package: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
