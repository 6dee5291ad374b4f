"""Skew-resistant joins and running aggregates for data with hot keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from windlass.frames import force_shuffle_join, local_frame, quoted_col
from windlass.functions.times import floor_div
from windlass.schemas import INT, LONG, schema_of

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# A join key is hot when it accounts for more than 1 / _HOT_KEY_PARTS of the rows. There are always
# fewer than _HOT_KEY_PARTS hot keys, regardless of data size.
_HOT_KEY_PARTS = 1000
_MIN_SLICE_ROWS = 1000
_HOT_KEYS_SCHEMA = schema_of(_key_hash=LONG, _slices=INT)

# Each file's rows are numbered in blocks of this size, which bounds each task's share of a group.
_ROWS_PER_RUN = 2**16

_FIELD_BYTES = 16
_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)

AggregateName = Literal["sum", "min", "max"]

# Custom partitioner for one side of a join: adds columns derived from the keys and shuffles by them.
Partitioner = Callable[[DataFrame, Sequence[str]], DataFrame]


def _width(field: StructField) -> Column:
    value = quoted_col(field.name)
    if not isinstance(field.dataType, (StringType, BinaryType)):
        value = value.cast("string")
    return F.coalesce(F.octet_length(value), F.lit(0))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    widths = [
        _width(field)
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    return sum(widths, F.lit(_FIELD_BYTES * len(df.schema)).cast("long"))


def fits_broadcast(df: DataFrame, size_bytes: int | None = None) -> bool:
    """Return whether ``df`` can be broadcast, scanning it for its size if none is given."""
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    if size_bytes is None:
        size_bytes = df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    return size_bytes <= BROADCAST_LIMIT_BYTES


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
    where: Column | None = None,
    *,
    size: int | None = None,
    unique_keys: bool = False,
    deal: Partitioner | None = None,
) -> DataFrame:
    """Equi-join a large DataFrame to ``lookup`` on ``keys``, with an optional extra condition.

    A small lookup is broadcast to avoid shuffling ``rows``. Otherwise, hot keys are salted across
    several tasks, and only the lookup rows for those keys are replicated.

    Pass ``size`` if the sum of the lookup's :func:`estimate_row_bytes` is already known. Set
    ``unique_keys`` to skip salting when the keys in ``rows`` are unique. If a ``deal`` partitioner
    is given, it shuffles both salted sides, and each task's rows are sorted by the columns it adds.
    """
    if fits_broadcast(lookup, size):
        return _join(rows, F.broadcast(lookup), keys, how, where)
    if unique_keys:
        return _join(rows, force_shuffle_join(lookup), keys, how, where)
    rows, lookup = _salt_hot_keys(rows, lookup, keys, _find_hot_keys(rows, keys))
    keys = [*keys, "_salt"]
    if deal is not None:
        original_columns, rows, lookup = (
            rows.columns,
            deal(rows, keys),
            deal(lookup, keys),
        )
        keys = [*[name for name in rows.columns if name not in original_columns], *keys]
    return _join(rows, force_shuffle_join(lookup), keys, how, where).drop("_salt")


def _join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        quoted_col(key) == quoted_col(alias) for key, alias in key_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return rows.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*map(quoted_col, keys))


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash of each hot key and the number of salt buckets it needs.

    A single pass finds both the total row count (the rollup's null-key row) and the largest keys.
    """
    key_counts = rows.select(_key_hash(keys).alias("key")).rollup("key").count()
    candidates = key_counts.filter(F.col("count") > _MIN_SLICE_ROWS)
    top_counts = dict(candidates.orderBy(F.desc("count")).take(_HOT_KEY_PARTS))
    rows_per_bucket = max(
        top_counts.pop(None, 0) // _HOT_KEY_PARTS + 1, _MIN_SLICE_ROWS
    )
    buckets_by_key = {
        key: math.ceil(count / rows_per_bucket) for key, count in top_counts.items()
    }
    hot_keys = [
        (key, num_buckets)
        for key, num_buckets in buckets_by_key.items()
        if num_buckets > 1
    ]
    return local_frame(rows.sparkSession, hot_keys, _HOT_KEYS_SCHEMA)


def _salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    def with_bucket_count(df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(hot_keys), _key_hash(keys) == F.col("_key_hash"), "left"
        )

    # The salt is deterministic, so a retried task sends each row to the same bucket. Only duplicates
    # within the same input partition always share a bucket.
    num_buckets = F.coalesce("_slices", F.lit(1))
    hash_columns = [
        quoted_col(field.name)
        for field in rows.schema
        if isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hash_columns), num_buckets).cast(
        "int"
    )
    salted_rows = with_bucket_count(rows).withColumn("_salt", salt)
    replicated_lookup = with_bucket_count(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_rows.drop("_key_hash", "_slices"), replicated_lookup.drop(
        "_key_hash", "_slices"
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    aggregations: Mapping[str, tuple[AggregateName, Column]],
) -> DataFrame:
    """Add running aggregates over each key's preceding rows. Sums start at 0, others at null.

    A plain window function would sort all rows of a key in one task. Instead, each key is split
    into blocks that are scanned independently, and only one summary row per block is combined to
    carry the totals forward. ``block`` must be non-decreasing along ``order``. Keys and blocks must
    not be null.
    """
    agg_funcs = {"sum": F.sum, "min": F.min, "max": F.max}
    df = df.withColumn("_block", block)
    preceding = (Window.unboundedPreceding, -1)
    across_blocks = Window.partitionBy(*keys).orderBy("_block").rowsBetween(*preceding)
    within_block = (
        Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(*preceding)
    )

    block_summaries = df.groupBy(*keys, "_block").agg(
        *[
            agg_funcs[agg_name](value).alias(name)
            for name, (agg_name, value) in aggregations.items()
        ]
    )
    prefix_aggregates = block_summaries.select(
        *keys,
        "_block",
        *[
            agg_funcs[agg_name](name).over(across_blocks).alias(f"_carried_{name}")
            for name, (agg_name, _) in aggregations.items()
        ],
    )

    def merge_aggregates(name: str, agg_name: AggregateName, value: Column) -> Column:
        prefix_agg = F.col(f"_carried_{name}")
        block_agg = agg_funcs[agg_name](value).over(within_block)
        if agg_name == "sum":
            return F.coalesce(prefix_agg, F.lit(0)) + F.coalesce(block_agg, F.lit(0))
        return (F.least if agg_name == "min" else F.greatest)(prefix_agg, block_agg)

    return (
        df.join(force_shuffle_join(prefix_aggregates), [*keys, "_block"])
        .withColumns(
            {
                name: merge_aggregates(name, *agg_spec)
                for name, agg_spec in aggregations.items()
            }
        )
        .drop("_block", *[f"_carried_{name}" for name in aggregations])
    )


def number_stored_rows(df: DataFrame, key: str) -> DataFrame:
    """Add ``_position``, a zero-based row number per ``key``, ordered by ``_file`` and ``_row``."""
    block = F.struct("_file", floor_div(F.col("_row"), _ROWS_PER_RUN).alias("run"))
    return with_running_aggregates(
        df, [key], ["_row"], block, {"_position": ("sum", F.lit(1))}
    )
