"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def quote_identifier(name: str) -> str:
    """Quote a name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or spaces."""
    return F.col(quote_identifier(name))


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Build a small DataFrame as a local relation, which avoids starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Build an empty DataFrame that lets Spark optimize away downstream joins and aggregations."""
    return spark.range(0).select().to(schema.toNullable()).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if below it. Use before expensive per-row work."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= min_partitions
        else df.repartition(min_partitions)
    )


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side of the next join is broadcast.

    Spark estimates each side from its file sizes, ignoring compression and row growth from
    ``explode``, so it severely underestimates the size of a table of windows.
    """
    return df.hint("merge")


def zero_if_null(df: DataFrame, *columns: str) -> DataFrame:
    """Replace nulls with 0 in the given columns, such as counts after an outer join."""
    return df.withColumns({name: F.coalesce(name, F.lit(0)) for name in columns})


def materialize_local(df: DataFrame) -> DataFrame:
    """Collect a small DataFrame to the driver and return it as a local relation."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (e.g. from file sizes) without scanning any data."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
