"""Read a directory of text exports into a DataFrame with per-file line numbers."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windlass.frames import local_frame
from windlass.operators.skew import lookup_join
from windlass.schemas import TEXT, schema_of
from windlass.session import session_settings
from windlass.storage import materialize

_FILE_NAMES_SCHEMA = schema_of(file_name=TEXT)

# Reader options for discovering files in nested directories.
RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}

_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_OPEN_COST_BYTES = 2**16


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Lower the file open cost to pack more small files per task, unless it is already configured.

    By default, Spark counts each file as at least 4 MB, so each task reads only a few files.
    """
    open_cost = spark.conf.get(_OPEN_COST_SETTING, None) or str(_OPEN_COST_BYTES)
    return session_settings(spark, {_OPEN_COST_SETTING: open_cost})


def get_input_file_names(df: DataFrame) -> list[str]:
    """Return the names of a DataFrame's input files, including empty files."""
    # Fetch a joined string in one Py4J call; iterating the array takes several calls per file.
    predef = getattr(df.sparkSession._jvm, "scala.Predef")
    joined_paths = predef.genericWrapArray(df._jdf.inputFiles()).mkString("\0")
    return [name.replace(":///", ":/", 1) for name in joined_paths.split("\0") if name]


def file_names(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Return a ``file_name`` row per file at ``path``, including empty files that scans skip."""
    return create_file_names_df(
        spark, get_input_file_names(spark.read.options(**options).text(path))
    )


def create_file_names_df(spark: SparkSession, names: Collection[str]) -> DataFrame:
    return local_frame(spark, [(name,) for name in names], _FILE_NAMES_SCHEMA)


def filter_by_file_names(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Filter a scan to the given files. Spark prunes the other files at planning time."""
    # The filter is sent to every task, so use the shorter of the include and exclude lists.
    excluded = set(get_input_file_names(df)).difference(names)
    if not excluded:
        return df
    operator, values = (
        ("NOT IN", excluded) if len(excluded) < len(names) else ("IN", names)
    )
    # Build the predicate as a SQL string to send all names in one Py4J call.
    escaped = (name.replace("\\", "\\\\").replace("'", "\\'") for name in values)
    in_list = "', '".join(escaped)
    return df.filter(f"_metadata.file_path {operator} ('{in_list}')")


def read_lines(
    spark: SparkSession, path: str, include: Collection[str] | None = None
) -> DataFrame:
    """Read text files recursively into ``file_name``, ``line_no`` and ``line_text`` columns.

    Large files are read in multiple splits. Lines are numbered within each split, and only
    per-split aggregates are shuffled to convert those numbers to positions in the file. If
    ``include`` is given, only the files it names are opened.
    """
    raw_df = spark.read.options(**RECURSIVE_LOOKUP_OPTIONS).text(path)
    lines_df = (
        raw_df if include is None else filter_by_file_names(raw_df, include)
    ).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line_text"),
    )
    with small_file_settings(spark):
        lines_df = materialize(lines_df, "lines")
    cumulative_window = Window.partitionBy("file_name").orderBy("_split")
    offsets_df = (
        lines_df.groupBy("file_name", "_split")
        .agg(F.count("*").alias("_lines"), F.max("_id").alias("_last_id"))
        .select(
            "file_name",
            "_split",
            (F.sum("_lines").over(cumulative_window) - F.col("_last_id")).alias(
                "_offset"
            ),
        )
    )
    return lookup_join(
        lines_df, materialize(offsets_df, "offsets"), ["file_name", "_split"]
    ).select(
        "file_name", (F.col("_id") + F.col("_offset")).alias("line_no"), "line_text"
    )
