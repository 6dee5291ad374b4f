"""A persistent index of min/max timestamps per file, for sources without native data skipping.

Spark prunes Parquet files using the statistics of a typed column. String timestamps and text files
have no usable statistics, so every batch would parse the whole source. With this index, each file
is parsed once to record its time range, and afterwards only by batches that overlap that range.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windlass.frames import union_all, zero_if_null
from windlass.functions.times import timestamp_literal, utc_day, window_first_day
from windlass.operators.windows import build_grid, grid_span
from windlass.schemas import TIMESTAMP, LONG, TEXT, schema_of
from windlass.sinks.changelog import ChangeLog
from windlass.sources.text_files import (
    create_file_names_df,
    small_file_settings,
    get_input_file_names,
)
from windlass.storage import staged
from windlass.timerange import TimeRange, any_of, merge_ranges

# An index entry is valid only while all of these columns are unchanged.
_FILE_IDENTITY_COLUMNS = ["file_name", "file_bytes", "modified_at", "settings"]
_INDEX_SCHEMA = schema_of(
    file_name=TEXT,
    file_bytes=LONG,
    modified_at=TIMESTAMP,
    settings=TEXT,
    first_time=TIMESTAMP,
    last_time=TIMESTAMP,
    unreadable_times=LONG,
)
_COMPACTION_THRESHOLD = 16

# Reads the given files and returns each row's ``file_name``, ``time`` and ``unreadable`` flag.
TimestampReader = Callable[[Collection[str]], DataFrame]


class FileTimeIndex:
    """An index of each file's ``first_time`` and ``last_time``, both null if it has no timestamps.

    The index is stored as a table. Only file names are collected to the driver, as in any scan of
    these files.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._log = ChangeLog(spark, path, _INDEX_SCHEMA, ["file_name"])

    def read(self) -> DataFrame:
        """Return the index entries as of the last :meth:`refresh`."""
        return self._log.read().dropna(subset="file_bytes")

    def refresh(
        self, listing_df: DataFrame, settings: Column, read_timestamps: TimestampReader
    ) -> None:
        """Index new or modified files from a :func:`list_files` result and drop deleted ones.

        All files are reindexed if the ``settings`` used to parse timestamps have changed.
        """
        current_df = listing_df.withColumn("settings", F.sha2(settings, 256))
        combined_df = union_all(
            [current_df.withColumn("_listed", F.lit(True)), self.read()]
        )
        comparison_df = combined_df.groupBy(*_FILE_IDENTITY_COLUMNS).agg(
            F.max("_listed").alias("_listed"), F.count("*").alias("_sides")
        )
        staged_changes = staged(comparison_df.filter("_sides = 1"), "changed-files")
        with small_file_settings(self._log.spark), staged_changes as changes_df:
            upserts_df = changes_df.filter("_listed").select(*_FILE_IDENTITY_COLUMNS)
            deletes_df = changes_df.select("file_name").join(
                upserts_df, "file_name", "left_anti"
            )
            if file_names := [
                name for (name,) in upserts_df.select("file_name").collect()
            ]:
                stats_df = (
                    read_timestamps(file_names)
                    .groupBy("file_name")
                    .agg(
                        F.min("time").alias("first_time"),
                        F.max("time").alias("last_time"),
                        F.count_if("unreadable").alias("unreadable_times"),
                    )
                )
                upserts_df = zero_if_null(
                    upserts_df.join(stats_df, "file_name", "left"), "unreadable_times"
                )
            if file_names or not changes_df.isEmpty():
                self._log.commit(union_all([upserts_df, deletes_df]))
                self._log.compact_small(_COMPACTION_THRESHOLD)

    def files_for(self, ranges: Iterable[TimeRange]) -> list[str]:
        """Return the names of the files that may contain rows in the given ranges."""
        overlapping_df = self.read().filter(
            any_of(map(_overlaps, merge_ranges(ranges)))
        )
        return [name for (name,) in overlapping_df.select("file_name").collect()]

    def unreadable_times(self) -> int:
        return self.read().agg(F.sum("unreadable_times")).first()[0] or 0

    def file_windows(self, span: TimeRange, chunk_days: int) -> DataFrame:
        """Return one row per file and window of ``span`` whose time ranges overlap."""
        span, windows_df = grid_span(span), build_grid(
            self._log.spark, span, chunk_days
        )
        days = F.sequence(
            F.greatest(utc_day("first_time"), F.lit(span.first_day)),
            F.least(utc_day("last_time"), F.lit(span.last_day)),
        )
        start_dates = F.array_distinct(
            F.transform(days, lambda day: window_first_day(day, chunk_days))
        )
        range_start = F.explode(start_dates.cast("array<timestamp_ntz>")).alias(
            "range_start"
        )
        files_df = (
            self.read()
            .filter(_overlaps(span))
            .select("file_name", "first_time", "last_time")
        )
        return files_df.select("*", range_start).join(windows_df, "range_start")


def list_files(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """List each file's ``file_name``, ``file_bytes`` and ``modified_at`` without opening it."""
    fields = {"file_path": "file_name", "file_size": "file_bytes"}
    fields["file_modification_time"] = "modified_at"
    files_df = spark.read.format("binaryFile").options(**options).load(path)
    metadata_df = files_df.select(
        [F.col("_metadata")[field].alias(name) for field, name in fields.items()]
    )
    listing_df = create_file_names_df(spark, get_input_file_names(files_df)).join(
        metadata_df, "file_name", "full"
    )
    return zero_if_null(listing_df, "file_bytes")


def _overlaps(span: TimeRange) -> Column:
    starts_before_end = F.col("first_time") < timestamp_literal(span.end)
    return starts_before_end & (F.col("last_time") >= timestamp_literal(span.start))
