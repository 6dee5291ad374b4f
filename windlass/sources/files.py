"""Sources that Spark scans natively: DataFrames, files and partitioned tables.

Each batch is read in a single scan. Its time range filter is pushed down to the files, and each
row's window is derived from its timestamp.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from windlass.frames import quoted_col, estimate_size_bytes
from windlass.functions.conversion import has_value, to_timestamp
from windlass.operators.normalize import require_columns
from windlass.schemas import EVENT_TIME_COL
from windlass.sinks.tables import PartitionedTable
from windlass.sources.base import WINDOW_COL, Batch, Source
from windlass.sources.file_index import FileTimeIndex, list_files
from windlass.sources.text_files import filter_by_file_names
from windlass.timerange import TimeRange, in_ranges

_TIME_TYPES = (TimestampType, TimestampNTZType)


def scan_ranges(
    df: DataFrame, time_col: str, *ranges: TimeRange, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Return the unmodified rows whose ``time_col``, of any type, is within any of the ranges."""
    data_type = df.schema[time_col].dataType
    if isinstance(data_type, TimestampNTZType):
        return df.filter(in_ranges(quoted_col(time_col), ranges, clock=True))
    return df.filter(
        in_ranges(to_timestamp(quoted_col(time_col), data_type, time_formats), ranges)
    )


def count_unparseable_timestamps(
    df: DataFrame, time_col: str, time_formats: Sequence[str] = ()
) -> int:
    """Count rows excluded from all range scans because their time is present but unparseable."""
    raw_time = quoted_col(time_col)
    data_type = df.schema[time_col].dataType
    if isinstance(data_type, _TIME_TYPES):
        return 0
    is_unparseable = (
        has_value(raw_time, data_type)
        & to_timestamp(raw_time, data_type, time_formats).isNull()
    )
    return df.filter(is_unparseable).count()


class FrameSource(Source):
    """A source backed by a DataFrame. ``origin`` identifies the data in the fingerprint."""

    def __init__(
        self,
        df: DataFrame,
        time_col: str = EVENT_TIME_COL,
        origin: str = "",
        time_formats: Sequence[str] = (),
    ) -> None:
        require_columns(df.columns, [time_col])
        self.frame = df
        self.time_col = time_col
        self.origin = origin
        self.time_formats = tuple(time_formats)
        self._time_type = df.schema[time_col].dataType
        # Range predicates can be pushed down for timestamp columns, but not for parsed strings.
        self.partitioned = isinstance(self._time_type, _TIME_TYPES)

    def extract(self, batch: Batch) -> DataFrame:
        timestamp = to_timestamp(
            quoted_col(self.time_col), self._time_type, self.time_formats
        )
        return self._scan(*batch.windows).withColumn(
            WINDOW_COL, batch.window_of(timestamp)
        )

    def settings(self) -> Column:
        schema_str = self.frame.schema.simpleString()
        formats = "".join(f";format={fmt}" for fmt in self.time_formats)
        return F.lit(
            f"origin={self.origin};time={self.time_col};columns={schema_str}{formats}"
        )

    def unreadable_times(self) -> int:
        return count_unparseable_timestamps(
            self.frame, self.time_col, self.time_formats
        )

    def size_bytes(self) -> int:
        return estimate_size_bytes(self.frame)

    def known_columns(self) -> list[str]:
        return self.frame.columns

    def _scan(self, *ranges: TimeRange) -> DataFrame:
        return scan_ranges(
            self.frame, self.time_col, *ranges, time_formats=self.time_formats
        )


class FileSource(FrameSource):
    """A source backed by files in any format that Spark can read.

    Text formats require an explicit ``schema``; it is never inferred.

    For string timestamps or formats without statistics, pass a ``time_index`` path. Each batch then
    indexes new or modified files and reads only those that overlap its windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        time_col: str = EVENT_TIME_COL,
        file_format: str = "parquet",
        time_formats: Sequence[str] = (),
        time_index: str | None = None,
        **options: str,
    ) -> None:
        if schema is None and file_format in ("csv", "json"):
            raise ValueError(f"Reading {file_format} files needs a declared schema")
        reader = spark.read.format(file_format).options(
            **{"timeZone": "UTC", **options}
        )
        self._open = partial(
            (reader if schema is None else reader.schema(schema)).load, path
        )
        super().__init__(self._open(), time_col, f"{file_format}:{path}", time_formats)
        self._list = partial(list_files, spark, path, **options)
        self._options = options
        self._index = None if time_index is None else FileTimeIndex(spark, time_index)

    def unreadable_times(self) -> int:
        if self._index is None:
            return super().unreadable_times()
        return self._current_index().unreadable_times()

    def _scan(self, *ranges: TimeRange) -> DataFrame:
        if self._index is None:
            return super()._scan(*ranges)
        files = self._current_index().files_for(ranges)
        df = filter_by_file_names(self.frame, files)
        return scan_ranges(df, self.time_col, *ranges, time_formats=self.time_formats)

    def _current_index(self) -> FileTimeIndex:
        # List files before opening them so that any modified in between are reindexed next time.
        listing_df, self.frame = self._list(), self._open()
        settings = F.concat(
            self.settings(), F.lit(f";options={sorted(self._options.items())}")
        )
        self._index.refresh(listing_df, settings, self._times)
        return self._index

    def _times(self, files: Collection[str]) -> DataFrame:
        raw_time = quoted_col(self.time_col)
        timestamp = to_timestamp(raw_time, self._time_type, self.time_formats)
        is_unparseable = has_value(raw_time, self._time_type) & timestamp.isNull()
        df = filter_by_file_names(self.frame, files).select(
            "_metadata.file_path", timestamp, is_unparseable
        )
        return df.toDF("file_name", "time", "unreadable")


class TableSource(FrameSource):
    """A source backed by a partitioned table. Each batch reads only the partitions it overlaps."""

    def __init__(self, table: PartitionedTable, origin: str = "") -> None:
        super().__init__(table.read(), table.time_col, origin)
        self.table = table
        self.partitioned = True

    def _scan(self, *ranges: TimeRange) -> DataFrame:
        return self.table.scan(*ranges)
