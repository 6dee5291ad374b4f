"""Destination tables that are partitioned by the UTC day or month of a time column."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta
from posixpath import basename, dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from windlass.frames import quoted_col
from windlass.functions.buckets import bucket_sql
from windlass.functions.conversion import to_timestamp
from windlass.functions.times import timestamp_to_ntz, utc_day
from windlass.jobs.errors import PartitionChanged, RowLossError
from windlass.operators.normalize import require_columns
from windlass.operators.placement import PRESERVE_PARTITIONING_CONF, is_placed
from windlass.operators.specs import APPEND, OVERWRITE_PARTITIONS, require_write_mode
from windlass.schemas import EVENT_TIME_COL
from windlass.session import parquet_settings, session_settings
from windlass.sinks.footers import FileTimeStats, read_footer_stats
from windlass.sinks.moves import move_on_executors, resolve_mover
from windlass.sinks.swaps import SwapManager
from windlass.storage import Folder, read_folders
from windlass.timerange import TimeRange, in_ranges, merge_ranges, start_of_day

GRAINS = ("day", "month")

# Set by streaming writes; optional for batch loads.
DELIVERY_ID_COL = "delivery_id"

# A partition value is its start date in ISO format, or ``None`` for null timestamps.
Partition = str | None
# Group -> staged file path -> target path in the table.
TargetPathsByGroup = dict[str, dict[str, str]]

# Raises if the writer is no longer allowed to write. Called as late as the table type allows.
ApprovalCallback = Callable[[], None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LAYOUT_FILE = "_layout.json"

_WRITE_SETTINGS = {
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Coalescing small shuffle partitions would serialize the write without reducing the file count.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}
# Have each task move its own output files. By default, the driver moves them all at job commit.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


@dataclass(frozen=True)
class StagedFiles:
    """Uncommitted files in the table's layout, grouped by a key such as the window.

    For each group, ``places`` maps staged paths to target paths and ``rows`` holds the row count.
    """

    places: TargetPathsByGroup
    rows: dict[str, int]

    def all_places(self) -> dict[str, str]:
        return _flatten_target_paths(self.places)

    def window_rows(self) -> dict[date, int]:
        return {
            date.fromisoformat(window): count for window, count in self.rows.items()
        }


class PartitionedTable(ABC):
    """Base class for tables with partition-pruned reads and writes that guard against data loss.

    Attributes:
        divided: Whether each day or month is subpartitioned, for example by symbol. If so, an
            overwrite replaces only the subpartitions present in the input.
    """

    divided = False

    def __init__(self, spark: SparkSession, time_col: str, grain: str) -> None:
        if grain not in GRAINS:
            raise ValueError(f"grain must be one of {list(GRAINS)}, not {grain!r}")
        self.spark = spark
        self.time_col = time_col
        self.grain = grain
        self.partition_col = f"utc_{grain}"

    @property
    @abstractmethod
    def schema(self) -> StructType:
        """The table schema, excluding the derived partition column."""

    @abstractmethod
    def prepare(self, schema: StructType) -> None:
        """Create the table with the given schema if it does not exist and can be created."""

    @abstractmethod
    def add_column(
        self, name: str, data_type: DataType, comment: str | None = None
    ) -> None:
        """Add a column that is null in all existing rows."""

    @abstractmethod
    def read_partitions(self, partitions: Collection[Partition] | None) -> DataFrame:
        """Read the given partitions, or the whole table if ``partitions`` is None."""

    @abstractmethod
    def _read_between(self, bounds: Sequence[tuple[str, str]]) -> DataFrame:
        """Read the partitions within any of the inclusive bounds. May return additional rows."""

    @abstractmethod
    def _save(self, df: DataFrame, overwrite: bool) -> None:
        """Append rows, or overwrite the partitions they belong to."""

    @abstractmethod
    def rewrite(
        self,
        df: DataFrame,
        expected: int | None = None,
        partitions: Collection[Partition] | None = None,
        approve: ApprovalCallback = lambda: None,
    ) -> None:
        """Overwrite partitions with rows derived from those same partitions.

        The data has no other copy, so it is staged and validated first: the row count must equal
        ``expected`` and all rows must belong to ``partitions``, where those are given. If another
        writer has modified the partitions since they were read, ``PartitionChanged`` is raised and
        they are left untouched.
        """

    @abstractmethod
    def recover(self) -> None:
        """Complete interrupted writes, preserving any data written since.

        Every write calls this first. Jobs that derive data from the table call it before reading.
        """

    @abstractmethod
    def as_folder(self) -> ParquetTable | None:
        """Return the table as a ``ParquetTable`` for staging and swapping files, if supported."""

    def instant(self, df: DataFrame) -> Column:
        """Return the time column of ``df`` as a timestamp."""
        return to_timestamp(
            quoted_col(self.time_col), df.schema[self.time_col].dataType
        )

    def partition_name(self, day: date) -> str:
        return self._first_day(day).isoformat()

    def partition_of_day(self, day: Column) -> Column:
        """Return the start date of the partition containing a UTC date."""
        return day if self.grain == "day" else F.trunc(day, "month")

    def partition(self, df: DataFrame) -> Column:
        """Return the partition start date for each row of ``df``."""
        return self.partition_of_day(utc_day(self.instant(df)))

    def partitions_named(self, df: DataFrame, day: Column) -> set[Partition]:
        """Collect the distinct partitions for a date column.

        The result size is bounded by the date range, not the row count.
        """
        start_dates_df = df.select(
            self.partition_of_day(day).alias("first_day")
        ).distinct()
        return {
            name
            for (name,) in start_dates_df.select(
                F.col("first_day").cast("string")
            ).collect()
        }

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partitions present in ``df``."""
        return self.partitions_named(df, utc_day(self.instant(df)))

    def partition_ranges(self, span: TimeRange) -> dict[str, TimeRange]:
        """Map each partition that overlaps ``span`` to its full time range."""
        start_dates = sorted({self._first_day(day) for day in span.days()})
        return {day.isoformat(): self._range_from(day) for day in start_dates}

    def read(self) -> DataFrame:
        return self.read_partitions(None)

    def is_empty(self) -> bool:
        return self.read().isEmpty()

    def read_addressed(
        self, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read rows with the ``_file``, ``_row`` and ``_file_bytes`` metadata columns.

        ``_file`` and ``_row`` distinguish exact duplicates. Only Parquet provides a row index.
        """
        df = self.read_partitions(partitions)
        zero = F.lit(0).cast("long")
        if df.isEmpty():
            return df.withColumns(
                {"_file": F.lit(""), "_row": zero, "_file_bytes": zero}
            )
        fields = {"_file": "file_path", "_row": "row_index", "_file_bytes": "file_size"}
        return df.withColumns(
            {name: F.col("_metadata")[field] for name, field in fields.items()}
        )

    def scan(self, *ranges: TimeRange) -> DataFrame:
        """Read the rows whose timestamp falls within any of the ranges."""
        bounds = [
            (
                self._first_day(time_range.first_day).isoformat(),
                time_range.last_day.isoformat(),
            )
            for time_range in merge_ranges(ranges)
        ]
        return self._read_between(bounds).filter(self._in_ranges(ranges))

    def count_window(self, window: TimeRange) -> int:
        return self.scan(window).count()

    def count_stored(self, stored_df: DataFrame) -> int:
        """Count the rows of an unfiltered DataFrame returned by :meth:`read_partitions`."""
        return stored_df.count()

    def write(
        self,
        df: DataFrame,
        ranges: Sequence[TimeRange],
        mode: str = OVERWRITE_PARTITIONS,
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Write the rows extracted for ``ranges`` in append or overwrite mode."""
        require_write_mode(mode)
        if mode == APPEND:
            self.append(df)
        else:
            self.overwrite_ranges(df, ranges, partitions)

    def append(self, df: DataFrame, approve: ApprovalCallback = lambda: None) -> None:
        """Append rows unless ``approve`` raises. This operation is not idempotent.

        Folder-backed tables support concurrent appends. If an append is killed, the table has
        either none of its rows or, after :meth:`recover`, all of them.
        """
        self.recover()
        if parquet_table := self.as_folder():
            parquet_table.add_rows(df, approve)
        else:
            approve()
            self._save(self._conform(df), overwrite=False)

    def take_over(self, *ranges: TimeRange) -> None:
        """Complete or abort other writers' already approved writes to the given ranges."""
        if parquet_table := self.as_folder():
            parquet_table.swaps.take_over(
                set().union(*map(parquet_table.folders_of, ranges))
            )

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Fully overwrite the partitions present in ``df``, leaving all others untouched."""
        self.recover()
        self._save(self._conform(df), overwrite=True)

    def overwrite_ranges(
        self,
        df: DataFrame,
        ranges: Sequence[TimeRange],
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Replace the existing rows within ``ranges`` in each partition present in ``df``.

        Overwriting a partially covered partition would delete its rows outside the ranges, so
        those are rewritten along with the new rows. Pass the ``partitions`` of ``df``, if known,
        to avoid an extra scan.
        """
        self.recover()
        df = self._conform(df)
        partitions = self.partitions_of(df) if partitions is None else partitions
        out_of_range = ~self._in_ranges(ranges).eqNullSafe(True)
        partial = set(partitions) - self._covered_whole(ranges)
        if (
            partial
            and not (
                retained_df := self.read_partitions(partial).filter(out_of_range)
            ).isEmpty()
        ):
            self.rewrite(df.unionByName(retained_df))
        elif partitions:
            self._save(df, overwrite=True)

    def rewrite_range(self, df: DataFrame, span: TimeRange) -> None:
        """Replace the rows in a range with updated versions, which must fall on the same days."""
        out_of_range = ~self._in_ranges([span]).eqNullSafe(True)
        retained_df = self.read_partitions(self.partition_ranges(span).keys()).filter(
            out_of_range
        )
        self.rewrite(self._conform(df).unionByName(retained_df))

    def replace_partitions(
        self,
        partitions: Collection[Partition],
        df: DataFrame,
        expected: int | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, truncating those that receive no rows."""
        self.require_undivided()
        if partitions:
            self.rewrite(df, expected, partitions)

    def require_undivided(self) -> None:
        """Raise if the table is subpartitioned, since overwrites cannot reliably delete rows."""
        if self.divided:
            raise ValueError(
                f"Removing rows needs a table partitioned by {self.grain} alone"
            )

    @staticmethod
    def _new_field(name: str, data_type: DataType, comment: str | None) -> StructField:
        return StructField(
            name, data_type, metadata={} if comment is None else {"comment": comment}
        )

    @staticmethod
    def _check_rewrite(
        row_counts: Mapping[Partition, int],
        expected: int | None,
        partitions: Collection[Partition] | None,
    ) -> None:
        if expected is not None and sum(row_counts.values()) != expected:
            raise RowLossError(
                f"A rewrite has {sum(row_counts.values())} rows, not {expected}"
            )
        if partitions is not None and (unexpected := set(row_counts) - set(partitions)):
            raise ValueError(
                f"Rows lie outside the partitions to replace, in {unexpected}"
            )

    def _covered_whole(self, ranges: Iterable[TimeRange]) -> set[str]:
        return {
            name
            for time_range in merge_ranges(ranges)
            for name, partition_range in self.partition_ranges(time_range).items()
            if time_range.contains(partition_range)
        }

    def _first_day(self, day: date) -> date:
        return day if self.grain == "day" else day.replace(day=1)

    def _range_from(self, start_date: date) -> TimeRange:
        end_date = self._first_day(
            start_date + timedelta(days=1 if self.grain == "day" else 31)
        )
        return TimeRange(start_of_day(start_date), start_of_day(end_date))

    def _in_ranges(self, ranges: Iterable[TimeRange]) -> Column:
        is_ntz = isinstance(self.schema[self.time_col].dataType, TimestampNTZType)
        return in_ranges(quoted_col(self.time_col), ranges, clock=is_ntz)

    def _conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Cast and reorder columns to the table schema, rejecting missing or unknown ones."""
        extra_fields = [df.schema[name] for name in extra_cols]
        input_schema = df.drop(*extra_cols).schema
        self.prepare(input_schema)
        require_columns(
            input_schema.names,
            [name for name in self.schema.names if name != DELIVERY_ID_COL],
        )
        if unknown_cols := [
            name for name in input_schema.names if name not in self.schema.names
        ]:
            raise ValueError(f"The destination has no columns {unknown_cols}")
        for field in input_schema:
            target_type = self.schema[field.name].dataType
            if (field.dataType, target_type) == (TimestampType(), TimestampNTZType()):
                df = df.withColumn(field.name, timestamp_to_ntz(quoted_col(field.name)))
        return df.to(StructType([*self.schema, *extra_fields]).toNullable())

    def _by_partition(self, df: DataFrame, *group_cols: str) -> DataFrame:
        """Rebalance rows by partition; Spark splits skewed partitions across tasks."""
        keyed_df = df.withColumn(self.partition_col, self.partition(df))
        return keyed_df.hint("rebalance", *group_cols, self.partition_col)

    @staticmethod
    @contextmanager
    def _writing(spark: SparkSession) -> Iterator[None]:
        with parquet_settings(spark), session_settings(spark, _WRITE_SETTINGS):
            yield


class ParquetTable(PartitionedTable):
    """A table stored as a folder of Parquet files. The first write creates it and sets its schema.

    Replacement rows are written once to a staging location, and their files are then swapped in.
    The replaced files are kept in ``_replaced``.

    Args:
        publish_by: Whether the ``driver`` or the ``executors`` move files. Defaults to the
            executors on object stores, where every move is a copy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_col: str = EVENT_TIME_COL,
        grain: str = "day",
        publish_by: str | None = None,
    ) -> None:
        super().__init__(spark, time_col, grain)
        self._folder = Folder(spark, path)
        self.swaps = SwapManager(self._folder, resolve_mover(self._folder, publish_by))
        self._commit_options = (
            _COMMITTER_V2_OPTIONS if self.swaps.move is move_on_executors else {}
        )
        self._prefix = f"{self.partition_col}="
        self._schema: StructType | None = None
        self.path = self._folder.path

    @property
    def schema(self) -> StructType:
        self._schema = self._schema or self._stored_schema()
        if self._schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return self._schema

    def prepare(self, schema: StructType) -> None:
        self._schema = self._schema or self._stored_schema()
        if self._schema is None:
            require_columns(schema.names, [self.time_col])
            self._schema = schema.toNullable()
            self._folder.publish_text(_LAYOUT_FILE, self._layout())

    def add_column(
        self, name: str, data_type: DataType, comment: str | None = None
    ) -> None:
        self._schema = StructType(
            [*self.schema, self._new_field(name, data_type, comment)]
        )
        self._folder.write_text(_LAYOUT_FILE, self._layout())

    def read_partitions(self, partitions: Collection[Partition] | None) -> DataFrame:
        existing = self._stored_partitions()
        return self._read(
            existing if partitions is None else existing & set(partitions)
        )

    def append_files(
        self,
        df: DataFrame,
        file_number: Column,
        sort_cols: Sequence[str],
        rows_per_file: int,
    ) -> None:
        """Append one file per partition and ``file_number``, sorted by ``sort_cols``.

        All but the last file of a partition must contain exactly ``rows_per_file`` rows.
        """
        self.recover()
        sorted_df = (
            df.withColumns(
                {self.partition_col: self.partition(df), "_file_no": file_number}
            )
            .repartition(self.partition_col, "_file_no")
            .sortWithinPartitions(self.partition_col, "_file_no", *sort_cols)
            .select(*map(quoted_col, self.schema.names), self.partition_col)
        )
        self._add(sorted_df, lambda: None, maxRecordsPerFile=rows_per_file)

    def add_rows(self, df: DataFrame, approve: ApprovalCallback = lambda: None) -> None:
        """Write rows for :meth:`append`, skipping the shuffle if a join has partitioned them."""
        if is_placed(df, self.partition_col):
            with session_settings(df.sparkSession, PRESERVE_PARTITIONING_CONF):
                self._add(self._conform(df, self.partition_col), approve)
        else:
            self._add(self._by_partition(self._conform(df)), approve)

    def as_folder(self) -> ParquetTable:
        return self

    def count_window(self, window: TimeRange) -> int:
        """Count the rows currently in a window using Parquet footer statistics.

        Falls back to a scan if any file lacks statistics or crosses a window boundary.
        """
        files = self._files_in(self.folders_of(window))
        file_stats = read_footer_stats(self._folder, files, self.time_col).values()
        if len(file_stats) < len(files) or any(
            stats.crosses(window.micros) for stats in file_stats
        ):
            return super().count_window(window)
        return sum(stats.rows for stats in file_stats if stats.begins_in([window]))

    def count_stored(self, stored_df: DataFrame) -> int:
        """Count rows using footer statistics, falling back to a scan if any file lacks them."""
        uris = stored_df.inputFiles()
        file_stats = read_footer_stats(
            self._folder, self._folder.names_of(uris).values(), self.time_col
        )
        if len(file_stats) < len(uris):
            return super().count_stored(stored_df)
        return sum(stats.rows for stats in file_stats.values())

    def overwrite_ranges(
        self,
        df: DataFrame,
        ranges: Sequence[TimeRange],
        partitions: Collection[Partition] | None = None,
    ) -> None:
        with self.staging(df) as staged:
            self.recover()
            target_paths = staged.all_places()
            self._replace(
                set(map(dirname, target_paths.values())), ranges, target_paths
            )

    def rewrite(
        self,
        df: DataFrame,
        expected: int | None = None,
        partitions: Collection[Partition] | None = None,
        approve: ApprovalCallback = lambda: None,
    ) -> None:
        input_files = self._folder.names_of(df.inputFiles()).values()
        with self.staging(df) as staged:
            row_counts = {
                self._partition_of(name): count for name, count in staged.rows.items()
            }
            self._check_rewrite(row_counts, expected, partitions)
            self.recover()
            folders = set(map(self._folder_of, partitions or row_counts))
            # A blind write reads nothing from the table and replaces all files in its partitions.
            is_blind_write = partitions is not None and not input_files
            old_files = (
                self._files_in(folders)
                if is_blind_write
                else {f for f in input_files if dirname(f) in folders}
            )
            self._swap(
                old_files,
                staged.all_places(),
                lambda: self._files_in(folders) == old_files,
                approve,
            )

    def recover(self) -> None:
        self.swaps.recover()

    @contextmanager
    def staging(
        self, df: DataFrame, group_col: str | None = None
    ) -> Iterator[StagedFiles]:
        """Write rows to a staging location in one Spark action, removing leftover files on exit.

        Files are grouped by ``group_col`` if given, otherwise by partition. For :meth:`publish`,
        that column must hold the start date of each row's window.
        """
        group_cols = [] if group_col is None else [group_col]
        partitioned_df = self._by_partition(self._conform(df, *group_cols), *group_cols)
        with self._written_aside(partitioned_df, group_cols) as paths_by_group:
            file_stats = self._spans(
                {file for files in paths_by_group.values() for file in files}
            )
            row_counts = {
                group: sum(file_stats[file].rows for file in paths)
                for group, paths in paths_by_group.items()
            }
            yield StagedFiles(paths_by_group, row_counts)

    def publish(
        self,
        staged: StagedFiles,
        window: TimeRange,
        mode: str = OVERWRITE_PARTITIONS,
        approve: ApprovalCallback = lambda: None,
        replacing: set[str] | None = None,
    ) -> None:
        """Commit one window's staged files, even if the table has changed since staging.

        Args:
            approve: Raises if the caller is no longer allowed to write. If another writer takes
                over the window after approval, this write is fenced off from changing the table.
            replacing: The :meth:`window_files` that the staged rows were derived from. They are
                replaced only if the window still consists of exactly these files.
        """
        target_paths = staged.places.get(window.first_day.isoformat(), {})
        approve()
        self.swaps.take_over(self.folders_of(window))
        if replacing is not None:
            self._swap(
                replacing,
                target_paths,
                lambda: self.window_files(window) == replacing,
                approve,
            )
        elif mode == APPEND:
            self._swap(set(), target_paths, lambda: True, approve)
        else:
            self._replace(
                set(map(dirname, target_paths.values())),
                [window],
                target_paths,
                approve,
            )

    def folders_of(self, window: TimeRange) -> set[str]:
        return set(map(self._folder_of, self.partition_ranges(window)))

    def window_files(self, window: TimeRange) -> set[str]:
        """Return the files that may contain rows in a window.

        After :meth:`cut_files_at`, these files contain no rows from other windows.
        """
        contained_files, boundary_files = self._sorted_out(
            self._files_in(self.folders_of(window)), [window]
        )
        return contained_files | boundary_files

    def cut_files_at(self, windows: Sequence[TimeRange]) -> None:
        """Split all files that cross window boundaries in a single Spark action.

        The data is unchanged. A window that shares a partition can then be replaced file by file.
        """
        shared_folders = {
            self._folder_of(name)
            for window in windows
            for name in self.partition_ranges(window).keys()
            - self._covered_whole([window])
        }
        self._cut(self._files_in(shared_folders), windows)

    def _replace(
        self,
        folders: set[str],
        ranges: Sequence[TimeRange],
        target_paths: Mapping[str, str],
        approve: ApprovalCallback = lambda: None,
    ) -> None:
        while True:
            snapshot = self._files_in(folders)
            contained_files, boundary_files = self._sorted_out(snapshot, ranges)
            if not boundary_files:
                break
            self._cut(boundary_files, ranges)
        self._swap(
            contained_files,
            target_paths,
            lambda: self._files_in(folders) == snapshot,
            approve,
        )

    def _sorted_out(
        self, files: set[str], ranges: Sequence[TimeRange]
    ) -> tuple[set, set]:
        """Return the files fully contained in the ranges and those that cross a range boundary."""
        covered_folders = set(map(self._folder_of, self._covered_whole(ranges)))
        boundaries = _cuts(ranges)
        file_stats = self._spans(
            {file for file in files if dirname(file) not in covered_folders}
        )
        boundary_files = {
            file for file, stats in file_stats.items() if stats.crosses(boundaries)
        }
        outside_files = {
            file for file, stats in file_stats.items() if not stats.begins_in(ranges)
        }
        return files - outside_files - boundary_files, boundary_files

    def _cut(self, files: set[str], ranges: Sequence[TimeRange]) -> None:
        boundaries = _cuts(ranges)
        file_stats = self._spans(files)
        if not (
            boundary_files := {
                file for file, stats in file_stats.items() if stats.crosses(boundaries)
            }
        ):
            return
        df = self._read_files(boundary_files)
        micros_df = df.withColumn("_piece", F.unix_micros(self.instant(df)))
        bucketed_df = micros_df.withColumn(
            "_piece", F.expr(bucket_sql("_piece", boundaries))
        )
        with self.staging(bucketed_df, "_piece") as staged:
            self._check_rewrite(
                staged.rows, sum(file_stats[file].rows for file in boundary_files), None
            )
            folders = set(map(dirname, boundary_files))
            self._swap(
                boundary_files,
                staged.all_places(),
                lambda: boundary_files <= self._files_in(folders),
            )

    def _swap(
        self,
        old_files: set[str],
        target_paths: Mapping[str, str],
        is_unchanged: Callable[[], bool],
        approve: ApprovalCallback = lambda: None,
    ) -> None:
        def check_preconditions() -> None:
            approve()
            if not is_unchanged():
                raise PartitionChanged(
                    f"Files of {self.path} changed before they were replaced"
                )

        if old_files or target_paths:
            self.swaps.swap(old_files, target_paths, check_preconditions)

    def _add(
        self, partitioned_df: DataFrame, approve: ApprovalCallback, **options: object
    ) -> None:
        """Append through a separate staging folder so that concurrent appends are safe.

        Native Spark appends share a temporary folder, which the first job to finish deletes.
        """
        with self._written_aside(partitioned_df, [], **options) as paths_by_group:
            if target_paths := _flatten_target_paths(paths_by_group):
                self._move_in(target_paths, approve)

    def _move_in(
        self, target_paths: Mapping[str, str], approve: ApprovalCallback
    ) -> None:
        self.swaps.add(target_paths, approve)

    @contextmanager
    def _written_aside(
        self, partitioned_df: DataFrame, group_cols: Sequence[str], **options: object
    ) -> Iterator[TargetPathsByGroup]:
        options |= self._commit_options
        with self.swaps.workspace() as workspace:
            with self._writing(partitioned_df.sparkSession):
                writer = partitioned_df.write.options(**options).partitionBy(
                    *group_cols, self.partition_col
                )
                writer.parquet(self._folder.child(f"{workspace}/rows"))
            yield self._places(f"{workspace}/rows", nested=bool(group_cols))

    def _places(self, root: str, nested: bool) -> TargetPathsByGroup:
        group_folders = [
            f"{root}/{name}" for name in self._folder.names(root) if "=" in name
        ]
        folders_by_group = {
            group_folder.rpartition("=")[2]: (
                self._files_in([group_folder]) if nested else {group_folder}
            )
            for group_folder in group_folders
        }
        group_counts = Counter(
            basename(folder)
            for folders in folders_by_group.values()
            for folder in folders
        )

        def get_target_path(group: str, file: str) -> str:
            # One task may have written the same file name for several groups of a partition.
            partition = basename(dirname(file))
            return f"{partition}/{f'{group}-' if group_counts[partition] > 1 else ''}{basename(file)}"

        return {
            group: {
                file: get_target_path(group, file)
                for file in sorted(self._files_in(folders))
            }
            for group, folders in folders_by_group.items()
        }

    def _spans(self, files: set[str]) -> dict[str, FileTimeStats]:
        """Return time statistics per file from footers, with one scan for files that lack them."""
        file_stats = read_footer_stats(self._folder, files, self.time_col)
        if files_without_stats := files - file_stats.keys():
            df = self._read_files(files_without_stats)
            micros = F.unix_micros(self.instant(df))
            aggregations = [F.count("*"), F.count(micros), F.min(micros), F.max(micros)]
            stats_rows = (
                df.groupBy(F.col("_metadata.file_path")).agg(*aggregations).collect()
            )
            names_by_uri = self._folder.names_of([uri for uri, *_ in stats_rows])
            file_stats |= dict.fromkeys(files_without_stats, FileTimeStats())
            file_stats |= {
                names_by_uri[uri]: FileTimeStats(*stats) for uri, *stats in stats_rows
            }
        return file_stats

    def _folder_of(self, partition: Partition) -> str:
        return self._prefix + (partition or _NULL_PARTITION)

    def _partition_of(self, folder: str) -> Partition:
        name = folder.removeprefix(self._prefix)
        return None if name == _NULL_PARTITION else name

    def _files_in(self, folders: Iterable[str]) -> set[str]:
        entries = (
            (folder, name) for folder in folders for name in self._folder.names(folder)
        )
        return {
            f"{folder}/{name}"
            for folder, name in entries
            if not name.startswith(("_", "."))
        }

    def _read_files(self, files: Iterable[str]) -> DataFrame:
        return read_folders(
            self.spark, self.schema, sorted(map(self._folder.child, files))
        )

    def _layout(self) -> str:
        schema_json = self.schema.jsonValue()
        return json.dumps(
            {"time_col": self.time_col, "grain": self.grain, "schema": schema_json}
        )

    def _stored_schema(self) -> StructType | None:
        if self._folder.exists(_LAYOUT_FILE):
            layout = json.loads(self._folder.read_text(_LAYOUT_FILE))
            if (layout["time_col"], layout["grain"]) != (self.time_col, self.grain):
                raise ValueError(
                    f"{self.path} is partitioned by {layout['grain']} of {layout['time_col']}"
                )
            return StructType.fromJson(layout["schema"])
        entries = [
            name for name in self._folder.names() if not name.startswith(("_", "."))
        ]
        if not entries:
            return None
        if not all(name.startswith(self._prefix) for name in entries):
            raise ValueError(
                f"{self.path} holds data not partitioned by {self.partition_col}"
            )
        return self.spark.read.parquet(self.path).drop(self.partition_col).schema

    def _stored_partitions(self) -> set[Partition]:
        folders = [
            name for name in self._folder.names() if name.startswith(self._prefix)
        ]
        return set(map(self._partition_of, folders))

    def _read(self, partitions: Iterable[Partition]) -> DataFrame:
        return self._read_files(map(self._folder_of, partitions))

    def _read_between(self, bounds: Sequence[tuple[str, str]]) -> DataFrame:
        return self._read(
            name
            for name in self._stored_partitions() - {None}
            if any(lower <= name <= upper for lower, upper in bounds)
        )

    def _save(self, df: DataFrame, overwrite: bool) -> None:
        if overwrite:
            with self.staging(df) as staged:
                folders = set(map(dirname, staged.all_places().values()))
                old_files = self._files_in(folders)
                self._swap(
                    old_files,
                    staged.all_places(),
                    lambda: self._files_in(folders) == old_files,
                )
        else:
            self.add_rows(df)


def _flatten_target_paths(paths_by_group: TargetPathsByGroup) -> dict[str, str]:
    return {
        file: target
        for paths in paths_by_group.values()
        for file, target in paths.items()
    }


def _cuts(ranges: Iterable[TimeRange]) -> list[int]:
    return sorted({bound for time_range in ranges for bound in time_range.micros})
