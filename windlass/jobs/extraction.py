"""Extraction and pre-write validation for a batch of windows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlass.frames import quoted_col, union_all
from windlass.functions.conversion import to_timestamp
from windlass.functions.window_text import ROWS_OUTSIDE_WINDOW, UNCONVERTIBLE_VALUES
from windlass.operators.normalize import (
    TradeColumns,
    normalize_schema,
    require_columns,
    lossy_cast_flags,
)
from windlass.operators.tally import ROWS, Counts, WindowRowCounter
from windlass.session import session_settings
from windlass.sources.base import WINDOW_COL, Batch, Source
from windlass.storage import staged
from windlass.timerange import TimeRange, any_of, in_ranges

Transform = Callable[[DataFrame], DataFrame]

_UNFIT, _STRAY = "_unfit", "_stray"

# Otherwise Spark puts the partitions with the same index from every window into a single task.
_PARALLEL_WINDOWS_CONF = {"spark.sql.unionOutputPartitioning": "false"}


@dataclass(frozen=True)
class ExtractedBatch:
    """The extracted rows of a batch, in the form in which they will be written.

    Attributes:
        marked: The rows with their ``WINDOW_COL`` and a flag for lossy casts.
        unfit_sources: The ``WINDOW_COL`` of each transform input row with a lossy cast. ``None``
            in lenient mode or when there is no transform.
        stable: Whether each window can be reread independently with the same result.
    """

    batch: Batch
    marked: DataFrame
    unfit_sources: DataFrame | None
    stable: bool

    @property
    def rows(self) -> DataFrame:
        return self.marked.drop(_UNFIT)

    @contextmanager
    def rereadable(self) -> Iterator[ExtractedBatch]:
        """Yield this batch if it is ``stable``, otherwise a staged copy."""
        if self.stable:
            yield self
        else:
            with staged(self.marked, "extracted", [WINDOW_COL]) as staged_df:
                yield replace(self, marked=staged_df, stable=True)


@dataclass(frozen=True)
class WindowLoad:
    """A window's extracted row count and its validation error, if any."""

    window: TimeRange
    src_rows: int
    error: str | None


@dataclass(frozen=True, kw_only=True)
class Extractor:
    """The extract stage of a :class:`~windlass.jobs.backfill.Backfill`, with the same settings."""

    source: Source
    written_time: str
    columns: TradeColumns
    lenient: bool
    transform: Transform | None
    transform_whole_batch: bool

    @contextmanager
    def read(self, batch: Batch) -> Iterator[ExtractedBatch]:
        """Yield the extracted batch, staging it only if a transform would reread the source."""
        raw = self.source.extract(batch)
        source = self.source
        require_columns(raw.drop(WINDOW_COL).columns, [self.columns.time])
        readable_per_window = source.partitioned or len(batch.windows) == 1
        if self.transform is None:
            flagged = self._normalized(raw.withColumn(_UNFIT, self._unfit(raw)))
            yield ExtractedBatch(
                batch, flagged, None, source.repeatable and readable_per_window
            )
            return
        with ExitStack() as stack:
            staged_df = None
            if not source.repeatable or not (
                readable_per_window or self.transform_whole_batch
            ):
                raw = staged_df = stack.enter_context(
                    staged(raw, "extracted", [WINDOW_COL])
                )
            stack.enter_context(
                session_settings(raw.sparkSession, _PARALLEL_WINDOWS_CONF)
            )
            # Casts are checked before the transform; row counts and window bounds after it.
            lossy_rows = (
                None
                if self.lenient
                else raw.filter(self._unfit(raw)).select(WINDOW_COL)
            )
            flagged = self._transformed(staged_df, batch).withColumn(
                _UNFIT, F.lit(False)
            )
            yield ExtractedBatch(batch, flagged, lossy_rows, stable=False)

    def count(self, batch: Batch) -> dict[date, int]:
        """Count the rows each window would load, keyed by its first day, without staging them."""
        if self.transform is None:
            return self.source.count(batch)
        return dict(
            self._transformed(None, batch).groupBy(WINDOW_COL).count().collect()
        )

    def instant(self, df: DataFrame) -> Column:
        """Return the timestamp expression that assigns output rows to windows."""
        return to_timestamp(
            quoted_col(self.written_time), df.schema[self.written_time].dataType
        )

    def tally(self, extracted: ExtractedBatch) -> WindowRowCounter:
        """Build a counter for each window's total, lossy-cast and out-of-window rows."""
        batch = extracted.batch
        event_time = self.instant(extracted.marked)
        in_window = in_ranges(event_time, batch.windows) & (
            batch.window_of(event_time) == F.col(WINDOW_COL)
        )
        flagged = extracted.marked.withColumn(_STRAY, ~in_window.eqNullSafe(True))
        return WindowRowCounter(
            flagged, WINDOW_COL, [_UNFIT, _STRAY], len(batch.windows)
        )

    def judge(self, extracted: ExtractedBatch, counts: Counts) -> list[WindowLoad]:
        """Validate each window, rejecting those with lossy casts or out-of-window rows."""
        lossy_rows, loads = extracted.unfit_sources, []
        lossy_by_window = (
            {}
            if lossy_rows is None
            else dict(lossy_rows.groupBy(WINDOW_COL).count().collect())
        )
        for window in extracted.batch.windows:
            window_counts = counts[window.first_day]
            error = None
            if lossy_count := window_counts[_UNFIT] + lossy_by_window.get(
                window.first_day, 0
            ):
                error = UNCONVERTIBLE_VALUES % (window.key, lossy_count)
            elif window_counts[_STRAY]:
                error = ROWS_OUTSIDE_WINDOW % (window.key, window_counts[_STRAY])
            loads.append(WindowLoad(window, window_counts[ROWS], error))
        return loads

    def _unfit(self, raw: DataFrame) -> Column:
        return any_of(
            () if self.lenient else lossy_cast_flags(raw, self.columns).values()
        )

    def _normalized(self, df: DataFrame) -> DataFrame:
        """Normalize the schema, nulling unconvertible values; :meth:`judge` handles rejection."""
        return normalize_schema(df, self.columns, lenient=True)

    def _transformed(self, staged_df: DataFrame | None, batch: Batch) -> DataFrame:
        """Transform the batch, reading from ``staged_df`` if given, otherwise from the source."""
        if self.transform_whole_batch:
            raw = self.source.extract(batch) if staged_df is None else staged_df
            df = self.transform(self._normalized(raw.drop(WINDOW_COL)))
            event_time = self.instant(df)
            window_day = F.when(
                in_ranges(event_time, batch.windows), batch.window_of(event_time)
            )
            return df.withColumn(
                WINDOW_COL, F.coalesce(window_day, F.lit(batch.windows[0].first_day))
            )

        def transform_window(window: TimeRange) -> DataFrame:
            day = F.lit(window.first_day)
            if staged_df is None:
                df = self.source.extract(batch.only(window))
            else:
                df = staged_df.filter(F.col(WINDOW_COL) == day)
            return self.transform(self._normalized(df.drop(WINDOW_COL))).withColumn(
                WINDOW_COL, day
            )

        return union_all(map(transform_window, batch.windows))
