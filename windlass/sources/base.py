"""The source interface used by backfills."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame

from windlass.functions.times import utc_day, window_first_day
from windlass.timerange import TimeRange

# Holds the start date of the window that each row was extracted for.
WINDOW_COL = "_window"


@dataclass(frozen=True)
class Batch:
    """A group of one job's windows, oldest first, that are loaded by the same Spark actions."""

    windows: tuple[TimeRange, ...]
    chunk_days: int

    def window_of(self, timestamp: Column) -> Column:
        """Return the start date of the job window containing a timestamp."""
        return window_first_day(utc_day(timestamp), self.chunk_days)

    def only(self, *windows: TimeRange) -> Batch:
        return Batch(windows, self.chunk_days)

    def halves(self) -> tuple[Batch, Batch]:
        midpoint = len(self.windows) // 2
        return self.only(*self.windows[:midpoint]), self.only(*self.windows[midpoint:])


class Source(ABC):
    """Base class for data sources that support extraction by time window."""

    #: Whether repeated reads are cheap and return the same rows. If not, the source is read once.
    repeatable: bool = True

    #: Whether one window can be read without scanning the rows of other windows.
    partitioned: bool = False

    #: Formats for parsing timestamp strings; see :func:`~windlass.functions.conversion.parse_time`.
    time_formats: Sequence[str] = ()

    @abstractmethod
    def extract(self, batch: Batch) -> DataFrame:
        """Return the unnormalized rows in the batch's windows, tagged with ``WINDOW_COL``."""

    @abstractmethod
    def settings(self) -> Column:
        """Return a string column for fingerprinting that changes with the extraction settings."""

    def count(self, batch: Batch) -> dict[date, int]:
        """Return the row count of each non-empty window, keyed by its start date."""
        return dict(self.extract(batch).groupBy(WINDOW_COL).count().collect())

    def unreadable_times(self) -> int:
        """Count rows excluded from all windows because their time is present but unparseable."""
        return 0

    def size_bytes(self) -> int | None:
        """Return the estimated total size of the source, if available without reading it."""
        return None

    def known_columns(self) -> list[str] | None:
        """Return the column names, if available without querying the source."""
        return None

    def close(self) -> None:
        """Release resources held between the batches of a run. The source remains usable."""
