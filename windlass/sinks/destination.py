"""The minimal interface that a backfill destination must implement."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame

from windlass.timerange import TimeRange


class Destination(Protocol):
    """A custom sink that receives each window in turn, including empty windows."""

    def write_window(self, df: DataFrame, window: TimeRange) -> None:
        """Overwrite the window with ``df``, which is only readable until this call returns."""

    def count_window(self, window: TimeRange) -> int:
        """Return the destination's current row count for the window."""
