"""Counts and sums per day and per monthly chunk, with rows assigned to windows by timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlass.frames import quoted_col, zero_if_null
from windlass.functions.times import utc_day, window_first_day
from windlass.operators.windows import DEFAULT_CHUNK_DAYS
from windlass.schemas import SUM_TYPE, EVENT_TIME_COL
from windlass.timerange import TimeRange


def exact_sum(column: str) -> Column:
    """Sum a fixed-point column, ignoring nulls. The result is null if there are no values."""
    return F.sum(quoted_col(column)).cast(SUM_TYPE)


def window_start(
    time: str = EVENT_TIME_COL, chunk_days: int = DEFAULT_CHUNK_DAYS
) -> Column:
    """Return the start of the monthly chunk containing the row's timestamp, as ``timestamp_ntz``."""
    return window_first_day(utc_day(quoted_col(time)), chunk_days).cast("timestamp_ntz")


def daily_counts(df: DataFrame, span: TimeRange) -> DataFrame:
    """Return ``row_count`` per ``dataset`` and ``trade_date`` in ``span``, omitting empty days."""
    return (
        df.filter(span.holds(EVENT_TIME_COL))
        .groupBy("dataset", utc_day(EVENT_TIME_COL).alias("trade_date"))
        .agg(F.count("*").alias("row_count"))
    )


def with_window_totals(
    windows: DataFrame,
    df: DataFrame,
    count_col: str,
    sums: Sequence[tuple[str, str]] = (),
    *,
    time: str = EVENT_TIME_COL,
    chunk_days: int = DEFAULT_CHUNK_DAYS,
) -> DataFrame:
    """Add a row count named ``count_col`` and the given ``sums`` to each window of one grid.

    ``sums`` holds (output column, input column) pairs. ``df`` must already be filtered to the
    grid's range, because the last window may be truncated.
    """
    totals = df.groupBy(window_start(time, chunk_days).alias("range_start")).agg(
        F.count("*").alias(count_col),
        *[exact_sum(column).alias(name) for name, column in sums],
    )
    return zero_if_null(windows.join(totals, "range_start", "left"), count_col)
