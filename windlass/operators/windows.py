"""Operators that split time ranges into load windows.

Each function takes a table with ``range_start`` and ``range_end`` and preserves its other columns,
so one call can plan any number of jobs. None of them triggers a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windlass.functions.times import (
    DAY,
    micros_to_ntz,
    ntz_literal,
    ntz_to_micros,
    window_end_day,
)
from windlass.timerange import TimeRange

MONTHLY_CHUNKS = "monthly_chunks"
DEFAULT_CHUNK_DAYS = 7

# Longer than any valid range. Capping the step here avoids overflowing 64-bit microseconds.
_MAX_CHUNK_DAYS = 10_000 * 366


def validate_chunk_days(chunk_days: int) -> None:
    if (
        isinstance(chunk_days, bool)
        or not isinstance(chunk_days, int)
        or chunk_days <= 0
    ):
        raise ValueError(
            f"chunk_days must be a positive whole number, not {chunk_days!r}"
        )


def month_windows(ranges: DataFrame) -> DataFrame:
    """Split ranges into calendar months starting on the 1st, truncating the last at ``range_end``."""
    month_start = _first_of_start_month()
    end = F.col("range_end")
    month_diff = (
        (F.year(end) - F.year(month_start)) * 12 + F.month(end) - F.month(month_start)
    )
    return (
        ranges.filter(_clock(month_start) < end)
        .withColumn("_month", F.explode(F.sequence(F.lit(0), month_diff)))
        .withColumns(
            {
                "range_start": _clock(F.add_months(month_start, F.col("_month"))),
                "range_end": F.least(
                    _clock(F.add_months(month_start, F.col("_month") + 1)), end
                ),
            }
        )
        .filter(F.col("range_start") < end)
        .drop("_month")
    )


def split_windows(
    ranges: DataFrame, chunk_days: Column | int = DEFAULT_CHUNK_DAYS
) -> DataFrame:
    """Split each range from its start into chunks of ``chunk_days`` days, adding ``piece_no``."""
    days = _chunk_days_column(chunk_days)
    step_micros = F.least(days, F.lit(_MAX_CHUNK_DAYS)).cast("long") * DAY
    chunk_starts = F.sequence(
        ntz_to_micros("range_start"), ntz_to_micros("range_end") - 1, step_micros
    )
    return (
        ranges.filter((days > 0) & (F.col("range_start") < F.col("range_end")))
        .select("*", F.posexplode(chunk_starts).alias("_position", "_start"))
        .withColumns(
            {
                "piece_no": F.col("_position") + 1,
                "range_start": micros_to_ntz(F.col("_start")),
                "range_end": F.least(
                    micros_to_ntz(F.col("_start") + step_micros), "range_end"
                ),
            }
        )
        .drop("_position", "_start")
    )


def monthly_chunk_windows(
    ranges: DataFrame, chunk_days: Column | int = DEFAULT_CHUNK_DAYS
) -> DataFrame:
    """Split ranges into chunks of ``chunk_days`` days that restart each month, adding ``window_no``.

    A mid-month start is rounded down to the first of the month. This keeps a window's bounds, and
    therefore its ledger entry, stable if the job's range is edited later.
    """
    days = _chunk_days_column(chunk_days)
    month_start = _first_of_start_month()
    end = F.col("range_end")
    epoch_days = F.sequence(F.unix_date(month_start), F.unix_date(end.cast("date")))
    start_dates = F.filter(
        F.transform(epoch_days, lambda epoch_day: F.date_from_unix_date(epoch_day)),
        lambda day: ((F.dayofmonth(day) - 1) % days == 0) & (_clock(day) < end),
    )
    return (
        ranges.filter((days > 0) & (_clock(month_start) < end))
        .select("*", F.posexplode(start_dates).alias("_position", "_first_day"))
        .withColumns(
            {
                "window_no": F.col("_position") + 1,
                "range_start": _clock(F.col("_first_day")),
                "range_end": F.least(_clock(window_end_day("_first_day", days)), end),
            }
        )
        .drop("_position", "_first_day")
    )


def with_grid(
    df: DataFrame, span: TimeRange, chunk_days: Column | int = DEFAULT_CHUNK_DAYS
) -> DataFrame:
    """Explode each row (for example, a dataset) into one row per monthly chunk of ``span``."""
    bounds = {
        "range_start": ntz_literal(span.start),
        "range_end": ntz_literal(span.end),
    }
    return monthly_chunk_windows(df.withColumns(bounds), chunk_days)


def build_grid(
    spark: SparkSession, span: TimeRange, chunk_days: int = DEFAULT_CHUNK_DAYS
) -> DataFrame:
    """Return the monthly chunks of ``span``, with at most one row per day."""
    return with_grid(spark.range(1, numPartitions=1), span, chunk_days).drop("id")


def grid_span(span: TimeRange) -> TimeRange:
    """Return the full time range covered by the monthly chunks of ``span``."""
    return TimeRange(
        span.start.replace(day=1, hour=0, minute=0, second=0, microsecond=0), span.end
    )


def _chunk_days_column(chunk_days: Column | int) -> Column:
    if isinstance(chunk_days, Column):
        return chunk_days
    validate_chunk_days(chunk_days)
    return F.lit(chunk_days)


def _first_of_start_month() -> Column:
    return F.trunc(F.col("range_start").cast("date"), "month")


def _clock(day: Column) -> Column:
    return day.cast("timestamp_ntz")
