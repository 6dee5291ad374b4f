"""Recursive window bisection without running a Spark job per level.

A window's split point depends only on its bounds, so rows are counted once at the finest time
granularity and the counts at every depth are derived from that aggregate.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlass.frames import union_all, zero_if_null
from windlass.functions.times import (
    DAY,
    HOUR,
    MAX_MONTH_DAYS,
    SECOND,
    micros_to_ntz,
    ntz_to_micros,
    date_to_micros,
    floor_div,
    window_end_day,
    window_first_day,
)
from windlass.operators.reconcile import union_sides, side_counts
from windlass.operators.skew import lookup_join
from windlass.operators.totals import window_start
from windlass.operators.windows import DEFAULT_CHUNK_DAYS, grid_span, with_grid
from windlass.schemas import BOUNDS, EVENT_TIME_COL
from windlass.storage import materialize
from windlass.timerange import TimeRange


def _midpoint(low: Column, high: Column) -> Column:
    return low + F.shiftright(high - low, 1)


def _unit_window(span: TimeRange, chunk_days: int, unit: int) -> tuple[Column, Column]:
    """Return the bounds of the window containing the row's ``_unit``, in multiples of ``unit``."""
    end, remainder = divmod(
        span.end - datetime(1970, 1, 1), timedelta(microseconds=unit)
    )
    if remainder:
        raise ValueError(
            f"To be halved, a range must end on a multiple of {unit} microseconds"
        )
    day = F.date_from_unix_date(floor_div(F.col("_unit"), DAY // unit).cast("int"))
    first_day = window_first_day(day, chunk_days)
    end_day = window_end_day(first_day, chunk_days)
    low, high = (
        floor_div(date_to_micros(bound), unit) for bound in (first_day, end_day)
    )
    return low, F.least(high, F.lit(end))


def _max_bisection_depth(chunk_days: int, unit: int) -> int:
    return (min(chunk_days, MAX_MONTH_DAYS) * DAY // unit - 1).bit_length()


def _enclosing_ranges(
    df: DataFrame, span: TimeRange, chunk_days: int, unit: int
) -> DataFrame:
    """Explode each ``_unit`` into its enclosing range ``[_low, _high)`` at every ``depth``."""
    position = F.col("_unit")
    max_depth = _max_bisection_depth(chunk_days, unit)
    bounds_df = df.withColumns(
        dict(zip(("_low0", "_high0"), _unit_window(span, chunk_days, unit)))
    )
    for depth in range(1, max_depth + 1):
        low = F.col(f"_low{depth - 1}")
        high = F.col(f"_high{depth - 1}")
        mid = _midpoint(low, high)
        bounds_df = bounds_df.withColumns(
            {
                f"_low{depth}": F.when(position < mid, low).otherwise(mid),
                f"_high{depth}": F.when(position < mid, mid).otherwise(high),
            }
        )
    ranges = [
        F.struct(
            F.lit(depth).alias("depth"),
            F.col(f"_low{depth}").alias("_low"),
            F.col(f"_high{depth}").alias("_high"),
        )
        for depth in range(max_depth + 1)
    ]
    return bounds_df.select(*df.columns, F.inline(F.array(*ranges)))


def _bounds(unit: int) -> list[Column]:
    return [
        micros_to_ntz(F.col("_low") * unit).alias("range_start"),
        micros_to_ntz(F.col("_high") * unit).alias("range_end"),
    ]


def split_to_budget(
    rows: DataFrame, span: TimeRange, budget: int, chunk_days: int = DEFAULT_CHUNK_DAYS
) -> DataFrame:
    """Bisect each dataset's windows on whole seconds until none exceeds ``budget`` rows.

    Only windows over the budget are counted per second. A one-second window cannot be split.
    """
    join_keys = ["dataset", "range_start"]
    in_span = grid_span(span).holds(EVENT_TIME_COL)
    count = F.col("row_count")
    low = F.col("_low")
    high = F.col("_high")
    tagged = rows.withColumn(
        "range_start", F.when(in_span, window_start(EVENT_TIME_COL, chunk_days))
    )
    counts = materialize(
        tagged.groupBy(*join_keys).agg(F.count("*").alias("row_count")), "counts"
    )
    windows = with_grid(counts.select("dataset").distinct(), span, chunk_days)
    duration_us = ntz_to_micros("range_end") - ntz_to_micros("range_start")
    unsplit = (
        zero_if_null(windows.join(counts, join_keys, "left"), "row_count")
        .filter((count <= budget) | (duration_us <= SECOND))
        .select("dataset", *BOUNDS, F.lit(0).alias("depth"), count)
    )

    oversized_windows = counts.filter(count > budget).select(*join_keys)
    counts_per_second = (
        lookup_join(tagged.filter(in_span), oversized_windows, join_keys, "left_semi")
        .groupBy(
            "dataset", floor_div(F.unix_micros(EVENT_TIME_COL), SECOND).alias("_unit")
        )
        .count()
    )
    mid = _midpoint(low, high)
    should_split = (count > budget) & (high - low > 1)
    left_count = F.sum(F.when(F.col("_unit") < mid, F.col("count")).otherwise(0))
    halves = F.array(
        F.struct(low, mid.alias("_high"), F.col("_first").alias("row_count")),
        F.struct(mid.alias("_low"), high, (count - F.col("_first")).alias("row_count")),
    )
    leaf_ranges = (
        _enclosing_ranges(counts_per_second, span, chunk_days, SECOND)
        .groupBy("dataset", "depth", low, high)
        .agg(F.sum("count").alias("row_count"), left_count.alias("_first"))
        .filter(should_split)
        .select("dataset", (F.col("depth") + 1).alias("depth"), F.inline(halves))
        .filter(~should_split)
        .select("dataset", *_bounds(SECOND), "depth", count)
    )
    return union_all([unsplit, leaf_ranges])


def bisect_mismatches(
    source: DataFrame,
    destination: DataFrame,
    span: TimeRange,
    chunk_days: int = DEFAULT_CHUNK_DAYS,
) -> DataFrame:
    """Bisect windows with mismatched counts until each range is one hour or empty on one side.

    A range whose counts match is dropped, even if it contains offsetting differences. Each window
    stores its hourly counts (at most a month's) in an array, so bisection needs no further shuffle.
    """
    src, dst = F.col("src_rows"), F.col("dst_rows")
    window_low, window_high = _unit_window(span, chunk_days, HOUR)
    ranges = (
        union_sides(source, destination, ["dataset", EVENT_TIME_COL])
        .filter(grid_span(span).holds(EVENT_TIME_COL))
        .groupBy(
            "dataset", floor_div(F.unix_micros(EVENT_TIME_COL), HOUR).alias("_unit")
        )
        .agg(*side_counts())
        .groupBy("dataset", window_low.alias("_low"), window_high.alias("_high"))
        .agg(
            F.sum(src).alias("src_rows"),
            F.sum(dst).alias("dst_rows"),
            F.collect_list(F.struct("_unit", src, dst)).alias("_hours"),
        )
        .filter(src != dst)
        .withColumn("depth", F.lit(0))
    )
    for _ in range(_max_bisection_depth(chunk_days, HOUR)):
        ranges = _halve_mismatches(ranges)
    return ranges.select("dataset", *_bounds(HOUR), "depth", src, dst)


def _halve_mismatches(ranges: DataFrame) -> DataFrame:
    """Bisect each splittable range once, keeping only the halves whose counts still differ."""
    fields = ("depth", "_low", "_high", "src_rows", "dst_rows")
    depth, low, high, src, dst = map(F.col, fields)
    mid = _midpoint(low, high)
    should_split = (src > 0) & (dst > 0) & (high - low > 1)

    def to_struct(*values: Column) -> Column:
        return F.struct(
            *[value.alias(name) for name, value in zip(fields, values, strict=True)]
        )

    def sum_left_half(name: str) -> Column:
        def add(acc: Column, hour: Column) -> Column:
            in_left_half = (hour["_unit"] >= low) & (hour["_unit"] < mid)
            return acc + F.when(in_left_half, hour[name]).otherwise(0)

        return F.when(should_split, F.aggregate("_hours", F.lit(0).cast("long"), add))

    left_src = F.col("_first_src")
    left_dst = F.col("_first_dst")
    halves = F.array(
        to_struct(depth + 1, low, mid, left_src, left_dst),
        to_struct(depth + 1, mid, high, src - left_src, dst - left_dst),
    )
    parts = F.when(should_split, halves).otherwise(
        F.array(to_struct(depth, low, high, src, dst))
    )
    sums = {
        "_first_src": sum_left_half("src_rows"),
        "_first_dst": sum_left_half("dst_rows"),
    }
    return (
        ranges.withColumns(sums)
        .select("dataset", "_hours", F.inline(parts))
        .filter(src != dst)
    )
