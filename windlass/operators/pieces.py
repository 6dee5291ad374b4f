"""Range joins between rows and arbitrary, possibly overlapping time windows.

A join on ``range_start <= time < range_end`` compares every row of a dataset with every one of its
windows. This module splits windows into one piece per UTC day so that an equi-join can be used.

A row matches a window if their ``keys`` are equal and its ``time`` is within the window's bounds.
Empty and inverted windows match no rows, and null timestamps or keys match no window.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windlass.frames import quoted_col
from windlass.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    micros_to_ntz,
    ntz_to_micros,
    floor_div,
    floor_to,
    utc_day,
)
from windlass.operators.placement import Placement
from windlass.operators.skew import (
    Partitioner,
    fits_broadcast,
    lookup_join,
    estimate_row_bytes,
)
from windlass.schemas import EVENT_TIME_COL
from windlass.storage import materialize
from windlass.timerange import TimeRange

DATASET_KEY = ("dataset",)

# Maximum number of non-matching pieces that a row is compared with.
MAX_PARTIAL_PIECES = 16

# Successively smaller bin widths, in microseconds, used to subdivide dense bins.
_FINER_WIDTHS = (HOUR, MINUTE, SECOND, 10_000, 100, 1)

# Block length used to remove overlaps between windows that start at midnight.
_BLOCK = 32 * DAY

JoinType = Literal["inner", "left_semi", "left_anti"]


def has_positive_length() -> Column:
    """Return a predicate that is true if the window starts before it ends."""
    return F.col("range_start") < F.col("range_end")


def day_pieces(windows: DataFrame) -> DataFrame:
    """Explode each window into one row per UTC ``_day``, with clipped bounds ``[_from, _until)``."""
    start = F.col("_start")
    end = F.col("_end")
    day_start = F.col("_day") * DAY
    clipped_bounds = {
        "_from": F.greatest(start, day_start),
        "_until": F.least(end, day_start + DAY),
    }
    return (
        windows.filter(has_positive_length())
        .withColumns(
            {"_start": ntz_to_micros("range_start"), "_end": ntz_to_micros("range_end")}
        )
        .withColumn(
            "_day",
            F.explode(F.sequence(floor_div(start, DAY), floor_div(end - 1, DAY))),
        )
        .withColumns(clipped_bounds)
        .drop("_start", "_end")
    )


def piece_date() -> Column:
    """Return the ``_day`` column as a date."""
    return F.date_from_unix_date(F.col("_day").cast("int"))


def disjoint_pieces(
    windows: DataFrame,
    keys: Sequence[str] = DATASET_KEY,
    *,
    midnight_starts: bool = False,
) -> DataFrame:
    """Return non-overlapping day pieces that cover the same time as each key's windows.

    Set ``midnight_starts`` if all windows start at midnight. Each key then has at most one start
    per day, so weeks of windows can be sorted together and split into days after the shuffle.
    """
    if not midnight_starts:
        return _trim_overlaps(day_pieces(windows), [*keys, "_day"])
    start = ntz_to_micros("range_start")
    end = ntz_to_micros("range_end")
    block_start = F.col("_block")
    blocks = F.sequence(floor_to(start, _BLOCK), end - 1, F.lit(_BLOCK))
    clipped_bounds = {
        "_from": F.greatest(start, block_start),
        "_until": F.least(end, block_start + _BLOCK),
    }
    intervals = (
        windows.filter(has_positive_length())
        .withColumn("_block", F.explode(blocks))
        .withColumns(clipped_bounds)
    )
    disjoint_windows = _trim_overlaps(intervals, [*keys, "_block"]).select(
        *keys,
        micros_to_ntz(F.col("_from")).alias("range_start"),
        micros_to_ntz(F.col("_until")).alias("range_end"),
    )
    return day_pieces(disjoint_windows).select(*keys, "_day", "_from", "_until")


def _trim_overlaps(intervals: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Trim each ``[_from, _until)`` interval so it does not overlap earlier ones in its group."""
    preceding_rows = (
        Window.partitionBy(*group_keys)
        .orderBy("_from")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*group_keys, "_from")
        .agg(F.max("_until").alias("_until"))
        .withColumn("_from", F.greatest("_from", F.max("_until").over(preceding_rows)))
        .filter(F.col("_from") < F.col("_until"))
    )


def overlay_pieces(
    windows: DataFrame, max_col: str, keys: Sequence[str] = DATASET_KEY
) -> DataFrame:
    """Return disjoint day pieces with the ``window_count`` and maximum ``max_col`` of their windows.

    A row matches at most one piece, so its matching windows need no per-row aggregation.

    As in a segment tree, the segments between a day's boundaries are numbered, and each window is
    decomposed into aligned nodes of 1, 2, 4, ... segments. A segment joins only the nodes that
    contain it, one per level, so even thousands of nested windows are never joined directly to the
    segments they cover.
    """
    day_keys = [*keys, "_day"]
    pieces = materialize(
        day_pieces(windows.dropna(subset=list(keys)))
        .groupBy(*day_keys, "_from", "_until")
        .agg(F.count("*").alias("window_count"), F.max(max_col).alias(max_col)),
        "pieces",
    )
    window_spec = Window.partitionBy(*day_keys).orderBy("_cut")
    boundaries = pieces.select(
        *day_keys, F.explode(F.array("_from", "_until")).alias("_cut")
    ).distinct()
    segment_cols = {
        "_number": F.row_number().over(window_spec),
        "_next": F.lead("_cut").over(window_spec),
    }
    boundaries = materialize(boundaries.withColumns(segment_cols), "cuts")
    for bound in ("_from", "_until"):
        numbered_bounds = boundaries.select(*day_keys, "_cut", "_number").toDF(
            *day_keys, bound, f"_n{bound}"
        )
        pieces = pieces.join(numbered_bounds, [*day_keys, bound])

    def explode_node_widths(df: DataFrame, max_width: Column) -> DataFrame:
        levels = F.sequence(F.lit(0), F.ceil(F.log2(max_width)).cast("int"))
        widths = F.transform(levels, lambda level: F.pow(F.lit(2), level).cast("long"))
        return df.withColumn("_width", F.explode(widths))

    low = F.expr("(_n_from + _width - 1) DIV _width")
    high = F.expr("_n_until DIV _width")
    edge_nodes = F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1))
    aggregates = [
        F.sum("window_count").alias("window_count"),
        F.max(max_col).alias(max_col),
    ]
    nodes = (
        explode_node_widths(pieces, F.col("_n_until") - F.col("_n_from"))
        .filter(low < high)
        .withColumn("_run", F.explode(F.array_compact(edge_nodes)))
        .groupBy(*day_keys, "_width", "_run")
        .agg(*aggregates)
    )
    return (
        explode_node_widths(boundaries.dropna(subset="_next"), F.col("_number"))
        .withColumn("_run", F.expr("_number DIV _width"))
        .join(nodes, [*day_keys, "_width", "_run"])
        .groupBy(
            *day_keys, F.col("_cut").alias("_from"), F.col("_next").alias("_until")
        )
        .agg(*aggregates)
    )


class PieceIndex:
    """A reusable range join index that assigns day pieces to time bins (``_slot``).

    Bins start one day wide. If too many of a key's pieces only partly cover a bin, as when a
    high-volume dataset has short windows, the bin is subdivided into hours, then minutes, and so on.
    """

    def __init__(self, pieces: DataFrame, keys: Sequence[str] = DATASET_KEY) -> None:
        self._place = [*keys, "_slot"]
        self._divisions: list[DataFrame] = []
        day_bin_cols = {"_slot": F.col("_day") * DAY, "_width": F.lit(DAY)}
        binned_pieces = pieces.withColumns(day_bin_cols).drop("_day")
        is_partial = F.col("_until") - F.col("_from") < F.col("_width")
        is_dense = F.col("_partial") > MAX_PARTIAL_PIECES
        widths = iter(_FINER_WIDTHS)
        while True:
            bin_stats = (
                binned_pieces.dropna(subset=keys)
                .groupBy(*self._place)
                .agg(
                    F.count_if(is_partial).alias("_partial"),
                    F.sum(estimate_row_bytes(binned_pieces)).alias("_bytes"),
                )
            )
            has_dense_bins, size_bytes = bin_stats.agg(
                F.bool_or(is_dense), F.sum("_bytes")
            ).first()
            if not has_dense_bins:
                break
            next_width = F.lit(next(widths)).cast("long").alias("_finer")
            dense_bins = materialize(
                bin_stats.filter(is_dense).select(*self._place, next_width), "crowded"
            )
            self._divisions.append(dense_bins)
            binned_pieces = materialize(
                self._divide(binned_pieces, dense_bins), "pieces"
            )
        self._pieces = binned_pieces.dropna(subset=keys).drop("_width")
        self._bytes = size_bytes or 0

    @property
    def is_broadcast(self) -> bool:
        """Whether the pieces are small enough to broadcast, so joins avoid a shuffle."""
        return fits_broadcast(self._pieces, self._bytes)

    def join_placed(self, df: DataFrame, time: str, placement: Placement) -> DataFrame:
        """Run an inner :meth:`join` to non-broadcast pieces, co-partitioned by ``placement``."""
        partitioner = partial(placement.deal, day=utc_day(F.timestamp_micros("_slot")))
        return placement.mark(self.join(df, time, deal=partitioner))

    def join(
        self,
        df: DataFrame,
        time: str = EVENT_TIME_COL,
        how: JoinType = "inner",
        where: Column | None = None,
        deal: Partitioner | None = None,
    ) -> DataFrame:
        """Join rows to the pieces that contain their timestamp and satisfy ``where``."""
        micros = F.unix_micros(quoted_col(time))
        df = df.withColumn("_slot", floor_to(micros, DAY))
        for dense_bins in self._divisions:
            bin_start = F.coalesce(floor_to(micros, F.col("_finer")), "_slot")
            df = lookup_join(df, dense_bins, self._place, "left")
            df = df.withColumn("_slot", bin_start).drop("_finer")
        in_range = (micros >= F.col("_from")) & (micros < F.col("_until"))
        condition = in_range if where is None else in_range & where
        joined = lookup_join(
            df, self._pieces, self._place, how, condition, size=self._bytes, deal=deal
        )
        return joined.drop("_slot", "_from", "_until")

    def _divide(self, binned_pieces: DataFrame, dense_bins: DataFrame) -> DataFrame:
        start, end, bin_start, width = map(
            F.col, ("_from", "_until", "_slot", "_width")
        )
        return (
            binned_pieces.join(dense_bins, self._place, "left")
            .withColumn("_width", F.coalesce("_finer", width))
            .withColumn(
                "_slot", F.explode(F.sequence(floor_to(start, width), end - 1, width))
            )
            .withColumns(
                {
                    "_from": F.greatest(start, bin_start),
                    "_until": F.least(end, bin_start + width),
                }
            )
            .drop("_finer")
        )


def join_pieces(
    df: DataFrame,
    pieces: DataFrame,
    *,
    keys: Sequence[str] = DATASET_KEY,
    time: str = EVENT_TIME_COL,
    how: JoinType = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Build a :class:`PieceIndex` and use it for a single join."""
    return PieceIndex(pieces, keys).join(df, time, how, where)


def rows_in_windows(
    df: DataFrame,
    windows: DataFrame,
    *,
    keys: Sequence[str] = DATASET_KEY,
    time: str = EVENT_TIME_COL,
) -> DataFrame:
    """Return each row once per matching window, with that window's columns."""
    start, end = (
        windows.filter(has_positive_length())
        .agg(F.min("range_start"), F.max("range_end"))
        .first()
    )
    candidates = df.filter(
        TimeRange(start, end).holds(quoted_col(time)) if start else F.lit(False)
    )
    return join_pieces(candidates, day_pieces(windows), keys=keys, time=time)
