"""Row counts and gap detection for a table of arbitrary, possibly overlapping windows.

Rows are pre-aggregated to about one per key and day, never joined directly to their windows. See
:mod:`windlass.operators.pieces` for the definition of which rows belong to a window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlass.frames import force_shuffle_join, quoted_col, union_all, zero_if_null
from windlass.functions.times import (
    DAY,
    MINUTE,
    micros_to_ntz,
    ntz_literal,
    ntz_to_micros,
    floor_div,
    floor_to,
)
from windlass.operators.pieces import DATASET_KEY, day_pieces, has_positive_length
from windlass.operators.skew import (
    lookup_join,
    estimate_row_bytes,
    with_running_aggregates,
)
from windlass.schemas import BOUNDS, EVENT_TIME_COL
from windlass.timerange import TimeRange, in_ranges, merge_ranges, start_of_day

# Above these limits there are too many day pieces per window or per day, so use running totals.
MOST_DAYS_PER_WINDOW = 400
MOST_CUTS_PER_DAY = 16


class WindowCounter:
    """Counts rows per window, profiling the windows once to choose an aggregation strategy.

    A *cut* is a window bound that does not fall on midnight. Rows are pre-aggregated to one per key
    and day, or a few on days with cuts, before they are joined to the windows.

    Attributes:
        ranges: The range from the earliest start to the latest end, or an empty list if no window
            has a positive length.
    """

    def __init__(self, windows: DataFrame, keys: Sequence[str] = DATASET_KEY) -> None:
        self._keys = list(keys)
        self._windows = windows.filter(has_positive_length()).select(*keys, *BOUNDS)
        daily_bounds = self._bounds_by_day()
        first_cut = F.col("_first_cut")
        last_cut = F.col("_last_cut")
        bound_count = F.col("_bounds")
        is_cut = F.col("_midnight").isNotNull()
        self._cuts = daily_bounds.filter(is_cut).drop("_bounds", "_days")
        row_bytes = estimate_row_bytes(self._cuts)
        stats = daily_bounds.agg(
            micros_to_ntz(F.min(first_cut)).alias("start"),
            micros_to_ntz(F.max(last_cut)).alias("end"),
            F.sum(F.when(is_cut, row_bytes)).alias("cut_bytes"),
            F.sum(row_bytes * bound_count).alias("bound_bytes"),
            F.max(F.when(is_cut & (first_cut < last_cut), bound_count)).alias(
                "most_cuts"
            ),
            F.max("_days").alias("most_days"),
        ).first()
        self.ranges = [TimeRange(stats.start, stats.end)] if stats.start else []
        self._cut_bytes = stats.cut_bytes or 0
        self._bound_bytes = stats.bound_bytes or 0
        too_many_cuts = (stats.most_cuts or 0) > MOST_CUTS_PER_DAY
        self._by_pieces = (
            not too_many_cuts and (stats.most_days or 0) <= MOST_DAYS_PER_WINDOW
        )

    def with_counts(
        self,
        windows: DataFrame,
        rows: DataFrame,
        counts: str | Mapping[str, Column],
        time: str = EVENT_TIME_COL,
    ) -> DataFrame:
        """Add row counts to ``windows``, which may be any subset of the profiled windows.

        ``counts`` is the output column name, or a mapping of column names to row conditions.
        """
        conditions = {counts: F.lit(True)} if isinstance(counts, str) else counts
        count_exprs = {
            name: F.count_if(condition) for name, condition in conditions.items()
        }
        return self.with_totals(windows, rows, count_exprs, time)

    def with_totals(
        self,
        windows: DataFrame,
        rows: DataFrame,
        sums: Mapping[str, Column] | Sequence[str],
        time: str = EVENT_TIME_COL,
    ) -> DataFrame:
        """Like :meth:`with_counts`, but for any named additive aggregates.

        Rows from :meth:`summarize` are already aggregated. For those, pass the column names to sum.
        """
        filtered = rows.filter(in_ranges(quoted_col(time), self.ranges))
        if isinstance(sums, Mapping):
            agg_exprs = [aggregate.alias(name) for name, aggregate in sums.items()]
            buckets = self.condense(filtered, agg_exprs, time)
        else:
            buckets = filtered.select(
                *self._keys, F.unix_micros(quoted_col(time)).alias("_at"), *sums
            )
        compute_totals = (
            self._total_by_pieces if self._by_pieces else self._total_by_running_sums
        )
        totals = compute_totals(buckets, list(sums))
        join_keys = [*self._keys, *BOUNDS]
        # There is at most one totals row per window, and it is smaller than the two bound rows.
        joined = lookup_join(windows, totals, join_keys, "left", size=self._bound_bytes)
        return zero_if_null(joined, *sums).select(*windows.columns, *sums)

    def condense(
        self, rows: DataFrame, aggregates: Sequence[Column], time: str = EVENT_TIME_COL
    ) -> DataFrame:
        """Pre-aggregate rows into time buckets (``_at``) that preserve window membership.

        The bucket time is midnight, unless one of the key's windows starts or ends within that day.
        Only rows between two cuts on the same day keep their original timestamp.
        """
        return (
            self._with_stand_in(rows, time).groupBy(*self._keys, "_at").agg(*aggregates)
        )

    def summarize(
        self, rows: DataFrame, aggregates: Sequence[Column], times: Sequence[str]
    ) -> DataFrame:
        """Like :meth:`condense`, but replace each column in ``times`` with its bucket time.

        The result matches the same days, windows and pieces as the input, so it can replace it.
        """
        for time in times:
            rows = self._with_stand_in(rows, time).withColumn(
                time, F.timestamp_micros("_at")
            )
        return rows.groupBy(*self._keys, *map(quoted_col, times)).agg(*aggregates)

    def _with_stand_in(self, rows: DataFrame, time: str) -> DataFrame:
        micros = F.unix_micros(quoted_col(time))
        rows = rows.withColumn("_midnight", floor_to(micros, DAY))
        bucket_time = F.col("_midnight")
        if self._cut_bytes:
            join_keys = [*self._keys, "_midnight"]
            rows = lookup_join(
                rows, self._cuts, join_keys, "left", size=self._cut_bytes
            )
            bucket_time = (
                F.when(micros >= F.col("_last_cut"), F.col("_last_cut"))
                .when(micros >= F.col("_first_cut"), micros)
                .otherwise(bucket_time)
            )
        return rows.withColumn("_at", bucket_time).drop(
            "_midnight", "_first_cut", "_last_cut"
        )

    def _bounds(self, *extra_cols: Column) -> DataFrame:
        bounds = F.array(*map(ntz_to_micros, BOUNDS))
        return self._windows.select(
            *self._keys, F.explode(bounds).alias("_at"), *extra_cols
        )

    def _bounds_by_day(self) -> DataFrame:
        """Aggregate cuts by key and day, grouping all other bounds under a null ``_midnight``."""
        ts = F.col("_at")
        num_days = F.datediff(
            F.col("range_end").cast("date"), F.col("range_start").cast("date")
        )
        return (
            self._bounds(num_days.alias("_days"))
            .groupBy(
                *self._keys, F.when(ts % DAY != 0, floor_to(ts, DAY)).alias("_midnight")
            )
            .agg(
                F.min(ts).alias("_first_cut"),
                F.max(ts).alias("_last_cut"),
                F.count("*").alias("_bounds"),
                F.max("_days").alias("_days"),
            )
        )

    def _total_by_pieces(
        self, buckets: DataFrame, sum_cols: Sequence[str]
    ) -> DataFrame:
        ts = F.col("_at")
        return (
            buckets.withColumn("_day", floor_div(ts, DAY))
            .join(
                force_shuffle_join(day_pieces(self._windows.distinct())),
                [*self._keys, "_day"],
            )
            .filter((ts >= F.col("_from")) & (ts < F.col("_until")))
            .groupBy(*self._keys, *BOUNDS)
            .agg(*[F.sum(name).alias(name) for name in sum_cols])
        )

    def _total_by_running_sums(
        self, buckets: DataFrame, sum_cols: Sequence[str]
    ) -> DataFrame:
        """Compute totals as differences of running sums, regardless of window length or overlap."""
        timeline = (
            union_all([buckets, self._bounds()])
            .groupBy(*self._keys, "_at")
            .agg(*[F.sum(name).alias(name) for name in sum_cols])
        )
        running_aggs = {f"_before_{name}": ("sum", F.col(name)) for name in sum_cols}
        minute = floor_div(F.col("_at"), MINUTE)
        running_sums = with_running_aggregates(
            timeline, self._keys, ["_at"], minute, running_aggs
        )
        result = self._windows.distinct()
        for bound in BOUNDS:
            sums_at_bound = running_sums.select(
                *self._keys,
                micros_to_ntz(F.col("_at")).alias(bound),
                *[
                    F.col(f"_before_{name}").alias(f"_{bound}_{name}")
                    for name in sum_cols
                ],
            )
            result = result.join(
                force_shuffle_join(sums_at_bound), [*self._keys, bound]
            )
        return result.withColumns(
            {
                name: F.col(f"_range_end_{name}") - F.col(f"_range_start_{name}")
                for name in sum_cols
            }
        )


def covered_days(windows: DataFrame) -> list[TimeRange]:
    """Return the merged ranges of whole days that the windows overlap.

    At most one row per calendar day is collected to the driver.
    """
    last_day = micros_to_ntz(ntz_to_micros("range_end") - 1).cast("date")
    by_first_day = windows.filter(has_positive_length()).groupBy(
        F.col("range_start").cast("date")
    )
    return merge_ranges(
        TimeRange(start_of_day(first), start_of_day(last) + timedelta(days=1))
        for first, last in by_first_day.agg(F.max(last_day)).collect()
    )


def count_in_windows(
    windows: DataFrame,
    rows: DataFrame,
    counts: str | Mapping[str, Column],
    *,
    keys: Sequence[str] = DATASET_KEY,
    time: str = EVENT_TIME_COL,
) -> DataFrame:
    """Add row counts to every window; see :class:`WindowCounter`."""
    return WindowCounter(windows, keys).with_counts(windows, rows, counts, time)


def aggregate_by_coverage(
    rows: DataFrame,
    windows: DataFrame,
    flags: Mapping[str, Column],
    aggregates: Sequence[Column],
    *,
    keys: Sequence[str] = DATASET_KEY,
    time: str = EVENT_TIME_COL,
) -> DataFrame:
    """Aggregate rows into groups that share the same windows, and flag each group's coverage.

    ``flags`` maps column names to window conditions. The result has ``keys``, the ``aggregates``
    and one boolean per flag, true if a matching window covers the group. Rows with a null timestamp
    form a group that no window covers.
    """
    boundary_events = F.array(
        F.struct(ntz_to_micros("range_start").alias("_at"), F.lit(1).alias("_step")),
        F.struct(ntz_to_micros("range_end").alias("_at"), F.lit(-1).alias("_step")),
    )
    deltas = (
        windows.filter(has_positive_length())
        .select("*", F.inline(boundary_events))
        .groupBy(*keys, "_at")
        .agg(
            *[
                F.sum(F.when(cond, F.col("_step"))).alias(name)
                for name, cond in flags.items()
            ]
        )
    )
    groups = WindowCounter(windows, keys).condense(rows, aggregates, time)
    timeline = union_all(
        [
            deltas.withColumn("_is_group", F.lit(False)),
            groups.withColumn("_is_group", F.lit(True)),
        ]
    )
    null_time_bucket = F.lit(-(2**63))
    open_window_counts = with_running_aggregates(
        timeline,
        keys,
        ["_at", "_is_group"],
        F.coalesce(floor_div(F.col("_at"), MINUTE), null_time_bucket),
        {f"_open_{name}": ("sum", F.col(name)) for name in flags},
    )
    return open_window_counts.filter("_is_group").select(
        *[name for name in groups.columns if name != "_at"],
        *[(F.col(f"_open_{name}") > 0).alias(name) for name in flags],
    )


def find_uncovered_ranges(
    windows: DataFrame,
    keys_df: DataFrame,
    span: TimeRange,
    keys: Sequence[str] = DATASET_KEY,
) -> DataFrame:
    """Return the maximal ranges in ``span`` that no window covers, for each key in ``keys_df``.

    A gap ends where a window starts after the maximum end of all earlier windows. A zero-length
    sentinel window at the end of the span closes each key's last gap.
    """
    start = ntz_literal(span.start)
    end = ntz_literal(span.end)
    ranges = windows.filter(
        has_positive_length() & (F.col("range_start") < end)
    ).select(*keys, *BOUNDS)
    sentinels = keys_df.select(*keys, end.alias("range_start"), end.alias("range_end"))
    running_max_ends = with_running_aggregates(
        ranges.union(sentinels)
        .groupBy(*keys, "range_start")
        .agg(F.max("range_end").alias("_end")),
        keys,
        ["range_start"],
        floor_div(ntz_to_micros("range_start"), MINUTE),
        {"_reach": ("max", F.col("_end"))},
    )
    return running_max_ends.select(
        *keys,
        F.greatest("_reach", start).alias("range_start"),
        F.col("range_start").alias("range_end"),
    ).filter(has_positive_length())
