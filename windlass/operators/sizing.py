"""Window sizing and batching to keep each load within a row budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlass.frames import union_all
from windlass.functions.times import (
    MAX_MONTH_DAYS,
    MINUTE,
    ntz_to_micros,
    floor_div,
    window_first_day,
)
from windlass.operators.skew import lookup_join, with_running_aggregates
from windlass.operators.totals import daily_counts
from windlass.operators.windows import grid_span, with_grid
from windlass.schemas import BOUNDS, JOB_KEY, EVENT_TIME_COL, WINDOW_KEY
from windlass.storage import materialize
from windlass.timerange import TimeRange

JOB_COLUMNS = list(JOB_KEY)

_BLOCK = 4096


def row_budget(
    df: DataFrame, span: TimeRange, num_parts: int = 1000, min_rows: int = 20
) -> int:
    """Return ``ceil(rows in span / num_parts)``, with a minimum of ``min_rows``."""
    return max(-(-df.filter(span.holds(EVENT_TIME_COL)).count() // num_parts), min_rows)


def chunk_days_advice(df: DataFrame, span: TimeRange, budget: int) -> DataFrame:
    """Return each dataset's largest ``chunk_days`` whose windows all fit the budget, or 1 if none.

    Every length is evaluated on the daily counts, since a longer one may fit when a shorter does not.
    """
    chunk_days = F.col("chunk_days")
    max_window_rows = F.col("largest_window_rows")
    candidate_lengths = F.explode(F.sequence(F.lit(1), F.lit(MAX_MONTH_DAYS))).alias(
        "chunk_days"
    )
    fits_budget = max_window_rows <= budget
    score = F.when(fits_budget, chunk_days).otherwise(-chunk_days)
    best_lengths = (
        daily_counts(df, grid_span(span))
        .repartition("dataset")
        .select("*", candidate_lengths)
        .groupBy("dataset", chunk_days, window_first_day("trade_date", chunk_days))
        .agg(F.sum("row_count").alias("window_rows"))
        .groupBy("dataset", chunk_days)
        .agg(F.max("window_rows").alias("largest_window_rows"))
        .groupBy("dataset")
        .agg(F.max_by(F.struct(chunk_days, max_window_rows), score).alias("best"))
        .select("dataset", "best.*")
    )
    return (
        with_grid(best_lengths, span, chunk_days)
        .groupBy("dataset", chunk_days, max_window_rows)
        .agg(F.count("*").alias("window_count"))
        .select(
            "dataset",
            chunk_days,
            fits_budget.alias("fits"),
            "window_count",
            max_window_rows,
        )
    )


def pack_windows(
    windows: DataFrame, budget: int, max_fold_windows: int = 1000
) -> DataFrame:
    """Group each job's windows, oldest first, into batches of at most ``budget`` ``source_rows``.

    Packing is greedy: a window is added to the current batch if it fits, or else starts a new one.
    Jobs with up to ``max_fold_windows`` windows are folded over a single array. Larger jobs use
    pointer doubling, which gives the same result without collecting their windows in one task.
    """
    windows = materialize(windows.select(*WINDOW_KEY, "source_rows"), "to-pack")
    large_jobs = (
        windows.groupBy(*JOB_COLUMNS)
        .count()
        .filter(F.col("count") > max_fold_windows)
        .select(*JOB_COLUMNS)
    )
    if large_jobs.isEmpty():
        return _pack_by_folding(windows, budget)
    return union_all(
        [
            _pack_by_folding(
                lookup_join(windows, large_jobs, JOB_COLUMNS, "left_anti"), budget
            ),
            _pack_by_doubling(
                lookup_join(windows, large_jobs, JOB_COLUMNS, "left_semi"), budget
            ),
        ]
    )


def _pack_by_folding(windows: DataFrame, budget: int) -> DataFrame:
    def make_batch(start_index: Column, size: Column, row_count: Column) -> Column:
        return F.array(
            F.struct(
                start_index.alias("first"), size.alias("size"), row_count.alias("rows")
            )
        )

    def add_window(batches: Column, window: Column) -> Column:
        last_batch = F.try_element_at(batches, F.lit(-1))
        row_count = window["source_rows"]
        completed_batches = F.slice(batches, 1, F.size(batches) - 1)
        extended_batch = make_batch(
            last_batch["first"], last_batch["size"] + 1, last_batch["rows"] + row_count
        )
        new_batch = make_batch(
            F.coalesce(last_batch["first"] + last_batch["size"], F.lit(1)),
            F.lit(1),
            row_count,
        )
        return F.when(
            last_batch["rows"] + row_count <= budget,
            F.concat(completed_batches, extended_batch),
        ).otherwise(F.concat(batches, new_batch))

    initial_batches = F.array().cast("array<struct<first:int,size:int,rows:bigint>>")
    sorted_windows = F.sort_array(F.collect_list(F.struct(*BOUNDS, "source_rows")))
    return (
        windows.groupBy(*JOB_COLUMNS)
        .agg(sorted_windows.alias("windows"))
        .select(
            "*",
            F.posexplode(F.aggregate("windows", initial_batches, add_window)).alias(
                "position", "batch"
            ),
        )
        .select(
            *JOB_COLUMNS,
            F.inline(F.slice("windows", F.col("batch.first"), F.col("batch.size"))),
            (F.col("position") + 1).alias("batch_no"),
            F.col("batch.rows").alias("batch_rows"),
        )
    )


def _pack_by_doubling(windows: DataFrame, budget: int) -> DataFrame:
    position = F.col("position")
    row_count = F.col("source_rows")
    start_minute = floor_div(ntz_to_micros("range_start"), MINUTE)
    aggregates = {"position": ("sum", F.lit(1)), "before": ("sum", row_count)}
    ranked = materialize(
        with_running_aggregates(windows, JOB_COLUMNS, BOUNDS, start_minute, aggregates),
        "ranked",
    )
    batch_starts = _find_reachable_positions(_batch_ends(ranked, budget)).withColumn(
        "opens", F.lit(1)
    )

    start_flag = F.coalesce("opens", F.lit(0))
    batched_windows = with_running_aggregates(
        ranked.join(batch_starts, [*JOB_COLUMNS, "position"], "left"),
        JOB_COLUMNS,
        [position],
        floor_div(position, _BLOCK),
        {"opened": ("sum", start_flag)},
    ).select(
        *WINDOW_KEY,
        row_count,
        (F.col("opened") + start_flag).cast("int").alias("batch_no"),
    )
    batch_totals = batched_windows.groupBy(*JOB_COLUMNS, "batch_no").agg(
        F.sum(row_count).alias("batch_rows")
    )
    return batched_windows.join(batch_totals, [*JOB_COLUMNS, "batch_no"])


def _batch_ends(ranked: DataFrame, budget: int) -> DataFrame:
    """Return the exclusive end (``next``) of a batch starting at each ``position``."""
    position = F.col("position")
    rows_before = F.col("before")
    limits = ranked.select(
        *JOB_COLUMNS, position, (rows_before + budget).alias("total")
    )
    window_ends = ranked.select(
        *JOB_COLUMNS,
        (rows_before + F.col("source_rows")).alias("total"),
        position.alias("at"),
    )
    cumulative_counts = with_running_aggregates(
        union_all([window_ends, limits])
        .groupBy(*JOB_COLUMNS, "total")
        .agg(F.count("at").alias("ending")),
        JOB_COLUMNS,
        ["total"],
        floor_div(F.col("total"), _BLOCK),
        {"ended": ("sum", F.col("ending"))},
    )
    next_start = F.greatest(F.col("ended") + F.col("ending"), position + 1)
    return limits.join(cumulative_counts, [*JOB_COLUMNS, "total"]).select(
        *JOB_COLUMNS, position, next_start.alias("next")
    )


def _find_reachable_positions(pointers: DataFrame) -> DataFrame:
    """Return the positions reachable from each job's first position by following ``next``.

    Pointer doubling keeps the number of iterations logarithmic in the number of batches.
    """
    position = F.col("position")
    target = F.col("next")
    pointers = materialize(pointers, "jumps")
    reached = pointers.filter(position == 0).select(*JOB_COLUMNS, position)
    while not pointers.isEmpty():
        newly_reached = reached.join(pointers, [*JOB_COLUMNS, "position"]).select(
            *JOB_COLUMNS, target.alias("position")
        )
        reached = materialize(reached.union(newly_reached), "reached")
        next_hops = pointers.select(
            *JOB_COLUMNS, position.alias("next"), target.alias("beyond")
        )
        doubled = pointers.join(next_hops, [*JOB_COLUMNS, "next"])
        pointers = materialize(
            doubled.select(*JOB_COLUMNS, position, F.col("beyond").alias("next")),
            "jumps",
        )
    return reached
