"""Audits that reconcile the ledger with the current source and destination rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlass.frames import zero_if_null
from windlass.functions.window_text import is_rejected_before_write
from windlass.operators.intervals import aggregate_by_coverage, count_in_windows
from windlass.operators.pieces import (
    PieceIndex,
    day_pieces,
    join_pieces,
    overlay_pieces,
)
from windlass.operators.reconcile import union_sides, trade_presence
from windlass.operators.scope import require_dataset_scope
from windlass.operators.transitions import FAILED, KEY, PENDING, is_done
from windlass.schemas import ARRIVAL_TIME_COL, BOUNDS, EVENT_TIME_COL
from windlass.storage import materialize


def recount_windows(entries: DataFrame, destination: DataFrame) -> DataFrame:
    """Return each window's current destination row count and its change from the recorded count."""
    windows = require_dataset_scope(entries).select(*KEY, "status", "dst_row_count")
    count_diff = F.col("rows_now") - F.col("dst_row_count")
    return count_in_windows(windows, destination, "rows_now").select(
        *KEY, "status", "rows_now", count_diff.alias("row_change")
    )


def find_changed_windows(
    entries: DataFrame, source: DataFrame, destination: DataFrame
) -> DataFrame:
    """Return finished windows that fail reconciliation, with the first applicable ``reason``."""
    recorded_src = F.col("src_row_count")
    recorded_dst = F.col("dst_row_count")
    src, dst = F.col("src_rows"), F.col("dst_rows")
    window_counts = count_in_windows(
        require_dataset_scope(entries)
        .filter(is_done())
        .select(*KEY, recorded_src, recorded_dst),
        union_sides(source, destination, ["dataset", EVENT_TIME_COL]),
        {"src_rows": F.col("in_source"), "dst_rows": ~F.col("in_source")},
    )
    reason = (
        F.when(recorded_src.isNull() | recorded_dst.isNull(), "unrecorded")
        .when(src != recorded_src, "source_changed")
        .when(dst != recorded_dst, "destination_changed")
        .when(src != dst, "never_matched")
    )
    return window_counts.select(*KEY, src, dst, reason.alias("reason")).dropna(
        subset="reason"
    )


def _get_extracted_windows(entries: DataFrame) -> DataFrame:
    is_extracted = is_done() & F.col("started_at").isNotNull()
    return (
        require_dataset_scope(entries).filter(is_extracted).select(*KEY, "started_at")
    )


def late_rows_after_done(entries: DataFrame, source: DataFrame) -> DataFrame:
    """Return finished windows with source rows that arrived after extraction started.

    Nearly all rows arrive before any window for their day is extracted. A semi join to a lookup
    with one row per dataset and day filters those out. Only the remaining rows, with duplicates
    collapsed into counts, are joined to the windows.
    """
    pieces = day_pieces(_get_extracted_windows(entries))
    arrival = F.col(ARRIVAL_TIME_COL)
    first_reads = pieces.groupBy("dataset", "_day").agg(
        F.min("_from").alias("_from"),
        F.max("_until").alias("_until"),
        F.min("started_at").alias("_first_read"),
    )
    rows = source.select("dataset", "trade_id", EVENT_TIME_COL, ARRIVAL_TIME_COL)
    candidates = join_pieces(
        rows, first_reads, how="left_semi", where=arrival > F.col("_first_read")
    )
    deduplicated = candidates.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    late_stats = (
        join_pieces(
            materialize(deduplicated, "suspects"),
            pieces,
            where=arrival > F.col("started_at"),
        )
        .groupBy(*KEY)
        .agg(
            F.sum("_copies").alias("late_rows"),
            F.count_distinct("trade_id").alias("late_trades"),
            F.min(arrival).alias("first_arrival"),
            F.max(arrival).alias("last_arrival"),
        )
    )
    window_counts = count_in_windows(
        materialize(late_stats, "late"), source, "window_rows"
    )
    return window_counts.select(*KEY, "window_rows", *late_stats.drop(*KEY).columns)


def index_finished_pieces(entries: DataFrame) -> PieceIndex:
    """Index finished windows as disjoint intervals with ``done_windows`` and ``last_read_at``."""
    renames = {"window_count": "done_windows", "started_at": "last_read_at"}
    pieces = overlay_pieces(
        _get_extracted_windows(entries), "started_at"
    ).withColumnsRenamed(renames)
    return PieceIndex(materialize(pieces, "finished"))


def find_missed_rows(rows: DataFrame, finished_index: PieceIndex) -> DataFrame:
    """Return rows that arrived after every finished window containing them was extracted.

    ``finished_index`` comes from :func:`index_finished_pieces` and can be reused until the ledger
    changes.
    """
    return finished_index.join(
        rows, where=F.col(ARRIVAL_TIME_COL) > F.col("last_read_at")
    )


def failed_pieces(entries: DataFrame) -> DataFrame:
    """Return disjoint day pieces covered only by failed writes, ignoring PENDING windows.

    A rejected window wrote nothing, so any rows in its range came from another writer.
    """
    status = F.col("status")
    retains_rows = (status != FAILED) | is_rejected_before_write(F.col("last_error"))
    windows = require_dataset_scope(entries).filter(status != PENDING)
    windows = windows.select("dataset", *BOUNDS, retains_rows.alias("_keeps_rows"))
    pieces = overlay_pieces(windows, "_keeps_rows")
    return pieces.filter(~F.col("_keeps_rows")).drop("_keeps_rows", "window_count")


def _sum_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("rows")).otherwise(0))


def unledgered_rows(destination: DataFrame, entries: DataFrame) -> DataFrame:
    """Count destination rows per dataset by ledger coverage; finished windows take precedence."""
    groups = aggregate_by_coverage(
        destination,
        require_dataset_scope(entries),
        {"in_done": is_done(), "in_any": F.lit(True)},
        [
            F.count("*").alias("rows"),
            F.min(EVENT_TIME_COL).alias("first"),
            F.max(EVENT_TIME_COL).alias("last"),
        ],
    )
    has_null_time = F.col("first").isNull()
    in_done = F.col("in_done")
    in_any = F.col("in_any")
    return groups.groupBy("dataset").agg(
        _sum_rows_where(has_null_time).alias("untimed_rows"),
        _sum_rows_where(in_done).alias("done_rows"),
        _sum_rows_where(in_any & ~in_done).alias("unfinished_rows"),
        _sum_rows_where(~in_any & ~has_null_time).alias("unknown_rows"),
        F.min(F.when(~in_any, F.col("first"))).alias("first_unknown"),
        F.max(F.when(~in_any, F.col("last"))).alias("last_unknown"),
    )


def cutover_readiness(
    source: DataFrame, destination: DataFrame, entries: DataFrame
) -> DataFrame:
    """Report the remaining blockers to decommissioning the source, for each source dataset."""
    finished = require_dataset_scope(entries).filter(is_done())
    groups = aggregate_by_coverage(
        source, finished, {"in_done": F.lit(True)}, [F.count("*").alias("rows")]
    )
    open_counts = entries.filter(~is_done()).groupBy("dataset").count()
    datasets = (
        groups.groupBy("dataset")
        .agg(_sum_rows_where(~F.col("in_done")).alias("uncovered_rows"))
        .join(trade_presence(source, destination), "dataset")
        .join(open_counts.withColumnRenamed("count", "open_windows"), "dataset", "left")
    )
    blocker_cols = [
        "uncovered_rows",
        "missing_trades",
        "surplus_trades",
        "open_windows",
    ]
    return zero_if_null(datasets, "open_windows").select(
        "dataset",
        "source_rows",
        *blocker_cols,
        (F.greatest(*blocker_cols) == 0).alias("ready"),
    )
