"""Load string-typed tables without invalid values failing the load or silently becoming null."""

from __future__ import annotations

from contextlib import closing
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windlass.frames import quoted_col, union_all, zero_if_null
from windlass.functions.window_text import UNPARSEABLE_TIMES
from windlass.jobs.backfill import Backfill
from windlass.jobs.errors import BackfillError, RowLossError
from windlass.operators.normalize import (
    STANDARD_COLUMNS,
    TradeColumns,
    normalize_schema,
    lossy_cast_flags,
    with_bad_columns,
)
from windlass.operators.skew import lookup_join
from windlass.operators.versions import get_latest_rows
from windlass.operators.windows import DEFAULT_CHUNK_DAYS, build_grid, grid_span
from windlass.schemas import BOUNDS, TRADE_KEY
from windlass.sinks.quarantine import Quarantine
from windlass.sinks.tables import PartitionedTable
from windlass.sources.base import WINDOW_COL, Batch
from windlass.sources.exports import TextExport
from windlass.sources.files import FrameSource
from windlass.storage import materialize
from windlass.timerange import TimeRange


def load_with_quarantine(
    df: DataFrame,
    target: PartitionedTable,
    quarantine: Quarantine,
    row_key: str = "row_id",
    columns: TradeColumns = STANDARD_COLUMNS,
) -> DataFrame:
    """Append the rows that cast cleanly and quarantine the rest unchanged.

    Invalid values never become null or fail the load. Returns the quarantined rows, with their
    invalid columns listed in ``bad_columns``. ``row_key`` must be unique.
    """
    flagged_df = with_bad_columns(df, columns)
    is_invalid = F.size("bad_columns") > 0
    valid_df = normalize_schema(
        flagged_df.filter(~is_invalid).drop("bad_columns"), columns
    )
    appended_count = _append_and_count(target, valid_df)
    quarantined_df = quarantine.add(flagged_df.filter(is_invalid), [row_key])
    quarantined_count = quarantined_df.count()
    total_count = df.count()
    if appended_count + quarantined_count != total_count:
        raise RowLossError(
            f"Read {total_count} rows, but loaded {appended_count} and set aside {quarantined_count}"
        )
    return quarantined_df


def backfill_with_quarantine(
    job: Backfill,
    quarantine: Quarantine,
    row_key: str = "row_id",
    *,
    strict: bool = False,
) -> DataFrame:
    """Run a backfill from a string-typed ``FrameSource`` and report the outcome of every row.

    Rows with a missing or unparseable event time, or an unparseable dispatch time, are quarantined
    unchanged with a ``reason``. If ``strict``, an unparseable time instead fails the run before any
    write. Returns each ``row_key``, which must be unique, with its ``outcome``: ``loaded`` (with
    timestamps read back from the target), ``outside`` the job's windows, or ``quarantined``.
    """
    source = job.source
    columns = replace(job.columns, time_formats=source.time_formats)
    flags = lossy_cast_flags(source.frame, columns)
    time_cols = [name for name in columns.time_types if name in flags]
    missing_reason = F.when(
        quoted_col(columns.time).isNull(), f"missing {columns.time}"
    )
    unparseable_reason = F.coalesce(
        *[F.when(flags[name], f"unreadable {name}") for name in time_cols]
    )
    if strict and (
        count := source.frame.filter(unparseable_reason.isNotNull()).count()
    ):
        raise BackfillError(UNPARSEABLE_TIMES % (" or ".join(time_cols), count))
    flagged_df = source.frame.withColumn(
        "reason", F.coalesce(missing_reason, unparseable_reason)
    )
    quarantined_df = quarantine.add(flagged_df.dropna(subset="reason"), [row_key])
    valid_df = flagged_df.filter(F.col("reason").isNull()).drop("reason")
    valid_source = FrameSource(
        valid_df, source.time_col, source.origin, source.time_formats
    )
    replace(job, source=valid_source).run()

    span = grid_span(job.span)
    normalized_df = normalize_schema(valid_df, columns, lenient=True)
    dfs_by_outcome = {
        "loaded": job.target.scan(span).select(row_key, *time_cols),
        "outside": normalized_df.filter(~span.holds(quoted_col(columns.time))).select(
            row_key
        ),
        "quarantined": quarantined_df.select(row_key),
    }
    outcomes_df = union_all(
        df.withColumn("outcome", F.lit(name)) for name, df in dfs_by_outcome.items()
    )
    outcomes_df = materialize(outcomes_df, "outcomes")
    if (outcome_count := outcomes_df.count()) != (total_count := source.frame.count()):
        raise RowLossError(
            f"Read {total_count} rows, but can account for {outcome_count}"
        )
    return outcomes_df


def fill_from_staging(
    staging: DataFrame, source: DataFrame, target: PartitionedTable
) -> DataFrame:
    """Append the last ingested version of each trade that exists only in ``staging``.

    Columns missing from the staging table are null. Returns the appended rows with their ``row_id``.
    """
    key_cols = list(TRADE_KEY)
    candidates_df = normalize_schema(staging, lenient=True).dropna(
        subset=[*key_cols, target.time_col]
    )
    latest_df = materialize(
        get_latest_rows(candidates_df, key_cols, ["row_id"]), "candidates"
    )
    # Look up only the candidate keys, so the large tables are scanned but not shuffled.
    all_keys_df = source.select(*key_cols).union(target.read().select(*key_cols))
    existing_keys_df = lookup_join(
        all_keys_df, latest_df.select(*key_cols), key_cols, "left_semi"
    ).distinct()
    new_df = materialize(latest_df.join(existing_keys_df, key_cols, "left_anti"), "new")
    appended_count = _append_and_count(target, new_df.to(target.schema))
    expected_count = new_df.count()
    if appended_count != expected_count:
        raise RowLossError(
            f"Appended {expected_count} rows, but the table grew by {appended_count}"
        )
    return new_df


def _append_and_count(target: PartitionedTable, df: DataFrame) -> int:
    """Append ``df`` and return the increase in row count. Both counts come from Parquet footers."""
    target.prepare(df.schema)
    target.recover()
    count_before = target.read().count()
    target.append(df)
    return target.read().count() - count_before


def count_rows_by_file_and_window(
    export: TextExport, span: TimeRange, chunk_days: int = DEFAULT_CHUNK_DAYS
) -> DataFrame:
    """List the files each window reads from an indexed export, with row counts in ``window_rows``.

    If many windows read a file but match no rows, an outlier timestamp is widening its time range.
    """
    bounds = build_grid(export.spark, span, chunk_days).select(*BOUNDS).collect()
    batch = Batch(tuple(sorted(TimeRange(*row) for row in bounds)), chunk_days)
    range_start = F.col(WINDOW_COL).cast("timestamp_ntz").alias("range_start")
    key_cols = ["file_name", *BOUNDS]
    with closing(export):
        file_windows_df = export.time_index().file_windows(span, chunk_days)
        counts_df = (
            export.extract(batch)
            .groupBy("file_name", range_start)
            .agg(F.count("*").alias("window_rows"))
        )
        joined_df = zero_if_null(
            file_windows_df.join(counts_df, key_cols[:2], "left"), "window_rows"
        )
        report_df = joined_df.select(
            *key_cols, "first_time", "last_time", "window_rows"
        )
        return materialize(report_df, "file-windows")
