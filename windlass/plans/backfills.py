"""Single-job backfills that report results from the persisted ledger and target table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlass.functions.conversion import EPOCH_MILLIS, ISO_8601
from windlass.functions.times import timestamp_literal
from windlass.jobs.backfill import Backfill
from windlass.jobs.catch_up import filter_arrived_before, catch_up
from windlass.jobs.errors import BackfillError
from windlass.jobs.imports import backfill_with_quarantine
from windlass.jobs.workers import run_workers
from windlass.operators.bars import price_bars
from windlass.operators.intervals import count_in_windows
from windlass.operators.normalize import TradeColumns
from windlass.operators.totals import window_start, with_window_totals
from windlass.operators.transitions import RUNNING, is_done
from windlass.operators.versions import get_latest_trades
from windlass.plans.migration import MIGRATION_RANGE, Migration
from windlass.schemas import (
    ARRIVAL_TIME_COL,
    BOUNDS,
    RENEWED,
    EVENT_TIME_COL,
    TRADE_KEY,
    WINDOW_KEY,
)
from windlass.sinks.ledger import Ledger
from windlass.sinks.quarantine import Quarantine
from windlass.sinks.tables import ParquetTable
from windlass.sources.exports import CsvExport, PointExport, TextExport
from windlass.sources.files import FileSource, FrameSource
from windlass.timerange import TimeRange

logger = logging.getLogger(__name__)

SHIPPING_HISTORY = TimeRange(datetime(1995, 1, 1), datetime(2002, 1, 1))
FIRST_RUN_END = datetime(2025, 2, 10, 6)
CATCH_UP_TIMES = (
    datetime(2025, 2, 1),
    datetime(2025, 3, 1),
    datetime(2025, 4, 1),
    datetime(2025, 4, 15),
)
STAGING_TIME_FORMATS = (ISO_8601, "dd/MM/yyyy HH:mm", EPOCH_MILLIS)

OUTCOME_COLUMNS = (*BOUNDS, "status", "src_row_count", "dst_row_count")


def with_table_totals(
    job: Backfill, windows: DataFrame, count: str, sums: Sequence[tuple[str, str]] = ()
) -> DataFrame:
    """Add the target table's current row count and column sums to each of a job's windows."""
    df = job.target.scan(job.span)
    time_col = job.target.time_col
    return with_window_totals(
        windows, df, count, sums, time=time_col, chunk_days=job.chunk_days
    )


def granted_claims(job: Backfill) -> DataFrame:
    """Count the ``claims`` granted for each of a job's windows."""
    states = job.ledger.history().filter(job.own_entries() & F.col(RENEWED).isNull())
    return states.groupBy(*BOUNDS).agg(
        F.count_if(F.col("status") == RUNNING).alias("claims")
    )


def _run_and_sum(job: Backfill, *sums: tuple[str, str]) -> DataFrame:
    entries = job.run().select(*BOUNDS, "status", "src_row_count")
    return with_table_totals(job, entries, "dst_row_count", sums)


def _run_until_failure(job: Backfill) -> DataFrame:
    """Run a job and return its ledger entries, logging any ``BackfillError`` instead of raising."""
    try:
        job.run()
    except BackfillError as error:
        logger.warning("%s stopped: %s", job.job_id, error)
    return job.entries()


def backfill(
    spark: SparkSession, data_dir: str, span: TimeRange = MIGRATION_RANGE
) -> DataFrame:
    """Backfill all trades into a day-partitioned table and report per-window counts and sums."""
    job = Migration(spark, data_dir, span).trades_backfill()
    return _run_and_sum(job, ("price_sum", "price"), ("volume_sum", "volume"))


def backfill_stop_on_error(
    spark: SparkSession, data_dir: str, span: TimeRange = MIGRATION_RANGE
) -> DataFrame:
    """Run a strict backfill that stops before writing the first window with a numeric overflow."""
    job = Migration(spark, data_dir, span).trades_backfill(lenient=False)
    windows = job.windows().join(_run_until_failure(job), list(WINDOW_KEY), "left")
    return with_table_totals(
        job, windows.select(*OUTCOME_COLUMNS, "last_error"), "rows_in_table"
    )


def backfill_count_mismatch(
    spark: SparkSession, data_dir: str, span: TimeRange = MIGRATION_RANGE
) -> DataFrame:
    """Reload the existing destination, stopping at the first window with a row count mismatch."""
    migration = Migration(spark, data_dir, span)
    job = migration.trades_backfill(target=migration.lake_copy())
    return _run_until_failure(job).select(*OUTCOME_COLUMNS, "last_error")


def backfill_unvalidated(
    spark: SparkSession, data_dir: str, span: TimeRange = MIGRATION_RANGE
) -> DataFrame:
    """Reload the existing destination, recording both row counts without validating them."""
    migration = Migration(spark, data_dir, span)
    return _reload_and_summarize(migration, migration.lake_copy())


def backfill_month_reload(
    spark: SparkSession, data_dir: str, span: TimeRange = MIGRATION_RANGE
) -> DataFrame:
    """Reload populated month partitions window by window, splitting existing files only once."""
    migration = Migration(spark, data_dir, span)
    return _reload_and_summarize(migration, migration.lake_copy("month"))


def backfill_executor_publishing(
    spark: SparkSession, data_dir: str, span: TimeRange = MIGRATION_RANGE
) -> DataFrame:
    """Reload the destination, publishing all files from the executors as on an object store."""
    migration = Migration(spark, data_dir, span)
    table = ParquetTable(spark, migration.lake_copy().path, publish_by="executors")
    return _reload_and_summarize(migration, table)


def _reload_and_summarize(migration: Migration, table: ParquetTable) -> DataFrame:
    job = migration.trades_backfill(target=table, validate_counts=False)
    totals = with_table_totals(
        job, job.run(), "rows_in_table", [("volume_sum", "volume")]
    )
    return totals.select(*OUTCOME_COLUMNS, "volume_sum")


def backfill_changed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a job, then rerun with a later end and larger chunks, without data loss or duplicates."""
    job = Migration(spark, data_dir).trades_backfill()
    replace(job, span=TimeRange(job.span.start, FIRST_RUN_END), worker="1").run()
    replace(job, chunk_days=14, worker="2").run()
    entries = job.ledger.read(provenance=True).withColumn(
        "run_no", F.col("worker").cast("int")
    )
    target_df = job.target.read().withColumn("dataset", F.lit(job.dataset))
    return count_in_windows(entries, target_df, "rows_now").select(
        *BOUNDS, "run_no", "status", "src_row_count", "dst_row_count", "rows_now"
    )


def backfill_long_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill seven years of ``lineitem`` into month partitions that span multiple windows."""
    migration = Migration(spark, data_dir)
    columns = TradeColumns(
        time="l_shipdate", price="l_extendedprice", volume="l_quantity"
    )
    job = Backfill(
        job_id="history",
        dataset="lineitem",
        span=SHIPPING_HISTORY,
        source=FileSource(spark, migration.path("lineitem"), time_col=columns.time),
        target=migration.new_table(columns.time, "month"),
        ledger=migration.new_ledger(),
        columns=columns,
        lenient=True,
        windows_per_batch=256,
    )
    return _run_and_sum(
        job, ("price_sum", columns.price), ("volume_sum", columns.volume)
    )


def window_transform(
    spark: SparkSession, data_dir: str, span: TimeRange = MIGRATION_RANGE
) -> DataFrame:
    """Backfill with a per-window transform that deduplicates trades to their latest version."""
    job = Migration(spark, data_dir, span).trades_backfill(transform=get_latest_trades)
    job.run()
    return job.target.read().select(
        window_start().alias("range_start"),
        *TRADE_KEY,
        EVENT_TIME_COL,
        ARRIVAL_TIME_COL,
        "price",
        "volume",
    )


def backfill_hourly_bars(
    spark: SparkSession, data_dir: str, span: TimeRange = MIGRATION_RANGE
) -> DataFrame:
    """Backfill hourly price bars per symbol instead of raw trades."""
    migration = Migration(spark, data_dir, span)
    job = migration.trades_backfill(
        target=migration.new_table("bar_start"),
        transform=price_bars,
        transform_whole_batch=True,
    )
    job.run()
    return job.target.read()


def _backfill_from_export(
    migration: Migration, export_cls: type[TextExport], table: str
) -> DataFrame:
    source = export_cls(
        migration.spark, migration.read(table), migration.scratch("quarantine")
    )
    job = migration.trades_backfill(source=source)
    job.run()
    return job.target.read()


def backfill_csv_files(
    spark: SparkSession, data_dir: str, span: TimeRange = MIGRATION_RANGE
) -> DataFrame:
    """Backfill from CSV exports with differing headers, quarantining invalid files and lines."""
    df = _backfill_from_export(Migration(spark, data_dir, span), CsvExport, "csv_lines")
    return df.select(
        "file_name", "dataset", "symbol", EVENT_TIME_COL, "price", "volume"
    )


def backfill_point_export(
    spark: SparkSession, data_dir: str, span: TimeRange = MIGRATION_RANGE
) -> DataFrame:
    """Backfill from a line-protocol export, quarantining malformed lines."""
    df = _backfill_from_export(
        Migration(spark, data_dir, span), PointExport, "point_lines"
    )
    return df.select("trade_id", "dataset", "symbol", EVENT_TIME_COL, "price", "volume")


def backfill_source_time_formats(
    spark: SparkSession, data_dir: str, span: TimeRange = MIGRATION_RANGE
) -> DataFrame:
    """Backfill from a source with custom timestamp formats and report each row's outcome."""
    migration = Migration(spark, data_dir, span)
    source = FrameSource(
        migration.read("staged_trades"), time_formats=STAGING_TIME_FORMATS
    )
    quarantine = Quarantine(spark, migration.scratch("quarantine"))
    outcomes = backfill_with_quarantine(
        migration.trades_backfill(source=source), quarantine
    )
    return outcomes.select(
        "row_id",
        "outcome",
        window_start().alias("range_start"),
        EVENT_TIME_COL,
        ARRIVAL_TIME_COL,
    )


def backfill_concurrent_workers(
    spark: SparkSession, data_dir: str, workers: int = 3
) -> DataFrame:
    """Run one backfill with concurrent workers, showing each window is claimed exactly once."""
    job = Migration(spark, data_dir).trades_backfill(windows_per_batch=5)

    def build_worker_job(session: SparkSession) -> Backfill:
        return Migration(session, data_dir).trades_backfill(
            target=ParquetTable(session, job.target.path),
            ledger=Ledger(session, job.ledger.path),
            windows_per_batch=job.windows_per_batch,
        )

    run_workers(spark, build_worker_job, workers)
    entries = (
        job.entries().select(*OUTCOME_COLUMNS).join(granted_claims(job), list(BOUNDS))
    )
    return with_table_totals(job, entries, "rows_in_table")


def incremental_catch_up(
    spark: SparkSession, data_dir: str, times: Sequence[datetime] = CATCH_UP_TIMES
) -> DataFrame:
    """Load newly closed windows and reload those with late-arriving rows at each scheduled time."""
    migration = Migration(spark, data_dir)
    job = migration.trades_backfill()
    trades = migration.read("trades")
    for as_of in times:
        snapshot = FrameSource(
            filter_arrived_before(trades, as_of), origin=migration.path("trades")
        )
        catch_up(replace(job, source=snapshot), as_of)
    load_stats = (
        job.ledger.history()
        .filter(is_done())
        .groupBy(*BOUNDS)
        .agg(
            F.count("*").cast("int").alias("loads"),
            F.min_by("dst_row_count", "version").alias("first_row_count"),
            F.max_by("dst_row_count", "version").alias("last_row_count"),
        )
    )
    late_trades = trades.filter(
        job.span.holds(EVENT_TIME_COL)
        & (F.col(ARRIVAL_TIME_COL) >= timestamp_literal(max(times)))
    )
    return with_window_totals(load_stats, late_trades, "unseen_rows")
