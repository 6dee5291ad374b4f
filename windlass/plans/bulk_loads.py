"""Multi-job bulk loads with per-window failure isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlass.functions.window_text import window_fingerprint
from windlass.jobs.bulk import BulkLoad, run_job_specs
from windlass.operators.specs import APPEND
from windlass.operators.windows import with_grid
from windlass.plans.migration import MIGRATION_RANGE, Migration
from windlass.schemas import ARRIVAL_TIME_COL, BOUNDS, WINDOW_KEY
from windlass.timerange import TimeRange


def windows_per_dataset(migration: Migration) -> DataFrame:
    """Generate windows over the migration's time range, with one job per source dataset."""
    datasets = migration.read("trades").select("dataset").distinct()
    return with_grid(datasets, migration.span).withColumns(
        {
            "job_id": F.concat(F.lit("migrate-"), "dataset"),
            "fingerprint": window_fingerprint(
                F.lit(f"origin={migration.path('trades')}")
            ),
        }
    )


def backfill_append(
    spark: SparkSession, data_dir: str, span: TimeRange = MIGRATION_RANGE
) -> DataFrame:
    """Append every dataset to the partially loaded destination, rejecting populated windows."""
    migration = Migration(spark, data_dir, span)
    load = BulkLoad(
        source=migration.read("trades"),
        target=migration.lake_copy(),
        ledger=migration.new_ledger(),
        lenient=True,
    )
    return load.run(windows_per_dataset(migration), APPEND).select(
        "dataset",
        *BOUNDS,
        "status",
        "src_row_count",
        "dst_row_count",
        F.col("dst_rows").alias("rows_after"),
    )


def backfill_out_of_window_guard(
    spark: SparkSession, data_dir: str, span: TimeRange = MIGRATION_RANGE
) -> DataFrame:
    """Simulate a misconfigured query that extracts by arrival time instead of event time.

    Windows containing out-of-window rows fail without being written.
    """
    migration = Migration(spark, data_dir, span)
    load = BulkLoad(
        source=migration.read("trades"),
        target=migration.new_table(),
        ledger=migration.new_ledger(),
        extract_by=ARRIVAL_TIME_COL,
        lenient=True,
    )
    return load.run(windows_per_dataset(migration)).select(
        "dataset",
        *BOUNDS,
        F.col("src_rows").alias("extracted_rows"),
        "stray_rows",
        "status",
        F.col("dst_rows").alias("rows_in_table"),
    )


def backfill_retry_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the pending and failed windows of every job in the existing ledger."""
    migration = Migration(spark, data_dir)
    load = BulkLoad(
        source=migration.read("trades"),
        target=migration.lake_copy(),
        ledger=migration.ledger_copy(),
        lenient=True,
    )
    return load.retry_waiting().select(*WINDOW_KEY, "src_rows", "dst_rows", "status")


def backfill_configured_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all valid job specifications in bulk and report load statistics for each."""
    migration = Migration(spark, data_dir)
    specs = migration.read("job_specs")
    trades = migration.read("trades")
    return run_job_specs(
        specs, trades, migration.new_table(), migration.new_ledger(), lenient=True
    )
