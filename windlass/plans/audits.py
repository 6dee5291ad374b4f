"""Read-only audits that reconcile the source, destination and ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windlass.operators import halving, ledger_audits, profiles, reconcile
from windlass.plans.migration import MIGRATION_RANGE, Migration
from windlass.timerange import TimeRange


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the normalized source trades and the destination trades."""
    migration = Migration(spark, data_dir)
    return migration.normalized_trades(), migration.read("lake_trades")


def source_profile(
    spark: SparkSession, data_dir: str, span: TimeRange = MIGRATION_RANGE
) -> DataFrame:
    """Profile each source dataset: size, time range, duplicates and rows outside all windows."""
    return profiles.source_profile(Migration(spark, data_dir).read("trades"), span)


def precision_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rounding and overflow from casting to the destination's decimal types."""
    return profiles.precision_loss(Migration(spark, data_dir).read("trades"))


def reconcile_counts(
    spark: SparkSession, data_dir: str, span: TimeRange = MIGRATION_RANGE
) -> DataFrame:
    """Compare source and destination row counts per dataset and window."""
    return reconcile.reconcile_counts(*_sides(spark, data_dir), span)


def reconcile_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and destination values per dataset and day."""
    return reconcile.reconcile_values(*_sides(spark, data_dir))


def row_level_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades that are missing, surplus, changed or duplicated in the destination."""
    return reconcile.row_level_diff(*_sides(spark, data_dir))


def altered_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns differ in the destination, including string and nested columns."""
    return reconcile.find_altered_columns(*_sides(spark, data_dir))


def sampled_spot_check(
    spark: SparkSession, data_dir: str, span: TimeRange = MIGRATION_RANGE
) -> DataFrame:
    """Compare values for a deterministic sample of five trades per dataset and window."""
    return reconcile.spot_check(*_sides(spark, data_dir), span)


def mismatch_bisection(
    spark: SparkSession, data_dir: str, span: TimeRange = MIGRATION_RANGE
) -> DataFrame:
    """Bisect windows with row count mismatches to isolate the affected time ranges."""
    return halving.bisect_mismatches(*_sides(spark, data_dir), span)


def time_zone_shift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect datasets whose timestamps were loaded in the wrong time zone."""
    return reconcile.detect_time_zone_shifts(*_sides(spark, data_dir))


def destination_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify long time gaps in the destination as missed loads or source inactivity."""
    migration = Migration(spark, data_dir)
    return profiles.destination_gaps(
        migration.read("lake_trades"), migration.read("trades")
    )


def daily_count_anomalies(
    spark: SparkSession, data_dir: str, span: TimeRange = MIGRATION_RANGE
) -> DataFrame:
    """Detect anomalous daily row counts in the destination without reading the source."""
    destination = Migration(spark, data_dir).read("lake_trades")
    return profiles.daily_count_anomalies(destination, span)


def target_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount the destination rows in each ledger window."""
    read = Migration(spark, data_dir).read
    return ledger_audits.recount_windows(read("load_ledger"), read("lake_trades"))


def late_rows_after_done(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed windows with source rows that arrived after the window was read."""
    read = Migration(spark, data_dir).read
    return ledger_audits.late_rows_after_done(read("load_ledger"), read("trades"))


def unledgered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dataset's destination rows by whether a completed window covers them."""
    read = Migration(spark, data_dir).read
    return ledger_audits.unledgered_rows(read("lake_trades"), read("load_ledger"))


def cutover_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each dataset is fully migrated, so its source can be decommissioned."""
    read = Migration(spark, data_dir).read
    return ledger_audits.cutover_readiness(
        read("trades"), read("lake_trades"), read("load_ledger")
    )
