"""Ledger updates and reports."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlass.jobs import ledger_upkeep
from windlass.operators import ledger_reports, transitions
from windlass.operators.intervals import count_in_windows
from windlass.plans.migration import MIGRATION_RANGE, Migration
from windlass.schemas import LEDGER
from windlass.timerange import TimeRange

LEDGER_AS_OF = datetime(2025, 4, 10)


def _calls(migration: Migration, call_type: str) -> DataFrame:
    return migration.read("ledger_calls").filter(F.col("call_type") == call_type)


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return Migration(spark, data_dir).read("load_ledger")


def ledger_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all claim calls and return the ledger with the ID of the call that claimed each window."""
    migration = Migration(spark, data_dir)
    ledger = migration.ledger_copy()
    ledger.claim(_calls(migration, transitions.CLAIM_CALL))
    return ledger.read(provenance=True).select(
        *LEDGER.names, F.col("call_id").alias("won_by")
    )


def ledger_mark_done(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all success calls and return the updated ledger."""
    migration = Migration(spark, data_dir)
    ledger = migration.ledger_copy()
    ledger.mark_done(_calls(migration, transitions.DONE_CALL))
    return ledger.read()


def ledger_mark_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all failure calls and return the updated ledger."""
    migration = Migration(spark, data_dir)
    ledger = migration.ledger_copy()
    ledger.mark_failed(_calls(migration, transitions.FAILED_CALL))
    return ledger.read()


def ledger_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full log of claims, successes and failures and return the updated ledger."""
    migration = Migration(spark, data_dir)
    ledger = migration.ledger_copy()
    ledger.replay(migration.read("ledger_calls"))
    return ledger.read()


def attempt_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each granted claim with its outcome, duration and count of rejected competing claims."""
    calls = Migration(spark, data_dir).read("ledger_calls")
    return transitions.attempt_history(_read_ledger(spark, data_dir), calls)


def release_stuck_windows(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LEDGER_AS_OF,
    max_age: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Release stale claims left by killed runs and report each window's destination row count."""
    migration = Migration(spark, data_dir)
    released = (
        migration.ledger_copy()
        .release_stuck(as_of, max_age)
        .entries.select(*LEDGER.names)
    )
    return count_in_windows(released, migration.read("lake_trades"), "rows_in_lake")


def reopen_changed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset completed windows to PENDING when their recorded row counts no longer match."""
    migration = Migration(spark, data_dir)
    return ledger_upkeep.reopen_changed_windows(
        migration.ledger_copy(), migration.read("trades"), migration.read("lake_trades")
    )


def adopt_loaded_windows(
    spark: SparkSession, data_dir: str, span: TimeRange = MIGRATION_RANGE
) -> DataFrame:
    """Bootstrap a ledger, marking windows DONE where the destination already matches the source."""
    migration = Migration(spark, data_dir)
    source = migration.normalized_trades()
    destination = migration.read("lake_trades")
    ledger = migration.new_ledger()
    entries = ledger_upkeep.bootstrap_ledger(
        ledger, source, destination, span, job_id="adopted", as_of=LEDGER_AS_OF
    )
    return entries.drop("fingerprint", "last_error")


def job_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's progress and resume point."""
    return ledger_reports.job_progress(_read_ledger(spark, data_dir))


def ledger_coverage_gaps(
    spark: SparkSession, data_dir: str, span: TimeRange = MIGRATION_RANGE
) -> DataFrame:
    """Find time ranges not covered by a completed window and count the source rows in each."""
    trades = Migration(spark, data_dir).read("trades")
    return ledger_reports.find_coverage_gaps(
        _read_ledger(spark, data_dir), trades, span
    )


def ledger_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping completed windows within a dataset, which may have loaded duplicate rows."""
    return ledger_reports.find_overlapping_windows(_read_ledger(spark, data_dir))


def failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ledger errors by message pattern and count the windows that succeeded on retry."""
    return ledger_reports.failure_summary(_read_ledger(spark, data_dir))


def load_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load throughput and window load durations per dataset."""
    return ledger_reports.load_throughput(_read_ledger(spark, data_dir))


def peak_source_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent window reads per source database and when the peak first occurred."""
    calls, specs = map(Migration(spark, data_dir).read, ("ledger_calls", "job_specs"))
    return ledger_reports.peak_source_load(_read_ledger(spark, data_dir), calls, specs)


def fingerprint_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each completed window was extracted with its job's current settings."""
    specs = Migration(spark, data_dir).read("job_specs")
    return ledger_reports.fingerprint_drift(_read_ledger(spark, data_dir), specs)
