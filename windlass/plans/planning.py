"""Pre-load steps: job spec validation, window planning and window sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windlass.operators import halving, sizing, specs, transitions, windows
from windlass.operators.intervals import count_in_windows
from windlass.plans.migration import MIGRATION_RANGE, Migration
from windlass.schemas import BOUNDS, JOB_KEY, WINDOW_KEY
from windlass.storage import store
from windlass.timerange import TimeRange


def _read_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Migration(spark, data_dir).read("job_specs")


def validate_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate each spec's time range, reporting the reason if it is invalid."""
    validated = specs.validate_ranges(_read_specs(spark, data_dir))
    return validated.select("spec_id", *BOUNDS, "is_valid", "reason")


def validate_job_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each spec's invalid settings and whether a newer spec supersedes it."""
    validated = specs.validate_job_specs(_read_specs(spark, data_dir))
    return validated.select("spec_id", "faults", "superseded")


def shared_target_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that target the same days of a table and could duplicate or overwrite rows."""
    return specs.shared_target_days(_read_specs(spark, data_dir))


def month_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each spec's time range into calendar months."""
    ranges = specs.parse_ranges(_read_specs(spark, data_dir))
    return windows.month_windows(ranges).select("spec_id", *BOUNDS)


def split_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each spec's time range by its chunk length, ignoring month boundaries."""
    ranges = specs.parse_ranges(_read_specs(spark, data_dir))
    chunks = windows.split_windows(ranges, specs.spec_chunk_days())
    return chunks.select("spec_id", "piece_no", *BOUNDS)


def monthly_chunk_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned load windows for each spec."""
    return specs.planned_windows(_read_specs(spark, data_dir)).select(
        "spec_id", "window_no", *BOUNDS
    )


def window_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an audit table with the key and fingerprint of every planned window."""
    migration = Migration(spark, data_dir)
    manifest = specs.window_manifest(migration.read("job_specs"))
    columns = ("spec_id", *BOUNDS, "window_key", "fingerprint")
    return store(manifest.select(*columns), migration.scratch("manifest"))


def window_query_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each planned window's source query without executing it (dry run)."""
    queries = specs.window_query_texts(_read_specs(spark, data_dir))
    return queries.select("spec_id", *BOUNDS, "query_text")


def source_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows that each planned window would extract."""
    migration = Migration(spark, data_dir)
    planned = specs.planned_windows(migration.read("job_specs"))
    window_counts = count_in_windows(planned, migration.read("trades"), "src_row_count")
    return window_counts.select("spec_id", *BOUNDS, "src_row_count")


def pending_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned windows that a restart would still load."""
    migration = Migration(spark, data_dir)
    planned = specs.planned_windows(migration.read("job_specs").dropna(subset=JOB_KEY))
    pending = transitions.pending_windows(planned, migration.read("load_ledger"))
    return pending.select("spec_id", *WINDOW_KEY, "prior_status")


def chunk_days_advice(
    spark: SparkSession, data_dir: str, span: TimeRange = MIGRATION_RANGE
) -> DataFrame:
    """Recommend the largest chunk length per dataset that keeps windows within the row budget."""
    trades = Migration(spark, data_dir).read("trades")
    return sizing.chunk_days_advice(trades, span, sizing.row_budget(trades, span))


def adaptive_window_split(
    spark: SparkSession, data_dir: str, span: TimeRange = MIGRATION_RANGE
) -> DataFrame:
    """Return each dataset's windows, bisecting oversized ones until they fit the row budget."""
    trades = Migration(spark, data_dir).read("trades")
    return halving.split_to_budget(trades, span, sizing.row_budget(trades, span))


def pack_windows_into_batches(
    spark: SparkSession, data_dir: str, span: TimeRange = MIGRATION_RANGE
) -> DataFrame:
    """Group each job's pending and failed windows into batches within the row budget."""
    migration = Migration(spark, data_dir)
    trades = migration.read("trades")
    windows_to_load = (
        migration.read("load_ledger")
        .filter(transitions.is_waiting())
        .select(*WINDOW_KEY)
    )
    window_counts = count_in_windows(windows_to_load, trades, "source_rows")
    return sizing.pack_windows(window_counts, sizing.row_budget(trades, span))
