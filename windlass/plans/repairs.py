"""Destination repair jobs, run against scratch copies of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windlass.jobs import imports, layout, purge, repair
from windlass.plans.migration import MIGRATION_RANGE, Migration
from windlass.schemas import ARRIVAL_TIME_COL, EVENT_TIME_COL, TRADE_KEY
from windlass.sinks.quarantine import Quarantine
from windlass.timerange import TimeRange


def repair_destination(
    spark: SparkSession, data_dir: str, span: TimeRange = MIGRATION_RANGE
) -> DataFrame:
    """Overwrite each (dataset, day) that differs from the source and return a daily summary."""
    migration = Migration(spark, data_dir)
    source = migration.normalized_trades()
    destination = migration.lake_copy()
    return repair.repair_destination(source, destination, span)


def remove_append_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by retried appends, keeping those also present in the source."""
    migration = Migration(spark, data_dir)
    return repair.remove_append_duplicates(
        migration.read("trades"), migration.lake_copy()
    )


def roll_back_failed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows from failed writes if recoverable from the source, and return a daily summary."""
    migration = Migration(spark, data_dir)
    entries = migration.read("load_ledger")
    source = migration.read("trades")
    quarantine = Quarantine(spark, migration.scratch("quarantine"))
    return repair.roll_back_failed_windows(
        entries, source, migration.lake_copy(), quarantine
    )


def upsert_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving and corrected trades into the destination, keeping one row per trade."""
    migration = Migration(spark, data_dir)
    merged = repair.upsert_latest_versions(
        migration.normalized_trades(), migration.lake_copy()
    )
    return merged.select(
        *TRADE_KEY, EVENT_TIME_COL, ARRIVAL_TIME_COL, "price", "volume", "outcome"
    )


def fill_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert trades that exist only in the string-typed staging table."""
    migration = Migration(spark, data_dir)
    inserted = imports.fill_from_staging(
        migration.read("staged_trades"), migration.read("trades"), migration.lake_copy()
    )
    return inserted.select(
        *TRADE_KEY, "row_id", "symbol", EVENT_TIME_COL, "price", "volume"
    )


def repartition_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the destination from monthly to daily partitions with compacted, sorted files."""
    migration = Migration(spark, data_dir)
    return layout.repartition_table(migration.lake_copy("month"), migration.new_table())


def purge_migrated_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge completed windows from the source if all their rows exist in the destination."""
    migration = Migration(spark, data_dir)
    source = migration.new_table()
    source.append(migration.read("trades"))
    destination = migration.read("lake_trades")
    entries = migration.read("load_ledger")
    audit_log = purge.open_purge_audit_log(spark, migration.scratch("verdicts"))
    return purge.purge_source(source, destination, entries, audit_log)
