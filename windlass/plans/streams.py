"""Streaming jobs that process all available files and then stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlass.functions.times import utc_day
from windlass.operators.totals import exact_sum
from windlass.plans.migration import Migration
from windlass.schemas import ARRIVAL_TIME_COL, EVENT_TIME_COL, TRADE_KEY
from windlass.streaming import ingest
from windlass.streaming.monitors import (
    DailyReconciliationMonitor,
    JobProgressMonitor,
    WindowCountMonitor,
)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming trades exactly once and return totals by dataset and day."""
    migration = Migration(spark, data_dir)
    table = migration.new_table()
    quarantine = migration.new_table(ARRIVAL_TIME_COL, "month")
    trades = migration.stream("trades")
    checkpoint = migration.scratch("checkpoint")
    ingest.ingest_trades(trades, table, quarantine, checkpoint).awaitTermination()
    return (
        table.read()
        .groupBy("dataset", utc_day(EVENT_TIME_COL).alias("trade_date"))
        .agg(
            F.count("*").alias("row_count"),
            exact_sum("price").alias("price_sum"),
            exact_sum("volume").alias("volume_sum"),
        )
    )


def stream_upsert_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each trade, handling out-of-order duplicates and corrections."""
    migration = Migration(spark, data_dir)
    table = ingest.current_trades(spark, migration.scratch("current"))
    trades = migration.stream("trades")
    checkpoint = migration.scratch("checkpoint")
    ingest.upsert_trades(trades, table, checkpoint).awaitTermination()
    return table.read().select(
        *TRADE_KEY, EVENT_TIME_COL, ARRIVAL_TIME_COL, "price", "volume"
    )


def stream_late_row_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture late-arriving trades missed by completed windows in a separate table."""
    migration = Migration(spark, data_dir)
    table = migration.new_table()
    entries = migration.read("load_ledger")
    trades = migration.stream("trades")
    checkpoint = migration.scratch("checkpoint")
    ingest.capture_late_rows(trades, entries, table, checkpoint).awaitTermination()
    return table.read().select(
        *TRADE_KEY, EVENT_TIME_COL, ARRIVAL_TIME_COL, "done_windows", "last_read_at"
    )


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running source row counts per dataset and window."""
    migration = Migration(spark, data_dir)
    monitor = WindowCountMonitor(spark, migration.scratch("window-counts"))
    monitor.follow(migration.stream("trades")).awaitTermination()
    return monitor.read()


def stream_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source and destination streams and return the days that do not match."""
    migration = Migration(spark, data_dir)
    monitor = DailyReconciliationMonitor(spark, migration.scratch("balances"))
    monitor.follow(
        migration.stream("trades"), migration.stream("lake_trades")
    ).awaitTermination()
    return monitor.unbalanced()


def stream_job_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each job's progress from claim, success and failure calls arriving in any order."""
    migration = Migration(spark, data_dir)
    monitor = JobProgressMonitor(spark, migration.scratch("progress"))
    calls = migration.stream("ledger_calls")
    entries = migration.read("load_ledger")
    monitor.follow(calls, entries).awaitTermination()
    return monitor.read()
