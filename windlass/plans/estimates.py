"""Sketch-based approximations and model predictions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlass.frames import zero_if_null
from windlass.operators import error_causes, models, sketches
from windlass.operators.totals import daily_counts
from windlass.plans.migration import MIGRATION_RANGE, Migration
from windlass.schemas import EVENT_TIME_COL, WINDOW_KEY
from windlass.storage import materialize, store
from windlass.timerange import TimeRange

FORECAST_FROM = datetime(2025, 3, 18)
FORECAST_DAYS = 14


def approx_distinct_trades(
    spark: SparkSession, data_dir: str, span: TimeRange = MIGRATION_RANGE
) -> DataFrame:
    """Estimate distinct trades and symbols per day, window and month from stored daily sketches."""
    migration = Migration(spark, data_dir)
    trades = migration.read("lake_trades").filter(span.holds(EVENT_TIME_COL))
    daily_sketches = store(
        sketches.daily_sketches(trades), migration.scratch("daily-sketches")
    )
    return sketches.distinct_by_period(daily_sketches)


def approx_dispatch_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dataset's arrival lag to determine how long to wait before loading a window."""
    return sketches.dispatch_lag(Migration(spark, data_dir).read("trades"))


def approx_read_boundaries(
    spark: SparkSession, data_dir: str, span: TimeRange = MIGRATION_RANGE
) -> DataFrame:
    """Estimate timestamps that split each window into 16 balanced partitions for parallel reads."""
    return sketches.read_boundaries(Migration(spark, data_dir).read("trades"), span)


def approx_missing_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades missing from the destination using a stored membership filter of its keys."""
    migration = Migration(spark, data_dir)
    key_filter = store(
        sketches.build_key_filter(migration.read("lake_trades")),
        migration.scratch("keys"),
    )
    return sketches.find_missing_trades(migration.read("trades"), key_filter)


def load_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each job's remaining load time with a linear regression on completed windows."""
    migration = Migration(spark, data_dir)
    entries = migration.read("load_ledger")
    return models.DurationModel.fit(entries).remaining_time(
        entries, migration.read("trades")
    )


def window_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict window failure risk for held-out jobs with a model trained on the other jobs."""
    read = Migration(spark, data_dir).read
    examples = materialize(
        models.build_failure_examples(read("load_ledger"), read("trades")), "examples"
    )
    model = models.FailureModel.fit(examples.filter(~F.col("held_out")))
    return examples.filter("held_out").select(
        *WINDOW_KEY, "source_rows", "ever_failed", model.risk().alias("risk")
    )


def daily_rows_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast and actual daily row counts per dataset for the migration's last two weeks."""
    trades = Migration(spark, data_dir).read("trades")
    training_range = TimeRange(MIGRATION_RANGE.start, FORECAST_FROM)
    forecast_range = TimeRange(
        FORECAST_FROM, FORECAST_FROM + timedelta(days=FORECAST_DAYS)
    )
    actual = daily_counts(trades, forecast_range).withColumnRenamed(
        "row_count", "actual_rows"
    )
    forecast = models.forecast_daily_rows(trades, training_range, FORECAST_DAYS)
    comparison = zero_if_null(
        forecast.join(actual, ["dataset", "trade_date"], "left"), "actual_rows"
    )
    return comparison.select("dataset", "trade_date", "actual_rows", "predicted_rows")


def error_cause_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster failure messages by cause and report each cluster's recovery rate after retries."""
    read = Migration(spark, data_dir).read
    messages = error_causes.failure_messages(read("load_ledger"), read("ledger_calls"))
    return error_causes.cluster_errors(messages)
