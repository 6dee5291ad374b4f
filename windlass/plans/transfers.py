"""Plans that run the individual steps of a load: scanning, casting and writing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlass.jobs import imports
from windlass.jobs.workers import run_in_threads
from windlass.operators import cutover, normalize
from windlass.operators.pieces import rows_in_windows
from windlass.operators.specs import APPEND, OVERWRITE_PARTITIONS
from windlass.operators.transitions import is_waiting
from windlass.operators.windows import DEFAULT_CHUNK_DAYS
from windlass.plans.migration import Migration
from windlass.schemas import (
    ARRIVAL_TIME_COL,
    LAKE_TRADES,
    STAGED_TRADES,
    EVENT_TIME_COL,
    WINDOW_KEY,
)
from windlass.sinks.quarantine import Quarantine
from windlass.sinks.tables import ParquetTable
from windlass.sources.base import WINDOW_COL, Batch
from windlass.sources.csv_export import check_headers
from windlass.sources.files import FileSource
from windlass.timerange import TimeRange

SCANNED_WINDOW = TimeRange(datetime(2025, 2, 8), datetime(2025, 2, 10, 6))
INDEXED_WINDOW = TimeRange(datetime(2025, 1, 1), datetime(2025, 1, 8))
APPENDED_WINDOW = TimeRange(datetime(2025, 3, 15), datetime(2025, 3, 22))
OVERWRITTEN_WINDOW = TimeRange(datetime(2025, 3, 8), datetime(2025, 3, 15))
PARTIAL_RANGE = TimeRange(datetime(2025, 1, 29), datetime(2025, 2, 10, 6))


def file_window_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows of all pending or failed windows, tagged with the window key."""
    migration = Migration(spark, data_dir)
    waiting_windows_df = (
        migration.read("load_ledger").filter(is_waiting()).select(*WINDOW_KEY)
    )
    trades_df = rows_in_windows(migration.read("trades"), waiting_windows_df)
    return trades_df.select(*WINDOW_KEY, "trade_id", EVENT_TIME_COL, "price", "volume")


def table_window_scan(
    spark: SparkSession, data_dir: str, window: TimeRange = SCANNED_WINDOW
) -> DataFrame:
    """Load the destination into a catalog table and scan one window with partition pruning."""
    migration = Migration(spark, data_dir)
    table = migration.new_catalog_table(LAKE_TRADES)
    table.append(migration.read("lake_trades"))
    return table.scan(window)


def cast_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staged time columns to timestamps. Unparseable values become null."""
    staged_df = Migration(spark, data_dir).read("staged_trades")
    return normalize.cast_timestamps(staged_df, lenient=True).select(
        "row_id", EVENT_TIME_COL, ARRIVAL_TIME_COL
    )


def cast_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged prices and volumes to decimals. Invalid or overflowing values become null."""
    staged_df = Migration(spark, data_dir).read("staged_trades")
    return normalize.cast_decimals(staged_df, lenient=True).select(
        "row_id", "price", "volume"
    )


def normalize_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the schema contract to ``events``, whose columns are named differently or missing."""
    events_df = Migration(spark, data_dir).read("events")
    column_mapping = normalize.TradeColumns(time="ts", price="value")
    return normalize.normalize_schema(events_df, column_mapping, lenient=True)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each CSV export is loadable, its missing columns and malformed line count."""
    return check_headers(Migration(spark, data_dir).read("csv_lines"))


def quarantine_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged rows that cast successfully and return the quarantined rows."""
    migration = Migration(spark, data_dir)
    staged_df = migration.read("staged_trades")
    table = migration.new_table()
    quarantine = Quarantine(spark, migration.scratch("quarantine"))
    quarantined_df = imports.load_with_quarantine(staged_df, table, quarantine)
    return quarantined_df.select(
        "row_id",
        "dataset",
        "bad_columns",
        EVENT_TIME_COL,
        ARRIVAL_TIME_COL,
        "price",
        "volume",
    )


def _write_and_read_back(
    migration: Migration,
    window: TimeRange,
    mode: str,
    grain: str = "day",
    times: int = 1,
) -> DataFrame:
    table = migration.lake_copy(grain)
    batch_df = migration.normalized_trades().filter(window.holds(EVENT_TIME_COL))
    for _ in range(times):
        table.write(batch_df, [window], mode)
    return table.read().select("trade_id", "dataset", EVENT_TIME_COL, "price", "volume")


def sink_append(
    spark: SparkSession, data_dir: str, window: TimeRange = APPENDED_WINDOW
) -> DataFrame:
    """Append a window twice to simulate a retry, and return the destination with its duplicates."""
    return _write_and_read_back(Migration(spark, data_dir), window, APPEND, times=2)


def sink_concurrent_appends(
    spark: SparkSession,
    data_dir: str,
    window: TimeRange = APPENDED_WINDOW,
    writers: int = 4,
) -> DataFrame:
    """Append datasets concurrently to the same day partitions and return the destination."""
    path = Migration(spark, data_dir).lake_copy().path

    def append_shard(session: SparkSession, writer_id: int) -> None:
        batch_df = (
            Migration(session, data_dir)
            .normalized_trades()
            .filter(window.holds(EVENT_TIME_COL))
        )
        ParquetTable(session, path).append(
            batch_df.filter(F.pmod(F.hash("dataset"), writers) == writer_id)
        )

    run_in_threads(spark, append_shard, writers)
    return (
        ParquetTable(spark, path)
        .read()
        .select("trade_id", "dataset", EVENT_TIME_COL, "price", "volume")
    )


def sink_overwrite_partitions(
    spark: SparkSession, data_dir: str, window: TimeRange = OVERWRITTEN_WINDOW
) -> DataFrame:
    """Overwrite the day partitions for which a window has rows and return the destination."""
    return _write_and_read_back(
        Migration(spark, data_dir), window, OVERWRITE_PARTITIONS
    )


def sink_overwrite_partial_range(
    spark: SparkSession, data_dir: str, window: TimeRange = PARTIAL_RANGE
) -> DataFrame:
    """Overwrite only the in-range rows of two month partitions and return the destination."""
    return _write_and_read_back(
        Migration(spark, data_dir), window, OVERWRITE_PARTITIONS, grain="month"
    )


def indexed_window_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan one window of a source with string timestamps, using a time index to skip files."""
    migration = Migration(spark, data_dir)
    source_path = migration.path("staged_trades")
    index_path = migration.scratch("index")
    source = FileSource(spark, source_path, STAGED_TRADES, time_index=index_path)
    return source.extract(Batch((INDEXED_WINDOW,), DEFAULT_CHUNK_DAYS)).drop(WINDOW_COL)


def read_during_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union completed windows from the destination with the remaining rows from the source."""
    migration = Migration(spark, data_dir)
    tables = map(migration.read, ("trades", "lake_trades", "load_ledger"))
    return cutover.read_during_migration(*tables)
