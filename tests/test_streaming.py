"""Tests that streams match batch results regardless of arrival order, restarts and replays."""

from __future__ import annotations

import random
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tests.builders import (
    collect_row_counts,
    collect_column,
    entries,
    collect_rows,
    make_trade,
    trades,
    window,
)
from tests.comparison import assert_matches_sql
from tests.event_log import record_event_log
from windlass import ParquetTable
from windlass.operators.normalize import normalize_schema
from windlass.plans import streams_sql
from windlass.plans.migration import TABLE_SCHEMAS, Migration
from windlass.schemas import ARRIVAL_TIME_COL, LAKE_TRADES, EVENT_TIME_COL, TRADE_KEY
from windlass.sinks.tables import DELIVERY_ID_COL
from windlass.streaming import delivery, ingest
from windlass.streaming.monitors import (
    DailyReconciliationMonitor,
    JobProgressMonitor,
    WindowCountMonitor,
)


@pytest.fixture
def tables(spark, awkward_dir) -> Migration:
    return Migration(spark, awkward_dir)


@pytest.fixture
def feed(spark, tables, tmp_path, monkeypatch) -> Callable:
    """Stream randomly ordered rows in two runs, deleting the checkpoint commits between them.

    Spark then replays the first micro-batch, as it would after a crash between write and commit.
    """
    monkeypatch.setattr(delivery, "COMPACT_AT", 3)

    def run_with_replay(
        start_query: Callable[..., StreamingQuery], *table_names: str
    ) -> None:
        for part in range(2):
            for name in table_names:
                rows = pq.read_table(tables.path(name))
                indices = random.Random(name).sample(
                    range(rows.num_rows), rows.num_rows
                )
                Path(tmp_path, name).mkdir(exist_ok=True)
                pq.write_table(
                    rows.take(indices[part::2]), tmp_path / name / f"{part}.parquet"
                )
            streams = [
                delivery.read_parquet_stream(
                    spark, str(tmp_path / name), TABLE_SCHEMAS[name]
                )
                for name in table_names
            ]
            start_query(*streams).awaitTermination()
            if part == 0:
                commits = list(tmp_path.glob("**/checkpoint/commits/*"))
                assert commits
                for commit in commits:
                    commit.unlink()

    return run_with_replay


def test_ingest_appends_exactly_once_to_backfilled_table(
    spark, feed, tables, table, tmp_path
):
    backfilled_df = trades(spark, make_trade(999, "01-08"), schema=LAKE_TRADES)
    table.append(backfilled_df)
    quarantine = ParquetTable(
        spark, str(tmp_path / "quarantine"), ARRIVAL_TIME_COL, "month"
    )
    checkpoint = str(tmp_path / "checkpoint")
    feed(lambda df: ingest.ingest_trades(df, table, quarantine, checkpoint), "trades")

    source_df = tables.read("trades")
    has_event_time = F.col(EVENT_TIME_COL).isNotNull()
    expected_df = normalize_schema(
        source_df.filter(has_event_time), lenient=True
    ).union(backfilled_df)
    assert collect_row_counts(table.read().drop(DELIVERY_ID_COL)) == collect_row_counts(
        expected_df
    )
    assert collect_row_counts(
        quarantine.read().drop(DELIVERY_ID_COL)
    ) == collect_row_counts(source_df.filter(~has_event_time))
    delivery_ids = set(collect_column(table.read(), DELIVERY_ID_COL)) - {None}
    assert len(delivery_ids) == 2 and not any(
        delivery_id.startswith("None") for delivery_id in delivery_ids
    )


def test_upsert_keeps_latest_version_regardless_of_delivery_order(
    spark, feed, tables, tmp_path
):
    target = ingest.current_trades(spark, str(tmp_path / "current"))
    feed(
        lambda df: ingest.upsert_trades(df, target, str(tmp_path / "checkpoint")),
        "trades",
    )
    result_df = target.read().select(
        *TRADE_KEY, EVENT_TIME_COL, ARRIVAL_TIME_COL, "price", "volume"
    )
    assert_matches_sql(result_df, streams_sql.STREAM_UPSERT_TRADES_SQL, tables.data_dir)
    assert len(target.commits()) == 1


def test_late_rows_are_captured_once(feed, tables, table, tmp_path):
    ledger_df = tables.read("load_ledger")
    checkpoint = str(tmp_path / "checkpoint")
    feed(
        lambda df: ingest.capture_late_rows(df, ledger_df, table, checkpoint), "trades"
    )
    result_df = table.read().select(
        *TRADE_KEY, EVENT_TIME_COL, ARRIVAL_TIME_COL, "done_windows", "last_read_at"
    )
    assert not result_df.isEmpty()
    assert_matches_sql(
        result_df, streams_sql.STREAM_LATE_ROW_CAPTURE_SQL, tables.data_dir
    )


def test_window_counts_survive_a_restart(spark, feed, tables, tmp_path):
    monitor = WindowCountMonitor(spark, str(tmp_path / "counts"))
    feed(monitor.follow, "trades")
    assert_matches_sql(
        monitor.read(), streams_sql.STREAM_WINDOW_COUNTS_SQL, tables.data_dir
    )


def test_reconciliation_omits_days_that_eventually_match(spark, feed, tables, tmp_path):
    monitor = DailyReconciliationMonitor(spark, str(tmp_path / "balances"))
    feed(monitor.follow, "trades", "lake_trades")
    assert_matches_sql(
        monitor.unbalanced(), streams_sql.STREAM_RECONCILE_SQL, tables.data_dir
    )


def test_job_progress_is_independent_of_arrival_order(spark, feed, tables, tmp_path):
    monitor = JobProgressMonitor(spark, str(tmp_path / "progress"))
    feed(
        lambda calls_df: monitor.follow(calls_df, tables.read("load_ledger")),
        "ledger_calls",
    )
    assert_matches_sql(
        monitor.read(), streams_sql.STREAM_JOB_PROGRESS_SQL, tables.data_dir
    )


def test_single_job_batch_does_not_rescan_full_call_history(spark, tmp_path):
    history_size = 400_000
    calls_dir = str(tmp_path / "calls")
    monitor = JobProgressMonitor(spark, str(tmp_path / "progress"))
    ledger_df = entries(spark, window("01-01", "01-08", "7", status="PENDING"))

    def ingest_calls(start_id: int, end_id: int, call_type: str) -> None:
        fields = {**window("01-01", "01-08"), "call_type": call_type}
        calls_df = (
            spark.range(start_id, end_id)
            .toDF("call_id")
            .withColumns(
                {name: F.lit(str(value)) for name, value in fields.items()}
                | {"job_id": (F.col("call_id") % 2000).cast("string")}
            )
        )
        bounds = {
            name: F.col(name).cast("timestamp_ntz")
            for name in ("range_start", "range_end")
        }
        calls_df.withColumns(bounds).write.mode("append").parquet(calls_dir)
        stream_df = delivery.read_parquet_stream(
            spark, calls_dir, TABLE_SCHEMAS["ledger_calls"]
        )
        monitor.follow(stream_df, ledger_df).awaitTermination()

    ingest_calls(0, history_size, "claim")
    with record_event_log(spark, tmp_path) as log:
        ingest_calls(history_size + 7, history_size + 8, "done")
    assert log.rows_scanned() < history_size / 2
    assert collect_rows(monitor.read().filter("job_id IN ('7', '8')")) == [
        ("7", "spot", 1, 0, 0, 0, 1, 199),
        ("8", "spot", 0, 1, 0, 0, 1, 199),
    ]


def test_all_jobs_batch_does_not_rescan_calls_for_past_windows(spark, tmp_path):
    num_jobs = 50
    num_days = 40
    history_size = 1_000_000
    calls_dir = str(tmp_path / "calls")
    monitor = JobProgressMonitor(spark, str(tmp_path / "progress"))

    def ingest_calls(start_id: int, end_id: int, call_type: str) -> None:
        start_expr = f"date_add(DATE '2025-01-01', int(id DIV {num_jobs} % {num_days}))"
        spark.range(start_id, end_id).selectExpr(
            "id AS call_id",
            f"string(id % {num_jobs}) AS job_id",
            "'spot' AS dataset",
            f"CAST({start_expr} AS timestamp_ntz) AS range_start",
            f"CAST({start_expr} + 1 AS timestamp_ntz) AS range_end",
            f"'{call_type}' AS call_type",
        ).write.mode("append").parquet(calls_dir)
        stream_df = delivery.read_parquet_stream(
            spark, calls_dir, TABLE_SCHEMAS["ledger_calls"]
        )
        monitor.follow(stream_df, entries(spark)).awaitTermination()

    ingest_calls(0, history_size, "claim")
    with record_event_log(spark, tmp_path) as log:
        ingest_calls(history_size, history_size + num_jobs, "done")
    assert log.rows_scanned() < history_size / 4
    expected_row = (
        "spot",
        1,
        num_days - 1,
        0,
        0,
        num_days,
        history_size // num_jobs - num_days,
    )
    assert collect_rows(monitor.read().drop("job_id")) == [expected_row] * num_jobs
