"""Tests for bulk loading windows from multiple jobs."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    collect_row_counts,
    collect_column,
    entries,
    frame,
    get_physical_plan,
    collect_rows,
    make_trade,
    trades,
    window,
)
from tests.event_log import record_event_log
from windlass import BackfillError, BulkLoad, ParquetTable
from windlass.jobs.bulk import run_job_specs
from windlass.operators.pieces import disjoint_pieces
from windlass.schemas import JOB_SPECS, LAKE_TRADES, WINDOW_KEY
from windlass.sources.files import scan_ranges

SOURCE = [
    make_trade(1, "01-02"),
    make_trade(2, "01-05 08:00"),
    make_trade(3, "01-02", "perp"),
    make_trade(4, "01-20"),
]


@pytest.fixture
def load(spark, table, ledger) -> BulkLoad:
    return BulkLoad(source=trades(spark, *SOURCE), target=table, ledger=ledger)


def make_planned_windows(spark, *rows):
    return entries(spark, *rows).select(*WINDOW_KEY, "fingerprint")


def fill(load: BulkLoad, *rows: dict) -> None:
    load.target.append(trades(load.target.spark, *rows, schema=LAKE_TRADES))


def test_failed_step_preserves_completed_steps(spark, load, monkeypatch):
    load = replace(load, rows_per_step=1)
    windows_df = make_planned_windows(
        spark, window("01-01", "01-08"), window("01-20", "01-22")
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(load.target, "rewrite", None)
        load.run(windows_df)
    statuses = collect_rows(load.ledger.read(), "range_start", "status")
    assert [status for _, status in statuses] == ["DONE", "FAILED"]
    assert collect_rows(load.retry_waiting(), "status", "dst_row_count") == [
        ("DONE", 1)
    ]
    assert collect_column(load.target.read(), "trade_id") == [1, 2, 4]


@pytest.mark.parametrize("rows_per_step", [1, BulkLoad.rows_per_step])
def test_step_size_does_not_affect_rows_retained_in_month_partition(
    spark, load, rows_per_step
):
    monthly_table = ParquetTable(spark, load.target.path, grain="month")
    load = replace(load, target=monthly_table, rows_per_step=rows_per_step)
    fill(load, make_trade(70, "01-02"), make_trade(71, "01-21", "perp"))
    weeks = [window("01-01", "01-08"), window("01-20", "01-22")]
    windows_df = make_planned_windows(
        spark, *weeks, *[week | {"dataset": "perp"} for week in weeks]
    )
    failed_df = load.run(windows_df).filter("status = 'FAILED'")
    assert collect_rows(failed_df, "dataset", "src_rows", "dst_rows") == [
        ("perp", 0, 1)
    ]
    assert collect_column(monthly_table.read(), "trade_id") == [1, 2, 3, 4, 71]


def test_non_contiguous_windows_scan_only_their_date_ranges(spark, load, monkeypatch):
    scanned_ranges = []

    def record_scan(source, time_col, *ranges):
        scanned_ranges.extend(
            (time_range.start.day, time_range.end.day) for time_range in ranges
        )
        return scan_ranges(source, time_col, *ranges)

    monkeypatch.setattr("windlass.jobs.bulk.scan_ranges", record_scan)
    load.run(
        make_planned_windows(
            spark, window("01-02 06:00", "01-03"), window("01-20", "01-21 01:00")
        )
    )
    assert scanned_ranges == [(2, 3), (20, 22)] and collect_column(
        load.target.read(), "trade_id"
    ) == [4]


def test_strict_load_rejects_unparseable_timestamps(spark, load):
    source_df = frame(
        spark, "dataset string, trade_timestamp string", [("spot", "yesterday")]
    )
    with pytest.raises(BackfillError, match="Unreadable times"):
        replace(load, source=source_df).run(
            make_planned_windows(spark, window("01-01", "01-08"))
        )


@pytest.mark.parametrize("large", [False, True], ids=["broadcast", "shuffled"])
def test_retry_overwrites_only_reloaded_ranges(spark, request, load, large):
    if large:
        request.getfixturevalue("no_broadcasts")
    stale_trade = make_trade(70, "01-05 01:00")
    out_of_range_trade = make_trade(71, "01-05 13:00")
    retained_trade = make_trade(72, "01-03")
    fill(
        load,
        stale_trade,
        out_of_range_trade,
        retained_trade,
        make_trade(73, "01-02", "perp"),
        make_trade(74, None),
    )
    done_window = window("01-15", "01-22", status="DONE", src_row_count=9)
    load.ledger.seed(
        entries(
            spark,
            window("01-01", "01-05 12:00", "wide", status="PENDING"),
            window(
                "01-05", "01-05 09:00", "narrow", status="FAILED", fingerprint="kept"
            ),
            done_window,
        )
    )
    load.retry_waiting()
    assert collect_column(load.target.read(), "trade_id") == [1, 2, 71, 72, 73, 74]
    assert collect_rows(
        load.ledger.read(), "job_id", "status", "dst_row_count", "fingerprint"
    ) == [
        ("job", "DONE", None, None),
        ("narrow", "DONE", 1, "kept"),
        ("wide", "FAILED", None, None),
    ]
    assert collect_column(load.ledger.read(), "last_error")[-1].endswith("src 2 dst 3")
    assert collect_row_counts(
        load.ledger.read(F.col("job_id") == "job")
    ) == collect_row_counts(entries(spark, done_window))


def test_supports_per_window_write_mode(spark, load):
    load = replace(load, target=ParquetTable(spark, load.target.path, grain="month"))
    fill(load, make_trade(70, "01-03"), make_trade(71, "01-03", "perp"))
    windows_df = make_planned_windows(
        spark, window("01-01", "01-08"), window("01-01", "01-08", dataset="perp")
    )
    with_modes_df = windows_df.withColumn(
        "write_mode", F.when(F.col("dataset") == "perp", "append")
    )
    assert collect_rows(load.run(with_modes_df), "dataset", "status") == [
        ("perp", "FAILED"),
        ("spot", "DONE"),
    ]
    assert collect_column(load.target.read(), "trade_id") == [1, 2, 71]
    with pytest.raises(ValueError, match="write_mode"):
        load.run(windows_df.withColumn("write_mode", F.lit("merge")))


def test_invalid_value_fails_only_affected_window(spark, load):
    load = replace(
        load, source=trades(spark, *SOURCE, make_trade(5, "01-03", volume="1e18"))
    )
    result_df = load.run(
        make_planned_windows(spark, window("01-01", "01-08"), window("01-15", "01-22"))
    )
    assert collect_rows(result_df, "status", "src_rows", "dst_rows") == [
        ("DONE", 1, 1),
        ("FAILED", 3, 0),
    ]


def test_write_error_marks_claimed_windows_failed(spark, load, monkeypatch):
    monkeypatch.setattr(load.target, "append", lambda df, approve: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        load.run(make_planned_windows(spark, window("01-01", "01-08")))
    assert collect_rows(load.ledger.read(), "status", "last_error") == [
        ("FAILED", "division by zero")
    ]


def test_job_specs_load_independently_and_rerun_is_idempotent(spark, load):
    spec = {
        "job_id": "job",
        "dataset": "spot",
        "window_mode": "monthly_chunks",
        "start_text": "2025-01-01T00:00:00Z",
        "end_text": "2025-01-08T00:00:00Z",
    }
    variants = [{}, {"write_mode": "append", "chunk_days": 3}, {"chunk_days": 0}]
    specs_df = frame(
        spark,
        JOB_SPECS,
        [spec | overrides | {"spec_id": n} for n, overrides in enumerate(variants)],
    )
    for _ in range(2):
        report_df = run_job_specs(specs_df, load.source, load.target, load.ledger)
        assert collect_rows(report_df, "outcome", "window_count", "dst_row_count") == [
            ("DONE", 1, 2),
            ("DONE", 3, 2),
            ("REJECTED", None, None),
        ]
    assert collect_rows(load.target.read(), "spec_id", "trade_id") == [
        (0, 1),
        (0, 2),
        (1, 1),
        (1, 2),
    ]


@pytest.mark.parametrize("extract_by", [None, "dispatcher_time"])
def test_reload_scans_source_twice_and_target_once(spark, load, tmp_path, extract_by):
    num_rows, path = 20_000, str(tmp_path / "source")
    trade_ids = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(num_rows)))
    trades(spark, make_trade(0, "01-02")).withColumn(
        "trade_id", trade_ids
    ).write.parquet(path)
    load = replace(load, source=spark.read.parquet(path), extract_by=extract_by)
    fill(load, make_trade(0, "01-02"))
    with record_event_log(spark, tmp_path) as log:
        result_df = load.run(make_planned_windows(spark, window("01-01", "01-08")))
    assert collect_rows(result_df, "status", "dst_rows") == [("DONE", num_rows)]
    assert log.rows_scanned() // num_rows == 3


def test_rows_extracted_by_arrival_time_overwrite_by_event_date(spark, load):
    late_trade = make_trade(1, "01-02 09:00", arrived="01-04 03:00")
    out_of_range_trade = make_trade(2, "01-02 05:00", "perp", arrived="01-02 07:00")
    load = replace(
        load,
        source=trades(spark, late_trade, out_of_range_trade, out_of_range_trade),
        extract_by="dispatcher_time",
    )
    fill(
        load,
        make_trade(70, "01-02 08:00"),
        make_trade(71, "01-02 01:00"),
        make_trade(72, "01-02 08:00", "perp"),
    )
    base_window = window("01-02 06:00", "01-04 12:00")
    result_df = load.run(
        make_planned_windows(spark, base_window, base_window | {"dataset": "perp"})
    )
    assert collect_rows(result_df, "status", "stray_rows") == [
        ("DONE", 0),
        ("FAILED", 2),
    ]
    assert collect_column(load.target.read(), "trade_id") == [1, 71, 72]


def test_duplicate_specs_load_once_with_limited_fingerprint_shuffles(
    spark, load, tmp_path
):
    spec = {"job_id": "job", "dataset": "spot", "window_mode": "monthly_chunks"}
    spec |= {
        "spec_id": 1,
        "start_text": "2025-01-01T00:00:00Z",
        "end_text": "2025-01-08T00:00:00Z",
    }
    specs_df = frame(
        spark, JOB_SPECS, [spec, spec, spec | {"spec_id": 2, "dataset": None}]
    )
    source_df = trades(
        spark, *SOURCE, SOURCE[0], make_trade(5, None), make_trade(6, "01-02", None)
    )
    with record_event_log(spark, tmp_path) as log:
        report_df = run_job_specs(specs_df, source_df, load.target, load.ledger)
        actual = collect_rows(report_df, "outcome", "window_count", "dst_row_count")
    assert actual == [("DONE", 2, 6), ("DONE", 2, 6), ("REJECTED", None, None)]
    assert collect_column(load.target.read(), "trade_id") == [1, 1, 2]
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", "".join(log.plans()))
    assert sum("fingerprint" in columns for columns in shuffle_inputs) <= 2
    assert "fingerprint" not in get_physical_plan(report_df)


def test_windows_with_setting_overrides_report_their_fingerprint(spark, load):
    week = window("01-01", "01-08", fingerprint="kept")
    result_df = load.run(
        make_planned_windows(spark, week, week).withColumn(
            "write_mode", F.lit("append")
        )
    )
    assert result_df.columns[:6] == [*WINDOW_KEY, "fingerprint", "write_mode"]
    assert collect_rows(result_df, "fingerprint", "status", "dst_rows") == [
        ("kept", "DONE", 2)
    ]


def test_midnight_starts_option_does_not_change_disjoint_pieces(spark):
    ranges = [
        ("01-01", "03-20"),
        ("01-05", "01-08"),
        ("03-10", "04-02 06:00"),
        ("05-02", "05-01"),
    ]
    rows = [
        window(*bounds, dataset=name)
        for bounds in ranges * 2
        for name in ("spot", None)
    ]
    windows_df = make_planned_windows(spark, *rows)
    intervals_df = disjoint_pieces(windows_df, midnight_starts=True)
    assert intervals_df.count() == 2 * 92 and collect_row_counts(
        intervals_df
    ) == collect_row_counts(disjoint_pieces(windows_df))


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("grain", ["day", "month"])
def test_large_load_shuffles_once_and_splits_skewed_day(spark, load, tmp_path, grain):
    num_rows = 20_000
    target = ParquetTable(spark, load.target.path, grain=grain)
    trade_ids = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(num_rows)))
    skewed_df = trades(spark, make_trade(0, "01-02")).withColumn("trade_id", trade_ids)
    edge_cases = [
        make_trade(-1, "01-05"),
        make_trade(-1, "01-05"),
        make_trade(-2, None),
        make_trade(-3, "01-02", None),
    ]
    source_df = skewed_df.union(trades(spark, *edge_cases, make_trade(-4, "01-07")))
    windows_df = make_planned_windows(
        spark, window("01-01", "01-07"), window("02-01", "02-03")
    )
    with record_event_log(spark, tmp_path) as log:
        result_df = replace(load, source=source_df, target=target).run(windows_df)
    assert collect_rows(result_df, "status", "dst_rows") == [
        ("DONE", 0),
        ("DONE", num_rows + 2),
    ]
    assert collect_column(target.read().filter("trade_id < 0"), "trade_id") == [-1, -1]
    assert log.rows_shuffled() // num_rows == 1
    assert log.most_rows_shuffled_to_a_task() < num_rows / 2


@pytest.mark.usefixtures("no_broadcasts")
def test_large_load_handles_empty_window_and_noop_rerun(spark, load):
    windows_df = make_planned_windows(spark, window("03-01", "03-08"))
    assert collect_rows(load.run(windows_df), "status", "dst_rows") == [("DONE", 0)]
    assert load.run(windows_df).isEmpty() and load.target.is_empty()
