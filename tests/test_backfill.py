"""Tests for a single backfill job: loading, failure handling and resuming."""

from __future__ import annotations

import uuid
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.builders import (
    at,
    collect_row_counts,
    collect_column,
    list_data_files,
    entries,
    frame,
    instant,
    get_physical_plan,
    collect_rows,
    span,
    make_trade,
    trades,
    window,
)
from tests.event_log import record_event_log
from windlass import (
    Backfill,
    BackfillError,
    BulkLoad,
    CatalogTable,
    ColumnFill,
    FileSource,
    FrameSource,
    Ledger,
    ParquetTable,
    WindowsStillRunning,
)
from windlass.jobs.catch_up import filter_arrived_before, catch_up
from windlass.jobs.workers import run_worker, run_workers
from windlass.operators import ledger_audits
from windlass.operators.ledger_reports import with_compared_counts
from windlass.operators.normalize import TradeColumns, normalize_schema
from windlass.operators.scope import LabelOnlyDatasetError
from windlass.operators.tally import WindowRowCounter
from windlass.schemas import LAKE_TRADES, SOURCE_TRADES
from windlass.sinks.journal import Journal
from windlass.sources.base import WINDOW_COL, Batch
from windlass.sources.files import TableSource

# With ten-day chunks, January's windows start on the 1st, 11th, 21st and 31st.
ROWS = [
    make_trade(1, "01-01"),
    make_trade(2, "01-10 23:59:59.999999"),
    make_trade(3, "01-11"),
    make_trade(3, "01-11"),
    make_trade(4, "01-31 12:00"),
]
NEVER_LOADED = [make_trade(8, None), make_trade(9, "02-01")]
ALL_DONE = [("DONE", 2, 2), ("DONE", 2, 2), ("DONE", 0, 0), ("DONE", 1, 1)]


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing ``except Exception`` handlers."""


@pytest.fixture
def job(spark, table, ledger) -> Backfill:
    return Backfill(
        job_id="job",
        dataset="spot",
        span=span("01-01", "02-01"),
        source=FrameSource(trades(spark, *ROWS, *NEVER_LOADED)),
        target=table,
        ledger=ledger,
        chunk_days=10,
    )


def outcomes(job: Backfill) -> list[tuple]:
    rows = collect_rows(
        job.entries(), "range_start", "status", "src_row_count", "dst_row_count"
    )
    return [row[1:] for row in rows]


def loaded(job: Backfill) -> list[int]:
    return collect_column(job.target.read(), "trade_id")


def fill(job: Backfill, *rows: dict) -> None:
    job.target.append(trades(job.target.spark, *rows, schema=LAKE_TRADES))


def fail_second_write(monkeypatch, job: Backfill, error: BaseException) -> None:
    """Raise ``error`` after the target stores its second window via ``write`` or ``publish``."""
    writes = []

    def inject_failure(write_fn):
        def wrapper(*args):
            result = write_fn(*args)
            writes.append(args)
            if len(writes) == 2:
                raise error
            return result

        return wrapper

    for method in ("write", "publish"):
        monkeypatch.setattr(
            job.target, method, inject_failure(getattr(job.target, method))
        )


class FakeDestination:
    """In-memory sink that overcounts by one for windows starting at or after ``spoiled_from``."""

    def __init__(self, spoiled_from: str) -> None:
        self.windows = {}
        self.spoiled_from = at(spoiled_from)

    def write_window(self, df, window) -> None:
        self.windows[window] = collect_column(df, "trade_id")

    def count_window(self, window) -> int:
        return len(self.windows[window]) + (window.start >= self.spoiled_from)


@pytest.mark.parametrize("windows_per_batch", [1, 3, 32])
def test_batching_does_not_change_the_result(spark, job, windows_per_batch):
    replace(job, windows_per_batch=windows_per_batch).run()
    assert outcomes(job) == ALL_DONE
    assert collect_row_counts(job.target.read()) == collect_row_counts(
        normalize_schema(trades(spark, *ROWS))
    )
    assert len(set(collect_column(job.entries(), "fingerprint"))) == 4
    assert job.entries().filter("finished_at > started_at").count() == 4


@pytest.mark.parametrize(
    "kind", ["empty", "filled", "months", "catalog", "added column"]
)
def test_spark_job_count_scales_with_batches_not_windows(spark, job, tmp_path, kind):
    def count_spark_jobs(chunk_days: int) -> int:
        group = f"{tmp_path}/{chunk_days}"
        source_df = trades(spark, *ROWS)
        target = ParquetTable(
            spark, f"{group}/table", grain="month" if kind == "months" else "day"
        )
        if kind == "catalog":
            table_name = f"spark_catalog.default.t{uuid.uuid4().hex}"
            target = CatalogTable.create(spark, table_name, LAKE_TRADES)
        overrides = {
            "chunk_days": chunk_days,
            "target": target,
            "ledger": Ledger(spark, f"{group}/log"),
        }
        backfill = replace(job, **overrides)
        if kind != "empty":
            fill(backfill, *ROWS)
        if kind == "added column":
            overrides |= {
                "source": source_df.withColumn("fee", F.lit(1)),
                "columns": ["fee"],
            }
            backfill = ColumnFill(
                job_id="widen", dataset="all", span=job.span, **overrides
            )
        spark.sparkContext.setJobGroup(group, "")
        backfill.run()
        spark.sparkContext.setJobGroup("", "")
        assert loaded(backfill) == [1, 2, 3, 3, 4]
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert 0 < count_spark_jobs(1) == count_spark_jobs(16)


def test_strict_batch_scans_source_once_and_no_target_rows(spark, job, tmp_path):
    trades(spark, *ROWS).write.parquet(str(tmp_path / "files"))
    job = replace(job, source=FileSource(spark, str(tmp_path / "files")))
    fill(job, make_trade(70, "01-11"))
    with record_event_log(spark, tmp_path) as log:
        job.run()
    assert (
        log.rows_scanned() == len(ROWS) + 1
    )  # One extra row is used to generate the windows.
    assert outcomes(job) == ALL_DONE


def test_double_counted_metrics_trigger_recount(spark):
    day = at("01-01").date()
    flagged_df = frame(
        spark, "day date, odd boolean", [(day, True), (day, None), (day, False)]
    )
    counter = WindowRowCounter(flagged_df, "day", ["odd"], windows=1)
    assert len(counter.observing().collect()) == 3
    counter.counted = lambda: "counted again"
    assert counter.observed({day: 3}) == {day: {"rows": 3, "odd": 1}}
    assert counter.observed({day: 2}) == "counted again"


def test_batch_size_adapts_to_rows_loaded_from_large_source(spark, job, monkeypatch):
    source = FrameSource(
        trades(spark, *[make_trade(day, f"01-{day:02}") for day in range(1, 32)])
    )
    extract, sizes = source.extract, []
    monkeypatch.setattr(
        source, "extract", lambda b: sizes.append(len(b.windows)) or extract(b)
    )
    replace(job, source=source, chunk_days=1, rows_per_write=13).run()
    assert sizes == [1, 4, 13, 13] and loaded(job) == list(range(1, 32))


@pytest.mark.parametrize("grain", ["day", "month"])
@pytest.mark.parametrize("windows_per_batch", [1, 32])
def test_detects_rows_added_and_files_deleted_during_run(
    spark, job, windows_per_batch, grain
):
    table = ParquetTable(spark, job.target.path, grain=grain)
    job, publish = (
        replace(job, target=table, windows_per_batch=windows_per_batch),
        table.publish,
    )

    def publish_and_modify_target(staged, window, *args):
        files_before = list_data_files(table.path)
        publish(staged, window, *args)
        if window.start == at("01-01"):
            fill(
                job,
                make_trade(70, "01-11"),
                make_trade(71, "01-11"),
                make_trade(72, "01-31"),
            )
        if window.start == at("01-31"):
            (list_data_files(table.path) - files_before).pop().unlink()

    table.publish = publish_and_modify_target
    with pytest.raises(BackfillError, match="src 1 dst 0"):
        job.run()
    assert outcomes(job) == [*ALL_DONE[:3], ("FAILED", None, None)] and loaded(job) == [
        1,
        2,
        3,
        3,
    ]
    counts_df = with_compared_counts(job.entries())
    assert collect_rows(counts_df, "src_rows", "dst_rows") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (2, 2),
    ]


@pytest.mark.parametrize("windows_per_batch", [1, 32])
def test_external_write_to_empty_window_fails_validation(spark, job, windows_per_batch):
    publish = job.target.publish

    def publish_and_modify_target(staged, window, *args):
        publish(staged, window, *args)
        if window.start == at("01-01"):
            external_df = trades(spark, make_trade(70, "01-25"), schema=LAKE_TRADES)
            external_df.write.parquet(f"{job.target.path}/utc_day=2025-01-25")

    job.target.publish = publish_and_modify_target
    with pytest.raises(BackfillError, match="src 0 dst 1"):
        replace(job, windows_per_batch=windows_per_batch).run()
    assert loaded(job) == [1, 2, 3, 3, 70]


def test_rerun_is_noop(job, tmp_path, monkeypatch):
    job.run()
    files = set(tmp_path.rglob("*"))
    monkeypatch.setattr(job.source, "extract", None)
    job.run()
    assert set(tmp_path.rglob("*")) == files


def test_skips_done_and_running_windows_of_same_job_only(spark, job):
    job.ledger.seed(
        entries(
            spark,
            window("01-01", "01-11", status="DONE", fingerprint="other settings"),
            window("01-31", "02-01", status="RUNNING"),
            window("01-11", "01-21", job_id="another", status="DONE"),
        )
    )
    with pytest.raises(WindowsStillRunning, match="2025-01-31"):
        job.run()
    assert [row[0] for row in outcomes(job)] == ["DONE", "DONE", "DONE", "RUNNING"]
    assert loaded(job) == [3, 3]


@pytest.mark.parametrize("windows_per_batch", [1, 32])
def test_count_mismatch_keeps_written_rows_and_skips_later_windows(
    job, windows_per_batch
):
    fill(job, make_trade(70, "01-12"), make_trade(71, "01-31"))
    with pytest.raises(BackfillError) as exc_info:
        replace(job, windows_per_batch=windows_per_batch).run()
    message = f"Rowcount mismatch window={span('01-11', '01-21').key} src 2 dst 3"
    assert str(exc_info.value) == message
    assert outcomes(job) == [("DONE", 2, 2), ("FAILED", None, None)]
    assert collect_column(job.entries(), "last_error") == [None, message]
    assert loaded(job) == [1, 2, 3, 3, 70, 71]


def test_records_both_counts_when_validation_is_disabled(job):
    fill(job, make_trade(70, "01-12"), make_trade(71, "01-31"))
    replace(job, validate_counts=False).run()
    assert outcomes(job) == [
        ("DONE", 2, 2),
        ("DONE", 2, 3),
        ("DONE", 0, 0),
        ("DONE", 1, 1),
    ]


@pytest.mark.parametrize("windows_per_batch", [1, 32])
def test_unexpected_count_mismatch_stops_run_at_failed_window(
    job, monkeypatch, windows_per_batch
):
    staging = job.target.staging
    monkeypatch.setattr(
        job.target, "staging", lambda df, *args: staging(df.distinct(), *args)
    )
    with pytest.raises(BackfillError, match="src 2 dst 1"):
        replace(job, windows_per_batch=windows_per_batch).run()
    assert [row[0] for row in outcomes(job)] == ["DONE", "FAILED"]
    assert loaded(job) == [1, 2, 3] and job.ledger.history().count() == 4


def test_custom_destination_is_written_and_validated_per_window(job):
    sink = FakeDestination(spoiled_from="01-01")
    with pytest.raises(BackfillError, match="src 2 dst 3"):
        replace(job, target=sink).run()
    assert outcomes(job) == [("FAILED", None, None)] and list(
        sink.windows.values()
    ) == [[1, 2]]
    sink.spoiled_from = at("02-01")
    replace(job, target=sink).run()
    assert outcomes(job) == ALL_DONE and list(sink.windows.values()) == [
        [1, 2],
        [3, 3],
        [],
        [4],
    ]


def test_label_only_dataset_is_not_treated_as_empty(spark, job, monkeypatch):
    job = replace(job, dataset="everything")
    source_df = trades(spark, *ROWS)
    fail_second_write(monkeypatch, job, OSError("disk full"))
    with pytest.raises(OSError):
        job.run()
    with pytest.raises(LabelOnlyDatasetError, match="Run that backfill again"):
        BulkLoad(source=source_df, target=job.target, ledger=job.ledger).retry_waiting()
    for audit in (ledger_audits.late_rows_after_done, ledger_audits.recount_windows):
        with pytest.raises(LabelOnlyDatasetError):
            audit(job.entries(), source_df)
    with pytest.raises(LabelOnlyDatasetError):
        ledger_audits.unledgered_rows(source_df, job.ledger.read())
    assert job.ledger.read_by_dataset().isEmpty()
    job.run()
    assert outcomes(job) == ALL_DONE


def test_parses_custom_time_formats_and_rejects_unparseable_timestamps(spark, job):
    raw_times = [
        "2025-01-05 10:00:00+00",
        "05/01/2025 10:00",
        "1736071200000",
        "2025-01-05T10:00",
    ]
    source_df = frame(
        spark, "trade_id long, trade_timestamp string", enumerate([*raw_times, None])
    )
    with pytest.raises(
        BackfillError, match="Unreadable times in trade_timestamp: 4 rows"
    ):
        replace(job, source=FrameSource(source_df)).run()
    assert outcomes(job) == []
    formats = ("iso8601", "dd/MM/yyyy HH:mm", "epoch_millis")
    replace(job, source=FrameSource(source_df, time_formats=formats)).run()
    assert collect_rows(job.target.read()) == [(n, at("01-05 10:00")) for n in range(4)]


def test_invalid_value_fails_job_before_its_window_is_written(spark, job):
    job = replace(
        job,
        source=FrameSource(trades(spark, *ROWS, make_trade(5, "01-12", price="1e10"))),
    )
    with pytest.raises(BackfillError, match="Unfit values"):
        job.run()
    assert outcomes(job) == [("DONE", 2, 2), ("FAILED", None, None)]
    assert loaded(job) == [1, 2]
    replace(job, lenient=True).run()
    assert collect_rows(job.target.read().filter("price IS NULL"), "trade_id") == [(5,)]


def test_append_rejects_non_empty_window(job):
    fill(job, make_trade(70, "01-12"))
    with pytest.raises(BackfillError, match="Append refused"):
        replace(job, write_mode="append").run()
    assert loaded(job) == [1, 2, 70]


def test_out_of_range_rows_fail_window_before_write(spark, job):
    late_trade = make_trade(5, "01-02", arrived="01-12")
    source_by_arrival = FrameSource(trades(spark, *ROWS, late_trade), "dispatcher_time")
    with pytest.raises(BackfillError, match="Rows outside"):
        replace(job, source=source_by_arrival).run()
    assert loaded(job) == [1, 2]


@pytest.mark.parametrize("windows_per_batch", [1, 32])
def test_failed_write_is_recorded_and_retried_on_rerun(
    job, monkeypatch, windows_per_batch
):
    job = replace(job, windows_per_batch=windows_per_batch)
    fail_second_write(monkeypatch, job, OSError("disk full"))
    with pytest.raises(OSError, match="disk full"):
        job.run()
    assert outcomes(job) == [("DONE", 2, 2), ("FAILED", None, None)]
    assert loaded(job) == [1, 2, 3, 3]
    job.run()
    assert outcomes(job) == ALL_DONE
    assert collect_column(job.entries(), "last_error") == [
        None,
        None,
        None,
        "disk full",
    ]
    assert loaded(job) == [1, 2, 3, 3, 4]


def test_large_batch_records_progress_after_each_step(job, monkeypatch):
    job = replace(job, rows_per_write=2)
    fail_second_write(monkeypatch, job, OSError("disk full"))
    with pytest.raises(OSError, match="disk full"):
        job.run()
    assert outcomes(job) == [("DONE", 2, 2), ("FAILED", None, None)]
    job.run()
    assert outcomes(job) == ALL_DONE
    assert loaded(job) == [1, 2, 3, 3, 4]


@pytest.mark.parametrize("grain", ["day", "month"])
def test_step_size_does_not_change_the_result(spark, job, grain):
    job = replace(
        job, target=ParquetTable(spark, job.target.path, grain=grain), rows_per_write=1
    )
    job.run()
    assert outcomes(job) == ALL_DONE
    assert loaded(job) == [1, 2, 3, 3, 4]


def test_read_error_fails_only_affected_window(spark, job):
    job.ledger.seed(entries(spark, window("01-31", "02-01", status="PENDING")))

    def failing_transform(df):
        return df.filter(
            F.assert_true(F.col("trade_id") != 3, "cannot digest").isNull()
        )

    with pytest.raises(Exception, match="cannot digest"):
        replace(job, transform=failing_transform).run()
    assert outcomes(job) == [
        ("DONE", 2, 2),
        ("FAILED", None, None),
        ("PENDING", None, None),
    ]
    assert "cannot digest" in collect_column(job.entries(), "last_error")[-1]
    assert loaded(job) == [1, 2]


def test_invalid_value_fails_window_even_if_transform_drops_row(spark, job):
    source = FrameSource(trades(spark, *ROWS, make_trade(5, "01-12", price="1e10")))
    with pytest.raises(BackfillError, match="Unfit values"):
        replace(
            job, source=source, transform=lambda df: df.dropna(subset="price")
        ).run()
    assert outcomes(job) == [("DONE", 2, 2), ("FAILED", None, None)]


@pytest.mark.parametrize("windows_per_batch", [1, 32])
def test_crash_recovery_requires_reclaim_running(job, monkeypatch, windows_per_batch):
    job = replace(job, windows_per_batch=windows_per_batch)
    fail_second_write(monkeypatch, job, SimulatedCrash())
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Journal, "fold", lambda journal: None)
        job.run()
    job = replace(job, ledger=Ledger(job.ledger.spark, job.ledger.path))
    assert outcomes(job) == [("DONE", 2, 2), ("RUNNING", None, None)]
    assert loaded(job) == [1, 2, 3, 3]
    with pytest.raises(WindowsStillRunning):
        job.run()
    assert [row[0] for row in outcomes(job)] == ["DONE", "RUNNING", "DONE", "DONE"]
    replace(job, reclaim_running=True).run()
    assert outcomes(job) == ALL_DONE
    assert loaded(job) == [1, 2, 3, 3, 4]


@pytest.mark.parametrize("windows_per_batch", [1, 32])
def test_month_partitions_preserve_rows_from_other_windows(
    spark, job, windows_per_batch
):
    table = ParquetTable(spark, job.target.path, grain="month")
    job = replace(
        job, target=table, windows_per_batch=windows_per_batch, validate_counts=False
    )
    fill(job, make_trade(70, "01-12"), make_trade(71, "01-25"))
    job.run()
    assert loaded(job) == [1, 2, 3, 3, 4, 71]


@pytest.mark.parametrize("repeatable", [True, False])
def test_transform_is_applied_per_window(job, monkeypatch, repeatable):
    monkeypatch.setattr(job.source, "repeatable", repeatable)
    replace(job, transform=lambda df: df.orderBy("trade_id").limit(1)).run()
    assert outcomes(job) == [
        ("DONE", 1, 1),
        ("DONE", 1, 1),
        ("DONE", 0, 0),
        ("DONE", 1, 1),
    ]
    assert loaded(job) == [1, 3, 4]


def test_rejects_transform_that_moves_rows_outside_batch(job):
    def add_one_day(df):
        return df.withColumn(
            "trade_timestamp", F.expr("trade_timestamp + INTERVAL 1 DAY")
        )

    with pytest.raises(BackfillError, match="Rows outside"):
        replace(job, transform=add_one_day, transform_whole_batch=True).run()
    assert not list_data_files(job.target.path)


@pytest.mark.parametrize("write_mode", ["overwrite_partitions", "append"])
def test_task_retries_do_not_lose_or_duplicate_rows(spark, job, write_mode):
    @F.udf("long")
    def fail_first_attempt(trade_id):
        if trade_id % 500 == 499 and TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")
        return trade_id

    event_time = F.timestamp_seconds(
        F.lit(instant("01-01").timestamp()) + F.col("id") * 600
    )
    source_df = spark.range(2000, numPartitions=4).select(
        fail_first_attempt("id").alias("trade_id"), event_time.alias("trade_timestamp")
    )
    replace(job, source=FrameSource(source_df), write_mode=write_mode).run()
    assert outcomes(job) == [
        ("DONE", 1440, 1440),
        ("DONE", 560, 560),
        *[("DONE", 0, 0)] * 2,
    ]
    assert loaded(job) == list(range(2000))


def test_nondeterministic_source_is_read_once_and_snapshot_is_removed(
    spark, job, monkeypatch
):
    @F.udf("boolean")
    def random_bool() -> bool:
        import random

        return random.random() < 0.5

    trades_df = trades(
        spark, *[make_trade(trade_id, "01-05") for trade_id in range(200)]
    )
    source = FrameSource(trades_df.filter(random_bool.asNondeterministic()()))
    monkeypatch.setattr(source, "repeatable", False)
    replace(job, source=source).run()
    assert [row[0] for row in outcomes(job)] == ["DONE"] * 4
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("extracted-*"))


@pytest.mark.parametrize(
    "wrong",
    [
        {"job_id": ""},
        {"chunk_days": 0},
        {"write_mode": "merge"},
        {"windows_per_batch": 0},
        {"rows_per_write": 0},
        {"columns": TradeColumns(time="dispatcher_time")},
        {"columns": TradeColumns(time="absent"), "transform": lambda df: df},
    ],
)
def test_arguments_are_validated_before_any_write(job, tmp_path, wrong):
    with pytest.raises(ValueError):
        replace(job, **wrong)
    assert not list(tmp_path.iterdir())


def test_batch_uses_single_scan_with_predicate_pushdown(spark, tmp_path):
    trades(spark, *ROWS).write.parquet(str(tmp_path / "files"))
    batch = Batch((span("01-01", "01-11"), span("01-11", "01-21")), 10)
    df = FileSource(spark, str(tmp_path / "files"), SOURCE_TRADES).extract(batch)
    assert [
        (day.day, trade_id)
        for day, trade_id in collect_rows(df, WINDOW_COL, "trade_id")
    ] == [
        (1, 1),
        (1, 2),
        (11, 3),
        (11, 3),
    ]
    assert get_physical_plan(df).count("PushedFilters") == 1
    assert "LessThan(trade_timestamp" in get_physical_plan(df)


def test_supports_csv_and_table_sources(spark, job, tmp_path):
    Path(tmp_path, "in.csv").write_text(
        "id,trade_timestamp\n1,2025-01-11\n2,2025-02-01\n3,junk\n"
    )
    schema = "trade_id long, trade_timestamp string"
    csv = FileSource(
        spark, str(tmp_path / "in.csv"), schema, file_format="csv", header="true"
    )
    with pytest.raises(BackfillError, match="Unreadable times"):
        replace(job, source=csv).run()
    replace(job, source=csv, lenient=True).run()
    table_copy = ParquetTable(spark, str(tmp_path / "copy"), grain="month")
    replace(job, job_id="copy", source=TableSource(job.target), target=table_copy).run()
    assert collect_rows(table_copy.read()) == [(1, at("01-11"))]


def test_catch_up_reloads_only_changed_windows(spark, job):
    df = trades(spark, *ROWS, make_trade(5, "01-02", arrived="01-25"))

    def run_as_of(cutoff: str) -> set[Path]:
        catch_up(
            replace(job, source=FrameSource(filter_arrived_before(df, at(cutoff)))),
            at(cutoff),
        )
        return list_data_files(job.target.path)

    first_files = run_as_of("01-21")
    assert outcomes(job) == ALL_DONE[:2]
    second_files = run_as_of("02-01")
    assert outcomes(job) == [("DONE", 3, 3), *ALL_DONE[1:]]
    assert {path.parent.name for path in first_files & second_files} == {
        "utc_day=2025-01-11"
    }


def test_workers_load_each_window_exactly_once(spark, job):
    def build_job(session) -> Backfill:
        return replace(
            job,
            source=FrameSource(trades(session, *ROWS)),
            target=ParquetTable(session, job.target.path),
            ledger=Ledger(session, job.ledger.path),
            chunk_days=4,
            windows_per_batch=2,
        )

    run_workers(spark, build_job, 3)
    history_df = (
        job.ledger.history()
        .groupBy("range_start")
        .agg(
            F.array_join(F.sort_array(F.collect_list("status")), " ").alias("states"),
            F.count_distinct("worker").alias("workers"),
        )
    )
    assert collect_rows(history_df, "states", "workers") == [("DONE RUNNING", 1)] * 8
    assert loaded(job) == [1, 2, 3, 3, 4]


@pytest.mark.parametrize("wrong", [{"write_mode": "append"}, {"reclaim_running": True}])
def test_workers_reject_settings_unsafe_for_concurrency(job, wrong):
    with pytest.raises(ValueError, match="Concurrent workers"):
        run_worker(replace(job, **wrong), 0, 2)
