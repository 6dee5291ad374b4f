"""Tests that repairs rewrite only the affected partitions and are idempotent."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    at,
    collect_row_counts,
    collect_column,
    list_data_files,
    entries,
    collect_rows,
    span,
    make_trade,
    trades,
    window,
)
from windlass import BulkLoad, ColumnFill, ParquetTable
from windlass.jobs import repair
from windlass.jobs.errors import RowLossError
from windlass.jobs.ledger_upkeep import bootstrap_ledger, reopen_changed_windows
from windlass.operators.reconcile import find_altered_columns, reconcile_values
from windlass.schemas import LAKE_TRADES
from windlass.sinks.moves import move_on_driver
from windlass.sinks.swaps import REPLACED_DIR


def lake(spark, *rows):
    return trades(spark, *rows, schema=LAKE_TRADES)


def get_partition_days(files) -> set[str]:
    return {path.parent.name.removeprefix("utc_day=2025-") for path in files}


def test_checksums_detect_swapped_and_moved_values(spark):
    def make_day(day: int, *versions: tuple) -> list[dict]:
        event_time = f"01-0{day}"
        return [
            make_trade(n, event_time, price=price, volume=volume)
            for n, price, volume in versions
        ]

    source = make_day(1, (1, "1", None)) + make_day(2, (1, "1", "1"), (2, "2", "2"))
    source += make_day(3, (1, "1", "1"), (1, "1", "1")) + make_day(
        4, (1, "1", "2"), (2, None, None)
    )
    target = make_day(1, (1, None, "1")) + make_day(2, (1, "2", "1"), (2, "1", "2"))
    target += make_day(3, (2, "1", "1"), (2, "1", "1")) + make_day(
        4, (2, None, None), (1, "1", "2")
    )
    results = collect_rows(reconcile_values(lake(spark, *source), lake(spark, *target)))
    assert [row[-1] for row in results] == ["values_differ"] * 3 + ["equal"]


def test_repair_replaces_mismatched_slices_and_clears_stale_partitions(spark, table):
    unchanged = make_trade(1, "01-01")
    other_dataset = make_trade(2, "01-02", "perp", note="only here")
    out_of_range = [make_trade(8, None), make_trade(9, "02-01")]
    table.append(
        lake(
            spark,
            unchanged,
            other_dataset,
            make_trade(3, "01-02"),
            make_trade(4, "01-03"),
            *out_of_range,
        )
    )
    corrected = [make_trade(3, "01-02", price="2"), make_trade(5, "01-04")]
    source_df = lake(spark, unchanged, other_dataset | {"note": None}, *corrected)
    files_before = list_data_files(table.path)

    report_df = repair.repair_destination(source_df, table, span("01-01", "01-05"))
    counts = [row[1:5] for row in collect_rows(report_df)]
    assert counts == [(0, 0, 0, 1), (1, 1, 1, 2), (1, 1, 0, 0), (1, 0, 1, 1)]
    assert collect_row_counts(table.read()) == collect_row_counts(
        lake(spark, unchanged, other_dataset, *corrected, *out_of_range)
    )
    assert get_partition_days(files_before - list_data_files(table.path)) == {
        "01-02",
        "01-03",
    }

    files_after = list_data_files(table.path)
    repair.repair_destination(source_df, table, span("01-01", "01-05"))
    assert list_data_files(table.path) == files_after


def test_removes_append_duplicates_and_preserves_source_duplicates(spark, table):
    source_dup = make_trade(1, "01-01")
    append_dup = make_trade(2, "01-02")
    null_time = make_trade(3, None)
    for _ in range(3):
        table.append(lake(spark, source_dup, append_dup, null_time))
    table.append(lake(spark, make_trade(4, "01-03")))
    source_df = lake(spark, source_dup, source_dup)
    files_before = list_data_files(table.path)

    assert collect_rows(repair.remove_append_duplicates(source_df, table)) == [
        ("spot", 10, 5, 5, 3)
    ]
    assert collect_column(table.read(), "trade_id") == [1, 1, 2, 3, 4]
    assert get_partition_days(files_before & list_data_files(table.path)) == {"01-03"}
    assert collect_rows(repair.remove_append_duplicates(source_df, table)) == [
        ("spot", 5, 0, 5, 0)
    ]


def test_upsert_removes_old_version_when_trade_changes_partition(spark, table):
    newer_in_target = make_trade(2, "01-02", arrived="01-09")
    table.append(lake(spark, make_trade(1, "01-01"), newer_in_target))
    updated = make_trade(1, "01-05", note="corrected")
    inserted = make_trade(3, None)
    source_df = lake(
        spark,
        make_trade(1, "01-01"),
        updated,
        make_trade(2, "01-02", price="5"),
        inserted,
    )

    merged_df = repair.upsert_latest_versions(source_df, table)
    assert collect_rows(merged_df, "trade_id", "outcome") == [
        (1, "updated"),
        (2, "kept"),
        (3, "inserted"),
    ]
    assert collect_row_counts(table.read()) == collect_row_counts(
        lake(spark, updated, newer_in_target, inserted)
    )
    files_after = list_data_files(table.path)
    assert set(
        collect_column(repair.upsert_latest_versions(source_df, table), "outcome")
    ) == {"kept"}
    assert list_data_files(table.path) == files_after


def test_reopens_only_changed_windows_and_is_idempotent(spark, ledger):
    fields = {
        "status": "DONE",
        "src_row_count": 1,
        "dst_row_count": 1,
        "last_error": "earlier",
    }
    unchanged = window("01-01", "01-08", **fields)
    changed = window("01-08", "01-15", **fields)
    ledger.seed(entries(spark, unchanged, changed))
    trades_df = lake(spark, make_trade(1, "01-02"))
    for reasons in (["source_changed"], []):
        assert (
            collect_column(
                reopen_changed_windows(ledger, trades_df, trades_df), "reason"
            )
            == reasons
        )
    assert collect_row_counts(ledger.read()) == collect_row_counts(
        entries(spark, unchanged, changed | {"status": "PENDING"})
    )


def test_detects_altered_passthrough_columns(spark):
    source = [
        make_trade(1, "01-01", flags=["a", None], note=""),
        make_trade(2, "01-02", route={"gateway": None, "hops": None}),
        make_trade(3, "01-03", symbol="A"),
        make_trade(3, "01-03", symbol="B"),
    ]
    target = [
        make_trade(1, "01-01", flags=[None, "a"]),
        make_trade(2, "01-02"),
        make_trade(3, "01-03"),
    ]
    report_df = find_altered_columns(
        lake(spark, *source), lake(spark, *target, *target)
    )
    assert collect_rows(
        report_df, "column_name", "compared", "altered", "first_altered_at"
    ) == [
        ("flags", 3, 1, at("01-01")),
        ("note", 3, 1, at("01-01")),
        ("price", 3, 0, None),
        ("route", 3, 1, at("01-02")),
        ("side", 3, 0, None),
        ("symbol", 2, 0, None),
        ("volume", 3, 0, None),
    ]


def inject_overwrite_failure(monkeypatch, table: ParquetTable) -> None:
    """Make an overwrite fail after moving the old files out but before publishing the new ones."""

    def failing_move(folder, moves):
        move_on_driver(
            folder, {src: dst for src, dst in moves.items() if REPLACED_DIR in dst}
        )
        raise OSError("power cut")

    monkeypatch.setattr(table.swaps, "move", failing_move)


def test_recovery_completes_interrupted_rewrite_without_row_loss(
    spark, table, monkeypatch
):
    table.append(
        lake(
            spark,
            make_trade(1, "01-01"),
            make_trade(1, "01-01"),
            make_trade(2, "01-01", "other"),
        )
    )
    inject_overwrite_failure(monkeypatch, table)
    with pytest.raises(OSError, match="power cut"):
        repair.remove_append_duplicates(trades(spark, make_trade(1, "01-01")), table)
    reopened_table = ParquetTable(spark, table.path)
    assert reopened_table.is_empty()
    reopened_table.recover()
    assert collect_column(reopened_table.read(), "trade_id") == [1, 2]
    reopened_table.append(lake(spark, make_trade(3, "01-01")))
    reopened_table.recover()
    assert collect_column(reopened_table.read(), "trade_id") == [1, 2, 3]


def test_rewrite_with_row_count_mismatch_leaves_files_unchanged(spark, table):
    table.append(lake(spark, make_trade(1, "01-01"), make_trade(2, "01-01")))
    files_before = list_data_files(table.path)
    with pytest.raises(RowLossError):
        table.rewrite(table.read().limit(1), expected=2)
    assert list_data_files(table.path) == files_before


def test_backfills_new_columns_from_unambiguous_source_matches(
    spark, table, ledger, monkeypatch
):
    existing_rows = [make_trade(n, "01-02", price="5") for n in (1, 1, 2, 3)]
    table.append(
        lake(spark, *existing_rows, make_trade(4, "01-09"), make_trade(5, None)).drop(
            "side", "note"
        )
    )
    source_df = trades(
        spark,
        *[make_trade(1, "01-02", side="buy")] * 2,
        *[make_trade(2, "01-02", side="buy", note=note) for note in ("late", None)],
        make_trade(3, "01-03", side="buy"),
        make_trade(4, "01-09", side="sell", note="kept"),
        make_trade(5, None, side="buy"),
    )

    def make_fill_job(target: ParquetTable, *columns: str) -> ColumnFill:
        job_args = {"job_id": "widen", "dataset": "all", "span": span("01-01", "01-15")}
        return ColumnFill(
            **job_args, source=source_df, target=target, ledger=ledger, columns=columns
        )

    with pytest.raises(ValueError, match="venue"):
        make_fill_job(table, "side", "venue")
    with pytest.raises(ValueError, match="already has .'price'."):
        make_fill_job(table, "side", "price")
    inject_overwrite_failure(monkeypatch, table)
    with pytest.raises(OSError, match="power cut"):
        make_fill_job(table, "side", "note").run()
    job = make_fill_job(ParquetTable(spark, table.path), "side", "note")
    assert [row[2:] for row in collect_rows(job.run())] == [(4, 1, 1), (1, 0, 0)]
    assert collect_rows(job.target.read(), "trade_id", "side", "note", "price") == [
        *[(1, "buy", None, 5)] * 2,
        *[
            (2, None, None, 5),
            (3, None, None, 5),
            (4, "sell", "kept", 1),
            (5, None, None, 1),
        ],
    ]
    assert job.run().isEmpty()


def test_bootstrapped_ledger_leaves_only_mismatched_windows_pending(
    spark, table, ledger
):
    source_df = lake(
        spark,
        make_trade(1, "01-01"),
        make_trade(2, "01-08"),
        make_trade(3, "01-15"),
        make_trade(4, None),
    )
    table.append(lake(spark, make_trade(1, "01-01"), make_trade(2, "01-08", price="2")))
    bootstrapped_df = bootstrap_ledger(
        ledger,
        source_df,
        table.read(),
        span("01-01", "01-29"),
        job_id="job",
        as_of=at("02-01"),
    )
    states = [
        row[1:]
        for row in collect_rows(
            bootstrapped_df, "range_start", "status", "dst_row_count"
        )
    ]
    assert states == [("DONE", 1), ("PENDING", None), ("PENDING", None), ("DONE", 0)]
    files_before = list_data_files(table.path)
    BulkLoad(source=source_df, target=table, ledger=ledger).retry_waiting()
    assert collect_column(ledger.read(), "status") == ["DONE"] * 4
    assert get_partition_days(list_data_files(table.path) - files_before) == {
        "01-08",
        "01-15",
    }


@pytest.fixture
def scattered(spark, table) -> ParquetTable:
    table.append(
        lake(spark, make_trade(1, "01-01"), make_trade(2, "01-02"), make_trade(3, None))
    )
    for _ in range(2):
        table.append(
            lake(spark, make_trade(2, "01-02"), make_trade(4, None, flags=[None]))
        )
    return table
