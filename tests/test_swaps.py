"""Tests for crash recovery, concurrent writes, footer row counts and executor-side publishing."""

from __future__ import annotations

import uuid
from itertools import islice
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import collect_column, list_data_files, span, make_trade, trades
from tests.event_log import record_event_log
from windlass import CatalogTable, ParquetTable, PartitionChanged
from windlass.jobs.errors import RowLossError
from windlass.schemas import LAKE_TRADES
from windlass.sinks import footers
from windlass.sinks.moves import move_on_driver, move_on_executors, resolve_mover
from windlass.sinks.swaps import SwapManager
from windlass.storage import Folder, to_arrow_uri

OLD_FILES = ["day=1/a", "day=1/b", "day=2/c"]


class SimulatedCrash(BaseException):
    """Simulate a killed process by bypassing cleanup in `except Exception` handlers."""


def lake(spark, *rows):
    return trades(spark, *rows, schema=LAKE_TRADES)


def ids(table) -> list[int]:
    return collect_column(table.read(), "trade_id")


def crash_after_moves(count: int):
    def move_then_crash(folder, moves):
        move_on_driver(folder, dict(islice(moves.items(), count)))
        raise SimulatedCrash

    return move_then_crash


@pytest.fixture(params=["mounted", "through hadoop"])
def folder(request, spark, tmp_path, monkeypatch) -> Folder:
    """Create a table directory of empty files, since swaps never read file contents."""
    if request.param == "through hadoop":
        monkeypatch.setattr(Folder, "_mounted", None)
    table_dir = Folder(spark, str(tmp_path))
    for name in OLD_FILES:
        touch_file(table_dir, name)
    return table_dir


def touch_file(folder: Folder, name: str) -> None:
    Path(folder.child(name)).parent.mkdir(parents=True, exist_ok=True)
    Path(folder.child(name)).touch()


def stored(folder: Folder) -> list[str]:
    files = Path(folder.path).glob("day=*/[!.]*")
    return sorted(str(file.relative_to(folder.path)) for file in files)


def swap_files(
    manager: SwapManager, old_files, new_files: list[str], approve=lambda: None
) -> None:
    with manager.workspace() as staging_dir:
        for name in new_files:
            touch_file(manager.folder, f"{staging_dir}/{name}")
        manager.swap(
            old_files, {f"{staging_dir}/{name}": name for name in new_files}, approve
        )


@pytest.mark.parametrize("moves_done", range(6))
def test_recovery_preserves_later_writes_at_any_crash_point(folder, moves_done):
    with pytest.raises(SimulatedCrash):
        swap_files(
            SwapManager(folder, crash_after_moves(moves_done)),
            OLD_FILES,
            ["day=1/new", "day=3/new"],
        )
    touch_file(folder, "day=1/later")
    for _ in range(2):
        SwapManager(folder, move_on_driver).recover()
        assert stored(folder) == ["day=1/later", "day=1/new", "day=3/new"]


@pytest.mark.parametrize("stalls", ["once approved", "once begun"])
def test_stalled_writer_cannot_overwrite_after_takeover(folder, stalls):
    def take_over() -> None:
        new_owner = SwapManager(folder, move_on_driver)
        new_owner.take_over({"day=1"})
        swap_files(new_owner, stored(folder), ["day=1/fresh"])

    def move_after_takeover(folder, moves):
        take_over()
        move_on_driver(folder, moves)

    if stalls == "once approved":
        with pytest.raises(PartitionChanged, match="taken over"):
            swap_files(
                SwapManager(folder, move_on_driver),
                OLD_FILES,
                ["day=1/stale"],
                approve=take_over,
            )
    else:
        swap_files(SwapManager(folder, move_after_takeover), OLD_FILES, ["day=1/stale"])
    assert stored(folder) == ["day=1/fresh"]
    assert not [name for name in folder.names() if name.startswith("_staging")]


def test_swap_restores_file_added_during_partition_move(folder, monkeypatch):
    original_move = folder.try_move_folder

    def move_with_concurrent_write(name, new_name):
        if name == "day=1":
            touch_file(folder, "day=1/latecomer")
        return original_move(name, new_name)

    monkeypatch.setattr(folder, "try_move_folder", move_with_concurrent_write)
    swap_files(SwapManager(folder, move_on_driver), OLD_FILES, ["day=1/new"])
    assert stored(folder) == ["day=1/latecomer", "day=1/new"]


def test_recovery_keeps_old_files_if_staged_file_is_missing(folder):
    with pytest.raises(SimulatedCrash):
        swap_files(SwapManager(folder, crash_after_moves(0)), OLD_FILES, ["day=1/new"])
    next(Path(folder.path).glob("_staging-*/day=1/new")).unlink()
    with pytest.raises(RowLossError, match="lacks its staged file"):
        SwapManager(folder, move_on_driver).recover()
    assert stored(folder) == OLD_FILES


def test_recovery_does_not_revert_external_overwrite(folder):
    with pytest.raises(SimulatedCrash):
        swap_files(SwapManager(folder, crash_after_moves(1)), OLD_FILES, ["day=1/new"])
    Path(folder.child("day=1/b")).unlink()
    touch_file(folder, "day=1/theirs")
    with pytest.raises(PartitionChanged, match="day=1/b was replaced"):
        SwapManager(folder, move_on_driver).recover()
    assert stored(folder) == ["day=1/theirs", "day=2/c"]


def test_next_writer_recovers_interrupted_overwrite_before_writing(spark, table):
    def open_monthly_table() -> ParquetTable:
        return ParquetTable(spark, table.path, grain="month")

    open_monthly_table().append(
        lake(
            spark,
            make_trade(1, "02-01"),
            make_trade(2, "02-08"),
            make_trade(3, "02-15"),
        )
    )
    failing_table = open_monthly_table()
    write_args = (lake(spark, make_trade(11, "02-02")), [span("02-01", "02-08")])
    failing_table.swaps.move = crash_after_moves(2)
    with pytest.raises(SimulatedCrash):
        failing_table.write(*write_args)
    assert ids(failing_table) != [1, 2, 3]
    open_monthly_table().append(lake(spark, make_trade(12, "02-09")))
    assert ids(failing_table) == [1, 2, 3, 12]
    open_monthly_table().write(
        lake(spark, make_trade(13, "02-16")), [span("02-15", "02-22")]
    )
    open_monthly_table().write(*write_args)
    assert ids(failing_table) == [2, 11, 12, 13]


@pytest.mark.parametrize("day", ["01-01", "01-02"])
def test_rewrite_fails_if_partitions_changed_since_read(spark, table, day):
    table.append(lake(spark, make_trade(1, "01-01")))
    stale_df = table.read().union(lake(spark, make_trade(2, "01-02")))
    table.append(lake(spark, make_trade(3, day)))
    with pytest.raises(PartitionChanged):
        table.rewrite(stale_df)
    assert ids(table) == [1, 3]


def test_catalog_table_without_swap_support_does_not_replay_over_newer_rows(
    spark, monkeypatch
):
    name = f"spark_catalog.default.t{uuid.uuid4().hex}"
    empty_df = lake(spark).withColumn("utc_day", F.lit(None).cast("date"))
    empty_df.write.format("orc").partitionBy("utc_day").saveAsTable(name)
    table = CatalogTable(spark, name)

    def interrupt_rewrite(clear_partition: bool = True) -> None:
        def failing_save(rows, overwrite):
            if clear_partition:
                table._clear("2025-01-01")
            raise SimulatedCrash

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(table, "_save", failing_save)
            table.rewrite(table.read().filter("trade_id < 9"))

    table.append(lake(spark, make_trade(1, "01-01"), make_trade(9, "01-01")))
    interrupt_rewrite(clear_partition=False)
    table.recover()
    interrupt_rewrite()
    table.append(lake(spark, make_trade(2, "01-01")))
    assert ids(table) == [1, 2]
    interrupt_rewrite()
    lake(spark, make_trade(3, "01-01")).selectExpr(
        "*", "DATE'2025-01-01'"
    ).write.insertInto(name)
    with pytest.raises(PartitionChanged, match="got new rows"):
        table.recover()
    assert ids(table) == [3]


def test_as_folder_returns_none_for_custom_partition_location(spark, tmp_path):
    table = CatalogTable.create(
        spark, f"spark_catalog.default.t{uuid.uuid4().hex}", LAKE_TRADES
    )
    table.append(lake(spark, make_trade(1, "01-01"), make_trade(2, None)))
    assert ids(table.as_folder()) == [1, 2]
    partition_clause = f"PARTITION (utc_day = '2025-01-02') LOCATION '{tmp_path}'"
    spark.sql(f"ALTER TABLE {table.name} ADD {partition_clause}")
    assert table.as_folder() is None


@pytest.mark.parametrize("way", ["mounted", "through hadoop", "too many files"])
def test_window_counts_from_footers_match_scan_counts(
    spark, tmp_path, monkeypatch, way
):
    if way == "through hadoop":
        monkeypatch.setattr(Folder, "_mounted", None)
    if way == "too many files":
        monkeypatch.setattr(footers, "MOST_FOOTERS", 0)
    table = ParquetTable(spark, str(tmp_path / "a table é"), grain="month")
    times = ["01-01", "01-07 23:59:59.999999", "01-08", "02-01", None]
    table.append(
        lake(
            spark, *[make_trade(trade_id, time) for trade_id, time in enumerate(times)]
        )
    )
    weeks = [span("01-01", "01-08"), span("01-08", "01-15"), span("01-15", "01-22")]
    assert table.count_window(weeks[0]) == 2
    table.cut_files_at(weeks)
    with record_event_log(spark, tmp_path) as log:
        assert list(map(table.count_window, weeks)) == [2, 1, 0]
    assert any(log.plans()) == (way == "too many files")
    assert ids(table) == [0, 1, 2, 3, 4]


def test_executors_publish_and_recover_without_the_driver_moving_data(
    spark, table, monkeypatch
):
    table.append(
        lake(
            spark,
            make_trade(1, "01-01"),
            make_trade(2, "01-02"),
            make_trade(3, "01-03"),
        )
    )
    table.swaps.move = crash_after_moves(1)
    with pytest.raises(SimulatedCrash):
        table.overwrite_partitions(lake(spark, make_trade(4, "01-01")))
    driver_moves, try_move = [], Folder.try_move
    monkeypatch.setattr(Folder, "try_move_folder", None)
    monkeypatch.setattr(
        Folder,
        "try_move",
        lambda *args: driver_moves.append(args[1]) or try_move(*args),
    )
    executor_table = ParquetTable(spark, table.path, publish_by="executors")
    executor_table.write(
        lake(spark, make_trade(5, "01-02"), make_trade(6, "01-05")),
        [span("01-02", "01-08")],
    )
    assert ids(executor_table) == [3, 4, 5, 6] and len(list_data_files(table.path)) == 4
    assert driver_moves and not [
        name for name in driver_moves if name.endswith(".parquet")
    ]


@pytest.mark.parametrize(
    ("address", "mover"),
    [
        ("s3a://bucket/table", move_on_executors),
        ("gs://bucket/table", move_on_executors),
        ("hdfs://names/table", move_on_driver),
    ],
)
def test_resolves_mover_from_uri_scheme(spark, tmp_path, monkeypatch, address, mover):
    monkeypatch.setattr(Folder, "uri", lambda folder: address)
    assert resolve_mover(Folder(spark, str(tmp_path)), None) is mover
    assert to_arrow_uri(address) == address.replace("s3a:", "s3:")
