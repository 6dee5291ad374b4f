"""Test file pruning by batch time range. The files are synthetic and some are corrupt."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.builders import at, collect_column, instant, span
from tests.event_log import record_event_log
from windlass import Backfill, BackfillError, FileSource
from windlass.sources.base import Batch
from windlass.sources.file_index import FileTimeIndex
from windlass.sources.text_files import filter_by_file_names, get_input_file_names

HEADER = "trade_id,trade_timestamp"
SCHEMA = "trade_id long, trade_timestamp string"
FIRST_WEEK = span("01-01", "01-08")
SECOND_WEEK = span("01-08", "01-15")
ODD_NAME = "it's 100% é.csv"


@pytest.fixture
def folder(tmp_path) -> Path:
    files = {
        ODD_NAME: [HEADER, "1,2025-01-01", "2,2025-01-07 23:59:59.999999"],
        "second.csv": [HEADER, "3,2025-01-08"],
        "stretched.csv": [HEADER, "4,1970-01-01", "5,2025-01-09"],
        "untimed.csv": [HEADER, "6,soon"],
        "empty.csv": [],
    }
    (tmp_path / "files").mkdir()
    for name, lines in files.items():
        (tmp_path / "files" / name).write_text("".join(f"{line}\n" for line in lines))
    return tmp_path / "files"


def make_indexed_source(spark, folder: Path, **options) -> FileSource:
    index_path = str(folder.with_name("index"))
    return FileSource(
        spark,
        str(folder),
        SCHEMA,
        file_format="csv",
        time_index=index_path,
        header="true",
        **options,
    )


def extracted(source, window) -> list[int]:
    return collect_column(source.extract(Batch((window,), 7)), "trade_id")


def test_batch_scans_only_overlapping_files(spark, folder, tmp_path):
    batch_df = make_indexed_source(spark, folder).extract(Batch((SECOND_WEEK,), 7))
    with record_event_log(spark, tmp_path) as log:
        assert collect_column(batch_df, "trade_id") == [3, 5]
    assert log.rows_scanned() == 3
    index_df = FileTimeIndex(spark, str(tmp_path / "index")).read()
    assert collect_column(index_df, "last_time") == [
        *[None] * 2,
        *map(at, ["01-07 23:59:59.999999", "01-08", "01-09"]),
    ]


def test_later_batches_index_only_new_and_changed_files(spark, folder, monkeypatch):
    original_times = FileSource._times
    indexed_files = []

    def spy_times(source, files):
        indexed_files.append(sorted(Path(name).name for name in files))
        return original_times(source, files)

    monkeypatch.setattr(FileSource, "_times", spy_times)
    source = make_indexed_source(spark, folder)
    assert (
        extracted(source, FIRST_WEEK)
        == extracted(make_indexed_source(spark, folder), FIRST_WEEK)
        == [1, 2]
    )
    (folder / "second.csv").write_text(f"{HEADER}\n30,2025-01-07\n")
    (folder / "new.csv").write_text(f"{HEADER}\n7,2025-01-02\n8,03/01/2025 10:00\n")
    (folder / ODD_NAME).unlink()
    assert extracted(source, FIRST_WEEK) == [7, 30]
    assert extracted(
        make_indexed_source(spark, folder, time_formats=["dd/MM/yyyy HH:mm"]),
        FIRST_WEEK,
    ) == [8]
    assert list(map(len, indexed_files)) == [5, 2, 5] and indexed_files[1] == [
        "new.csv",
        "second.csv",
    ]


def test_strict_job_detects_unparseable_timestamps_from_index(
    spark, folder, table, ledger
):
    job_kwargs = {
        "source": make_indexed_source(spark, folder),
        "target": table,
        "ledger": ledger,
    }
    job = Backfill(
        job_id="job", dataset="all", span=span("01-01", "01-22"), **job_kwargs
    )
    with pytest.raises(
        BackfillError, match="Unreadable times in trade_timestamp: 1 rows"
    ):
        job.run()
    (folder / "untimed.csv").unlink()
    job.run()
    assert collect_column(table.read(), "trade_id") == [1, 2, 3, 5]


@pytest.mark.parametrize("wanted", [0, 1, 4, 5])
def test_filter_by_file_names_handles_small_and_large_selections(spark, folder, wanted):
    scan_df = spark.read.text(str(folder))
    file_names = sorted(get_input_file_names(scan_df))[::-1][:wanted]
    scanned_files_df = (
        filter_by_file_names(scan_df, file_names)
        .select("_metadata.file_path")
        .distinct()
    )
    assert collect_column(scanned_files_df, "file_path") == sorted(
        n for n in file_names if "empty.csv" not in n
    )
