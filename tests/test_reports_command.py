"""Tests for running the built-in reports from the command line."""

from __future__ import annotations

import pytest

from tests.builders import at, collect_rows
from windlass.cli import main
from windlass.plans.index import all_plans


def test_lists_all_reports_with_descriptions(capsys):
    assert main(["reports"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in lines] == list(all_plans())


def test_writes_report_for_requested_range(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "result")
    bounds = ["2025-02-01T00:00:00Z", "2025-02-10T00:00:00Z"]
    options = ["--data", awkward_dir, "--range", *bounds, "--output", output]
    assert main(["report", "reconcile_counts", *options]) == 0
    windows_df = (
        spark.read.parquet(output).select("range_start", "range_end").distinct()
    )
    assert collect_rows(windows_df) == [
        (at("02-01"), at("02-08")),
        (at("02-08"), at("02-10")),
    ]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["absent"], "no report"),
        (
            ["job_progress", "--range", "2025-01-01T00:00:00Z", "2025-02-01T00:00:00Z"],
            "no range",
        ),
    ],
)
def test_rejects_invalid_arguments(awkward_dir, capsys, arguments, message):
    assert main(["report", *arguments, "--data", awkward_dir]) == 2
    assert message in capsys.readouterr().err


def test_printed_report_includes_all_rows(spark, data_dir, capsys):
    assert main(["report", "cast_decimals", "--data", data_dir]) == 0
    row_count = all_plans()["cast_decimals"](spark, data_dir).count()
    assert len(capsys.readouterr().out.splitlines()) == 1 + row_count > 1001
