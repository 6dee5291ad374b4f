"""Test imports from text exports and string-typed tables, using deliberately corrupt test data."""

from __future__ import annotations

import gzip
from dataclasses import replace
from pathlib import Path

import pytest

from tests.builders import (
    at,
    collect_column,
    frame,
    collect_rows,
    span,
    make_trade,
    trades,
)
from windlass import Backfill
from windlass.jobs import imports
from windlass.schemas import CSV_LINES, LAKE_TRADES, STAGED_TRADES
from windlass.session import session_settings
from windlass.sources.text_files import read_lines

JANUARY_15 = 1736899200 * 10**9


@pytest.fixture
def job_for(table, ledger):
    def build_job(source) -> Backfill:
        january = span("01-01", "02-01")
        return Backfill(
            job_id="job",
            dataset="spot",
            span=january,
            source=source,
            target=table,
            ledger=ledger,
        )

    return build_job


@pytest.fixture
def exports(tmp_path):
    def write_exports(files: dict[str, list[str]]) -> str:
        for name, lines in files.items():
            path = Path(tmp_path, "exports", name)
            path.parent.mkdir(parents=True, exist_ok=True)
            content = "".join(f"{line}\n" for line in lines).encode()
            path.write_bytes(
                gzip.compress(content) if name.endswith(".gz") else content
            )
        return str(tmp_path / "exports")

    return write_exports


def by_base_name(rows: list[tuple]) -> list[tuple]:
    return [(Path(row[0]).name, *row[1:]) for row in rows]


def test_line_numbers_are_preserved_across_input_splits(spark, exports):
    files = {
        "a.txt": [f"line {n}" * (n % 4) for n in range(300)],
        "deep/b.gz": ["x", "", "y"],
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "512"}):
        lines_df = read_lines(spark, exports(files))
    assert by_base_name(collect_rows(lines_df)) == [
        (Path(name).name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


@pytest.fixture
def staging(spark):
    raw_rows = [
        (1, "2025-01-02", "1"),
        (2, "2025-01-03", "2"),
        (2, "2025-01-04", "x"),
        (3, "", "3"),
    ]
    columns = ("trade_id", "trade_timestamp", "price")
    rows = [
        dict(zip(columns, row), row_id=n, dataset="spot")
        for n, row in enumerate(raw_rows)
    ]
    return frame(spark, STAGED_TRADES, rows)


def test_fill_from_staging_inserts_each_trade_once(spark, staging, table):
    table.append(trades(spark, make_trade(9, "01-04"), schema=LAKE_TRADES))
    source_df = trades(spark, make_trade(1, "01-02"))
    assert collect_column(
        imports.fill_from_staging(staging, source_df, table), "row_id"
    ) == [2]
    assert imports.fill_from_staging(staging, source_df, table).isEmpty()
    assert collect_rows(table.read(), "trade_id", "price", "note") == [
        (2, None, None),
        (9, 1, None),
    ]
