"""Tests for JDBC sources, configuration files and the CLI.

The database is Derby, embedded in Spark's JVM. All credentials are dummy values.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_right
from dataclasses import replace
from pathlib import Path

import pytest
from hypothesis import settings

from tests.builders import at, collect_column, frame, collect_rows, span
from windlass import Ledger, ParquetTable
from windlass.cli import main
from windlass.operators.specs import window_manifest
from windlass.schemas import JOB_SPECS

DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"
TEMPLATE = (
    'SELECT "id", "trade_timestamp", "price" FROM ticks '
    "WHERE \"{0}\" >= TIMESTAMP('{{start}}') AND \"{0}\" < TIMESTAMP('{{end}}') -- a comment"
)
BY_TIME = TEMPLATE.format("trade_timestamp")
BY_ARRIVAL = TEMPLATE.format("arrived")

TIMES = [at("03-01"), at("03-07 23:59:59.999999"), at("03-09 02:30"), at("03-09 02:30")]
LOADED = [(row_id, timestamp) for row_id, timestamp in enumerate(TIMES)]

YAML = """
job: {id: migrate}
dataset: {name: ticks}
windowing:
  mode: monthly_chunks
  start: "2025-03-01T00:00:00Z"
  end: ${UNTIL}
  chunk_days: ${DAYS}
source:
  type: jdbc
  jdbc_url: ${URL}
  user: app
  password: ${SECRET}
  driver: org.apache.derby.jdbc.EmbeddedDriver
  bound_style: sql
  query_template: ${TEMPLATE}
target: {type: parquet, path: "${HOME_OF_JOB}/table"}
state_store:
  path: ${HOME_OF_JOB}/ledger
  import_from:
    jdbc_url: ${URL}
    table: control
    driver: org.apache.derby.jdbc.EmbeddedDriver
"""


@pytest.fixture(scope="module")
def url(spark) -> str:
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    rows = [
        (n, timestamp, at("03-09"), 1.5)
        for n, timestamp in enumerate([*TIMES, at("03-15"), None])
    ]
    tables = {
        "ticks": frame(
            spark,
            "id int, trade_timestamp timestamp_ntz, arrived timestamp_ntz, price double",
            rows,
        ),
        "control": frame(
            spark,
            "JOB_ID string, DATASET string, RANGE_START timestamp_ntz, RANGE_END timestamp_ntz, "
            "STATUS string, STARTED_AT timestamp_ntz",
            [
                (
                    "migrate",
                    "ticks",
                    at("03-01"),
                    at("03-08"),
                    "RUNNING",
                    at("03-09 02:30"),
                )
            ],
        ),
    }
    for name, rows in tables.items():
        rows.write.jdbc(
            f"{jdbc_url};create=true", name, properties={"driver": DERBY_DRIVER}
        )
    return jdbc_url


@pytest.fixture
def environment(url, tmp_path) -> dict[str, str]:
    return {
        "URL": url,
        "SECRET": "p: #${x}\\1",
        "TEMPLATE": BY_TIME,
        "UNTIL": "2025-03-15T00:00:00Z",
        "DAYS": "7",
        "HOME_OF_JOB": str(tmp_path),
    }


@pytest.fixture
def config_path(tmp_path) -> str:
    Path(tmp_path, "job.yaml").write_text(YAML)
    return str(tmp_path / "job.yaml")


def test_cli_imports_control_table_and_completes_job(
    spark, config_path, environment, monkeypatch, capsys, tmp_path
):
    for name, value in environment.items():
        monkeypatch.setenv(name, value)

    def run_cli(*args: str, status: int = 0) -> str:
        assert main([*args, "-c", config_path]) == status
        return "".join(capsys.readouterr())

    ledger = Ledger(spark, str(tmp_path / "ledger"))
    run_cli("import-ledger")
    assert collect_rows(ledger.read(), "status", "started_at") == [
        ("RUNNING", at("03-09 02:30"))
    ]
    assert "2025-03-01" not in run_cli("plan")
    assert "2025-03-01" in run_cli("release")
    monkeypatch.setenv("TEMPLATE", BY_ARRIVAL)
    assert "Rows outside" in run_cli("run", status=1)
    monkeypatch.setenv("TEMPLATE", BY_TIME)
    run_cli("catch-up", "--as-of", "2025-03-15T00:00:00Z")
    assert run_cli("status").count("DONE") == 2
    assert collect_column(
        ParquetTable(spark, str(tmp_path / "table")).read(), "id"
    ) == [0, 1, 2, 3]
    monkeypatch.delenv("URL")
    assert "URL" in run_cli("run", status=2)
