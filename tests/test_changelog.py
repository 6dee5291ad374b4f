"""Tests for the keyed change log that backs the ledger, quarantine tables and streams."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import frame, collect_rows
from windlass.operators.versions import get_latest_rows
from windlass.schemas import LONG, TEXT, schema_of
from windlass.sinks.changelog import ChangeLog

SCHEMA = schema_of(key=LONG, value=TEXT)


@pytest.fixture
def log(spark, tmp_path) -> ChangeLog:
    return ChangeLog(spark, str(tmp_path / "log"), SCHEMA, ["key"])


def commit(log: ChangeLog, *rows: tuple) -> str:
    return log.commit(frame(log.spark, SCHEMA, rows).coalesce(1))


def test_read_returns_latest_value_per_key_including_nulls(log):
    commit(log, (1, "z"), (2, "z"), (None, "z"))
    commit(log, (1, "a"), (2, None), (None, "a"))
    assert collect_rows(log.read()) == [(None, "a"), (1, "a"), (2, None)]


def test_compacts_small_commits_without_rewriting_large_commit(spark, log):
    commit(log, (0, "before the bulk"))
    digest = F.sha2(F.col("id").cast("string"), 256)
    large_commit = log.commit(
        spark.range(2000).select(F.col("id").alias("key"), digest.alias("value"))
    )
    commit(log, (1, "after the bulk"))
    commit(log, (1, "last"), (2, None))
    expected = collect_rows(log.read())
    log.compact_small(at_least=5)
    assert len(log.commits()) == 4
    log.compact_small(at_least=4)
    assert len(log.commits()) == 2 and large_commit in log.commits()
    assert collect_rows(log.read()) == expected
    assert expected[0][1] != "before the bulk" and expected[1:3] == [
        (1, "last"),
        (2, None),
    ]


def test_get_latest_rows_supports_non_orderable_columns(spark):
    df = frame(spark, "key int, rank int", [(1, None), (1, 2), (1, 1), (2, None)])
    tagged_df = df.withColumn("tags", F.create_map(F.lit("rank"), "rank"))
    latest_df = get_latest_rows(tagged_df, ["key"], ["rank"])
    assert collect_rows(latest_df.select("key", F.col("tags")["rank"])) == [
        (1, 2),
        (2, None),
    ]
