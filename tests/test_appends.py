"""Test appends under concurrent writes, crashes and preemption by another writer."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import span, make_trade
from tests.event_log import record_event_log
from tests.test_swaps import SimulatedCrash, crash_after_moves, ids, lake
from windlass import CatalogTable, ParquetTable
from windlass.jobs.errors import ClaimLost
from windlass.schemas import LAKE_TRADES

THREE_DAYS = [make_trade(1, "01-01"), make_trade(2, "01-02"), make_trade(3, None)]


def test_concurrent_appends_preserve_all_rows(spark, table):
    def append(writer_id: int) -> None:
        session = spark.newSession()
        df = lake(
            session,
            *[make_trade(0, f"01-{day:02}") for day in range(1, 2 + 6 * writer_id)],
        )
        ParquetTable(session, table.path).append(
            df.withColumn("trade_id", F.lit(writer_id))
        )

    table.prepare(LAKE_TRADES)
    with ThreadPoolExecutor(5) as pool:
        list(pool.map(append, range(5)))
    assert ids(table) == [
        writer_id for writer_id in range(5) for _ in range(1 + 6 * writer_id)
    ]
    assert not list(Path(table.path).glob("_staging*"))


@pytest.mark.parametrize("moves_done", [0, 2])
def test_next_writer_completes_crashed_append_exactly_once(spark, table, moves_done):
    table.swaps.move = crash_after_moves(moves_done)
    with pytest.raises(SimulatedCrash):
        table.append(lake(spark, *THREE_DAYS))
    restarted = ParquetTable(spark, table.path)
    restarted.append(lake(spark, make_trade(4, "01-02")))
    restarted.recover()
    assert ids(restarted) == [1, 2, 3, 4]


@pytest.mark.parametrize("still_allowed", [True, False])
def test_preempted_append_rechecks_approval(spark, table, still_allowed):
    approval_calls = []

    def approve() -> None:
        approval_calls.append(True)
        if len(approval_calls) == 1:
            ParquetTable(spark, table.path).take_over(span("01-02", "01-03"))
        elif not still_allowed:
            raise ClaimLost

    if still_allowed:
        table.append(lake(spark, *THREE_DAYS), approve)
    else:
        with pytest.raises(ClaimLost):
            table.append(lake(spark, *THREE_DAYS), approve)
    assert len(approval_calls) == 2 and ids(table) == (
        [1, 2, 3] if still_allowed else []
    )


def test_partitions_appended_to_catalog_table_are_visible_to_spark_sql(spark):
    table_name = f"spark_catalog.default.appended_{uuid.uuid4().hex}"
    table = CatalogTable.create(spark, table_name, LAKE_TRADES)
    for rows in (THREE_DAYS, [], THREE_DAYS[:1]):
        table.append(lake(spark, *rows))
    assert sorted(row.trade_id for row in spark.table(table_name).collect()) == [
        1,
        1,
        2,
        3,
    ]


@pytest.mark.parametrize("publish_by", ["driver", "executors"])
def test_staging_uses_v2_committer_only_when_executors_publish(
    spark, tmp_path, publish_by
):
    table = ParquetTable(spark, str(tmp_path / "table"), publish_by=publish_by)
    with record_event_log(spark, tmp_path) as log:
        table.append(lake(spark, *THREE_DAYS))
    uses_v2_committer = any("algorithm.version=2" in plan for plan in log.plans())
    assert uses_v2_committer == (publish_by == "executors") and ids(table) == [1, 2, 3]
