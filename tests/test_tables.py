"""Tests for partitioned Parquet and catalog tables."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    at,
    collect_row_counts,
    collect_column,
    list_data_files,
    frame,
    get_physical_plan,
    collect_rows,
    span,
    make_trade,
    trades,
)
from windlass.schemas import LAKE_TRADES
from windlass.sinks.catalog import CatalogTable, enclosing_grain, partition_grain
from windlass.sinks.tables import ParquetTable


def lake(spark, *rows):
    return trades(spark, *rows, schema=LAKE_TRADES)


@pytest.fixture(params=["folder", "catalog"])
def create(request, spark, tmp_path):
    def create_table(*rows, grain="day"):
        if request.param == "folder":
            table = ParquetTable(spark, str(tmp_path / "table"), grain=grain)
        else:
            name = f"spark_catalog.default.t{uuid.uuid4().hex}"
            table = CatalogTable.create(spark, name, LAKE_TRADES, grain=grain)
        table.append(lake(spark, *rows))
        return table

    return create_table


def ids(table) -> list[int]:
    return collect_column(table.read(), "trade_id")


def test_append_round_trips_rows_without_deduplicating(spark, create):
    rows = [
        make_trade(1, "01-01", flags=[None], route={"hops": 1}, note="a\nb"),
        make_trade(2, None),
    ]
    table = create(*rows)
    table.append(lake(spark, *rows))
    assert collect_row_counts(table.read()) == collect_row_counts(
        lake(spark, *rows, *rows)
    )


def test_overwrite_replaces_only_partitions_in_batch_and_is_idempotent(spark, create):
    table = create(
        make_trade(1, "01-01"),
        make_trade(2, "01-02"),
        make_trade(3, "01-09"),
        make_trade(4, None),
    )
    untouched_files = set(table.scan(span("01-02", "01-10")).inputFiles())
    for batch in ([make_trade(5, "01-01 23:59")], [make_trade(5, "01-01 23:59")], []):
        table.write(lake(spark, *batch), [span("01-01", "01-08")])
        assert ids(table) == [2, 3, 4, 5]
    assert len(untouched_files & set(table.read().inputFiles())) >= 2


def test_overwrite_preserves_other_windows_in_same_partition(spark, create):
    table = create(
        make_trade(1, "01-01"),
        make_trade(2, "01-09"),
        make_trade(3, "01-20"),
        grain="month",
    )
    table.write(lake(spark, make_trade(4, "01-10")), [span("01-08", "01-15")])
    assert ids(table) == [1, 3, 4]


def test_partial_day_overwrite_preserves_rest_of_day(spark, create):
    table = create(make_trade(1, "01-10 05:59"), make_trade(2, "01-10 06:00"))
    table.write(
        lake(spark, make_trade(3, "01-10 01:00")), [span("01-08", "01-10 06:00")]
    )
    assert ids(table) == [2, 3]


def test_replace_partitions_clears_partitions_without_new_rows(spark, create):
    table = create(
        make_trade(1, "01-01"),
        make_trade(2, "01-02"),
        make_trade(3, "01-03"),
        make_trade(4, None),
    )
    table.replace_partitions(
        {"2025-01-01", "2025-01-02", None}, lake(spark, make_trade(5, "01-01"))
    )
    assert ids(table) == [3, 5]
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace_partitions({"2025-01-01"}, lake(spark, make_trade(6, "01-03")))


def test_adjacent_scans_are_disjoint_and_prune_partitions(spark, create):
    times = [
        "01-07 23:59:59.999999",
        "01-08",
        "01-10 05:59",
        "01-10 06:00",
        "02-01",
        None,
    ]
    table = create(*[make_trade(trade_id, time) for trade_id, time in enumerate(times)])
    first_df = table.scan(span("01-08", "01-10 06:00"))
    assert collect_column(first_df, "trade_id") == [1, 2]
    assert collect_column(table.scan(span("01-10 06:00", "03-01")), "trade_id") == [
        3,
        4,
    ]
    assert "GreaterThanOrEqual(trade_timestamp" in get_physical_plan(first_df)
    if isinstance(table, CatalogTable):
        assert (
            "(utc_day"
            in get_physical_plan(first_df).split("PartitionFilters")[1].splitlines()[0]
        )
    else:
        assert len(first_df.inputFiles()) == 2


def test_invalid_writes_are_rejected_without_modifying_table(spark, create):
    table = create(make_trade(1, "01-01"))
    df = lake(spark, make_trade(2, "01-01"))
    windows = [span("01-01", "01-08")]
    with pytest.raises(ValueError, match="write_mode"):
        table.write(df, windows, "merge")
    with pytest.raises(ValueError, match="no columns"):
        table.write(df.withColumn("fee", F.lit(1)), windows)
    with pytest.raises(ValueError, match="lacks"):
        table.write(df.drop("note"), windows)
    assert ids(table) == [1]


def test_write_preserves_session_config(spark, create):
    original_conf = dict(spark.conf.getAll)
    create(make_trade(1, "01-01")).overwrite_partitions(
        lake(spark, make_trade(2, "01-01"))
    )
    assert dict(spark.conf.getAll) == original_conf


def test_parquet_table_persists_schema_and_grain(spark, table):
    table.prepare(LAKE_TRADES)
    assert not list_data_files(table.path)
    assert ParquetTable(spark, table.path).read().columns == LAKE_TRADES.names
    with pytest.raises(ValueError, match="partitioned by day"):
        ParquetTable(spark, table.path, grain="month").read()


def test_parquet_table_rejects_incompatible_partitioning(spark, table):
    lake(spark, make_trade(1, "01-01")).write.parquet(table.path)
    with pytest.raises(ValueError, match="not partitioned by utc_day"):
        table.append(lake(spark, make_trade(2, "01-01")))


def test_ntz_table_stores_timestamps_as_utc(spark, table):
    table.prepare(
        frame(spark, "trade_id long, trade_timestamp timestamp_ntz", []).schema
    )
    table.append(
        lake(spark, make_trade(1, "03-09 02:30")).select("trade_id", "trade_timestamp")
    )
    assert collect_rows(table.scan(span("03-09", "03-09 03:00"))) == [
        (1, at("03-09 02:30"))
    ]


def test_catalog_table_rejects_overwrite_with_incompatible_partitioning(spark):
    name = f"spark_catalog.default.t{uuid.uuid4().hex}"
    lake(spark, make_trade(1, "01-01")).write.partitionBy("dataset").saveAsTable(name)
    table = CatalogTable(spark, name)
    table.append(lake(spark, make_trade(2, "01-09")))
    with pytest.raises(ValueError, match="not partitioned by day or month"):
        table.write(lake(spark, make_trade(3, "01-09")), [span("01-08", "01-15")])
    assert ids(table) == [1, 2]


def test_overwrite_replaces_only_matching_subpartitions(spark):
    name = f"spark_catalog.default.t{uuid.uuid4().hex}"
    empty_df = lake(spark).withColumn("utc_day", F.lit(None).cast("date"))
    empty_df.write.partitionBy("utc_day", "dataset").saveAsTable(name)
    table = CatalogTable(spark, name)
    first_day_rows = [make_trade(1, "01-01"), make_trade(2, "01-01", "other")]
    table.append(
        lake(
            spark, *first_day_rows, make_trade(3, "01-02"), make_trade(4, "01-02 18:00")
        )
    )
    table.write(
        lake(spark, make_trade(5, "01-01"), make_trade(6, "01-02")),
        [span("01-01", "01-02 12:00")],
    )
    assert ids(table) == [2, 4, 5, 6]
    with pytest.raises(ValueError, match="by day alone"):
        table.replace_partitions(["2025-01-01"], lake(spark))


@pytest.mark.parametrize("name", ["trades", "default.trades", "a..c", "a.b.c.d"])
def test_catalog_table_requires_three_part_name(spark, name):
    with pytest.raises(ValueError, match="catalog.database.table"):
        CatalogTable(spark, name)


@pytest.mark.parametrize(
    ("parts", "grain"),
    [
        (["days(ts)"], "day"),
        (["months(ts)"], "month"),
        (["years(ts)"], None),
        (["days(arrived)"], None),
        (["days(ts)", "bucket(8, id)"], None),
        ([], None),
    ],
)
def test_grain_is_inferred_from_partition_transforms(parts, grain):
    partition_rows = [(f"Part {index}", part) for index, part in enumerate(parts)]
    description = [
        ("ts", "timestamp"),
        ("", ""),
        ("# Partitioning", ""),
        *partition_rows,
        ("", ""),
    ]
    assert partition_grain([*description, ("Provider", "some-format")], "ts") == grain


@pytest.mark.parametrize(
    ("parts", "grain"),
    [
        (["hours(ts)"], "day"),
        (["symbol", "days(ts)"], "day"),
        (["months(ts)", "bucket(8, id)"], "month"),
        (["years(ts)", "symbol"], None),
    ],
)
def test_enclosing_grain_handles_hourly_and_multi_column_partitioning(parts, grain):
    partition_rows = [(f"Part {index}", part) for index, part in enumerate(parts)]
    assert enclosing_grain([("# Partitioning", ""), *partition_rows], "ts") == grain
