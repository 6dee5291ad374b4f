"""Helpers for building small test inputs and inspecting results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from windlass.frames import local_frame
from windlass.schemas import LEDGER, LEDGER_CALLS, SOURCE_TRADES
from windlass.sinks.swaps import REPLACED_DIR
from windlass.timerange import TimeRange


def at(text: str) -> datetime:
    """Parse a string such as ``01-08`` or ``01-08 06:00`` as a naive datetime in 2025."""
    return datetime.fromisoformat(f"2025-{text}")


def instant(text: str | None) -> datetime | None:
    return None if text is None else at(text).replace(tzinfo=timezone.utc)


def span(start: str, end: str) -> TimeRange:
    return TimeRange(at(start), at(end))


def frame(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Columns missing from a mapping are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    tuples = [
        [*map(row.get, schema.names)] if isinstance(row, Mapping) else row
        for row in rows
    ]
    return local_frame(spark, tuples, schema)


def make_trade(
    trade_id: int, timestamp: str | None, dataset: str = "spot", **overrides: object
) -> dict:
    row = {
        "trade_id": trade_id,
        "dataset": dataset,
        "trade_timestamp": instant(timestamp),
    }
    row |= {
        "symbol": "ABC",
        "price": "1",
        "volume": "1",
        "arrived": timestamp,
    } | overrides
    decimals = {name: row[name] and Decimal(row[name]) for name in ("price", "volume")}
    return row | decimals | {"dispatcher_time": instant(row["arrived"])}


def trades(
    spark: SparkSession, *rows: dict, schema: StructType = SOURCE_TRADES
) -> DataFrame:
    return frame(spark, schema, rows)


def window(
    start: str, end: str, job_id: str = "job", dataset: str = "spot", **overrides
) -> dict:
    bounds = {"range_start": at(start), "range_end": at(end)}
    return {"job_id": job_id, "dataset": dataset, **bounds, **overrides}


def entries(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, LEDGER, rows)


def calls(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame of ledger calls, with ``call_id`` defaulting to the row index."""
    defaults = {"called_at": instant("04-11")}
    return frame(
        spark,
        LEDGER_CALLS,
        [{"call_id": n} | defaults | row for n, row in enumerate(rows)],
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) as tuples sorted nulls first, with naive UTC timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*[map(_to_naive_utc, column.to_pylist()) for column in table.columns])
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df: DataFrame, name: str) -> list:
    return [value for (value,) in collect_rows(df, name)]


def collect_row_counts(df: DataFrame) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(repr, df.toArrow().to_pylist()))


def list_data_files(path: str) -> set[Path]:
    """Return the Parquet files under ``path``, excluding those replaced by later writes."""
    return {
        file for file in Path(path).rglob("*.parquet") if REPLACED_DIR not in file.parts
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan without truncation."""
    spark = df.sparkSession
    return spark._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _to_naive_utc(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value
