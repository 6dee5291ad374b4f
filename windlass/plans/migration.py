"""Helpers for reading a migration's tables and creating scratch copies of them."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from windlass import schemas
from windlass.jobs.backfill import Backfill
from windlass.operators.normalize import normalize_schema
from windlass.sinks.catalog import CatalogTable
from windlass.sinks.ledger import Ledger
from windlass.sinks.tables import ParquetTable
from windlass.sources.files import FileSource
from windlass.storage import scratch_path
from windlass.streaming.delivery import read_parquet_stream
from windlass.timerange import TimeRange

MIGRATION_RANGE = TimeRange(datetime(2025, 1, 1), datetime(2025, 4, 1))

TABLE_SCHEMAS = {
    "trades": schemas.SOURCE_TRADES,
    "lake_trades": schemas.LAKE_TRADES,
    "job_specs": schemas.JOB_SPECS,
    "load_ledger": schemas.LEDGER,
    "ledger_calls": schemas.LEDGER_CALLS,
    "staged_trades": schemas.STAGED_TRADES,
    "csv_lines": schemas.CSV_LINES,
    "point_lines": schemas.POINT_LINES,
}


@dataclass(frozen=True)
class Migration:
    """A directory of ``NAME.parquet`` tables and the time range (``span``) to migrate."""

    spark: SparkSession
    data_dir: str
    span: TimeRange = MIGRATION_RANGE

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or infer the schema if none is declared."""
        if name not in TABLE_SCHEMAS:
            return self.spark.read.parquet(self.path(name))
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream. The glob pattern allows a single file as well as a directory."""
        return read_parquet_stream(
            self.spark, f"{self.data_dir}/{{{name}.parquet}}", TABLE_SCHEMAS[name]
        )

    def normalized_trades(self) -> DataFrame:
        return normalize_schema(self.read("trades"), lenient=True)

    def scratch(self, label: str) -> str:
        return scratch_path(self.spark, label)

    def new_table(
        self, time_col: str = schemas.EVENT_TIME_COL, grain: str = "day"
    ) -> ParquetTable:
        return ParquetTable(self.spark, self.scratch("table"), time_col, grain)

    def new_catalog_table(self, schema: StructType) -> CatalogTable:
        """Create an empty day-partitioned table in a dedicated database in the scratch directory."""
        database = f"spark_catalog.windlass_{uuid.uuid4().hex}"
        location = self.scratch("database").replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
        return CatalogTable.create(self.spark, f"{database}.trades", schema)

    def new_ledger(self) -> Ledger:
        return Ledger(self.spark, self.scratch("ledger"))

    def lake_copy(self, grain: str = "day") -> ParquetTable:
        table = self.new_table(grain=grain)
        table.append(self.read("lake_trades"))
        return table

    def ledger_copy(self) -> Ledger:
        return self.new_ledger().seed(self.read("load_ledger"))

    def trades_backfill(self, **overrides: object) -> Backfill:
        """Build a job that backfills all trades into a new table, loading numeric overflows as null."""
        defaults = {
            "job_id": "migrate",
            "dataset": "trades",
            "span": self.span,
            "source": FileSource(
                self.spark, self.path("trades"), schemas.SOURCE_TRADES
            ),
            "target": self.new_table(),
            "ledger": self.new_ledger(),
            "lenient": True,
        }
        return Backfill(**defaults | overrides)
