"""Resumable, validated, time-windowed table backfills on Apache Spark."""

from windlass.jobs.backfill import Backfill
from windlass.jobs.bulk import BulkLoad
from windlass.jobs.errors import (
    BackfillError,
    ClaimLost,
    PartitionChanged,
    WindowsStillRunning,
)
from windlass.jobs.widening import ColumnFill
from windlass.operators.normalize import TradeColumns
from windlass.sinks.catalog import CatalogTable
from windlass.sinks.destination import Destination
from windlass.sinks.ledger import Ledger
from windlass.sinks.tables import ParquetTable
from windlass.sources.base import Source
from windlass.sources.files import FileSource, FrameSource, TableSource
from windlass.timerange import TimeRange

__all__ = [
    "Backfill",
    "BackfillError",
    "BulkLoad",
    "CatalogTable",
    "ClaimLost",
    "ColumnFill",
    "Destination",
    "FileSource",
    "FrameSource",
    "Ledger",
    "ParquetTable",
    "PartitionChanged",
    "Source",
    "TableSource",
    "TimeRange",
    "TradeColumns",
    "WindowsStillRunning",
]
