"""Destination tables managed by a Spark catalog."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from windlass.frames import empty_frame, quoted_col, quote_identifier
from windlass.jobs.errors import PartitionChanged
from windlass.operators.normalize import require_columns
from windlass.schemas import DATE, EVENT_TIME_COL
from windlass.session import session_settings
from windlass.sinks.tables import (
    ApprovalCallback,
    GRAINS,
    ParquetTable,
    Partition,
    PartitionedTable,
)
from windlass.storage import Folder, read_folders, shared_folder, store
from windlass.timerange import any_of

# Providers of Spark's built-in file-based tables, which ``writeTo`` does not support.
_FILE_PROVIDERS = ("parquet", "orc", "hive")
# Marker files: a rewrite is in progress while the first exists and the second does not.
_REWRITE_BEGUN = "begun.json"
_REWRITE_ENDED = "ended"


class CatalogTable(PartitionedTable):
    """An existing table addressed as ``catalog.database.table``.

    It is partitioned either by a date column ``utc_day`` or ``utc_month``, which writes fill in, or
    by the table format's own ``hours(time)``, ``days(time)`` or ``months(time)``. Further fields,
    such as a symbol or a bucket, may divide those partitions. A table laid out in any other way
    can be read and appended to, but not overwritten: that could erase rows outside the load.

    A plain Parquet table with nothing but that date column is loaded and rewritten as its folder
    is, by swapping staged files. All others are written through the catalog.
    """

    def __init__(
        self, spark: SparkSession, name: str, time_col: str = EVENT_TIME_COL
    ) -> None:
        name_parts = name.split(".")
        if len(name_parts) != 3 or not all(name_parts):
            raise ValueError(
                f"A table is addressed as catalog.database.table, not {name!r}"
            )
        self.name = name
        self._sql_name = ".".join(map(quote_identifier, name_parts))
        description = [
            row[:2] for row in spark.sql(f"DESC EXTENDED {self._sql_name}").collect()
        ]
        grain = enclosing_grain(description, time_col)
        super().__init__(spark, time_col, grain or "day")
        self.divided = partition_grain(description, time_col) is None
        self._overwritable = grain is not None
        metadata = dict(description)
        provider = metadata.get("Provider", "").lower()
        self._is_file_table = (
            name_parts[0].lower() == "spark_catalog" and provider in _FILE_PROVIDERS
        )
        is_plain_parquet = (
            provider == "parquet" and not self.divided and "Num Buckets" not in metadata
        )
        self._location = (
            metadata.get("Location")
            if self._is_file_table and is_plain_parquet
            else None
        )
        self._columns = spark.table(self._sql_name).schema
        require_columns(self._columns.names, [time_col])

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        schema: StructType,
        time_col: str = EVENT_TIME_COL,
        grain: str = "day",
    ) -> CatalogTable:
        """Create and return an empty Parquet table with a date partition column."""
        partition_col = f"utc_{grain}"
        table_schema = StructType(
            [*schema.toNullable(), StructField(partition_col, DATE)]
        )
        empty_frame(spark, table_schema).write.format("parquet").partitionBy(
            partition_col
        ).saveAsTable(name)
        return cls(spark, name, time_col)

    @property
    def schema(self) -> StructType:
        return StructType(
            [field for field in self._columns if field.name != self.partition_col]
        )

    def prepare(self, schema: StructType) -> None:
        require_columns(schema.names, [self.time_col])

    def add_column(
        self, name: str, data_type: DataType, comment: str | None = None
    ) -> None:
        column_ddl = StructType([self._new_field(name, data_type, comment)]).toDDL()
        self.spark.sql(f"ALTER TABLE {self._sql_name} ADD COLUMNS ({column_ddl})")
        self._columns = self.spark.table(self._sql_name).schema

    def read_partitions(self, partitions: Collection[Partition] | None) -> DataFrame:
        return self._read(
            F.lit(True) if partitions is None else self._in_partitions(partitions)
        )

    def as_folder(self) -> ParquetTable | None:
        if self._location is None:
            return None
        _, database, table = self.name.lower().split(".")
        catalog = self.spark._jsparkSession.sharedState().externalCatalog()
        partitions = catalog.listPartitions(
            database, table, self.spark._jvm.scala.Option.empty()
        )
        root_pattern = re.escape(self._location.rstrip("/"))
        default_location_matches = re.findall(
            rf"Values: \[(.*)\]\s+Location: {root_pattern}/\1\b",
            partitions.mkString("\n"),
        )
        # Reading the table directory directly would miss partitions with a custom location.
        return (
            _TableFolder(self, self._location)
            if len(default_location_matches) == partitions.size()
            else None
        )

    def rewrite(
        self,
        df: DataFrame,
        expected: int | None = None,
        partitions: Collection[Partition] | None = None,
        approve: ApprovalCallback = lambda: None,
    ) -> None:
        if table_folder := self.as_folder():
            table_folder.rewrite(df, expected, partitions, approve)
            return
        self.recover()
        folder = self._rewrites()
        rewrite_id = uuid.uuid4().hex
        input_files = set(df.inputFiles())
        try:
            staged_df = store(self._conform(df), folder.child(f"{rewrite_id}/rows"))
            partition_counts = dict(
                staged_df.groupBy(self.partition(staged_df).cast("string"))
                .count()
                .collect()
            )
            self._check_rewrite(partition_counts, expected, partitions)
            existing_files = set(
                self.read_partitions(partitions or partition_counts).inputFiles()
            )
            if set(map(dirname, existing_files - input_files)) & set(
                map(dirname, input_files)
            ):
                raise PartitionChanged(
                    f"Files of {self.name} changed before they were replaced"
                )
            approve()
        except Exception:
            folder.remove_own(rewrite_id)
            raise
        partitions_to_clear = set(partitions or ()) - set(partition_counts)
        manifest = {
            "filled": list(partition_counts),
            "emptied": list(partitions_to_clear),
            "files": sorted(existing_files),
        }
        folder.publish_text(f"{rewrite_id}/{_REWRITE_BEGUN}", json.dumps(manifest))
        self._overwrite_from(staged_df, partitions_to_clear)
        folder.write_text(f"{rewrite_id}/{_REWRITE_ENDED}")
        folder.remove_own(rewrite_id)

    def recover(self) -> None:
        """Complete any interrupted rewrites.

        Replaying a rewrite through the catalog, rather than by swapping files, raises
        ``PartitionChanged`` if an external writer has since added rows to its partitions.
        """
        if table_folder := self.as_folder():
            table_folder.recover()
        folder = self._rewrites()
        for rewrite_id in folder.names():
            files = folder.names(rewrite_id)
            if _REWRITE_BEGUN not in files or _REWRITE_ENDED in files:
                continue
            manifest = json.loads(folder.read_text(f"{rewrite_id}/{_REWRITE_BEGUN}"))
            staged_df = read_folders(
                self.spark, self.schema, [folder.child(f"{rewrite_id}/rows")]
            )
            # Table formats commit atomically, so only file tables can lose rows and need a replay.
            if self._is_file_table:
                current_df = self.read_partitions(
                    manifest["filled"] + manifest["emptied"]
                )
                new_rows_df = current_df.filter(
                    ~F.input_file_name().isin(manifest["files"])
                )
                if not new_rows_df.exceptAll(staged_df).isEmpty():
                    raise PartitionChanged(
                        f"{self.name} got new rows after an interrupted rewrite. Merge them with "
                        f"{folder.child(rewrite_id)}/rows, then add a file {_REWRITE_ENDED} beside that."
                    )
                self._overwrite_from(staged_df, manifest["emptied"])
            folder.write_text(f"{rewrite_id}/{_REWRITE_ENDED}")

    def register(self, partitions: Collection[Partition]) -> None:
        """Register partitions in the catalog and invalidate Spark's cached file listing."""
        if partitions:
            specs = " ".join(map(self._partition_spec, partitions))
            self.spark.sql(f"ALTER TABLE {self._sql_name} ADD IF NOT EXISTS {specs}")
        self.spark.catalog.refreshTable(self._sql_name)

    def _overwrite_from(
        self, staged_df: DataFrame, partitions_to_clear: Collection[Partition]
    ) -> None:
        self._save(staged_df, overwrite=True)
        for partition in partitions_to_clear:
            self._clear(partition)

    def _partition_spec(self, partition: Partition) -> str:
        value = (
            "NULL" if partition is None else f"DATE'{date.fromisoformat(partition)}'"
        )
        return f"PARTITION ({self.partition_col} = {value})"

    @property
    def _has_partition_col(self) -> bool:
        return self.partition_col in self._columns.names

    def _read(self, predicate: Column) -> DataFrame:
        self.spark.catalog.refreshTable(self._sql_name)
        return (
            self.spark.table(self._sql_name).filter(predicate).drop(self.partition_col)
        )

    def _read_between(self, bounds: Sequence[tuple[str, str]]) -> DataFrame:
        """Filter on the partition column, if any; table formats prune on the timestamp itself."""
        if not self._has_partition_col:
            return self._read(F.lit(True))
        column = F.col(self.partition_col)
        return self._read(
            any_of(column.between(*map(date.fromisoformat, pair)) for pair in bounds)
        )

    def _in_partitions(self, partitions: Collection[Partition]) -> Column:
        partition_dates = [
            date.fromisoformat(value) for value in partitions if value is not None
        ]
        if self._has_partition_col:
            column = F.col(self.partition_col)
            date_filter = column.isin(partition_dates)
        else:
            column = quoted_col(self.time_col)
            date_filter = self._in_ranges(map(self._range_from, partition_dates))
        return date_filter | column.isNull() if None in partitions else date_filter

    def _save(self, df: DataFrame, overwrite: bool) -> None:
        if overwrite and not self._overwritable:
            raise ValueError(
                f"{self.name} is not partitioned by day or month of {self.time_col}"
            )
        output_df = self._by_partition(df) if self._has_partition_col else df
        output_df = output_df.select(*map(quoted_col, self._columns.names))
        with self._writing(df.sparkSession):
            if self._is_file_table:
                output_df.write.insertInto(self._sql_name, overwrite=overwrite)
            elif overwrite:
                output_df.writeTo(self._sql_name).overwritePartitions()
            else:
                output_df.writeTo(self._sql_name).append()

    def _rewrites(self) -> Folder:
        table_hash = hashlib.sha256(self.name.lower().encode()).hexdigest()
        return Folder(self.spark, f"{shared_folder(self.spark)}/rewrites-{table_hash}")

    def _clear(self, partition: Partition) -> None:
        if not self._is_file_table:
            empty_df = empty_frame(self.spark, self._columns)
            empty_df.writeTo(self._sql_name).overwrite(self._in_partitions([partition]))
            return
        target = f"{self._sql_name} {self._partition_spec(partition)}"
        with session_settings(
            self.spark, {"spark.sql.sources.partitionOverwriteMode": "static"}
        ):
            empty_df = empty_frame(self.spark, self.schema)
            self.spark.sql(
                f"INSERT OVERWRITE {target} SELECT * FROM {{nothing}}", nothing=empty_df
            )


class _TableFolder(ParquetTable):
    """A catalog table's data directory. The schema and partition list stay in the catalog."""

    def __init__(self, table: CatalogTable, location: str) -> None:
        super().__init__(table.spark, location, table.time_col, table.grain)
        self._table = table

    @property
    def schema(self) -> StructType:
        return self._table.schema

    def prepare(self, schema: StructType) -> None:
        self._table.prepare(schema)

    def add_column(
        self, name: str, data_type: DataType, comment: str | None = None
    ) -> None:
        self._table.add_column(name, data_type, comment)

    def _swap(
        self, old_files: set[str], new_files: Mapping[str, str], *checks: Callable
    ) -> None:
        with self._registering(new_files):
            super()._swap(old_files, new_files, *checks)

    def _move_in(self, new_files: Mapping[str, str], approve: ApprovalCallback) -> None:
        with self._registering(new_files):
            super()._move_in(new_files, approve)

    @contextmanager
    def _registering(self, new_files: Mapping[str, str]) -> Iterator[None]:
        """Register partitions up front, so recovery of an interrupted swap does not have to."""
        self._table.register(
            {self._partition_of(dirname(file)) for file in new_files.values()}
        )
        yield
        self._table.register(())


def _partition_fields(description: Sequence[tuple[str, str]]) -> list[str]:
    """Parse the partition columns or partition transforms from ``DESCRIBE TABLE`` output."""
    fields, in_partition_section = [], False
    for col_name, data_type in description:
        if col_name in ("# Partition Information", "# Partitioning"):
            in_partition_section = True
        elif not col_name:
            in_partition_section = False
        elif in_partition_section and col_name != "# col_name":
            fields.append(
                data_type if re.fullmatch(r"Part \d+", col_name) else col_name
            )
    return fields


def partition_grain(
    description: Sequence[tuple[str, str]], time_col: str
) -> str | None:
    """Return the grain if the table is partitioned only by day or month, otherwise None."""
    fields = _partition_fields(description)
    for grain in GRAINS:
        if fields in ([f"utc_{grain}"], [f"{grain}s({time_col})"]):
            return grain
    return None


def enclosing_grain(
    description: Sequence[tuple[str, str]], time_col: str
) -> str | None:
    """Return the finest grain at which every partition fits within a single period, or None."""
    fields = set(_partition_fields(description))
    if fields & {"utc_day", f"hours({time_col})", f"days({time_col})"}:
        return "day"
    return "month" if fields & {"utc_month", f"months({time_col})"} else None
