"""Helpers for running streaming queries with exactly-once semantics.

On restart, Spark replays the micro-batch that was in progress when the query stopped. All writes
in this module are idempotent, so a replay produces the same result as a single delivery.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType
from pyspark.sql.streaming import StreamingQuery

from windlass.sinks.changelog import ChangeLog
from windlass.sinks.tables import DELIVERY_ID_COL, PartitionedTable

# Compact a change log once it reaches this many commits to keep reads cheap.
COMPACT_AT = 32


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, bytes_per_batch: int = 2**38
) -> DataFrame:
    """Read Parquet files from a directory or glob pattern as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(path)


def start(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch.

    ``trigger_interval`` is a processing-time interval such as ``"1 minute"``. If it is None, the
    query processes all available data and then stops.
    """
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def upsert_rows(change_log: ChangeLog, rows: DataFrame) -> None:
    """Upsert rows by key. Rows hold current values rather than deltas, so replays are safe."""
    change_log.commit(rows)
    change_log.compact_small(COMPACT_AT)


class IdempotentAppender:
    """Idempotently appends micro-batches to a table that batch loads may also write to.

    Rows are tagged with a delivery ID made of the query ID and batch ID. Only the first batch
    after startup can be a replay; any existing rows with its delivery ID are replaced.
    """

    def __init__(self, table: PartitionedTable, schema: StructType) -> None:
        table.prepare(schema)
        table.recover()
        if DELIVERY_ID_COL not in table.schema.names:
            table.add_column(DELIVERY_ID_COL, StringType())
        self._table = table
        self._may_be_replay = not table.is_empty()

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        query_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        delivery_id = f"{query_id}/{batch_id}"
        tagged_df = rows.withColumn(DELIVERY_ID_COL, F.lit(delivery_id))
        if self._may_be_replay:
            self._may_be_replay = False
            existing_df = self._table.read_partitions(self._table.partitions_of(rows))
            is_same_batch = F.col(DELIVERY_ID_COL).eqNullSafe(delivery_id)
            if not existing_df.filter(is_same_batch).isEmpty():
                self._table.rewrite(
                    tagged_df.unionByName(existing_df.filter(~is_same_batch))
                )
                return
        self._table.append(tagged_df)
