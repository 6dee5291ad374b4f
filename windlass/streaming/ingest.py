"""Streaming trade ingestion. No watermarks are used, so late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from windlass.operators.ledger_audits import index_finished_pieces, find_missed_rows
from windlass.operators.normalize import normalize_schema
from windlass.operators.versions import get_latest_trades, trade_order_columns
from windlass.schemas import TIMESTAMP, LAKE_TRADES, LONG, TRADE_KEY, schema_of
from windlass.sinks.changelog import ChangeLog
from windlass.sinks.tables import PartitionedTable
from windlass.streaming.delivery import IdempotentAppender, upsert_rows, start


def ingest_trades(
    trades_df: DataFrame,
    target: PartitionedTable,
    quarantine: PartitionedTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Normalize trades and append them to ``target`` exactly once.

    Trades with a null event time are appended to ``quarantine`` unchanged instead.
    """
    append_to_target = IdempotentAppender(
        target, normalize_schema(trades_df, lenient=True).schema
    )
    append_to_quarantine = IdempotentAppender(quarantine, trades_df.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        has_event_time = target.instant(batch_df).isNotNull()
        append_to_target(
            normalize_schema(batch_df.filter(has_event_time), lenient=True), batch_id
        )
        append_to_quarantine(batch_df.filter(~has_event_time), batch_id)

    return start(trades_df, checkpoint_dir, process_batch, trigger_interval)


def current_trades(
    spark: SparkSession, path: str, schema: StructType = LAKE_TRADES
) -> ChangeLog:
    """Return the target table for :func:`upsert_trades`.

    The table keeps the latest version of each trade, regardless of arrival order.
    """
    return ChangeLog(spark, path, schema, TRADE_KEY, trade_order_columns(schema))


def upsert_trades(
    trades_df: DataFrame,
    table: ChangeLog,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert incoming trades into a table returned by :func:`current_trades`.

    Write cost depends only on batch size: each batch's latest versions are stored, then merged
    with older versions on read or during compaction. The query keeps no per-trade state.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upsert_rows(table, get_latest_trades(batch_df))

    return start(
        normalize_schema(trades_df, lenient=True),
        checkpoint_dir,
        process_batch,
        trigger_interval,
    )


def capture_late_rows(
    trades_df: DataFrame,
    ledger_df: DataFrame,
    target: PartitionedTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append late-arriving trades to ``target``.

    A trade is late if it arrived after all completed windows covering it were read. The check
    uses a snapshot of ``ledger_df`` taken when the query starts.
    """
    completed_index = index_finished_pieces(ledger_df)
    audit_schema = schema_of(done_windows=LONG, last_read_at=TIMESTAMP)
    append_to_target = IdempotentAppender(
        target, StructType([*trades_df.schema, *audit_schema])
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_to_target(find_missed_rows(batch_df, completed_index), batch_id)

    return start(trades_df, checkpoint_dir, process_batch, trigger_interval)
