"""Schema definitions for the tables that a migration reads and maintains."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

PRICE_TYPE = DecimalType(18, 8)
VOLUME_TYPE = DecimalType(26, 8)
SUM_TYPE = DecimalType(38, 8)
SOURCE_NUMBER_TYPE = DecimalType(38, 18)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _trades_schema(price_type: DataType, volume_type: DataType) -> StructType:
    return schema_of(
        trade_id=LONG,
        dataset=TEXT,
        symbol=TEXT,
        side=TEXT,
        trade_timestamp=TIMESTAMP,
        dispatcher_time=TIMESTAMP,
        price=price_type,
        volume=volume_type,
        flags=ArrayType(TEXT),
        route=schema_of(gateway=TEXT, hops=INT),
        note=TEXT,
    )


SOURCE_TRADES = _trades_schema(SOURCE_NUMBER_TYPE, SOURCE_NUMBER_TYPE)
LAKE_TRADES = _trades_schema(PRICE_TYPE, VOLUME_TYPE)

STAGED_TRADES = schema_of(
    row_id=LONG,
    trade_id=LONG,
    dataset=TEXT,
    symbol=TEXT,
    trade_timestamp=TEXT,
    dispatcher_time=TEXT,
    price=TEXT,
    volume=TEXT,
)

JOB_SPECS = schema_of(
    spec_id=LONG,
    job_id=TEXT,
    dataset=TEXT,
    window_mode=TEXT,
    start_text=TEXT,
    end_text=TEXT,
    chunk_days=INT,
    source_type=TEXT,
    jdbc_url=TEXT,
    db_user=TEXT,
    driver=TEXT,
    fetch_size=INT,
    query_template=TEXT,
    target_table=TEXT,
    write_mode=TEXT,
)

LEDGER = schema_of(
    job_id=TEXT,
    dataset=TEXT,
    range_start=TIMESTAMP_NTZ,
    range_end=TIMESTAMP_NTZ,
    status=TEXT,
    fingerprint=TEXT,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    src_row_count=LONG,
    dst_row_count=LONG,
    last_error=TEXT,
)

# A ledger entry plus the call that last updated it and its claim's fencing token and renewal time.
FENCE, RENEWED = "fence", "renewed_at"
LEDGER_CHANGES = StructType(
    [*LEDGER, *schema_of(call_id=LONG, worker=TEXT, fence=LONG, renewed_at=TIMESTAMP)]
)

LEDGER_CALLS = schema_of(
    call_id=LONG,
    job_id=TEXT,
    dataset=TEXT,
    range_start=TIMESTAMP_NTZ,
    range_end=TIMESTAMP_NTZ,
    call_type=TEXT,
    called_at=TIMESTAMP,
    worker=TEXT,
    fingerprint=TEXT,
    src_row_count=LONG,
    dst_row_count=LONG,
    error_text=TEXT,
)

CSV_LINES = schema_of(file_name=TEXT, line_no=INT, line_text=TEXT)
POINT_LINES = schema_of(line_id=LONG, line_text=TEXT)

EVENT_TIME_COL = "trade_timestamp"
ARRIVAL_TIME_COL = "dispatcher_time"

BOUNDS = ("range_start", "range_end")
JOB_KEY = ("job_id", "dataset")
WINDOW_KEY = (*JOB_KEY, *BOUNDS)
TRADE_KEY = ("dataset", "trade_id")

# Deduplication key: identifies one delivery of a trade, even if it was appended more than once.
DELIVERY_KEY = (*TRADE_KEY, EVENT_TIME_COL, ARRIVAL_TIME_COL)
