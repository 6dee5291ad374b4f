"""The results of :mod:`windlass.plans.transfers` in DuckDB's SQL."""

from windlass.plans.common_sql import (
    CSV_FIELDS,
    DAY,
    NORMALIZED,
    in_window,
    parsed_time,
    trimmed_number,
    within,
)

_OUTPUT_COLUMNS = "trade_id, dataset, trade_timestamp, price, volume"


def _between(start: str, end: str) -> str:
    return within(f"TIMESTAMP '{start}'", f"TIMESTAMP '{end}'")


def _build_overwrite_sql(start: str, end: str, partition_expr: str) -> str:
    return f"""
WITH batch AS (FROM {NORMALIZED} WHERE {_between(start, end)})
SELECT {_OUTPUT_COLUMNS} FROM batch
UNION ALL
SELECT {_OUTPUT_COLUMNS} FROM lake_trades
WHERE ({_between(start, end)} AND {partition_expr} IN (SELECT {partition_expr} FROM batch)) IS NOT TRUE
"""


FILE_WINDOW_SCAN_SQL = f"""
SELECT job_id, w.dataset, range_start, range_end, trade_id, trade_timestamp, price, volume
FROM load_ledger w JOIN trades t ON {in_window("t", "w")}
WHERE status IN ('PENDING', 'FAILED')
"""

TABLE_WINDOW_SCAN_SQL = f"""
SELECT * FROM lake_trades WHERE {_between("2025-02-08", "2025-02-10 06:00:00")}
"""

CAST_TIMESTAMPS_SQL = f"""
SELECT row_id, {parsed_time("s.trade_timestamp")} AS trade_timestamp,
       {parsed_time("s.dispatcher_time")} AS dispatcher_time
FROM staged_trades s
"""

CAST_DECIMALS_SQL = f"""
SELECT row_id, {trimmed_number("s.price", 18)} AS price, {trimmed_number("s.volume", 26)} AS volume
FROM staged_trades s
"""

NORMALIZE_SCHEMA_SQL = f"""
SELECT * REPLACE (make_timestamptz(epoch_us(ts)) AS ts,
                  {trimmed_number("value::VARCHAR", 18)} AS value)
FROM events
"""

CSV_HEADER_CHECK_SQL = f"""
WITH headers AS (
    SELECT file_name, any_value(fields) FILTER (line_no = 1) AS header
    FROM {CSV_FIELDS} GROUP BY file_name)
SELECT file_name, coalesce(list_sort(list_distinct(header)), []) AS available,
       list_contains(available, 'trade_timestamp') AS loadable,
       list_filter(['dispatcher_time', 'price', 'volume'],
                   lambda name: NOT list_contains(available, name)) AS absent_optional,
       data_lines, if(loadable, malformed, NULL) AS malformed_lines
FROM (SELECT file_name, header, count(*) FILTER (line_no <> 1) AS data_lines,
             count(*) FILTER (line_no <> 1 AND len(fields) IS DISTINCT FROM len(header))
                 AS malformed
      FROM {CSV_FIELDS} JOIN headers USING (file_name) GROUP BY ALL)
"""

QUARANTINE_STAGED_ROWS_SQL = f"""
SELECT row_id, dataset,
       list_filter([
           if({parsed_time("trade_timestamp")} IS NULL, 'trade_timestamp', NULL),
           if(dispatcher_time IS NOT NULL AND {parsed_time("dispatcher_time")} IS NULL,
              'dispatcher_time', NULL),
           if(price IS NOT NULL AND {trimmed_number("price", 18)} IS NULL, 'price', NULL),
           if(volume IS NOT NULL AND {trimmed_number("volume", 26)} IS NULL, 'volume', NULL)
       ], lambda name: name IS NOT NULL) AS bad_columns,
       trade_timestamp, dispatcher_time, price, volume
FROM staged_trades WHERE len(bad_columns) > 0
"""

SINK_APPEND_SQL = f"""
SELECT {_OUTPUT_COLUMNS} FROM lake_trades
UNION ALL
SELECT {_OUTPUT_COLUMNS} FROM {NORMALIZED}, range(2) WHERE {_between("2025-03-15", "2025-03-22")}
"""

SINK_CONCURRENT_APPENDS_SQL = f"""
SELECT {_OUTPUT_COLUMNS} FROM lake_trades
UNION ALL
SELECT {_OUTPUT_COLUMNS} FROM {NORMALIZED} WHERE {_between("2025-03-15", "2025-03-22")}
"""

SINK_OVERWRITE_PARTITIONS_SQL = _build_overwrite_sql("2025-03-08", "2025-03-15", DAY)

SINK_OVERWRITE_PARTIAL_RANGE_SQL = _build_overwrite_sql(
    "2025-01-29", "2025-02-10 06:00:00", f"date_trunc('month', {DAY})"
)

INDEXED_WINDOW_SCAN_SQL = f"""
FROM staged_trades WHERE {within("'2025-01-01'", "'2025-01-08'", parsed_time("trade_timestamp"))}
"""

_IN_DONE_WINDOW = (
    f"EXISTS (FROM load_ledger w WHERE status = 'DONE' AND {in_window('t', 'w')})"
)

READ_DURING_MIGRATION_SQL = f"""
SELECT 'destination' AS origin, * FROM lake_trades t WHERE {_IN_DONE_WINDOW}
UNION ALL
SELECT 'source', * FROM {NORMALIZED} t WHERE NOT {_IN_DONE_WINDOW}
"""
