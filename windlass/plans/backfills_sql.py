"""The results of :mod:`windlass.plans.backfills` in DuckDB's SQL."""

from windlass.plans.common_sql import (
    CSV_FIELDS,
    DAY,
    GRID,
    IN_BOUNDS,
    IN_RANGE,
    LATEST_FIRST,
    NORMALIZED,
    WINDOW_KEY,
    WINDOW_START,
    WINDOW_TOTALS,
    chunks,
    clock,
    exact_sum,
    mismatch_text,
    parsed_number,
    parsed_time,
    trimmed_number,
)

_RELOADED_TOTALS = f"""(
    SELECT range_start, range_end, count(*) FILTER (is_new) AS src, count(is_new) AS dst,
           {exact_sum("volume")} AS volume_sum
    FROM {GRID} LEFT JOIN (
        SELECT trade_timestamp, volume, true AS is_new FROM {NORMALIZED}
        UNION ALL
        SELECT trade_timestamp, volume, false FROM lake_trades
        WHERE {DAY} NOT IN (SELECT {DAY} FROM trades WHERE {IN_RANGE})) ON {IN_BOUNDS}
    GROUP BY ALL)"""

BACKFILL_SQL = f"""
SELECT range_start, range_end, 'DONE' AS status, n AS src_row_count, n AS dst_row_count,
       price_sum, volume_sum
FROM {WINDOW_TOTALS}
"""

BACKFILL_STOP_ON_ERROR_SQL = f"""
WITH windows AS (
    SELECT range_start, range_end, count(trade_id) AS n,
           count(*) FILTER (abs(price) >= 9999999999.999999995
                            OR abs(volume) >= 999999999999999999.999999995) AS unfit
    FROM {GRID} LEFT JOIN trades ON {IN_BOUNDS} GROUP BY ALL),
stop AS (SELECT min(range_start) AS stop FROM windows WHERE unfit > 0)
SELECT range_start, range_end,
       CASE WHEN range_start = stop THEN 'FAILED' WHEN range_start > stop THEN NULL
            ELSE 'DONE' END AS status,
       if(status = 'DONE', n, NULL) AS src_row_count, if(status = 'DONE', n, NULL) AS dst_row_count,
       if(status = 'FAILED', 'Unfit values in window=' || {WINDOW_KEY} || ': ' || unfit
                             || ' rows do not convert to the destination''s types', NULL)
           AS last_error,
       if(status = 'DONE', n, 0) AS rows_in_table
FROM windows, stop
"""

BACKFILL_COUNT_MISMATCH_SQL = f"""
SELECT range_start, range_end, if(src = dst, 'DONE', 'FAILED') AS status,
       if(src = dst, src, NULL) AS src_row_count, if(src = dst, dst, NULL) AS dst_row_count,
       if(src = dst, NULL, {mismatch_text("src", "dst")}) AS last_error
FROM {_RELOADED_TOTALS}
QUALIFY (range_start > min(range_start) FILTER (src <> dst) OVER ()) IS NOT TRUE
"""

BACKFILL_UNVALIDATED_SQL = f"""
SELECT range_start, range_end, 'DONE' AS status, src AS src_row_count, dst AS dst_row_count,
       volume_sum
FROM {_RELOADED_TOTALS}
"""

BACKFILL_EXECUTOR_PUBLISHING_SQL = BACKFILL_UNVALIDATED_SQL

BACKFILL_MONTH_RELOAD_SQL = f"""
SELECT range_start, range_end, 'DONE' AS status, n AS src_row_count,
       if(n > 0, n, count(trade_id)) AS dst_row_count,
       if(n > 0, loaded.volume_sum, {exact_sum("volume")}) AS volume_sum
FROM {WINDOW_TOTALS} loaded LEFT JOIN lake_trades ON {IN_BOUNDS}
GROUP BY range_start, range_end, n, loaded.volume_sum
"""

BACKFILL_CHANGED_GRID_SQL = f"""
WITH runs AS (
    SELECT range_start, range_end, min(run_no) AS run_no
    FROM (SELECT *, 1 AS run_no FROM {chunks(end="TIMESTAMP '2025-02-10 06:00:00'")}
          UNION ALL SELECT *, 2 FROM {chunks(days=14)})
    GROUP BY ALL)
SELECT range_start, range_end, run_no, 'DONE' AS status, count(trade_id) AS src_row_count,
       count(trade_id) AS dst_row_count, count(trade_id) AS rows_now
FROM runs LEFT JOIN trades ON {IN_BOUNDS} GROUP BY ALL
"""

BACKFILL_LONG_HISTORY_SQL = f"""
SELECT range_start, range_end, 'DONE' AS status,
       count(l_shipdate) AS src_row_count, count(l_shipdate) AS dst_row_count,
       {exact_sum(parsed_number("l_extendedprice::VARCHAR", 18))} AS price_sum,
       {exact_sum(parsed_number("l_quantity::VARCHAR", 26))} AS volume_sum
FROM {chunks("TIMESTAMP '1995-01-01'", "TIMESTAMP '2002-01-01'")}
LEFT JOIN lineitem ON l_shipdate >= range_start AND l_shipdate < range_end
GROUP BY ALL
"""

WINDOW_TRANSFORM_SQL = f"""
SELECT {WINDOW_START} AS range_start, dataset, trade_id, trade_timestamp, dispatcher_time,
       price, volume
FROM {NORMALIZED} WHERE {IN_RANGE}
QUALIFY row_number() OVER (PARTITION BY range_start, dataset, trade_id ORDER BY {LATEST_FIRST}) = 1
"""

BACKFILL_HOURLY_BARS_SQL = f"""
SELECT symbol, make_timestamptz(epoch_us(date_trunc('hour', {clock()}))) AS bar_start,
       first(price ORDER BY trade_timestamp, trade_id, price) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY trade_timestamp, trade_id, price) AS close_price,
       {exact_sum("volume")} AS volume_sum, count(*) AS trade_count,
       sum(price::DOUBLE * volume::DOUBLE) / sum(volume)::DOUBLE AS vwap
FROM {NORMALIZED} WHERE {IN_RANGE} AND symbol IS NOT NULL AND price > 0 AND volume > 0
GROUP BY ALL
"""


def _csv_value(column: str) -> str:
    return (
        f"nullif(line.fields[list_position(header.fields, '{column}')], '') AS {column}"
    )


BACKFILL_CSV_FILES_SQL = f"""
WITH texts AS (
    SELECT file_name, {_csv_value("dataset")}, {_csv_value("symbol")},
           {_csv_value("trade_timestamp")}, {_csv_value("price")}, {_csv_value("volume")}
    FROM {CSV_FIELDS} line JOIN {CSV_FIELDS} header USING (file_name)
    WHERE header.line_no = 1 AND line.line_no <> 1 AND len(line.fields) = len(header.fields))
FROM (SELECT file_name, dataset, symbol, {parsed_time("t.trade_timestamp")} AS trade_timestamp,
             {trimmed_number("t.price", 18)} AS price, {trimmed_number("t.volume", 26)} AS volume
      FROM texts t)
WHERE {IN_RANGE}
"""


def _point_value(pairs: str, key: str) -> str:
    """Build SQL to extract a tag or field, restoring escaped separators from control characters."""
    pair = f"list_filter({pairs}, lambda pair: split_part(pair, '=', 1) = '{key}')[-1]"
    value = f"translate(split_part({pair}, '=', 2), chr(1) || chr(2) || chr(3), ' ,=')"
    return f"nullif({value}, '') AS {key}"


BACKFILL_POINT_EXPORT_SQL = rf"""
WITH sections AS (
    SELECT string_split(replace(replace(replace(
               line_text, '\ ', chr(1)), '\,', chr(2)), '\=', chr(3)), ' ') AS parts,
           string_split(parts[1], ',')[1] AS measurement, string_split(parts[1], ',')[2:] AS tags,
           string_split(parts[2], ',') AS fields,
           if(regexp_full_match(parts[3], '[+-]?\d+'), TRY_CAST(parts[3] AS BIGINT), NULL) AS nanos
    FROM point_lines),
texts AS (
    SELECT nanos, {_point_value("tags", "dataset")}, {_point_value("tags", "symbol")},
           {_point_value("fields", "trade_id")}, {_point_value("fields", "price")},
           {_point_value("fields", "volume")}
    FROM sections
    WHERE measurement = 'trades' AND len(parts) = 3
      AND len(list_filter(tags || fields, lambda pair: len(string_split(pair, '=')) <> 2)) = 0)
FROM (SELECT TRY_CAST(regexp_extract(t.trade_id, '^([+-]?\d+)i$', 1) AS BIGINT) AS trade_id,
             dataset, symbol, make_timestamptz(nanos // 1000) AS trade_timestamp,
             {parsed_number("t.price", 18)} AS price, {parsed_number("t.volume", 26)} AS volume
      FROM texts t)
WHERE {IN_RANGE}
"""

INCREMENTAL_CATCH_UP_SQL = f"""
WITH runs AS (
    SELECT range_start, range_end, as_of,
           count(trade_id) FILTER (dispatcher_time IS NULL OR {clock("dispatcher_time")} < as_of)
               AS visible,
           count(trade_id) AS total
    FROM {GRID}
    JOIN unnest(['2025-02-01', '2025-03-01', '2025-04-01', '2025-04-15']::TIMESTAMP[]) runs(as_of)
      ON range_end <= as_of
    LEFT JOIN trades ON {IN_BOUNDS}
    GROUP BY ALL)
SELECT range_start, range_end, count(DISTINCT visible)::INT AS loads,
       min(visible) AS first_row_count, max(visible) AS last_row_count,
       max(total) - max(visible) AS unseen_rows
FROM runs GROUP BY ALL
"""

BACKFILL_CONCURRENT_WORKERS_SQL = f"""
SELECT range_start, range_end, 'DONE' AS status, n AS src_row_count, n AS dst_row_count,
       1::BIGINT AS claims, n AS rows_in_table
FROM {WINDOW_TOTALS}
"""
