"""The results of :mod:`windlass.plans.bulk_loads` in DuckDB's SQL."""

from windlass.plans.common_sql import (
    DAY,
    GRID,
    IN_BOUNDS,
    KEY,
    SOURCE_DATASETS,
    SPEC_WINDOWS,
    in_window,
    window_row_count,
)

BACKFILL_APPEND_SQL = f"""
SELECT dataset, range_start, range_end, if(old > 0, 'FAILED', 'DONE') AS status,
       if(old > 0, NULL, new) AS src_row_count, if(old > 0, NULL, new) AS dst_row_count,
       if(old > 0, old, new) AS rows_after
FROM (SELECT *, {window_row_count("lake_trades", "w")} AS old, {window_row_count("trades", "w")} AS new
      FROM (FROM {SOURCE_DATASETS}, {GRID}) w)
"""

BACKFILL_OUT_OF_WINDOW_GUARD_SQL = f"""
SELECT *, if(stray_rows > 0, 'FAILED', 'DONE') AS status,
       if(stray_rows > 0, 0, extracted_rows) AS rows_in_table
FROM (SELECT w.dataset, range_start, range_end, count(trade_id) AS extracted_rows,
             count(trade_id) FILTER ({IN_BOUNDS} IS NOT TRUE) AS stray_rows
      FROM (FROM {SOURCE_DATASETS}, {GRID}) w
      LEFT JOIN trades t ON {in_window("t", "w", "dispatcher_time")}
      GROUP BY ALL)
"""

BACKFILL_RETRY_LEDGER_SQL = f"""
WITH claimed AS (FROM load_ledger WHERE status IN ('PENDING', 'FAILED')),
loaded AS (
    SELECT dataset, trade_timestamp, {DAY} AS day FROM trades t
    WHERE EXISTS (FROM claimed w WHERE {in_window("t", "w")})),
destination AS (
    FROM loaded
    UNION ALL
    FROM (SELECT dataset, trade_timestamp, {DAY} AS day FROM lake_trades) t
    WHERE NOT (EXISTS (FROM claimed w WHERE {in_window("t", "w")})
               AND EXISTS (FROM loaded WHERE loaded.dataset = t.dataset AND loaded.day = t.day)))
SELECT *, if(src_rows = dst_rows, 'DONE', 'FAILED') AS status
FROM (SELECT {KEY}, {window_row_count("trades", "w")} AS src_rows,
             {window_row_count("destination", "w")} AS dst_rows
      FROM claimed w)
"""

BACKFILL_CONFIGURED_JOBS_SQL = f"""
WITH windows AS (
    SELECT spec_id, {window_row_count("trades", "w")} AS n FROM {SPEC_WINDOWS} w
    WHERE job_id <> '' AND dataset <> '' AND spec_start < spec_end
      AND coalesce(write_mode, 'append') IN ('overwrite_partitions', 'append')),
totals AS (
    SELECT spec_id, count(*) AS window_count, count(*) FILTER (n = 0) AS empty_windows,
           sum(n)::BIGINT AS src_row_count, sum(n)::BIGINT AS dst_row_count,
           max(n) AS largest_window_rows
    FROM windows GROUP BY spec_id)
SELECT spec_id, if(window_count IS NULL, 'REJECTED', 'DONE') AS outcome, totals.* EXCLUDE (spec_id)
FROM job_specs LEFT JOIN totals USING (spec_id)
"""
