"""The results of :mod:`windlass.plans.streams` in DuckDB's SQL, over whole tables."""

from windlass.plans.common_sql import (
    DAY,
    LATEST_FIRST,
    NORMALIZED,
    CALL_REPLAY_CTES,
    WINDOW_START,
    clock,
    exact_sum,
    in_window,
)

STREAM_INGEST_SQL = f"""
SELECT dataset, {DAY} AS trade_date, count(*) AS row_count,
       {exact_sum("price")} AS price_sum, {exact_sum("volume")} AS volume_sum
FROM {NORMALIZED} WHERE trade_timestamp IS NOT NULL GROUP BY ALL
"""

STREAM_UPSERT_TRADES_SQL = f"""
SELECT dataset, trade_id, trade_timestamp, dispatcher_time, price, volume FROM {NORMALIZED}
QUALIFY row_number() OVER (PARTITION BY dataset, trade_id ORDER BY {LATEST_FIRST}) = 1
"""

STREAM_LATE_ROW_CAPTURE_SQL = f"""
SELECT t.dataset, trade_id, trade_timestamp, dispatcher_time,
       count(*) AS done_windows, max(started_at) AS last_read_at
FROM (SELECT *, row_number() OVER () AS row_no FROM trades) t
JOIN load_ledger w ON {in_window("t", "w")}
WHERE status = 'DONE' AND started_at IS NOT NULL
GROUP BY row_no, t.dataset, trade_id, trade_timestamp, dispatcher_time
HAVING dispatcher_time > last_read_at
"""

STREAM_WINDOW_COUNTS_SQL = f"""
SELECT dataset, range_start, range_end, count(*) AS src_row_count,
       count(*) FILTER ({clock("dispatcher_time")} >= range_end) AS after_close_rows,
       max(dispatcher_time) AS last_arrival
FROM (SELECT *, {WINDOW_START} AS range_start,
             least(range_start + INTERVAL 7 DAY, last_day(range_start) + INTERVAL 1 DAY)
                 AS range_end
      FROM trades WHERE trade_timestamp IS NOT NULL)
GROUP BY ALL
"""

STREAM_RECONCILE_SQL = f"""
SELECT dataset, {DAY} AS trade_date, count(*) FILTER (sign = 1) AS src_rows,
       count(*) FILTER (sign = -1) AS dst_rows,
       {exact_sum("coalesce(volume, 0) * sign")} AS volume_gap
FROM (SELECT *, 1 AS sign FROM {NORMALIZED} UNION ALL SELECT *, -1 FROM lake_trades)
WHERE trade_timestamp IS NOT NULL
GROUP BY 1, 2 HAVING src_rows <> dst_rows OR volume_gap <> 0
"""

STREAM_JOB_PROGRESS_SQL = f"""
WITH RECURSIVE {CALL_REPLAY_CTES}
FROM (SELECT job_id, dataset, count(*) FILTER (status = 'DONE') AS done_windows,
             count(*) FILTER (status = 'RUNNING') AS running_windows,
             count(*) FILTER (status = 'FAILED') AS failed_windows,
             count(*) FILTER (status NOT IN ('DONE', 'RUNNING', 'FAILED')) AS other_windows
      FROM replayed GROUP BY ALL)
JOIN (SELECT job_id, dataset, count(*) FILTER (effect = 'claim') AS granted_claims,
             count(*) FILTER (effect = 'refused') AS refused_claims
      FROM steps GROUP BY ALL) USING (job_id, dataset)
"""
