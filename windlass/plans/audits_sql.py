"""The results of :mod:`windlass.plans.audits` in DuckDB's SQL."""

from windlass.plans.common_sql import (
    ALL_DATASETS,
    DAY,
    GRID,
    IN_RANGE,
    KEY,
    NORMALIZED,
    RANGE_END,
    RANGE_START,
    WINDOW_START,
    exact_sum,
    in_window,
    mismatch_text,
    window_row_count,
)

# Source and destination row counts for each version of each trade.
VERSION_COUNTS = f"""(
    SELECT dataset, trade_id, trade_timestamp, price, volume,
           count(*) FILTER (in_source) AS src, count(*) FILTER (NOT in_source) AS dst
    FROM (SELECT *, true AS in_source FROM {NORMALIZED} UNION ALL SELECT *, false FROM lake_trades)
    GROUP BY ALL)"""

SOURCE_PROFILE_SQL = f"""
SELECT dataset, count(*) AS row_count, count(DISTINCT trade_id) AS trade_count,
       count(*) - any_value(distinct_rows) AS repeated_rows,
       count(*) FILTER (trade_timestamp IS NULL) AS untimed_rows,
       count(*) FILTER (NOT {IN_RANGE}) AS outside_rows,
       count(*) FILTER (dispatcher_time < trade_timestamp) AS early_dispatch_rows,
       min(trade_timestamp) AS first_time, max(trade_timestamp) AS last_time,
       count(DISTINCT {DAY}) AS active_days
FROM trades
JOIN (SELECT dataset, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM trades) GROUP BY ALL)
    USING (dataset)
GROUP BY dataset
"""

PRECISION_LOSS_AUDIT_SQL = """
WITH numbers AS (
    SELECT dataset, trade_timestamp, 'price' AS column_name, price AS original,
           TRY_CAST(price AS DECIMAL(18, 8))::DECIMAL(38, 18) AS rounded FROM trades
    UNION ALL
    SELECT dataset, trade_timestamp, 'volume', volume,
           TRY_CAST(volume AS DECIMAL(26, 8))::DECIMAL(38, 18) FROM trades)
SELECT dataset, column_name, count(*) FILTER (original IS NULL) AS null_values,
       count(original) - count(rounded) AS oversized_values,
       count(*) FILTER (rounded = original) AS exact_values,
       count(*) FILTER (rounded <> original) AS rounded_values,
       coalesce(sum(rounded - original), 0)::DECIMAL(38, 18) AS net_error,
       min(trade_timestamp) FILTER (original IS NOT NULL AND rounded IS NULL) AS first_oversized_at
FROM numbers GROUP BY ALL
"""

RECONCILE_COUNTS_SQL = f"""
SELECT *, src_row_count = dst_row_count AS matched,
       if(matched, NULL, {mismatch_text("src_row_count", "dst_row_count")}) AS error_text
FROM (SELECT *, {window_row_count("trades", "w")} AS src_row_count,
             {window_row_count("lake_trades", "w")} AS dst_row_count
      FROM (FROM {ALL_DATASETS}, {GRID}) w)
"""

RECONCILE_VALUES_SQL = f"""
SELECT dataset, {DAY} AS trade_date, sum(src)::BIGINT AS src_rows, sum(dst)::BIGINT AS dst_rows,
       {exact_sum("volume * nullif(src, 0)")} AS src_volume,
       {exact_sum("volume * nullif(dst, 0)")} AS dst_volume,
       CASE WHEN dst_rows = 0 THEN 'source_only' WHEN src_rows = 0 THEN 'destination_only'
            WHEN src_rows <> dst_rows THEN 'count_differs'
            WHEN bool_or(src <> dst) THEN 'values_differ' ELSE 'equal' END AS verdict
FROM {VERSION_COUNTS} WHERE trade_timestamp IS NOT NULL GROUP BY 1, 2
"""

ROW_LEVEL_DIFF_SQL = f"""
SELECT dataset, trade_id,
       CASE WHEN sum(dst) = 0 THEN 'missing' WHEN sum(src) = 0 THEN 'surplus'
            WHEN min(least(src, dst)) > 0 THEN 'copies_differ' ELSE 'changed' END AS kind,
       sum(src)::BIGINT AS src_rows, sum(dst)::BIGINT AS dst_rows,
       sum(greatest(src - dst, 0))::BIGINT AS rows_to_add,
       sum(greatest(dst - src, 0))::BIGINT AS rows_to_remove
FROM {VERSION_COUNTS} GROUP BY 1, 2 HAVING bool_or(src <> dst)
"""

SAMPLED_SPOT_CHECK_SQL = f"""
SELECT dataset, range_start,
       row_number() OVER (PARTITION BY dataset, range_start
                          ORDER BY sha256(trade_id::VARCHAR))::INT AS sample_rank,
       trade_id, verdict
FROM (SELECT dataset, {WINDOW_START} AS range_start, trade_id,
             CASE WHEN sum(dst) = 0 THEN 'missing' WHEN min(least(src, dst)) > 0 THEN 'equal'
                  ELSE 'different' END AS verdict
      FROM {VERSION_COUNTS} WHERE {IN_RANGE} GROUP BY 1, 2, 3 HAVING sum(src) > 0)
QUALIFY sample_rank <= 5
"""

_SRC_DST_COUNTS = f"""{window_row_count("trades", "w")} AS src_rows,
    {window_row_count("lake_trades", "w")} AS dst_rows"""

MISMATCH_BISECTION_SQL = f"""
WITH RECURSIVE tree AS (
    SELECT dataset, range_start, range_end, 0 AS depth, {_SRC_DST_COUNTS}
    FROM (FROM {ALL_DATASETS}, {GRID}) w
    UNION ALL
    SELECT *, {_SRC_DST_COUNTS}
    FROM (SELECT dataset, if(first, range_start, middle) AS range_start,
                 if(first, middle, range_end) AS range_end, depth + 1
          FROM (SELECT *, date_diff('hour', range_start, range_end) AS hours,
                       range_start + to_hours(hours // 2) AS middle FROM tree),
               (VALUES (true), (false)) halves(first)
          WHERE src_rows <> dst_rows AND least(src_rows, dst_rows) > 0 AND hours > 1) w)
FROM tree
WHERE src_rows <> dst_rows
  AND (least(src_rows, dst_rows) = 0 OR date_diff('hour', range_start, range_end) = 1)
"""


def _single_timestamp_trades(table: str) -> str:
    return f"""(
    SELECT dataset, trade_id, epoch_us(min(trade_timestamp)) AS micros FROM {table}
    GROUP BY ALL HAVING count(DISTINCT trade_timestamp) = 1)"""


TIME_ZONE_SHIFT_AUDIT_SQL = f"""
WITH shifts AS (
    SELECT dataset, d.micros - s.micros AS shift, count(*) AS n
    FROM {_single_timestamp_trades("trades")} s JOIN {_single_timestamp_trades("lake_trades")} d USING (dataset, trade_id)
    GROUP BY ALL)
SELECT dataset, sum(n)::BIGINT AS compared_trades,
       sum(if(shift <> 0, n, 0))::BIGINT AS shifted_trades,
       first(shift ORDER BY n DESC, shift) AS common_shift_us, max(n) AS common_trades,
       common_shift_us <> 0 AND common_shift_us % 900000000 = 0 AS zone_suspect
FROM shifts GROUP BY dataset
"""

DESTINATION_GAPS_SQL = """
WITH gaps AS (
    SELECT dataset, trade_timestamp AS gap_start,
           lead(trade_timestamp) OVER (PARTITION BY dataset ORDER BY trade_timestamp) AS gap_end
    FROM lake_trades WHERE trade_timestamp IS NOT NULL
    QUALIFY epoch_us(gap_end) - epoch_us(gap_start) > 86400000000)
SELECT *, if(source_rows > 0, 'not_loaded', 'quiet_source') AS cause
FROM (SELECT *, (SELECT count(*) FROM trades t WHERE t.dataset = gaps.dataset
                 AND trade_timestamp > gap_start AND trade_timestamp < gap_end) AS source_rows
      FROM gaps)
"""

DAILY_COUNT_ANOMALIES_SQL = f"""
WITH days AS (
    SELECT dataset, trade_date, count(trade_id) AS row_count
    FROM (SELECT DISTINCT dataset, d::DATE AS trade_date
          FROM (SELECT DISTINCT dataset FROM lake_trades),
               range({RANGE_START}, {RANGE_END}, INTERVAL 1 DAY) days(d))
    LEFT JOIN (SELECT dataset, {DAY} AS trade_date, trade_id FROM lake_trades)
        USING (dataset, trade_date)
    GROUP BY ALL)
SELECT *, if(row_count > usual_rows, 'high', 'low') AS direction
FROM (SELECT *, list_sort(list(row_count) OVER (
                 PARTITION BY dataset ORDER BY trade_date
                 ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))[7] AS usual_rows
      FROM days)
WHERE trade_date >= '2025-01-15'
  AND (row_count - usual_rows) * (row_count - usual_rows) > 16 * (usual_rows + 1)
"""

TARGET_WINDOW_COUNTS_SQL = f"""
SELECT {KEY}, status, rows_now, rows_now - dst_row_count AS row_change
FROM (SELECT *, {window_row_count("lake_trades", "w")} AS rows_now FROM load_ledger w)
"""

LATE_ROWS_AFTER_DONE_SQL = f"""
SELECT job_id, w.dataset, range_start, range_end, count(*) AS window_rows,
       count(*) FILTER (dispatcher_time > started_at) AS late_rows,
       count(DISTINCT trade_id) FILTER (dispatcher_time > started_at) AS late_trades,
       min(dispatcher_time) FILTER (dispatcher_time > started_at) AS first_arrival,
       max(dispatcher_time) FILTER (dispatcher_time > started_at) AS last_arrival
FROM load_ledger w JOIN trades t ON {in_window("t", "w")}
WHERE status = 'DONE' GROUP BY ALL HAVING late_rows > 0
"""

_IN_DONE_WINDOW = (
    f"EXISTS (FROM load_ledger w WHERE status = 'DONE' AND {in_window('t', 'w')})"
)

UNLEDGERED_ROWS_SQL = f"""
SELECT dataset, count(*) FILTER (kind = 'untimed') AS untimed_rows,
       count(*) FILTER (kind = 'done') AS done_rows,
       count(*) FILTER (kind = 'unfinished') AS unfinished_rows,
       count(*) FILTER (kind = 'unknown') AS unknown_rows,
       min(trade_timestamp) FILTER (kind = 'unknown') AS first_unknown,
       max(trade_timestamp) FILTER (kind = 'unknown') AS last_unknown
FROM (SELECT dataset, trade_timestamp,
             CASE WHEN trade_timestamp IS NULL THEN 'untimed' WHEN {_IN_DONE_WINDOW} THEN 'done'
                  WHEN EXISTS (FROM load_ledger w WHERE {in_window("t", "w")}) THEN 'unfinished'
                  ELSE 'unknown' END AS kind
      FROM lake_trades t)
GROUP BY dataset
"""


def _count_unmatched_keys(table: str, other: str) -> str:
    keys = f"SELECT dataset, trade_id FROM {table} EXCEPT SELECT dataset, trade_id FROM {other}"
    return f"(SELECT count(*) FROM ({keys}) k WHERE k.dataset = d.dataset)"


CUTOVER_READINESS_SQL = f"""
SELECT *, uncovered_rows + missing_trades + surplus_trades + open_windows = 0 AS ready
FROM (SELECT *, {_count_unmatched_keys("trades", "lake_trades")} AS missing_trades,
             {_count_unmatched_keys("lake_trades", "trades")} AS surplus_trades,
             (SELECT count(*) FROM load_ledger w WHERE w.dataset = d.dataset AND status <> 'DONE')
                 AS open_windows
      FROM (SELECT dataset, count(*) AS source_rows, count(*) FILTER (NOT done) AS uncovered_rows
            FROM (SELECT dataset, {_IN_DONE_WINDOW} AS done FROM trades t) GROUP BY dataset) d)
"""

ALTERED_COLUMNS_SQL = f"""
WITH cells AS (
    SELECT dataset, trade_id, trade_timestamp, dispatcher_time, in_source,
           unnest(['symbol', 'side', 'price', 'volume', 'flags', 'route', 'note']) AS column_name,
           unnest([to_json([symbol]), to_json([side]), to_json([price::VARCHAR]),
                   to_json([volume::VARCHAR]), to_json([flags]), to_json([route]),
                   to_json([note])])::VARCHAR AS value
    FROM (SELECT *, true AS in_source FROM {NORMALIZED}
          UNION ALL SELECT *, false FROM lake_trades)),
deliveries AS (
    SELECT dataset, column_name, trade_timestamp,
           count(DISTINCT value) FILTER (in_source) = 1
               AND count(DISTINCT value) FILTER (NOT in_source) = 1 AS is_compared,
           is_compared AND count(DISTINCT value) = 2 AS is_altered
    FROM cells GROUP BY dataset, trade_id, trade_timestamp, dispatcher_time, column_name)
SELECT dataset, column_name, count(*) FILTER (is_compared) AS compared,
       count(*) FILTER (is_altered) AS altered,
       min(trade_timestamp) FILTER (is_altered) AS first_altered_at,
       max(trade_timestamp) FILTER (is_altered) AS last_altered_at
FROM deliveries GROUP BY ALL
"""
