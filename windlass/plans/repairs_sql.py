"""The results of :mod:`windlass.plans.repairs` in DuckDB's SQL."""

from windlass.plans.audits_sql import VERSION_COUNTS
from windlass.plans.common_sql import (
    DAY,
    LATEST_FIRST,
    NORMALIZED,
    RANGE_END,
    RANGE_START,
    exact_sum,
    in_window,
    parsed_time,
    window_row_count,
    trimmed_number,
)

REPAIR_DESTINATION_SQL = f"""
WITH slices AS (
    SELECT dataset, {DAY} AS trade_date, bool_or(src <> dst) AS differs, sum(src) AS src_rows,
           sum(dst) AS dst_rows, sum(volume * nullif(src, 0)) AS volume
    FROM {VERSION_COUNTS} GROUP BY 1, 2)
SELECT trade_date, count(*) FILTER (differs) AS slices_replaced,
       sum(if(differs, dst_rows, 0))::BIGINT AS rows_removed,
       sum(if(differs, src_rows, 0))::BIGINT AS rows_added,
       coalesce(sum(src_rows), 0)::BIGINT AS rows_after, {exact_sum("volume")} AS volume_after
FROM (SELECT d::DATE AS trade_date FROM range({RANGE_START}, {RANGE_END}, INTERVAL 1 DAY) days(d))
LEFT JOIN slices USING (trade_date)
GROUP BY trade_date
"""

REMOVE_APPEND_DUPLICATES_SQL = """
SELECT dataset, sum(dst)::BIGINT AS rows_before, sum(dst - kept)::BIGINT AS rows_removed,
       sum(kept)::BIGINT AS rows_after, count(*) FILTER (kept < dst) AS groups_trimmed
FROM (SELECT dataset, count(*) FILTER (NOT in_source) AS dst,
             least(dst, greatest(count(*) FILTER (in_source), 1)) AS kept
      FROM (SELECT dataset, trade_id, trade_timestamp, dispatcher_time, true AS in_source
            FROM trades
            UNION ALL
            SELECT dataset, trade_id, trade_timestamp, dispatcher_time, false FROM lake_trades)
      GROUP BY dataset, trade_id, trade_timestamp, dispatcher_time HAVING dst > 0)
GROUP BY dataset
"""


def _latest(table: str, alias: str) -> str:
    return f"""(
    SELECT dataset, trade_id, struct_pack(trade_timestamp, dispatcher_time, price, volume) AS {alias}
    FROM {table}
    QUALIFY row_number() OVER (PARTITION BY dataset, trade_id ORDER BY {LATEST_FIRST}) = 1)"""


UPSERT_LATEST_VERSIONS_SQL = f"""
SELECT dataset, trade_id, unnest(winner),
       CASE WHEN dst IS NULL THEN 'inserted' WHEN winner IS DISTINCT FROM dst THEN 'updated'
            ELSE 'kept' END AS outcome
FROM (SELECT *, if(src IS NULL OR dst.dispatcher_time > src.dispatcher_time
                   OR (dst.dispatcher_time IS NOT NULL AND src.dispatcher_time IS NULL),
                   dst, src) AS winner
      FROM {_latest(NORMALIZED, "src")}
      FULL JOIN {_latest("lake_trades", "dst")} USING (dataset, trade_id))
"""

FILL_FROM_STAGING_SQL = f"""
FROM (SELECT dataset, trade_id, row_id, symbol,
             {parsed_time("s.trade_timestamp")} AS trade_timestamp,
             {trimmed_number("s.price", 18)} AS price, {trimmed_number("s.volume", 26)} AS volume
      FROM staged_trades s
      ANTI JOIN trades USING (dataset, trade_id) ANTI JOIN lake_trades USING (dataset, trade_id))
WHERE trade_id IS NOT NULL AND trade_timestamp IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY dataset, trade_id)
"""

REPARTITION_DESTINATION_SQL = f"""
SELECT coalesce({DAY}::VARCHAR, 'unknown') AS partition_day, count(*) AS row_count,
       (count(*) + 999999) // 1000000 AS file_count, {exact_sum("volume")} AS volume_sum
FROM lake_trades GROUP BY 1
"""

ROLL_BACK_FAILED_WINDOWS_SQL = f"""
SELECT dataset, {DAY} AS trade_date, count(*) FILTER (goes) AS rows_removed,
       count(*) FILTER (NOT goes) AS rows_after
FROM (SELECT *, coalesce((
          SELECT bool_and(status = 'FAILED' AND NOT regexp_matches(
              coalesce(last_error, ''),
              '^(Rows outside window=|Unfit values in window=|Append refused for window=)'))
          FROM load_ledger w WHERE status <> 'PENDING' AND {in_window("stored", "w")}), false)
      AND EXISTS (
          FROM trades t
          WHERE (t.dataset, t.trade_id) = (stored.dataset, stored.trade_id)
            AND t.trade_timestamp = stored.trade_timestamp
            AND t.dispatcher_time IS NOT DISTINCT FROM stored.dispatcher_time) AS goes
      FROM lake_trades stored)
GROUP BY 1, 2 HAVING rows_removed > 0
"""

_TRADE_COLUMNS = """dataset, trade_id, symbol, side, trade_timestamp, dispatcher_time, price, volume,
    flags, route, note"""

PURGE_MIGRATED_SOURCE_SQL = f"""
WITH done AS (FROM load_ledger WHERE status = 'DONE'),
converted AS (
    SELECT * REPLACE (TRY_CAST(price AS DECIMAL(18, 8)) AS price,
                      TRY_CAST(volume AS DECIMAL(26, 8)) AS volume),
           (abs(trades.price) >= 9999999999.999999995
            OR abs(trades.volume) >= 999999999999999999.999999995) IS TRUE AS oversized
    FROM trades),
twinless AS MATERIALIZED (
    SELECT {_TRADE_COLUMNS}, oversized FROM converted
    EXCEPT ALL SELECT {_TRADE_COLUMNS}, false FROM lake_trades),
verdicts AS MATERIALIZED (
    SELECT job_id, dataset, range_start, range_end, {window_row_count("trades", "done")} AS src_rows,
           {window_row_count("twinless", "done")} AS missing_rows
    FROM done),
remaining AS MATERIALIZED (
    FROM trades t
    WHERE NOT EXISTS (FROM verdicts v WHERE missing_rows = 0 AND {in_window("t", "v")}))
SELECT *, missing_rows = 0 AS purged, {window_row_count("remaining", "verdicts")} AS rows_left
FROM verdicts
"""
