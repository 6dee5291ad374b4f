"""The one result of :mod:`windlass.plans.estimates` that DuckDB's SQL can state exactly."""

from windlass.plans.common_sql import window_row_count

LOAD_DURATION_MODEL_SQL = f"""
WITH line AS (
    SELECT if(min(n) = max(n), 0, regr_slope(seconds, n)) AS seconds_per_row,
           avg(seconds) - seconds_per_row * avg(n) AS overhead_seconds
    FROM (SELECT src_row_count AS n, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS seconds
          FROM load_ledger WHERE status = 'DONE')
    WHERE n IS NOT NULL AND seconds > 0),
waiting AS (
    SELECT job_id, dataset, count(*) AS waiting_windows, sum(n)::BIGINT AS waiting_rows
    FROM (SELECT *, {window_row_count("trades", "w")} AS n FROM load_ledger w
          WHERE status IN ('PENDING', 'FAILED'))
    GROUP BY ALL)
SELECT waiting.*, overhead_seconds, seconds_per_row,
       overhead_seconds * waiting_windows + seconds_per_row * waiting_rows AS predicted_seconds
FROM waiting, line
"""
