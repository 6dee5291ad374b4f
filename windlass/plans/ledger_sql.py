"""The results of :mod:`windlass.plans.ledger` in DuckDB's SQL."""

from string import ascii_lowercase, ascii_uppercase

from windlass.plans.audits_sql import VERSION_COUNTS
from windlass.plans.common_sql import (
    FINGERPRINT,
    GRID,
    IN_RANGE,
    KEY,
    RANGE_END,
    RANGE_START,
    CALL_REPLAY_CTES,
    WINDOW_START,
    window_row_count,
)


def _deciding_calls(call_type: str, sort_order: str) -> str:
    return f"""(
    SELECT {KEY}, calls AS call FROM ledger_calls calls WHERE call_type = '{call_type}'
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY call_id {sort_order}) = 1)"""


LEDGER_CLAIM_SQL = f"""
SELECT {KEY}, if(won, 'RUNNING', status) AS status,
       if(won, call.fingerprint, fingerprint) AS fingerprint,
       if(won, call.called_at, started_at) AS started_at,
       finished_at, src_row_count, dst_row_count, last_error, if(won, call.call_id, NULL) AS won_by
FROM (SELECT *, call.call_id IS NOT NULL
                AND coalesce(status, 'PENDING') IN ('PENDING', 'FAILED') AS won
      FROM load_ledger FULL JOIN {_deciding_calls("claim", "ASC")} USING ({KEY}))
"""

LEDGER_MARK_DONE_SQL = f"""
SELECT l.* REPLACE (if(call IS NULL, status, 'DONE') AS status,
                    if(call IS NULL, finished_at, call.called_at) AS finished_at,
                    if(call IS NULL, src_row_count, call.src_row_count) AS src_row_count,
                    if(call IS NULL, dst_row_count, call.dst_row_count) AS dst_row_count)
FROM load_ledger l LEFT JOIN {_deciding_calls("done", "DESC")} USING ({KEY})
"""

LEDGER_MARK_FAILED_SQL = f"""
SELECT l.* REPLACE (if(call IS NULL, status, 'FAILED') AS status,
                    if(call IS NULL, finished_at, call.called_at) AS finished_at,
                    if(call IS NULL, last_error, call.error_text) AS last_error)
FROM load_ledger l LEFT JOIN {_deciding_calls("failed", "DESC")} USING ({KEY})
"""

LEDGER_REPLAY_SQL = f"""
WITH RECURSIVE {CALL_REPLAY_CTES}
SELECT * EXCLUDE (step, call_id, effect) FROM replayed
"""

ATTEMPT_HISTORY_SQL = f"""
WITH RECURSIVE {CALL_REPLAY_CTES},
followed AS (
    SELECT calls.*, effect,
           min(calls.step) FILTER (call_type <> 'claim') OVER later AS end_step,
           max(calls.step) OVER (PARTITION BY calls.job_id, calls.dataset, calls.range_start,
                                              calls.range_end) AS last_step
    FROM calls JOIN steps USING (call_id)
    WINDOW later AS (PARTITION BY calls.job_id, calls.dataset, calls.range_start, calls.range_end
                     ORDER BY calls.step ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT call_id, {KEY}, worker,
       row_number() OVER (PARTITION BY {KEY} ORDER BY call_id)::INT AS attempt_no,
       coalesce(ending, 'open') AS outcome, epoch_us(ended_at) - epoch_us(called_at) AS duration_us,
       coalesce(end_step - 1, last_step) - step AS refused_claims
FROM followed
LEFT JOIN (SELECT {KEY}, step AS end_step, call_type AS ending, called_at AS ended_at FROM calls)
    USING ({KEY}, end_step)
WHERE effect = 'claim'
"""

RELEASE_STUCK_WINDOWS_SQL = f"""
SELECT * REPLACE ('FAILED' AS status, TIMESTAMPTZ '2025-04-10 00:00:00+00' AS finished_at,
                  'claim expired' AS last_error),
       {window_row_count("lake_trades", "w")} AS rows_in_lake
FROM load_ledger w
WHERE w.status = 'RUNNING'
  AND (started_at IS NULL OR started_at < TIMESTAMPTZ '2025-04-09 18:00:00+00')
"""

REOPEN_CHANGED_WINDOWS_SQL = f"""
SELECT {KEY}, 'PENDING' AS status, src_rows, dst_rows,
       CASE WHEN src_row_count IS NULL OR dst_row_count IS NULL THEN 'unrecorded'
            WHEN src_rows <> src_row_count THEN 'source_changed'
            WHEN dst_rows <> dst_row_count THEN 'destination_changed'
            WHEN src_rows <> dst_rows THEN 'never_matched' END AS reason
FROM (SELECT *, {window_row_count("trades", "w")} AS src_rows, {window_row_count("lake_trades", "w")} AS dst_rows
      FROM load_ledger w WHERE status = 'DONE')
WHERE reason IS NOT NULL
"""

JOB_PROGRESS_SQL = """
SELECT job_id, dataset, count(*) AS window_count,
       count(*) FILTER (status = 'DONE') AS done_windows,
       count(*) FILTER (status = 'RUNNING') AS running_windows,
       count(*) FILTER (status = 'FAILED') AS failed_windows,
       count(*) FILTER (status = 'PENDING') AS pending_windows,
       count(*) FILTER (status NOT IN ('DONE', 'RUNNING', 'FAILED', 'PENDING')) AS other_windows,
       coalesce(sum(dst_row_count) FILTER (status = 'DONE'), 0)::BIGINT AS rows_loaded,
       min(range_start) FILTER (status IN ('PENDING', 'FAILED')) AS resume_from,
       greatest(max(started_at), max(finished_at)) AS last_activity
FROM load_ledger GROUP BY ALL
"""

LEDGER_COVERAGE_GAPS_SQL = f"""
WITH done AS (FROM load_ledger WHERE status = 'DONE' AND range_start < range_end),
candidates AS (
    SELECT dataset, range_end AS gap_start FROM done WHERE range_end > {RANGE_START}
    UNION SELECT dataset, {RANGE_START} FROM load_ledger
    UNION SELECT dataset, {RANGE_START} FROM trades),
gaps AS (
    SELECT dataset, gap_start AS range_start,
           least((SELECT min(d.range_start) FROM done d
                  WHERE d.dataset = c.dataset AND d.range_start > gap_start), {RANGE_END})
               AS range_end
    FROM candidates c
    WHERE gap_start < {RANGE_END} AND NOT EXISTS (
        FROM done d WHERE d.dataset = c.dataset
                      AND d.range_start <= gap_start AND gap_start < d.range_end))
SELECT dataset, range_start AS gap_start, range_end AS gap_end,
       {window_row_count("trades", "gaps")} AS source_rows
FROM gaps
"""

LEDGER_OVERLAPS_SQL = """
WITH done AS (FROM load_ledger WHERE status = 'DONE' AND range_start < range_end)
SELECT dataset, a.job_id AS job_a, a.range_start AS start_a, a.range_end AS end_a,
       b.job_id AS job_b, b.range_start AS start_b, b.range_end AS end_b,
       epoch_us(least(end_a, end_b)) - epoch_us(greatest(start_a, start_b)) AS overlap_us
FROM done a JOIN done b USING (dataset)
WHERE overlap_us > 0 AND (start_a, end_a, job_a) < (start_b, end_b, job_b)
"""

FAILURE_SUMMARY_SQL = f"""
SELECT regexp_replace(translate(trim(split_part(last_error, chr(10), 1), ' '),
                                '{ascii_uppercase}', '{ascii_lowercase}'),
                      '[0-9]+', '#', 'g') AS signature,
       count(*) AS window_count, count(DISTINCT dataset) AS dataset_count,
       count(*) FILTER (status = 'FAILED') AS still_failed,
       count(*) FILTER (status = 'DONE') AS recovered, max(finished_at) AS last_finished_at
FROM load_ledger WHERE last_error IS NOT NULL GROUP BY ALL
"""

LOAD_THROUGHPUT_SQL = """
SELECT dataset, count(*) AS window_count, sum(src_row_count)::BIGINT AS rows_loaded,
       sum(micros) / 1e6 AS busy_seconds, rows_loaded / busy_seconds AS rows_per_second,
       list(micros ORDER BY micros)[(count(*) + 1) // 2] / 1e6 AS median_seconds,
       list(micros ORDER BY micros)[(95 * count(*) + 99) // 100] / 1e6 AS p95_seconds
FROM (SELECT *, epoch_us(finished_at) - epoch_us(started_at) AS micros FROM load_ledger)
WHERE status = 'DONE' AND src_row_count IS NOT NULL AND micros > 0
GROUP BY dataset
"""

FINGERPRINT_DRIFT_SQL = f"""
SELECT {KEY}, spec_id, {FINGERPRINT} AS expected,
       CASE WHEN expected IS NULL THEN 'no_settings' WHEN fingerprint IS NULL THEN 'unrecorded'
            WHEN fingerprint = expected THEN 'same' ELSE 'drifted' END AS verdict
FROM load_ledger
LEFT JOIN (FROM job_specs QUALIFY spec_id = max(spec_id) OVER (PARTITION BY job_id, dataset))
    USING (job_id, dataset)
WHERE status = 'DONE'
"""

ADOPT_LOADED_WINDOWS_SQL = f"""
WITH compared AS (
    SELECT dataset, {WINDOW_START} AS range_start, sum(src) AS n, bool_and(src = dst) AS equal
    FROM {VERSION_COUNTS} WHERE {IN_RANGE} GROUP BY 1, 2)
SELECT 'adopted' AS job_id, dataset, range_start, range_end,
       if(equal IS NOT false, 'DONE', 'PENDING') AS status,
       if(status = 'DONE', TIMESTAMPTZ '2025-04-10 00:00:00Z', NULL) AS started_at,
       started_at AS finished_at,
       if(status = 'DONE', coalesce(n, 0), NULL)::BIGINT AS src_row_count,
       src_row_count AS dst_row_count
FROM (FROM (SELECT DISTINCT dataset FROM compared), {GRID})
LEFT JOIN compared USING (dataset, range_start)
"""

PEAK_SOURCE_LOAD_SQL = f"""
WITH attempts AS (
    SELECT job_id, dataset, started_at,
           CASE WHEN status IN ('DONE', 'FAILED') THEN finished_at
                WHEN status = 'RUNNING' THEN started_at + INTERVAL 6 HOUR END AS finished_at
    FROM load_ledger
    UNION ALL
    SELECT claims.job_id, claims.dataset, called_at,
           called_at + coalesce(to_microseconds(duration_us), INTERVAL 6 HOUR)
    FROM ({ATTEMPT_HISTORY_SQL}) claims JOIN ledger_calls USING (call_id)),
loads AS (
    SELECT jdbc_url, started_at, finished_at
    FROM attempts JOIN (
        FROM job_specs
        QUALIFY spec_id = max(spec_id) OVER (PARTITION BY job_id, dataset)) USING (job_id, dataset)
    WHERE finished_at > started_at AND jdbc_url IS NOT NULL),
starts AS (
    SELECT jdbc_url, started_at,
           (SELECT count(*) FROM loads other
            WHERE other.jdbc_url = loads.jdbc_url AND other.started_at <= loads.started_at
              AND other.finished_at > loads.started_at) AS running
    FROM loads)
SELECT jdbc_url, count(*) AS load_count, max(running) AS peak_loads,
       first(started_at ORDER BY running DESC, started_at) AS first_peak_at
FROM starts GROUP BY jdbc_url
"""
