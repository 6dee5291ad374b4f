"""The results of :mod:`windlass.plans.planning` in DuckDB's SQL."""

from windlass.plans.common_sql import (
    ROW_BUDGET,
    DAY,
    FINGERPRINT,
    GRID,
    IN_RANGE,
    KEY,
    PARSED_SPECS,
    RANGE_END,
    RANGE_START,
    SOURCE_DATASETS,
    SPEC_MONTHS,
    SPEC_WINDOWS,
    WINDOW_KEY,
    bound_text,
    window_row_count,
)

_TEMPLATE_TOKEN = r"[^{}]+|\{\{|\}\}|\{start\}|\{end\}"
_VALID_TEMPLATE = f"regexp_full_match(query_template, '({_TEMPLATE_TOKEN})*')"

VALIDATE_RANGES_SQL = f"""
SELECT spec_id, spec_start AS range_start, spec_end AS range_end, reason IS NULL AS is_valid, reason
FROM (SELECT *, CASE WHEN start_text IS NULL OR end_text IS NULL THEN 'missing'
                     WHEN NOT (suffix(start_text, 'Z') AND suffix(end_text, 'Z')) THEN 'not_utc'
                     WHEN spec_start IS NULL OR spec_end IS NULL THEN 'malformed'
                     WHEN spec_end <= spec_start THEN 'not_increasing' END AS reason
      FROM {PARSED_SPECS})
"""

VALIDATE_JOB_SPECS_SQL = rf"""
SELECT spec_id,
       list_filter([
           if(job_id <> '', NULL, 'job_id'),
           if(dataset <> '', NULL, 'dataset'),
           if(window_mode = 'monthly_chunks', NULL, 'window_mode'),
           if(chunk_days <= 0, 'chunk_days', NULL),
           if(source_type = 'jdbc', NULL, 'source_type'),
           if(jdbc_url <> '', NULL, 'jdbc_url'),
           if(db_user <> '', NULL, 'db_user'),
           if({_VALID_TEMPLATE}, NULL, 'query_template'),
           if(regexp_full_match(target_table, '[^.]+\.[^.]+\.[^.]+'), NULL, 'target_table'),
           if(write_mode NOT IN ('overwrite_partitions', 'append'), 'write_mode', NULL)
       ], lambda name: name IS NOT NULL) AS faults,
       EXISTS (FROM job_specs newer WHERE newer.job_id = s.job_id AND newer.dataset = s.dataset
                                      AND newer.spec_id > s.spec_id) AS superseded
FROM job_specs s
"""

MONTH_WINDOWS_SQL = f"""
SELECT spec_id, month_start AS range_start, month_end AS range_end FROM {SPEC_MONTHS}
"""

SPLIT_WINDOWS_SQL = f"""
SELECT spec_id, row_number() OVER (PARTITION BY spec_id ORDER BY range_start)::INT AS piece_no,
       range_start, least(range_start + step, spec_end) AS range_end
FROM (SELECT *, to_days(least(days, 4000000)) AS step FROM {PARSED_SPECS} WHERE days > 0),
     unnest(range(spec_start, spec_end, step)) starts(range_start)
"""

MONTHLY_CHUNK_WINDOWS_SQL = f"""
SELECT spec_id, row_number() OVER (PARTITION BY spec_id ORDER BY range_start)::INT AS window_no,
       range_start, range_end
FROM {SPEC_WINDOWS}
"""

WINDOW_MANIFEST_SQL = f"""
SELECT spec_id, range_start, range_end, {WINDOW_KEY} AS window_key, {FINGERPRINT} AS fingerprint
FROM {SPEC_WINDOWS}
"""

WINDOW_QUERY_TEXTS_SQL = f"""
SELECT spec_id, range_start, range_end,
       CASE WHEN query_template = '' THEN ''
            WHEN {_VALID_TEMPLATE} THEN array_to_string(list_transform(
                regexp_extract_all(query_template, '{_TEMPLATE_TOKEN}'),
                lambda token: CASE token WHEN '{{start}}' THEN {bound_text("range_start", "Z")}
                                         WHEN '{{end}}' THEN {bound_text("range_end", "Z")}
                                         WHEN '{{{{' THEN '{{' WHEN '}}}}' THEN '}}'
                                         ELSE token END), '') END AS query_text
FROM {SPEC_WINDOWS}
"""

SOURCE_WINDOW_COUNTS_SQL = f"""
SELECT spec_id, range_start, range_end, {window_row_count("trades", "w")} AS src_row_count
FROM {SPEC_WINDOWS} w
"""

PENDING_WINDOWS_SQL = f"""
SELECT spec_id, {KEY}, status AS prior_status
FROM {SPEC_WINDOWS} LEFT JOIN load_ledger USING ({KEY})
WHERE job_id IS NOT NULL AND dataset IS NOT NULL
  AND (status IS NULL OR status IN ('PENDING', 'FAILED'))
"""

CHUNK_DAYS_ADVICE_SQL = f"""
WITH sizes AS (
    SELECT dataset, n, month({DAY}), (day({DAY}) - 1) // n, count(*) AS window_rows
    FROM trades, range(1, 32) lengths(n) WHERE {IN_RANGE} GROUP BY ALL),
largest AS (SELECT dataset, n, max(window_rows) AS largest_window_rows FROM sizes GROUP BY ALL)
SELECT dataset, n::INT AS chunk_days, largest_window_rows <= {ROW_BUDGET} AS fits,
       (SELECT count(*) FROM range({RANGE_START}, {RANGE_END}, INTERVAL 1 DAY) days(d)
        WHERE (day(d) - 1) % n = 0) AS window_count,
       largest_window_rows
FROM largest
QUALIFY n = coalesce(max(n) FILTER (fits) OVER (PARTITION BY dataset), 1)
"""

ADAPTIVE_WINDOW_SPLIT_SQL = f"""
WITH RECURSIVE tree AS (
    SELECT dataset, range_start, range_end, 0 AS depth, {window_row_count("trades", "w")} AS row_count
    FROM (FROM {SOURCE_DATASETS}, {GRID}) w
    UNION ALL
    SELECT *, {window_row_count("trades", "w")}
    FROM (SELECT dataset, if(first, range_start, middle) AS range_start,
                 if(first, middle, range_end) AS range_end, depth + 1
          FROM (SELECT *, date_diff('second', range_start, range_end) AS seconds,
                       range_start + to_seconds(seconds // 2) AS middle FROM tree),
               (VALUES (true), (false)) halves(first)
          WHERE row_count > {ROW_BUDGET} AND seconds > 1) w)
FROM tree WHERE row_count <= {ROW_BUDGET} OR date_diff('second', range_start, range_end) <= 1
"""

PACK_WINDOWS_INTO_BATCHES_SQL = f"""
WITH RECURSIVE waiting AS (
    SELECT {KEY}, {window_row_count("trades", "w")} AS source_rows,
           row_number() OVER (PARTITION BY job_id, dataset ORDER BY range_start, range_end) AS step
    FROM load_ledger w WHERE status IN ('PENDING', 'FAILED')),
packed AS (
    SELECT *, 1 AS batch_no, source_rows AS filled FROM waiting WHERE step = 1
    UNION ALL
    SELECT w.*, batch_no + (filled + w.source_rows > {ROW_BUDGET})::INT,
           w.source_rows + if(filled + w.source_rows > {ROW_BUDGET}, 0, filled)
    FROM packed p JOIN waiting w
      ON w.job_id = p.job_id AND w.dataset = p.dataset AND w.step = p.step + 1)
SELECT {KEY}, source_rows, batch_no,
       max(filled) OVER (PARTITION BY job_id, dataset, batch_no) AS batch_rows
FROM packed
"""

SHARED_TARGET_DAYS_SQL = f"""
WITH loaded AS (
    SELECT spec_id, dataset, target_table, write_mode IS DISTINCT FROM 'append' AS overwrites,
           unnest(range(date_trunc('month', spec_start)::TIMESTAMP, spec_end, INTERVAL 1 DAY)) AS d
    FROM (FROM {PARSED_SPECS} QUALIFY spec_id = max(spec_id) OVER (PARTITION BY job_id, dataset))
    WHERE job_id <> '' AND dataset <> '' AND window_mode = 'monthly_chunks' AND days > 0
      AND coalesce(write_mode, 'append') IN ('append', 'overwrite_partitions')
      AND spec_start < spec_end),
met AS (
    SELECT own.spec_id, target_table, d, count(*) AS jobs,
           bool_or(other.overwrites) AND count(DISTINCT other.dataset) > 1 AS erases
    FROM loaded own JOIN loaded other USING (target_table, d)
    GROUP BY 1, 2, 3 HAVING jobs > 1)
SELECT spec_id, target_table, count(*) AS shared_days, count(*) FILTER (erases) AS erasure_days,
       min(d)::DATE AS first_shared_day, max(jobs) AS most_jobs
FROM met GROUP BY ALL
"""
