"""Shared SQL fragments for the plans' DuckDB reference queries.

They favor readability over performance, using range joins and recursive CTEs, and share no logic
with the Spark code. The migration's tables must be registered as views with the same names.
"""

RANGE_START = "TIMESTAMP '2025-01-01'"
RANGE_END = "TIMESTAMP '2025-04-01'"
KEY = "job_id, dataset, range_start, range_end"


def clock(time_col: str = "trade_timestamp") -> str:
    return f"make_timestamp(epoch_us({time_col}))"


def within(start: str, end: str, time_col: str = "trade_timestamp") -> str:
    return f"({clock(time_col)} >= {start} AND {clock(time_col)} < {end})"


def in_window(table: str, window: str, time_col: str = "trade_timestamp") -> str:
    """Build a predicate that matches rows to a window by dataset and time range."""
    in_bounds = within(
        f"{window}.range_start", f"{window}.range_end", f"{table}.{time_col}"
    )
    return f"({table}.dataset = {window}.dataset AND {in_bounds})"


def window_row_count(table: str, window: str) -> str:
    return f"(SELECT count(*) FROM {table} held WHERE {in_window('held', window)})"


def chunks(start: str = RANGE_START, end: str = RANGE_END, days: int = 7) -> str:
    """Build a subquery of ``range_start`` and ``range_end`` for each month's chunks in a range."""
    return f"""(
    SELECT s AS range_start, least(s + to_days({days}), m + INTERVAL 1 MONTH, {end}) AS range_end
    FROM range({start}, {end}, INTERVAL 1 MONTH) months(m),
         unnest(range(m, least(m + INTERVAL 1 MONTH, {end}), to_days({days}))) starts(s))"""


def parsed_bound(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z"
    is_valid = (
        f"regexp_full_match({text}, '{pattern}') AND NOT starts_with({text}, '0000')"
    )
    return f"CASE WHEN {is_valid} THEN TRY_CAST(left(rtrim({text}, 'Z'), 26) AS TIMESTAMP) END"


def parsed_time(text: str) -> str:
    text = f"trim({text}, ' ')"
    pattern = (
        r"(\d{4}-\d\d-\d\d(?:[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)?)"
        r"(?:Z|([+-])(\d\d):([0-5]\d))?"
    )

    def extract(group_index: int) -> str:
        return f"regexp_extract({text}, '{pattern}', {group_index})"

    offset = f"coalesce(TRY_CAST({extract(3)} AS BIGINT) * 60 + TRY_CAST({extract(4)} AS BIGINT), 0)"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND NOT starts_with({text}, '0000')
             AND (length({extract(1)}) > 10 OR length({text}) = 10) AND {offset} <= 18 * 60
        THEN make_timestamptz(epoch_us(TRY_CAST(left({extract(1)}, 26) AS TIMESTAMP))
                              - if({extract(2)} = '-', -1, 1) * {offset} * 60000000) END"""


def parsed_number(text: str, precision: int) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"""CASE WHEN NOT regexp_full_match({text}, '{pattern}') THEN NULL
        WHEN abs(TRY_CAST({text} AS DOUBLE)) < 1e-9 THEN 0::DECIMAL({precision}, 8)
        ELSE TRY_CAST({text} AS DECIMAL({precision}, 8)) END"""


def trimmed_number(text: str, precision: int) -> str:
    return parsed_number(f"trim({text}, ' ')", precision)


def bound_text(bound: str, zone: str = "+00:00") -> str:
    fraction = f"if(epoch_us({bound}) % 1000000 = 0, '', strftime({bound}, '.%f'))"
    return f"(strftime({bound}, '%Y-%m-%dT%H:%M:%S') || {fraction} || '{zone}')"


def mismatch_text(src: str, dst: str) -> str:
    return f"('Rowcount mismatch window=' || {WINDOW_KEY} || ' src ' || {src} || ' dst ' || {dst})"


def exact_sum(expr: str) -> str:
    return f"sum({expr})::DECIMAL(38, 8)"


DAY = f"{clock()}::DATE"
IN_RANGE = within(RANGE_START, RANGE_END)
IN_BOUNDS = within("range_start", "range_end")
WINDOW_START = f"({DAY} - ((day({DAY}) - 1) % 7)::INT)::TIMESTAMP"
WINDOW_KEY = f"({bound_text('range_start')} || '__' || {bound_text('range_end')})"
GRID = chunks()

FINGERPRINT = f"""sha256(
    'url=' || coalesce(jdbc_url, 'None') || ';user=' || coalesce(db_user, 'None')
    || ';driver=' || coalesce(driver, '') || ';fetch_size=' || coalesce(fetch_size::VARCHAR, '')
    || ';template=' || query_template
    || ';start=' || {bound_text("range_start")} || ';end=' || {bound_text("range_end")})"""

NORMALIZED = """(
    SELECT * REPLACE (TRY_CAST(price AS DECIMAL(18, 8)) AS price,
                      TRY_CAST(volume AS DECIMAL(26, 8)) AS volume)
    FROM trades)"""

LATEST_FIRST = """dispatcher_time DESC NULLS LAST, trade_timestamp DESC NULLS LAST,
    price DESC NULLS LAST, volume DESC NULLS LAST"""

SOURCE_DATASETS = "(SELECT DISTINCT dataset FROM trades)"
ALL_DATASETS = "(SELECT dataset FROM trades UNION SELECT dataset FROM lake_trades)"

ROW_BUDGET = (
    f"(SELECT greatest((count(*) + 999) // 1000, 20) FROM trades WHERE {IN_RANGE})"
)

WINDOW_TOTALS = f"""(
    SELECT range_start, range_end, count(trade_id) AS n,
           {exact_sum("price")} AS price_sum, {exact_sum("volume")} AS volume_sum
    FROM {GRID} LEFT JOIN {NORMALIZED} ON {IN_BOUNDS}
    GROUP BY ALL)"""

PARSED_SPECS = f"""(
    SELECT *, {parsed_bound("start_text")} AS spec_start, {parsed_bound("end_text")} AS spec_end,
           coalesce(chunk_days, 7) AS days
    FROM job_specs)"""

SPEC_MONTHS = f"""(
    SELECT *, least(month_start + INTERVAL 1 MONTH, spec_end) AS month_end
    FROM {PARSED_SPECS},
         unnest(range(date_trunc('month', spec_start)::TIMESTAMP, spec_end, INTERVAL 1 MONTH))
             months(month_start))"""

SPEC_WINDOWS = f"""(
    SELECT *, least(range_start + to_days(least(days, 31)), month_end) AS range_end
    FROM (FROM {SPEC_MONTHS} WHERE window_mode = 'monthly_chunks' AND days > 0),
         unnest(range(month_start, month_end, to_days(least(days, 31)))) starts(range_start))"""

# Replay each window's calls in order to reconstruct its ledger entry after every call.
CALL_REPLAY_CTES = f"""
calls AS (
    SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY call_id) AS step
    FROM ledger_calls WHERE call_type IN ('claim', 'done', 'failed')),
steps AS (
    SELECT {KEY}, status, fingerprint, started_at, finished_at, src_row_count, dst_row_count,
           last_error, 0::BIGINT AS step, NULL::BIGINT AS call_id, NULL::VARCHAR AS effect
    FROM load_ledger FULL JOIN (SELECT DISTINCT {KEY} FROM calls) USING ({KEY})
    UNION ALL
    SELECT {KEY},
           CASE effect WHEN 'claim' THEN 'RUNNING' WHEN 'done' THEN 'DONE'
                       WHEN 'failed' THEN 'FAILED' ELSE status END,
           if(effect = 'claim', call.fingerprint, fingerprint),
           if(effect = 'claim', call.called_at, started_at),
           if(effect IN ('done', 'failed'), call.called_at, finished_at),
           if(effect = 'done', call.src_row_count, src_row_count),
           if(effect = 'done', call.dst_row_count, dst_row_count),
           if(effect = 'failed', call.error_text, last_error),
           call.step, call.call_id, effect
    FROM (SELECT steps.* EXCLUDE (effect), calls AS call,
                 CASE WHEN call_type <> 'claim' THEN if(status IS NULL, 'ignored', call_type)
                      WHEN status IS NULL OR status IN ('PENDING', 'FAILED') THEN 'claim'
                      ELSE 'refused' END AS effect
          FROM steps JOIN calls USING ({KEY}) WHERE calls.step = steps.step + 1)),
replayed AS (
    FROM steps
    QUALIFY step = max(step) OVER (PARTITION BY {KEY}) AND status IS NOT NULL)"""

_CSV_FIELD = '("(?:[^"]|"")*"|[^",]*),'

CSV_FIELDS = f"""(
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:{_CSV_FIELD})+') THEN
        list_transform(regexp_extract_all(line_text || ',', '{_CSV_FIELD}', 1),
                       lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f))
        END AS fields
    FROM csv_lines)"""
