"""Tests for time ranges, window grids, window keys, fingerprints and query templates."""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import at, collect_column, frame, collect_rows, span
from windlass.functions.times import (
    timestamp_to_ntz,
    ntz_to_timestamp,
    window_first_day,
)
from windlass.functions.window_text import fill_template, template_format, window_key
from windlass.operators import specs
from windlass.operators.windows import (
    build_grid,
    month_windows,
    monthly_chunk_windows,
    split_windows,
)
from windlass.schemas import BOUNDS, JOB_SPECS
from windlass.timerange import TimeRange, merge_ranges

RANGES_SCHEMA = "range_start timestamp_ntz, range_end timestamp_ntz"

datetimes = st.datetimes(datetime(1968, 1, 1), datetime(2030, 1, 1))


def lengths_in_days(windows_df) -> list[float]:
    return [
        (end - start) / timedelta(days=1)
        for start, end in collect_rows(windows_df, *BOUNDS)
    ]


@pytest.mark.parametrize(
    ("start", "end", "chunk_days", "lengths"),
    [
        ("2025-01-01", "2025-04-01", 7, [7, 7, 7, 7, 3, 7, 7, 7, 7, 7, 7, 7, 7, 3]),
        ("2025-01-01", "2025-02-01", 10, [10, 10, 10, 1]),
        ("2025-01-01", "2025-02-01", 15, [15, 15, 1]),
        ("2024-02-01", "2024-03-01", 7, [7, 7, 7, 7, 1]),
        ("2024-01-01", "2024-04-01", 45, [31, 29, 31]),
        ("2024-01-20 12:00", "2024-02-10 06:00", 7, [7, 7, 7, 7, 3, 7, 2.25]),
        ("2024-01-20", "2024-01-10", 7, [7, 2]),
        ("2024-03-01", "2024-01-01", 7, []),
        ("2024-01-01", "2024-01-01", 7, []),
    ],
)
def test_chunks_restart_every_month(spark, start, end, chunk_days, lengths):
    ranges_df = frame(
        spark,
        RANGES_SCHEMA,
        [(datetime.fromisoformat(start), datetime.fromisoformat(end))],
    )
    assert lengths_in_days(monthly_chunk_windows(ranges_df, chunk_days)) == lengths


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    datetimes,
    st.timedeltas(timedelta(microseconds=1), timedelta(days=200)),
    st.integers(1, 40),
)
def test_grid_covers_range_contiguously_and_matches_window_first_day(
    spark, start, length, chunk_days
):
    grid_df = build_grid(spark, TimeRange(start, start + length), chunk_days)
    last_day = (F.col("range_end") - F.expr("INTERVAL 1 MICROSECOND")).cast("date")
    computed_start = (
        window_first_day(last_day, chunk_days).cast("timestamp_ntz").alias("found")
    )
    rows = collect_rows(grid_df.select("window_no", *BOUNDS, computed_start))
    windows = [TimeRange(row[1], row[2]) for row in rows]

    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    assert windows[0].start == datetime(start.year, start.month, 1)
    assert windows[-1].end == start + length
    assert all(left.end == right.start for left, right in zip(windows, windows[1:]))
    assert all(window.first_day.month == window.last_day.month for window in windows)
    assert all(len(window.days()) <= chunk_days for window in windows)
    assert all(row[1] == row[3] for row in rows)


def test_splitting_month_windows_matches_monthly_chunks(spark):
    ranges_df = frame(spark, RANGES_SCHEMA, [(at("01-20 12:00"), at("03-10 06:00"))])
    split_df = split_windows(month_windows(ranges_df), 10)
    assert collect_rows(split_df, *BOUNDS) == collect_rows(
        monthly_chunk_windows(ranges_df, 10), *BOUNDS
    )


def test_split_windows_aligns_chunks_to_range_start(spark):
    ranges_df = frame(spark, RANGES_SCHEMA, [(at("01-30 12:00"), at("02-08"))])
    assert lengths_in_days(split_windows(ranges_df, 4)) == [4, 4, 0.5]


@pytest.mark.parametrize("chunk_days", [0, -7, 1.5, "7", True])
def test_chunk_days_must_be_positive_integer(spark, chunk_days):
    with pytest.raises(ValueError, match="chunk_days"):
        build_grid(spark, span("01-01", "02-01"), chunk_days)


@pytest.mark.parametrize(
    "start",
    [
        123,
        None,
        "2024-01-01T00:00:00+00:00",
        "2024-01-01T00:00:00",
        "2024-13-01T00:00:00Z",
        "2026Z",
    ],
)
def test_rejects_invalid_utc_bounds(start):
    with pytest.raises(ValueError):
        TimeRange.of(start, "2025-01-01T00:00:00Z")


def test_range_must_end_after_it_starts():
    with pytest.raises(ValueError, match="end after"):
        TimeRange.of("2025-01-01T00:00:00Z", "2025-01-01T00:00:00Z")


def test_timezone_aware_datetimes_are_converted_to_utc():
    noon_in_berlin = datetime(2025, 1, 1, 12, tzinfo=timezone(timedelta(hours=1)))
    assert TimeRange.of(noon_in_berlin, "2025-01-02 00:00:00Z") == span(
        "01-01 11:00", "01-02"
    )


def test_merges_adjacent_and_nested_ranges():
    ranges = [span("01-08", "01-15"), span("01-01", "01-08"), span("01-02", "01-03")]
    disjoint_range = span("02-01", "02-02")
    assert merge_ranges([disjoint_range, *ranges]) == [
        span("01-01", "01-15"),
        disjoint_range,
    ]


def test_ntz_to_timestamp_round_trips(spark):
    ntz_values = [datetime(1, 1, 1), at("03-09 02:30"), at("11-02 01:30"), datetime.max]
    converted_df = frame(
        spark, "clock timestamp_ntz", [(value,) for value in ntz_values]
    ).select(
        ntz_to_timestamp("clock").alias("instant"),
        timestamp_to_ntz(ntz_to_timestamp("clock")).alias("back"),
    )
    assert collect_rows(converted_df) == [(value, value) for value in ntz_values]


@pytest.mark.parametrize(
    ("window", "key"),
    [
        (
            span("01-01", "01-08"),
            "2025-01-01T00:00:00+00:00__2025-01-08T00:00:00+00:00",
        ),
        (
            span("03-09 02:30", "03-10 00:00:00.25"),
            "2025-03-09T02:30:00+00:00__2025-03-10T00:00:00.250000+00:00",
        ),
    ],
)
def test_window_key_matches_in_spark_and_python(spark, window, key):
    keys_df = frame(spark, RANGES_SCHEMA, [(window.start, window.end)]).select(
        window_key().alias("key")
    )
    assert collect_column(keys_df, "key") == [key] == [window.key]


def test_fingerprint_covers_settings_and_bounds(spark):
    spec = {
        "spec_id": 1,
        "window_mode": "monthly_chunks",
        "start_text": "2024-01-01T00:00:00Z",
        "end_text": "2024-01-08T00:00:00Z",
        "jdbc_url": "jdbc:x",
        "query_template": "SELECT '{start}'",
    }
    payload = (
        "url=jdbc:x;user=None;driver=;fetch_size=;template=SELECT '{start}';"
        "start=2024-01-01T00:00:00+00:00;end=2024-01-08T00:00:00+00:00"
    )
    manifest_df = specs.window_manifest(frame(spark, JOB_SPECS, [spec]))
    assert collect_column(manifest_df, "fingerprint") == [
        hashlib.sha256(payload.encode()).hexdigest()
    ]


def test_template_rendering_matches_str_format(spark):
    valid = [
        "",
        "{start}{end}",
        "{{end}}",
        "{{{start}}}",
        "$1 \\ %s\n{end}",
        "x" * 200_000 + "{{",
    ]
    invalid = ["{", "}", "{}", "{START}", "{start!r}", "{{start}", "{end}}"]
    templates_df = frame(
        spark, "template string", [(text,) for text in valid + invalid]
    )
    pattern = template_format(F.col("template"))
    rendered_df = templates_df.withColumn(
        "text", fill_template(pattern, F.lit("A"), F.lit("B"))
    )
    expected = {
        text: text.format(start="A", end="B") for text in valid
    } | dict.fromkeys(invalid)
    assert dict(collect_rows(rendered_df)) == expected
