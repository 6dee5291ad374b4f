"""Check reports for a small migration against hand-computed expected rows."""

from __future__ import annotations

import hashlib
import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    at,
    calls,
    entries,
    frame,
    instant,
    collect_rows,
    span,
    make_trade,
    trades,
    window,
)
from windlass.operators import ledger_reports, profiles
from windlass.operators.pieces import overlay_pieces
from windlass.plans.index import all_plans
from windlass.schemas import CSV_LINES, JOB_SPECS, LAKE_TRADES
from windlass.session import session_settings
from windlass.storage import store

HOUR = 3_600_000_000
TEN, NOON = at("01-02 10:00"), at("01-09 12:00")
FINGERPRINT = hashlib.sha256(
    b"url=db;user=u;driver=;fetch_size=;template={start};"
    b"start=2025-01-01T00:00:00+00:00;end=2025-01-08T00:00:00+00:00"
).hexdigest()

SOURCE = [
    *[make_trade(1, "01-02 10:00")] * 2,
    make_trade(2, "01-03", price="1.000000005", arrived="04-05"),
    make_trade(3, "01-09 12:00", price="1e10", arrived="01-09 11:00"),
    make_trade(4, None, price=None),
    make_trade(5, "01-02 10:00", "perp", price="2"),
]
LAKE = [
    make_trade(1, "01-02 10:00"),
    make_trade(3, "01-09 12:00", price="7"),
    make_trade(6, "01-20"),
    make_trade(7, None),
    make_trade(5, "01-02 11:00", "perp", price="2"),
]


def make_attempt(start_sec: int, end_sec: int, **fields: object) -> dict:
    """Build the ledger fields for an attempt, with times in seconds after midnight on 1 April."""
    started, finished = (
        instant(f"04-01 00:00:{second:02}") for second in (start_sec, end_sec)
    )
    return {"started_at": started, "finished_at": finished, **fields}


LEDGER = [
    window("01-01", "01-08", status="DONE", src_row_count=3, dst_row_count=3)
    | make_attempt(
        0, 10, fingerprint=FINGERPRINT, last_error="Timeout after 30s\nat line 9"
    ),
    window("01-05", "01-09", "redo", status="DONE", src_row_count=5)
    | make_attempt(5, 35),
    window("01-08", "01-15", status="FAILED")
    | make_attempt(10, 20, last_error=" TIMEOUT after 5s "),
    window("01-01", "04-01", dataset="perp", status="DONE"),
]
VALID_SPEC = {
    "job_id": "job",
    "dataset": "spot",
    "window_mode": "monthly_chunks",
    "start_text": "2025-01-01T00:00:00Z",
    "end_text": "2025-01-22T00:00:00Z",
    "source_type": "jdbc",
    "jdbc_url": "db",
    "db_user": "u",
    "query_template": "{start}",
    "target_table": "lake.market.trades",
}
SPECS = [
    VALID_SPEC
    | {
        "spec_id": 0,
        "start_text": "2025-01-01T00:00:00+00:00",
        "query_template": "{day}",
    },
    VALID_SPEC | {"spec_id": 1},
    VALID_SPEC
    | {
        "spec_id": 2,
        "dataset": "perp",
        "job_id": "new",
        "end_text": "2025-01-03 00:00:00Z",
    },
    VALID_SPEC
    | {
        "spec_id": 3,
        "job_id": None,
        "end_text": "2025-02-30T00:00:00Z",
        "chunk_days": 0,
    },
    VALID_SPEC
    | {
        "spec_id": 4,
        "job_id": "",
        "end_text": VALID_SPEC["start_text"],
        "target_table": "a.b",
    },
]
LINES = [
    ("a.csv", 1, 'price,"trade_timestamp"'),
    *[("a.csv", 2 + n, line) for n, line in enumerate(['1,"x,y"', "", '1,x"y'])],
    ("b.csv", 2, "no header"),
]

EXPECTED = {
    "validate_ranges": [
        (0, None, at("01-22"), False, "not_utc"),
        (1, at("01-01"), at("01-22"), True, None),
        (2, at("01-01"), at("01-03"), True, None),
        (3, at("01-01"), None, False, "malformed"),
        (4, at("01-01"), at("01-01"), False, "not_increasing"),
    ],
    "validate_job_specs": [
        (0, ["query_template"], True),
        (1, [], False),
        (2, [], False),
        (3, ["job_id", "chunk_days"], False),
        (4, ["job_id", "target_table"], False),
    ],
    "shared_target_days": [
        (n, "lake.market.trades", 2, 2, date(2025, 1, 1), 2) for n in (1, 2)
    ],
    "pending_windows": [
        (1, "job", "spot", at("01-08"), at("01-15"), "FAILED"),
        (1, "job", "spot", at("01-15"), at("01-22"), None),
        (2, "new", "perp", at("01-01"), at("01-03"), None),
    ],
    "chunk_days_advice": [("perp", 31, True, 3, 1), ("spot", 31, True, 3, 4)],
    "csv_header_check": [
        (
            "a.csv",
            ["price", "trade_timestamp"],
            True,
            ["dispatcher_time", "volume"],
            3,
            2,
        ),
        ("b.csv", [], False, ["dispatcher_time", "price", "volume"], 1, None),
    ],
    "backfill_hourly_bars": [
        ("ABC", TEN, 1, 2, 1, 2, 3, 3, pytest.approx(4 / 3)),
        (
            "ABC",
            at("01-03"),
            *[Decimal("1.00000001")] * 4,
            1,
            1,
            pytest.approx(1.00000001),
        ),
    ],
    "source_profile": [
        ("perp", 1, 1, 0, 0, 0, 0, TEN, TEN, 1),
        ("spot", 5, 4, 1, 1, 0, 1, TEN, NOON, 3),
    ],
    "precision_loss_audit": [
        ("perp", "price", 0, 0, 1, 0, 0, None),
        ("perp", "volume", 0, 0, 1, 0, 0, None),
        ("spot", "price", 1, 1, 2, 1, Decimal("0.000000005"), NOON),
        ("spot", "volume", 0, 0, 5, 0, 0, None),
    ],
    "row_level_diff": [
        ("perp", 5, "changed", 1, 1, 1, 1),
        ("spot", 1, "copies_differ", 2, 1, 1, 0),
        ("spot", 2, "missing", 1, 0, 1, 0),
        ("spot", 3, "changed", 1, 1, 1, 1),
        ("spot", 4, "missing", 1, 0, 1, 0),
        *[("spot", n, "surplus", 0, 1, 0, 1) for n in (6, 7)],
    ],
    "sampled_spot_check": [
        ("perp", at("01-01"), 1, 5, "different"),
        ("spot", at("01-01"), 1, 1, "equal"),
        ("spot", at("01-01"), 2, 2, "missing"),
        ("spot", at("01-08"), 1, 3, "different"),
    ],
    "mismatch_bisection": [
        ("spot", TEN, at("01-02 11:00"), 8, 2, 1),
        ("spot", at("01-02 18:00"), at("01-04 12:00"), 2, 1, 0),
        ("spot", at("01-15"), at("01-22"), 0, 0, 1),
    ],
    "time_zone_shift_audit": [
        ("perp", 1, 1, HOUR, 1, True),
        ("spot", 2, 0, 0, 2, False),
    ],
    "destination_gaps": [
        ("spot", TEN, NOON, 1, "not_loaded"),
        ("spot", NOON, at("01-20"), 0, "quiet_source"),
    ],
    "target_window_counts": [
        ("job", "perp", at("01-01"), at("04-01"), "DONE", 1, None),
        ("job", "spot", at("01-01"), at("01-08"), "DONE", 1, -2),
        ("job", "spot", at("01-08"), at("01-15"), "FAILED", 1, None),
        ("redo", "spot", at("01-05"), at("01-09"), "DONE", 0, None),
    ],
    "late_rows_after_done": [
        ("job", "spot", at("01-01"), at("01-08"), 3, 1, 1, at("04-05"), at("04-05"))
    ],
    "unledgered_rows": [
        ("perp", 0, 1, 0, 0, None, None),
        ("spot", 1, 1, 1, 1, at("01-20"), at("01-20")),
    ],
    "cutover_readiness": [
        ("perp", 1, 0, 0, 0, 0, True),
        ("spot", 5, 2, 2, 2, 1, False),
    ],
    "failure_summary": [("timeout after #s", 2, 1, 1, 1, at("04-01 00:00:20"))],
    "load_throughput": [("spot", 2, 8, 40.0, 0.2, 10.0, 30.0)],
    "fingerprint_drift": [
        ("job", "perp", at("01-01"), at("04-01"), None, None, "no_settings"),
        ("job", "spot", at("01-01"), at("01-08"), 1, FINGERPRINT, "same"),
        ("redo", "spot", at("01-05"), at("01-09"), None, None, "no_settings"),
    ],
    "ledger_coverage_gaps": [("spot", at("01-09"), at("04-01"), 1)],
    "ledger_overlaps": [
        (
            "spot",
            "job",
            at("01-01"),
            at("01-08"),
            "redo",
            at("01-05"),
            at("01-09"),
            72 * HOUR,
        )
    ],
    "peak_source_load": [("db", 3, 2, at("04-01 00:00:15"))],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    retry = window(
        "01-08", "01-15", call_type="claim", called_at=instant("04-01 00:00:15")
    )
    tables = {
        "trades": trades(spark, *SOURCE),
        "lake_trades": trades(spark, *LAKE, schema=LAKE_TRADES),
        "load_ledger": entries(spark, *LEDGER),
        "ledger_calls": calls(spark, retry),
        "job_specs": frame(spark, JOB_SPECS, SPECS),
        "csv_lines": frame(spark, CSV_LINES, LINES),
    }
    path = tmp_path_factory.mktemp("tiny")
    for name, df in tables.items():
        store(df.coalesce(1), f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, folder, name):
    assert collect_rows(all_plans()[name](spark, folder)) == EXPECTED[name]


def test_daily_count_is_anomalous_only_beyond_four_deviations(spark):
    trades_df = trades(
        spark,
        *[make_trade(1, "01-20")] * 4,
        *[make_trade(1, "01-21")] * 5,
        make_trade(1, None),
    )
    anomalies_df = profiles.daily_count_anomalies(trades_df, span("01-01", "02-01"))
    assert collect_rows(anomalies_df) == [("spot", date(2025, 1, 21), 5, 0, "high")]


@pytest.mark.usefixtures("no_broadcasts")
def test_overlap_join_emits_each_pair_once_across_multiple_partitions(
    spark, monkeypatch
):
    jobs = [window("01-01", "01-08", f"job{n}", status="DONE") for n in range(700)]
    monkeypatch.setattr(ledger_reports, "_JOBS_PER_BLOCK", 16)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        pairs_df = ledger_reports.find_overlapping_windows(entries(spark, *jobs))
        partition_sizes = [
            count
            for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 700 * 699 // 2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_nested_window_overlay_matches_per_minute_brute_force(spark):
    rng = random.Random(0)
    bounds = [sorted(rng.sample(range(300), 2)) for _ in range(150)]
    rows = [
        ("spot", *[at("01-01") + timedelta(minutes=minute) for minute in pair], rank)
        for rank, pair in enumerate(bounds)
    ]
    schema = (
        "dataset string, range_start timestamp_ntz, range_end timestamp_ntz, rank int"
    )
    segments_df = overlay_pieces(frame(spark, schema, rows), "rank")
    actual = {
        minute % 1440: (count, rank)
        for start, end, count, rank in collect_rows(
            segments_df, "_from", "_until", "window_count", "rank"
        )
        for minute in range(start * 60 // HOUR, end * 60 // HOUR)
    }
    ranks_by_minute = {
        m: [n for n, (low, high) in enumerate(bounds) if low <= m < high]
        for m in range(300)
    }
    assert actual == {
        minute: (len(ranks), max(ranks))
        for minute, ranks in ranks_by_minute.items()
        if ranks
    }
