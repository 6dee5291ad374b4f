"""Test ledger state transitions and storage."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    at,
    collect_row_counts,
    calls,
    collect_column,
    entries,
    instant,
    collect_rows,
    span,
    window,
)
from windlass.operators import transitions
from windlass.schemas import WINDOW_KEY
from windlass.sinks.journal import Journal
from windlass.sinks.ledger import Ledger

STATUSES = ["PENDING", "FAILED", "RUNNING", "DONE", "done", "FAILED "]


def make_week_window(job_id: str = "job", **fields) -> dict:
    return window("01-01", "01-08", job_id, **fields)


@pytest.fixture
def every_status(spark):
    """Return one ledger entry per status, using the status as its job ID."""
    existing_fields = {
        "fingerprint": "old",
        "last_error": "earlier",
        "src_row_count": 1,
    }
    return entries(
        spark,
        *[
            make_week_window(status, status=status, **existing_fields)
            for status in STATUSES
        ],
    )


@pytest.mark.parametrize(("reclaim", "also"), [(False, []), (True, ["RUNNING"])])
def test_claim_grants_only_new_and_claimable_windows(
    spark, every_status, reclaim, also
):
    claims_df = calls(
        spark,
        *[
            make_week_window(job_id, fingerprint="new")
            for job_id in [*STATUSES, "absent"]
        ],
    )
    granted_df = transitions.claim(every_status, claims_df, reclaim_running=reclaim)
    assert collect_rows(
        granted_df, "job_id", "status", "fingerprint", "last_error"
    ) == [
        *[
            (job_id, "RUNNING", "new", "earlier")
            for job_id in ["FAILED", "PENDING", *also]
        ],
        ("absent", "RUNNING", "new", None),
    ]


def test_outcomes_apply_to_any_existing_window_and_write_nulls(spark, every_status):
    outcomes_df = calls(
        spark,
        *[
            make_week_window(job_id, dst_row_count=5)
            for job_id in [*STATUSES, "absent"]
        ],
    )
    columns = ("status", "src_row_count", "dst_row_count", "last_error", "fingerprint")
    done_df = transitions.mark_done(every_status, outcomes_df)
    failed_df = transitions.mark_failed(every_status, outcomes_df)
    assert collect_rows(done_df, *columns) == [
        ("DONE", None, 5, "earlier", "old")
    ] * len(STATUSES)
    assert collect_rows(failed_df, *columns) == [
        ("FAILED", 1, None, None, "old")
    ] * len(STATUSES)


def test_successful_retry_preserves_last_error(spark, ledger):
    ledger.claim(calls(spark, make_week_window(fingerprint="f1")))
    ledger.mark_failed(calls(spark, make_week_window(error_text="boom")))
    ledger.claim(calls(spark, make_week_window(fingerprint="f2")))
    ledger.mark_done(calls(spark, make_week_window(src_row_count=10)))
    reopened_ledger = Ledger(spark, ledger.path)
    assert collect_rows(
        reopened_ledger.read(), "status", "fingerprint", "last_error", "src_row_count"
    ) == [("DONE", "f2", "boom", 10)]
    statuses = [
        status
        for _, status in collect_rows(reopened_ledger.history(), "version", "status")
    ]
    assert statuses == ["RUNNING", "FAILED", "RUNNING", "DONE"]


def test_incremental_replay_matches_full_replay(spark, awkward_dir, tmp_path):
    seed_df = spark.read.parquet(f"{awkward_dir}/load_ledger.parquet")
    calls_df = spark.read.parquet(f"{awkward_dir}/ledger_calls.parquet")
    full_ledger, incremental_ledger = [
        Ledger(spark, str(tmp_path / name)).seed(seed_df) for name in "ab"
    ]
    full_ledger.replay(calls_df)
    incremental_ledger.replay(calls_df.filter("call_id < 100"))
    incremental_ledger.replay(calls_df.filter("call_id >= 100"))
    assert collect_row_counts(incremental_ledger.read()) == collect_row_counts(
        full_ledger.read()
    )


def test_attempt_history_handles_window_calls_spanning_many_blocks(spark):
    call_types = ["claim", "claim", "failed"] * 20
    call_log = [
        make_week_window(call_id=i * 3000, call_type=call_type)
        for i, call_type in enumerate(call_types)
    ]
    attempts_df = transitions.attempt_history(entries(spark), calls(spark, *call_log))
    assert collect_rows(attempts_df, "attempt_no", "outcome", "refused_claims") == [
        (attempt_no, "failed", 1) for attempt_no in range(1, 21)
    ]


def test_stale_claims_are_released_once(spark, ledger):
    start_times = {"stale": "04-09 17:59", "fresh": "04-09 18:00", "unknown": None}
    running = [
        make_week_window(job_id, status="RUNNING", started_at=instant(ts))
        for job_id, ts in start_times.items()
    ]
    ledger.seed(entries(spark, *running))
    for expected in (["stale", "unknown"], []):
        released = ledger.release_stuck(at("04-10"), timedelta(hours=6))
        assert collect_column(released.entries, "job_id") == expected


def test_compaction_preserves_entries_and_allows_later_updates(
    spark, ledger, every_status
):
    ledger.seed(every_status).claim(calls(spark, make_week_window("FAILED")))
    before_compaction = collect_row_counts(ledger.read())
    ledger.compact()
    assert collect_row_counts(ledger.read()) == before_compaction
    assert ledger.history().count() == len(STATUSES)
    ledger.mark_done(calls(spark, make_week_window("FAILED")))
    assert collect_column(ledger.read(F.col("job_id") == "FAILED"), "status") == [
        "DONE"
    ]


def test_commit_without_marker_is_ignored(spark, ledger):
    change = ledger.claim(calls(spark, make_week_window()))
    Path(ledger.path, "_commits", change.commit).unlink()
    assert ledger.read().isEmpty()


def test_only_an_empty_ledger_can_be_seeded(ledger, every_status):
    with pytest.raises(ValueError, match="not empty"):
        ledger.seed(every_status).seed(every_status)


def test_concurrent_claims_on_same_snapshot_grant_each_window_once(
    spark, ledger, monkeypatch
):
    workers = ["w1", "w2", "w3"]
    read_barrier = Barrier(len(workers))
    seen_claims = set()
    original_claim = transitions.claim

    def claim_after_barrier(entries_df, claims, **options):
        if claims not in seen_claims:
            seen_claims.add(claims)
            read_barrier.wait(60)
        return original_claim(entries_df, claims, **options)

    def claim_as(worker: str) -> list[str]:
        session = spark.newSession()
        claims_df = calls(
            session,
            make_week_window("a", worker=worker),
            make_week_window("b", worker=worker),
        )
        return collect_column(
            Ledger(session, ledger.path).claim(claims_df, limit=2).entries, "worker"
        )

    monkeypatch.setattr(transitions, "claim", claim_after_barrier)
    with ThreadPoolExecutor(len(workers)) as pool:
        winners = sorted(sum(pool.map(claim_as, workers), []))
    assert len(winners) == 2
    assert collect_column(ledger.history(), "worker") == winners


def test_only_first_of_two_journals_can_claim_window(spark, ledger):
    claims_df = entries(spark, make_week_window()).select(*WINDOW_KEY)
    job_filter = F.col("job_id") == "job"
    first_week = span("01-01", "01-08")
    other_ledger = Ledger(spark, ledger.path)
    with ledger.journal(claims_df, job_filter) as journal, other_ledger.journal(
        claims_df, job_filter
    ) as other_journal:
        assert journal.claim(first_week)
        journal.mark_done(first_week, 3, 3)
        journal.fold()
        assert not other_journal.claim(first_week) and other_journal.contested
    assert collect_rows(ledger.history(), "version", "status") == [
        (1, "RUNNING"),
        (2, "DONE"),
    ]
    assert not list(Path(ledger.path).rglob("*.note"))


def test_merging_journals_bounds_commit_count_and_preserves_history(ledger):
    log = ledger._log
    first_week = span("01-01", "01-08")
    for i in range(50):
        journal = Journal(
            log, log.commits(), F.lit(True), [make_week_window(f"job{i}")]
        )
        assert journal.claim(first_week)
        journal.mark_done(first_week, i, i)
        journal.fold()
        log.merge_journals()
        assert len(log.commits()) <= 16
    assert ledger.history().count() == 100
    assert collect_column(ledger.read(), "dst_row_count") == list(range(50))
