"""Test lease expiry and fencing of stale workers that resume after losing their claim."""

from __future__ import annotations

import threading
from dataclasses import replace
from datetime import timedelta
from unittest.mock import Mock

import pytest

from tests.builders import at, collect_column, collect_rows, span, make_trade, trades
from windlass import (
    Backfill,
    ClaimLost,
    Destination,
    FrameSource,
    Ledger,
    ParquetTable,
    WindowsStillRunning,
)
from windlass.plans.backfills import granted_claims
from windlass.sinks.journal import Journal

WEEK = span("01-01", "01-08")


@pytest.fixture
def worker(spark, table, ledger):
    """Return a factory for simulated worker processes that each load one trade at a given hour."""

    def build_worker(name: str, trade_id: int, hour: float) -> Backfill:
        return Backfill(
            job_id="job",
            dataset="spot",
            span=WEEK,
            source=FrameSource(trades(spark, make_trade(trade_id, "01-02"))),
            target=ParquetTable(spark, table.path),
            ledger=Ledger(spark, ledger.path),
            worker=name,
            lease=timedelta(hours=6),
            clock=lambda: at("04-01") + timedelta(hours=hour),
        )

    return build_worker


def get_ledger_state(job: Backfill) -> list[tuple]:
    return collect_rows(
        job.ledger.read(provenance=True), "status", "worker", "last_error"
    )


def get_journal(job: Backfill):
    return job.ledger.journal(job.windows(), job.own_entries(), job.clock)


@pytest.mark.parametrize("stalls_before", ["publish", "count_window"])
@pytest.mark.parametrize("wakes_with", [None, OSError("timed out")])
def test_stale_worker_makes_no_changes_after_takeover(
    worker, stalls_before, wakes_with
):
    slow_worker = worker("slow", 1, hour=0)
    original_method = getattr(slow_worker.target, stalls_before)

    def stall_until_takeover(*args):
        worker("relief", 2, hour=6).run()
        if wakes_with:
            raise wakes_with
        return original_method(*args)

    setattr(slow_worker.target, stalls_before, stall_until_takeover)
    with pytest.raises(ClaimLost):
        slow_worker.run()
    assert get_ledger_state(slow_worker) == [("DONE", "relief", None)]
    assert collect_column(slow_worker.target.read(), "trade_id") == [2]
    claims_df = slow_worker.ledger.history().filter("status = 'RUNNING'")
    assert [name for _, name in collect_rows(claims_df, "fence", "worker")] == [
        "slow",
        "relief",
    ]


def test_claim_blocks_other_workers_until_lease_expires(worker):
    slow_worker = worker("slow", 1, hour=0)
    original_publish = slow_worker.target.publish

    def publish_after_takeover_attempts(*args):
        for contender in (
            worker("early", 2, hour=5.9),
            replace(worker("meek", 3, 99), lease=None),
        ):
            with pytest.raises(WindowsStillRunning):
                contender.run()
        original_publish(*args)

    slow_worker.target.publish = publish_after_takeover_attempts
    slow_worker.run()
    assert get_ledger_state(slow_worker) == [("DONE", "slow", None)]
    assert collect_column(slow_worker.target.read(), "trade_id") == [1]


def test_mark_done_raises_after_claim_is_released(worker):
    slow_worker = worker("slow", 1, hour=0)
    with get_journal(slow_worker) as journal:
        assert journal.claim(WEEK)
        worker("operator", 0, 0).ledger.release_stuck(at("04-02"))
        with pytest.raises(ClaimLost):
            journal.mark_done(WEEK, 1, 1)
    assert collect_column(slow_worker.entries(), "status") == ["FAILED"]


def test_losing_concurrent_claim_does_not_invalidate_winner(worker):
    with get_journal(worker("one", 1, 0)) as winner, get_journal(
        worker("two", 2, 0)
    ) as loser:
        assert winner.claim(WEEK)
        original_conflict_check = loser._look_for_rivals

        def verify_winner_during_conflict(entry):
            winner.require_claim(WEEK)
            original_conflict_check(entry)

        loser._look_for_rivals = verify_winner_during_conflict
        assert not loser.claim(WEEK)
        winner.mark_done(WEEK, 0, 0)


def test_custom_destination_is_not_written_after_takeover(worker):
    def stall_until_takeover(df):
        worker("relief", 2, hour=7).run()
        return df

    destination = Mock(spec=Destination)
    slow_worker = replace(
        worker("slow", 1, hour=0), target=destination, transform=stall_until_takeover
    )
    with pytest.raises(ClaimLost):
        slow_worker.run()
    assert destination.method_calls == [] and get_ledger_state(slow_worker) == [
        ("DONE", "relief", None)
    ]


def test_heartbeat_extends_lease_for_long_running_window(worker, monkeypatch):
    now = [at("04-01")]
    heartbeats = threading.Semaphore(0)
    original_renew = Journal.renew
    transient_errors = [OSError("storage is down")]
    slow_worker = worker("slow", 1, hour=0)
    slow_worker = replace(
        slow_worker, clock=lambda: now[0], renew_every=timedelta(milliseconds=200)
    )
    original_publish = slow_worker.target.publish

    def renew_and_signal(journal):
        if transient_errors:
            raise transient_errors.pop()
        started_at = now[0]
        original_renew(journal)
        if started_at > at("04-01"):
            heartbeats.release()

    def publish_after_renewal(*args):
        now[0] = at("04-01 05:00")
        assert heartbeats.acquire(timeout=60)
        with pytest.raises(WindowsStillRunning):
            worker("relief", 2, hour=7).run()
        original_publish(*args)

    monkeypatch.setattr(Journal, "renew", renew_and_signal)
    slow_worker.target.publish = publish_after_renewal
    slow_worker.run()
    assert get_ledger_state(slow_worker) == [("DONE", "slow", None)]
    assert collect_column(slow_worker.target.read(), "trade_id") == [1]
    assert collect_column(slow_worker.entries(), "started_at") == [at("04-01")]
    assert collect_column(granted_claims(slow_worker), "claims") == [1]
    assert "claim-renewal" not in [thread.name for thread in threading.enumerate()]


def test_lease_expires_from_last_renewal_and_cannot_be_renewed_after_takeover(worker):
    now = [at("04-01")]
    slow_worker = replace(worker("slow", 1, hour=0), clock=lambda: now[0])
    with get_journal(slow_worker) as journal:
        assert journal.claim(WEEK)
        now[0] = at("04-01 05:00")
        for _ in range(40):
            journal.renew()
        assert (
            worker("operator", 0, 0)
            .ledger.release_stuck(at("04-01 10:00"))
            .entries.isEmpty()
        )
        worker("relief", 2, hour=11).run()
        now[0] = at("04-01 12:00")
        journal.renew()
        with pytest.raises(ClaimLost):
            journal.mark_done(WEEK, 1, 1)
    assert get_ledger_state(slow_worker) == [("DONE", "relief", None)]
    assert collect_column(granted_claims(slow_worker), "claims") == [2]


def test_renewal_blocks_takeover_based_on_stale_read(worker):
    with get_journal(worker("slow", 1, hour=0)) as owner:
        assert owner.claim(WEEK)
        with get_journal(worker("relief", 2, hour=7)) as contender:
            assert contender.claimable(False, timedelta(hours=6)) == [WEEK]
            owner.renew()
            assert not contender.claim(WEEK)
        owner.mark_done(WEEK, 0, 0)


@pytest.mark.parametrize("hours", [-1, 0, 6])
def test_renewal_interval_must_be_positive_and_shorter_than_lease(worker, hours):
    with pytest.raises(ValueError, match="renew_every"):
        replace(worker("slow", 1, hour=0), renew_every=timedelta(hours=hours))
