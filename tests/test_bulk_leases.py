"""Tests for lease expiry and fencing when another worker takes over a stalled bulk load."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    at,
    calls,
    collect_column,
    collect_rows,
    make_trade,
    trades,
    window,
)
from tests.event_log import record_event_log
from tests.test_bulk import SOURCE, fill, make_planned_windows
from windlass import BulkLoad, ParquetTable
from windlass.jobs.errors import ClaimLost
from windlass.operators import skew
from windlass.sinks.ledger import Ledger
from windlass.sinks.swaps import SwapManager

SPOT = window("01-01", "01-08")
PERP = window("01-01", "01-08", dataset="perp")
LEASE = timedelta(hours=6)


@pytest.fixture
def slow(spark, table, ledger) -> BulkLoad:
    lease_options = {"lease": LEASE, "clock": lambda: at("04-20"), "worker": "slow"}
    return BulkLoad(
        source=trades(spark, *SOURCE), target=table, ledger=ledger, **lease_options
    )


def relief(slow: BulkLoad, now: str = "04-20 06:00") -> BulkLoad:
    """Return a load that simulates a second worker whose source has one extra row."""
    spark = slow.target.spark
    return replace(
        slow,
        source=trades(spark, *SOURCE, make_trade(9, "01-02")),
        target=ParquetTable(spark, slow.target.path),
        ledger=Ledger(spark, slow.ledger.path),
        clock=lambda: at(now),
        worker="relief",
    )


def inject_stall(monkeypatch, load: BulkLoad, stall_phase: str, on_stall) -> None:
    callbacks, swaps = [on_stall], load.target.swaps

    def maybe_stall(phase: str) -> None:
        if phase == stall_phase and callbacks:
            callbacks.pop()()

    def attempt_swap(swap, approve) -> bool:
        maybe_stall("staged")
        succeeded = SwapManager._attempt(
            swaps, swap, lambda: (approve(), maybe_stall("approved"))
        )
        maybe_stall("written")
        return succeeded

    monkeypatch.setattr(swaps, "_attempt", attempt_swap)


def owners(load: BulkLoad) -> list[tuple]:
    entries_df = load.ledger.read(provenance=True)
    return collect_rows(entries_df, "dataset", "status", "worker", "dst_row_count")


@pytest.mark.parametrize("moment", ["staged", "approved", "written"])
@pytest.mark.parametrize("filled", [False, True], ids=["empty", "filled"])
def test_stalled_load_skips_lost_claims_and_completes_remaining_windows(
    spark, slow, monkeypatch, moment, filled
):
    if filled:
        fill(slow, make_trade(70, "01-02"), make_trade(71, "01-02", "perp"))
    inject_stall(
        monkeypatch,
        slow,
        moment,
        lambda: relief(slow).run(make_planned_windows(spark, SPOT)),
    )
    with pytest.raises(ClaimLost, match="1 windows"):
        slow.run(make_planned_windows(spark, SPOT, PERP))
    assert collect_column(slow.target.read(), "trade_id") == [1, 2, 3, 9]
    assert owners(slow) == [("perp", "DONE", "slow", 1), ("spot", "DONE", "relief", 3)]


def test_claim_is_retained_until_lease_expires(spark, slow, monkeypatch):
    competing_load = relief(slow, "04-20 05:59")
    inject_stall(
        monkeypatch,
        slow,
        "approved",
        lambda: competing_load.run(make_planned_windows(spark, SPOT, PERP)),
    )
    assert collect_rows(slow.run(make_planned_windows(spark, SPOT)), "status") == [
        ("DONE",)
    ]
    assert collect_column(slow.target.read(), "trade_id") == [1, 2, 3]
    assert owners(slow) == [("perp", "DONE", "relief", 1), ("spot", "DONE", "slow", 2)]


def test_released_claim_prevents_target_and_ledger_writes(spark, slow, monkeypatch):
    inject_stall(
        monkeypatch,
        slow,
        "staged",
        lambda: relief(slow).ledger.release_stuck(at("04-21")),
    )
    with pytest.raises(ClaimLost):
        slow.run(make_planned_windows(spark, SPOT))
    assert slow.target.is_empty()
    assert collect_rows(slow.ledger.read(), "status", "last_error") == [
        ("FAILED", "claim expired")
    ]


def test_bulk_claims_and_journals_fence_each_other(spark, ledger):
    claims_df = make_planned_windows(spark, SPOT).withColumn("worker", F.lit("one"))
    now = [at("04-20")]
    first_claim = ledger.claim(calls(spark, SPOT))
    with ledger.journal(claims_df, F.lit(True), lambda: now[0]) as journal:
        (week,) = journal.claimable(False, LEASE)
        assert journal.claim(week) and ledger.held(first_claim).isEmpty()
        now[0] = at("04-22")
        journal.renew()
        assert ledger.claim(
            calls(spark, SPOT), expired_by=at("04-21")
        ).entries.isEmpty()
        journal.require_claim(week)
        last_claim = ledger.claim(calls(spark, SPOT), expired_by=at("04-22"))
        with pytest.raises(ClaimLost):
            journal.mark_done(week, 0, 0)
    assert ledger.held(last_claim).count() == 1


def test_lease_must_be_positive(slow):
    with pytest.raises(ValueError, match="lease"):
        replace(slow, lease=timedelta(0))


def test_takeover_does_not_broadcast_windows_above_size_limit(
    spark, slow, monkeypatch, tmp_path
):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", 0)
    inject_stall(
        monkeypatch,
        slow,
        "approved",
        lambda: relief(slow).run(make_planned_windows(spark, SPOT)),
    )
    with record_event_log(spark, tmp_path) as log, pytest.raises(ClaimLost):
        slow.run(make_planned_windows(spark, SPOT, PERP))
    assert owners(slow) == [("perp", "DONE", "slow", 1), ("spot", "DONE", "relief", 3)]
    plans = "".join(log.plans())
    assert plans.count("SortMergeJoin") and not plans.count("BroadcastExchange")
