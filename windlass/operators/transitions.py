"""Ledger state transitions, applied to windows in bulk.

Each transition takes the current entries and a table of calls, and returns only the changed
entries as full rows, with the ``call_id`` and ``worker`` that changed them.

======================  ========  ===========  ==========================================
Current status          Call      New status   Columns set
======================  ========  ===========  ==========================================
none, PENDING, FAILED   claim     RUNNING      fingerprint, started_at
any other               claim     (rejected)
any                     done      DONE         src_row_count, dst_row_count, finished_at
any                     failed    FAILED       last_error, finished_at
none                    either    (ignored)
======================  ========  ===========  ==========================================
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlass.frames import force_shuffle_join, union_all
from windlass.functions.times import floor_div, timestamp_literal
from windlass.operators.skew import with_running_aggregates
from windlass.schemas import LEDGER_CHANGES, WINDOW_KEY

PENDING = "PENDING"
RUNNING = "RUNNING"
DONE = "DONE"
FAILED = "FAILED"
WAITING = (PENDING, FAILED)

CLAIM_CALL = "claim"
DONE_CALL = "done"
FAILED_CALL = "failed"

CLAIM_EXPIRED = "claim expired"

KEY = list(WINDOW_KEY)

# Call IDs are unique, so no task scans more than this many calls for one window.
_CALLS_PER_BLOCK = 4096


def is_done() -> Column:
    return F.col("status") == DONE


def is_waiting() -> Column:
    return F.col("status").isin(*WAITING)


def status_after(call_type: Column) -> Column:
    """Return a window's status after an accepted call of the given type."""
    return (
        F.when(call_type == CLAIM_CALL, RUNNING)
        .when(call_type == DONE_CALL, DONE)
        .when(call_type == FAILED_CALL, FAILED)
    )


def _is_claimable(reclaim_running: bool) -> Column:
    statuses = (*WAITING, RUNNING) if reclaim_running else WAITING
    return F.col("status").isNull() | F.col("status").isin(*statuses)


def _apply_changes(entries: DataFrame, **changes: Column) -> DataFrame:
    return entries.withColumns(changes).to(LEDGER_CHANGES)


def _call(*fields: str) -> Column:
    return F.struct("call_id", "worker", "called_at", *fields)


def _apply_call_changes(entries: DataFrame, **changes: Column) -> DataFrame:
    call = F.col("_call")
    return _apply_changes(
        entries, call_id=call["call_id"], worker=call["worker"], **changes
    )


def pending_windows(
    windows: DataFrame, entries: DataFrame, *, reclaim_running: bool = False
) -> DataFrame:
    """Return the claimable windows with their ``prior_status``."""
    return (
        windows.join(entries.select(*KEY, "status"), KEY, "left")
        .filter(_is_claimable(reclaim_running))
        .withColumnRenamed("status", "prior_status")
    )


def claim(
    entries: DataFrame, claims: DataFrame, *, reclaim_running: bool = False
) -> DataFrame:
    """Grant each window's earliest claim, unless the window is already claimed or done."""
    first_claims = claims.groupBy(*KEY).agg(
        F.min_by(_call("fingerprint"), "call_id").alias("_call")
    )
    return _apply_call_changes(
        first_claims.join(force_shuffle_join(entries), KEY, "left").filter(
            _is_claimable(reclaim_running)
        ),
        status=F.lit(RUNNING),
        fingerprint=F.col("_call.fingerprint"),
        started_at=F.col("_call.called_at"),
    )


def _with_last_call(entries: DataFrame, calls: DataFrame, *fields: str) -> DataFrame:
    last_calls = calls.groupBy(*KEY).agg(
        F.max_by(_call(*fields), "call_id").alias("_call")
    )
    return entries.join(last_calls, KEY)


def mark_done(entries: DataFrame, calls: DataFrame) -> DataFrame:
    """Record each window's last success. Any earlier error is kept as a record of the retry."""
    return _apply_call_changes(
        _with_last_call(entries, calls, "src_row_count", "dst_row_count"),
        status=F.lit(DONE),
        src_row_count=F.col("_call.src_row_count"),
        dst_row_count=F.col("_call.dst_row_count"),
        finished_at=F.col("_call.called_at"),
    )


def mark_failed(entries: DataFrame, calls: DataFrame) -> DataFrame:
    """Record each window's last failure, with the full error text."""
    return _apply_call_changes(
        _with_last_call(entries, calls, "error_text"),
        status=F.lit(FAILED),
        last_error=F.col("_call.error_text"),
        finished_at=F.col("_call.called_at"),
    )


def settle(claimed_entries: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Finalize claimed entries at the current time: FAILED if ``error_text`` is set, else DONE.

    ``outcomes`` has one row per window, with ``src_rows``, ``dst_rows`` and ``error_text``. If all
    entries belong to one job, the window bounds are sufficient as the join key.
    """
    succeeded = F.col("error_text").isNull()
    join_keys = [name for name in KEY if name in outcomes.columns]
    results = outcomes.select(*join_keys, "src_rows", "dst_rows", "error_text")
    return _apply_changes(
        claimed_entries.join(force_shuffle_join(results), join_keys),
        status=F.when(succeeded, DONE).otherwise(FAILED),
        src_row_count=F.when(succeeded, F.col("src_rows")).otherwise(
            F.col("src_row_count")
        ),
        dst_row_count=F.when(succeeded, F.col("dst_rows")).otherwise(
            F.col("dst_row_count")
        ),
        last_error=F.coalesce("error_text", "last_error"),
        finished_at=F.current_timestamp(),
    )


def release_stuck(entries: DataFrame, as_of: datetime, max_age: timedelta) -> DataFrame:
    """Mark claims older than ``max_age``, or of unknown age, as FAILED so they are retried."""
    is_fresh = F.col("started_at") >= timestamp_literal(as_of - max_age)
    return _apply_changes(
        entries.filter((F.col("status") == RUNNING) & ~is_fresh.eqNullSafe(True)),
        status=F.lit(FAILED),
        last_error=F.lit(CLAIM_EXPIRED),
        finished_at=timestamp_literal(as_of),
    )


def reopen(entries: DataFrame, windows: DataFrame) -> DataFrame:
    """Reset the given windows to PENDING if they are DONE."""
    entries_to_reopen = entries.filter(is_done()).join(
        windows.select(*KEY), KEY, "left_semi"
    )
    return _apply_changes(entries_to_reopen, status=F.lit(PENDING))


def evaluate_calls(entries: DataFrame, calls: DataFrame) -> DataFrame:
    """Flag whether each claim, done and failed call is ``accepted``, in ``call_id`` order.

    This needs no sequential state machine. A window exists if it is in the ledger or was ever
    claimed. It is claimable if and only if it does not exist or its most recent event left it
    waiting. ``after_outcome`` is the ID of the window's previous done or failed call.
    """
    call_type = F.col("call_type")
    call_id = F.col("call_id")
    call_types = (CLAIM_CALL, DONE_CALL, FAILED_CALL)
    stored_state = entries.select(*KEY, is_waiting().alias("_waiting"))
    calls_with_state = with_running_aggregates(
        union_all([calls.filter(call_type.isin(*call_types)), stored_state]),
        KEY,
        ["call_id"],
        F.coalesce(floor_div(call_id, _CALLS_PER_BLOCK), F.lit(-(2**63))),
        {
            "_stored_waiting": ("max", F.col("_waiting")),
            **{
                f"_last_{name}": ("max", F.when(call_type == name, call_id))
                for name in call_types
            },
        },
    )
    window_exists = (
        F.col("_stored_waiting").isNotNull() | F.col("_last_claim").isNotNull()
    )
    previous_call_id = F.greatest("_last_claim", "_last_done", "_last_failed")
    was_waiting = F.when(previous_call_id.isNull(), F.col("_stored_waiting")).otherwise(
        previous_call_id.eqNullSafe(F.col("_last_failed"))
    )
    return calls_with_state.filter(call_id.isNotNull()).select(
        *calls.columns,
        F.when(call_type == CLAIM_CALL, ~window_exists | was_waiting)
        .otherwise(window_exists)
        .alias("accepted"),
        F.greatest("_last_done", "_last_failed").alias("after_outcome"),
    )


def replay(entries: DataFrame, calls: DataFrame) -> DataFrame:
    """Replay a call log in ``call_id`` order, regardless of worker timestamps."""

    def get_last_call(call_type: str, *fields: str) -> Column:
        matching_call_id = F.when(F.col("call_type") == call_type, F.col("call_id"))
        return F.max_by(_call(*fields), matching_call_id).alias(f"_{call_type}")

    def get_latest_value(call_col: str, field: str, stored_col: str) -> Column:
        return F.when(
            F.col(call_col).isNotNull(), F.col(f"{call_col}.{field}")
        ).otherwise(F.col(stored_col))

    last_calls = (
        evaluate_calls(entries, calls)
        .filter("accepted")
        .groupBy(*KEY)
        .agg(
            get_last_call(CLAIM_CALL, "fingerprint"),
            get_last_call(DONE_CALL, "src_row_count", "dst_row_count"),
            get_last_call(FAILED_CALL, "error_text"),
            F.max_by(_call("call_type"), "call_id").alias("_call"),
        )
    )
    last_outcome = F.greatest(
        *[
            F.when(
                F.col(call_col).isNotNull(),
                F.struct(f"{call_col}.call_id", f"{call_col}.called_at"),
            )
            for call_col in ("_done", "_failed")
        ]
    )
    return _apply_call_changes(
        last_calls.join(entries, KEY, "left"),
        status=status_after(F.col("_call.call_type")),
        fingerprint=get_latest_value("_claim", "fingerprint", "fingerprint"),
        started_at=get_latest_value("_claim", "called_at", "started_at"),
        src_row_count=get_latest_value("_done", "src_row_count", "src_row_count"),
        dst_row_count=get_latest_value("_done", "dst_row_count", "dst_row_count"),
        last_error=get_latest_value("_failed", "error_text", "last_error"),
        finished_at=F.coalesce(last_outcome["called_at"], F.col("finished_at")),
    )


def attempt_history(entries: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each granted claim with its attempt number, outcome, duration and rejected claim count."""
    is_claim = F.col("call_type") == CLAIM_CALL
    granted_id = F.when(is_claim & F.col("accepted"), F.col("call_id"))
    attempts = (
        evaluate_calls(entries, calls)
        .groupBy(*KEY, "after_outcome")
        .agg(
            F.max_by(_call(), granted_id).alias("_claim"),
            F.max_by(_call("call_type"), F.when(~is_claim, F.col("call_id"))).alias(
                "_outcome"
            ),
            (F.count_if(is_claim) - 1).alias("refused_claims"),
        )
        .filter(F.col("_claim").isNotNull())
        .select(
            F.col("_claim.call_id").alias("call_id"),
            *KEY,
            F.col("_claim.worker").alias("worker"),
            F.coalesce("_outcome.call_type", F.lit("open")).alias("outcome"),
            (
                F.unix_micros("_outcome.called_at") - F.unix_micros("_claim.called_at")
            ).alias("duration_us"),
            "refused_claims",
        )
    )
    block = floor_div(F.col("call_id"), _CALLS_PER_BLOCK)
    numbered_attempts = with_running_aggregates(
        attempts, KEY, ["call_id"], block, {"_earlier": ("sum", F.lit(1))}
    )
    return numbered_attempts.select(
        "call_id",
        *KEY,
        "worker",
        (F.col("_earlier") + 1).cast("int").alias("attempt_no"),
        "outcome",
        "duration_us",
        "refused_claims",
    )
