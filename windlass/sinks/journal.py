"""Claim a job's windows and record their outcomes one at a time, without a Spark job for each."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column

from windlass.jobs.errors import ClaimLost, error_text
from windlass.operators.transitions import DONE, FAILED, RUNNING, WAITING
from windlass.schemas import BOUNDS, FENCE, JOB_KEY, RENEWED
from windlass.sinks.changelog import VERSION, ChangeLog, is_note
from windlass.timerange import TimeRange, to_naive_utc, utc_now

logger = logging.getLogger(__name__)

Clock = Callable[[], datetime]

# Every claim lists the uncompacted notes, so keep their number small.
_NOTES_PER_COMPACTION = 32


class Journal:
    """One worker's ledger entries for some of a job's windows, read as of the ``seen`` commits.

    Like all ledger updates, claims use optimistic concurrency: write first, then validate. A claim
    is rejected if another writer has modified the window since it was read.

    A claim's fencing token is the version of the entry it replaced. A worker that takes over the
    window has read that claim and so has a higher token; one that merely lost the race does not.
    After a takeover, the previous owner can no longer write, renew its lease or record an outcome.
    """

    def __init__(
        self,
        log: ChangeLog,
        seen: Iterable[str],
        job_filter: Column,
        entries: Iterable[Mapping],
        clock: Clock = utc_now,
    ) -> None:
        self.entries = {_window_of(entry): {FENCE: 0, **entry} for entry in entries}
        self.contested = False
        self._log = log
        self._job = job_filter
        self._seen = set(seen)
        self._clock = clock
        self._claimed: set[TimeRange] = set()
        self._rival_fences: dict[TimeRange, int] = {}
        self._notes: list[str] = []
        self._lock = threading.RLock()

    def claimable(
        self, reclaim_running: bool, lease: timedelta | None = None
    ) -> list[TimeRange]:
        """Return the windows that are waiting or can be reclaimed, oldest first."""
        now = self._now()

        def is_claimable(entry: Mapping) -> bool:
            if entry["status"] != RUNNING:
                return entry["status"] in (None, *WAITING)
            leased_at = entry.get(RENEWED) or entry["started_at"]
            return (
                reclaim_running
                or lease is not None
                and (not leased_at or leased_at + lease <= now)
            )

        return sorted(
            window for window, entry in self.entries.items() if is_claimable(entry)
        )

    def claim(self, window: TimeRange) -> bool:
        """Try to mark a window RUNNING. On conflict, roll back the attempt and return False."""
        with self._lock:
            if window in self._claimed:
                return True
            if window not in self._rival_fences:
                self._note(
                    window, status=RUNNING, started_at=self._now(), renewed_at=None
                )
                self._look_for_rivals(self.entries[window])
                if window not in self._rival_fences:
                    self._claimed.add(window)
                    return True
                self._log.discard_note(self._notes.pop())
            self.contested = True
            return False

    def renew(self) -> None:
        """Renew the lease on every running claim. Lost claims are not reacquired."""
        with self._lock:
            for window in self._claimed:
                if self.entries[window]["status"] == RUNNING:
                    with suppress(ClaimLost):
                        self._note_as_owner(window, renewed_at=self._now())

    @contextmanager
    def renewing(self, interval: timedelta) -> Iterator[None]:
        """Renew leases from a heartbeat thread during the block, retrying failures next interval."""
        stop_event = threading.Event()

        def run_heartbeat() -> None:
            while not stop_event.wait(interval.total_seconds()):
                try:
                    self.renew()
                except Exception:
                    logger.warning("A claim could not be renewed", exc_info=True)

        thread = threading.Thread(
            target=run_heartbeat, name="claim-renewal", daemon=True
        )
        thread.start()
        try:
            yield
        finally:
            stop_event.set()
            thread.join()

    def require_claim(self, window: TimeRange) -> None:
        """Raise ``ClaimLost`` if the window was taken over or released since it was claimed."""
        entry = self.entries[window]
        with self._lock:
            self._look_for_rivals(entry)
        if self._rival_fences.get(window, 0) > entry[FENCE]:
            raise ClaimLost(
                f"The claim on window {window.key} was taken over or released"
            )

    def mark_done(self, window: TimeRange, src_rows: int, dst_rows: int) -> None:
        counts = {"src_row_count": src_rows, "dst_row_count": dst_rows}
        self._note_as_owner(window, status=DONE, finished_at=self._now(), **counts)

    def mark_failed(self, window: TimeRange, error: Exception) -> None:
        message = error_text(error)
        self._note_as_owner(
            window, status=FAILED, finished_at=self._now(), last_error=message
        )

    def fold(self) -> None:
        """Compact the notes written so far into one commit. They take effect even without this."""
        with self._lock:
            if self._notes:
                self._seen.add(self._log.fold_notes(self._notes))
                self._notes = []

    def _now(self) -> datetime:
        return to_naive_utc(self._clock()).replace(tzinfo=timezone.utc)

    def _note_as_owner(self, window: TimeRange, **changes: object) -> None:
        with self._lock:
            self.require_claim(window)
            self._note(window, **changes)
            try:
                self.require_claim(window)
            except ClaimLost:
                self._log.discard_note(self._notes.pop())
                raise

    def _note(self, window: TimeRange, **changes: object) -> None:
        if len(self._notes) >= _NOTES_PER_COMPACTION:
            self.fold()
        self.entries[window] |= changes
        self._notes.append(self._log.note(self.entries[window]))
        self._seen.add(self._notes[-1])

    def _look_for_rivals(self, entry: Mapping) -> None:
        new_commits = set(self._log.commits()) - self._seen
        if not new_commits:
            return
        rows = self._log.noted_rows(filter(is_note, new_commits)).to_pylist()
        if regular_commits := [name for name in new_commits if not is_note(name)]:
            concurrent_changes = self._log.history(regular_commits).filter(self._job)
            rows += (
                concurrent_changes.select(*JOB_KEY, *BOUNDS, FENCE, VERSION)
                .toArrow()
                .to_pylist()
            )
        self._seen |= new_commits
        for row in rows:
            if (
                all(row[name] == entry[name] for name in JOB_KEY)
                and row[BOUNDS[0]] < row[BOUNDS[1]]
            ):
                # A change made without a claim, such as a release, supersedes all earlier claims.
                window = _window_of(row)
                token = row[VERSION if row[FENCE] is None else FENCE]
                self._rival_fences[window] = max(
                    self._rival_fences.get(window, 0), token
                )


def _window_of(entry: Mapping) -> TimeRange:
    return TimeRange(*[entry[name] for name in BOUNDS])
