"""The persistent ledger that tracks the status of every window of every job."""

from __future__ import annotations

import hashlib
import random
import time
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windlass.frames import force_shuffle_join, local_frame, materialize_local
from windlass.functions.times import timestamp_literal
from windlass.jobs.errors import ClaimLost
from windlass.operators import transitions
from windlass.operators.normalize import require_columns
from windlass.operators.scope import LABELLED, LabelOnlyDatasetError
from windlass.schemas import FENCE, LEDGER_CHANGES, RENEWED, TEXT, WINDOW_KEY, schema_of
from windlass.sinks.changelog import VERSION, ChangeLog
from windlass.sinks.journal import Clock, Journal
from windlass.storage import Folder
from windlass.timerange import utc_now

_LEASE_COLUMNS = (FENCE, RENEWED)
_PROVENANCE_COLUMNS = ("call_id", "worker", *_LEASE_COLUMNS)
# Directory with one empty marker file, named by hash, for each job whose dataset is only a label.
_LABELS = "_labels"

_MAX_ATTEMPTS = 12
_INITIAL_BACKOFF_SECONDS = 0.25


class LedgerConflict(RuntimeError):
    """An update ran out of retries because of concurrent writes to the same windows."""


@dataclass(frozen=True)
class CommitResult:
    """A ledger commit, the entries it changed, and the ``seen`` commits it was based on.

    ``commit`` is None if no entry changed.
    """

    commit: str | None
    entries: DataFrame
    seen: Collection[str] = ()


def _drop_metadata_columns(stored: DataFrame) -> DataFrame:
    return stored.drop(VERSION, *_PROVENANCE_COLUMNS)


class Ledger:
    """A change log of ledger entries that any number of workers can share.

    Updates use optimistic concurrency, so they need no locks, only storage with read-after-write
    consistency. A writer commits, then checks for concurrent commits. If any of them touches its
    windows, it rolls back and retries. Of two conflicting writers, at least the later one sees the
    other, so they never both keep a claim.

    Claims carry the same fencing tokens as a :class:`~windlass.sinks.journal.Journal`, so runs of
    either kind can take over each other's windows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._log = ChangeLog(spark, path, LEDGER_CHANGES, WINDOW_KEY)
        self._folder = Folder(spark, path)

    def read(
        self,
        where: Column | None = None,
        *,
        provenance: bool = False,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the current entries, with each one's last call and worker if ``provenance`` is set.

        Pass the required non-key ``columns`` to prune all others before the shuffle.
        """
        entries = self._log.read(where, columns=columns)
        if self._folder.exists(_LABELS):
            entries = entries.withMetadata("dataset", {LABELLED: True})
        return (
            entries.drop(*_LEASE_COLUMNS)
            if provenance
            else entries.drop(*_PROVENANCE_COLUMNS)
        )

    def read_by_dataset(self) -> DataFrame:
        """Return entries whose ``dataset`` is a row filter, excluding jobs that copy all rows."""
        return self._join_labelled(
            self._log.read().drop(*_PROVENANCE_COLUMNS), "left_anti"
        )

    def history(self) -> DataFrame:
        """Return every state of each entry since the last compaction; ``version`` gives the order."""
        return self._log.history().distinct()

    def declare_label(self, job_id: str, dataset: str) -> None:
        """Record that a job's dataset is only a label, so its windows include all source rows."""
        job_key = f"{len(job_id)}:{job_id}{dataset}"
        marker_path = f"{_LABELS}/{hashlib.sha256(job_key.encode()).hexdigest()}"
        if not self._folder.exists(marker_path):
            self._folder.write_text(marker_path)

    def require_row_filters(self, windows: DataFrame) -> None:
        """Raise if any window belongs to a job whose ``dataset`` is only a label."""
        if self._folder.exists(_LABELS):
            if row := self._join_labelled(windows, "left_semi").first():
                raise LabelOnlyDatasetError(
                    f"Job {row.job_id} copies all rows under the label {row.dataset}, so its "
                    "windows cannot be loaded by dataset. Run that backfill again instead."
                )

    @contextmanager
    def journal(
        self, claims: DataFrame, job_filter: Column, clock: Clock = utc_now
    ) -> Iterator[Journal]:
        """Yield a journal for sequentially processing the non-DONE windows in one job's ``claims``.

        Each window has its stored entry, if any, with the claim's ``fingerprint`` and ``worker``.
        A job has at most one window per day, so memory use is bounded by the number of days.
        """
        seen = self._log.commits()
        stored = self._log.newest(job_filter, seen).drop(
            "fingerprint", "call_id", "worker", FENCE
        )
        entries = claims.join(stored, list(WINDOW_KEY), "left")
        entries = entries.withColumn(FENCE, F.coalesce(VERSION, F.lit(0))).drop(VERSION)
        unfinished = entries.filter(~transitions.is_done().eqNullSafe(True))
        journal = Journal(
            self._log, seen, job_filter, unfinished.toArrow().to_pylist(), clock
        )
        try:
            yield journal
        finally:
            journal.fold()
        self._log.merge_journals()

    def compact(self) -> None:
        """Compact the history into one commit. Run this only while no job is using the ledger."""
        self._log.compact()

    def seed(self, entries: DataFrame) -> Ledger:
        """Initialize an empty ledger from external entries, such as a database control table."""
        if self._log.commits():
            raise ValueError(f"The ledger at {self.path} is not empty")
        require_columns(entries.columns, [*WINDOW_KEY, "status"])
        self._log.commit(entries)
        return self

    def claim(
        self,
        claims: DataFrame,
        *,
        reclaim_running: bool = False,
        expired_by: datetime | None = None,
        limit: int | None = None,
        where: Column | None = None,
    ) -> CommitResult:
        """Grant all eligible claims, or the first ``limit`` of them ordered by ``call_id``.

        Args:
            expired_by: Also take over claims last granted or renewed at or before this time.
            where: Filter that restricts the ledger read to the entries relevant to the claims.
        """

        def prepare_entries(stored: DataFrame) -> DataFrame:
            status = F.col("status")
            if expired_by is not None:
                lease_active = F.coalesce(RENEWED, "started_at") > timestamp_literal(
                    expired_by
                )
                lease_expired = (
                    status == transitions.RUNNING
                ) & ~lease_active.eqNullSafe(True)
                status = F.when(lease_expired, transitions.PENDING).otherwise(status)
            entries = stored.withColumns({"status": status, FENCE: F.col(VERSION)})
            return entries.drop(VERSION, RENEWED, "call_id", "worker")

        def grant_claims(entries: DataFrame) -> DataFrame:
            granted = transitions.claim(
                entries, claims, reclaim_running=reclaim_running
            )
            granted = granted.fillna({FENCE: 0})
            return granted if limit is None else granted.orderBy("call_id").limit(limit)

        return self._update(
            grant_claims, where, few=limit is not None, view=prepare_entries
        )

    def held(
        self, claim: CommitResult, commits: Collection[str] | None = None
    ) -> DataFrame:
        """Return the claimed entries that have not been taken over or released."""
        if claim.commit is None:
            return claim.entries
        claimed = self._log.history([claim.commit]).drop(VERSION)
        new_commits = self._commits_since(claim, commits)
        return (
            self._join_outranking(claimed, new_commits, "left_anti")
            if new_commits
            else claimed
        )

    def require_held(self, claim: CommitResult, entries: DataFrame) -> None:
        """Raise ``ClaimLost`` if any of the given :meth:`held` entries is no longer held.

        No Spark job runs unless another writer has committed to the ledger since the claim.
        """
        new_commits = self._commits_since(claim)
        if (
            new_commits
            and not self._join_outranking(entries, new_commits, "left_semi").isEmpty()
        ):
            raise ClaimLost("Some of the claimed windows were taken over or released")

    def settle(self, claim: CommitResult, outcomes: DataFrame) -> CommitResult:
        """Record the outcomes of the caller's claimed windows; see :func:`transitions.settle`.

        Outcomes for windows that are no longer held are ignored.
        """
        # Every held entry changes, so the join's partitions are even and need no rebalancing.
        return self._uncontested(
            lambda seen: self._commit(
                transitions.settle(self.held(claim, seen), outcomes)
            )
        )

    def mark_done(self, calls: DataFrame) -> CommitResult:
        return self._update(lambda entries: transitions.mark_done(entries, calls))

    def mark_failed(self, calls: DataFrame) -> CommitResult:
        return self._update(lambda entries: transitions.mark_failed(entries, calls))

    def replay(self, calls: DataFrame) -> CommitResult:
        return self._update(lambda entries: transitions.replay(entries, calls))

    def release_stuck(
        self,
        as_of: datetime,
        max_age: timedelta = timedelta(hours=6),
        where: Column | None = None,
    ) -> CommitResult:
        """Mark claims as failed if they were neither granted nor renewed within ``max_age``."""
        recently_renewed = (
            F.col(RENEWED) >= timestamp_literal(as_of - max_age)
        ).eqNullSafe(True)
        release = partial(transitions.release_stuck, as_of=as_of, max_age=max_age)
        return self._update(
            release,
            where,
            view=lambda stored: _drop_metadata_columns(
                stored.filter(~recently_renewed)
            ),
        )

    def reopen(self, windows: DataFrame, where: Column | None = None) -> CommitResult:
        return self._update(lambda entries: transitions.reopen(entries, windows), where)

    def _join_labelled(self, windows: DataFrame, how: str) -> DataFrame:
        digests = [(name,) for name in self._folder.names(_LABELS)]
        label_only_jobs = local_frame(self.spark, digests, schema_of(_digest=TEXT))
        job_key = F.concat(
            F.length("job_id").cast("string"), F.lit(":"), "job_id", "dataset"
        )
        return windows.join(
            label_only_jobs, F.sha2(job_key, 256) == F.col("_digest"), how
        )

    def _commit(self, changes: DataFrame) -> CommitResult:
        commit = self._log.commit(changes)
        return CommitResult(
            commit, self._log.history([commit]).drop(VERSION, *_LEASE_COLUMNS)
        )

    def _update(
        self,
        transition: Callable[[DataFrame], DataFrame],
        where: Column | None = None,
        few: bool = False,
        view: Callable[[DataFrame], DataFrame] = _drop_metadata_columns,
    ) -> CommitResult:
        """Apply ``view``, then ``transition``, to entries whose keys match ``where``, and commit."""

        def commit_transition(seen: list[str]) -> CommitResult:
            changes = transition(view(self._log.newest(where, seen)))
            if not few:
                return self._commit(changes.hint("rebalance"))
            changes = materialize_local(changes)
            commit = (
                None if changes.isEmpty() else self._log.commit(changes.coalesce(1))
            )
            return CommitResult(commit, changes.drop(*_LEASE_COLUMNS))

        return self._uncontested(commit_transition)

    def _uncontested(
        self, commit_fn: Callable[[list[str]], CommitResult]
    ) -> CommitResult:
        """Commit against the current snapshot; on conflict, roll back and retry with backoff."""
        for attempt in range(_MAX_ATTEMPTS):
            seen = self._log.commits()
            result = commit_fn(seen)
            if result.commit is None or not self._is_contested(result, seen):
                return replace(result, seen=seen)
            self._log.withdraw(result.commit)
            time.sleep(random.uniform(0, _INITIAL_BACKOFF_SECONDS * 2**attempt))
        raise LedgerConflict(
            f"Gave up updating {self.path} after {_MAX_ATTEMPTS} conflicts"
        )

    def _commits_since(
        self, claim: CommitResult, commits: Collection[str] | None = None
    ) -> set[str]:
        commits = self._log.commits() if commits is None else commits
        return set(commits) - {*claim.seen, claim.commit}

    def _join_outranking(
        self, claimed: DataFrame, commits: Collection[str], how: str
    ) -> DataFrame:
        """Join claimed entries to the changes in ``commits`` that supersede them.

        A change made without a claim, such as a release, supersedes all earlier claims.
        """
        concurrent_changes = self._log.history(commits).select(
            F.struct(*WINDOW_KEY).alias("_window"),
            F.coalesce(FENCE, VERSION).alias("_rank"),
        )
        same_window = F.struct(*WINDOW_KEY) == F.col("_window")
        return claimed.join(
            force_shuffle_join(concurrent_changes),
            same_window & (F.col("_rank") > F.col(FENCE)),
            how,
        )

    def _is_contested(self, result: CommitResult, seen: list[str]) -> bool:
        new_commits = set(self._log.commits()) - {*seen, result.commit}
        if not new_commits:
            return False
        concurrent_changes = force_shuffle_join(
            self._log.history(new_commits).select(*WINDOW_KEY)
        )
        return not concurrent_changes.join(
            result.entries, list(WINDOW_KEY), "left_semi"
        ).isEmpty()
