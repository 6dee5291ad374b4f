"""Resumable, validated backfill of a time range, processed oldest window first."""

from __future__ import annotations

import logging
import random
import time
from collections.abc import Iterator, Sequence
from contextlib import closing, nullcontext
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlass.functions.times import ntz_literal
from windlass.functions.window_text import UNPARSEABLE_TIMES, window_fingerprint
from windlass.jobs.batch import BatchLoad
from windlass.jobs.errors import BackfillError, WindowsStillRunning
from windlass.jobs.extraction import Extractor, Transform
from windlass.operators.normalize import STANDARD_COLUMNS, TradeColumns, require_columns
from windlass.operators.specs import APPEND, OVERWRITE_PARTITIONS, require_write_mode
from windlass.operators.transitions import RUNNING
from windlass.operators.windows import (
    DEFAULT_CHUNK_DAYS,
    build_grid,
    validate_chunk_days,
)
from windlass.schemas import WINDOW_KEY
from windlass.sinks.destination import Destination
from windlass.sinks.journal import Clock, Journal
from windlass.sinks.ledger import Ledger
from windlass.sinks.tables import PartitionedTable
from windlass.sources.base import Batch, Source
from windlass.storage import scratch_scope
from windlass.timerange import TimeRange, utc_now

logger = logging.getLogger(__name__)

# Maximum random backoff before retrying, for when two workers both yield a contested window.
_PAUSE_SECONDS = 0.5
# Maximum growth factor of the window count between consecutive batches of a large source.
_BATCH_GROWTH = 4


@dataclass(frozen=True, kw_only=True)
class Backfill:
    """Copies ``span`` from ``source`` to ``target`` and records every window in ``ledger``.

    Windows are read and validated in batches, but claimed, written and recorded sequentially.
    The run stops at the first window that fails or is killed: earlier windows are done and later
    ones are untouched, regardless of the batch size.

    Attributes:
        dataset: A label that is part of the job's identity. It does not filter rows, and the
            ledger records it as label-only.
        target: A partitioned table, or any :class:`~windlass.sinks.destination.Destination`.
        write_mode: ``overwrite_partitions`` makes retries idempotent; ``append`` only adds rows.
        columns: The source column names for event time, dispatch time, price and volume.
        lenient: Load values that cannot be cast as null instead of failing their window, and skip
            rows with an unparseable event time instead of failing at startup.
        transform: Applied separately to each window's normalized rows, before they are counted.
        transform_whole_batch: Apply ``transform`` once per batch instead. This is faster, but only
            correct if the function never combines rows from different windows.
        validate_counts: Fail a window whose destination count differs from its source count, and
            reject appends to a window that already contains rows.
        reclaim_running: Also reclaim RUNNING windows, to recover from a killed run.
        lease: Reclaim a RUNNING window once its claim is this old. If the previous owner is still
            alive, its write and its outcome are rejected, and it raises ``ClaimLost``.
        renew_every: The heartbeat interval at which this run renews its lease. A short ``lease``
            then frees a killed run's window quickly without expiring a slow run's claim.
        clock: Supplies the timestamps of claims and outcomes, which determine a claim's age.
        windows_per_batch: The number of windows read together. Affects performance only. With 1,
            no window is read before it is claimed.
        rows_per_write: The row budget per batch. For a larger source, batches start at one window
            and grow within this budget, estimated from the largest window loaded so far.
        worker: An identifier for this run, stored on the ledger entries it updates.
    """

    job_id: str
    dataset: str
    span: TimeRange
    source: Source
    target: PartitionedTable | Destination
    ledger: Ledger
    chunk_days: int = DEFAULT_CHUNK_DAYS
    write_mode: str = OVERWRITE_PARTITIONS
    columns: TradeColumns = STANDARD_COLUMNS
    lenient: bool = False
    transform: Transform | None = None
    transform_whole_batch: bool = False
    validate_counts: bool = True
    reclaim_running: bool = False
    lease: timedelta | None = None
    renew_every: timedelta | None = None
    clock: Clock = utc_now
    windows_per_batch: int = 32
    rows_per_write: int = 5_000_000_000
    worker: str | None = None

    def __post_init__(self) -> None:
        if not self.job_id or not self.dataset:
            raise ValueError("A backfill needs a job_id and a dataset")
        if self.windows_per_batch < 1 or self.rows_per_write < 1:
            raise ValueError("windows_per_batch and rows_per_write must be positive")
        if self.lease is not None and self.lease <= timedelta(0):
            raise ValueError("A lease must be positive")
        renewal_limit = self.lease or timedelta.max
        if (
            self.renew_every is not None
            and not timedelta(0) < self.renew_every < renewal_limit
        ):
            raise ValueError("renew_every must be positive, and shorter than the lease")
        validate_chunk_days(self.chunk_days)
        require_write_mode(self.write_mode)
        if self.transform is None and self.columns.time != self._written_time:
            raise ValueError(
                f"The source's time is {self.columns.time}, the target's {self._written_time}"
            )
        if self.write_mode == APPEND and not isinstance(self.target, PartitionedTable):
            raise ValueError(
                "A destination of one's own replaces windows; it cannot append"
            )
        source_columns = self.source.known_columns()
        if source_columns is not None:
            require_columns(source_columns, [self.columns.time])

    def run(
        self, *, closed_by: datetime | None = None, begin_at: datetime | None = None
    ) -> DataFrame:
        """Load every claimable window and return the job's ledger entries.

        Raises on the first failure. If RUNNING windows were skipped, raises
        ``WindowsStillRunning`` after all other windows are loaded.

        Args:
            closed_by: Exclude windows that end after this time.
            begin_at: Run as one of several concurrent workers. Windows starting before this time
                are processed last, and windows running elsewhere only log a warning.
        """
        worker = F.lit(self.worker).cast("string").alias("worker")
        claims = self.windows().select(*WINDOW_KEY, "fingerprint", worker)
        if closed_by is not None:
            claims = claims.filter(F.col("range_end") <= ntz_literal(closed_by))
        with closing(self.source), scratch_scope():
            running = self._load_all(claims, begin_at)
        if running:
            message = (
                f"{len(running)} windows are still RUNNING, the first {min(running).key}. Unless "
                "another run is at work on them, release them or run again reclaiming them."
            )
            if begin_at is None:
                raise WindowsStillRunning(message)
            logger.warning("%s: %s", self.job_id, message)
        return self.entries()

    def windows(self) -> DataFrame:
        """Return the job's planned windows, each with its ledger key and fingerprint."""
        return build_grid(self.ledger.spark, self.span, self.chunk_days).withColumns(
            {
                "job_id": F.lit(self.job_id),
                "dataset": F.lit(self.dataset),
                "fingerprint": window_fingerprint(self.source.settings()),
            }
        )

    def own_entries(self) -> Column:
        """Return a predicate that matches this job's ledger entries."""
        return (F.col("job_id") == self.job_id) & (F.col("dataset") == self.dataset)

    def entries(self) -> DataFrame:
        """Return the job's current ledger entries."""
        return self.ledger.read(self.own_entries())

    def count_source(self, windows: Sequence[TimeRange]) -> dict[TimeRange, int]:
        """Count the rows each of the given job windows would load now, without loading them."""
        counts = {}
        for offset in range(0, len(windows), self.windows_per_batch):
            batch = Batch(
                tuple(windows[offset : offset + self.windows_per_batch]),
                self.chunk_days,
            )
            batch_counts = self._extraction().count(batch)
            counts |= {
                window: batch_counts.get(window.first_day, 0)
                for window in batch.windows
            }
        return counts

    @property
    def _written_time(self) -> str:
        is_table = isinstance(self.target, PartitionedTable)
        return self.target.time_col if is_table else self.columns.time

    def _load_all(
        self, claims: DataFrame, begin_at: datetime | None
    ) -> list[TimeRange]:
        """Load all claimable windows in batches and return those still held by other runs."""
        initialized = False
        while True:
            with self.ledger.journal(claims, self.own_entries(), self.clock) as journal:
                claimable = journal.claimable(self.reclaim_running, self.lease)
                claimable.sort(
                    key=lambda window: window.start < (begin_at or datetime.min)
                )
                if claimable and not initialized:
                    self._begin()
                    initialized = True
                with (
                    journal.renewing(self.renew_every)
                    if self.renew_every
                    else nullcontext()
                ):
                    for batch in self._batches(claimable, journal):
                        self._load(batch, journal)
            if not journal.contested:
                return [
                    key
                    for key, entry in journal.entries.items()
                    if entry["status"] == RUNNING
                ]
            time.sleep(random.uniform(0, _PAUSE_SECONDS))

    def _begin(self) -> None:
        if not self.lenient and (unparseable_count := self.source.unreadable_times()):
            raise BackfillError(
                UNPARSEABLE_TIMES % (self.columns.time, unparseable_count)
            )
        self.ledger.declare_label(self.job_id, self.dataset)
        if isinstance(self.target, PartitionedTable):
            self.target.recover()

    def _batches(self, remaining: list[TimeRange], journal: Journal) -> Iterator[Batch]:
        """Yield batches, sized from earlier row counts, until a claim is contested."""
        # A row takes at least one byte, so the size in bytes is an upper bound on the row count.
        size = self.source.size_bytes() if remaining else None
        count = (
            self.windows_per_batch
            if size is not None and size <= self.rows_per_write
            else 1
        )
        max_window_rows = 1
        while remaining and not journal.contested:
            windows, remaining = remaining[:count], remaining[count:]
            yield Batch(tuple(sorted(windows)), self.chunk_days)
            row_counts = [
                journal.entries[window]["src_row_count"] or 0 for window in windows
            ]
            max_window_rows = max(max_window_rows, *row_counts)
            max_windows = max(self.rows_per_write // max_window_rows, 1)
            count = min(max_windows, count * _BATCH_GROWTH, self.windows_per_batch)

    def _load(self, batch: Batch, journal: Journal) -> None:
        folder = (
            self.target.as_folder()
            if isinstance(self.target, PartitionedTable)
            else None
        )
        BatchLoad(
            job_id=self.job_id,
            extraction=self._extraction(),
            target=folder or self.target,
            journal=journal,
            write_mode=self.write_mode,
            validate_counts=self.validate_counts,
        ).run(batch)

    def _extraction(self) -> Extractor:
        return Extractor(
            source=self.source,
            written_time=self._written_time,
            columns=replace(self.columns, time_formats=tuple(self.source.time_formats)),
            lenient=self.lenient,
            transform=self.transform,
            transform_whole_batch=self.transform_whole_batch,
        )
