"""Batch loading: windows are read together, then claimed, written and recorded sequentially."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import takewhile

from pyspark.sql import functions as F

from windlass.functions.window_text import WINDOW_NOT_EMPTY, COUNT_MISMATCH
from windlass.jobs.errors import BackfillError
from windlass.jobs.extraction import Extractor, WindowLoad
from windlass.operators.specs import APPEND
from windlass.sinks.destination import Destination
from windlass.sinks.journal import Journal
from windlass.sinks.tables import ParquetTable, PartitionedTable
from windlass.sources.base import WINDOW_COL, Batch
from windlass.timerange import start_of_day

logger = logging.getLogger(__name__)

Write = Callable[[WindowLoad], None]
PreparedBatch = tuple[list[WindowLoad], Write]


@dataclass(frozen=True, kw_only=True)
class BatchLoad:
    """Loads windows in order, stopping at the first failure.

    Batch-level work (reading, validating, staging) neither modifies nor depends on the rows in the
    ledger or destination. Each window is then claimed, published, counted in the destination and
    recorded before the next one starts. A count mismatch, error, killed run or concurrent writer
    therefore leaves the same state at any batch size.
    """

    job_id: str
    extraction: Extractor
    target: PartitionedTable | Destination
    journal: Journal
    write_mode: str
    validate_counts: bool

    def run(self, batch: Batch) -> None:
        """Load a batch, bisecting it on a batch-level error to isolate the failing window.

        A single-window batch is claimed before it is read.
        """
        remaining = list(batch.windows)
        if len(remaining) == 1 and not self.journal.claim(remaining[0]):
            return
        try:
            with self._prepared(batch) as (loads, write):
                for load in loads:
                    remaining.remove(load.window)
                    self._load(load, write)
        except _ClaimedWindowError as wrapper:
            raise wrapper.error from wrapper.error.__cause__
        except Exception as error:
            if not remaining:
                raise
            if len(batch.windows) == 1:
                self.journal.mark_failed(remaining[0], error)
                raise
            logger.warning("%s: a batch cannot be prepared, and is halved", self.job_id)
            for half in batch.only(*remaining).halves():
                if half.windows:
                    self.run(half)

    def _load(self, load: WindowLoad, write: Write) -> None:
        try:
            if self.journal.claim(load.window):
                self._write_and_record(load, write)
        except Exception as error:
            raise _ClaimedWindowError(error) from None

    def _write_and_record(self, load: WindowLoad, write: Write) -> None:
        window = load.window
        must_be_empty = self.validate_counts and self.write_mode == APPEND
        try:
            if load.error is not None:
                raise BackfillError(load.error)
            if must_be_empty and (existing_rows := self.target.count_window(window)):
                raise BackfillError(WINDOW_NOT_EMPTY % (window.key, existing_rows))
            write(load)
            dst_rows = self.target.count_window(window)
            if self.validate_counts and dst_rows != load.src_rows:
                raise BackfillError(
                    COUNT_MISMATCH % (window.key, load.src_rows, dst_rows)
                )
        except Exception as error:
            self.journal.mark_failed(window, error)
            raise
        self.journal.mark_done(window, load.src_rows, dst_rows)
        logger.info("%s %s: done, %s rows", self.job_id, window.key, dst_rows)

    def _prepared(self, batch: Batch) -> AbstractContextManager[PreparedBatch]:
        return (
            self._staged if isinstance(self.target, ParquetTable) else self._inspected
        )(batch)

    @contextmanager
    def _staged(self, batch: Batch) -> Iterator[PreparedBatch]:
        """Validate, count and stage all windows in one scan, so publishing only moves files."""
        with ExitStack() as stack:
            extracted = stack.enter_context(self.extraction.read(batch))
            counter = self.extraction.tally(extracted)
            files = stack.enter_context(
                self.target.staging(counter.observing(), WINDOW_COL)
            )
            loads = self.extraction.judge(
                extracted, counter.observed(files.window_rows())
            )
            if self.write_mode != APPEND:
                accepted = takewhile(lambda load: load.error is None, loads)
                self.target.cut_files_at(
                    [load.window for load in accepted if load.src_rows]
                )

            def write(load: WindowLoad) -> None:
                check_claim = partial(self.journal.require_claim, load.window)
                self.target.publish(files, load.window, self.write_mode, check_claim)

            yield loads, write

    @contextmanager
    def _inspected(self, batch: Batch) -> Iterator[PreparedBatch]:
        """Prepare a batch for a target that commits its own writes, with one job per window."""
        with self.extraction.read(
            batch
        ) as source_batch, source_batch.rereadable() as extracted:
            rows = extracted.rows
            is_table = isinstance(self.target, PartitionedTable)

            def write(load: WindowLoad) -> None:
                window = load.window
                # The range predicate is logically redundant, but enables file skipping in the scan.
                in_range = window.holds(self.extraction.instant(rows))
                df = rows.filter(
                    (F.col(WINDOW_COL) == window.first_day) & in_range
                ).drop(WINDOW_COL)
                self.journal.require_claim(window)
                if not is_table:
                    self.target.write_window(df, window)
                elif load.src_rows:
                    ends_at_midnight = window.end == start_of_day(window.end)
                    partitions = (
                        self.target.partition_ranges(window)
                        if ends_at_midnight
                        else None
                    )
                    self.target.write(df, [window], self.write_mode, partitions)

            counts = self.extraction.tally(extracted).counted()
            yield self.extraction.judge(extracted, counts), write


class _ClaimedWindowError(Exception):
    """Wraps the ``error`` of a claimed window so that batch bisection does not retry it."""

    def __init__(self, error: Exception) -> None:
        super().__init__(error)
        self.error = error
