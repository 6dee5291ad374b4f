"""Add columns to a loaded table and backfill them from the source."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windlass.frames import local_frame, quoted_col
from windlass.functions.window_text import COUNT_MISMATCH, window_fingerprint
from windlass.jobs.errors import BackfillError, WindowsStillRunning
from windlass.operators.normalize import require_columns
from windlass.operators.skew import lookup_join
from windlass.operators.tally import ROWS, Counts, WindowRowCounter
from windlass.operators.windows import DEFAULT_CHUNK_DAYS, build_grid
from windlass.schemas import TIMESTAMP_NTZ, LONG, TRADE_KEY, schema_of
from windlass.sinks.journal import Journal
from windlass.sinks.ledger import Ledger
from windlass.sinks.tables import ParquetTable, PartitionedTable
from windlass.sources.base import WINDOW_COL, Batch
from windlass.sources.files import scan_ranges
from windlass.storage import staged
from windlass.timerange import TimeRange

_UNMATCHED, _DISPUTED = "_unmatched", "_disputed"
_REPORT_SCHEMA = schema_of(
    range_start=TIMESTAMP_NTZ,
    range_end=TIMESTAMP_NTZ,
    row_count=LONG,
    unmatched_rows=LONG,
    disputed_rows=LONG,
)


@dataclass(frozen=True, kw_only=True)
class ColumnFill:
    """Adds ``columns`` from ``source`` to ``target`` and backfills them within ``span``.

    Target rows are joined to the source on ``keys`` and the time column. The new columns stay null
    if there is no match or the matches have conflicting values. No rows are added or removed and no
    other columns change, so a column that existed before this job is rejected.

    Windows are joined and staged in batches. Each window's files are then swapped in, unless
    another writer has modified them, so neither concurrent writes nor interruptions lose rows.
    """

    job_id: str
    dataset: str
    span: TimeRange
    source: DataFrame
    target: PartitionedTable
    ledger: Ledger
    columns: Sequence[str]
    keys: Sequence[str] = TRADE_KEY
    chunk_days: int = DEFAULT_CHUNK_DAYS
    reclaim_running: bool = False
    windows_per_batch: int = 32

    def __post_init__(self) -> None:
        require_columns(self.source.columns, [*self._match_on, *self.columns])
        require_columns(self.target.schema.names, self._match_on)
        if not self.columns or set(self.columns) & set(self._match_on):
            raise ValueError(
                "Name some columns to add, other than the keys and the time"
            )
        preexisting_cols = [
            field.name
            for field in self.target.schema
            if field.name.lower() in map(str.lower, self.columns)
            and field.metadata.get("comment") != self._comment
        ]
        if preexisting_cols:
            raise ValueError(
                f"The table already has {preexisting_cols}, which this job did not add"
            )
        if self.windows_per_batch < 1:
            raise ValueError("windows_per_batch must be positive")

    def run(self) -> DataFrame:
        """Backfill the windows that are not DONE and return row counts for those processed."""
        spark, report_rows = self.target.spark, []
        self.target.recover()
        self.ledger.declare_label(self.job_id, self.dataset)
        for name in self.columns:
            if name not in self.target.schema.names:
                self.target.add_column(
                    name, self.source.schema[name].dataType, self._comment
                )
        job_filter = (F.col("job_id") == self.job_id) & (
            F.col("dataset") == self.dataset
        )
        with self.ledger.journal(self._claims(), job_filter) as journal:
            claimable_windows = journal.claimable(self.reclaim_running)
            for start in range(0, len(claimable_windows), self.windows_per_batch):
                windows = tuple(
                    claimable_windows[start : start + self.windows_per_batch]
                )
                report_rows += self._fill(Batch(windows, self.chunk_days), journal)
        if len(report_rows) < len(journal.entries):
            raise WindowsStillRunning(
                f"{len(journal.entries) - len(report_rows)} windows were skipped"
            )
        return local_frame(spark, report_rows, _REPORT_SCHEMA)

    @property
    def _comment(self) -> str:
        """Column comment that lets later runs identify the columns added by this job."""
        return f"added by job {self.job_id}"

    @property
    def _match_on(self) -> list[str]:
        return [*self.keys, self.target.time_col]

    def _claims(self) -> DataFrame:
        return build_grid(self.target.spark, self.span, self.chunk_days).select(
            F.lit(self.job_id).alias("job_id"),
            F.lit(self.dataset).alias("dataset"),
            "range_start",
            "range_end",
            window_fingerprint(F.lit(f"added={','.join(self.columns)}")).alias(
                "fingerprint"
            ),
        )

    def _fill(self, batch: Batch, journal: Journal) -> list[tuple]:
        """Rewrite a batch of windows and return their total, unmatched and conflicting row counts."""
        table = self.target.as_folder() or self.target
        report_rows = []
        counts = None
        with ExitStack() as stack:
            for window in filter(journal.claim, batch.windows):
                try:
                    if counts is None:
                        counts, write_window = stack.enter_context(
                            self._prepared(table, batch, journal)
                        )
                    window_counts = counts[window.first_day]
                    _validate_row_count(table, window, window_counts[ROWS])
                    write_window(window)
                    _validate_row_count(table, window, window_counts[ROWS])
                except Exception as error:
                    journal.mark_failed(window, error)
                    raise
                journal.mark_done(window, window_counts[ROWS], window_counts[ROWS])
                unfilled_counts = window_counts[_UNMATCHED], window_counts[_DISPUTED]
                report_rows.append(
                    (window.start, window.end, window_counts[ROWS], *unfilled_counts)
                )
        return report_rows

    @contextmanager
    def _prepared(
        self, table: PartitionedTable, batch: Batch, journal: Journal
    ) -> Iterator[tuple[Counts, Callable[[TimeRange], None]]]:
        """Stage the backfilled rows and yield their counts and a function that writes one window."""
        with staged(self._offers(batch), "offers") as lookup_df:
            if isinstance(table, ParquetTable):
                table.cut_files_at(batch.windows)
                existing_files = {
                    window: table.window_files(window) for window in batch.windows
                }
                counter = _count_by_window(self._filled(table, batch, lookup_df), batch)

                def publish_window(window: TimeRange) -> None:
                    check_claim = partial(journal.require_claim, window)
                    table.publish(
                        staged_files,
                        window,
                        approve=check_claim,
                        replacing=existing_files[window],
                    )

                with table.staging(counter.observing(), WINDOW_COL) as staged_files:
                    yield counter.observed(staged_files.window_rows()), publish_window
                return

            def rewrite_window(window: TimeRange) -> None:
                journal.require_claim(window)
                window_df = filled_df.filter(F.col(WINDOW_COL) == window.first_day)
                table.rewrite_range(
                    window_df.drop(WINDOW_COL, _UNMATCHED, _DISPUTED), window
                )

            with staged(
                self._filled(table, batch, lookup_df), "filled", [WINDOW_COL]
            ) as filled_df:
                yield _count_by_window(filled_df, batch).counted(), rewrite_window

    def _offers(self, batch: Batch) -> DataFrame:
        """Return the new ``_values`` for each source key and time, with a flag for conflicts."""
        values = F.struct(*map(quoted_col, self.columns))
        is_consistent = F.min(values) == F.max(values)
        return (
            scan_ranges(self.source, self.target.time_col, *batch.windows)
            .groupBy(*map(quoted_col, self._match_on))
            .agg(
                F.when(is_consistent, F.min(values)).alias("_values"),
                (~is_consistent).alias(_DISPUTED),
            )
        )

    def _filled(
        self, table: PartitionedTable, batch: Batch, lookup_df: DataFrame
    ) -> DataFrame:
        joined_df = lookup_join(
            table.scan(*batch.windows), lookup_df, self._match_on, "left"
        )
        new_cols = {name: F.col("_values")[name] for name in self.columns}
        window = batch.window_of(table.instant(joined_df))
        is_unmatched = F.col(_DISPUTED).isNull()
        return joined_df.withColumns(
            {**new_cols, WINDOW_COL: window, _UNMATCHED: is_unmatched}
        ).drop("_values")


def _count_by_window(flagged_df: DataFrame, batch: Batch) -> WindowRowCounter:
    return WindowRowCounter(
        flagged_df, WINDOW_COL, [_UNMATCHED, _DISPUTED], len(batch.windows)
    )


def _validate_row_count(
    table: PartitionedTable, window: TimeRange, expected: int
) -> None:
    if (actual := table.count_window(window)) != expected:
        raise BackfillError(COUNT_MISMATCH % (window.key, expected, actual))
