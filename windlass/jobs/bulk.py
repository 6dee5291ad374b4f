"""Bulk loading for many jobs at once, driven by a DataFrame of windows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windlass.frames import (
    force_shuffle_join,
    quoted_col,
    estimate_size_bytes,
    union_all,
    zero_if_null,
)
from windlass.functions.conversion import to_timestamp
from windlass.functions.times import (
    DAY,
    ntz_to_timestamp,
    micros_to_ntz,
    ntz_literal,
    ntz_to_micros,
    timestamp_literal,
    utc_day,
)
from windlass.functions.window_text import (
    WINDOW_NOT_EMPTY,
    COUNT_MISMATCH,
    ROWS_OUTSIDE_WINDOW,
    UNCONVERTIBLE_VALUES,
    UNPARSEABLE_TIMES,
    format_window_error,
)
from windlass.jobs.errors import BackfillError, ClaimLost, error_text
from windlass.operators import specs as job_specs
from windlass.operators.intervals import WindowCounter, covered_days
from windlass.operators.normalize import (
    STANDARD_COLUMNS,
    TradeColumns,
    normalize_schema,
    require_columns,
    lossy_cast_flags,
)
from windlass.operators.pieces import (
    DATASET_KEY,
    PieceIndex,
    day_pieces,
    disjoint_pieces,
    join_pieces,
    piece_date,
)
from windlass.operators.placement import Placement
from windlass.operators.specs import (
    APPEND,
    OVERWRITE_PARTITIONS,
    WRITE_MODES,
    require_write_mode,
)
from windlass.operators.transitions import KEY, is_done, is_waiting
from windlass.schemas import BOUNDS
from windlass.sinks.journal import Clock
from windlass.sinks.ledger import CommitResult, Ledger
from windlass.sinks.tables import ApprovalCallback, ParquetTable, PartitionedTable
from windlass.sources.files import count_unparseable_timestamps, scan_ranges
from windlass.storage import materialize
from windlass.timerange import TimeRange, any_of, start_of_day, to_naive_utc, utc_now

# Adds the write mode and scope (``share``) columns to a DataFrame of window keys.
SettingsTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True, kw_only=True)
class BulkLoad:
    """Loads any number of windows across jobs and datasets, using a few Spark actions per step.

    Each window selects the source rows of its ``dataset``. Windows may overlap, but each row is
    written once. Unlike in a :class:`~windlass.jobs.backfill.Backfill`, a window that fails
    validation does not block the others. An exception fails all windows in the current step and
    aborts the run; earlier steps stay DONE.

    Attributes:
        source: The input rows. Claimed days are scanned twice, to validate and then to write, so
            this should be backed by files or a table, not a live database.
        share: The scope columns that distinguish one window's destination rows from another's. A
            column that exists only on the windows, such as ``spec_id``, is added to the rows, and
            each of its values gets a separate copy of them.
        extract_by: The source column that assigns rows to windows; defaults to the event time. A
            row whose event time is outside its window fails that window before it is written.
        lease: Reclaim a RUNNING window once its claim is this old. It should exceed the duration
            of a step. If the previous owner is still alive, it can neither write nor record that
            window. It finishes its other windows and then raises ``ClaimLost``.
        clock: Supplies the timestamps of claims, which determine their age.
        rows_per_step: A larger load is claimed, written and recorded in several steps, oldest days
            first. Steps are split only at midnights that no window spans, so they do not affect
            the table or ledger, except for how much progress is kept if an exception aborts the run.
    """

    source: DataFrame
    target: PartitionedTable
    ledger: Ledger
    share: tuple[str, ...] = DATASET_KEY
    columns: TradeColumns = STANDARD_COLUMNS
    extract_by: str | None = None
    lenient: bool = False
    validate_counts: bool = True
    reclaim_running: bool = False
    lease: timedelta | None = None
    clock: Clock = utc_now
    rows_per_step: int = 5_000_000_000
    worker: str | None = None

    def __post_init__(self) -> None:
        require_columns(
            self.source.columns, ["dataset", self.columns.time, self._extraction_time]
        )
        if "dataset" not in self.share:
            raise ValueError("The share of a window must include its dataset")
        if self.lease is not None and self.lease <= timedelta(0):
            raise ValueError("A lease must be positive")
        if self.columns.time != self.target.time_col:
            raise ValueError(
                f"The source's time is {self.columns.time}, the target's {self.target.time_col}"
            )

    def run(
        self, windows: DataFrame, write_mode: str = OVERWRITE_PARTITIONS
    ) -> DataFrame:
        """Claim, load, validate and record ``windows``, given by ledger key and ``fingerprint``.

        A ``write_mode`` column overrides the argument where it is not null. Returns one row per
        claimed window, with ``src_rows``, ``stray_rows`` (out-of-window rows), ``dst_rows`` (the
        current destination count), ``error_text``, and the status and counts from the ledger.
        """
        setting_cols = [
            name
            for name in (*self.share, "write_mode")
            if name in windows.columns and name not in KEY
        ]
        if setting_cols:
            windows = materialize(
                windows.select(*KEY, "fingerprint", *setting_cols), "windows"
            )
        mode, modes = _resolve_write_modes(windows, write_mode)
        self.ledger.require_row_filters(windows)
        time_col = self._extraction_time
        if not self.lenient and (
            count := count_unparseable_timestamps(self.source, time_col)
        ):
            raise BackfillError(UNPARSEABLE_TIMES % (time_col, count))
        self._prepare_target(windows)
        self.target.recover()

        def run_step(step_windows: DataFrame) -> DataFrame:
            def add_settings(keys: DataFrame) -> DataFrame:
                if setting_cols:
                    # Most actions in a step reuse these rows; only the ledger needs fingerprints.
                    claimed = step_windows.drop("fingerprint").join(
                        force_shuffle_join(keys), KEY, "left_semi"
                    )
                    keys = materialize(claimed.dropDuplicates(KEY), "claimed")
                return keys.withColumn("write_mode", mode)

            claim = self._claim(step_windows)
            try:
                outcomes = self._load_held(claim, add_settings, modes)
            except Exception as error:
                null_count = F.lit(None).cast("long")
                message = F.lit(error_text(error))
                failure_cols = {
                    "src_rows": null_count,
                    "dst_rows": null_count,
                    "error_text": message,
                }
                self.ledger.settle(
                    claim, claim.entries.select(*KEY).withColumns(failure_cols)
                )
                raise
            settled = self.ledger.settle(claim, outcomes)
            if set(settled.seen) != {*claim.seen, claim.commit}:
                lost_claim_counts.append(
                    claim.entries.count() - settled.entries.count()
                )
            id_cols = [*KEY, "fingerprint"] if setting_cols else KEY
            state_cols = ["status", "src_row_count", "dst_row_count"]
            joined = outcomes.join(
                force_shuffle_join(settled.entries.select(*id_cols, *state_cols)), KEY
            )
            return joined.select(
                *id_cols, *map(quoted_col, outcomes.drop(*KEY).columns), *state_cols
            )

        results, lost_claim_counts = [], []
        for boundary in self._cuts(windows):
            before_boundary = F.col("range_start") < ntz_literal(boundary)
            results.append(run_step(windows.filter(before_boundary)))
            windows = windows.filter(~before_boundary)
        results.append(run_step(windows))
        if lost := sum(lost_claim_counts):
            raise ClaimLost(
                f"{lost} windows were taken over or released; all others are finished"
            )
        return union_all(results)

    def retry_waiting(self) -> DataFrame:
        """Retry every PENDING and FAILED window in the ledger, preserving its fingerprint."""
        return self.run(
            self.ledger.read().filter(is_waiting()).select(*KEY, "fingerprint")
        )

    @property
    def _extraction_time(self) -> str:
        return self.extract_by or self.columns.time

    def _cuts(self, windows: DataFrame) -> list[datetime]:
        """Return the midnight boundaries that split the load into steps."""
        # A row takes at least one byte, so the size in bytes is an upper bound on the row count.
        if estimate_size_bytes(self.source) <= self.rows_per_step:
            return []
        time_col = self._extraction_time
        rows = scan_ranges(self.source, time_col, *covered_days(windows))
        day_expr = utc_day(
            to_timestamp(quoted_col(time_col), rows.schema[time_col].dataType)
        )
        pieces = day_pieces(windows.select(*BOUNDS))
        later_pieces = pieces.filter(piece_date() > F.col("range_start").cast("date"))
        spanned_days = {
            day for (day,) in later_pieces.select(piece_date()).distinct().collect()
        }
        boundaries, step_rows = [], 0
        for day, count in sorted(rows.groupBy(day_expr).count().collect()):
            if (
                step_rows
                and step_rows + count > self.rows_per_step
                and day not in spanned_days
            ):
                boundaries.append(start_of_day(day))
                step_rows = 0
            step_rows += count
        return boundaries

    def _prepare_target(self, windows: DataFrame) -> None:
        extra_fields = [
            windows.schema[name]
            for name in self.share
            if name not in self.source.columns
        ]
        normalized = normalize_schema(self.source, self.columns, lenient=True)
        self.target.prepare(StructType([*normalized.schema, *extra_fields]))

    def _claim(self, windows: DataFrame) -> CommitResult:
        now = to_naive_utc(self.clock())
        claims = windows.withColumns(
            {
                "call_id": F.lit(0),
                "called_at": timestamp_literal(now),
                "worker": F.lit(self.worker),
            }
        )
        expiry = None if self.lease is None else now - self.lease
        return self.ledger.claim(
            claims, reclaim_running=self.reclaim_running, expired_by=expiry
        )

    def _load_held(
        self, claim: CommitResult, add_settings: SettingsTransform, modes: set[str]
    ) -> DataFrame:
        """Load the claimed windows, retrying without any whose claim is lost before the write.

        Claims are rechecked after any error, as a new owner may have moved the files being read.
        """
        while True:
            held = self.ledger.held(claim)
            check_claims = partial(self.ledger.require_held, claim, held)
            try:
                validate = self._write(
                    add_settings(held.select(*KEY)), modes, check_claims
                )
            except Exception:
                with suppress(ClaimLost):
                    check_claims()
                    raise
            else:
                return validate()

    def _write(
        self, claimed: DataFrame, modes: set[str], approve: ApprovalCallback
    ) -> Callable[[], DataFrame]:
        """Check and write the claimed windows, and return a callback for post-write validation."""
        by_dataset = WindowCounter(claimed)
        by_scope = (
            by_dataset
            if self.share == DATASET_KEY
            else WindowCounter(claimed, self.share)
        )
        days = covered_days(claimed)
        self.target.take_over(*days)
        rows = self._extract(days)
        was_empty = self.target.is_empty()

        summary = self._summarize(rows, by_dataset)
        window_counts = self._with_source_rows(claimed, summary, by_dataset)
        if APPEND in modes and self.validate_counts and not was_empty:
            window_counts = self._with_stored_rows(
                window_counts, "_old_rows", by_scope, days
            )
        checked = materialize(_with_rejection_reasons(window_counts), "judged")

        accepted = checked.filter(F.col("error_text").isNull())
        midnight_starts = accepted.filter(
            ntz_to_micros("range_start") % DAY != 0
        ).isEmpty()
        disjoint = disjoint_pieces(
            accepted, self.share, midnight_starts=midnight_starts
        )
        pieces = PieceIndex(materialize(disjoint, "accepted"))
        if was_empty or OVERWRITE_PARTITIONS not in modes:
            self._append(rows.drop("_unfit"), summary, accepted, pieces, approve)
        else:
            new_rows = pieces.join(rows.drop("_unfit"), self._extraction_time)
            overwrites = accepted.filter(F.col("write_mode") == OVERWRITE_PARTITIONS)
            retained_rows = self._kept_rows(
                pieces.join(summary, self._extraction_time), overwrites
            )
            self.target.rewrite(union_all([new_rows, retained_rows]), approve=approve)
        return partial(self._validated, checked, by_scope, days)

    def _append(
        self,
        rows: DataFrame,
        summary: DataFrame,
        windows: DataFrame,
        pieces: PieceIndex,
        approve: ApprovalCallback,
    ) -> None:
        """Append the rows that fall within the windows' pieces.

        The join and the write can share one shuffle when the target is a Parquet folder
        partitioned by the time column used in the join.
        """
        target = self.target
        time_col = self._extraction_time
        if (
            pieces.is_broadcast
            or time_col != target.time_col
            or not isinstance(target, ParquetTable)
        ):
            target.append(pieces.join(rows, time_col), approve)
            return
        window_micros = ntz_to_micros("range_end") - ntz_to_micros("range_start")
        estimated_rows = F.col("src_rows") * (
            (F.col("_until") - F.col("_from")) / window_micros
        )
        piece_metrics = [F.lit(1).alias("pieces"), estimated_rows.alias("written")]
        daily_loads = [
            summary.select(utc_day(quoted_col(time_col)).alias("day"), "_rows"),
            day_pieces(windows).select(piece_date().alias("day"), *piece_metrics),
        ]
        placement = Placement(
            target.partition_col, target.partition_of_day, daily_loads
        )
        target.append(pieces.join_placed(rows, time_col, placement), approve)

    def _validated(
        self, windows: DataFrame, counter: WindowCounter, days: Sequence[TimeRange]
    ) -> DataFrame:
        counts_differ = F.lit(self.validate_counts) & (
            F.col("src_rows") != F.col("dst_rows")
        )
        mismatch = F.when(
            counts_differ, format_window_error(COUNT_MISMATCH, "src_rows", "dst_rows")
        )
        outcomes = self._with_stored_rows(windows, "dst_rows", counter, days)
        error = F.coalesce("error_text", mismatch)
        return materialize(outcomes.withColumn("error_text", error), "outcomes")

    def _extract(self, ranges: Sequence[TimeRange]) -> DataFrame:
        """Read and normalize the source rows in ``ranges``, flagging lossy casts in ``_unfit``."""
        raw = scan_ranges(self.source, self._extraction_time, *ranges)
        is_lossy = any_of(
            () if self.lenient else lossy_cast_flags(raw, self.columns).values()
        )
        return normalize_schema(
            raw.withColumn("_unfit", is_lossy), self.columns, lenient=True
        )

    def _with_stored_rows(
        self,
        windows: DataFrame,
        count_col: str,
        counter: WindowCounter,
        days: Sequence[TimeRange],
    ) -> DataFrame:
        """Add each window's current destination row count as ``count_col``."""
        target_rows = self._with_instants(self.target.scan(*days))
        return counter.with_counts(windows, target_rows, count_col, self.columns.time)

    def _summarize(self, rows: DataFrame, counter: WindowCounter) -> DataFrame:
        """Aggregate all pre-write statistics into roughly one row per dataset and day."""
        aggregations = [
            F.count("*").alias("_rows"),
            F.count_if("_unfit").alias("_unfit"),
        ]
        time_cols = sorted({self.columns.time, self._extraction_time})
        return materialize(
            counter.summarize(rows, aggregations, time_cols), "source-summary"
        )

    def _with_source_rows(
        self, claimed: DataFrame, summary: DataFrame, counter: WindowCounter
    ) -> DataFrame:
        """Add each window's total, lossy-cast and out-of-window source row counts."""
        summary = summary.withColumnsRenamed(
            {"_rows": "src_rows", "_unfit": "_unfit_rows"}
        )
        sums = {name: F.sum(name) for name in ("src_rows", "_unfit_rows")}
        if self._extraction_time == self.columns.time:
            window_counts = counter.with_totals(
                claimed, summary, list(sums), self.columns.time
            )
            return window_counts.withColumn("stray_rows", F.lit(0).cast("long"))

        join_keys = ["dataset", *BOUNDS]
        event_time = quoted_col(self.columns.time)
        in_window = (event_time >= F.col("_opens")) & (event_time < F.col("_closes"))
        sums["stray_rows"] = F.sum(
            F.when(~in_window.eqNullSafe(True), F.col("src_rows"))
        )
        bounds = {
            "_opens": ntz_to_timestamp("range_start"),
            "_closes": ntz_to_timestamp("range_end"),
        }
        pieces = day_pieces(claimed.select(*join_keys).distinct().withColumns(bounds))
        totals = (
            join_pieces(summary, pieces, time=self._extraction_time)
            .groupBy(*join_keys)
            .agg(*[total.alias(name) for name, total in sums.items()])
        )
        return zero_if_null(
            claimed.join(force_shuffle_join(totals), join_keys, "left"), *sums
        )

    def _kept_rows(self, summary: DataFrame, windows: DataFrame) -> DataFrame:
        """Return the existing rows to retain in the partitions being rewritten.

        ``summary`` identifies the days that receive new rows. An existing row is replaced only if
        its scope (``share``) receives a new row on a day that its window covers in the same
        partition. All other rows in a rewritten partition are retained.
        """
        day = utc_day(self.target.instant(summary)).alias("_date")
        key_cols = [*self.share, *BOUNDS]
        affected_days = materialize(
            summary.select(*self.share, day).distinct(), "receiving"
        )
        pieces = day_pieces(windows.select(*key_cols)).withColumn("_date", piece_date())
        pieces = pieces.withColumn(
            "_partition", self.target.partition_of_day(F.col("_date"))
        )
        written = pieces.join(
            force_shuffle_join(affected_days), [*self.share, "_date"], "left_semi"
        )
        if self.target.grain != "day":
            written = pieces.join(
                force_shuffle_join(written), [*key_cols, "_partition"], "left_semi"
            )
        bounds = dict(
            zip(BOUNDS, [micros_to_ntz(F.col(name)) for name in ("_from", "_until")])
        )
        replaced = disjoint_pieces(
            written.withColumns(bounds).select(*key_cols), self.share
        )
        affected_partitions = self.target.partitions_named(
            affected_days, F.col("_date")
        )
        return join_pieces(
            self._with_instants(self.target.read_partitions(affected_partitions)),
            materialize(replaced, "replaced"),
            keys=self.share,
            time=self.columns.time,
            how="left_anti",
        )

    def _with_instants(self, target_rows: DataFrame) -> DataFrame:
        return target_rows.withColumn(
            self.columns.time, self.target.instant(target_rows)
        )


def _resolve_write_modes(windows: DataFrame, default: str) -> tuple[Column, set[str]]:
    """Return the write mode expression and the set of modes in use. Raise on an unknown mode."""
    mode, modes = F.lit(default), {default}
    if "write_mode" in windows.columns:
        mode = F.coalesce("write_mode", mode)
        # One more distinct value than there are valid modes is enough to detect an unknown one.
        modes = {
            name
            for (name,) in windows.select(mode).distinct().take(len(WRITE_MODES) + 1)
        }
    for name in modes:
        require_write_mode(name)
    return mode, modes


def _with_rejection_reasons(window_counts: DataFrame) -> DataFrame:
    """Add ``error_text`` with each window's rejection reason, or null if it can be written."""
    reason = F.when(
        F.col("_unfit_rows") > 0,
        format_window_error(UNCONVERTIBLE_VALUES, "_unfit_rows"),
    )
    reason = reason.when(
        F.col("stray_rows") > 0, format_window_error(ROWS_OUTSIDE_WINDOW, "stray_rows")
    )
    if "_old_rows" in window_counts.columns:
        appends_to_nonempty = (F.col("write_mode") == APPEND) & (F.col("_old_rows") > 0)
        reason = reason.when(
            appends_to_nonempty, format_window_error(WINDOW_NOT_EMPTY, "_old_rows")
        )
    return window_counts.withColumn("error_text", reason).drop(
        "_unfit_rows", "_old_rows"
    )


def run_job_specs(
    specs: DataFrame,
    source: DataFrame,
    target: PartitionedTable,
    ledger: Ledger,
    **options: object,
) -> DataFrame:
    """Run every valid job spec and return a per-spec summary from the ledger.

    Specs are independent even if they share a ``job_id``: each spec's rows are tagged with its
    ``spec_id``, and its ledger entries are stored under ``job_id#spec_id``. ``options`` are passed
    to :class:`BulkLoad`. An invalid spec is ``REJECTED`` before anything is written.
    """
    spec_job_id = F.concat_ws("#", "job_id", "spec_id")
    flagged_specs = job_specs.with_runnable_flag(specs).withColumn(
        "job_id", spec_job_id
    )
    windows = job_specs.window_manifest(flagged_specs.filter("runnable"))
    scope_cols = ("spec_id", "dataset")
    BulkLoad(
        source=source, target=target, ledger=ledger, share=scope_cols, **options
    ).run(windows)

    entries = ledger.read(columns=["status", "src_row_count", "dst_row_count"])
    totals = (
        windows.select("spec_id", *KEY)
        .join(force_shuffle_join(entries), KEY)
        .groupBy("spec_id")
        .agg(
            F.bool_and(is_done()).alias("_done"),
            F.count("*").alias("window_count"),
            F.count_if(F.col("src_row_count") == 0).alias("empty_windows"),
            F.sum("src_row_count").alias("src_row_count"),
            F.sum("dst_row_count").alias("dst_row_count"),
            F.max("src_row_count").alias("largest_window_rows"),
        )
    )
    outcome = (
        F.when(F.col("_done"), "DONE")
        .when(F.col("runnable"), "FAILED")
        .otherwise("REJECTED")
    )
    return (
        flagged_specs.select("spec_id", "runnable")
        .join(totals, "spec_id", "left")
        .select(
            "spec_id",
            outcome.alias("outcome"),
            *totals.drop("spec_id", "_done").columns,
        )
    )
