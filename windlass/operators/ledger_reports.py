"""Ledger reports on progress, throughput, errors and coverage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlass.functions.error_text import error_signature
from windlass.functions.times import (
    MINUTE,
    SECOND,
    ntz_to_timestamp,
    ntz_to_micros,
    floor_div,
)
from windlass.functions.window_text import COUNT_MISMATCH, window_fingerprint
from windlass.operators.intervals import count_in_windows, find_uncovered_ranges
from windlass.operators.pieces import day_pieces, has_positive_length, join_pieces
from windlass.operators.skew import lookup_join, with_running_aggregates
from windlass.operators.specs import spec_settings
from windlass.operators.transitions import (
    CLAIM_CALL,
    DONE,
    FAILED,
    KEY,
    PENDING,
    RUNNING,
    attempt_history,
    is_done,
    is_waiting,
    evaluate_calls,
    status_after,
)
from windlass.operators.versions import get_latest_rows
from windlass.schemas import BOUNDS, JOB_KEY, EVENT_TIME_COL
from windlass.storage import materialize
from windlass.timerange import TimeRange

# Target jobs per salt bucket among jobs with identical bounds; limits join fan-out per task.
_JOBS_PER_BLOCK = 64

# Durations are ranked in buckets of this many microseconds to limit the rows per task.
_DURATION_BLOCK = 2**16

_CLAIM_COUNTS = ("granted_claims", "refused_claims")


def _status_counts(*statuses: str) -> list[Column]:
    status = F.col("status")
    return [
        *[
            F.count_if(status == name).alias(f"{name.lower()}_windows")
            for name in statuses
        ],
        F.count_if(~status.isin(*statuses)).alias("other_windows"),
    ]


def job_progress(entries: DataFrame) -> DataFrame:
    """Return each job's window counts by status, rows loaded and resume point."""
    return entries.groupBy(*JOB_KEY).agg(
        F.count("*").alias("window_count"),
        *_status_counts(DONE, RUNNING, FAILED, PENDING),
        F.coalesce(F.sum(F.when(is_done(), F.col("dst_row_count"))), F.lit(0)).alias(
            "rows_loaded"
        ),
        F.min(F.when(is_waiting(), F.col("range_start"))).alias("resume_from"),
        F.max(F.greatest("started_at", "finished_at")).alias("last_activity"),
    )


def windows_after_calls(entries: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each window's status before and after ``calls``, and its claim counts by outcome."""
    call_type = F.col("call_type")
    accepted = F.col("accepted")
    call_stats = (
        evaluate_calls(entries, calls)
        .filter(accepted | (call_type == CLAIM_CALL))
        .groupBy(*KEY)
        .agg(
            F.max_by(call_type, F.when(accepted, F.col("call_id"))).alias("_last"),
            F.count_if(accepted & (call_type == CLAIM_CALL)).alias("granted_claims"),
            F.count_if(~accepted).alias("refused_claims"),
        )
    )
    windows = entries.select(*KEY, F.col("status").alias("first_status")).join(
        call_stats, KEY, "full"
    )
    return windows.select(
        *KEY,
        "first_status",
        F.coalesce(status_after(F.col("_last")), "first_status").alias("status"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in _CLAIM_COUNTS],
    )


def summarize_job_progress(windows: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`windows_after_calls` by job."""
    return windows.groupBy(*JOB_KEY).agg(
        *_status_counts(DONE, RUNNING, FAILED),
        *[F.sum(name).alias(name) for name in _CLAIM_COUNTS],
    )


def failure_summary(entries: DataFrame) -> DataFrame:
    """Group errors by signature, counting windows still failed and those recovered by a retry."""
    return (
        entries.filter(F.col("last_error").isNotNull())
        .groupBy(error_signature(F.col("last_error")).alias("signature"))
        .agg(
            F.count("*").alias("window_count"),
            F.count_distinct("dataset").alias("dataset_count"),
            F.count_if(F.col("status") == FAILED).alias("still_failed"),
            F.count_if(is_done()).alias("recovered"),
            F.max("finished_at").alias("last_finished_at"),
        )
    )


def timed_loads(entries: DataFrame) -> DataFrame:
    """Add ``duration_us`` and keep finished windows with a source count and a positive duration."""
    duration = F.unix_micros("finished_at") - F.unix_micros("started_at")
    return entries.withColumn("duration_us", duration).filter(
        is_done() & F.col("src_row_count").isNotNull() & (F.col("duration_us") > 0)
    )


def load_throughput(entries: DataFrame) -> DataFrame:
    """Return rows per second and the exact median and p95 load duration for each dataset."""
    loads = timed_loads(entries)
    duration = F.col("duration_us")
    totals = loads.groupBy("dataset").agg(
        F.count("*").alias("window_count"),
        F.sum("src_row_count").alias("rows_loaded"),
        (F.sum(duration.cast("decimal(20,0)")).cast("double") / SECOND).alias(
            "busy_seconds"
        ),
    )
    ranked = with_running_aggregates(
        loads.groupBy("dataset", duration).count(),
        ["dataset"],
        [duration],
        floor_div(duration, _DURATION_BLOCK),
        {"_shorter": ("sum", F.col("count"))},
    )

    def percentile(percent: int) -> Column:
        """Return the longest duration with fewer than ``percent``% of the windows below it."""
        within_percentile = F.col("_shorter") * 100 < F.col("window_count") * percent
        return F.max(F.when(within_percentile, duration)) / SECOND

    return (
        lookup_join(ranked, totals, ["dataset"])
        .groupBy(*totals.columns)
        .agg(
            (F.col("rows_loaded") / F.col("busy_seconds")).alias("rows_per_second"),
            percentile(50).alias("median_seconds"),
            percentile(95).alias("p95_seconds"),
        )
    )


def peak_source_load(
    entries: DataFrame,
    calls: DataFrame,
    specs: DataFrame,
    timeout: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Return the peak number of concurrent window loads for each source database.

    Compare this with the database's session limit to see how many workers it can support. A job's
    database is taken from its latest spec. A load that ends exactly when another starts is not
    concurrent with it. Loads include each entry's last attempt and the attempts in the later
    ``calls``; a claim without an outcome is assumed to have run for ``timeout``.
    """
    databases = get_latest_rows(
        specs.select(*JOB_KEY, "spec_id", "jdbc_url"), JOB_KEY, ["spec_id"]
    )
    start = F.unix_micros("started_at")
    timeout_us = timeout // timedelta(microseconds=1)
    duration = F.when(
        F.col("status").isin(DONE, FAILED), F.unix_micros("finished_at") - start
    )
    duration = duration.when(F.col("status") == RUNNING, timeout_us)
    claim_times = calls.select("call_id", F.col("called_at").alias("started_at"))
    attempts = attempt_history(entries, calls).join(claim_times, "call_id")
    loads = (
        entries.select(*JOB_KEY, start.alias("_start"), duration.alias("_length"))
        .union(
            attempts.select(
                *JOB_KEY, start, F.coalesce("duration_us", F.lit(timeout_us))
            )
        )
        .filter(F.col("_start").isNotNull() & (F.col("_length") > 0))
    )
    ts, delta = F.col("_at"), F.col("_step")
    boundary_events = F.array(
        F.struct(F.col("_start").alias("_at"), F.lit(1).alias("_step")),
        F.struct(
            (F.col("_start") + F.col("_length")).alias("_at"), F.lit(-1).alias("_step")
        ),
    )
    deltas = (
        lookup_join(loads, databases.dropna(subset="jdbc_url"), JOB_KEY)
        .select("jdbc_url", F.inline(boundary_events))
        .groupBy("jdbc_url", ts)
        .agg(F.sum(delta).alias("_step"), F.count_if(delta > 0).alias("_starts"))
    )
    aggs = {"_before": ("sum", delta)}
    timeline = with_running_aggregates(
        deltas, ["jdbc_url"], [ts], floor_div(ts, MINUTE), aggs
    )
    peak = F.max(
        F.struct((F.col("_before") + delta).alias("loads"), (-ts).alias("earliness"))
    )
    return timeline.groupBy("jdbc_url").agg(
        F.sum("_starts").alias("load_count"),
        peak["loads"].alias("peak_loads"),
        F.timestamp_micros(-peak["earliness"]).alias("first_peak_at"),
    )


def fingerprint_drift(entries: DataFrame, specs: DataFrame) -> DataFrame:
    """Check whether each finished window was extracted with its job's current settings."""
    settings = specs.select(*JOB_KEY, "spec_id", spec_settings().alias("_settings"))
    expected = F.col("expected")
    recorded = F.col("fingerprint")
    drift_status = (
        F.when(expected.isNull(), "no_settings")
        .when(recorded.isNull(), "unrecorded")
        .when(recorded == expected, "same")
        .otherwise("drifted")
    )
    finished = entries.filter(is_done()).select(*KEY, "fingerprint")
    return (
        lookup_join(
            finished, get_latest_rows(settings, JOB_KEY, ["spec_id"]), JOB_KEY, "left"
        )
        .withColumn("expected", window_fingerprint(F.col("_settings")))
        .select(*KEY, "spec_id", "expected", drift_status.alias("verdict"))
    )


def find_coverage_gaps(
    entries: DataFrame, source: DataFrame, span: TimeRange
) -> DataFrame:
    """Return the ranges in ``span`` that no finished window covers, with source row counts."""
    datasets = entries.select("dataset").union(source.select("dataset")).distinct()
    gaps = materialize(
        find_uncovered_ranges(entries.filter(is_done()), datasets, span), "gaps"
    )
    gap_counts = count_in_windows(
        gaps, source.filter(span.holds(EVENT_TIME_COL)), "source_rows"
    )
    return gap_counts.withColumnsRenamed(
        {"range_start": "gap_start", "range_end": "gap_end"}
    )


def find_overlapping_windows(entries: DataFrame) -> DataFrame:
    """Return the pairs of overlapping finished windows within each dataset.

    When two windows overlap, the later one starts inside the earlier one. Each distinct range is
    therefore looked up by its start time only, and jobs are joined only to the matches. Jobs with
    identical bounds are salted to spread pair generation across tasks.
    """
    finished = entries.filter(is_done() & has_positive_length()).select(*KEY)
    num_salts = F.ceil(F.count("*") / _JOBS_PER_BLOCK).alias("_blocks")
    salt_counts = materialize(
        finished.groupBy("dataset", *BOUNDS).agg(num_salts), "spans"
    )
    spans = salt_counts.drop("_blocks")
    salted = lookup_join(finished, salt_counts, ["dataset", *BOUNDS]).select(
        *KEY, F.pmod(F.xxhash64("job_id"), "_blocks").alias("_block")
    )

    def with_suffix(df: DataFrame, suffix: str) -> DataFrame:
        renames = {"job_id": "job", "range_start": "start", "range_end": "end"}
        return df.withColumnsRenamed(
            {old: f"{new}_{suffix}" for old, new in renames.items()}
        )

    earlier = with_suffix(day_pieces(spans), "a")
    later = with_suffix(
        salt_counts.withColumn("_begins", ntz_to_timestamp("range_start")), "b"
    )
    span_a = F.struct(F.col("start_a").alias("start"), F.col("end_a").alias("end"))
    span_b = F.struct(F.col("start_b").alias("start"), F.col("end_b").alias("end"))
    overlap_us = ntz_to_micros(F.least("end_a", "end_b")) - ntz_to_micros("start_b")
    return (
        join_pieces(later, earlier, time="_begins", where=span_a <= span_b)
        .withColumn(
            "_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
        )
        .join(with_suffix(finished, "a"), ["dataset", "start_a", "end_a"])
        .join(with_suffix(salted, "b"), ["dataset", "start_b", "end_b", "_block"])
        .filter((span_a < span_b) | (F.col("job_a") < F.col("job_b")))
        .select(
            "dataset",
            *[
                f"{name}_{suffix}"
                for suffix in "ab"
                for name in ("job", "start", "end")
            ],
            overlap_us.alias("overlap_us"),
        )
    )


def with_compared_counts(entries: DataFrame) -> DataFrame:
    """Add the ``src_rows`` and ``dst_rows`` that determined each window's outcome, if available.

    Counts are not stored on a mismatch, so for FAILED windows they are parsed from the error text.
    """
    pattern = "^" + COUNT_MISMATCH % (r"\S+", r"(\d+)", r"(\d+)")
    counts = {}
    for group, side in enumerate(("src", "dst"), 1):
        parsed_count = F.regexp_extract("last_error", pattern, group).try_cast("long")
        counts[f"{side}_rows"] = F.when(is_done(), F.col(f"{side}_row_count")).when(
            F.col("status") == FAILED, parsed_count
        )
    return entries.withColumns(counts)
