"""Scheduled incremental loads that keep a backfilled table up to date."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windlass.frames import local_frame, quoted_col
from windlass.functions.times import ntz_literal, timestamp_literal
from windlass.jobs.backfill import Backfill
from windlass.operators.specs import OVERWRITE_PARTITIONS
from windlass.operators.transitions import is_done
from windlass.schemas import (
    ARRIVAL_TIME_COL,
    BOUNDS,
    TIMESTAMP_NTZ,
    TEXT,
    WINDOW_KEY,
    schema_of,
)
from windlass.timerange import TimeRange

_WINDOW_KEY_SCHEMA = schema_of(
    job_id=TEXT, dataset=TEXT, range_start=TIMESTAMP_NTZ, range_end=TIMESTAMP_NTZ
)


def filter_arrived_before(
    df: DataFrame, as_of: datetime, arrival_col: str = ARRIVAL_TIME_COL
) -> DataFrame:
    """Return the rows that arrived before ``as_of``, plus those with a null arrival time."""
    arrival_time = quoted_col(arrival_col)
    return df.filter(arrival_time.isNull() | (arrival_time < timestamp_literal(as_of)))


def catch_up(job: Backfill, as_of: datetime) -> DataFrame:
    """Load the windows that have closed by ``as_of``, and reload those with late-arriving data.

    A completed window is reopened when its source row count differs from the count in the ledger.
    Only the job's planned windows are compared, so there is at most one per day of its range.
    """
    if job.write_mode != OVERWRITE_PARTITIONS:
        raise ValueError("Reloading a window needs write_mode overwrite_partitions")
    done_entries = (
        job.entries()
        .filter(is_done() & (F.col("range_end") <= ntz_literal(as_of)))
        .join(job.windows().select(*WINDOW_KEY), list(WINDOW_KEY), "left_semi")
    )
    recorded_counts = {
        TimeRange(start, end): count
        for start, end, count in done_entries.select(*BOUNDS, "src_row_count").collect()
    }
    stale_keys = [
        (job.job_id, job.dataset, window.start, window.end)
        for window, count in job.count_source(sorted(recorded_counts)).items()
        if count != recorded_counts[window]
    ]
    if stale_keys:
        job.ledger.reopen(
            local_frame(job.ledger.spark, stale_keys, _WINDOW_KEY_SCHEMA),
            job.own_entries(),
        )
    return job.run(closed_by=as_of)
