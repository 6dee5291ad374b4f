"""Jobs that reconcile a ledger with the actual contents of the source and destination."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windlass.functions.times import timestamp_literal
from windlass.operators.ledger_audits import find_changed_windows
from windlass.operators.reconcile import reconcile_windows
from windlass.operators.transitions import DONE, KEY, PENDING
from windlass.operators.windows import DEFAULT_CHUNK_DAYS
from windlass.schemas import BOUNDS
from windlass.sinks.ledger import Ledger
from windlass.storage import materialize
from windlass.timerange import TimeRange


def reopen_changed_windows(
    ledger: Ledger, source: DataFrame, destination: DataFrame
) -> DataFrame:
    """Reset completed windows with stale row counts to PENDING and return them with the reason."""
    changed_df = materialize(
        find_changed_windows(ledger.read(), source, destination), "changed"
    )
    return (
        ledger.reopen(changed_df).entries.select(*KEY, "status").join(changed_df, KEY)
    )


def bootstrap_ledger(
    ledger: Ledger,
    source: DataFrame,
    destination: DataFrame,
    span: TimeRange,
    *,
    job_id: str,
    as_of: datetime,
    chunk_days: int = DEFAULT_CHUNK_DAYS,
) -> DataFrame:
    """Seed an empty ledger from a destination that was loaded without one, and return its entries.

    For each dataset, windows whose content matches the normalized ``source`` are marked DONE at
    ``as_of``. The rest are PENDING, so a retry loads only the mismatched windows.
    """
    is_equal = F.col("equal")
    verified_at = F.when(is_equal, timestamp_literal(as_of))
    entries_df = reconcile_windows(source, destination, span, chunk_days).select(
        F.lit(job_id).alias("job_id"),
        "dataset",
        *BOUNDS,
        F.when(is_equal, DONE).otherwise(PENDING).alias("status"),
        verified_at.alias("started_at"),
        verified_at.alias("finished_at"),
        F.when(is_equal, F.col("src_rows")).alias("src_row_count"),
        F.when(is_equal, F.col("dst_rows")).alias("dst_row_count"),
    )
    return ledger.seed(entries_df).read()
