"""Read a partially migrated series and verify that its migrated windows are complete."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructField

from windlass.frames import quoted_col
from windlass.operators.intervals import WindowCounter
from windlass.operators.normalize import (
    normalize_schema,
    require_columns,
    lossy_cast_flags,
)
from windlass.operators.pieces import PieceIndex, disjoint_pieces
from windlass.operators.scope import require_dataset_scope
from windlass.operators.transitions import is_done
from windlass.schemas import EVENT_TIME_COL, WINDOW_KEY
from windlass.storage import materialize, staged
from windlass.timerange import any_of, in_ranges

_COUNT_COLUMNS = ("src_rows", "missing_rows")


def read_during_migration(
    source: DataFrame, destination: DataFrame, entries: DataFrame
) -> DataFrame:
    """Read the full series: DONE windows from the destination, and the rest from the source.

    Each row is tagged with its ``origin``, and source rows are normalized as in a lenient load.
    The ledger is assumed correct, and overlapping windows do not duplicate rows. Neither table is
    shuffled as long as the windows' per-day intervals are small enough to broadcast.
    """
    done_windows = require_dataset_scope(entries).filter(is_done())
    done_index = PieceIndex(materialize(disjoint_pieces(done_windows), "finished"))
    migrated = done_index.join(destination, how="left_semi")
    unmigrated = done_index.join(
        normalize_schema(source, lenient=True), how="left_anti"
    )
    return migrated.select(F.lit("destination").alias("origin"), "*").unionByName(
        unmigrated.select(F.lit("source").alias("origin"), "*")
    )


@dataclass(frozen=True)
class RowMatchCounts:
    """The result of reconciling source and destination rows within the DONE ``windows``.

    Attributes:
        summary: ``src_rows`` and ``missing_rows``, materialized as about one row per dataset and
            day. It joins to the same days, windows and intervals as the source rows, so it can be
            used in their place.
    """

    windows: DataFrame
    counter: WindowCounter
    summary: DataFrame


def verify_windows(
    source: DataFrame,
    destination: DataFrame,
    entries: DataFrame,
    match_counts: RowMatchCounts | None = None,
) -> DataFrame:
    """Count each DONE window's ``src_rows`` and the ``missing_rows`` absent from the destination.

    Every normalized source row must match a separate destination row on all columns. A row with a
    lossy cast never matches. Values are compared directly rather than by hash, since rows may be
    deleted based on the result. Extra destination rows are ignored.

    Pass a precomputed :func:`count_row_matches` result for the three tables to skip the comparison.
    """
    match_counts = match_counts or count_row_matches(source, destination, entries)
    return match_counts.counter.with_totals(
        match_counts.windows, match_counts.summary, _COUNT_COLUMNS
    )


def count_row_matches(
    source: DataFrame, destination: DataFrame, entries: DataFrame
) -> RowMatchCounts:
    """Compute the row match counts for :func:`verify_windows`, scanning each table once."""
    require_columns(destination.columns, source.columns)
    windows = require_dataset_scope(entries).filter(is_done()).select(*WINDOW_KEY)
    counter = WindowCounter(windows)
    flagged = source.withColumn("_unfit", any_of(lossy_cast_flags(source).values()))
    normalized = normalize_schema(flagged, lenient=True)

    def prepare_for_comparison(df: DataFrame, is_lossy: Column, sign: int) -> DataFrame:
        values = [_to_comparable(df.schema[name]) for name in source.columns]
        in_range_df = df.filter(in_ranges(EVENT_TIME_COL, counter.ranges))
        return in_range_df.select(
            *values, is_lossy.alias("_unfit"), F.lit(sign).alias("_sign")
        )

    combined = prepare_for_comparison(normalized, F.col("_unfit"), 1).union(
        prepare_for_comparison(destination, F.lit(False), -1)
    )
    row_counts = combined.groupBy(*map(quoted_col, source.columns), "_unfit").agg(
        F.count_if(F.col("_sign") > 0).alias("src_rows"),
        F.greatest(F.sum("_sign"), F.lit(0)).alias("missing_rows"),
    )
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    with staged(
        row_counts.filter("src_rows > 0").select(
            "dataset", EVENT_TIME_COL, *_COUNT_COLUMNS
        ),
        "twins",
    ) as source_counts:
        summary = materialize(
            counter.summarize(source_counts, sums, [EVENT_TIME_COL]), "twin-summary"
        )
    return RowMatchCounts(windows, counter, summary)


def _to_comparable(field: StructField) -> Column:
    """Return a comparable column. Maps are unordered, so they are converted to sorted entries."""
    value = quoted_col(field.name)
    is_map = isinstance(field.dataType, MapType)
    return (F.array_sort(F.map_entries(value)) if is_map else value).alias(field.name)
