"""Jobs that repair a loaded table.

Each job rewrites only the affected partitions, from a validated copy of their new content. An
interruption loses no data: the next job on the table completes the pending rewrite first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlass.frames import materialize_local, union_all, zero_if_null
from windlass.functions.times import utc_day
from windlass.jobs.errors import RowLossError
from windlass.operators.ledger_audits import failed_pieces
from windlass.operators.pieces import PieceIndex, piece_date
from windlass.operators.reconcile import union_sides, reconcile_values, side_counts
from windlass.operators.skew import lookup_join, number_stored_rows
from windlass.operators.totals import exact_sum
from windlass.operators.versions import (
    TRADE_RECENCY_COLUMNS,
    max_row_by,
    trade_order_columns,
)
from windlass.schemas import ARRIVAL_TIME_COL, DELIVERY_KEY, EVENT_TIME_COL, TRADE_KEY
from windlass.sinks.quarantine import Quarantine
from windlass.sinks.tables import PartitionedTable
from windlass.storage import materialize
from windlass.timerange import TimeRange, start_of_day


def repair_destination(
    source: DataFrame, target: PartitionedTable, span: TimeRange
) -> DataFrame:
    """Replace each (dataset, day) slice in ``span`` that differs from the normalized ``source``.

    Unlike an overwrite, this also clears days that no longer exist in the source. Returns a per-day
    report of the changes, after validating each day's row count against the source.
    """
    if (span.start, span.end) != (start_of_day(span.start), start_of_day(span.end)):
        raise ValueError("A repair covers whole UTC days")
    target.recover()
    source = source.filter(span.holds(EVENT_TIME_COL))
    comparison_df = materialize(reconcile_values(source, target.scan(span)), "compared")
    is_mismatch = F.col("verdict") != "equal"
    slice_cols = ["dataset", "trade_date"]
    mismatches_df = comparison_df.filter(is_mismatch).select(*slice_cols)

    def join_mismatches(df: DataFrame, how: str) -> DataFrame:
        dated_df = df.withColumn("trade_date", utc_day(EVENT_TIME_COL))
        return lookup_join(dated_df, mismatches_df, slice_cols, how).drop("trade_date")

    partitions = target.partitions_named(mismatches_df, F.col("trade_date"))
    existing_df = target.read_partitions(partitions)
    row_delta = (
        comparison_df.filter(is_mismatch)
        .agg(F.sum(F.col("src_rows") - F.col("dst_rows")))
        .first()[0]
    )
    repaired_df = union_all(
        [
            join_mismatches(existing_df, "left_anti"),
            join_mismatches(source, "left_semi"),
        ]
    )
    target.replace_partitions(
        partitions, repaired_df, existing_df.count() + (row_delta or 0)
    )

    changes_df = comparison_df.groupBy("trade_date").agg(
        F.count_if(is_mismatch).alias("slices_replaced"),
        F.sum(F.when(is_mismatch, F.col("dst_rows"))).alias("rows_removed"),
        F.sum(F.when(is_mismatch, F.col("src_rows"))).alias("rows_added"),
        F.sum("src_rows").alias("src_rows"),
    )
    after_df = (
        target.scan(span)
        .groupBy(utc_day(EVENT_TIME_COL).alias("trade_date"))
        .agg(
            F.count("*").alias("rows_after"), exact_sum("volume").alias("volume_after")
        )
    )
    days_df = target.spark.range(len(span.days()), numPartitions=1).select(
        F.date_add(F.lit(span.first_day), F.col("id").cast("int")).alias("trade_date")
    )
    report_df = days_df.join(changes_df, "trade_date", "left").join(
        after_df, "trade_date", "left"
    )
    report_df = materialize_local(
        zero_if_null(report_df, *changes_df.columns[1:], "rows_after")
    )
    mismatch = report_df.filter(F.col("rows_after") != F.col("src_rows")).first()
    if mismatch:
        raise RowLossError(
            f"{mismatch.trade_date} has {mismatch.rows_after} rows, not {mismatch.src_rows}"
        )
    return report_df.drop("src_rows")


def remove_append_duplicates(source: DataFrame, target: PartitionedTable) -> DataFrame:
    """Remove duplicates of a delivery in excess of its source count, keeping at least one row.

    Returns each dataset's row counts before and after.
    """
    target.require_undivided()
    target.recover()

    def count_by_dataset(alias: str) -> DataFrame:
        return target.read().groupBy("dataset").agg(F.count("*").alias(alias))

    before_df = materialize(count_by_dataset("rows_before"), "before")
    duplicate_keys_df = materialize(
        union_sides(source, target.read(), DELIVERY_KEY)
        .groupBy(*DELIVERY_KEY)
        .agg(*side_counts())
        .withColumn("_keep", F.greatest("src_rows", F.lit(1)))
        .filter(F.col("dst_rows") > F.col("_keep")),
        "surplus",
    )
    partitions = target.partitions_of(duplicate_keys_df)
    if partitions:
        existing_df = target.read_addressed(partitions)
        location_cols = ["_file", "_row"]
        # Wrap the key in a struct to make the join null-safe.
        join_key = F.struct(*DELIVERY_KEY).alias("_key")
        duplicates_df = lookup_join(
            existing_df.select(join_key, *location_cols),
            duplicate_keys_df.select(join_key, "_keep"),
            ["_key"],
        )
        to_delete_df = number_stored_rows(duplicates_df, "_key").filter(
            F.col("_position") >= F.col("_keep")
        )
        to_delete_df = materialize(to_delete_df.select(*location_cols), "doomed")
        deduplicated_df = lookup_join(
            existing_df, to_delete_df, location_cols, "left_anti", unique_keys=True
        )
        target.rewrite(
            deduplicated_df.drop(*location_cols, "_file_bytes"),
            existing_df.count() - to_delete_df.count(),
        )

    removed_counts_df = duplicate_keys_df.groupBy("dataset").agg(
        F.sum(F.col("dst_rows") - F.col("_keep")).alias("rows_removed"),
        F.count("*").alias("groups_trimmed"),
    )
    after_df = count_by_dataset("rows_after")
    report_df = before_df.join(removed_counts_df, "dataset", "left").join(
        after_df, "dataset", "left"
    )
    count_cols = ["rows_before", "rows_removed", "rows_after", "groups_trimmed"]
    return zero_if_null(report_df, *count_cols).select("dataset", *count_cols)


def upsert_latest_versions(source: DataFrame, target: PartitionedTable) -> DataFrame:
    """Upsert a normalized ``source`` into the target, leaving one current row per trade.

    The latest source version is used unless the target's was dispatched later. A correction that
    moves a trade to another day also removes it from the old day. Returns the target's rows, each
    with its ``outcome``: inserted, updated or kept.
    """
    target.recover()
    key_cols = list(TRADE_KEY)
    changes_df = materialize(_find_changed_trades(source, target), "changes")
    stale_keys_df = changes_df.filter(F.col("outcome") != "inserted").select(*key_cols)
    affected_days = F.explode(
        F.array_append("_old_days", utc_day(EVENT_TIME_COL))
    ).alias("day")
    partitions = target.partitions_named(changes_df.select(affected_days), F.col("day"))
    existing_df = target.read_partitions(partitions)
    unchanged_df = lookup_join(existing_df, stale_keys_df, key_cols, "left_anti")
    row_delta = changes_df.agg(F.sum(1 - F.col("_dst_rows"))).first()[0] or 0
    merged_df = union_all(
        [unchanged_df, changes_df.drop("outcome", "_old_days", "_dst_rows")]
    )
    target.replace_partitions(partitions, merged_df, existing_df.count() + row_delta)
    return (
        target.read()
        .join(changes_df.select(*key_cols, "outcome"), key_cols, "left")
        .withColumn("outcome", F.coalesce("outcome", F.lit("kept")))
    )


def _find_changed_trades(source: DataFrame, target: PartitionedTable) -> DataFrame:
    """Return each trade to upsert: its latest row, ``outcome``, and existing days and row count."""
    key_cols = list(TRADE_KEY)
    order_cols = trade_order_columns(source.schema)
    latest_row = max_row_by(source.schema, key_cols, order_cols)
    row_count = F.count("*").alias("_dst_rows")
    incoming_df = source.groupBy(*key_cols).agg(latest_row.alias("_src"))
    # collect_set drops nulls, so wrap the day in a struct to preserve them.
    old_days = F.collect_set(F.struct(utc_day(EVENT_TIME_COL).alias("day")))[
        "day"
    ].alias("_old_days")
    existing_df = (
        target.read()
        .groupBy(*key_cols)
        .agg(latest_row.alias("_dst"), row_count, old_days)
    )
    joined_df = zero_if_null(
        incoming_df.join(existing_df, key_cols, "full"), "_dst_rows"
    )

    def select_fields(struct_col: str, names: Sequence[str]) -> Column:
        return F.struct(*[F.col(struct_col)[name].alias(name) for name in names])

    keep_target = F.col("_src").isNull() | (
        select_fields("_dst", [ARRIVAL_TIME_COL])
        > select_fields("_src", [ARRIVAL_TIME_COL])
    )
    outcome = (
        F.when(F.col("_dst_rows") == 0, "inserted")
        .when(
            select_fields("_winner", TRADE_RECENCY_COLUMNS)
            != select_fields("_dst", TRADE_RECENCY_COLUMNS),
            "updated",
        )
        .otherwise("kept")
    )
    return (
        joined_df.withColumn(
            "_winner", F.when(keep_target, F.col("_dst")).otherwise(F.col("_src"))
        )
        .filter(
            (F.col("_dst_rows") != 1)
            | (
                select_fields("_winner", order_cols)
                != select_fields("_dst", order_cols)
            )
        )
        .withColumn("_old_days", F.coalesce("_old_days", F.array().cast("array<date>")))
        .select(
            *key_cols, "_winner.*", outcome.alias("outcome"), "_old_days", "_dst_rows"
        )
    )


def roll_back_failed_windows(
    entries: DataFrame,
    source: DataFrame,
    target: PartitionedTable,
    quarantine: Quarantine,
) -> DataFrame:
    """Delete the rows left by failed writes so that their windows can be reloaded.

    Failed writes are not rolled back automatically, and an append rejects a non-empty window. A row
    is deleted only if its delivery is still in ``source`` and no completed, running or rejected
    window also covers it. Rows are copied to ``quarantine`` first. Returns each affected dataset
    and day with its ``rows_removed`` and ``rows_after`` counts.
    """
    target.require_undivided()
    target.recover()
    intervals_df = materialize(failed_pieces(entries), "failed")
    failed_index = PieceIndex(intervals_df)
    location_cols = ["_file", "_row"]

    def count_by_day(df: DataFrame, alias: str) -> DataFrame:
        grouped = df.groupBy("dataset", utc_day(EVENT_TIME_COL).alias("trade_date"))
        return grouped.agg(F.count("*").alias(alias))

    def filter_to_failed_windows(df: DataFrame) -> DataFrame:
        # Wrap the key in a struct to make the join null-safe.
        return failed_index.join(df, how="left_semi").withColumn(
            "_key", F.struct(*DELIVERY_KEY)
        )

    candidates_df = target.read_addressed(
        target.partitions_named(intervals_df, piece_date())
    )
    source_keys_df = (
        filter_to_failed_windows(source.select(*DELIVERY_KEY)).select("_key").distinct()
    )
    to_delete_df = (
        filter_to_failed_windows(candidates_df)
        .join(source_keys_df, "_key", "left_semi")
        .drop("_key", "_file_bytes")
    )
    quarantined_df = quarantine.add(to_delete_df, location_cols)
    partitions = target.partitions_of(quarantined_df)
    existing_df = target.read_addressed(partitions)
    retained_df = lookup_join(
        existing_df,
        quarantined_df.select(*location_cols),
        location_cols,
        "left_anti",
        unique_keys=True,
    )
    expected_count = existing_df.count() - quarantined_df.count()
    target.replace_partitions(
        partitions, retained_df.drop(*location_cols, "_file_bytes"), expected_count
    )

    after_df = count_by_day(target.read_partitions(partitions), "rows_after")
    report_df = count_by_day(quarantined_df, "rows_removed").join(
        after_df, ["dataset", "trade_date"], "left"
    )
    return zero_if_null(report_df, "rows_after")
