"""Purge migrated rows from the source once they are verified to exist in the destination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from windlass.jobs.errors import PartitionChanged
from windlass.operators.cutover import verify_windows, count_row_matches
from windlass.operators.intervals import count_in_windows
from windlass.operators.pieces import PieceIndex, disjoint_pieces, piece_date
from windlass.schemas import LEDGER, LONG, EVENT_TIME_COL, WINDOW_KEY, schema_of
from windlass.sinks.changelog import ChangeLog
from windlass.sinks.tables import PartitionedTable
from windlass.storage import materialize

_PURGE_AUDIT_SCHEMA = StructType(
    [
        *[LEDGER[name] for name in WINDOW_KEY],
        *schema_of(src_rows=LONG, missing_rows=LONG, purged=BooleanType()),
    ]
)


def open_purge_audit_log(spark: SparkSession, path: str) -> ChangeLog:
    """Open the purge audit log, whose history holds the verification results of every run."""
    return ChangeLog(spark, path, _PURGE_AUDIT_SCHEMA, WINDOW_KEY)


def purge_source(
    source: PartitionedTable,
    destination: DataFrame,
    entries: DataFrame,
    audit_log: ChangeLog,
) -> DataFrame:
    """Delete the source rows of each DONE window whose rows all exist in the destination.

    Windows are verified independently by :func:`~windlass.operators.cutover.verify_windows`, and
    all results are logged before any row is deleted. Only affected partitions are rewritten, and
    none are if any of them changed after verification. An interrupted purge is safe to rerun.

    Returns the audit records, with each window's remaining source row count in ``rows_left``.
    """
    source.require_undivided()
    source.recover()
    snapshot_df = source.read()
    snapshot_files = set(snapshot_df.inputFiles())
    match_counts = count_row_matches(snapshot_df, destination, entries)
    verification_df = verify_windows(snapshot_df, destination, entries, match_counts)
    commit = audit_log.commit(
        verification_df.withColumn("purged", F.col("missing_rows") == 0)
    )
    audit_df = audit_log.read(commits=[commit])

    intervals_df = materialize(
        disjoint_pieces(audit_df.filter("purged AND src_rows > 0")), "purged"
    )
    purge_index = PieceIndex(intervals_df)
    candidates_df = source.read_partitions(
        source.partitions_named(intervals_df, piece_date())
    )
    # The summary covers only the rows in the snapshot, and records only their event time.
    can_use_summary = source.time_col == EVENT_TIME_COL and snapshot_files.issuperset(
        candidates_df.inputFiles()
    )
    counts_df = (
        match_counts.summary
        if can_use_summary
        else candidates_df.withColumn("src_rows", F.lit(1))
    )
    to_delete_df = purge_index.join(counts_df, how="left_semi")
    partition_col = source.partition(to_delete_df).cast("string")
    delete_counts = dict(to_delete_df.groupBy(partition_col).sum("src_rows").collect())
    existing_df = source.read_partitions(delete_counts)
    if not snapshot_files.issuperset(existing_df.inputFiles()):
        raise PartitionChanged(
            "The source got new rows while it was judged; run the purge again"
        )
    retained_df = purge_index.join(existing_df, how="left_anti")
    source.replace_partitions(
        delete_counts,
        retained_df,
        source.count_stored(existing_df) - sum(delete_counts.values()),
    )
    return count_in_windows(audit_df, source.read(), "rows_left")
