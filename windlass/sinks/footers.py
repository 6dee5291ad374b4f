"""Read row counts and timestamp statistics from Parquet footers without running a Spark job."""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

import pyarrow.parquet as pq

from windlass.storage import Folder
from windlass.timerange import TimeRange

# Above this file count, leave the work to the executors; job overhead is negligible at that scale.
MOST_FOOTERS = 2048


class FileTimeStats(NamedTuple):
    """A file's row count, non-null timestamp count and min/max timestamps in microseconds."""

    rows: int = 0
    timed: int = 0
    first: int | None = None
    last: int | None = None

    def crosses(self, boundaries: Sequence[int]) -> bool:
        """Return whether the file spans a boundary or mixes null and non-null timestamps.

        ``boundaries`` must be sorted.
        """
        if not self.timed:
            return False
        spans_boundary = bisect_right(boundaries, self.first) < bisect_right(
            boundaries, self.last
        )
        return spans_boundary or self.timed < self.rows

    def begins_in(self, ranges: Iterable[TimeRange]) -> bool:
        return self.timed > 0 and any(
            self.first in range(*time_range.micros) for time_range in ranges
        )


def read_footer_stats(
    folder: Folder, files: Collection[str], time_col: str
) -> dict[str, FileTimeStats]:
    """Return timestamp statistics by file, omitting files whose footers lack them.

    The result is empty if there are more than ``MOST_FOOTERS`` files.
    """
    if len(files) > MOST_FOOTERS:
        return {}
    stats_by_file = {
        name: _parse_footer_stats(footer, time_col)
        for name, footer in folder.footers(files).items()
    }
    return {name: stats for name, stats in stats_by_file.items() if stats is not None}


def _parse_footer_stats(footer: pq.FileMetaData, time_col: str) -> FileTimeStats | None:
    columns = [footer.schema.column(i) for i in range(footer.num_columns)]
    col_index = next(
        (i for i, column in enumerate(columns) if column.path == time_col), None
    )
    logical_type = (
        {}
        if col_index is None
        else json.loads(columns[col_index].logical_type.to_json())
    )
    if (logical_type.get("Type"), logical_type.get("timeUnit")) != (
        "Timestamp",
        "microseconds",
    ):
        return None
    non_null_count, bounds = 0, []
    for row_group in map(footer.row_group, range(footer.num_row_groups)):
        stats = row_group.column(col_index).statistics
        if stats is None or not stats.has_null_count:
            return None
        if stats.null_count < row_group.num_rows:
            if not stats.has_min_max:
                return None
            non_null_count += row_group.num_rows - stats.null_count
            bounds += [stats.min_raw, stats.max_raw]
    return FileTimeStats(
        footer.num_rows,
        non_null_count,
        min(bounds, default=None),
        max(bounds, default=None),
    )
