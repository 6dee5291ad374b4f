"""Co-partitioning of join inputs so that the result can be written without another shuffle."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlass.frames import quoted_col

# Without this, Spark shuffles again unless both sides are partitioned by all join keys.
PRESERVE_PARTITIONING_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_PLACEMENT_MARKER = "windlass.placed"


class Placement:
    """Assigns each table partition a contiguous range of tasks proportional to its workload.

    Small partitions share a task and large ones span many, so the number of output files is at most
    partitions plus tasks. The list of task ranges is bounded by the date range, not the data volume.

    Args:
        column: The table's partition column.
        partition_fn: Maps a date to its partition value.
        workloads: DataFrames with a ``day`` column and row counts, e.g. for each join input and the
            result. Tasks are added until none exceeds its share of any count under an even shuffle.
    """

    def __init__(
        self,
        column: str,
        partition_fn: Callable[[Column], Column],
        workloads: Sequence[DataFrame],
    ) -> None:
        self.column = column
        self._partition_of = partition_fn
        spark = workloads[0].sparkSession
        num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        task_shares: dict[date, float] = {}
        for workload in workloads:
            sums = {
                name: F.sum(name).alias(name) for name in workload.drop("day").columns
            }
            by_partition = workload.groupBy(partition_fn(F.col("day")).alias("day"))
            rows = by_partition.agg(*sums.values()).collect()
            for name in sums:
                total = sum(row[name] for row in rows) or 1
                for row in rows:
                    task_shares[row.day] = max(
                        task_shares.get(row.day, 0.0), num_tasks * row[name] / total
                    )
        self._first = min(task_shares, default=date(1970, 1, 1))
        num_days = (max(task_shares, default=self._first) - self._first).days + 1
        daily_shares = (
            task_shares.get(self._first + timedelta(offset), 0.0)
            for offset in range(num_days)
        )
        starts_sql = ", ".join(
            f"{start}D" for start in accumulate(daily_shares, initial=0.0)
        )
        self._starts = F.expr(f"array({starts_sql})")
        self._tasks = max(math.ceil(sum(task_shares.values())), num_tasks)

    def deal(self, df: DataFrame, keys: Sequence[str], day: Column) -> DataFrame:
        """Add the partition and task columns, then repartition by task.

        Within a table partition, rows with equal ``keys`` are co-located.
        """
        hash_fraction = F.pmod(F.xxhash64(*map(quoted_col, keys)), 2**32) / 2**32
        offset = F.datediff(quoted_col(self.column), F.lit(self._first))
        start = F.get(self._starts, offset)
        end = F.get(self._starts, offset + 1)
        task_id = (start + (end - start) * hash_fraction).cast("int")
        return (
            df.withColumn(self.column, self._partition_of(day))
            .withColumn("_task", task_id)
            .dropna(subset="_task")
            .repartitionById(self._tasks, "_task")
        )

    def mark(self, joined: DataFrame) -> DataFrame:
        """Drop ``_task`` from a co-partitioned join and add the metadata :func:`is_placed` checks."""
        return joined.drop("_task").withMetadata(self.column, {_PLACEMENT_MARKER: True})


def is_placed(df: DataFrame, column: str) -> bool:
    """Return whether ``df`` comes from a join co-partitioned by a placement on ``column``."""
    return column in df.columns and _PLACEMENT_MARKER in df.schema[column].metadata
