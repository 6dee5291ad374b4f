"""Streaming monitors that persist running aggregates. Late data is never dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windlass.frames import empty_frame
from windlass.functions.times import (
    date_to_micros,
    utc_day,
    window_end_day,
    window_first_day,
)
from windlass.operators.ledger_reports import (
    summarize_job_progress,
    windows_after_calls,
)
from windlass.operators.normalize import normalize_schema
from windlass.operators.reconcile import union_sides, side_counts
from windlass.operators.skew import lookup_join
from windlass.operators.windows import DEFAULT_CHUNK_DAYS
from windlass.schemas import (
    ARRIVAL_TIME_COL,
    TIMESTAMP_NTZ,
    DATE,
    TIMESTAMP,
    INT,
    JOB_KEY,
    LONG,
    SUM_TYPE,
    TEXT,
    EVENT_TIME_COL,
    WINDOW_KEY,
    schema_of,
)
from windlass.sinks.changelog import VERSION, ChangeLog
from windlass.storage import staged
from windlass.streaming.delivery import upsert_rows, start

# Number of job hash buckets (for calls and windows) and day buckets (for calls only).
_JOB_BUCKETS = _DAYS = 2**14


def _start_totals_stream(
    totals_df: DataFrame, change_log: ChangeLog, path: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query that upserts the updated groups of a streaming aggregation."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upsert_rows(change_log, batch_df)

    return start(
        totals_df, f"{path}/checkpoint", process_batch, trigger_interval, "update"
    )


class WindowCountMonitor:
    """Tracks source row counts per dataset and monthly chunk, stored under ``path``.

    Streaming state holds one small row per dataset and window, regardless of the number of trades.
    """

    SCHEMA = schema_of(
        dataset=TEXT,
        range_start=TIMESTAMP_NTZ,
        range_end=TIMESTAMP_NTZ,
        src_row_count=LONG,
        after_close_rows=LONG,
        last_arrival=TIMESTAMP,
    )

    def __init__(
        self, spark: SparkSession, path: str, chunk_days: int = DEFAULT_CHUNK_DAYS
    ) -> None:
        self._path = path
        self._chunk_days = chunk_days
        self._counts = ChangeLog(
            spark, f"{path}/counts", self.SCHEMA, ["dataset", "range_start"]
        )

    def follow(
        self, trades_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        first_day = window_first_day(utc_day(EVENT_TIME_COL), self._chunk_days)
        end_day = window_end_day(first_day, self._chunk_days)
        counts_df = (
            trades_df.filter(F.col(EVENT_TIME_COL).isNotNull())
            .groupBy(
                "dataset", first_day.alias("range_start"), end_day.alias("range_end")
            )
            .agg(
                F.count("*").alias("src_row_count"),
                F.count_if(
                    F.unix_micros(ARRIVAL_TIME_COL) >= date_to_micros(end_day)
                ).alias("after_close_rows"),
                F.max(ARRIVAL_TIME_COL).alias("last_arrival"),
            )
        )
        return _start_totals_stream(
            counts_df, self._counts, self._path, trigger_interval
        )

    def read(self) -> DataFrame:
        return self._counts.read()


class DailyReconciliationMonitor:
    """Tracks source and destination differences per dataset and day, stored under ``path``.

    The streams are unioned rather than joined, so unmatched rows are not buffered in state.
    """

    SCHEMA = schema_of(
        dataset=TEXT, trade_date=DATE, src_rows=LONG, dst_rows=LONG, volume_gap=SUM_TYPE
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._days = ChangeLog(
            spark, f"{path}/days", self.SCHEMA, ["dataset", "trade_date"]
        )

    def follow(
        self,
        source_df: DataFrame,
        destination_df: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        source_df = normalize_schema(source_df, lenient=True)
        volume = F.col("volume")
        volume_diff = F.sum(F.when(F.col("in_source"), volume).otherwise(-volume))
        daily_totals_df = (
            union_sides(
                source_df, destination_df, ["dataset", EVENT_TIME_COL, "volume"]
            )
            .filter(F.col(EVENT_TIME_COL).isNotNull())
            .groupBy("dataset", utc_day(EVENT_TIME_COL).alias("trade_date"))
            .agg(*side_counts(), F.coalesce(volume_diff, F.lit(0)).alias("volume_gap"))
        )
        return _start_totals_stream(
            daily_totals_df, self._days, self._path, trigger_interval
        )

    def unbalanced(self) -> DataFrame:
        """Return the days whose row counts or volumes currently do not match."""
        has_mismatch = (F.col("src_rows") != F.col("dst_rows")) | (
            F.col("volume_gap") != 0
        )
        return self._days.read().filter(has_mismatch)


class JobProgressMonitor:
    """Tracks each job's progress from a stream of ledger calls, stored under ``path``.

    An out-of-order call can change which other claims were granted, so the call history is
    retained and each batch recomputes the windows it affects. Calls are sorted by window start
    day and then by job bucket, and each batch reads only its own days and buckets. This avoids
    scanning calls for past windows, even when all jobs are active.
    """

    SCHEMA = schema_of(
        job_id=TEXT,
        dataset=TEXT,
        done_windows=LONG,
        running_windows=LONG,
        failed_windows=LONG,
        other_windows=LONG,
        granted_claims=LONG,
        refused_claims=LONG,
    )
    _PLACE = {
        "job_id": TEXT,
        "dataset": TEXT,
        "range_start": TIMESTAMP_NTZ,
        "range_end": TIMESTAMP_NTZ,
    }
    _CALLS = schema_of(day=INT, bucket=INT, **_PLACE, call_id=LONG, call_type=TEXT)
    _WINDOWS = schema_of(
        bucket=INT,
        **_PLACE,
        first_status=TEXT,
        status=TEXT,
        granted_claims=LONG,
        refused_claims=LONG,
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._calls = ChangeLog(
            spark,
            f"{path}/calls",
            self._CALLS,
            ["call_id"],
            sorted_by=["day", "bucket", "call_id"],
        )
        self._windows = ChangeLog(
            spark,
            f"{path}/windows",
            self._WINDOWS,
            WINDOW_KEY,
            sorted_by=["bucket", *WINDOW_KEY],
        )
        self._progress = ChangeLog(spark, f"{path}/progress", self.SCHEMA, JOB_KEY)

    def follow(
        self,
        calls_df: DataFrame,
        ledger_df: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Apply the ``calls_df`` stream to ``ledger_df``, which is read only on the first run."""
        if not self._progress.commits():
            empty_calls_df = empty_frame(ledger_df.sparkSession, self._CALLS)
            self._windows.commit(
                _with_job_bucket(windows_after_calls(ledger_df, empty_calls_df))
            )
            self._progress.commit(summarize_job_progress(self._windows.read()))
        day_bucket = F.pmod(
            F.unix_date(F.col("range_start").cast("date")), F.lit(_DAYS)
        )
        calls_df = (
            _with_job_bucket(calls_df)
            .withColumn("day", day_bucket)
            .select(self._CALLS.names)
        )
        return start(
            calls_df, f"{self._path}/checkpoint", self._deliver, trigger_interval
        )

    def read(self) -> DataFrame:
        return self._progress.read()

    def _deliver(self, batch_df: DataFrame, _batch_id: int) -> None:
        windows_df = batch_df.select("day", "bucket", *WINDOW_KEY).distinct()
        with staged(windows_df, "called-windows") as affected_df:
            if affected_df.isEmpty():
                return
            upsert_rows(self._calls, batch_df)
            bucket_filter = _build_isin_filter(affected_df, "bucket")
            keys_df = affected_df.select(*WINDOW_KEY)
            # Calls in older change logs have a null day.
            day_filter = _build_isin_filter(affected_df, "day") | F.col("day").isNull()
            existing_df = self._windows.read(bucket_filter).filter(
                F.col("first_status").isNotNull()
            )
            ledger_df = existing_df.select(
                *WINDOW_KEY, F.col("first_status").alias("status")
            )
            history_df = (
                self._calls.history()
                .filter(bucket_filter & day_filter)
                .drop("day", VERSION)
            )
            recomputed_df = windows_after_calls(
                lookup_join(
                    ledger_df, keys_df, WINDOW_KEY, "left_semi", unique_keys=True
                ),
                lookup_join(history_df, keys_df, WINDOW_KEY, "left_semi").distinct(),
            )
            upsert_rows(self._windows, _with_job_bucket(recomputed_df))
            upsert_rows(
                self._progress,
                summarize_job_progress(self._windows.read(bucket_filter)),
            )


def _with_job_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "bucket", F.pmod(F.xxhash64(*JOB_KEY), F.lit(_JOB_BUCKETS)).cast("int")
    )


def _build_isin_filter(df: DataFrame, col_name: str) -> Column:
    """Build an ``IN`` filter from a column's distinct values, as literals for predicate pushdown.

    The list size is bounded by the number of job or day buckets.
    """
    values = df.select(col_name).dropna().distinct().collect()
    return F.expr(
        f"{col_name} IN ({', '.join(str(value) for (value,) in values) or 'NULL'})"
    )
