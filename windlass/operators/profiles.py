"""Table profiling before a load, and data quality checks after it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windlass.frames import quoted_col
from windlass.functions.times import DAY, ntz_to_timestamp, micros_to_ntz, utc_day
from windlass.operators.intervals import count_in_windows
from windlass.operators.normalize import STANDARD_COLUMNS, TradeColumns
from windlass.operators.totals import daily_counts
from windlass.schemas import (
    ARRIVAL_TIME_COL,
    SOURCE_NUMBER_TYPE,
    EVENT_TIME_COL,
    TRADE_KEY,
)
from windlass.storage import materialize
from windlass.timerange import TimeRange


def source_profile(source: DataFrame, span: TimeRange) -> DataFrame:
    """Profile each dataset's row count, time range, duplicates and rows outside every window."""
    event_time = F.col(EVENT_TIME_COL)
    distinct_counts = (
        source.distinct()
        .groupBy(*TRADE_KEY)
        .count()
        .groupBy("dataset")
        .agg(F.count("*").alias("trade_count"), F.sum("count").alias("distinct_rows"))
    )
    time_stats = source.groupBy("dataset").agg(
        F.count("*").alias("row_count"),
        F.count_if(event_time.isNull()).alias("untimed_rows"),
        F.count_if(~span.holds(event_time)).alias("outside_rows"),
        F.count_if(F.col(ARRIVAL_TIME_COL) < event_time).alias("early_dispatch_rows"),
        F.min(event_time).alias("first_time"),
        F.max(event_time).alias("last_time"),
        F.count_distinct(utc_day(event_time)).alias("active_days"),
    )
    return time_stats.join(distinct_counts, "dataset").select(
        "dataset",
        "row_count",
        "trade_count",
        (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
        *time_stats.drop("dataset", "row_count").columns,
    )


def precision_loss(
    source: DataFrame, columns: TradeColumns = STANDARD_COLUMNS
) -> DataFrame:
    """Count the values a cast would preserve, round or reject, per dataset and numeric column."""

    def compute_rounding_error(name: str) -> Column:
        """Return the cast's rounding error, or null if the value is null or overflows."""
        value = quoted_col(name)
        # At precision 38 Spark would reduce the difference's scale; values that fit need fewer digits.
        error = value.try_cast(columns.number_types[name]) - value.try_cast(
            "decimal(37,18)"
        )
        return error.cast("decimal(18,18)")

    def summarize_column(name: str) -> Column:
        original = quoted_col(name)
        error = quoted_col(f"_error_{name}")
        is_overflow = original.isNotNull() & error.isNull()
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(original.isNull()).alias("null_values"),
            F.count_if(is_overflow).alias("oversized_values"),
            F.count_if(error == 0).alias("exact_values"),
            F.count_if(error != 0).alias("rounded_values"),
            F.coalesce(F.sum(error), F.lit(0))
            .cast(SOURCE_NUMBER_TYPE)
            .alias("net_error"),
            F.min(F.when(is_overflow, quoted_col(columns.time))).alias(
                "first_oversized_at"
            ),
        )

    error_cols = {
        f"_error_{name}": compute_rounding_error(name) for name in columns.number_types
    }
    column_stats = F.array(*map(summarize_column, columns.number_types)).alias("audits")
    dataset_stats = source.withColumns(error_cols).groupBy("dataset").agg(column_stats)
    return dataset_stats.select("dataset", F.inline("audits"))


def destination_gaps(destination: DataFrame, source: DataFrame) -> DataFrame:
    """Find gaps longer than 24 hours in each loaded dataset and count the source rows in them.

    Such a gap always crosses a day boundary, so only each day's min and max timestamps are needed.
    """
    micros = F.unix_micros(EVENT_TIME_COL)
    daily_bounds = (
        destination.filter(F.col(EVENT_TIME_COL).isNotNull())
        .groupBy("dataset", utc_day(EVENT_TIME_COL))
        .agg(F.min(micros).alias("first"), F.max(micros).alias("last"))
    )
    previous_end = F.lag("last").over(Window.partitionBy("dataset").orderBy("first"))
    gaps = (
        daily_bounds.withColumn("previous", previous_end)
        .filter(F.col("first") - F.col("previous") > DAY)
        .select(
            "dataset",
            F.timestamp_micros("previous").alias("gap_start"),
            micros_to_ntz(F.col("previous") + 1).alias("range_start"),
            micros_to_ntz(F.col("first")).alias("range_end"),
        )
    )
    return count_in_windows(materialize(gaps, "gaps"), source, "source_rows").select(
        "dataset",
        "gap_start",
        ntz_to_timestamp("range_end").alias("gap_end"),
        "source_rows",
        F.when(F.col("source_rows") > 0, "not_loaded")
        .otherwise("quiet_source")
        .alias("cause"),
    )


def daily_count_anomalies(
    destination: DataFrame,
    span: TimeRange,
    lookback_days: int = 14,
    z_threshold: int = 4,
) -> DataFrame:
    """Find days whose row count is an outlier against the lower median of the preceding days.

    The threshold assumes Poisson noise, with variance about equal to the count. Days without rows
    are filled with 0 so that missing days can be detected.
    """
    day_index = F.datediff("trade_date", F.lit(span.first_day))
    counts_by_day = F.map_from_entries(F.collect_list(F.struct(day_index, "row_count")))
    series = F.transform(
        F.sequence(F.lit(0), F.lit(len(span.days()) - 1)),
        lambda day: F.coalesce(F.try_element_at("by_day", day), F.lit(0)),
    )
    position = F.col("position")
    count = F.col("row_count")
    baseline = F.col("usual_rows")
    history = F.slice("series", position - lookback_days + 1, lookback_days)
    deviation = (count - baseline).cast("decimal(19,0)")
    return (
        daily_counts(destination, span)
        .groupBy("dataset")
        .agg(counts_by_day.alias("by_day"))
        .select("dataset", series.alias("series"))
        .select("*", F.posexplode("series").alias("position", "row_count"))
        .filter(position >= lookback_days)
        .withColumn(
            "usual_rows", F.get(F.sort_array(history), (lookback_days - 1) // 2)
        )
        .filter(deviation * deviation > z_threshold**2 * (baseline + 1))
        .select(
            "dataset",
            F.date_add(F.lit(span.first_day), position).alias("trade_date"),
            count,
            baseline,
            F.when(count > baseline, "high").otherwise("low").alias("direction"),
        )
    )
