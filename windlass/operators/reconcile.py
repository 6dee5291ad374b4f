"""Source-to-destination reconciliation, from row counts down to individual trades.

The two sides are unioned and aggregated instead of joined, so duplicates are combined before the
shuffle and never fan out. Functions that compare values expect a normalized source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from windlass.frames import quoted_col, zero_if_null
from windlass.functions.times import MINUTE, utc_day, window_first_day
from windlass.functions.window_text import COUNT_MISMATCH, format_window_error
from windlass.operators.skew import lookup_join
from windlass.operators.totals import window_start
from windlass.operators.windows import DEFAULT_CHUNK_DAYS, grid_span, with_grid
from windlass.schemas import BOUNDS, DELIVERY_KEY, SUM_TYPE, EVENT_TIME_COL, TRADE_KEY
from windlass.storage import materialize
from windlass.timerange import TimeRange

# Columns that distinguish one version of a trade from another.
VERSION_COLUMNS = (EVENT_TIME_COL, "price", "volume")

# UTC offsets are multiples of this interval.
_TIME_ZONE_STEP = 15 * MINUTE


def union_sides(
    source: DataFrame, destination: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union ``columns`` from both tables, with an ``in_source`` flag marking each row's origin."""
    return source.select(*columns, F.lit(True).alias("in_source")).unionByName(
        destination.select(*columns, F.lit(False).alias("in_source"))
    )


def side_counts() -> list[Column]:
    """Return the ``src_rows`` and ``dst_rows`` aggregates for the output of :func:`union_sides`."""
    is_source = F.col("in_source")
    return [
        F.count_if(is_source).alias("src_rows"),
        F.count_if(~is_source).alias("dst_rows"),
    ]


def reconcile_counts(
    source: DataFrame,
    destination: DataFrame,
    span: TimeRange,
    chunk_days: int = DEFAULT_CHUNK_DAYS,
) -> DataFrame:
    """Compare row counts per dataset and window, with the error that load validation would raise.

    Each dataset's counts are collected into a map with at most one entry per window. This allows
    empty windows to be filled in without a second scan to list the datasets.
    """
    start = F.when(
        grid_span(span).holds(EVENT_TIME_COL), window_start(EVENT_TIME_COL, chunk_days)
    )
    map_entry = F.when(
        F.col("start").isNotNull(), F.struct("start", F.struct("src_rows", "dst_rows"))
    )
    dataset_counts = (
        union_sides(source, destination, ["dataset", EVENT_TIME_COL])
        .groupBy("dataset", start.alias("start"))
        .agg(*side_counts())
        .groupBy("dataset")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("counts"))
    )
    window_counts = F.try_element_at("counts", "range_start")
    windows = with_grid(dataset_counts, span, chunk_days).select(
        "dataset",
        *BOUNDS,
        window_counts["src_rows"].alias("src_row_count"),
        window_counts["dst_rows"].alias("dst_row_count"),
    )
    counts_match = F.col("src_row_count") == F.col("dst_row_count")
    error = format_window_error(COUNT_MISMATCH, "src_row_count", "dst_row_count")
    return zero_if_null(windows, "src_row_count", "dst_row_count").withColumns(
        {"matched": counts_match, "error_text": F.when(~counts_match, error)}
    )


def reconcile_values(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Return row counts, volumes and a content comparison ``verdict`` per dataset and day.

    Content is compared using two checksums, each the sum of an independent 64-bit row hash with
    destination hashes negated. They are order-independent, reflect duplicates and avoid shuffling
    individual rows.
    """
    is_source = F.col("in_source")
    null_flags = [F.col(name).isNull() for name in VERSION_COLUMNS]

    def checksum_differs(seed: int) -> Column:
        row_hash = F.xxhash64(
            F.lit(seed), "trade_id", *VERSION_COLUMNS, *null_flags
        ).cast("decimal(20,0)")
        return F.sum(F.when(is_source, row_hash).otherwise(-row_hash)) != 0

    daily_stats = (
        union_sides(source, destination, [*TRADE_KEY, *VERSION_COLUMNS])
        .filter(F.col(EVENT_TIME_COL).isNotNull())
        .groupBy("dataset", utc_day(EVENT_TIME_COL).alias("trade_date"))
        .agg(
            *side_counts(),
            F.sum(F.when(is_source, F.col("volume")))
            .cast(SUM_TYPE)
            .alias("src_volume"),
            F.sum(F.when(~is_source, F.col("volume")))
            .cast(SUM_TYPE)
            .alias("dst_volume"),
            (checksum_differs(1) | checksum_differs(2)).alias("_differs"),
        )
    )
    verdict = (
        F.when(F.col("dst_rows") == 0, "source_only")
        .when(F.col("src_rows") == 0, "destination_only")
        .when(F.col("src_rows") != F.col("dst_rows"), "count_differs")
        .when(F.col("_differs"), "values_differ")
        .otherwise("equal")
    )
    return daily_stats.withColumn("verdict", verdict).drop("_differs")


def reconcile_windows(
    source: DataFrame,
    destination: DataFrame,
    span: TimeRange,
    chunk_days: int = DEFAULT_CHUNK_DAYS,
) -> DataFrame:
    """Return both row counts and whether the content is ``equal`` for every dataset and window."""
    in_range = grid_span(span).holds(EVENT_TIME_COL)
    join_keys = ["dataset", "range_start"]
    start = window_first_day("trade_date", chunk_days).cast("timestamp_ntz")
    window_stats = materialize(
        reconcile_values(source.filter(in_range), destination.filter(in_range))
        .groupBy("dataset", start.alias("range_start"))
        .agg(
            F.sum("src_rows").alias("src_rows"),
            F.sum("dst_rows").alias("dst_rows"),
            F.bool_and(F.col("verdict") == "equal").alias("equal"),
        ),
        "compared",
    )
    windows = with_grid(
        window_stats.select("dataset").distinct(), span, chunk_days
    ).drop("window_no")
    filled_stats = windows.join(window_stats, join_keys, "left").fillna({"equal": True})
    return zero_if_null(filled_stats, "src_rows", "dst_rows")


def _unique_value_or_null(value: Column, side_filter: Column) -> Column:
    """Aggregate one side to its only distinct non-null value, or null if there is not exactly one."""
    side_value = F.when(side_filter, value)
    return F.when(F.min(side_value) == F.max(side_value), F.min(side_value))


def find_altered_columns(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Count deliveries whose source and destination values differ, per dataset and column.

    This covers pass-through columns, which count and sum checks miss. A delivery is compared only
    if each side has a single distinct value. Values are shuffled only as 64-bit hashes.
    """
    common_fields = [
        field for field in source.schema if field.name in destination.columns
    ]
    value_fields = [field for field in common_fields if field.name not in DELIVERY_KEY]
    is_source = F.col("in_source")

    def hash_field(field: StructField) -> Column:
        value = quoted_col(field.name)
        # Hashing skips nulls, so serialize nested values to JSON to preserve null positions.
        is_nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
        return F.xxhash64(
            F.to_json(value) if is_nested else value, value.isNull()
        ).alias(field.name)

    def column_differs(name: str) -> Column:
        src_hash, dst_hash = (
            _unique_value_or_null(quoted_col(name), side)
            for side in (is_source, ~is_source)
        )
        return (src_hash != dst_hash).alias(name)

    def summarize_column(name: str) -> Column:
        altered_at = F.when(quoted_col(name), F.col(EVENT_TIME_COL))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(quoted_col(name)).alias("compared"),
            F.count_if(quoted_col(name)).alias("altered"),
            F.min(altered_at).alias("first_altered_at"),
            F.max(altered_at).alias("last_altered_at"),
        )

    return (
        union_sides(source, destination, [field.name for field in common_fields])
        .select(*DELIVERY_KEY, is_source, *map(hash_field, value_fields))
        .groupBy(*DELIVERY_KEY)
        .agg(*[column_differs(field.name) for field in value_fields])
        .groupBy("dataset")
        .agg(
            F.array(*[summarize_column(field.name) for field in value_fields]).alias(
                "columns"
            )
        )
        .select("dataset", F.inline("columns"))
    )


def _compare_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    src_rows = F.col("src_rows")
    dst_rows = F.col("dst_rows")
    return (
        df.groupBy(*keys, *VERSION_COLUMNS)
        .agg(*side_counts())
        .groupBy(*keys)
        .agg(
            F.sum(src_rows).alias("src_rows"),
            F.sum(dst_rows).alias("dst_rows"),
            F.sum(F.greatest(src_rows - dst_rows, F.lit(0))).alias("rows_to_add"),
            F.sum(F.greatest(dst_rows - src_rows, F.lit(0))).alias("rows_to_remove"),
            F.bool_and((src_rows > 0) & (dst_rows > 0)).alias("_same_versions"),
        )
    )


def row_level_diff(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Return trades that are missing, surplus, changed or have different duplicate counts."""
    diff_type = (
        F.when(F.col("dst_rows") == 0, "missing")
        .when(F.col("src_rows") == 0, "surplus")
        .when(F.col("_same_versions"), "copies_differ")
        .otherwise("changed")
    )
    count_cols = ("src_rows", "dst_rows", "rows_to_add", "rows_to_remove")
    return (
        _compare_versions(
            union_sides(source, destination, [*TRADE_KEY, *VERSION_COLUMNS]), TRADE_KEY
        )
        .filter(F.col("rows_to_add") + F.col("rows_to_remove") > 0)
        .select(*TRADE_KEY, diff_type.alias("kind"), *count_cols)
    )


def spot_check(
    source: DataFrame,
    destination: DataFrame,
    span: TimeRange,
    sample_size: int = 5,
    chunk_days: int = DEFAULT_CHUNK_DAYS,
) -> DataFrame:
    """Compare values for a sample of trades from every dataset and window.

    Sampling takes the IDs with the smallest SHA-256, so it is reproducible across runs and tools.
    Spark keeps only each task's top N rows per window before the final ranking.
    """
    sample_keys = ["dataset", "range_start", "trade_id"]
    unioned = (
        union_sides(source, destination, [*TRADE_KEY, *VERSION_COLUMNS])
        .filter(grid_span(span).holds(EVENT_TIME_COL))
        .withColumn("range_start", window_start(EVENT_TIME_COL, chunk_days))
    )
    id_hash = F.sha2(F.col("trade_id").cast("string"), 256)
    rank = F.row_number().over(
        Window.partitionBy("dataset", "range_start").orderBy(id_hash)
    )
    ranked = (
        unioned.filter("in_source")
        .select(*sample_keys)
        .distinct()
        .withColumn("sample_rank", rank)
    )
    sample = materialize(ranked.filter(F.col("sample_rank") <= sample_size), "sample")
    verdict = (
        F.when(F.col("dst_rows") == 0, "missing")
        .when(F.col("_same_versions"), "equal")
        .otherwise("different")
    )
    return _compare_versions(
        lookup_join(unioned, sample, sample_keys), [*sample_keys, "sample_rank"]
    ).select(
        "dataset", "range_start", "sample_rank", "trade_id", verdict.alias("verdict")
    )


def detect_time_zone_shifts(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Find each dataset's most common timestamp shift and flag likely time zone errors.

    Only trades with a single distinct timestamp on each side are compared.
    """
    is_source = F.col("in_source")
    shift = F.col("shift")
    trade_count = F.col("count")
    src_time, dst_time = (
        _unique_value_or_null(F.unix_micros(EVENT_TIME_COL), side)
        for side in (is_source, ~is_source)
    )
    most_common = F.min(F.struct((-trade_count).alias("trades"), shift))
    return (
        union_sides(source, destination, [*TRADE_KEY, EVENT_TIME_COL])
        .groupBy(*TRADE_KEY)
        .agg((dst_time - src_time).alias("shift"))
        .filter(shift.isNotNull())
        .groupBy("dataset", shift)
        .count()
        .groupBy("dataset")
        .agg(
            F.sum(trade_count).alias("compared_trades"),
            F.sum(F.when(shift != 0, trade_count).otherwise(0)).alias("shifted_trades"),
            most_common["shift"].alias("common_shift_us"),
            (-most_common["trades"]).alias("common_trades"),
            (
                (most_common["shift"] != 0)
                & (most_common["shift"] % _TIME_ZONE_STEP == 0)
            ).alias("zone_suspect"),
        )
    )


def trade_presence(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Count each dataset's source rows and the trades that exist on only one side."""
    return (
        union_sides(source, destination, TRADE_KEY)
        .groupBy(*TRADE_KEY)
        .agg(*side_counts())
        .groupBy("dataset")
        .agg(
            F.sum("src_rows").alias("source_rows"),
            F.count_if(F.col("dst_rows") == 0).alias("missing_trades"),
            F.count_if(F.col("src_rows") == 0).alias("surplus_trades"),
        )
    )
