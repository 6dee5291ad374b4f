"""Approximate aggregations using sketches whose size is constant or sublinear in the group size."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlass.functions.times import (
    ntz_literal,
    floor_div,
    utc_day,
    window_end_day,
    window_first_day,
)
from windlass.operators.skew import fits_broadcast, lookup_join
from windlass.operators.totals import window_start
from windlass.operators.windows import DEFAULT_CHUNK_DAYS, grid_span
from windlass.schemas import ARRIVAL_TIME_COL, EVENT_TIME_COL, TRADE_KEY
from windlass.timerange import TimeRange

# 2**16 HyperLogLog registers give a standard error of 0.4% in 32 kB.
_HLL_BITS = 16

# Approximate quantiles have a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000

# Each key sets two bits in every word of one Bloom filter block. At 12 keys per block (21 bits per
# key), the false positive rate is about 1 in 2,500.
_WORDS = ("word_0", "word_1", "word_2", "word_3")
_KEYS_PER_BLOCK = 12
# Blocks are packed into 8 kB rows to keep the per-row memory overhead negligible.
_BLOCKS_PER_SHARD = 256
_SHARD_BYTES = 8 * len(_WORDS) * _BLOCKS_PER_SHARD


def daily_sketches(df: DataFrame) -> DataFrame:
    """Return the exact row count and mergeable HLL sketches of trades and symbols per UTC day."""
    symbol_hash = F.when(F.col("symbol").isNotNull(), F.xxhash64("symbol"))
    return df.groupBy(utc_day(EVENT_TIME_COL).alias("trade_date")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64(*TRADE_KEY), _HLL_BITS).alias("trades"),
        F.hll_sketch_agg(symbol_hash, _HLL_BITS).alias("symbols"),
    )


def distinct_by_period(
    sketches: DataFrame, chunk_days: int = DEFAULT_CHUNK_DAYS
) -> DataFrame:
    """Estimate distinct trades and symbols per day, window and month from :func:`daily_sketches`."""
    day = F.col("trade_date")
    period_starts = {
        "day": day,
        "window": window_first_day(day, chunk_days),
        "month": F.trunc(day, "month"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("trades")).alias("distinct_trades"),
            F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("distinct_symbols"),
        )
    )


def dispatch_lag(df: DataFrame) -> DataFrame:
    """Return the approximate p50, p95 and p99 and the maximum event-to-arrival lag per dataset."""
    lag, percentiles = F.col("lag"), (50, 95, 99)
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(lag, probabilities, _QUANTILE_ACCURACY)
    return (
        df.select(
            "dataset",
            (F.unix_micros(ARRIVAL_TIME_COL) - F.unix_micros(EVENT_TIME_COL)).alias(
                "lag"
            ),
        )
        .filter(lag.isNotNull())
        .groupBy("dataset")
        .agg(
            F.count("*").alias("lag_count"),
            *[
                F.least(quantiles[index], F.max(lag)).alias(f"p{percentile}_lag_us")
                for index, percentile in enumerate(percentiles)
            ],
            F.max(lag).alias("max_lag_us"),
        )
    )


def read_boundaries(
    df: DataFrame,
    span: TimeRange,
    num_partitions: int = 16,
    chunk_days: int = DEFAULT_CHUNK_DAYS,
) -> DataFrame:
    """Return timestamps that split each non-empty window into ``num_partitions`` balanced parts."""
    probabilities = [index / num_partitions for index in range(1, num_partitions)]
    window_end = window_end_day(F.col("range_start").cast("date"), chunk_days).cast(
        "timestamp_ntz"
    )
    return (
        df.filter(grid_span(span).holds(EVENT_TIME_COL))
        .groupBy(window_start(EVENT_TIME_COL, chunk_days).alias("range_start"))
        .agg(
            F.count("*").alias("window_rows"),
            F.percentile_approx(
                EVENT_TIME_COL, probabilities, _QUANTILE_ACCURACY
            ).alias("cuts"),
        )
        .select("*", F.posexplode("cuts").alias("position", "cut_time"))
        .select(
            "range_start",
            F.least(window_end, ntz_literal(span.end)).alias("range_end"),
            (F.col("position") + 1).alias("cut_no"),
            "window_rows",
            "cut_time",
        )
    )


def _block(num_shards: int) -> Column:
    return F.pmod(F.xxhash64(*TRADE_KEY), F.lit(num_shards * _BLOCKS_PER_SHARD))


def _shard(block: Column) -> Column:
    return floor_div(block, _BLOCKS_PER_SHARD).alias("shard")


def _bloom_masks() -> dict[str, Column]:
    """Return, for each word, a mask of the two bits set by the row's key."""
    key_hash = F.xxhash64(F.lit("bits"), *TRADE_KEY)

    def build_bit_mask(index: int) -> Column:
        bit_offset = F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)

    return {
        word: build_bit_mask(2 * index).bitwiseOR(build_bit_mask(2 * index + 1))
        for index, word in enumerate(_WORDS)
    }


def build_key_filter(df: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of trade keys, with one row of ``words`` per shard.

    The filter is a DataFrame, so building and probing it stay distributed at any size.
    """
    num_shards = df.count() // (_KEYS_PER_BLOCK * _BLOCKS_PER_SHARD) + 1
    key_masks = df.select(_block(num_shards), *_bloom_masks().values())
    empty_blocks = df.sparkSession.range(num_shards * _BLOCKS_PER_SHARD).select(
        "id", *[F.lit(0)] * len(_WORDS)
    )
    words = F.array(*map(F.bit_or, _WORDS)).alias("words")
    blocks = (
        key_masks.union(empty_blocks).toDF("block", *_WORDS).groupBy("block").agg(words)
    )
    sorted_blocks = F.sort_array(F.collect_list(F.struct("block", "words")))
    return blocks.groupBy(_shard(F.col("block"))).agg(
        F.flatten(sorted_blocks["words"]).alias("words")
    )


def find_missing_trades(source: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return the source trades missing from a Bloom filter, with their ``source_rows`` counts.

    ``bloom_filter`` is a stored result of :func:`build_key_filter`. A filter of up to 25 million
    keys is broadcast, so only missing trades are shuffled. For a larger one, the source is
    aggregated by key first so that duplicate trades cannot create a hot shard.
    """
    num_shards = bloom_filter.count()
    block = _block(num_shards)
    filter_bytes = num_shards * _SHARD_BYTES
    word_offset = (block % _BLOCKS_PER_SHARD * len(_WORDS)).cast("int")
    word_matches = [
        F.get("words", word_offset + index).bitwiseAND(mask) == mask
        for index, mask in enumerate(_bloom_masks().values())
    ]

    def count_by_key(trades: DataFrame) -> DataFrame:
        return trades.groupBy(*TRADE_KEY).agg(F.count("*").alias("source_rows"))

    def find_missing(trades: DataFrame) -> DataFrame:
        probes = trades.select("*", _shard(block))
        all_bits_set = reduce(operator.and_, word_matches)
        return lookup_join(
            probes,
            bloom_filter,
            ["shard"],
            "left_anti",
            all_bits_set,
            size=filter_bytes,
            unique_keys=True,
        ).drop("shard")

    trades = source.select(*TRADE_KEY)
    return (
        count_by_key(find_missing(trades))
        if fits_broadcast(bloom_filter, filter_bytes)
        else find_missing(count_by_key(trades))
    )
