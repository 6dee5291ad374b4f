"""Test range joins on arbitrary windows and skew-handling operators against brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    at,
    collect_row_counts,
    frame,
    get_physical_plan,
    collect_rows,
    span,
)
from windlass.operators import intervals, pieces, skew
from windlass.operators.halving import split_to_budget
from windlass.operators.sizing import pack_windows
from windlass.storage import materialize

WINDOWS_SCHEMA = (
    "job_id string, dataset string, range_start timestamp_ntz, range_end timestamp_ntz"
)
ROWS_SCHEMA = "id int, dataset string, trade_timestamp timestamp"


@pytest.fixture(scope="module")
def sample() -> tuple[list[tuple], list[tuple]]:
    """Return nested, adjacent, duplicate and inverted windows, and rows at or near their bounds."""
    rng = random.Random(3)
    epoch = datetime(1970, 1, 1)
    bounds = [epoch + timedelta(hours=rng.randrange(-60, 60) * 2) for _ in range(25)]
    windows = [
        (f"j{n}", rng.choice("aab"), *rng.choices(bounds, k=2)) for n in range(40)
    ]
    timestamps = [
        bound + timedelta(microseconds=offset)
        for bound in bounds
        for offset in (-1, 0, 1)
    ]
    rows = [
        (n, rng.choice(["a", "b", "c", None]), rng.choice([*timestamps, None]))
        for n in range(400)
    ]
    return [*windows, ("nobody", None, epoch, epoch + timedelta(days=9))], rows


def as_frames(spark, sample):
    windows, rows = sample
    rows = [
        (row_id, dataset, ts and ts.replace(tzinfo=timezone.utc))
        for row_id, dataset, ts in rows
    ]
    return frame(spark, WINDOWS_SCHEMA, windows), frame(spark, ROWS_SCHEMA, rows)


def expected_matches(sample) -> list[tuple[str, int]]:
    windows, rows = sample
    return sorted(
        (job_id, row_id)
        for job_id, dataset, start, end in windows
        for row_id, row_dataset, ts in rows
        if row_dataset is not None
        and row_dataset == dataset
        and ts is not None
        and start <= ts < end
    )


@pytest.mark.parametrize("most_cuts", [0, 1000], ids=["running sums", "day pieces"])
@pytest.mark.parametrize("large", [False, True], ids=["broadcast", "shuffled"])
def test_window_counts_match_brute_force(
    spark, request, monkeypatch, sample, most_cuts, large
):
    if large:
        request.getfixturevalue("no_broadcasts")
    monkeypatch.setattr(intervals, "MOST_CUTS_PER_DAY", most_cuts)
    counts_df = intervals.count_in_windows(*as_frames(spark, sample), "n")
    expected = Counter(job_id for job_id, _ in expected_matches(sample))
    assert collect_rows(counts_df, "job_id", "n") == sorted(
        (job_id, expected[job_id]) for job_id, *_ in sample[0]
    )
    assert ("Window" in get_physical_plan(counts_df)) == (most_cuts == 0)
    assert ("Broadcast" in get_physical_plan(counts_df)) or large


def test_rows_join_to_every_containing_window(spark, sample):
    windows_df, rows_df = as_frames(spark, sample)
    assert collect_rows(
        pieces.rows_in_windows(rows_df, windows_df), "job_id", "id"
    ) == expected_matches(sample)


def test_disjoint_and_overlaid_intervals_match_each_row_once(spark, sample):
    windows_df, rows_df = as_frames(spark, sample)
    job_ids_by_row: dict[int, list[str]] = {}
    for job_id, row_id in expected_matches(sample):
        job_ids_by_row.setdefault(row_id, []).append(job_id)
    covered_df = pieces.join_pieces(rows_df, pieces.disjoint_pieces(windows_df))
    overlaid_df = pieces.join_pieces(
        rows_df, pieces.overlay_pieces(windows_df, "job_id")
    )
    assert collect_rows(covered_df, "id") == sorted(
        (row_id,) for row_id in job_ids_by_row
    )
    assert collect_rows(overlaid_df, "id", "window_count", "job_id") == sorted(
        (row_id, len(job_ids), max(job_ids))
        for row_id, job_ids in job_ids_by_row.items()
    )


def test_no_windows_returns_empty_result(spark, sample):
    windows_df, rows_df = as_frames(spark, sample)
    assert intervals.count_in_windows(windows_df.limit(0), rows_df, "n").isEmpty()
    assert pieces.rows_in_windows(rows_df, windows_df.limit(0)).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", 0)
    join_key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 50 != 1, F.col("id") % 40
    )
    df = spark.range(12_000, numPartitions=6).withColumn("key", join_key)
    lookup_df = frame(
        spark, "key long, floor long", [(0, 100), (0, 9000), (5, 0), (None, 0)]
    )
    condition = F.col("id") > F.col("floor")
    salted_df = skew.lookup_join(df, lookup_df, ["key"], how, condition)
    unsalted_df = df.join(lookup_df, (df.key == lookup_df.key) & condition, how).drop(
        lookup_df.key
    )
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_row_counts(salted_df) == collect_row_counts(unsalted_df)


def test_hot_key_is_spread_across_partitions(spark, no_broadcasts):
    df = spark.range(16_000, numPartitions=8).withColumn("key", F.lit(1))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = skew.lookup_join(df, frame(spark, "key int", [(1,)]), ["key"])
        assert joined_df.select(F.spark_partition_id()).distinct().count() > 2
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_long_strings_count_towards_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", 1000)
    df = spark.range(3).withColumnRenamed("id", "key")
    for text, expect_salted in (("short", False), ("long" * 300, True)):
        lookup_df = frame(spark, "key long, texts array<string>", [(1, [text])])
        assert (
            "_salt" in get_physical_plan(skew.lookup_join(df, lookup_df, ["key"]))
        ) == expect_salted


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_running_aggregates_are_independent_of_block_size(spark, block):
    values = [random.Random(n).choice([None, -2, 0, 5, 9]) for n in range(60)]
    df = frame(
        spark, "key int, n int, value int", [(1, *pair) for pair in enumerate(values)]
    )
    aggregates = {"total": ("sum", F.col("value")), "most": ("max", F.col("value"))}
    result_df = skew.with_running_aggregates(
        df, ["key"], ["n"], F.floor(F.col("n") / block), aggregates
    )
    totals = accumulate((value or 0 for value in values), initial=0)
    maxima = [
        max((v for v in values[:n] if v is not None), default=None) for n in range(60)
    ]
    assert collect_rows(result_df, "n", "total", "most") == list(
        zip(range(60), totals, maxima)
    )


@pytest.mark.parametrize(
    "fold_up_to", [0, 30, 1000], ids=["doubling", "both", "folding"]
)
def test_window_packing_is_greedy_with_either_strategy(spark, fold_up_to):
    rng = random.Random(5)
    row_budget = 10
    rows = []
    expected = []
    for job_id, window_count in (("long", 70), ("short", 6), ("single", 1)):
        batches: list[list[int]] = []
        for i in range(window_count):
            size = rng.choice([0, 0, 1, 4, 6, 10, 11])
            start = at("01-01") + timedelta(hours=i // 2)
            rows.append(
                (job_id, "spot", start, start + timedelta(days=1 + i % 2), size)
            )
            if not batches or sum(batches[-1]) + size > row_budget:
                batches.append([])
            batches[-1].append(size)
        expected += [
            (job_id, n, sum(batch)) for n, batch in enumerate(batches, 1) for _ in batch
        ]
    windows_df = frame(spark, f"{WINDOWS_SCHEMA}, source_rows long", rows)
    packed_df = pack_windows(windows_df, row_budget, fold_up_to)
    actual = collect_rows(
        packed_df, "job_id", "range_start", "range_end", "batch_no", "batch_rows"
    )
    assert [(row[0], *row[3:]) for row in actual] == sorted(expected)


def test_bisection_stops_at_one_second_and_covers_range_contiguously(spark):
    shared_timestamp = at("01-03 01:02:03").replace(tzinfo=timezone.utc)
    df = frame(
        spark, ROWS_SCHEMA, [(row_id, "a", shared_timestamp) for row_id in range(5)]
    )
    actual = collect_rows(split_to_budget(df, span("01-01", "01-10 06:00"), budget=4))
    assert [row[1] for row in actual[1:]] == [row[2] for row in actual[:-1]]
    assert (actual[0][1], actual[-1][2]) == (at("01-01"), at("01-10 06:00"))
    assert [row[1:3] for row in actual if row[4]] == [
        (at("01-03 01:02:03"), at("01-03 01:02:04"))
    ]


@pytest.mark.parametrize("most_days", [400, 0])
def test_windows_over_size_limit_are_not_broadcast_despite_small_files(
    spark, sample, monkeypatch, most_days
):
    monkeypatch.setattr(intervals, "MOST_DAYS_PER_WINDOW", most_days)
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", 0)
    windows_df, rows_df = (materialize(df, "sample") for df in as_frames(spark, sample))
    plan = get_physical_plan(intervals.count_in_windows(windows_df, rows_df, "n"))
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
