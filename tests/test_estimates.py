"""Test sketches against exact results and models against held-out data."""

from __future__ import annotations

import os
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.builders import at, entries, frame, instant, collect_rows, span, window
from tests.comparison import connect
from windlass.operators import error_causes, models, sketches
from windlass.plans import estimates
from windlass.plans.common_sql import DAY, IN_RANGE, WINDOW_START
from windlass.storage import materialize

EXAMPLES_SCHEMA = (
    "range_start timestamp_ntz, range_end timestamp_ntz, source_rows long, ever_failed boolean, "
    "job_id string"
)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def many(spark):
    """Return enough trades in one day and dataset to put every sketch in estimation mode."""
    micros = 1_736_899_200 * 10**6 + F.pmod(F.xxhash64("id"), F.lit(86_400 * 10**6))
    return spark.range(300_000).select(
        F.lit("spot").alias("dataset"),
        F.col("id").alias("trade_id"),
        (F.col("id") % 50_000).cast("string").alias("symbol"),
        F.timestamp_micros(micros).alias("trade_timestamp"),
        F.timestamp_micros(micros + F.col("id")).alias("dispatcher_time"),
    )


def run_reference_sql(folder: str, sql: str) -> list[tuple]:
    with connect(folder) as connection:
        return connection.sql(sql).fetchall()


def is_quantile(value, sorted_values: list, quantile: float, tolerance: float) -> bool:
    low = (quantile - tolerance) * len(sorted_values)
    high = (quantile + tolerance) * len(sorted_values)
    return (
        bisect_right(sorted_values, value) >= low
        and bisect_left(sorted_values, value) <= high
    )


def area_under_curve(predictions: list[tuple[float, bool]]) -> float:
    negatives = sorted(score for score, label in predictions if not label)
    positives = [score for score, label in predictions if label]
    doubled_ranks = [
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    ]
    return statistics.fmean(doubled_ranks) / 2 / len(negatives)


def test_distinct_counts_are_within_two_percent(spark, folder):
    period_starts = {
        "day": DAY,
        "window": f"{WINDOW_START}::DATE",
        "month": f"date_trunc('month', {DAY})",
    }
    expected = sorted(
        row
        for grain, start in period_starts.items()
        for row in run_reference_sql(
            folder,
            f"""SELECT '{grain}', {start}::DATE, count(*), count(DISTINCT (dataset, trade_id)),
                       count(DISTINCT symbol) FROM lake_trades WHERE {IN_RANGE} GROUP BY ALL""",
        )
    )
    actual = collect_rows(estimates.approx_distinct_trades(spark, folder))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for estimate, exact in zip(actual, expected):
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.02, abs=2)


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    lags = dict(
        run_reference_sql(
            folder,
            """SELECT dataset, list(lag ORDER BY lag) FROM (
                   SELECT *, epoch_us(dispatcher_time) - epoch_us(trade_timestamp) AS lag
                   FROM trades) WHERE lag IS NOT NULL GROUP BY ALL""",
        )
    )
    actual = collect_rows(estimates.approx_dispatch_lag(spark, folder))
    assert [(row[0], row[1], row[5]) for row in actual] == sorted(
        (dataset, len(dataset_lags), dataset_lags[-1])
        for dataset, dataset_lags in lags.items()
    )
    for dataset, _, *quantile_values, _ in actual:
        for value, quantile in zip(quantile_values, (0.5, 0.95, 0.99)):
            assert value in lags[dataset] and is_quantile(
                value, lags[dataset], quantile, 0.002
            )


def test_read_boundaries_produce_balanced_partitions(spark, folder):
    timestamps = dict(
        run_reference_sql(
            folder,
            f"""SELECT {WINDOW_START}, list_sort(list(make_timestamp(epoch_us(trade_timestamp))))
                FROM trades WHERE {IN_RANGE} GROUP BY ALL""",
        )
    )
    actual = collect_rows(estimates.approx_read_boundaries(spark, folder))
    assert Counter(row[0] for row in actual) == dict.fromkeys(timestamps, 15)
    for start, end, boundary_no, row_count, boundary in actual:
        assert row_count == len(timestamps[start]) and start <= boundary < end
        assert is_quantile(boundary, timestamps[start], boundary_no / 16, 0.005)


def test_approx_missing_trades_has_full_precision_and_high_recall(spark, folder):
    missing = run_reference_sql(
        folder,
        """SELECT dataset, trade_id, count(*)
           FROM trades ANTI JOIN lake_trades USING (dataset, trade_id) GROUP BY ALL""",
    )
    actual = collect_rows(estimates.approx_missing_trades(spark, folder))
    assert set(actual) <= set(missing) and len(actual) >= 0.99 * len(missing)


def test_sketches_stay_within_error_bounds_on_large_group(many):
    for row in collect_rows(sketches.distinct_by_period(sketches.daily_sketches(many))):
        assert row[3:] == pytest.approx((300_000, 50_000), rel=0.02)
    assert collect_rows(sketches.dispatch_lag(many))[0][2:5] == pytest.approx(
        (150_000, 285_000, 297_000), abs=600
    )
    missing_df = sketches.find_missing_trades(
        many, sketches.build_key_filter(many.filter("trade_id % 2 = 0"))
    )
    assert (
        missing_df.filter("trade_id % 2 = 0").isEmpty()
        and missing_df.count() > 0.998 * 150_000
    )


def test_find_missing_trades_returns_same_rows_without_broadcast(request, many):
    source_df = many.union(many.filter("trade_id < 100"))
    key_filter = materialize(
        sketches.build_key_filter(many.filter("trade_id % 100 != 1")), "keys"
    )
    broadcast_rows = collect_rows(sketches.find_missing_trades(source_df, key_filter))
    request.getfixturevalue("no_broadcasts")
    assert (
        collect_rows(sketches.find_missing_trades(source_df, key_filter))
        == broadcast_rows
    )
    assert broadcast_rows[:2] == [("spot", 1, 2), ("spot", 101, 1)]


@pytest.mark.parametrize(
    ("examples", "line"),
    [
        ([(0, 2), (10, 3), (30, 5)], (2, 0.1)),
        ([(5, 2), (5, 4)], (3, 0)),
        ([], (None, None)),
    ],
)
def test_duration_model_fits_linear_regression_on_finished_windows(
    spark, examples, line
):
    started_at = instant("04-01")
    finished_windows = [
        window("01-01", "01-08", str(seconds), status="DONE", src_row_count=row_count)
        | {
            "started_at": started_at,
            "finished_at": started_at + timedelta(seconds=seconds),
        }
        for row_count, seconds in examples
    ]
    model = models.DurationModel.fit(entries(spark, *finished_windows))
    assert (model.overhead_seconds, model.seconds_per_row) == pytest.approx(line)


@pytest.mark.parametrize("length_matters", [False, True])
def test_failure_risk_ranks_held_out_windows(spark, length_matters):
    rng, rows = random.Random(1), []
    for i in range(6000):
        size = int(2 ** rng.uniform(0, 12)) - 1
        days = rng.choice([1, 7, 30])
        odds = 0.01 * (size + 1) ** 0.4 * (days / 7 if length_matters else 1)
        end = at("01-01") + timedelta(days=days)
        rows.append(
            (at("01-01"), end, size, rng.random() < odds / (1 + odds), f"job-{i}")
        )
    model = models.FailureModel.fit(frame(spark, EXAMPLES_SCHEMA, rows[:4000]))
    holdout_df = frame(spark, EXAMPLES_SCHEMA, rows[4000:]).withColumn(
        "risk", model.risk()
    )
    predictions = collect_rows(holdout_df, "risk", "ever_failed")
    size_auc = area_under_curve(collect_rows(holdout_df, "source_rows", "ever_failed"))

    assert len(model.weights) == 1 + length_matters
    assert area_under_curve(predictions) >= size_auc + (
        0.03 if length_matters else -1e-9
    )
    failure_rate = statistics.fmean(row[3] for row in rows[:4000])
    assert statistics.fmean(risk for risk, _ in predictions) == pytest.approx(
        failure_rate, rel=0.15
    )


def test_failure_model_fits_after_session_uses_observation(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    days = F.col("id") % 2 * 29 + 1
    hash_bucket = F.pmod(F.xxhash64("id"), F.lit(60))
    examples_df = spark.range(3000).select(
        F.col("id").cast("string").alias("job_id"),
        F.lit("2025-01-01").cast("timestamp_ntz").alias("range_start"),
        F.date_add(F.lit("2025-01-01"), days.cast("int"))
        .cast("timestamp_ntz")
        .alias("range_end"),
        (F.col("id") % 7).alias("source_rows"),
        (hash_bucket < days).alias("ever_failed"),
    )
    assert dict(models.FailureModel.fit(examples_df).weights)["length"] > 0


def test_length_feature_is_dropped_when_it_does_not_generalize(spark):
    is_validation = F.pmod(F.xxhash64("job_id"), F.lit(3)) == 0
    is_long_window = F.col("id") % 2 == 0
    hash_bucket = F.pmod(F.xxhash64("id"), F.lit(100))
    examples_df = spark.range(6000).select(
        F.col("id").cast("string").alias("job_id"),
        F.lit("2025-01-01").cast("timestamp_ntz").alias("range_start"),
        F.lit(10).alias("source_rows"),
        "id",
    )
    failed = hash_bucket < F.when(is_long_window != is_validation, 60).otherwise(10)
    end = (
        F.when(is_long_window, "2025-02-01")
        .otherwise("2025-01-02")
        .cast("timestamp_ntz")
    )
    examples_df = examples_df.withColumns({"range_end": end, "ever_failed": failed})
    assert [name for name, _ in models.FailureModel.fit(examples_df).weights] == [
        "size"
    ]


@pytest.mark.parametrize("labels", [[], [False] * 3, [True]])
def test_failure_risk_is_valid_probability_for_empty_or_single_class_data(
    spark, labels
):
    rows = [(at("01-08"), at("01-01"), 0, label, "job") for label in labels]
    examples_df = frame(spark, EXAMPLES_SCHEMA, rows)
    risk = spark.range(1).select(models.FailureModel.fit(examples_df).risk()).first()[0]
    assert 0 < risk < 1 and (risk > 0.5) == any(labels)


def test_failure_model_scores_held_out_jobs(spark, folder):
    holdout_rows = run_reference_sql(
        folder,
        """SELECT job_id, dataset, range_start, range_end FROM load_ledger
           WHERE status IN ('DONE', 'FAILED')
             AND left(sha256(job_id), 1) IN ('0', '1', '2', '3')""",
    )
    actual = collect_rows(estimates.window_failure_model(spark, folder))
    assert [row[:4] for row in actual] == sorted(holdout_rows)
    assert all(0 < row[-1] < 1 for row in actual)


def test_forecast_outperforms_mean_baseline_on_held_out_days(spark, data_dir):
    recent_means = dict(
        run_reference_sql(
            data_dir,
            f"""SELECT dataset, count(*) / 28 FROM trades
                WHERE {DAY} BETWEEN '2025-02-18' AND '2025-03-17' GROUP BY ALL""",
        )
    )
    forecast = collect_rows(estimates.daily_rows_forecast(spark, data_dir))
    assert set(Counter(row[0] for row in forecast).values()) == {14}
    squared_error = sum((actual - predicted) ** 2 for *_, actual, predicted in forecast)
    assert squared_error < sum(
        (actual - recent_means.get(dataset, 0)) ** 2
        for dataset, _, actual, _ in forecast
    )


def test_forecast_captures_weekly_seasonality_and_ignores_future_rows(spark):
    history = span("01-01", "03-05")
    rows = [
        ("a", instant(f"{day:%m-%d}"))
        for day in history.days()
        for _ in range(day.weekday())
    ]
    rows += [("a", instant("03-05"))] * 50 + [("late", instant("03-06")), ("a", None)]
    trades_df = frame(spark, "dataset string, trade_timestamp timestamp", rows)
    forecast = collect_rows(
        models.forecast_daily_rows(trades_df, history, days_ahead=7)
    )
    days = [date(2025, 3, 5) + timedelta(days=offset) for offset in range(7)]
    assert forecast == [("a", day, pytest.approx(day.weekday())) for day in days]


def test_errors_cluster_by_cause_across_wording_and_language(spark):
    # These messages are synthetic. Hosts and stack traces are deliberately shared across causes.
    messages_by_cause = [
        [
            "Statement timed out after 600 ms on db-1.example.org\n\tat a.b(line 1)",
            "Statement timed out after 30 ms on db-22.example.org",
            "Zeitüberschreitung beim Lesen von db-1.example.org",
            "read TIMEOUT",
        ],
        [
            "Connection to db-1.example.org:5432 was reset\n\tat a.b(line 1)",
            " broken pipe ",
        ],
        [
            "Executor 4 lost: out of memory at 3 GiB",
            "Nicht genügend Arbeitsspeicher",
            "Job aborted\n\tat a.timeout(line 1)\nCaused by: out of memory\n\t... 3 more",
        ],
        ["Unknown column fee in table ticks", "unknown column fee in table quotes"],
        [""],
    ]
    rows = [
        (message, i == 0)
        for i, messages in enumerate(messages_by_cause)
        for message in messages
    ]
    actual = collect_rows(
        error_causes.cluster_errors(frame(spark, "error string, cured boolean", rows))
    )
    cluster_sizes = defaultdict(int)
    for cause, _, message_count, _, recovery_rate in actual:
        cluster_sizes[cause, recovery_rate] += message_count
    assert sorted((size, rate) for (_, rate), size in cluster_sizes.items()) == [
        (1, 0),
        (2, 0),
        (2, 0),
        (3, 0),
        (4, 1),
    ]


def test_every_recorded_error_is_assigned_to_one_cluster(spark, folder):
    [(error_count,)] = run_reference_sql(
        folder,
        """SELECT (SELECT count(last_error) FROM load_ledger)
                + (SELECT count(error_text) FROM ledger_calls WHERE call_type = 'failed')""",
    )
    actual = collect_rows(
        estimates.error_cause_clusters(spark, folder), "pattern", "messages"
    )
    assert sum(dict(actual).values()) == error_count


def test_failure_risk_auc_is_close_to_size_baseline_on_sample_data(spark, data_dir):
    larger_data_dir = os.path.join(os.path.dirname(data_dir), "sf0.1")
    holdout_df = estimates.window_failure_model(spark, larger_data_dir)
    rows = collect_rows(holdout_df, "risk", "source_rows", "ever_failed")
    risk_auc, size_auc = (
        area_under_curve([(row[n], row[2]) for row in rows]) for n in (0, 1)
    )
    assert sum(row[2] for row in rows) >= 50 and risk_auc >= size_auc - 0.03
