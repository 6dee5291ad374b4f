"""Models that predict window load duration, failure risk and daily row volume."""

from __future__ import annotations

import math
import statistics
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlass.functions.times import HOUR, SECOND, ntz_to_micros
from windlass.operators.intervals import count_in_windows
from windlass.operators.ledger_reports import timed_loads
from windlass.operators.totals import daily_counts
from windlass.operators.transitions import DONE, FAILED, KEY, is_waiting
from windlass.schemas import JOB_KEY
from windlass.storage import materialize
from windlass.timerange import TimeRange


@dataclass(frozen=True)
class DurationModel:
    """Load time as a fixed overhead plus a per-row cost; both are None without training data."""

    overhead_seconds: float | None
    seconds_per_row: float | None

    @classmethod
    def fit(cls, entries: DataFrame) -> DurationModel:
        """Fit a least-squares regression to the finished windows of all jobs."""
        rows = F.col("src_row_count").cast("double")
        seconds = F.col("duration_us") / SECOND
        slope = F.when(F.min(rows) == F.max(rows), 0.0).otherwise(
            F.regr_slope(seconds, rows)
        )
        return cls(
            *timed_loads(entries)
            .agg(F.avg(seconds) - slope * F.avg(rows), slope)
            .first()
        )

    def remaining_time(self, entries: DataFrame, source: DataFrame) -> DataFrame:
        """Estimate the remaining load time for each job with waiting windows."""
        overhead = F.lit(self.overhead_seconds).cast("double")
        per_row = F.lit(self.seconds_per_row).cast("double")
        waiting = count_in_windows(
            entries.filter(is_waiting()).select(*KEY), source, "rows"
        )
        return waiting.groupBy(*JOB_KEY).agg(
            F.count("*").alias("waiting_windows"),
            F.sum("rows").alias("waiting_rows"),
            overhead.alias("overhead_seconds"),
            per_row.alias("seconds_per_row"),
            (overhead * F.count("*") + per_row * F.sum("rows")).alias(
                "predicted_seconds"
            ),
        )


def build_failure_examples(entries: DataFrame, source: DataFrame) -> DataFrame:
    """Return DONE and FAILED windows with ``source_rows``, ``ever_failed`` and ``held_out``.

    A quarter of the jobs are held out entirely, so no job is in both the training and test sets.
    """
    labeled_windows = entries.filter(F.col("status").isin(DONE, FAILED)).select(
        *KEY,
        F.col("last_error").isNotNull().alias("ever_failed"),
        (F.sha2("job_id", 256) < "4").alias("held_out"),
    )
    return count_in_windows(labeled_windows, source, "source_rows")


def _failure_features() -> dict[str, Column]:
    hours = (
        F.greatest(ntz_to_micros("range_end") - ntz_to_micros("range_start"), F.lit(0))
        / HOUR
    )
    return {"size": F.log1p("source_rows"), "length": F.log1p(hours)}


def _with_features(bins: DataFrame, features: Sequence[str]) -> DataFrame:
    return bins.withColumn("features", array_to_vector(F.array(*features)))


def _fit_logistic_regression(
    bins: DataFrame, features: Sequence[str]
) -> LogisticRegressionModel:
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-6, tol=1e-5, maxIter=25
    )
    return estimator.fit(_with_features(bins, features))


def _validation_auc(bins: DataFrame, features: Sequence[str]) -> float:
    """Fit on the training bins and return the ROC AUC on the validation (``unseen``) bins."""
    model = _fit_logistic_regression(bins.filter(~F.col("unseen")), features)
    # Score with column expressions: serializing the model for tasks would include its session,
    # which fails once that session has observed rows.
    terms = [
        float(weight) * F.col(name)
        for name, weight in zip(features, model.coefficients)
    ]
    scored = bins.filter("unseen").withColumn(
        "rawPrediction", sum(terms, F.lit(model.intercept))
    )
    return BinaryClassificationEvaluator(weightCol="count").evaluate(scored)


@dataclass(frozen=True)
class FailureModel:
    """Logistic regression of window failure on log row count and log window length in hours."""

    intercept: float
    weights: tuple[tuple[str, float], ...] = ()

    @classmethod
    def fit(cls, examples: DataFrame) -> FailureModel:
        """Fit on examples binned by rounded feature values and weighted by count.

        Failures are rare, and overfitting would degrade the ranking. The length feature is kept
        only if it lowers the Bayesian information criterion (BIC) and also improves the AUC on a
        validation set of one third of the jobs.
        """
        bin_cols = [
            F.round(expr, 2).alias(name) for name, expr in _failure_features().items()
        ]
        label = F.col("ever_failed").cast("double").alias("label")
        is_validation = (F.pmod(F.xxhash64("job_id"), F.lit(3)) == 0).alias("unseen")
        bins = materialize(
            examples.groupBy(*bin_cols, label, is_validation).count(), "failure-cells"
        )
        class_counts = (
            bins.groupBy("unseen", "label").agg(F.sum("count").alias("count")).collect()
        )
        total = sum(row["count"] for row in class_counts)
        failed = sum(row["count"] for row in class_counts if row.label)
        if failed in (0, total):
            failure_rate = (failed + 0.5) / (total + 1)
            return cls(math.log(failure_rate / (1 - failure_rate)))

        def compute_bic(model: LogisticRegressionModel) -> float:
            deviance = 2 * total * model.summary.objectiveHistory[-1]
            return deviance + model.numFeatures * math.log(total)

        base_features = ("size",)
        all_features = ("size", "length")
        models = {
            cols: _fit_logistic_regression(bins, cols)
            for cols in (base_features, all_features)
        }
        can_validate = len(class_counts) == 4
        include_length = (
            can_validate
            and compute_bic(models[all_features]) < compute_bic(models[base_features])
            and _validation_auc(bins, all_features)
            > _validation_auc(bins, base_features)
        )
        cols = all_features if include_length else base_features
        model = models[cols]
        return cls(model.intercept, tuple(zip(cols, map(float, model.coefficients))))

    def risk(self) -> Column:
        """Return the probability that a window fails at least once; requires ``source_rows``."""
        features = _failure_features()
        terms = [weight * features[name] for name, weight in self.weights]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def weekday_factors(counts: DataFrame, history: TimeRange) -> list[float]:
    """Return day-of-week seasonality factors, Monday first, normalized to a mean of 1.

    Uses the median of the daily totals so that a spike or a missing day does not skew the factors.
    """
    totals = dict(counts.groupBy("trade_date").agg(F.sum("row_count")).collect())
    by_weekday: list[list[int]] = [[] for _ in range(7)]
    for day in history.days():
        by_weekday[day.weekday()].append(totals.get(day, 0))
    medians = [statistics.median(daily_totals or [0]) for daily_totals in by_weekday]
    mean = statistics.fmean(medians)
    return [median / mean if mean else 1.0 for median in medians]


def forecast_daily_rows(
    rows: DataFrame, history: TimeRange, days_ahead: int = 14, lookback_days: int = 28
) -> DataFrame:
    """Forecast daily ``predicted_rows`` for each dataset in ``history``, ``days_ahead`` days out.

    A dataset's level is its seasonally adjusted daily mean over the last ``lookback_days`` days.
    Weekly seasonality is pooled across all datasets, as most are too small to estimate it alone.
    """
    counts = materialize(daily_counts(rows, history), "daily-counts")
    factors = weekday_factors(counts, history)
    recent = history.days()[-lookback_days:]
    exposure = sum(factors[day.weekday()] for day in recent) or len(recent)
    recent_rows = F.when(
        F.col("trade_date") >= F.lit(recent[0]), F.col("row_count")
    ).otherwise(0)
    predicted = F.col("level") * F.get(F.lit(factors), F.weekday("trade_date"))
    return (
        counts.groupBy("dataset")
        .agg((F.sum(recent_rows) / exposure).alias("level"))
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(days_ahead))))
        .withColumn("trade_date", F.date_add(F.lit(history.last_day), F.col("ahead")))
        .select("dataset", "trade_date", predicted.alias("predicted_rows"))
    )
