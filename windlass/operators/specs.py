"""Validation and window planning for a table of job specifications."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlass.frames import ensure_parallelism
from windlass.functions.conversion import full_match, parse_bound
from windlass.functions.window_text import (
    format_bound,
    extraction_settings,
    fill_template,
    is_valid_template,
    template_format,
    window_fingerprint,
    window_key,
)
from windlass.operators.skew import lookup_join
from windlass.operators.windows import (
    DEFAULT_CHUNK_DAYS,
    MONTHLY_CHUNKS,
    monthly_chunk_windows,
)
from windlass.schemas import JOB_KEY
from windlass.storage import materialize

APPEND = "append"
OVERWRITE_PARTITIONS = "overwrite_partitions"
WRITE_MODES = (OVERWRITE_PARTITIONS, APPEND)

# Settings that a job requires even when the caller supplies its source and destination.
_RUN_SETTINGS = ("job_id", "dataset", "window_mode", "chunk_days", "write_mode")


def require_write_mode(write_mode: str) -> None:
    if write_mode not in WRITE_MODES:
        raise ValueError(
            f"write_mode must be one of {list(WRITE_MODES)}, not {write_mode!r}"
        )


def spec_chunk_days() -> Column:
    return F.coalesce("chunk_days", F.lit(DEFAULT_CHUNK_DAYS))


def spec_settings() -> Column:
    """Return the spec's extraction settings in the form used for window fingerprints."""
    names = ("jdbc_url", "db_user", "driver", "fetch_size", "query_template")
    return extraction_settings(*map(F.col, names))


def parse_ranges(specs: DataFrame) -> DataFrame:
    """Add ``range_start`` and ``range_end``, each null unless its text is a valid UTC bound."""
    return specs.withColumns(
        {
            "range_start": parse_bound(F.col("start_text")),
            "range_end": parse_bound(F.col("end_text")),
        }
    )


def validate_ranges(specs: DataFrame) -> DataFrame:
    """Add the parsed bounds, ``is_valid`` and the first ``reason`` the range fails validation."""
    start = F.col("start_text")
    end = F.col("end_text")
    reason = (
        F.when(start.isNull() | end.isNull(), "missing")
        .when(~start.endswith("Z") | ~end.endswith("Z"), "not_utc")
        .when(F.col("range_start").isNull() | F.col("range_end").isNull(), "malformed")
        .when(F.col("range_end") <= F.col("range_start"), "not_increasing")
    )
    return parse_ranges(specs).withColumns(
        {"is_valid": reason.isNull(), "reason": reason}
    )


def _setting_checks() -> dict[str, Column]:
    """Return the validation predicate for each setting. A null result counts as a failure."""
    return {
        "job_id": F.col("job_id") != "",
        "dataset": F.col("dataset") != "",
        "window_mode": F.col("window_mode") == MONTHLY_CHUNKS,
        "chunk_days": spec_chunk_days() > 0,
        "source_type": F.col("source_type") == "jdbc",
        "jdbc_url": F.col("jdbc_url") != "",
        "db_user": F.col("db_user") != "",
        "query_template": is_valid_template(F.col("query_template")),
        "target_table": full_match(F.col("target_table"), r"[^.]++\.[^.]++\.[^.]++"),
        "write_mode": F.col("write_mode").isNull()
        | F.col("write_mode").isin(*WRITE_MODES),
    }


def setting_faults(names: Iterable[str] | None = None) -> Column:
    """Return the names of the row's invalid settings, checking only ``names`` if given."""
    checks = _setting_checks()
    failures = [
        F.when(~checks[name].eqNullSafe(True), name) for name in names or checks
    ]
    return F.array_compact(F.array(*failures))


def validate_job_specs(specs: DataFrame) -> DataFrame:
    """Add ``faults`` (the invalid settings) and ``superseded`` (the job has a newer spec)."""
    latest_spec_ids = specs.groupBy(*JOB_KEY).agg(F.max("spec_id").alias("_newest"))
    is_superseded = F.coalesce(F.col("spec_id") < F.col("_newest"), F.lit(False))
    return (
        lookup_join(specs, latest_spec_ids, JOB_KEY, "left")
        .withColumns({"faults": setting_faults(), "superseded": is_superseded})
        .drop("_newest")
    )


def with_runnable_flag(specs: DataFrame) -> DataFrame:
    """Add the parsed range and ``runnable``, true if job key, grid, write mode and range are valid."""
    is_runnable = F.col("is_valid") & (F.size(setting_faults(_RUN_SETTINGS)) == 0)
    return validate_ranges(specs).withColumn("runnable", is_runnable)


def planned_windows(specs: DataFrame) -> DataFrame:
    """Return each spec's windows, skipping specs with an invalid mode, chunk size or bound."""
    chunked_specs = parse_ranges(specs).filter(F.col("window_mode") == MONTHLY_CHUNKS)
    return monthly_chunk_windows(chunked_specs, spec_chunk_days())


def window_manifest(specs: DataFrame) -> DataFrame:
    """Return the planned windows with their ``window_key`` and extraction ``fingerprint``."""
    windows = planned_windows(
        ensure_parallelism(specs).withColumn("_settings", spec_settings())
    )
    manifest_columns = {
        "window_key": window_key(),
        "fingerprint": window_fingerprint(F.col("_settings")),
    }
    return windows.withColumns(manifest_columns).drop("_settings")


def window_query_texts(specs: DataFrame) -> DataFrame:
    """Return the planned windows with their rendered SQL in ``query_text``, without running it."""
    specs_with_format = ensure_parallelism(specs).withColumn(
        "_format", template_format(F.col("query_template"))
    )
    start = format_bound("range_start", "Z")
    end = format_bound("range_end", "Z")
    query_text = fill_template(F.col("_format"), start, end)
    return (
        planned_windows(specs_with_format)
        .withColumn("query_text", query_text)
        .drop("_format")
    )


def shared_target_days(specs: DataFrame) -> DataFrame:
    """Find current, runnable specs that load the same target table and days as another job.

    Appending on ``shared_days`` duplicates rows. ``erasure_days`` are the shared days on which jobs
    load different datasets and at least one overwrites, so the last to run can delete the others'
    data. Jobs are counted per table and day, which avoids a pairwise self-join.
    """
    current_specs = with_runnable_flag(validate_job_specs(specs)).filter(
        F.col("runnable") & ~F.col("superseded") & F.col("target_table").isNotNull()
    )
    is_overwrite = ~F.col("write_mode").eqNullSafe(APPEND)
    day = F.col("range_start").cast("date")
    join_keys = ["target_table", "day"]
    spec_days = monthly_chunk_windows(current_specs, 1).select(
        "spec_id",
        "dataset",
        "target_table",
        day.alias("day"),
        is_overwrite.alias("overwrites"),
    )
    risks_data_loss = F.bool_or("overwrites") & (F.min("dataset") != F.max("dataset"))
    daily_loads = spec_days.groupBy(*join_keys).agg(
        F.count("*").alias("jobs"), risks_data_loss.alias("erases")
    )
    return (
        lookup_join(
            spec_days,
            materialize(daily_loads.filter(F.col("jobs") > 1), "shared-days"),
            join_keys,
        )
        .groupBy("spec_id", "target_table")
        .agg(
            F.count("*").alias("shared_days"),
            F.count_if("erases").alias("erasure_days"),
            F.min("day").alias("first_shared_day"),
            F.max("jobs").alias("most_jobs"),
        )
    )
