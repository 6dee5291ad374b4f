"""SparkSession creation and the temporary config overrides applied during writes."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.extraJavaOptions": "-Duser.timezone=UTC",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.shuffle.partitions": "8",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def local_session(
    app_name: str,
    cores: int | str = "*",
    settings: Mapping[str, str] | None = None,
    task_attempts: int = 1,
) -> SparkSession:
    """Get or create a local session for development and tests. On a cluster, supply your own."""
    builder = SparkSession.builder.master(f"local[{cores},{task_attempts}]").appName(
        app_name
    )
    return builder.config(map={**_LOCAL_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Each thread should use its own session."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def parquet_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Write microsecond timestamps; Spark's default, INT96, has no statistics for data skipping."""
    return session_settings(
        spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    )
