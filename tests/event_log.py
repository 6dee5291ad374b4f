"""Capture Spark's event log for a block of code and read its query plans and task metrics."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

_LOG_NAME = "events"
_PLAIN_LOG_CONF = {
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
}


@dataclass(frozen=True)
class EventLog:
    path: Path

    def plans(self) -> Iterator[str]:
        """Yield the physical plan of every query, including those inside jobs and micro-batches."""
        for event in self._events("SparkListenerSQLExecutionStart"):
            yield event["physicalPlanDescription"]

    def rows_scanned(self) -> int:
        return sum(task["Input Metrics"]["Records Read"] for task in self._tasks())

    def rows_shuffled(self) -> int:
        return sum(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in self._tasks()
        )

    def bytes_shuffled(self) -> int:
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in self._tasks()
        )

    def most_rows_shuffled_to_a_task(self) -> int:
        return max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in self._tasks()
        )

    def most_tasks_in_a_stage(self) -> int:
        task_counts = Counter(
            event["Stage ID"] for event in self._events("SparkListenerTaskEnd")
        )
        return max(task_counts.values())

    def _tasks(self) -> Iterator[dict]:
        task_end_events = self._events("SparkListenerTaskEnd")
        return (
            event["Task Metrics"]
            for event in task_end_events
            if "Task Metrics" in event
        )

    def _events(self, event_type: str) -> Iterator[dict]:
        with self.path.open(encoding="utf-8") as lines:
            yield from (
                json.loads(line) for line in lines if f'{event_type}"' in line[:100]
            )


@contextmanager
def record_event_log(spark: SparkSession, folder: Path) -> Iterator[EventLog]:
    """Record a Spark event log in ``folder``. The log can be read after the context exits."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf()
    for name, value in _PLAIN_LOG_CONF.items():
        conf.set(name, value)
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        _LOG_NAME,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty(60_000)
    context.addSparkListener(listener)
    try:
        yield EventLog(folder / _LOG_NAME)
    finally:
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()
