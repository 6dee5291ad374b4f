"""Run a backfill with multiple concurrent workers."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from windlass.jobs.backfill import Backfill
from windlass.operators.specs import OVERWRITE_PARTITIONS
from windlass.operators.windows import grid_span


def run_worker(job: Backfill, index: int, num_workers: int) -> DataFrame:
    """Run ``job`` as worker ``index`` of ``num_workers``. Workers may be separate applications.

    The ledger assigns each window to one worker. Each worker starts at a different offset in the
    time range to reduce claim contention, then picks up any remaining windows.
    """
    if (
        getattr(job.target, "grain", "day") != "day"
        or job.write_mode != OVERWRITE_PARTITIONS
    ):
        raise ValueError(
            "Concurrent workers must overwrite day partitions, which no two share"
        )
    if job.reclaim_running:
        raise ValueError(
            "Concurrent workers would take over each other's windows; give a lease"
        )
    span = grid_span(job.span)
    worker_job = replace(job, worker=job.worker or f"worker-{index}")
    return worker_job.run(
        begin_at=span.start + (span.end - span.start) * index / num_workers
    )


def run_workers(
    spark: SparkSession, build_job: Callable[[SparkSession], Backfill], num_workers: int
) -> None:
    """Run workers as threads in this application, re-raising the first failure in worker order.

    ``build_job`` creates the job for a given session.
    """
    run_in_threads(
        spark,
        lambda session, index: run_worker(build_job(session), index, num_workers),
        num_workers,
    )


def run_in_threads(
    spark: SparkSession, func: Callable[[SparkSession, int], object], num_threads: int
) -> None:
    """Call ``func(session, index)`` concurrently, re-raising the first failure in thread order.

    Each thread gets its own copy of ``spark`` and inherits the caller's job group and scheduler pool.
    """

    @inheritable_thread_target(spark)
    def run_in_new_session(index: int) -> None:
        session = spark.newSession()
        for name, value in spark.conf.getAll.items():
            if session.conf.isModifiable(name):
                session.conf.set(name, value)
        func(session, index)

    with ThreadPoolExecutor(num_threads) as pool:
        for future in [
            pool.submit(run_in_new_session, index) for index in range(num_threads)
        ]:
            future.result()
