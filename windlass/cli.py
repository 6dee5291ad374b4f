"""Command-line interface: ``python -m windlass COMMAND``."""

from __future__ import annotations

import argparse
import csv
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from windlass.config import Config, build_backfill, control_table
from windlass.jobs.backfill import Backfill
from windlass.jobs.catch_up import catch_up
from windlass.jobs.errors import BackfillError
from windlass.jobs.layout import compact_small_files
from windlass.jobs.workers import run_worker
from windlass.operators.ledger_reports import job_progress
from windlass.operators.transitions import pending_windows
from windlass.plans.index import all_plans
from windlass.schemas import BOUNDS
from windlass.storage import scratch_scope, store
from windlass.timerange import TimeRange, to_naive_utc, utc_now

JobCommand = Callable[[Backfill, argparse.Namespace], DataFrame]


def _run(job: Backfill, options: argparse.Namespace) -> DataFrame:
    job = replace(job, reclaim_running=options.reclaim_running)
    return job_progress(
        run_worker(job, *options.worker) if options.worker else job.run()
    )


def _catch_up(job: Backfill, options: argparse.Namespace) -> DataFrame:
    return job_progress(catch_up(job, options.as_of or utc_now()))


def _plan(job: Backfill, _options: argparse.Namespace) -> DataFrame:
    pending_df = pending_windows(job.windows(), job.entries())
    return pending_df.select(*BOUNDS, "prior_status", "fingerprint").orderBy(*BOUNDS)


def _status(job: Backfill, _options: argparse.Namespace) -> DataFrame:
    status_df = job.entries().select(
        *BOUNDS, "status", "src_row_count", "dst_row_count", "last_error"
    )
    return status_df.orderBy(*BOUNDS)


def _release(job: Backfill, options: argparse.Namespace) -> DataFrame:
    stale_after = timedelta(hours=options.hours)
    released = job.ledger.release_stuck(utc_now(), stale_after, job.own_entries())
    return released.entries.select(*BOUNDS, "started_at").orderBy(*BOUNDS)


def _compact(job: Backfill, _options: argparse.Namespace) -> DataFrame:
    job.ledger.compact()
    return compact_small_files(job.target).orderBy("partition_day")


def _import_ledger(job: Backfill, options: argparse.Namespace) -> DataFrame:
    job.ledger.seed(control_table(job.ledger.spark, options.config))
    return job_progress(job.entries())


def _deliver(result_df: DataFrame, options: argparse.Namespace) -> None:
    """Write the result as Parquet, or stream it to stdout as TSV one partition at a time."""
    if options.output:
        store(result_df, options.output)
        return
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(result_df.columns)
    writer.writerows(result_df.toLocalIterator())


def _run_job_command(command: JobCommand, options: argparse.Namespace) -> None:
    options.config = Config.from_file(options.config)
    spark = SparkSession.builder.appName(options.config.job_id).getOrCreate()
    _deliver(command(build_backfill(spark, options.config), options), options)


def _list_reports(_options: argparse.Namespace) -> None:
    for name, plan in all_plans().items():
        print(f"{name:<30}{inspect.getdoc(plan).splitlines()[0]}")


def _report(options: argparse.Namespace) -> None:
    plan = all_plans().get(options.name)
    if plan is None:
        raise ValueError(
            f"There is no report {options.name!r}; the command 'reports' lists them"
        )
    if options.range:
        if "span" not in inspect.signature(plan).parameters:
            raise ValueError(f"{options.name} takes no range")
        plan = partial(plan, span=TimeRange(*options.range))
    spark = SparkSession.builder.appName(options.name).getOrCreate()
    _deliver(plan(spark, options.data), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "windlass", description="Resumable, validated backfills."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        return subparser

    def add_job_command(
        name: str, action: JobCommand, summary: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, partial(_run_job_command, action), summary)
        subparser.add_argument(
            "-c", "--config", required=True, help="the job's YAML or JSON file"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result, as Parquet"
        )
        return subparser

    run_parser = add_job_command("run", _run, "load every window that is not done")
    run_parser.add_argument(
        "--reclaim-running", action="store_true", help="redo a killed run's windows"
    )
    run_parser.add_argument(
        "--worker", nargs=2, type=int, metavar=("INDEX", "COUNT"), help="share a job"
    )
    catch_up_parser = add_job_command(
        "catch-up", _catch_up, "load closed windows and reload changed ones"
    )
    catch_up_parser.add_argument(
        "--as-of", type=to_naive_utc, help="like 2025-04-01T00:00:00Z, or now"
    )
    add_job_command("plan", _plan, "list the windows that a run would load")
    add_job_command("status", _status, "list the job's ledger entries")
    release_parser = add_job_command(
        "release", _release, "fail stale claims, so that they are retried"
    )
    release_parser.add_argument(
        "--hours", type=float, default=6, help="how old a claim must be"
    )
    add_job_command(
        "compact", _compact, "merge small files of table and ledger while no job runs"
    )
    add_job_command(
        "import-ledger", _import_ledger, "fill an empty ledger from a control table"
    )

    add_command("reports", _list_reports, "list the ready-made reports and rehearsals")
    report_parser = add_command(
        "report", _report, "run one of them on a migration's tables"
    )
    report_parser.add_argument("name")
    report_parser.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    report_parser.add_argument(
        "--range", nargs=2, type=to_naive_utc, metavar=("START", "END")
    )
    report_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code.

    The code is 0 on success, 1 for a failed or skipped window, and 2 for invalid configuration.
    """
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("windlass").setLevel(logging.INFO)
    try:
        with scratch_scope():
            options.action(options)
    except (BackfillError, ValueError) as error:
        print(f"windlass: {error}", file=sys.stderr)
        return 1 if isinstance(error, BackfillError) else 2
    return 0
