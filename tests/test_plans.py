"""Check each plan that has a reference SQL query against that query's result."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.builders import get_physical_plan
from tests.comparison import assert_matches_sql
from tests.event_log import record_event_log

MODULES = "audits backfills bulk_loads estimates ledger planning repairs streams transfers".split()

# These operators compare every pair of rows or run Python code outside the JVM.
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def _collect_documented_plans() -> dict[str, tuple[Callable, str]]:
    plans_by_name = {}
    for module in MODULES:
        plan_module = import_module(f"windlass.plans.{module}")
        for constant, sql in vars(
            import_module(f"windlass.plans.{module}_sql")
        ).items():
            if constant.endswith("_SQL"):
                name = constant.removesuffix("_SQL").lower()
                plans_by_name[name] = (getattr(plan_module, name), sql)
    return plans_by_name


def _find_forbidden_operators(plan: str) -> list[str]:
    return [operator for operator in FORBIDDEN_OPERATORS if operator in plan]


DOCUMENTED_PLANS = _collect_documented_plans()


@pytest.fixture(scope="module")
def comparisons(
    request, spark, data_dir, awkward_dir, tmp_path_factory
) -> Iterator[dict[tuple, Future]]:
    """Run the selected comparisons concurrently, since each uses only one core on small tables.

    Jobs return only a report, so their intermediate query plans are checked at teardown.
    """
    data_dirs = {"sample": data_dir, "awkward": awkward_dir}

    def compare(name: str, tables: str) -> None:
        plan, sql = DOCUMENTED_PLANS[name]
        result_df = plan(spark.newSession(), data_dirs[tables])
        assert not _find_forbidden_operators(get_physical_plan(result_df))
        assert_matches_sql(result_df, sql, data_dirs[tables])

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    with record_event_log(spark, tmp_path_factory.mktemp("events")) as log:
        yield {
            (case["name"], case["tables"]): pool.submit(compare, **case)
            for case in selected
        }
        pool.shutdown(cancel_futures=True)
    assert next(log.plans(), None), "No plan was recorded"
    assert not [plan for plan in log.plans() if _find_forbidden_operators(plan)]


@pytest.mark.parametrize("name", DOCUMENTED_PLANS)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_plan_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
