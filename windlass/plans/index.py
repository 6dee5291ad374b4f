"""Registry of built-in jobs and reports, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from windlass.plans import (
    audits,
    backfills,
    bulk_loads,
    estimates,
    ledger,
    planning,
    repairs,
    streams,
    transfers,
)

# Ordered by migration stage.
MODULES = (
    planning,
    transfers,
    backfills,
    bulk_loads,
    ledger,
    audits,
    repairs,
    streams,
    estimates,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the plan modules' public functions whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
