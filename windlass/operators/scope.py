"""Validation that a ledger entry's ``dataset`` can be used as a row filter.

Bulk loads and audits filter rows by ``dataset``. A single backfill uses it only as a label, and its
windows cover all source rows. The ledger tracks which jobs are label-only and tags the entries it
returns with column metadata, so they are never mistaken for empty datasets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

LABELLED = "windlass.labelled"


class LabelOnlyDatasetError(ValueError):
    """Raised when windows would be joined to rows on a ``dataset`` that is only a label."""


def require_dataset_scope(entries: DataFrame) -> DataFrame:
    """Return ``entries`` unchanged, or raise if their ledger has label-only datasets."""
    if entries.schema["dataset"].metadata.get(LABELLED):
        raise LabelOnlyDatasetError(
            "This ledger has jobs that copy all rows under one label, which cannot be audited by "
            "dataset. Pass Ledger.read_by_dataset() for the other jobs, and use catch_up for these."
        )
    return entries
