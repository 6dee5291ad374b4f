"""Range bucketing in SQL that is portable across Spark and relational databases."""

from __future__ import annotations

from collections.abc import Sequence


def bucket_sql(value: str, boundaries: Sequence[object], offset: int = 0) -> str:
    """Build a CASE expression that finds the bucket index of ``value`` by binary search.

    ``boundaries`` must be SQL literals in ascending order. The index is ``offset`` plus the number
    of boundaries less than or equal to ``value``.
    """
    if not boundaries:
        return str(offset)
    mid = len(boundaries) // 2
    lower_sql = bucket_sql(value, boundaries[:mid], offset)
    upper_sql = bucket_sql(value, boundaries[mid + 1 :], offset + mid + 1)
    return (
        f"CASE WHEN {value} < {boundaries[mid]} THEN {lower_sql} ELSE {upper_sql} END"
    )
