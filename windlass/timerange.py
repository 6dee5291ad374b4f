"""Half-open UTC time ranges for job arguments and filters that support predicate pushdown."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from windlass.functions.conversion import BOUND_PATTERN
from windlass.functions.times import ntz_literal, timestamp_literal

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


def to_naive_utc(value: str | datetime) -> datetime:
    """Convert a datetime or an ISO 8601 string ending in ``Z`` to a naive UTC datetime.

    Naive inputs are assumed to be in UTC.
    """
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if value.tzinfo
            else value
        )
    if not isinstance(value, str) or not re.fullmatch(BOUND_PATTERN, value):
        raise ValueError(
            f"A bound must be written like 2025-01-01T00:00:00Z, not {value!r}"
        )
    return datetime.fromisoformat(value[:-1])


def utc_now() -> datetime:
    return to_naive_utc(datetime.now(timezone.utc))


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of ``day``."""
    return datetime(day.year, day.month, day.day)


@dataclass(frozen=True, order=True)
class TimeRange:
    """A ``[start, end)`` range of naive UTC datetimes. Use :meth:`of` to convert other inputs."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo or self.end.tzinfo:
            raise ValueError(
                "Bounds are naive UTC datetimes; TimeRange.of converts zoned ones"
            )
        if self.end <= self.start:
            raise ValueError(
                f"A range must end after it starts, not {self.start} to {self.end}"
            )

    @classmethod
    def of(cls, start: str | datetime, end: str | datetime) -> TimeRange:
        return cls(to_naive_utc(start), to_naive_utc(end))

    @property
    def key(self) -> str:
        """The window identifier used in error messages and manifests."""
        return f"{self.start.isoformat()}+00:00__{self.end.isoformat()}+00:00"

    @property
    def micros(self) -> tuple[int, int]:
        """The start and end in microseconds since the Unix epoch."""
        return (self.start - _EPOCH) // _MICROSECOND, (
            self.end - _EPOCH
        ) // _MICROSECOND

    @property
    def first_day(self) -> date:
        return self.start.date()

    @property
    def last_day(self) -> date:
        return (self.end - _MICROSECOND).date()

    def days(self) -> list[date]:
        """Return all UTC dates that overlap the range."""
        num_days = (self.last_day - self.first_day).days + 1
        return [self.first_day + timedelta(days=offset) for offset in range(num_days)]

    def contains(self, other: TimeRange) -> bool:
        return self.start <= other.start and other.end <= self.end

    def overlap(self, other: TimeRange) -> TimeRange:
        return TimeRange(max(self.start, other.start), min(self.end, other.end))

    def holds(self, time_col: Column | str, *, clock: bool = False) -> Column:
        """Return a predicate that checks whether ``time_col`` is within the range.

        Set ``clock`` for ``TIMESTAMP_NTZ`` columns.
        """
        time_col = F.col(time_col) if isinstance(time_col, str) else time_col
        to_literal = ntz_literal if clock else timestamp_literal
        return (time_col >= to_literal(self.start)) & (time_col < to_literal(self.end))


def merge_ranges(ranges: Iterable[TimeRange]) -> list[TimeRange]:
    """Merge overlapping and adjacent ranges and return them sorted by start time."""
    merged: list[TimeRange] = []
    for current in sorted(ranges):
        if merged and current.start <= merged[-1].end:
            merged[-1] = TimeRange(merged[-1].start, max(merged[-1].end, current.end))
        else:
            merged.append(current)
    return merged


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR in a balanced tree. Return a false literal if there are none."""
    conditions = list(conditions)
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:])


def in_ranges(
    time_col: Column | str, ranges: Iterable[TimeRange], *, clock: bool = False
) -> Column:
    """Return a predicate that checks whether ``time_col`` is within any of the ranges.

    Overlapping and adjacent ranges are merged into a single range check.
    """
    return any_of(
        time_range.holds(time_col, clock=clock) for time_range in merge_ranges(ranges)
    )
