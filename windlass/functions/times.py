"""UTC date and time arithmetic on columns, independent of the session time zone.

Row timestamps use ``timestamp``, while window bounds use ``timestamp_ntz`` in UTC. A direct cast
between the two would apply the session time zone, so conversions go through microseconds since
the Unix epoch.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MAX_MONTH_DAYS = 31


def floor_to(value: Column, unit: Column | int) -> Column:
    """Round the integer ``value`` down to a multiple of ``unit``."""
    return value - F.pmod(value, F.lit(unit))


def floor_div(value: Column, unit: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", floor_to(value, unit), F.lit(unit))


def ntz_literal(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a naive UTC datetime."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def timestamp_literal(moment: datetime) -> Column:
    """Create a ``timestamp`` literal from a naive UTC datetime."""
    return F.lit(f"{moment.isoformat()}Z").cast("timestamp")


def ntz_to_micros(clock: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to epoch microseconds."""
    clock = F.col(clock) if isinstance(clock, str) else clock
    seconds = (clock - ntz_literal(datetime(1970, 1, 1))).cast("decimal(20,6)")
    return (seconds * SECOND).cast("long")


def micros_to_ntz(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", micros, ntz_literal(datetime(1970, 1, 1)))


def ntz_to_timestamp(clock: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a ``timestamp``."""
    return F.timestamp_micros(ntz_to_micros(clock))


def timestamp_to_ntz(timestamp: Column | str) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return micros_to_ntz(F.unix_micros(timestamp))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(timestamp), DAY).cast("int"))


def date_to_micros(day: Column | str) -> Column:
    """Convert a date to epoch microseconds at midnight UTC."""
    return F.unix_date(day).cast("long") * DAY


def window_first_day(day: Column | str, chunk_days: Column | int) -> Column:
    """Compute the start date of the monthly chunk containing ``day``, without a join."""
    return F.date_sub(day, ((F.dayofmonth(day) - 1) % chunk_days).cast("int"))


def window_end_day(first_day: Column | str, chunk_days: Column | int) -> Column:
    """Compute the exclusive end date of the monthly chunk starting on ``first_day``."""
    capped_days = F.least(F.lit(chunk_days), F.lit(MAX_MONTH_DAYS)).cast("int")
    return F.least(
        F.date_add(first_day, capped_days), F.date_add(F.last_day(first_day), 1)
    )
