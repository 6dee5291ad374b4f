"""Timestamp and fixed-point number conversions. Values that cannot be converted become null."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from windlass.functions.times import ntz_to_timestamp, date_to_micros

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?"
_ZONE = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

BOUND_PATTERN = f"{_DATE}{_TIME}Z"

# Named time formats. ISO 8601 extends the default format with optional seconds and short offsets.
ISO_8601, EPOCH_MILLIS = "iso8601", "epoch_millis"
_MINUTE = r"[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SHORT_ZONE = r"[+-][0-9]{2}(?:[0-9]{2})?"
# Fields supported in custom formats, in the order they appear in the default format.
_DATETIME_FIELDS = ("yyyy", "MM", "dd", "HH", "mm", "ss")

# Magnitudes outside these limits round to zero or overflow in every decimal type.
_MIN_MAGNITUDE = 1e-39
_MAX_MAGNITUDE = 1e39


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_bound(text: Column) -> Column:
    """Parse a range bound, strictly ``YYYY-MM-DD(T| )HH:MM:SS[.fraction]Z``, as ``timestamp_ntz``."""
    return F.when(full_match(text, BOUND_PATTERN), text.try_cast("timestamp_ntz"))


def parse_time(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse ``YYYY-MM-DD[(T| )HH:MM:SS[.fraction][zone]]`` as a timestamp, defaulting to UTC.

    Surrounding spaces are trimmed and fractional seconds are truncated to microseconds.
    ``formats`` overrides the default format, and the first match is used. Each entry is
    ``iso8601``, ``epoch_millis`` (13 digits), or a pattern of ``yyyy``, ``MM``, ``dd`` and
    optionally ``HH``, ``mm``, ``ss``, such as ``dd/MM/yyyy HH:mm``.
    """
    text = F.trim(text)
    if formats:
        return F.coalesce(
            *[_parse_format(text, time_format) for time_format in formats]
        )
    text_with_zone = (
        F.when(full_match(text, _DATE + _TIME), F.concat(text, F.lit("Z")))
        .when(full_match(text, _DATE + _TIME + _ZONE), text)
        .when(full_match(text, _DATE), F.concat(text, F.lit("T00:00:00Z")))
    )
    return text_with_zone.try_cast("timestamp")


def _parse_format(text: Column, time_format: str) -> Column:
    if time_format == EPOCH_MILLIS:
        return F.when(
            full_match(text, "[0-9]{13}"), F.timestamp_millis(text.try_cast("long"))
        )
    if time_format == ISO_8601:
        short_zone_ts = F.when(
            full_match(text, _DATE + _TIME + _SHORT_ZONE), text.try_cast("timestamp")
        )
        text_with_seconds = F.when(
            full_match(text, _DATE + _MINUTE), F.concat(text, F.lit(":00"))
        )
        return F.coalesce(
            parse_time(F.coalesce(text_with_seconds, text)), short_zone_ts
        )
    parts = re.split(f"({'|'.join(_DATETIME_FIELDS)})", time_format)
    fields = parts[1::2]
    if len(set(fields)) < len(fields) or not set(fields) >= set(_DATETIME_FIELDS[:3]):
        raise ValueError(
            f"The time format {time_format!r} needs yyyy, MM and dd, each once"
        )
    pattern = "".join(
        f"(?<{part}>[0-9]{{{len(part)}}})" if index % 2 else re.escape(part)
        for index, part in enumerate(parts)
    )
    replacements = [
        f"${{{name}}}" if name in fields else "00" for name in _DATETIME_FIELDS
    ]
    normalized = F.regexp_replace(
        text, pattern, "{}-{}-{} {}:{}:{}".format(*replacements)
    )
    return F.when(full_match(text, pattern), parse_time(normalized))


def parse_decimal(text: Column, target_type: DecimalType) -> Column:
    """Parse a decimal with optional sign, point and exponent, rounding half away from zero.

    The magnitude is range-checked as a double first: ``1e-999999999`` is valid and rounds to zero,
    but expanding it exactly would take gigabytes.
    """
    magnitude = F.abs(text.try_cast("double"))
    sanitized = (
        F.when(~full_match(text, _NUMBER), F.lit(None))
        .when(magnitude < _MIN_MAGNITUDE, F.lit("0"))
        .when(magnitude < _MAX_MAGNITUDE, text)
    )
    return sanitized.try_cast(target_type)


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return F.when(full_match(text, "[+-]?[0-9]++"), text.try_cast("long"))


def to_timestamp(
    value: Column, source_type: DataType, time_formats: Sequence[str] = ()
) -> Column:
    """Convert any type to a timestamp, treating naive values as UTC and numbers as epoch seconds."""
    if isinstance(source_type, TimestampType):
        return value
    if isinstance(source_type, TimestampNTZType):
        return ntz_to_timestamp(value)
    if isinstance(source_type, DateType):
        return F.timestamp_micros(date_to_micros(value))
    if isinstance(source_type, StringType):
        return parse_time(value, time_formats)
    return value.try_cast("timestamp")


def to_decimal(
    value: Column, source_type: DataType, target_type: DecimalType
) -> Column:
    """Convert any type to ``target_type``, using the shortest decimal representation of floats."""
    if isinstance(source_type, (StringType, FloatType)):
        return parse_decimal(F.trim(value.cast("string")), target_type)
    if isinstance(source_type, DoubleType):
        is_large = (F.abs(value) > 2.0**53) & (F.abs(value) < _MAX_MAGNITUDE)
        shortest_decimal = _shortest_double_repr(value).try_cast(target_type)
        return F.when(is_large, shortest_decimal).otherwise(value.try_cast(target_type))
    return value.try_cast(target_type)


def _shortest_double_repr(value: Column) -> Column:
    """Return a double's shortest round-trip string. Above 2^53, Java 17 may print extra digits."""
    candidates = [F.format_string(f"%.{digits - 1}e", value) for digits in (15, 16, 17)]
    return F.coalesce(
        *[F.when(text.try_cast("double") == value, text) for text in candidates]
    )


def has_value(value: Column, source_type: DataType) -> Column:
    """Check whether a value is non-null. Floating-point NaN and infinity count as missing."""
    if isinstance(source_type, (FloatType, DoubleType)):
        return value.isNotNull() & (F.abs(value) < float("inf"))
    return value.isNotNull()
