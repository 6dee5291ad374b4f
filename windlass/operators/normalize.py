"""Schema normalization for two timestamp columns and two decimal columns, resolved by name."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructField

from windlass.frames import quoted_col
from windlass.functions.conversion import has_value, to_decimal, to_timestamp
from windlass.schemas import TIMESTAMP, PRICE_TYPE, VOLUME_TYPE


@dataclass(frozen=True)
class TradeColumns:
    """Source names of the four columns to cast. Only ``time`` is required to exist.

    ``time_formats`` lists the source's timestamp string formats, if they differ from the default.
    """

    time: str = "trade_timestamp"
    dispatch: str = "dispatcher_time"
    price: str = "price"
    volume: str = "volume"
    time_formats: tuple[str, ...] = ()

    @property
    def time_types(self) -> dict[str, DataType]:
        return {self.time: TIMESTAMP, self.dispatch: TIMESTAMP}

    @property
    def number_types(self) -> dict[str, DataType]:
        return {self.price: PRICE_TYPE, self.volume: VOLUME_TYPE}

    @property
    def types(self) -> dict[str, DataType]:
        return self.time_types | self.number_types


STANDARD_COLUMNS = TradeColumns()


def require_columns(available: Sequence[str], required: Iterable[str]) -> None:
    """Raise ``ValueError`` if a required column is missing. Names are case-sensitive."""
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(
            f"The table lacks {missing}; its columns are {sorted(available)}"
        )


def cast_timestamps(
    frame: DataFrame, columns: TradeColumns = STANDARD_COLUMNS, *, lenient: bool = False
) -> DataFrame:
    """Cast the time columns to timestamps. Invalid values raise, or become null if ``lenient``."""
    return _convert(frame, columns.time_types, lenient, columns.time_formats)


def cast_decimals(
    frame: DataFrame, columns: TradeColumns = STANDARD_COLUMNS, *, lenient: bool = False
) -> DataFrame:
    """Cast price and volume to decimals.

    Invalid or overflowing values raise, or become null if ``lenient``.
    """
    return _convert(frame, columns.number_types, lenient)


def normalize_schema(
    frame: DataFrame, columns: TradeColumns = STANDARD_COLUMNS, *, lenient: bool = False
) -> DataFrame:
    """Require the event time column and cast the trade columns present, preserving column order."""
    require_columns(frame.columns, [columns.time])
    return _convert(frame, columns.types, lenient, columns.time_formats)


def lossy_cast_flags(
    frame: DataFrame, columns: TradeColumns = STANDARD_COLUMNS
) -> dict[str, Column]:
    """Return a flag per trade column in ``frame``, true where casting turns a value into null."""
    return {
        field.name: has_value(quoted_col(field.name), field.dataType)
        & converted.isNull()
        for field, converted in _build_conversions(
            frame, columns.types, columns.time_formats
        )
    }


def with_bad_columns(
    frame: DataFrame, columns: TradeColumns = STANDARD_COLUMNS
) -> DataFrame:
    """Add ``bad_columns``, listing each row's invalid columns. A null event time is invalid."""
    require_columns(frame.columns, [columns.time])
    flags = lossy_cast_flags(frame, columns)
    flags[columns.time] |= quoted_col(columns.time).isNull()
    invalid_names = [F.when(flag, name) for name, flag in flags.items()]
    return frame.withColumn("bad_columns", F.array_compact(F.array(*invalid_names)))


def _build_conversions(
    frame: DataFrame, target_types: dict[str, DataType], time_formats: Sequence[str]
) -> list[tuple[StructField, Column]]:
    conversions = []
    for name, target_type in target_types.items():
        if name not in frame.columns:
            continue
        field = frame.schema[name]
        if isinstance(target_type, DecimalType):
            conversions.append(
                (field, to_decimal(quoted_col(name), field.dataType, target_type))
            )
        else:
            conversions.append(
                (field, to_timestamp(quoted_col(name), field.dataType, time_formats))
            )
    return conversions


def _convert(
    frame: DataFrame,
    target_types: dict[str, DataType],
    lenient: bool,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    replacements = {}
    for field, converted in _build_conversions(frame, target_types, time_formats):
        if field.dataType == target_types[field.name]:
            continue
        replacements[field.name] = (
            converted if lenient else _raise_on_failed_cast(converted, field)
        )
    return frame.withColumns(replacements) if replacements else frame


def _raise_on_failed_cast(converted: Column, field: StructField) -> Column:
    value = quoted_col(field.name)
    message = F.concat(F.lit(f"Cannot convert {field.name}: "), value.cast("string"))
    return F.coalesce(
        converted, F.when(has_value(value, field.dataType), F.raise_error(message))
    )
