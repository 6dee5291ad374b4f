"""Deduplication that keeps the latest version of each row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from windlass.frames import quoted_col
from windlass.schemas import TRADE_KEY

# Sort columns that determine the latest version of a trade, in order of precedence.
TRADE_RECENCY_COLUMNS = ("dispatcher_time", "trade_timestamp", "price", "volume")


def _is_sortable(field: StructField) -> bool:
    type_string = field.dataType.simpleString()
    return "map<" not in type_string and "variant" not in type_string


def max_row_by(
    schema: StructType, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Aggregate to the greatest row by ``order_by`` (nulls lowest), as a struct without ``keys``."""
    other_fields = [field for field in schema if field.name not in (*keys, *order_by)]
    row = F.struct(
        *map(quoted_col, order_by), *[quoted_col(field.name) for field in other_fields]
    )
    if all(map(_is_sortable, other_fields)):
        # Using the row as its own sort key shuffles it only once and breaks ties deterministically.
        return F.max(row)
    return F.max_by(row, F.struct(*map(quoted_col, order_by)))


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the greatest row by ``order_by`` for each key, with nulls sorting lowest.

    Unlike a ranking window, an aggregation reduces hot keys map-side before the shuffle.
    """
    latest = df.groupBy(*keys).agg(
        max_row_by(df.schema, keys, order_by).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*map(quoted_col, df.columns))


def trade_order_columns(schema: StructType) -> list[str]:
    """Return the recency columns, followed by the other sortable non-key columns as tiebreakers."""
    sortable_columns = [field.name for field in schema if _is_sortable(field)]
    return [
        *TRADE_RECENCY_COLUMNS,
        *[
            name
            for name in sortable_columns
            if name not in TRADE_KEY + TRADE_RECENCY_COLUMNS
        ],
    ]


def get_latest_trades(trades: DataFrame) -> DataFrame:
    """Return the latest row per trade, dropping duplicates, redeliveries and superseded versions."""
    return get_latest_rows(trades, TRADE_KEY, trade_order_columns(trades.schema))
