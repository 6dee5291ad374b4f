"""Downsample trades to OHLCV price bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windlass.functions.times import HOUR, floor_to
from windlass.schemas import SUM_TYPE


def price_bars(trades: DataFrame, bar_micros: int = HOUR) -> DataFrame:
    """Compute open, high, low, close, volume and VWAP per symbol and bar.

    Trades without a symbol or without a positive price and volume are dropped. As long as the bar
    interval divides a day evenly, no bar crosses a load window boundary.
    """
    price, volume = F.col("price"), F.col("volume")
    bar_start = F.timestamp_micros(
        floor_to(F.unix_micros("trade_timestamp"), bar_micros)
    )
    sort_key = F.struct("trade_timestamp", "trade_id", "price")
    turnover = F.sum(price.cast("double") * volume.cast("double"))
    return (
        trades.filter(F.col("symbol").isNotNull() & (price > 0) & (volume > 0))
        .groupBy("symbol", bar_start.alias("bar_start"))
        .agg(
            F.min(sort_key)["price"].alias("open_price"),
            F.max(price).alias("high_price"),
            F.min(price).alias("low_price"),
            F.max(sort_key)["price"].alias("close_price"),
            F.sum(volume).cast(SUM_TYPE).alias("volume_sum"),
            F.count("*").alias("trade_count"),
            (turnover / F.sum(volume).cast("double")).alias("vwap"),
        )
    )
