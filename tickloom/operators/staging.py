"""Staging views that clean the stored trades and window metrics for all downstream models."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tickloom import schemas
from tickloom.functions.clock import SECOND, timestamp_sql, utc_date_sql
from tickloom.functions.prices import (
    PERCENT_DECIMALS,
    PRICE_DECIMALS,
    round_half_up_sql,
)
from tickloom.operators.series import period_sort_key

# Deduplication order: the version of a window that sorts highest by these columns is the most complete.
COMPLETENESS_ORDER = (
    "trade_count",
    "vwap",
    "volume",
    "price_min",
    "price_max",
    "price_open",
    "price_close",
    "price_change_pct",
    "window_start",
)

_AMOUNT_COLUMNS = (
    "vwap",
    "volume",
    "price_min",
    "price_max",
    "price_open",
    "price_close",
)
_ROUNDED_METRICS = {
    **{name: round_half_up_sql(name, PRICE_DECIMALS) for name in _AMOUNT_COLUMNS},
    "price_change_pct": round_half_up_sql("price_change_pct", PERCENT_DECIMALS),
    "price_range": round_half_up_sql("price_max - price_min", PRICE_DECIMALS),
}


class View(NamedTuple):
    """A SQL filter and projection, defined once for both DataFrames and catalog views."""

    condition: str
    columns: Mapping[str, str]

    def of(self, df: DataFrame) -> DataFrame:
        """Apply the filter and projection to a DataFrame."""
        return df.filter(self.condition).selectExpr(*self._selected())

    def sql(self, table: str) -> str:
        """Return the SQL query that defines this view over ``table``."""
        return (
            f"select {', '.join(self._selected())} from {table} where {self.condition}"
        )

    def _selected(self) -> list[str]:
        return [
            name if name == expr else f"{expr} as {name}"
            for name, expr in self.columns.items()
        ]


STAGED_TRADES = View(
    "price > 0 and quantity > 0",
    {
        "symbol": "symbol",
        "price": "price",
        "quantity": "quantity",
        "trade_value": "price * quantity",
        "is_buyer_market_maker": "is_buyer_market_maker",
        "traded_at": timestamp_sql("trade_time"),
        "event_at": timestamp_sql("event_time"),
        "trade_date": utc_date_sql("trade_time"),
    },
)
STAGED_METRICS = View(
    "vwap > 0",
    {
        name: _ROUNDED_METRICS.get(name, name)
        for name in (
            *schemas.METRIC.names[:-2],
            "price_range",
            "window_start",
            "window_end",
        )
    },
)


def stage_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a positive price and quantity, and derive their value, timestamps and trade date."""
    return STAGED_TRADES.of(trades)


def stage_metrics(metrics: DataFrame) -> DataFrame:
    """Keep windows with a positive VWAP, round their metrics and add the price range."""
    return STAGED_METRICS.of(metrics)


def round_metrics(metrics: DataFrame) -> DataFrame:
    """Round the metric columns and add ``price_range``, computed from the unrounded min and max prices."""
    return metrics.withColumns(
        {name: F.expr(expr) for name, expr in _ROUNDED_METRICS.items()}
    )


def filter_valid_trades(trades: DataFrame, time_col: str = "trade_time") -> DataFrame:
    """Keep trades with a non-null symbol and ``time_col``, and a positive price and quantity."""
    return trades.filter(
        f"symbol is not null and {time_col} is not null and price > 0 and quantity > 0"
    )


def filter_valid_windows(metrics: DataFrame) -> DataFrame:
    """Keep metric rows with a non-null symbol and window end, and a positive VWAP. Does not deduplicate."""
    return metrics.filter("symbol is not null and window_end is not null and vwap > 0")


def group_by_window(metrics: DataFrame) -> GroupedData:
    """Group rows by symbol and window end."""
    return metrics.groupBy(
        period_sort_key("unix_millis(window_end)", SECOND).alias("_key"),
        "symbol",
        "window_end",
    )


def most_complete(metrics: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the most complete row per symbol and window, plus any ``aggregates`` over all its versions."""
    best_version = F.max(struct(*COMPLETENESS_ORDER)).alias("best")
    grouped = group_by_window(metrics).agg(
        best_version, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    columns = (
        f"best.{name}" if name in COMPLETENESS_ORDER else name
        for name in schemas.METRIC.names
    )
    return grouped.select(*columns, *aggregates)


def deduplicate_windows(metrics: DataFrame) -> DataFrame:
    """Return one row per symbol and valid window, removing duplicates written by replays and restarts."""
    return most_complete(filter_valid_windows(metrics))
