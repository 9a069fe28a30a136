"""Analytics based on the volume-weighted average price (VWAP)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_millis

from tickloom.functions.clock import DAY, MINUTE, period_number
from tickloom.functions.prices import (
    PRICE_DECIMALS,
    round_columns,
    change_pct,
    return_pct,
    sentiment,
)
from tickloom.operators.series import join_asof, period_sort_key, aggregate_cumulative
from tickloom.operators.staging import (
    deduplicate_windows,
    filter_valid_trades,
    filter_valid_windows,
)

# Caps the time range of each symbol's window partitions, limiting skew from heavily traded symbols.
_RUNNING_SLICE_MS = 15 * MINUTE


def vwap_signal(metrics: DataFrame) -> DataFrame:
    """Classify each window as bullish or bearish by whether it closed above or below its VWAP."""
    return (
        deduplicate_windows(metrics)
        .withColumns(round_columns(PRICE_DECIMALS, "vwap", "price_close"))
        .select(
            "symbol",
            "window_end",
            "vwap",
            "price_close",
            change_pct("vwap", "price_close").alias("gap_pct"),
            sentiment("price_close", "vwap").alias("signal"),
        )
    )


def running_daily_vwap(trades: DataFrame) -> DataFrame:
    """Compute each symbol's cumulative VWAP since UTC midnight for every millisecond with trades."""
    increments = {
        "running_count": lit(1),
        "running_volume": col("quantity"),
        "running_turnover": expr("price * quantity"),
    }
    valid_trades = filter_valid_trades(trades).withColumns(
        {"day": period_number("trade_time", DAY), **increments}
    )
    slice_key = period_sort_key("trade_time", _RUNNING_SLICE_MS)
    return aggregate_cumulative(
        valid_trades,
        ["symbol", "day"],
        "trade_time",
        slice_key,
        F.sum,
        list(increments),
    ).selectExpr(
        "symbol",
        "timestamp_millis(trade_time) as traded_at",
        "running_count",
        "running_volume",
        "running_turnover / running_volume as running_vwap",
    )


def compute_trade_slippage(trades: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compute each trade's slippage against the VWAP of the latest window ending at or before the trade."""
    valid_trades = filter_valid_trades(trades).select("symbol", "trade_time", "price")
    # Column order matters: it makes the as-of join's tie-break pick the most complete version of a window.
    benchmarks = filter_valid_windows(metrics).select(
        "symbol", "window_end", "trade_count", "vwap"
    )
    # Round the window end up to a whole millisecond so that a window cannot match before it has ended.
    valid_from_ms = "(unix_micros(window_end) + 999) div 1000"
    return join_asof(valid_trades, "trade_time", benchmarks, valid_from_ms).select(
        "symbol",
        timestamp_millis("trade_time").alias("traded_at"),
        "price",
        "window_end",
        "vwap",
        return_pct("vwap", "price").alias("slippage_pct"),
    )
