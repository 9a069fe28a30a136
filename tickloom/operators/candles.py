"""OHLC candles and the chart series and tickers derived from them."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    timestamp_millis,
    try_divide,
)

from tickloom.functions.clock import DAY, HOUR, MINUTE, period_number
from tickloom.functions.prices import change_pct, direction
from tickloom.operators.series import aggregate_by_period, apply_trailing_window
from tickloom.operators.staging import filter_valid_trades
from tickloom.sources.folders import checkpoint_to_shared_folder

# Stored trades have no id, so ties within a millisecond are broken by ingestion time, then price.
TRADE_ORDER = ("trade_time", "ingested_at")
# Trade message fields needed to build bars and candles; decoding skips the others.
BAR_INPUTS = ("symbol", "price", "quantity", "trade_time")
OHLC_COLUMNS = ("open", "high", "low", "close")
VWAP = "try_divide(turnover, volume)"


def candle_aggregates(order_cols: Sequence[str] = TRADE_ORDER) -> list[Column]:
    """Return aggregates that build a candle from trades, ordering by ``order_cols`` then price for open and close."""
    sort_key = struct(*order_cols, "price")
    return [
        F.min(sort_key)["price"].alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(sort_key)["price"].alias("close"),
        F.sum("quantity").alias("volume"),
        expr("sum(price * quantity)").alias("turnover"),
        count("*").alias("trade_count"),
    ]


def candle_rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up non-overlapping candles into one longer candle."""
    return [
        min_by("open", "start_ms").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "start_ms").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("turnover").alias("turnover"),
        F.sum("trade_count").alias("trade_count"),
    ]


def build_candles(trades: DataFrame, period_ms: int, *extra_aggs: Column) -> DataFrame:
    """Aggregate valid trades into one candle per symbol and period of ``period_ms``, starting at ``start_ms``."""
    return aggregate_by_period(
        filter_valid_trades(trades),
        "trade_time",
        period_ms,
        *candle_aggregates(),
        *extra_aggs,
    )


def build_hourly_candles(trades: DataFrame) -> DataFrame:
    """Build hourly OHLCV candles for a candlestick chart."""
    return build_candles(trades, HOUR).selectExpr(
        "symbol",
        "timestamp_millis(start_ms) as hour",
        *OHLC_COLUMNS,
        "volume",
        "turnover",
        f"{VWAP} as vwap",
        "trade_count",
    )


def build_multi_resolution_candles(
    trades: DataFrame, bar_minutes: Sequence[int] = (1, 5, 15, 60, 240, 1440)
) -> DataFrame:
    """Build candles at several resolutions in one pass over the trades.

    The base candles are shuffled once, by a time span that no bar crosses, and rolled up within each partition.
    """
    base_candles = build_candles(trades, math.gcd(*bar_minutes) * MINUTE)
    bar_start = expr(
        f"timestamp_millis(start_ms - pmod(start_ms, bar_minutes * {MINUTE}L))"
    )
    return (
        base_candles.withColumn(
            "span", period_number("start_ms", math.lcm(*bar_minutes) * MINUTE)
        )
        .repartition("symbol", "span")
        .withColumn("bar_minutes", explode(lit(sorted(set(bar_minutes)))))
        .groupBy("symbol", "span", "bar_minutes", bar_start.alias("bar_start"))
        .agg(*candle_rollup_aggregates())
        .selectExpr(
            "bar_minutes",
            "symbol",
            "bar_start",
            *OHLC_COLUMNS,
            "volume",
            f"{VWAP} as vwap",
            "trade_count",
        )
    )


def build_gap_filled_candles(trades: DataFrame) -> DataFrame:
    """Build hourly candles from each symbol's first trade to the market's last, forward-filling gaps with the close."""
    hourly = checkpoint_to_shared_folder(build_candles(trades, HOUR).drop("turnover"))
    market_end_ms = hourly.agg(F.max("start_ms") + HOUR).scalar()
    next_start_ms = lead("start_ms").over(
        Window.partitionBy("symbol").orderBy("start_ms")
    )
    # Explode gaps in two steps so that a multi-year gap never becomes a single large array.
    chunk_ms = 1000 * HOUR
    return (
        hourly.withColumn("last_ms", coalesce(next_start_ms, market_end_ms) - HOUR)
        .withColumn(
            "from_ms", expr(f"explode(sequence(start_ms, last_ms, {chunk_ms}L))")
        )
        .withColumn("to_ms", least("last_ms", col("from_ms") + (chunk_ms - HOUR)))
        .withColumn("hour_ms", expr(f"explode(sequence(from_ms, to_ms, {HOUR}L))"))
        .withColumn("is_filled", expr("hour_ms > start_ms"))
        .selectExpr(
            "symbol",
            "timestamp_millis(hour_ms) as hour",
            *(f"if(is_filled, close, {name}) as {name}" for name in OHLC_COLUMNS),
            *(
                f"if(is_filled, 0, {name}) as {name}"
                for name in ("volume", "trade_count")
            ),
            "is_filled",
        )
    )


def compute_rolling_ticker(trades: DataFrame, hours: int = 24) -> DataFrame:
    """Compute ticker statistics over the trailing ``hours`` clock hours for each hour in which a symbol traded."""
    lookback_ms = (hours - 1) * HOUR

    def with_rolling_stats(hourly: DataFrame, window_spec: WindowSpec) -> DataFrame:
        frame = window_spec.rangeBetween(-lookback_ms, 0)
        agg_funcs = {
            "open": first,
            "high": F.max,
            "low": F.min,
            "volume": F.sum,
            "turnover": F.sum,
            "trade_count": F.sum,
        }
        return hourly.withColumns(
            {name: agg_func(name).over(frame) for name, agg_func in agg_funcs.items()}
        )

    return apply_trailing_window(
        build_candles(trades, HOUR),
        "start_ms",
        lookback_ms,
        30 * hours * HOUR,
        with_rolling_stats,
    ).select(
        "symbol",
        timestamp_millis("start_ms").alias("hour"),
        *OHLC_COLUMNS,
        "volume",
        expr(VWAP).alias("vwap"),
        "trade_count",
        change_pct("open", "close").alias("price_change_pct"),
    )


def hourly_top_movers(trades: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` symbols per hour by absolute open-to-close percentage change."""
    rank_window = Window.partitionBy("start_ms").orderBy(
        F.abs("price_change_pct").desc(), "symbol"
    )
    return (
        build_candles(trades, HOUR)
        .withColumn("price_change_pct", change_pct("open", "close"))
        .withColumn("row_no", row_number().over(rank_window))
        .filter(col("row_no") <= limit)
        .select(
            timestamp_millis("start_ms").alias("hour"),
            "row_no",
            "symbol",
            "open",
            "close",
            "price_change_pct",
            direction("open", "close").alias("direction"),
        )
    )


def symbol_summary(trades: DataFrame) -> DataFrame:
    """Build one all-time candle per symbol, with the symbol's share of market turnover."""
    daily = build_candles(
        trades,
        DAY,
        F.min("trade_time").alias("first_ms"),
        F.max("trade_time").alias("last_ms"),
    )
    totals = checkpoint_to_shared_folder(
        daily.groupBy("symbol").agg(
            timestamp_millis(F.min("first_ms")).alias("first_traded_at"),
            timestamp_millis(F.max("last_ms")).alias("last_traded_at"),
            *candle_rollup_aggregates(),
        )
    )
    return totals.select(
        "symbol",
        "first_traded_at",
        "last_traded_at",
        *OHLC_COLUMNS,
        "volume",
        "turnover",
        expr(VWAP).alias("vwap"),
        "trade_count",
        change_pct("open", "close").alias("price_change_pct"),
        try_divide("turnover", totals.agg(F.sum("turnover")).scalar()).alias(
            "turnover_share"
        ),
    )
