"""Trading activity metrics: order flow, peak hours, volume surges and the largest trades."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, timestamp_millis

from tickloom.functions.clock import (
    DAY,
    HOUR,
    day_of_week,
    hour_of_day,
    period_start,
    utc_date,
)
from tickloom.functions.prices import DISPLAY_DECIMALS, PRICE_DECIMALS, round_half_up
from tickloom.operators.series import period_sort_key
from tickloom.operators.staging import filter_valid_trades

# Predicates for the aggressor (taker) side. When the buyer is the market maker, the seller is the aggressor.
SIDE_CONDITIONS = {
    "buy": "not is_buyer_market_maker",
    "sell": "is_buyer_market_maker",
    "unknown": "is_buyer_market_maker is null",
}
IMBALANCE = "try_divide(buy_volume - sell_volume, buy_volume + sell_volume)"


def side_volume_aggregates() -> list[Column]:
    """Return aggregate expressions that sum the traded quantity for each aggressor side."""
    return [
        expr(f"sum(if({condition}, quantity, 0))").alias(f"{side}_volume")
        for side, condition in SIDE_CONDITIONS.items()
    ]


def aggressor_volume(trades_df: DataFrame) -> DataFrame:
    """Compute each symbol's hourly trade count and volume by aggressor side, and its order-flow imbalance."""
    count_exprs = [
        expr(f"count_if({condition})").alias(f"{side}_count")
        for side, condition in SIDE_CONDITIONS.items()
    ]
    return (
        filter_valid_trades(trades_df)
        .groupBy(
            "symbol", timestamp_millis(period_start("trade_time", HOUR)).alias("hour")
        )
        .agg(*count_exprs, *side_volume_aggregates())
        .withColumn("imbalance", round_half_up(IMBALANCE, PRICE_DECIMALS))
    )


def find_peak_hours(trades_df: DataFrame, limit: int = 3) -> DataFrame:
    """Return each symbol's top ``limit`` hours of the week by volume, with their share of its total volume."""
    symbol_window = Window.partitionBy("symbol")
    hour_of_week_cols = (
        day_of_week("trade_time").alias("day_of_week"),
        hour_of_day("trade_time").alias("hour_of_day"),
    )
    return (
        filter_valid_trades(trades_df)
        .groupBy("symbol", *hour_of_week_cols)
        .agg(F.sum("quantity").alias("traded"))
        .withColumn("volume", round_half_up("traded", DISPLAY_DECIMALS))
        .select(
            "symbol",
            row_number()
            .over(symbol_window.orderBy(desc("volume"), "day_of_week", "hour_of_day"))
            .alias("row_no"),
            "day_of_week",
            "hour_of_day",
            "volume",
            (col("traded") / F.sum("traded").over(symbol_window)).alias("volume_share"),
        )
        .filter(col("row_no") <= limit)
    )


def detect_volume_surges(
    trades_df: DataFrame, days: int = 7, factor: float = 3.0
) -> DataFrame:
    """Return hours whose volume exceeds ``factor`` times the mean for that hour of day over the previous ``days``.

    A symbol is evaluated only once it has a full lookback period of history. Hours without trades count as zero.
    """
    lookback_ms = days * DAY
    same_hour_window = (
        Window.partitionBy("symbol", hour_of_day("start_ms"))
        .orderBy("start_ms")
        .rangeBetween(-lookback_ms, -1)
    )
    return (
        filter_valid_trades(trades_df)
        .groupBy("symbol", period_start("trade_time", HOUR).alias("start_ms"))
        .agg(F.sum("quantity").alias("volume"))
        .withColumn(
            "age",
            col("start_ms") - F.min("start_ms").over(Window.partitionBy("symbol")),
        )
        .withColumn("baseline", F.sum("volume").over(same_hour_window) / days)
        .withColumn(
            "ratio", round_half_up("try_divide(volume, baseline)", DISPLAY_DECIMALS)
        )
        .filter((col("age") >= lookback_ms) & (col("ratio") > factor))
        .selectExpr(
            "symbol",
            "timestamp_millis(start_ms) as hour",
            "volume",
            "baseline",
            "ratio",
        )
    )


def largest_trades(trades_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` trades by value for each symbol and UTC day. Only top-N candidates are shuffled."""
    rank_window = Window.partitionBy(
        period_sort_key("trade_time", DAY), "symbol", "trade_date"
    ).orderBy(desc("trade_value"), "trade_time", "price", "quantity")
    return (
        filter_valid_trades(trades_df)
        .withColumns(
            {
                "trade_date": utc_date("trade_time"),
                "trade_value": expr("price * quantity"),
            }
        )
        .withColumn("row_no", row_number().over(rank_window))
        .filter(col("row_no") <= limit)
        .withColumn("traded_at", timestamp_millis("trade_time"))
        .select(
            "symbol",
            "trade_date",
            "row_no",
            "traded_at",
            "price",
            "quantity",
            "trade_value",
        )
    )
