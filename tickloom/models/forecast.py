"""Day-ahead forecasts of each symbol's hourly trade count, based on daily seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    try_divide,
)

from tickloom.functions.clock import HOUR, period_number
from tickloom.operators.staging import filter_valid_trades
from tickloom.sources.folders import checkpoint_to_shared_folder

# Maximum combined weight of the two adjacent hours. At this cap, all three hours are weighted equally.
_MAX_SMOOTHING = 2 / 3


def forecast_hourly_activity(trades_df: DataFrame) -> DataFrame:
    """Forecast the last 24 hours of ``trades_df`` from earlier data, returning forecast and actual counts."""
    hour_no = period_number("trade_time", HOUR).alias("hour_no")
    hourly_df = checkpoint_to_shared_folder(
        filter_valid_trades(trades_df).groupBy("symbol", hour_no).count()
    )
    first_hour = (hourly_df.agg(F.max("hour_no")).first()[0] or 0) - 23
    actual_df = hourly_df.filter(col("hour_no") >= first_hour)
    return (
        forecast_day_ahead(hourly_df, first_hour)
        .join(actual_df, ["symbol", "hour_no"], "left")
        .selectExpr(
            "symbol",
            f"timestamp_millis(hour_no * {HOUR}) as hour",
            "coalesce(count, 0) as actual_count",
            "forecast_count",
        )
    )


def forecast_day_ahead(hourly_df: DataFrame, first_hour: int) -> DataFrame:
    """Compute each symbol's ``forecast_count`` for the 24 hours starting at ``first_hour`` from its earlier counts.

    Hours are numbered from the epoch. Each forecast is the historical hour-of-day mean, shrunk toward
    the average of the two adjacent hours by the fraction of the difference explained by sampling noise.
    This smooths the profiles of bursty symbols while preserving the sharp peaks of regular ones.
    """
    symbol_window = Window.partitionBy("symbol")
    ordered_window = symbol_window.orderBy("hour_no")
    prev_mean = coalesce(
        lag("mean").over(ordered_window), max_by("mean", "hour_no").over(symbol_window)
    )
    next_mean = coalesce(
        lead("mean").over(ordered_window), min_by("mean", "hour_no").over(symbol_window)
    )
    shrinkage = try_divide(
        F.sum("noise").over(symbol_window), F.sum(F.pow("pull", 2)).over(symbol_window)
    )
    forecast = col("mean") + least(shrinkage, lit(_MAX_SMOOTHING)) * col("pull")
    return (
        _compute_hour_of_day_stats(
            hourly_df.filter(col("hour_no") < first_hour), first_hour
        )
        .withColumn("pull", (prev_mean + next_mean) / 2 - col("mean"))
        .select("symbol", "hour_no", forecast.alias("forecast_count"))
    )


def _compute_hour_of_day_stats(history_df: DataFrame, first_hour: int) -> DataFrame:
    """Compute the hour-of-day ``mean`` count and the variance of that mean (``noise``) for each forecast hour.

    A symbol's history starts at its first trade; later hours without trades count as zero.
    """
    forecast_hour = expr(f"{first_hour}L + pmod(hour_no - ({first_hour}L), 24)").alias(
        "coming"
    )
    return (
        history_df.groupBy("symbol", forecast_hour)
        .agg(
            expr("(sum(count) as total, sum(pow(count, 2)) as squares) as sums"),
            F.min("hour_no").alias("since"),
        )
        .groupBy("symbol")
        .agg(
            expr("map_from_entries(collect_list((coming, sums))) as by_hour"),
            F.min("since").alias("since"),
        )
        .withColumn(
            "hour_no", expr(f"explode(sequence({first_hour}L, {first_hour + 23}L))")
        )
        .selectExpr(
            "*",
            "try_element_at(by_hour, hour_no) as sums",
            "greatest((hour_no - since) div 24, 1) as days",
        )
        .selectExpr("*", "coalesce(sums.total, 0) / days as mean")
        .selectExpr(
            "*",
            "if(days > 1, (sums.squares / days - mean * mean) / (days - 1), mean * mean) as noise",
        )
        .select("symbol", "hour_no", "mean", "noise")
    )
