"""The three marts behind the dashboard: hourly bars, the activity heatmap and the top movers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc_nulls_last,
    lit,
    min_by,
    row_number,
    struct,
    timestamp_millis,
    when,
)

from tickloom.functions.clock import HOUR, day_of_week, hour_of_day, period_start
from tickloom.functions.prices import (
    DISPLAY_DECIMALS,
    PRICE_DECIMALS,
    round_columns,
    change_pct,
    direction,
    round_half_up,
)
from tickloom.operators.candles import VWAP
from tickloom.operators.series import with_row_numbers
from tickloom.operators.staging import (
    COMPLETENESS_ORDER,
    STAGED_TRADES,
    round_metrics,
    filter_valid_windows,
)

# Price change is measured from the open this many windows before the latest one.
LOOKBACK_WINDOWS = 4


def compute_hourly_totals(staged_trades: DataFrame) -> DataFrame:
    """Compute unrounded totals per symbol and UTC hour, the input to both trade marts."""
    hour = timestamp_millis(period_start("unix_millis(traded_at)", HOUR))
    return staged_trades.groupBy("symbol", hour.alias("hour")).agg(
        count("*").alias("trade_count"),
        F.sum("quantity").alias("volume"),
        F.sum("trade_value").alias("turnover"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        F.sum("price").alias("price_total"),
    )


def compute_hourly_summaries(trades: DataFrame) -> DataFrame:
    """Aggregate stored trades like ``compute_hourly_totals``, adding a ``row_count`` that includes invalid trades."""
    is_valid = F.expr(STAGED_TRADES.condition)
    measure_exprs = {"volume": "quantity", "turnover": "price * quantity"}
    measure_exprs |= dict.fromkeys(("low", "high", "price_total"), "price")
    per_trade_totals = trades.select(
        "symbol",
        timestamp_millis(period_start("trade_time", HOUR)).alias("hour"),
        when(is_valid, 1).otherwise(0).alias("trade_count"),
        *(
            when(is_valid, F.expr(expr)).alias(name)
            for name, expr in measure_exprs.items()
        ),
        lit(1).alias("row_count"),
    )
    return merge_hourly_totals(per_trade_totals)


def merge_hourly_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per symbol and hour."""
    agg_funcs = {
        name: {"low": F.min, "high": F.max}.get(name, F.sum)
        for name in partial_totals.drop("symbol", "hour").columns
    }
    return partial_totals.groupBy("symbol", "hour").agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )


def build_hourly_bars(totals: DataFrame) -> DataFrame:
    """Build the hourly mart by rounding the output of ``compute_hourly_totals`` and adding each hour's VWAP."""
    rounded_cols = round_columns(PRICE_DECIMALS, "volume", "turnover", "low", "high")
    return totals.withColumns(
        {**rounded_cols, "vwap": round_half_up(VWAP, PRICE_DECIMALS)}
    ).drop("price_total")


def build_volume_heatmap(staged_trades: DataFrame) -> DataFrame:
    """Build the heatmap mart of activity per symbol, UTC hour of day and weekday. Also supports streaming input."""
    per_trade_totals = staged_trades.selectExpr(
        "symbol",
        "traded_at as hour",
        "1L as trade_count",
        "quantity as volume",
        "price as price_total",
    )
    return build_heatmap_from_totals(per_trade_totals)


def build_heatmap_from_totals(totals: DataFrame) -> DataFrame:
    """Build the heatmap mart from the output of ``compute_hourly_totals``, avoiding a second pass over the trades."""
    hour_ms = "unix_millis(hour)"
    return totals.groupBy(
        "symbol",
        hour_of_day(hour_ms).alias("hour_of_day"),
        day_of_week(hour_ms).alias("day_of_week"),
    ).agg(
        F.sum("trade_count").alias("trade_count"),
        round_half_up("sum(volume)", DISPLAY_DECIMALS).alias("volume"),
        round_half_up("sum(price_total) / sum(trade_count)", PRICE_DECIMALS).alias(
            "avg_price"
        ),
    )


def latest_window_order() -> list[Column]:
    """Return the sort order for a symbol's stored windows: latest first, then most complete version first."""
    return [desc_nulls_last(name) for name in ("window_end", *COMPLETENESS_ORDER)]


def get_latest_windows(metrics: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` valid rows per symbol with a 1-based ``recency`` rank. Duplicates count separately.

    Spark applies the limit in every task before the shuffle, so a symbol with many rows costs no more to rank.
    """
    recency = row_number().over(
        Window.partitionBy("symbol").orderBy(*latest_window_order())
    )
    return (
        filter_valid_windows(metrics)
        .withColumn("recency", recency)
        .filter(col("recency") <= limit)
    )


def top_movers(metrics: DataFrame, lookback: int = LOOKBACK_WINDOWS) -> DataFrame:
    """Build the movers mart: each symbol's latest window and its price change since an earlier window's open.

    Symbols with fewer than ``lookback`` earlier rows are excluded.
    """
    latest = min_by(struct("window_end", *COMPLETENESS_ORDER), "recency")
    latest_with_earlier_open = (
        get_latest_windows(metrics, lookback + 1)
        .groupBy("symbol")
        .agg(
            latest.alias("latest"),
            round_half_up("max_by(price_open, recency)", PRICE_DECIMALS).alias(
                "earlier_open"
            ),
            count("*").alias("windows"),
        )
        .filter(col("windows") > lookback)
        .select("symbol", "latest.*", "earlier_open")
    )
    return (
        round_metrics(latest_with_earlier_open)
        .withColumn("price_change_pct", change_pct("earlier_open", "price_close"))
        .select(
            "symbol",
            "vwap",
            "volume",
            "trade_count",
            "price_min",
            "price_max",
            "price_range",
            "window_start",
            "window_end",
            "price_change_pct",
            F.abs("price_change_pct").alias("abs_change_pct"),
            direction("earlier_open", "price_close").alias("direction"),
        )
    )


def top_movers_order() -> list[Column]:
    """Return the display order for movers: largest absolute change first, then symbol."""
    return [desc_nulls_last("abs_change_pct"), asc("symbol")]


def latest_window_movers(metrics: DataFrame) -> DataFrame:
    """Rank symbols by the absolute price change stored in their latest window."""
    latest = round_metrics(get_latest_windows(metrics, 1)).select(
        "symbol",
        "window_end",
        "vwap",
        "volume",
        "trade_count",
        "price_change_pct",
        F.abs("price_change_pct").alias("abs_change_pct"),
        direction("0", "price_change_pct").alias("direction"),
    )
    return with_row_numbers(latest, *top_movers_order())
