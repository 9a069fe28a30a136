"""Estimate the one-minute price impact of order-flow imbalance for each symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, regr_intercept, regr_slope, when

from tickloom.functions.clock import MINUTE
from tickloom.functions.prices import PRICE_DECIMALS, round_columns, return_pct
from tickloom.operators.activity import IMBALANCE, side_volume_aggregates
from tickloom.operators.candles import build_candles


def fit_price_impact(trades_df: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Fit a least-squares regression of one-minute percent returns on order-flow imbalance for each symbol.

    All regression outputs are null if the imbalance is constant, and ``r_squared`` is null if the return is constant.
    """
    candles_df = build_candles(
        trades_df.filter("is_buyer_market_maker is not null"),
        MINUTE,
        *side_volume_aggregates()
    )
    x_varies, y_varies = (F.min(name) < F.max(name) for name in ("x", "y"))
    r_squared = expr("try_divide(pow(covar_pop(y, x), 2), var_pop(x) * var_pop(y))")
    return (
        candles_df.select(
            "symbol", expr(IMBALANCE).alias("x"), return_pct("open", "close").alias("y")
        )
        .groupBy("symbol")
        .agg(
            count("*").alias("minute_count"),
            when(x_varies, regr_slope("y", "x")).alias("slope"),
            when(x_varies, regr_intercept("y", "x")).alias("intercept"),
            when(x_varies & y_varies, r_squared).alias("r_squared"),
        )
        .filter(col("minute_count") >= min_minutes)
        .withColumns(round_columns(PRICE_DECIMALS, "slope", "intercept", "r_squared"))
    )
