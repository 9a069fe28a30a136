"""Market-wide index used as a benchmark for individual symbols."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    expr,
    lag,
    ln,
    timestamp_millis,
    try_divide,
)

from tickloom.functions.clock import DAY, HOUR, period_number
from tickloom.functions.prices import PRICE_DECIMALS, round_half_up
from tickloom.operators.series import (
    aggregate_by_period,
    apply_trailing_window,
    aggregate_cumulative,
)
from tickloom.operators.staging import filter_valid_trades
from tickloom.sources.folders import checkpoint_to_shared_folder

BASE_LEVEL = 100.0


def market_index(trades: DataFrame, outlier_factor: float = 2.0) -> DataFrame:
    """Compute an hourly market index with counts of rising and falling symbols.

    A symbol that traded in both the current and previous hour contributes the ratio of the two VWAPs, weighted by its
    turnover in the previous hour. Ratios above ``outlier_factor`` or below its reciprocal are excluded as outliers.
    """

    def with_previous_hour(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        lag_cols = ("start_ms", "vwap", "turnover")
        return df.withColumns(
            {f"{name}_before": lag(name).over(window_spec) for name in lag_cols}
        )

    turnover = F.sum(expr("price * quantity"))
    aggs = turnover.alias("turnover"), (turnover / F.sum("quantity")).alias("vwap")
    bars = aggregate_by_period(filter_valid_trades(trades), "trade_time", HOUR, *aggs)
    hourly_stats = checkpoint_to_shared_folder(
        apply_trailing_window(bars, "start_ms", HOUR, 30 * DAY, with_previous_hour)
        .filter(col("start_ms_before") == col("start_ms") - HOUR)
        .withColumn("ratio", try_divide("vwap", "vwap_before"))
        .withColumn("move", round_half_up("ratio", PRICE_DECIMALS))
        .filter(col("move").between(1 / outlier_factor, outlier_factor))
        .groupBy("start_ms")
        .agg(
            count("*").alias("member_count"),
            count_if(col("move") > 1).alias("rising_count"),
            count_if(col("move") < 1).alias("falling_count"),
            expr("sum(ratio * turnover_before) / sum(turnover_before)").alias(
                "market_ratio"
            ),
        )
    )
    log_returns = hourly_stats.select("start_ms", ln("market_ratio").alias("growth"))
    cumulative_returns = aggregate_cumulative(
        log_returns,
        [],
        "start_ms",
        period_number("start_ms", 30 * DAY),
        F.sum,
        ["growth"],
    )
    return hourly_stats.join(cumulative_returns, "start_ms").select(
        timestamp_millis("start_ms").alias("hour"),
        *hourly_stats.columns[1:],
        (BASE_LEVEL * exp("growth")).alias("index_level"),
    )
