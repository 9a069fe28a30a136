"""Price risk metrics: minute returns, volatility, drawdowns and trends."""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    lag,
    log,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    timestamp_millis,
    when,
)

from tickloom.functions.clock import DAY, HOUR, MINUTE, period_number, utc_date
from tickloom.functions.prices import direction
from tickloom.operators.candles import build_candles
from tickloom.operators.series import apply_trailing_window, period_sort_key
from tickloom.operators.staging import filter_valid_trades
from tickloom.sources.folders import written_out

# The trend is flat when the EMAs differ by at most this fraction of the slow EMA.
FLAT_TOLERANCE = 1e-6
# EMA slice length is capped so that the weights stay below this bound.
_MAX_WEIGHT = 1e100


def compute_minute_closes(trades: DataFrame) -> DataFrame:
    """Return each symbol's closing price for every UTC minute with trades."""
    return build_candles(trades, MINUTE).select("symbol", "start_ms", "close")


def compute_minute_returns(trades: DataFrame) -> DataFrame:
    """Compute ``log_return`` between adjacent minutes that both have trades, sliced by symbol and UTC day."""

    def with_log_return(closes: DataFrame, window: WindowSpec) -> DataFrame:
        is_consecutive = col("start_ms") - lag("start_ms").over(window) == MINUTE
        return closes.withColumn(
            "log_return",
            when(is_consecutive, log(col("close") / lag("close").over(window))),
        )

    returns = apply_trailing_window(
        compute_minute_closes(trades), "start_ms", MINUTE, DAY, with_log_return
    )
    return returns.filter("log_return is not null").select(
        "slice", "symbol", "start_ms", "log_return"
    )


def realized_volatility(trades: DataFrame) -> DataFrame:
    """Compute each symbol's daily realized volatility and largest move, in percent, from minute returns."""
    return (
        compute_minute_returns(trades)
        .groupBy("slice", "symbol")
        .agg(
            utc_date("min(start_ms)").alias("trade_date"),
            count("*").alias("return_count"),
            expr("100 * sqrt(sum(log_return * log_return))").alias("volatility_pct"),
            expr("100 * max(abs(log_return))").alias("largest_move_pct"),
        )
        .drop("slice")
    )


def compute_max_drawdown(trades: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown at trade granularity, breaking ties by earliest trough.

    Hourly highs and lows prune most hours, so only trades in the remaining hours are sorted.
    """
    valid_trades = filter_valid_trades(trades).withColumn(
        "hour", period_number("trade_time", HOUR)
    )
    # Materialize the candidates so Spark knows their size when deciding whether to broadcast them.
    candidates = written_out(_find_drawdown_candidates(valid_trades))
    running_window = Window.partitionBy("symbol", "hour").orderBy("trade_time")
    return (
        valid_trades.join(candidates, ["symbol", "hour"])
        .groupBy("symbol", "hour", "earlier_peak", "trade_time")
        .agg(F.max("price").alias("high"), F.min("price").alias("low"))
        .withColumn(
            "peak", greatest("earlier_peak", F.max("high").over(running_window))
        )
        .withColumn("fall", _drawdown_pct("peak", "low"))
        .groupBy("symbol")
        .agg(expr("min(struct(-fall, trade_time, fall, peak, low))").alias("worst"))
        .selectExpr(
            "symbol",
            "worst.fall as drawdown_pct",
            "worst.peak as peak_price",
            "worst.low as trough_price",
            "timestamp_millis(worst.trade_time) as trough_at",
        )
    )


def _drawdown_pct(peak: str, price: str) -> Column:
    return expr(f"({peak} - {price}) / {peak} * 100")


def _find_drawdown_candidates(valid_trades: DataFrame) -> DataFrame:
    """Return the hours that could contain a symbol's maximum drawdown, each with its prior peak.

    The drop from the prior peak to an hour's low is a lower bound; including its own high gives an upper bound.
    The first hour is always kept so that symbols with no drawdown still appear.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("hour")
    preceding_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = symbol_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        valid_trades.groupBy("symbol", "hour")
        .agg(F.max("price").alias("high"), F.min("price").alias("low"))
        .withColumn("earlier_peak", F.max("high").over(preceding_window))
        .withColumn(
            "certain", F.max(_drawdown_pct("earlier_peak", "low")).over(full_window)
        )
        .withColumn("possible", _drawdown_pct("greatest(earlier_peak, high)", "low"))
        .filter(
            "earlier_peak is null or (possible > 0 and possible >= certain * (1 - 1e-12))"
        )
        .select("symbol", "hour", "earlier_peak")
    )


def compute_ema_trend(
    trades: DataFrame, fast_span: int = 12, slow_span: int = 26
) -> DataFrame:
    """Compute fast and slow exponential moving averages (EMAs) of each symbol's minute closes, and their trend.

    An EMA is linear in its initial value, so each time slice is computed independently from zero.
    One summary row per slice then propagates the true initial values, and each minute is corrected
    by adding its slice's decayed initial value.
    """
    if min(fast_span, slow_span) < 2:
        raise ValueError("An average needs a span of at least two minutes")
    decays = {"ema_fast": 1 - 2 / (fast_span + 1), "ema_slow": 1 - 2 / (slow_span + 1)}
    slice_ms = min(DAY, int(math.log(1 / _MAX_WEIGHT, min(decays.values()))) * MINUTE)
    running_window = Window.partitionBy("slice", "symbol").orderBy("start_ms")

    def compute_partial_ema(decay: float) -> Column:
        cumulative_decay = F.pow(decay, "step")
        return (
            cumulative_decay
            * (1 - decay)
            * F.sum(col("close") / cumulative_decay).over(running_window)
        )

    def apply_initial_ema(name: str, decay: float) -> Column:
        return col(name) + F.pow(decay, "step") * col(f"{name}_start")

    partial_emas = (
        compute_minute_closes(trades)
        .withColumn("slice", period_sort_key("start_ms", slice_ms))
        .withColumn("step", row_number().over(running_window))
        .withColumns(
            {name: compute_partial_ema(decay) for name, decay in decays.items()}
        )
    )
    trend = when(
        expr(f"abs(ema_fast - ema_slow) <= {FLAT_TOLERANCE}D * ema_slow"), "FLAT"
    ).otherwise(direction("ema_slow", "ema_fast"))
    return (
        partial_emas.join(
            _compute_initial_emas(partial_emas, decays), ["slice", "symbol"], "left"
        )
        .withColumns(
            {name: apply_initial_ema(name, decay) for name, decay in decays.items()}
        )
        .select(
            "symbol",
            timestamp_millis("start_ms").alias("minute_start"),
            "close",
            *decays,
            trend.alias("trend"),
        )
    )


def _compute_initial_emas(
    partial_emas: DataFrame, decays: dict[str, float]
) -> DataFrame:
    """Compute each slice's initial EMA values, seeding a symbol's first slice with its first close."""
    summaries = partial_emas.groupBy("slice", "symbol").agg(
        F.max("step").alias("steps"),
        min_by("close", "step").alias("first_close"),
        *(max_by(name, "step").alias(name) for name in decays),
    )
    initial_emas = {
        f"{name}_start": expr(
            f"""aggregate(slices, array(slices[0].first_close),
                          (done, s) -> array_append(done, s.{name} + pow({decay}D, s.steps) * element_at(done, -1)))"""
        )
        for name, decay in decays.items()
    }
    return (
        summaries.groupBy("symbol")
        .agg(
            sort_array(
                collect_list(struct("slice", "steps", "first_close", *decays))
            ).alias("slices")
        )
        .withColumns({"slice": col("slices.slice"), **initial_emas})
        .select("symbol", inline(arrays_zip("slice", *initial_emas)))
    )
