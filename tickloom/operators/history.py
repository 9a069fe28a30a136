"""Historical replay of the movers metric, and backtests for tuning the alert rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    explode,
    expr,
    flatten,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tickloom.functions.clock import DAY
from tickloom.functions.prices import (
    PRICE_DECIMALS,
    round_columns,
    change_pct,
    direction,
    return_pct,
    round_half_up,
    sentiment,
)
from tickloom.operators.alerts import SPIKE_THRESHOLD_PCT
from tickloom.operators.marts import LOOKBACK_WINDOWS, latest_window_order
from tickloom.operators.series import apply_row_window, period_sort_key
from tickloom.operators.staging import deduplicate_windows, filter_valid_windows

_MICROS_PER_SECOND = 1_000_000


def movers_history(metrics: DataFrame, lookback: int = LOOKBACK_WINDOWS) -> DataFrame:
    """Compute the movers mart's price change for every window with at least ``lookback`` preceding windows."""
    return _compute_price_moves(metrics, lookback).select(
        "symbol", "window_end", "lookback_end", "price_change_pct", "direction"
    )


def build_mart_versions(
    metrics: DataFrame, refresh_seconds: int = 300, lookback: int = LOOKBACK_WINDOWS
) -> DataFrame:
    """Build the SCD Type 2 history of the movers mart as if it were refreshed every ``refresh_seconds``.

    A symbol's row can change only at a refresh that has new windows for it, so only those refreshes are evaluated.
    """
    required_windows = lookback + 1
    end_micros = "unix_micros(window_end)"
    next_refresh = expr(
        f"timestamp_micros({end_micros} + pmod(-{end_micros}, {refresh_seconds * _MICROS_PER_SECOND}L))"
    )
    refreshes = (
        filter_valid_windows(metrics)
        .withColumn("valid_from", next_refresh)
        .withColumn(
            "recency",
            row_number().over(
                Window.partitionBy("valid_from", "symbol").orderBy(
                    *latest_window_order()
                )
            ),
        )
        .filter(col("recency") <= required_windows)
        .groupBy("valid_from", "symbol")
        .agg(
            round_half_up("min_by(vwap, recency)", PRICE_DECIMALS).alias("vwap"),
            round_half_up("min_by(price_close, recency)", PRICE_DECIMALS).alias(
                "close"
            ),
            expr(
                "sort_array(collect_list(struct(recency, price_open))).price_open"
            ).alias("opens"),
        )
    )

    def with_mart_snapshot(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        opens = flatten(
            array_compact(
                array(
                    *(
                        lag("opens", offset).over(window_spec)
                        for offset in range(required_windows)
                    )
                )
            )
        )
        snapshot = struct(
            "vwap",
            change_pct("open", "close").alias("price_change_pct"),
            direction("open", "close").alias("direction"),
        )
        return (
            df.withColumn("opens", opens)
            .withColumn(
                "open", round_half_up(f"get(opens, {lookback})", PRICE_DECIMALS)
            )
            .withColumn(
                "shown", when(array_size("opens") >= required_windows, snapshot)
            )
            .withColumn(
                "changed", ~col("shown").eqNullSafe(lag("shown").over(window_spec))
            )
        )

    def with_valid_to(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        return df.withColumn("valid_to", lead("valid_from").over(window_spec))

    day_key = _day_sort_key("valid_from")
    snapshots = apply_row_window(
        refreshes,
        ["symbol"],
        "valid_from",
        day_key,
        with_mart_snapshot,
        back=required_windows,
    )
    changes = snapshots.filter("changed").select("symbol", "valid_from", "shown")
    versions = apply_row_window(
        changes, ["symbol"], "valid_from", day_key, with_valid_to, ahead=1
    )
    return versions.select("symbol", "valid_from", "valid_to", "shown.*")


def build_alert_episodes(
    metrics: DataFrame,
    threshold: float = SPIKE_THRESHOLD_PCT,
    lookback: int = LOOKBACK_WINDOWS,
    slide_seconds: int = 30,
) -> DataFrame:
    """Merge same-direction alerts in consecutive windows into one episode per price move."""
    alerts = _detect_alerts(metrics, threshold, lookback).select(
        "symbol",
        _day_sort_key("window_end").alias("day"),
        col("window_end").alias("first_window_end"),
        col("window_end").alias("last_window_end"),
        lit(1).alias("window_count"),
        "direction",
        col("price_change_pct").alias("peak_change_pct"),
    )
    daily_runs = _merge_adjacent_runs(alerts, slide_seconds)
    # Only a day's first and last runs can cross a day boundary; null their day to merge them in one partition per symbol.
    is_interior_run = (col("run") > 1) & (
        col("run") < F.max("run").over(Window.partitionBy("symbol", "day"))
    )
    return _merge_adjacent_runs(
        daily_runs.withColumn("day", when(is_interior_run, col("day"))), slide_seconds
    ).select(
        "symbol",
        "first_window_end",
        "last_window_end",
        "window_count",
        "direction",
        "peak_change_pct",
    )


def sweep_alert_thresholds(
    metrics: DataFrame,
    lookbacks: Sequence[int] = (0, 4, 8),
    thresholds: Sequence[float] = (0.25, 0.5, 1.0, 2.0),
) -> DataFrame:
    """Count the alerts each lookback and threshold would have raised. Every combination gets a row, even without data."""

    def with_lagged_opens(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        opens = (
            struct(
                lit(lookback).alias("lookback"),
                lag("price_open", lookback).over(window_spec).alias("open"),
            )
            for lookback in lookbacks
        )
        return df.withColumn("opens", array(*opens))

    exploded_thresholds = explode(lit([float(threshold) for threshold in thresholds]))
    windows = _get_window_prices(metrics)
    symbol_counts = (
        apply_row_window(
            windows,
            ["symbol"],
            "window_end",
            _day_sort_key("window_end"),
            with_lagged_opens,
            back=max(lookbacks),
        )
        .select("symbol", "price_close", inline("opens"))
        .withColumn("change", change_pct("open", "price_close"))
        .withColumn("threshold", exploded_thresholds)
        .groupBy("lookback", "threshold", "symbol")
        .agg(
            count("change").alias("window_count"),
            expr("count_if(change > threshold)").alias("up_alerts"),
            expr("count_if(change < -threshold)").alias("down_alerts"),
        )
    )
    grid = metrics.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(lookbacks))).alias("lookback")
    )
    return (
        symbol_counts.unionByName(
            grid.withColumn("threshold", exploded_thresholds), allowMissingColumns=True
        )
        .groupBy("lookback", "threshold")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("window_count", "up_alerts", "down_alerts")
            ),
            expr("count_if(up_alerts + down_alerts > 0)").alias("symbol_count"),
        )
    )


def alert_backtest(
    metrics: DataFrame,
    threshold: float = SPIKE_THRESHOLD_PCT,
    lookback: int = LOOKBACK_WINDOWS,
    horizon_seconds: int = 300,
) -> DataFrame:
    """Measure whether price moves continued or reversed after alerts, per symbol and direction."""
    alerts = with_later_close(
        _detect_alerts(metrics, threshold, lookback),
        _get_window_prices(metrics),
        horizon_seconds,
    )
    forward_return = when(
        expr("price_close > 0 and later_close > 0"),
        return_pct("price_close", "later_close"),
    )
    return (
        alerts.withColumn("forward", forward_return)
        .groupBy("symbol", "direction")
        .agg(
            count("*").alias("alert_count"),
            count("forward").alias("scored_count"),
            expr("count_if(sign(forward) = sign(price_change_pct))").alias(
                "continued_count"
            ),
            round_half_up("avg(forward)", PRICE_DECIMALS).alias("mean_forward_pct"),
        )
    )


def vwap_signal_backtest(metrics: DataFrame, horizon_seconds: int = 60) -> DataFrame:
    """Measure whether a close above or below the VWAP predicted the forward return, per symbol and signal."""
    windows = _get_window_prices(metrics).filter("price_close > 0")
    return (
        with_later_close(windows, windows, horizon_seconds)
        .filter("later_close is not null")
        .withColumn("forward", return_pct("price_close", "later_close"))
        .groupBy("symbol", sentiment("price_close", "vwap").alias("signal"))
        .agg(
            count("*").alias("scored_count"),
            expr("count_if(forward > 0)").alias("rise_count"),
            expr("count_if(forward < 0)").alias("fall_count"),
            round_half_up("avg(forward)", PRICE_DECIMALS).alias("mean_forward_pct"),
        )
    )


def with_later_close(
    df: DataFrame, windows: DataFrame, horizon_seconds: int
) -> DataFrame:
    """Add ``later_close``: the close of the symbol's window that ends exactly ``horizon_seconds`` later, if any."""
    later_closes = windows.selectExpr(
        "symbol as _symbol",
        "unix_micros(window_end) as _end",
        "price_close as later_close",
    )
    # Use null-safe equality: with "=", Spark would add a null filter to one side only and compute the windows twice.
    join_condition = expr(
        f"_end <=> unix_micros(window_end) + {horizon_seconds * _MICROS_PER_SECOND}L and _symbol = symbol"
    )
    return df.join(later_closes, join_condition, "left").drop("_symbol", "_end")


def _day_sort_key(timestamp_col: str) -> Column:
    return period_sort_key(f"unix_millis({timestamp_col})", DAY)


def _get_window_prices(metrics: DataFrame) -> DataFrame:
    prices = round_columns(PRICE_DECIMALS, "vwap", "price_open", "price_close")
    return (
        deduplicate_windows(metrics)
        .withColumns(prices)
        .select("symbol", "window_end", *prices)
    )


def _compute_price_moves(metrics: DataFrame, lookback: int) -> DataFrame:
    def with_lookback_columns(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "lookback_end": lag("window_end", lookback).over(window_spec),
                "earlier_open": lag("price_open", lookback).over(window_spec),
            }
        )

    windows = _get_window_prices(metrics)
    return (
        apply_row_window(
            windows,
            ["symbol"],
            "window_end",
            _day_sort_key("window_end"),
            with_lookback_columns,
            back=lookback,
        )
        .filter("lookback_end is not null")
        .withColumn("price_change_pct", change_pct("earlier_open", "price_close"))
        .withColumn("direction", direction("earlier_open", "price_close"))
    )


def _detect_alerts(metrics: DataFrame, threshold: float, lookback: int) -> DataFrame:
    return (
        _compute_price_moves(metrics, lookback)
        .filter(F.abs("price_change_pct") > threshold)
        .withColumn("direction", direction("0", "price_change_pct"))
    )


def _merge_adjacent_runs(runs: DataFrame, slide_seconds: int) -> DataFrame:
    """Merge consecutive same-direction alert runs within each symbol and ``day``."""
    window_spec = Window.partitionBy("symbol", "day").orderBy("first_window_end")
    gap_micros = unix_micros("first_window_end") - unix_micros(
        lag("last_window_end").over(window_spec)
    )
    is_continuation = (gap_micros == slide_seconds * _MICROS_PER_SECOND) & (
        col("direction") == lag("direction").over(window_spec)
    )
    return (
        runs.withColumn("starts_run", when(is_continuation, 0).otherwise(1))
        .withColumn("run", F.sum("starts_run").over(window_spec))
        .groupBy("symbol", "day", "run", "direction")
        .agg(
            F.min("first_window_end").alias("first_window_end"),
            F.max("last_window_end").alias("last_window_end"),
            F.sum("window_count").alias("window_count"),
            expr("max_by(peak_change_pct, abs(peak_change_pct))").alias(
                "peak_change_pct"
            ),
        )
    )
