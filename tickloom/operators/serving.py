"""Dashboard queries, each served from one mart. Request parameters are treated as literals, never as SQL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc_nulls_last,
    explode,
    isnull,
    lit,
    negative,
    sort_array,
    struct,
    to_json,
    transform,
)

from tickloom.functions.clock import format_display_time
from tickloom.functions.prices import DISPLAY_DECIMALS, PRICE_DECIMALS, round_columns
from tickloom.operators.alerts import SPIKE_THRESHOLD_PCT, spikes
from tickloom.operators.marts import top_movers_order
from tickloom.operators.series import get_top_rows, with_row_numbers

_ALERT_FIELDS = ("symbol", "price_change_pct", "vwap", "direction", "window_end")
_MOVER_FIELDS = (
    "symbol",
    "vwap",
    "price_change_pct",
    "direction",
    "trade_count",
    "abs_change_pct",
    "window_end",
)


def top_movers(movers: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` symbols with the largest absolute percentage price change."""
    return (
        get_top_rows(movers, limit, *top_movers_order())
        .withColumns(
            round_columns(DISPLAY_DECIMALS, "vwap", "volume", "price_min", "price_max")
        )
        .select(
            "row_no",
            "symbol",
            "vwap",
            "volume",
            "trade_count",
            "price_change_pct",
            "price_min",
            "price_max",
            "direction",
            "abs_change_pct",
            format_display_time("window_start").alias("window_start"),
            format_display_time("window_end").alias("window_end"),
        )
    )


def get_latest_bars(bars: DataFrame, symbol: str, limit: int = 24) -> DataFrame:
    """Return the latest ``limit`` hourly bars for ``symbol``, which is uppercased before matching."""
    rounded_cols = round_columns(
        PRICE_DECIMALS, "volume", "turnover", "low", "high", "vwap"
    )
    symbol_bars = bars.filter(col("symbol") == symbol.upper()).select(
        "symbol", "hour", "trade_count", *rounded_cols
    )
    return get_top_rows(symbol_bars, limit, desc_nulls_last("hour")).withColumns(
        {"hour": format_display_time("hour"), **rounded_cols}
    )


def heatmap(heatmap: DataFrame, symbol: str | None = None) -> DataFrame:
    """Return the heatmap sorted by symbol, weekday and hour, optionally filtered to one symbol."""
    if symbol:
        heatmap = heatmap.filter(col("symbol") == symbol.upper())
    return heatmap.withColumns(round_columns(DISPLAY_DECIMALS, "avg_price")).orderBy(
        "symbol", "day_of_week", "hour_of_day"
    )


def get_active_alerts(
    movers: DataFrame, thresholds: Sequence[float] = (SPIKE_THRESHOLD_PCT,)
) -> DataFrame:
    """Return the symbols whose absolute percentage change exceeds each threshold, ranked largest first.

    The result for a higher threshold is a prefix of the result for a lower one, so ranking is done once.
    """
    return (
        spikes(movers, min(thresholds))
        .withColumns(round_columns(DISPLAY_DECIMALS, "vwap"))
        .withColumn(
            "threshold",
            explode(lit(sorted({float(threshold) for threshold in thresholds}))),
        )
        .filter("abs(price_change_pct) > threshold")
        .select("threshold", "row_no", *_ALERT_FIELDS)
    )


def list_symbols(movers: DataFrame) -> DataFrame:
    """Return the distinct symbols in code point order."""
    return with_row_numbers(movers.select("symbol").distinct(), "symbol")


def build_snapshot(
    movers: DataFrame, threshold: float = SPIKE_THRESHOLD_PCT
) -> DataFrame:
    """Build a single-row snapshot for live dashboards with all movers and alerts, as arrays and as JSON.

    It has one entry per symbol, so its size scales with the number of listed symbols, not trading volume.
    """
    formatted = movers.withColumns(
        {
            **round_columns(DISPLAY_DECIMALS, "vwap"),
            "window_end": format_display_time("window_end"),
        }
    )
    sort_struct = struct(
        isnull("abs_change_pct"), negative("abs_change_pct"), *_MOVER_FIELDS
    )

    def select_fields(names: Sequence[str]):
        return lambda mover: struct(*(mover[name].alias(name) for name in names))

    alerts = F.filter("ranked", lambda mover: mover["abs_change_pct"] > threshold)
    return (
        formatted.agg(sort_array(collect_list(sort_struct)).alias("ranked"))
        .select(
            transform("ranked", select_fields(_MOVER_FIELDS)).alias("top_movers"),
            transform(alerts, select_fields(_ALERT_FIELDS)).alias("alerts"),
        )
        .withColumn(
            "payload",
            to_json(struct("top_movers", "alerts"), {"ignoreNullFields": "false"}),
        )
    )
