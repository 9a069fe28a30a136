"""Sliding-window market metrics: VWAP, volume, trade count, high, low, open, close and price change."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, window

from tickloom import schemas
from tickloom.functions.clock import SECOND, as_timestamp
from tickloom.functions.prices import change_pct
from tickloom.operators.candles import VWAP, candle_aggregates, candle_rollup_aggregates
from tickloom.operators.series import aggregate_by_period
from tickloom.operators.staging import group_by_window

# Sort keys that determine a window's first and last trade, for topic records and for the trades table.
RECORD_ORDER = ("event_time", "partition_id", "record_offset")
STORED_ORDER = ("event_time", "ingested_at")
# Trade message fields needed to compute the metrics; parsing skips the others.
METRIC_INPUTS = ("symbol", "price", "quantity", "event_time")


@dataclass(frozen=True)
class Windowing:
    """Configuration for epoch-aligned event-time windows and the allowed lateness when streaming."""

    length_seconds: int = 60
    slide_seconds: int = 30
    lateness_seconds: int = 30

    def __post_init__(self) -> None:
        if (
            not 0 < self.slide_seconds <= self.length_seconds
            or self.lateness_seconds < 0
        ):
            raise ValueError(
                f"Need 0 < slide <= length and a lateness of at least 0, got {self}"
            )

    def windows(self, timestamp_col: str) -> Column:
        """Return the grouping expression that assigns a row to every window containing ``timestamp_col``."""
        return window(
            timestamp_col,
            f"{self.length_seconds} seconds",
            f"{self.slide_seconds} seconds",
        )

    @property
    def lateness(self) -> str:
        """The watermark delay."""
        return f"{self.lateness_seconds} seconds"


def compute_sliding_metrics(
    trades: DataFrame,
    windowing: Windowing = Windowing(),
    order_cols: Sequence[str] = STORED_ORDER,
) -> DataFrame:
    """Compute batch metrics for every non-empty window, including all late-arriving trades.

    Trades are pre-aggregated into non-overlapping panes aligned with the window boundaries, so only
    the panes are replicated across overlapping windows.
    """
    pane_ms = math.gcd(windowing.length_seconds, windowing.slide_seconds) * SECOND
    panes = aggregate_by_period(
        trades.filter("event_time is not null"),
        "event_time",
        pane_ms,
        *candle_aggregates(order_cols),
    )
    timestamped_panes = panes.withColumn("pane_start", as_timestamp("start_ms"))
    return _select_metric_columns(
        timestamped_panes.groupBy(windowing.windows("pane_start"), "symbol").agg(
            *candle_rollup_aggregates()
        )
    )


def compute_streaming_metrics(
    trades: DataFrame, windowing: Windowing = Windowing()
) -> DataFrame:
    """Compute sliding-window metrics over a stream of parsed records, using a watermark to evict state.

    Panes cannot be used here: a late trade must be excluded from closed windows but included in open ones.
    """
    watermarked = trades.withWatermark("event_ts", windowing.lateness)
    return _select_metric_columns(
        watermarked.groupBy("symbol", windowing.windows("event_ts")).agg(
            *candle_aggregates(RECORD_ORDER)
        )
    )


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return the latest published version of each window from parsed metric topic records."""
    key_cols = ["symbol", "window_end"]
    metric_cols = [
        name
        for name in records.columns
        if name in schemas.METRIC.names and name not in key_cols
    ]
    version = struct(
        "record_ts", "partition_id", "record_offset", "record_key", *metric_cols
    )
    return (
        group_by_window(records)
        .agg(F.max(version).alias("version"))
        .select(*key_cols, "version.*")
    )


def _select_metric_columns(windows: DataFrame) -> DataFrame:
    return windows.select(
        "symbol",
        expr(VWAP).alias("vwap"),
        "volume",
        "trade_count",
        col("low").alias("price_min"),
        col("high").alias("price_max"),
        col("open").alias("price_open"),
        col("close").alias("price_close"),
        change_pct("open", "close").alias("price_change_pct"),
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    )
