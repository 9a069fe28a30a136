"""Detect price spikes in the movers mart and format the alert report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, format_string, lit, when

from tickloom.functions.clock import format_display_time
from tickloom.functions.prices import DISPLAY_DECIMALS, round_half_up
from tickloom.operators.marts import top_movers_order
from tickloom.operators.series import with_row_numbers

# An absolute percent change strictly greater than this is a spike.
SPIKE_THRESHOLD_PCT = 0.5

# Report templates: the two headings, the rise and fall icons, and the alert line format.
NO_ALERTS_HEADING = "✅ No significant price movement detected"
ALERT_HEADING = "📊 Alert report — %d symbols moving:"
RISE_MARK = "📈"
FALL_MARK = "📉"
ALERT_LINE = "%s %s | %+.4f%% | VWAP: %.4f"
SYMBOL_WIDTH = 10
# Log message template for each detected spike.
SPIKE_LINE = "🚨 SPIKE DETECTED: %s %+.4f%% @ %.4f"


def spikes(movers_df: DataFrame, threshold: float = SPIKE_THRESHOLD_PCT) -> DataFrame:
    """Return the movers whose absolute change exceeds ``threshold`` percent, ranked largest first."""
    spikes_df = movers_df.filter(col("abs_change_pct") > threshold)
    return with_row_numbers(spikes_df, *top_movers_order()).select(
        "row_no",
        "symbol",
        "price_change_pct",
        "vwap",
        "direction",
        format_display_time("window_end").alias("window_end"),
    )


def format_spike_line() -> Column:
    """Format a row of ``spikes`` as a log message."""
    return format_string(
        SPIKE_LINE,
        "symbol",
        "price_change_pct",
        round_half_up("vwap", DISPLAY_DECIMALS),
    )


def report(alerts_df: DataFrame) -> DataFrame:
    """Build the report lines: a heading as line 0, then one line per row of ``spikes``."""
    alert_count = count("*")
    heading = when(alert_count == 0, NO_ALERTS_HEADING).otherwise(
        format_string(ALERT_HEADING, alert_count)
    )
    line = format_string(
        ALERT_LINE,
        when(col("price_change_pct") > 0, RISE_MARK).otherwise(FALL_MARK),
        expr(f"rpad(symbol, greatest(length(symbol), {SYMBOL_WIDTH}))"),
        "price_change_pct",
        round_half_up("vwap", DISPLAY_DECIMALS),
    )
    heading_df = alerts_df.agg(lit(0).alias("line_no"), heading.alias("line"))
    return heading_df.union(alerts_df.select("row_no", line))
