"""Dashboard queries and the alert job, each run against a freshly materialized mart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.jobs.alerting import run_alerts
from tickloom.operators import alerts, serving
from tickloom.plans import marts
from tickloom.plans import sql_parts as sql
from tickloom.sources.folders import new_run_folder

# The symbol selected when a dashboard first loads.
DEFAULT_SYMBOL = "vornqzd"

_TOP_MOVERS_ORDER_SQL = "order by abs_change_pct desc nulls last, symbol"


def serve_top_movers(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the symbols with the largest absolute percent change, formatted for the dashboard."""
    return serving.top_movers(marts.mart_top_movers(spark, data_dir), limit)


SERVE_TOP_MOVERS_SQL = f"""
    select (row_number() over ({_TOP_MOVERS_ORDER_SQL}))::int as row_no, symbol,
           {sql.rounded("vwap", 4)} as vwap, {sql.rounded("volume", 4)} as volume, trade_count, price_change_pct,
           {sql.rounded("price_min", 4)} as price_min, {sql.rounded("price_max", 4)} as price_max,
           direction, abs_change_pct,
           {sql.format_timestamp("window_start")} as window_start, {sql.format_timestamp("window_end")} as window_end
    from {sql.MOVERS} qualify row_no <= 10"""


def serve_ohlcv(
    spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL, limit: int = 24
) -> DataFrame:
    """Return the latest hourly OHLCV bars for a symbol."""
    return serving.get_latest_bars(marts.mart_ohlcv_1h(spark, data_dir), symbol, limit)


SERVE_OHLCV_SQL = f"""
    select (row_number() over (order by bars.hour desc nulls last))::int as row_no,
           * replace ({sql.format_timestamp("bars.hour")} as hour)
    from ({marts.MART_OHLCV_1H_SQL}) bars where symbol = upper('{DEFAULT_SYMBOL}') qualify row_no <= 24"""


def serve_heatmap(
    spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Return the union of the all-symbol and single-symbol heatmaps, each row labelled with its ``request``."""
    heatmap_df = marts.mart_volume_heatmap(spark, data_dir)
    all_symbols_df = serving.heatmap(heatmap_df).select(
        lit("all").alias("request"), "*"
    )
    return all_symbols_df.union(
        serving.heatmap(heatmap_df, symbol).select(lit(symbol), "*")
    )


SERVE_HEATMAP_SQL = f"""
    select * replace ({sql.rounded("avg_price", 4)} as avg_price)
    from (values ('all'), ('{DEFAULT_SYMBOL}')) requests(request)
    join ({marts.MART_VOLUME_HEATMAP_SQL}) on request = 'all' or symbol = upper(request)"""


def serve_alerts(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = (0.1, 0.5, 1.0)
) -> DataFrame:
    """Return the active alerts above each of the given thresholds."""
    return serving.get_active_alerts(marts.mart_top_movers(spark, data_dir), thresholds)


SERVE_ALERTS_SQL = f"""
    select threshold, (row_number() over (partition by threshold {_TOP_MOVERS_ORDER_SQL}))::int as row_no, symbol,
           price_change_pct, {sql.rounded("vwap", 4)} as vwap, direction, {sql.format_timestamp("window_end")} as window_end
    from {sql.MOVERS} join (values (0.1::double), (0.5), (1)) requests(threshold) on abs_change_pct > threshold"""


def serve_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols available in the top movers mart."""
    return serving.list_symbols(marts.mart_top_movers(spark, data_dir))


SERVE_SYMBOLS_SQL = """
    select (row_number() over (order by symbol))::int as row_no, symbol
    from raw_metrics where symbol is not null and vwap > 0 group by symbol having count(*) >= 5"""


def push_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshot message pushed to live dashboards, containing all movers and active alerts."""
    return serving.build_snapshot(marts.mart_top_movers(spark, data_dir))


def check_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert job and return the symbols whose price moved by more than 0.5%."""
    return run_alerts(
        marts.mart_top_movers(spark, data_dir), new_run_folder(spark)
    ).alerts


CHECK_SPIKES_SQL = f"""
    select (row_number() over ({_TOP_MOVERS_ORDER_SQL}))::int as row_no, symbol, price_change_pct, vwap,
           {sql.format_timestamp("window_end")} as window_end
    from {sql.MOVERS} where abs_change_pct > 0.5"""


def alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert job and return the lines of the generated report."""
    return run_alerts(
        marts.mart_top_movers(spark, data_dir), new_run_folder(spark)
    ).report


ALERT_REPORT_SQL = f"""
    with spikes as ({CHECK_SPIKES_SQL})
    select 0 as line_no, if(count(*) = 0, '{alerts.NO_ALERTS_HEADING}', printf('{alerts.ALERT_HEADING}', count(*))) as line
    from spikes
    union all
    select row_no, printf('{alerts.ALERT_LINE}', if(price_change_pct > 0, '{alerts.RISE_MARK}', '{alerts.FALL_MARK}'),
                          symbol || repeat(' ', 10 - length(symbol)), price_change_pct, {sql.rounded("vwap", 4)})
    from spikes"""
