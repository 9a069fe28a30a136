"""Staging views, marts, and their scheduled refresh and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import refresh
from tickloom.operators import marts, quality
from tickloom.operators.metrics import compute_sliding_metrics
from tickloom.operators.staging import stage_metrics, stage_trades
from tickloom.plans import sql_parts as sql
from tickloom.sources import captures
from tickloom.sources.folders import new_run_folder


def stg_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``stg_trades`` view: trades with positive price and quantity, plus trade value and timestamps."""
    return refresh.register_view(_load_staged_trades(spark, data_dir), "stg_trades")


STG_TRADES_SQL = f"""
    select symbol, price, quantity, price * quantity as trade_value, is_buyer_market_maker,
           {sql.millis_to_timestamp("trade_time")} as traded_at, {sql.millis_to_timestamp("event_time")} as event_at,
           epoch_ms(trade_time)::date as trade_date
    from raw_trades where price > 0 and quantity > 0"""


def stg_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``stg_metrics`` view: rounded metrics and price range for windows with a positive VWAP."""
    return refresh.register_view(
        stage_metrics(captures.table(spark, data_dir, "raw_metrics")), "stg_metrics"
    )


STG_METRICS_SQL = f"""
    select symbol, vwap, volume, trade_count, price_min, price_max, price_open, price_close,
           price_change_pct, price_range, window_start, window_end
    from (select symbol, trade_count, window_start, window_end, {sql.ROUNDED_METRICS}
          from raw_metrics stored where stored.vwap > 0)"""


def mart_ohlcv_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly mart: trade count, volume, turnover, low, high and VWAP per symbol and hour."""
    bars = marts.build_hourly_bars(
        marts.compute_hourly_totals(_load_staged_trades(spark, data_dir))
    )
    return refresh.replace_mart(bars, new_run_folder(spark), refresh.BARS)


MART_OHLCV_1H_SQL = f"""
    select symbol, {sql.millis_to_timestamp("trade_time - trade_time % 3600000")} as hour, count(*) as trade_count,
           {sql.rounded("sum(quantity)", 6)} as volume, {sql.rounded("sum(price * quantity)", 6)} as turnover,
           {sql.rounded("min(price)", 6)} as low, {sql.rounded("max(price)", 6)} as high,
           {sql.rounded("sum(price * quantity) / sum(quantity)", 6)} as vwap
    from raw_trades where price > 0 and quantity > 0 group by 1, 2"""


def mart_volume_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the heatmap mart: each symbol's activity by hour of day and weekday, over all history."""
    heatmap = marts.build_volume_heatmap(_load_staged_trades(spark, data_dir))
    return refresh.replace_mart(heatmap, new_run_folder(spark), refresh.HEATMAP)


MART_VOLUME_HEATMAP_SQL = f"""
    select symbol, hour(epoch_ms(trade_time))::int as hour_of_day,
           (dayofweek(epoch_ms(trade_time)) + 1)::int as day_of_week, count(*) as trade_count,
           {sql.rounded("sum(quantity)", 4)} as volume, {sql.rounded("sum(price) / count(*)", 6)} as avg_price
    from raw_trades where price > 0 and quantity > 0 group by 1, 2, 3"""


def mart_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the movers mart: each symbol's latest window and price change since its fifth-latest window's open."""
    movers = marts.top_movers(captures.table(spark, data_dir, "raw_metrics"))
    return refresh.replace_mart(movers, new_run_folder(spark), refresh.MOVERS)


MART_TOP_MOVERS_SQL = f"select * from {sql.MOVERS}"


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled refresh of all three marts and return row, symbol and trade counts for each."""
    source_paths = (
        captures.path(data_dir, name) for name in ("raw_trades", "raw_metrics")
    )
    return refresh.refresh_marts(spark, *source_paths, new_run_folder(spark))


MODELS_SQL = f"""
    with stg_trades as ({STG_TRADES_SQL}), stg_metrics as ({STG_METRICS_SQL}),
         mart_ohlcv_1h as ({MART_OHLCV_1H_SQL}), mart_volume_heatmap as ({MART_VOLUME_HEATMAP_SQL}),
         mart_top_movers as ({MART_TOP_MOVERS_SQL})
"""

REFRESH_MARTS_SQL = MODELS_SQL + " union all ".join(
    f"""select '{mart}' as mart, count(*) as row_count, count(distinct symbol) as symbol_count,
               coalesce(sum(trade_count), 0)::bigint as trade_total from {mart}"""
    for mart in refresh.MARTS
)


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the views and marts, and report the failed row count for each data quality check."""
    source_tables = (
        captures.table(spark, data_dir, name) for name in ("raw_trades", "raw_metrics")
    )
    return quality.run_checks(
        refresh.build_models(*source_tables, new_run_folder(spark))
    )


_FAILED_ROWS_SQL = (
    ("stg_trades", "null_key", "count_if(symbol is null or traded_at is null)"),
    ("stg_metrics", "null_key", "count_if(symbol is null or window_end is null)"),
    (
        "stg_metrics",
        "repeated_key",
        "count(*) - count(distinct row(symbol, window_end))",
    ),
    (
        "stg_metrics",
        "vwap_in_range",
        "count_if(price_min - vwap > 1.5e-6 or vwap - price_max > 1.5e-6)",
    ),
    ("mart_ohlcv_1h", "null_key", "count_if(symbol is null or hour is null)"),
    ("mart_ohlcv_1h", "repeated_key", "count(*) - count(distinct row(symbol, hour))"),
    (
        "mart_ohlcv_1h",
        "vwap_in_range",
        "count_if(low - vwap > 1.5e-6 or vwap - high > 1.5e-6)",
    ),
    (
        "mart_volume_heatmap",
        "null_key",
        "count_if(symbol is null or hour_of_day is null or day_of_week is null)",
    ),
    (
        "mart_volume_heatmap",
        "repeated_key",
        "count(*) - count(distinct row(symbol, hour_of_day, day_of_week))",
    ),
    ("mart_top_movers", "null_key", "count_if(symbol is null)"),
    ("mart_top_movers", "repeated_key", "count(*) - count(distinct row(symbol))"),
    (
        "mart_top_movers",
        "valid_direction",
        "count_if(coalesce(direction, '') not in ('UP', 'DOWN', 'FLAT'))",
    ),
    ("mart_top_movers", "null_change", "count_if(price_change_pct is null)"),
)

QUALITY_CHECKS_SQL = MODELS_SQL + " union all ".join(
    f"""select '{model}' as model, '{check_name}' as check_name, count(*) as rows_checked,
               coalesce({failed_count_sql}, 0)::bigint as rows_failed, rows_failed = 0 as passed from {model}"""
    for model, check_name, failed_count_sql in _FAILED_ROWS_SQL
)


def latest_window_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by the absolute percentage price change within their latest window."""
    return marts.latest_window_movers(captures.table(spark, data_dir, "raw_metrics"))


LATEST_WINDOW_MOVERS_SQL = f"""
    select (row_number() over (order by abs(price_change_pct) desc nulls last, symbol))::int as row_no,
           symbol, window_end, vwap, volume, trade_count, price_change_pct,
           abs(price_change_pct) as abs_change_pct, {sql.direction("0", "price_change_pct")} as direction
    from (select * from {sql.ROUNDED_WINDOWS} qualify window_end = max(window_end) over (partition by symbol))"""


def ranked_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movers mart's source windows, ranked latest first, to debug a price change or a missing symbol."""
    return marts.get_latest_windows(
        captures.table(spark, data_dir, "raw_metrics"), marts.LOOKBACK_WINDOWS + 1
    )


RANKED_WINDOWS_SQL = f"""
    select *,
           (row_number() over (partition by symbol order by window_end desc, {sql.COMPLETENESS_ORDER}))::int as recency
    from raw_metrics stored where symbol is not null and vwap > 0 qualify recency <= 5"""


def sliding_metrics_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute one-minute sliding window metrics over all stored trades, without a watermark."""
    return compute_sliding_metrics(captures.table(spark, data_dir, "raw_trades"))


SLIDING_METRICS_SQL = "select * from " + sql.sliding_metrics(
    "raw_trades", "event_time, ingested_at nulls first, price nulls first"
)


def _load_staged_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_trades(captures.table(spark, data_dir, "raw_trades"))
