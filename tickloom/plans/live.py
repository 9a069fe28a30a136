"""Streaming plans for live signals and dashboards, each run until all captured data is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import sql_parts as sql
from tickloom.sources import captures
from tickloom.sources.folders import new_run_folder
from tickloom.streaming import boards, cooldown, signals
from tickloom.streaming.outputs import TableOutput

_VALID_TRADES_SQL = f"(select * from {sql.TOPIC_TRADES} where symbol is not null and price > 0 and quantity > 0)"


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit spike alerts directly from the trade stream as windows close."""
    return _run_until_caught_up(
        signals.spike_alerts, _read_trade_stream(spark, data_dir)
    )


LIVE_ALERTS_SQL = f"""
    select symbol, window_end, price_change_pct, vwap, if(price_change_pct > 0, 'UP', 'DOWN') as direction
    from {sql.closed_windows(_VALID_TRADES_SQL, sql.RECORD_ORDER)} where abs(price_change_pct) > 0.5"""


def stream_candles_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit OHLCV candles from the trade stream as hourly windows close."""
    return _run_until_caught_up(
        signals.hourly_candles, _read_trade_stream(spark, data_dir)
    )


LIVE_CANDLES_SQL = f"""
    with trades as {_VALID_TRADES_SQL}
    select symbol, {sql.millis_to_timestamp("start_ms")} as hour,
           first(price order by trade_time, partition_id, record_offset) as open, max(price) as high, min(price) as low,
           last(price order by trade_time, partition_id, record_offset) as close, sum(quantity) as volume,
           sum(price * quantity) / sum(quantity) as vwap, count(*) as trade_count,
           count(distinct trade_time // 60000) as active_minutes
    from (select *, trade_time - trade_time % 3600000 as start_ms from trades)
    where start_ms + 3600000 <= (select max(trade_time) - 30000 from trades) group by 1, 2"""


def stream_dedupe_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trade stream to remove records repeated by producer retries."""
    return _run_until_caught_up(
        signals.distinct_trades, _read_trade_stream(spark, data_dir)
    )


DISTINCT_TRADES_SQL = f"""
    select distinct {sql.TRADE_FIELDS} from {sql.TOPIC_TRADES} where symbol is not null and event_time is not null"""


def stream_silent_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an inactivity warning whenever a symbol has no trades for five minutes."""
    return _run_until_caught_up(
        signals.silent_symbols, _read_trade_stream(spark, data_dir)
    )


SILENT_SYMBOLS_SQL = f"""
    with moments as (select distinct symbol, event_time from {sql.TOPIC_TRADES}
                     where symbol is not null and event_time is not null),
         pauses as (select *, event_time - lag(event_time) over (partition by symbol order by event_time) as pause
                    from moments),
         spells as (select *, sum(if(pause > 300000, 1, 0)) over (partition by symbol order by event_time) as spell
                    from pauses)
    select symbol, {sql.millis_to_timestamp("min(event_time)")} as first_event_at,
           {sql.millis_to_timestamp("max(event_time)")} as last_event_at, {sql.millis_to_timestamp("max(event_time) + 300000")} as silent_at
    from spells group by symbol, spell
    having max(event_time) + 300000 < (select max(event_time) - 30000 from moments)"""


def stream_trades_vs_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label streaming trades bullish, bearish or neutral against the VWAP of the window that just ended."""
    return _run_until_caught_up(
        signals.trades_vs_vwap, _read_trade_stream(spark, data_dir)
    )


TAGGED_TRADES_SQL = f"""
    select partition_id, record_offset, trades.symbol, price, window_end, vwap,
           case when abs(price - vwap) <= 1e-12 * vwap then 'neutral'
                when price > vwap then 'bullish' else 'bearish' end as signal
    from {_VALID_TRADES_SQL} trades join {sql.sliding_metrics(_VALID_TRADES_SQL, sql.RECORD_ORDER)} windows
      on trades.symbol = windows.symbol and epoch_ms(window_end) = event_time - event_time % 30000"""


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit spike notifications, rate-limited to one per symbol every five minutes."""
    return _run_until_caught_up(
        cooldown.notifications, captures.stream(spark, data_dir, "raw_metrics")
    )


def stream_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the top movers table from the stream of closed windows."""
    movers = _run_until_caught_up(
        boards.movers_board, captures.stream(spark, data_dir, "raw_metrics")
    )
    return movers.select(
        "symbol", "window_end", "vwap", "trade_count", "price_change_pct", "direction"
    )


MOVERS_BOARD_SQL = f"""
    select symbol, window_end, vwap, trade_count, price_change_pct, direction from {sql.movers(sql.DISTINCT_WINDOWS)}"""


def stream_volume_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the volume heatmap as trades are stored. The final result matches the heatmap mart."""
    return _run_until_caught_up(
        boards.live_heatmap, captures.stream(spark, data_dir, "raw_trades")
    )


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update unrounded hourly bars from valid trades as they are stored."""
    return _run_until_caught_up(
        boards.live_bars, captures.stream(spark, data_dir, "raw_trades")
    )


LIVE_BARS_SQL = f"""
    select symbol, {sql.millis_to_timestamp("start_ms")} as hour, trade_count, volume, turnover, low, high,
           turnover / volume as vwap
    from {sql.candles(3_600_000)}"""


def upsert_metric_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each window's latest version from the metric topic into a table seeded with the stored windows."""

    def build_seeded_output(records: DataFrame, path: str) -> TableOutput:
        boards.seed_current_metrics(
            captures.table(spark, data_dir, "raw_metrics"), path
        )
        return boards.current_metrics(records, path)

    return _run_until_caught_up(
        build_seeded_output, captures.topic(data_dir, "metric_records").subscribe(spark)
    )


CURRENT_METRICS_SQL = f"""
    with seeded as (
             select * from raw_metrics stored where symbol is not null
             qualify row_number() over (partition by symbol, window_end order by {sql.COMPLETENESS_ORDER}) = 1),
         decoded as (
             select record_ts, partition_id, record_offset, {sql.json_field("symbol", "varchar")} as symbol,
                    {", ".join(f"{sql.json_field(name, 'double')} as {name}" for name in sql.METRIC_COLUMNS)},
                    {sql.json_field("price_change_pct", "double")} as price_change_pct,
                    {sql.json_field("trade_count", "bigint")} as trade_count,
                    try_cast({sql.json_field("window_start", "varchar")} as timestamptz) as window_start,
                    try_cast({sql.json_field("window_end", "varchar")} as timestamptz) as window_end
             from {sql.json_records("metric_records")}),
         newest as (
             select * exclude (record_ts, partition_id, record_offset) from decoded
             where symbol is not null and window_start is not null and window_end is not null
             qualify row_number() over (partition by symbol, window_end
                                        order by record_ts desc, partition_id desc, record_offset desc) = 1)
    select seeded.*, 'kept' as origin from seeded anti join newest using (symbol, window_end)
    union all by name select newest.*, 'updated' as origin from newest semi join seeded using (symbol, window_end)
    union all by name select newest.*, 'inserted' as origin from newest anti join seeded using (symbol, window_end)"""


def _read_trade_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return captures.topic(data_dir, "trade_records").subscribe(spark)


def _run_until_caught_up(
    build_output: Callable[[DataFrame, str], TableOutput], stream: DataFrame
) -> DataFrame:
    run_dir = new_run_folder(stream.sparkSession)
    output, read_table = build_output(stream, f"{run_dir}/table")
    output.run(f"{run_dir}/progress")
    return read_table(stream.sparkSession)
