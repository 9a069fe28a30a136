"""Candles, tickers and VWAP series for charts."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import candles, market, vwap
from tickloom.plans import sql_parts as sql
from tickloom.sources import captures

_HOURLY_SQL = sql.candles(3_600_000)


def candles_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly OHLCV candles."""
    return candles.build_hourly_candles(captures.table(spark, data_dir, "raw_trades"))


CANDLES_1H_SQL = f"""
    select symbol, {sql.millis_to_timestamp("start_ms")} as hour, open, high, low, close, volume, turnover,
           turnover / volume as vwap, trade_count
    from {_HOURLY_SQL}"""


def candles_multi_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candles at each supported resolution, from one minute to one day."""
    return candles.build_multi_resolution_candles(
        captures.table(spark, data_dir, "raw_trades")
    )


CANDLES_MULTI_RESOLUTION_SQL = " union all ".join(
    f"""select {minutes} as bar_minutes, symbol, {sql.millis_to_timestamp("start_ms")} as bar_start, open, high, low, close,
               volume, turnover / volume as vwap, trade_count
        from {sql.candles(minutes * 60_000)}"""
    for minutes in (1, 5, 15, 60, 240, 1440)
)


def candles_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly candles, forward-filling the last close for hours without trades."""
    return candles.build_gap_filled_candles(
        captures.table(spark, data_dir, "raw_trades")
    )


CANDLES_GAP_FILLED_SQL = f"""
    with hourly as {_HOURLY_SQL},
         grid as (select symbol,
                         unnest(generate_series(min(start_ms), (select max(start_ms) from hourly), 3600000)) as hour_ms
                  from hourly group by symbol)
    select grid.symbol, {sql.millis_to_timestamp("hour_ms")} as hour,
           if(hour_ms > start_ms, close, open) as open, if(hour_ms > start_ms, close, high) as high,
           if(hour_ms > start_ms, close, low) as low, close, if(hour_ms > start_ms, 0, volume) as volume,
           if(hour_ms > start_ms, 0, trade_count) as trade_count, hour_ms > start_ms as is_filled
    from grid asof join hourly on grid.symbol = hourly.symbol and hour_ms >= start_ms"""


def rolling_24h_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour ticker statistics per symbol and hour."""
    return candles.compute_rolling_ticker(captures.table(spark, data_dir, "raw_trades"))


ROLLING_24H_TICKER_SQL = f"""
    with hourly as {_HOURLY_SQL}
    select *, {sql.pct_change("open", "close")} as price_change_pct
    from (select now.symbol, {sql.millis_to_timestamp("now.start_ms")} as hour, arg_min(past.open, past.start_ms) as open,
                 max(past.high) as high, min(past.low) as low, any_value(now.close) as close,
                 sum(past.volume) as volume, sum(past.turnover) / sum(past.volume) as vwap,
                 sum(past.trade_count)::bigint as trade_count
          from hourly now join hourly past
            on now.symbol = past.symbol and past.start_ms between now.start_ms - 23 * 3600000 and now.start_ms
          group by 1, 2)"""


def hourly_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten symbols by absolute percentage price change for every hour."""
    return candles.hourly_top_movers(captures.table(spark, data_dir, "raw_trades"))


HOURLY_TOP_MOVERS_SQL = f"""
    select {sql.millis_to_timestamp("start_ms")} as hour,
           (row_number() over (partition by start_ms order by abs(price_change_pct) desc, symbol))::int as row_no,
           symbol, open, close, price_change_pct, {sql.direction("open", "close")} as direction
    from (select *, {sql.pct_change("open", "close")} as price_change_pct from {_HOURLY_SQL}) qualify row_no <= 10"""


def symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each symbol's VWAP, open, close and price change over all stored trades."""
    return candles.symbol_summary(captures.table(spark, data_dir, "raw_trades"))


SYMBOL_SUMMARY_SQL = f"""
    select symbol, first_traded_at, last_traded_at, open, high, low, close, volume, turnover,
           turnover / volume as vwap, trade_count, {sql.pct_change("open", "close")} as price_change_pct,
           turnover / sum(turnover) over () as turnover_share
    from {sql.candles(10**18)}
    join (select symbol, {sql.millis_to_timestamp("min(trade_time)")} as first_traded_at,
                 {sql.millis_to_timestamp("max(trade_time)")} as last_traded_at
          from {sql.VALID_TRADES} group by symbol) using (symbol)"""


def vwap_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each window bullish, bearish or neutral by comparing its close to its VWAP."""
    return vwap.vwap_signal(captures.table(spark, data_dir, "raw_metrics"))


VWAP_SIGNAL_SQL = f"""
    select symbol, window_end, vwap, price_close, {sql.pct_change("vwap", "price_close")} as gap_pct,
           case sign(price_close - vwap) when 1 then 'bullish' when -1 then 'bearish'
                                         when 0 then 'neutral' end as signal
    from {sql.ROUNDED_WINDOWS}"""


def running_daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's cumulative VWAP since midnight at every trade timestamp."""
    return vwap.running_daily_vwap(captures.table(spark, data_dir, "raw_trades"))


RUNNING_DAILY_VWAP_SQL = f"""
    select symbol, {sql.millis_to_timestamp("trade_time")} as traded_at, count(*) over today as running_count,
           sum(quantity) over today as running_volume,
           sum(price * quantity) over today / sum(quantity) over today as running_vwap
    from {sql.VALID_TRADES}
    window today as (partition by symbol, trade_time // 86400000 order by trade_time)
    qualify row_number() over (partition by symbol, trade_time) = 1"""


def trade_slippage_vs_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trade's slippage against the VWAP of the latest completed window as of the trade time."""
    return vwap.compute_trade_slippage(
        *(
            captures.table(spark, data_dir, name)
            for name in ("raw_trades", "raw_metrics")
        )
    )


TRADE_SLIPPAGE_SQL = f"""
    select trades.symbol, traded_at, price, window_end, vwap, (price - vwap) / vwap * 100 as slippage_pct
    from (select symbol, price, {sql.millis_to_timestamp("trade_time")} as traded_at from {sql.VALID_TRADES}) trades
    asof left join {sql.DISTINCT_WINDOWS} windows on trades.symbol = windows.symbol and traded_at >= window_end"""


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an hourly turnover-weighted market index with counts of advancing and declining symbols."""
    return market.market_index(captures.table(spark, data_dir, "raw_trades"))


MARKET_INDEX_SQL = f"""
    with ratios as (
             select now.start_ms, earlier.turnover as weight,
                    (now.turnover / now.volume) / (earlier.turnover / earlier.volume) as ratio,
                    {sql.rounded("least(ratio, 3)", 6)} as move
             from {_HOURLY_SQL} now join {_HOURLY_SQL} earlier
               on now.symbol = earlier.symbol and now.start_ms = earlier.start_ms + 3600000),
         hours as (
             select {sql.millis_to_timestamp("start_ms")} as hour, count(*) as member_count,
                    count(*) filter (move > 1) as rising_count, count(*) filter (move < 1) as falling_count,
                    sum(ratio * weight) / sum(weight) as market_ratio
             from ratios where move between 0.5 and 2 group by start_ms)
    select *, 100 * product(market_ratio) over (order by hour) as index_level from hours"""
