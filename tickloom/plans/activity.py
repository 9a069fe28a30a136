"""Exact and approximate reports on trading activity."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import activity, sketches
from tickloom.plans import sql_parts as sql
from tickloom.sources import captures


def aggressor_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's hourly volume by aggressor (taker) side to measure buying and selling pressure."""
    return activity.aggressor_volume(captures.table(spark, data_dir, "raw_trades"))


AGGRESSOR_VOLUME_SQL = f"""
    select *, {sql.rounded("(buy_volume - sell_volume) / nullif(buy_volume + sell_volume, 0)", 6)} as imbalance
    from (select symbol, {sql.millis_to_timestamp("trade_time - trade_time % 3600000")} as hour,
                 count(*) filter (not is_buyer_market_maker) as buy_count,
                 count(*) filter (is_buyer_market_maker) as sell_count,
                 count(*) filter (is_buyer_market_maker is null) as unknown_count,
                 coalesce(sum(quantity) filter (not is_buyer_market_maker), 0) as buy_volume,
                 coalesce(sum(quantity) filter (is_buyer_market_maker), 0) as sell_volume,
                 coalesce(sum(quantity) filter (is_buyer_market_maker is null), 0) as unknown_volume
          from {sql.VALID_TRADES} group by 1, 2)"""


def peak_trading_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's top three (weekday, hour) heatmap cells by volume."""
    return activity.find_peak_hours(captures.table(spark, data_dir, "raw_trades"))


PEAK_TRADING_HOURS_SQL = f"""
    select symbol,
           (row_number() over (partition by symbol order by volume desc, day_of_week, hour_of_day))::int as row_no,
           day_of_week, hour_of_day, volume, traded / sum(traded) over (partition by symbol) as volume_share
    from (select symbol, (dayofweek(epoch_ms(trade_time)) + 1)::int as day_of_week,
                 hour(epoch_ms(trade_time))::int as hour_of_day,
                 sum(quantity) as traded, {sql.rounded("sum(quantity)", 4)} as volume
          from {sql.VALID_TRADES} group by 1, 2, 3)
    qualify row_no <= 3"""


def volume_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a symbol's volume far exceeds its baseline for that hour of day."""
    return activity.detect_volume_surges(captures.table(spark, data_dir, "raw_trades"))


VOLUME_SURGES_SQL = f"""
    with hourly as (select symbol, trade_time // 3600000 as hour_no, sum(quantity) as volume
                    from {sql.VALID_TRADES} group by 1, 2)
    select now.symbol, {sql.millis_to_timestamp("now.hour_no * 3600000")} as hour, now.volume, sum(past.volume) / 7 as baseline,
           {sql.rounded("now.volume / (sum(past.volume) / 7)", 4)} as ratio
    from hourly now join hourly past
      on now.symbol = past.symbol and now.hour_no - past.hour_no in (24, 48, 72, 96, 120, 144, 168)
    where now.hour_no >= (select min(hour_no) + 168 from hourly where symbol = now.symbol)
    group by now.symbol, now.hour_no, now.volume having ratio > 3"""


def largest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest trades by value for each symbol and day."""
    return activity.largest_trades(captures.table(spark, data_dir, "raw_trades"))


LARGEST_TRADES_SQL = f"""
    select symbol, epoch_ms(trade_time)::date as trade_date,
           (row_number() over (partition by symbol, trade_time // 86400000
                               order by price * quantity desc, trade_time, price, quantity))::int as row_no,
           {sql.millis_to_timestamp("trade_time")} as traded_at, price, quantity, price * quantity as trade_value
    from {sql.VALID_TRADES} qualify row_no <= 10"""


def approx_trade_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade value quantiles per symbol over the full history."""
    return sketches.estimate_trade_value_quantiles(
        captures.table(spark, data_dir, "raw_trades")
    )


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols traded per hour, per day and overall."""
    return sketches.estimate_active_symbols(
        captures.table(spark, data_dir, "raw_trades")
    )
