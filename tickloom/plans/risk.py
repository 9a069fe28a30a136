"""Volatility, drawdowns, trends and co-movement."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import comovement, risk
from tickloom.plans import sql_parts as sql
from tickloom.sources import captures

_RETURNS_SQL = f"""(
    with minutes as {sql.candles(60_000)}
    select now.symbol, now.start_ms, ln(now.close / past.close) as log_return
    from minutes now join minutes past on now.symbol = past.symbol and now.start_ms = past.start_ms + 60000)"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from one-minute returns, as a baseline for unusual moves."""
    return risk.realized_volatility(captures.table(spark, data_dir, "raw_trades"))


REALIZED_VOLATILITY_SQL = f"""
    select symbol, epoch_ms(start_ms)::date as trade_date, count(*) as return_count,
           100 * sqrt(sum(log_return * log_return)) as volatility_pct, 100 * max(abs(log_return)) as largest_move_pct
    from {_RETURNS_SQL} group by 1, 2"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum peak-to-trough drawdown at trade level over the full history."""
    return risk.compute_max_drawdown(captures.table(spark, data_dir, "raw_trades"))


MAX_DRAWDOWN_SQL = f"""
    select symbol, (peak - price) / peak * 100 as drawdown_pct, peak as peak_price, price as trough_price,
           {sql.millis_to_timestamp("trade_time")} as trough_at
    from (select *, max(price) over (partition by symbol order by trade_time) as peak from {sql.VALID_TRADES})
    qualify row_number() over (partition by symbol order by drawdown_pct desc, trade_time, price) = 1"""


def ema_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's trend from fast and slow exponential moving averages of one-minute closes."""
    return risk.compute_ema_trend(captures.table(spark, data_dir, "raw_trades"))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of one-minute log returns for each pair of symbols."""
    return comovement.compute_return_correlation(
        captures.table(spark, data_dir, "raw_trades")
    )


RETURN_CORRELATION_SQL = f"""
    with returns as {_RETURNS_SQL}
    select a.symbol as symbol_a, b.symbol as symbol_b, count(*) as minute_count,
           case when min(a.log_return) < max(a.log_return) and min(b.log_return) < max(b.log_return)
                then round(corr(a.log_return, b.log_return), 6) end as correlation
    from returns a join returns b on a.start_ms = b.start_ms and a.symbol < b.symbol
    group by 1, 2 having count(*) >= 10"""


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of correlated symbols so their alerts can be treated as one event."""
    return comovement.find_comovement_groups(
        captures.table(spark, data_dir, "raw_trades")
    )


COMOVEMENT_GROUPS_SQL = f"""
    with recursive
         strong as (select * from ({RETURN_CORRELATION_SQL}) where correlation >= 0.7),
         links(near, far) as (select symbol_a, symbol_b from strong union all select symbol_b, symbol_a from strong),
         reach(symbol, member) as (select distinct symbol, symbol from {sql.VALID_TRADES}
                                   union select symbol, far from reach join links on near = member)
    select symbol, min(member) as group_symbol, count(*) as group_size,
           (select count(*) from links where near = symbol) as link_count
    from reach group by symbol"""
