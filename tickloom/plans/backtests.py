"""Plans for historical price movers and backtests of the alert and VWAP signals."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.maintenance import write_mart_history
from tickloom.operators import history
from tickloom.plans import sql_parts as sql
from tickloom.sources import captures
from tickloom.sources.folders import new_run_folder


def _moves_sql(lookback: int) -> str:
    return f"""(
        select symbol, window_end, lookback_end, price_close,
               {sql.pct_change("earlier_open", "price_close")} as change,
               {sql.direction("earlier_open", "price_close")} as direction
        from (select *, lag(price_open, {lookback}) over series as earlier_open,
                     lag(window_end, {lookback}) over series as lookback_end
              from {sql.ROUNDED_WINDOWS} window series as (partition by symbol order by window_end)))"""


def movers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-movers price change metric for every historical window."""
    return history.movers_history(captures.table(spark, data_dir, "raw_metrics"))


MOVERS_HISTORY_SQL = f"""
    select symbol, window_end, lookback_end, change as price_change_pct, direction
    from {_moves_sql(4)} where lookback_end is not null"""


def mart_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the movers mart history as SCD Type 2 records with validity intervals."""
    return write_mart_history(
        spark, captures.path(data_dir, "raw_metrics"), new_run_folder(spark)
    )


MART_SNAPSHOTS_SQL = f"""
    with ranked as (
             select symbol, (epoch_us(window_end) + 299999999) // 300000000 * 300000 as mark_ms, {sql.ROUNDED_METRICS},
                    row_number() over (partition by symbol order by window_end desc, {sql.COMPLETENESS_ORDER}) as place
             from raw_metrics stored where symbol is not null and stored.vwap > 0),
         latest as (select * from ranked qualify place = min(place) over (partition by symbol, mark_ms)),
         states as (
             select latest.symbol, {sql.millis_to_timestamp("latest.mark_ms")} as valid_from, latest.vwap,
                    {sql.pct_change("fifth.price_open", "latest.price_close")} as price_change_pct,
                    {sql.direction("fifth.price_open", "latest.price_close")} as direction
             from latest join ranked fifth on fifth.symbol = latest.symbol and fifth.place = latest.place + 4),
         changes as (
             select * from states window series as (partition by symbol order by valid_from)
             qualify vwap is distinct from lag(vwap) over series
                  or price_change_pct is distinct from lag(price_change_pct) over series
                  or direction is distinct from lag(direction) over series)
    select symbol, valid_from, lead(valid_from) over (partition by symbol order by valid_from) as valid_to,
           vwap, price_change_pct, direction
    from changes"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive spike alerts into episodes so each price move is reported once."""
    return history.build_alert_episodes(captures.table(spark, data_dir, "raw_metrics"))


ALERT_EPISODES_SQL = f"""
    with alerts as (
             select *, epoch_us(window_end) - epoch_us(lag(window_end) over series) = 30000000
                       and sign(change) = sign(lag(change) over series) as goes_on
             from {_moves_sql(4)} where abs(change) > 0.5 window series as (partition by symbol order by window_end)),
         numbered as (select *, sum(if(goes_on, 0, 1)) over (partition by symbol order by window_end) as episode
                      from alerts)
    select symbol, min(window_end) as first_window_end, max(window_end) as last_window_end, count(*) as window_count,
           if(min(change) > 0, 'UP', 'DOWN') as direction, arg_max(change, abs(change)) as peak_change_pct
    from numbered group by symbol, episode"""


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each lookback and threshold combination would have raised on historical data."""
    return history.sweep_alert_thresholds(
        captures.table(spark, data_dir, "raw_metrics")
    )


ALERT_THRESHOLD_SWEEP_SQL = " union all ".join(
    f"""select {lookback} as lookback, threshold, count(change) as window_count,
               count(*) filter (change > threshold) as up_alerts, count(*) filter (change < -threshold) as down_alerts,
               count(distinct symbol) filter (abs(change) > threshold) as symbol_count
        from (values (0.25::double), (0.5), (1), (2)) rules(threshold) left join {_moves_sql(lookback)} on true
        group by threshold""" for lookback in (0, 4, 8)
)


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether price moves continued or reversed in the five minutes after a spike alert."""
    return history.alert_backtest(captures.table(spark, data_dir, "raw_metrics"))


ALERT_BACKTEST_SQL = f"""
    select symbol, if(change > 0, 'UP', 'DOWN') as direction, count(*) as alert_count, count(forward) as scored_count,
           count(*) filter (forward * change > 0) as continued_count,
           {sql.rounded("avg(forward)", 6)} as mean_forward_pct
    from (select alert.symbol, change, (later.price_close - alert.price_close) / alert.price_close * 100 as forward
          from {_moves_sql(4)} alert left join {sql.ROUNDED_WINDOWS} later
            on later.symbol = alert.symbol and epoch_us(later.window_end) = epoch_us(alert.window_end) + 300000000
           and later.price_close > 0 and alert.price_close > 0
          where abs(change) > 0.5)
    group by 1, 2"""


def vwap_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether a close above or below the VWAP predicts the one-minute forward return."""
    return history.vwap_signal_backtest(captures.table(spark, data_dir, "raw_metrics"))


VWAP_SIGNAL_BACKTEST_SQL = f"""
    with windows as (select * from {sql.ROUNDED_WINDOWS} where price_close > 0)
    select symbol, case sign(gap) when 1 then 'bullish' when -1 then 'bearish' else 'neutral' end as signal,
           count(*) as scored_count, count(*) filter (forward > 0) as rise_count,
           count(*) filter (forward < 0) as fall_count, {sql.rounded("avg(forward)", 6)} as mean_forward_pct
    from (select now.symbol, now.price_close - now.vwap as gap,
                 (later.price_close - now.price_close) / now.price_close * 100 as forward
          from windows now join windows later
            on later.symbol = now.symbol and epoch_us(later.window_end) = epoch_us(now.window_end) + 60000000)
    group by 1, 2"""
