"""Machine learning plans that fit models to stored trades and window metrics."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import anomalies, forecast, price_impact, profiles, spike_risk
from tickloom.plans import sql_parts as sql
from tickloom.sources import captures


def predict_spike_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of a spike in the next three minutes for windows after the training period."""
    return spike_risk.predict_spike_risk(captures.table(spark, data_dir, "raw_metrics"))


def forecast_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's hourly trade count for the last day from the preceding days."""
    return forecast.forecast_hourly_activity(
        captures.table(spark, data_dir, "raw_trades")
    )


def cluster_activity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into three clusters by intraday trading activity."""
    return profiles.cluster_activity_profiles(
        captures.table(spark, data_dir, "raw_trades")
    )


def fit_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's price impact by regressing one-minute returns on order flow imbalance."""
    return price_impact.fit_price_impact(captures.table(spark, data_dir, "raw_trades"))


PRICE_IMPACT_SQL = f"""
    with minutes as (
             select symbol, sum(if(is_buyer_market_maker, 0, quantity)) as bought,
                    sum(if(is_buyer_market_maker, quantity, 0)) as sold,
                    list(price order by trade_time, ingested_at nulls first, price) as prices
             from {sql.VALID_TRADES} where is_buyer_market_maker is not null group by symbol, trade_time // 60000),
         points as (select symbol, (bought - sold) / (bought + sold) as x,
                           (prices[-1] - prices[1]) / prices[1] * 100 as y
                    from minutes)
    select symbol, count(*) as minute_count,
           case when min(x) < max(x) then round(regr_slope(y, x), 6) end as slope,
           case when min(x) < max(x) then round(regr_intercept(y, x), 6) end as intercept,
           case when min(x) < max(x) and min(y) < max(y) then round(regr_r2(y, x), 6) end as r_squared
    from points group by symbol having count(*) >= 10"""


def detect_unusual_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each window against its symbol's baseline and flag anomalies."""
    return anomalies.detect_unusual_windows(
        captures.table(spark, data_dir, "raw_metrics")
    )
