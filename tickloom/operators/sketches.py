"""Single-pass approximate aggregations using mergeable sketches with fixed-size state per group."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    timestamp_millis,
    unix_millis,
    xxhash64,
)

from tickloom.functions.clock import DAY, HOUR, parse_arrival_time, period_start
from tickloom.operators.staging import filter_valid_trades

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
# Distinct-count sketches retain the 2^14 smallest hashes, for a standard error of 0.8 percent.
_THETA_LG_NOM_ENTRIES = 14


def estimate_trade_value_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 trade values per symbol. The count and maximum are exact."""
    return (
        filter_valid_trades(trades)
        .selectExpr("symbol", "price * quantity as value")
        .groupBy("symbol")
        .agg(
            count("*").alias("trade_count"),
            *_approx_quantiles("value", {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
            F.max("value").alias("max_value"),
        )
    )


def estimate_ingest_latency(trades: DataFrame) -> DataFrame:
    """Estimate hourly percentiles of ingestion latency in milliseconds. Clock skew can cause negative values."""
    return (
        trades.filter("event_time is not null")
        .withColumn(
            "latency",
            unix_millis(parse_arrival_time("ingested_at")) - col("event_time"),
        )
        .groupBy(timestamp_millis(period_start("event_time", HOUR)).alias("hour"))
        .agg(
            count("latency").alias("row_count"),
            expr("count_if(latency < 0)").alias("negative_count"),
            *_approx_quantiles(
                "latency", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
            ),
            F.max("latency").alias("max_ms"),
        )
        .filter("row_count > 0")
    )


def estimate_active_symbols(trades: DataFrame) -> DataFrame:
    """Estimate distinct traded symbols per hour, then merge the hourly sketches for daily and overall counts.

    Uses theta sketches, whose estimate depends only on the set of symbols and not on row order.
    """
    # Hash the symbols first because the sketch ignores empty strings, which count as a symbol here.
    sketch = theta_sketch_agg(xxhash64("symbol"), _THETA_LG_NOM_ENTRIES)
    hourly_sketches = (
        filter_valid_trades(trades)
        .groupBy(period_start("trade_time", HOUR).alias("hour_ms"), "symbol")
        .agg(count("*").alias("trades"))
        .groupBy("hour_ms")
        .agg(F.sum("trades").alias("trades"), sketch.alias("symbols"))
        .withColumn("day_ms", period_start("hour_ms", DAY))
    )
    grains_sql = (
        "stack(3, 'hour', hour_ms, 'day', day_ms, 'all', null) as (grain, start_ms)"
    )
    return (
        hourly_sketches.selectExpr("trades", "symbols", grains_sql)
        .groupBy("grain", timestamp_millis("start_ms").alias("period_start"))
        .agg(
            F.sum("trades").alias("trade_count"),
            theta_sketch_estimate(
                theta_union_agg("symbols", _THETA_LG_NOM_ENTRIES)
            ).alias("symbol_estimate"),
        )
    )


def find_hot_keys(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find keys that account for at least ``min_share`` of a topic's keyed records, using a frequent-items sketch.

    The sketch is sized for an error below 10% of ``min_share``, and the cutoff is 75% of ``min_share``.
    There are therefore no false negatives, and no key below half of ``min_share`` is returned.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError("The share must lie between 0.0001 and 1")
    sketch = expr(
        f"approx_top_k(make_valid_utf8(string(record_key)), {int(2 / min_share)}, {int(100 / min_share)})"
    )
    return (
        records.filter("record_key is not null")
        .agg(sketch.alias("keys"), count("*").alias("total_records"))
        .select(inline("keys").alias("symbol", "record_estimate"), "total_records")
        .filter(col("record_estimate") >= col("total_records") * (0.75 * min_share))
    )


def _approx_quantiles(column: str, quantiles: Mapping[str, float]) -> list[Column]:
    estimates = percentile_approx(column, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
