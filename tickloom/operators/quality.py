"""Data quality checks for the staging views and marts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, zeroifnull

MODEL_KEYS = {
    "stg_trades": ("symbol", "traded_at"),
    "stg_metrics": ("symbol", "window_end"),
    "mart_ohlcv_1h": ("symbol", "hour"),
    "mart_volume_heatmap": ("symbol", "hour_of_day", "day_of_week"),
    "mart_top_movers": ("symbol",),
}
# Trades often share a millisecond, so their key must be non-null but need not be unique.
MODELS_ALLOWING_DUPLICATE_KEYS = {"stg_trades"}

# Row-level failure conditions by model and check. The VWAP range checks include a tolerance for
# rounding both the VWAP and the price bounds to six decimals.
ROW_CHECKS = {
    "stg_metrics": {
        "vwap_in_range": "price_min - vwap > 1.5e-6 or vwap - price_max > 1.5e-6"
    },
    "mart_ohlcv_1h": {"vwap_in_range": "low - vwap > 1.5e-6 or vwap - high > 1.5e-6"},
    "mart_top_movers": {
        "valid_direction": "direction is null or direction not in ('UP', 'DOWN', 'FLAT')",
        "null_change": "price_change_pct is null",
    },
}


def run_checks(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per model and check with checked and failed row counts. Each model is scanned once."""
    results = reduce(
        DataFrame.unionByName, (_check_model(name, df) for name, df in models.items())
    )
    return results.withColumn("passed", col("rows_failed") == 0)


def _check_model(model_name: str, df: DataFrame) -> DataFrame:
    key_cols = MODEL_KEYS[model_name]
    conditions = {
        "null_key": " or ".join(f"{column} is null" for column in key_cols),
        **ROW_CHECKS.get(model_name, {}),
    }
    count_exprs = [count("*").alias("rows_checked")]
    count_exprs += [
        expr(f"count_if({condition})").alias(check)
        for check, condition in conditions.items()
    ]
    check_names = list(conditions)

    if model_name in MODELS_ALLOWING_DUPLICATE_KEYS:
        totals = df.agg(*count_exprs)
    else:
        check_names.append("repeated_key")
        counts_by_key = (
            df.groupBy(*key_cols)
            .agg(*count_exprs)
            .withColumn("repeated_key", col("rows_checked") - 1)
        )
        totals = counts_by_key.agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("rows_checked", *check_names)
            )
        )

    return totals.unpivot(
        "rows_checked", check_names, "check_name", "rows_failed"
    ).select(
        lit(model_name).alias("model"), "check_name", "rows_checked", "rows_failed"
    )
