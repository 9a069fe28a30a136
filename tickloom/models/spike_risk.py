"""Predict the probability of a price spike in the next few minutes from recent volatility."""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    exp,
    lit,
    log,
    unix_micros,
    unix_millis,
    zeroifnull,
)

from tickloom.functions.clock import DAY, MINUTE, period_number
from tickloom.functions.prices import change_pct
from tickloom.operators.alerts import SPIKE_THRESHOLD_PCT
from tickloom.operators.history import with_later_close
from tickloom.operators.series import apply_trailing_window, aggregate_cumulative
from tickloom.operators.staging import deduplicate_windows
from tickloom.sources.folders import checkpoint_to_shared_folder

# Per-window volatility measures in percent, and the lookbacks in minutes over which each is averaged.
_MEASURES = {
    "range": "abs(price_max - price_min) / vwap * 100",
    "change": "abs(price_change_pct)",
}
_TRAILING_MINUTES = (0, 5, 30)
# Measures are clipped at the ceiling to limit the effect of outlier prices. The floor keeps logarithms finite.
_CEILING_PCT = 5.0
_FLOOR_PCT = 0.01
# Added to each feature's variance, so the covariance matrix stays invertible with constant or duplicate features.
_RIDGE = 1e-3

FEATURES = [
    f"{measure}_{minutes}m" for measure in _MEASURES for minutes in _TRAILING_MINUTES
]


def predict_spike_risk(
    metrics_df: DataFrame,
    horizon_seconds: int = 180,
    threshold: float = SPIKE_THRESHOLD_PCT,
    train_percent: int = 70,
) -> DataFrame:
    """Train on the earliest ``train_percent`` of the examples and predict ``risk`` for the rest.

    To avoid label leakage, an example is used for training only if its outcome was known at the cutoff.
    """
    examples_df = checkpoint_to_shared_folder(
        build_labelled_examples(metrics_df, horizon_seconds, threshold)
    )
    end_micros = unix_micros("window_end")
    cutoff_micros = _find_train_cutoff(examples_df, train_percent)
    risk = fit_risk_model(
        examples_df.filter(end_micros + horizon_seconds * 1_000_000 <= cutoff_micros)
    )
    return examples_df.filter(end_micros > cutoff_micros).select(
        "symbol", "window_end", "spiked", risk.alias("risk")
    )


def with_features(windows_df: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` columns to deduplicated windows, without look-ahead."""

    def add_trailing_means(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        frames = {
            minutes: window_spec.rangeBetween(-minutes * MINUTE, 0)
            for minutes in _TRAILING_MINUTES
        }
        return df.withColumns(
            {
                f"{measure}_{minutes}m": log(
                    zeroifnull(avg(measure).over(frame)) + _FLOOR_PCT
                )
                for measure in _MEASURES
                for minutes, frame in frames.items()
            }
        )

    clipped_measures = {
        name: F.expr(f"if({expr} > {_CEILING_PCT}, {_CEILING_PCT}, {expr})")
        for name, expr in _MEASURES.items()
    }
    measures_df = windows_df.withColumns(
        {"end_ms": unix_millis("window_end"), **clipped_measures}
    )
    return apply_trailing_window(
        measures_df, "end_ms", max(_TRAILING_MINUTES) * MINUTE, DAY, add_trailing_means
    )


def build_labelled_examples(
    metrics_df: DataFrame, horizon_seconds: int, threshold: float
) -> DataFrame:
    """Build window features and the ``spiked`` label: whether the close moved over ``threshold``% at the horizon."""
    windows_df = deduplicate_windows(metrics_df)
    spiked = F.abs(change_pct("price_close", "later_close")) > threshold
    return (
        with_later_close(with_features(windows_df), windows_df, horizon_seconds)
        .filter("price_close > 0 and later_close > 0")
        .select("symbol", "window_end", spiked.alias("spiked"), *FEATURES)
    )


def fit_risk_model(examples_df: DataFrame) -> Column:
    """Return the spike probability as an expression over ``FEATURES``, or the smoothed base rate if a class is missing.

    Uses linear discriminant analysis, which needs only per-class means and covariances and so fits in one
    aggregation. Logistic regression would need dozens of passes over the examples.
    """
    covariances = (
        covar_pop(x, y) for x, y in combinations_with_replacement(FEATURES, 2)
    )
    moments_df = examples_df.groupBy("spiked").agg(
        count("*").alias("size"),
        array(*(avg(name) for name in FEATURES)).alias("mean"),
        array(*covariances).alias("covariances"),
    )
    class_stats = {row.spiked: row for row in moments_df.collect()}
    negative = class_stats.get(False)
    positive = class_stats.get(True)
    total = sum(row.size for row in class_stats.values())
    if not (negative and positive):
        return lit(((positive.size if positive else 0) + 1) / (total + 2))

    pooled_cov = np.zeros((len(FEATURES), len(FEATURES)))
    upper = np.triu_indices(len(FEATURES))
    pooled_cov[upper] = pooled_cov.T[upper] = np.average(
        [negative.covariances, positive.covariances], 0, [negative.size, positive.size]
    )
    weights = np.linalg.solve(
        pooled_cov + _RIDGE * np.eye(len(FEATURES)),
        np.subtract(positive.mean, negative.mean),
    )
    intercept = (
        math.log(positive.size / negative.size)
        - weights @ np.add(positive.mean, negative.mean) / 2
    )
    log_odds = sum(
        (col(name) * weight for name, weight in zip(FEATURES, weights.tolist())),
        lit(float(intercept)),
    )
    return 1 / (1 + exp(-log_odds))


def _find_train_cutoff(examples_df: DataFrame, percent: int) -> int:
    """Return the earliest window end, in microseconds, with at least ``percent`` of the examples at or before it."""
    day = period_number("unix_millis(window_end)", DAY)
    cumulative_df = aggregate_cumulative(
        examples_df.selectExpr("window_end", "1 as so_far"),
        [],
        "window_end",
        day,
        F.sum,
        ["so_far"],
    )
    candidates_df = cumulative_df.filter(
        col("so_far") * 100 >= examples_df.count() * percent
    )
    return candidates_df.agg(F.min(unix_micros("window_end"))).first()[0] or 0
