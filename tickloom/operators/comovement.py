"""Comovement analysis: pairwise correlations of minute returns and groups of correlated symbols."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    try_divide,
)

from tickloom.functions.clock import DAY, MINUTE, period_number
from tickloom.functions.prices import PRICE_DECIMALS, round_half_up
from tickloom.operators.graph import connected_components
from tickloom.operators.risk import compute_minute_returns
from tickloom.operators.staging import filter_valid_trades
from tickloom.session import register_module_by_value, get_shuffle_partitions
from tickloom.sources.folders import checkpoint_to_shared_folder, scratch

register_module_by_value(__name__)

# Computed over the minutes in which both symbols of a pair have a return: the count, the two means, and the
# centred sums of squares and cross products.
_MOMENTS = ("n", "a", "b", "aa", "bb", "ab")
_SWAPPED_MOMENT_INDICES = [
    _MOMENTS.index(name) for name in ("n", "b", "a", "bb", "aa", "ab")
]
_PAIR_MOMENTS_SCHEMA = "symbol_a string, symbol_b string, " + ", ".join(
    f"{name} double" for name in _MOMENTS
)
# A centred sum of squares below this fraction of the raw sum has lost too much precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-4


def compute_return_correlation(
    trades: DataFrame,
    min_minutes: int = 10,
    block_symbols: int = 256,
    block_days: int = 16,
) -> DataFrame:
    """Compute the Pearson correlation of returns for each symbol pair with at least ``min_minutes`` common minutes.

    To avoid a row per pair and minute, the returns are treated as a sparse symbol-by-minute matrix, split
    into blocks of about ``block_symbols`` by ``block_days``. A task multiplies two blocks covering the
    same days, so its memory is bounded by these sizes, and Spark merges the centred moments over time.
    """
    return_series = checkpoint_to_shared_folder(
        compute_minute_returns(trades)
        .withColumn("minute", expr(f"int(pmod(start_ms, {DAY}) div {MINUTE})"))
        .groupBy("slice", "symbol")
        .agg(
            period_number("min(start_ms)", DAY).alias("day"),
            expr("collect_list((minute, log_return)) as points"),
        )
        .selectExpr(
            "symbol", "day", "points.minute as minutes", "points.log_return as returns"
        )
    )
    num_blocks = max(
        1, math.ceil(return_series.select("symbol").distinct().count() / block_symbols)
    )
    pairs = (
        return_series.withColumn("block", pmod(F.hash("symbol"), lit(num_blocks)))
        .withColumn("partner", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumns(
            {
                "low": least("block", "partner"),
                "high": greatest("block", "partner"),
                "days": period_number("day", block_days),
            }
        )
        # These partitions are small in bytes but CPU-heavy to multiply, so Spark must not coalesce them.
        .repartition(get_shuffle_partitions(trades.sparkSession), "low", "high", "days")
        .groupBy("low", "high", "days")
        .applyInArrow(_multiply_blocks, _PAIR_MOMENTS_SCHEMA)
        .groupBy("symbol_a", "symbol_b")
        .agg(
            F.sum("n").cast("bigint").alias("minute_count"),
            collect_list(array(*_MOMENTS)).alias("blocks"),
        )
        .filter(col("minute_count") >= min_minutes)
    )
    correlation = aggregate(
        "blocks",
        lit([0.0] * len(_MOMENTS)),
        lambda acc, x: array(*_merge_moments(acc, x, x[0] / (acc[0] + x[0]))),
        lambda acc: try_divide(acc[5], sqrt(acc[3]) * sqrt(acc[4])),
    )
    return pairs.withColumn("correlation", correlation).select(
        "symbol_a",
        "symbol_b",
        "minute_count",
        round_half_up("correlation", PRICE_DECIMALS).alias("correlation"),
    )


def find_comovement_groups(
    trades: DataFrame, min_correlation: float = 0.7, min_minutes: int = 10
) -> DataFrame:
    """Group symbols into connected components of highly correlated pairs. Each isolated symbol is its own group."""
    correlated_pairs = compute_return_correlation(trades, min_minutes).filter(
        col("correlation") >= min_correlation
    )
    with scratch(trades.sparkSession) as materialize:
        edges = materialize(correlated_pairs.select("symbol_a", "symbol_b"))
        degrees = (
            edges.select(explode(array(*edges.columns)).alias("symbol"))
            .groupBy("symbol")
            .count()
        )
        groups = connected_components(edges, materialize).toDF(
            "symbol", "group_symbol", "group_size"
        )
        connected_symbols = checkpoint_to_shared_folder(groups.join(degrees, "symbol"))
    members = (
        filter_valid_trades(trades)
        .select("symbol")
        .distinct()
        .join(connected_symbols, "symbol", "left")
    )
    return members.selectExpr(
        "symbol",
        "coalesce(group_symbol, symbol) as group_symbol",
        "coalesce(group_size, 1) as group_size",
        "coalesce(count, 0) as link_count",
    )


def _multiply_blocks(key: tuple, rows: pa.Table) -> pa.Table:
    """Compute the moments of each symbol pair from the two blocks that has at least one common minute."""
    low_block, high_block, _ = (part.as_py() for part in key)
    symbols = pc.unique(rows["symbol"]).sort()
    symbol_idx = pc.index_in(rows["symbol"], symbols).to_numpy()
    days = rows["day"].to_numpy()
    blocks = rows["block"].to_numpy()

    moments = np.zeros((len(_MOMENTS), len(symbols), len(symbols)))
    for day in np.intersect1d(days[blocks == low_block], days[blocks == high_block]):
        left_idx, right_idx = (
            np.flatnonzero((days == day) & (blocks == block))
            for block in (low_block, high_block)
        )
        pair_idx = slice(None), symbol_idx[left_idx, None], symbol_idx[right_idx]
        acc = moments[pair_idx]
        daily_moments = _compute_daily_moments(
            rows.take(left_idx), rows.take(right_idx)
        )
        moments[pair_idx] = _merge_moments(
            acc,
            daily_moments,
            daily_moments[0] / np.maximum(acc[0] + daily_moments[0], 1),
        )
    if low_block != high_block:
        # Pairs whose second symbol sorts first are in the lower triangle; mirror them into the upper triangle.
        moments += moments[_SWAPPED_MOMENT_INDICES].transpose(0, 2, 1)

    idx_a, idx_b = np.nonzero(np.triu(moments[0], 1))
    symbol_columns = {"symbol_a": symbols.take(idx_a), "symbol_b": symbols.take(idx_b)}
    return pa.table(symbol_columns | dict(zip(_MOMENTS, moments[:, idx_a, idx_b])))


def _merge_moments(left, right, right_fraction) -> list:
    """Merge the moments of two sets of minutes (Chan, Golub and LeVeque, 1979).

    ``right_fraction`` is the fraction of the combined count that comes from ``right``. Accepts NumPy arrays
    or Spark array columns. Merging samples of the same constant keeps the variance at exactly zero.
    """
    delta_a = right[1] - left[1]
    delta_b = right[2] - left[2]
    weight = left[0] * right_fraction
    delta_products = (delta_a * delta_a, delta_b * delta_b, delta_a * delta_b)
    centred_sums = [
        left[i] + right[i] + product * weight
        for i, product in enumerate(delta_products, 3)
    ]
    return [
        left[0] + right[0],
        left[1] + delta_a * right_fraction,
        left[2] + delta_b * right_fraction,
        *centred_sums,
    ]


def _compute_daily_moments(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Compute one day's moments with matrix products.

    Pairs affected by catastrophic cancellation are recomputed from centred returns.
    """
    (has_a, a), (has_b, b) = _build_daily_matrices(left), _build_daily_matrices(right)
    n = has_a @ has_b.T
    sum_sq_a = (a * a) @ has_b.T
    sum_sq_b = has_a @ (b * b).T
    mean_a = a @ has_b.T / np.maximum(n, 1)
    mean_b = has_a @ b.T / np.maximum(n, 1)
    centred_sums = np.array(
        [
            sum_sq_a - n * mean_a**2,
            sum_sq_b - n * mean_b**2,
            a @ b.T - n * mean_a * mean_b,
        ]
    )
    moments = np.array([n, mean_a, mean_b, *(centred_sums * (n > 1))])
    is_unstable = (n > 1) & (
        (centred_sums[0] < _CANCELLATION_THRESHOLD * sum_sq_a)
        | (centred_sums[1] < _CANCELLATION_THRESHOLD * sum_sq_b)
    )
    for row in np.flatnonzero(is_unstable.any(axis=1)):
        unstable_cols = np.flatnonzero(is_unstable[row])
        common_mask = has_a[row] * has_b[unstable_cols]
        (mean_x, x), (mean_y, y) = _centre_rows(
            a[row] * common_mask, common_mask
        ), _centre_rows(b[unstable_cols], common_mask)
        moments[1:, row, unstable_cols] = (
            mean_x,
            mean_y,
            (x * x).sum(1),
            (y * y).sum(1),
            (x * y).sum(1),
        )
    return moments


def _centre_rows(values: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's mean and deviations over the minutes in ``mask``. Constant rows deviate by exactly zero."""
    first_value = np.take_along_axis(values, mask.argmax(1, keepdims=True), 1)
    offsets = (values - first_value) * mask
    mean_offset = offsets.sum(1, keepdims=True) / mask.sum(1, keepdims=True)
    return (first_value + mean_offset)[:, 0], (offsets - mean_offset) * mask


def _build_daily_matrices(day_table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Build two symbol-by-minute matrices: a 0/1 mask of minutes with a return, and the returns."""
    mask, values = np.zeros((2, len(day_table), DAY // MINUTE))
    row_idx = np.repeat(
        np.arange(len(day_table)), pc.list_value_length(day_table["minutes"]).to_numpy()
    )
    col_idx = pc.list_flatten(day_table["minutes"]).to_numpy()
    mask[row_idx, col_idx] = 1
    values[row_idx, col_idx] = pc.list_flatten(day_table["returns"]).to_numpy()
    return mask, values
