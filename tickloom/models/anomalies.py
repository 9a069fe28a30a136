"""Detect anomalous windows against per-symbol baselines instead of a single global threshold."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, expr

from tickloom.operators.staging import deduplicate_windows
from tickloom.sources.folders import written_out

# The 99.9% chi-squared quantile for three features: one normal window in a thousand scores above it.
ANOMALY_THRESHOLD = 16.27
# Features are treated as collinear if the determinant of their correlation matrix is below this.
_MIN_DETERMINANT = 1e-6

# The squared Mahalanobis distance of standardised a, b and c, with the matrix inverse expanded by cofactors.
_ANOMALY_SCORE_SQL = """(
    a * a * (1 - bc * bc) + b * b * (1 - ac * ac) + c * c * (1 - ab * ab)
    + 2 * (a * b * (ac * bc - ab) + a * c * (ab * bc - ac) + b * c * (ab * ac - bc))
) / determinant"""


def detect_unusual_windows(
    metrics_df: DataFrame, threshold: float = ANOMALY_THRESHOLD, min_windows: int = 20
) -> DataFrame:
    """Score each window by squared Mahalanobis distance from its symbol's mean log count, log volume and price change.

    Symbols with too few windows, or with constant or collinear features, are excluded.
    """
    features_df = (
        deduplicate_windows(metrics_df)
        .filter("trade_count > 0 and volume > 0 and price_change_pct is not null")
        .selectExpr(
            "symbol",
            "window_end",
            "ln(trade_count) as a",
            "ln(volume) as b",
            "price_change_pct as c",
        )
    )
    symbol_stats_df = (
        features_df.groupBy("symbol")
        .agg(
            count("*").alias("windows"),
            *(avg(x).alias(f"mean_{x}") for x in "abc"),
            *(
                expr(f"if(min({x}) < max({x}), stddev_pop({x}), null)").alias(
                    f"spread_{x}"
                )
                for x in "abc"
            ),
            *(covar_pop(x, y).alias(x + y) for x, y in ("ab", "ac", "bc")),
        )
        .withColumns(
            {
                x + y: expr(f"try_divide({x + y}, spread_{x} * spread_{y})")
                for x, y in ("ab", "ac", "bc")
            }
        )
        .withColumn(
            "determinant", expr("1 + 2 * ab * ac * bc - ab * ab - ac * ac - bc * bc")
        )
        .filter(
            (col("windows") >= min_windows) & (col("determinant") >= _MIN_DETERMINANT)
        )
    )
    # Materialise the stats so Spark broadcasts based on actual size. If they are too large, it can split skewed keys.
    return (
        features_df.join(written_out(symbol_stats_df), "symbol")
        .withColumns({x: expr(f"({x} - mean_{x}) / spread_{x}") for x in "abc"})
        .select("symbol", "window_end", expr(_ANOMALY_SCORE_SQL).alias("score"))
        .withColumn("is_unusual", col("score") > threshold)
    )
