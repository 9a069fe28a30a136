"""Cluster symbols by their intraday trading activity."""

import json
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    from_json,
    lit,
    sqrt,
    transform,
    zip_with,
)

from tickloom.functions.clock import hour_of_day
from tickloom.operators.staging import filter_valid_trades
from tickloom.sources.folders import checkpoint_to_shared_folder

Centroid = list[float]

_HOURS_PER_DAY = 24
# Centroid shifts below this are floating-point noise caused by summation order.
_CONVERGENCE_TOLERANCE = 1e-9


def build_activity_profiles(trades_df: DataFrame, min_trades: int = 24) -> DataFrame:
    """Build each symbol's ``profile``: the fraction of its trades in each of the 24 UTC hours of the day."""
    profile_sql = f"transform(sequence(0, {_HOURS_PER_DAY - 1}), hour -> coalesce(try_element_at(by_hour, hour), 0) / trade_count)"
    return (
        filter_valid_trades(trades_df)
        .groupBy("symbol", hour_of_day("trade_time").alias("hour"))
        .count()
        .groupBy("symbol")
        .agg(
            F.sum("count").alias("trade_count"),
            expr("map_from_entries(collect_list(struct(hour, count)))").alias(
                "by_hour"
            ),
        )
        .filter(col("trade_count") >= min_trades)
        .select("symbol", "trade_count", expr(profile_sql).alias("profile"))
    )


def cluster_activity_profiles(
    trades_df: DataFrame, num_clusters: int = 3, min_trades: int = 24, seed: int = 7
) -> DataFrame:
    """Group symbols into ``num_clusters`` non-empty k-means clusters, or fewer if there are fewer distinct profiles.

    Clusters are numbered by their first symbol; ``distance`` is the Euclidean distance to the cluster's centroid.
    """
    profiles_df = checkpoint_to_shared_folder(
        build_activity_profiles(trades_df, min_trades)
    )
    if profiles_df.isEmpty():
        centroids = [[0.0] * _HOURS_PER_DAY]
    else:
        # The block solver fails when there are fewer distinct profiles than clusters.
        model = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=200,
            tol=_CONVERGENCE_TOLERANCE,
            initMode="random",
            solver="row",
        ).fit(profiles_df.select(array_to_vector("profile").alias("features")))
        centroids = _refine_centroids(
            profiles_df,
            [centroid.tolist() for centroid in model.clusterCenters()],
            num_clusters,
        )
    return _assign_clusters(profiles_df, centroids).drop("profile")


def _assign_clusters(profiles_df: DataFrame, centroids: list[Centroid]) -> DataFrame:
    def euclidean_distance(centroid):
        squared_diffs = zip_with(
            "profile", centroid, lambda share, mean: F.pow(share - mean, 2)
        )
        return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

    centroids_col = from_json(lit(json.dumps(centroids)), "array<array<double>>")
    return profiles_df.withColumn(
        "distances", transform(centroids_col, euclidean_distance)
    ).selectExpr(
        *profiles_df.columns,
        "int(array_position(distances, array_min(distances))) as cluster_no",
        "array_min(distances) as distance",
    )


def _refine_centroids(
    profiles_df: DataFrame, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Run k-means iterations until convergence, reseeding empty clusters with the farthest outlier.

    ``KMeans`` may stop early or leave a cluster empty. Returns the centroids sorted by each cluster's first symbol.
    """
    mean_profile = expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in range(_HOURS_PER_DAY))})"
    )
    while True:
        cluster_stats = (
            _assign_clusters(profiles_df, centroids)
            .groupBy("cluster_no")
            .agg(
                mean_profile.alias("mean"),
                F.min("symbol").alias("first_symbol"),
                expr(
                    "if(min(profile) != max(profile), max(struct(distance, profile)), null)"
                ).alias("outlier"),
            )
            .collect()
        )
        cluster_stats.sort(key=lambda cluster: cluster.first_symbol)
        converged = all(
            math.dist(cluster.mean, centroids[cluster.cluster_no - 1])
            < _CONVERGENCE_TOLERANCE
            for cluster in cluster_stats
        )
        outliers = [cluster.outlier for cluster in cluster_stats if cluster.outlier]
        centroids = [cluster.mean for cluster in cluster_stats]
        if len(cluster_stats) < num_clusters and outliers:
            centroids.append(max(outliers).profile)
        elif converged:
            return centroids
