"""Connected components of a graph stored as an edge list."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from tickloom.sources.folders import written_out


def connected_components(
    edge_list: DataFrame, materialize: Callable[[DataFrame], DataFrame] = written_out
) -> DataFrame:
    """Label each ``node`` in the two-column ``edge_list`` with its component's smallest node and size.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the member
    of its neighbourhood with the smallest hash, until no edges remain. Each iteration removes a constant
    fraction of the nodes on average, so even a long chain takes O(log n) iterations. Intermediate results
    are written with ``materialize``; see ``folders.scratch``.
    """
    edges = edge_list.toDF("a", "b")
    labels = None
    # Checkpoints would keep Spark's size estimates, which multiply with every iteration until query planning stalls.
    for iteration in count():
        label_mapping = materialize(
            edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) as (node, near)")
            .groupBy("node")
            .agg(
                expr(f"min(struct(xxhash64({iteration}, near), near)).near").alias(
                    "label"
                )
            )
        )
        labels = (
            label_mapping
            if labels is None
            else _relabel(labels, "label", label_mapping)
        )
        edges = materialize(
            _relabel(_relabel(edges, "a", label_mapping), "b", label_mapping)
            .filter("a != b")
            .selectExpr("least(a, b) as a", "greatest(a, b) as b")
            .distinct()
        )
        if edges.isEmpty():
            break
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return labels.join(components, "label").select("node", "component", "size")


def _relabel(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    joined = df.join(label_mapping.toDF(column, "merged"), column, "left")
    return joined.withColumn(column, coalesce("merged", column)).drop("merged")
