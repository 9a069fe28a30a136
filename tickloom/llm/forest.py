"""Path compression and union-find over forests stored as parent-pointer tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, lit

from tickloom.llm.workspace import Workspace


def find_roots(workspace: Workspace, parents: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth`` for each row of a materialized, acyclic (``node``, ``parent``) table.

    Uses pointer jumping: each iteration follows two more pointers from the previous one, tripling the resolved length.
    """
    paths = parents.select(
        "node", col("parent").alias("root"), lit(1).cast("long").alias("depth")
    )
    while True:
        paths = workspace.store(
            _advance_to_ancestors(_advance_to_ancestors(paths, paths), paths)
        )
        if paths.filter("moved").isEmpty():
            return paths.drop("moved")


def union_find(workspace: Workspace, edges: DataFrame) -> DataFrame:
    """Return connected components as (``node``, ``root``), given materialized edges (``a``, ``b``) with no self-loops.

    The root is the smallest node in its component and has no row of its own. Each iteration attaches every root to its
    smallest neighbor and compresses the paths, until no edge connects two trees. Every two iterations reduce the
    number of trees by at least half.
    """
    root_mappings = []
    while not edges.isEmpty():
        parents = edges.groupBy(greatest("a", "b").alias("node")).agg(
            F.min(least("a", "b")).alias("parent")
        )
        roots = find_roots(workspace, workspace.store(parents)).select("node", "root")
        root_mappings.append(roots)
        edges = workspace.store(
            _replace_endpoint_with_root(
                _replace_endpoint_with_root(edges, "a", roots), "b", roots
            ).filter("a != b")
        )
    if len(root_mappings) > 1:
        return find_roots(
            workspace, reduce(DataFrame.union, root_mappings).toDF("node", "parent")
        ).drop("depth")
    return root_mappings[0] if root_mappings else edges.toDF("node", "root")


def _advance_to_ancestors(paths: DataFrame, pointers: DataFrame) -> DataFrame:
    ancestors = pointers.selectExpr("node as root", "root as higher", "depth as steps")
    return paths.join(ancestors, "root", "left").select(
        "node",
        coalesce("higher", "root").alias("root"),
        (col("depth") + coalesce("steps", lit(0))).alias("depth"),
        isnotnull("higher").alias("moved"),
    )


def _replace_endpoint_with_root(
    edges: DataFrame, side: str, roots: DataFrame
) -> DataFrame:
    return (
        edges.join(roots.toDF(side, "root"), side, "left")
        .withColumn(side, coalesce("root", side))
        .drop("root")
    )
