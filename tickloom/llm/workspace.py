"""Temporary storage for an operator's intermediate tables that survives executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.session import session_settings
from tickloom.sources.folders import scratch

BROADCAST_BYTES = 32 * 2**20
# The JVM does not JIT-compile larger methods, such as whole-stage codegen over many columns. Let Spark split them.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_STEP_SETTINGS = {
    # Once a step's output is materialised, its shuffle files are no longer needed for recovery.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Python workers hold several copies of each Arrow batch and do not release their peak memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    # The tables hold hashes and distinct texts, which do not benefit from dictionary encoding.
    "parquet.enable.dictionary": "false",
}


class Workspace(NamedTuple):
    """A fresh folder under ``spark.checkpoint.dir``."""

    store: Callable[[DataFrame], DataFrame]
    """Eagerly materialise a DataFrame. The result has no lineage and has accurate size statistics."""


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace that is deleted on exit. Checkpoint any results that are needed afterwards."""
    with scratch(spark) as store, session_settings(spark, _STEP_SETTINGS):
        yield Workspace(store)


def broadcast_if_small(
    df: DataFrame, row_bytes: Column, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Hint a broadcast join if ``row_bytes`` sums to at most ``max_bytes``, and a sort-merge join otherwise."""
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return df.hint("broadcast" if total_bytes <= max_bytes else "merge")
