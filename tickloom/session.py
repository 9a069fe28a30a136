"""Helpers for creating a SparkSession and for using a caller's session without leaking config or cache state."""

import sys
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# None of these settings affect query results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this one has min/max statistics, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The library adds no jars to a session, so its streams and jobs can all share generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a call site for every column operation costs more than most serving queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Each open file holds a buffer, so cap the writers. A task with more output partitions sorts its remaining rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
_unsorted_blocks: dict[SparkSession, tuple[int, ExitStack]] = {}
_unsorted_lock = threading.Lock()


def build_session(
    app_name: str = "tickloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's defaults. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent writers, so tasks stream rows to one file per partition instead of buffering and sorting them.

    The setting must not change during a write, so overlapping contexts are reference counted and only the last to
    exit restores it.
    """
    with _unsorted_lock:
        ref_count, exit_stack = _unsorted_blocks.get(spark, (0, ExitStack()))
        if not ref_count:
            exit_stack.enter_context(
                session_settings(spark, _CONCURRENT_WRITER_SETTINGS)
            )
        _unsorted_blocks[spark] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _unsorted_lock:
            ref_count, _ = _unsorted_blocks.pop(spark)
            if ref_count > 1:
                _unsorted_blocks[spark] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently. Once all finish, return their results or raise the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's pandas functions by value, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
