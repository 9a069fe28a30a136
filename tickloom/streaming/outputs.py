"""Helpers for starting streaming queries and awaiting their termination."""

import math
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.session import is_local, session_settings, get_shuffle_partitions
from tickloom.sources import folders
from tickloom.sources.batches import Batch, DatePartitioning
from tickloom.sources.tables import AppendTable

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# A plain rename is atomic on a mounted filesystem, where the default manager spawns several processes per file.
_CHECKPOINT_FILE_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}
# Lets queries and their restarts share generated code, instead of each compiling its own.
_DISABLE_ARTIFACT_ISOLATION_CONF = {"spark.sql.artifact.isolation.enabled": "false"}


@dataclass(frozen=True)
class Output:
    """A streaming DataFrame and the function that writes each of its micro-batches."""

    rows: DataFrame
    write: Callable[[DataFrame, Batch], None]
    mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)
    """Default Spark settings for this query. Values already set on the session take precedence."""

    def start(
        self, checkpoint_path: str, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without ``trigger_seconds``, it processes the available data and stops."""
        spark = self.rows.sparkSession

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so a new checkpoint never reuses an old batch's name.
            batch = Batch(
                spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
            )
            # Spark disables AQE for stateful queries, but the batch writes can still use it.
            with session_settings(
                batch_df.sparkSession,
                {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)},
            ):
                self.write(batch_df, batch)

        trigger = (
            {"availableNow": True}
            if trigger_seconds is None
            else {"processingTime": f"{trigger_seconds} seconds"}
        )
        writer = (
            self.rows.writeStream.outputMode(self.mode)
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        with session_settings(spark, self._start_settings(spark, checkpoint_path)):
            return writer.option("checkpointLocation", checkpoint_path).start()

    def run(self, checkpoint_path: str, trigger_seconds: int | None = None) -> None:
        """Start the query and block until it terminates."""
        await_outputs({checkpoint_path: self.start(checkpoint_path, trigger_seconds)})

    def _start_settings(
        self, spark: SparkSession, checkpoint_path: str
    ) -> dict[str, str]:
        defaults = {
            **_DISABLE_ARTIFACT_ISOLATION_CONF,
            **(
                _CHECKPOINT_FILE_MANAGER_CONF
                if folders.is_mounted_filesystem(spark, checkpoint_path)
                else {}
            ),
            **self.settings,
        }
        settings = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        if is_local(spark):
            # Every batch commits every state partition, and local mode gains nothing from more partitions than cores.
            settings[_SHUFFLE_PARTITIONS_KEY] = str(
                min(
                    get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
                )
            )
        return settings


class TableOutput(NamedTuple):
    """A streaming output and a function that reads its target table."""

    output: Output
    read: Callable[[SparkSession], DataFrame]


def create_append_output(
    stream_df: DataFrame,
    path: str,
    partitioning: DatePartitioning,
    settings: Mapping[str, str] | None = None,
) -> TableOutput:
    """Create an output that appends each row of a stream exactly once to the table at ``path``."""
    table = AppendTable(path, stream_df.schema, partitioning)
    return TableOutput(
        Output(stream_df, table.append, settings=settings or {}), table.read
    )


@contextmanager
def stopping(
    queries: Mapping[str, StreamingQuery],
) -> Iterator[Mapping[str, StreamingQuery]]:
    """Stop ``queries`` when the block exits, even if it raises."""
    try:
        yield queries
    finally:
        for query in queries.values():
            query.stop()


def poll_termination(
    queries: Mapping[str, StreamingQuery], timeout_seconds: float
) -> bool:
    """Return whether all ``queries`` terminate within roughly ``timeout_seconds``. Propagate any query's error."""
    running, deadline = list(queries.values()), time.monotonic() + timeout_seconds
    while running := [query for query in running if not query.awaitTermination(1)]:
        if time.monotonic() >= deadline:
            return False
    return True


def await_outputs(queries: Mapping[str, StreamingQuery]) -> None:
    """Block until all ``queries`` terminate. If one fails, stop the others and raise its error."""
    with stopping(queries):
        poll_termination(queries, math.inf)
