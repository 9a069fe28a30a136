"""Replay an archived topic in publish order to simulate a live job."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from tickloom.functions.clock import period_start
from tickloom.sources import folders
from tickloom.sources.topics import FolderTopic, block_partition_key


class Replay:
    """Replays records to a new topic in batches, one per ``length`` milliseconds of ``record_ts``."""

    def __init__(self, records_df: DataFrame, length: int) -> None:
        self._spark = records_df.sparkSession
        run_dir = folders.new_run_folder(self._spark)
        self._waiting = f"{run_dir}/waiting"
        self.topic = FolderTopic.create(self._spark, f"{run_dir}/topic")
        batched_df = records_df.withColumn(
            "delivery", period_start("unix_millis(record_ts)", length)
        )
        # Every task writes part of every batch, so each batch can be read with the same parallelism.
        batched_df.repartition(block_partition_key("record_offset")).write.partitionBy(
            "delivery"
        ).parquet(self._waiting)

    def deliveries(self) -> Iterator[int]:
        """Publish one complete batch to the topic per iteration, oldest first, and yield its start time."""
        pending_partitions = folders.list_paths(
            self._spark, self._waiting, "delivery=*"
        )
        for start_ms in sorted(
            int(name.partition("=")[2]) for name in pending_partitions
        ):
            folders.move(
                self._spark,
                f"{self._waiting}/delivery={start_ms}",
                f"{self.topic.path}/{start_ms}",
            )
            yield start_ms
