"""Topics of keyed records, backed by Kafka or a folder. Both return rows with the ``schemas.RECORD`` schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    timestamp_millis,
    unix_millis,
)
from pyspark.sql.streaming import DataStreamReader

from tickloom import schemas
from tickloom.functions.clock import SECOND
from tickloom.sources import folders
from tickloom.sources.batches import Batch
from tickloom.sources.tables import read_table, stream_table

# Number of low bits in which monotonically_increasing_id() stores the row index within a partition.
_ROW_BITS = 33
_FILE_MODIFICATION_TIME = "_metadata.file_modification_time"
# Name of the observed metric in which a folder subscriber reports each batch's latest file modification time.
_CLAIMED = "taken"


class Topic(Protocol):
    """A log of keyed records that streams read from and publish to."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the records published so far."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream all records from the earliest offsets."""

    def subscribe_at_end(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream the records that arrive after the job with this checkpoint first starts."""

    def publish(
        self, records: DataFrame, batch: Batch, order: str | None = None
    ) -> None:
        """Publish ``record_key`` and ``record_value``, ordered per key by the unique numeric column ``order``."""

    def backlog(self, spark: SparkSession, progress: Sequence[Mapping]) -> int:
        """Return the consumer lag in records, given a subscriber's recent progress reports, oldest first."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session needs the ``spark-sql-kafka-0-10`` package."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    """Additional connector options, such as credentials or ``maxOffsetsPerTrigger``."""

    def read_options(self, starting_offsets: str) -> dict[str, str]:
        """Return the consumer options. By default, offsets that the broker no longer retains are skipped."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "false",
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return the producer options. By default, all in-sync replicas must acknowledge a write."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": "5",
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records retained by the broker."""
        return self._load(spark, spark.read, "earliest")

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream all records from the earliest retained offsets."""
        return self._load(spark, spark.readStream, "earliest")

    def subscribe_at_end(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream records from the latest offsets. The connector checkpoints the starting offsets itself."""
        return self._load(spark, spark.readStream, "latest")

    def publish(
        self, records: DataFrame, batch: Batch, order: str | None = None
    ) -> None:
        """Publish one batch with at-least-once delivery: a replayed batch is sent again."""
        to_kafka_rows(records, order).write.format("kafka").options(
            **self.write_options()
        ).save()

    def backlog(self, spark: SparkSession, progress: Sequence[Mapping]) -> int:
        """Return the total lag between the last batch's end offsets and the latest offsets reported by the broker."""
        source = progress[-1]["sources"][0]
        latest, consumed = (
            (source.get(key) or {}).get(self.name, {})
            for key in ("latestOffset", "endOffset")
        )
        return sum(
            offset - consumed.get(partition, 0) for partition, offset in latest.items()
        )

    def _load(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        starting_offsets: str,
    ) -> DataFrame:
        # Without minPartitions, a single task would decode the entire partition of a high-volume symbol.
        reader = reader.option("minPartitions", spark.sparkContext.defaultParallelism)
        return from_kafka_rows(
            reader.load(format="kafka", **self.read_options(starting_offsets))
        )


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the record schema."""
    return df.selectExpr(
        "offset as record_offset",
        "bigint(partition) as partition_id",
        "topic",
        "timestamp as record_ts",
        "key as record_key",
        "value as record_value",
    )


def to_kafka_rows(records: DataFrame, order: str | None = None) -> DataFrame:
    """Convert records to Kafka connector rows. Per-key ordering requires each key to be sent by a single task."""
    if order:
        records = records.repartition("record_key").sortWithinPartitions(order)
    return records.selectExpr("record_key as key", "record_value as value")


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, used to archive or substitute for a Kafka topic."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    """Additional file source options, such as ``maxBytesPerTrigger``."""
    partitions: int = 64
    """Number of partition ids that ordered records are hashed into by key."""
    spreading: bool | None = None
    """Whether readers repartition the records across all cores; see ``repartition_messages``."""

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> "FolderTopic":
        """Return the topic at ``path``, creating its folder so that it can be read before the first publish."""
        folders.make_folder(spark, path)
        return cls(path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the records published so far."""
        return self._spread(self._files(spark))

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream all records, ignoring files that are deleted before they are read."""
        records = stream_table(
            spark, self.path, schemas.RECORD, ignoreMissingFiles="true", **self.options
        )
        observed = records.select(
            "*", unix_millis(_FILE_MODIFICATION_TIME).alias("written_ms")
        )
        return self._spread(
            observed.observe(_CLAIMED, F.max("written_ms").alias("written_ms")).drop(
                "written_ms"
            )
        )

    def subscribe_at_end(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream records after the latest offsets as of the first start. Restarts reuse those starting offsets."""
        latest_offsets = (
            self._files(spark)
            .groupBy("partition_id")
            .agg(F.max("record_offset").alias("newest"))
        )
        offsets_path = f"{checkpoint}/starting_offsets"
        if not folders.exists(spark, offsets_path):
            with folders.Draft(spark, checkpoint) as staging:
                latest_offsets.write.parquet(staging.path)
                staging.publish(offsets_path)
        return (
            self.subscribe(spark)
            .join(
                read_table(spark, offsets_path, latest_offsets.schema),
                "partition_id",
                "left",
            )
            .filter("newest is null or record_offset > newest")
            .select(*schemas.RECORD.names)
        )

    def publish(
        self, records: DataFrame, batch: Batch, order: str | None = None
    ) -> None:
        """Publish one batch atomically and exactly once.

        If ``order`` is given, that column becomes the offset and the files are sorted by it, so a hot key
        stays ordered even when many tasks write it. Otherwise offsets continue from the topic's last
        delivery, regardless of which publisher wrote it. Concurrent publishers are not supported.
        """
        spark = records.sparkSession
        last_delivery = folders.get_last_path(spark, self.path, "delivery=*")
        sequence_number = (
            int(last_delivery.removeprefix("delivery=").partition("-")[0]) + 1
            if last_delivery
            else 1
        )
        if order:
            records = records.orderBy(order)
            partition = pmod(F.hash("record_key"), lit(self.partitions))
            offset = col(order)
        else:
            row_index = monotonically_increasing_id() % (1 << _ROW_BITS)
            partition = spark_partition_id()
            offset = row_index + (sequence_number << _ROW_BITS)
        output_df = records.select(
            offset.alias("record_offset"),
            partition.cast("bigint").alias("partition_id"),
            lit(self.path.rstrip("/").rpartition("/")[2]).alias("topic"),
            current_timestamp().alias("record_ts"),
            col("record_key").cast("binary"),
            col("record_value").cast("binary"),
        )
        replayed = folders.get_last_path(
            spark, self.path, f"delivery={'?' * 10}-{folders.escape_glob(batch.name)}"
        )
        with folders.Draft(spark, self.path) as staging:
            # Replayed batches must still be computed to advance the streaming state.
            delivery_name = f"{sequence_number:010d}-{batch.name}"
            output_df.withColumn("delivery", lit(delivery_name)).write.partitionBy(
                "delivery"
            ).parquet(staging.path)
            for delivery in (
                []
                if replayed
                else folders.list_paths(spark, staging.path, "delivery=*")
            ):
                staging.publish(f"{self.path}/{delivery}", delivery)

    def backlog(self, spark: SparkSession, progress: Sequence[Mapping]) -> int:
        """Count the records in files newer than the last consumed file, without opening any other files.

        Files are consumed oldest first. A subscriber that consumed none recently was caught up at its last trigger.
        """
        file_mtimes = [
            report.get("observedMetrics", {}).get(_CLAIMED, {}).get("written_ms")
            for report in progress
        ]
        last_trigger_ms = (
            datetime.fromisoformat(progress[-1]["timestamp"]).timestamp() * SECOND
        )
        cutoff = timestamp_millis(
            lit(max(filter(None, file_mtimes), default=int(last_trigger_ms)))
        )
        return self._files(spark).filter(col(_FILE_MODIFICATION_TIME) > cutoff).count()

    def _spread(self, records: DataFrame) -> DataFrame:
        return repartition_messages(records, self.path, "record_offset", self.spreading)

    def _files(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(schemas.RECORD)
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
        )


def open_topic(address: str) -> KafkaTopic | FolderTopic:
    """Open the topic at ``kafka://host:port[,host:port]/name`` or a folder, with optional ``?option=value&...``."""
    location, _, query = address.partition("?")
    options = dict(parse_qsl(query))
    if not location.startswith("kafka://"):
        should_repartition = {"true": True, "false": False, None: None}[
            options.pop("spread", None)
        ]
        return FolderTopic(location, options, spreading=should_repartition)
    servers, _, name = location.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"Expected kafka://servers/topic, got {location}")
    return KafkaTopic(servers, name, options)


def repartition_messages(
    messages: DataFrame, path: str, sequence_col: str, enabled: bool | None = None
) -> DataFrame:
    """Repartition the ``messages`` read from ``path`` across all cores. Decoding costs far more than this shuffle.

    If ``enabled`` is None, repartition only when the existing files would leave at least a quarter of the cores idle.
    """
    spark = messages.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if enabled is None:
        source_df = (
            spark.read.schema(messages.schema)
            .option("recursiveFileLookup", "true")
            .parquet(path)
        )
        enabled = source_df.rdd.getNumPartitions() <= 0.75 * num_cores
    return (
        messages.repartition(num_cores, block_partition_key(sequence_col))
        if enabled
        else messages
    )


def block_partition_key(sequence_col: str) -> Column:
    """Return an evenly distributed partition key that keeps consecutive messages together for efficient aggregation."""
    return shiftright(sequence_col, 8)
