"""Producer job: convert exchange frames to JSON trades and publish them keyed by symbol."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, when
from pyspark.sql.types import StringType

from tickloom import schemas
from tickloom.operators.messages import encode_trade, normalize_frames
from tickloom.session import cached
from tickloom.sources.batches import AppendTarget, Batch, DatePartitioning
from tickloom.sources.tables import AppendTable
from tickloom.sources.topics import Topic
from tickloom.streaming.outputs import Output

log = logging.getLogger(__name__)

REJECTED_FRAME_SCHEMA = schemas.extend_schema(schemas.FRAME, reason=StringType())


def rejected_frames_table(path: str) -> AppendTable:
    """Return the dead-letter table for frames that are not valid trades, each with its rejection reason."""
    return AppendTable(
        path,
        REJECTED_FRAME_SCHEMA,
        DatePartitioning("received_date", "unix_millis(received_at)"),
    )


def ingest_frames(
    frames: DataFrame, topic: Topic, dead_letter_sink: AppendTarget
) -> Output:
    """Publish each symbol's trades in frame order. Invalid frames go to ``dead_letter_sink`` and don't fail the job."""
    validated_df = (
        normalize_frames(frames)
        .withColumns(
            {**encode_trade(), "payload": when(isnotnull("reason"), col("payload"))}
        )
        .select(*REJECTED_FRAME_SCHEMA.names, "record_key", "record_value")
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            total, rejected = batch_df.agg(count("*"), count("reason")).first()
            if total > rejected:
                topic.publish(
                    batch_df.filter("reason is null"), batch, order="frame_id"
                )
            if rejected:
                dead_letter_sink.append(
                    batch_df.filter("reason is not null").select(
                        *REJECTED_FRAME_SCHEMA.names
                    ),
                    batch,
                )
        log.info(
            "Batch %d: published %d trades, rejected %d frames",
            batch.number,
            total - rejected,
            rejected,
        )

    return Output(validated_df, write_batch)
