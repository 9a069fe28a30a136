"""Monitoring for the streaming job: a live view of its windows and a status report of its outputs."""

import json
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, from_json, inline, lit, row_number, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.functions.clock import SECOND
from tickloom.session import run_concurrently
from tickloom.sources.folders import new_run_folder
from tickloom.sources.topics import Topic
from tickloom.streaming.market import MarketStream

_STATUS_SCHEMA = """output string, state string, message string, last_batch bigint, input_rows bigint,
             input_rows_per_second double, processed_rows_per_second double, watermark timestamp,
             state_rows bigint, late_rows_dropped bigint, backlog_records bigint"""


def live_tail(
    spark: SparkSession,
    source: Topic,
    output_topic: Topic | None = None,
    every_seconds: int = 15,
    from_newest: bool = True,
) -> MarketStream:
    """Create a job that reads a trade topic from its latest offsets and prints all windows updated by each batch.

    The job uses a new checkpoint, so it neither resumes nor affects the main job. If ``output_topic`` is set,
    every intermediate update is published to that topic instead of the console.
    """
    return MarketStream(
        source,
        new_run_folder(spark),
        updates=output_topic,
        preview=output_topic is None,
        preview_rows=None,
        from_newest=from_newest,
        updates_every_seconds=every_seconds,
    )


def add_version_numbers(metrics_df: DataFrame) -> DataFrame:
    """Add ``version_no`` to decoded metric records, numbering them in publish order per symbol and window."""
    window_spec = Window.partitionBy("symbol", "window_end").orderBy(
        "record_ts", "partition_id", "record_offset"
    )
    return metrics_df.select(
        row_number().over(window_spec).alias("version_no"), *schemas.METRIC.names
    )


def output_counts(
    trades_df: DataFrame, closed_windows_df: DataFrame, published_windows_df: DataFrame
) -> DataFrame:
    """Return per-symbol row and trade counts for reconciling the job's three outputs."""
    combined_df = (
        trades_df.selectExpr(
            "symbol", "1 as stored", "null as closed", "null as published"
        )
        .union(closed_windows_df.selectExpr("symbol", "null", "trade_count", "null"))
        .union(published_windows_df.selectExpr("symbol", "null", "null", "trade_count"))
    )
    return combined_df.groupBy("symbol").agg(
        count("stored").alias("trade_rows"),
        count("closed").alias("closed_windows"),
        zeroifnull(F.sum("closed")).alias("closed_trades"),
        count("published").alias("published_windows"),
        zeroifnull(F.sum("published")).alias("published_trades"),
    )


def status_report(
    spark: SparkSession, job: MarketStream, queries: Mapping[str, StreamingQuery]
) -> DataFrame:
    """Return one status row per query started by ``job.start``. Counts and rates cover its recent batches."""
    statuses = run_concurrently(
        spark,
        *(
            partial(_get_query_status, spark, job, name, query)
            for name, query in queries.items()
        ),
    )
    status_array = from_json(
        lit(json.dumps(statuses)), f"array<struct<{_STATUS_SCHEMA}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(status_array))


def _get_query_status(
    spark: SparkSession, job: MarketStream, name: str, query: StreamingQuery
) -> dict:
    error = query.exception()
    recent_progress = query.recentProgress
    status = {
        "output": name,
        "state": "failed" if error else "running" if query.isActive else "stopped",
        "message": str(error).partition("\n")[0] if error else query.status["message"],
        "input_rows": sum(progress.numInputRows for progress in recent_progress),
    }
    if not recent_progress:
        return status

    first = recent_progress[0]
    last = recent_progress[-1]
    processing_ms = sum(progress.batchDuration for progress in recent_progress)
    start_time_delta = datetime.fromisoformat(last.timestamp) - datetime.fromisoformat(
        first.timestamp
    )
    elapsed_ms = start_time_delta.total_seconds() * SECOND + last.batchDuration
    return status | {
        "last_batch": last.batchId,
        "input_rows_per_second": status["input_rows"] * SECOND / max(elapsed_ms, 1),
        "processed_rows_per_second": status["input_rows"]
        * SECOND
        / max(processing_ms, 1),
        "watermark": last.eventTime.get("watermark"),
        "state_rows": sum(operator.numRowsTotal for operator in last.stateOperators),
        "late_rows_dropped": sum(
            operator.numRowsDroppedByWatermark
            for progress in recent_progress
            for operator in progress.stateOperators
        ),
        "backlog_records": job.source.backlog(
            spark, [json.loads(progress.json) for progress in recent_progress]
        ),
    }
