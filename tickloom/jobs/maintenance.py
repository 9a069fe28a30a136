"""Maintenance jobs that repair the stored trades and metrics after replays, restarts and downtime."""

import uuid
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, unix_millis

from tickloom import schemas
from tickloom.functions.clock import utc_date
from tickloom.operators.history import build_mart_versions
from tickloom.operators.messages import encode_metric, validate_trades
from tickloom.operators.metrics import Windowing, compute_sliding_metrics
from tickloom.operators.staging import most_complete
from tickloom.session import unsorted_writes
from tickloom.sources.batches import BY_TRADE_DATE, BY_WINDOW_DATE, Batch
from tickloom.sources.tables import (
    AppendTable,
    SnapshotTable,
    read_table,
    replace_table,
    require_disjoint_paths,
)
from tickloom.sources.topics import Topic


class CompactionError(RuntimeError):
    """The compacted table does not account for every input row."""


def compact_trades(
    spark: SparkSession,
    source: str,
    target: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Write deduplicated trades partitioned by UTC date, with each row's occurrence count in ``copies``.

    If ``since`` (inclusive) or ``until`` (exclusive) is given, only that date range is read and overwritten.
    """
    require_disjoint_paths(spark, source, target)
    is_full_rewrite = not (since or until)
    trades = (
        read_table(spark, source, schemas.STORED_TRADE)
        if is_full_rewrite
        else _read_date_range(spark, source, since, until)
    )
    deduplicated = BY_TRADE_DATE.gathered(
        trades.groupBy(*trades.columns).agg(count("*").alias("copies"))
    )

    def verify_row_count(written_df: DataFrame) -> None:
        actual_count = written_df.agg(F.sum("copies")).first()[0] or 0
        expected_count = trades.count()
        if actual_count != expected_count:
            raise CompactionError(
                f"{target} would account for {actual_count} of the {expected_count} rows in {source}"
            )

    sorted_trades = deduplicated.select(
        *trades.columns, "trade_date", "copies"
    ).sortWithinPartitions("trade_date", "trade_time")
    return SnapshotTable(target).replace(
        sorted_trades, ["trade_date"], verify_row_count, is_full_rewrite
    )


def dedupe_metrics(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the most complete row per window, with counts of its ``copies`` and distinct ``versions``.

    The target uses the metrics table layout, so streams and backfills can continue appending to it.
    """
    require_disjoint_paths(spark, source, target)
    versions = (
        read_table(spark, source, schemas.METRIC).groupBy(*schemas.METRIC.names).count()
    )
    deduplicated = BY_WINDOW_DATE.gathered(
        most_complete(versions, copies=F.sum("count"), versions=count("*"))
    )
    with unsorted_writes(spark):
        return (
            SnapshotTable(target)
            .replace(deduplicated, [BY_WINDOW_DATE.column])
            .drop(BY_WINDOW_DATE.column)
        )


def write_mart_history(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the full version history of the movers mart, derived from the metrics table at ``source``.

    Late-arriving windows change past versions, so the history is overwritten rather than appended to.
    """
    require_disjoint_paths(spark, source, target)
    return replace_table(
        build_mart_versions(read_table(spark, source, schemas.METRIC)), target
    )


def backfill_windows(
    trades: DataFrame,
    metrics: AppendTable,
    windowing: Windowing = Windowing(),
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Compute missing windows from ``trades``, append them to the metrics table and return them.

    Existing rows are never updated, even if incorrect, so a rerun inserts nothing. If ``since`` or ``until``
    is given, only windows fully within that range are backfilled, using only the rows in the range.
    """
    spark = trades.sparkSession
    batch = _create_ad_hoc_batch("backfill")
    metrics.append(
        find_missing_windows(trades, metrics.read(spark), windowing, since, until),
        batch,
    )
    return metrics.read(spark, batch)


def find_missing_windows(
    trades: DataFrame,
    existing_metrics: DataFrame,
    windowing: Windowing = Windowing(),
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return the windows that ``backfill_windows`` would add to ``existing_metrics``."""
    trade_filter = isnotnull("symbol")
    window_filter = lit(True)
    if since:
        trade_filter &= col("event_time") >= unix_millis(lit(since))
        window_filter &= col("window_end") >= since + timedelta(
            seconds=windowing.length_seconds
        )
    if until:
        trade_filter &= col("event_time") < unix_millis(lit(until))
        window_filter &= col("window_end") <= until
    computed_metrics = compute_sliding_metrics(trades.filter(trade_filter), windowing)
    return computed_metrics.filter(window_filter).join(
        existing_metrics.filter(window_filter), ["symbol", "window_end"], "left_anti"
    )


def republish_metrics(metrics: DataFrame, topic: Topic) -> None:
    """Publish stored windows unchanged, encoded in the metric topic's format."""
    topic.publish(metrics.withColumns(encode_metric()), _create_ad_hoc_batch("stored"))


def quarantine_records(records: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Split trade topic records into valid trades and rejected records; write and return both.

    A single write produces the ``outcome=accepted`` and ``outcome=rejected`` partitions, so each record is
    parsed once and lands in exactly one of them. Rejected records keep their raw bytes.
    """
    raw_columns = ("record_key", "record_value")
    validated_df = validate_trades(records).selectExpr(
        "partition_id",
        "record_offset",
        "reason",
        *schemas.STORED_TRADE.names,
        *(f"if(reason is null, null, {name}) as {name}" for name in raw_columns),
        "if(reason is null, 'accepted', 'rejected') as outcome",
    )
    written_df = replace_table(validated_df, target, ["outcome"])
    return (
        written_df.filter("outcome = 'accepted'").select(
            "partition_id", "record_offset", *schemas.STORED_TRADE.names
        ),
        written_df.filter("outcome = 'rejected'").select(
            "partition_id", "record_offset", "reason", *raw_columns
        ),
    )


def _read_date_range(
    spark: SparkSession, source: str, since: date | None, until: date | None
) -> DataFrame:
    """Read trades in ``[since, until)``, using partition pruning if the table is partitioned by date."""
    trades = read_table(spark, source)
    trade_date = (
        col("trade_date") if "trade_date" in trades.columns else utc_date("trade_time")
    )
    return trades.filter(
        (trade_date >= (since or date.min))
        & (trade_date < until if until else lit(True))
    ).to(schemas.STORED_TRADE)


def _create_ad_hoc_batch(writer_prefix: str) -> Batch:
    return Batch(f"{writer_prefix}-{uuid.uuid4().hex}", 0)
