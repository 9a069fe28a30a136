"""Tag each trade against the VWAP of the preceding window, regardless of arrival order."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    timestamp_millis,
    unix_millis,
)
from pyspark.sql.types import StructType

from tickloom.functions.clock import SECOND, period_start
from tickloom.functions.prices import sentiment
from tickloom.operators.metrics import Windowing
from tickloom.session import cached
from tickloom.sources.batches import BY_WINDOW_DATE, Batch
from tickloom.sources.tables import AppendTable, SnapshotTable

log = logging.getLogger(__name__)

# Relative tolerance within which a difference between price and VWAP is treated as rounding error.
NEUTRAL_TOLERANCE = 1e-12

_TRADE_SCHEMA = "partition_id bigint, record_offset bigint, symbol string, price double"
_MIN_TIMESTAMP = -(2**62)


class VwapTagger:
    """Maintains the tagged trades table and a snapshot of the recent trades needed to compute open windows.

    A stream-stream join would keep the same rows in its state store, where readers could not access them and would
    miss the latest trades. The watermark is derived from the snapshot, so the two are always updated together.
    """

    def __init__(self, path: str, windowing: Windowing) -> None:
        tagged_schema = StructType.fromDDL(
            f"{_TRADE_SCHEMA}, window_end timestamp, vwap double, signal string"
        )
        self._table = AppendTable(path, tagged_schema, BY_WINDOW_DATE)
        self._recent = SnapshotTable(f"{path}/_recent")
        self._recent_schema = StructType.fromDDL(
            f"{_TRADE_SCHEMA}, quantity double, event_time bigint, as_of string"
        )
        self._windowing = windowing

    def add(self, trades_df: DataFrame, batch: Batch) -> None:
        """Append trades whose window has closed, and evict from state those that no open window needs."""
        recent_df, prev_watermark_ms, last_batch_name = self._state(
            trades_df.sparkSession
        )
        if last_batch_name == batch.name:
            return
        incoming_df = (
            trades_df.filter("event_ts is not null")
            .withColumn("as_of", lit(batch.name))
            .select(*recent_df.columns)
        )
        is_on_time = col("event_time") >= prev_watermark_ms
        with cached(incoming_df):
            max_event_ms, late_count = incoming_df.agg(
                F.max("event_time"), count_if(~is_on_time)
            ).first()
            if late_count:
                log.warning(
                    "Batch %d: %d trades came too late to be tagged",
                    batch.number,
                    late_count,
                )
            if max_event_ms is None:
                return
            watermark_ms = max(prev_watermark_ms, self._watermark(max_event_ms))
            buffered_df = recent_df.union(incoming_df.filter(is_on_time))
            window_end_ms = self._end_ms("event_time")
            is_untagged = (col("as_of") == batch.name) | (
                window_end_ms > prev_watermark_ms
            )
            self._table.append(
                self._tagged(
                    buffered_df.filter(is_untagged & (window_end_ms <= watermark_ms)),
                    buffered_df,
                ),
                batch,
            )
            should_retain = (
                col("event_time")
                >= self._end_ms(f"{watermark_ms}L")
                - self._windowing.length_seconds * SECOND
            )
            self._recent.write(
                buffered_df.filter(should_retain)
                .withColumn("as_of", lit(batch.name))
                .hint("rebalance")
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the tagged trades. Tags based on a window that is still open are provisional."""
        recent_df, watermark_ms, _ = self._state(spark)
        finalized_df = self._table.read(spark).filter(
            unix_millis("window_end") <= watermark_ms
        )
        return finalized_df.union(
            self._tagged(
                recent_df.filter(self._end_ms("event_time") > watermark_ms), recent_df
            )
        )

    def _state(self, spark: SparkSession) -> tuple[DataFrame, int, str | None]:
        recent_df = self._recent.read(spark, self._recent_schema)
        max_event_ms, last_batch_name = recent_df.agg(
            F.max("event_time"), F.max("as_of")
        ).first()
        return (
            recent_df,
            _MIN_TIMESTAMP if max_event_ms is None else self._watermark(max_event_ms),
            last_batch_name,
        )

    def _tagged(self, trades_df: DataFrame, buffered_df: DataFrame) -> DataFrame:
        vwap_df = (
            buffered_df.withColumn("event_ts", timestamp_millis("event_time"))
            .groupBy("symbol", self._windowing.windows("event_ts"))
            .agg(expr("sum(price * quantity) / sum(quantity)").alias("vwap"))
            .selectExpr("symbol", "window.end as window_end", "vwap")
        )
        return (
            trades_df.withColumn(
                "window_end", timestamp_millis(self._end_ms("event_time"))
            )
            .join(vwap_df, ["symbol", "window_end"])
            .withColumn("signal", sentiment("price", "vwap", NEUTRAL_TOLERANCE))
            .select(*self._table.schema.names)
        )

    def _end_ms(self, millis_expr: str) -> Column:
        """Return the latest window end at or before ``millis_expr``, in epoch milliseconds."""
        length_ms = self._windowing.length_seconds * SECOND
        return (
            period_start(
                f"{millis_expr} - {length_ms}", self._windowing.slide_seconds * SECOND
            )
            + length_ms
        )

    def _watermark(self, max_event_ms: int) -> int:
        return max_event_ms - self._windowing.lateness_seconds * SECOND
