"""Micro-batch identifiers, date partitioning and the interface for streaming sinks."""

from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from tickloom.functions.clock import utc_date


class Batch(NamedTuple):
    """Identifier of a single write. A replayed micro-batch has the same identifier as the original."""

    writer: str
    number: int

    @property
    def name(self) -> str:
        """The batch's directory name, zero-padded so that each writer's batches sort in order."""
        return f"{self.writer}-{self.number:010d}"


class DatePartitioning(NamedTuple):
    """Partition spec in which ``column`` is the UTC date of the epoch-millisecond expression ``millis``."""

    column: str
    millis: str

    def gathered(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance on it to avoid small files. Larger dates span more tasks."""
        return df.withColumn(self.column, utc_date(self.millis)).hint(
            "rebalance", self.column
        )


BY_TRADE_DATE = DatePartitioning("trade_date", "trade_time")
BY_WINDOW_DATE = DatePartitioning("window_date", "unix_millis(window_end)")


class AppendTarget(Protocol):
    """A sink that a stream can append micro-batches to."""

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append the rows of one batch."""
