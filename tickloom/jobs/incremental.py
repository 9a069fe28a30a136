"""Incrementally update hourly bars by merging new trades instead of recomputing the full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, expr, lit, struct
from pyspark.sql.types import StructType

from tickloom.functions.clock import HOUR, as_timestamp, period_number
from tickloom.operators.candles import VWAP
from tickloom.operators.marts import compute_hourly_totals
from tickloom.operators.staging import filter_valid_trades
from tickloom.sources.batches import Batch
from tickloom.sources.tables import UpsertTable

_MERGE_KEYS = ["symbol", "hour"]
_MERGE_EXPRESSIONS = {
    **{
        name: f"old.{name} + new.{name}"
        for name in ("trade_count", "volume", "turnover")
    },
    "low": "least(old.low, new.low)",
    "high": "greatest(old.high, new.high)",
}
_SCHEMA = """symbol string, hour timestamp, trade_count bigint, volume double, turnover double,
             low double, high double, vwap double, merged map<string, bigint>"""
_BASE = "base"


class IncrementalBars:
    """A table of unrounded hourly bars in which each merge rewrites only the affected hours.

    Each bar records the last batch number merged from each writer. This makes merges idempotent
    without a separate commit log, which could be inconsistent with the bars after a crash.
    """

    def __init__(self, path: str) -> None:
        self._table = UpsertTable(
            path, StructType.fromDDL(_SCHEMA), period_number("unix_millis(hour)", HOUR)
        )

    def seed(self, trades: DataFrame) -> None:
        """Initialize the table from the stored trades. This operation is idempotent."""
        self._table.merge(_aggregate_hourly_bars(trades, Batch(_BASE, 0)), _upsert_bars)

    def merge(self, trades: DataFrame, increment: Batch | str) -> None:
        """Merge new trades, regardless of lateness. Replaying an already merged ``increment`` has no effect.

        Recurring writers must use increasing batch numbers; a one-off increment only needs a name.
        """
        batch = Batch(increment, 0) if isinstance(increment, str) else increment
        if batch.writer == _BASE:
            raise ValueError(f"The name {_BASE!r} stands for the seeded bars")
        self._table.merge(_aggregate_hourly_bars(trades, batch), _upsert_bars)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the bars with an ``origin`` column: ``kept`` as seeded, or ``updated`` or ``inserted`` by a merge."""
        origin = f"""case when not map_contains_key(merged, '{_BASE}') then 'inserted'
                          when cardinality(merged) > 1 then 'updated' else 'kept' end"""
        return self._table.read(spark).withColumn("origin", expr(origin)).drop("merged")


def _aggregate_hourly_bars(trades: DataFrame, batch: Batch) -> DataFrame:
    staging_columns = {
        "traded_at": as_timestamp("trade_time"),
        "trade_value": expr("price * quantity"),
    }
    totals = compute_hourly_totals(
        filter_valid_trades(trades.withColumns(staging_columns), "traded_at")
    )
    batch_by_writer = create_map(lit(batch.writer), lit(batch.number).cast("bigint"))
    return totals.select(
        *_MERGE_KEYS,
        *_MERGE_EXPRESSIONS,
        expr(VWAP).alias("vwap"),
        batch_by_writer.alias("merged"),
    )


def _upsert_bars(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    old, new = (
        bars.select(*_MERGE_KEYS, struct("*").alias(name))
        for name, bars in {"old": stored, "new": arrived}.items()
    )
    is_replay = "old.merged[map_keys(new.merged)[0]] >= map_values(new.merged)[0]"
    latest_batch_by_writer = "map_zip_with(old.merged, new.merged, (writer, before, now) -> greatest(before, now))"
    return (
        old.join(new, _MERGE_KEYS, "full")
        .withColumn("new", expr(f"if({is_replay}, null, new)"))
        .selectExpr(
            *_MERGE_KEYS,
            *(
                f"coalesce({merge_expr}, old.{name}, new.{name}) as {name}"
                for name, merge_expr in _MERGE_EXPRESSIONS.items()
            ),
            f"coalesce({latest_batch_by_writer}, old.merged, new.merged) as merged",
        )
        .withColumn("vwap", expr(VWAP))
    )
