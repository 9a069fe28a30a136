"""Tables maintained incrementally from a stream, avoiding rebuilds from the full history.

The top movers, heatmap and bars tables have the same columns as the three marts and can be served in their place.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, struct, xxhash64
from pyspark.sql.types import BooleanType, LongType, TimestampType

from tickloom import schemas
from tickloom.functions.clock import HOUR, period_number
from tickloom.jobs.incremental import IncrementalBars
from tickloom.operators import marts
from tickloom.operators.messages import parse_metrics
from tickloom.operators.staging import (
    COMPLETENESS_ORDER,
    group_by_window,
    deduplicate_windows,
    most_complete,
    stage_trades,
)
from tickloom.sources.batches import Batch
from tickloom.sources.tables import SnapshotTable, UpsertTable
from tickloom.streaming.outputs import Output, TableOutput

_HEATMAP_KEY = ("symbol", "hour_of_day", "day_of_week")
# A window's latest version is the record that sorts highest by these columns. They are null for seeded rows.
_VERSION_FIELDS = {
    "record_ts": TimestampType(),
    "partition_id": LongType(),
    "record_offset": LongType(),
}
_VERSIONED_METRIC_SCHEMA = schemas.extend_schema(
    schemas.METRIC, **_VERSION_FIELDS, seeded=BooleanType()
)


def movers_board(
    metrics: DataFrame,
    path: str,
    lookback: int = marts.LOOKBACK_WINDOWS,
    buckets: int = 4,
) -> TableOutput:
    """Maintain the top movers table from a stream of closed windows.

    Only each symbol's latest few windows affect the result, so only those are stored, in
    ``<path>/_windows``. Late and duplicate rows may arrive in any batch; windows are deduplicated.
    """
    state_table = UpsertTable(
        f"{path}/_windows", schemas.METRIC, _symbol_bucket(buckets)
    )
    table = SnapshotTable(path)

    def keep_latest(windows: DataFrame) -> DataFrame:
        return marts.get_latest_windows(
            deduplicate_windows(windows), lookback + 1
        ).drop("recency")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        state_table.merge(
            keep_latest(batch_df),
            lambda stored, arrived: keep_latest(stored.unionByName(arrived)),
        )
        table.write(marts.top_movers(state_table.read(batch_df.sparkSession), lookback))

    return TableOutput(
        Output(metrics, write_batch),
        lambda spark: table.read(spark, marts.top_movers(metrics).schema),
    )


def live_heatmap(trades: DataFrame, path: str, buckets: int = 4) -> TableOutput:
    """Maintain the heatmap from a stream of stored trades by upserting the cells changed in each batch.

    There is no watermark, so late trades are never dropped; state is one row per cell.
    """
    cells = marts.build_volume_heatmap(stage_trades(trades))
    table = UpsertTable(path, cells.schema, _symbol_bucket(buckets))

    def upsert_cells(stored: DataFrame, updates: DataFrame) -> DataFrame:
        join_condition = [
            stored[name].eqNullSafe(updates[name]) for name in _HEATMAP_KEY
        ]
        return stored.join(updates, join_condition, "left_anti").unionByName(updates)

    return TableOutput(
        Output(
            cells, lambda updates, batch: table.merge(updates, upsert_cells), "update"
        ),
        table.read,
    )


def live_bars(trades: DataFrame, path: str) -> TableOutput:
    """Maintain the hourly bars from a stream of stored trades, including arbitrarily late ones.

    The table is the only state: each batch is merged into the affected hours exactly once.
    """
    bars = IncrementalBars(path)
    output = Output(trades, bars.merge)
    return TableOutput(output, lambda spark: bars.read(spark).drop("origin"))


def seed_current_metrics(metrics: DataFrame, path: str) -> None:
    """Seed the ``current_metrics`` table with the most complete stored row for each window."""
    null_version_cols = {
        name: lit(None).cast(data_type) for name, data_type in _VERSION_FIELDS.items()
    }
    windows = most_complete(metrics.filter("symbol is not null"))
    _versioned_metrics_table(path).merge(
        windows.withColumns({**null_version_cols, "seeded": lit(True)}),
        _merge_latest_versions,
    )


def current_metrics(records: DataFrame, path: str) -> TableOutput:
    """Upsert each window's latest version from the metric topic into a table.

    Each row tracks its source record, so an older version never overwrites it, regardless of arrival
    order. Reads include an ``origin`` column: ``kept`` (unchanged since seeding), ``updated`` or ``inserted``.
    """
    table = _versioned_metrics_table(path)
    versions = (
        parse_metrics(records)
        .dropna(subset=["symbol", "window_start", "window_end"])
        .select(*schemas.METRIC.names, *_VERSION_FIELDS, lit(False).alias("seeded"))
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.merge(_get_latest_versions(batch_df), _merge_latest_versions)

    def read_metrics(spark: SparkSession) -> DataFrame:
        origin = "case when record_ts is null then 'kept' when seeded then 'updated' else 'inserted' end as origin"
        return table.read(spark).selectExpr(*schemas.METRIC.names, origin)

    return TableOutput(Output(versions, write_batch), read_metrics)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return (
        group_by_window(versions)
        .agg(
            F.max(struct(*_VERSION_FIELDS, *COMPLETENESS_ORDER)).alias("newest"),
            F.max("seeded").alias("seeded"),
        )
        .select("symbol", "window_end", "newest.*", "seeded")
    )


def _merge_latest_versions(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return _get_latest_versions(stored.unionByName(arrived))


def _versioned_metrics_table(path: str) -> UpsertTable:
    return UpsertTable(
        path, _VERSIONED_METRIC_SCHEMA, period_number("unix_millis(window_end)", HOUR)
    )


def _symbol_bucket(buckets: int) -> Column:
    return pmod(xxhash64("symbol"), lit(buckets))
