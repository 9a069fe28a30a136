"""Mart refresh job: stage the stored trades and metrics, then rebuild and validate the marts."""

import logging
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, zeroifnull
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.operators import marts, quality
from tickloom.operators.staging import stage_metrics, stage_trades
from tickloom.session import run_concurrently
from tickloom.sources import catalog, folders
from tickloom.sources.tables import (
    is_folder,
    read_table,
    replace_table,
    require_disjoint_paths,
)

log = logging.getLogger(__name__)

BARS = "mart_ohlcv_1h"
HEATMAP = "mart_volume_heatmap"
MOVERS = "mart_top_movers"
MARTS = (BARS, HEATMAP, MOVERS)


class RefreshError(RuntimeError):
    """A source table or a rebuilt mart failed validation."""


def refresh_marts(
    spark: SparkSession, trades_path: str, metrics_path: str, marts_path: str
) -> DataFrame:
    """Run a full refresh and return statistics for each mart. A failed step aborts the remaining steps."""
    validate_locations(spark, trades_path, metrics_path, marts_path)
    trades = read_table(spark, trades_path, schemas.STORED_TRADE)
    metrics = read_table(spark, metrics_path, schemas.METRIC)
    models = build_models(trades, metrics, marts_path)
    return verify_marts({name: models[name] for name in MARTS})


def validate_locations(
    spark: SparkSession, trades_path: str, metrics_path: str, marts_path: str
) -> None:
    """Fail before overwriting anything if a source is missing or has the wrong schema, or the target is unusable."""
    run_concurrently(
        spark,
        partial(_validate_source, spark, "trades", trades_path, schemas.TRADE),
        partial(_validate_source, spark, "metrics", metrics_path, schemas.METRIC),
    )
    for source in (trades_path, metrics_path):
        for name in MARTS:
            require_disjoint_paths(spark, source, _mart_address(marts_path, name))
    if is_folder(marts_path):
        with folders.Draft(spark, marts_path) as write_probe:
            folders.make_folder(spark, write_probe.path)
    else:
        catalog.create_namespace(spark, marts_path.removeprefix(catalog.PREFIX))


def build_models(
    trades: DataFrame, metrics: DataFrame, marts_path: str
) -> dict[str, DataFrame]:
    """Register the two staging views and overwrite the three marts; return all five keyed by name."""
    views = register_staging_views(trades, metrics)
    return views | build_marts(
        marts.compute_hourly_totals(views["stg_trades"]), metrics, marts_path
    )


def build_marts(
    hourly_totals: DataFrame, metrics: DataFrame, marts_path: str
) -> dict[str, DataFrame]:
    """Overwrite the three marts in a folder or in ``catalog:<namespace>``, computing ``hourly_totals`` only once."""
    spark = metrics.sparkSession

    def build_trade_marts() -> list[DataFrame]:
        totals = folders.checkpoint_to_shared_folder(hourly_totals)
        return run_concurrently(
            spark,
            partial(replace_mart, marts.build_hourly_bars(totals), marts_path, BARS),
            partial(
                replace_mart,
                marts.build_heatmap_from_totals(totals),
                marts_path,
                HEATMAP,
            ),
        )

    (bars, heatmap), movers = run_concurrently(
        spark,
        build_trade_marts,
        partial(replace_mart, marts.top_movers(metrics), marts_path, MOVERS),
    )
    return {BARS: bars, HEATMAP: heatmap, MOVERS: movers}


def verify_marts(marts_by_name: dict[str, DataFrame]) -> DataFrame:
    """Return row, symbol and trade counts per mart; raise ``RefreshError`` if any mart has duplicate keys."""
    mart_stats = folders.checkpoint_to_shared_folder(
        reduce(
            DataFrame.union,
            (_compute_mart_stats(name, mart) for name, mart in marts_by_name.items()),
        )
    )
    for stats in mart_stats.collect():
        if stats.key_count != stats.row_count:
            raise RefreshError(
                f"{stats.mart} has {stats.row_count} rows for {stats.key_count} keys"
            )
        log.info(
            "Rebuilt %s: %d rows of %d symbols",
            stats.mart,
            stats.row_count,
            stats.symbol_count,
        )
    return mart_stats.drop("key_count")


def register_models(
    spark: SparkSession, trades_path: str, metrics_path: str, marts_path: str
) -> dict[str, DataFrame]:
    """Register the staging views and the last refreshed marts as temp views; return all five keyed by name."""
    trades = read_table(spark, trades_path, schemas.STORED_TRADE)
    metrics = read_table(spark, metrics_path, schemas.METRIC)
    mart_views = {
        name: register_view(read_mart(spark, marts_path, name), name) for name in MARTS
    }
    return register_staging_views(trades, metrics) | mart_views


def register_staging_views(
    trades: DataFrame, metrics: DataFrame
) -> dict[str, DataFrame]:
    """Register the ``stg_trades`` and ``stg_metrics`` temp views and return them keyed by name."""
    staging_dfs = {
        "stg_trades": stage_trades(trades),
        "stg_metrics": stage_metrics(metrics),
    }
    return {name: register_view(df, name) for name, df in staging_dfs.items()}


def register_view(rows: DataFrame, name: str) -> DataFrame:
    """Register ``rows`` as the temp view ``name`` and return that view."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def replace_mart(rows: DataFrame, marts_path: str, name: str) -> DataFrame:
    """Fully overwrite one mart. Files are sorted by key to enable data skipping for single-symbol queries."""
    return replace_table(
        rows.sortWithinPartitions(*quality.MODEL_KEYS[name]),
        _mart_address(marts_path, name),
    )


def read_mart(spark: SparkSession, marts_path: str, name: str) -> DataFrame:
    """Read a mart as of the last refresh."""
    return read_table(spark, _mart_address(marts_path, name))


def _mart_address(marts_path: str, name: str) -> str:
    return f"{marts_path}{'/' if is_folder(marts_path) else '.'}{name}"


def _validate_source(
    spark: SparkSession, content: str, path: str, needed: StructType
) -> None:
    """Check that the source table exists and has the required columns and types.

    Errors identify the table by ``content``, since a connector address may contain credentials.
    """
    try:
        actual_types = dict(read_table(spark, path).dtypes)
    except AnalysisException as error:
        raise RefreshError(
            f"There is no table of {content} at the given address"
        ) from error
    missing_columns = [
        column.simpleString()
        for column in needed
        if actual_types.get(column.name) != column.dataType.simpleString()
    ]
    if missing_columns:
        raise RefreshError(f"The table of {content} lacks {', '.join(missing_columns)}")


def _compute_mart_stats(name: str, mart: DataFrame) -> DataFrame:
    counts_by_key = mart.groupBy(*quality.MODEL_KEYS[name]).agg(
        count("*").alias("copies"), F.sum("trade_count").alias("trades")
    )
    return counts_by_key.agg(
        lit(name).alias("mart"),
        zeroifnull(F.sum("copies")).alias("row_count"),
        count_distinct("symbol").alias("symbol_count"),
        zeroifnull(F.sum("trades")).alias("trade_total"),
        count("*").alias("key_count"),
    )
