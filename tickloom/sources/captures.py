"""Readers for captures: directories holding the raw input of each pipeline stage as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.sources.tables import stream_table
from tickloom.sources.topics import FolderTopic

TABLES = {
    "exchange_frames": schemas.FRAME,
    "trade_records": schemas.RECORD,
    "raw_trades": schemas.STORED_TRADE,
    "raw_metrics": schemas.METRIC,
    "metric_records": schemas.RECORD,
    "run_metrics": schemas.METRIC,
    "run_metric_records": schemas.RECORD,
    "tracked_pairs": schemas.TRACKED_PAIR,
}


def path(data_dir: str, name: str) -> str:
    """Return the path of the captured table ``name``, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a captured table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(path(data_dir, name))


def stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a captured table as a streaming DataFrame."""
    return stream_table(spark, path(data_dir, name), TABLES[name])


def topic(data_dir: str, name: str) -> FolderTopic:
    """Return the captured topic ``name``."""
    return FolderTopic(path(data_dir, name))
