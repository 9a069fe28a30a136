"""Helpers for building test rows, DataFrames and Parquet files. Times are in seconds since ``START``."""

import json
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.sources import captures

# The Sunday on which daylight saving time started in North America.
START = datetime(2025, 3, 9, tzinfo=UTC)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def epoch_ms_at(seconds: float) -> int:
    return (timestamp_at(seconds) - EPOCH) // timedelta(milliseconds=1)


def trade(
    seconds: float,
    price: float | None = 1.0,
    quantity: float | None = 1.0,
    symbol="AB",
    **fields,
) -> dict:
    """Build a trade row with all seven fields."""
    return {
        "symbol": symbol,
        "price": price,
        "quantity": quantity,
        "trade_time": epoch_ms_at(seconds),
        "event_time": epoch_ms_at(seconds),
        "is_buyer_market_maker": False,
        "ingested_at": timestamp_at(seconds).replace(tzinfo=None).isoformat(),
    } | fields


def window(
    end: float,
    first: float | None = 100.0,
    last: float | None = 100.0,
    symbol="AB",
    **fields,
) -> dict:
    """Build a metrics row with open price ``first`` and close price ``last``."""
    return {
        "symbol": symbol,
        "vwap": 100.0,
        "volume": 1.0,
        "trade_count": 1,
        "price_min": 99.0,
        "price_max": 101.0,
        "price_open": first,
        "price_close": last,
        "price_change_pct": 0.0,
        "window_start": timestamp_at(end - 60),
        "window_end": timestamp_at(end),
    } | fields


def make_mover_windows(
    symbol: str, last: float | None, first: float | None = 100.0, **fields
) -> list[dict]:
    """Build five consecutive windows for a symbol, each opening at ``first`` and closing at ``last``."""
    return [window(30 * step, first, last, symbol, **fields) for step in range(1, 6)]


def make_record(
    offset: int, value: dict | str | bytes | None, sent: float = 0, **fields
) -> dict:
    """Build a topic record keyed by the value's symbol."""
    symbol = value.get("symbol") if isinstance(value, dict) else None
    serialized = (
        json.dumps(value, default=_format_json_timestamp)
        if isinstance(value, dict)
        else value
    )
    return {
        "record_offset": offset,
        "partition_id": 0,
        "topic": "test",
        "record_ts": timestamp_at(sent),
        "record_key": symbol.encode() if isinstance(symbol, str) else None,
        "record_value": (
            serialized.encode() if isinstance(serialized, str) else serialized
        ),
    } | fields


def payload(seconds: float = 0, without: str = "", **data) -> str:
    """Build an exchange frame's JSON payload, applying the overrides in ``data`` and omitting the key ``without``."""
    fields = {
        "e": "trade",
        "E": epoch_ms_at(seconds),
        "s": "AB",
        "p": "1.5",
        "q": "2",
        "T": epoch_ms_at(seconds),
        "m": True,
    } | data
    return json.dumps(
        {
            "stream": "ab@trade",
            "data": {key: value for key, value in fields.items() if key != without},
        }
    )


def make_feed_frame(
    frame_id: int, text: str | None, received_seconds: float = 0
) -> dict:
    return {
        "frame_id": frame_id,
        "received_at": timestamp_at(received_seconds),
        "payload": text,
    }


def table(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def trades(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return table(spark, schemas.STORED_TRADE, rows)


def windows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return table(spark, schemas.METRIC, rows)


def make_records_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return table(spark, schemas.RECORD, rows)


def write_capture(directory: Path, **tables: list[dict]) -> str:
    """Write every capture table as Parquet. Tables not provided are written empty."""
    for name, schema in captures.TABLES.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])),
            captures.path(str(directory), name),
        )
    return str(directory)


def list_data_files(directory: Path | str) -> list[Path]:
    return sorted(Path(directory).rglob("part-*"))


def delete_last_commit(checkpoint_dir: Path | str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


class FileStreamSource:
    """An input directory that feeds rows to a streaming query one Parquet file at a time."""

    def __init__(self, directory: Path, schema: StructType = schemas.RECORD) -> None:
        directory.mkdir()
        self.path, self.schema = str(directory), schema
        self._files = self._offset = 0

    def add(self, *rows: dict) -> None:
        self._files += 1
        temp_path = f"{self.path}/.{self._files}"
        pq.write_table(_to_arrow_table(self.schema, list(rows)), temp_path)
        os.rename(temp_path, f"{self.path}/{self._files}.parquet")

    def send(self, *values: dict | str | None) -> None:
        """Append values as records with consecutive offsets."""
        start_offset, self._offset = self._offset, self._offset + len(values)
        self.add(
            *(
                make_record(offset, value)
                for offset, value in enumerate(values, start_offset)
            )
        )


def _to_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def _format_json_timestamp(moment: datetime) -> str:
    return moment.isoformat(timespec="microseconds").replace("+00:00", "Z")
