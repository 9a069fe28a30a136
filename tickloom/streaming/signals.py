"""Signals computed directly from the trade stream, each appended exactly once to its own table.

Every function takes a stream of trade topic records and the table's path, and decodes only the fields it needs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, window

from tickloom import schemas
from tickloom.functions.clock import HOUR, MINUTE, SECOND, as_timestamp
from tickloom.functions.prices import direction
from tickloom.operators.alerts import SPIKE_THRESHOLD_PCT
from tickloom.operators.candles import BAR_INPUTS, OHLC_COLUMNS, VWAP, candle_aggregates
from tickloom.operators.messages import parse_trades
from tickloom.operators.metrics import (
    METRIC_INPUTS,
    Windowing,
    compute_streaming_metrics,
)
from tickloom.operators.staging import filter_valid_trades
from tickloom.sources.batches import (
    BY_TRADE_DATE,
    BY_WINDOW_DATE,
    Batch,
    DatePartitioning,
)
from tickloom.sources.tables import AppendTable
from tickloom.streaming.outputs import Output, TableOutput, create_append_output
from tickloom.streaming.tagging import VwapTagger

_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}
# Per-trade state can exceed executor memory while a stream processes a backlog.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def spike_alerts(
    records: DataFrame,
    path: str,
    threshold: float = SPIKE_THRESHOLD_PCT,
    windowing: Windowing = Windowing(),
) -> TableOutput:
    """Emit an alert when a window closes with a price change beyond ``threshold``, without waiting for a refresh."""
    alerts_df = (
        compute_streaming_metrics(_parse_valid_trades(records), windowing)
        .filter(F.abs("price_change_pct") > threshold)
        .withColumn("direction", direction("0", "price_change_pct"))
        .select("symbol", "window_end", "price_change_pct", "vwap", "direction")
    )
    return create_append_output(alerts_df, path, BY_WINDOW_DATE)


def hourly_candles(
    records: DataFrame, path: str, lateness_seconds: int = 30
) -> TableOutput:
    """Emit a complete candle as each hourly window closes, including the number of minutes that had trades."""
    minute_bit = f"shiftleft(1L, int(pmod(trade_time, {HOUR}) div {MINUTE}))"
    candles_df = (
        filter_valid_trades(parse_trades(records, *BAR_INPUTS))
        .withColumn("traded_at", as_timestamp("trade_time"))
        .withWatermark("traded_at", f"{lateness_seconds} seconds")
        .groupBy("symbol", window("traded_at", "1 hour"))
        .agg(
            *candle_aggregates(("trade_time", "partition_id", "record_offset")),
            expr(f"bigint(bit_count(bit_or({minute_bit})))").alias("active_minutes"),
        )
        .withColumns({"hour": col("window.start"), "vwap": expr(VWAP)})
        .select(
            "symbol",
            "hour",
            *OHLC_COLUMNS,
            "volume",
            "vwap",
            "trade_count",
            "active_minutes",
        )
    )
    return create_append_output(
        candles_df, path, DatePartitioning("trade_date", "unix_millis(hour)")
    )


def distinct_trades(
    records: DataFrame, path: str, lateness_seconds: int = 30
) -> TableOutput:
    """Deduplicate trades resent by producer retries within the allowed lateness.

    Unlike ``dropDuplicates``, an aggregation merges duplicates in each task before the shuffle. ``current_timestamp``
    is constant across a micro-batch and its replays, so a trade is new if it was first seen at this batch's timestamp.
    """
    flagged_trades_df = (
        parse_trades(records)
        .filter("symbol is not null and event_time is not null")
        # The initial watermark is the epoch, so add 1 ms to keep a trade at the epoch from counting as late.
        .select(
            *schemas.TRADE.names,
            expr("event_ts + interval 1 millisecond").alias("seen_until"),
        )
        .withWatermark("seen_until", f"{lateness_seconds} seconds")
        .withColumn("batch_time", current_timestamp())
        .groupBy(*schemas.TRADE.names, "seen_until")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    table = AppendTable(path, schemas.TRADE, BY_TRADE_DATE)

    def append_new_trades(batch_df: DataFrame, batch: Batch) -> None:
        table.append(batch_df.filter("is_new"), batch)

    return TableOutput(
        Output(
            flagged_trades_df, append_new_trades, "update", _ROCKSDB_STATE_STORE_CONF
        ),
        table.read,
    )


def silent_symbols(
    records: DataFrame,
    path: str,
    silence_seconds: int = 300,
    lateness_seconds: int = 30,
) -> TableOutput:
    """Emit a warning when a symbol has no events for more than ``silence_seconds``, even if it never resumes."""
    # The extra microsecond keeps events exactly silence_seconds apart in the same session.
    session_window = F.session_window(
        "event_ts", f"{silence_seconds} seconds 1 microsecond"
    )
    warnings_df = (
        parse_trades(records, "symbol", "event_time")
        .filter("symbol is not null and event_time is not null")
        .withWatermark("event_ts", f"{lateness_seconds} seconds")
        .groupBy("symbol", session_window)
        .agg(
            F.min("event_time").alias("first_ms"), F.max("event_time").alias("last_ms")
        )
        .selectExpr(
            "symbol",
            "timestamp_millis(first_ms) as first_event_at",
            "timestamp_millis(last_ms) as last_event_at",
            f"timestamp_millis(last_ms + {silence_seconds * SECOND}) as silent_at",
        )
    )
    return create_append_output(
        warnings_df,
        path,
        DatePartitioning("silent_date", "unix_millis(silent_at)"),
        _LOCAL_SESSION_MERGE_CONF,
    )


def trades_vs_vwap(
    records: DataFrame, path: str, windowing: Windowing = Windowing()
) -> TableOutput:
    """Tag each trade against the VWAP of its symbol's most recently ended window.

    A trade is appended when the watermark closes that window, so its tag does not depend on how trades are batched.
    Readers also see the latest trades, provisionally tagged against windows that are still open.
    """
    tagger = VwapTagger(path, windowing)
    return TableOutput(Output(_parse_valid_trades(records), tagger.add), tagger.read)


def _parse_valid_trades(records: DataFrame) -> DataFrame:
    return filter_valid_trades(parse_trades(records, *METRIC_INPUTS), "event_time")
