"""Streaming ingestion from the exchange feed to the stored tables, run until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.functions.clock import MINUTE
from tickloom.jobs import refresh
from tickloom.jobs.alerting import run_alerts
from tickloom.operators.messages import normalize_frames, parse_metrics, parse_trades
from tickloom.operators.metrics import get_latest_versions
from tickloom.plans import sql_parts as sql
from tickloom.sources import captures
from tickloom.sources.folders import new_run_folder
from tickloom.sources.topics import FolderTopic, repartition_messages
from tickloom.streaming import monitoring
from tickloom.streaming.ingest import (
    REJECTED_FRAME_SCHEMA,
    ingest_frames,
    rejected_frames_table,
)
from tickloom.streaming.market import MarketStream, metrics_table, trades_table
from tickloom.streaming.outputs import stopping
from tickloom.streaming.replay import Replay


def ingest_exchange_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer on the captured frames and return the published trades."""
    return parse_trades(_ingest(spark, data_dir).read(spark)).selectExpr(
        "record_offset as frame_id",
        "string(record_key) as record_key",
        *schemas.TRADE.names,
    )


def _amount_sql(key: str) -> str:
    text = f"(doc ->> '$.data.{key}')"
    number = rf"try_cast(regexp_replace({text}, '\s', '', 'g') as double)"
    is_decimal = (
        rf"regexp_full_match({text}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')"
    )
    return f"case when {is_decimal} and isfinite({number}) then {number} end"


_VALIDATED_FRAMES_SQL = f"""(
    select frame_id, received_at, payload, {sql.json_field("data.s", "varchar")} as symbol,
           {_amount_sql("p")} as price, {_amount_sql("q")} as quantity,
           {sql.json_field("data.T", "bigint")} as trade_time, {sql.json_field("data.E", "bigint")} as event_time,
           {sql.json_field("data.m", "boolean")} as is_buyer_market_maker,
           replace(strftime(timezone('UTC', received_at), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') as ingested_at,
           case when json_type(doc) is distinct from 'OBJECT' then 'unreadable'
                when json_type(doc, '$.data') is distinct from 'OBJECT' then 'no_data'
                when not list_has_all(json_keys(doc, '$.data'), ['s', 'p', 'q', 'T', 'E', 'm']) then 'missing_key'
                when symbol is null then 'bad_symbol'
                when price is null then 'bad_price'
                when quantity is null then 'bad_quantity' end as reason
    from (select *, case when json_valid(payload) then payload::json end as doc from exchange_frames))"""

PUBLISHED_TRADES_SQL = f"""
    select frame_id, symbol as record_key, {sql.TRADE_FIELDS} from {_VALIDATED_FRAMES_SQL} where reason is null"""


def rejected_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captured frames that fail producer validation, with rejection reasons. Nothing is written."""
    frames = _repartition_frames(
        captures.table(spark, data_dir, "exchange_frames"), data_dir
    )
    return (
        normalize_frames(frames)
        .filter("reason is not null")
        .select(*REJECTED_FRAME_SCHEMA.names)
    )


REJECTED_FRAMES_SQL = f"""
    select frame_id, received_at, payload, reason from {_VALIDATED_FRAMES_SQL} where reason is not null"""


def stream_raw_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every record of the trade topic into a new trades table, and return that table."""
    run_dir = new_run_folder(spark)
    trades = trades_table(f"{run_dir}/trades")
    MarketStream(_get_trade_topic(data_dir), f"{run_dir}/progress", trades=trades).run(
        spark, catch_up=True
    )
    return trades.read(spark)


STORED_TRADES_SQL = f"select {sql.TRADE_FIELDS}, {sql.millis_to_timestamp('event_time')} as event_ts from {sql.TOPIC_TRADES}"


def stream_metrics_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trade stream over one-minute sliding windows and return the table of closed windows."""
    run_dir = new_run_folder(spark)
    metrics = metrics_table(f"{run_dir}/metrics")
    MarketStream(
        _get_trade_topic(data_dir), f"{run_dir}/progress", metrics=metrics
    ).run(spark, catch_up=True)
    return metrics.read(spark)


CLOSED_WINDOWS_SQL = (
    f"select * from {sql.closed_windows(sql.TOPIC_TRADES, sql.RECORD_ORDER)}"
)


def stream_metrics_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish window metric updates as keyed JSON and return the latest parsed version of each window."""
    run_dir = new_run_folder(spark)
    updates = FolderTopic.create(spark, f"{run_dir}/updates")
    MarketStream(
        _get_trade_topic(data_dir), f"{run_dir}/progress", updates=updates
    ).run(spark, catch_up=True)
    return _read_published_windows(spark, updates).selectExpr(
        "string(record_key) as record_key", *schemas.METRIC.names
    )


PUBLISHED_WINDOWS_SQL = f"select symbol as record_key, * from {sql.sliding_metrics(sql.TOPIC_TRADES, sql.RECORD_ORDER)}"


def stream_all_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job with all three sinks and return per-symbol counts for each sink."""
    job = _build_market_stream(spark, data_dir, decode_once=True)
    job.run(spark, catch_up=True)
    published_windows = _read_published_windows(
        spark, job.updates, "window_end", "trade_count"
    )
    return monitoring.output_counts(
        job.trades.read(spark), job.metrics.read(spark), published_windows
    )


OUTPUT_COUNTS_SQL = f"""
    select symbol, count(stored) as trade_rows,
           count(closed) as closed_windows, coalesce(sum(closed), 0)::bigint as closed_trades,
           count(published) as published_windows, coalesce(sum(published), 0)::bigint as published_trades
    from (select symbol, 1 as stored from ({STORED_TRADES_SQL})
          union all by name select symbol, trade_count as closed from ({CLOSED_WINDOWS_SQL})
          union all by name select symbol, trade_count as published from ({PUBLISHED_WINDOWS_SQL}))
    group by symbol"""


def stream_metrics_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in 30-minute batches, restarting from the checkpoint for each; return the closed windows."""
    run_dir = new_run_folder(spark)
    metrics = metrics_table(f"{run_dir}/metrics")
    replay = Replay(captures.table(spark, data_dir, "trade_records"), 30 * MINUTE)
    for _ in replay.deliveries():
        MarketStream(replay.topic, f"{run_dir}/progress", metrics=metrics).run(
            spark, catch_up=True
        )
    return metrics.read(spark)


_DELIVERED_TRADES_SQL = f"""(
    with delivered as (select *, epoch_ms(record_ts) // 1800000 as delivery from {sql.TOPIC_TRADES}),
         marks as (select delivery, max(max(event_time)) over earlier - 30000 as watermark
                   from delivered group by delivery
                   window earlier as (order by delivery rows between unbounded preceding and 1 preceding))
    select * from delivered join marks using (delivery))"""

REPLAYED_WINDOWS_SQL = "select * from " + sql.closed_windows(
    _DELIVERED_TRADES_SQL,
    sql.RECORD_ORDER,
    counts="watermark is null or start_ms + 60000 > watermark",
)


def feed_to_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline (frames, trades, closed windows, marts, alerts) and return the movers."""
    run_dir = new_run_folder(spark)
    topic = _ingest(spark, data_dir)
    trades = trades_table(f"{run_dir}/trades")
    metrics = metrics_table(f"{run_dir}/metrics")
    MarketStream(topic, f"{run_dir}/progress", trades, metrics).run(
        spark, catch_up=True
    )
    movers = refresh.build_models(
        trades.read(spark), metrics.read(spark), f"{run_dir}/marts"
    )[refresh.MOVERS]
    alerts = run_alerts(movers, f"{run_dir}/report").alerts
    return movers.join(alerts.select("symbol", "row_no"), "symbol", "left").selectExpr(
        "symbol",
        "vwap",
        "trade_count",
        "window_end",
        "price_change_pct",
        "direction",
        "row_no is not null as is_alert",
    )


FEED_TO_MOVERS_SQL = f"""
    select symbol, vwap, trade_count, window_end, price_change_pct, direction,
           coalesce(abs_change_pct > 0.5, false) as is_alert
    from {sql.movers(sql.closed_windows(f"({PUBLISHED_TRADES_SQL})", "event_time, frame_id"))}"""


def stream_live_tail(
    spark: SparkSession, data_dir: str, from_newest: bool = False
) -> DataFrame:
    """Tail the trade topic until caught up and return every intermediate version of each window.

    A live tail starts at the latest offsets. Captures are static, so this plan defaults to the earliest offsets.
    """
    output_topic = FolderTopic.create(spark, new_run_folder(spark))
    monitoring.live_tail(
        spark, _get_trade_topic(data_dir), output_topic, from_newest=from_newest
    ).run(spark, catch_up=True)
    return monitoring.add_version_numbers(parse_metrics(output_topic.read(spark)))


def stream_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the streaming job, process all available data, and report each query's status while it is active."""
    job = _build_market_stream(
        spark,
        data_dir,
        trades_every_seconds=0,
        metrics_every_seconds=0,
        updates_every_seconds=0,
    )
    with stopping(job.start(spark)) as queries:
        for query in queries.values():
            query.processAllAvailable()
        return monitoring.status_report(spark, job, queries)


def _get_trade_topic(data_dir: str) -> FolderTopic:
    return captures.topic(data_dir, "trade_records")


def _repartition_frames(frames: DataFrame, data_dir: str) -> DataFrame:
    return repartition_messages(
        frames, captures.path(data_dir, "exchange_frames"), "frame_id"
    )


def _ingest(spark: SparkSession, data_dir: str) -> FolderTopic:
    run_dir = new_run_folder(spark)
    frames = _repartition_frames(
        captures.stream(spark, data_dir, "exchange_frames"), data_dir
    )
    topic = FolderTopic.create(spark, f"{run_dir}/trades")
    ingest_frames(frames, topic, rejected_frames_table(f"{run_dir}/rejected")).run(
        f"{run_dir}/progress"
    )
    return topic


def _build_market_stream(
    spark: SparkSession, data_dir: str, **settings: int | bool
) -> MarketStream:
    run_dir = new_run_folder(spark)
    return MarketStream(
        _get_trade_topic(data_dir),
        f"{run_dir}/progress",
        trades=trades_table(f"{run_dir}/trades"),
        metrics=metrics_table(f"{run_dir}/metrics"),
        updates=FolderTopic.create(spark, f"{run_dir}/updates"),
        **settings,
    )


def _read_published_windows(
    spark: SparkSession, updates: FolderTopic, *fields: str
) -> DataFrame:
    return get_latest_versions(parse_metrics(updates.read(spark), *fields))
