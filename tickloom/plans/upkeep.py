"""Table maintenance jobs and data quality audits of the upstream feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import json_tuple

from tickloom.functions.clock import parse_message_time
from tickloom.jobs import maintenance
from tickloom.jobs.incremental import IncrementalBars
from tickloom.operators import audits, drift, sketches
from tickloom.operators.candles import BAR_INPUTS
from tickloom.operators.messages import parse_trades
from tickloom.plans import sql_parts as sql
from tickloom.plans.marts import SLIDING_METRICS_SQL
from tickloom.sources import captures
from tickloom.sources.batches import Batch
from tickloom.sources.folders import new_run_folder
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.market import metrics_table


def publish_metrics_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored window metrics as keyed JSON and return the records on the topic."""
    topic = FolderTopic.create(spark, f"{new_run_folder(spark)}/metrics")
    maintenance.republish_metrics(captures.table(spark, data_dir, "raw_metrics"), topic)
    return (
        topic.read(spark)
        .selectExpr(
            "string(record_key) as record_key", "string(record_value) as record_value"
        )
        .select("*", json_tuple("record_value", "window_end").alias("end_text"))
        .select(
            "record_key",
            parse_message_time("end_text").alias("window_end"),
            "record_value",
        )
    )


def quarantine_trade_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the topic's valid trades, quarantine invalid records, and return the reason for each rejection."""
    _, rejected = maintenance.quarantine_records(
        _read_trade_records(spark, data_dir), new_run_folder(spark)
    )
    return rejected.select("partition_id", "record_offset", "reason")


QUARANTINE_SQL = f"""
    select * from (
        select partition_id, record_offset,
               case when not readable then 'unreadable'
                    when symbol_type is distinct from 'VARCHAR' or symbol = '' then 'no_symbol'
                    when price is null or price <= 0 then 'bad_price'
                    when quantity is null or quantity <= 0 then 'bad_quantity'
                    when trade_time is null or event_time is null then 'no_time'
                    when record_key is null or record_key <> encode(symbol) then 'key_mismatch' end as reason
        from {sql.TOPIC_TRADES})
    where reason is not null"""


def merge_new_trades_into_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed hourly bars from the stored trades, merge in the topic's trades, and return the updated table."""
    bars = IncrementalBars(new_run_folder(spark))
    bars.seed(captures.table(spark, data_dir, "raw_trades"))
    bars.merge(
        parse_trades(_read_trade_records(spark, data_dir), *BAR_INPUTS),
        increment="trade_records",
    )
    return bars.read(spark)


MERGED_BARS_SQL = f"""
    select symbol, {sql.millis_to_timestamp("trade_time - trade_time % 3600000")} as hour, count(*) as trade_count,
           sum(quantity) as volume, sum(price * quantity) as turnover, min(price) as low, max(price) as high,
           turnover / volume as vwap,
           case when bool_and(is_new) then 'inserted' when bool_or(is_new) then 'updated' else 'kept' end as origin
    from (select symbol, price, quantity, trade_time, false as is_new from raw_trades
          union all select symbol, price, quantity, trade_time, true from {sql.TOPIC_TRADES})
    where symbol is not null and trade_time is not null and price > 0 and quantity > 0 group by 1, 2"""


def backfill_missing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing windows into a copy of the metrics table and return the inserted rows."""
    target_table = metrics_table(new_run_folder(spark))
    target_table.append(
        captures.table(spark, data_dir, "raw_metrics"), Batch("captured", 0)
    )
    return maintenance.backfill_windows(
        captures.table(spark, data_dir, "raw_trades"), target_table
    )


MISSING_WINDOWS_SQL = f"""
    select computed.* from ({SLIDING_METRICS_SQL}) computed anti join raw_metrics using (symbol, window_end)
    where symbol is not null"""


def compact_raw_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored trades into date partitions, removing duplicates caused by replayed writes."""
    return maintenance.compact_trades(
        spark, captures.path(data_dir, "raw_trades"), new_run_folder(spark)
    )


COMPACTED_TRADES_SQL = """
    select *, epoch_ms(trade_time)::date as trade_date, count(*) as copies from raw_trades group by all"""


def dedupe_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metrics table deduplicated by symbol and window, reporting where versions conflicted."""
    return maintenance.dedupe_metrics(
        spark, captures.path(data_dir, "raw_metrics"), new_run_folder(spark)
    )


DEDUPED_METRICS_SQL = f"""
    select * exclude (repeats), (sum(repeats) over same_window)::bigint as copies, count(*) over same_window as versions
    from (select *, count(*) as repeats from raw_metrics group by all) stored
    window same_window as (partition by symbol, window_end)
    qualify row_number() over (partition by symbol, window_end order by {sql.COMPLETENESS_ORDER}) = 1"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps and missing record counts for each partition of the trade topic."""
    return audits.audit_offsets(captures.table(spark, data_dir, "trade_records"))


OFFSET_AUDIT_SQL = """
    select partition_id, min(record_offset) as first_offset, max(record_offset) as last_offset,
           count(*) as record_count, count(*) filter (gap > 0) as gap_count, sum(gap)::bigint as missing_count,
           max(gap) as longest_gap, count(distinct record_key) as key_count
    from (select *, coalesce(record_offset - lag(record_offset) over log - 1, 0) as gap
          from trade_records window log as (partition by partition_id order by record_offset))
    group by partition_id"""


def topic_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed on the trade topic, and when each was first seen."""
    return drift.detect_schema_drift(_read_trade_records(spark, data_dir))


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late trades that each candidate watermark delay would drop from the window metrics."""
    return audits.late_record_audit(_read_trade_records(spark, data_dir))


LATE_RECORD_AUDIT_SQL = f"""
    with trades as (select symbol, event_time, event_time - event_time % 30000 as pane_ms,
                           epoch_ms(record_ts) // 30000 as batch
                    from {sql.TOPIC_TRADES} where event_time is not null),
         batches as (select batch, max(max(event_time)) over earlier as seen from trades group by batch
                     window earlier as (order by batch rows between unbounded preceding and 1 preceding)),
         missed as (select delay_seconds, symbol, seen - delay_seconds * 1000 as watermark,
                           (pane_ms + 30000 <= watermark)::int + (pane_ms + 60000 <= watermark)::int as windows
                    from trades join batches using (batch), (values (0), (30), (120), (600)) delays(delay_seconds))
    select delay_seconds, symbol, count(*) as record_count,
           count(*) filter (windows = 1) as missed_one, count(*) filter (windows = 2) as missed_both
    from missed group by 1, 2"""


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect intervals with no events across the entire feed, such as disconnects."""
    return audits.detect_feed_outages(captures.table(spark, data_dir, "raw_trades"))


FEED_OUTAGES_SQL = f"""
    select {sql.millis_to_timestamp("previous")} as last_event_at, {sql.millis_to_timestamp("event_time")} as resumed_at,
           event_time - previous as gap_ms
    from (select event_time, lag(event_time) over (order by event_time) as previous from raw_trades)
    where event_time - previous > 60000"""


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare subscribed pairs with stored symbols to find inactive subscriptions and untracked symbols."""
    pairs, trades = (
        captures.table(spark, data_dir, name)
        for name in ("tracked_pairs", "raw_trades")
    )
    return audits.subscription_coverage(pairs, trades)


SUBSCRIPTION_COVERAGE_SQL = f"""
    select symbol,
           case when bool_and(tracked) then 'silent' when bool_or(tracked) then 'active' else 'untracked' end as status,
           count(*) filter (not tracked) as row_count, {sql.millis_to_timestamp("max(event_time)")} as last_event_at
    from (select symbol, event_time, false as tracked from raw_trades where symbol is not null
          union all select upper(pair), null, true from tracked_pairs)
    group by symbol"""


def reconcile_metric_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a run's metrics table with its metric topic, counting matched and mismatched windows per symbol."""
    records = captures.topic(data_dir, "run_metric_records").read(spark)
    return audits.reconcile_windows(
        captures.table(spark, data_dir, "run_metrics"), records
    )


RECONCILED_WINDOWS_SQL = f"""
    with decoded as (
             select {sql.json_field("symbol", "varchar")} as symbol,
                    try_cast({sql.json_field("window_end", "varchar")} as timestamptz) as window_end,
                    {sql.json_field("trade_count", "bigint")} as trade_count
             from {sql.json_records("run_metric_records")}),
         on_topic as (select symbol, window_end, max(trade_count) as published from decoded
                      where window_end is not null and trade_count is not null group by all),
         in_table as (select symbol, window_end, max(trade_count) as stored from run_metrics group by all)
    select symbol, count(*) as window_count, count(*) filter (stored = published) as matching,
           count(*) filter (published is null) as only_stored, count(*) filter (stored is null) as only_published,
           count(*) filter (stored < published) as table_behind, count(*) filter (stored > published) as topic_behind
    from in_table full join on_topic using (symbol, window_end) where symbol is not null group by symbol"""


def stray_price_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price outliers: stored trades above twice or below half their symbol's approximate daily median."""
    return audits.detect_price_outliers(captures.table(spark, data_dir, "raw_trades"))


STRAY_PRICES_SQL = f"""
    with banded as (select *, trade_time // 86400000 as day, floor(ln(price) * 100) as band from {sql.VALID_TRADES}),
         medians as (select symbol, day, list(band order by band)[(count(*) + 1) // 2] as band
                     from banded group by symbol, day having count(*) >= 5),
         typical as (select symbol, day, min(price) as typical_price
                     from banded join medians using (symbol, day, band) group by all)
    select symbol, {sql.millis_to_timestamp("trade_time")} as traded_at, price, quantity, typical_price,
           (price - typical_price) / typical_price * 100 as deviation_pct
    from banded join typical using (symbol, day) where price > typical_price * 2 or price < typical_price / 2"""


def approx_ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of the latency between exchange event time and ingestion time."""
    return sketches.estimate_ingest_latency(
        captures.table(spark, data_dir, "raw_trades")
    )


def approx_hot_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trade topic's hot keys to help plan its partitioning."""
    return sketches.find_hot_keys(captures.table(spark, data_dir, "trade_records"))


def _read_trade_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return captures.topic(data_dir, "trade_records").read(spark)
