"""Tests that plans match their reference SQL and handle an empty capture."""

import pytest

from tests.compare import assert_matches_sql
from tickloom.plans import (
    activity,
    backtests,
    charts,
    feed,
    learning,
    live,
    marts,
    risk,
    serving,
    upkeep,
    warehouse,
)
from tickloom.plans.catalog import PLANS

REFERENCE_SQL_BY_PLAN = {
    feed.ingest_exchange_feed: feed.PUBLISHED_TRADES_SQL,
    feed.rejected_frames: feed.REJECTED_FRAMES_SQL,
    feed.stream_raw_trades: feed.STORED_TRADES_SQL,
    feed.stream_metrics_append: feed.CLOSED_WINDOWS_SQL,
    feed.stream_metrics_update: feed.PUBLISHED_WINDOWS_SQL,
    feed.stream_all_sinks: feed.OUTPUT_COUNTS_SQL,
    feed.stream_metrics_restart: feed.REPLAYED_WINDOWS_SQL,
    feed.feed_to_movers: feed.FEED_TO_MOVERS_SQL,
    marts.stg_trades: marts.STG_TRADES_SQL,
    marts.stg_metrics: marts.STG_METRICS_SQL,
    marts.mart_ohlcv_1h: marts.MART_OHLCV_1H_SQL,
    marts.mart_volume_heatmap: marts.MART_VOLUME_HEATMAP_SQL,
    marts.mart_top_movers: marts.MART_TOP_MOVERS_SQL,
    marts.refresh_marts: marts.REFRESH_MARTS_SQL,
    marts.quality_checks: marts.QUALITY_CHECKS_SQL,
    marts.latest_window_movers: marts.LATEST_WINDOW_MOVERS_SQL,
    marts.ranked_windows: marts.RANKED_WINDOWS_SQL,
    marts.sliding_metrics_batch: marts.SLIDING_METRICS_SQL,
    serving.serve_top_movers: serving.SERVE_TOP_MOVERS_SQL,
    serving.serve_ohlcv: serving.SERVE_OHLCV_SQL,
    serving.serve_heatmap: serving.SERVE_HEATMAP_SQL,
    serving.serve_alerts: serving.SERVE_ALERTS_SQL,
    serving.serve_symbols: serving.SERVE_SYMBOLS_SQL,
    serving.check_spikes: serving.CHECK_SPIKES_SQL,
    serving.alert_report: serving.ALERT_REPORT_SQL,
    charts.candles_1h: charts.CANDLES_1H_SQL,
    charts.candles_multi_resolution: charts.CANDLES_MULTI_RESOLUTION_SQL,
    charts.candles_gap_filled: charts.CANDLES_GAP_FILLED_SQL,
    charts.rolling_24h_ticker: charts.ROLLING_24H_TICKER_SQL,
    charts.hourly_top_movers: charts.HOURLY_TOP_MOVERS_SQL,
    charts.symbol_summary: charts.SYMBOL_SUMMARY_SQL,
    charts.vwap_signal: charts.VWAP_SIGNAL_SQL,
    charts.running_daily_vwap: charts.RUNNING_DAILY_VWAP_SQL,
    charts.trade_slippage_vs_vwap: charts.TRADE_SLIPPAGE_SQL,
    charts.market_index: charts.MARKET_INDEX_SQL,
    activity.aggressor_volume: activity.AGGRESSOR_VOLUME_SQL,
    activity.peak_trading_hours: activity.PEAK_TRADING_HOURS_SQL,
    activity.volume_surges: activity.VOLUME_SURGES_SQL,
    activity.largest_trades: activity.LARGEST_TRADES_SQL,
    backtests.movers_history: backtests.MOVERS_HISTORY_SQL,
    backtests.mart_snapshots: backtests.MART_SNAPSHOTS_SQL,
    backtests.alert_episodes: backtests.ALERT_EPISODES_SQL,
    backtests.alert_threshold_sweep: backtests.ALERT_THRESHOLD_SWEEP_SQL,
    backtests.alert_backtest: backtests.ALERT_BACKTEST_SQL,
    backtests.vwap_signal_backtest: backtests.VWAP_SIGNAL_BACKTEST_SQL,
    risk.realized_volatility: risk.REALIZED_VOLATILITY_SQL,
    risk.max_drawdown: risk.MAX_DRAWDOWN_SQL,
    risk.return_correlation: risk.RETURN_CORRELATION_SQL,
    risk.comovement_groups: risk.COMOVEMENT_GROUPS_SQL,
    learning.fit_price_impact: learning.PRICE_IMPACT_SQL,
    upkeep.quarantine_trade_records: upkeep.QUARANTINE_SQL,
    upkeep.merge_new_trades_into_bars: upkeep.MERGED_BARS_SQL,
    upkeep.backfill_missing_windows: upkeep.MISSING_WINDOWS_SQL,
    upkeep.compact_raw_trades: upkeep.COMPACTED_TRADES_SQL,
    upkeep.dedupe_metrics: upkeep.DEDUPED_METRICS_SQL,
    upkeep.topic_offset_audit: upkeep.OFFSET_AUDIT_SQL,
    upkeep.late_record_audit: upkeep.LATE_RECORD_AUDIT_SQL,
    upkeep.feed_outages: upkeep.FEED_OUTAGES_SQL,
    upkeep.subscription_coverage: upkeep.SUBSCRIPTION_COVERAGE_SQL,
    upkeep.reconcile_metric_outputs: upkeep.RECONCILED_WINDOWS_SQL,
    upkeep.stray_price_trades: upkeep.STRAY_PRICES_SQL,
    warehouse.publish_warehouse: warehouse.PUBLISHED_MODELS_SQL,
    warehouse.repair_warehouse: warehouse.REPAIR_SQL,
    warehouse.expire_old_trades: warehouse.EXPIRY_SQL,
    live.stream_alerts: live.LIVE_ALERTS_SQL,
    live.stream_candles_1h: live.LIVE_CANDLES_SQL,
    live.stream_dedupe_trades: live.DISTINCT_TRADES_SQL,
    live.stream_silent_symbols: live.SILENT_SYMBOLS_SQL,
    live.stream_trades_vs_vwap: live.TAGGED_TRADES_SQL,
    live.stream_top_movers: live.MOVERS_BOARD_SQL,
    live.stream_volume_heatmap: marts.MART_VOLUME_HEATMAP_SQL,
    live.stream_hourly_bars: live.LIVE_BARS_SQL,
    live.upsert_metric_updates: live.CURRENT_METRICS_SQL,
}

# Expected row counts for plans that return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {serving.push_snapshot: 1, feed.stream_status_report: 3}


@pytest.mark.parametrize(
    "capture", ["awkward_capture", "small_capture", "empty_capture"]
)
@pytest.mark.parametrize("plan", REFERENCE_SQL_BY_PLAN)
def test_plan_matches_reference_sql(spark, request, plan, capture):
    data_dir = request.getfixturevalue(capture)
    assert_matches_sql(plan(spark, data_dir), REFERENCE_SQL_BY_PLAN[plan], data_dir)


@pytest.mark.parametrize(
    "plan", [plan for plan in PLANS.values() if plan not in REFERENCE_SQL_BY_PLAN]
)
def test_plan_without_reference_sql_handles_empty_input(spark, empty_capture, plan):
    assert len(plan(spark, empty_capture).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        plan, 0
    )
