"""Tests comparing reports with hand-computed results, covering ties, gaps, duplicates and nulls."""

import math
from datetime import date

import pytest

from tests import builders
from tests.builders import (
    timestamp_at,
    make_feed_frame,
    make_mover_windows,
    payload,
    make_record,
    trade,
    window,
)
from tests.compare import assert_rows_equal
from tickloom.plans.catalog import PLANS

HOUR, DAY = 3600, 86_400
# These invalid trades must not affect report results.
INVALID_TRADES = [
    trade(0, 0.0),
    trade(0, quantity=-1.0),
    trade(0, symbol=None),
    trade(0, trade_time=None),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: PLANS[name](
        spark, builders.write_capture(tmp_path, **tables)
    )


def test_candles_at_every_resolution(run):
    rows = [trade(0, 4.0), trade(0, 6.0, ingested_at=None), trade(300, 2.0, 2.0)]
    first_bar = (timestamp_at(0), 6.0, 6.0, 4.0, 4.0, 2.0, 5.0, 2)
    second_bar = (timestamp_at(300), 2.0, 2.0, 2.0, 2.0, 2.0, 2.0, 1)
    expected = [
        (minutes, "AB", *bar) for minutes in (1, 5) for bar in (first_bar, second_bar)
    ]
    expected += [
        (minutes, "AB", timestamp_at(0), 6.0, 6.0, 2.0, 2.0, 4.0, 3.5, 3)
        for minutes in (15, 60, 240, 1440)
    ]
    assert_rows_equal(
        run("candles_multi_resolution", raw_trades=rows + INVALID_TRADES), expected
    )


def test_rolling_ticker_covers_24_clock_hours(run):
    rows = [trade(HOUR - 1, 3.0), trade(23 * HOUR, 4.0), trade(24 * HOUR, 1.0, 2.0)]
    expected = [
        ("AB", timestamp_at(0), 3.0, 3.0, 3.0, 3.0, 1.0, 3.0, 1, 0.0),
        ("AB", timestamp_at(23 * HOUR), 3.0, 4.0, 3.0, 4.0, 2.0, 3.5, 2, 33.3333),
        ("AB", timestamp_at(24 * HOUR), 4.0, 4.0, 1.0, 1.0, 3.0, 2.0, 2, -75.0),
    ]
    assert_rows_equal(
        run("rolling_24h_ticker", raw_trades=rows + INVALID_TRADES), expected
    )


def test_hourly_movers_rank_top_ten_by_abs_change_then_code_point(run):
    closes = {"a": 11.0, "Z": 9.0, **dict.fromkeys("BCDEFGHIJ", 10.0)}
    rows = [trade(0, 10.0, symbol=symbol) for symbol in closes] + [
        trade(1, closes[symbol], symbol=symbol) for symbol in closes
    ]
    expected = [
        (timestamp_at(0), 1, "Z", 10.0, 9.0, -10.0, "DOWN"),
        (timestamp_at(0), 2, "a", 10.0, 11.0, 10.0, "UP"),
    ]
    expected += [
        (timestamp_at(0), rank, symbol, 10.0, 10.0, 0.0, "FLAT")
        for rank, symbol in enumerate("BCDEFGHI", 3)
    ]
    assert_rows_equal(
        run("hourly_top_movers", raw_trades=rows + INVALID_TRADES), expected
    )


def test_symbol_summary_aggregates_valid_trades(run):
    rows = [
        trade(0, 2.0),
        trade(0, 1.0),
        trade(DAY, 1.5, 2.0),
        trade(5, 2.0, symbol="ab"),
    ]
    expected = [
        (
            "AB",
            timestamp_at(0),
            timestamp_at(DAY),
            1.0,
            2.0,
            1.0,
            1.5,
            4.0,
            6.0,
            1.5,
            3,
            50.0,
            0.75,
        ),
        (
            "ab",
            timestamp_at(5),
            timestamp_at(5),
            2.0,
            2.0,
            2.0,
            2.0,
            1.0,
            2.0,
            2.0,
            1,
            0.0,
            0.25,
        ),
    ]
    assert_rows_equal(run("symbol_summary", raw_trades=rows + INVALID_TRADES), expected)


def test_vwap_signal_compares_rounded_prices_of_version_with_most_trades(run):
    rows = [
        window(30, last=101.0),
        window(30, last=98.0, trade_count=2),
        window(30, vwap=0.0, trade_count=9),
    ]
    rows += [
        window(60, last=100.0000004),
        window(90, last=None),
        window(120, last=1.0, vwap=4e-7),
    ]
    expected = [
        ("AB", timestamp_at(30), 100.0, 98.0, -2.0, "bearish"),
        ("AB", timestamp_at(60), 100.0, 100.0, 0.0, "neutral"),
        ("AB", timestamp_at(90), 100.0, None, None, None),
        ("AB", timestamp_at(120), 0.0, 1.0, None, "bullish"),
    ]
    assert_rows_equal(run("vwap_signal", raw_metrics=rows), expected)


def test_running_vwap_groups_equal_timestamps_and_resets_at_midnight(run):
    rows = [trade(0, 1.0), trade(0, 3.0), trade(DAY - 0.001, 5.0, 2.0), trade(DAY, 7.0)]
    expected = [
        ("AB", timestamp_at(0), 2, 2.0, 2.0),
        ("AB", timestamp_at(DAY - 0.001), 3, 4.0, 3.5),
        ("AB", timestamp_at(DAY), 1, 1.0, 7.0),
    ]
    assert_rows_equal(
        run("running_daily_vwap", raw_trades=rows + INVALID_TRADES), expected
    )


def test_aggressor_volume_counts_buyer_maker_trades_as_sells(run):
    trade_specs = [(0, 2.0, True), (1, 1.0, False), (2, 4.0, None), (HOUR, 5.0, None)]
    rows = [
        trade(second, quantity=quantity, is_buyer_market_maker=is_buyer_maker)
        for second, quantity, is_buyer_maker in trade_specs
    ]
    expected = [
        ("AB", timestamp_at(0), 1, 1, 1, 1.0, 2.0, 4.0, -0.333333),
        ("AB", timestamp_at(HOUR), 0, 0, 1, 0.0, 0.0, 5.0, None),
    ]
    assert_rows_equal(
        run("aggressor_volume", raw_trades=rows + INVALID_TRADES), expected
    )


def test_peak_hours_aggregate_across_weeks_and_break_ties_by_weekday(run):
    volumes = {
        DAY: 2.0,
        5 * HOUR: 1.0,
        7 * DAY + 5 * HOUR: 1.0,
        -HOUR: 5.0,
        2 * DAY: 1.0,
    }
    rows = [trade(second, quantity=volume) for second, volume in volumes.items()]
    expected = [
        ("AB", 1, 7, 23, 5.0, 0.5),
        ("AB", 2, 1, 5, 2.0, 0.2),
        ("AB", 3, 2, 0, 2.0, 0.2),
    ]
    assert_rows_equal(
        run("peak_trading_hours", raw_trades=rows + INVALID_TRADES), expected
    )


def test_largest_trades_rank_duplicates_separately(run):
    rows = [
        trade(9, 3.0, 2.0),
        trade(9, 2.0, 3.0),
        trade(8, 6.0),
        *[trade(1)] * 9,
        trade(DAY, 0.5),
    ]
    top_trades = [
        (timestamp_at(8), 6.0, 1.0, 6.0),
        (timestamp_at(9), 2.0, 3.0, 6.0),
        (timestamp_at(9), 3.0, 2.0, 6.0),
        *[(timestamp_at(1), 1.0, 1.0, 1.0)] * 7,
    ]
    expected = [
        ("AB", date(2025, 3, 9), rank, *trade)
        for rank, trade in enumerate(top_trades, 1)
    ]
    expected += [("AB", date(2025, 3, 10), 1, timestamp_at(DAY), 0.5, 1.0, 0.5)]
    assert_rows_equal(run("largest_trades", raw_trades=rows + INVALID_TRADES), expected)


def test_movers_history_lookback_uses_window_count_not_elapsed_time(run):
    rows = [
        window(30, 50.0),
        window(30, 50.0),
        window(60, 0.0),
        window(90),
        window(100, vwap=None),
        window(DAY),
    ]
    rows += [
        window(9 * DAY, last=49.0),
        window(9 * DAY + 30),
        window(9 * DAY + 60, last=None),
    ]
    expected = [
        ("AB", timestamp_at(9 * DAY), timestamp_at(30), -2.0, "DOWN"),
        ("AB", timestamp_at(9 * DAY + 30), timestamp_at(60), None, "UP"),
        ("AB", timestamp_at(9 * DAY + 60), timestamp_at(90), None, "FLAT"),
    ]
    assert_rows_equal(run("movers_history", raw_metrics=rows), expected)


def test_threshold_sweep_alerts_only_when_change_exceeds_threshold(run):
    alert_counts = {0.25: (1, 1), 0.5: (0, 1), 1.0: (0, 1), 2.0: (0, 0)}
    expected = [
        (
            lookback,
            threshold,
            2 * window_count,
            up * window_count,
            down * window_count,
            (up + down) * bool(window_count),
        )
        for lookback, window_count in [(0, 5), (4, 1), (8, 0)]
        for threshold, (up, down) in alert_counts.items()
    ]
    rows = (
        make_mover_windows("UP", 100.5) * 2
        + make_mover_windows("DOWN", 98.0)
        + make_mover_windows("BLANK", None)
    )
    assert_rows_equal(run("alert_threshold_sweep", raw_metrics=rows), expected)


def test_alert_backtest_uses_window_exactly_five_minutes_later(run):
    rows = [
        *make_mover_windows("AB", 200.0),
        window(450, last=250.0),
        *make_mover_windows("CD", 50.0),
        window(451, last=100.0, symbol="CD"),
    ]
    assert_rows_equal(
        run("alert_backtest", raw_metrics=rows),
        [("AB", "UP", 2, 1, 1, 25.0), ("CD", "DOWN", 1, 0, 0, None)],
    )


def test_signal_backtest_uses_window_exactly_one_minute_later(run):
    closes = {0: 200.0, 60: 400.0, 120: 100.0, 180: 100.0, 30: 50.0, 90: 0.0}
    expected = [("AB", "bullish", 2, 1, 1, 12.5), ("AB", "neutral", 1, 0, 0, 0.0)]
    rows = [window(end, last=close) for end, close in closes.items()]
    assert_rows_equal(run("vwap_signal_backtest", raw_metrics=rows), expected)


def test_realized_volatility_assigns_return_to_date_of_later_minute(run):
    rows = [
        trade(DAY - 60, 9.0),
        trade(DAY - 1, 1.0),
        trade(DAY, math.exp(0.03)),
        trade(DAY + 60, math.exp(-0.01)),
    ]
    rows += [trade(DAY + 180, 50.0)]
    assert_rows_equal(
        run("realized_volatility", raw_trades=rows + INVALID_TRADES),
        [("AB", date(2025, 3, 10), 2, 5.0, 4.0)],
    )


def test_late_record_misses_windows_ending_at_or_before_watermark(run):
    rows = [
        make_record(0, trade(90, symbol=None), sent=29),
        make_record(1, trade(0), sent=29),
        make_record(2, trade(29), sent=30),
    ]
    rows += [
        make_record(3, trade(30), sent=30),
        make_record(4, trade(60), sent=30),
        make_record(5, "{}", sent=30),
    ]
    expected = [
        (0, "AB", 4, 1, 2),
        (30, "AB", 4, 1, 1),
        (120, "AB", 4, 0, 0),
        (600, "AB", 4, 0, 0),
    ]
    expected += [(delay, None, 1, 0, 0) for delay in (0, 30, 120, 600)]
    assert_rows_equal(run("late_record_audit", trade_records=rows), expected)


def test_coverage_uppercases_pairs_without_normalizing_stored_symbols(run):
    pairs = [{"pair": pair, "stream_name": f"{pair}@trade"} for pair in ("éb", "cd")]
    rows = [
        trade(1, symbol="ÉB"),
        trade(5, 0.0, symbol="ÉB"),
        trade(2, symbol="CD ", event_time=None),
        INVALID_TRADES[2],
    ]
    expected = [
        ("ÉB", "active", 2, timestamp_at(5)),
        ("CD", "silent", 0, None),
        ("CD ", "untracked", 1, None),
    ]
    assert_rows_equal(
        run("subscription_coverage", tracked_pairs=pairs, raw_trades=rows), expected
    )


def test_deduplication_keeps_version_with_most_trades_even_if_invalid(run):
    rows = [
        window(30),
        window(30),
        window(30, vwap=None, trade_count=2),
        window(30, vwap=-1.0, trade_count=2),
    ]
    rows += [window(30, symbol=None, vwap=None)] * 2
    deduplicated_df = run("dedupe_metrics", raw_metrics=rows).select(
        "symbol", "vwap", "trade_count", "copies", "versions"
    )
    assert_rows_equal(deduplicated_df, [("AB", -1.0, 2, 4, 3), (None, None, 1, 2, 1)])


def test_latest_window_movers_rank_by_rounded_in_window_change(run):
    changes = {"b": 0.00005, "C": -0.0001, "D": -0.00004, "A": None}
    rows = [
        window(60, symbol=symbol, price_change_pct=change)
        for symbol, change in changes.items()
    ]
    rows += [
        window(30, symbol="D", price_change_pct=9.0),
        window(90, symbol="D", vwap=0.0),
    ]
    movers = run("latest_window_movers", raw_metrics=rows).select(
        "row_no", "symbol", "price_change_pct", "direction"
    )
    expected = [
        (1, "C", -0.0001, "DOWN"),
        (2, "b", 0.0001, "UP"),
        (3, "D", 0.0, "FLAT"),
        (4, "A", None, "FLAT"),
    ]
    assert_rows_equal(movers, expected)


def test_duplicate_window_occupies_two_of_five_ranks(run):
    rows = [
        *make_mover_windows("AB", 100.0),
        window(120),
        window(180, vwap=0.0),
        window(30, symbol="CD"),
    ]
    expected = [
        ("AB", rank, timestamp_at(end))
        for rank, end in enumerate([150, 120, 120, 90, 60], 1)
    ] + [("CD", 1, timestamp_at(30))]
    assert_rows_equal(
        run("ranked_windows", raw_metrics=rows).select(
            "symbol", "recency", "window_end"
        ),
        expected,
    )


def test_symbols_require_five_valid_rows_and_sort_by_code_point(run):
    rows = [
        window(30, symbol=symbol)
        for symbol in ("a", "B", "", "É", None)
        for _ in range(5)
    ]
    rows += [*make_mover_windows("FEW", 100.0)[:4], window(30, symbol="FEW", vwap=0.0)]
    assert_rows_equal(
        run("serve_symbols", raw_metrics=rows), [(1, ""), (2, "B"), (3, "a"), (4, "É")]
    )


def test_feed_to_movers_uses_only_closed_windows(run):
    messages = [payload(30 * step, p=100 + step) for step in range(7)] + [
        payload(0, s="FEW"),
        "ping",
    ]
    movers = run(
        "feed_to_movers",
        exchange_frames=[
            make_feed_frame(index, message) for index, message in enumerate(messages)
        ],
    )
    assert_rows_equal(movers, [("AB", 103.5, 2, timestamp_at(150), 4.0, "UP", True)])


def test_market_index_weights_by_prior_turnover_and_skips_outliers_and_gaps(run):
    prices = {
        "AB": {0: 3.0, 1: 6.0, 3: 1.0, 4: 1.0000004},
        "CD": {0: 1.0, 1: 0.5},
        "STRAY": {0: 1.0, 1: 2.1},
    }
    rows = [
        trade(hour * HOUR, price, symbol=symbol)
        for symbol, hourly_prices in prices.items()
        for hour, price in hourly_prices.items()
    ]
    expected = [
        (timestamp_at(HOUR), 2, 1, 1, 1.625, 162.5),
        (timestamp_at(4 * HOUR), 1, 0, 0, 1.0000004, 162.500065),
    ]
    assert_rows_equal(run("market_index", raw_trades=rows + INVALID_TRADES), expected)
