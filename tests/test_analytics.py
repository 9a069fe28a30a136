"""Edge-case and brute-force comparison tests for charts, risk metrics, backtests and audits."""

import math
import random

import numpy as np
import pytest

from tests import builders
from tests.builders import timestamp_at, make_record, trade, window
from tests.compare import assert_matches_sql, assert_rows_equal, collect_tuples, run_sql
from tickloom.operators import activity, audits, candles, comovement, history, risk
from tickloom.plans import sql_parts
from tickloom.plans.risk import RETURN_CORRELATION_SQL
from tickloom.sources import captures

DAY = 86_400


def make_trades_from_returns(symbol, returns, start=0):
    """Build one trade per minute with the given log returns."""
    log_prices = [math.fsum(returns[:count]) for count in range(len(returns) + 1)]
    return [
        trade(start + 60 * minute, math.exp(log_price), symbol=symbol)
        for minute, log_price in enumerate(log_prices)
    ]


def test_same_millisecond_ties_are_broken_by_ingested_at_string_then_price(spark):
    arrivals = [
        (5.0, "2025"),
        (7.0, None),
        (6.0, None),
        (2.0, "unknown"),
        (3.0, "unknown"),
        (9.0, ""),
    ]
    rows = [trade(1, price, ingested_at=ingested_at) for price, ingested_at in arrivals]
    hourly_df = candles.build_hourly_candles(builders.trades(spark, rows))
    assert collect_tuples(hourly_df.select("open", "high", "low", "close")) == [
        (6.0, 9.0, 2.0, 3.0)
    ]


def test_multi_month_gap_is_forward_filled_hourly(spark):
    rows = [trade(0, 2.0), trade(9, 3.0), trade(3600 * 2500, symbol="LAST")]
    candles_df = candles.build_gap_filled_candles(builders.trades(spark, rows))
    filled_rows = [
        ("AB", timestamp_at(3600 * hour), 3.0, 0, True) for hour in range(1, 2501)
    ]
    traded_rows = [
        ("AB", timestamp_at(0), 2.0, 2, False),
        ("LAST", timestamp_at(3600 * 2500), 1.0, 1, False),
    ]
    assert_rows_equal(
        candles_df.select("symbol", "hour", "open", "trade_count", "is_filled"),
        filled_rows + traded_rows,
    )


def test_volume_surge_requires_week_of_history_and_ratio_strictly_above_three(spark):
    cases = {"SURGE": (0, 3.1), "EDGE": (0, 3.0), "YOUNG": (DAY, 50.0)}
    rows = [trade(start, 1.0, 7.0, symbol) for symbol, (start, _) in cases.items()]
    rows += [
        trade(7 * DAY, 1.0, volume, symbol) for symbol, (_, volume) in cases.items()
    ]
    assert_rows_equal(
        activity.detect_volume_surges(builders.trades(spark, rows)),
        [("SURGE", timestamp_at(7 * DAY), 3.1, 1.0, 3.1)],
    )


def test_max_drawdown_handles_same_millisecond_multi_day_tied_and_zero_cases(spark):
    prices = {
        "INSTANT": [(0, 5.0), (7200, 4.0), (7200, 8.0)],
        "TIED": [(0, 10.0), (DAY, 5.0), (2 * DAY, 40.0), (2 * DAY + 1, 20.0)],
        "RISING": [(3, 1.0), (4, 9.0), (DAY, 9.0)],
        "DECOY": [(0, 1.0), (1, 100.0), (DAY, 90.0)],
    }
    rows = [
        trade(seconds, price, symbol=symbol)
        for symbol, series in prices.items()
        for seconds, price in series
    ]
    assert_rows_equal(
        risk.compute_max_drawdown(builders.trades(spark, rows)),
        [
            ("INSTANT", 50.0, 8.0, 4.0, timestamp_at(7200)),
            ("TIED", 50.0, 10.0, 5.0, timestamp_at(DAY)),
            ("RISING", 0.0, 1.0, 1.0, timestamp_at(3)),
            ("DECOY", 10.0, 100.0, 90.0, timestamp_at(DAY)),
        ],
    )


def reference_moving_averages(closes, spans):
    """Yield expected EMA rows by applying the recurrence to time-ordered (symbol, minute, close) tuples."""
    emas_by_symbol = {}
    for symbol, minute, close in closes:
        prev_emas = emas_by_symbol.get(symbol, [close] * 2)
        fast, slow = emas_by_symbol[symbol] = [
            ema + 2 / (span + 1) * (close - ema) for ema, span in zip(prev_emas, spans)
        ]
        trend = (
            "FLAT"
            if abs(fast - slow) <= 1e-6 * slow
            else "UP" if fast > slow else "DOWN"
        )
        yield symbol, minute, close, fast, slow, trend


@pytest.mark.parametrize("spans", [(12, 26), (2, 500)])
def test_ema_continues_across_full_days_and_long_gaps(spark, spans):
    rng = random.Random(4)
    minutes = [*range(3000), *sorted(rng.sample(range(3000, 90_000), 60))]
    closes = [("AB", minute, rng.choice([1e-7, 3.0, 4.0, 5e4])) for minute in minutes]
    closes += [("STILL", minute, 0.1) for minute in minutes[::40]]
    rows = [
        trade(60 * minute, close, symbol=symbol) for symbol, minute, close in closes
    ]
    trend_df = risk.compute_ema_trend(builders.trades(spark, rows), *spans)
    assert_rows_equal(
        trend_df,
        reference_moving_averages(
            [
                (symbol, timestamp_at(60 * minute), close)
                for symbol, minute, close in closes
            ],
            spans,
        ),
    )


@pytest.mark.parametrize("capture", ["awkward_capture", "small_capture"])
def test_ema_matches_reference_on_capture(spark, request, capture):
    data_dir = request.getfixturevalue(capture)
    closes_sql = f"select symbol, {sql_parts.millis_to_timestamp('start_ms')}, close from {sql_parts.candles(60_000)} order by 2"
    expected = reference_moving_averages(
        collect_tuples(run_sql(closes_sql, data_dir)), (12, 26)
    )
    assert_rows_equal(
        risk.compute_ema_trend(captures.table(spark, data_dir, "raw_trades")), expected
    )


def test_correlations_are_independent_of_block_size(spark, awkward_capture):
    trades_df = captures.table(spark, awkward_capture, "raw_trades")
    result_df = comovement.compute_return_correlation(
        trades_df, block_symbols=2, block_days=1
    )
    assert_matches_sql(result_df, RETURN_CORRELATION_SQL, awkward_capture)


def test_correlation_is_null_when_returns_are_constant_in_overlapping_minutes(spark):
    returns = [0.01 * (minute % 3) for minute in range(10)]
    tripling_trades = [
        trade(60 * minute, 3.0 ** min(minute, 10), symbol="C") for minute in range(15)
    ]
    rows = (
        make_trades_from_returns("A", returns)
        + make_trades_from_returns("B", [-value for value in returns])
        + tripling_trades
        + make_trades_from_returns("SHORT", returns[:9])
    )
    expected = [("A", "B", 10, -1.0), ("A", "C", 10, None), ("B", "C", 10, None)]
    assert_rows_equal(
        comovement.compute_return_correlation(builders.trades(spark, rows)), expected
    )


@pytest.mark.parametrize("noise", [1e-8, 1e-9, 1e-3])
def test_correlations_with_constant_drift_match_numpy_across_midnight(spark, noise):
    shared_noise, independent_noise = np.random.default_rng(0).normal(0, noise, (2, 40))
    trade_series = make_trades_from_returns(
        "A", 0.01 + shared_noise, DAY - 900
    ), make_trades_from_returns(
        "B", 0.01 + shared_noise + independent_noise / 3, DAY - 900
    )
    prices = np.array([[row["price"] for row in rows] for rows in trade_series])
    expected = round(
        float(np.corrcoef(np.log(prices[:, 1:] / prices[:, :-1]))[0, 1]), 6
    )
    for block_days in (1, 10_000):
        result_df = comovement.compute_return_correlation(
            builders.trades(spark, trade_series[0] + trade_series[1]),
            block_days=block_days,
        )
        assert_rows_equal(result_df, [("A", "B", 40, expected)])


def test_non_overlapping_symbols_are_grouped_transitively(spark):
    returns = [0.01 * (minute % 3) for minute in range(10)]
    pairs = enumerate(["DB", "BC", "CA", "XY"])
    rows = [
        row
        for day, pair in pairs
        for symbol in pair
        for row in make_trades_from_returns(symbol, returns, day * DAY)
    ]
    groups_df = comovement.find_comovement_groups(
        builders.trades(spark, [*rows, trade(0, symbol="Z")])
    )
    transitive_group = [
        ("A", "A", 4, 1),
        ("B", "A", 4, 2),
        ("C", "A", 4, 2),
        ("D", "A", 4, 1),
    ]
    assert_rows_equal(
        groups_df,
        [*transitive_group, ("X", "X", 2, 1), ("Y", "X", 2, 1), ("Z", "Z", 1, 0)],
    )


def test_alert_episode_spans_days_until_gap_or_direction_change(spark):
    rising = [
        window(end, last=103.0 if end == DAY else 101.0)
        for end in range(-60, 2 * DAY + 1, 30)
    ]
    falling = [
        window(2 * DAY + 30, last=99.0),
        window(2 * DAY + 90, last=98.0),
        window(2 * DAY + 120, last=99.0),
    ]
    assert_rows_equal(
        history.build_alert_episodes(
            builders.windows(spark, rising + falling), lookback=0
        ),
        [
            ("AB", timestamp_at(-60), timestamp_at(2 * DAY), len(rising), "UP", 3.0),
            (
                "AB",
                timestamp_at(2 * DAY + 30),
                timestamp_at(2 * DAY + 30),
                1,
                "DOWN",
                -1.0,
            ),
            (
                "AB",
                timestamp_at(2 * DAY + 90),
                timestamp_at(2 * DAY + 120),
                2,
                "DOWN",
                -2.0,
            ),
        ],
    )


def test_unchanged_refresh_does_not_create_new_version(spark):
    closes = [None] * 7 + [101.0, 101.0, None]
    rows = [window(day * DAY + 1, last=close) for day, close in enumerate(closes)]
    versions_df = history.build_mart_versions(builders.windows(spark, rows))
    refresh_times = [timestamp_at(day * DAY + 300) for day in (4, 7, 9)]
    assert_rows_equal(
        versions_df.select("valid_from", "valid_to", "price_change_pct"),
        [
            (refresh_times[0], refresh_times[1], None),
            (refresh_times[1], refresh_times[2], 1.0),
            (refresh_times[2], None, None),
        ],
    )


def test_detects_offset_gaps_within_and_across_bitmap_words(spark):
    offsets = [-1, 0, 62, 63, *range(64, 192), 193, 255, 256, 2**40]
    audit_df = audits.audit_offsets(
        builders.make_records_df(
            spark, [make_record(offset, None) for offset in offsets]
        )
    )
    assert collect_tuples(audit_df) == [
        (0, -1, 2**40, len(offsets), 4, 2**40 + 2 - len(offsets), 2**40 - 257, 0)
    ]


def test_price_outliers_are_detected_against_daily_median(spark):
    prices = {
        "AB": [10.0, 10.0, 10.01, 20.0, 1000.0, 0.1],
        "FEW": [1.0, 1.0, 1.0, 90.0],
    }
    rows = [
        trade(n, price, symbol=symbol)
        for symbol, series in prices.items()
        for n, price in enumerate(series)
    ]
    outliers_df = audits.detect_price_outliers(
        builders.trades(spark, rows + [trade(DAY, 1000.0)] * 9)
    )
    assert_rows_equal(
        outliers_df,
        [
            ("AB", timestamp_at(4), 1000.0, 1.0, 10.0, 9900.0),
            ("AB", timestamp_at(5), 0.1, 1.0, 10.0, -99.0),
        ],
    )


def test_reconciliation_uses_window_version_with_highest_trade_count(spark):
    stored = [
        window(end, trade_count=count)
        for end, count in [(30, 1), (30, 5), (60, 5), (90, 5), (120, 5)]
    ]
    published = [
        window(end, trade_count=count)
        for end, count in [(30, 5), (30, 2), (60, 6), (90, 4), (150, 1)]
    ]
    records_df = builders.make_records_df(
        spark,
        [make_record(offset, value) for offset, value in enumerate([*published, None])],
    )
    assert collect_tuples(
        audits.reconcile_windows(builders.windows(spark, stored), records_df)
    ) == [("AB", 5, 1, 1, 1, 1, 1)]


def test_outage_requires_gap_strictly_longer_than_one_minute(spark):
    rows = [trade(seconds, None) for seconds in (0, 60, 120.001, 121, 400 * DAY)]
    outages_df = audits.detect_feed_outages(builders.trades(spark, rows))
    assert_rows_equal(
        outages_df,
        [
            (timestamp_at(60), timestamp_at(120.001), 60_001),
            (timestamp_at(121), timestamp_at(400 * DAY), (400 * DAY - 121) * 1000),
        ],
    )
