"""Tests for window metrics, marts and quality checks, using inputs small enough to verify by hand."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import builders
from tests.builders import timestamp_at, make_mover_windows, trade, window
from tests.compare import assert_rows_equal, collect_dicts, collect_tuples
from tickloom.operators import marts, quality
from tickloom.operators.metrics import Windowing, compute_sliding_metrics
from tickloom.operators.staging import stage_metrics, stage_trades


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    metrics_df = compute_sliding_metrics(
        builders.trades(spark, [trade(59.999, 10.0, 1.0), trade(60, 20.0, 3.0)])
    )
    assert_rows_equal(
        metrics_df,
        [
            (
                "AB",
                10.0,
                1.0,
                1,
                10.0,
                10.0,
                10.0,
                10.0,
                0.0,
                timestamp_at(0),
                timestamp_at(60),
            ),
            (
                "AB",
                17.5,
                4.0,
                2,
                10.0,
                20.0,
                10.0,
                20.0,
                100.0,
                timestamp_at(30),
                timestamp_at(90),
            ),
            (
                "AB",
                20.0,
                3.0,
                1,
                20.0,
                20.0,
                20.0,
                20.0,
                0.0,
                timestamp_at(60),
                timestamp_at(120),
            ),
        ],
    )


def test_zero_volume_and_zero_or_null_open_price_yield_null_metrics(spark):
    rows = [
        trade(1, 0.0, 1.0),
        trade(2, 5.0, -1.0),
        trade(1, None, symbol=None),
        trade(2, 5.0, symbol=None),
    ]
    metrics_df = compute_sliding_metrics(
        builders.trades(spark, rows), Windowing(60, 60)
    )
    expected = [("AB", None, 0.0, None), (None, 2.5, None, None)]
    assert_rows_equal(
        metrics_df.select("symbol", "vwap", "price_open", "price_change_pct"), expected
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(slide=st.integers(10, 45), overlap=st.integers(0, 70), seed=st.integers(0, 99))
def test_assigns_trades_to_windows_for_any_length_and_slide(
    spark, slide, overlap, seed
):
    rng, length = random.Random(seed), slide + overlap
    rows = [
        trade(second, float(rng.randrange(1, 9)))
        for second in rng.sample(range(300), 40)
    ]
    expected = []
    for start in range(-length, 300):
        window_range_ms = range(
            builders.epoch_ms_at(start), builders.epoch_ms_at(start + length)
        )
        window_trades = sorted(
            (row["event_time"], row["price"])
            for row in rows
            if row["event_time"] in window_range_ms
        )
        if window_trades and builders.epoch_ms_at(start) % (slide * 1000) == 0:
            expected.append(
                (
                    timestamp_at(start),
                    timestamp_at(start + length),
                    len(window_trades),
                    window_trades[0][1],
                    window_trades[-1][1],
                )
            )
    metrics_df = compute_sliding_metrics(
        builders.trades(spark, rows), Windowing(length, slide)
    )
    assert_rows_equal(
        metrics_df.select(
            "window_start", "window_end", "trade_count", "price_open", "price_close"
        ),
        expected,
    )


def test_rejects_slide_longer_than_window():
    with pytest.raises(ValueError):
        Windowing(30, 60)


def test_staging_filters_and_computes_price_range_before_rounding(spark):
    near_zero_window = window(30, vwap=1e-9, price_min=1.0000004, price_max=1.0000006)
    rows = [near_zero_window, window(60, vwap=0.0), window(90, vwap=None)]
    staged_df = stage_metrics(builders.windows(spark, rows))
    assert collect_tuples(
        staged_df.select("vwap", "price_min", "price_max", "price_range")
    ) == [(0.0, 1.0, 1.000001, 0.0)]


def test_trade_marts_group_by_trade_time_and_keep_null_groups(spark):
    delayed_trade = trade(3599, 10.0, 1.0, event_time=builders.epoch_ms_at(3601))
    rows = [
        delayed_trade,
        trade(0, 20.0, 3.0),
        trade(0, 0.0),
        trade(0, 2.0, trade_time=None),
    ]
    staged_df = stage_trades(builders.trades(spark, rows))
    totals_df = marts.compute_hourly_totals(staged_df)
    expected_bars = [
        ("AB", timestamp_at(0), 2, 4.0, 70.0, 10.0, 20.0, 17.5),
        ("AB", None, 1, 1.0, 2.0, 2.0, 2.0, 2.0),
    ]
    assert_rows_equal(marts.build_hourly_bars(totals_df), expected_bars)
    for heatmap_df in (
        marts.build_volume_heatmap(staged_df),
        marts.build_heatmap_from_totals(totals_df),
    ):
        assert_rows_equal(
            heatmap_df, [("AB", 0, 1, 2, 4.0, 15.0), ("AB", None, None, 1, 1.0, 2.0)]
        )


def test_movers_compare_latest_close_with_fifth_latest_open(spark):
    rows = [
        *(window(30 * step, float(step), 3.0, "SIX") for step in range(1, 7)),
        *make_mover_windows("FOUR", 200.0)[:4],
        *[window(30, 100.0, 99.0, "REPEATED")] * 5,
        *make_mover_windows("TINY", 1000.000001, first=1000.0),
        *make_mover_windows("ZERO", 1.0, first=1e-9),
        *make_mover_windows("NULL", None),
        *make_mover_windows(None, 200.0),
    ]
    movers_df = marts.top_movers(builders.windows(spark, rows))
    assert_rows_equal(
        movers_df.select("symbol", "price_change_pct", "abs_change_pct", "direction"),
        [
            ("SIX", 50.0, 50.0, "UP"),
            ("REPEATED", -1.0, 1.0, "DOWN"),
            ("TINY", 0.0, 0.0, "UP"),
            ("ZERO", None, None, "UP"),
            ("NULL", None, None, "FLAT"),
        ],
    )


def test_movers_with_zero_lookback_use_latest_window_with_most_trades(spark):
    rows = [
        window(30, last=150.0, trade_count=9),
        window(60, last=101.0, trade_count=2),
        window(60, last=120.0),
    ]
    (mover,) = collect_dicts(
        marts.top_movers(builders.windows(spark, rows), lookback=0)
    )
    assert (mover["trade_count"], mover["price_change_pct"]) == (2, 1.0)


def test_all_quality_checks_run_and_count_failures_independently(spark):
    rows = [
        ("A", "UP", 1.0),
        ("A", "up", None),
        (None, None, 0.0),
        (None, "FLAT", 0.0),
        (None, "FLAT", 0.0),
    ]
    invalid_df = spark.createDataFrame(
        rows, "symbol string, direction string, price_change_pct double"
    )
    failure_counts = {
        "null_key": 3,
        "repeated_key": 3,
        "valid_direction": 2,
        "null_change": 1,
    }
    expected = [
        ("mart_top_movers", check, 5, count, False)
        for check, count in failure_counts.items()
    ]
    assert_rows_equal(quality.run_checks({"mart_top_movers": invalid_df}), expected)
