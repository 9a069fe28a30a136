"""Tests for streaming signals and boards, restarting the query between micro-batches."""

import random
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from tests import builders
from tests.builders import (
    EPOCH,
    FileStreamSource,
    timestamp_at,
    make_record,
    trade,
    window,
)
from tests.compare import assert_rows_equal, collect_dicts
from tickloom import schemas
from tickloom.operators import marts
from tickloom.operators.staging import deduplicate_windows, stage_trades
from tickloom.plans.live import stream_alert_cooldown
from tickloom.sources import captures
from tickloom.sources.tables import read_table, stream_table
from tickloom.streaming import boards, cooldown, signals
from tickloom.streaming.outputs import Output


@pytest.fixture
def follow(spark, tmp_path):
    """Run a job batch by batch, injecting a failure after the last batch is written and then restarting."""

    def run(job, schema, *batches):
        source = FileStreamSource(tmp_path / "source", schema)
        checkpoint = str(tmp_path / "progress")
        output, read_result = job(
            stream_table(spark, source.path, schema), str(tmp_path / "table")
        )

        def write_and_crash(df, batch):
            output.write(df, batch)
            raise OSError("power cut")

        for rows in batches[:-1]:
            source.add(*rows)
            output.run(checkpoint)
        source.add(*batches[-1])
        with pytest.raises(StreamingQueryException, match="power cut"):
            Output(output.rows, write_and_crash, output.mode, output.settings).run(
                checkpoint
            )
        output.run(checkpoint)
        return read_result(spark)

    return run


@pytest.fixture
def follow_trades(follow):
    def run(job, *batches):
        offsets = iter(range(1000))
        record_batches = [
            [make_record(next(offsets), trade) for trade in trades]
            for trades in batches
        ]
        return follow(job, schemas.RECORD, *record_batches)

    return run


def test_overlapping_windows_alert_separately_once_closed(follow_trades):
    first_batch = [trade(1, 100.0), trade(1, 100.0, symbol="EDGE"), trade(9000, 0.0)]
    second_batch = [
        trade(2, 99.0),
        trade(2, 100.5, symbol="EDGE"),
        trade(90, 50.0),
        trade(91, 99.0),
    ]
    expected = [("AB", timestamp_at(end), -1.0, 99.5, "DOWN") for end in (30, 60)]
    assert_rows_equal(
        follow_trades(signals.spike_alerts, first_batch, second_batch), expected
    )


def test_candle_spans_batches_and_is_emitted_after_hour_closes(follow_trades):
    first_batch = [trade(61, 5.0), trade(3599, 7.0), trade(3629.999)]
    second_batch = [trade(60, 4.0), trade(3599, 6.0, 2.0), trade(3630)]
    expected = [("AB", timestamp_at(0), 4.0, 7.0, 4.0, 6.0, 5.0, 5.6, 4, 2)]
    assert_rows_equal(
        follow_trades(signals.hourly_candles, first_batch, second_batch), expected
    )


def test_deduplicates_trades_within_and_across_batches(follow_trades):
    epoch_trade = trade(0, event_time=0)
    null_trade = trade(100, None, None)
    first_batch = [epoch_trade, trade(1), null_trade, null_trade]
    second_batch = [null_trade, trade(1), trade(100, None, None, ingested_at="later")]
    expected = [
        tuple(row.values())
        for row in (epoch_trade, trade(1), null_trade, second_batch[-1])
    ]
    assert_rows_equal(
        follow_trades(signals.distinct_trades, first_batch, second_batch), expected
    )


def test_inactivity_gap_must_exceed_five_minutes(follow_trades):
    first_batch = [trade(0), trade(0, symbol="SPLIT")]
    second_batch = [
        trade(300),
        trade(300.001, symbol="SPLIT"),
        trade(630.001, symbol="CLOCK"),
    ]
    expected = [
        ("AB", timestamp_at(0), timestamp_at(300), timestamp_at(600)),
        ("SPLIT", timestamp_at(0), timestamp_at(0), timestamp_at(300)),
    ]
    assert_rows_equal(
        follow_trades(signals.silent_symbols, first_batch, second_batch), expected
    )


def test_trades_are_tagged_immediately_using_windows_from_earlier_batches(
    follow_trades,
):
    first_batch = [trade(0, 10.0), trade(200, 10.0), trade(230, 20.0, 3.0)]
    second_batch = [
        trade(240, 17.5),
        trade(269, 17.0),
        trade(31, 11.0),
        trade(240, 1.0, symbol="NEW"),
    ]
    columns = ("record_offset", "window_end", "vwap", "signal")
    tagged_df = follow_trades(signals.trades_vs_vwap, first_batch, second_batch).select(
        *columns
    )
    assert_rows_equal(
        tagged_df,
        [
            (2, timestamp_at(210), 10.0, "bullish"),
            (3, timestamp_at(240), 17.5, "neutral"),
            (4, timestamp_at(240), 17.5, "bearish"),
        ],
    )


@pytest.mark.parametrize("cuts", [(), (3,), (1, 2, 3, 4, 5)])
def test_out_of_order_trade_tags_are_independent_of_batch_boundaries(
    spark, follow_trades, tmp_path, cuts
):
    trades = [
        trade(10, 10.0),
        trade(31, 12.0),
        trade(31, 5.0, symbol="CD"),
        trade(29, 20.0),
    ]
    trades += [trade(29, 4.0, symbol="CD"), trade(1000, symbol="CLOCK")]
    batches = [trades[start:end] for start, end in pairwise([0, *cuts, len(trades)])]
    tagged_df = follow_trades(signals.trades_vs_vwap, *batches)
    assert_rows_equal(
        tagged_df.select("symbol", "vwap", "signal"),
        [("AB", 15.0, "bearish"), ("CD", 4.0, "bullish")],
    )
    assert_rows_equal(
        read_table(spark, str(tmp_path / "table"), tagged_df.schema), tagged_df
    )
    assert read_table(spark, str(tmp_path / "table" / "_recent")).count() == 1


def test_out_of_order_spike_is_sent_or_counted_as_suppressed(follow):
    window_ends_by_batch = [900], [0, 700, -200_000], [0, 700, 1200]
    spike_batches = [
        [window(end, price_change_pct=1.0) for end in ends]
        for ends in window_ends_by_batch
    ]
    notifications_df = follow(
        cooldown.notifications, schemas.METRIC, *spike_batches
    ).select("window_end", "suppressed_before")
    assert_rows_equal(
        notifications_df,
        [(timestamp_at(900), 0), (timestamp_at(0), 1), (timestamp_at(1200), 1)],
    )


def test_cooldown_persists_across_restarts(follow):
    def make_spikes(*pairs):
        return [window(end, price_change_pct=change) for end, change in pairs]

    first_batch = make_spikes((0, -0.9), (0, 0.9), (0, 0.6), (60, 1.0), (90, 0.5))
    second_batch = make_spikes(
        (60, 1.0), (30, 2.0), (0, 3.0), (270, 1.0), (300, -0.7), (330, 1.0)
    )
    expected = [("AB", timestamp_at(0), 0.9, 0), ("AB", timestamp_at(300), -0.7, 3)]
    assert_rows_equal(
        follow(cooldown.notifications, schemas.METRIC, first_batch, second_batch),
        expected,
    )


@pytest.mark.parametrize("capture", ["awkward_capture", "small_capture"])
def test_notifications_match_sequential_reference_implementation(
    spark, request, capture
):
    data_dir = request.getfixturevalue(capture)
    changes_by_window = {}
    for row in collect_dicts(captures.table(spark, data_dir, "raw_metrics")):
        if (
            row["symbol"] is not None
            and (row["vwap"] or 0) > 0
            and abs(row["price_change_pct"] or 0) > 0.5
        ):
            changes_by_window.setdefault((row["symbol"], row["window_end"]), []).append(
                row["price_change_pct"]
            )

    expected, cooldown_by_symbol = [], {}
    for (symbol, end), changes in sorted(changes_by_window.items()):
        cooldown_end, suppressed_count = cooldown_by_symbol.get(symbol, (EPOCH, 0))
        if end >= cooldown_end:
            expected.append(
                (
                    symbol,
                    end,
                    max(changes, key=lambda change: (abs(change), change)),
                    suppressed_count,
                )
            )
        cooldown_by_symbol[symbol] = (
            (end + timedelta(minutes=5), 0)
            if end >= cooldown_end
            else (cooldown_end, suppressed_count + 1)
        )
    assert_rows_equal(stream_alert_cooldown(spark, data_dir), expected)


def test_movers_board_is_independent_of_arrival_order(spark, follow, tmp_path):
    rng = random.Random(2)
    rows = [
        window(
            30 * rng.randrange(12),
            90.0 + n % 7,
            95.0 + n % 11,
            rng.choice("AABC"),
            trade_count=rng.randrange(3),
        )
        for n in range(90)
    ]
    board_df = follow(
        boards.movers_board, schemas.METRIC, rows[:8], rows[8:60], rows[40:]
    )
    assert_rows_equal(
        board_df, marts.top_movers(deduplicate_windows(builders.windows(spark, rows)))
    )
    assert read_table(spark, str(tmp_path / "table" / "_windows")).count() == 15


def test_live_heatmap_updates_cells_with_null_keys(spark, follow):
    first_batch = [
        trade(0, 2.0),
        trade(7200),
        trade(0, symbol=None),
        trade(0, trade_time=None),
    ]
    previous_week_trade = trade(-7 * 86_400, 4.0)
    second_batch = [
        previous_week_trade,
        trade(0, 3.0, symbol=None),
        trade(0, 5.0, trade_time=None),
        trade(0, symbol="NEW"),
    ]
    expected_df = marts.build_volume_heatmap(
        stage_trades(builders.trades(spark, first_batch + second_batch))
    )
    assert_rows_equal(
        follow(boards.live_heatmap, schemas.STORED_TRADE, first_batch, second_batch),
        expected_df,
    )


def test_live_bars_count_late_and_replayed_trades_exactly_once(follow):
    batches = (
        [trade(0, 10.0)],
        [trade(200_000, 5.0)],
        [trade(1, 20.0, 3.0), trade(2, 0.0), trade(3600, 7.0)],
    )
    bars_df = follow(boards.live_bars, schemas.STORED_TRADE, *batches).select(
        "hour", "trade_count", "vwap"
    )
    assert_rows_equal(
        bars_df,
        [
            (timestamp_at(0), 2, 17.5),
            (timestamp_at(3600), 1, 7.0),
            (timestamp_at(198_000), 1, 5.0),
        ],
    )


def test_metrics_upsert_ignores_stale_versions(spark, follow, tmp_path):
    boards.seed_current_metrics(
        builders.windows(spark, [window(30), window(60)]), str(tmp_path / "table")
    )
    first_batch = [
        make_record(0, window(60, vwap=None), sent=9),
        make_record(1, window(90, vwap=1.0), sent=9),
    ]
    second_batch = [
        make_record(2, window(60, vwap=2.0), sent=8),
        make_record(3, window(90, vwap=3.0), sent=9),
        make_record(4, "{}"),
    ]
    metrics_df = follow(
        boards.current_metrics, schemas.RECORD, first_batch, second_batch
    ).select("window_end", "vwap", "origin")
    assert_rows_equal(
        metrics_df,
        [
            (timestamp_at(30), 100.0, "kept"),
            (timestamp_at(60), None, "updated"),
            (timestamp_at(90), 3.0, "inserted"),
        ],
    )
