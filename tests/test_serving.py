"""Tests for the dashboard serving queries and the alert job."""

import json

import pytest

from tests import builders
from tests.builders import make_mover_windows, trade
from tests.compare import collect_dicts, collect_tuples, run_sql
from tickloom.jobs.alerting import run_alerts
from tickloom.operators import marts, serving
from tickloom.operators.staging import stage_trades
from tickloom.plans.marts import MART_TOP_MOVERS_SQL
from tickloom.plans.serving import SERVE_ALERTS_SQL, push_snapshot
from tickloom.sources.folders import checkpoint_to_shared_folder

CLOSES = {
    "EDGE": 100.5,
    "\U0001d538": 102.0,
    "Ａ": 98.0,
    "AVERYLONGSYMBOL": 100.5001,
    "NULL": None,
}


@pytest.fixture(scope="module")
def movers(spark):
    rows = [
        row
        for symbol, close in CLOSES.items()
        for row in make_mover_windows(symbol, close, vwap=1.00005)
    ]
    return checkpoint_to_shared_folder(marts.top_movers(builders.windows(spark, rows)))


@pytest.fixture(scope="module")
def staged(spark):
    rows = [trade(3600 * hour) for hour in (0, 2, 25)] + [
        trade(0, trade_time=None),
        trade(0, symbol="ab"),
    ]
    return stage_trades(builders.trades(spark, rows))


def read_report_lines(folder):
    return [
        line
        for path in builders.list_data_files(folder)
        for line in path.read_text("utf-8").splitlines()
    ]


def test_movers_are_ordered_by_abs_change_then_code_point_with_nulls_last(movers):
    expected = list(
        enumerate(["Ａ", "\U0001d538", "AVERYLONGSYMBOL", "EDGE", "NULL"], 1)
    )
    assert (
        collect_tuples(serving.top_movers(movers).select("row_no", "symbol"))
        == expected
    )
    top_mover_df = serving.top_movers(movers, limit=1)
    assert collect_tuples(top_mover_df.select("vwap", "window_end")) == [
        (1.0001, "2025-03-09 00:02:30+00:00")
    ]


def test_latest_bars_uppercases_symbol_and_sorts_newest_first(staged):
    bars = marts.build_hourly_bars(marts.compute_hourly_totals(staged))
    expected_hours = [
        "2025-03-10 01:00:00+00:00",
        "2025-03-09 02:00:00+00:00",
        "2025-03-09 00:00:00+00:00",
        None,
    ]
    assert [
        row["hour"] for row in collect_dicts(serving.get_latest_bars(bars, "ab"))
    ] == expected_hours
    assert [
        row["hour"]
        for row in collect_dicts(serving.get_latest_bars(bars, "Ab", limit=2))
    ] == expected_hours[:2]


def test_symbol_filter_prevents_sql_injection(staged):
    # Synthetic SQL injection payload.
    malicious_symbol = "x' or '1'='1"
    assert serving.get_latest_bars(
        marts.build_hourly_bars(marts.compute_hourly_totals(staged)), malicious_symbol
    ).isEmpty()
    assert serving.heatmap(
        marts.build_volume_heatmap(staged), malicious_symbol
    ).isEmpty()


def test_heatmap_is_sorted_and_empty_symbol_matches_all(staged):
    cells = serving.heatmap(marts.build_volume_heatmap(staged), "").select(
        "symbol", "day_of_week", "hour_of_day"
    )
    assert collect_tuples(cells) == [
        ("AB", None, None),
        ("AB", 1, 0),
        ("AB", 1, 2),
        ("AB", 2, 1),
        ("ab", 1, 0),
    ]


def test_price_change_equal_to_threshold_does_not_alert(movers):
    alert_counts = (
        serving.get_active_alerts(movers, [0.4, 0.5, 2])
        .groupBy("threshold")
        .max("row_no")
    )
    assert dict(collect_tuples(alert_counts)) == {0.4: 4, 0.5: 3}


def test_each_alert_run_writes_separate_sorted_report(movers, tmp_path):
    with_alerts, without_alerts = (
        run_alerts(movers, str(tmp_path), threshold) for threshold in (0.5, 5)
    )
    assert (with_alerts.alert_count, without_alerts.alert_count) == (3, 0)
    assert read_report_lines(with_alerts.report_folder) == [
        "📊 Alert report — 3 symbols moving:",
        "📉 Ａ          | -2.0000% | VWAP: 1.0001",
        "📈 \U0001d538          | +2.0000% | VWAP: 1.0001",
        "📈 AVERYLONGSYMBOL | +0.5001% | VWAP: 1.0001",
    ]
    assert read_report_lines(without_alerts.report_folder) == [
        "✅ No significant price movement detected"
    ]


def test_snapshot_serializes_nulls_and_empty_lists(movers):
    message = json.loads(serving.build_snapshot(movers, threshold=5).first().payload)
    assert message["alerts"] == []
    assert message["top_movers"][-1] == {
        "symbol": "NULL",
        "vwap": 1.0001,
        "price_change_pct": None,
        "direction": "FLAT",
        "trade_count": 1,
        "abs_change_pct": None,
        "window_end": "2025-03-09 00:02:30+00:00",
    }


@pytest.mark.parametrize("capture", ["awkward_capture", "small_capture"])
def test_snapshot_contains_all_movers_and_alerts_in_order(spark, request, capture):
    data_dir = request.getfixturevalue(capture)
    (message,) = collect_dicts(push_snapshot(spark, data_dir))
    movers = run_sql(
        f"{MART_TOP_MOVERS_SQL} order by abs_change_pct desc nulls last, symbol",
        data_dir,
    )
    alerts = run_sql(
        f"from ({SERVE_ALERTS_SQL}) where threshold = 0.5 order by row_no", data_dir
    )
    assert [row["symbol"] for row in message["top_movers"]] == movers[
        "symbol"
    ].to_pylist()
    assert message["alerts"] == alerts.drop_columns(["threshold", "row_no"]).to_pylist()
    assert json.loads(message.pop("payload")) == message
