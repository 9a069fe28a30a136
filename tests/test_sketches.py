"""Tests comparing sketch estimates with exact results computed in Python."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from tests.builders import EPOCH
from tests.compare import assert_rows_equal, collect_tuples, run_sql
from tickloom.operators import sketches
from tickloom.plans import activity, upkeep
from tickloom.plans.sql_parts import VALID_TRADES


@pytest.fixture(params=["awkward_capture", "large_capture"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def window_start_time(epoch_ms, duration_ms):
    return EPOCH + timedelta(milliseconds=epoch_ms - epoch_ms % duration_ms)


def assert_quantiles(values, estimates):
    values, rank_tolerance = sorted(values), 0.001 * len(values) + 1
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - rank_tolerance
            <= quantile * len(values)
            <= max_rank + rank_tolerance
        )


def parse_arrival_ms(text):
    try:
        timestamp = (
            datetime.fromisoformat(text)
            if re.fullmatch(r"[\d-]{10}T[\d:]{8}(\.\d+)?", text or "")
            else None
        )
    except ValueError:
        return None
    return timestamp and (timestamp.replace(tzinfo=UTC) - EPOCH) // timedelta(
        milliseconds=1
    )


def test_trade_value_quantiles_are_within_rank_tolerance(spark, data_dir):
    values = dict(
        collect_tuples(
            run_sql(
                f"select symbol, list(price * quantity) from {VALID_TRADES} group by 1",
                data_dir,
            )
        )
    )
    result = collect_tuples(activity.approx_trade_value_quantiles(spark, data_dir))
    assert len(result) == len(values)
    for symbol, count, p50, p90, p99, max_value in result:
        assert (count, max_value) == (len(values[symbol]), max(values[symbol]))
        assert_quantiles(values[symbol], {0.5: p50, 0.9: p90, 0.99: p99})


def test_latency_quantiles_skip_unparseable_timestamps(spark, data_dir):
    latencies = defaultdict(list)
    arrivals = run_sql(
        "select event_time, ingested_at from raw_trades where event_time is not null",
        data_dir,
    )
    for event_ms, ingested_at in collect_tuples(arrivals):
        if (arrival_ms := parse_arrival_ms(ingested_at)) is not None:
            latencies[window_start_time(event_ms, 3_600_000)].append(
                arrival_ms - event_ms
            )

    result = collect_tuples(upkeep.approx_ingest_latency(spark, data_dir))
    assert len(result) == len(latencies)
    for hour, count, negative_count, p50, p95, p99, max_latency in result:
        exact = latencies[hour]
        assert (count, negative_count, max_latency) == (
            len(exact),
            sum(value < 0 for value in exact),
            max(exact),
        )
        assert_quantiles(exact, {0.5: p50, 0.95: p95, 0.99: p99})


def test_active_symbol_estimates_are_within_tolerance_at_every_grain(spark, data_dir):
    symbols_by_period = defaultdict(list)
    for symbol, trade_ms in collect_tuples(
        run_sql(f"select symbol, trade_time from {VALID_TRADES}", data_dir)
    ):
        for period in (
            ("hour", window_start_time(trade_ms, 3_600_000)),
            ("day", window_start_time(trade_ms, 86_400_000)),
            ("all", None),
        ):
            symbols_by_period[period].append(symbol)

    result = collect_tuples(activity.approx_active_symbols(spark, data_dir))
    assert len(result) == len(symbols_by_period)
    for grain, start, count, estimate in result:
        distinct_count = len(set(symbols_by_period[grain, start]))
        assert count == len(symbols_by_period[grain, start])
        assert estimate >= 1 and abs(estimate - distinct_count) <= max(
            2, 0.05 * distinct_count
        )


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates(spark):
    trades = spark.range(60_000).selectExpr(
        "string(id) as symbol",
        "id % 2 * 3600000 as trade_time",
        "1D as price",
        "1D as quantity",
    )
    duplicated_trades = trades.union(trades).repartition(5)
    expected, actual = (
        sketches.estimate_active_symbols(df).drop("trade_count")
        for df in (trades, duplicated_trades)
    )
    assert expected.filter("grain = 'all'").first().symbol_estimate == pytest.approx(
        60_000, rel=0.05
    )
    assert_rows_equal(actual, expected)


def assert_hot_keys(result, counts):
    total = counts.total()
    hot_keys = {symbol: rest for symbol, *rest in collect_tuples(result)}
    assert hot_keys.keys() >= {
        symbol for symbol, count in counts.items() if count >= 0.01 * total
    }
    for symbol, (estimate, reported_total) in hot_keys.items():
        assert counts[symbol] >= 0.005 * total >= abs(estimate - counts[symbol])
        assert reported_total == total


def test_finds_hot_keys_in_capture(spark, data_dir):
    keys = collect_tuples(
        run_sql(
            "select record_key from trade_records where record_key is not null",
            data_dir,
        )
    )
    counts = Counter(key.decode(errors="replace") for (key,) in keys)
    assert_hot_keys(upkeep.approx_hot_symbols(spark, data_dir), counts)


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """case when id % 3 = 0 then 'third' when id % 300 in (1, 2, 4) then 'edge'
                  when id % 300 = 5 then 'cold' else string(id) end"""
    records = spark.range(300_000).selectExpr(f"binary({key_expr}) as record_key")
    assert_hot_keys(
        sketches.find_hot_keys(records),
        Counter(key.decode() for (key,) in collect_tuples(records)),
    )
