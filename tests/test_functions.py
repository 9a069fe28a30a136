"""Test column expressions against Python's decimal and datetime arithmetic."""

import math
import random
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from pyspark.sql.functions import timestamp_micros

from tests.builders import EPOCH, timestamp_at, epoch_ms_at
from tests.compare import collect_tuples
from tickloom.functions import clock, prices


@pytest.mark.parametrize("decimals", [4, 6])
def test_rounds_decimal_ties_away_from_zero(spark, decimals):
    rng = random.Random(decimals)
    unscaled_ties = [
        rng.randrange(-(10**exponent), 10**exponent) * 10 + 5
        for exponent in [*range(14)] * 200
    ]
    ties = [float(Decimal(digits).scaleb(-decimals - 1)) for digits in unscaled_ties]
    adjacent_floats = [
        math.nextafter(tie, direction)
        for tie in ties
        for direction in (-math.inf, math.inf)
    ]
    values = (
        ties
        + adjacent_floats
        + [rng.uniform(-1, 1) * 10 ** rng.randrange(-9, 16) for _ in range(5000)]
    )

    df = spark.createDataFrame(pd.DataFrame({"x": values}))
    for value, result in collect_tuples(
        df.select("x", prices.round_half_up("x", decimals))
    ):
        assert result == float(
            Decimal(repr(value)).quantize(Decimal(1).scaleb(-decimals), ROUND_HALF_UP)
        ), value


def test_rounding_handles_nulls_extremes_and_negative_zero(spark):
    cases = ("double(null)", "1e308D", "-1e-9D")
    (row,) = collect_tuples(
        spark.range(1).select(*(prices.round_half_up(case, 6) for case in cases))
    )
    assert repr(row) == "(None, 1e+308, 0.0)"


def test_change_pct_and_direction_handle_zero_base_null_base_and_tiny_changes(spark):
    pairs_df = spark.createDataFrame(
        [(0.0, 1.0), (None, 1.0), (200.0, 199.0), (1e7, 1e7 + 1)], "a double, b double"
    )
    assert collect_tuples(
        pairs_df.select(prices.change_pct("a", "b"), prices.direction("a", "b"))
    ) == [
        (None, "UP"),
        (None, "FLAT"),
        (-0.5, "DOWN"),
        (0.0, "UP"),
    ]


def test_date_parts_and_formatting_use_utc_regardless_of_session_time_zone(spark):
    rng = random.Random(1)
    max_micros = 253_402_300_799_999_999
    dst_micros = [epoch_ms_at(minute * 60) * 1000 for minute in range(0, 600, 15)]
    random_micros = [
        rng.randrange(max_micros) // unit * unit for unit in [1, 1000] * 200
    ]
    micros = [0, -30_000_000, -1, max_micros, *dst_micros, *random_micros]
    df = spark.createDataFrame(
        pd.DataFrame({"us": micros, "ms": [value // 1000 for value in micros]})
    )
    result_df = df.withColumn("ts", timestamp_micros("us")).select(
        "us",
        clock.utc_date("ms"),
        clock.hour_of_day("ms"),
        clock.day_of_week("ms"),
        clock.period_number("ms", clock.HOUR),
        clock.format_display_time("ts"),
        clock.format_arrival_time("ts"),
        clock.format_message_time("ts"),
    )
    for value, *parts in collect_tuples(result_df):
        utc_dt = EPOCH + timedelta(microseconds=value)
        naive_dt = utc_dt.replace(tzinfo=None)
        assert parts == [
            utc_dt.date(),
            utc_dt.hour,
            utc_dt.isoweekday() % 7 + 1,
            value // 3_600_000_000,
            utc_dt.isoformat(" ", "seconds"),
            naive_dt.isoformat(),
            naive_dt.isoformat(
                timespec="microseconds" if value % 1000 else "milliseconds"
            )
            + "Z",
        ]


def test_parses_only_valid_timestamps(spark):
    expected = {
        "2025-03-09T02:30:00": (timestamp_at(9000), timestamp_at(9000)),
        "2025-03-09T02:30:00.1234567": (
            timestamp_at(9000.123456),
            timestamp_at(9000.123456),
        ),
        "2025-03-09T02:30:00.000Z": (None, timestamp_at(9000)),
        "2025-03-09T03:30:00+01:00": (None, timestamp_at(9000)),
        **dict.fromkeys(["2025-02-30T00:00:00", "2025-03-09T24:00:00"], (None, None)),
        **dict.fromkeys(["2025-03-09", "2025-03-09T02:30:00\n", ""], (None, None)),
    }
    input_df = spark.createDataFrame(pd.DataFrame({"text": list(expected)}))
    parsed_df = input_df.select(
        "text", clock.parse_arrival_time("text"), clock.parse_message_time("text")
    )
    assert {
        text: (arrival_time, message_time)
        for text, arrival_time, message_time in collect_tuples(parsed_df)
    } == expected


def test_out_of_range_epoch_times_become_null_instead_of_overflowing(spark):
    out_of_range_df = spark.range(2**63 - 2, 2**63 - 1)
    assert collect_tuples(
        out_of_range_df.select(clock.as_timestamp("id"), clock.utc_date("id"))
    ) == [(None, None)]
