"""Tests that the time-sliced helpers match the unsliced computation regardless of slice boundaries."""

import random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, lit, spark_partition_id

from tests.compare import assert_rows_equal, collect_tuples
from tickloom.functions.clock import DAY, MINUTE, period_number
from tickloom.operators import series
from tickloom.operators.graph import connected_components
from tickloom.session import session_settings


def symbol_window_spec():
    return Window.partitionBy("symbol").orderBy("t")


@pytest.fixture(scope="module")
def points(spark):
    rng = random.Random(3)
    rows = [
        (symbol, t, rng.choice([None, *range(9)]))
        for symbol, count in {"dense": 300, "sparse": 25, "single": 1}.items()
        for t in rng.sample(range(-50, 400), count)
    ]
    return spark.createDataFrame(
        pd.DataFrame(rows, dtype=object), "symbol string, t bigint, v bigint"
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(back=st.integers(0, 6), ahead=st.integers(0, 3), length=st.integers(1, 40))
def test_row_window_spans_slice_boundaries_and_gaps(points, back, ahead, length):
    def add_lag_and_sum(df, window_spec):
        frame = window_spec.rowsBetween(-back, ahead)
        return df.withColumns(
            {"lag": lag("t", back).over(window_spec), "sum": F.sum("v").over(frame)}
        )

    slice_id = period_number("t", length)
    sliced_df = series.apply_row_window(
        points, ["symbol"], "t", slice_id, add_lag_and_sum, back=back, ahead=ahead
    )
    assert_rows_equal(sliced_df, add_lag_and_sum(points, symbol_window_spec()))


@pytest.mark.parametrize("length", [10, 37])
def test_trailing_window_includes_rows_from_previous_slice(points, length):
    def add_trailing_sum(df, window_spec):
        return df.withColumn("sum", F.sum("v").over(window_spec.rangeBetween(-10, 0)))

    assert_rows_equal(
        series.apply_trailing_window(points, "t", 10, length, add_trailing_sum).drop(
            "slice"
        ),
        add_trailing_sum(points, symbol_window_spec()),
    )


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("fold", [F.sum, F.max])
def test_cumulative_aggregates_span_slices_and_group_ties(points, fold, inclusive):
    tied_df = points.union(points.where("t % 3 = 0").withColumn("v", lit(4)))
    cumulative_df = series.aggregate_cumulative(
        tied_df,
        ["symbol"],
        "t",
        period_number("t", 7),
        fold,
        ["v"],
        inclusive=inclusive,
    )
    frame = symbol_window_spec().rangeBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    assert_rows_equal(
        cumulative_df.select("symbol", "t", "v"),
        tied_df.select("symbol", "t", fold("v").over(frame)).distinct(),
    )


@pytest.mark.parametrize("hot_rows", [5, 1000])
def test_asof_join_matches_brute_force_search(spark, hot_rows):
    rng = random.Random(5)

    def sample_timestamp():
        return rng.choice([0, 1, 2, 400]) * DAY + rng.randrange(-12, 12) * MINUTE

    quotes = sorted({(rng.choice("AB"), sample_timestamp()) for _ in range(30)})
    events = [
        (rng.choice("AABC"), sample_timestamp() + rng.choice([-1, 0, 0, 1, 9 * DAY]))
        for _ in range(600)
    ]
    joined_df = series.join_asof(
        spark.createDataFrame(pd.DataFrame(events, columns=["symbol", "t"])),
        "t",
        spark.createDataFrame(pd.DataFrame(quotes, columns=["symbol", "quoted"])),
        "quoted",
        hot_rows=hot_rows,
    )
    expected = [
        (symbol, t, max((q for s, q in quotes if s == symbol and q <= t), default=None))
        for symbol, t in events
    ]
    assert_rows_equal(joined_df, expected)


def test_asof_join_distributes_skewed_key_across_partitions(spark):
    skewed_df = spark.range(0, 1600, 1, 16).selectExpr(
        "'AB' as symbol", "5 + id div 1600 as t"
    )
    quotes_df = spark.range(3).selectExpr("'AB' as symbol", "id * 4 as quoted")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(
        spark, shuffle_join_conf | {"spark.sql.shuffle.partitions": "16"}
    ):
        joined_df = series.join_asof(skewed_df, "t", quotes_df, "quoted", hot_rows=100)
        rows_per_partition = [
            count
            for _, count in collect_tuples(
                joined_df.groupBy(spark_partition_id()).agg(F.count("quoted"))
            )
        ]
    assert sum(rows_per_partition) == 1600 and max(rows_per_partition) <= 400


def test_row_numbers_are_consecutive_across_partitions(spark):
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "7"},
    ):
        result_df = series.with_row_numbers(
            spark.range(1000).repartition(5), desc("id")
        )
        assert result_df.rdd.getNumPartitions() == 7
        assert collect_tuples(result_df) == [(i + 1, 999 - i) for i in range(1000)]


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain_edges = [(node, node + 1) for node in range(-20_000, 300)]
    star_edges = [(2000, leaf) for leaf in range(1000, 1200)]
    edges_df = spark.createDataFrame(
        pd.DataFrame([*chain_edges, *star_edges, (5001, 5000), (5000, 5001)])
    )
    expected = [(node, -20_000, 20_301) for node in range(-20_000, 301)]
    expected += [(node, 1000, 201) for node in [*range(1000, 1200), 2000]]
    assert_rows_equal(
        connected_components(edges_df), [*expected, (5000, 5000, 2), (5001, 5000, 2)]
    )
