"""Ordered computations that stay parallel under key skew.

A window partitioned by symbol alone sends the symbol's whole history to one task. These helpers
split each series into slices, process the slices in parallel, and exchange only a few rows per slice
across slice boundaries. The results are identical to those of the unsliced window.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftleft,
    spark_partition_id,
    struct,
    when,
)

from tickloom.functions.clock import DAY, MINUTE, period_number, period_start
from tickloom.session import get_shuffle_partitions
from tickloom.sources.folders import checkpoint_to_shared_folder

WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]
"""A function that adds columns to a DataFrame using the given ordered window."""


def period_sort_key(time_ms: str, period_ms: int) -> Column:
    """Build a time-ordered numeric key from the period number and a symbol hash. Hash collisions are possible.

    Spark sorts rows to aggregate structs or to rank. With this as the leading key, most comparisons
    are resolved by the eight-byte sort prefix, and time-ordered files are already nearly sorted.
    """
    return shiftleft(period_number(time_ms, period_ms), 20).bitwiseOR(
        expr("hash(symbol) & 1048575")
    )


def aggregate_by_period(
    df: DataFrame, time_ms: str, period_ms: int, *aggregates: Column
) -> DataFrame:
    """Aggregate by ``symbol`` and ``start_ms``, the start of the epoch-aligned period containing ``time_ms``."""
    group_keys = (
        period_sort_key(time_ms, period_ms).alias("_key"),
        "symbol",
        period_start(time_ms, period_ms).alias("start_ms"),
    )
    return df.groupBy(*group_keys).agg(*aggregates).drop("_key")


def apply_row_window(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    slice_key: Column,
    transform: WindowTransform,
    *,
    back: int = 0,
    ahead: int = 0,
) -> DataFrame:
    """Apply window functions that read at most ``back`` preceding and ``ahead`` following rows.

    ``order_col`` must be non-null and unique within ``key_cols``, and ``slice_key`` non-decreasing in it.
    Interior rows are computed within their slice. Boundary rows are computed in a second window over
    only the rows near slice boundaries, which includes their neighbours regardless of gaps in the series.
    """
    slice_window = Window.partitionBy("_slice", *key_cols).orderBy(order_col)
    cross_slice_window = Window.partitionBy(*key_cols).orderBy(order_col)

    def is_near_boundary(preceding: int, following: int) -> Column:
        return (
            lag(order_col, preceding).over(slice_window).isNull()
            | lead(order_col, following).over(slice_window).isNull()
        )

    flagged = df.withColumn("_slice", slice_key).withColumns(
        {
            "_unfinished": is_near_boundary(back, ahead),
            "_neighbour": is_near_boundary(back + ahead, back + ahead),
        }
    )
    interior_rows = transform(flagged, slice_window).filter("not _unfinished")
    boundary_rows = transform(flagged.filter("_neighbour"), cross_slice_window).filter(
        "_unfinished"
    )
    return interior_rows.unionByName(boundary_rows).drop(
        "_slice", "_unfinished", "_neighbour"
    )


def apply_trailing_window(
    df: DataFrame,
    time_ms: str,
    lookback_ms: int,
    slice_ms: int,
    transform: WindowTransform,
) -> DataFrame:
    """Apply window functions that look back at most ``lookback_ms`` milliseconds within a symbol.

    Each slice overlaps the previous one by ``lookback_ms``. The result keeps the ``slice`` column,
    so grouping by slice and symbol needs no further shuffle.
    """
    if lookback_ms > slice_ms:
        raise ValueError("A slice must be at least as long as the span")
    current_slice = period_sort_key(time_ms, slice_ms)
    overlap_slice = period_sort_key(f"{time_ms} + {lookback_ms}", slice_ms)
    slice_keys = when(current_slice == overlap_slice, array(current_slice)).otherwise(
        array(current_slice, overlap_slice)
    )
    sliced = df.withColumn("slice", explode(slice_keys))
    return transform(
        sliced, Window.partitionBy("slice", "symbol").orderBy(time_ms)
    ).filter(current_slice == col("slice"))


def aggregate_cumulative(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    slice_key: Column,
    agg_func: Callable[[str], Column],
    value_cols: Sequence[str],
    *,
    inclusive: bool = True,
) -> DataFrame:
    """Compute running aggregates of ``value_cols``, with one row per ``key_cols`` and ``order_col``.

    ``agg_func`` must be able to merge its own partial results, as ``sum`` and ``max`` can. ``order_col``
    must be non-null, and ``slice_key``, returned as ``slice``, must be non-decreasing in it. Each slice is
    seeded with one extra row containing the aggregate of all preceding slices.
    """
    partition_cols = ["slice", *key_cols]
    preceding_window = (
        Window.partitionBy(*key_cols)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )

    sliced = df.withColumn("slice", slice_key)
    aggregates = [agg_func(name).alias(name) for name in value_cols]
    aggregated = sliced.groupBy(order_col, *partition_cols).agg(*aggregates)
    seed_rows = (
        aggregated.groupBy(*partition_cols)
        .agg(*aggregates)
        .withColumns(
            {name: agg_func(name).over(preceding_window) for name in value_cols}
        )
    )
    return (
        aggregated.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns({name: agg_func(name).over(running_window) for name in value_cols})
        .filter(isnotnull(order_col))
    )


def join_asof(
    events: DataFrame,
    event_ms: str,
    quotes: DataFrame,
    quote_ms: str,
    bucket_ms: int = 5 * MINUTE,
    hot_rows: int = 500_000,
) -> DataFrame:
    """Left as-of join each event to its symbol's latest quote at or before the event time, with no lookback limit.

    Ties on symbol and time go to the quote with the greatest column values. Quotes become validity
    intervals, split at the start of each time bucket with events, which allows an equi-join on symbol
    and bucket. Buckets with more than ``hot_rows`` events are salted to mitigate skew.
    """
    if DAY % bucket_ms:
        raise ValueError("Slots must divide a day")
    bucket_counts = events.groupBy(
        "symbol", period_start(event_ms, bucket_ms).alias("_from")
    ).count()
    timeline = checkpoint_to_shared_folder(
        _build_quote_timeline(quotes, quote_ms, bucket_counts)
    )
    event_bucket = period_sort_key(event_ms, bucket_ms)
    quote_bucket = period_sort_key("_from", bucket_ms)

    # At most num_partitions buckets can exceed the average partition size, which bounds the collected list.
    num_partitions = get_shuffle_partitions(events.sparkSession)
    hot_buckets = (
        timeline.filter(col("count") > hot_rows)
        .orderBy(desc("count"))
        .limit(num_partitions)
    )
    hot_keys = [key for (key,) in hot_buckets.select(quote_bucket).collect()]
    event_salt = when(
        event_bucket.isin(hot_keys), spark_partition_id() % num_partitions
    ).otherwise(0)
    quote_salts = explode(
        sequence(
            lit(0), when(quote_bucket.isin(hot_keys), num_partitions - 1).otherwise(0)
        )
    )

    intervals = _build_validity_intervals(timeline).select(
        col("symbol").alias("_symbol"),
        quote_bucket.alias("_slot"),
        quote_salts.alias("_salt"),
        "_from",
        "_to",
        "quote",
    )
    join_condition = expr(
        f"""_event_slot = _slot and symbol = _symbol and _event_salt = _salt
            and _from <= {event_ms} and (_to is null or {event_ms} < _to)"""
    )
    return (
        events.withColumns({"_event_slot": event_bucket, "_event_salt": event_salt})
        .join(intervals, join_condition, "left")
        .select(
            *events.columns,
            *(f"quote.{name}" for name in quotes.columns if name != "symbol"),
        )
    )


def _build_quote_timeline(
    quotes: DataFrame, quote_ms: str, boundaries: DataFrame
) -> DataFrame:
    valid_from = expr(quote_ms).alias("_from")
    quote = struct(
        valid_from, *(name for name in quotes.columns if name != "symbol")
    ).alias("quote")
    return quotes.select("symbol", valid_from, quote).unionByName(
        boundaries, allowMissingColumns=True
    )


def _build_validity_intervals(timeline: DataFrame) -> DataFrame:
    """Forward-fill ``quote`` over the timeline and set ``_to`` to the next ``_from`` within the same day."""
    forward_filled = aggregate_cumulative(
        timeline, ["symbol"], "_from", period_sort_key("_from", DAY), F.max, ["quote"]
    )
    return forward_filled.withColumn(
        "_to",
        lead("_from").over(Window.partitionBy("slice", "symbol").orderBy("_from")),
    )


def get_top_rows(df: DataFrame, limit: int, *order_cols: Column | str) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based ``row_no`` prepended. Each task emits at most ``limit`` rows."""
    return (
        df.orderBy(*order_cols)
        .limit(limit)
        .select(row_number().over(Window.orderBy(*order_cols)).alias("row_no"), "*")
    )


def with_row_numbers(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Prepend a global 1-based ``row_no`` without moving all rows to a single partition.

    The sort range-partitions the rows, and a checkpoint keeps that partitioning stable. A row's number
    is its position within its partition plus the row counts of all preceding partitions.
    """
    # monotonically_increasing_id stores the partition ID in the upper bits and the row position in the lower 33.
    sorted_rows = checkpoint_to_shared_folder(
        df.orderBy(*order_cols).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = expr("int(shiftright(_id, 33))")
    position = expr("_id % shiftleft(1L, 33)")
    last_partition_id = sorted_rows.rdd.getNumPartitions() - 1
    partition_sizes = (
        dict(sorted_rows.groupBy(partition_id).count().collect())
        if last_partition_id > 0
        else {}
    )
    offsets = list(
        accumulate(
            (partition_sizes.get(index, 0) for index in range(last_partition_id)),
            initial=1,
        )
    )
    return sorted_rows.select(
        (get(lit(offsets), partition_id) + position).cast("int").alias("row_no"),
        *df.columns,
    )
