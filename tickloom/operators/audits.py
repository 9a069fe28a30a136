"""Data quality audits of the feed: offset gaps, late records, outages, inactive subscriptions and price outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lag,
    lit,
    shiftright,
    timestamp_millis,
    upper,
    zeroifnull,
)

from tickloom.functions.clock import (
    DAY,
    SECOND,
    as_timestamp,
    period_number,
    period_start,
)
from tickloom.functions.prices import return_pct
from tickloom.operators.messages import parse_metrics, parse_trades
from tickloom.operators.series import apply_row_window, aggregate_cumulative
from tickloom.operators.staging import filter_valid_trades
from tickloom.sources.folders import checkpoint_to_shared_folder, written_out

# Bit positions in a 64-bit bitmap where runs of set bits start and end.
_RUN_STARTS = (
    "filter(sequence(0, 63), i -> getbit(present & ~shiftleft(present, 1), i) = 1)"
)
_RUN_ENDS = "filter(sequence(0, 63), i -> getbit(present & ~shiftrightunsigned(present, 1), i) = 1)"


def audit_offsets(records: DataFrame) -> DataFrame:
    """Report the offset range, offset gaps and distinct key count for each topic partition.

    Offsets are packed into 64-bit bitmaps before the shuffle, and gaps are detected between runs of
    consecutive offsets rather than individual records.
    """
    runs = (
        records.groupBy("partition_id", expr("record_offset & -64").alias("base"))
        .agg(expr("bit_or(shiftleft(1L, int(record_offset & 63)))").alias("present"))
        .selectExpr(
            "partition_id",
            "base",
            f"if(present = -1, array(0), {_RUN_STARTS}) as starts",
            f"if(present = -1, array(63), {_RUN_ENDS}) as ends",
        )
        .selectExpr("partition_id", "base", "inline(arrays_zip(starts, ends))")
        .selectExpr(
            "partition_id", "base + starts as run_start", "base + ends as run_end"
        )
    )

    def with_offset_gap(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        return df.withColumn(
            "gap", zeroifnull(col("run_start") - lag("run_end").over(window_spec) - 1)
        )

    gaps = (
        apply_row_window(
            runs,
            ["partition_id"],
            "run_start",
            shiftright("run_start", 24),
            with_offset_gap,
            back=1,
        )
        .groupBy("partition_id")
        .agg(
            F.min("run_start").alias("first_offset"),
            F.max("run_end").alias("last_offset"),
            expr("count_if(gap > 0)").alias("gap_count"),
            F.sum("gap").alias("missing_count"),
            F.max("gap").alias("longest_gap"),
        )
    )
    counts = records.groupBy("partition_id").agg(
        count("*").alias("record_count"),
        count_distinct("record_key").alias("key_count"),
    )
    return gaps.join(counts, "partition_id").select(
        "partition_id",
        "first_offset",
        "last_offset",
        "record_count",
        "gap_count",
        "missing_count",
        "longest_gap",
        "key_count",
    )


def late_record_audit(
    records: DataFrame,
    delays: Sequence[int] = (0, 30, 120, 600),
    trigger_seconds: int = 30,
    slide_seconds: int = 30,
) -> DataFrame:
    """Count the records that would miss one or both of their windows for each watermark delay in ``delays``.

    Records are replayed by send time in micro-batches of ``trigger_seconds``. The window duration is
    twice the slide interval.
    """
    slide_ms = slide_seconds * SECOND
    pane_stats = checkpoint_to_shared_folder(
        parse_trades(records, "symbol", "event_time")
        .filter("event_time is not null")
        .groupBy(
            period_start("unix_millis(record_ts)", trigger_seconds * SECOND).alias(
                "batch_ms"
            ),
            "symbol",
            period_start("event_time", slide_ms).alias("pane_ms"),
        )
        .agg(count("*").alias("records"), F.max("event_time").alias("newest"))
    )
    prior_max_times = aggregate_cumulative(
        pane_stats,
        [],
        "batch_ms",
        period_number("batch_ms", DAY),
        F.max,
        ["newest"],
        inclusive=False,
    )
    return (
        pane_stats.join(
            prior_max_times.selectExpr("batch_ms", "newest as seen"), "batch_ms"
        )
        .withColumn("delay_seconds", explode(lit(list(delays))))
        .withColumn(
            "slides_behind",
            period_number(f"seen - delay_seconds * {SECOND}L - pane_ms", slide_ms),
        )
        .groupBy("delay_seconds", "symbol")
        .agg(
            F.sum("records").alias("record_count"),
            expr("sum(if(slides_behind = 1, records, 0))").alias("missed_one"),
            expr("sum(if(slides_behind > 1, records, 0))").alias("missed_both"),
        )
    )


def detect_feed_outages(trades: DataFrame, silence_seconds: int = 60) -> DataFrame:
    """Find gaps longer than ``silence_seconds`` with no events for any symbol.

    Such a gap cannot fit inside a period of that length, so only each period's first and last events are needed.
    """
    max_gap_ms = silence_seconds * SECOND
    periods = (
        trades.filter("event_time is not null")
        .groupBy(period_number("event_time", max_gap_ms).alias("period"))
        .agg(
            F.min("event_time").alias("first_ms"), F.max("event_time").alias("last_ms")
        )
    )

    def with_previous_event_time(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        return df.withColumn("previous_ms", lag("last_ms").over(window_spec))

    return (
        apply_row_window(
            periods,
            [],
            "period",
            shiftright("period", 14),
            with_previous_event_time,
            back=1,
        )
        .select(
            as_timestamp("previous_ms").alias("last_event_at"),
            as_timestamp("first_ms").alias("resumed_at"),
            expr("first_ms - previous_ms").alias("gap_ms"),
        )
        .filter(col("gap_ms") > max_gap_ms)
    )


def subscription_coverage(pairs: DataFrame, trades: DataFrame) -> DataFrame:
    """Classify each symbol as active (subscribed and stored), silent (subscribed only) or untracked (stored only)."""
    subscribed = pairs.select(
        upper("pair").alias("symbol"), lit(True).alias("tracked")
    ).distinct()
    stored = (
        trades.filter("symbol is not null")
        .groupBy("symbol")
        .agg(
            count("*").alias("stored"),
            as_timestamp("max(event_time)").alias("last_event_at"),
        )
    )
    return stored.join(subscribed, "symbol", "full").selectExpr(
        "symbol",
        "case when stored is null then 'silent' when tracked then 'active' else 'untracked' end as status",
        "coalesce(stored, 0) as row_count",
        "last_event_at",
    )


def reconcile_windows(metrics: DataFrame, records: DataFrame) -> DataFrame:
    """Reconcile the metrics table with the metric topic per symbol, since separate streams write them.

    The version of each window with the highest trade count is compared across the two sources. A window
    either matches, exists in only one source, or is behind in the source with fewer trades.
    """
    stored = metrics.selectExpr("symbol", "window_end", "trade_count as stored")
    published = parse_metrics(
        records, "symbol", "window_end", "trade_count"
    ).selectExpr("symbol", "window_end", "trade_count as published")
    return (
        stored.dropna()
        .unionByName(published.dropna(), allowMissingColumns=True)
        .groupBy("window_end", "symbol")
        .agg(F.max("stored").alias("stored"), F.max("published").alias("published"))
        .groupBy("symbol")
        .agg(
            count("*").alias("window_count"),
            expr("count_if(stored = published)").alias("matching"),
            expr("count_if(published is null)").alias("only_stored"),
            expr("count_if(stored is null)").alias("only_published"),
            expr("count_if(stored < published)").alias("table_behind"),
            expr("count_if(stored > published)").alias("topic_behind"),
        )
    )


def detect_price_outliers(
    trades: DataFrame, factor: float = 2.0, min_trades: int = 5
) -> DataFrame:
    """Find trades priced more than ``factor`` times above or below the symbol's approximate median for the UTC day.

    A single outlier distorts a candle's high or low and can trigger a false alert. Only days with at least
    ``min_trades`` trades and an out-of-range high or low are searched.
    """

    def is_outlier(price_col: str) -> Column:
        return ~col(price_col).between(
            col("typical_price") / factor, col("typical_price") * factor
        )

    valid_trades = filter_valid_trades(trades).withColumn(
        "day", period_number("trade_time", DAY)
    )
    outlier_days = _compute_daily_price_stats(valid_trades).filter(
        (col("day_trades") >= min_trades) & (is_outlier("low") | is_outlier("high"))
    )
    # Materialize the outlier days so Spark knows their size when deciding whether to broadcast them.
    return (
        valid_trades.join(
            written_out(outlier_days.select("symbol", "day", "typical_price")),
            ["symbol", "day"],
        )
        .filter(is_outlier("price"))
        .select(
            "symbol",
            timestamp_millis("trade_time").alias("traded_at"),
            "price",
            "quantity",
            "typical_price",
            return_pct("typical_price", "price").alias("deviation_pct"),
        )
    )


def _compute_daily_price_stats(valid_trades: DataFrame) -> DataFrame:
    """Compute the low, high and ``typical_price`` (within 1% of the median) per symbol and day.

    Trades are counted in price buckets 1% wide to avoid sorting them. The typical price is
    the lowest price in the bucket that contains the median.
    """
    day_window = Window.partitionBy("symbol", "day")
    return (
        valid_trades.groupBy(
            "symbol", "day", expr("floor(ln(price) * 100)").alias("band")
        )
        .agg(
            count("*").alias("trades"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
        .withColumn(
            "past_half",
            2 * F.sum("trades").over(day_window.orderBy("band"))
            >= F.sum("trades").over(day_window),
        )
        .groupBy("symbol", "day")
        .agg(
            F.sum("trades").alias("day_trades"),
            expr("min(if(past_half, low, null))").alias("typical_price"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
