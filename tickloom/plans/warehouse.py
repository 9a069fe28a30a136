"""Publish, repair and trade retention plans for the catalog warehouse. Each runs in new namespaces."""

import uuid
from datetime import UTC, date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    ifnull,
    lit,
    sort_array,
    struct,
    unix_millis,
)

from tickloom.jobs import refresh
from tickloom.jobs.warehouse import Warehouse
from tickloom.operators.alerts import SPIKE_LINE, format_spike_line
from tickloom.operators.marts import top_movers
from tickloom.plans import sql_parts as sql
from tickloom.plans.marts import MART_OHLCV_1H_SQL, MART_VOLUME_HEATMAP_SQL, MODELS_SQL
from tickloom.session import get_shuffle_partitions
from tickloom.sources import captures
from tickloom.sources.catalog import create_namespace
from tickloom.sources.folders import new_run_folder

SECOND_LOAD_START = datetime(2025, 10, 25, tzinfo=UTC)
EXPIRY_CUTOFFS = (date(2025, 10, 22), date(2025, 10, 26))


def publish_warehouse(
    spark: SparkSession, data_dir: str, second_load_from: datetime = SECOND_LOAD_START
) -> DataFrame:
    """Load a warehouse in two batches and report its views and marts as seen by a separate session at each stage."""
    warehouse = _create_warehouse(spark)
    report_dir = new_run_folder(spark)
    trades, metrics = _load_raw_tables(spark, data_dir)
    is_initial_trade = (
        col("trade_time") < unix_millis(lit(second_load_from))
    ).eqNullSafe(True)
    is_initial_window = (col("window_end") < second_load_from).eqNullSafe(True)

    def write_report(stage: str) -> None:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", get_shuffle_partitions(spark))
        spike_lines = sort_array(
            collect_list(struct("row_no", format_spike_line().alias("line")))
        )["line"]
        log = warehouse.spikes(session).agg(
            lit(refresh.MOVERS).alias("model"), spike_lines.alias("spike_log")
        )
        stats = (
            warehouse.sizes(session)
            .join(log, "model", "left")
            .withColumn("spike_log", ifnull("spike_log", array()))
        )
        stats.select(lit(stage).alias("stage"), "*").write.parquet(report_dir, "append")

    warehouse.load(trades.filter(is_initial_trade), metrics.filter(is_initial_window))
    warehouse.publish(spark)
    write_report("published")
    warehouse.load(trades.filter(~is_initial_trade), metrics.filter(~is_initial_window))
    write_report("loaded")
    warehouse.refresh(spark)
    write_report("refreshed")
    return spark.read.parquet(report_dir)


def _model_counts_sql(
    stage: str, models: tuple[str, ...], first_load_only: bool
) -> str:
    cutoff_ms = int(SECOND_LOAD_START.timestamp() * 1000)
    line_sql = (
        f"printf('{SPIKE_LINE}', symbol, price_change_pct, {sql.rounded('vwap', 4)})"
    )
    log_sql = f"coalesce(list({line_sql} order by abs_change_pct desc, symbol) filter (abs_change_pct > 0.5), [])"
    stats_sql = " union all ".join(
        f"""select '{stage}' as stage, '{model}' as model, '{"table" if model in refresh.MARTS else "view"}' as kind,
                   count(*) as row_count, count(distinct symbol) as symbol_count,
                   coalesce(sum({1 if model == "stg_trades" else "trade_count"}), 0)::bigint as trade_total,
                   {log_sql if model == refresh.MOVERS else "[]::varchar[]"} as spike_log from {model}"""
        for model in models
    )
    return f"""(
        with raw_trades as (select * from main.raw_trades where not {first_load_only} or trade_time < {cutoff_ms}),
             raw_metrics as (select * from main.raw_metrics where not {first_load_only} or epoch_ms(window_end) < {cutoff_ms})
        select * from ({MODELS_SQL} {stats_sql}))"""


PUBLISHED_MODELS_SQL = " union all ".join(
    _model_counts_sql(stage, models, stage in stale)
    for stage in ("published", "loaded", "refreshed")
    for models, stale in [
        (("stg_trades", "stg_metrics"), ["published"]),
        (refresh.MARTS, ["published", "loaded"]),
    ]
)


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the stored tables and report what was removed, inserted and rebuilt for each symbol."""
    warehouse, (trades, metrics) = _create_warehouse(spark), _load_raw_tables(
        spark, data_dir
    )
    warehouse.load(trades, metrics)
    warehouse.repair(spark)
    totals = _sum_by_symbol(
        trades.selectExpr("symbol", "1 as trades_before"),
        warehouse.trades.read(spark).selectExpr("symbol", "1 as trade_rows"),
        metrics.groupBy("symbol", "window_end")
        .count()
        .selectExpr("symbol", "count as metrics_before", "1 as windows"),
        warehouse.metrics.read(spark).selectExpr("symbol", "1 as metric_rows"),
        warehouse.model(spark, refresh.BARS).selectExpr(
            "symbol", "trade_count as bar_trades"
        ),
        top_movers(metrics).selectExpr("symbol", "price_change_pct as change_before"),
        warehouse.model(spark, refresh.MOVERS).selectExpr(
            "symbol", "price_change_pct as change_after"
        ),
    )
    return totals.selectExpr(
        "symbol",
        "trade_rows",
        "trades_before - trade_rows as trades_removed",
        "metric_rows",
        "metrics_before - windows as metrics_removed",
        "metric_rows - windows as windows_inserted",
        *("bar_trades", "change_before", "change_after"),
    )


REPAIR_SQL = f"""
    with trades as (select distinct * from raw_trades),
         kept as (select * from raw_metrics stored
                  qualify row_number() over (partition by symbol, window_end order by {sql.COMPLETENESS_ORDER}) = 1),
         inserted as (select computed.*
                      from {sql.sliding_metrics("trades", "event_time, ingested_at nulls first, price nulls first")}
                      computed anti join kept using (symbol, window_end) where symbol is not null),
         repaired as (select * from kept union all by name select * from inserted)
    select symbol, count_if(kind = 'trade')::bigint as trade_rows,
           (count_if(kind = 'raw trade') - trade_rows)::bigint as trades_removed,
           count_if(kind in ('kept', 'inserted'))::bigint as metric_rows,
           (count_if(kind = 'raw window') - count_if(kind = 'kept'))::bigint as metrics_removed,
           count_if(kind = 'inserted')::bigint as windows_inserted, count(*) filter (is_sound) as bar_trades,
           max(change_before) as change_before, max(change_after) as change_after
    from (select symbol, 'trade' as kind, price > 0 and quantity > 0 as is_sound from trades
          union all by name select symbol, 'raw trade' as kind from raw_trades
          union all by name select symbol, 'raw window' as kind from raw_metrics
          union all by name select symbol, 'kept' as kind from kept
          union all by name select symbol, 'inserted' as kind from inserted
          union all by name select symbol, price_change_pct as change_before from {sql.MOVERS}
          union all by name select symbol, price_change_pct as change_after from {sql.movers("repaired")})
    group by symbol"""


def expire_old_trades(
    spark: SparkSession, data_dir: str, cutoffs: tuple[date, ...] = EXPIRY_CUTOFFS
) -> DataFrame:
    """Apply each retention cutoff to a copy of the stored trades and report row counts and mart coverage per symbol."""
    warehouse, (trades, metrics) = _create_warehouse(spark), _load_raw_tables(
        spark, data_dir
    )
    warehouse.load(trades, metrics.limit(0))
    for cutoff in cutoffs:
        warehouse.expire(spark, cutoff)
    warehouse.refresh(spark)
    bars = warehouse.model(spark, refresh.BARS)
    heatmap = warehouse.model(spark, refresh.HEATMAP)
    totals = _sum_by_symbol(
        warehouse.summaries.read(spark).selectExpr(
            "symbol", "row_count as rows_expired"
        ),
        warehouse.trades.read(spark).selectExpr("symbol", "1 as rows_kept"),
        bars.selectExpr(
            "symbol", "1 as bar_count", "trade_count as trade_total", "turnover"
        ),
        heatmap.selectExpr("symbol", "1 as cell_count", "avg_price"),
    )
    return totals.selectExpr(
        *(
            "symbol",
            "rows_expired",
            "rows_kept",
            "bar_count",
            "cell_count",
            "trade_total",
        ),
        "zeroifnull(turnover) as turnover",
        "try_divide(avg_price, cell_count) as mean_cell_price",
    )


EXPIRY_SQL = f"""
    select symbol, count(*) filter (expired) as rows_expired, count(*) filter (not expired) as rows_kept,
           count(trade_count) as bar_count, count(avg_price) as cell_count,
           coalesce(sum(trade_count), 0)::bigint as trade_total, coalesce(sum(turnover), 0) as turnover,
           avg(avg_price) as mean_cell_price
    from (select symbol, coalesce(epoch_ms(trade_time) < date '{max(EXPIRY_CUTOFFS)}', false) as expired from raw_trades
          union all by name select symbol, trade_count, turnover from ({MART_OHLCV_1H_SQL})
          union all by name select symbol, avg_price from ({MART_VOLUME_HEATMAP_SQL}))
    group by symbol"""


def _load_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return captures.table(spark, data_dir, "raw_trades"), captures.table(
        spark, data_dir, "raw_metrics"
    )


def _create_warehouse(spark: SparkSession) -> Warehouse:
    namespaces = [f"tickloom_{layer}_{uuid.uuid4().hex}" for layer in ("raw", "models")]
    for namespace in namespaces:
        create_namespace(spark, namespace, new_run_folder(spark))
    return Warehouse(*namespaces)


def _sum_by_symbol(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum each column by symbol. Missing counts become 0; other missing values stay null."""
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    totals = combined.groupBy("symbol").agg(
        *(F.sum(name).alias(name) for name in combined.columns[1:])
    )
    return totals.fillna(
        0, [name for name, dtype in totals.dtypes if dtype == "bigint"]
    )
