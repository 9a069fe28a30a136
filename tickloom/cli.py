"""Command-line interface with one subcommand per job. Results are printed as JSON Lines."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, struct, to_json

from tickloom import schemas
from tickloom.jobs import maintenance, refresh
from tickloom.jobs.alerting import run_alerts
from tickloom.jobs.warehouse import Warehouse
from tickloom.operators import quality, serving
from tickloom.operators.alerts import SPIKE_THRESHOLD_PCT
from tickloom.operators.metrics import Windowing
from tickloom.plans.catalog import PLANS
from tickloom.session import build_session, cached
from tickloom.sources.batches import AppendTarget
from tickloom.sources.catalog import parse_catalog_address
from tickloom.sources.connectors import parse_connector_address
from tickloom.sources.tables import (
    AppendTable,
    LayoutError,
    read_table,
    stream_table,
    list_superseded_paths,
)
from tickloom.sources.topics import open_topic
from tickloom.streaming import boards, cooldown, monitoring, signals
from tickloom.streaming.ingest import ingest_frames, rejected_frames_table
from tickloom.streaming.market import MarketStream, metrics_table, trades_table
from tickloom.streaming.outputs import poll_termination, stopping

log = logging.getLogger("tickloom")

Arguments = argparse.Namespace

_STORED_TABLE_SCHEMAS = {
    "trades table": schemas.STORED_TRADE,
    "metrics table": schemas.METRIC,
}
# Live table name -> (expected --source type, streaming job).
_LIVE_TABLES = {
    "alerts": ("trade topic", signals.spike_alerts),
    "candles": ("trade topic", signals.hourly_candles),
    "distinct-trades": ("trade topic", signals.distinct_trades),
    "silent-symbols": ("trade topic", signals.silent_symbols),
    "trades-vs-vwap": ("trade topic", signals.trades_vs_vwap),
    "current-metrics": ("metric topic", boards.current_metrics),
    "bars": ("trades table", boards.live_bars),
    "heatmap": ("trades table", boards.live_heatmap),
    "movers": ("metrics table", boards.movers_board),
    "notifications": ("metrics table", cooldown.notifications),
}

# Dashboard request name -> (source mart, request handler).
_REQUESTS = {
    "top-movers": (
        refresh.MOVERS,
        lambda mart, args: serving.top_movers(
            mart, **_get_provided_args(args, "limit")
        ),
    ),
    "ohlcv": (
        refresh.BARS,
        lambda mart, args: serving.get_latest_bars(
            mart, **_get_provided_args(args, "symbol", "limit")
        ),
    ),
    "heatmap": (refresh.HEATMAP, lambda mart, args: serving.heatmap(mart, args.symbol)),
    "alerts": (
        refresh.MOVERS,
        lambda mart, args: serving.get_active_alerts(mart, [args.threshold]),
    ),
    "symbols": (refresh.MOVERS, lambda mart, args: serving.list_symbols(mart)),
    "snapshot": (
        refresh.MOVERS,
        lambda mart, args: serving.build_snapshot(mart, args.threshold).drop("payload"),
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.command is _cmd_dashboard_request
        and args.request == "ohlcv"
        and args.symbol is None
    ):
        parser.error("ohlcv needs --symbol")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.command(spark or build_session(), args) or 0
    except (refresh.RefreshError, maintenance.CompactionError, LayoutError) as error:
        log.error("%s", error)
        return 1


def _cmd_ingest(spark: SparkSession, args: Arguments) -> None:
    """Publish the exchange's frames as JSON trades keyed by symbol."""
    rate_limit_options = (
        {"maxBytesPerTrigger": args.max_batch_bytes} if args.max_batch_bytes else {}
    )
    frames = stream_table(spark, args.frames, schemas.FRAME, **rate_limit_options)
    producer = ingest_frames(
        frames, open_topic(args.topic), rejected_frames_table(args.rejects)
    )
    producer.run(args.checkpoint, None if args.catch_up else args.every)


def _cmd_stream(spark: SparkSession, args: Arguments) -> None:
    """Stream from the trade topic to the trades table, the metrics table and the metric topic."""
    job = MarketStream(
        open_topic(args.source),
        args.checkpoint,
        trades=_resolve_target(trades_table(args.trades)) if args.trades else None,
        metrics=_resolve_target(metrics_table(args.metrics)) if args.metrics else None,
        updates=open_topic(args.updates) if args.updates else None,
        preview=args.preview,
        windowing=Windowing(
            **_get_provided_args(
                args, "length_seconds", "slide_seconds", "lateness_seconds"
            )
        ),
        from_newest=args.from_newest,
        decode_once=args.decode_once,
        **_get_provided_args(
            args,
            "trades_every_seconds",
            "metrics_every_seconds",
            "updates_every_seconds",
        ),
    )
    queries = job.start(spark, args.catch_up)
    with stopping(queries):
        while not poll_termination(queries, args.status_every):
            _print(monitoring.status_report(spark, job, queries))
    _print(monitoring.status_report(spark, job, queries))


def _cmd_tail(spark: SparkSession, args: Arguments) -> None:
    """Consume the trade topic, by default from the latest offsets, and print window updates."""
    monitoring.live_tail(
        spark, open_topic(args.source), None, args.every, not args.from_oldest
    ).run(spark)


def _cmd_follow(spark: SparkSession, args: Arguments) -> None:
    """Continuously update a live signal or dashboard table from its source."""
    source_type, job = _LIVE_TABLES[args.name]
    if source_type in _STORED_TABLE_SCHEMAS:
        source = stream_table(
            spark, args.source, _STORED_TABLE_SCHEMAS[source_type], args.checkpoint
        )
    else:
        source = open_topic(args.source).subscribe(spark)
    output, _ = job(source, args.table)
    output.run(args.checkpoint, None if args.catch_up else args.every)


def _cmd_refresh(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the three marts from the stored trades and metrics, and verify key uniqueness."""
    _print(refresh.refresh_marts(spark, args.trades, args.metrics, args.marts))


def _cmd_check(spark: SparkSession, args: Arguments) -> int:
    """Run the data quality checks on the staging views and marts; exit with 1 if any fails."""
    with cached(
        quality.run_checks(
            refresh.register_models(spark, args.trades, args.metrics, args.marts)
        )
    ) as results:
        _print(results)
        return 0 if results.filter("not passed").isEmpty() else 1


def _cmd_sql(spark: SparkSession, args: Arguments) -> None:
    """Run Spark SQL over the staging views and marts."""
    refresh.register_models(spark, args.trades, args.metrics, args.marts)
    _print(spark.sql(args.statement))


def _cmd_alerts(spark: SparkSession, args: Arguments) -> None:
    """Check the movers mart for spikes, and write and print the report."""
    result = run_alerts(
        refresh.read_mart(spark, args.marts, refresh.MOVERS),
        args.report,
        args.threshold,
    )
    for row in result.report.orderBy("line_no").toLocalIterator():
        print(row.line)


def _cmd_dashboard_request(spark: SparkSession, args: Arguments) -> None:
    """Serve one dashboard request from the marts."""
    mart_name, handler = _REQUESTS[args.request]
    _print(handler(refresh.read_mart(spark, args.marts, mart_name), args))


def _load(spark: SparkSession, args: Arguments) -> None:
    """Append stored trades and metrics to the warehouse's raw tables."""
    source_dfs = read_table(spark, args.trades, schemas.STORED_TRADE), read_table(
        spark, args.metrics, schemas.METRIC
    )
    Warehouse(args.raw, args.models).load(*source_dfs)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Register the warehouse's staging views in the catalog and rebuild its marts."""
    _print(Warehouse(args.raw, args.models).publish(spark))


def _cmd_repair(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate the warehouse tables, backfill missing windows and rebuild the marts."""
    _print(Warehouse(args.raw, args.models).repair(spark))


def _cmd_expire(spark: SparkSession, args: Arguments) -> None:
    """Replace warehouse trades before a cutoff date with hourly rollups."""
    Warehouse(args.raw, args.models).expire(spark, args.before)


def _cmd_compact(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate the stored trades and rewrite them partitioned by date."""
    maintenance.compact_trades(spark, args.trades, args.target, args.since, args.until)


def _cmd_dedupe(spark: SparkSession, args: Arguments) -> None:
    """Write a deduplicated metrics table with one row per window."""
    maintenance.dedupe_metrics(spark, args.metrics, args.target)


def _cmd_history(spark: SparkSession, args: Arguments) -> None:
    """Write the version history of the movers mart, with validity intervals."""
    maintenance.write_mart_history(spark, args.metrics, args.target)


def _cmd_backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill missing windows in the metrics table from the stored trades."""
    trades = read_table(spark, args.trades, schemas.STORED_TRADE)
    inserted = maintenance.backfill_windows(
        trades, metrics_table(args.metrics), since=args.since, until=args.until
    )
    _print(inserted.agg(count("*").alias("inserted")))


def _cmd_quarantine(spark: SparkSession, args: Arguments) -> None:
    """Split the trade topic into valid trades and rejected records, and count rejections by reason."""
    _, rejected = maintenance.quarantine_records(
        open_topic(args.source).read(spark), args.target
    )
    _print(rejected.groupBy("reason").count())


def _cmd_republish(spark: SparkSession, args: Arguments) -> None:
    """Publish the stored windows in the metric topic's format."""
    maintenance.republish_metrics(
        read_table(spark, args.metrics, schemas.METRIC), open_topic(args.topic)
    )


def _cmd_list_superseded(spark: SparkSession, args: Arguments) -> None:
    """List a table's superseded folders for a retention job to delete."""
    for folder in list_superseded_paths(spark, args.table):
        print(folder)


def _cmd_run(spark: SparkSession, args: Arguments) -> None:
    """Run a plan over a folder of captured tables."""
    result = PLANS[args.plan](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        _print(result)


def _resolve_target(table: AppendTable) -> AppendTarget:
    """Resolve the table's address to a catalog or connector table, falling back to the file-based table."""
    return (
        parse_catalog_address(table.path, table.dating)
        or parse_connector_address(table.path)
        or table
    )


def _print(df: DataFrame) -> None:
    lines = df.select(
        to_json(struct("*"), {"ignoreNullFields": "false", "timeZone": "UTC"})
    )
    for (line,) in lines.toLocalIterator():
        print(line)


def _get_provided_args(args: Arguments, *names: str) -> dict:
    return {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }


def _parse_utc_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tickloom",
        description="Market analytics on Spark. A topic is a folder or kafka://servers/name.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable,
        *path_options: str,
        epilog_lines: Sequence[str] = (),
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
            epilog="\n".join(epilog_lines),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True)
        return subparser

    ingest = add_command(
        "ingest", _cmd_ingest, "frames", "topic", "rejects", "checkpoint"
    )
    ingest.add_argument(
        "--max-batch-bytes",
        metavar="SIZE",
        help="like 1g; bounds what one task has to send",
    )
    stream = add_command("stream", _cmd_stream, "source", "checkpoint")
    tail = add_command("tail", _cmd_tail, "source")
    tail.add_argument(
        "--from-oldest",
        action="store_true",
        help="start with what is on the topic already",
    )
    live_table_help = [
        f"{name}, from the {source_type}: {_get_docstring_summary(job)}"
        for name, (source_type, job) in _LIVE_TABLES.items()
    ]
    follow = add_command(
        "follow",
        _cmd_follow,
        "source",
        "table",
        "checkpoint",
        epilog_lines=live_table_help,
    )
    follow.add_argument("name", choices=_LIVE_TABLES, metavar="NAME")
    for streaming_parser in (ingest, stream, follow):
        streaming_parser.add_argument(
            "--catch-up", action="store_true", help="take what has arrived, then stop"
        )
    for streaming_parser, seconds in ((ingest, 1), (tail, 15), (follow, 30)):
        streaming_parser.add_argument(
            "--every",
            type=int,
            default=seconds,
            help=f"seconds between batches ({seconds})",
        )
    for target in ("trades", "metrics", "updates"):
        stream.add_argument(
            f"--{target}", help="where this output goes; without it, it is not written"
        )
        stream.add_argument(f"--{target}-every-seconds", type=int, metavar="N")
    for setting in ("length", "slide", "lateness"):
        stream.add_argument(
            f"--{setting}-seconds",
            type=int,
            metavar="N",
            help=f"the windows' {setting}",
        )
    stream.add_argument(
        "--status-every",
        type=int,
        default=300,
        help="seconds between status reports (300)",
    )
    stream.add_argument(
        "--preview", action="store_true", help="print some of the changed windows"
    )
    stream.add_argument(
        "--decode-once",
        action="store_true",
        help="compute the windows from the stored trades",
    )
    stream.add_argument(
        "--from-newest",
        action="store_true",
        help="skip what is on the topic at the first start",
    )

    add_command("refresh", _cmd_refresh, "trades", "metrics", "marts")
    add_command("check", _cmd_check, "trades", "metrics", "marts")
    add_command(
        "sql",
        _cmd_sql,
        "trades",
        "metrics",
        "marts",
        epilog_lines=list(quality.MODEL_KEYS),
    ).add_argument("statement")
    alerts = add_command("alerts", _cmd_alerts, "marts", "report")
    answer = add_command("answer", _cmd_dashboard_request, "marts")
    answer.add_argument("request", choices=_REQUESTS)
    answer.add_argument("--symbol")
    answer.add_argument("--limit", type=int)
    for alerting_parser in (alerts, answer):
        alerting_parser.add_argument(
            "--threshold", type=float, default=SPIKE_THRESHOLD_PCT, help="in percent"
        )

    add_command("load", _load, "raw", "models", "trades", "metrics")
    add_command("publish", _publish, "raw", "models")
    add_command("repair", _cmd_repair, "raw", "models")
    expire = add_command("expire", _cmd_expire, "raw", "models")
    expire.add_argument(
        "--before",
        required=True,
        type=date.fromisoformat,
        metavar="DATE",
        help="the first day kept",
    )

    compact = add_command("compact", _cmd_compact, "trades", "target")
    compact.add_argument(
        "--since",
        type=date.fromisoformat,
        metavar="DATE",
        help="the first day to compact",
    )
    compact.add_argument(
        "--until",
        type=date.fromisoformat,
        metavar="DATE",
        help="the first day to leave as it is",
    )
    add_command("dedupe", _cmd_dedupe, "metrics", "target")
    add_command("history", _cmd_history, "metrics", "target")
    backfill = add_command("backfill", _cmd_backfill, "trades", "metrics")
    for bound in ("since", "until"):
        backfill.add_argument(
            f"--{bound}",
            type=_parse_utc_datetime,
            metavar="TIME",
            help="like 2025-01-31T09:00:00, in UTC",
        )
    add_command("quarantine", _cmd_quarantine, "source", "target")
    add_command("republish", _cmd_republish, "metrics", "topic")
    add_command("superseded", _cmd_list_superseded, "table")

    run = add_command(
        "run",
        _cmd_run,
        epilog_lines=[
            f"{name}: {_get_docstring_summary(plan)}" for name, plan in PLANS.items()
        ],
    )
    run.add_argument("plan", choices=PLANS, metavar="PLAN")
    run.add_argument("data_dir")
    run.add_argument("--output", help="a new folder to write the result to, as Parquet")
    return parser
