"""Tests for the producer and main streaming job, covering restarts, crashes, late records and failures."""

import json
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import array, collect_list, sort_array

from tests.builders import (
    FileStreamSource,
    timestamp_at,
    list_data_files,
    delete_last_commit,
    make_feed_frame,
    payload,
    trade,
)
from tests.compare import assert_matches_sql, assert_rows_equal, collect_dicts
from tickloom import schemas
from tickloom.operators.messages import parse_metrics, parse_trades
from tickloom.operators.metrics import get_latest_versions
from tickloom.plans import feed
from tickloom.sources import captures
from tickloom.sources.tables import stream_table
from tickloom.sources.topics import FolderTopic
from tickloom.streaming import monitoring
from tickloom.streaming.ingest import ingest_frames, rejected_frames_table
from tickloom.streaming.market import MarketStream, metrics_table, trades_table
from tickloom.streaming.outputs import Output, await_outputs, stopping


class FailingTarget:
    """A sink stub that raises on every batch."""

    def append(self, df, batch):
        raise OSError("warehouse is down")


@pytest.fixture
def inbox(tmp_path):
    return FileStreamSource(tmp_path / "source")


@pytest.fixture
def job_with(inbox, tmp_path):
    return lambda **kwargs: MarketStream(
        FolderTopic(inbox.path), str(tmp_path / "progress"), **kwargs
    )


def test_producer_resumes_without_losing_or_duplicating_frames(spark, tmp_path):
    frame_source = FileStreamSource(tmp_path / "frames", schemas.FRAME)
    topic = FolderTopic(str(tmp_path / "topic"))
    rejected_table = rejected_frames_table(str(tmp_path / "rejects"))

    def run_producer():
        ingest_frames(
            stream_table(spark, frame_source.path, schemas.FRAME), topic, rejected_table
        ).run(str(tmp_path / "progress"))

    frame_source.add(
        make_feed_frame(2, payload(p="2")),
        make_feed_frame(1, payload(p="1")),
        make_feed_frame(3, "ping"),
    )
    run_producer()
    delete_last_commit(tmp_path / "progress")
    run_producer()
    frame_source.add(make_feed_frame(4, payload(p="4", E=2**63 - 1)))
    run_producer()
    assert_rows_equal(
        parse_trades(topic.read(spark)).select("record_offset", "price"),
        [(1, 1.0), (2, 2.0), (4, 4.0)],
    )
    assert_rows_equal(
        rejected_table.read(spark), [(3, timestamp_at(0), "ping", "unreadable")]
    )


def test_every_frame_is_either_published_or_rejected(spark, awkward_capture, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    rejected_table = rejected_frames_table(str(tmp_path / "rejects"))
    frames_df = captures.stream(spark, awkward_capture, "exchange_frames")
    ingest_frames(frames_df, topic, rejected_table).run(str(tmp_path / "progress"))
    assert_matches_sql(
        rejected_table.read(spark), feed.REJECTED_FRAMES_SQL, awkward_capture
    )
    processed_ids_df = (
        rejected_table.read(spark)
        .select("frame_id")
        .union(topic.read(spark).select("record_offset"))
    )
    assert_rows_equal(
        processed_ids_df,
        captures.table(spark, awkward_capture, "exchange_frames").select("frame_id"),
    )


def test_decode_once_parses_records_only_in_trades_query(
    spark, inbox, job_with, tmp_path
):
    tables = {
        "trades": trades_table(str(tmp_path / "trades")),
        "metrics": metrics_table(str(tmp_path / "metrics")),
    }
    inbox.send(trade(1))
    queries = job_with(
        **tables, updates=FolderTopic(str(tmp_path / "updates")), decode_once=True
    ).start(spark, True)
    await_outputs(queries)
    sources = {
        name: query.recentProgress[0].sources[0] for name, query in queries.items()
    }
    assert [
        name for name, source in sources.items() if inbox.path in source.description
    ] == ["trades"]
    assert [source.numInputRows for source in sources.values()] == [1, 1, 1]


@pytest.mark.parametrize("decode_once", [False, True])
def test_restart_restores_open_windows_without_reopening_closed_windows(
    spark, inbox, job_with, tmp_path, decode_once
):
    job = job_with(
        decode_once=decode_once,
        trades=trades_table(str(tmp_path / "trades")),
        metrics=metrics_table(str(tmp_path / "metrics")),
        updates=FolderTopic(str(tmp_path / "updates")),
    )
    inbox.send(trade(40, 10.0), trade(95, 20.0), None)
    job.run(spark, catch_up=True)
    assert_rows_equal(
        job.metrics.read(spark).select("window_end", "trade_count"),
        [(timestamp_at(60), 1)],
    )

    for output_name in ("trades", "metrics", "updates"):
        delete_last_commit(job.checkpoint_of(output_name))
    job.run(spark, catch_up=True)

    # The first trade is late for one of its two windows; the second is late for both.
    inbox.send(trade(35, 5.0), trade(1, 1.0), trade(150, 30.0))
    job.run(spark, catch_up=True)
    closed_windows = [
        (timestamp_at(60), 1, 10.0),
        (timestamp_at(90), 2, 5.0),
        (timestamp_at(120), 1, 20.0),
    ]
    open_windows = [
        (timestamp_at(150), 1, 20.0),
        (timestamp_at(180), 1, 30.0),
        (timestamp_at(210), 1, 30.0),
    ]
    published_df = parse_metrics(job.updates.read(spark))
    assert job.trades.read(spark).count() == 6
    assert_rows_equal(
        job.metrics.read(spark).select("window_end", "trade_count", "price_open"),
        closed_windows,
    )
    assert_rows_equal(
        get_latest_versions(published_df).select(
            "window_end", "trade_count", "price_open"
        ),
        closed_windows + open_windows,
    )
    assert published_df.count() == 7


def test_no_metrics_are_written_until_a_window_closes(spark, inbox, job_with, tmp_path):
    inbox.send(trade(1))
    job_with(metrics=metrics_table(str(tmp_path / "metrics"))).run(spark, catch_up=True)
    assert list_data_files(tmp_path / "metrics") == []


def test_job_continues_after_source_data_loss(spark, inbox, job_with, tmp_path):
    table = trades_table(str(tmp_path / "trades"))
    inbox.send(trade(1, 1.0))
    inbox.send(trade(2, 2.0))
    with pytest.raises(StreamingQueryException):
        job_with(trades=FailingTarget()).run(spark, catch_up=True)
    (Path(inbox.path) / "1.parquet").unlink()
    job_with(trades=table).run(spark, catch_up=True)
    assert_rows_equal(table.read(spark).select("price"), [(2.0,)])


def test_sink_failure_stops_all_queries(spark, inbox, job_with, tmp_path):
    inbox.send(trade(1))
    with pytest.raises(StreamingQueryException, match="warehouse is down"):
        job_with(
            trades=trades_table(str(tmp_path / "trades")), metrics=FailingTarget()
        ).run(spark)
    assert spark.streams.active == []


def test_job_requires_at_least_one_sink(spark, job_with):
    with pytest.raises(ValueError, match="no target"):
        job_with().start(spark)


def test_from_newest_skips_existing_records_only_on_first_start(
    spark, inbox, job_with, tmp_path
):
    job = job_with(trades=trades_table(str(tmp_path / "trades")), from_newest=True)
    for price in (1.0, 2.0, 3.0):
        inbox.send(trade(1, price))
        job.run(spark, catch_up=True)
    assert_rows_equal(job.trades.read(spark).select("price"), [(2.0,), (3.0,)])


def test_live_tail_prints_only_new_windows(spark, inbox, capsys):
    inbox.send(trade(1, symbol="EARLIER"))
    with stopping(
        monitoring.live_tail(spark, FolderTopic(inbox.path), every_seconds=0).start(
            spark
        )
    ) as queries:
        queries["updates"].processAllAvailable()
        inbox.send(trade(2, symbol="LATER"))
        queries["updates"].processAllAvailable()
    stdout = capsys.readouterr().out
    assert (stdout.count("LATER"), stdout.count("EARLIER")) == (2, 0)


def test_live_tail_prints_all_updates_and_preview_is_limited_to_twenty(
    spark, inbox, job_with, capsys
):
    inbox.send(*(trade(1, symbol=f"PAIR{i}") for i in range(30)))
    monitoring.live_tail(spark, FolderTopic(inbox.path), from_newest=False).run(
        spark, catch_up=True
    )
    assert capsys.readouterr().out.count("PAIR") == 60
    job_with(preview=True).run(spark, catch_up=True)
    assert capsys.readouterr().out.count("PAIR") == 20


def test_default_trigger_interval_is_30s_for_tables_and_15s_for_updates(
    spark, inbox, job_with, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        Output, "start", lambda output, checkpoint, every_seconds: every_seconds
    )
    job = job_with(
        trades=FailingTarget(),
        metrics=FailingTarget(),
        updates=FolderTopic(str(tmp_path / "updates")),
    )
    assert job.start(spark) == {"trades": 30, "metrics": 30, "updates": 15}
    assert monitoring.live_tail(spark, FolderTopic(inbox.path)).start(spark) == {
        "updates": 15
    }


def test_live_tail_of_capture_returns_final_version_of_every_window(
    spark, awkward_capture
):
    tail_df = feed.stream_live_tail(spark, awkward_capture).selectExpr(
        "symbol as record_key", *schemas.METRIC.names
    )
    assert_matches_sql(tail_df, feed.PUBLISHED_WINDOWS_SQL, awkward_capture)


def test_live_tail_trade_count_increases_with_each_window_version(
    spark, inbox, tmp_path
):
    for second in (1, 2, 40):
        inbox.send(trade(second), trade(second, symbol="CD"))
    source = FolderTopic(inbox.path, {"maxFilesPerTrigger": "1"})
    sink = FolderTopic(str(tmp_path / "shown"))
    monitoring.live_tail(spark, source, sink, from_newest=False).run(
        spark, catch_up=True
    )
    versions_df = monitoring.add_version_numbers(parse_metrics(sink.read(spark)))
    sorted_versions = sort_array(collect_list(array("version_no", "trade_count")))
    counts_df = versions_df.groupBy("symbol", "window_end").agg(sorted_versions)
    histories = [[count for _, count in history] for *_, history in counts_df.collect()]
    assert max(map(len, histories)) > 1
    assert all(history == sorted(set(history)) for history in histories)


def test_status_report_includes_watermark_state_and_backlog(
    spark, inbox, job_with, tmp_path
):
    job = job_with(metrics=metrics_table(str(tmp_path / "metrics")))
    inbox.send(trade(1), trade(100))
    queries = job.start(spark, catch_up=True)
    await_outputs(queries)
    inbox.send(trade(101), trade(102), trade(103))
    # Corrupt the already processed file to verify that the report does not open it.
    processed_file = Path(inbox.path) / "1.parquet"
    mtime_ns = processed_file.stat().st_mtime_ns
    processed_file.write_text("no longer Parquet")
    os.utime(processed_file, ns=(mtime_ns, mtime_ns))
    (status,) = collect_dicts(monitoring.status_report(spark, job, queries))
    expected = {
        "output": "metrics",
        "state": "stopped",
        "input_rows": 2,
        "watermark": timestamp_at(70),
        "state_rows": 2,
        "backlog_records": 3,
    }
    assert status.items() >= expected.items(), json.dumps(status, default=str)


def test_every_running_output_reports_all_records_read(spark, awkward_capture):
    record_count = captures.table(spark, awkward_capture, "trade_records").count()
    report_df = feed.stream_status_report(spark, awkward_capture).filter(
        "input_rows_per_second > 0"
    )
    expected = [
        (output_name, "running", record_count, 0)
        for output_name in ("trades", "metrics", "updates")
    ]
    assert_rows_equal(
        report_df.select("output", "state", "input_rows", "backlog_records"), expected
    )
    assert spark.streams.active == []
