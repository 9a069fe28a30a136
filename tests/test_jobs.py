"""Tests for batch job idempotency and failure handling."""

from datetime import date

import pytest

from tests import builders
from tests.builders import (
    timestamp_at,
    list_data_files,
    make_mover_windows,
    make_record,
    trade,
    window,
)
from tests.compare import assert_matches_sql, assert_rows_equal, collect_tuples
from tickloom import schemas
from tickloom.jobs import maintenance, refresh
from tickloom.jobs.incremental import IncrementalBars
from tickloom.plans import marts
from tickloom.sources import captures
from tickloom.sources.batches import Batch
from tickloom.sources.tables import LayoutError, SnapshotTable, read_table, stream_table
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.boards import live_heatmap
from tickloom.streaming.market import metrics_table, trades_table
from tickloom.streaming.outputs import Output


@pytest.fixture
def sources(tmp_path):
    rows = [trade(0), trade(0), trade(90_000), trade(0, trade_time=None)]
    data_dir = builders.write_capture(
        tmp_path, raw_trades=rows, raw_metrics=make_mover_windows("AB", 101.0)
    )
    return captures.path(data_dir, "raw_trades"), captures.path(data_dir, "raw_metrics")


def test_refresh_overwrites_all_marts_and_registers_views(
    spark, sources, awkward_capture, tmp_path
):
    target = str(tmp_path / "marts")
    refresh.refresh_marts(spark, *sources, target)
    other_sources = (
        captures.path(awkward_capture, name) for name in ("raw_trades", "raw_metrics")
    )
    refresh.refresh_marts(spark, *other_sources, target)

    statements = (
        marts.MART_OHLCV_1H_SQL,
        marts.MART_VOLUME_HEATMAP_SQL,
        marts.MART_TOP_MOVERS_SQL,
    )
    for name, statement in zip(refresh.MARTS, statements):
        assert_matches_sql(
            refresh.read_mart(spark, target, name), statement, awkward_capture
        )
    assert_matches_sql(spark.table("stg_trades"), marts.STG_TRADES_SQL, awkward_capture)
    assert_matches_sql(
        spark.table("stg_metrics"), marts.STG_METRICS_SQL, awkward_capture
    )


def test_refresh_fails_on_invalid_source_before_writing(spark, sources, tmp_path):
    trades_path, _ = sources
    with pytest.raises(refresh.RefreshError, match="no table"):
        refresh.refresh_marts(
            spark, trades_path, str(tmp_path / "absent"), str(tmp_path / "marts")
        )
    with pytest.raises(refresh.RefreshError, match="lacks vwap"):
        refresh.refresh_marts(spark, trades_path, trades_path, str(tmp_path / "marts"))
    assert not (tmp_path / "marts").exists()


def test_verify_marts_rejects_duplicate_keys(spark):
    with pytest.raises(refresh.RefreshError, match="2 rows for 1 keys"):
        refresh.verify_marts(
            {refresh.MOVERS: builders.windows(spark, [window(30, symbol=None)] * 2)}
        )


def test_compaction_partitions_by_date_and_overwrites_output(spark, sources, tmp_path):
    for _ in range(2):
        maintenance.compact_trades(spark, sources[0], str(tmp_path / "compact"))
    compacted_df = read_table(spark, str(tmp_path / "compact"))
    assert_rows_equal(
        compacted_df.selectExpr("string(trade_date)", "copies"),
        [("2025-03-09", 2), ("2025-03-10", 1), (None, 1)],
    )
    assert len({path.rpartition("/")[0] for path in compacted_df.inputFiles()}) == 3


def test_stream_counts_each_trade_once_after_repeated_compaction(
    spark, sources, tmp_path
):
    compacted_path = str(tmp_path / "compact")
    checkpoint = str(tmp_path / "progress")
    for _ in range(3):
        maintenance.compact_trades(spark, sources[0], compacted_path)
    trades_table(compacted_path).append(
        builders.trades(spark, [trade(5)]), Batch("stream", 0)
    )
    output, read_result = live_heatmap(
        stream_table(spark, compacted_path, schemas.STORED_TRADE, checkpoint),
        str(tmp_path / "cells"),
    )
    output.run(checkpoint)
    assert collect_tuples(read_result(spark).selectExpr("sum(trade_count)")) == [(4,)]

    maintenance.compact_trades(spark, sources[0], compacted_path)
    with pytest.raises(LayoutError, match="was replaced"):
        stream_table(spark, compacted_path, schemas.STORED_TRADE, checkpoint)


def test_compaction_rewrites_only_partitions_in_date_range(spark, tmp_path):
    source_table = trades_table(str(tmp_path / "trades"))
    compacted_path = tmp_path / "compact"
    source_table.append(
        builders.trades(spark, [trade(0), trade(90_000)]), Batch("stream", 0)
    )
    maintenance.compact_trades(spark, source_table.path, str(compacted_path))
    source_table.append(
        builders.trades(spark, [trade(0), trade(90_000)]), Batch("stream", 1)
    )
    files_before = set(list_data_files(compacted_path))
    compacted_df = maintenance.compact_trades(
        spark,
        source_table.path,
        str(compacted_path),
        date(2025, 3, 9),
        date(2025, 3, 10),
    )
    assert_rows_equal(
        compacted_df.selectExpr("string(trade_date)", "copies"),
        [("2025-03-09", 2), ("2025-03-10", 1)],
    )
    assert [
        "trade_date=2025-03-09" in path.parts
        for path in files_before ^ set(list_data_files(compacted_path))
    ] == [True]


def test_backfill_into_deduplicated_metrics_publishes_only_missing_windows(
    spark, tmp_path
):
    source_table = metrics_table(str(tmp_path / "metrics"))
    deduplicated_table = metrics_table(str(tmp_path / "clean"))
    source_table.append(builders.windows(spark, [window(30)] * 2), Batch("stream", 0))
    maintenance.dedupe_metrics(spark, source_table.path, deduplicated_table.path)
    inserted_df = maintenance.backfill_windows(
        builders.trades(spark, [trade(10, 7.0)]), deduplicated_table
    )
    assert collect_tuples(inserted_df.select("window_end")) == [(timestamp_at(60),)]
    assert_rows_equal(
        read_table(spark, deduplicated_table.path).select("window_end", "vwap"),
        [(timestamp_at(30), 100.0), (timestamp_at(60), 7.0)],
    )


def test_subscriber_joining_between_republishes_receives_only_the_second(
    spark, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    windows_df = builders.windows(spark, [window(30), window(60)])
    maintenance.republish_metrics(windows_df, topic)
    records_df = topic.subscribe_at_end(spark, str(tmp_path / "progress"))
    received = []
    maintenance.republish_metrics(windows_df, topic)
    Output(records_df, lambda df, batch: received.extend(df.collect())).run(
        str(tmp_path / "progress" / "stream")
    )
    assert len(received) == 2


def test_compaction_detects_row_loss_and_publishes_nothing(
    spark, sources, tmp_path, monkeypatch
):
    original_replace = SnapshotTable.replace

    def replace_with_row_loss(table, df, *args):
        return original_replace(table, df.filter("copies = 1"), *args)

    monkeypatch.setattr(SnapshotTable, "replace", replace_with_row_loss)
    with pytest.raises(maintenance.CompactionError, match="2 of the 4"):
        maintenance.compact_trades(spark, sources[0], str(tmp_path / "compact"))
    assert list_data_files(tmp_path / "compact") == []


@pytest.mark.parametrize(
    "job",
    [
        maintenance.compact_trades,
        maintenance.dedupe_metrics,
        maintenance.write_mart_history,
    ],
)
def test_job_rejects_target_overlapping_source(spark, sources, tmp_path, job):
    for target in (sources[0], f"file://{tmp_path}/"):
        with pytest.raises(ValueError, match="overlaps"):
            job(spark, sources[0], target)


def test_write_mart_history_is_idempotent(spark, sources, tmp_path):
    for _ in range(2):
        history_df = maintenance.write_mart_history(
            spark, sources[1], str(tmp_path / "history")
        )
    assert collect_tuples(history_df) == [
        ("AB", timestamp_at(300), None, 100.0, 1.0, "UP")
    ]


def test_backfill_is_idempotent_and_preserves_existing_invalid_rows(spark, tmp_path):
    table = metrics_table(str(tmp_path))
    trades_df = builders.trades(spark, [trade(10, 7.0), trade(10, symbol=None)])
    table.append(builders.windows(spark, [window(30, vwap=None)]), Batch("stream", 0))
    assert collect_tuples(
        maintenance.backfill_windows(trades_df, table).select("window_end")
    ) == [(timestamp_at(60),)]
    assert maintenance.backfill_windows(trades_df, table).isEmpty()
    assert_rows_equal(
        table.read(spark).select("window_end", "vwap"),
        [(timestamp_at(30), None), (timestamp_at(60), 7.0)],
    )


def test_bounded_backfill_skips_partial_windows(spark, tmp_path):
    trades_df = builders.trades(spark, [trade(second) for second in range(0, 300, 10)])
    inserted_df = maintenance.backfill_windows(
        trades_df,
        metrics_table(str(tmp_path)),
        since=timestamp_at(60),
        until=timestamp_at(170),
    )
    assert_rows_equal(
        inserted_df.select("window_end", "trade_count"),
        [(timestamp_at(120), 6), (timestamp_at(150), 6)],
    )


def test_records_are_accepted_or_quarantined_with_raw_bytes(spark, tmp_path):
    # The second record's value is a synthetic malformed payload.
    records_df = builders.make_records_df(
        spark,
        [
            make_record(0, trade(1, 7.0)),
            make_record(1, b"\xff\x00", record_key=b"\xfe"),
        ],
    )
    accepted_df, rejected_df = maintenance.quarantine_records(records_df, str(tmp_path))
    assert collect_tuples(accepted_df.select("record_offset", "price", "event_ts")) == [
        (0, 7.0, timestamp_at(1))
    ]
    assert collect_tuples(rejected_df) == [(0, 1, "unreadable", b"\xfe", b"\xff\x00")]


def test_incremental_merge_is_idempotent_for_out_of_order_replays(spark, tmp_path):
    bars = IncrementalBars(str(tmp_path))
    for _ in range(2):
        bars.seed(builders.trades(spark, [trade(0, 10.0), trade(3600, 5.0)]))
    increments = {
        "first": [trade(1, 20.0, 3.0), trade(90_000, 2.0)],
        "second": [trade(90_001, 4.0), trade(2, 0.0)],
    }
    for name in ("second", "first", "second"):
        bars.merge(builders.trades(spark, increments[name]), name)
    assert_rows_equal(
        bars.read(spark),
        [
            ("AB", timestamp_at(0), 2, 4.0, 70.0, 10.0, 20.0, 17.5, "updated"),
            ("AB", timestamp_at(3600), 1, 1.0, 5.0, 5.0, 5.0, 5.0, "kept"),
            ("AB", timestamp_at(90_000), 2, 2.0, 6.0, 2.0, 4.0, 3.0, "inserted"),
        ],
    )


def test_merge_rewrites_only_affected_hour_and_tracks_only_latest_batch_id(
    spark, tmp_path
):
    bars = IncrementalBars(str(tmp_path))
    bars.merge(builders.trades(spark, [trade(0), trade(3600)]), Batch("stream", 0))
    unaffected_file = list_data_files(tmp_path)[-1]
    for batch_id in (1, 2, 2, 1, 3):
        bars.merge(builders.trades(spark, [trade(1)]), Batch("stream", batch_id))
    assert list_data_files(unaffected_file.parents[1]) == [unaffected_file]
    expected = [
        (timestamp_at(0), 4, [("stream", 3)]),
        (timestamp_at(3600), 1, [("stream", 0)]),
    ]
    assert_rows_equal(
        read_table(spark, str(tmp_path)).select("hour", "trade_count", "merged"),
        expected,
    )
