"""Tests that date-partitioned writes do not buffer a whole partition in one task's memory."""

from contextlib import ExitStack

import pytest

from tests import builders
from tests.builders import list_data_files, epoch_ms_at, window
from tickloom.jobs.maintenance import dedupe_metrics
from tickloom.session import unsorted_writes
from tickloom.sources import captures
from tickloom.sources.batches import BY_TRADE_DATE, Batch
from tickloom.sources.catalog import CatalogTable
from tickloom.sources.tables import AppendTable


@pytest.fixture
def trades(spark):
    """Return trades that alternate between two dates."""
    return spark.range(20_000).selectExpr(
        "id", f"{epoch_ms_at(0)} + id % 2 * 86400000 as trade_time"
    )


def last_write_plan(spark) -> str:
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(index).physicalPlanDescription()
        for index in reversed(range(executions.size()))
    )
    return next(plan for plan in plans if "WriteFiles" in plan)


def test_append_writes_one_file_per_date_without_sorting(spark, trades, tmp_path):
    table = AppendTable(str(tmp_path), trades.schema, BY_TRADE_DATE)
    table.append(trades, Batch("job", 0))
    assert "- Sort " not in last_write_plan(spark)
    assert len(list_data_files(tmp_path)) == 2
    assert sorted(table.read(spark).collect()) == trades.collect()


def test_catalog_table_appends_without_sorting(spark, trades, tmp_path):
    spark.sql(f"create namespace unsorted location '{tmp_path}'")
    table = CatalogTable("unsorted.trades", BY_TRADE_DATE)
    table.append(trades)
    assert "- Sort " not in last_write_plan(spark)
    assert (
        sorted(table.read(spark).select(*trades.columns).collect()) == trades.collect()
    )


def test_deduplicated_metrics_are_not_sorted_by_date(spark, tmp_path):
    capture = builders.write_capture(
        tmp_path, raw_metrics=[window(30), window(90_000), window(30)]
    )
    assert (
        dedupe_metrics(
            spark, captures.path(capture, "raw_metrics"), str(tmp_path / "target")
        ).count()
        == 2
    )
    assert "Sort [window_date" not in last_write_plan(spark)


def test_append_preserves_rows_when_partitions_exceed_writer_limit(spark, tmp_path):
    trades = spark.range(400).selectExpr(
        "id", f"{epoch_ms_at(0)} + id % 40 * 86400000 as trade_time"
    )
    table = AppendTable(str(tmp_path), trades.schema, BY_TRADE_DATE)
    table.append(trades, Batch("job", 0))
    assert len(list_data_files(tmp_path)) == 40
    assert sorted(table.read(spark).collect()) == trades.collect()


def test_overlapping_writes_keep_config_until_last_context_exits(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(unsorted_writes(spark))
        second.enter_context(unsorted_writes(spark))
        first.close()
        assert int(spark.conf.get(key)) > 1
    assert spark.conf.get(key, None) is None
