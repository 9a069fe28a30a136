"""Tests for the catalog-backed warehouse: cross-session visibility and recovery from failures at each write."""

import logging
import uuid
from datetime import date

import pytest

from tests import builders
from tests.builders import (
    timestamp_at,
    list_data_files,
    make_mover_windows,
    trade,
    window,
)
from tests.compare import assert_rows_equal, collect_tuples
from tickloom.jobs import refresh
from tickloom.jobs.warehouse import Warehouse
from tickloom.sources.catalog import CatalogTable, create_namespace

DAY = 86_400


@pytest.fixture
def house(spark, tmp_path):
    namespaces = {layer: f"{layer}_{uuid.uuid4().hex}" for layer in ("raw", "models")}
    for layer, name in namespaces.items():
        create_namespace(spark, name, str(tmp_path / layer))
    return Warehouse(**namespaces)


def run_with_injected_failure(
    monkeypatch, method, job, side_effect=lambda table, *args, **kwargs: None
):
    def fail(*args, **kwargs):
        side_effect(*args, **kwargs)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(CatalogTable, method, fail)
        job()


def test_new_session_sees_loads_in_views_immediately_and_in_marts_after_refresh(
    spark, house, tmp_path, caplog
):
    def read_trade_counts():
        reader = spark.newSession()
        bars = reader.table(f"{house.models}.mart_ohlcv_1h").select("trade_count")
        return reader.table(f"{house.models}.stg_trades").count(), collect_tuples(bars)

    input_dfs = builders.trades(spark, [trade(0), trade(0, 0.0)]), builders.windows(
        spark, make_mover_windows("AB", 99.0)
    )
    house.load(*input_dfs)
    house.publish(spark)
    file_count = len(list_data_files(tmp_path / "models"))
    house.load(*input_dfs)
    assert read_trade_counts() == (2, [(1,)])
    house.refresh(spark)
    assert (
        read_trade_counts() == (2, [(2,)])
        and len(list_data_files(tmp_path / "models")) == file_count
    )
    with caplog.at_level(logging.INFO, "tickloom"):
        house.spikes(spark)
    assert caplog.messages[-1] == "🚨 SPIKE DETECTED: AB -1.0000% @ 100.0000"


def test_repair_recovers_without_data_loss_after_failure_truncates_table(
    spark, house, monkeypatch
):
    original_replace = CatalogTable.replace
    versions = [window(30), window(30, vwap=1.0)]
    house.load(
        builders.trades(spark, [trade(10, 7.0)] * 2), builders.windows(spark, versions)
    )
    run_with_injected_failure(
        monkeypatch,
        "replace",
        lambda: house.repair(spark),
        lambda table, df: original_replace(table, df.limit(0)),
    )
    with pytest.raises(refresh.RefreshError, match="interrupted"):
        house.refresh(spark)
    house.load(
        builders.trades(spark, [trade(10, 7.0), trade(11, 9.0)]),
        builders.windows(spark, []),
    )
    for _ in range(2):
        house.repair(spark)
        assert_rows_equal(house.trades.read(spark).select("price"), [(7.0,), (9.0,)])
        assert_rows_equal(
            house.metrics.read(spark).select("window_end", "vwap"),
            [(timestamp_at(30), 100.0), (timestamp_at(60), 8.0)],
        )


def test_expiry_counts_trades_exactly_once_despite_failures_and_late_arrivals(
    spark, house, monkeypatch, tmp_path
):
    def load_trades(*trades):
        house.load(builders.trades(spark, list(trades)), builders.windows(spark, []))

    load_trades(
        trade(0, 2.0),
        trade(1, -1.0),
        trade(DAY - 0.001, 0.0),
        trade(DAY, 5.0),
        trade(0, 6.0, trade_time=None),
    )
    for method in ("rename", "drop_dates", "drop"):
        run_with_injected_failure(
            monkeypatch, method, lambda: house.expire(spark, date(2025, 3, 10))
        )
        load_trades(trade(2, 4.0))
    for _ in range(2):
        house.expire(spark, date(2025, 3, 10))
    house.refresh(spark)
    assert not [
        path
        for path in list_data_files(tmp_path / "raw" / "raw_trades")
        if "2025-03-09" in str(path)
    ]
    assert_rows_equal(
        house.summaries.read(spark).select("hour", "row_count"),
        [(timestamp_at(0), 5), (timestamp_at(DAY - 3600), 1)],
    )
    bars = house.model(spark, refresh.BARS).select("hour", "trade_count", "low", "vwap")
    assert_rows_equal(
        bars,
        [
            (timestamp_at(0), 4, 2.0, 3.5),
            (timestamp_at(DAY), 1, 5.0, 5.0),
            (None, 1, 6.0, 6.0),
        ],
    )


def test_catalog_rejects_unowned_tables_and_invalid_identifiers(spark, house):
    spark.range(3).write.saveAsTable(f"{house.models}.theirs")
    with pytest.raises(PermissionError):
        CatalogTable(f"{house.models}.theirs").replace(spark.range(1))
    assert spark.table(f"{house.models}.theirs").count() == 3
    with pytest.raises(ValueError):
        CatalogTable("a; drop table b")
