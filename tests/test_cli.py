"""End-to-end CLI tests, from feed frame ingestion to dashboard queries."""

import json
import shlex

import pytest

from tests.builders import FileStreamSource, make_feed_frame, payload, trade
from tickloom import schemas
from tickloom.cli import main
from tickloom.sources.catalog import create_namespace
from tickloom.sources.topics import FolderTopic


@pytest.fixture
def tickloom(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns the exit code and stdout lines."""

    def run_command(command):
        exit_code = main(
            [arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)], spark
        )
        return exit_code, capsys.readouterr().out.splitlines()

    return run_command


def test_commands_chain_end_to_end(tickloom, tmp_path):
    def run_json(command):
        exit_code, lines = tickloom(command)
        assert exit_code == 0
        return [json.loads(line) for line in lines]

    FileStreamSource(tmp_path / "frames", schemas.FRAME).add(
        *(make_feed_frame(step, payload(30 * step, p=100 + step)) for step in range(9))
    )
    run_json(
        "ingest --frames @frames --topic @topic --rejects @rejects --checkpoint @ingest --catch-up"
    )
    statuses = run_json(
        "stream --source @topic --trades @trades --metrics @metrics --checkpoint @stream --catch-up"
    )
    assert [status["input_rows"] for status in statuses] == [9, 9]

    table_args = "--trades @trades --metrics @metrics"
    assert [
        mart["row_count"] for mart in run_json(f"refresh {table_args} --marts @marts")
    ] == [1, 1, 1]
    assert len(run_json(f"check {table_args} --marts @marts")) == 13
    assert run_json("answer ohlcv --marts @marts --symbol ab")[0]["trade_count"] == 9
    assert (
        run_json("answer snapshot --marts @marts")[0]["alerts"][0]["price_change_pct"]
        == 4.9505
    )
    assert (
        tickloom("alerts --marts @marts --report @report")[1][1]
        == "📈 AB         | +4.9505% | VWAP: 105.5000"
    )

    run_json(
        "follow movers --source @metrics --table @live/mart_top_movers --checkpoint @movers --catch-up"
    )
    run_json(
        "follow bars --source @trades --table @live/mart_ohlcv_1h --checkpoint @bars --catch-up"
    )
    run_json(
        "follow heatmap --source @trades --table @live/mart_volume_heatmap --checkpoint @heatmap --catch-up"
    )
    for request in ("top-movers", "ohlcv --symbol ab", "heatmap"):
        assert (
            run_json(f"answer {request} --marts @live")
            == run_json(f"answer {request} --marts @marts")
            != []
        )

    assert run_json(f"backfill {table_args} --until 2025-03-09T00:04:00") == [
        {"inserted": 1}
    ]
    assert run_json(f"backfill {table_args}") == [{"inserted": 2}]


def test_maintenance_and_sql_commands_with_connector_backed_trades(
    spark, tickloom, tmp_path
):
    FileStreamSource(tmp_path / "topic").send(
        trade(1), trade(1), trade(200), trade(2, price=0.0)
    )
    table_args = "--trades connector:orc?path=@orc --metrics @metrics"
    tickloom(f"stream --source @topic {table_args} --checkpoint @run --catch-up")
    assert spark.read.orc(str(tmp_path / "orc")).count() == 4
    tickloom(f"refresh {table_args} --marts @marts")
    assert tickloom(
        f"sql {table_args} --marts @marts 'select trade_count from mart_ohlcv_1h'"
    )[1] == ['{"trade_count":3}']
    assert tickloom("quarantine --source @topic --target @judged")[1] == [
        '{"reason":"bad_price","count":1}'
    ]

    tickloom("republish --metrics @metrics --topic @updates")
    assert FolderTopic(str(tmp_path / "updates")).read(spark).count() == 2
    for _ in range(2):
        tickloom("dedupe --metrics @metrics --target @clean")
    assert tickloom("superseded --table @clean")[1] == [
        f"{tmp_path}/clean/generation-0000000000"
    ]


def test_warehouse_commands_accept_catalog_names(spark, tickloom, tmp_path):
    for namespace in ("cli_raw", "cli_models"):
        create_namespace(spark, namespace, str(tmp_path / namespace))
    FileStreamSource(tmp_path / "topic").send(trade(1), trade(1), trade(90_000))
    table_args = (
        "--trades catalog:cli_raw.raw_trades --metrics catalog:cli_raw.raw_metrics"
    )
    warehouse_args = "--raw cli_raw"
    tickloom(f"stream --source @topic {table_args} --checkpoint @run --catch-up")
    for command in ("publish", "repair", "expire --before 2025-03-10", "publish"):
        assert tickloom(f"{command} {warehouse_args} --models cli_models")[0] == 0
    bars = tickloom("answer ohlcv --marts catalog:cli_models --symbol ab")[1]
    assert [json.loads(bar)["trade_count"] for bar in bars] == [1, 1]
    assert spark.table("cli_models.stg_trades").count() == 1


def test_refresh_logs_and_fails_when_source_is_missing(tickloom, caplog):
    assert tickloom("refresh --trades @absent --metrics @absent --marts @marts") == (
        1,
        [],
    )
    assert "no table of trades" in caplog.text


def test_runs_plan_by_name(spark, awkward_capture, capsys):
    assert main(["run", "alert_threshold_sweep", awkward_capture], spark) == 0
    assert len(capsys.readouterr().out.splitlines()) == 12


@pytest.mark.parametrize(
    "command",
    ["", "run nothing @", "answer ohlcv --marts @marts", "refresh --marts @marts"],
)
def test_invalid_commands_exit_with_usage_error(tickloom, command):
    with pytest.raises(SystemExit) as exc_info:
        tickloom(command)
    assert exc_info.value.code == 2
