"""Tests for the command-line interface."""

import pytest

from barmill import cli
from barmill.sources.tables import ACCOUNTS, DRAWDOWNS, HISTORY, read_table
from barmill.sources.warehouse import Warehouse, append
from tests.builders import LAST_DAY, bar, delivery, make_holding, write_tables
from tests.comparison import assert_matches_statement


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_query_writes_result_to_output_directory(spark, tiny_dir, tmp_path):
    path_args = ["--data", tiny_dir, "--output", f"{tmp_path}/out"]
    assert cli.main(["query", "market_regime", *path_args]) == 0
    assert_matches_statement(
        spark.read.parquet(f"{tmp_path}/out"), "market_regime", tiny_dir
    )


def test_settings_file_overrides_defaults(spark, awkward_dir, tmp_path):
    (tmp_path / "settings.toml").write_text("[fetched_breakout]\ntop_n = 1\n")
    path_args = ["--source", awkward_dir, "--warehouse", str(tmp_path)]
    settings_args = ["--settings", f"{tmp_path}/settings.toml"]
    cli.main(["breakout", *path_args, *settings_args, "--on", "2025-06-27"])
    assert (
        Warehouse(spark, str(tmp_path)).read("breakout_reports/2025-06-27").count() == 1
    )


def test_unknown_setting_is_rejected(tmp_path, capsys):
    (tmp_path / "settings.toml").write_text("[strategy]\ntopn = 1\n")
    with pytest.raises(SystemExit):
        cli.main(
            [
                "daily",
                "--source=a",
                "--warehouse=b",
                f"--settings={tmp_path}/settings.toml",
            ]
        )
    assert "topn" in capsys.readouterr().err


def test_daily_run_fails_without_bars(empty_dir, tmp_path):
    assert cli.main(["daily", "--source", empty_dir, "--warehouse", str(tmp_path)]) == 1


def test_opening_accounts_is_idempotent(spark, empty_dir, tmp_path):
    for account_ids in (["1", "2"], ["2", "3", "3"]):
        cli.main(
            ["open", *account_ids, "--source", empty_dir, "--warehouse", str(tmp_path)]
        )
    accounts = (
        Warehouse(spark, str(tmp_path))
        .read(ACCOUNTS)
        .select("account_id", "available_cash")
    )
    assert sorted(accounts.collect()) == [(1, 100_000), (2, 100_000), (3, 100_000)]


def test_detached_warehouse_does_not_read_source_files(spark, tiny_dir, tmp_path):
    history = read_table(spark, tiny_dir, HISTORY)
    Warehouse(spark, str(tmp_path), tiny_dir).publish(append(HISTORY, history.limit(0)))
    assert cli.main(["detach", "--warehouse", str(tmp_path)]) == 0
    detached = Warehouse(spark, str(tmp_path)).read(HISTORY)
    assert all(str(tmp_path) in file for file in detached.inputFiles())
    assert detached.count() == history.count()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("sync", "stock_prices"),
        ("resync", "synced_months"),
        ("signals", "screened_bar_checksums"),
        ("versions", "bar_versions"),
        ("audit", "trade_fault_counts"),
        ("risk", f"reports/{LAST_DAY}/risk"),
        ("summaries", "bar_profiles"),
    ],
)
def test_job_command_publishes_its_table(spark, tmp_path, job, table):
    source = write_tables(
        tmp_path / "source",
        stock_prices=[bar("A", LAST_DAY, 1.0)],
        trade_calendar=[{"cal_date": LAST_DAY}],
        feature_bars=[delivery(1, LAST_DAY, 2.0)],
        virtual_portfolio=[make_holding(1, "A", 1.0)],
    )
    path_args = ["--source", source, "--warehouse", str(tmp_path)]
    assert cli.main(["job", job, *path_args, "--at", "2025-07-01T10:00+08:00"]) == 0
    assert not Warehouse(spark, str(tmp_path)).read(table).isEmpty()


def test_stream_command_processes_inbox_files(spark, tiny_dir, tmp_path):
    read_table(spark, tiny_dir, HISTORY).write.parquet(f"{tmp_path}/inbox")
    path_args = [
        "--source",
        tiny_dir,
        "--warehouse",
        str(tmp_path),
        "--inbox",
        f"{tmp_path}/inbox",
    ]
    assert cli.main(["stream", "drawdowns", *path_args]) == 0
    drawdowns = Warehouse(spark, str(tmp_path)).read(DRAWDOWNS)
    assert_matches_statement(drawdowns, "stream_account_drawdown", tiny_dir)
