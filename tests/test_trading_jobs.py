"""Tests for the output and idempotency of jobs that update the account tables."""

import csv
import dataclasses
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barmill.codes import Reason, Side, Status
from barmill.jobs import bar_store, daily, report, screening, sync, trading
from barmill.operators import retention
from barmill.operators.market import Market
from barmill.plans.common import RUN_TIME
from barmill.settings import Retention
from barmill.sources.tables import (
    ACCOUNTS,
    BARS,
    FEED,
    HISTORY,
    HOLDINGS,
    ORDERS,
    TRADES,
    read_table,
)
from barmill.sources.warehouse import Warehouse
from tests import awkward_market
from tests.builders import (
    LAST_DAY,
    account,
    make_arrow_table,
    bar,
    make_holding,
    order,
    series,
    weekdays,
    write_tables,
)
from tests.comparison import assert_matches_statement, assert_same_rows, rows_of
from tests.stops import get_changed_months, get_files_by_month, stopped_at

ACCOUNT_TABLES = (ACCOUNTS, HOLDINGS, ORDERS, TRADES, HISTORY)


def snapshot_tables(warehouse: Warehouse, *tables: str) -> dict[str, Counter]:
    return {table: Counter(warehouse.read(table).collect()) for table in tables}


@pytest.fixture
def small_books(spark, tmp_path) -> Warehouse:
    """Seed one account with a losing position and an order for another stock that split 2:1."""
    previous_nav = {
        "account_id": 1,
        "nav_date": LAST_DAY - timedelta(1),
        "total_assets": 100_000,
    }
    seed = write_tables(
        tmp_path,
        stock_prices=series("DOWN", [10, 10, 9])
        + [bar("NEW", LAST_DAY, 21, low=19, adjclose=42)],
        account_state=[account(1, cash=90_000)],
        virtual_portfolio=[make_holding(1, "DOWN", 10.0, shares=1000)],
        pending_orders=[order(1, "NEW", 20.0, atr_pct=0.06)],
        account_history=[{**previous_nav, "daily_ret": 0}],
    )
    return Warehouse.scratch(spark, seed)


def test_trading_day_matches_hand_calculated_results(small_books):
    market = Market.latest(small_books.read(BARS))
    trading.run_trading_day(small_books, market, screening.find_signals(market))
    # 1,000 shares sell for 9,000 less a fee of 9. Half the 20,000 budget buys 400 shares for 8,004.
    cash, assets = 90_987, 90_987 + 400 * 21
    assert snapshot_tables(small_books, *ACCOUNT_TABLES) == {
        ACCOUNTS: {(1, 100_000, assets, cash, LAST_DAY): 1},
        HOLDINGS: {(1, "NEW", LAST_DAY, 20, 40, 400, 0.06): 1},
        ORDERS: {
            (
                1,
                "NEW",
                date(2025, 6, 26),
                20,
                None,
                Side.BUY,
                Status.FILLED,
                None,
                0.06,
            ): 1
        },
        TRADES: {
            (1, "DOWN", Side.SELL, None, LAST_DAY, 9, 1000, 1 + 2 + 8, -10, 9): 1,
            (
                1,
                "NEW",
                Side.BUY,
                None,
                LAST_DAY,
                20,
                400,
                Reason.ORDER_FILLED,
                None,
                4,
            ): 1,
        },
        HISTORY: {
            (1, date(2025, 6, 26), 100_000, None, None, 0, None): 1,
            (1, LAST_DAY, assets, cash, -613, -0.0061, 8400): 1,
        },
    }


def test_individual_trading_steps_are_idempotent(small_books):
    market = Market.latest(small_books.read(BARS))

    def run_steps():
        steps = (trading.sell, trading.fill_orders, trading.close_accounts)
        results = [step(small_books, market).collect() for step in steps]
        return results, snapshot_tables(small_books, *ACCOUNT_TABLES)

    first_run = run_steps()
    assert run_steps() == first_run
    assert first_run[1][TRADES].total() == 2
    assert small_books.read(trading.OUTCOME_COUNTS).first().filled == 1


def test_trading_day_applies_retention_after_computing_summary(spark, awkward_dir):
    pruned = Warehouse.scratch(spark, awkward_dir)
    unpruned = Warehouse.scratch(spark, awkward_dir)
    market = Market.latest(pruned.read(BARS))
    signals = screening.find_signals(market)
    summary = trading.run_trading_day(pruned, market, signals, Retention(7, 3, 2))
    assert_matches_statement(summary, "daily_strategy_run", awkward_dir)
    trading.run_trading_day(unpruned, market, signals, Retention(10**6, 10**6, 10**6))
    expected = {
        ORDERS: retention.retain_latest_orders(unpruned.read(ORDERS), 7),
        HISTORY: retention.retain_latest_history(unpruned.read(HISTORY), 3),
        TRADES: retention.retain_latest_trades(unpruned.read(TRADES), 2),
    }
    for table, retained in snapshot_tables(pruned, *expected).items():
        assert retained == Counter(
            expected[table].select(*unpruned.read(table).columns).collect()
        )
        assert retained.total() < unpruned.read(table).count()


def test_migration_adds_missing_columns_and_tables(spark, tmp_path):
    old_orders = make_arrow_table(ORDERS, [order(7, "A", 1.0)])
    legacy_table = old_orders.drop_columns(["trade_type", "signal_strength", "atr_pct"])
    pq.write_table(legacy_table, tmp_path / f"{ORDERS}.parquet")
    warehouse = Warehouse.scratch(spark, str(tmp_path))
    trading.migrate_books(warehouse, LAST_DAY)
    migrated = snapshot_tables(warehouse, *ACCOUNT_TABLES)
    assert all(map(warehouse.has, ACCOUNT_TABLES))
    assert list(migrated[ORDERS]) == [
        (7, "A", date(2025, 6, 26), 1.0, None, 0, 0, None, None)
    ]
    assert list(migrated[ACCOUNTS]) == [(7, 100_000, 100_000, 100_000, LAST_DAY)]
    trading.migrate_books(warehouse, LAST_DAY + timedelta(1))
    assert snapshot_tables(warehouse, *ACCOUNT_TABLES) == migrated


def test_restarted_daily_run_matches_uninterrupted_run(spark, awkward_dir, tmp_path):
    def run(folder: str):
        return daily.run_daily(spark, awkward_dir, f"{tmp_path}/{folder}", RUN_TIME)

    for published in (False, True):
        with stopped_at(TRADES, published):
            run("stopped")
    assert_same_rows(rows_of(run("stopped")), rows_of(run("unbroken")))
    tables = (
        *ACCOUNT_TABLES,
        BARS,
        "reports/2025-06-30/orders",
        "reports/2025-06-30/trades",
    )
    resumed, baseline = (
        Warehouse(spark, f"{tmp_path}/{name}") for name in ("stopped", "unbroken")
    )
    assert snapshot_tables(resumed, *tables) == snapshot_tables(baseline, *tables)


def test_next_daily_run_continues_from_published_account_tables(
    spark, awkward_dir, tmp_path
):
    def run_and_get_assets(run_time) -> dict[int, float]:
        summary = daily.run_daily(spark, awkward_dir, str(tmp_path), run_time)
        return {row.account_id: row.total_assets for row in summary.collect()}

    on_friday = run_and_get_assets(RUN_TIME - timedelta(3))
    on_monday = run_and_get_assets(RUN_TIME)
    history = Warehouse(spark, str(tmp_path)).read(HISTORY)
    for day, assets in {"2025-06-27": on_friday, "2025-06-30": on_monday}.items():
        closing_assets = history.where(f"nav_date = '{day}'").select(
            "account_id", "total_assets"
        )
        assert dict(closing_assets.collect()) == assets
    assert on_friday != on_monday


@pytest.mark.parametrize("situation", ["broken feed", "complete store"])
def test_daily_run_uses_feed_or_falls_back_to_csv(spark, tmp_path, situation):
    tables = awkward_market.tables(seed=2)
    if situation == "broken feed":
        tables[FEED] = []
    else:
        tables[BARS].append(bar("OLD", date(1990, 1, 1), 1.0))
    reference_dir = write_tables(tmp_path / "plain", **tables)
    source_dir = write_tables(tmp_path / "source", **tables)
    if situation == "broken feed":
        Path(source_dir, f"{FEED}.parquet").write_text(
            "made-up bytes that are no Parquet file"
        )
    summary = daily.run_daily(spark, source_dir, f"{tmp_path}/warehouse", RUN_TIME)
    assert summary.first().source == ("csv" if situation == "broken feed" else "feed")
    assert_matches_statement(summary, "daily_run", reference_dir)


def test_nothing_is_traded_if_both_sources_fail(spark, small_books, tmp_path):
    assert daily.run_daily(spark, str(tmp_path), small_books.root, RUN_TIME).isEmpty()
    assert not any(map(Warehouse(spark, small_books.root).has, ACCOUNT_TABLES))


def test_failed_merge_aborts_run_without_source_fallback(spark, awkward_dir, tmp_path):
    original_merge_writes = bar_store.merge_writes

    def failing_merge_writes(warehouse, batch):
        bar_write, *other_writes = original_merge_writes(warehouse, batch)
        error_expr = f"IF('{batch.source}' = 'feed', raise_error('disk full'), true)"
        return [
            dataclasses.replace(bar_write, rows=bar_write.rows.where(error_expr)),
            *other_writes,
        ]

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="disk full"
    ):
        for loader in (bar_store, sync):
            patch.setattr(loader, "merge_writes", failing_merge_writes)
        daily.run_daily(spark, awkward_dir, str(tmp_path), RUN_TIME)
    assert not any(map(Warehouse(spark, str(tmp_path)).has, (BARS, *ACCOUNT_TABLES)))
    retry_summary = daily.run_daily(spark, awkward_dir, str(tmp_path), RUN_TIME)
    assert_matches_statement(retry_summary, "daily_run", awkward_dir)


def test_trading_day_rerun_preserves_original_source(small_books):
    market = Market.latest(small_books.read(BARS))
    for source in ("csv", "feed"):
        trading.run_trading_day(
            small_books, market, screening.find_signals(market), source=source
        )
    assert small_books.read(trading.DAY_SUMMARY).first().source == "csv"


def test_consecutive_days_keep_accounts_consistent_without_rewriting_past_months(
    spark, tmp_path
):
    january = date(2025, 1, 15)
    seed = write_tables(
        tmp_path,
        stock_prices=awkward_market.tables(seed=1)[BARS],
        account_state=[account(1)],
        pending_orders=[
            order(1, "OLD", 1.0, signal_date=january, status=Status.EXPIRED)
        ],
        trade_history=[
            {"account_id": 1, "trade_date": january, "shares": 0, "price": 1, "fee": 0}
        ],
        account_history=[
            {"account_id": 1, "nav_date": january, "total_assets": 100_000}
        ],
    )
    warehouse = Warehouse.scratch(spark, seed)
    trading.migrate_books(warehouse, january)
    files_before = {
        table: get_files_by_month(warehouse, table, [202501, 202506])
        for table in ACCOUNT_TABLES[2:]
    }
    for day in weekdays(3):
        market = screening.rebuild_adjusted_bars(warehouse, as_of=day)
        trading.run_trading_day(warehouse, market, screening.find_signals(market))
    assert all(
        get_changed_months(warehouse, *item) == [202506]
        for item in files_before.items()
    )
    nav_dates = sorted(row.nav_date for row in warehouse.read(HISTORY).collect())
    assert nav_dates == [january, *weekdays(3)]
    trades = warehouse.read(TRADES).collect()
    net_cash_flow = sum(
        t.shares * t.price * (1 if t.trade_type else -1) - t.fee for t in trades
    )
    assert net_cash_flow
    assert warehouse.read(ACCOUNTS).first().available_cash == pytest.approx(
        100_000 + net_cash_flow
    )


def test_place_orders_is_idempotent(spark, awkward_dir):
    warehouse = Warehouse.scratch(spark, awkward_dir)
    market = Market.latest(warehouse.read(BARS))
    signals = screening.find_signals(market)
    for _ in range(2):
        trading.place_orders(warehouse, market, signals)
    assert_matches_statement(
        warehouse.read(ORDERS), "daily_order_book_update", awkward_dir
    )


def test_daily_report_rerun_overwrites_previous_report(small_books):
    market = Market.latest(small_books.read(BARS))
    signals = screening.find_signals(market)
    before = report.write_daily_report(small_books, market, signals).first()
    trading.sell(small_books, market)
    after = report.write_daily_report(small_books, market, signals).first()
    assert (before.n_portfolio, before.n_trades, after.n_portfolio, after.n_trades) == (
        1,
        0,
        0,
        1,
    )
    assert small_books.read(report.get_report_table_name(market, "holdings")).isEmpty()
    nav_curve = small_books.read(
        report.get_report_table_name(market, "net_value")
    ).orderBy("nav_date")
    assert [row.net_value for row in nav_curve.collect()] == [1, 0.98991]


def test_statements_are_partitioned_by_date_and_sorted(spark, awkward_dir, tmp_path):
    trades = read_table(spark, awkward_dir, TRADES).where("trade_type < 2")
    lines = report.write_statements(trades, f"{tmp_path}/out").collect()
    for day in {line.trade_date for line in lines}:
        files = sorted(tmp_path.glob(f"out/trade_date={day}/*.csv"))
        written = [
            row
            for file in files
            for row in csv.DictReader(file.read_text().splitlines())
        ]
        expected = sorted(
            (x.account_id, x.side, x.symbol) for x in lines if x.trade_date == day
        )
        assert [
            (int(row["account_id"]), row["side"], row["symbol"]) for row in written
        ] == expected
