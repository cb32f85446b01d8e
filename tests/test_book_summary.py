"""Tests that trading days read historical state from the previous day's book summary."""

from collections import Counter
from datetime import date

import pytest

from barmill.codes import Side, Status
from barmill.jobs import book_summary, report, screening, trading
from barmill.operators import activity
from barmill.settings import Retention
from barmill.sources.tables import (
    ACCOUNTS,
    BOOK_SUMMARY,
    HISTORY,
    HOLDINGS,
    ORDERS,
    TRADES,
)
from barmill.sources.warehouse import Warehouse, append, replace
from tests.builders import (
    LAST_DAY,
    account,
    make_df,
    order,
    series,
    weekdays,
    write_tables,
)
from tests.stops import get_table_files, unreadable

ACCOUNT_TABLES = (ACCOUNTS, HOLDINGS, ORDERS, TRADES, HISTORY)
FIRST_DAY, SECOND_DAY = weekdays(2)
PAST_DATES = [date(2024, month, 15) for month in range(1, 7)]


def trade(warehouse: Warehouse, day: date, retention: Retention = Retention()) -> dict:
    market = screening.rebuild_adjusted_bars(warehouse, as_of=day)
    summary = trading.run_trading_day(
        warehouse, market, screening.find_signals(market), retention
    )
    return {row.account_id: row for row in summary.collect()}


def snapshot_tables(warehouse: Warehouse) -> dict[str, Counter]:
    return {
        table: Counter(warehouse.read(table).collect())
        for table in (*ACCOUNT_TABLES, BOOK_SUMMARY)
    }


def assert_summary_matches_tables(warehouse: Warehouse) -> None:
    recomputed = (
        activity.to_summary_rows(table, warehouse.read(table))
        for table in activity.SUMMARISED_TABLES
    )
    expected = Counter(activity.merged(*recomputed).collect())
    assert Counter(warehouse.read(BOOK_SUMMARY).collect()) == expected


@pytest.fixture
def old_books(spark, tmp_path) -> Warehouse:
    """One account with an order, trade and close in each of six past months, plus an open order."""
    expired_buy = {"status": Status.EXPIRED, "trade_type": Side.BUY}
    seed = write_tables(
        tmp_path,
        stock_prices=series("A", [10, 10, 10]),
        account_state=[account(1)],
        pending_orders=[
            *(
                order(1, "OLD", 1.0, signal_date=day, **expired_buy)
                for day in PAST_DATES
            ),
            order(1, "A", 10.0),
        ],
        trade_history=[
            {"account_id": 1, "trade_date": day} for day in (*PAST_DATES, None)
        ],
        account_history=[
            {"account_id": 1, "nav_date": d, "total_assets": 90_000} for d in PAST_DATES
        ],
    )
    warehouse = Warehouse.scratch(spark, seed)
    trading.migrate_books(warehouse, FIRST_DAY)
    return warehouse


def test_second_day_reads_historical_partitions_only_to_apply_retention(old_books):
    assert trade(old_books, FIRST_DAY)[1].daily_pnl == 10_000
    historical_files = get_table_files(
        old_books, *activity.SUMMARISED_TABLES, months=[0, *range(202402, 202407)]
    )
    with unreadable(historical_files):
        summary = trade(
            old_books, SECOND_DAY, Retention(orders=6, history_dates=7, trade_dates=6)
        )
    assert (summary[1].n_bought, summary[1].daily_pnl) == (1, -9.5)
    for table in activity.SUMMARISED_TABLES:
        assert old_books.read(table, [202401]).isEmpty()
        assert old_books.read(table, [202402]).count() == 1
    assert_summary_matches_tables(old_books)


def test_individual_steps_read_previous_close_from_summary(old_books):
    book_summary.refresh_book_summary(old_books)
    market = screening.rebuild_adjusted_bars(old_books)
    with unreadable(
        get_table_files(
            old_books, *activity.SUMMARISED_TABLES, months=range(202401, 202407)
        )
    ):
        trading.sell(old_books, market)
        assert trading.close_accounts(old_books, market).first().daily_pnl == 10_000


def test_report_skips_historical_order_and_trade_partitions(old_books):
    def run_report(day: date) -> tuple:
        market = screening.rebuild_adjusted_bars(old_books, as_of=day)
        with unreadable(
            get_table_files(
                old_books, ORDERS, TRADES, months=[0, *range(202401, 202407)]
            )
        ):
            summary = report.write_daily_report(
                old_books, market, screening.find_signals(market)
            )
        return summary.select("n_pending", "n_trades", "daily_pnl").first()

    book_summary.refresh_book_summary(old_books)
    assert run_report(FIRST_DAY) == (1, 0, 10_000)
    trade(old_books, SECOND_DAY)
    assert run_report(SECOND_DAY) == (0, 1, 9_990.5)


def test_summary_includes_rows_appended_between_runs(spark, old_books):
    book_summary.refresh_book_summary(old_books)
    close = {"nav_date": date(2024, 6, 20), "total_assets": 70_000}
    late_rows = [{"account_id": n, **close} for n in (1, 2)]
    old_books.publish(append(HISTORY, make_df(spark, HISTORY, late_rows)))
    with unreadable(get_table_files(old_books, HISTORY, months=range(202401, 202406))):
        summary = trade(old_books, FIRST_DAY)
    assert {n: row.daily_pnl for n, row in summary.items()} == {1: 30_000, 2: 30_000}
    assert_summary_matches_tables(old_books)


def test_trading_day_with_incremental_summary_matches_full_scan(spark, awkward_dir):
    retention = Retention(orders=40, history_dates=5, trade_dates=3)
    incremental = Warehouse.scratch(spark, awkward_dir)
    full_scan = Warehouse.scratch(spark, awkward_dir)
    trade(incremental, date(2025, 5, 30), retention)
    full_scan.publish(
        *(replace(table, incremental.read(table)) for table in ACCOUNT_TABLES)
    )
    assert trade(incremental, LAST_DAY, retention) == trade(
        full_scan, LAST_DAY, retention
    )
    assert snapshot_tables(incremental) == snapshot_tables(full_scan)
    assert_summary_matches_tables(incremental)
