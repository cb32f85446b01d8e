"""Queries for valuation, performance, the ledger, reports and retention."""

from pyspark.sql import DataFrame, SparkSession

from barmill.jobs import audit, book_summary, report, trading
from barmill.operators import (
    activity,
    ledger,
    performance,
    reports,
    retention,
    screens,
    valuation,
)
from barmill.plans.common import load_latest_market, read_stored_bars
from barmill.runtime import materialize, new_scratch_path
from barmill.settings import Retention
from barmill.sources.tables import (
    ACCOUNTS,
    HISTORY,
    HOLDINGS,
    ORDERS,
    TRADES,
    read_table,
)
from barmill.sources.warehouse import Warehouse, replace


def portfolio_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value holdings in whole lots on the latest day, with cost, P&L, holding period and advice."""
    holdings = read_table(spark, data_dir, HOLDINGS)
    return valuation.value_portfolio(holdings, load_latest_market(spark, data_dir))


def portfolio_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each account's one-day volatility, VaR, shortfall and index exposure."""
    return report.write_risk_report(Warehouse.scratch(spark, data_dir))


def symbol_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure concentration across accounts: holdings and open orders versus average volume."""
    holdings = read_table(spark, data_dir, HOLDINGS)
    orders = read_table(spark, data_dir, ORDERS)
    return valuation.compute_exposure(
        holdings, orders, load_latest_market(spark, data_dir)
    )


def account_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total P&L, Sharpe ratio, max drawdown, annual return and Calmar ratio per account."""
    accounts = read_table(spark, data_dir, ACCOUNTS)
    history = read_table(spark, data_dir, HISTORY)
    return performance.compute_performance_metrics(accounts, history)


def account_key_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's report header: latest closing figures and performance to date."""
    market = load_latest_market(spark, data_dir)
    books = trading.read_books(Warehouse.scratch(spark, data_dir))
    return books.key_figures(materialize(books.closing_figures(market)), market)


def account_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the book summary and return orders, trades and last close per account and month."""
    warehouse = Warehouse.scratch(spark, data_dir)
    book_summary.refresh_book_summary(warehouse)
    return activity.summarise_by_month(book_summary.read(warehouse))


def net_value_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's net asset value, running peak and drawdown by date."""
    accounts = read_table(spark, data_dir, ACCOUNTS)
    history = read_table(spark, data_dir, HISTORY)
    return performance.net_value_curve(history, accounts)


def round_trip_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each buy in the ledger to its closing sale, with holding period and net profit."""
    return ledger.match_round_trips(read_table(spark, data_dir, TRADES))


def exit_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and their outcomes by month and contributing exit rule."""
    return ledger.count_exit_reasons(read_table(spark, data_dir, TRADES))


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find position mismatches between the trade ledger and the holdings table."""
    trades = read_table(spark, data_dir, TRADES)
    holdings = read_table(spark, data_dir, HOLDINGS)
    return ledger.find_position_mismatches(trades, holdings)


def trade_ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the ledger and return the trades quarantined as incomplete or invalid."""
    warehouse = Warehouse.scratch(spark, data_dir)
    audit.audit_ledger(warehouse)
    return warehouse.read(audit.QUARANTINED_TRADES)


def ledger_daily_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each account's positions from the ledger and value them on every trading day."""
    return ledger.daily_valuation(
        read_table(spark, data_dir, TRADES), read_stored_bars(spark, data_dir)
    )


def report_pending_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List open orders per account, newest first, with the limit's discount to the signal close."""
    return reports.list_open_orders(read_table(spark, data_dir, ORDERS))


def report_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily statements and return a formatted line for every dated trade."""
    return report.write_statements(
        read_table(spark, data_dir, TRADES), new_scratch_path(spark)
    )


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily report from the current books and return a summary per account."""
    warehouse = Warehouse.scratch(spark, data_dir)
    market = load_latest_market(spark, data_dir)
    return report.write_daily_report(
        warehouse, market, screens.find_latest_signals(market)
    )


def retain_orders(
    spark: SparkSession, data_dir: str, policy: Retention = Retention()
) -> DataFrame:
    """Apply the retention policy to each account's orders, prioritizing open and newer orders."""
    retained = retention.retain_latest_orders(
        read_table(spark, data_dir, ORDERS), policy.orders
    )
    return _publish_and_read(ORDERS, retained)


def retain_account_history(
    spark: SparkSession, data_dir: str, policy: Retention = Retention()
) -> DataFrame:
    """Prune the account history to each account's most recent dates."""
    retained = retention.retain_latest_history(
        read_table(spark, data_dir, HISTORY), policy.history_dates
    )
    return _publish_and_read(HISTORY, retained)


def retain_trades(
    spark: SparkSession, data_dir: str, policy: Retention = Retention()
) -> DataFrame:
    """Prune the ledger to each account's most recent trade dates."""
    retained = retention.retain_latest_trades(
        read_table(spark, data_dir, TRADES), policy.trade_dates
    )
    return _publish_and_read(TRADES, retained)


def _publish_and_read(table: str, df: DataFrame) -> DataFrame:
    warehouse = Warehouse.scratch(df.sparkSession)
    warehouse.publish(replace(table, df))
    return warehouse.read(table)
