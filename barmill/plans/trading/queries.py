"""Queries for orders, fills, exits and daily trading jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barmill.jobs import daily, first_run, screening, trading
from barmill.operators import allocation, exits, orders, reports, screens
from barmill.operators.calendar import TradingCalendar
from barmill.operators.market import Market
from barmill.plans.common import RUN_TIME, load_latest_market, read_stored_bars
from barmill.runtime import new_scratch_path
from barmill.sources.tables import ACCOUNTS, HOLDINGS, ORDER_KEY, ORDERS, read_table
from barmill.sources.warehouse import Warehouse

_HOLDING_DETAIL_COLUMNS = ("atr_pct_buy", "buy_price_hfq")


def order_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each open order's price against the latest day's bar, ignoring available cash."""
    checked_orders = _price_check_orders(
        spark, data_dir, load_latest_market(spark, data_dir)
    )
    return checked_orders.select(*ORDER_KEY, "trade_gap", "verdict", "fill_price")


def order_quality_confirm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the history length, volume, trend and MACD checks on orders whose price was reached."""
    market = load_latest_market(spark, data_dir)
    return orders.confirm_touched_orders(
        _price_check_orders(spark, data_dir, market), market
    )


def account_buying_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's remaining buying capacity under the latest day's position limit."""
    return _capacity(spark, data_dir, load_latest_market(spark, data_dir)).drop(
        "available_cash"
    )


def order_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size each fillable order independently by inverse volatility, in whole lots."""
    market = load_latest_market(spark, data_dir)
    checked_orders = _price_check_orders(spark, data_dir, market)
    capacity = _capacity(spark, data_dir, market)
    return allocation.size_orders_independently(
        checked_orders, capacity, market.strategy
    )


def fill_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open orders that would fill, expire or be skipped on the latest day, by account and reason."""
    market = load_latest_market(spark, data_dir)
    checked_orders = _price_check_orders(spark, data_dir, market)
    capacity = _capacity(spark, data_dir, market)
    outcomes = allocation.allocate_orders(checked_orders, capacity, market.strategy)
    return allocation.count_outcomes(outcomes, market.strategy)


def order_first_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether and when each historical order would first have filled."""
    bars = read_stored_bars(spark, data_dir)
    stored_orders = read_table(spark, data_dir, ORDERS)
    outcomes = orders.with_first_fills(stored_orders, bars, TradingCalendar.of(bars))
    return outcomes.select(*ORDER_KEY, "outcome", "fill_date", "fill_price")


def holding_exit_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the six exit rules for each holding on the latest day."""
    holdings = read_table(spark, data_dir, HOLDINGS)
    return exits.compute_exit_signals(
        holdings, load_latest_market(spark, data_dir)
    ).drop("shares")


def upgrade_strategy_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the trading tables to the current schema and return accounts with a repair summary."""
    warehouse = Warehouse.scratch(spark, data_dir)
    existing_accounts = warehouse.read(ACCOUNTS).selectExpr(
        "account_id", "true AS known"
    )
    orders_missing_type = warehouse.read(ORDERS).where("trade_type IS NULL")
    trading.migrate_books(warehouse, opened_on=RUN_TIME.date())
    accounts = (
        warehouse.read(ACCOUNTS)
        .join(existing_accounts, "account_id", "left")
        .selectExpr(
            "account_id",
            "init_capital",
            "total_assets",
            "available_cash",
            "known IS NULL AS created",
        )
    )
    return reports.with_row_counts(accounts, orders_repaired=orders_missing_type)


def daily_exit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute the latest day's exits and return each sale with its account's resulting cash balance."""
    warehouse = Warehouse.scratch(spark, data_dir)
    sales = trading.sell(warehouse, load_latest_market(spark, data_dir))
    cash_balances = warehouse.read(ACCOUNTS).selectExpr(
        "account_id", "available_cash AS cash_after"
    )
    return sales.join(cash_balances, "account_id")


def daily_order_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process open orders sequentially within each account's limits and return the recorded outcomes."""
    warehouse = Warehouse.scratch(spark, data_dir)
    outcomes = trading.fill_orders(warehouse, load_latest_market(spark, data_dir))
    return outcomes.drop(*_HOLDING_DETAIL_COLUMNS)


def daily_order_book_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire overdue orders, place orders for the latest day's picks and return the order table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    market = load_latest_market(spark, data_dir)
    trading.place_orders(warehouse, market, screens.find_latest_signals(market))
    return warehouse.read(ORDERS)


def daily_account_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and return each account's end-of-day snapshot for the latest day."""
    warehouse = Warehouse.scratch(spark, data_dir)
    snapshots = trading.close_accounts(warehouse, load_latest_market(spark, data_dir))
    return snapshots.drop("n_holdings", "init_capital")


def daily_strategy_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full trading day on the stored bars and return a summary per account."""
    warehouse = Warehouse.scratch(spark, data_dir)
    market = screening.rebuild_adjusted_bars(warehouse)
    return trading.run_trading_day(
        warehouse, market, screens.find_latest_signals(market)
    )


def replay_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the last 90 trading days for accounts without history and return their daily summaries."""
    return first_run.replay_new_accounts(Warehouse.scratch(spark, data_dir))


def daily_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily pipeline (sync, validate, trade, report) and return a summary per account."""
    return daily.run_daily(spark, data_dir, new_scratch_path(spark), run_time)


def _price_check_orders(
    spark: SparkSession, data_dir: str, market: Market
) -> DataFrame:
    stored_orders = read_table(spark, data_dir, ORDERS)
    holdings = read_table(spark, data_dir, HOLDINGS)
    return orders.check_order_prices(stored_orders, holdings, market)


def _capacity(spark: SparkSession, data_dir: str, market: Market) -> DataFrame:
    accounts = read_table(spark, data_dir, ACCOUNTS)
    holdings = read_table(spark, data_dir, HOLDINGS)
    return allocation.compute_buying_capacity(accounts, holdings, market)
