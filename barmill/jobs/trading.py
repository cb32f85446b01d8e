"""Account processing for a trading day, run as a single job or step by step.

Sales and fills move cash, so each is published atomically with a marker for the day it booked. A
rerun finds the marker and returns the stored result. The other steps are idempotent without one.
"""

import dataclasses
import logging
from datetime import date

from pyspark.sql import DataFrame

from barmill.codes import Side
from barmill.functions.formulas import with_expr_columns, literal, aliased_columns
from barmill.functions.months import month_number, month_of
from barmill.jobs import book_summary
from barmill.operators import activity, retention, screens
from barmill.operators.allocation import count_outcomes
from barmill.operators.books import Books
from barmill.operators.keyed import (
    materialize_for_join,
    broadcast_if_small,
    with_aggregates,
)
from barmill.operators.market import Market
from barmill.operators.orders import IS_OPEN
from barmill.operators.reports import with_row_counts
from barmill.runtime import run_concurrently, materialize, materialize_with_metrics
from barmill.settings import Retention, Strategy
from barmill.sources.tables import (
    ACCOUNTS,
    DATE_COLUMN_BY_TABLE,
    HISTORY,
    HOLDINGS,
    ORDERS,
    TRADES,
)
from barmill.sources.warehouse import (
    Warehouse,
    TableWrite,
    append,
    replace,
    replace_months,
)

log = logging.getLogger(__name__)

SALES = "sales"
ORDER_OUTCOMES = "order_outcomes"
OUTCOME_COUNTS = "order_outcome_counts"
DAY_SUMMARY = "trading_day"

_BOOK_TABLES = {
    "accounts": ACCOUNTS,
    "holdings": HOLDINGS,
    "orders": ORDERS,
    "trades": TRADES,
    "history": HISTORY,
}


def read_books(warehouse: Warehouse) -> Books:
    """Read the five account tables with the current schema.

    Missing tables are empty and missing columns are null.
    """
    return Books(
        **{name: warehouse.read(table) for name, table in _BOOK_TABLES.items()}
    )


def closing_figures(warehouse: Warehouse, market: Market) -> DataFrame:
    """Return each account's value at today's close, taking the previous close from the summary."""
    return _with_last_closes(warehouse, read_books(warehouse), market).closing_figures(
        market
    )


def read_active_orders(warehouse: Warehouse, market: Market) -> DataFrame:
    """Read the orders for the current month and for months whose summary shows an open order."""
    books, _ = _with_active_orders(warehouse, read_books(warehouse), market)
    return books.orders


def migrate_books(
    warehouse: Warehouse, opened_on: date, strategy: Strategy = Strategy()
) -> None:
    """Rewrite all five tables in the current schema, with typed orders and no unknown accounts."""
    books = read_books(warehouse).upgraded(strategy.opening_cash, opened_on)
    warehouse.publish(*_build_replace_writes(books, *_BOOK_TABLES))


def open_accounts(
    warehouse: Warehouse,
    account_ids: DataFrame,
    opened_on: date,
    strategy: Strategy = Strategy(),
) -> None:
    """Open an account with the opening cash for each `account_id` that has none yet."""
    books = read_books(warehouse).with_accounts(
        account_ids, strategy.opening_cash, opened_on
    )
    warehouse.publish(*_build_replace_writes(books, "accounts"))


def sell(warehouse: Warehouse, market: Market) -> DataFrame:
    """Book today's sales and return them."""
    if not _is_step_committed(warehouse, SALES, market):
        books = _with_last_closes(
            warehouse, _read_books_without_trades(warehouse), market
        )
        sales = materialize_for_join(books.due_sales(market))
        books = books.after_sales(sales)
        warehouse.publish(
            *_build_replace_writes(books, "accounts", "holdings"),
            append(TRADES, books.trades),
            replace(SALES, sales),
            marks=_build_step_marker(SALES, market),
        )
    return warehouse.read(SALES)


def fill_orders(warehouse: Warehouse, market: Market) -> DataFrame:
    """Book today's fills and return the outcome of every open order."""
    if not _is_step_committed(warehouse, ORDER_OUTCOMES, market):
        books, active_months = _with_active_orders(
            warehouse, _read_books_without_trades(warehouse), market
        )
        outcomes = books.order_outcomes(market)
        books = books.after_fills(outcomes, market)
        warehouse.publish(
            *_build_replace_writes(books, "accounts", "holdings"),
            replace_months(ORDERS, books.orders, active_months),
            append(TRADES, books.trades),
            replace(ORDER_OUTCOMES, outcomes),
            replace(OUTCOME_COUNTS, count_outcomes(outcomes, market.strategy)),
            marks=_build_step_marker(ORDER_OUTCOMES, market),
        )
    return warehouse.read(ORDER_OUTCOMES)


def place_orders(warehouse: Warehouse, market: Market, signals: DataFrame) -> None:
    """Expire overdue orders and place orders on today's top signals for every account."""
    picks = materialize(screens.picks(signals, market.strategy))
    books, active_months = _with_active_orders(warehouse, read_books(warehouse), market)
    warehouse.publish(
        replace_months(
            ORDERS, books.after_ordering(picks, market).orders, active_months
        )
    )


def close_accounts(warehouse: Warehouse, market: Market) -> DataFrame:
    """Close the books for today and return each account's closing metrics."""
    books = read_books(warehouse)
    current_month = _get_current_month_set(market)
    closing_metrics = materialize(closing_figures(warehouse, market))
    books = dataclasses.replace(books, history=warehouse.read(HISTORY, current_month))
    closed_books = books.after_close(closing_metrics, market)
    warehouse.publish(
        *_build_replace_writes(closed_books, "accounts", "holdings"),
        replace_months(HISTORY, closed_books.history, current_month),
    )
    return closing_metrics


def run_trading_day(
    warehouse: Warehouse,
    market: Market,
    signals: DataFrame,
    retention_policy: Retention = Retention(),
    source: str = "store",
) -> DataFrame:
    """Migrate, sell, fill, order, close and apply retention, publishing all tables atomically.

    Sales run first so that the cash and position slots they free are available to the same day's
    fills. For orders, trades and history, only the months that change or may lose a row are read
    and rewritten; the previous day's summary covers the rest. Returns one row per account, with
    counts taken before retention. The stored rows also include the bars' `source` and `n_picks`.
    """
    if not _is_step_committed(warehouse, DAY_SUMMARY, market):
        writes = _build_day_writes(warehouse, market, signals, retention_policy, source)
        warehouse.publish(*writes, marks=_build_step_marker(DAY_SUMMARY, market))
    return warehouse.read(DAY_SUMMARY).drop("source", "n_picks")


def _build_day_writes(
    warehouse: Warehouse,
    market: Market,
    signals: DataFrame,
    retention_policy: Retention,
    source: str,
) -> list[TableWrite]:
    spark = warehouse.spark
    strategy = market.strategy
    stored_books = read_books(warehouse)
    current_month = _get_current_month_set(market)
    prior_summary = book_summary.read(warehouse, in_detail=current_month)
    (account_state, account_metrics), active_months, (picks, pick_metrics), market = (
        run_concurrently(
            spark,
            lambda: materialize_with_metrics(
                stored_books.standing(prior_summary, market, retention_policy),
                n="count(*)",
            ),
            lambda: activity.get_active_months(prior_summary) | current_month,
            lambda: materialize_with_metrics(
                screens.picks(signals, strategy), n="count(*)"
            ),
            market.narrowed,
        )
    )
    active_books = dataclasses.replace(
        stored_books, orders=warehouse.read(ORDERS, active_months)
    )
    max_order_counts = with_expr_columns(
        account_state, n_orders=f"n_orders + {pick_metrics['n']}"
    )
    (books, outcomes), eviction_finder = run_concurrently(
        spark,
        lambda: _sell_and_fill(
            active_books.for_one_day(account_state, account_metrics["n"]), market
        ),
        lambda: retention.OrderEvictionFinder(
            max_order_counts, prior_summary, retention_policy.orders, active_months
        ),
    )
    # Placing orders needs the account ids, but not the post-trade cash balances.
    ordering_books = dataclasses.replace(books, accounts=account_state)
    orders, closing_metrics = run_concurrently(
        spark,
        lambda: materialize(ordering_books.after_ordering(picks, market).orders),
        lambda: materialize(_compute_closing_metrics(books, account_state, market)),
    )
    closed_books = dataclasses.replace(
        books, history=warehouse.read(HISTORY, current_month)
    )
    closed_books = closed_books.after_close(closing_metrics, market)

    oldest_orders = warehouse.read(ORDERS, eviction_finder.months - active_months)
    pruned_writes = run_concurrently(
        spark,
        lambda: _apply_retention(
            warehouse,
            replace_months(ORDERS, orders, active_months),
            eviction_finder.among(orders.unionByName(oldest_orders)),
        ),
        lambda: _apply_retention(
            warehouse,
            append(TRADES, closed_books.trades),
            closing_metrics.selectExpr(
                "account_id", "explode(old_trades) AS trade_date"
            ),
        ),
        lambda: _apply_retention(
            warehouse,
            replace_months(HISTORY, closed_books.history, current_month),
            closing_metrics.selectExpr("account_id", "explode(old_closes) AS nav_date"),
        ),
    )
    return [
        *_build_replace_writes(closed_books, "accounts", "holdings"),
        *pruned_writes,
        book_summary.build_summary_write(prior_summary, *pruned_writes),
        replace(OUTCOME_COUNTS, count_outcomes(outcomes, strategy)),
        replace(
            DAY_SUMMARY,
            _build_day_summary(closing_metrics, orders, pick_metrics["n"], source),
        ),
    ]


def _sell_and_fill(books: Books, market: Market) -> tuple[Books, DataFrame]:
    """Apply today's sales and fills, and return the updated books and the order outcomes."""
    books = books.after_sales(materialize_for_join(books.due_sales(market)))
    outcomes = books.order_outcomes(market)
    return books.after_fills(outcomes, market), outcomes


def _build_day_summary(
    closing_metrics: DataFrame, orders: DataFrame, n_picks: int, source: str
) -> DataFrame:
    return with_row_counts(closing_metrics, n_pending=orders.where(IS_OPEN)).select(
        "account_id",
        *aliased_columns(run_date="nav_date"),
        *("n_sold", "n_bought", "n_holdings", "n_pending", "n_trades"),
        *("available_cash", "total_assets", "daily_pnl"),
        *aliased_columns(source=literal(source), n_picks=f"bigint({n_picks})"),
    )


def _compute_closing_metrics(
    books: Books, account_state: DataFrame, market: Market
) -> DataFrame:
    """Return the closing metrics, with the day's trade counts and the dates retention evicts."""
    n_trades_sql = "max(earlier_trades) + count(trade_type)"
    trade_date_sql = f"IF({n_trades_sql} > 0, {market.today}, NULL)"
    return with_aggregates(
        books.closing_figures(market),
        "account_id",
        books.trades.select("account_id", "trade_type"),
        account_state.select(
            "account_id", "earlier_trades", "trades_at_risk", "history_at_risk"
        ),
        n_sold=f"count_if(trade_type = {Side.SELL})",
        n_bought=f"count_if(trade_type = {Side.BUY})",
        n_trades=n_trades_sql,
        old_trades=retention.evicted_dates_sql("max(trades_at_risk)", trade_date_sql),
        old_closes=retention.evicted_dates_sql("max(history_at_risk)", market.today),
    )


def _apply_retention(
    warehouse: Warehouse, write: TableWrite, evicted_keys: DataFrame
) -> TableWrite:
    """Extend `write` so that it also deletes the rows that match `evicted_keys`."""
    evicted_keys, metrics = materialize_with_metrics(
        evicted_keys,
        n="count(*)",
        months=f"collect_set({month_of(DATE_COLUMN_BY_TABLE[write.table])})",
    )
    if not metrics["n"]:
        return write
    extra_months = set(metrics["months"]) - write.dropped
    stored = warehouse.read(write.table, extra_months)
    # An anti join would be pushed into each union branch, exchanging `evicted_keys` once for each.
    flagged_keys = broadcast_if_small(
        with_expr_columns(evicted_keys, goes="true"), metrics["n"]
    )
    joined = stored.unionByName(write.rows).join(
        flagged_keys, evicted_keys.columns, "left"
    )
    retained = joined.where("goes IS NULL").select(*stored.columns)
    return replace_months(write.table, retained, write.dropped | extra_months)


def _with_active_orders(
    warehouse: Warehouse, books: Books, market: Market
) -> tuple[Books, set[int]]:
    """Return the books with orders limited to months that can change today, and those months."""
    active_months = activity.get_active_months(
        book_summary.read(warehouse)
    ) | _get_current_month_set(market)
    return (
        dataclasses.replace(books, orders=warehouse.read(ORDERS, active_months)),
        active_months,
    )


def _with_last_closes(warehouse: Warehouse, books: Books, market: Market) -> Books:
    """Return the books with just enough history to find each account's last close before today."""
    summary = book_summary.read(warehouse, in_detail=_get_current_month_set(market))
    return dataclasses.replace(books, history=activity.get_last_closes(summary))


def _get_current_month_set(market: Market) -> set[int]:
    return {month_number(market.day)} if market.day else set()


def _read_books_without_trades(warehouse: Warehouse) -> Books:
    """Read the books with empty `trades`, so that it holds only new trades and can be appended."""
    books = read_books(warehouse)
    return dataclasses.replace(books, trades=books.trades.limit(0))


def _build_replace_writes(books: Books, *names: str) -> list[TableWrite]:
    return [replace(_BOOK_TABLES[name], getattr(books, name)) for name in names]


def _build_step_marker(step: str, market: Market) -> dict[str, str]:
    return {step: (market.day or date.min).isoformat()}


def _is_step_committed(warehouse: Warehouse, step: str, market: Market) -> bool:
    committed_through = warehouse.mark(step, "")
    if committed_through < _build_step_marker(step, market)[step]:
        return False
    log.info("%s: already booked through %s", step, committed_through)
    return True
