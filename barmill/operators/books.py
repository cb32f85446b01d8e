"""The five account tables and the updates applied to them at each step of a trading day."""

from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce
from typing import Self

from pyspark.sql import DataFrame

from barmill.codes import Reason, Side, Status
from barmill.functions.exact import to_cents
from barmill.functions.formulas import (
    with_expr_columns,
    literal,
    aliased_columns,
    sql_struct,
)
from barmill.operators import allocation, exits, retention, valuation
from barmill.operators.activity import OF_HISTORY, OF_ORDERS, OF_TRADES
from barmill.operators.keyed import (
    insert_missing,
    broadcast_if_small,
    upsert_within,
    with_aggregates,
)
from barmill.operators.market import Market
from barmill.operators.orders import (
    expire_overdue_orders,
    create_orders,
    check_order_prices,
)
from barmill.operators.performance import compute_performance_metrics
from barmill.settings import Retention
from barmill.sources.tables import HISTORY_KEY, HOLDING_KEY, ORDER_KEY


@dataclass(frozen=True)
class Books:
    """Immutable state of all accounts. Methods return a derived DataFrame or updated `Books`."""

    accounts: DataFrame
    holdings: DataFrame
    orders: DataFrame
    trades: DataFrame
    history: DataFrame

    def of(self, account_ids: DataFrame, accounts: DataFrame | None = None) -> Self:
        """Filter every table to `account_ids`, using `accounts` as the accounts table if given."""
        books = type(self)(
            *(df.join(account_ids, "account_id", "semi") for df in vars(self).values())
        )
        return books if accounts is None else replace(books, accounts=accounts)

    def without(self, account_ids: DataFrame) -> Self:
        """Exclude `account_ids` from every table."""
        return type(self)(
            *(df.join(account_ids, "account_id", "anti") for df in vars(self).values())
        )

    def union(self, other: Self) -> Self:
        """Union each table with its counterpart in `other`, which holds different accounts."""
        table_pairs = zip(vars(self).values(), vars(other).values(), strict=True)
        return type(self)(*(left.unionByName(right) for left, right in table_pairs))

    def with_accounts(
        self, account_ids: DataFrame, opening_cash: float, opened_on: date
    ) -> Self:
        """Insert an account for each `account_id` that does not exist yet."""
        cash = literal(float(opening_cash))
        new_accounts = with_expr_columns(
            account_ids.select("account_id").distinct(),
            init_capital=cash,
            total_assets=cash,
            available_cash=cash,
            updated_at=literal(opened_on),
        )
        return replace(
            self, accounts=insert_missing(self.accounts, new_accounts, ["account_id"])
        )

    def upgraded(self, opening_cash: float, opened_on: date) -> Self:
        """Default null order types to buy and backfill accounts referenced only by other tables."""
        child_tables = (self.holdings, self.orders, self.trades, self.history)
        referenced_ids = reduce(
            DataFrame.union, (table.select("account_id") for table in child_tables)
        )
        return self.with_accounts(
            referenced_ids, opening_cash, opened_on
        )._with_typed_orders()

    def standing(
        self, summary: DataFrame, market: Market, retention_policy: Retention
    ) -> DataFrame:
        """Aggregate each account's start-of-day state from a `summary` with this month in detail.

        Each account, including backfilled ones, has `n_orders`, today's `earlier_trades` count, its
        `last_close` before today, and the trade and history dates that are eviction candidates.
        """
        today = market.today
        cash = literal(float(market.strategy.opening_cash))
        tables = (self.accounts, self.holdings.select("account_id"), summary)
        defaults = dict.fromkeys(
            ("init_capital", "total_assets", "available_cash"), cash
        )
        defaults["updated_at"] = literal(market.day or date.today())
        prior_nav_date = f"IF({OF_HISTORY} AND last_date < {today}, last_date, NULL)"

        def eviction_candidates_expr(table_filter: str, max_dates: int) -> str:
            return retention.eviction_candidates_agg(
                f"{table_filter} AND NOT last_date <=> {today}", max_dates
            )

        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tables
        )
        return combined.groupBy("account_id").agg(
            *aliased_columns(
                **{
                    name: f"coalesce(max({name}), {value})"
                    for name, value in defaults.items()
                },
                n_orders=f"sum(IF({OF_ORDERS}, n_rows, 0))",
                earlier_trades=f"sum(IF({OF_TRADES} AND last_date = {today}, n_rows, 0))",
                last_close=sql_struct(
                    nav_date=f"max({prior_nav_date})",
                    total_assets=f"max_by(last_assets, {prior_nav_date})",
                ),
                trades_at_risk=eviction_candidates_expr(
                    OF_TRADES, retention_policy.trade_dates
                ),
                history_at_risk=eviction_candidates_expr(
                    OF_HISTORY, retention_policy.history_dates
                ),
            )
        )

    def for_one_day(self, account_state: DataFrame, n_accounts: int) -> Self:
        """Return upgraded books with no trades and only each account's last close as history."""
        return replace(
            self._with_typed_orders(),
            accounts=account_state.select(*self.accounts.columns),
            trades=self.trades.limit(0),
            history=broadcast_if_small(
                account_state.select("account_id", "last_close.*"), n_accounts
            ),
        )

    def due_sales(self, market: Market) -> DataFrame:
        """Return today's sales. Only accounts with history before today are eligible to sell."""
        prior_history = self.history.where(f"nav_date < {market.today}")
        eligible_accounts = self.accounts.join(prior_history, "account_id", "left_semi")
        return exits.sales(self.holdings, eligible_accounts, market)

    def after_sales(self, sales: DataFrame) -> Self:
        """Remove the sold holdings, record the trades and credit the cash."""
        trades = with_expr_columns(
            sales.drop("gross", "net_cash"), trade_type=str(Side.SELL)
        )
        return replace(
            self,
            accounts=self._paid(sales, to_cents("net_cash")),
            holdings=self.holdings.join(sales, HOLDING_KEY, "left_anti"),
            trades=self.trades.unionByName(trades, allowMissingColumns=True),
        )

    def order_outcomes(self, market: Market) -> DataFrame:
        """Determine today's outcome for each open order."""
        return allocation.allocate_orders(
            check_order_prices(self.orders, self.holdings, market),
            allocation.compute_buying_capacity(self.accounts, self.holdings, market),
            market.strategy,
        )

    def after_fills(self, outcomes: DataFrame, market: Market) -> Self:
        """Update order statuses, add the holdings, record the trades and debit the cash."""
        fills = outcomes.where("outcome = 'filled'")
        new_holdings = with_expr_columns(
            fills, buy_date=market.today, buy_price="fill_price"
        )
        trades = fills.select(
            *HOLDING_KEY,
            "shares",
            "fee",
            *aliased_columns(
                trade_type=str(Side.BUY),
                trade_date=market.today,
                price="fill_price",
                reason=str(Reason.ORDER_FILLED),
            ),
        )
        status_updates = outcomes.where(f"new_status != {Status.PENDING}").select(
            *ORDER_KEY, "new_status"
        )
        orders = self.orders.join(status_updates, ORDER_KEY, "left")
        return replace(
            self,
            accounts=self._paid(
                fills, f"-shares * {to_cents('fill_price')} - {to_cents('fee')}"
            ),
            # Orders for symbols already held never fill, so this union cannot duplicate a key.
            holdings=self.holdings.unionByName(
                new_holdings.select(*self.holdings.columns)
            ),
            orders=with_expr_columns(
                orders, status="coalesce(new_status, status)"
            ).drop("new_status"),
            trades=self.trades.unionByName(trades, allowMissingColumns=True),
        )

    def after_ordering(self, picks: DataFrame, market: Market) -> Self:
        """Expire overdue orders and upsert orders for today's picks."""
        new_orders = create_orders(picks, self.accounts, self.holdings)
        existing_orders = expire_overdue_orders(self.orders, market)
        orders = upsert_within(
            existing_orders, new_orders, ORDER_KEY, f"signal_date = {market.today}"
        )
        return replace(self, orders=orders)

    def closing_figures(self, market: Market) -> DataFrame:
        """Compute each account's value at today's close."""
        portfolio_values = valuation.value_portfolio(self.holdings, market)
        return valuation.closing_figures(
            self.accounts, portfolio_values, self.history, market
        )

    def after_close(self, closing_values: DataFrame, market: Market) -> Self:
        """Drop holdings below one lot, update account assets and upsert today's history rows."""
        if market.day is None:
            return self
        new_history = closing_values.select(*self.history.columns)
        today_filter = f"nav_date = {market.today}"
        return replace(
            self,
            accounts=with_expr_columns(closing_values, updated_at="nav_date").select(
                *self.accounts.columns
            ),
            holdings=self.holdings.where(valuation.HAS_FULL_LOT),
            history=upsert_within(self.history, new_history, HISTORY_KEY, today_filter),
        )

    def key_figures(self, closing_values: DataFrame, market: Market) -> DataFrame:
        """Join each account's closing values to its performance metrics through today."""
        closed_books = self.after_close(closing_values, market)
        metrics = compute_performance_metrics(
            closed_books.accounts, closed_books.history, market.strategy
        )
        return closing_values.drop("init_capital").join(metrics, "account_id")

    def _with_typed_orders(self) -> Self:
        typed_orders = with_expr_columns(
            self.orders, trade_type=f"coalesce(trade_type, {Side.BUY})"
        )
        return replace(self, orders=typed_orders)

    def _paid(self, transactions: DataFrame, amount_cents: str) -> DataFrame:
        """Return the accounts with each transaction's `amount_cents` added to available cash."""
        payments = transactions.select(
            "account_id", *aliased_columns(payment=amount_cents)
        )
        cash_expr = (
            f"({to_cents('max(available_cash)')} + coalesce(sum(payment), 0)) / 100"
        )
        return with_aggregates(
            self.accounts, "account_id", payments, available_cash=cash_expr
        )
