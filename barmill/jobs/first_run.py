"""Backfill the history of new accounts by replaying the most recent trading days.

All tables are published atomically. A replayed account has history and no longer counts as new, so
a rerun creates no duplicate records.
"""

from datetime import date

from pyspark.sql import DataFrame

from barmill.functions.months import month_of
from barmill.jobs import store_facts
from barmill.jobs.trading import read_books
from barmill.operators import replay, retention
from barmill.operators.keyed import get_new_rows, broadcast_if_small
from barmill.operators.past_markets import HistoricalMarkets
from barmill.runtime import materialize_with_metrics
from barmill.settings import REPLAY_TRADING_DAYS, Retention, Strategy
from barmill.sources.tables import (
    ACCOUNTS,
    DATE_COLUMN_BY_TABLE,
    HISTORY,
    HOLDINGS,
    ORDERS,
    REPLAYED_DAYS,
    TRADES,
)
from barmill.sources.warehouse import (
    Warehouse,
    TableWrite,
    append,
    replace,
    replace_months,
)


def replay_new_accounts(
    warehouse: Warehouse,
    strategy: Strategy = Strategy(),
    keep: Retention = Retention(),
    n_days: int = REPLAY_TRADING_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """Replay the last `n_days` trading days up to `as_of` for every account without history.

    Each day is equivalent to `trading.run_trading_day` on the bars through that day. Other
    accounts' rows are unchanged. Returns one row per account and day of the latest replay. Nothing
    is published if there are no new accounts or no bars.
    """
    market = store_facts.market(warehouse, strategy, as_of)
    if replay_days := market.calendar.newest(n_days):
        markets = HistoricalMarkets(market.bars, market.calendar, replay_days, strategy)
        if writes := _build_replay_writes(warehouse, markets, keep):
            warehouse.publish(*writes)
    return warehouse.read(REPLAYED_DAYS)


def _build_replay_writes(
    warehouse: Warehouse, markets: HistoricalMarkets, keep: Retention
) -> list[TableWrite]:
    stored = read_books(warehouse)
    upgraded = stored.upgraded(markets.strategy.opening_cash, markets.span.first)
    ids_with_history = stored.history.select("account_id").distinct()
    new_accounts, metrics = materialize_with_metrics(
        get_new_rows(ids_with_history, upgraded.accounts, ["account_id"]), n="count(*)"
    )
    if not metrics["n"]:
        return []
    new_ids = broadcast_if_small(new_accounts.select("account_id"), metrics["n"])
    initial = upgraded.of(new_ids, new_accounts)
    other_books = stored.without(new_ids)
    replayed = replay.replay_books(initial, markets, keep)

    def build_replace_write(
        table: str, old_rows: DataFrame, new_rows: DataFrame
    ) -> TableWrite:
        """Replace `old_rows` with `new_rows`, rewriting only the months that contain old rows."""
        months = {
            row[0]
            for row in old_rows.selectExpr(month_of(DATE_COLUMN_BY_TABLE[table]))
            .distinct()
            .collect()
        }
        unchanged = warehouse.read(table, months).join(new_ids, "account_id", "anti")
        return replace_months(
            table, unchanged.unionByName(new_rows.select(*unchanged.columns)), months
        )

    ledger = initial.trades.unionByName(replayed.trades)
    history = retention.retain_latest_history(replayed.history, keep.history_dates)
    return [
        replace(ACCOUNTS, other_books.accounts.unionByName(replayed.accounts)),
        replace(HOLDINGS, other_books.holdings.unionByName(replayed.holdings)),
        build_replace_write(
            ORDERS,
            initial.orders,
            retention.retain_latest_orders(replayed.orders, keep.orders),
        ),
        build_replace_write(
            TRADES,
            initial.trades,
            retention.retain_latest_trades(ledger, keep.trade_dates),
        ),
        append(HISTORY, history.select(*stored.history.columns)),
        replace(REPLAYED_DAYS, replay.build_daily_summaries(replayed, initial.trades)),
    ]
