"""Replay of a historical date range for accounts that have no daily history yet.

Market data and prospects (see `build_prospects`) are computed for all days at once. The only
sequential step is deciding which prospects an account can afford, which is a single fold over its
days. Trades, holdings and final order statuses are then derived from the fills with joins. Accounts
with too many holdings and open orders to fit in one row fall back to running the daily steps once
per day, since those can distribute an account of any size across tasks.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from barmill.codes import LOT_SIZE, Reason, Side, Status
from barmill.functions.exact import (
    to_cents,
    relative_change,
    to_micros,
    multiply_by_decimal,
    whole_lots,
)
from barmill.functions.formulas import with_expr_columns, aliased_columns, sql_struct
from barmill.functions.trading import OrderSizer
from barmill.operators.books import Books
from barmill.operators.keyed import (
    materialize_for_join,
    hint_shuffle_join,
    broadcast_if_small,
    upsert,
    with_aggregates,
)
from barmill.operators.market import Market
from barmill.operators.orders import IS_OPEN, PICK_TO_ORDER_COLUMNS
from barmill.operators.past_markets import HistoricalMarkets
from barmill.operators.prospects import build_prospects
from barmill.operators.reports import with_row_counts
from barmill.operators.retention import retain_latest_orders
from barmill.operators.valuation import HAS_FULL_LOT
from barmill.runtime import run_concurrently, materialize, materialize_with_metrics
from barmill.settings import Retention, Strategy
from barmill.sources.tables import HISTORY_KEY, HOLDING_KEY, ORDER_KEY

FOLDED_ROWS = 10_000
ACCOUNTS_PER_TASK = 2_000


def replay_books(books: Books, markets: HistoricalMarkets, keep: Retention) -> Books:
    """Replay the date range for accounts without history and return their materialized books.

    The ledger contains only the new trades, and the history also includes each day's `n_holdings`
    and `n_pending`. Retention is applied only where it could evict an account's open orders.
    """
    strategy = markets.strategy
    history = with_expr_columns(books.history.limit(0), n_holdings="0L", n_pending="0L")
    books = replace(books, trades=books.trades.limit(0), history=history)
    max_rows = min(
        FOLDED_ROWS, keep.orders - strategy.top_n * (strategy.valid_trading_days + 1)
    )
    account_sizes = with_row_counts(
        books.accounts, n_held=books.holdings, n_open=books.orders.where(IS_OPEN)
    )
    account_sizes, metrics = materialize_with_metrics(
        account_sizes.selectExpr(
            "account_id", f"n_held + n_open > {max_rows} AS crowded"
        ),
        n="count(*)",
        n_crowded="count_if(crowded)",
    )
    if not metrics["n_crowded"]:
        return _materialize_books(_replay_with_fold(books, markets, metrics["n"]))
    large_accounts = broadcast_if_small(
        account_sizes.where("crowded"), metrics["n_crowded"]
    )
    small_account_books = _replay_with_fold(
        books.without(large_accounts), markets, metrics["n"]
    )
    return _materialize_books(
        small_account_books.union(
            _replay_day_by_day(books.of(large_accounts), markets, keep)
        )
    )


def build_daily_summaries(books: Books, earlier_trades: DataFrame) -> DataFrame:
    """Summarise `replay_books` output per account and day; `n_trades` includes `earlier_trades`."""
    new_trades = books.trades.selectExpr(
        "account_id", "trade_date AS nav_date", "trade_type"
    )
    existing_trades = earlier_trades.selectExpr("account_id", "trade_date", "NULL")
    count_aggs = {
        "n_sold": f"count_if(trade_type = {Side.SELL})",
        "n_bought": f"count_if(trade_type = {Side.BUY})",
        "n_trades": "count(*)",
    }
    trade_counts = (
        new_trades.union(existing_trades)
        .groupBy(*HISTORY_KEY)
        .agg(*aliased_columns(**count_aggs))
    )
    daily = books.history.join(
        hint_shuffle_join(trade_counts), HISTORY_KEY, "left"
    ).fillna(0, list(count_aggs))
    return daily.select(
        "account_id",
        *aliased_columns(run_date="nav_date"),
        *("n_sold", "n_bought", "n_holdings", "n_pending", "n_trades"),
        *("available_cash", "market_value", "total_assets", "daily_pnl", "daily_ret"),
    )


def _replay_day_by_day(
    books: Books, markets: HistoricalMarkets, keep: Retention
) -> Books:
    for day in markets.span.days:
        market = Market.latest(markets.bars, markets.strategy, as_of=day)
        market.calendar = markets.calendar.through(day)
        books = books.after_sales(materialize_for_join(books.due_sales(market)))
        books = books.after_fills(books.order_outcomes(market), market)
        books = books.after_ordering(
            markets.picks.where(f"tradedate = {market.today}"), market
        )
        orders = materialize(books.orders)
        closing = with_row_counts(
            books.closing_figures(market), n_pending=orders.where(IS_OPEN)
        )
        books = books.after_close(materialize(closing), market)
        books = _materialize_books(
            replace(
                books,
                orders=retain_latest_orders(orders, keep.orders).drop("keep_rank"),
            )
        )
    return books


def _materialize_books(books: Books) -> Books:
    jobs = (partial(materialize, table) for table in vars(books).values())
    return Books(*run_concurrently(books.accounts.sparkSession, *jobs))


def _replay_with_fold(
    books: Books, markets: HistoricalMarkets, n_accounts: int
) -> Books:
    accounts = materialize(_simulate_accounts(books, markets, n_accounts))
    positions = accounts.selectExpr("account_id", "inline(positions)")
    positions = positions.select("account_id", "shares", "prospect.*")
    open_positions = positions.where(f"sale IS NULL AND {HAS_FULL_LOT}")
    lapses = accounts.selectExpr("account_id", "inline(lapses)")
    orders = materialize(
        _resolve_open_orders(
            _collect_placed_orders(books, positions, markets),
            positions,
            lapses,
            markets,
        )
    )
    final_balances = accounts.selectExpr(
        "account_id", "init_capital", "inline(slice(closes, -1, 1))"
    )
    final_balances = with_expr_columns(
        final_balances, updated_at=markets.span.day_at("day_no")
    )
    return Books(
        accounts=final_balances.select(*books.accounts.columns),
        holdings=with_expr_columns(open_positions, buy_price="fill_price").select(
            *books.holdings.columns
        ),
        orders=orders.select(*books.orders.columns),
        trades=books.trades.unionByName(
            _build_trades(positions, markets), allowMissingColumns=True
        ),
        history=_build_history(accounts, orders, markets).select(
            *books.history.columns
        ),
    )


def _simulate_accounts(
    books: Books, markets: HistoricalMarkets, n_accounts: int
) -> DataFrame:
    """Return each account's `positions`, `lapses` (orders expired for lack of cash) and `closes`.

    The prospects for the picks are sent to every task as a single array. The settings bound its
    size to days * `top_n` * `valid_trading_days`.
    """
    prospects = materialize(build_prospects(books.holdings, books.orders, markets))
    pick_prospects = prospects.where("account_id IS NULL")
    pick_bids = pick_prospects.selectExpr("prospect.bought_no AS day_no", "prospect")
    schedule = with_aggregates(
        markets.position_ratios(), "day_no", pick_bids, bids="collect_list(prospect)"
    )
    schedule = schedule.selectExpr(
        "sort_array(collect_list(struct(day_no, position_ratio, bids)))"
    )
    accounts = with_aggregates(
        books.accounts,
        "account_id",
        prospects.where("account_id IS NOT NULL"),
        held="collect_list(struct(prospect, shares)) FILTER (WHERE shares IS NOT NULL)",
        own_bids="collect_list(prospect) FILTER (WHERE shares IS NULL)",
    )
    initial_close = sql_struct(
        day_no="0",
        available_cash="available_cash",
        total_assets="total_assets",
        n_holdings="0L",
    )
    initial_state = sql_struct(
        positions="held",
        lapses="CAST(array() AS ARRAY<STRUCT<symbol: STRING, signal_date: DATE, day_no: INT>>)",
        closes=f"array({initial_close})",
    )
    final_state = f"aggregate(schedule, {initial_state}, (account, today) -> {_apply_day_sql(markets.strategy)})"
    # Account rows are small but compute-heavy, so data size must not determine the partition count.
    n_cores = accounts.sparkSession.sparkContext.defaultParallelism
    repartitioned = accounts.repartition(max(n_cores, n_accounts // ACCOUNTS_PER_TASK))
    with_schedule = repartitioned.withColumn("schedule", schedule.scalar())
    # Wrap the fold in a generator so it is evaluated once per row rather than once per field.
    simulated = with_expr_columns(
        with_schedule, course=f"explode(array({final_state}))"
    )
    return simulated.select("account_id", "init_capital", "course.*")


def _apply_day_sql(strategy: Strategy) -> str:
    """Return SQL for the `account` state after applying the sales, fills and close of `today`."""

    def sum_positions(positions: str, amount: str) -> str:
        return (
            f"aggregate({positions}, 0D, (so_far, p) -> so_far + coalesce({amount}, 0))"
        )

    prev_close = "element_at(account.closes, -1)"
    is_held = "p.prospect.gone_no > today.day_no"
    price = "get(p.prospect.closes, today.day_no - greatest(p.prospect.bought_no, 1))"

    sold_positions = "filter(account.positions, p -> p.prospect.gone_no = today.day_no)"
    gross = "p.shares * p.prospect.sale.cents_per_share"
    proceeds = sum_positions(
        sold_positions,
        f"{gross} - rint({multiply_by_decimal(gross, strategy.sell_fee)})",
    )
    open_positions = f"filter(account.positions, p -> {is_held})"
    exposure_limit = to_micros(f"{prev_close}.total_assets * today.position_ratio")
    exposure = to_micros(
        f"{sum_positions(open_positions, f'p.shares * {price}')} / 100"
    )
    initial_state = sql_struct(
        cash=f"({to_cents(f'{prev_close}.available_cash')} + {proceeds}) / 100",
        capacity=f"({exposure_limit} - {exposure}) / 1e6",
        base_budget=f"""least({strategy.position_cash},
                              {prev_close}.total_assets / {strategy.max_holdings})""",
        free_places=f"{strategy.max_holdings} - size({open_positions})",
        positions="account.positions",
        lapses="account.lapses",
    )

    whole_lot_shares = whole_lots("p.shares")
    cash = to_cents("wallet.cash")
    valued_positions = (
        f"filter(wallet.positions, p -> {is_held} AND {whole_lot_shares} >= {LOT_SIZE})"
    )
    market_value = sum_positions(
        valued_positions,
        f"{whole_lot_shares} * coalesce({price}, {to_cents('p.prospect.fill_price')})",
    )
    close = sql_struct(
        day_no="today.day_no",
        available_cash=f"{cash} / 100",
        total_assets=f"({cash} + {market_value}) / 100",
        n_holdings=f"bigint(size({valued_positions}))",
    )
    final_state = sql_struct(
        positions="wallet.positions",
        lapses="wallet.lapses",
        closes=f"concat(account.closes, array({close}))",
    )
    sorted_bids = "sort_array(concat(today.bids, filter(own_bids, bid -> bid.bought_no = today.day_no)))"
    next_state = _apply_bid_sql(strategy)
    return f"aggregate({sorted_bids}, {initial_state}, (wallet, bid) -> {next_state}, wallet -> {final_state})"


def _apply_bid_sql(strategy: Strategy) -> str:
    """Return SQL for the `wallet` state after attempting to fill the prospect `bid`."""

    def has_position(condition: str) -> str:
        return f"exists(wallet.positions, p -> p.prospect.symbol = bid.symbol AND ({condition}))"

    def update_wallet(**overrides: str) -> str:
        field_names = (
            "cash",
            "capacity",
            "base_budget",
            "free_places",
            "positions",
            "lapses",
        )
        return sql_struct(
            **{name: overrides.get(name, f"wallet.{name}") for name in field_names}
        )

    # A pick becomes an order, replacing any stored order with the same key, unless the symbol was
    # held on the signal date.
    held_at_signal = has_position("p.prospect.gone_no > bid.signal_no")
    is_open = f"""(bid.origin = 'own' OR (bid.origin = 'replaceable') = {held_at_signal})
        AND NOT {has_position("p.prospect.gone_no > today.day_no")}
        AND NOT {has_position("p.prospect.bought_no > greatest(bid.signal_no, 0)")}
        AND NOT exists(wallet.lapses, lapse -> lapse.symbol = bid.symbol
                                               AND lapse.signal_date = bid.signal_date)"""
    sizer = OrderSizer("bid", "wallet", strategy)
    gross = sizer.gross(sizer.shares)
    fee = sizer.fee(sizer.shares)
    position = sql_struct(prospect="bid", shares=sizer.shares)
    filled_state = update_wallet(
        cash=f"wallet.cash - {gross} - {fee}",
        capacity=f"wallet.capacity - {gross}",
        free_places="wallet.free_places - 1",
        positions=f"concat(wallet.positions, array({position}))",
    )
    expiry = sql_struct(
        symbol="bid.symbol", signal_date="bid.signal_date", day_no="today.day_no"
    )
    expired_state = update_wallet(lapses=f"concat(wallet.lapses, array({expiry}))")
    return f"""CASE
        WHEN {sizer.outcome} NOT IN ('filled', 'expired_cash') OR NOT ({is_open}) THEN wallet
        WHEN {sizer.outcome} = 'filled' THEN {filled_state}
        ELSE {expired_state} END"""


def _collect_placed_orders(
    books: Books, positions: DataFrame, markets: HistoricalMarkets
) -> DataFrame:
    """Upsert the new orders into the stored ones; `open_from` is the first day each key was open."""
    picks = markets.picks.selectExpr(
        f"collect_list({sql_struct(**PICK_TO_ORDER_COLUMNS)})"
    ).scalar()
    candidate_orders = books.accounts.withColumn("picks", picks).selectExpr(
        "account_id", "inline(picks)"
    )
    held_days = with_expr_columns(
        positions, day_no="explode(sequence(greatest(bought_no, 1), gone_no - 1))"
    )
    held_days = held_days.select(
        *HOLDING_KEY, *aliased_columns(signal_date=markets.span.day_at("day_no"))
    )
    orders = upsert(
        books.orders,
        candidate_orders.join(hint_shuffle_join(held_days), ORDER_KEY, "anti"),
        ORDER_KEY,
    )
    initially_open = books.orders.where(IS_OPEN).selectExpr(
        *ORDER_KEY, "1 AS open_from"
    )
    signal_no = markets.day_no("signal_date")
    return with_expr_columns(
        orders.join(hint_shuffle_join(initially_open), ORDER_KEY, "left"),
        signal_no=signal_no,
        open_from=f"IF({IS_OPEN}, coalesce(open_from, {signal_no}), NULL)",
    )


def _resolve_open_orders(
    orders: DataFrame,
    positions: DataFrame,
    lapses: DataFrame,
    markets: HistoricalMarkets,
) -> DataFrame:
    """Close each open order at its first event: a fill of its symbol, or expiry due to cash or age.

    `open_through` is the last day the order was still open at the close. A fill takes precedence
    over an expiry on the same day.
    """

    def build_event(
        day_no: str, status: Status, signal_date: str = "CAST(NULL AS DATE)"
    ) -> str:
        return sql_struct(day_no=day_no, status=str(status), signal_date=signal_date)

    fills = with_expr_columns(
        positions.where("bought_no > 0"), event=build_event("bought_no", Status.FILLED)
    )
    lapses = with_expr_columns(
        lapses, event=build_event("day_no", Status.EXPIRED, "signal_date")
    )
    events = fills.select(*HOLDING_KEY, "event").union(
        lapses.select(*HOLDING_KEY, "event")
    )
    events = events.groupBy(*HOLDING_KEY).agg(
        *aliased_columns(events="collect_list(event)")
    )
    n_days = len(markets.span)
    valid_days = markets.strategy.valid_trading_days
    age_expiry = build_event(
        f"greatest(signal_no + {valid_days + 1}, 1)", Status.EXPIRED
    )
    matching_events = """filter(coalesce(events, array()), e -> e.day_no > signal_no
                         AND coalesce(e.signal_date = signal_date, true))"""
    resolved = with_expr_columns(
        orders.join(hint_shuffle_join(events), HOLDING_KEY, "left"),
        ending=f"array_min(concat({matching_events}, array({age_expiry})))",
    )
    return with_expr_columns(
        resolved,
        status=f"IF({IS_OPEN} AND ending.day_no <= {n_days}, ending.status, status)",
        open_through=f"least(ending.day_no - 1, {n_days})",
    ).drop("events", "ending")


def _build_trades(positions: DataFrame, markets: HistoricalMarkets) -> DataFrame:
    def fee_sql(cents_per_share: str, rate: float) -> str:
        return f"rint({multiply_by_decimal(f'shares * {cents_per_share}', rate)}) / 100"

    buy_columns = aliased_columns(
        trade_type=str(Side.BUY),
        trade_date="buy_date",
        price="fill_price",
        reason=str(Reason.ORDER_FILLED),
        fee=fee_sql(to_cents("fill_price"), markets.strategy.buy_fee),
    )
    sell_columns = aliased_columns(
        trade_type=str(Side.SELL),
        trade_date=markets.span.day_at("gone_no"),
        price="sale.price",
        reason="sale.reason",
        pnl_pct="sale.pnl_pct",
        fee=fee_sql("sale.cents_per_share", markets.strategy.sell_fee),
    )
    buys = positions.where("bought_no > 0").select(*HOLDING_KEY, "shares", *buy_columns)
    sells = positions.where("sale IS NOT NULL").select(
        *HOLDING_KEY, "shares", *sell_columns
    )
    return buys.unionByName(sells, allowMissingColumns=True)


def _build_history(
    accounts: DataFrame, orders: DataFrame, markets: HistoricalMarkets
) -> DataFrame:
    open_order_days = orders.where("open_from <= open_through").selectExpr(
        "account_id", "explode(sequence(open_from, open_through)) AS day_no"
    )
    pending_counts = open_order_days.groupBy("account_id", "day_no").agg(
        *aliased_columns(n_pending="count(*)")
    )
    prev_total_cents = to_cents("IF(n = 1, init_capital, closes[n - 1].total_assets)")
    day_struct = sql_struct(close="closes[n]", previous=prev_total_cents)
    daily_rows = (
        f"inline(transform(sequence(1, {len(markets.span)}), n -> {day_struct}))"
    )
    closes = accounts.selectExpr("account_id", daily_rows).select(
        "account_id", "close.*", "previous"
    )
    total_cents = to_cents("total_assets")
    return with_expr_columns(
        closes.join(
            hint_shuffle_join(pending_counts), ["account_id", "day_no"], "left"
        ),
        nav_date=markets.span.day_at("day_no"),
        market_value=f"({total_cents} - {to_cents('available_cash')}) / 100",
        daily_pnl=f"({total_cents} - previous) / 100",
        daily_ret=f"IF(previous > 0, rint({relative_change(total_cents, 'previous', 10_000)}) / 10000, 0)",
        n_pending="coalesce(n_pending, 0)",
    )
