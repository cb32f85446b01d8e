"""Boundary tests for order, position sizing and exit rules."""

from datetime import timedelta

import pytest

from barmill.codes import Reason, Status
from barmill.operators import allocation, exits, orders, screens
from barmill.operators.calendar import TradingCalendar
from barmill.operators.market import Market
from barmill.settings import Strategy
from barmill.sources.tables import ACCOUNTS, BARS, HOLDINGS, ORDERS, read_table
from tests.builders import LAST_DAY, account, make_df, make_holding, order, series
from tests.comparison import STATEMENTS, assert_same_rows, rows_of, run_sql


def make_flat_market(
    spark, closes: dict[str, float], strategy: Strategy = Strategy()
) -> Market:
    bars = [
        row for symbol, close in closes.items() for row in series(symbol, [close] * 5)
    ]
    return Market.latest(make_df(spark, BARS, bars), strategy)


def signal_history(bars, strategy: Strategy = Strategy()):
    return screens.signal_history(bars, TradingCalendar.of(bars), strategy)


def run_allocation(
    spark, market, accounts, open_orders, holding_rows=(), **options
) -> dict:
    holdings = make_df(spark, HOLDINGS, holding_rows)
    checked = orders.check_order_prices(
        make_df(spark, ORDERS, open_orders), holdings, market
    )
    capacity = allocation.compute_buying_capacity(
        make_df(spark, ACCOUNTS, accounts), holdings, market
    )
    rows = allocation.allocate_orders(
        checked, capacity, market.strategy, **options
    ).collect()
    return {(row.account_id, row.symbol): row for row in rows}


def test_order_price_check_boundaries(spark):
    open_orders = [
        order(1, "A", 5.1, days_ago=2),
        order(2, "A", 5.1, days_ago=3),
        order(3, "A", 5.09, signal_close=5.0, signal_strength=2.0),
        order(4, "A", 5.09, signal_close=5.0, signal_strength=1.99),
        order(5, "A", 4.99, signal_strength=9.0),
        order(6, "A", 5.1),
        order(7, "B", 5.1),
        order(8, "A", 5.1, days_ago=0),
    ]
    holdings = make_df(spark, HOLDINGS, [make_holding(6, "A", 5.0)])
    market = make_flat_market(spark, {"A": 5.1})
    checked = orders.check_order_prices(
        make_df(spark, ORDERS, open_orders), holdings, market
    )
    assert {row.account_id: row.verdict for row in checked.collect()} == {
        1: "touch",
        2: "expired",
        3: "strong_open",
        4: "skip_no_touch",
        5: "skip_no_touch",
        6: "skip_dup",
        7: "skip_no_data",
    }


def test_lot_affordability_is_exact_to_the_cent(spark):
    accounts = [
        account(1, cash=1000.5, assets=6000),
        account(2, cash=1000.49, assets=6000),
    ]
    open_orders = [order(1, "A", 10.0), order(2, "A", 10.0)]
    result = run_allocation(
        spark, make_flat_market(spark, {"A": 10.0}), accounts, open_orders
    )
    assert result[1, "A"][3:9] == ("filled", 10.0, 100, 0.5, 0.0, Status.FILLED)
    assert result[2, "A"][3:9] == (
        "expired_cash",
        None,
        None,
        None,
        1000.49,
        Status.EXPIRED,
    )


def test_orders_late_in_long_queue_are_filled(spark):
    closes = {f"S{n:03}": 10.0 if n % 110 == 105 else 5000.0 for n in range(700)}
    open_orders = [order(1, symbol, close) for symbol, close in closes.items()]
    result = run_allocation(
        spark, make_flat_market(spark, closes), [account(1)], open_orders
    )
    filled = sorted(
        symbol for (_, symbol), row in result.items() if row.outcome == "filled"
    )
    assert filled == ["S105", "S215", "S325", "S435", "S545"]
    assert result[1, "S655"].outcome == "skip_capacity"
    assert len(result) == len(open_orders)


def test_allocation_is_independent_of_batch_size(spark, awkward_dir):
    def read_source(name):
        return read_table(spark, awkward_dir, name)

    market = Market.latest(read_source(BARS))
    checked = orders.check_order_prices(
        read_source(ORDERS), read_source(HOLDINGS), market
    )
    capacity = allocation.compute_buying_capacity(
        read_source(ACCOUNTS), read_source(HOLDINGS), market
    )
    outcomes = allocation.allocate_orders(
        checked, capacity, market.strategy, orders_per_pass=1
    )
    expected = run_sql(awkward_dir, STATEMENTS["daily_order_fills"])
    assert_same_rows(rows_of(outcomes.select(*expected[0])), expected)


def test_unconfirmed_orders_stay_pending_when_confirmation_is_enabled(spark):
    market = make_flat_market(spark, {"A": 10.0}, Strategy(confirm_fills=True))
    row = run_allocation(spark, market, [account(1)], [order(1, "A", 10.0)])[1, "A"]
    assert (row.outcome, row.new_status) == ("skip_confirm", Status.PENDING)


@pytest.mark.parametrize(
    ("latest", "follow", "ratio"),
    [(151.0, True, 1.0), (147.0, True, 0.5), (146.99, True, 0.3), (1.0, False, 1.0)],
)
def test_market_regime_limits_buying_capacity(spark, latest, follow, ratio):
    # At 147, the short moving average is exactly 0.98 times the long moving average.
    bars = make_df(spark, BARS, series("000001.SH", [151.0] * 15 + [latest] * 5))
    market = Market.latest(bars, Strategy(follow_market_regime=follow))
    accounts = make_df(spark, ACCOUNTS, [account(1)])
    holdings = make_df(spark, HOLDINGS, [])
    capacity = allocation.compute_buying_capacity(accounts, holdings, market)
    assert capacity.first().capacity == 100_000 * ratio


def test_stop_loss_and_max_holding_period_boundaries(spark):
    holding_rows = [
        make_holding(1, "A", 10.0, atr_pct_buy=0.035),
        make_holding(2, "A", 10.0, atr_pct_buy=0.0351),
        make_holding(3, "A", 9.3, buy_date=LAST_DAY - timedelta(200)),
        make_holding(4, "A", 9.3, buy_date=LAST_DAY - timedelta(199)),
        make_holding(5, "A", 99.0, buy_date=LAST_DAY),
    ]
    signals = exits.compute_exit_signals(
        make_df(spark, HOLDINGS, holding_rows), make_flat_market(spark, {"A": 9.3})
    )
    reasons = {row.account_id: row.reason for row in signals.collect()}
    assert reasons == {1: Reason.STOP_LOSS, 2: 0, 3: Reason.MAX_HOLD, 4: 0}


def test_screen_can_exclude_growth_boards(spark, awkward_dir):
    bars = read_table(spark, awkward_dir, BARS)
    all_signals = set(signal_history(bars).collect())
    filtered = set(signal_history(bars, Strategy(skip_growth_boards=True)).collect())
    assert filtered == {
        row for row in all_signals if row.symbol[:3] not in ("300", "301", "688")
    }
    assert filtered != all_signals


def test_signals_have_no_lookahead_bias(spark, awkward_dir):
    bars = read_table(spark, awkward_dir, BARS)
    cutoff = LAST_DAY - timedelta(45)
    point_in_time_signals = signal_history(bars.where(f"tradedate <= '{cutoff}'"))
    full_history_signals = signal_history(bars).where(f"signal_date <= '{cutoff}'")
    assert (
        set(point_in_time_signals.collect())
        == set(full_history_signals.collect())
        != set()
    )
