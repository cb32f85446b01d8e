"""Tests for strategy and ledger analyses on small datasets with hand-calculated results."""

import statistics
from datetime import date

import pytest

from barmill.codes import Side
from barmill.operators import backtest, ledger, periods, studies
from barmill.operators.calendar import TradingCalendar
from barmill.plans.accounts.queries import account_key_figures
from barmill.sources.tables import BARS, HOLDINGS, TRADES
from tests.builders import (
    LAST_DAY,
    account,
    bar,
    make_df,
    make_holding,
    series,
    weekdays,
    write_tables,
)

MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY = weekdays(5)


def test_backtest_simulates_signal_from_fill_to_exit(spark):
    # The signal fires on Wednesday. Subtracting half the ATR (0.30 / 14 / 2) gives a 10.29 limit.
    rows = series("A", [10.0] * 40 + [10.1], last=TUESDAY) + [
        bar("A", WEDNESDAY, 10.3, volume=200),
        bar("A", THURSDAY, 10.6, open=10.4, low=10.25),
        bar("A", FRIDAY, 9.0),
    ]
    bars = make_df(spark, BARS, rows)
    (trade,) = backtest.backtest_signals(bars, TradingCalendar.of(bars)).collect()
    assert trade[:-1] == (
        "A",
        WEDNESDAY,
        THURSDAY,
        10.29,
        10.29,
        FRIDAY,
        1 + 2 + 8 + 32,
        9.0,
    )
    assert trade.net_return == pytest.approx(9 * 0.999 / (10.29 * 1.0005) - 1)


def test_compounding_skips_overlapping_trades_and_stops_at_open_trade(spark):
    days = [date(2025, 1, day) for day in range(1, 10)]
    specs = [
        (0, 1, 3, 0.5),
        (2, 3, 4, 9.0),
        (3, 4, 5, -0.5),
        (6, 7, None, None),
        (7, 8, 8, 9.0),
    ]
    trades = spark.createDataFrame(
        [
            ("A", days[signal], days[entry], end and days[end], r)
            for signal, entry, end, r in specs
        ],
        "symbol STRING, signal_date DATE, entry_date DATE, exit_date DATE, net_return DOUBLE",
    )
    compounded = (
        backtest.compound_sequential_trades(trades)
        .select("trade_no", "signal_date", "growth")
        .collect()
    )
    assert compounded == [(1, days[0], 1.5), (2, days[3], 0.75), (3, days[6], 0.75)]


def test_walk_forward_selects_parameters_without_test_quarter_trades(spark):
    march, april = date(2025, 3, 3), date(2025, 4, 1)
    rows = [
        (0.5, march, march, 0.25),
        (0.5, march, march, 0.75),
        (0.5, april, april, -0.125),
        (1.0, march, march, 0.25),
        (1.0, march, march, 0.25),
        (1.0, march, april, 9.0),
    ]
    trades = spark.createDataFrame(
        rows, ["alpha", "signal_date", "exit_date", "net_return"]
    )
    trades = trades.selectExpr(
        "*", *(f"1 AS {name}" for name in backtest.GRID_PARAMS[1:])
    )
    result = studies.evaluate_walk_forward(
        trades, TradingCalendar((march, april)), min_trades=2
    )
    assert result.collect() == [(april, 0.5, 1, 1, 1, 1, 2, 0.5, 1, -0.125)]


def test_account_metrics_include_current_day_close(spark, tmp_path):
    nav_history = [(WEDNESDAY, 100_000, 0), (THURSDAY, 110_000, 0.1)]
    source_dir = write_tables(
        tmp_path,
        stock_prices=[bar("A", FRIDAY, 9.0)],
        account_state=[account(1, cash=90_000)],
        virtual_portfolio=[make_holding(1, "A", 10.0, shares=1000)],
        account_history=[
            {
                "account_id": 1,
                "nav_date": day,
                "total_assets": assets,
                "daily_ret": daily_return,
            }
            for day, assets, daily_return in nav_history
        ],
    )
    (metrics,) = account_key_figures(spark, source_dir).collect()
    assert (metrics.total_assets, metrics.daily_pnl, metrics.daily_ret) == (
        99_000,
        -11_000,
        -0.1,
    )
    assert (metrics.n_days, metrics.total_pnl, metrics.max_drawdown) == (3, -1000, 0.1)
    excess_return = -0.018 / 252
    volatility = statistics.stdev([0, 0.1, -0.1])
    assert metrics.sharpe == pytest.approx(excess_return / volatility * 252**0.5)
    assert metrics.calmar == pytest.approx((0.99 ** (252 / 3) - 1) / 0.1)


@pytest.fixture(scope="module")
def trades(spark):
    """Return a duplicated buy, its matching sell, and a second buy that is still open."""
    columns = (
        "trade_type",
        "trade_date",
        "price",
        "shares",
        "fee",
        "reason",
        "pnl_pct",
    )
    first_buy = (Side.BUY, MONDAY, 10, 200, 1, 64)
    second_buy = (Side.BUY, THURSDAY, 12, 100, 1, 64)
    rows = [
        first_buy,
        first_buy,
        (Side.SELL, WEDNESDAY, 11, 200, 2.2, 2 + 8, 10),
        second_buy,
    ]
    position_key = {"account_id": 1, "symbol": "A"}
    return make_df(
        spark, TRADES, [position_key | dict(zip(columns, row)) for row in rows]
    )


def test_round_trips(trades):
    assert sorted(ledger.match_round_trips(trades).collect()) == [
        (1, "A", MONDAY, WEDNESDAY, 200, 200, 2001, 2197.8, 196.8, 2),
        (1, "A", THURSDAY, None, 100, None, 1201, None, None, None),
    ]


def test_sell_is_counted_under_each_exit_reason(trades):
    expected = [(date(2025, 6, 1), bit, 1, 1, 1, 10, 2.2) for bit in (2, 8)]
    assert sorted(ledger.count_exit_reasons(trades).collect()) == expected


def test_reconciliation(spark, trades):
    holdings = make_df(
        spark, HOLDINGS, [make_holding(1, "A", 12.0, 300), make_holding(1, "B", 5.0)]
    )
    assert sorted(ledger.find_position_mismatches(trades, holdings).collect()) == [
        (1, "A", 100, 300, 200, "shares_differ"),
        (1, "B", 0, 100, 100, "no_trades"),
    ]


def test_suspended_position_is_valued_at_last_close(spark, trades):
    bars = make_df(
        spark, BARS, series("A", [10, 10.5, 11, 12], THURSDAY) + [bar("B", FRIDAY, 1)]
    )
    assert sorted(ledger.daily_valuation(trades, bars).collect()) == [
        (1, MONDAY, 1, 0, 0, 2000),
        (1, TUESDAY, 1, 0, 0, 2100),
        (1, THURSDAY, 1, 0, 0, 1200),
        (1, FRIDAY, 1, 0, 1, 1200),
    ]


def test_price_limit_streak_allows_half_percent_tolerance(spark):
    bars = make_df(spark, BARS, series("600000.SH", [10, 10.95, 12.05, 10.85, 11.88]))
    streaks = (
        periods.find_limit_streaks(bars)
        .select("tradedate", "direction", "streak")
        .collect()
    )
    assert streaks == [(TUESDAY, 1, 1), (WEDNESDAY, 1, 2), (THURSDAY, -1, 1)]


def test_resamples_daily_bars_to_weekly(spark):
    bars = make_df(spark, BARS, series("A", [8, 9, 12, 7, 11, 10]))
    weekly_bars = (
        periods.resample_bars(bars).where(f"period_start = '{MONDAY}'").collect()
    )
    assert weekly_bars == [
        ("A", "week", MONDAY, LAST_DAY, 5, 9, 12, 7, 10, 500, 5e5, 0.25)
    ]
