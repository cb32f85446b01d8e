"""Backtest every historical signal from entry to exit, without capital constraints.

Bars are shuffled once, by symbol. Indicators, signals and chart exits don't depend on the grid
parameters, so they are computed once. Each signal then carries a short array of subsequent bars
(`path`) that covers every parameter combination, so trades can be simulated without a join.
"""

from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import DataFrame

from barmill.codes import Reason
from barmill.functions.formulas import (
    sql_array,
    with_expr_columns,
    aliased_columns,
    sql_struct,
)
from barmill.functions.trading import (
    max_holding_days_bit,
    max_chase_price,
    classify_fill,
    fill_price,
    limit_price,
    net_return,
    profit_pct,
    stop_loss_bit,
    stop_pct,
)
from barmill.operators.adjust import adjusted_candles
from barmill.operators.calendar import TradingCalendar
from barmill.operators.exits import chart_indicators, chart_reason
from barmill.operators.indicators import with_indicators
from barmill.operators.screens import (
    ATR_PCT,
    SIGNAL_STRENGTH,
    is_signal,
    signal_indicators,
)
from barmill.settings import Strategy


@dataclass(frozen=True)
class ParameterGrid:
    """Parameter values for a grid search over every combination."""

    alpha: tuple[float, ...] = (0.25, 0.5, 1.0)  # limit price offset, in ATRs
    beta: tuple[float, ...] = (1.0, 2.0, 3.0)  # stop-loss distance, in ATRs
    valid_days: tuple[int, ...] = (2, 5)
    max_hold_days: tuple[int, ...] = (10, 200)
    extra_exits: tuple[bool, ...] = (
        True,
        False,
    )  # enables the candlestick and MACD exits

    @classmethod
    def of(cls, strategy: Strategy) -> Self:
        """Create a grid containing only the strategy's own parameters."""
        return cls(
            (strategy.limit_atrs,),
            (strategy.stop_atrs,),
            (strategy.valid_trading_days,),
            (strategy.max_hold_days,),
            (True,),
        )

    def values(self, param: str) -> str:
        """Return a parameter's values as a SQL array expression."""
        return sql_array(getattr(self, param))

    def expand(self, df: DataFrame, *params: str) -> DataFrame:
        """Explode each row into one row per combination of the given parameters."""
        for name in params:
            df = with_expr_columns(df, **{name: f"explode({self.values(name)})"})
        return df


GRID_PARAMS = [field.name for field in fields(ParameterGrid)]


def backtest_signals(
    bars: DataFrame, calendar: TradingCalendar, strategy: Strategy = Strategy()
) -> DataFrame:
    """Return one trade per filled signal, using the strategy's own parameters."""
    trades = backtest_grid(bars, calendar, ParameterGrid.of(strategy), strategy)
    return trades.where("entry_date IS NOT NULL").drop(*GRID_PARAMS)


def backtest_grid(
    bars: DataFrame,
    calendar: TradingCalendar,
    grid: ParameterGrid,
    strategy: Strategy = Strategy(),
) -> DataFrame:
    """Return one row per signal and parameter combination.

    Unfilled signals have a null entry, and open trades have a null exit.
    """
    signals = _build_signal_paths(
        _collect_symbol_series(bars, calendar, strategy), grid
    )
    entries = _with_entry(grid.expand(signals, "alpha"), strategy)
    trades = _with_exits(entries, grid, strategy)
    # `valid_days` only determines whether the order fills; it doesn't change the resulting trade.
    trade_exprs = {
        "entry_date": "entry.tradedate",
        "entry_price": "entry_price / 100",
        "entry_price_hfq": "base / 100",
        "exit_date": "exit.tradedate",
        "exit_reason": "exit_reason",
        "exit_price_hfq": "exit.close / 100",
        "net_return": net_return("base", "exit.close", strategy),
    }
    is_filled = "entry.day_no - signal_no <= valid_days"
    return grid.expand(trades, "valid_days").select(
        *GRID_PARAMS,
        "symbol",
        "signal_date",
        *aliased_columns(
            **{
                name: f"IF({is_filled}, {expr}, NULL)"
                for name, expr in trade_exprs.items()
            }
        ),
    )


def compound_sequential_trades(trades: DataFrame) -> DataFrame:
    """Compound `backtest_signals` returns per symbol, skipping signals while a position is open.

    A symbol has at most one signal per day, so its trades fit in a single array.
    """
    trade_struct = "struct(entry_date, signal_date, exit_date, net_return)"
    by_symbol = trades.groupBy("symbol").agg(
        *aliased_columns(trades=f"sort_array(collect_list({trade_struct}))")
    )

    def compound(trade: str, growth: str) -> str:
        return sql_struct(
            trade=trade, growth=f"{growth} * (1 + coalesce({trade}.net_return, 0))"
        )

    previous = "element_at(chain, -1)"
    compounded_sql = f"""aggregate(trades, array({compound("trades[0]", "1")}), (chain, next) ->
        IF(next.signal_date >= {previous}.trade.exit_date,
           concat(chain, array({compound("next", f"{previous}.growth")})),
           chain))"""
    return by_symbol.selectExpr(
        "symbol", f"posexplode({compounded_sql}) AS (position, link)"
    ).selectExpr(
        "symbol",
        "position + 1 AS trade_no",
        "link.trade.signal_date",
        "link.trade.entry_date",
        "link.trade.exit_date",
        "link.trade.net_return",
        "link.growth",
    )


def _collect_symbol_series(
    bars: DataFrame, calendar: TradingCalendar, strategy: Strategy
) -> DataFrame:
    """Aggregate to one row per symbol, with arrays of its date-sorted `bars` and its `signals`."""
    indicator_bars = with_indicators(
        adjusted_candles(bars),
        *signal_indicators(strategy, max_bars=len(calendar)),
        *chart_indicators(strategy, max_bars=len(calendar)),
    )
    flagged_bars = with_expr_columns(
        indicator_bars,
        day_no=calendar.ordinal("tradedate"),
        chart_reason=chart_reason(strategy),
        is_signal=is_signal(strategy),
    )
    bar_struct = "struct(tradedate, day_no, raw_open, raw_low, ratio_num, ratio_den, close, chart_reason)"
    signal_struct = sql_struct(
        signal_date="tradedate",
        signal_no="day_no",
        bar_no="bar_no",
        atr_pct=ATR_PCT,
        ceiling=max_chase_price("raw_close", SIGNAL_STRENGTH, strategy),
        **{name: name for name in ("raw_close", "close", "range_sum", "range_bars")},
    )
    # The arrays stay small with one bar per day, and the bars are already partitioned by symbol.
    return flagged_bars.groupBy("symbol").agg(
        *aliased_columns(
            bars=f"sort_array(collect_list({bar_struct}))",
            signals=f"collect_list({signal_struct}) FILTER (WHERE is_signal)",
        )
    )


def _build_signal_paths(series: DataFrame, grid: ParameterGrid) -> DataFrame:
    """Return one row per signal, with its candidate entry bars and subsequent bars (`path`)."""
    is_below_ma = f"bar.chart_reason & {Reason.BELOW_MA20} != 0"
    flagged_series = with_expr_columns(
        series, weak=f"transform(bars, bar -> {is_below_ma})"
    )

    # After the last possible fill, any trade exits by the first close below MA20 or the hold limit.
    max_wait = max(grid.valid_days)
    max_hold = max(1, *grid.max_hold_days)
    first_below_ma = (
        f"array_position(slice(weak, bar_no + {max_wait + 1}, {max_hold}), true)"
    )
    paths = with_expr_columns(
        flagged_series.selectExpr("symbol", "bars", "weak", "inline(signals)"),
        path=f"slice(bars, bar_no + 1, {max_wait} + int(coalesce(nullif({first_below_ma}, 0), {max_hold})))",
    )
    valid_bars = f"filter(slice(path, 1, {max_wait}), bar -> bar.day_no - signal_no <= {max_wait})"
    return with_expr_columns(paths.drop("bars", "weak"), valid_bars=valid_bars)


def _with_entry(signals: DataFrame, strategy: Strategy) -> DataFrame:
    """Add the `entry` bar, the `entry_price` and the back-adjusted entry price (`base`)."""

    def classify_bar(bar: str) -> str:
        return classify_fill(
            "limit_price", "ceiling", f"{bar}.raw_open", f"{bar}.raw_low"
        )

    orders = with_expr_columns(
        signals, limit_price=limit_price("raw_close", "alpha", strategy)
    )
    entries = with_expr_columns(
        orders,
        entry=f"get(filter(valid_bars, bar -> {classify_bar('bar')} IS NOT NULL), 0)",
    )
    return with_expr_columns(
        with_expr_columns(
            entries,
            entry_price=fill_price(
                classify_bar("entry"), "limit_price", "entry.raw_open"
            ),
        ),
        base="rint(entry_price * entry.ratio_num / entry.ratio_den)",
        path="filter(path, bar -> bar.tradedate > entry.tradedate)",
    )


def _with_exits(
    entries: DataFrame, grid: ParameterGrid, strategy: Strategy
) -> DataFrame:
    """Expand each entry over the exit parameters and add its `exit` bar and `exit_reason`.

    The path is scanned once per parameter value; each combination exits at its earliest trigger.
    """
    rules = _exit_bitmasks("bar", strategy)
    trigger_exprs = {}
    for param, bitmask in rules.items():
        # Append a sentinel so that a rule that never triggers gets a position past the path's end.
        position = f"array_position(transform(path, bar -> {bitmask} > 0) || array(true), true)"
        trigger_struct = f"struct({param} AS {param}, {position} AS {param}_at)"
        trigger_exprs[f"{param}_finds"] = (
            f"transform({grid.values(param)}, {param} -> {trigger_struct})"
        )
    combinations = with_expr_columns(entries, **trigger_exprs)
    for column in trigger_exprs:
        combinations = combinations.selectExpr("*", f"inline_outer({column})")

    exit_position = f"least({', '.join(f'{param}_at' for param in rules)})"
    trades = with_expr_columns(
        combinations, exit=f"try_element_at(path, int({exit_position}))"
    )
    reason = " + ".join(_exit_bitmasks("exit", strategy).values())
    return with_expr_columns(trades, exit_reason=f"IF(exit IS NULL, NULL, {reason})")


def _exit_bitmasks(bar: str, strategy: Strategy) -> dict[str, str]:
    """Map each exit parameter to SQL for the exit reason bits it controls, evaluated on `bar`."""
    chart_bits = f"{bar}.chart_reason"
    trend_bits = Reason.BELOW_MA20 + Reason.BELOW_MID_BAND
    return {
        "beta": stop_loss_bit(
            profit_pct(f"{bar}.close", "base"), stop_pct("atr_pct", "beta", strategy)
        ),
        "max_hold_days": max_holding_days_bit(
            f"datediff({bar}.tradedate, entry.tradedate)", "max_hold_days"
        ),
        "extra_exits": f"IF(extra_exits, {chart_bits}, {chart_bits} & {trend_bits})",
    }
