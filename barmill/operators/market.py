"""Market-level data: the latest trading day, the index trend and daily market breadth."""

from copy import copy
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame

from barmill.functions.exact import to_cents, multiply_by_decimal
from barmill.functions.formulas import with_expr_columns, literal, aliased_columns
from barmill.functions.indicators import MOVING_AVERAGE, MA_PERIOD
from barmill.functions.series import BAR_NUMBER, rolling_agg
from barmill.operators.adjust import (
    ADJUSTED_CLOSE,
    OHLC,
    adjusted_closes,
    back_and_forward_adjust,
    get_current_ratios,
)
from barmill.operators.calendar import TradingCalendar
from barmill.operators.indicators import with_indicators
from barmill.operators.keyed import forward_fill, broadcast_if_small
from barmill.operators.listings import with_board
from barmill.runtime import materialize_with_metrics
from barmill.settings import Strategy
from barmill.sources.tables import BAR_KEY

SHORT_MEAN_BARS = 5
INDEX_TRADING_DAYS = 2 * MA_PERIOD
FULL_POSITION = "1.0D"


class MarketView(Protocol):
    """The subset of the `Market` interface required by chart-based rules."""

    strategy: Strategy

    @property
    def today(self) -> str:
        """SQL expression for the as-of date."""

    def forward_bars(self, lookback_days: int) -> DataFrame:
        """Return forward-adjusted bars with `hfq_close`, in cents, for a calendar-day lookback."""


@dataclass
class Market:
    """The strategy's view of the stored bars as of their latest trading day.

    The day, the calendar and the adjustment ratios are computed lazily and cached.
    """

    bars: DataFrame
    strategy: Strategy
    n_bars: int | None = None

    @classmethod
    def latest(
        cls, bars: DataFrame, strategy: Strategy = Strategy(), as_of: date | None = None
    ) -> Self:
        """Return the market on the latest trading day, on or before `as_of` if given."""
        return cls(
            bars.where(f"tradedate <= {literal(as_of)}") if as_of else bars, strategy
        )

    @cached_property
    def calendar(self) -> TradingCalendar:
        """The calendar of all trading days."""
        return TradingCalendar.of(self.bars)

    @cached_property
    def day(self) -> date | None:
        """The latest trading day, or None if the store is empty."""
        if self._knows("calendar"):
            return self.calendar.last
        return self.bars.selectExpr("max(tradedate)").collect()[0][0]

    @cached_property
    def adjusted(self) -> DataFrame:
        """Back- and forward-adjusted bars for recent trading days. Can be set to a stored copy."""
        return self._adjusted_since(
            self._start_of_newest(self.strategy.adjusted_trading_days)
        )

    @property
    def today(self) -> str:
        """`day` as a SQL literal."""
        return literal(self.day) if self.day else "CAST(NULL AS DATE)"

    def bars_since(self, start_date: date) -> DataFrame:
        """Return the bars on or after `start_date`."""
        return self.bars.where(f"tradedate >= {literal(start_date)}")

    def narrowed(self) -> Self:
        """Return a copy with today's bars and recent index bars materialized for repeated reads.

        Older index bars are read only if there are too few recent ones to compute the trend.
        """
        is_index = f"symbol = {literal(self.strategy.index_symbol)}"
        recent = self.bars_since(self._start_of_newest(INDEX_TRADING_DAYS))
        materialized_bars, metrics = materialize_with_metrics(
            recent.where(f"tradedate = {self.today} OR {is_index}"),
            n="count(*)",
            n_of_index=f"count_if({is_index})",
        )
        market = copy(self)
        market.adjusted, market.n_bars = self.adjusted, metrics["n"]
        market._todays_bars = materialized_bars.where(f"tradedate = {self.today}")
        if metrics["n_of_index"] >= MA_PERIOD:
            market._index_bars = materialized_bars
        return market

    def closing_prices(self) -> DataFrame:
        """Return today's `raw_close` and back-adjusted `hfq_close` per symbol, in cents."""
        prices = self._todays_bars.select(
            "symbol",
            *aliased_columns(raw_close=to_cents("close"), hfq_close=ADJUSTED_CLOSE),
        )
        return (
            prices if self.n_bars is None else broadcast_if_small(prices, self.n_bars)
        )

    def forward_bars(self, lookback_days: int) -> DataFrame:
        """Return forward-adjusted bars with `hfq_close`, in cents, for a calendar-day lookback."""
        # The adjusted window spans at least as many calendar days as it has trading days.
        in_window = (
            lookback_days
            <= self.strategy.longest_lookback
            < self.strategy.adjusted_trading_days
        )
        source = (
            self._recent if in_window and not self._knows("adjusted") else self.adjusted
        )
        prices = {name: to_cents(f"qfq_{name}") for name in OHLC}
        start_date = literal(self._days_ago(lookback_days))
        return source.where(
            f"tradedate >= {start_date} AND last_ratio IS NOT NULL"
        ).select(
            *BAR_KEY,
            *aliased_columns(**prices, hfq_close=to_cents("hfq_close")),
            "volume",
        )

    def position_ratio(self) -> Column:
        """Return the maximum fraction of an account's assets that may be invested today."""
        latest_ratio = f"coalesce(max_by(position_ratio, tradedate), {FULL_POSITION})"
        return (
            _compute_index_trend(self._index_bars, self.strategy)
            .selectExpr(latest_ratio)
            .scalar()
        )

    @cached_property
    def _recent(self) -> DataFrame:
        """`adjusted` limited to the strategy's longest lookback, computed without the calendar."""
        return self._adjusted_since(self._days_ago(self.strategy.longest_lookback))

    @cached_property
    def _todays_bars(self) -> DataFrame:
        return self.bars_since(self._days_ago(0)).where(f"tradedate = {self.today}")

    @cached_property
    def _index_bars(self) -> DataFrame:
        return self.bars

    def _adjusted_since(self, start_date: date) -> DataFrame:
        recent = self.bars_since(start_date)
        older = self.bars.where(f"tradedate < {literal(start_date)}")
        return back_and_forward_adjust(recent, get_current_ratios(recent, older))

    def _days_ago(self, days: int) -> date:
        return (self.day or date.max) - timedelta(days)

    def _start_of_newest(self, trading_days: int) -> date:
        return self.calendar.newest(trading_days).first or date.max

    def _knows(self, name: str) -> bool:
        return name in vars(self)


def regime(
    bars: DataFrame, calendar: TradingCalendar, strategy: Strategy = Strategy()
) -> DataFrame:
    """Return the latest index moving averages and resulting position limit per trading day."""
    trend = with_expr_columns(
        _compute_index_trend(bars, strategy), day_no=calendar.ordinal("tradedate")
    )
    filled_trend = forward_fill(trend, ["symbol"], "day_no", len(calendar)).drop(
        *BAR_KEY
    )
    return (
        calendar.to_frame(bars.sparkSession)
        .join(filled_trend, "day_no", "left")
        .selectExpr(
            "tradedate",
            f"short_sum / {100 * SHORT_MEAN_BARS} AS ma5",
            f"long_sum / {100 * MA_PERIOD} AS ma20",
            f"coalesce(position_ratio, {FULL_POSITION}) AS position_ratio",
        )
    )


def compute_market_breadth(
    bars: DataFrame, strategy: Strategy = Strategy()
) -> DataFrame:
    """Compute daily advance, decline and above-MA20 counts and turnover, per board and for "all"."""
    stock_bars = bars.where(f"symbol != {literal(strategy.index_symbol)}")
    agg_exprs = {
        "n_bars": "count(*)",
        "n_up": "count_if(close > prev_close)",
        "n_down": "count_if(close < prev_close)",
        "n_above_ma20": "count_if(close > ma20)",
        "total_amount": f"coalesce(sum({to_cents('amount')}), 0)",
    }
    enriched_bars = with_board(
        with_indicators(adjusted_closes(stock_bars), MOVING_AVERAGE)
    )
    by_board = enriched_bars.groupBy("tradedate", "board").agg(
        *aliased_columns(**agg_exprs)
    )
    with_totals = (
        with_expr_columns(by_board, board="explode(array(board, 'all'))")
        .groupBy("tradedate", "board")
        .agg(*aliased_columns(**{name: f"sum({name})" for name in agg_exprs}))
    )
    return with_expr_columns(with_totals, total_amount="total_amount / 100")


def _compute_index_trend(bars: DataFrame, strategy: Strategy) -> DataFrame:
    """Return index bars from the 20th onward, with both rolling sums and the position ratio."""
    index_bars = adjusted_closes(
        bars.where(f"symbol = {literal(strategy.index_symbol)}")
    )
    rolling_sums = with_expr_columns(
        index_bars,
        bar_no=BAR_NUMBER,
        short_sum=rolling_agg("sum(close)", SHORT_MEAN_BARS),
        long_sum=rolling_agg("sum(close)", MA_PERIOD),
    )
    scaled_short_sum = multiply_by_decimal("short_sum", MA_PERIOD / SHORT_MEAN_BARS)
    ratio = f"""CASE
        WHEN NOT {strategy.follow_market_regime} OR {scaled_short_sum} >= long_sum THEN {FULL_POSITION}
        WHEN {scaled_short_sum} >= {multiply_by_decimal("long_sum", strategy.neutral_trend)} THEN {strategy.neutral_position}
        ELSE {strategy.weak_position} END"""
    return with_expr_columns(
        rolling_sums.where(f"bar_no >= {MA_PERIOD}"), position_ratio=ratio
    )
