"""Point-in-time market views for a range of past days, computed in one batch.

Forward adjustment restates a symbol's earlier prices whenever its ratio changes, and rounds them
to cents. Each symbol and day therefore has its own short series, called a *view*. Views are keyed
by a struct in the `symbol` column, so single-day rules can run on all of them unchanged.
"""

from dataclasses import dataclass, replace
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame

from barmill.functions.exact import to_cents, round_to_integer
from barmill.functions.formulas import with_expr_columns, literal, aliased_columns
from barmill.functions.indicators import RELATIVE_VOLUME, VOLUME_PERIOD
from barmill.functions.symbols import is_growth_board
from barmill.operators import exits, screens
from barmill.operators.adjust import OHLC, adjusted_candles, get_latest_ratios
from barmill.operators.calendar import TradingCalendar
from barmill.operators.indicators import with_indicators
from barmill.operators.keyed import forward_fill, hint_shuffle_join
from barmill.operators.market import regime
from barmill.operators.orders import compute_confirmations
from barmill.runtime import materialize
from barmill.settings import Strategy
from barmill.sources.tables import BAR_KEY


@dataclass(frozen=True)
class HistoricalMarkets:
    """The market on each day of `span`, a non-empty suffix of `calendar`. `day_no` starts at 1."""

    bars: DataFrame
    calendar: TradingCalendar
    span: TradingCalendar
    strategy: Strategy

    def day_no(self, date_expr: str) -> str:
        """Return SQL for the ordinal of the last trading day up to a date; <= 0 before the span."""
        return f"({self.calendar.ordinal(date_expr)} - {len(self.calendar) - len(self.span)})"

    @cached_property
    def picks(self) -> DataFrame:
        """The result of `screens.picks` for each day, at most `top_n` rows per day."""
        strategy = self.strategy
        volumes = self._recent.select(*BAR_KEY, "volume")
        # Volume is never adjusted, so filtering on it first avoids building views for most days.
        volume_threshold = (
            "prior_volume" if strategy.signal_min_bars > VOLUME_PERIOD else "0"
        )
        candidates = with_indicators(volumes, RELATIVE_VOLUME).where(
            f"volume > {volume_threshold}"
        )
        if strategy.skip_growth_boards:
            candidates = candidates.where(f"NOT {is_growth_board('symbol')}")
        views = self._views(
            hint_shuffle_join(candidates.selectExpr("symbol", "tradedate AS seen_on"))
        )
        views = replace(views, strategy=replace(strategy, skip_growth_boards=False))
        signals = with_expr_columns(
            screens.find_latest_signals(views), symbol="symbol.symbol"
        )
        return materialize(screens.picks(signals.drop("kline_pattern"), strategy))

    def charts(self, symbols: DataFrame) -> DataFrame:
        """Return the latest recent bar, in cents, and its `chart_reason` per day for `symbols`.

        `is_quote` marks a same-day bar, and `confirmed` indicates whether a touched order may fill.
        """
        views = self._views(symbols)
        charts = exits.get_latest_charts(views)
        is_confirmed = "true"
        if self.strategy.confirm_fills:
            charts = charts.join(
                hint_shuffle_join(compute_confirmations(views).drop("n_bars")),
                "symbol",
                "left",
            )
            is_confirmed = "confirmation = 'confirmed'"
        return charts.select(
            "symbol.symbol",
            *("open", "low", "close", "hfq_close", "chart_reason"),
            *aliased_columns(
                day_no=self.day_no(views.today),
                is_quote=f"tradedate = {views.today}",
                confirmed=is_confirmed,
            ),
        )

    def raw_closes(self, symbols: DataFrame) -> DataFrame:
        """Return `raw_closes` for `symbols`: a map from each bar's day to its close in cents."""
        bars = self.bars.where(self.span.spans("tradedate")).join(
            symbols, "symbol", "semi"
        )
        entry = f"struct({self.day_no('tradedate')}, {to_cents('close')})"
        closes = f"map_from_entries(collect_list({entry}))"
        return bars.groupBy("symbol").agg(*aliased_columns(raw_closes=closes))

    def position_ratios(self) -> DataFrame:
        """Return the `position_ratio` for each day."""
        daily_regime = regime(self.bars, self.calendar, self.strategy).where(
            self.span.spans("tradedate")
        )
        return daily_regime.select(
            *aliased_columns(day_no=self.day_no("tradedate")), "position_ratio"
        )

    @property
    def _recent(self) -> DataFrame:
        start_date = self.span.first - timedelta(self.strategy.longest_lookback)
        return self.bars.where(f"tradedate >= {literal(start_date)}")

    @cached_property
    def _ratios(self) -> DataFrame:
        """The last known ratio and the start of the adjustment window, per symbol and day."""
        numbered_bars = with_expr_columns(
            self.bars, day_no=self.span.next_ordinal("tradedate")
        )
        daily_ratios = get_latest_ratios(numbered_bars, "day_no")
        filled_ratios = forward_fill(daily_ratios, ["symbol"], "day_no", len(self.span))
        offset = (
            len(self.calendar)
            - len(self.span)
            - self.strategy.adjusted_trading_days
            + 1
        )
        return materialize(
            filled_ratios.where("ratio_num != 0").select(
                "symbol",
                *aliased_columns(
                    seen_on=self.span.day_at("day_no"),
                    adjusted_from=self.calendar.day_at(f"day_no + {offset}"),
                    last_num="ratio_num",
                    last_den="ratio_den",
                ),
            )
        )

    def _views(self, view_keys: DataFrame) -> "_Views":
        ratios = self._ratios.join(view_keys, view_keys.columns, "semi")
        return _Views(adjusted_candles(self._recent), ratios, self.strategy)


@dataclass(frozen=True)
class _Views:
    """A `MarketView` with one series per row of `ratios`."""

    candles: DataFrame
    ratios: DataFrame
    strategy: Strategy
    today = "symbol.seen_on"

    def forward_bars(self, lookback_days: int) -> DataFrame:
        start_date = f"greatest(date_sub(seen_on, {lookback_days}), adjusted_from)"
        prices = {
            name: round_to_integer(f"{name} * last_den / last_num") for name in OHLC
        }
        return (
            self.candles.join(hint_shuffle_join(self.ratios), "symbol")
            .where(f"tradedate BETWEEN {start_date} AND seen_on")
            .select(
                *aliased_columns(
                    symbol="struct(symbol, seen_on)", **prices, hfq_close="close"
                ),
                "tradedate",
                "volume",
            )
        )
