"""The main screen: widening Bollinger Bands and a rising moving average, volume and MACD."""

from pyspark.sql import DataFrame

from barmill.functions import candles, catalogue, macd
from barmill.functions.exact import relative_change, round_half_even
from barmill.functions.formulas import all_of, with_expr_columns, aliased_columns
from barmill.functions.indicators import (
    ATR,
    BAND_POSITION,
    STANDARD_DEVIATION,
    MOVING_AVERAGE,
    MA_PERIOD,
    MOMENTUM,
    RELATIVE_VOLUME,
    rising_indicator,
)
from barmill.functions.series import Indicator
from barmill.functions.symbols import is_growth_board
from barmill.functions.trading import limit_price
from barmill.operators.adjust import adjusted_candles, cents_to_currency
from barmill.operators.calendar import TradingCalendar
from barmill.operators.indicators import with_additional_indicators, with_indicators
from barmill.operators.market import Market, MarketView
from barmill.operators.ranking import numbered, top_n_per_group
from barmill.runtime import materialize
from barmill.settings import Strategy
from barmill.sources.tables import BAR_KEY

RANKING_ORDER = ["total_score DESC", "symbol"]
ATR_PCT = "rint(range_sum * 10000 / (range_bars * close)) / 10000"
SIGNAL_STRENGTH = round_half_even(
    f"100 * macd / close + volume_ratio + {BAND_POSITION}", 2
)

_CONDITION_INDICATORS = (
    MOVING_AVERAGE,
    STANDARD_DEVIATION,
    RELATIVE_VOLUME,
    rising_indicator("ma20"),
    rising_indicator("std20"),
)
_SQUEEZE_INDICATORS = (*_CONDITION_INDICATORS, ATR, MOMENTUM)
_CONDITIONS = {
    "vol_ok": "volume > prior_volume",
    "ma_ok": "ma20_rising",
    "band_ok": "std20_rising",
    "close_ok": "close > 0",
}
_IS_CANDIDATE = all_of([*_CONDITIONS.values(), "volume > 0"])


def signal_indicators(strategy: Strategy, max_bars: int) -> tuple[Indicator, ...]:
    """Return the indicators required by `is_signal`."""
    return (*_SQUEEZE_INDICATORS, macd.trailing(strategy.chart_lookback_days, max_bars))


def is_signal(strategy: Strategy, price_col: str = "raw_close") -> str:
    """Build a SQL predicate for bars that pass the full screen and have a positive `price_col`."""
    conditions = [
        _IS_CANDIDATE,
        f"n_bars >= {strategy.signal_min_bars}",
        "macd > macd_1",
        f"{price_col} > 0",
    ]
    if strategy.skip_growth_boards:
        conditions.append(f"NOT {is_growth_board('symbol')}")
    return all_of(conditions)


def squeeze_candidates(market: Market) -> DataFrame:
    """Return the symbols that meet the band, moving average and volume conditions today."""
    recent_bars = market.forward_bars(market.strategy.trend_lookback_days)
    enriched_bars = with_indicators(recent_bars, *_SQUEEZE_INDICATORS)
    return enriched_bars.where(
        f"tradedate = {market.today} AND {_IS_CANDIDATE}"
    ).selectExpr(
        *BAR_KEY,
        *cents_to_currency("close"),
        "volume",
        *cents_to_currency("ma20", "std20", "atr14"),
        "prior_volume",
        *cents_to_currency("close_5", "close_20"),
    )


def find_latest_signals(market: MarketView) -> DataFrame:
    """Find and price today's signals using forward-adjusted bars.

    MACD and candle patterns are computed only for symbols that pass the cheaper filters today.
    """
    strategy = market.strategy
    is_today = f"tradedate = {market.today}"
    lookback_days = signal_lookback_days(strategy) or max(
        strategy.chart_lookback_days, strategy.trend_lookback_days
    )
    trend_bars = with_indicators(
        market.forward_bars(lookback_days), *_CONDITION_INDICATORS
    )
    passes_today = f"any({is_today} AND {_IS_CANDIDATE}) OVER (PARTITION BY symbol)"
    candidates = with_expr_columns(trend_bars, is_candidate=passes_today).where(
        "is_candidate"
    )
    macd_indicator = macd.trailing(
        strategy.chart_lookback_days, max_bars=lookback_days + 1
    )
    enriched_bars = with_additional_indicators(
        candidates, ATR, MOMENTUM, macd_indicator, *_candle_indicators(strategy)
    )
    return _filter_signals(enriched_bars.where(is_today), "close", strategy)


def signal_lookback_days(strategy: Strategy) -> int | None:
    """Return a signal's lookback in days, or None if its trend may depend on older bars."""
    return (
        strategy.chart_lookback_days
        if strategy.signal_min_bars >= MA_PERIOD + 2
        else None
    )


def signal_history(
    bars: DataFrame, calendar: TradingCalendar, strategy: Strategy = Strategy()
) -> DataFrame:
    """Find all historical signals in one pass over back-adjusted bars, quoted in raw prices."""
    indicators = (
        *signal_indicators(strategy, len(calendar)),
        *_candle_indicators(strategy),
    )
    signals = _filter_signals(
        with_indicators(adjusted_candles(bars), *indicators), "raw_close", strategy
    )
    return signals.withColumnsRenamed(
        {"tradedate": "signal_date", "close": "signal_close"}
    )


def rank_signals(signals: DataFrame) -> DataFrame:
    """Add `pick_rank` to every row of a materialized `find_latest_signals` result."""
    ranked = numbered(
        signals, ["tradedate"], RANKING_ORDER, "pick_rank", n_rows=signals.count()
    )
    return ranked.select(*signals.columns, "pick_rank")


def picks(signals: DataFrame, strategy: Strategy = Strategy()) -> DataFrame:
    """Return the top N signals from `find_latest_signals` with their `pick_rank`."""
    return top_n_per_group(
        signals, ["tradedate"], RANKING_ORDER, strategy.top_n, "pick_rank"
    )


def select_daily_picks(
    history: DataFrame, strategy: Strategy = Strategy()
) -> DataFrame:
    """Return the top N signals per day from `signal_history` with their `pick_rank`."""
    return top_n_per_group(
        history, ["signal_date"], RANKING_ORDER, strategy.top_n, "pick_rank"
    )


def get_pick_streaks(
    history: DataFrame, calendar: TradingCalendar, strategy: Strategy = Strategy()
) -> DataFrame:
    """Return daily picks with the day's signal count and the symbol's consecutive days picked."""
    output_cols = ["symbol", "total_score", "planned_buy_price"]
    signals = materialize(history.select("signal_date", *output_cols))
    daily_counts = signals.groupBy("signal_date").agg(
        *aliased_columns(n_signals="count(*)")
    )
    # Gaps and islands: the day ordinal minus the row number is constant within a streak.
    pick_number = "row_number() OVER (PARTITION BY symbol ORDER BY signal_date)"
    day_ordinal = calendar.ordinal("signal_date")
    islands = with_expr_columns(
        select_daily_picks(signals, strategy), run=f"{day_ordinal} - {pick_number}"
    )
    streak_length = "row_number() OVER (PARTITION BY symbol, run ORDER BY signal_date)"
    streaks = with_expr_columns(islands, streak=streak_length)
    return streaks.join(daily_counts, "signal_date").select(
        "signal_date", "pick_rank", *output_cols, "n_signals", "streak"
    )


def compute_signal_funnel(closes: DataFrame) -> DataFrame:
    """Count bars passing each individual condition per date, given closes in cents and volumes."""
    pass_counts = {
        name: f"count_if({condition})" for name, condition in _CONDITIONS.items()
    }
    enriched_bars = with_indicators(closes, *_CONDITION_INDICATORS)
    return enriched_bars.groupBy("tradedate").agg(
        *aliased_columns(
            n_bars="count(*)", vol_null="count_if(volume IS NULL)", **pass_counts
        )
    )


def _candle_indicators(strategy: Strategy) -> list[Indicator]:
    catalogue_indicators = (
        [catalogue.catalogue("n_bars")] if strategy.full_candle_catalogue else []
    )
    return [candles.BULLISH, *catalogue_indicators]


def _filter_signals(
    enriched_bars: DataFrame, price_col: str, strategy: Strategy
) -> DataFrame:
    """Return bars that pass the screen, with `close` and the limit price based on `price_col`."""
    patterns = candles.bullish_pattern_names()
    if strategy.full_candle_catalogue:
        patterns = f"concat({catalogue.pattern_names_by_direction(1)}, {patterns})"
    return enriched_bars.where(is_signal(strategy, price_col)).select(
        *BAR_KEY,
        *aliased_columns(
            close=f"{price_col} / 100",
            planned_buy_price=f"{limit_price(price_col, str(strategy.limit_atrs), strategy)} / 100",
            atr_pct=ATR_PCT,
        ),
        "ret_5d",
        "ret_20d",
        *aliased_columns(
            total_score=f"IF(close_20 > 0, rint({relative_change('close', 'close_20', 10_000)}) / 100, 0)",
            signal_strength=SIGNAL_STRENGTH,
            kline_pattern=candles.format_pattern_summary(patterns),
        ),
    )
