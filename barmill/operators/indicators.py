"""Technical indicator tables computed over the full back-adjusted history."""

from collections import ChainMap
from itertools import zip_longest

from pyspark.sql import DataFrame

from barmill.functions import macd, oscillators
from barmill.functions.formulas import with_expr_columns
from barmill.functions.indicators import (
    ATR,
    BAND_POSITION,
    STANDARD_DEVIATION,
    MOVING_AVERAGE,
    MA_PERIOD,
    MOMENTUM,
    RELATIVE_VOLUME,
    VOLUME_PERIOD,
    mean_volume,
)
from barmill.functions.series import Indicator
from barmill.operators.adjust import (
    adjusted_candles,
    adjusted_closes,
    cents_to_currency,
)
from barmill.operators.calendar import TradingCalendar
from barmill.settings import Strategy
from barmill.sources.tables import BAR_KEY


def with_indicators(bars: DataFrame, *indicators: Indicator) -> DataFrame:
    """Add indicator columns to bars priced in cents, batching each step across all indicators."""
    # Sort first so Spark doesn't compute the window inputs early and include them in the shuffle.
    return with_additional_indicators(
        bars.repartition("symbol").sortWithinPartitions(*BAR_KEY), *indicators
    )


def with_additional_indicators(
    enriched_bars: DataFrame, *indicators: Indicator
) -> DataFrame:
    """Add more indicators to the output of `with_indicators`, reusing its sort order."""
    for steps in zip_longest(*indicators, fillvalue={}):
        enriched_bars = with_expr_columns(enriched_bars, **ChainMap(*steps))
    return enriched_bars


def true_ranges(bars: DataFrame) -> DataFrame:
    """Compute each bar's true range and its 14-bar simple moving average (ATR)."""
    return with_indicators(adjusted_candles(bars), ATR).selectExpr(
        *BAR_KEY,
        *cents_to_currency("prev_close", "true_range", "atr14"),
        "IF(close > 0, atr14 / close, NULL) AS atr_pct",
    )


def bands(bars: DataFrame) -> DataFrame:
    """Compute Bollinger Bands at two sample standard deviations from the 20-bar moving average."""
    bars_with_bands = with_expr_columns(
        with_indicators(adjusted_closes(bars), MOVING_AVERAGE, STANDARD_DEVIATION),
        lower_band="ma20 - 2 * std20",
        upper_band="ma20 + 2 * std20",
        band_width="4 * std20",
    )
    return bars_with_bands.selectExpr(
        *BAR_KEY,
        *cents_to_currency("ma20", "std20", "lower_band", "upper_band", "band_width"),
        f"{BAND_POSITION} AS band_position",
    )


def volume_and_momentum(bars: DataFrame) -> DataFrame:
    """Compute trailing returns, volume moving averages and volume relative to preceding bars."""
    volume_averages = {
        "vol_ma5": mean_volume(VOLUME_PERIOD),
        "vol_ma20": mean_volume(MA_PERIOD),
    }
    enriched_bars = with_indicators(
        adjusted_closes(bars), MOMENTUM, RELATIVE_VOLUME, (volume_averages,)
    )
    return enriched_bars.select(
        *BAR_KEY, "ret_5d", "ret_20d", *volume_averages, "volume_ratio"
    )


def trailing_macd(
    bars: DataFrame, days: int = Strategy.chart_lookback_days
) -> DataFrame:
    """Compute the strategy's MACD, reinitialized `days` calendar days before each bar."""
    macd_indicator = macd.trailing(days, max_bars=len(TradingCalendar.of(bars)))
    return with_indicators(adjusted_closes(bars), macd_indicator).selectExpr(
        *BAR_KEY,
        "n_bars",
        *cents_to_currency("macd", "macd_1", "hist", "hist_1", "hist_2"),
    )


def full_history_macd(bars: DataFrame) -> DataFrame:
    """Compute exponential moving averages and MACD over each symbol's full history."""
    macd_indicator = macd.full_history(max_bars=len(TradingCalendar.of(bars)))
    return with_indicators(adjusted_closes(bars), macd_indicator).selectExpr(
        *BAR_KEY, *cents_to_currency("ema12", "ema26", "macd", "macd_signal", "hist")
    )


def compute_oscillators(bars: DataFrame) -> DataFrame:
    """Compute RSI, KDJ and on-balance volume over the bars with positive prices."""
    max_bars = len(TradingCalendar.of(bars))
    valid_bars = adjusted_candles(bars.where("adjclose > 0")).where(
        "least(open, high, low, close) > 0"
    )
    enriched_bars = with_indicators(
        valid_bars,
        oscillators.relative_strength(max_bars),
        oscillators.stochastic(max_bars),
        oscillators.ON_BALANCE_VOLUME,
    )
    return enriched_bars.select(
        *BAR_KEY, "rsi14", "rsv", "kdj_k", "kdj_d", "kdj_j", "obv"
    )
