"""Queries for adjusted prices, indicators and candle patterns."""

from pyspark.sql import DataFrame, SparkSession

from barmill.jobs import screening
from barmill.operators import adjust, indicators, market, patterns, periods
from barmill.operators.calendar import TradingCalendar
from barmill.plans.common import read_stored_bars
from barmill.sources.warehouse import Warehouse


def back_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust the full history so that returns are continuous across dividends and splits."""
    return adjust.back_adjust_bars(read_stored_bars(spark, data_dir))


def rebuild_adjusted_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the table of recent back- and forward-adjusted bars."""
    rebuilt = screening.rebuild_adjusted_bars(Warehouse.scratch(spark, data_dir))
    return rebuilt.adjusted.drop("last_ratio")


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to weekly and monthly back-adjusted bars for longer-term charts."""
    return periods.resample_bars(read_stored_bars(spark, data_dir))


def price_limit_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bars that closed at their daily price limit, with streak lengths."""
    return periods.find_limit_streaks(read_stored_bars(spark, data_dir))


def month_end_adjustment_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's adjustment ratio as of every month end."""
    return adjust.month_end_ratios(read_stored_bars(spark, data_dir))


def adjustment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jumps in each symbol's adjustment factor: dividends, splits or source data errors."""
    return adjust.find_factor_jumps(read_stored_bars(spark, data_dir))


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's true range and ATR, used for limit prices, stops and position sizing."""
    return indicators.true_ranges(read_stored_bars(spark, data_dir))


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar moving average, standard deviation, bands and band position per bar."""
    return indicators.bands(read_stored_bars(spark, data_dir))


def volume_and_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's trailing returns, average volumes and relative volume."""
    return indicators.volume_and_momentum(read_stored_bars(spark, data_dir))


def macd_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's MACD and histogram over a trailing window of 60 calendar days."""
    return indicators.trailing_macd(read_stored_bars(spark, data_dir))


def macd_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's EMAs and MACD over its symbol's full history."""
    return indicators.full_history_macd(read_stored_bars(spark, data_dir))


def oscillator_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI, the KDJ stochastic and on-balance volume for each valid bar."""
    return indicators.compute_oscillators(read_stored_bars(spark, data_dir))


def market_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum fraction of assets to invest on each trading day from the index trend."""
    bars = read_stored_bars(spark, data_dir)
    return market.regime(bars, TradingCalendar.of(bars))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate advancers, decliners, stocks above their MA and turnover per day and board."""
    return market.compute_market_breadth(read_stored_bars(spark, data_dir))


def bullish_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the five bullish candle patterns on each bar, returning flags, score and summary."""
    return patterns.flag_bullish_shapes(read_stored_bars(spark, data_dir))


def candle_pattern_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all bullish and bearish occurrences of the six classic candle pattern families."""
    return patterns.find_classic_patterns(read_stored_bars(spark, data_dir))


def full_candle_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all bullish and bearish occurrences of the 61 named candlestick patterns."""
    return patterns.find_catalogue_patterns(read_stored_bars(spark, data_dir))


def candle_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return separate text summaries and scores for each bar's bullish and bearish patterns."""
    return patterns.summarise_candle_patterns(read_stored_bars(spark, data_dir))
