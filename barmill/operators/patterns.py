"""Candlestick pattern detection over the full back-adjusted history."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from barmill.functions import candles, catalogue
from barmill.functions.formulas import sql_array, with_expr_columns, aliased_columns
from barmill.operators.adjust import adjusted_candles
from barmill.operators.indicators import with_indicators
from barmill.sources.tables import BAR_KEY

MAX_SCORE = 5


def flag_bullish_shapes(bars: DataFrame) -> DataFrame:
    """Return a flag per bullish pattern for each bar, with the count and names of the matches."""
    flagged = with_indicators(adjusted_candles(bars), candles.BULLISH)
    return with_expr_columns(flagged, names=candles.bullish_pattern_names()).select(
        *BAR_KEY,
        *candles.BULLISH_PATTERN_RULES,
        *aliased_columns(
            bull_score="size(names)",
            kline_pattern=candles.format_pattern_summary("names"),
        ),
    )


def find_classic_patterns(bars: DataFrame) -> DataFrame:
    """Return one row per bar and classic pattern family ending on it, with its direction."""
    with_patterns = with_indicators(adjusted_candles(bars), candles.classic())
    return _explode_pattern_matches(with_patterns, candles.PATTERN_FAMILIES)


def find_catalogue_patterns(bars: DataFrame) -> DataFrame:
    """Return one row per bar and catalogue pattern ending on it, with its direction."""
    with_patterns = with_indicators(adjusted_candles(bars), catalogue.catalogue())
    return _explode_pattern_matches(with_patterns, catalogue.PATTERNS)


def summarise_candle_patterns(bars: DataFrame) -> DataFrame:
    """Summarise each bar's catalogue patterns and shapes as bullish and bearish text and scores."""
    with_patterns = with_indicators(
        adjusted_candles(bars), catalogue.catalogue(), candles.BULLISH
    )
    with_names = with_expr_columns(
        with_patterns,
        bullish=f"concat({catalogue.pattern_names_by_direction(1)}, {candles.bullish_pattern_names()})",
        bearish=catalogue.pattern_names_by_direction(-1),
    )
    return with_names.select(
        *BAR_KEY,
        *aliased_columns(
            bull_text=candles.format_pattern_summary("bullish"),
            bull_score=f"least(size(bullish), {MAX_SCORE})",
            bear_text=candles.format_pattern_summary("bearish"),
            bear_score=f"least(size(bearish), {MAX_SCORE})",
        ),
    )


def _explode_pattern_matches(df: DataFrame, pattern_names: Iterable[str]) -> DataFrame:
    # posexplode_outer stops Spark from re-evaluating every rule to check for an empty array.
    return (
        df.selectExpr(*BAR_KEY, "posexplode_outer(directions) AS (entry, direction)")
        .where("direction != 0")
        .selectExpr(
            *BAR_KEY, f"{sql_array(pattern_names)}[entry] AS pattern", "direction"
        )
    )
