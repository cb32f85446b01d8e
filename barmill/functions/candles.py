"""Five bullish candlestick patterns and six classic pattern families, for bars priced in cents."""

from barmill.functions.series import (
    BAR_NUMBER,
    Indicator,
    lag_expr,
    rolling_agg,
    rolling_sum,
)

_LAGGED_CANDLE_COLUMNS = {
    "bar_no": BAR_NUMBER,
    "prev_open": lag_expr("open"),
    "prev_high": lag_expr("high"),
    "prev_low": lag_expr("low"),
    "prev_close": lag_expr("close"),
    "open_2": lag_expr("open", 2),
    "close_2": lag_expr("close", 2),
}

# The previous bar fell by more than 3 percent of its close.
_AFTER_DROP = """bar_no >= 3 AND prev_close < prev_open
                 AND 100 * (prev_open - prev_close) > 3 * prev_close"""

BULLISH_PATTERN_RULES = {
    "rising_sun": f"{_AFTER_DROP} AND open > prev_close AND close > prev_open",
    "counterattack": f"""{_AFTER_DROP} AND open < prev_close
                         AND 200 * abs(close - prev_close) < prev_close""",
    "three_up": """bar_no >= 3 AND close > open AND prev_close > prev_open AND close_2 > open_2
                   AND close > prev_close AND prev_close > close_2""",
    "low_propeller": """close != open AND close * least(bar_no, 10) < sum_of_10
                        AND least(high - greatest(open, close), least(open, close) - low)
                            > 1.5 * abs(close - open)""",
    "rounded_bottom": """bar_no >= 15 AND trough < left_rim AND trough <= right_rim
                         AND 100 * least(close_14, close) > 105 * trough""",
}

# Adds one non-null boolean column per pattern. A rounded bottom spans 15 closes: a 9-bar trough
# with a 3-bar rim on each side.
BULLISH: Indicator = (
    {
        **_LAGGED_CANDLE_COLUMNS,
        "sum_of_10": rolling_sum("close", 10),
        "close_14": lag_expr("close", 14),
        "left_rim": rolling_agg("min(close)", 3, skip=12),
        "trough": rolling_agg("min(close)", 9, skip=3),
        "right_rim": rolling_agg("min(close)", 3),
    },
    BULLISH_PATTERN_RULES,
)

# Maps each family to (bar count, bullish rule). o, c and l are open, close and low; the digit is
# the lag. Prices are negated when the last bar is a down bar, which yields the bearish rule.
_TWO_SIDED_RULES = {
    "engulfing": (2, "c1 < o1 AND o1 - c1 < c0 - o0 AND o0 <= c1 AND o1 <= c0"),
    "harami": (2, "c1 < o1 AND c1 <= o0 AND c0 <= o1"),
    "piercing": (2, "c1 < o1 AND o0 < l1 AND o1 + c1 < 2 * c0 AND c0 < o1"),
    "star": (3, "c2 < o2 AND 10 * abs(c1 - o1) < 3 * (o2 - c2) AND o2 + c2 < 2 * c0"),
    "three_line": (
        3,
        """o2 < c2 AND o1 < c1 AND c2 < c1 AND c1 < c0
           AND o2 <= o1 AND o1 <= c2 AND o1 <= o0 AND o0 <= c1""",
    ),
}
_DOJI = "high > low AND 10 * abs(close - open) <= high - low"

PATTERN_FAMILIES = (*_TWO_SIDED_RULES, "doji")


def classic(bars_seen: str = "bar_no") -> Indicator:
    """Build an indicator that adds a `directions` array, ordered like `PATTERN_FAMILIES`.

    Each element is 1 (bullish), -1 (bearish) or 0 (no match). The lookback is limited to the
    latest `bars_seen` bars.
    """
    directions = [
        *(
            f"IF({bars_seen} >= {n_bars} AND {rule}, side, 0)"
            for n_bars, rule in _TWO_SIDED_RULES.values()
        ),
        f"IF({_DOJI}, 1, 0)",
    ]
    return (
        _LAGGED_CANDLE_COLUMNS,
        {"side": "CAST(signum(close - open) AS INT)"},
        {
            "o0": "side * open",
            "c0": "side * close",
            "o1": "side * prev_open",
            "c1": "side * prev_close",
            "l1": "IF(side > 0, prev_low, -prev_high)",
            "o2": "side * open_2",
            "c2": "side * close_2",
        },
        {"directions": f"array({', '.join(directions)})"},
    )


def bullish_pattern_names() -> str:
    """Return SQL for an array of the names of the `BULLISH` flags that are true."""
    name_exprs = ", ".join(
        f"IF({name}, '{name}', NULL)" for name in BULLISH_PATTERN_RULES
    )
    return f"array_except(array({name_exprs}), array(CAST(NULL AS STRING)))"


def format_pattern_summary(names: str) -> str:
    """Return SQL that joins the first three pattern names in an array, or "none" if it is empty."""
    return f"IF(size({names}) = 0, 'none', array_join(slice({names}, 1, 3), ' | '))"
