"""RSI, the KDJ stochastic oscillator and on-balance volume, computed as window sums.

An exponential moving average is a sum of all values so far, each weighted by `decay ** age`. As
with MACD, this is computed as a cumulative sum of scaled values, and `max_bars` must be at least
the length of the longest series.
"""

from barmill.functions.formulas import literal
from barmill.functions.series import (
    BAR_NUMBER,
    SYMBOL_WINDOW,
    Indicator,
    lag_expr,
    rolling_agg,
)

RSI_PERIOD = 14
STOCHASTIC_PERIOD = 9
STOCHASTIC_ALPHA = 1 / 3
NEUTRAL_LEVEL = 50

# Sum each block of bars separately to keep the scale factors below 1e265 for any series length.
_BLOCK_BARS = 1500
_CUMULATIVE_WINDOW = f"{SYMBOL_WINDOW} ROWS UNBOUNDED PRECEDING"
_PRICE_CHANGE = {
    "bar_no": BAR_NUMBER,
    "move": f"coalesce(close - {lag_expr('close')}, 0)",
}

ON_BALANCE_VOLUME: Indicator = (
    _PRICE_CHANGE,
    {},
    {"obv": f"coalesce(sum(signum(move) * volume) OVER ({_CUMULATIVE_WINDOW}), 0)"},
)


def relative_strength(max_bars: int) -> Indicator:
    """Build `rsi14`: smoothed gains as a percentage of gains plus losses; null before bar 15."""
    decay = 1 - 1 / RSI_PERIOD
    first_bar = RSI_PERIOD + 1
    # The averages are seeded with simple means, so weight all warm-up changes as if on `first_bar`.
    warmup_weight = f"pow({literal(decay)}, least(bar_no - {first_bar}, 0))"
    rsi = f"IF(gains + losses > 0, 100 * gains / (gains + losses), {NEUTRAL_LEVEL})"
    return (
        _PRICE_CHANGE,
        {"weighted_move": f"move * {warmup_weight}"},
        {
            "gains": _decayed_sum("greatest(weighted_move, 0)", decay, max_bars),
            "losses": _decayed_sum("greatest(-weighted_move, 0)", decay, max_bars),
        },
        {"rsi14": f"IF(bar_no >= {first_bar}, {rsi}, NULL)"},
    )


def stochastic(max_bars: int) -> Indicator:
    """Build the KDJ lines from `rsv`, the position of the close within its recent price range."""

    def smooth(column: str) -> str:
        deviation_sum = _decayed_sum(
            f"{column} - {NEUTRAL_LEVEL}", 1 - STOCHASTIC_ALPHA, max_bars
        )
        return f"{NEUTRAL_LEVEL} + {literal(STOCHASTIC_ALPHA)} * {deviation_sum}"

    return (
        {
            "bar_no": BAR_NUMBER,
            "lowest": rolling_agg("min(low)", STOCHASTIC_PERIOD),
            "highest": rolling_agg("max(high)", STOCHASTIC_PERIOD),
        },
        {
            "rsv": f"IF(highest > lowest, 100 * (close - lowest) / (highest - lowest), {NEUTRAL_LEVEL})"
        },
        {"kdj_k": smooth("rsv")},
        {},
        {"kdj_d": smooth("kdj_k")},
        {"kdj_j": "3 * kdj_k - 2 * kdj_d"},
    )


def _decayed_sum(value: str, decay: float, max_bars: int) -> str:
    """Return the exponentially weighted cumulative sum of `value`; the current bar has weight 1."""

    def sum_block(start: int) -> str:
        in_block = f"bar_no >= {start} AND bar_no < {start + _BLOCK_BARS}"
        scaled = (
            f"IF({in_block}, ({value}) * pow({literal(decay)}, {start}D - bar_no), 0)"
        )
        scale = f"pow({literal(decay)}, greatest(bar_no - {start}D, 0))"
        return f"{scale} * sum({scaled}) OVER ({_CUMULATIVE_WINDOW})"

    return f"({' + '.join(map(sum_block, range(0, max_bars + 1, _BLOCK_BARS)))})"
