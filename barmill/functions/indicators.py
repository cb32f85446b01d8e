"""Rolling indicators for bars priced in cents.

Window frames are measured in bars, not days, and are partial at the start of a series.
"""

from barmill.functions.exact import to_cents, relative_change
from barmill.functions.series import (
    BAR_NUMBER,
    Indicator,
    rolling_count,
    lag_expr,
    rolling_sum,
)

MA_PERIOD = 20
ATR_PERIOD = 14
VOLUME_PERIOD = 5


def mean_volume(n_bars: int, skip: int = 0) -> str:
    """Return SQL for the rolling mean of non-null volumes, summed exactly as whole shares."""
    total_shares = rolling_sum(to_cents("volume"), n_bars, skip)
    return f"try_divide({total_shares}, 100 * {rolling_count('volume', n_bars, skip)})"


def rising_indicator(column: str) -> Indicator:
    """Build `<column>_rising`, true if another indicator's column rose on both of the last two bars."""
    return (
        {},
        {},
        {f"{column}_1": lag_expr(column), f"{column}_2": lag_expr(column, 2)},
        {f"{column}_rising": f"{column} > {column}_1 AND {column}_1 > {column}_2"},
    )


_FRAME_BAR_COUNT = {"frame_bars": rolling_count("close", MA_PERIOD)}

MOVING_AVERAGE: Indicator = (
    {
        **_FRAME_BAR_COUNT,
        "close_sum": rolling_sum("close", MA_PERIOD),
        "prev_close": lag_expr("close"),
    },
    {"ma20": "close_sum / frame_bars"},
)

# n * (n - 1) * variance = n * sum(x**2) - sum(x)**2. This is an integer, so equal standard
# deviations compare equal. The squares could exceed a double's 53 bits of precision, so each close
# is split into a high (coarse) and a low (fine) part.
_SPLIT_BASE = 65_536
_HIGH_PART = f"rint(close * {1 / _SPLIT_BASE})"
_LOW_PART = f"(close - {_HIGH_PART} * {_SPLIT_BASE})"
_VARIANCE_TERMS = {
    "coarse": _HIGH_PART,
    "fine": _LOW_PART,
    "coarse_squares": f"{_HIGH_PART} * {_HIGH_PART}",
    "mixed_products": f"{_HIGH_PART} * {_LOW_PART}",
    "fine_squares": f"{_LOW_PART} * {_LOW_PART}",
}
_VARIANCE_NUMERATOR = f"""(frame_bars * coarse_squares - coarse * coarse) * {_SPLIT_BASE**2}
              + (frame_bars * mixed_products - coarse * fine) * {2 * _SPLIT_BASE}
              + (frame_bars * fine_squares - fine * fine)"""

STANDARD_DEVIATION: Indicator = (
    {
        **_FRAME_BAR_COUNT,
        **{
            name: rolling_sum(term, MA_PERIOD) for name, term in _VARIANCE_TERMS.items()
        },
    },
    {
        "std20": f"sqrt(try_divide(abs({_VARIANCE_NUMERATOR}), frame_bars * (frame_bars - 1)))"
    },
)

ATR: Indicator = (
    {"bar_no": BAR_NUMBER, "prev_close": lag_expr("close")},
    {"true_range": """greatest(high - low,
                                  abs(high - coalesce(prev_close, close)),
                                  abs(low - coalesce(prev_close, close)))"""},
    {
        "range_sum": rolling_sum("true_range", ATR_PERIOD),
        "range_bars": f"least(bar_no, {ATR_PERIOD})",
    },
    {"atr14": "range_sum / range_bars"},
)

MOMENTUM: Indicator = (
    {"close_5": lag_expr("close", 5), "close_20": lag_expr("close", 20)},
    {},
    {},
    {
        "ret_5d": f"IF(close_5 > 0, {relative_change('close', 'close_5')}, 0)",
        "ret_20d": f"IF(close_20 > 0, {relative_change('close', 'close_20')}, 0)",
    },
)

RELATIVE_VOLUME: Indicator = (
    {"prior_volume": mean_volume(VOLUME_PERIOD, skip=1)},
    {"volume_ratio": "IF(prior_volume > 0, volume / prior_volume, 1)"},
)

# Bollinger %B: the position of the close relative to the lower band (0) and the upper band (1).
BAND_POSITION = "IF(std20 > 0, (close - ma20 + 2 * std20) / (4 * std20), 0)"
