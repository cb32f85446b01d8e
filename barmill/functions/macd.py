"""MACD computed with window sums instead of row-by-row recursion.

An exponential moving average (EMA) seeded with the first price lags the price by a *gap*: the sum
of all price changes so far, each weighted by `decay ** age` (the latest change has age 1). MACD and
its histogram are fixed linear combinations of the gaps for the three spans. Since
`decay ** (t - k) = decay ** t / decay ** k`, a gap is a plain sum of scaled price changes, and
reseeding the EMA just excludes the earlier changes. Constant prices give exactly 0.

`max_bars` must be at least the length of the longest series; the trading day count is sufficient.
"""

from collections.abc import Callable

from barmill.functions.series import (
    BAR_NUMBER,
    Indicator,
    lag_expr,
    later,
    sum_over_prior_days,
)

SPANS = {"fast": 12, "slow": 26, "signal": 9}
DECAY = {line: 1 - 2 / (span + 1) for line, span in SPANS.items()}

# Each block of bars is summed separately, which keeps scale factors below 1e194 for any series.
_BLOCK_BARS = 2000


def trailing(days: int, max_bars: int) -> Indicator:
    """Build a MACD indicator that is reseeded for each bar over a lookback of `days` calendar days.

    Adds `n_bars` (the number of bars in the window), `macd` and `hist`, plus lagged values from the
    same window: `macd_1`, `hist_1` and `hist_2`, which are null if the window has too few bars.
    """
    return (
        {
            "bar_no": BAR_NUMBER,
            "next_close": later("close"),
            "prev_close": lag_expr("close"),
            "close_2": lag_expr("close", 2),
        },
        _scaled_price_changes(max_bars),
        {
            "n_bars": f"int({sum_over_prior_days('1D', days)}) + 1",
            **_ema_gaps(max_bars, days),
        },
        _previous_ema_gaps("gap_1", "gap", move="close - prev_close"),
        _previous_ema_gaps("gap_2", "gap_1", move="prev_close - close_2"),
        {
            "macd": _macd("gap"),
            "macd_1": f"IF(n_bars > 1, {_macd('gap_1')}, NULL)",
            "hist": _histogram("gap"),
            "hist_1": f"IF(n_bars > 1, {_histogram('gap_1')}, NULL)",
            "hist_2": f"IF(n_bars > 2, {_histogram('gap_2')}, NULL)",
        },
    )


def full_history(max_bars: int) -> Indicator:
    """Build `ema12`, `ema26`, `macd`, `macd_signal` and `hist` over each symbol's full history."""
    return (
        {"bar_no": BAR_NUMBER, "next_close": later("close")},
        _scaled_price_changes(max_bars),
        _ema_gaps(max_bars, days=None),
        {
            "ema12": "close - gap_fast",
            "ema26": "close - gap_slow",
            "macd": _macd("gap"),
            "macd_signal": _signal_line("gap"),
            "hist": _histogram("gap"),
        },
    )


def _per_line_exprs(
    prefix: str, build_expr: Callable[[str, float], str]
) -> dict[str, str]:
    return {
        f"{prefix}_{line}": build_expr(line, decay) for line, decay in DECAY.items()
    }


def _block_starts(max_bars: int) -> range:
    return range(0, max_bars + 1, _BLOCK_BARS)


def _scaled_price_changes(max_bars: int) -> dict[str, str]:
    """Return the change to the next close divided by its scale factor, per EMA line and block."""
    return {
        f"move_{line}_{start}": f"""IF(bar_no >= {start} AND bar_no < {start + _BLOCK_BARS},
                                       (next_close - close) * pow({decay}, {start}D - bar_no), 0)"""
        for line, decay in DECAY.items()
        for start in _block_starts(max_bars)
    }


def _ema_gaps(max_bars: int, days: int | None) -> dict[str, str]:
    def gap_expr(line: str, decay: float) -> str:
        return " + ".join(
            f"pow({decay}, greatest(bar_no - {start}D, 0))"
            f" * {sum_over_prior_days(f'move_{line}_{start}', days)}"
            for start in _block_starts(max_bars)
        )

    return _per_line_exprs("gap", gap_expr)


def _previous_ema_gaps(
    output_prefix: str, gap_prefix: str, move: str
) -> dict[str, str]:
    """Return the EMA gaps one bar earlier in the same window by reversing the price change `move`."""
    return _per_line_exprs(
        output_prefix,
        lambda line, decay: f"{gap_prefix}_{line} * {1 / decay} - ({move})",
    )


def _macd(gap_prefix: str) -> str:
    return f"({gap_prefix}_slow - {gap_prefix}_fast)"


def _signal_line(gap_prefix: str) -> str:
    """Return SQL for the EMA of MACD. Smoothing a gap sums a geometric series of the two decays."""
    signal_decay = DECAY["signal"]

    def smoothed_gap_expr(line: str) -> str:
        weight = (1 - signal_decay) * DECAY[line] / (DECAY[line] - signal_decay)
        return f"{weight} * ({gap_prefix}_{line} - {gap_prefix}_signal)"

    return f"({smoothed_gap_expr('slow')} - {smoothed_gap_expr('fast')})"


def _histogram(gap_prefix: str) -> str:
    return f"({_macd(gap_prefix)} - {_signal_line(gap_prefix)})"
