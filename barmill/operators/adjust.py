"""Price adjustment for dividends and splits.

Back-adjusted (hfq) prices are raw prices multiplied by the bar's adjclose/close ratio, and are used
to compute returns. Forward-adjusted (qfq) prices divide those by the symbol's latest ratio so that
current prices match market prices, and are used by the daily screen and the order checks.
"""

from pyspark.sql import DataFrame

from barmill.functions.exact import to_cents, round_to_integer
from barmill.functions.formulas import with_expr_columns, literal, aliased_columns
from barmill.functions.series import lag_expr
from barmill.operators.calendar import TradingCalendar
from barmill.operators.keyed import forward_fill, keep_last, broadcast_if_small
from barmill.runtime import materialize, materialize_with_metrics
from barmill.sources.tables import BAR_KEY

OHLC = ("open", "high", "low", "close")
JUMP_THRESHOLD_PCT = 1

# The ratio is stored as an integer numerator and denominator; it is 1 if adjclose is unusable.
_HAS_RATIO = "adjclose IS NOT NULL AND close != 0"
_RATIO_EXPRS = {
    "ratio_num": f"IF({_HAS_RATIO}, {to_cents('adjclose')}, 1)",
    "ratio_den": f"IF({_HAS_RATIO}, {to_cents('close')}, 1)",
}
ADJUSTED_CLOSE = to_cents(f"IF({_HAS_RATIO}, adjclose, close)")


def cents_to_currency(*columns: str) -> list[str]:
    """Build `selectExpr` expressions that convert columns from cents to currency units."""
    return [f"{column} / 100 AS {column}" for column in columns]


def adjusted_closes(bars: DataFrame) -> DataFrame:
    """Return each bar's back-adjusted `close` in cents, with its volume and amount."""
    return bars.selectExpr(*BAR_KEY, f"{ADJUSTED_CLOSE} AS close", "volume", "amount")


def adjusted_candles(bars: DataFrame) -> DataFrame:
    """Return back-adjusted bars in cents, with their ratio and the unadjusted prices as `raw_*`."""
    raw = bars.select(
        *BAR_KEY,
        *aliased_columns(
            **_RATIO_EXPRS, **{f"raw_{name}": to_cents(name) for name in OHLC}
        ),
        "volume",
        "amount",
    )
    return with_expr_columns(
        raw,
        **{
            name: round_to_integer(f"raw_{name} * ratio_num / ratio_den")
            for name in OHLC
        },
    )


def back_adjust_bars(bars: DataFrame) -> DataFrame:
    """Return back-adjusted bars in currency units, with their `ratio`."""
    return adjusted_candles(bars).selectExpr(
        *BAR_KEY,
        "ratio_num / ratio_den AS ratio",
        *cents_to_currency(*OHLC),
        "volume",
        "amount",
    )


def get_latest_ratios(bars: DataFrame, *group_cols: str) -> DataFrame:
    """Return the date and ratio of the latest positive close per symbol and `group_cols`."""
    valid_bars = bars.where("close > 0").select(
        *BAR_KEY, *group_cols, *aliased_columns(**_RATIO_EXPRS)
    )
    return keep_last(valid_bars, ["symbol", *group_cols], "tradedate")


def get_current_ratios(recent_bars: DataFrame, older_bars: DataFrame) -> DataFrame:
    """Return the latest ratio for each symbol in `recent_bars`.

    `older_bars` is only scanned if some symbol has no positive close in `recent_bars`.
    """
    valid_date = "IF(close > 0, tradedate, NULL)"
    latest_exprs = {
        name: f"max_by({expr}, {valid_date})" for name, expr in _RATIO_EXPRS.items()
    }
    ratios, metrics = materialize_with_metrics(
        recent_bars.groupBy("symbol").agg(*aliased_columns(**latest_exprs)),
        n_missing="count_if(ratio_den IS NULL)",
    )
    if not metrics["n_missing"]:
        return ratios
    missing_symbols = broadcast_if_small(
        ratios.where("ratio_den IS NULL"), metrics["n_missing"]
    )
    fallback_ratios = get_latest_ratios(
        older_bars.join(missing_symbols, "symbol", "semi")
    )
    return materialize(
        ratios.where("ratio_den IS NOT NULL").union(
            fallback_ratios.select(*ratios.columns)
        )
    )


def back_and_forward_adjust(bars: DataFrame, ratios: DataFrame) -> DataFrame:
    """Return back- and forward-adjusted bars in currency units.

    `ratios` is the output of `get_current_ratios`. If a symbol's latest ratio is missing or 0, its
    `last_ratio` and forward-adjusted prices are null.
    """
    latest_ratios = ratios.selectExpr(
        "symbol", "nullif(ratio_num, 0) AS last_num", "ratio_den AS last_den"
    )
    candles = adjusted_candles(bars)
    hfq_exprs = {f"hfq_{name}": f"{name} / 100" for name in OHLC}
    qfq_exprs = {
        f"qfq_{name}": round_to_integer(f"{name} * last_den / last_num") + " / 100"
        for name in OHLC
    }
    return candles.join(latest_ratios, "symbol", "left").select(
        *BAR_KEY,
        *aliased_columns(**hfq_exprs, **qfq_exprs),
        "volume",
        "amount",
        *aliased_columns(last_ratio="last_num / last_den"),
    )


def compute_adjustment_factors(bars: DataFrame, origin: str) -> DataFrame:
    """Compute factor table rows as adjclose/close for bars where both are positive."""
    valid_bars = bars.where("close > 0 AND adjclose > 0")
    return valid_bars.select(
        *BAR_KEY,
        *aliased_columns(hfq_factor="adjclose / close", origin=literal(origin)),
    )


def month_end_ratios(bars: DataFrame) -> DataFrame:
    """Return each symbol's point-in-time ratio at every month end since its first valid bar."""
    month_ends = TradingCalendar.of(bars).month_ends()
    monthly = get_latest_ratios(
        with_expr_columns(bars, month_no=month_ends.next_ordinal("tradedate")),
        "month_no",
    )
    return forward_fill(monthly, ["symbol"], "month_no", len(month_ends)).select(
        "symbol",
        *aliased_columns(
            reference_date=month_ends.day_at("month_no"),
            bar_date="tradedate",
            last_ratio="ratio_num / ratio_den",
        ),
    )


def find_factor_jumps(bars: DataFrame) -> DataFrame:
    """Return bars whose factor differs from the previous one by more than `JUMP_THRESHOLD_PCT`."""
    valid_bars = bars.where("close > 0 AND adjclose > 0").select(
        *BAR_KEY, *aliased_columns(**_RATIO_EXPRS)
    )
    with_previous = with_expr_columns(
        valid_bars,
        previous_date=lag_expr("tradedate"),
        old_num=lag_expr("ratio_num"),
        old_den=lag_expr("ratio_den"),
    )
    # Cross-multiply to compare both factors over a common denominator.
    scaled = with_expr_columns(
        with_previous, new="ratio_num * old_den", old="old_num * ratio_den"
    )
    return scaled.where(f"100 * abs(new - old) > {JUMP_THRESHOLD_PCT} * old").select(
        *BAR_KEY,
        "previous_date",
        *aliased_columns(
            factor="ratio_num / ratio_den",
            previous_factor="old_num / old_den",
            factor_change="(new - old) / old",
        ),
    )
