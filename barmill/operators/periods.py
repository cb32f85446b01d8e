"""Weekly and monthly resampling of daily bars, and limit-up and limit-down streaks."""

from pyspark.sql import DataFrame

from barmill.functions.exact import to_cents, relative_change
from barmill.functions.formulas import (
    all_of,
    sql_array,
    with_expr_columns,
    literal,
    aliased_columns,
)
from barmill.functions.series import BAR_NUMBER, SYMBOL_WINDOW, lag_expr
from barmill.functions.symbols import is_growth_board
from barmill.operators.adjust import OHLC, adjusted_candles, cents_to_currency
from barmill.settings import Strategy
from barmill.sources.tables import BAR_KEY

PERIODS = ("week", "month")
# The daily price limit in percent, and the tolerance for counting a close as at the limit.
LIMIT_PCT = f"IF(endswith(symbol, '.BJ'), 30, IF({is_growth_board('symbol')}, 20, 10))"
LIMIT_MARGIN_PCT = 0.5


def resample_bars(bars: DataFrame) -> DataFrame:
    """Resample bars whose prices are all positive into back-adjusted weekly and monthly candles."""
    valid_bars = adjusted_candles(bars.where("adjclose > 0")).where(
        all_of(f"{p} > 0" for p in OHLC)
    )
    agg_exprs = {
        "last_date": "max(tradedate)",
        "n_bars": "count(*)",
        "open": "min_by(open, tradedate)",
        "high": "max(high)",
        "low": "min(low)",
        "close": "max_by(close, tradedate)",
        "volume": f"sum({to_cents('volume')})",
        "amount": f"sum({to_cents('amount')})",
    }
    candles = (
        with_expr_columns(valid_bars, period_type=f"explode({sql_array(PERIODS)})")
        .groupBy(
            "symbol",
            "period_type",
            *aliased_columns(period_start="trunc(tradedate, period_type)"),
        )
        .agg(*aliased_columns(**agg_exprs))
    )
    prev_close = (
        "lag(close) OVER (PARTITION BY symbol, period_type ORDER BY period_start)"
    )
    return with_expr_columns(candles, previous=prev_close).selectExpr(
        *("symbol", "period_type", "period_start", "last_date", "n_bars"),
        *cents_to_currency(*OHLC, "volume", "amount"),
        f"{relative_change('close', 'previous')} AS period_return",
    )


def find_limit_streaks(bars: DataFrame, strategy: Strategy = Strategy()) -> DataFrame:
    """Return the bars that closed at their price limit, with the streak length in that direction."""
    stock_bars = bars.where(
        f"adjclose > 0 AND symbol != {literal(strategy.index_symbol)}"
    )
    price_changes = with_expr_columns(
        stock_bars.select(
            *BAR_KEY, *aliased_columns(price=to_cents("adjclose"), limit_pct=LIMIT_PCT)
        ),
        bar_no=BAR_NUMBER,
        change_pct=relative_change("price", lag_expr("price"), 100),
    )
    limit_bars = price_changes.where(
        f"abs(change_pct) >= limit_pct - {literal(LIMIT_MARGIN_PCT)}"
    )
    with_direction = with_expr_columns(limit_bars, direction="int(signum(change_pct))")
    continues_streak = (
        f"{lag_expr('bar_no')} = bar_no - 1 AND {lag_expr('direction')} = direction"
    )
    with_starts = with_expr_columns(
        with_direction, start_no=f"IF({continues_streak}, NULL, bar_no)"
    )
    streak = f"bar_no - max(start_no) OVER ({SYMBOL_WINDOW}) + 1"
    return with_starts.select(
        *BAR_KEY,
        "limit_pct",
        "change_pct",
        "direction",
        *aliased_columns(streak=streak),
    )
