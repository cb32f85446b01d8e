"""Breakout screen: liquid stocks above their moving average on high volume, ranked by momentum."""

from pyspark.sql import DataFrame

from barmill.functions.exact import (
    to_cents,
    relative_change,
    round_to_integer,
    multiply_by_decimal,
)
from barmill.functions.formulas import all_of, with_expr_columns, aliased_columns
from barmill.functions.series import rolling_count, lag_expr, rolling_sum
from barmill.operators.adjust import adjusted_closes
from barmill.operators.ranking import top_n_per_group
from barmill.settings import FETCHED_BREAKOUT_RULE, BreakoutRule

# Legacy source prices have more than two decimal places, so they need a finer scale than cents.
_FETCHED_PRICE_SCALE = 10**8


def is_breakout(rule: BreakoutRule) -> str:
    """Return the SQL predicate for `rule`. Requires the columns added by `with_rolling_sums`."""
    return all_of(
        [
            "old_close > 0",
            f"close * {rule.bars} > close_sum",
            f"shares * volume_bars > {multiply_by_decimal('shares_sum', rule.volume_multiple)}",
            f"amount > {rule.min_amount}",
        ]
    )


def with_rolling_sums(bars: DataFrame, rule: BreakoutRule) -> DataFrame:
    """Add rolling price and volume sums, and the last close before the rolling window.

    `close` must be scaled to an integer value; `shares` is the volume in integer hundredths.
    """
    return with_expr_columns(
        with_expr_columns(bars, shares=to_cents("volume")),
        close_sum=rolling_sum("close", rule.bars),
        shares_sum=rolling_sum("shares", rule.bars),
        volume_bars=rolling_count("shares", rule.bars),
        old_close=lag_expr("close", rule.bars),
    )


def breakout_history(bars: DataFrame, rule: BreakoutRule = BreakoutRule()) -> DataFrame:
    """Return the top breakouts for every trading day in the bar store."""
    return _top_breakouts_per_day(adjusted_closes(bars), rule).selectExpr(
        "tradedate",
        "pick_rank",
        "symbol",
        "close / 100 AS price",
        "momentum_pct",
        "volume_ratio",
    )


def find_latest_breakouts(
    fetched_bars: DataFrame, rule: BreakoutRule = FETCHED_BREAKOUT_RULE
) -> DataFrame:
    """Return the top breakouts on the latest date in the legacy source's forward-adjusted bars."""
    latest_date = fetched_bars.selectExpr("max(bar_date)").scalar()
    bars = fetched_bars.select(
        *aliased_columns(
            symbol="code",
            tradedate="bar_date",
            price="close",
            close=f"rint(close * {_FETCHED_PRICE_SCALE})",
        ),
        "volume",
        "amount",
    )
    recent_bars = top_n_per_group(
        bars, ["symbol"], ["tradedate DESC"], rule.bars + 1, "recency"
    )
    top_breakouts = _top_breakouts_per_day(recent_bars, rule)
    return top_breakouts.where(top_breakouts.tradedate == latest_date).selectExpr(
        "pick_rank",
        "symbol AS code",
        "tradedate AS bar_date",
        "price AS close",
        "momentum_pct",
        "volume_ratio",
        f"{round_to_integer('amount / 10000')} / 100 AS amount_m",
    )


def count_pick_overlap(signal_picks: DataFrame, breakout_picks: DataFrame) -> DataFrame:
    """Count the symbols picked by both the signal and breakout screens on each day."""
    all_picks = signal_picks.selectExpr(
        "signal_date AS tradedate", "symbol AS signal"
    ).unionByName(
        breakout_picks.selectExpr("tradedate", "symbol AS breakout"),
        allowMissingColumns=True,
    )
    daily_picks = all_picks.groupBy("tradedate").agg(
        *aliased_columns(
            signals="collect_set(signal)", breakouts="collect_set(breakout)"
        )
    )
    return with_expr_columns(
        daily_picks, shared="sort_array(array_intersect(signals, breakouts))"
    ).select(
        "tradedate",
        *aliased_columns(
            n_both="bigint(size(shared))",
            n_signal_only="bigint(size(signals) - size(shared))",
            n_breakout_only="bigint(size(breakouts) - size(shared))",
            overlap="size(shared) / size(array_union(signals, breakouts))",
            common_symbols="array_join(shared, ',')",
        ),
    )


def _top_breakouts_per_day(bars: DataFrame, rule: BreakoutRule) -> DataFrame:
    """Return the top `rule.top_n` breakouts per day, ranked by momentum."""
    scored = with_expr_columns(
        with_rolling_sums(bars, rule).where(is_breakout(rule)),
        momentum_pct=f"{round_to_integer(relative_change('close', 'old_close', 10_000))} / 100",
        volume_ratio=f"{round_to_integer('try_divide(100 * shares * volume_bars, shares_sum)')} / 100",
    )
    order_by = ["momentum_pct DESC", "symbol"]
    return top_n_per_group(scored, ["tradedate"], order_by, rule.top_n, "pick_rank")
