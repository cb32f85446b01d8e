"""Compare the next-day returns of the signal and breakout picks with the benchmark index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, product

from barmill.functions.formulas import (
    sql_array,
    with_expr_columns,
    literal,
    aliased_columns,
)
from barmill.operators import breakouts, screens
from barmill.operators.calendar import TradingCalendar
from barmill.operators.keyed import broadcast_if_small
from barmill.runtime import materialize
from barmill.settings import BreakoutRule, Strategy
from barmill.sources.tables import BAR_KEY

STRATEGIES = ("signal", "breakout", "index")


def strategy_comparison(
    bars: DataFrame,
    calendar: TradingCalendar,
    strategy: Strategy = Strategy(),
    rule: BreakoutRule = BreakoutRule(),
) -> DataFrame:
    """Compute each strategy's daily mean return on prior-day picks and its compounded net value.

    Picks without a positive adjusted close on both days, and days without picks, have zero return.
    """
    days = calendar.to_frame(bars.sparkSession)
    signals = screens.select_daily_picks(
        screens.signal_history(bars, calendar, strategy), strategy
    )
    picks = (
        signals.selectExpr("'signal' AS strategy", "symbol", "signal_date AS picked_on")
        .union(
            breakouts.breakout_history(bars, rule).selectExpr("'breakout'", *BAR_KEY)
        )
        .union(days.selectExpr("'index'", literal(strategy.index_symbol), "tradedate"))
    )
    picks = materialize(
        with_expr_columns(picks, day_no=f"{calendar.ordinal('picked_on')} + 1")
    )
    price_dates = f"explode(array(picked_on, {calendar.day_at('day_no')}))"
    max_rows = 2 * len(calendar) * (strategy.top_n + rule.top_n + 1)
    price_ratio = "max_by(adjclose, tradedate) / min_by(adjclose, tradedate)"
    pick_returns = (
        bars.where("adjclose > 0")
        .join(
            broadcast_if_small(
                with_expr_columns(picks, tradedate=price_dates), max_rows
            ),
            BAR_KEY,
        )
        .groupBy("strategy", "day_no", "symbol")
        .agg(*aliased_columns(gain=f"{price_ratio} - 1"))
    )
    daily_totals = (
        days.selectExpr(f"explode({sql_array(STRATEGIES)}) AS strategy", "day_no")
        .unionByName(picks, allowMissingColumns=True)
        .unionByName(pick_returns, allowMissingColumns=True)
        .where(f"day_no BETWEEN 2 AND {len(calendar)}")
        .groupBy("strategy", "day_no")
        .agg(*aliased_columns(n_picks="count(picked_on)", gain="sum(gain)"))
    )
    # There are only three rows per trading day, so the window partitions stay small.
    cumulative_window = Window.partitionBy("strategy").orderBy("day_no")
    index_return = (
        "max(IF(strategy = 'index', daily_ret, NULL)) OVER (PARTITION BY day_no)"
    )
    return (
        with_expr_columns(
            daily_totals, daily_ret="coalesce(try_divide(gain, n_picks), 0)"
        )
        .withColumn("net_value", product(1 + col("daily_ret")).over(cumulative_window))
        .withColumn("peak", F.max("net_value").over(cumulative_window))
        .selectExpr(
            "strategy",
            f"{calendar.day_at('day_no')} AS tradedate",
            *("n_picks", "daily_ret"),
            f"daily_ret - {index_return} AS excess_ret",
            "net_value",
            "1 - net_value / greatest(peak, 1) AS drawdown",
        )
    )
