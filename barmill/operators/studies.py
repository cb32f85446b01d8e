"""Historical performance analysis of the strategy's rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from barmill.functions import candles
from barmill.functions.exact import relative_change
from barmill.functions.formulas import (
    sql_array,
    with_expr_columns,
    literal,
    aliased_columns,
)
from barmill.functions.series import lag_expr, later
from barmill.operators.adjust import adjusted_candles, adjusted_closes
from barmill.operators.backtest import GRID_PARAMS, ParameterGrid
from barmill.operators.calendar import TradingCalendar
from barmill.operators.indicators import with_indicators
from barmill.operators.listings import with_board
from barmill.operators.median import exact_median
from barmill.operators.ranking import with_average_ranks, top_n_per_group
from barmill.runtime import materialize
from barmill.settings import Strategy

HORIZONS = (1, 5, 20)
MIN_TRAINING_TRADES = 20

_RESULT_AGGREGATES = {
    "n_closed": "count(net_return)",
    "win_rate": "avg(double(net_return > 0))",
    "mean_return": "avg(net_return)",
}


def summarize_grid_search(trades: DataFrame, grid: ParameterGrid) -> DataFrame:
    """Aggregate `backtest_grid` trades per parameter set, including sets with no trades."""
    param_sets = grid.expand(
        trades.sparkSession.range(1, numPartitions=1), *GRID_PARAMS
    ).drop("id")
    return (
        trades.unionByName(param_sets, allowMissingColumns=True)
        .groupBy(*GRID_PARAMS)
        .agg(
            *aliased_columns(
                n_signals="count(signal_date)",
                n_filled="count(entry_date)",
                **_RESULT_AGGREGATES,
            )
        )
    )


def evaluate_walk_forward(
    trades: DataFrame, calendar: TradingCalendar, min_trades: int = MIN_TRAINING_TRADES
) -> DataFrame:
    """Select the best parameters on trades closed before each quarter and test on that quarter."""
    totals = trades.groupBy(
        *GRID_PARAMS,
        *aliased_columns(
            signalled="trunc(signal_date, 'quarter')",
            closed="trunc(exit_date, 'quarter')",
        ),
    ).agg(*aliased_columns(n="count(net_return)", total="sum(net_return)"))

    def build_split_aggregates(split: str, condition: str) -> dict[str, str]:
        count = f"sum(IF({condition}, n, 0))"
        mean = f"try_divide(sum(total) FILTER (WHERE {condition}), {count})"
        return {f"n_{split}": count, f"{split}_return": mean}

    quarters = f"CAST({sql_array(calendar.quarter_starts())} AS ARRAY<DATE>)"
    is_train = "closed < quarter_start"
    is_test = "signalled = quarter_start"
    candidates = (
        with_expr_columns(totals, quarter_start=f"explode({quarters})")
        .groupBy("quarter_start", *GRID_PARAMS)
        .agg(
            *aliased_columns(
                **build_split_aggregates("train", is_train),
                **build_split_aggregates("test", is_test),
            )
        )
        .where(f"n_train >= {min_trades}")
    )
    # Round so that parameter sets with identical trades tie regardless of summation order.
    scored = with_expr_columns(candidates, score="round(train_return, 9)")
    best = top_n_per_group(
        scored, ["quarter_start"], ["score DESC", *GRID_PARAMS], 1, "place"
    )
    return best.drop("score", "place")


def summarize_by_regime_and_board(
    trades: DataFrame, regime: DataFrame, strategy: Strategy = Strategy()
) -> DataFrame:
    """Aggregate `backtest_signals` trades by signal-date regime and board, with subtotals."""
    regime_label = f"""CASE position_ratio WHEN 1 THEN 'strong'
                WHEN {strategy.neutral_position} THEN 'neutral' ELSE 'weak' END"""
    daily_regime = broadcast(
        regime.select(*aliased_columns(signal_date="tradedate", regime=regime_label))
    )
    holding_days = "datediff(exit_date, entry_date)"
    return (
        with_board(trades.join(daily_regime, "signal_date"))
        .cube("regime", "board")
        .agg(
            *aliased_columns(
                n_trades="count(*)",
                **_RESULT_AGGREGATES,
                worst_return="min(net_return)",
                mean_days_held=f"avg({holding_days}) FILTER (WHERE net_return IS NOT NULL)",
            )
        )
        .fillna("all", ["regime", "board"])
    )


def compute_pattern_returns(
    bars: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Aggregate forward returns by pattern, direction and horizon, with an "all_bars" baseline."""
    future_closes = {f"close_after_{n}": later("close", n) for n in horizons}
    enriched_bars = with_indicators(
        adjusted_candles(bars), candles.classic(), candles.BULLISH, (future_closes,)
    )
    pattern_names = [
        "all_bars",
        *candles.BULLISH_PATTERN_RULES,
        *candles.PATTERN_FAMILIES,
    ]
    flags = ", ".join(f"int({pattern})" for pattern in candles.BULLISH_PATTERN_RULES)
    returns = ", ".join(
        f"IF({price} > 0, {relative_change(price, 'close')}, NULL)"
        for price in future_closes
    )
    occurrences = (
        enriched_bars.where("close > 0")
        .selectExpr(
            f"array({returns}) AS returns",
            f"posexplode(concat(array(0, {flags}), directions)) AS (entry, direction)",
        )
        .where("entry = 0 OR direction != 0")
    )
    group_cols = ["entry", "direction", "step"]
    observations = (
        materialize(occurrences)
        .selectExpr("entry", "direction", "posexplode(returns) AS (step, gain)")
        .where("gain IS NOT NULL")
    )
    summary = observations.groupBy(*group_cols).agg(
        *aliased_columns(
            n_cases="count(*)",
            mean_return="avg(gain)",
            up_share="avg(double(gain > 0))",
        )
    )
    return summary.join(
        exact_median(observations, group_cols, "gain", "median_return"), group_cols
    ).selectExpr(
        f"{sql_array(pattern_names)}[entry] AS pattern",
        "direction",
        f"{sql_array(horizons)}[step] AS horizon",
        "n_cases",
        "mean_return",
        "median_return",
        "up_share",
    )


def compute_momentum_rank_correlation(
    bars: DataFrame, strategy: Strategy = Strategy()
) -> DataFrame:
    """Compute the daily Spearman correlation of 20-bar trailing and 5-bar forward returns."""
    stock_closes = adjusted_closes(
        bars.where(f"symbol != {literal(strategy.index_symbol)}")
    )
    pairs = materialize(
        with_expr_columns(
            stock_closes, before=lag_expr("close", 20), after=later("close", 5)
        )
        .where("before > 0 AND close > 0 AND after > 0")
        .selectExpr(
            "tradedate", "close / before AS momentum", "after / close AS outcome"
        )
    )
    pairs = with_average_ranks(pairs, ["tradedate"], x="momentum", y="outcome")
    is_defined = "count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y)"
    pearson = "try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))"
    return pairs.groupBy("tradedate").agg(
        *aliased_columns(
            n_symbols="count(*)", rank_correlation=f"IF({is_defined}, {pearson}, NULL)"
        )
    )
