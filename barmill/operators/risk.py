"""One-day risk by historical simulation, applying past daily returns to current holdings."""

from pyspark.sql import DataFrame

from barmill.functions.exact import to_cents, relative_change
from barmill.functions.formulas import with_expr_columns, literal, aliased_columns
from barmill.functions.series import lag_expr
from barmill.operators.calendar import TradingCalendar
from barmill.operators.keyed import (
    skew_safe_join,
    hint_shuffle_join,
    broadcast_if_small,
)
from barmill.operators.market import Market
from barmill.operators.valuation import value_portfolio
from barmill.runtime import materialize_with_metrics

TAIL_DIVISOR = 20  # 95% value at risk: the tail is the worst 1/20 of days
MIN_DAYS = 20


def compute_risk_metrics(holdings: DataFrame, market: Market) -> DataFrame:
    """Compute market value, daily P&L volatility and tail risk for each account with holdings.

    A scenario is a past day on which every holding has a return. The four risk metrics are null for
    accounts with fewer than MIN_DAYS scenarios. P&L is aggregated by account and day before any
    per-account window runs, so even a very large account is reduced to one row per day.
    """
    valued_holdings, metrics = materialize_with_metrics(
        value_portfolio(holdings, market).select(
            "account_id", "symbol", "market_value"
        ),
        n="count(*)",
    )
    accounts = valued_holdings.groupBy("account_id").agg(
        *aliased_columns(
            market_value=f"sum({to_cents('market_value')}) / 100", n_holdings="count(*)"
        )
    )
    held_bars = market.bars.join(
        broadcast_if_small(valued_holdings.select("symbol").distinct(), metrics["n"]),
        "symbol",
        "semi",
    )
    daily_pnl = _compute_daily_pnl(
        valued_holdings, _compute_daily_returns(held_bars, market.calendar)
    )
    scenarios = daily_pnl.join(hint_shuffle_join(accounts), "account_id").where(
        "n_returns = n_holdings"
    )

    index = market.bars.where(f"symbol = {literal(market.strategy.index_symbol)}")
    index = _compute_daily_returns(index, market.calendar).selectExpr(
        "day_no", "day_return AS index_return"
    )
    risk_metrics = _aggregate_risk_metrics(
        scenarios.join(
            broadcast_if_small(index, len(market.calendar)), "day_no", "left"
        )
    )
    account_risk = accounts.drop("n_holdings").join(
        hint_shuffle_join(risk_metrics), "account_id", "left"
    )
    return account_risk.fillna(0, ["n_days"])


def _compute_daily_returns(bars: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Compute returns per symbol and `day_no` where that and the previous trading day have a price."""
    prices = bars.where("adjclose > 0").select(
        "symbol",
        "tradedate",
        *aliased_columns(
            day_no=calendar.ordinal("tradedate"), price=to_cents("adjclose")
        ),
    )
    lagged = with_expr_columns(
        prices, day_before=lag_expr("day_no"), price_before=lag_expr("price")
    )
    return lagged.where("day_before = day_no - 1").select(
        "symbol",
        "day_no",
        *aliased_columns(day_return=relative_change("price", "price_before")),
    )


def _compute_daily_pnl(valued_holdings: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute the P&L and count of the holdings that have a return, per account and day."""
    # Collapse to one row per symbol so Spark can split a skewed symbol's holdings across tasks.
    returns_by_symbol = returns.groupBy("symbol").agg(
        *aliased_columns(days="collect_list((day_no, day_return))")
    )
    return (
        skew_safe_join(
            valued_holdings, hint_shuffle_join(returns_by_symbol), ["symbol"], "inner"
        )
        .selectExpr("account_id", "market_value", "inline(days)")
        .groupBy("account_id", "day_no")
        .agg(
            *aliased_columns(
                profit="sum(market_value * day_return)", n_returns="count(*)"
            )
        )
    )


def _aggregate_risk_metrics(scenarios: DataFrame) -> DataFrame:
    loss_rank = "row_number() OVER (PARTITION BY account_id ORDER BY profit)"
    n_tail_days = f"ceil(count(*) OVER (PARTITION BY account_id) / {TAIL_DIVISOR})"
    ranked = with_expr_columns(
        scenarios, tail_profit=f"IF({loss_rank} <= {n_tail_days}, profit, NULL)"
    )
    slope = "regr_slope(profit, index_return)"
    metric_aggs = {
        "profit_std": "stddev_samp(profit)",
        "value_at_risk": "0 - max(tail_profit)",
        "expected_shortfall": "0 - avg(tail_profit)",
        "index_exposure": f"IF(min(index_return) < max(index_return), {slope}, NULL)",
    }
    guarded_aggs = {
        name: f"IF(count(*) >= {MIN_DAYS}, {expr}, NULL)"
        for name, expr in metric_aggs.items()
    }
    return ranked.groupBy("account_id").agg(
        *aliased_columns(n_days="count(*)", **guarded_aggs)
    )
