"""Account performance metrics. History has one row per account and date, so groups are small."""

from pyspark.sql import DataFrame

from barmill.functions.exact import to_cents
from barmill.functions.formulas import with_expr_columns, aliased_columns
from barmill.settings import Strategy


def drawdown(assets: str, peak: str) -> str:
    """Return SQL for the drawdown as a fraction of the peak, or 0 if the peak is not positive."""
    return f"IF({peak} > 0, ({peak} - {assets}) / {peak}, 0)"


def net_value_curve(history: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account's assets relative to initial capital, with running peak and drawdown."""
    capital = accounts.select("account_id", "init_capital")
    return (
        _with_drawdown(history)
        .join(capital, "account_id", "left")
        .selectExpr(
            "account_id",
            "nav_date",
            "IF(init_capital > 0, total_assets / init_capital, NULL) AS net_value",
            "peak_assets",
            "drawdown",
        )
    )


def compute_performance_metrics(
    accounts: DataFrame, history: DataFrame, strategy: Strategy = Strategy()
) -> DataFrame:
    """Compute each account's total P&L and risk metrics. Risk metrics are 0 before its second day."""
    days_per_year = strategy.trading_days_per_year
    excess_return = f"avg(daily_ret) - {strategy.risk_free_rate / days_per_year}"
    sharpe = (
        f"try_divide({excess_return}, stddev_samp(daily_ret)) * sqrt({days_per_year})"
    )
    account_stats = (
        _with_drawdown(history)
        .groupBy("account_id")
        .agg(
            *aliased_columns(
                n_days="count(*)",
                sharpe=f"IF(min(daily_ret) < max(daily_ret), {sharpe}, 0)",
                max_drawdown="max(drawdown)",
            )
        )
    )
    with_stats = accounts.join(account_stats, "account_id", "left").fillna(
        0, account_stats.columns
    )
    with_growth = with_expr_columns(
        with_stats, growth="IF(init_capital > 0, total_assets / init_capital, NULL)"
    )
    annual_return = f"""CASE WHEN n_days < 2 THEN 0
                      WHEN growth >= 0 THEN pow(growth, {days_per_year} / n_days) - 1 END"""
    return with_expr_columns(with_growth, annual_return=annual_return).selectExpr(
        "account_id",
        "n_days",
        f"({to_cents('total_assets')} - {to_cents('init_capital')}) / 100 AS total_pnl",
        "(growth - 1) * 100 AS total_pnl_pct",
        "sharpe",
        "max_drawdown",
        "annual_return",
        "IF(max_drawdown > 0, annual_return / max_drawdown, 0) AS calmar",
    )


def _with_drawdown(history: DataFrame) -> DataFrame:
    expanding_window = (
        "PARTITION BY account_id ORDER BY nav_date ROWS UNBOUNDED PRECEDING"
    )
    with_peak = with_expr_columns(
        history, peak_assets=f"max(total_assets) OVER ({expanding_window})"
    )
    return with_expr_columns(
        with_peak, drawdown=drawdown("total_assets", "peak_assets")
    )
