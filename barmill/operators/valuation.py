"""Mark-to-market valuation of holdings and accounts on the latest trading day."""

from pyspark.sql import DataFrame

from barmill.codes import LOT_SIZE
from barmill.functions.exact import to_cents, relative_change, whole_lots
from barmill.functions.formulas import with_expr_columns, aliased_columns
from barmill.functions.indicators import MA_PERIOD
from barmill.operators.exits import PURCHASE_BASE_PRICE
from barmill.operators.keyed import with_aggregates
from barmill.operators.market import Market
from barmill.operators.orders import IS_OPEN
from barmill.operators.ranking import top_n_per_group
from barmill.sources.tables import HOLDING_KEY

HAS_FULL_LOT = f"{whole_lots('shares')} >= {LOT_SIZE}"


def value_portfolio(holdings: DataFrame, market: Market) -> DataFrame:
    """Compute market value, P&L, holding period and advice for holdings of at least one lot.

    A symbol without a bar today is valued at its purchase price.
    """
    strategy = market.strategy
    valued_holdings = with_expr_columns(
        holdings.where(HAS_FULL_LOT).join(market.closing_prices(), "symbol", "left"),
        shares=whole_lots("shares"),
        price=f"coalesce(raw_close, {to_cents('buy_price')})",
        pnl_pct=relative_change(
            f"coalesce(hfq_close, {PURCHASE_BASE_PRICE})", PURCHASE_BASE_PRICE, 100
        ),
        holding_days=f"datediff({market.today}, buy_date)",
    )
    advice = f"""CASE
        WHEN pnl_pct > {strategy.near_target_pct} THEN 'near_target'
        WHEN holding_days >= {strategy.max_hold_days - 1} THEN 'near_limit'
        WHEN pnl_pct < 0 THEN 'loss'
        ELSE 'hold' END"""
    return valued_holdings.selectExpr(
        *HOLDING_KEY,
        "shares",
        "price / 100 AS last_price",
        "shares * price / 100 AS market_value",
        f"shares * {to_cents('buy_price')} / 100 AS cost",
        "pnl_pct",
        "holding_days",
        f"{advice} AS advice",
    )


def closing_figures(
    accounts: DataFrame, valued_holdings: DataFrame, history: DataFrame, market: Market
) -> DataFrame:
    """Compute each account's end-of-day assets and daily P&L.

    P&L is relative to the most recent prior close, falling back to the initial capital.
    `valued_holdings` is the output of `value_portfolio`; `n_holdings` counts its rows per account.
    """
    prior_history = history.where(f"nav_date < {market.today}")
    account_totals = with_aggregates(
        accounts.select("account_id", "init_capital", "available_cash"),
        "account_id",
        valued_holdings.select("account_id", "symbol", "market_value"),
        prior_history.select("account_id", "nav_date", "total_assets"),
        n_holdings="count(symbol)",
        cash=to_cents("max(available_cash)"),
        invested=f"coalesce(sum({to_cents('market_value')}), 0)",
        previous=to_cents(
            "coalesce(max_by(total_assets, nav_date), max(init_capital))"
        ),
    )
    return with_expr_columns(account_totals, total="cash + invested").selectExpr(
        "account_id",
        f"{market.today} AS nav_date",
        "total / 100 AS total_assets",
        "available_cash",
        "invested / 100 AS market_value",
        "(total - previous) / 100 AS daily_pnl",
        f"IF(previous > 0, rint({relative_change('total', 'previous', 10_000)}) / 10000, 0) AS daily_ret",
        "IF(total > 0, 100 * invested / total, 0) AS position_pct",
        "IF(total > 0, 100 * cash / total, 100) AS cash_pct",
        "n_holdings",
        "init_capital",
    )


def compute_exposure(
    holdings: DataFrame, orders: DataFrame, market: Market
) -> DataFrame:
    """Compute holders, shares, open orders and days to liquidate at average volume per symbol."""
    positions = value_portfolio(holdings, market).select(
        "symbol", "shares", "market_value"
    )
    open_orders = orders.where(IS_OPEN).select("symbol", "status")
    totals = (
        positions.unionByName(open_orders, allowMissingColumns=True)
        .groupBy("symbol")
        .agg(
            *aliased_columns(
                n_holders="count(shares)",
                held_shares="coalesce(sum(shares), 0)",
                n_open_orders="count(status)",
                market_value=f"coalesce(sum({to_cents('market_value')}), 0) / 100",
            )
        )
    )
    recent_bars = top_n_per_group(
        market.bars, ["symbol"], ["tradedate DESC"], MA_PERIOD, "recency"
    )
    avg_volumes = recent_bars.groupBy("symbol").agg(
        *aliased_columns(lots="avg(volume)")
    )
    joined = totals.join(avg_volumes, "symbol", "left")
    days_to_sell = f"IF(lots > 0, held_shares / ({LOT_SIZE} * lots), NULL)"
    return with_expr_columns(joined, days_to_sell=days_to_sell).drop("lots")
