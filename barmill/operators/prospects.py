"""Precomputed outcomes for each holding and possible fill over a historical date range.

Possible fill dates and the resulting exit dates and prices do not depend on an account's cash.
They can therefore be computed with joins, and only once per pick for all accounts.
"""

from pyspark.sql import DataFrame

from barmill.functions.exact import positive_or_default
from barmill.functions.formulas import with_expr_columns, aliased_columns, sql_struct
from barmill.functions.trading import (
    max_holding_days_bit,
    profit_pct,
    risk_weight,
    stop_loss_bit,
    stop_pct,
)
from barmill.operators.exits import PURCHASE_BASE_PRICE
from barmill.operators.keyed import materialize_for_join, skew_safe_join
from barmill.operators.orders import IS_OPEN, PICK_TO_ORDER_COLUMNS, find_possible_fills
from barmill.operators.past_markets import HistoricalMarkets
from barmill.operators.valuation import HAS_FULL_LOT
from barmill.runtime import materialize


def build_prospects(
    holdings: DataFrame, orders: DataFrame, markets: HistoricalMarkets
) -> DataFrame:
    """Return (account_id, shares, prospect) rows. Only holdings have shares; picks have no account.

    Prospect structs sort in the sequence in which accounts process their orders. Each is held from
    `bought_no` (0 for an existing holding) until `gone_no` (exclusive) and contains the unadjusted
    `closes` for those days in cents. It has a `sale` unless it is still held at the end of the span
    or is dropped for being less than a full lot. `origin` is "held", "pick", "own" (a stored
    order) or "replaceable" (a stored order with the same key as a pick).
    """
    strategy = markets.strategy
    order_key = ["symbol", "signal_date"]
    pick_orders = markets.picks.select(*aliased_columns(**PICK_TO_ORDER_COLUMNS))
    pick_keys = pick_orders.selectExpr(*order_key, "'replaceable' AS origin").hint(
        "broadcast"
    )
    stored_orders = (
        orders.where(IS_OPEN)
        .join(pick_keys, order_key, "left")
        .fillna({"origin": "own"})
    )
    candidates = stored_orders.unionByName(
        with_expr_columns(pick_orders, origin="'pick'"), allowMissingColumns=True
    )
    candidates = with_expr_columns(candidates, signal_no=markets.day_no("signal_date"))

    symbols = materialize_for_join(
        candidates.select("symbol").union(holdings.select("symbol")).distinct()
    )
    charts = materialize(markets.charts(symbols))
    fills = with_expr_columns(
        find_possible_fills(candidates, charts.where("is_quote"), strategy),
        bought_no="day_no",
        buy_date=markets.span.day_at("day_no"),
        buy_price="fill_price",
        atr_pct_buy=positive_or_default("atr_pct", strategy.usual_atr_pct),
    )
    initial_holdings = with_expr_columns(holdings, origin="'held'", bought_no="0")
    positions = initial_holdings.unionByName(fills, allowMissingColumns=True)

    chart_struct = "struct(day_no, close, hfq_close, chart_reason)"
    price_series = charts.groupBy("symbol").agg(
        *aliased_columns(charts=f"sort_array(collect_list({chart_struct}))")
    )
    price_series = price_series.join(markets.raw_closes(symbols), "symbol", "full")
    return _with_first_exit(
        skew_safe_join(positions, price_series, ["symbol"]), markets
    )


def _with_first_exit(positions: DataFrame, markets: HistoricalMarkets) -> DataFrame:
    """Build each position's prospect, selling on the first day in `charts` with an exit reason."""
    strategy = markets.strategy
    chart_date = markets.span.day_at("chart.day_no")
    pnl_pct = profit_pct("chart.hfq_close", PURCHASE_BASE_PRICE)
    stop_bit = stop_loss_bit(
        pnl_pct, stop_pct("atr_pct_buy", str(strategy.stop_atrs), strategy)
    )
    max_hold_bit = max_holding_days_bit(
        f"datediff({chart_date}, buy_date)", str(strategy.max_hold_days)
    )
    exit_reason = f"chart.chart_reason + {stop_bit} + {max_hold_bit}"
    exit_charts = f"filter(charts, chart -> chart.day_no > 1 AND {chart_date} > buy_date AND {exit_reason} > 0)"
    is_sellable = f"shares IS NULL OR {HAS_FULL_LOT}"
    with_exit = with_expr_columns(
        positions, chart=f"IF({is_sellable}, get({exit_charts}, 0), NULL)"
    )
    exit_day_no = (
        f"IF({is_sellable}, coalesce(chart.day_no, {len(markets.span) + 1}), 2)"
    )
    sale = sql_struct(
        price="chart.close / 100",
        cents_per_share="coalesce(try_element_at(raw_closes, chart.day_no), chart.close)",
        reason=exit_reason,
        pnl_pct=f"bround({pnl_pct}, 2)",
    )
    held_days = f"sequence(greatest(bought_no, 1), {exit_day_no} - 1)"
    passthrough_cols = ("signal_date", "symbol", "origin", "signal_no", "bought_no")
    prospect = sql_struct(
        **{
            name: name
            for name in (*passthrough_cols, "buy_date", "buy_price_hfq", "atr_pct_buy")
        },
        fill_price="buy_price",
        risk_weight=risk_weight("atr_pct_buy", strategy),
        gone_no=exit_day_no,
        sale=f"IF(chart IS NULL, NULL, {sale})",
        closes=f"transform({held_days}, n -> try_element_at(raw_closes, n))",
    )
    return with_exit.select("account_id", "shares", *aliased_columns(prospect=prospect))
