"""The six exit rules. The four chart-based rules are evaluated once per symbol, not per holding."""

from pyspark.sql import DataFrame

from barmill.codes import Reason
from barmill.functions import candles, catalogue, macd
from barmill.functions.exact import to_cents, multiply_by_decimal
from barmill.functions.formulas import with_expr_columns, aliased_columns
from barmill.functions.indicators import MOVING_AVERAGE, MA_PERIOD
from barmill.functions.series import Indicator, sum_over_prior_days
from barmill.functions.trading import (
    max_holding_days_bit,
    profit_pct,
    stop_loss_bit,
    stop_pct,
)
from barmill.operators.indicators import with_indicators
from barmill.operators.keyed import skew_safe_join
from barmill.operators.market import Market, MarketView
from barmill.settings import Strategy
from barmill.sources.tables import HOLDING_KEY

# Back-adjusted purchase price in cents. Holdings that predate `buy_price_hfq` use `buy_price`.
PURCHASE_BASE_PRICE = to_cents("coalesce(buy_price_hfq, buy_price)")


def chart_indicators(strategy: Strategy, max_bars: int) -> tuple[Indicator, ...]:
    """Return the indicators required by `chart_reason`, limited to the chart lookback window."""
    lookback_days = strategy.chart_lookback_days
    patterns = (
        catalogue.catalogue if strategy.full_candle_catalogue else candles.classic
    )
    chart_mean = (
        {},
        {},
        {"earlier_sum": sum_over_prior_days("close", lookback_days)},
        {
            "chart_mean": f"IF(n_bars >= {MA_PERIOD}, ma20, (earlier_sum + close) / n_bars)"
        },
    )
    return (
        MOVING_AVERAGE,
        macd.trailing(lookback_days, max_bars),
        patterns("n_bars"),
        chart_mean,
    )


def chart_reason(strategy: Strategy) -> str:
    """Return SQL for a bar's chart-based exit bitmask, shared by all holdings of the symbol."""
    rules = {
        Reason.BELOW_MA20: "close < chart_mean",
        Reason.BELOW_MID_BAND: "chart_mean > 0 AND close < chart_mean AND chart_mean < prev_close",
        Reason.BEAR_PATTERN: "array_contains(directions, -1)",
        Reason.MACD_FALLING: f"n_bars >= {strategy.exit_macd_min_bars} AND hist < hist_1",
    }
    return " + ".join(f"IF({condition}, {bit}, 0)" for bit, condition in rules.items())


def get_latest_charts(market: MarketView) -> DataFrame:
    """Return each symbol's latest bar in the lookback window with indicators and `chart_reason`."""
    strategy = market.strategy
    lookback_days = strategy.chart_lookback_days
    indicators = chart_indicators(strategy, max_bars=lookback_days + 1)
    enriched_bars = with_indicators(market.forward_bars(lookback_days), *indicators)
    return with_expr_columns(
        enriched_bars.where("next_close IS NULL"), chart_reason=chart_reason(strategy)
    )


def compute_exit_signals(holdings: DataFrame, market: Market) -> DataFrame:
    """Compute the `reason` bitmask of each holding bought before today from `get_latest_charts`."""
    strategy = market.strategy
    charts = get_latest_charts(market).select(
        "symbol", "close", "hfq_close", "chart_mean", "chart_reason"
    )
    positions = skew_safe_join(
        holdings.where(f"buy_date < {market.today}"), charts, ["symbol"], "inner"
    )
    stop_loss_expr = stop_loss_bit(
        "pnl_pct", stop_pct("atr_pct_buy", str(strategy.stop_atrs), strategy)
    )
    max_hold_expr = max_holding_days_bit(
        f"datediff({market.today}, buy_date)", str(strategy.max_hold_days)
    )
    return with_expr_columns(
        positions, pnl_pct=profit_pct("hfq_close", PURCHASE_BASE_PRICE)
    ).select(
        *HOLDING_KEY,
        *aliased_columns(last_close="close / 100", ma20="chart_mean / 100"),
        "pnl_pct",
        *aliased_columns(reason=f"chart_reason + {stop_loss_expr} + {max_hold_expr}"),
        "shares",
    )


def sales(
    holdings: DataFrame, eligible_accounts: DataFrame, market: Market
) -> DataFrame:
    """Return a sale for each holding in `eligible_accounts` that has an exit signal.

    Proceeds use today's unadjusted close, or the latest forward-adjusted close if suspended.
    """
    exit_signals = compute_exit_signals(holdings, market).where("reason > 0")
    eligible_exits = exit_signals.join(eligible_accounts, "account_id", "left_semi")
    priced_sales = with_expr_columns(
        eligible_exits.join(market.closing_prices(), "symbol", "left"),
        gross=f"shares * coalesce(raw_close, {to_cents('last_close')})",
    )
    return with_expr_columns(
        priced_sales,
        fee=f"rint({multiply_by_decimal('gross', market.strategy.sell_fee)})",
    ).selectExpr(
        *HOLDING_KEY,
        f"{market.today} AS trade_date",
        "last_close AS price",
        "shares",
        "reason",
        "bround(pnl_pct, 2) AS pnl_pct",
        "gross / 100 AS gross",
        "fee / 100 AS fee",
        "(gross - fee) / 100 AS net_cash",
    )


def find_first_stop_hits(
    holdings: DataFrame, closes: DataFrame, strategy: Strategy
) -> DataFrame:
    """Find the first `adjusted_closes` row after purchase that triggers each holding's stop loss."""
    closes_by_symbol = closes.groupBy("symbol").agg(
        *aliased_columns(
            lowest="min(close)",
            closes="sort_array(collect_list(struct(tradedate, close)))",
        )
    )
    holdings_with_stops = with_expr_columns(
        holdings.where(f"buy_date IS NOT NULL AND {PURCHASE_BASE_PRICE} > 0"),
        base=PURCHASE_BASE_PRICE,
        stop_pct=stop_pct("atr_pct_buy", str(strategy.stop_atrs), strategy),
    )
    is_stop_hit = (
        f"bar.tradedate > buy_date AND {profit_pct('bar.close', 'base')} <= stop_pct"
    )
    candidates = skew_safe_join(
        holdings_with_stops, closes_by_symbol, ["symbol"], "inner"
    ).where(f"{profit_pct('lowest', 'base')} <= stop_pct")
    return with_expr_columns(
        candidates, bar=f"explode(slice(filter(closes, bar -> {is_stop_hit}), 1, 1))"
    ).select(
        *HOLDING_KEY,
        *aliased_columns(
            alert_date="bar.tradedate",
            price="bar.close / 100",
            pnl_pct=profit_pct("bar.close", "base"),
        ),
        "stop_pct",
    )
