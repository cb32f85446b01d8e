"""Match orders against prices to determine fills and expirations, ignoring available cash."""

from pyspark.sql import DataFrame

from barmill.codes import Side, Status
from barmill.functions import macd
from barmill.functions.exact import to_cents, multiply_by_decimal
from barmill.functions.formulas import with_expr_columns, aliased_columns, sql_struct
from barmill.functions.indicators import MOVING_AVERAGE, MA_PERIOD, VOLUME_PERIOD
from barmill.functions.series import rolling_count, rolling_sum
from barmill.functions.trading import max_chase_price, classify_fill, fill_price
from barmill.operators.calendar import TradingCalendar
from barmill.operators.indicators import with_indicators
from barmill.operators.keyed import skew_safe_join, hint_shuffle_join
from barmill.operators.market import Market, MarketView
from barmill.settings import Strategy
from barmill.sources.tables import HOLDING_KEY, ORDER_KEY

IS_OPEN = f"status = {Status.PENDING}"
PICK_TO_ORDER_COLUMNS = {
    "symbol": "symbol",
    "signal_date": "tradedate",
    "planned_buy_price": "planned_buy_price",
    "signal_close": "close",
    "trade_type": str(Side.BUY),
    "status": str(Status.PENDING),
    "signal_strength": "signal_strength",
    "atr_pct": "atr_pct",
}
_FILL_PRICE_EXPRS = {
    "fill_price": "price / 100",
    "buy_price_hfq": "IF(close > 0, rint(price * hfq_close / close), price) / 100",
}


def check_order_prices(
    orders: DataFrame, holdings: DataFrame, market: Market
) -> DataFrame:
    """Evaluate each open order from before today independently against today's bar.

    `verdict` is the first match among "expired", "skip_dup" (already held), "skip_no_data",
    "skip_confirm" (only with `confirm_fills`), "touch", "strong_open" and "skip_no_touch". Fills
    ("touch" and "strong_open") include `fill_price` and its back-adjusted form, `buy_price_hfq`.
    """
    strategy = market.strategy
    quotes = market.forward_bars(0).select(
        "symbol", "open", "low", "close", "hfq_close"
    )
    is_unconfirmed = "false"
    if strategy.confirm_fills:
        quotes = quotes.join(compute_confirmations(market), "symbol")
        is_unconfirmed = "kind = 'touch' AND confirmation != 'confirmed'"

    pending_orders = _with_price_limits(
        orders.where(f"{IS_OPEN} AND signal_date < {market.today}"), strategy
    )
    held_flags = holdings.selectExpr(*HOLDING_KEY, "true AS held")
    with_quotes = with_expr_columns(
        skew_safe_join(
            pending_orders.join(held_flags, HOLDING_KEY, "left"), quotes, ["symbol"]
        ),
        trade_gap=market.calendar.days_after("signal_date"),
        kind=classify_fill("limit_price", "ceiling", "open", "low"),
    )
    checked_orders = with_expr_columns(
        with_quotes,
        verdict=f"""CASE
            WHEN trade_gap > {strategy.valid_trading_days} THEN 'expired'
            WHEN held THEN 'skip_dup'
            WHEN close IS NULL THEN 'skip_no_data'
            WHEN {is_unconfirmed} THEN 'skip_confirm'
            ELSE coalesce(kind, 'skip_no_touch') END""",
    )
    return with_expr_columns(
        checked_orders, price=fill_price("verdict", "limit_price", "open")
    ).select(
        *ORDER_KEY,
        "trade_gap",
        "verdict",
        *aliased_columns(**_FILL_PRICE_EXPRS),
        "atr_pct",
    )


def find_possible_fills(
    orders: DataFrame, quotes: DataFrame, strategy: Strategy
) -> DataFrame:
    """Return one row per order and valid day it would fill on, priced as in `check_order_prices`.

    Days are ordinals: orders need a `signal_no`, and quotes need a `day_no` and a `confirmed` flag.
    """
    days = f"explode(sequence(signal_no, signal_no + {strategy.valid_trading_days}))"
    order_days = with_expr_columns(
        _with_price_limits(orders, strategy), day_no=days
    ).where("day_no > signal_no")
    with_quotes = with_expr_columns(
        order_days.join(hint_shuffle_join(quotes), ["symbol", "day_no"]),
        kind=classify_fill("limit_price", "ceiling", "open", "low"),
    )
    fills = with_quotes.where("kind = 'strong_open' OR (kind = 'touch' AND confirmed)")
    priced_fills = with_expr_columns(
        fills, price=fill_price("kind", "limit_price", "open")
    )
    return priced_fills.select(
        *orders.columns, "day_no", *aliased_columns(**_FILL_PRICE_EXPRS)
    )


def compute_confirmations(market: MarketView) -> DataFrame:
    """Return "confirmed" or the first failed quality check for each symbol with a bar today."""
    strategy = market.strategy
    lookback_days = strategy.confirm_lookback_days
    volume_exprs = {
        "prior_shares": rolling_sum(to_cents("volume"), VOLUME_PERIOD, skip=1),
        "prior_volume_bars": rolling_count("volume", VOLUME_PERIOD, skip=1),
    }
    macd_lines = macd.trailing(lookback_days, max_bars=lookback_days + 1)
    enriched_bars = with_indicators(
        market.forward_bars(lookback_days), MOVING_AVERAGE, macd_lines, (volume_exprs,)
    )
    volume_threshold = multiply_by_decimal(
        "prior_shares", strategy.confirm_volume_share
    )
    confirmation = f"""CASE
        WHEN n_bars < {MA_PERIOD} THEN 'short_history'
        WHEN prior_shares > 0 AND {to_cents("volume")} * prior_volume_bars < {volume_threshold}
            THEN 'low_volume'
        WHEN close * {MA_PERIOD} < {multiply_by_decimal("close_sum", strategy.confirm_mean_share)}
            THEN 'below_ma20'
        WHEN n_bars >= {strategy.confirm_macd_min_bars}
             AND (hist <= 0 OR (hist < hist_1 AND hist_1 < hist_2)) THEN 'weak_macd'
        ELSE 'confirmed' END"""
    todays_bars = enriched_bars.where(f"tradedate = {market.today}")
    return todays_bars.select(
        "symbol", "n_bars", *aliased_columns(confirmation=confirmation)
    )


def confirm_touched_orders(checked_orders: DataFrame, market: Market) -> DataFrame:
    """Join the "touch" orders from `check_order_prices` to their symbol's confirmation status."""
    touched = (
        checked_orders.where("verdict = 'touch'").select(*ORDER_KEY).hint("rebalance")
    )
    with_confirmations = skew_safe_join(
        touched, compute_confirmations(market), ["symbol"], "inner"
    )
    return with_confirmations.select(*ORDER_KEY, "n_bars", "confirmation")


def with_first_fills(
    orders: DataFrame,
    bars: DataFrame,
    calendar: TradingCalendar,
    strategy: Strategy = Strategy(),
) -> DataFrame:
    """Add each order's fill outcome, based on the unadjusted bars in its validity period.

    `outcome` is "touch" or "strong_open" (with `fill_date` and `fill_price`), "expired" from
    `expiry_date` onward, or otherwise "pending". Subsequent quotes are pre-aggregated per symbol
    and day, so the orders go through a single join that can split skewed symbols.
    """
    n_days = strategy.valid_trading_days
    signal_day = calendar.ordinal("signal_date")
    earliest, latest = orders.selectExpr(
        f"min({signal_day})", f"max({signal_day})"
    ).collect()[0]
    fill_calendar = TradingCalendar(
        calendar.days[earliest : 0 if latest is None else latest + n_days]
    )
    quote_struct = sql_struct(
        tradedate="tradedate", open=to_cents("open"), low=to_cents("low")
    )
    subsequent_quotes = (
        bars.where(fill_calendar.spans("tradedate"))
        .selectExpr("*", f"explode(sequence(1, {n_days})) AS back")
        .groupBy(
            "symbol", *aliased_columns(day_no=f"{calendar.ordinal('tradedate')} - back")
        )
        .agg(*aliased_columns(quotes=f"sort_array(collect_list({quote_struct}))"))
    )
    fill_kind = classify_fill("limit_price", "ceiling", "quote.open", "quote.low")
    with_limits = with_expr_columns(
        _with_price_limits(orders, strategy), day_no=signal_day
    )
    matched = with_expr_columns(
        skew_safe_join(
            with_limits, hint_shuffle_join(subsequent_quotes), ["symbol", "day_no"]
        ),
        quote=f"get(filter(quotes, quote -> {fill_kind} IS NOT NULL), 0)",
        expiry_date=calendar.day_at(f"day_no + {n_days + 1}"),
    )
    return with_expr_columns(matched, kind=fill_kind).select(
        *orders.columns,
        *aliased_columns(
            outcome="coalesce(kind, IF(expiry_date IS NULL, 'pending', 'expired'))",
            fill_date="quote.tradedate",
            fill_price=f"{fill_price('kind', 'limit_price', 'quote.open')} / 100",
        ),
        "expiry_date",
    )


def expire_overdue_orders(orders: DataFrame, market: Market) -> DataFrame:
    """Expire open orders whose signal is more than `valid_trading_days` trading days old."""
    is_overdue = f"{market.calendar.days_after('signal_date')} > {market.strategy.valid_trading_days}"
    return with_expr_columns(
        orders, status=f"IF({IS_OPEN} AND {is_overdue}, {Status.EXPIRED}, status)"
    )


def create_orders(
    picks: DataFrame, accounts: DataFrame, holdings: DataFrame
) -> DataFrame:
    """Create an open order per account and pick, unless the account already holds the symbol.

    `picks` is the day's shortlist, which is sent to every task as one small array.
    """
    picks_array = picks.selectExpr(
        f"collect_list({sql_struct(**PICK_TO_ORDER_COLUMNS)})"
    ).scalar()
    candidate_orders = accounts.withColumn("picks", picks_array).selectExpr(
        "account_id", "inline(picks)"
    )
    return candidate_orders.join(holdings, HOLDING_KEY, "left_anti")


def _with_price_limits(orders: DataFrame, strategy: Strategy) -> DataFrame:
    """Add `limit_price` and `ceiling` (the maximum price for a strong-open fill), in cents."""
    signal_close = to_cents("coalesce(signal_close, planned_buy_price)")
    return with_expr_columns(
        orders,
        limit_price=to_cents("planned_buy_price"),
        ceiling=max_chase_price(signal_close, "coalesce(signal_strength, 0)", strategy),
    )
