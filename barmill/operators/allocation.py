"""Compute each account's buying capacity and allocate cash to its orders."""

from pyspark.sql import DataFrame

from barmill.codes import Status
from barmill.functions.exact import to_micros, positive_or_default, round_half_even
from barmill.functions.formulas import with_expr_columns, aliased_columns, sql_struct
from barmill.functions.trading import OrderSizer, risk_weight
from barmill.operators.keyed import (
    materialize_for_join,
    skew_safe_join,
    hint_shuffle_join,
    broadcast_if_small,
    with_aggregates,
)
from barmill.operators.market import Market
from barmill.operators.ranking import top_n_per_group
from barmill.runtime import materialize, materialize_with_metrics
from barmill.settings import Strategy
from barmill.sources.tables import ORDER_KEY

ORDERS_PER_PASS = 100
QUEUE_ORDER = ["signal_date", "symbol"]
COUNTED_OUTCOMES = (
    "filled",
    "expired",
    "paused",
    "skip_dup",
    "skip_no_data",
    "skip_no_touch",
    "skip_capacity",
    "skip_cash",
)


def compute_buying_capacity(
    accounts: DataFrame, holdings: DataFrame, market: Market
) -> DataFrame:
    """Compute each account's position limit minus the current market value of its holdings."""
    strategy = market.strategy
    priced_holdings = holdings.join(market.closing_prices(), "symbol", "left")
    account_state = with_aggregates(
        accounts,
        "account_id",
        priced_holdings.select("account_id", "symbol", "shares", "raw_close"),
        n_holdings="count(symbol)",
        holdings_value="coalesce(sum(shares * raw_close), 0) / 100",
    ).withColumn("ratio", market.position_ratio())
    capacity_micros = (
        f"{to_micros('total_assets * ratio')} - {to_micros('holdings_value')}"
    )
    return account_state.select(
        "account_id",
        "n_holdings",
        "holdings_value",
        *aliased_columns(
            position_ratio="ratio",
            capacity=f"({capacity_micros}) / 1e6",
            base_budget=f"least({strategy.position_cash}, total_assets / {strategy.max_holdings})",
            can_buy=f"{capacity_micros} > 0",
        ),
        "available_cash",
    )


def size_orders_independently(
    checked_orders: DataFrame, capacity: DataFrame, strategy: Strategy
) -> DataFrame:
    """Size each fillable order from `check_order_prices`, ignoring the account's other orders."""
    sizer = OrderSizer("bid", "wallet", strategy)
    bids = _with_bids(checked_orders, strategy).where("fill_price IS NOT NULL")
    funded_bids = skew_safe_join(
        bids,
        _build_opening_wallets(capacity, strategy).where("can_buy"),
        ["account_id"],
        "inner",
    )
    gross = sizer.gross("shares")
    fee = sizer.fee("shares")
    return with_expr_columns(funded_bids, shares=sizer.shares).select(
        *ORDER_KEY,
        *aliased_columns(risk_weight="bid.risk_weight", target_cash=sizer.target),
        "shares",
        *aliased_columns(
            gross=gross, fee=fee, cost=round_half_even(f"{gross} + {fee}", 2)
        ),
        "buy_price_hfq",
    )


def allocate_orders(
    checked_orders: DataFrame,
    capacity: DataFrame,
    strategy: Strategy,
    orders_per_pass: int = ORDERS_PER_PASS,
) -> DataFrame:
    """Allocate cash to each account's orders from `check_order_prices`, oldest signal first.

    Every order of a known account gets an `outcome`, `cash_after` and `new_status`; filled orders
    also get a price, shares and fee. An account's wallet only changes on a fill, and there are at
    most `max_holdings` fills. These few wallet states are computed first, then all orders are
    evaluated in parallel, each against the state at its queue position. The result is materialized
    because booking reads it several times.
    """
    bids = materialize(_with_bids(checked_orders, strategy))
    histories = _build_wallet_histories(
        bids, _build_opening_wallets(capacity, strategy), strategy, orders_per_pass
    )
    sizer = OrderSizer("bid", "earlier[0]", strategy)
    with_prior_wallets = with_expr_columns(
        bids.join(histories, "account_id"),
        earlier="""filter(trail, wallet -> wallet.symbol IS NULL
                          OR (wallet.signal_date, wallet.symbol) < (signal_date, symbol))""",
    )
    classified = with_expr_columns(
        with_prior_wallets,
        outcome=f"""CASE
            WHEN NOT can_buy THEN 'paused'
            WHEN verdict = 'expired' THEN verdict
            WHEN array_position(earlier.symbol, symbol) > 0 THEN 'skip_dup'
            WHEN verdict IN ('skip_dup', 'skip_no_data', 'skip_confirm') THEN verdict
            ELSE {sizer.outcome} END""",
    )
    sized = with_expr_columns(
        classified, shares=f"IF(outcome = 'filled', {sizer.shares}, NULL)"
    )
    total_cost = f"coalesce({sizer.gross('shares')} + {sizer.fee('shares')}, 0)"
    outcomes = sized.select(
        *ORDER_KEY,
        "outcome",
        *aliased_columns(fill_price="IF(outcome = 'filled', fill_price, NULL)"),
        "shares",
        *aliased_columns(
            fee=sizer.fee("shares"),
            cash_after=round_half_even(f"earlier[0].cash - {total_cost}", 2),
            new_status=f"""CASE
                WHEN array_position(trail.symbol, symbol) > 0 THEN {Status.FILLED}
                WHEN outcome IN ('expired', 'expired_cash') THEN {Status.EXPIRED}
                ELSE {Status.PENDING} END""",
            atr_pct_buy=positive_or_default("atr_pct", strategy.usual_atr_pct),
        ),
        "buy_price_hfq",
    )
    return materialize_for_join(outcomes)


def count_outcomes(outcomes: DataFrame, strategy: Strategy) -> DataFrame:
    """Count `allocate_orders` outcomes per account; "expired_cash" counts as `skip_cash`."""
    labels = [*COUNTED_OUTCOMES, *(["skip_confirm"] if strategy.confirm_fills else [])]
    counts = {label: f"count_if(outcome = '{label}')" for label in labels}
    counts["skip_cash"] = "count_if(outcome IN ('skip_cash', 'expired_cash'))"
    return outcomes.groupBy("account_id").agg(
        *aliased_columns(n_orders="count(*)", **counts)
    )


def _with_bids(checked_orders: DataFrame, strategy: Strategy) -> DataFrame:
    """Add `bid`, the input struct for `OrderSizer`, which sorts in queue order."""
    bid = sql_struct(
        signal_date="signal_date",
        symbol="symbol",
        fill_price="fill_price",
        risk_weight=risk_weight("atr_pct", strategy),
    )
    return with_expr_columns(checked_orders, bid=bid)


def _build_opening_wallets(capacity: DataFrame, strategy: Strategy) -> DataFrame:
    """Build each account's opening `wallet`. Later states identify the fill that produced them."""
    wallet = sql_struct(
        signal_date="CAST(NULL AS DATE)",
        symbol="CAST(NULL AS STRING)",
        cash="available_cash",
        capacity="capacity",
        base_budget="base_budget",
        free_places=f"{strategy.max_holdings} - n_holdings",
    )
    return capacity.select("account_id", "can_buy", *aliased_columns(wallet=wallet))


def _build_wallet_histories(
    bids: DataFrame, wallets: DataFrame, strategy: Strategy, orders_per_pass: int
) -> DataFrame:
    """Build each account's wallet history (`trail`), newest first.

    The history has one state per fill, followed by the opening state. Each pass processes only the
    head of each queue, so no task has to hold all of an account's orders. Balances only decrease,
    so a skipped order can never fill later. The next pass therefore starts from the orders that
    are still affordable and fills at least the first. One pass is almost always enough, and there
    are never more than `max_holdings` + 1.
    """
    histories = wallets.selectExpr("account_id", "can_buy", "array(wallet) AS trail")
    queued = bids.where("fill_price IS NOT NULL").select(*ORDER_KEY, "bid")
    while True:
        queue_heads = (
            top_n_per_group(
                queued, ["account_id"], QUEUE_ORDER, orders_per_pass, "place"
            )
            .groupBy("account_id")
            .agg(*aliased_columns(head="sort_array(collect_list(bid))"))
        )
        updated = with_expr_columns(
            histories.join(hint_shuffle_join(queue_heads), "account_id", "left"),
            trail=f"IF(can_buy AND head IS NOT NULL, {_process_bids_sql('head', 'trail', strategy)}, trail)",
        )
        is_unfinished = (
            f"can_buy AND size(head) = {orders_per_pass} AND trail[0].free_places > 0"
        )
        histories, metrics = materialize_with_metrics(
            updated.selectExpr(
                "account_id", "can_buy", "trail", f"{is_unfinished} AS unfinished"
            ),
            n_accounts="count(*)",
            unfinished="count_if(unfinished)",
        )
        if not metrics["unfinished"]:
            return broadcast_if_small(
                histories.drop("unfinished"), metrics["n_accounts"]
            )
        remaining = queued.join(histories.where("unfinished"), "account_id")
        affordable = remaining.where(_can_fill_sql("bid", "trail", strategy))
        queued = materialize(affordable.select(*ORDER_KEY, "bid"))


def _can_fill_sql(bid: str, history: str, strategy: Strategy) -> str:
    """Build a SQL predicate that is true if the latest wallet in `history` can fill the bid."""
    outcome = OrderSizer(bid, f"{history}[0]", strategy).outcome
    return (
        f"array_position({history}.symbol, {bid}.symbol) = 0 AND {outcome} = 'filled'"
    )


def _process_bids_sql(bids: str, history: str, strategy: Strategy) -> str:
    """Build SQL that folds an array of bids into `history`, prepending a wallet state per fill."""
    sizer = OrderSizer("next", "so_far[0]", strategy)
    gross = sizer.gross(sizer.shares)
    fee = sizer.fee(sizer.shares)
    updated_wallet = sql_struct(
        signal_date="next.signal_date",
        symbol="next.symbol",
        cash=f"so_far[0].cash - {gross} - {fee}",
        capacity=f"so_far[0].capacity - {gross}",
        base_budget="so_far[0].base_budget",
        free_places="so_far[0].free_places - 1",
    )
    merge_expr = f"IF({_can_fill_sql('next', 'so_far', strategy)}, concat(array({updated_wallet}), so_far), so_far)"
    return f"aggregate({bids}, {history}, (so_far, next) -> {merge_expr})"
