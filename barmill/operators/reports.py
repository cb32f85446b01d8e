"""Sections of the daily report, formatted for display."""

from pyspark.sql import DataFrame

from barmill.functions import labels
from barmill.functions.exact import (
    to_cents,
    relative_change,
    decimal_product,
    whole_lots,
)
from barmill.functions.formulas import with_expr_columns
from barmill.functions.symbols import is_growth_board
from barmill.operators.keyed import with_aggregates
from barmill.operators.listings import with_board
from barmill.operators.orders import IS_OPEN
from barmill.operators.ranking import numbered, top_n_per_group
from barmill.operators.screens import RANKING_ORDER
from barmill.settings import Strategy
from barmill.sources.tables import ORDER_KEY


def build_pick_lists(signals: DataFrame, strategy: Strategy = Strategy()) -> DataFrame:
    """Build two lists of the day's top signals: "all" and "no_growth" (growth boards excluded)."""
    candidates = with_expr_columns(
        signals, list_name="explode(array('all', 'no_growth'))"
    ).where(f"list_name = 'all' OR NOT {is_growth_board('symbol')}")
    top_picks = top_n_per_group(
        candidates, ["list_name"], RANKING_ORDER, strategy.top_n, "pick_rank"
    )
    return with_board(top_picks).selectExpr(
        "list_name",
        "pick_rank",
        "symbol",
        "code",
        "board",
        "close",
        "planned_buy_price",
        f"{labels.format_fixed('100 * atr_pct', 2)} || '%' AS atr_text",
        "kline_pattern",
        f"{labels.signed_percent(decimal_product('100', 'ret_5d'))} AS ret_5d_text",
        f"{labels.signed_percent(decimal_product('100', 'ret_20d'))} AS ret_20d_text",
    )


def list_open_orders(orders: DataFrame) -> DataFrame:
    """List open orders per account, numbered newest first, with the limit price's discount to the close."""
    open_orders = orders.where(IS_OPEN).selectExpr(
        *ORDER_KEY,
        "trade_type",
        "planned_buy_price",
        "coalesce(signal_close, planned_buy_price) AS reference_close",
    )
    discount = relative_change(
        to_cents("planned_buy_price"), to_cents("reference_close"), 100
    )
    lines = numbered(
        open_orders, ["account_id"], ["signal_date DESC", "symbol"], "line_no"
    )
    return with_board(lines).selectExpr(
        *ORDER_KEY,
        "line_no",
        "board",
        f"{labels.side('trade_type')} AS side",
        "planned_buy_price",
        "reference_close",
        f"coalesce({discount}, 0) AS discount_pct",
    )


def build_statement_lines(trades: DataFrame) -> DataFrame:
    """Return each dated trade with its side, reasons, whole-lot shares and return formatted for display."""
    fee_note = (
        f"IF(fee > 0, concat(' (fee ', {labels.format_fixed('fee', 2)}, ')'), '')"
    )
    return with_board(trades.where("trade_date IS NOT NULL")).selectExpr(
        "account_id",
        "trade_date",
        "symbol",
        "board",
        f"{labels.side('trade_type')} AS side",
        "price",
        f"coalesce({whole_lots('shares')}, 0) AS shown_shares",
        f"{labels.reason_text('reason')} || {fee_note} AS reason_text",
        f"coalesce({labels.signed_percent('pnl_pct')}, '') AS pnl_text",
    )


def with_row_counts(accounts: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add a column for each keyword argument with the account's row count in that table."""
    tagged = (
        df.selectExpr("account_id", f"true AS {name}") for name, df in tables.items()
    )
    count_aggs = {name: f"count({name})" for name in tables}
    return with_aggregates(accounts, "account_id", *tagged, **count_aggs)
