"""Trade ledger analytics. The ledger has no primary key, so rows are deduplicated on all columns."""

from pyspark.sql import DataFrame

from barmill.codes import EXIT_REASONS, Side
from barmill.functions.exact import to_cents
from barmill.functions.formulas import sql_array, with_expr_columns, aliased_columns
from barmill.operators.calendar import TradingCalendar
from barmill.operators.keyed import forward_fill, hint_shuffle_join
from barmill.sources.tables import HOLDING_KEY

_IS_BUY = f"trade_type = {Side.BUY}"
_SIGNED_SHARES = f"IF({_IS_BUY}, shares, -shares)"


def match_round_trips(trades: DataFrame) -> DataFrame:
    """Aggregate each position's trades into daily legs and pair each buy with the next leg if a sale."""
    legs = (
        with_expr_columns(_distinct_complete_trades(trades), is_buy=_IS_BUY)
        .groupBy(*HOLDING_KEY, "trade_date", "is_buy")
        .agg(
            *aliased_columns(
                shares="sum(shares)",
                value=f"sum(shares * {to_cents('price')})",
                fee=f"coalesce(sum({to_cents('fee')}), 0)",
            )
        )
    )
    sale_struct = (
        "IF(is_buy, NULL, struct(trade_date, shares, value - fee AS proceeds))"
    )
    sales_first_window = "PARTITION BY account_id, symbol ORDER BY trade_date, is_buy"
    paired_legs = with_expr_columns(
        legs, sale=f"lead({sale_struct}) OVER ({sales_first_window})"
    )
    return paired_legs.where("is_buy").select(
        *HOLDING_KEY,
        *aliased_columns(
            buy_date="trade_date",
            sell_date="sale.trade_date",
            shares_bought="shares",
            shares_sold="sale.shares",
            cost="(value + fee) / 100",
            proceeds="sale.proceeds / 100",
            net_profit="(sale.proceeds - value - fee) / 100",
            days_held="datediff(sale.trade_date, trade_date)",
        ),
    )


def count_exit_reasons(trades: DataFrame) -> DataFrame:
    """Aggregate sales by month and exit reason bit. A `reason_bit` of 0 means no exit reason."""
    sales = trades.where(
        f"trade_type = {Side.SELL} AND trade_date IS NOT NULL"
    ).distinct()
    sales_with_bits = with_expr_columns(
        sales,
        month_start="trunc(trade_date, 'month')",
        bits=f"coalesce(reason, 0) & {sum(EXIT_REASONS)}",
    )
    return (
        with_expr_columns(
            sales_with_bits, reason_bit=f"explode({sql_array([0, *EXIT_REASONS])})"
        )
        .where("bits & reason_bit != 0 OR bits = reason_bit")
        .groupBy("month_start", "reason_bit")
        .agg(
            *aliased_columns(
                n_sales="count(*)",
                n_accounts="count(DISTINCT account_id)",
                n_wins="count_if(pnl_pct > 0)",
                avg_pnl_pct="avg(pnl_pct)",
                total_fee=f"coalesce(sum({to_cents('fee')}), 0) / 100",
            )
        )
    )


def find_position_mismatches(trades: DataFrame, holdings: DataFrame) -> DataFrame:
    """Reconcile the ledger with the holdings and return positions whose share counts differ."""
    traded_shares = trades.distinct().selectExpr(
        *HOLDING_KEY, f"coalesce({_SIGNED_SHARES}, 0) AS traded"
    )
    held_shares = holdings.selectExpr(*HOLDING_KEY, "shares AS held")
    mismatch_type = """CASE WHEN count(traded) = 0 THEN 'no_trades'
                      WHEN count(held) = 0 THEN 'not_held' ELSE 'shares_differ' END"""
    return (
        traded_shares.unionByName(held_shares, allowMissingColumns=True)
        .groupBy(*HOLDING_KEY)
        .agg(
            *aliased_columns(
                ledger_shares="coalesce(sum(traded), 0)",
                held_shares="coalesce(sum(held), 0)",
                difference="coalesce(sum(held), 0) - coalesce(sum(traded), 0)",
                finding=mismatch_type,
            )
        )
        .where("difference != 0")
    )


def daily_valuation(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Mark each account's open ledger positions to market daily, using the latest known close."""
    calendar = TradingCalendar.of(bars)
    last_day_no = len(calendar)
    position_changes = (
        with_expr_columns(
            _distinct_complete_trades(trades),
            day_no=calendar.next_ordinal("trade_date"),
        )
        .where(f"day_no <= {last_day_no}")
        .groupBy(*HOLDING_KEY, "day_no")
        .agg(*aliased_columns(change=f"sum({_SIGNED_SHARES})"))
    )
    balances = with_expr_columns(
        position_changes,
        shares="sum(change) OVER (PARTITION BY account_id, symbol ORDER BY day_no)",
    )
    positions = forward_fill(balances, HOLDING_KEY, "day_no", last_day_no).where(
        "shares > 0"
    )

    quotes = bars.where("close > 0").select(
        "symbol",
        *aliased_columns(day_no=calendar.ordinal("tradedate"), close=to_cents("close")),
    )
    prices = forward_fill(
        with_expr_columns(quotes, quoted_no="day_no"), ["symbol"], "day_no", last_day_no
    )
    priced_positions = positions.join(
        hint_shuffle_join(prices), ["symbol", "day_no"], "left"
    )
    metrics = {
        "n_positions": "count(*)",
        "n_unpriced": "count_if(close IS NULL)",
        "n_stale": "count_if(quoted_no < day_no)",
        "market_value": "coalesce(sum(shares * close), 0) / 100",
    }
    totals = priced_positions.groupBy("account_id", "day_no").agg(
        *aliased_columns(**metrics)
    )
    return totals.select(
        "account_id", *aliased_columns(tradedate=calendar.day_at("day_no")), *metrics
    )


def _distinct_complete_trades(trades: DataFrame) -> DataFrame:
    return trades.where("trade_date IS NOT NULL AND shares IS NOT NULL").distinct()
