"""Validate booked trades against their daily bar and the lot size and fee rules."""

from fractions import Fraction

from pyspark.sql import DataFrame

from barmill.codes import LOT_SIZE, Side
from barmill.functions.exact import to_cents
from barmill.functions.formulas import aliased_columns
from barmill.operators.keyed import hint_shuffle_join
from barmill.settings import Strategy

FAULT_TYPES = (
    "incomplete",
    "odd_lot",
    "no_bar",
    "off_range",
    "over_volume",
    "wrong_fee",
)


def audit_trades(
    trades: DataFrame, bars: DataFrame, strategy: Strategy = Strategy()
) -> DataFrame:
    """Deduplicate trades and add `n_copies` and comma-separated `faults` (empty string if none).

    Comparisons with null don't flag a fault, and invalid bars are used as stored.
    """
    deduplicated = trades.groupBy(*trades.columns).agg(
        *aliased_columns(n_copies="count(*)")
    )
    daily_bars = bars.select(
        "symbol",
        "low",
        "high",
        "volume",
        *aliased_columns(trade_date="tradedate", found="1"),
    )
    wrong_buy_fee = _is_wrong_fee(strategy.buy_fee)
    wrong_sell_fee = _is_wrong_fee(strategy.sell_fee)
    conditions = {
        "incomplete": "trade_date IS NULL OR shares IS NULL OR fee IS NULL",
        "odd_lot": f"shares <= 0 OR shares % {LOT_SIZE} != 0",
        "no_bar": "trade_date IS NOT NULL AND found IS NULL",
        "off_range": "price < low OR price > high",
        "over_volume": f"shares / {LOT_SIZE} > volume",
        "wrong_fee": f"IF(trade_type = {Side.BUY}, {wrong_buy_fee}, {wrong_sell_fee})",
    }
    faults_sql = ", ".join(
        f"IF({conditions[fault]}, '{fault}', NULL)" for fault in FAULT_TYPES
    )
    with_bars = deduplicated.join(
        hint_shuffle_join(daily_bars), ["symbol", "trade_date"], "left"
    )
    return with_bars.select(
        *deduplicated.columns, *aliased_columns(faults=f"concat_ws(',', {faults_sql})")
    )


def count_faults(trades: DataFrame) -> DataFrame:
    """Count the trades from `audit_trades` that have each fault in FAULT_TYPES."""
    counts = ", ".join(
        f"'{name}', count_if(find_in_set('{name}', faults) > 0)" for name in FAULT_TYPES
    )
    totals = trades.agg(*aliased_columns(totals=f"map({counts})"))
    return totals.selectExpr("explode(totals) AS (fault, n_trades)")


def _is_wrong_fee(rate: float) -> str:
    """Build a SQL predicate for a fee that is off by over half a cent, using integer arithmetic."""
    numerator, denominator = Fraction(rate).limit_denominator(10**9).as_integer_ratio()
    scaled_expected_fee = f"shares * {to_cents('price')} * {numerator}"
    return f"2 * abs({to_cents('fee')} * {denominator} - {scaled_expected_fee}) > {denominator}"
