"""Per-trade rules shared by the daily run, the streaming jobs and the backtests.

Prices are in cents unless noted.
"""

from dataclasses import dataclass

from barmill.codes import LOT_SIZE, Reason
from barmill.functions.exact import (
    to_cents,
    relative_change,
    decimal_product,
    to_micros,
    positive_or_default,
    multiply_by_decimal,
)
from barmill.settings import Strategy


def limit_price(quote: str, atr_multiple: str, strategy: Strategy) -> str:
    """Return the limit price for a signal's order: `atr_multiple` ATRs below `quote`.

    The ATR is measured on adjusted prices (`close`, `range_sum`, `range_bars`) and scaled
    proportionally to the quote.
    """
    scaled_close = "(close * range_bars)"
    limit = f"rint({quote} * ({scaled_close} - {decimal_product(atr_multiple, 'range_sum')}) / {scaled_close})"
    return f"IF({limit} > 0, {limit}, rint({multiply_by_decimal(quote, strategy.fallback_limit)}))"


def max_chase_price(signal_close: str, strength: str, strategy: Strategy) -> str:
    """Return the highest open at which a strong signal is bought at once; null for weak signals."""
    max_price = multiply_by_decimal(signal_close, strategy.strong_open_premium)
    return f"IF({strength} >= {strategy.strong_signal}, {max_price}, NULL)"


def classify_fill(limit: str, max_open: str, bar_open: str, bar_low: str) -> str:
    """Return the fill type: "touch" (at the limit), "strong_open" (at the open) or null."""
    return f"""CASE
        WHEN {limit} > 0 AND {bar_low} <= {limit} THEN 'touch'
        WHEN {bar_open} > 0 AND {bar_open} <= {max_open} THEN 'strong_open' END"""


def fill_price(fill_type: str, limit: str, bar_open: str) -> str:
    """Return the execution price for a `classify_fill` result; null for any other label."""
    return f"CASE {fill_type} WHEN 'touch' THEN {limit} WHEN 'strong_open' THEN {bar_open} END"


def profit_pct(price: str, cost_basis: str) -> str:
    """Return the percent change from the adjusted cost basis; 0 unless the basis is positive."""
    return f"IF({cost_basis} > 0, {relative_change(price, cost_basis, 100)}, 0)"


def stop_pct(atr_pct: str, atr_multiple: str, strategy: Strategy) -> str:
    """Return the stop-loss threshold as a (negative) profit percentage."""
    return decimal_product(
        f"-100 * {atr_multiple}", positive_or_default(atr_pct, strategy.usual_atr_pct)
    )


def stop_loss_bit(profit: str, threshold: str) -> str:
    """Return the stop-loss exit flag if the profit is at or below the threshold, else 0."""
    return f"IF({profit} <= {threshold}, {Reason.STOP_LOSS}, 0)"


def max_holding_days_bit(days_held: str, max_days: str) -> str:
    """Return the max-hold exit flag if the maximum holding period is reached, else 0."""
    return f"IF({days_held} >= {max_days}, {Reason.MAX_HOLD}, 0)"


def net_return(entry_price: str, exit_price: str, strategy: Strategy) -> str:
    """Compute the return net of buy and sell fees; null unless the entry price is positive."""
    cost = multiply_by_decimal(entry_price, 1 + strategy.buy_fee)
    proceeds = multiply_by_decimal(exit_price, 1 - strategy.sell_fee)
    return f"IF({entry_price} > 0, {relative_change(proceeds, cost)}, NULL)"


def risk_weight(atr_pct: str, strategy: Strategy) -> str:
    """Return the inverse-volatility position weight, clamped to the strategy's bounds."""
    weight = f"{strategy.usual_atr_pct} / {positive_or_default(atr_pct, strategy.usual_atr_pct)}"
    return f"least(greatest({weight}, {strategy.min_risk_weight}), {strategy.max_risk_weight})"


@dataclass(frozen=True)
class OrderSizer:
    """Sizes an order against an account's funds. Both inputs are structs in currency units.

    `order` has `fill_price` and `risk_weight`; `wallet` has `cash`, `capacity`, `base_budget`
    and `free_places`.
    """

    order: str
    wallet: str
    strategy: Strategy

    @property
    def target(self) -> str:
        """The target position value: the risk-weighted budget, capped at the capacity."""
        budget = f"{self.wallet}.base_budget * {self.order}.risk_weight"
        return f"least({budget}, {self.wallet}.capacity)"

    @property
    def shares(self) -> str:
        """The most shares, in whole lots, that both the target and the cash cover after fees."""
        spendable = to_micros(f"greatest(least({self.target}, {self.wallet}.cash), 0)")
        return f"(floor({spendable} / {self._lot_micros}) * {LOT_SIZE})"

    @property
    def outcome(self) -> str:
        """The order status: "filled", or the first matching reason for skipping the order."""
        cash = to_micros(f"{self.wallet}.cash")
        target = to_micros(self.target)
        return f"""CASE
            WHEN {self.wallet}.free_places <= 0 THEN 'skip_capacity'
            WHEN 2 * {cash} < {target} THEN 'skip_cash'
            WHEN {self.order}.fill_price IS NULL THEN 'skip_no_touch'
            WHEN {self._lot_micros} > {target} THEN 'skip_capacity'
            WHEN {self._lot_micros} > {cash} THEN 'expired_cash'
            ELSE 'filled' END"""

    def gross(self, shares: str) -> str:
        """Return the cost of the shares before fees."""
        return f"({self._gross_cents(shares)} / 100)"

    def fee(self, shares: str) -> str:
        """Return the buy fee, rounded to the nearest cent."""
        return f"(rint({multiply_by_decimal(self._gross_cents(shares), self.strategy.buy_fee)}) / 100)"

    def _gross_cents(self, shares: str) -> str:
        return f"{shares} * {to_cents(f'{self.order}.fill_price')}"

    @property
    def _lot_micros(self) -> str:
        return to_micros(
            f"{self.order}.fill_price * {LOT_SIZE} * {1 + self.strategy.buy_fee}"
        )
