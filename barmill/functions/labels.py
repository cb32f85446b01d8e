"""SQL expressions that format codes and numbers for display in reports."""

from barmill.codes import Reason, Side
from barmill.functions.exact import decimal_product


def side(trade_type: str) -> str:
    """Map a trade type to "buy" or "sell". Orders that predate the column default to "buy"."""
    return f"IF({trade_type} != {Side.BUY}, 'sell', 'buy')"


def reason_text(reason: str) -> str:
    """Decode a reason bitmask into flag names separated by " / "; an empty string for null."""
    label_exprs = (
        f"IF({reason} & {flag} != 0, '{flag.name.lower()}', NULL)" for flag in Reason
    )
    return f"concat_ws(' / ', {', '.join(label_exprs)})"


def format_fixed(value: str, decimals: int) -> str:
    """Format a value with exactly `decimals` decimal places, rounding decimal ties to even."""
    scaled_value = f"CAST(rint({decimal_product(value, str(10**decimals))}) AS BIGINT)"
    return f"CAST({scaled_value} * {10**-decimals:.{decimals}f} AS STRING)"


def signed_percent(percent: str) -> str:
    """Format a percentage such as "+3.1%". The sign is taken from the unrounded value."""
    return f"concat(IF({percent} < 0, '-', '+'), {format_fixed(f'abs({percent})', 1)}, '%')"
