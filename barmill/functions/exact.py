"""SQL expressions for exact fixed-point arithmetic with the performance of doubles.

Price ties are common, and a rule such as "the mean rose" must not depend on floating-point error.
Amounts are therefore scaled to integers first. Doubles add and multiply integers exactly (below
2**53), and a single division then gives the double nearest to the true quotient: equal quotients
compare equal, and exact halves are preserved. Spark's `rint` rounds half to even.
"""

from fractions import Fraction

from barmill.codes import LOT_SIZE


def to_cents(amount: str) -> str:
    """Convert a currency amount to a whole number of cents."""
    return f"rint(({amount}) * 100)"


def to_micros(amount: str) -> str:
    """Convert an amount to a whole number of millionths, for budgets with sub-cent precision."""
    return f"rint(({amount}) * 1e6)"


def multiply_by_decimal(int_value: str, factor: float) -> str:
    """Multiply an integer by a decimal constant such as 0.98, using a single division."""
    numerator, denominator = (
        Fraction(factor).limit_denominator(10**9).as_integer_ratio()
    )
    return f"(({int_value}) * {numerator} / {denominator})"


def decimal_product(left: str, right: str) -> str:
    """Multiply two low-precision decimals, rounding to 10 places to remove floating-point error."""
    return f"(rint(({left}) * ({right}) * 1e10) / 1e10)"


def relative_change(new: str, old: str, scale: int = 1) -> str:
    """Compute the relative change between two integers, times `scale`; null if `old` is 0."""
    return f"try_divide((({new}) - ({old})) * {scale}, {old})"


def round_to_integer(value: str) -> str:
    """Round to the nearest integer, with ties away from zero."""
    x = f"({value})"
    return f"IF(abs({x} - rint{x}) = 0.5, {x} + signum{x} / 2, rint{x})"


def round_half_even(value: str, decimals: int) -> str:
    """Round half to even. Ties are detected on `value * 10**decimals` in double precision."""
    return f"rint(({value}) * {10**decimals}) / {10**decimals}"


def round_half_away(value: str, decimals: int) -> str:
    """Round half away from zero. Ties are detected as in `round_half_even`."""
    return f"{round_to_integer(f'({value}) * {10**decimals}')} / {10**decimals}"


def whole_lots(shares: str) -> str:
    """Round shares to a multiple of the lot size, with ties going to an even number of lots."""
    return f"CAST(rint({shares} / {LOT_SIZE}) AS BIGINT) * {LOT_SIZE}"


def positive_or_default(value: str, default: float) -> str:
    """Use `value` if it is positive, or `default` if it is zero, negative or null."""
    return f"IF({value} > 0, {value}, {default})"
