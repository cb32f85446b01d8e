"""Permissive parsing of raw input values: invalid numbers and dates become null."""

from barmill.functions.formulas import literal

_NUMBER_REGEX = literal(
    r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
)
_ISO_DATE_REGEX = literal(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")


def is_finite(number: str) -> str:
    """Return false for infinities and NaN (which Spark orders above infinity); null for null."""
    return f"abs({number}) < double('inf')"


def finite_or_null(number: str) -> str:
    """Cast the number to a double, or return null if it is not finite."""
    return f"IF({is_finite(number)}, CAST({number} AS DOUBLE), NULL)"


def number(text: str) -> str:
    """Parse a finite number in decimal or scientific notation, optionally signed or space-padded."""
    return f"IF({text} RLIKE {_NUMBER_REGEX}, {finite_or_null(f'try_cast({text} AS DOUBLE)')}, NULL)"


def iso_date(text: str) -> str:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return f"IF({text} RLIKE {_ISO_DATE_REGEX}, try_cast({text} AS DATE), NULL)"
