"""Primary feed: multiple versions per bar, with 32-bit floats and inconsistent symbol formats."""

from pyspark.sql import DataFrame

from barmill.functions import parsing, symbols
from barmill.functions.exact import round_half_even
from barmill.functions.formulas import all_of, aliased_columns
from barmill.functions.months import month_of
from barmill.operators.keyed import keep_last
from barmill.operators.listings import with_symbol
from barmill.sources.tables import (
    BAR_KEY,
    NUMERIC_COLUMNS,
    PRICE_COLUMNS,
    STORED_DECIMALS,
)

HAS_VALID_KEY = f"bar_time IS NOT NULL AND {symbols.is_not_blank('instrument')}"

_DIGEST_COLUMNS = ("ingest_seq", "bar_time", "instrument", *NUMERIC_COLUMNS)


def get_valid_versions(feed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return rows with a valid key and five positive, finite prices, normalized to match stored bars."""
    has_valid_prices = all_of(
        f"{price} > 0 AND {parsing.is_finite(price)}" for price in PRICE_COLUMNS
    )
    rounded = {
        name: round_half_even(parsing.finite_or_null(name), STORED_DECIMALS[name])
        for name in NUMERIC_COLUMNS
    }
    return with_symbol(
        feed.where(f"{has_valid_prices} AND {HAS_VALID_KEY}"), "instrument"
    ).select(
        "symbol",
        *aliased_columns(tradedate="CAST(bar_time AS DATE)", **rounded),
        "ingest_seq",
        *extra_columns,
    )


def clean_bars(feed: DataFrame) -> DataFrame:
    """Return the latest valid version of each bar, with its `ingest_seq`."""
    return keep_last(get_valid_versions(feed), BAR_KEY, "ingest_seq")


def compute_month_digests(feed: DataFrame) -> DataFrame:
    """Compute each month's row count (`n_deliveries`) and a `digest` of the columns `clean_bars` reads.

    Row hashes are summed, so the digest is order-independent and duplicates don't cancel out.
    """
    # xxhash64 skips nulls, so add null flags to detect a value moving into an adjacent null column.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in _DIGEST_COLUMNS)
    digest_expr = f"string(sum(CAST(xxhash64({hash_args}) AS DECIMAL(28))))"
    by_month = feed.groupBy(*aliased_columns(month=month_of("bar_time")))
    return by_month.agg(*aliased_columns(n_deliveries="count(*)", digest=digest_expr))
