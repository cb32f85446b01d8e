"""Normalize instrument identifiers into canonical symbols, codes and boards."""

from pyspark.sql import DataFrame

from barmill.functions import symbols
from barmill.functions.formulas import with_expr_columns, aliased_columns


def with_symbol(df: DataFrame, identifier_col: str) -> DataFrame:
    """Set `symbol` to the canonical form of `identifier_col`."""
    parsed = _with_market_and_code(df, identifier_col)
    return with_expr_columns(
        parsed, symbol=symbols.canonical_symbol("market", "code")
    ).drop("market", "code")


def with_board(df: DataFrame, identifier_col: str = "symbol") -> DataFrame:
    """Add `market`, `code` and `board` columns derived from `identifier_col`."""
    return with_expr_columns(
        _with_market_and_code(df, identifier_col), board=symbols.board("market", "code")
    )


def directory(feed: DataFrame) -> DataFrame:
    """Map each non-blank feed identifier to its canonical symbol, listing details and row count."""
    row_counts = feed.groupBy("instrument").agg(*aliased_columns(n_rows="count(*)"))
    listings = with_board(
        row_counts.where(symbols.is_not_blank("instrument")), "instrument"
    )
    return with_expr_columns(
        listings, symbol=symbols.canonical_symbol("market", "code")
    ).select(
        "instrument",
        "symbol",
        "market",
        "code",
        "board",
        *aliased_columns(growth_filtered=symbols.is_growth_board("symbol")),
        "n_rows",
    )


def build_universe(codes: DataFrame, fetched_bars: DataFrame) -> DataFrame:
    """Return each code with its canonical symbol, board and fetched row count."""
    row_counts = fetched_bars.groupBy("code").agg(*aliased_columns(n="count(*)"))
    listings = codes.join(row_counts, "code", "left").withColumnRenamed(
        "code", "spelling"
    )
    return with_board(listings, "spelling").select(
        *aliased_columns(
            code="spelling", symbol=symbols.canonical_symbol("market", "code")
        ),
        "board",
        *aliased_columns(n_fetched="coalesce(n, 0)"),
    )


def _with_market_and_code(df: DataFrame, identifier_col: str) -> DataFrame:
    normalized = with_expr_columns(df, tidy=symbols.tidy(identifier_col))
    return with_expr_columns(
        normalized, market=symbols.market("tidy"), code=symbols.code("tidy")
    ).drop("tidy")
