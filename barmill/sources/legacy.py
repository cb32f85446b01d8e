"""Migration from the legacy bar schema, which has timestamps, unrounded values and no primary key."""

from pyspark.sql import DataFrame

from barmill.functions.exact import round_half_away
from barmill.functions.formulas import aliased_columns
from barmill.operators.keyed import get_new_rows
from barmill.sources.tables import BAR_KEY, NUMERIC_COLUMNS, STORED_DECIMALS


def has_legacy_schema(bars: DataFrame) -> bool:
    """Return True if `tradedate` is still a timestamp column."""
    return dict(bars.dtypes)["tradedate"].startswith("timestamp")


def convert_schema(legacy_bars: DataFrame) -> DataFrame:
    """Cast `tradedate` to a date and round numeric columns. Keys may still be null or duplicated."""
    rounded = {
        name: round_half_away(name, STORED_DECIMALS[name]) for name in NUMERIC_COLUMNS
    }
    return legacy_bars.select(
        "symbol", *aliased_columns(tradedate="CAST(tradedate AS DATE)", **rounded)
    )


def deduplicate_bars(converted: DataFrame) -> DataFrame:
    """Return one bar per non-null key, dropping keys whose rows have conflicting values."""
    values_struct = f"struct({', '.join(NUMERIC_COLUMNS)})"
    return (
        converted.dropna(subset=BAR_KEY)
        .groupBy(*BAR_KEY)
        .agg(
            *aliased_columns(
                lowest=f"min({values_struct})", highest=f"max({values_struct})"
            )
        )
        .where("lowest = highest")
        .select(*BAR_KEY, "lowest.*")
    )


def find_key_violations(converted: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the rows rejected by `deduplicate_bars`, with the rejection reason in `fault`."""
    null_key_rows = converted.where("symbol IS NULL OR tradedate IS NULL")
    conflicting_rows = get_new_rows(
        deduplicated, converted.dropna(subset=BAR_KEY), BAR_KEY
    )
    return null_key_rows.selectExpr("*", "'missing_key' AS fault").unionByName(
        conflicting_rows.selectExpr("*", "'conflict' AS fault")
    )
