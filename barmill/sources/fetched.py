"""Older source: a security master and pre-adjusted bars with string-typed columns."""

from datetime import date

from pyspark.sql import DataFrame

from barmill.functions import parsing
from barmill.functions.formulas import aliased_columns
from barmill.operators.keyed import keep_first

SERIES_BY_FLAG = {"2": "qfq", "1": "hfq"}  # forward-adjusted, back-adjusted
FETCHED_KEY = ["code", "bar_date"]
FETCHED_NUMERIC_COLUMNS = ("open", "high", "low", "close", "volume", "amount")


def get_listed_codes(master: DataFrame) -> DataFrame:
    """Return the distinct codes marked as a listed stock in any security master row."""
    return master.where("sec_type = '1' AND status = '1'").select("code").distinct()


def clean_bars(
    raw_bars: DataFrame, master: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Parse listed stocks' bars in a date range, keeping the first valid row per `series` and key."""
    when_clauses = " ".join(
        f"WHEN '{flag}' THEN '{name}'" for flag, name in SERIES_BY_FLAG.items()
    )
    # ISO dates sort lexicographically, which allows predicate pushdown on the string column.
    parsed = raw_bars.where(
        f"bar_date >= '{start_date}' AND bar_date <= '{end_date}'"
    ).select(
        "fetch_seq",
        "code",
        *aliased_columns(
            series=f"CASE adjust_flag {when_clauses} END",
            bar_date=parsing.iso_date("bar_date"),
            **{name: parsing.number(name) for name in FETCHED_NUMERIC_COLUMNS},
        ),
    )
    valid_bars = parsed.dropna(subset=["series", "bar_date", "close"])
    deduplicated = keep_first(valid_bars, ["series", *FETCHED_KEY], "fetch_seq")
    return deduplicated.join(get_listed_codes(master), "code", "left_semi")
