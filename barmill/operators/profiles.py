"""Partial profiles of the bar store that can be merged into an overall profile.

Counts and sums are additive, and each month's trading days are a bitmask merged with bitwise OR.
The symbol count is not additive across months, but it is across the buckets of a single month,
since their symbols are disjoint.
"""

from pyspark.sql import DataFrame

from barmill.functions.buckets import BucketLayout, bucket_expr
from barmill.functions.formulas import aliased_columns
from barmill.functions.months import day_bit, decode_day_bitmask, month_of
from barmill.operators.calendar import TradingCalendar
from barmill.operators.quality import PROFILE_AGGS

_PARTIAL_AGGS = {
    **{
        name: expr for name, expr in PROFILE_AGGS.items() if not name.startswith("avg_")
    },
    "days": f"bit_or({day_bit('tradedate')})",
    "n_closes": "count(close)",
    "close_sum": "sum(close)",
    "n_volumes": "count(volume)",
    "volume_sum": "sum(volume)",
}
_MERGE_AGGS = {
    "earliest_date": "min(earliest_date)",
    "latest_date": "max(latest_date)",
    "n_rows": "coalesce(sum(n_rows), 0)",
    "n_symbols": "sum(n_symbols)",
    "volume_ok": "coalesce(sum(volume_ok), 0)",
    "adjclose_ok": "coalesce(sum(adjclose_ok), 0)",
    "avg_close": "coalesce(try_divide(sum(close_sum), sum(n_closes)), 0)",
    "avg_volume": "coalesce(try_divide(sum(volume_sum), sum(n_volumes)), 0)",
}


def profile_by_bucket(bars: DataFrame, layout: BucketLayout) -> DataFrame:
    """Compute one partial profile per `month` and `bucket`."""
    month = month_of("tradedate")
    by_bucket = bars.groupBy(
        *aliased_columns(month=month, bucket=bucket_expr(month, layout))
    )
    return by_bucket.agg(*aliased_columns(**_PARTIAL_AGGS))


def profile_by_month(partial_profiles: DataFrame) -> DataFrame:
    """Return the trading day count and the `quality.profile_store` metrics for each month."""
    by_month = partial_profiles.groupBy(
        *aliased_columns(month_start="trunc(earliest_date, 'month')")
    )
    return by_month.agg(
        *aliased_columns(n_dates="bit_count(bit_or(days))", **_MERGE_AGGS)
    )


def profile_overall(partial_profiles: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the single `quality.profile_store` row, given the store's distinct `symbols`."""
    n_symbols = symbols.selectExpr("count(*)").scalar()
    return partial_profiles.agg(*aliased_columns(**_MERGE_AGGS)).withColumn(
        "n_symbols", n_symbols
    )


def calendar(partial_profiles: DataFrame) -> TradingCalendar:
    """Return the trading calendar of the profiled bars."""
    month_masks = set(partial_profiles.select("month", "days").collect())
    return TradingCalendar(
        tuple(sorted({day for row in month_masks for day in decode_day_bitmask(*row)}))
    )
