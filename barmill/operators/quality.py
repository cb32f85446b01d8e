"""Data quality checks for the feed and the bar store."""

from datetime import date

from pyspark.sql import DataFrame

from barmill.functions.dates import business_date
from barmill.functions.formulas import (
    all_of,
    sql_array,
    with_expr_columns,
    literal,
    aliased_columns,
)
from barmill.functions.months import month_of
from barmill.functions.parsing import is_finite
from barmill.functions.series import lag_expr
from barmill.operators.calendar import TradingCalendar
from barmill.operators.listings import with_board, with_symbol
from barmill.operators.median import exact_median
from barmill.runtime import materialize
from barmill.settings import BOOTSTRAP_DAYS, BreakoutRule, Strategy
from barmill.sources.feed import HAS_VALID_KEY
from barmill.sources.tables import BAR_KEY, NUMERIC_COLUMNS

MATCH_TOLERANCE = 0.005  # values that differ by less than this are treated as equal
QUANTILE_ACCURACY = 1_000  # relative rank error of at most 0.1%
SKETCH_BITS = 14  # exact up to 16,384 values, then a standard error of 0.8%

PROFILE_AGGS = {
    "earliest_date": "min(tradedate)",
    "latest_date": "max(tradedate)",
    "n_rows": "count(*)",
    "n_symbols": "count(DISTINCT symbol)",
    "volume_ok": "count_if(volume > 0)",
    "adjclose_ok": "count_if(adjclose > 0)",
    "avg_close": "coalesce(avg(close), 0)",
    "avg_volume": "coalesce(avg(volume), 0)",
}


def profile_store(bars: DataFrame) -> DataFrame:
    """Return a single row of size and data quality metrics for the whole store."""
    return bars.agg(*aliased_columns(**PROFILE_AGGS))


def count_bar_faults(bars: DataFrame) -> DataFrame:
    """Count each symbol's invalid bars and the trading days missing between its first and last bar."""
    numbered = with_expr_columns(
        bars, day_no=TradingCalendar.of(bars).ordinal("tradedate")
    )
    gaps = with_expr_columns(
        numbered, skipped=f"bigint(coalesce(day_no - {lag_expr('day_no')} - 1, 0))"
    )
    return gaps.groupBy("symbol").agg(
        *aliased_columns(
            n_bars="count(*)",
            first_date="min(tradedate)",
            last_date="max(tradedate)",
            bad_price="count_if(least(open, high, low, close) <= 0)",
            bad_range="count_if(high < greatest(open, close, low) OR low > least(open, close))",
            no_adjclose="count(*) - count_if(adjclose > 0)",
            no_volume="count(*) - count_if(volume > 0)",
            missing_days="sum(skipped)",
            longest_gap="max(skipped)",
        )
    )


def count_merge_changes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Preview a merge by counting the inserted, updated, unchanged and store-only bars per date."""

    def pack_values(bars: DataFrame, alias: str) -> DataFrame:
        return bars.selectExpr(
            *BAR_KEY, f"struct({', '.join(NUMERIC_COLUMNS)}) AS {alias}"
        )

    values_match = all_of(
        f"new.{c} <=> old.{c} OR abs(new.{c} - old.{c}) < {MATCH_TOLERANCE}"
        for c in NUMERIC_COLUMNS
    )
    change_type = f"""CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'store_only'
                      WHEN {values_match} THEN 'unchanged' ELSE 'updated' END"""
    joined = pack_values(incoming, "new").join(
        pack_values(stored, "old"), BAR_KEY, "full"
    )
    count_aggs = {
        f"n_{name}": f"count_if(effect = '{name}')"
        for name in ("inserted", "updated", "unchanged", "store_only")
    }
    return (
        with_expr_columns(joined, effect=change_type)
        .groupBy("tradedate")
        .agg(*aliased_columns(**count_aggs))
    )


def build_fetch_plan(
    stored: DataFrame,
    available: DataFrame,
    calendar: TradingCalendar,
    target_date: date,
) -> DataFrame:
    """Return the date range to fetch per stored or available symbol to reach `target_date`."""
    target_sql = literal(target_date)
    date_ranges = (
        stored.selectExpr(
            "symbol", f"IF(tradedate <= {target_sql}, tradedate, NULL) AS held"
        )
        .unionByName(available.select("symbol"), allowMissingColumns=True)
        .groupBy("symbol")
        .agg(*aliased_columns(first_date="min(held)", last_date="max(held)"))
    )
    plan = with_expr_columns(
        date_ranges,
        fetch_mode=f"""CASE WHEN last_date IS NULL THEN 'bootstrap'
                            WHEN last_date < {target_sql} THEN 'incremental' ELSE 'current' END""",
        fetch_from=f"""CASE WHEN last_date IS NULL THEN date_sub({target_sql}, {BOOTSTRAP_DAYS})
                            WHEN last_date < {target_sql} THEN date_add(last_date, 1) END""",
    )
    n_dates_due = calendar.through(target_date).days_after("date_sub(fetch_from, 1)")
    return with_expr_columns(
        plan, n_dates_due=f"bigint(IF(fetch_from IS NULL, 0, {n_dates_due}))"
    )


def ratio_medians(feed: DataFrame) -> DataFrame:
    """Compute the exact median of adjclose/close per year; it is at least 1 for back-adjusted closes."""
    ratios = materialize(_extract_feed_ratios(feed, bar_year="year(bar_time)"))
    row_counts = ratios.groupBy("bar_year").agg(*aliased_columns(n_rows="count(*)"))
    medians = exact_median(ratios, ["bar_year"], "ratio", "median_ratio")
    return with_expr_columns(
        row_counts.join(medians, "bar_year"), suspicious="median_ratio < 1"
    )


def summarise_ratios_around_one(feed: DataFrame) -> DataFrame:
    """Return the nearest adjclose/close ratio on each side of 1 and the `surplus` per `month`.

    `surplus` is the number of ratios below 1 minus the number at or above 1.
    """
    return (
        _extract_feed_ratios(feed, month=month_of("bar_time"))
        .groupBy("month")
        .agg(
            *aliased_columns(
                surplus="count_if(ratio < 1) - count_if(ratio >= 1)",
                nearest_below="max(ratio) FILTER (WHERE ratio < 1)",
                nearest_above="min(ratio) FILTER (WHERE ratio >= 1)",
            )
        )
    )


def suspicious_years(monthly_summary: DataFrame) -> DataFrame:
    """Return the years `ratio_medians` would flag, using the output of `summarise_ratios_around_one`."""
    yearly_summary = monthly_summary.groupBy(
        *aliased_columns(bar_year="int(month DIV 100)")
    ).agg(
        *aliased_columns(
            surplus="sum(surplus)", middle="max(nearest_below) + min(nearest_above)"
        )
    )
    return yearly_summary.where("surplus > 0 OR (surplus = 0 AND middle < 2)").select(
        "bar_year"
    )


def count_arrival_delays(feed: DataFrame) -> DataFrame:
    """Count the feed records per business date that arrived before, on or after their bar date."""
    arrival_date = business_date("received_at")
    arrivals = feed.select(
        "ingest_seq",
        *aliased_columns(
            business_date=arrival_date,
            delay=f"datediff({arrival_date}, CAST(bar_time AS DATE))",
        ),
    ).distinct()
    return arrivals.groupBy("business_date").agg(
        *aliased_columns(
            n_early="count_if(delay < 0)",
            n_on_time="count_if(delay = 0)",
            n_late="count_if(delay > 0)",
            n_undated="count_if(delay IS NULL)",
            max_delay_days="max(delay)",
        )
    )


def profile_feed(feed: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct symbol and bar counts, per month and overall.

    The "all" row merges the monthly sketches, so the feed is scanned and sketched only once.
    """
    valid_rows = with_expr_columns(
        with_symbol(feed.where(HAS_VALID_KEY), "instrument"),
        day="CAST(bar_time AS DATE)",
    )
    monthly = valid_rows.groupBy(*aliased_columns(month="trunc(day, 'month')")).agg(
        *aliased_columns(
            n_rows="count(*)",
            symbols=f"theta_sketch_agg(xxhash64(symbol), {SKETCH_BITS})",
            bars=f"theta_sketch_agg(xxhash64(symbol, day), {SKETCH_BITS})",
        )
    )
    periods = with_expr_columns(
        monthly, period_label="explode(array(left(string(month), 7), 'all'))"
    )
    return periods.groupBy("period_label").agg(
        *aliased_columns(
            n_rows="sum(n_rows)",
            approx_symbols=f"theta_sketch_estimate(theta_union_agg(symbols, {SKETCH_BITS}))",
            approx_bars=f"theta_sketch_estimate(theta_union_agg(bars, {SKETCH_BITS}))",
        )
    )


def ratio_quantiles(bars: DataFrame) -> DataFrame:
    """Compute approximate quantiles of adjclose/close per year and board."""
    valid_bars = with_board(bars.where("adjclose IS NOT NULL AND close != 0"))
    probabilities = {"ratio_p05": 0.05, "ratio_p50": 0.5, "ratio_p95": 0.95}
    grouped = valid_bars.groupBy(
        *aliased_columns(bar_year="year(tradedate)"), "board"
    ).agg(
        *aliased_columns(
            n_bars="count(*)",
            quantiles=_approx_quantiles_sql("adjclose / close", probabilities),
        )
    )
    return _expand_quantile_columns(grouped, probabilities)


def liquidity_cutoffs(
    bars: DataFrame,
    rule: BreakoutRule = BreakoutRule(),
    index_symbol: str = Strategy.index_symbol,
) -> DataFrame:
    """Compute approximate turnover quantiles and the liquid bar count per month, excluding the index."""
    traded_bars = bars.where(f"amount > 0 AND symbol != {literal(index_symbol)}")
    probabilities = {"amount_p50": 0.5, "amount_p90": 0.9}
    grouped = traded_bars.groupBy(
        *aliased_columns(month_start="trunc(tradedate, 'month')")
    ).agg(
        *aliased_columns(
            n_bars="count(*)",
            n_liquid=f"count_if(amount > {rule.min_amount})",
            quantiles=_approx_quantiles_sql("amount", probabilities),
        )
    )
    return _expand_quantile_columns(grouped, probabilities)


def _extract_feed_ratios(feed: DataFrame, **period_exprs: str) -> DataFrame:
    """Return the period and adjclose/close `ratio` of each distinct feed record that has both."""
    is_valid = all_of(
        ["bar_time IS NOT NULL", "close != 0", *map(is_finite, ("adjclose", "close"))]
    )
    ratios = feed.where(is_valid).select(
        "ingest_seq",
        *aliased_columns(**period_exprs, ratio="double(adjclose) / double(close)"),
    )
    return ratios.distinct().drop("ingest_seq")


def _approx_quantiles_sql(value_expr: str, probabilities: dict[str, float]) -> str:
    return f"percentile_approx({value_expr}, {sql_array(probabilities.values())}, {QUANTILE_ACCURACY})"


def _expand_quantile_columns(
    df: DataFrame, probabilities: dict[str, float]
) -> DataFrame:
    columns = {name: f"quantiles[{index}]" for index, name in enumerate(probabilities)}
    return with_expr_columns(df, **columns).drop("quantiles")
