"""Data quality and profiling queries for the feed and the bar store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barmill.jobs import screening, store_facts, sync
from barmill.operators import profiles, quality, screens
from barmill.operators.calendar import TradingCalendar, build_day_index
from barmill.plans.common import SYNC_TARGET, load_latest_market, read_stored_bars
from barmill.sources import feed
from barmill.sources.tables import CALENDAR, FEED, read_table
from barmill.sources.warehouse import Warehouse

PLAN_TARGET = date(2025, 6, 27)


def post_sync_self_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the store's size, health metrics and latest-day signal count."""
    signals = screens.find_latest_signals(load_latest_market(spark, data_dir))
    return screening.self_check(Warehouse.scratch(spark, data_dir), signals)


def monthly_store_profile(
    spark: SparkSession, data_dir: str, target_date: date = SYNC_TARGET
) -> DataFrame:
    """Run a sync and aggregate its profiles into monthly trading days, size and health metrics."""
    warehouse = Warehouse.scratch(spark, data_dir)
    sync.sync_recent_window(warehouse, target_date)
    return profiles.profile_by_month(store_facts.get_bucket_profiles(warehouse))


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid bars and missing trading days per symbol."""
    return quality.count_bar_faults(read_stored_bars(spark, data_dir))


def trading_day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the store's trading days and compare them with the feed's calendar."""
    return build_day_index(
        read_stored_bars(spark, data_dir), read_table(spark, data_dir, CALENDAR)
    )


def feed_store_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars that a sync would insert, update or leave unchanged, per date."""
    incoming = feed.clean_bars(read_table(spark, data_dir, FEED))
    return quality.count_merge_changes(incoming, read_stored_bars(spark, data_dir))


def sync_range_plan(
    spark: SparkSession, data_dir: str, target_date: date = PLAN_TARGET
) -> DataFrame:
    """Return the dates to fetch per symbol to bring the store up to `target_date`."""
    feed_versions = feed.get_valid_versions(read_table(spark, data_dir, FEED))
    calendar = TradingCalendar.of(read_table(spark, data_dir, CALENDAR), "cal_date")
    return quality.build_fetch_plan(
        read_stored_bars(spark, data_dir), feed_versions, calendar, target_date
    )


def feed_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the feed's closes look back-adjusted, using each year's exact median ratio."""
    return quality.ratio_medians(read_table(spark, data_dir, FEED))


def feed_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count early, on-time and late-arriving feed rows per business date."""
    return quality.count_arrival_delays(read_table(spark, data_dir, FEED))


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows and approximate distinct symbols and bars, per month and overall."""
    return quality.profile_feed(read_table(spark, data_dir, FEED))


def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the adjustment factors per year and board."""
    return quality.ratio_quantiles(read_stored_bars(spark, data_dir))


def approx_liquidity_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly turnover quantiles to assess the breakout screen's threshold."""
    return quality.liquidity_cutoffs(read_stored_bars(spark, data_dir))
