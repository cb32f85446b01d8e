"""Queries that clean the sources and load the bar store."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from barmill.jobs import bar_store, bar_versions, fetch, sync
from barmill.operators import adjust, listings, versions
from barmill.operators.keyed import hint_shuffle_join
from barmill.plans.common import SYNC_TARGET
from barmill.runtime import new_scratch_path
from barmill.sources import csv_files, feed, fetched, tables
from barmill.sources.tables import BAR_KEY, BARS, FACTORS, NUMERIC_COLUMNS, read_table
from barmill.sources.warehouse import Warehouse, replace

# An initial load, a Sunday run, a one-week incremental load, and a rerun of that load
FETCH_RUN_DATES = (
    date(2025, 6, 20),
    date(2025, 6, 22),
    date(2025, 6, 27),
    date(2025, 6, 27),
)
# An initial sync, a second sync a month later, and a rerun of the second
SYNC_RUN_TARGETS = (date(2025, 5, 30), SYNC_TARGET, SYNC_TARGET)
# Target date of a mid-month sync
EARLIER_SYNC_TARGET = date(2025, 5, 15)
# The evening of a trading day, expressed in UTC
PAST_RUN_TIME = datetime(2025, 6, 20, 12)


def clean_feed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to each bar's latest valid version, rounded, with canonical symbols."""
    return feed.clean_bars(read_table(spark, data_dir, tables.FEED)).drop("ingest_seq")


def parse_csv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each CSV line into a typed bar or a rejection reason."""
    return csv_files.parse_lines(
        read_table(spark, data_dir, tables.CSV_LINES).drop("file_name")
    )


def symbol_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw instrument identifier in the feed to its symbol, market, code and board."""
    return listings.directory(read_table(spark, data_dir, tables.FEED))


def listed_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy source's listed stocks with their symbol, board and fetched row count."""
    codes = fetched.get_listed_codes(read_table(spark, data_dir, tables.MASTER))
    return listings.build_universe(codes, read_table(spark, data_dir, tables.FETCHED))


def sync_full_history(
    spark: SparkSession, data_dir: str, target_date: date = SYNC_TARGET
) -> DataFrame:
    """Merge the feed's full history and return the stored bars with their adjustment factors."""
    warehouse = Warehouse.scratch(spark, data_dir)
    sync.sync_full_history(warehouse, target_date)
    if not warehouse.has(FACTORS):
        bar_store.backfill_factors(warehouse)
    bars_with_factors = warehouse.read(BARS).join(
        hint_shuffle_join(warehouse.read(FACTORS)), BAR_KEY, "left"
    )
    return bars_with_factors.select(*BAR_KEY, *NUMERIC_COLUMNS, "hfq_factor")


def sync_recent_window(
    spark: SparkSession, data_dir: str, target_date: date = SYNC_TARGET
) -> DataFrame:
    """Merge the feed's recent trading days and return the store; `synced` flags merged bars."""
    warehouse = Warehouse.scratch(spark, data_dir)
    sync.sync_recent_window(warehouse, target_date)
    return warehouse.read(BARS).selectExpr(
        *BAR_KEY, *NUMERIC_COLUMNS, "ingest_seq IS NOT NULL AS synced"
    )


def sync_change_log(
    spark: SparkSession, data_dir: str, target_dates: Sequence[date] = SYNC_RUN_TARGETS
) -> DataFrame:
    """Report inserted, updated and unchanged bars per sync and month; reruns change no bars."""
    warehouse = Warehouse.scratch(spark, data_dir)
    for target_date in target_dates:
        sync.sync_recent_window(warehouse, target_date)
    return warehouse.read(tables.BAR_CHANGES)


def next_sync_workload(
    spark: SparkSession,
    data_dir: str,
    previous_target_date: date = EARLIER_SYNC_TARGET,
    target_date: date = SYNC_TARGET,
) -> DataFrame:
    """Return each feed month's row count and whether work is pending after the previous sync."""
    warehouse = Warehouse.scratch(spark, data_dir)
    sync.sync_full_history(warehouse, previous_target_date)
    monthly_plan = sync.plan_full_sync(warehouse, target_date)
    month_start = "make_date(int(month DIV 100), month % 100, 1) AS month_start"
    return monthly_plan.selectExpr(month_start, "n_deliveries", "state")


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each bar in the feed with its validity interval."""
    warehouse = Warehouse.scratch(spark, data_dir)
    bar_versions.load(warehouse)
    return warehouse.read(tables.BAR_VERSIONS)


def bars_as_once_known(
    spark: SparkSession, data_dir: str, as_of: datetime = PAST_RUN_TIME
) -> DataFrame:
    """Return a point-in-time snapshot of the bars; those with a `valid_to` were later corrected."""
    return versions.get_versions_as_of(bar_version_history(spark, data_dir), as_of)


def load_csv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the CSV files from their stored lines, load them and return the bar store."""
    warehouse = Warehouse.scratch(spark, data_dir)
    csv_dir = new_scratch_path(spark)
    csv_files.write_files(warehouse.read(tables.CSV_LINES), csv_dir)
    sync.load_csv_folder(warehouse, csv_dir)
    return warehouse.read(BARS).select(*BAR_KEY, *NUMERIC_COLUMNS, "file_name")


def migrate_legacy_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the unkeyed legacy table to the current schema, dropping primary key violations."""
    warehouse = Warehouse.scratch(spark, data_dir)
    if bar_store.migrate_legacy_table(warehouse, tables.LEGACY_BARS):
        bars = warehouse.read(BARS)
    else:
        bars = spark.read.parquet(tables.table_path(data_dir, tables.LEGACY_BARS))
    return bars.select(*BAR_KEY, *NUMERIC_COLUMNS)


def backfill_adjustment_factors(
    spark: SparkSession, data_dir: str, target_date: date = SYNC_TARGET
) -> DataFrame:
    """Seed the factor table from recent feed data, then backfill it from the stored bars."""
    warehouse = Warehouse.scratch(spark, data_dir)
    recent_factors = adjust.compute_adjustment_factors(
        sync.read_recent_feed_bars(warehouse, target_date), "feed"
    )
    warehouse.publish(replace(FACTORS, recent_factors))
    bar_store.backfill_factors(warehouse)
    return warehouse.read(FACTORS)


def incremental_fetch_load(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = FETCH_RUN_DATES
) -> DataFrame:
    """Run incremental loads from the legacy source and return the union of its two bar tables."""
    warehouse = Warehouse.scratch(spark, data_dir)
    for run_date in run_dates:
        fetch.load_incremental_bars(warehouse, run_date)
    series_dfs = (
        warehouse.read(table).selectExpr(f"'{series}' AS series", "*")
        for series, table in tables.FETCHED_SERIES.items()
    )
    return reduce(DataFrame.unionByName, series_dfs)


def breakout_daily_run(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = FETCH_RUN_DATES
) -> DataFrame:
    """Replay prior legacy source loads and return the breakout report for the last run date."""
    warehouse = Warehouse.scratch(spark, data_dir)
    *prior_run_dates, run_date = run_dates
    for prior_run_date in prior_run_dates:
        fetch.load_incremental_bars(warehouse, prior_run_date)
    return fetch.run_breakout_day(spark, data_dir, warehouse.root, run_date)
