"""The daily pipeline: sync and validate the bars, trade for every account and write the reports."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from barmill.functions.dates import get_business_date
from barmill.jobs import bar_store, screening, sync
from barmill.jobs.bar_store import LoadResult
from barmill.jobs.report import write_daily_report
from barmill.jobs.trading import DAY_SUMMARY, run_trading_day
from barmill.runtime import run_concurrently
from barmill.settings import Retention, Strategy
from barmill.sources.tables import CSV_LINES, empty_table
from barmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RESULT_SCHEMA = """account_id BIGINT, run_date DATE, source STRING, n_picks BIGINT,
                   n_holdings BIGINT, n_pending BIGINT, n_trades BIGINT, total_assets DOUBLE"""


def run_daily(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    run_time: datetime,
    strategy: Strategy = Strategy(),
    retention: Retention = Retention(),
    csv_dir: str | None = None,
) -> DataFrame:
    """Update the warehouse in `output_dir` through `run_time`, and return one row per account.

    Missing tables are seeded from `source_dir`, or start empty. If neither the feed nor the CSV
    source (`csv_dir` if given, else the `CSV_LINES` table) has a valid bar, trading is skipped and
    the result is empty. Any failure other than an unreadable feed aborts the run.
    """
    warehouse = Warehouse(spark, output_dir, seed=source_dir)
    empty_result = empty_table(spark, RESULT_SCHEMA)
    business_date = get_business_date(run_time)

    bar_store.migrate_legacy_table(warehouse)
    load_result = _sync_feed(warehouse, business_date) or _load_csv(warehouse, csv_dir)
    if not load_result:
        log.error("both sources failed; stopping before trading")
        return empty_result
    market = screening.rebuild_adjusted_bars(warehouse, strategy, as_of=business_date)
    if market.day is None:
        log.error(
            "the store has no bar up to %s; stopping before trading", business_date
        )
        return empty_result

    signals = screening.find_signals(market)
    run_concurrently(
        spark,
        lambda: run_trading_day(
            warehouse, market, signals, retention, load_result.source
        ),
        lambda: screening.self_check(warehouse, signals),
        lambda: screening.publish_signals(warehouse, signals),
    )
    write_daily_report(warehouse, market, signals)
    return warehouse.read(DAY_SUMMARY).select(*empty_result.columns)


def _sync_feed(warehouse: Warehouse, business_date: date) -> LoadResult | None:
    try:
        return sync.sync_feed(warehouse, business_date)
    except sync.UnreadableFeedError:
        log.exception("the feed could not be read")
        return None


def _load_csv(warehouse: Warehouse, csv_dir: str | None) -> LoadResult:
    log.warning("falling back to the CSV source")
    if csv_dir:
        return sync.load_csv_folder(warehouse, csv_dir)
    return sync.load_csv_lines(warehouse, warehouse.read(CSV_LINES))
