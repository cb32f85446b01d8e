"""Daily job for the older source: append to its two bar tables, then report the day's breakouts."""

import logging
from calendar import SATURDAY
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from barmill.functions.formulas import with_expr_columns, literal
from barmill.operators.breakouts import find_latest_breakouts
from barmill.operators.keyed import get_new_rows
from barmill.runtime import materialize
from barmill.settings import BOOTSTRAP_DAYS, FETCHED_BREAKOUT_RULE, BreakoutRule
from barmill.sources import fetched
from barmill.sources.tables import FETCHED, FETCHED_SERIES, MASTER
from barmill.sources.warehouse import Warehouse, append, replace

log = logging.getLogger(__name__)


def run_breakout_day(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    run_date: date,
    rule: BreakoutRule = FETCHED_BREAKOUT_RULE,
) -> DataFrame:
    """Load new bars, then write and return the breakout report, even if nothing was loaded."""
    warehouse = Warehouse(spark, output_dir, seed=source_dir)
    load_incremental_bars(warehouse, run_date)
    report_table = f"breakout_reports/{run_date}"
    breakouts = find_latest_breakouts(warehouse.read(FETCHED_SERIES["qfq"]), rule)
    warehouse.publish(replace(report_table, breakouts))
    return warehouse.read(report_table)


def load_incremental_bars(warehouse: Warehouse, run_date: date) -> bool:
    """Append bars after the latest stored forward-adjusted date; existing rows are never updated.

    Returns False, and publishes nothing, on weekends and when the tables are up to date.
    """
    if run_date.weekday() >= SATURDAY:
        log.info("%s is no trading day; nothing to load", run_date)
        return False
    latest_date = warehouse.latest_date(FETCHED_SERIES["qfq"])
    if latest_date and latest_date >= run_date:
        log.info("the tables already reach %s; nothing to load", latest_date)
        return False

    start_date = (
        latest_date + timedelta(days=1)
        if latest_date
        else run_date - timedelta(days=BOOTSTRAP_DAYS)
    )
    bars = fetched.clean_bars(
        warehouse.read(FETCHED), warehouse.read(MASTER), start_date, run_date
    )
    incoming = materialize(with_expr_columns(bars, loaded_on=literal(run_date)))
    writes = []
    for series, table in FETCHED_SERIES.items():
        stored = warehouse.read_span(table, start_date)
        series_bars = incoming.where(f"series = '{series}'").select(*stored.columns)
        writes.append(
            append(table, get_new_rows(stored, series_bars, fetched.FETCHED_KEY))
        )
    warehouse.publish(*writes)
    return True
