"""Load the bar store from the main feed or from CSV files."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from barmill.functions.formulas import literal
from barmill.jobs import store_facts, synced_months
from barmill.jobs.bar_store import (
    BarBatch,
    LoadResult,
    merge,
    merge_writes,
    publish_load,
)
from barmill.jobs.synced_months import SyncIncrement
from barmill.operators.calendar import TradingCalendar
from barmill.runtime import materialize_with_metrics
from barmill.settings import FULL_HISTORY_START, SYNC_TRADING_DAYS
from barmill.sources import csv_files, feed
from barmill.sources.tables import CALENDAR, FEED
from barmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FULL_SYNC = "full_sync"

# Spark error conditions for unreadable input files.
_READ_ERRORS = ("[FAILED_READ_FILE", "[PATH_NOT_FOUND]")


class UnreadableFeedError(Exception):
    """The feed's files are missing or corrupt. Nothing was merged from them."""


@dataclass(frozen=True)
class FullSyncState:
    """The target of the last full sync that published anything, and whether it is `unfinished`."""

    target: date | None = None
    unfinished: bool = False

    @classmethod
    def read(cls, warehouse: Warehouse) -> Self:
        """Read the stored state. `target` is None if no full sync has been recorded."""
        marker = warehouse.mark(FULL_SYNC)
        if marker is None:
            return cls()
        return cls(date.fromisoformat(marker["target"]), marker["unfinished"])

    @property
    def marks(self) -> dict[str, dict]:
        """This state serialized as markers for `Warehouse.publish`."""
        return {
            FULL_SYNC: {
                "target": self.target.isoformat(),
                "unfinished": self.unfinished,
            }
        }


def sync_feed(warehouse: Warehouse, target: date) -> LoadResult:
    """Sync the full history until the store is complete, and only the recent window after that."""
    sync_fn = (
        sync_full_history if needs_full_sync(warehouse, target) else sync_recent_window
    )
    return sync_fn(warehouse, target)


def needs_full_sync(warehouse: Warehouse, target: date) -> bool:
    """Return True unless the store goes back to FULL_HISTORY_START and has no gap after that.

    A full sync publishes its oldest year first, after which the store looks complete, so the
    decision is persisted with that year. It applies to any target while the sync is unfinished, and
    to the same target afterwards, so that a restarted run behaves like an uninterrupted one.
    """
    state = FullSyncState.read(warehouse)
    if state.unfinished or state.target == target:
        return True
    return not store_facts.calendar(warehouse).through(FULL_HISTORY_START)


def sync_full_history(
    warehouse: Warehouse, target: date, recheck: bool = False
) -> LoadResult:
    """Merge the feed's bars from the calendar's first date through `target`, one year at a time.

    Months merged by an earlier sync are skipped unless they have changed in the feed or the store,
    so any run resumes where an interrupted one stopped. `recheck` compares all months, which also
    detects changes made to the initial tables. The load record counts all bars and includes the
    store's new profile.
    """
    with _translate_feed_errors():
        increment = SyncIncrement.of(
            warehouse, _read_full_history(warehouse, target), recheck
        )
    if suspicious_years := increment.suspicious_years():
        log.warning(
            "median adjclose/close is below 1 in %s: is the feed back-adjusted?",
            suspicious_years,
        )
    for year_batch in increment.by_year():
        writes = [
            *merge_writes(warehouse, year_batch),
            increment.record(year_batch.through),
        ]
        warehouse.publish(*writes, marks=FullSyncState(target, unfinished=True).marks)
    if load_result := increment.load:
        load_record = load_result.record(store_facts.get_store_profile(warehouse))
        warehouse.publish(
            load_record, increment.record(), marks=FullSyncState(target).marks
        )
    return load_result.logged()


def plan_full_sync(warehouse: Warehouse, target: date) -> DataFrame:
    """Return `synced_months.plan_sync` for the rows a full sync would read. Nothing is written."""
    return synced_months.plan_sync(warehouse, _read_full_history(warehouse, target))


def sync_recent_window(
    warehouse: Warehouse,
    target: date,
    days: int = SYNC_TRADING_DAYS,
    recheck: bool = False,
) -> LoadResult:
    """Merge the feed's bars for the last `days` trading days up to `target`.

    Corrections to older bars are ignored. Months are skipped as in `sync_full_history`, regardless
    of which of the two merged them.
    """
    with _translate_feed_errors():
        increment = SyncIncrement.of(
            warehouse, _read_recent_window(warehouse, target, days), recheck
        )
    if load_result := increment.load:
        writes = merge_writes(warehouse, increment.at_once())
        publish_load(warehouse, load_result, *writes, increment.record())
    return load_result.logged()


def read_recent_feed_bars(
    warehouse: Warehouse, target: date, days: int = SYNC_TRADING_DAYS
) -> DataFrame:
    """Return the cleaned feed bars for exactly the calendar's last `days` dates up to `target`."""
    return feed.clean_bars(_read_recent_window(warehouse, target, days))


def load_csv_folder(warehouse: Warehouse, folder: str) -> LoadResult:
    """Merge the valid lines of all CSV files under a folder."""
    text = csv_files.read_text(warehouse.spark.read, folder)
    return load_csv_lines(warehouse, csv_files.pair_lines_with_header(text))


def load_csv_lines(warehouse: Warehouse, lines: DataFrame) -> LoadResult:
    """Merge the valid CSV lines and log the number of rejected lines per reason."""
    count_exprs = {
        reason: f"count_if(verdict = '{reason}')"
        for reason in csv_files.REJECTION_REASONS
    }
    parsed, rejected_counts = materialize_with_metrics(
        csv_files.parse_lines(lines), **count_exprs
    )
    if any(rejected_counts.values()):
        log.warning("rejected CSV lines: %s", rejected_counts)
    return merge(warehouse, BarBatch.of("csv", csv_files.get_latest_bars(parsed)))


@contextmanager
def _translate_feed_errors() -> Iterator[None]:
    """Raise `UnreadableFeedError` for unreadable input.

    Other failures, such as a cancelled job or a full disk, propagate unchanged.
    """
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if any(condition in str(error) for condition in _READ_ERRORS):
            raise UnreadableFeedError from error
        raise


def _read_full_history(warehouse: Warehouse, target: date) -> DataFrame:
    first = TradingCalendar.of(warehouse.read(CALENDAR), "cal_date").first
    return _read_feed_range(warehouse, first, target)


def _read_recent_window(
    warehouse: Warehouse, target: date, days: int = SYNC_TRADING_DAYS
) -> DataFrame:
    window = (
        TradingCalendar.of(warehouse.read(CALENDAR), "cal_date")
        .through(target)
        .newest(days)
    )
    feed_rows = _read_feed_range(warehouse, window.first, target)
    return feed_rows.where(window.contains("CAST(bar_time AS DATE)"))


def _read_feed_range(warehouse: Warehouse, first: date | None, last: date) -> DataFrame:
    """Read the feed rows in an inclusive trade date range, filtering on the stored timestamp."""
    if first is None:
        return warehouse.read(FEED).where("false")
    end_exclusive = last + timedelta(days=1)
    return warehouse.read(FEED).where(
        f"bar_time >= {literal(first)} AND bar_time < {literal(end_exclusive)}"
    )
