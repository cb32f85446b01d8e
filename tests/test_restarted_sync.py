"""Tests for restarting an initial sync that was interrupted after the store appeared complete."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from barmill.functions.dates import EXCHANGE_TIMEZONE
from barmill.jobs import bar_store, daily, sync
from barmill.sources.tables import BARS, FACTORS, HISTORY
from barmill.sources.warehouse import Warehouse
from tests.builders import LAST_DAY, account, delivery, weekdays, write_tables
from tests.stops import stopped_at

NEXT_DAY = date(2025, 6, 30)
OLD_DAYS = [date(1990, 1, 1), date(2001, 5, 4)]
DAYS = [*OLD_DAYS, *weekdays(160, NEXT_DAY)]
N_YEARS = len({day.year for day in DAYS})
TABLES = (BARS, FACTORS, bar_store.LAST_LOAD)


def snapshot_tables(
    warehouse: Warehouse, tables: tuple[str, ...] = TABLES
) -> dict[str, Counter]:
    return {table: Counter(warehouse.read(table).collect()) for table in tables}


def write_source(output_dir, *corrections: dict) -> str:
    """Write source tables with a feed that starts in 1990 and exceeds the recent sync window."""
    return write_tables(
        output_dir,
        trade_calendar=[{"cal_date": day} for day in DAYS],
        feature_bars=[
            *(delivery(seq, day, 5.0) for seq, day in enumerate(DAYS)),
            *corrections,
        ],
        account_state=[account(1)],
    )


@pytest.fixture(scope="module")
def sources(tmp_path_factory) -> dict[date, str]:
    """Return source directories for two run dates. The second feed corrects a bar from 1990."""
    return {
        LAST_DAY: write_source(tmp_path_factory.mktemp("first")),
        NEXT_DAY: write_source(
            tmp_path_factory.mktemp("next"), delivery(999, OLD_DAYS[0], 6.0)
        ),
    }


@pytest.fixture(scope="module")
def unbroken(spark, sources) -> dict[date, dict[str, Counter]]:
    warehouses = {
        day: Warehouse.scratch(spark, source_dir) for day, source_dir in sources.items()
    }
    for day, warehouse in warehouses.items():
        assert sync.sync_feed(warehouse, day).n_rows == DAYS.index(day) + 1
    return {day: snapshot_tables(warehouse) for day, warehouse in warehouses.items()}


@pytest.mark.parametrize(
    "restart_day", [LAST_DAY, NEXT_DAY], ids=["same day", "later day"]
)
@pytest.mark.parametrize("years_done", range(1, N_YEARS + 1))
def test_restart_after_any_year_matches_uninterrupted_sync(
    spark, sources, unbroken, tmp_path, years_done, restart_day
):
    with stopped_at(BARS, published=True, time=years_done):
        sync.sync_feed(Warehouse(spark, str(tmp_path), sources[LAST_DAY]), LAST_DAY)
    warehouse = Warehouse(spark, str(tmp_path), sources[restart_day])
    sync.sync_feed(warehouse, restart_day)
    assert snapshot_tables(warehouse) == unbroken[restart_day]
    assert sync.FullSyncState.read(warehouse) == sync.FullSyncState(restart_day)
    assert sync.needs_full_sync(warehouse, restart_day)
    assert not sync.needs_full_sync(warehouse, restart_day + timedelta(1))


def test_incomplete_sync_stays_pending_after_run_with_empty_feed(
    spark, sources, tmp_path
):
    root = f"{tmp_path}/warehouse"
    with stopped_at(BARS, published=True):
        sync.sync_feed(Warehouse(spark, root, sources[LAST_DAY]), LAST_DAY)
    assert not sync.sync_feed(
        Warehouse(spark, root, write_tables(tmp_path / "nothing")), NEXT_DAY
    )
    assert sync.needs_full_sync(Warehouse(spark, root), NEXT_DAY + timedelta(1))


def test_daily_run_interrupted_during_and_after_sync_loses_no_data(
    spark, sources, tmp_path
):
    def run_daily_job(warehouse_name: str) -> Warehouse:
        run_time = datetime(2025, 6, 27, 18, tzinfo=EXCHANGE_TIMEZONE)
        daily.run_daily(
            spark, sources[LAST_DAY], f"{tmp_path}/{warehouse_name}", run_time
        )
        return Warehouse(spark, f"{tmp_path}/{warehouse_name}")

    for table in (BARS, bar_store.LAST_LOAD):
        with stopped_at(table, published=True):
            run_daily_job("stopped")
    recovered_snapshot = snapshot_tables(run_daily_job("stopped"), (*TABLES, HISTORY))
    assert recovered_snapshot == snapshot_tables(
        run_daily_job("unbroken"), (*TABLES, HISTORY)
    )
    assert recovered_snapshot[BARS].total() == len(DAYS) - 1
