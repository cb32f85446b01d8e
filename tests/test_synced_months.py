"""Incremental sync skips months that are unchanged in both the feed and the bar store."""

from collections import Counter
from collections.abc import Callable
from datetime import date
from itertools import count

import pytest

from barmill.jobs import bar_store, sync
from barmill.jobs.synced_months import SyncIncrement
from barmill.sources import feed
from barmill.sources.tables import BAR_CHANGES, BARS, FACTORS, FEED, SYNCED_MONTHS
from barmill.sources.warehouse import Warehouse
from tests.builders import LAST_DAY, bar, delivery, make_df, write_tables
from tests.stops import get_table_files, stopped_at, unreadable

MARCH, MAY, JUNE = DAYS = date(2024, 3, 1), date(2025, 5, 30), LAST_DAY
FEED_ROWS = [delivery(n, day, 5.0) for n, day in enumerate(DAYS)]
SYNC_JOBS = [sync.sync_full_history, sync.sync_recent_window]


@pytest.fixture
def fed(spark, tmp_path) -> Callable[..., Warehouse]:
    """Return a factory that opens a warehouse on a new source folder with the given feed rows."""
    source_dirs = (tmp_path / f"source{n}" for n in count())

    def open_warehouse(feed_rows: list[dict], name: str = "warehouse") -> Warehouse:
        calendar_rows = [{"cal_date": day} for day in DAYS]
        seed = write_tables(
            next(source_dirs), trade_calendar=calendar_rows, feature_bars=feed_rows
        )
        return Warehouse(spark, f"{tmp_path}/{name}", seed)

    return open_warehouse


def read_closes(warehouse: Warehouse) -> list[float]:
    return [row.close for row in warehouse.read(BARS).orderBy("tradedate").collect()]


def get_month_states(warehouse: Warehouse) -> list[str]:
    return [row.state for row in sorted(sync.plan_full_sync(warehouse, JUNE).collect())]


def overwrite_bars(warehouse: Warehouse, *days: date) -> None:
    bars = make_df(warehouse.spark, BARS, [bar("1.SH", day, 9.0) for day in days])
    bar_store.merge(warehouse, bar_store.BarBatch.of("csv", bars))


def test_month_digest_ignores_only_row_order_and_arrival_time(spark):
    def compute_digest(*rows: dict) -> str:
        return feed.compute_month_digests(make_df(spark, FEED, rows)).first().digest

    a = delivery(1, MAY, 5.0, volume=7.0)
    b = delivery(2, MAY, 6.0)
    assert compute_digest(a, b) == compute_digest(b, {**a, "received_at": None})
    swapped = {**a, "volume": None, "amount": 7.0}
    cases = [
        [a],
        [swapped],
        [{**a, "ingest_seq": 3}],
        [{**a, "instrument": None}],
        [a, a],
        [b, b],
    ]
    assert len({compute_digest(*rows) for rows in cases}) == len(cases)


@pytest.mark.parametrize("again", SYNC_JOBS)
def test_repeated_sync_returns_same_result_without_cleaning_rows_or_reading_bars(
    fed, again
):
    first_result = sync.sync_full_history(fed(FEED_ROWS), JUNE)
    warehouse = fed(FEED_ROWS[::-1])
    with unreadable(get_table_files(warehouse, BARS, FACTORS)):
        assert not SyncIncrement.of(warehouse, warehouse.read(FEED)).delivery
        assert again(warehouse, JUNE) == first_result
    assert first_result == bar_store.LoadResult("feed", 3, 3, f"{MARCH}", f"{JUNE}")
    assert (
        SyncIncrement.of(warehouse, warehouse.read(FEED), recheck=True).delivery.n_rows
        == 3
    )


@pytest.mark.parametrize("job", SYNC_JOBS)
def test_correction_with_old_ingest_seq_reloads_only_its_month_and_matches_fresh_sync(
    fed, job
):
    job(fed(FEED_ROWS), JUNE)
    corrected_rows = [FEED_ROWS[0], delivery(1, MAY, 6.0), FEED_ROWS[2]]
    warehouse = fed(corrected_rows)
    fresh = fed(corrected_rows, "fresh")
    assert get_month_states(warehouse) == ["settled", "changed", "settled"]
    with unreadable(get_table_files(warehouse, BARS, FACTORS, months=[202403, 202506])):
        assert job(warehouse, JUNE) == job(fresh, JUNE)
    for table in (BARS, FACTORS, SYNCED_MONTHS, bar_store.LAST_LOAD):
        assert Counter(warehouse.read(table).collect()) == Counter(
            fresh.read(table).collect()
        )
    revisions = warehouse.read(BAR_CHANGES).where("n_revised > 0").collect()
    assert [(row.delivered_through, row.month_start.month) for row in revisions] == [
        (JUNE, 5)
    ]


def test_interrupted_sync_resumes_restoring_bars_overwritten_by_another_load(fed):
    warehouse = fed(FEED_ROWS)
    sync.sync_full_history(warehouse, JUNE)
    overwrite_bars(warehouse, MARCH, JUNE)
    assert get_month_states(warehouse) == ["overwritten", "settled", "overwritten"]
    with stopped_at(BARS, published=True):
        sync.sync_full_history(warehouse, JUNE)
    assert read_closes(warehouse) == [5, 5, 9]
    sync.sync_full_history(warehouse, JUNE)
    assert read_closes(warehouse) == [5, 5, 5]


def test_short_window_sync_keeps_only_valid_sync_state_for_older_months(fed):
    warehouse = fed(FEED_ROWS)
    sync.sync_full_history(warehouse, JUNE)
    overwrite_bars(warehouse, MAY)
    assert sync.sync_recent_window(warehouse, JUNE, days=1).n_rows == 1
    assert get_month_states(warehouse) == ["settled", "new", "settled"]
    sync.sync_full_history(warehouse, JUNE)
    assert read_closes(warehouse) == [5, 5, 5]


def test_month_with_only_invalid_rows_counts_as_synced_until_valid_row_arrives(fed):
    feed_rows = [*FEED_ROWS[:2], delivery(2, JUNE, 0.0)]
    assert sync.sync_full_history(fed(feed_rows), JUNE).last == f"{MAY}"
    assert get_month_states(fed(feed_rows)) == ["settled"] * 3
    assert (
        sync.sync_full_history(fed([*feed_rows, delivery(3, JUNE, 7.0)]), JUNE).n_rows
        == 3
    )
    assert read_closes(fed([])) == [5, 5, 7]


@pytest.mark.parametrize(("adjclose", "warned"), [(14.0, True), (15.0, False)])
def test_yearly_median_includes_already_synced_months(fed, caplog, adjclose, warned):
    rows = [
        delivery(1, MAY, 10.0, adjclose=5.0),
        *[delivery(2, JUNE, 10.0, adjclose=adjclose)] * 2,
    ]
    sync.sync_recent_window(fed(rows), MAY)
    assert get_month_states(fed(rows)) == ["settled", "new"]
    sync.sync_full_history(fed(rows), JUNE)
    assert ("below 1 in [2025]" in caplog.text) == warned
