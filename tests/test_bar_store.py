"""Tests that bar loads write only changed data and serve the calendar and profile from metadata."""

from datetime import date
from itertools import product

import pyarrow.parquet as pq
import pytest

from barmill.functions.buckets import MAX_BUCKETS, get_bucket_count
from barmill.jobs import bar_store, screening, signal_history, store_facts, sync
from barmill.operators import screens
from barmill.operators.calendar import TradingCalendar
from barmill.operators.market import Market
from barmill.operators.quality import profile_store
from barmill.settings import Strategy
from barmill.sources.tables import (
    BAR_CHANGES,
    BAR_CHECKSUMS,
    BAR_KEY,
    BARS,
    FACTORS,
    FEED,
    SIGNAL_CHANGES,
    SIGNAL_HISTORY,
)
from barmill.sources.warehouse import Warehouse, append, replace, replace_months
from barmill.streaming.bars import ingest_feed_stream
from tests.builders import (
    LAST_DAY,
    make_arrow_table,
    bar,
    delivery,
    make_df,
    write_tables,
)
from tests.comparison import assert_same_rows, rows_of
from tests.stops import get_table_files, unreadable

APRIL = date(2025, 4, 30)
MAY = date(2025, 5, 30)
JUNE = LAST_DAY
CODES = range(40)


def load(warehouse: Warehouse, *bars: dict) -> None:
    bar_store.merge(
        warehouse, bar_store.BarBatch.of("csv", make_df(warehouse.spark, BARS, bars))
    )


def read_closes(warehouse: Warehouse) -> dict[tuple[str, date], float]:
    rows = warehouse.read(BARS).collect()
    closes = {(row.symbol, row.tradedate): row.close for row in rows}
    assert sorted(warehouse.read(FACTORS).select(*BAR_KEY).collect()) == sorted(closes)
    assert len(closes) == len(rows)
    return closes


def assert_metadata_matches_scan(warehouse: Warehouse, unread: set[str]) -> None:
    """Assert that the calendar and profile match a full scan without reading the `unread` files."""
    bars = warehouse.read(BARS)
    calendar = TradingCalendar.of(bars)
    profile = rows_of(profile_store(bars))
    with unreadable(unread):
        assert store_facts.calendar(warehouse) == calendar
        assert_same_rows(rows_of(store_facts.get_store_profile(warehouse)), profile)


@pytest.fixture
def synced(spark, tmp_path) -> Warehouse:
    """A warehouse with 40 symbols on one day in each of three months, in four buckets per month."""
    sequenced_keys = enumerate(product(CODES, (APRIL, MAY, JUNE)))
    seed = write_tables(
        tmp_path / "seed",
        trade_calendar=[{"cal_date": day} for day in (APRIL, MAY, JUNE)],
        feature_bars=[
            delivery(n, day, 5.0, instrument=f"sh{code}")
            for n, (code, day) in sequenced_keys
        ],
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse", seed, bucket_rows=10)
    sync.sync_full_history(warehouse, JUNE)
    assert (
        warehouse.layout(BARS)
        == warehouse.layout(FACTORS)
        == {202504: 4, 202505: 4, 202506: 4}
    )
    return warehouse


def test_bucket_count_doubles_with_row_count():
    row_counts = (0, 10, 11, 20, 21, 41, 10**15)
    assert [get_bucket_count(n_rows, 10) for n_rows in row_counts] == [
        1,
        1,
        2,
        2,
        4,
        8,
        MAX_BUCKETS,
    ]


def test_repeated_sync_rewrites_no_files_and_logs_no_changes(synced):
    before = get_table_files(synced, BARS, FACTORS, BAR_CHANGES)
    for sync_job in (sync.sync_full_history, sync.sync_recent_window):
        assert sync_job(synced, JUNE).n_rows == 120
        assert get_table_files(synced, BARS, FACTORS, BAR_CHANGES) == before


def test_late_bar_reads_and_rewrites_one_bucket(synced, tmp_path):
    def ingest_row(filename: str, row: dict) -> None:
        (tmp_path / "inbox").mkdir(exist_ok=True)
        pq.write_table(make_arrow_table(FEED, [row]), tmp_path / "inbox" / filename)
        ingest_feed_stream(synced, f"{tmp_path}/inbox").awaitTermination()

    expected = {**read_closes(synced), ("7.SH", MAY): 6}
    before = get_table_files(synced, BARS, FACTORS)
    symbol_dfs = (
        synced.read(table, [202505]).where("symbol = '7.SH'")
        for table in (BARS, FACTORS)
    )
    bucket_files = {df.selectExpr("input_file_name()").first()[0] for df in symbol_dfs}
    with unreadable(before - bucket_files):
        ingest_row("late.parquet", delivery(900, MAY, 6.0, instrument="sh7"))
    after = get_table_files(synced, BARS, FACTORS)
    assert (len(before), before - after, len(after - before)) == (24, bucket_files, 2)

    ingest_row("outdated.parquet", delivery(899, MAY, 7.0, instrument="sh7"))
    assert get_table_files(synced, BARS, FACTORS) == after
    assert read_closes(synced) == expected
    assert_metadata_matches_scan(synced, unread=after)


def test_month_is_rebucketed_when_it_exceeds_bucket_capacity(synced):
    expected = read_closes(synced) | {
        (f"NEW{code}", date(2025, 6, 2)): 2 for code in CODES
    }
    with unreadable(get_table_files(synced, BARS, FACTORS, months=[202504, 202505])):
        load(synced, *(bar(f"NEW{code}", date(2025, 6, 2), 2.0) for code in CODES))
        assert (
            synced.layout(BARS)
            == synced.layout(FACTORS)
            == {202504: 4, 202505: 4, 202506: 8}
        )
        before = get_table_files(synced, BARS)
        load(synced, bar("3.SH", JUNE, 9.0, volume=None))
    assert len(before - get_table_files(synced, BARS)) == 1
    assert read_closes(synced) == expected | {("3.SH", JUNE): 9}
    assert_metadata_matches_scan(synced, unread=get_table_files(synced, BARS))
    assert not {f"file://{folder}" for folder in synced.unused_folders()} & {
        file.rpartition("/")[0] for file in get_table_files(synced, BARS, FACTORS)
    }


def test_seed_bars_are_profiled_once_and_bucketed_on_first_change(spark, tmp_path):
    seed_bars = [
        bar(f"S{code}", day, 1.0 + code) for code in CODES for day in (APRIL, MAY)
    ]
    seed = write_tables(
        tmp_path, stock_prices=[*seed_bars, bar("ENDED", APRIL, 1.0, volume=0)]
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse", seed, bucket_rows=25)
    load(warehouse, bar("S1", JUNE, 3.0))
    assert_metadata_matches_scan(warehouse, unread=get_table_files(warehouse, BARS))
    load(warehouse, bar("S2", MAY, 1e30))
    load(warehouse, bar("S2", MAY, 4.0))
    assert warehouse.layout(BARS) == {202505: 2}
    assert len(read_closes(warehouse)) == 82
    assert_metadata_matches_scan(warehouse, unread=get_table_files(warehouse, BARS))


def test_metadata_reflects_bars_written_outside_a_load(spark, synced):
    synced.publish(
        append(BARS, make_df(spark, BARS, [bar("ODD", date(2025, 5, 3), -1.0)]))
    )
    synced.publish(replace_months(BARS, synced.read(BARS).limit(0), [202504]))
    with unreadable(get_table_files(synced, BARS, months=[202506])):
        assert store_facts.calendar(synced).days == (date(2025, 5, 3), MAY, JUNE)
    assert_metadata_matches_scan(synced, unread=set())
    load(synced, bar("1.SH", MAY, 8.0))
    assert_metadata_matches_scan(synced, unread=get_table_files(synced, BARS))


def test_latest_day_lookup_reads_no_bars_after_load(synced):
    with unreadable(get_table_files(synced, BARS)):
        as_of_dates = (None, date(2025, 6, 26), date(2025, 4, 29))
        assert [store_facts.market(synced, as_of=day).day for day in as_of_dates] == [
            JUNE,
            MAY,
            None,
        ]
    with unreadable(get_table_files(synced, BARS, months=[202504, 202505])):
        assert store_facts.market(synced).closing_prices().count() == len(CODES)
        rebuilt = screening.rebuild_adjusted_bars(
            synced, Strategy(adjusted_trading_days=1)
        )
    assert rebuilt.adjusted.count() == len(CODES)


def test_latest_day_lookup_without_calendar_scans_newest_partition_first(
    spark, tmp_path
):
    seed = write_tables(tmp_path, stock_prices=[bar("A", date(2024, 1, 5), 1.0)])
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse", seed)
    new_bars = make_df(spark, BARS, [bar("A", day, 1.0) for day in (APRIL, MAY, JUNE)])
    warehouse.publish(
        append(BARS, warehouse.read(BARS).limit(0).unionByName(new_bars, True))
    )
    older_files = get_table_files(warehouse, BARS) - get_table_files(
        warehouse, BARS, months=[202506]
    )
    with unreadable(older_files):
        assert store_facts.market(warehouse).day == JUNE
    as_of_dates = (date(2025, 6, 26), date(2025, 4, 29), date(2023, 1, 1))
    assert [warehouse.latest_date(BARS, day) for day in as_of_dates] == [
        MAY,
        date(2024, 1, 5),
        None,
    ]


def assert_signals_are_current(warehouse: Warehouse, strategy: Strategy) -> None:
    market = Market.latest(warehouse.read(BARS))
    recomputed = screens.signal_history(market.bars, market.calendar, strategy)
    assert_same_rows(rows_of(warehouse.read(SIGNAL_HISTORY)), rows_of(recomputed))


@pytest.fixture
def sample_store(spark, sample_dir) -> Warehouse:
    """A warehouse with a copy of 18 months of sample bars."""
    warehouse = Warehouse.scratch(spark, sample_dir)
    warehouse.publish(replace(BARS, warehouse.read_span(BARS, date(2024, 1, 1))))
    return warehouse


def raise_closes(warehouse: Warehouse, *months: int) -> None:
    """Add 1 to the adjusted close of about half the symbols after the 24th of each given month."""
    close_expr = (
        "IF(day(tradedate) > 24 AND crc32(symbol) % 2 = 0, adjclose + 1, adjclose)"
    )
    bars = warehouse.read(BARS, months)
    updated = bars.selectExpr(
        *(f"{close_expr} AS {c}" if c == "adjclose" else c for c in bars.columns)
    )
    warehouse.publish(replace_months(BARS, updated, months))


def test_refresh_reads_only_changed_months_and_overlapping_windows(sample_store):
    tables = (BARS, BAR_CHECKSUMS, SIGNAL_HISTORY)
    signal_history.refresh(sample_store)
    with unreadable(get_table_files(sample_store, *tables)):
        signal_history.refresh(sample_store)

    raise_closes(sample_store, 202405, 202502)
    unaffected_months = [202401, 202402, 202408, 202409, 202410, 202411, 202505, 202506]
    with unreadable(get_table_files(sample_store, *tables, months=unaffected_months)):
        signal_history.refresh(sample_store)
    assert_signals_are_current(sample_store, Strategy())
    changes = sample_store.read(SIGNAL_CHANGES).collect()
    assert {row.signal_date.month for row in changes} >= {3, 6}
    with unreadable(get_table_files(sample_store, *tables)):
        signal_history.refresh(sample_store)


def test_refresh_recomputes_all_later_months_for_unbounded_lookback(sample_store):
    strategy = Strategy(signal_min_bars=5)
    signal_history.refresh(sample_store, strategy)
    sample_store.publish(
        replace_months(BARS, sample_store.read(BARS).limit(0), [202401, 202409])
    )
    signal_history.refresh(sample_store, strategy, recheck=True)
    assert not sample_store.read(SIGNAL_CHANGES).isEmpty()
    assert_signals_are_current(sample_store, strategy)
