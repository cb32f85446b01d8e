"""Tests for idempotency, crash recovery and reporting in the bar load and repair jobs."""

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from barmill.jobs import bar_store, fetch, screening, signal_history, sync
from barmill.operators import screens
from barmill.operators.market import Market
from barmill.sources import csv_files
from barmill.sources.tables import (
    BARS,
    CSV_LINES,
    FACTORS,
    FETCHED_SERIES,
    LEGACY_BARS,
    SIGNAL_CHANGES,
    SIGNAL_HISTORY,
    read_table,
)
from barmill.sources.warehouse import Warehouse
from tests.builders import (
    LAST_DAY,
    make_arrow_table,
    bar,
    delivery,
    session_settings,
    write_tables,
)
from tests.comparison import assert_matches_statement, assert_same_rows, rows_of
from tests.stops import get_changed_months, get_files_by_month, stopped_at


@pytest.mark.parametrize("published", [False, True])
def test_interrupted_sync_can_be_retried(spark, awkward_dir, tmp_path, published):
    with stopped_at(BARS, published):
        sync.sync_full_history(
            Warehouse(spark, str(tmp_path), awkward_dir), date(2025, 6, 30)
        )
    warehouse = Warehouse(spark, str(tmp_path), awkward_dir)
    sync.sync_full_history(warehouse, date(2025, 6, 30))
    joined_df = warehouse.read(BARS).join(
        warehouse.read(FACTORS), ["symbol", "tradedate"], "left"
    )
    actual_df = joined_df.drop("ingest_seq", "file_name", "line_seq", "origin")
    assert_matches_statement(actual_df, "sync_full_history", awkward_dir)
    stats = warehouse.read(bar_store.LAST_LOAD).first()
    feed_df = joined_df.where("ingest_seq >= 0")
    assert (stats.rows_written, stats.n_rows) == (feed_df.count(), actual_df.count())


SYNCED_DAYS = {202403: date(2024, 3, 1), 202505: date(2025, 5, 30), 202506: LAST_DAY}


@pytest.fixture
def two_years(spark, tmp_path) -> Warehouse:
    """Return a never-synced warehouse with three bars and a feed correction for each."""
    seed_dir = write_tables(
        tmp_path / "seed",
        stock_prices=[bar("1.SH", day, 4.0) for day in SYNCED_DAYS.values()],
        trade_calendar=[{"cal_date": day} for day in SYNCED_DAYS.values()],
        feature_bars=[
            delivery(seq, day, 5.0, adjclose=15.0) for seq, day in SYNCED_DAYS.items()
        ],
    )
    return Warehouse(spark, str(tmp_path / "warehouse"), seed_dir)


def get_rewritten_months(warehouse: Warehouse, job: Callable) -> list[int]:
    """Run the job and return the rewritten months, asserting they match for bars and factors."""
    before = {
        table: get_files_by_month(warehouse, table, SYNCED_DAYS)
        for table in (BARS, FACTORS)
    }
    job(warehouse, LAST_DAY)
    assert warehouse.read(BARS).count() == warehouse.read(FACTORS).count() == 3
    bar_months, factor_months = (
        get_changed_months(warehouse, table, files) for table, files in before.items()
    )
    assert bar_months == factor_months
    return bar_months


def test_recent_sync_updates_only_bars_factors_and_partitions_in_window(two_years):
    bar_store.backfill_factors(two_years)
    assert get_rewritten_months(
        two_years, partial(sync.sync_recent_window, days=1)
    ) == [202506]
    factors_df = (
        two_years.read(FACTORS).orderBy("tradedate").select("hfq_factor", "origin")
    )
    assert factors_df.collect() == [(1, "backfill"), (1, "backfill"), (3, "feed")]


@pytest.mark.parametrize(
    ("table", "published", "left"),
    [(BARS, True, [202505, 202506]), ("last_load", False, [])],
)
def test_resumed_sync_skips_completed_years_and_counts_all_rows(
    two_years, table, published, left
):
    with stopped_at(table, published):
        sync.sync_full_history(two_years, LAST_DAY)
    assert two_years.read(BARS).count() == 3
    assert get_rewritten_months(two_years, sync.sync_full_history) == left
    stats = two_years.read(bar_store.LAST_LOAD).first()
    assert (stats.rows_written, stats.first_written) == (3, SYNCED_DAYS[202403])
    assert get_rewritten_months(two_years, sync.sync_full_history) == []


@pytest.mark.parametrize("published", [False, True])
def test_interrupted_csv_load_can_be_retried_and_writes_factors(
    two_years, tmp_path, published
):
    lines = [
        "2025-05-30,sh1,9,9,9,8,N/A",
        "2025-06-26,sh1,9,9,9,8,20",
        "2025-06-27,sh1,9,9,9,8,16",
    ]
    csv_file = tmp_path / "bars.csv"
    csv_file.write_text(
        "\n".join(["tradedate,symbol,high,low,open,close,adjclose", *lines])
    )
    with stopped_at(BARS, published):
        sync.load_csv_folder(two_years, str(csv_file))
    assert sync.load_csv_folder(two_years, str(csv_file)).n_rows == 2
    joined_df = two_years.read(BARS).join(
        two_years.read(FACTORS), ["symbol", "tradedate"], "full"
    )
    actual_df = joined_df.orderBy("tradedate").select("close", "hfq_factor")
    assert actual_df.collect() == [(4, 1), (4, 1), (8, 2.5), (8, 2)]


@pytest.mark.parametrize(("adjusted", "warned"), [((5, 14), True), ((5, 15), False)])
def test_warns_when_median_adjustment_ratio_is_below_one(
    spark, tmp_path, caplog, adjusted, warned
):
    seed_dir = write_tables(
        tmp_path,
        trade_calendar=[{"cal_date": LAST_DAY}],
        feature_bars=[
            delivery(price, LAST_DAY, 10.0, adjclose=price) for price in adjusted
        ],
    )
    sync.sync_full_history(Warehouse.scratch(spark, seed_dir), LAST_DAY)
    assert ("below 1 in [2025]" in caplog.text) == warned


def test_sync_with_no_valid_bars_fails_without_writing(spark, tmp_path, caplog):
    seed_dir = write_tables(
        tmp_path,
        trade_calendar=[{"cal_date": LAST_DAY}],
        feature_bars=[delivery(1, LAST_DAY, 0.0)],
    )
    warehouse = Warehouse.scratch(spark, seed_dir)
    assert not sync.sync_recent_window(warehouse, LAST_DAY)
    assert not warehouse.has(BARS)
    assert "no usable bar" in caplog.text


def test_csv_load_uses_per_file_headers_across_input_splits(spark, tmp_path, caplog):
    header = "tradedate,symbol,high,low,open,close\n"
    revisions = "".join(
        f"2025-06-26,sh1,9,9,9,{n}\n2025-06-27,sh1,9,9,9,{n}\n" for n in range(200)
    )
    (tmp_path / "a.csv").write_text(
        header + revisions + header + "2025-06-26,sh1,9,9,9,N/A\n"
    )
    (tmp_path / "b.csv").write_text(
        '"Close",symbol, tradedate,high,low,open\r\n7.5,SH1,2025-06-27,9,9,9\r\n',
        "utf-8-sig",
    )
    (tmp_path / "c.csv").write_text("tradedate,symbol,close\n2025-06-27,sh1,1\n")
    warehouse = Warehouse.scratch(spark)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        sync.load_csv_folder(warehouse, str(tmp_path))
    sorted_df = warehouse.read(BARS).orderBy("tradedate")
    actual_df = sorted_df.select("close", "adjclose", "volume", "file_name")
    assert actual_df.collect() == [(199, 199, 0, "a.csv"), (7.5, 7.5, 0, "b.csv")]
    assert all(
        f"'{reason}': 1" in caplog.text
        for reason in ("missing_column", "bad_price", "bad_key")
    )


def test_csv_lines_round_trip_through_files(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, CSV_LINES)
    csv_files.write_files(lines_df, f"{tmp_path}/files")
    restored_df = csv_files.pair_lines_with_header(
        csv_files.read_text(spark.read, f"{tmp_path}/files")
    )
    assert_same_rows(rows_of(restored_df.select(*lines_df.columns)), rows_of(lines_df))


def test_migration_quarantines_key_violations_and_runs_once(spark, tmp_path):
    def make_legacy_bar(symbol, hour, close):
        return {
            "symbol": symbol,
            "tradedate": datetime(2023, 5, 4, hour),
            "close": close,
        }

    duplicates = [make_legacy_bar("A", 0, 1.001), make_legacy_bar("A", 23, 1.004)]
    rows = [
        *duplicates,
        make_legacy_bar("B", 0, 1.0),
        make_legacy_bar("B", 9, None),
        make_legacy_bar(None, 0, 1),
    ]
    pq.write_table(make_arrow_table(LEGACY_BARS, rows), tmp_path / f"{BARS}.parquet")
    warehouse = Warehouse.scratch(spark, str(tmp_path))
    assert bar_store.migrate_legacy_table(warehouse)
    assert not bar_store.migrate_legacy_table(warehouse)
    assert warehouse.read(BARS).select("symbol", "close").collect() == [("A", 1.0)]
    fault_counts_df = (
        warehouse.read(bar_store.QUARANTINED_BARS).groupBy("fault").count()
    )
    assert dict(fault_counts_df.collect()) == {"conflict": 2, "missing_key": 1}


def test_migration_skips_table_with_current_schema(spark, tmp_path):
    seed_dir = write_tables(tmp_path, stock_prices=[bar("A", LAST_DAY, 1)])
    warehouse = Warehouse.scratch(spark, seed_dir)
    assert not bar_store.migrate_legacy_table(warehouse)
    assert not warehouse.has(BARS)


def test_factor_backfill_is_idempotent(spark, awkward_dir):
    warehouse = Warehouse.scratch(spark, awkward_dir)
    bar_store.backfill_factors(warehouse)
    first_run_rows = rows_of(warehouse.read(FACTORS))
    bar_store.backfill_factors(warehouse)
    assert_same_rows(rows_of(warehouse.read(FACTORS)), first_run_rows)


def test_fetch_skips_weekends_and_up_to_date_tables_and_recovers_from_crash(
    spark, awkward_dir
):
    warehouse = Warehouse.scratch(spark, awkward_dir)
    assert fetch.load_incremental_bars(warehouse, date(2025, 6, 20))
    assert not fetch.load_incremental_bars(warehouse, date(2025, 6, 21))
    with stopped_at(FETCHED_SERIES["qfq"], published=False):
        fetch.load_incremental_bars(warehouse, LAST_DAY)
    assert fetch.load_incremental_bars(warehouse, LAST_DAY)
    assert not fetch.load_incremental_bars(warehouse, LAST_DAY)
    report_df = fetch.run_breakout_day(
        spark, awkward_dir, warehouse.root, date(2025, 6, 28)
    )
    assert_matches_statement(report_df, "breakout_daily_run", awkward_dir)


def test_rebuild_overwrites_previous_adjusted_bars(spark, awkward_dir):
    warehouse = Warehouse.scratch(spark, awkward_dir)
    earlier_day = date(2025, 3, 3)
    screening.rebuild_adjusted_bars(warehouse)
    screening.rebuild_adjusted_bars(warehouse, as_of=earlier_day)
    assert (
        warehouse.read(screening.ADJUSTED_BARS).selectExpr("max(tradedate)").first()[0]
        == earlier_day
    )


@pytest.mark.parametrize(
    ("bars", "complaints"),
    [
        ([], ["store is empty"]),
        ([bar("A", LAST_DAY, 1)], ["finds no signal", "'close_ok': 1"]),
    ],
)
def test_self_check_logs_empty_store_or_missing_signals(
    spark, tmp_path, caplog, bars, complaints
):
    warehouse = Warehouse.scratch(spark, write_tables(tmp_path, stock_prices=bars))
    screening.self_check(
        warehouse, screening.find_signals(Market.latest(warehouse.read(BARS)))
    )
    assert all(message in caplog.text for message in complaints)


def test_interrupted_or_repeated_refresh_logs_changes_exactly_once(spark, awkward_dir):
    warehouse = Warehouse.scratch(spark, awkward_dir)
    signal_history.refresh(warehouse)
    sync.sync_recent_window(warehouse, date(2025, 6, 30))
    for published in (False, True):
        with stopped_at(SIGNAL_CHANGES, published):
            signal_history.refresh(warehouse)
    sync.sync_recent_window(warehouse, date(2025, 6, 30))
    signal_history.refresh(warehouse)
    assert_matches_statement(
        warehouse.read(SIGNAL_CHANGES), "refresh_signal_history", awkward_dir
    )
    market = Market.latest(warehouse.read(BARS))
    recomputed_df = screens.signal_history(market.bars, market.calendar)
    assert_same_rows(rows_of(warehouse.read(SIGNAL_HISTORY)), rows_of(recomputed_df))
