"""Tests for streaming jobs with varied micro-batch boundaries, out-of-order data and crashes."""

from collections.abc import Callable
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barmill.sources import tables
from barmill.sources.tables import BARS, read_table
from barmill.sources.warehouse import Warehouse
from barmill.streaming import accounts, alerts, bars, orders
from barmill.streaming.replay import StreamReplay
from tests.builders import LAST_DAY, make_arrow_table, bar, order
from tests.comparison import assert_matches_statement
from tests.stops import get_changed_months, get_files_by_month, stopped_at

# Batches are in date order, but boundaries fall within a date and within an order's validity period
BAR_BATCH_EXPR = """CASE WHEN (tradedate, symbol) < (DATE'2025-06-23', '6') THEN 0
                      WHEN (tradedate, symbol) < (DATE'2025-06-26', '3') THEN 1 ELSE 2 END"""


@pytest.fixture
def reopen(spark, awkward_dir, tmp_path) -> Callable[[], Warehouse]:
    """Return a factory that reopens the test warehouse to simulate a process restart."""
    return lambda: Warehouse(spark, str(tmp_path), awkward_dir)


def run_with_crashes(replay: StreamReplay, table: str, start_job: Callable) -> None:
    """Run the replay, crashing the first batch after the table is published, the second before."""
    crash_after_publish = [False, True]

    def crash_and_restart():
        if crash_after_publish:
            with stopped_at(table, published=crash_after_publish.pop()):
                start_job().awaitTermination()
        return start_job()

    replay.run(crash_and_restart)


def test_stale_feed_versions_do_not_overwrite_newer_ones(spark, awkward_dir, reopen):
    replay = StreamReplay(spark)
    input_dir = replay.parquet_inbox(
        reopen().read(tables.FEED), "2 - ingest_seq DIV 333334"
    )
    run_with_crashes(replay, BARS, lambda: bars.ingest_feed_stream(reopen(), input_dir))
    bars_df = reopen().read(BARS)
    assert_matches_statement(
        bars_df.drop("file_name", "line_seq"), "stream_upsert_bars", awkward_dir
    )
    joined_df = bars_df.join(reopen().read(tables.FACTORS), tables.BAR_KEY, "left")
    has_stale_factor = (
        "close > 0 AND adjclose > 0 AND NOT hfq_factor <=> try_divide(adjclose, close)"
    )
    assert joined_df.where(has_stale_factor).isEmpty()


def test_csv_files_split_across_batches_are_counted_once(spark, awkward_dir, tmp_path):
    replay = StreamReplay(spark)
    lines_df = read_table(spark, awkward_dir, tables.CSV_LINES)
    input_dir = replay.csv_inbox(lines_df, replay.by_hash("line_seq"))
    run_with_crashes(
        replay,
        BARS,
        lambda: bars.ingest_csv_stream(Warehouse(spark, str(tmp_path)), input_dir),
    )
    log_df = bars.get_load_log(Warehouse(spark, str(tmp_path)))
    assert_matches_statement(log_df, "stream_csv_files", awkward_dir)


def test_csv_ingest_rewrites_only_affected_month_and_rejects_repeated_header(
    spark, tmp_path
):
    warehouse = Warehouse.scratch(spark)
    header = "tradedate,symbol,high,low,open,close\n"
    (tmp_path / "a.csv").write_text(
        f"{header}2025-05-30,sh1,9,9,9,9\n2025-06-27,sh1,9,9,9,9\n"
    )
    bars.ingest_csv_stream(warehouse, str(tmp_path)).awaitTermination()
    before = {
        t: get_files_by_month(warehouse, t, [202505, 202506])
        for t in (BARS, tables.FACTORS)
    }
    (tmp_path / "b.csv").write_text(f"{header}2025-06-27,sh1,8,8,8,8\n{header}")
    bars.ingest_csv_stream(warehouse, str(tmp_path)).awaitTermination()
    assert all(
        get_changed_months(warehouse, *entry) == [202506] for entry in before.items()
    )
    log_df = bars.get_load_log(warehouse).select(
        "file_name", "n_ok", "n_rejected", "n_current"
    )
    assert sorted(log_df.collect()) == [("a.csv", 2, 0, 1), ("b.csv", 1, 1, 1)]


def test_early_bars_are_buffered_once_and_evicted_as_order_stream_advances(
    spark, tmp_path
):
    warehouse = Warehouse.scratch(spark)
    input_dirs = {table: tmp_path / table for table in (tables.ORDERS, BARS)}
    for input_dir in input_dirs.values():
        input_dir.mkdir()

    def ingest_and_list_buffer(table: str, row: dict) -> set[str]:
        n_files = len(list(input_dirs[table].iterdir()))
        pq.write_table(
            make_arrow_table(table, [row]), input_dirs[table] / f"{n_files}.parquet"
        )
        orders.match_orders(
            warehouse, *map(str, input_dirs.values())
        ).awaitTermination()
        return set(warehouse.read(tables.EARLY_BARS).inputFiles())

    may_files = ingest_and_list_buffer(BARS, bar("A", date(2025, 5, 30), 10))
    all_files = ingest_and_list_buffer(BARS, bar("A", LAST_DAY, 9))
    assert may_files and may_files < all_files
    assert (
        ingest_and_list_buffer(tables.ORDERS, order(1, "A", 9.5))
        == all_files - may_files
    )
    assert warehouse.read(tables.ORDER_EVENTS).first()[3:] == ("touch", LAST_DAY, 9.5)


@pytest.mark.parametrize(
    "order_batches",
    [
        "0",
        "CASE WHEN year(signal_date) < 2025 THEN 0 WHEN day(signal_date) < 25 THEN 1 ELSE 2 END",
    ],
    ids=["orders ahead", "bars ahead"],
)
def test_orders_match_once_regardless_of_arrival_order(
    spark, awkward_dir, reopen, order_batches
):
    replay = StreamReplay(spark)
    orders_dir = replay.parquet_inbox(reopen().read(tables.ORDERS), order_batches)
    bars_dir = replay.parquet_inbox(reopen().read(BARS), BAR_BATCH_EXPR)
    run_with_crashes(
        replay,
        tables.ORDER_EVENTS,
        lambda: orders.match_orders(reopen(), orders_dir, bars_dir),
    )
    events_df = reopen().read(tables.ORDER_EVENTS)
    pending_df = reopen().read(tables.WAITING_ORDERS)
    assert_matches_statement(events_df, "stream_match_orders", awkward_dir)
    placed_df = reopen().read(tables.ORDERS).where("status = 0")
    assert events_df.count() + pending_df.count() == placed_df.count()


@pytest.mark.parametrize(
    ("watch", "table", "statement"),
    [
        (alerts.watch_breakouts, tables.BREAKOUT_ALERTS, "stream_breakout_alerts"),
        (alerts.watch_stops, tables.STOP_ALERTS, "stream_stop_loss_alerts"),
    ],
)
def test_alerts_are_emitted_exactly_once(
    spark, awkward_dir, reopen, watch, table, statement
):
    replay = StreamReplay(spark)
    input_dir = replay.parquet_inbox(reopen().read(BARS), BAR_BATCH_EXPR)
    run_with_crashes(replay, table, lambda: watch(reopen(), input_dir))
    assert_matches_statement(reopen().read(table), statement, awkward_dir)


def test_drawdowns_count_in_order_late_and_duplicate_rows_once(
    spark, awkward_dir, reopen
):
    replay = StreamReplay(spark)
    history_df = reopen().read(tables.HISTORY)
    in_order_expr = "int(nav_date > '2025-06-01') + int(nav_date > '2025-06-20')"
    batch_expr = (
        f"IF(account_id % 2 = 0, {in_order_expr}, 2 - month(nav_date) % 3) AS arrival"
    )
    duplicates_df = history_df.where("account_id % 4 = 0").selectExpr("*", "2")
    input_dir = replay.parquet_inbox(
        history_df.selectExpr("*", batch_expr).union(duplicates_df), "arrival"
    )
    run_with_crashes(
        replay, tables.DRAWDOWNS, lambda: accounts.track_drawdowns(reopen(), input_dir)
    )
    drawdowns_df = reopen().read(tables.DRAWDOWNS)
    assert_matches_statement(drawdowns_df, "stream_account_drawdown", awkward_dir)


def test_query_with_trigger_interval_keeps_processing_new_files(spark, tmp_path: Path):
    warehouse = Warehouse.scratch(spark)
    query = accounts.track_drawdowns(
        warehouse, str(tmp_path), interval="100 milliseconds"
    )
    try:
        for day, assets in [(LAST_DAY, 80.0), (LAST_DAY.replace(day=2), 100.0)]:
            row = {"account_id": 1, "nav_date": day, "total_assets": assets}
            pq.write_table(
                make_arrow_table(tables.HISTORY, [row]), tmp_path / "_arriving"
            )
            (tmp_path / "_arriving").rename(tmp_path / f"{day}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.read(tables.DRAWDOWNS).collect() == [
        (1, 2, LAST_DAY, 80, 100, 0.2)
    ]
