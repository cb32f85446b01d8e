"""Queries that replay stored tables through the streaming jobs and return their output."""

from pyspark.sql import DataFrame, SparkSession

from barmill.operators.calendar import TradingCalendar
from barmill.sources import tables
from barmill.sources.tables import BAR_KEY, BARS, NUMERIC_COLUMNS
from barmill.sources.warehouse import Warehouse
from barmill.streaming import accounts, alerts, bars, orders
from barmill.streaming.replay import StreamReplay


def stream_upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed in its original arrival order and return the upserted bars with `ingest_seq`."""
    warehouse = Warehouse.scratch(spark, data_dir)
    replay = StreamReplay(spark)
    feed = warehouse.read(tables.FEED)
    date_expr = "CAST(received_at AS DATE)"
    inbox = replay.parquet_inbox(
        feed, replay.by_date(date_expr, TradingCalendar.of(feed, date_expr))
    )
    replay.run(lambda: bars.ingest_feed_stream(warehouse, inbox))
    return warehouse.read(BARS).select(*BAR_KEY, *NUMERIC_COLUMNS, "ingest_seq")


def stream_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV files into an empty warehouse in arbitrary order and return the load log."""
    warehouse = Warehouse.scratch(spark)
    replay = StreamReplay(spark)
    lines = tables.read_table(spark, data_dir, tables.CSV_LINES)
    inbox = replay.csv_inbox(lines, replay.by_hash("file_name"))
    replay.run(lambda: bars.ingest_csv_stream(warehouse, inbox))
    return bars.get_load_log(warehouse)


def stream_match_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay open orders and bars in date order and return the fill and expiry events."""
    warehouse = Warehouse.scratch(spark, data_dir)
    replay = StreamReplay(spark)
    calendar = TradingCalendar.of(warehouse.read(BARS))
    order_inbox, bar_inbox = (
        replay.parquet_inbox(
            warehouse.read(table), replay.by_date(date_column, calendar)
        )
        for table, date_column in ((tables.ORDERS, "signal_date"), (BARS, "tradedate"))
    )
    replay.run(lambda: orders.match_orders(warehouse, order_inbox, bar_inbox))
    return warehouse.read(tables.ORDER_EVENTS)


def stream_breakout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bars in date order and return the breakout alerts."""
    warehouse = Warehouse.scratch(spark, data_dir)
    replay = StreamReplay(spark)
    inbox = _create_bar_inbox(warehouse, replay)
    replay.run(lambda: alerts.watch_breakouts(warehouse, inbox))
    return warehouse.read(tables.BREAKOUT_ALERTS)


def stream_stop_loss_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bars in date order and return each holding's first stop-loss alert."""
    warehouse = Warehouse.scratch(spark, data_dir)
    replay = StreamReplay(spark)
    inbox = _create_bar_inbox(warehouse, replay)
    replay.run(lambda: alerts.watch_stops(warehouse, inbox))
    return warehouse.read(tables.STOP_ALERTS)


def stream_account_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay account history out of order and return each account's value, peak and max drawdown."""
    warehouse = Warehouse.scratch(spark, data_dir)
    replay = StreamReplay(spark)
    history = warehouse.read(tables.HISTORY)
    inbox = replay.parquet_inbox(history, replay.by_hash("account_id", "nav_date"))
    replay.run(lambda: accounts.track_drawdowns(warehouse, inbox))
    return warehouse.read(tables.DRAWDOWNS)


def _create_bar_inbox(warehouse: Warehouse, replay: StreamReplay) -> str:
    stored_bars = warehouse.read(BARS)
    return replay.parquet_inbox(
        stored_bars, replay.by_date("tradedate", TradingCalendar.of(stored_bars))
    )
