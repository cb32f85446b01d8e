"""Queries that run the signal and breakout screens on the latest day and the full history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barmill.jobs import screening, sync
from barmill.jobs.signal_history import refresh
from barmill.operators import adjust, breakouts, reports, screens
from barmill.operators.calendar import TradingCalendar
from barmill.plans.common import SYNC_TARGET, load_latest_market, read_stored_bars
from barmill.sources.tables import SIGNAL_CHANGES
from barmill.sources.warehouse import Warehouse


def squeeze_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's symbols with widening bands and a rising moving average and volume."""
    return screens.squeeze_candidates(load_latest_market(spark, data_dir))


def daily_signal_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the latest day's signals: priced, ranked candidates with a rising MACD."""
    signals = screening.find_signals(load_latest_market(spark, data_dir))
    return screening.publish_signals(Warehouse.scratch(spark), signals)


def report_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the latest day's top signals for the report, with and without the growth boards."""
    return reports.build_pick_lists(
        screens.find_latest_signals(load_latest_market(spark, data_dir))
    )


def signal_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bars passing each individual screen condition per day, to explain days without signals."""
    return screens.compute_signal_funnel(
        adjust.adjusted_closes(read_stored_bars(spark, data_dir))
    )


def signal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all signals generated by the screen over the full history."""
    bars = read_stored_bars(spark, data_dir)
    return screens.signal_history(bars, TradingCalendar.of(bars))


def refresh_signal_history(
    spark: SparkSession, data_dir: str, target: date = SYNC_TARGET
) -> DataFrame:
    """Sync recent feed data and return the change log of inserted, deleted and updated signals."""
    warehouse = Warehouse.scratch(spark, data_dir)
    refresh(warehouse)
    sync.sync_recent_window(warehouse, target)
    refresh(warehouse)
    return warehouse.read(SIGNAL_CHANGES)


def top_picks_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top signals with the number of consecutive days each symbol was picked."""
    bars = read_stored_bars(spark, data_dir)
    calendar = TradingCalendar.of(bars)
    return screens.get_pick_streaks(screens.signal_history(bars, calendar), calendar)


def breakout_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's strongest volume breakouts that pass the liquidity filter."""
    return breakouts.breakout_history(read_stored_bars(spark, data_dir))


def screen_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the picks common to the signal and breakout screens per day."""
    signal_picks = screens.select_daily_picks(signal_history(spark, data_dir))
    return breakouts.count_pick_overlap(signal_picks, breakout_history(spark, data_dir))
