"""Shared inputs for the predefined queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barmill.functions.dates import EXCHANGE_TIMEZONE, get_business_date
from barmill.operators.market import Market
from barmill.sources.tables import BARS, read_table

# Default as-of timestamp for the jobs that queries run.
RUN_TIME = datetime(2025, 7, 1, 10, 30, tzinfo=EXCHANGE_TIMEZONE)
SYNC_TARGET = get_business_date(RUN_TIME)


def read_stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bar store."""
    return read_table(spark, data_dir, BARS)


def load_latest_market(spark: SparkSession, data_dir: str) -> Market:
    """Load the market as of the bar store's latest day, using the default strategy."""
    return Market.latest(read_stored_bars(spark, data_dir))
