"""Builders for small test tables."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barmill.sources import tables

LAST_DAY = date(2025, 6, 27)
INPUT_TABLES = (
    tables.BARS,
    tables.FEED,
    tables.CSV_LINES,
    tables.LEGACY_BARS,
    tables.CALENDAR,
    tables.MASTER,
    tables.FETCHED,
    tables.ACCOUNTS,
    tables.HOLDINGS,
    tables.ORDERS,
    tables.TRADES,
    tables.HISTORY,
)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "DOUBLE": pa.float64(),
    "FLOAT": pa.float32(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema; missing values become null."""
    columns = dict(column.split() for column in tables.SCHEMAS[table_name].split(","))
    if table_name == tables.BARS:
        columns = {
            name: columns[name] for name in (*tables.BAR_KEY, *tables.NUMERIC_COLUMNS)
        }
    schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the named table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write one Parquet file per table and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(table, rows), tables.table_path(str(data_dir), table)
        )
    return str(data_dir)


def weekdays(n: int, last: date = LAST_DAY) -> list[date]:
    """Return the `n` weekdays up to and including `last`, in ascending order."""
    days = (last - timedelta(offset) for offset in range(2 * n + 2))
    return [day for day in days if day.weekday() < 5][:n][::-1]


def bar(symbol: str, day: date, close: float, **overrides: float | None) -> dict:
    """Build a row of the bars table. All prices default to `close`."""
    prices = dict.fromkeys(tables.PRICE_COLUMNS, close)
    return {
        "symbol": symbol,
        "tradedate": day,
        **prices,
        "volume": 100,
        "amount": 1e5,
        **overrides,
    }


def series(symbol: str, closes: list[float], last: date = LAST_DAY) -> list[dict]:
    """Build one flat bar per closing price, on consecutive weekdays up to `last`."""
    days = weekdays(len(closes), last)
    return [bar(symbol, day, close) for day, close in zip(days, closes, strict=True)]


def delivery(sequence: int, day: date, close: float, **overrides) -> dict:
    """Build a feed row. The instrument defaults to `sh1` and all prices to `close`."""
    ts = datetime(day.year, day.month, day.day, 15)
    metadata = {
        "ingest_seq": sequence,
        "received_at": ts,
        "bar_time": ts,
        "instrument": "sh1",
    }
    return {**metadata, **dict.fromkeys(tables.PRICE_COLUMNS, close), **overrides}


def account(
    account_id: int, cash: float = 100_000.0, assets: float = 100_000.0
) -> dict:
    """Build a row of the accounts table."""
    return {
        "account_id": account_id,
        "init_capital": 100_000.0,
        "total_assets": assets,
        "available_cash": cash,
        "updated_at": LAST_DAY - timedelta(1),
    }


def order(
    account_id: int, symbol: str, limit: float, days_ago: int = 1, **overrides
) -> dict:
    """Build an open order with a signal date `days_ago` trading days before `LAST_DAY`."""
    key = {
        "account_id": account_id,
        "symbol": symbol,
        "signal_date": weekdays(days_ago + 1)[0],
    }
    return {**key, "planned_buy_price": limit, "status": 0, **overrides}


def make_holding(
    account_id: int, symbol: str, price: float, shares: int = 100, **overrides
) -> dict:
    """Build a holding bought one week before `LAST_DAY`."""
    purchase = {
        "buy_date": LAST_DAY - timedelta(7),
        "buy_price": price,
        "shares": shares,
    }
    return {"account_id": account_id, "symbol": symbol, **purchase, **overrides}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
