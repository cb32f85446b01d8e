"""Summary of orders, trades and history: all the historical state a trading day needs.

There is one row per account, `book` (source table name) and month. It holds the row count
(`n_rows`), the number of orders that can still change (`n_live`), a bitmask of dates (`days`), the
`last_date`, and the closing assets on that date (`last_assets`). Any source row maps to a summary
row, and summaries are mergeable, so a month is only recomputed when it is written.
"""

from functools import reduce

from pyspark.sql import DataFrame

from barmill.functions.formulas import literal, aliased_columns
from barmill.functions.months import day_bit, month_of
from barmill.operators.orders import IS_OPEN
from barmill.sources.tables import DATE_COLUMN_BY_TABLE, HISTORY, ORDERS, TRADES

SUMMARISED_TABLES = (ORDERS, TRADES, HISTORY)
OF_ORDERS, OF_TRADES, OF_HISTORY = (
    f"book = {literal(table)}" for table in SUMMARISED_TABLES
)


def to_summary_rows(table: str, df: DataFrame) -> DataFrame:
    """Map each row of a table in SUMMARISED_TABLES to the summary schema."""
    date_col = DATE_COLUMN_BY_TABLE[table]
    return df.select(
        "account_id",
        *aliased_columns(
            book=literal(table),
            month=month_of(date_col),
            n_rows="1L",
            n_live=(
                f"IF({IS_OPEN} OR trade_type IS NULL, 1L, 0L)"
                if table == ORDERS
                else "0L"
            ),
            days=day_bit(date_col),
            last_date=date_col,
            last_assets="total_assets" if table == HISTORY else "double(NULL)",
        ),
    )


def merged(*summaries: DataFrame) -> DataFrame:
    """Merge summaries into one row per account, book and month."""
    return (
        reduce(DataFrame.union, summaries)
        .groupBy("account_id", "book", "month")
        .agg(
            *aliased_columns(
                n_rows="sum(n_rows)",
                n_live="sum(n_live)",
                days="bit_or(days)",
                last_date="max(last_date)",
                last_assets="max_by(last_assets, last_date)",
            )
        )
    )


def get_last_closes(summary: DataFrame) -> DataFrame:
    """Return the last close per account and month, for use in place of the history table."""
    closes = summary.where(OF_HISTORY)
    return closes.select(
        "account_id", *aliased_columns(nav_date="last_date", total_assets="last_assets")
    )


def get_active_months(summary: DataFrame) -> set[int]:
    """Return the months with an order that is open or has no trade type yet."""
    active_months = (
        summary.where(f"{OF_ORDERS} AND n_live > 0").select("month").distinct()
    )
    return {month for (month,) in active_months.collect()}


def summarise_by_month(summary: DataFrame) -> DataFrame:
    """Pivot orders, trades and closes to one row per account and month (null for undated rows)."""

    def sum_if(column: str, condition: str) -> str:
        return f"sum(IF({condition}, {column}, 0))"

    close_date = f"IF({OF_HISTORY}, last_date, NULL)"
    return summary.groupBy(
        "account_id", *aliased_columns(month_start="trunc(last_date, 'month')")
    ).agg(
        *aliased_columns(
            n_orders=sum_if("n_rows", OF_ORDERS),
            n_trades=sum_if("n_rows", OF_TRADES),
            n_trade_dates=f"bit_count(bit_or(IF({OF_TRADES}, days, 0)))",
            n_closes=sum_if("n_rows", OF_HISTORY),
            close_date=f"max({close_date})",
            closing_assets=f"max_by(last_assets, {close_date})",
        )
    )
