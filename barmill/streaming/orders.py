"""Match a stream of orders against a stream of bars.

Orders expire based on market trading days, even if their symbol never trades again, and they can
be heavily skewed toward one symbol. Both make state keyed by symbol a poor fit, so pending orders
are stored in a table that each micro-batch joins with its bars.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barmill.functions.formulas import literal, aliased_columns
from barmill.functions.months import month_number
from barmill.operators.calendar import TradingCalendar
from barmill.operators.orders import IS_OPEN, with_first_fills
from barmill.runtime import materialize, materialize_with_metrics
from barmill.settings import Strategy
from barmill.sources.tables import (
    BARS,
    EARLY_BARS,
    MATCHED_DATES,
    ORDER_EVENTS,
    ORDER_KEY,
    ORDERS,
    WAITING_ORDERS,
    stream_table,
)
from barmill.sources.warehouse import (
    Warehouse,
    TableWrite,
    append,
    replace,
    replace_months,
)
from barmill.streaming.sink import publish_batches


def match_orders(
    warehouse: Warehouse,
    order_inbox: str,
    bar_inbox: str,
    strategy: Strategy = Strategy(),
    interval: str | None = None,
) -> StreamingQuery:
    """Append one event per open order when it fills or expires, then remove it from state.

    Each stream must be in date order, but either may run ahead of the other. Early bars are
    buffered in a table, whose month partitions are evicted as the order stream advances past them.
    """

    def build_writes(batch: DataFrame) -> list[TableWrite]:
        pending = warehouse.read(WAITING_ORDERS)
        buffered = warehouse.read(EARLY_BARS)
        orders = pending.union(
            batch.where("signal_date IS NOT NULL").select(*pending.columns)
        )
        bars = batch.where("tradedate IS NOT NULL").select(*buffered.columns)
        known_dates = warehouse.read(MATCHED_DATES)
        dates, metrics = materialize_with_metrics(
            known_dates.union(batch.select(*known_dates.columns)).distinct(),
            trading_days="sort_array(collect_set(tradedate))",
            last_signal="max(signal_date)",
        )
        calendar = TradingCalendar(tuple(metrics["trading_days"]))
        matched = materialize(
            with_first_fills(orders, buffered.union(bars), calendar, strategy)
        )
        events = matched.where("outcome != 'pending'").select(
            *ORDER_KEY,
            "outcome",
            *aliased_columns(event_date="coalesce(fill_date, expiry_date)"),
            "fill_price",
        )
        # Pending orders were checked against all bars so far; buffer bars only for future orders.
        watermark = metrics["last_signal"] or date.min
        retained_months = {
            month_number(day) for day in calendar.days if day > watermark
        }
        evicted_months = set(map(month_number, calendar.days)) - retained_months
        return [
            append(ORDER_EVENTS, events),
            replace(
                WAITING_ORDERS,
                matched.where("outcome = 'pending'").select(*pending.columns),
            ),
            replace_months(
                EARLY_BARS,
                bars.where(f"tradedate > {literal(watermark)}"),
                evicted_months,
            ),
            replace(MATCHED_DATES, dates),
        ]

    def select_table_columns(stream: DataFrame, table: str) -> DataFrame:
        return stream.select(*warehouse.read(table).columns)

    open_orders = stream_table(warehouse.spark, order_inbox, ORDERS).where(IS_OPEN)
    new_bars = stream_table(warehouse.spark, bar_inbox, BARS)
    combined_stream = select_table_columns(open_orders, WAITING_ORDERS).unionByName(
        select_table_columns(new_bars, EARLY_BARS), allowMissingColumns=True
    )
    return publish_batches(
        combined_stream, warehouse, "order_matching", build_writes, interval
    )
