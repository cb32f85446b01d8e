"""Alerts on a stream of daily bars. Batches must be in date order; their rows may be unordered."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barmill.functions.exact import relative_change
from barmill.functions.formulas import with_expr_columns
from barmill.functions.series import later
from barmill.operators.adjust import adjusted_closes
from barmill.operators.breakouts import is_breakout, with_rolling_sums
from barmill.operators.exits import find_first_stop_hits
from barmill.operators.keyed import get_new_rows
from barmill.runtime import materialize
from barmill.settings import BreakoutRule, Strategy
from barmill.sources.tables import (
    BAR_KEY,
    BARS,
    BREAKOUT_ALERTS,
    HOLDING_KEY,
    HOLDINGS,
    RECENT_CLOSES,
    STOP_ALERTS,
    stream_table,
)
from barmill.sources.warehouse import Warehouse, TableWrite, append, replace
from barmill.streaming.sink import publish_batches


def watch_breakouts(
    warehouse: Warehouse,
    inbox: str,
    rule: BreakoutRule = BreakoutRule(),
    interval: str | None = None,
) -> StreamingQuery:
    """Append an alert for every breakout.

    Structured Streaming has no row-based windows, so each symbol's recent closes are stored in a
    state table, and each micro-batch applies the batch rule to them plus the new bars. A daily
    batch touches every symbol anyway, and this stays in the JVM, unlike a per-symbol stateful UDF.
    """

    def build_writes(closes: DataFrame) -> list[TableWrite]:
        lookback = warehouse.read(RECENT_CLOSES)
        bars = with_expr_columns(lookback, is_new="false").union(
            with_expr_columns(closes, is_new="true")
        )
        flagged = with_expr_columns(
            bars, is_recent=f"{later('tradedate', rule.bars)} IS NULL"
        )
        evaluated = with_expr_columns(
            with_rolling_sums(flagged, rule), alert=f"is_new AND {is_breakout(rule)}"
        )
        alerts_and_state = materialize(evaluated.where("alert OR is_recent"))
        alerts = alerts_and_state.where("alert").selectExpr(
            *BAR_KEY,
            "close / 100 AS price",
            f"close_sum / {100 * rule.bars} AS ma20",
            "shares_sum / (100 * volume_bars) AS vma20",
            f"{relative_change('close', 'old_close', 100)} AS momentum_pct",
        )
        recent_closes = alerts_and_state.where("is_recent").select(*lookback.columns)
        return [append(BREAKOUT_ALERTS, alerts), replace(RECENT_CLOSES, recent_closes)]

    stream = adjusted_closes(stream_table(warehouse.spark, inbox, BARS))
    return publish_batches(stream, warehouse, "breakouts", build_writes, interval)


def watch_stops(
    warehouse: Warehouse,
    inbox: str,
    strategy: Strategy = Strategy(),
    interval: str | None = None,
) -> StreamingQuery:
    """Append one alert per holding, the first time a bar closes at or below its stop price."""

    def build_writes(closes: DataFrame) -> list[TableWrite]:
        unalerted = get_new_rows(
            warehouse.read(STOP_ALERTS), warehouse.read(HOLDINGS), HOLDING_KEY
        )
        return [append(STOP_ALERTS, find_first_stop_hits(unalerted, closes, strategy))]

    stream = adjusted_closes(stream_table(warehouse.spark, inbox, BARS))
    return publish_batches(stream, warehouse, "stops", build_writes, interval)
