"""Track account drawdowns from a stream of daily closing balances."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barmill.functions.formulas import with_expr_columns, aliased_columns, sql_struct
from barmill.functions.months import month_of
from barmill.operators.keyed import broadcast_if_small, upsert
from barmill.operators.performance import drawdown
from barmill.runtime import materialize_with_metrics
from barmill.sources.tables import DRAWDOWNS, HISTORY, STREAMED_CLOSES, stream_table
from barmill.sources.warehouse import Warehouse, TableWrite, append, replace_months
from barmill.streaming.sink import publish_batches

_PEAK_EXPR = "greatest(so_far.peak, day.total_assets)"
_MAX_DRAWDOWN_EXPR = (
    f"greatest(so_far.worst, {drawdown('day.total_assets', _PEAK_EXPR)})"
)
_RUNNING_EXTREMES_EXPR = f"""aggregate(days, {sql_struct(peak="peak_assets", worst="max_drawdown")},
                          (so_far, day) -> {sql_struct(peak=_PEAK_EXPR, worst=_MAX_DRAWDOWN_EXPR)})"""


def track_drawdowns(
    warehouse: Warehouse, inbox: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each account's latest value, peak and maximum drawdown as closing balances arrive.

    Rows after an account's last date update its metrics incrementally. A late row can change the
    drawdown of every later date, so all rows are also appended to a history table, from which only
    accounts with late data are recomputed. The streaming query itself is stateless.
    """

    def build_writes(batch: DataFrame) -> list[TableWrite]:
        incoming = _build_equity_curves(batch).join(
            warehouse.read(DRAWDOWNS), "account_id", "left"
        )
        incoming, metrics = materialize_with_metrics(
            with_expr_columns(incoming, late="(days[0].nav_date <= last_date) IS TRUE"),
            n_accounts="count(*)",
            n_late="count_if(late)",
            months=f"collect_set({month_of('last_date')})",
        )
        closes = incoming.selectExpr("account_id", "inline(days)")
        curves = incoming.where("NOT late")
        if metrics["n_late"]:
            late_ids = broadcast_if_small(
                incoming.where("late").select("account_id"), metrics["n_late"]
            )
            history = (
                warehouse.read(STREAMED_CLOSES)
                .union(closes)
                .join(late_ids, "account_id", "semi")
            )
            curves = curves.unionByName(
                _build_equity_curves(history), allowMissingColumns=True
            )
        existing = warehouse.read(DRAWDOWNS, metrics["months"])
        merged = upsert(
            existing, _update_drawdowns(curves), ["account_id"], metrics["n_accounts"]
        )
        return [
            append(STREAMED_CLOSES, closes),
            replace_months(DRAWDOWNS, merged, metrics["months"]),
        ]

    stream = stream_table(warehouse.spark, inbox, HISTORY)
    closes = stream.select(*warehouse.read(STREAMED_CLOSES).columns)
    return publish_batches(closes, warehouse, "drawdowns", build_writes, interval)


def _build_equity_curves(closes: DataFrame) -> DataFrame:
    curve_expr = "sort_array(collect_set(struct(nav_date, total_assets)))"
    return closes.groupBy("account_id").agg(*aliased_columns(days=curve_expr))


def _update_drawdowns(accounts: DataFrame) -> DataFrame:
    """Update each account's previous metrics (null for new accounts) with its `days` array."""
    return with_expr_columns(
        accounts, latest="element_at(days, -1)", extremes=_RUNNING_EXTREMES_EXPR
    ).selectExpr(
        "account_id",
        "coalesce(n_days, 0) + size(days) AS n_days",
        "latest.nav_date AS last_date",
        "latest.total_assets AS last_assets",
        "extremes.peak AS peak_assets",
        "extremes.worst AS max_drawdown",
    )
