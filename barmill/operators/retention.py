"""Per-account retention rules for the account tables."""

from pyspark.sql import DataFrame

from barmill.functions.formulas import with_expr_columns, aliased_columns, is_in
from barmill.functions.months import decode_day_bitmask_expr
from barmill.operators.activity import OF_ORDERS
from barmill.operators.keyed import hint_shuffle_join, broadcast_if_small
from barmill.operators.orders import IS_OPEN
from barmill.operators.ranking import numbered, top_n_per_group
from barmill.runtime import materialize_with_metrics
from barmill.sources.tables import ORDER_KEY

_RETENTION_ORDER = ["is_open DESC", "signal_date DESC", "symbol"]


def retain_latest_orders(orders: DataFrame, n: int) -> DataFrame:
    """Keep up to `n` orders per account, preferring open orders and then the most recent."""
    flagged = with_expr_columns(orders, is_open=IS_OPEN)
    retained = top_n_per_group(
        flagged, ["account_id"], _RETENTION_ORDER, n, "keep_rank"
    )
    return retained.select(*orders.columns, "keep_rank")


def retain_latest_history(history: DataFrame, n: int) -> DataFrame:
    """Keep each account's latest `n` dates. With one row per date, window partitions stay small."""
    return with_expr_columns(history, keep_rank=_recency_rank_sql("nav_date")).where(
        f"keep_rank <= {n}"
    )


def retain_latest_trades(trades: DataFrame, n: int) -> DataFrame:
    """Keep the trades from each account's latest `n` distinct dates, plus all undated trades.

    Only distinct dates are ranked, so a high-volume account's trades are never sorted in one task.
    """
    join_key = ["account_id", "trade_date"]
    dated_trades = trades.where("trade_date IS NOT NULL")
    ranked_dates = with_expr_columns(
        dated_trades.select(*join_key).distinct(),
        date_rank=_recency_rank_sql("trade_date"),
    )
    retained = dated_trades.join(
        hint_shuffle_join(ranked_dates.where(f"date_rank <= {n}")), join_key
    )
    return trades.where("trade_date IS NULL").unionByName(
        retained, allowMissingColumns=True
    )


class OrderEvictionFinder:
    """Finds the orders `retain_latest_orders` would drop, reading only the candidate `months`.

    An account's oldest closed orders are evicted first, and the books' summary shows which months
    they span. Orders in later months are always retained, so they are only counted.
    """

    def __init__(
        self, accounts: DataFrame, summary: DataFrame, n: int, changed_months: set[int]
    ):
        """Determine the candidate months.

        `accounts` must have an upper bound on each order count in `n_orders`, and `summary` must be
        up to date for all months except `changed_months`.
        """
        over_limit = accounts.where(f"n_orders > {n}").select("account_id", "n_orders")
        grouped = summary.where(OF_ORDERS).groupBy("account_id", "month")
        monthly_counts = grouped.agg(
            *aliased_columns(n_rows="sum(n_rows)", n_closed="sum(n_rows - n_live)")
        )
        n_older_closed = (
            "sum(n_closed) OVER (PARTITION BY account_id ORDER BY month) - n_closed"
        )
        account_months, self._seen = materialize_with_metrics(
            with_expr_columns(
                over_limit.join(monthly_counts, "account_id", "left"),
                n_older=n_older_closed,
            ),
            at_risk=f"collect_set(IF(n_older < n_orders - {n}, month, NULL))",
            n_rows="count(*)",
            most_orders="max(n_orders)",
        )
        self.months = changed_months.union(self._seen["at_risk"])
        n_retained = f"coalesce(sum(IF({is_in('month', self.months)}, 0, n_rows)), 0)"
        self._room = account_months.groupBy("account_id").agg(
            *aliased_columns(room=f"{n} - {n_retained}")
        )

    def among(self, orders: DataFrame) -> DataFrame:
        """Return the order keys to evict. `orders` must contain all orders in `months`."""
        if not self._seen["n_rows"]:
            return orders.select(*ORDER_KEY).limit(0)
        candidates = orders.join(
            broadcast_if_small(self._room, self._seen["n_rows"]), "account_id"
        )
        flagged = candidates.select(
            *ORDER_KEY, "room", *aliased_columns(is_open=IS_OPEN)
        )
        max_orders = self._seen["most_orders"]
        ranked = numbered(
            flagged, ["account_id"], _RETENTION_ORDER, "place", max_orders, "BIGINT"
        )
        return ranked.where("place > room").select(*ORDER_KEY)


def eviction_candidates_agg(condition: str, n: int) -> str:
    """Return an aggregate applying `eviction_candidates_sql` to summary rows matching `condition`."""
    month_masks = f"collect_set(IF({condition} AND days != 0, shiftleft(bigint(month), 32) | days, NULL))"
    n_dates = f"aggregate({month_masks}, 0, (so_far, m) -> so_far + bit_count(m & {2**32 - 1}))"
    dates = f"flatten(transform({month_masks}, m -> {decode_day_bitmask_expr('shiftright(m, 32)', 'm')}))"
    return f"IF({n_dates} < {n}, array(), {eviction_candidates_sql(dates, n)})"


def eviction_candidates_sql(dates: str, n: int) -> str:
    """Return SQL for the `n`-th most recent date and all older ones in an array of distinct dates."""
    return f"slice(sort_array({dates}, false), {n}, size({dates}))"


def evicted_dates_sql(candidates: str, new_date: str) -> str:
    """Return SQL for the dates to evict after adding `new_date`, if not null, to `candidates`."""
    dates = f"array_compact(array_union({candidates}, array({new_date})))"
    return eviction_candidates_sql(dates, 2)


def _recency_rank_sql(date_col: str) -> str:
    return f"row_number() OVER (PARTITION BY account_id ORDER BY {date_col} DESC)"
