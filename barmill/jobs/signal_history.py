"""Incrementally refresh the stored signal history from the bars and log the changes.

Warehouse versions identify the months of bars written since the last refresh. Only those months are
read, and a checksum per symbol and month detects which bars actually changed. Signals are then
recomputed only for those symbols, and only in the months that the changes can affect.
"""

from pyspark.sql import DataFrame

from barmill.functions.formulas import all_of, with_expr_columns, aliased_columns
from barmill.functions.months import month_of
from barmill.jobs import store_facts
from barmill.operators import screens
from barmill.operators.calendar import TradingCalendar
from barmill.operators.keyed import hint_shuffle_join, broadcast_if_small
from barmill.runtime import run_concurrently, materialize, materialize_with_metrics
from barmill.settings import Strategy
from barmill.sources.tables import (
    BAR_CHECKSUMS,
    BARS,
    NUMERIC_COLUMNS,
    SIGNAL_CHANGES,
    SIGNAL_HISTORY,
)
from barmill.sources.warehouse import (
    Warehouse,
    TableWrite,
    append,
    replace,
    replace_months,
)

SIGNAL_KEY = ["symbol", "signal_date"]
TOLERANCE = 1e-9
_TRACKED_COLUMNS = {
    "buy_price": "planned_buy_price",
    "score": "total_score",
    "strength": "signal_strength",
}
_CHANGE_LOG_COLUMNS = {
    f"{side}_{name}": f"{side}.{_TRACKED_COLUMNS[name]}"
    for side in ("old", "new")
    for name in _TRACKED_COLUMNS
}


def refresh(
    warehouse: Warehouse, strategy: Strategy = Strategy(), recheck: bool = False
) -> None:
    """Build the signal history if it is missing; otherwise apply and log the changes atomically.

    `recheck` compares all months, which also detects changes made to the initial tables.
    """
    if not warehouse.has(SIGNAL_HISTORY):
        bars = warehouse.read(BARS)
        signals = screens.signal_history(
            bars, store_facts.calendar(warehouse), strategy
        )
        warehouse.publish(
            replace(SIGNAL_HISTORY, signals),
            replace(BAR_CHECKSUMS, _compute_monthly_checksums(bars)),
        )
        return

    changed_months = (
        None if recheck else warehouse.months_changed_after(BARS, BAR_CHECKSUMS)
    )
    if changed_months == set():
        return
    checksums = materialize(
        _compute_monthly_checksums(warehouse.read(BARS, changed_months))
    )
    combined_checksums = checksums.union(warehouse.read(BAR_CHECKSUMS, changed_months))
    stale_months, metrics = materialize_with_metrics(
        combined_checksums.groupBy(*checksums.columns)
        .count()
        .where("count = 1")
        .select("symbol", "month_start"),
        month_starts="collect_set(month_start)",
    )
    writes = [
        TableWrite(
            BAR_CHECKSUMS, checksums, changed_months and frozenset(changed_months)
        )
    ]
    if metrics["month_starts"]:
        if (lookback_days := screens.signal_lookback_days(strategy)) is None:
            days = (*store_facts.calendar(warehouse).days, *metrics["month_starts"])
            lookback_days = (max(days) - min(days)).days
        writes += _recompute_stale_signals(
            warehouse, stale_months, lookback_days, strategy
        )
    warehouse.publish(*writes)


class _StaleMonthRanges:
    """The (symbol, month) keys covering each stale month, padded by `before` and `after` days."""

    def __init__(self, stale_months: DataFrame, before: int, after: int):
        first_month_sql = f"trunc(date_sub(month_start, {before}), 'month')"
        month_starts_sql = f"sequence({first_month_sql}, date_add(last_day(month_start), {after}), INTERVAL 1 MONTH)"
        expanded = with_expr_columns(
            stale_months, month_start=f"explode({month_starts_sql})"
        )
        keys, metrics = materialize_with_metrics(
            expanded.select(
                "symbol", *aliased_columns(month=month_of("month_start"))
            ).distinct(),
            n="count(*)",
            months="collect_set(month)",
        )
        self._keys = broadcast_if_small(keys, metrics["n"])
        self.months = metrics["months"]

    def among(self, df: DataFrame, date_column: str) -> DataFrame:
        """Filter `df` to the rows whose symbol and month fall within these ranges."""
        with_month = with_expr_columns(df, month=month_of(date_column))
        return with_month.join(self._keys, ["symbol", "month"], "semi").drop("month")


def _recompute_stale_signals(
    warehouse: Warehouse,
    stale_months: DataFrame,
    lookback_days: int,
    strategy: Strategy,
) -> list[TableWrite]:
    """Recompute the signals whose lookback overlaps `stale_months` and return the writes."""
    affected_ranges, input_ranges = run_concurrently(
        warehouse.spark,
        lambda: _StaleMonthRanges(stale_months, 0, lookback_days),
        lambda: _StaleMonthRanges(stale_months, lookback_days, lookback_days),
    )
    bars = warehouse.read(BARS, input_ranges.months)
    calendar = TradingCalendar.of(bars)
    recomputed = screens.signal_history(
        input_ranges.among(bars, "tradedate"), calendar, strategy
    )
    stored = warehouse.read(SIGNAL_HISTORY, affected_ranges.months)
    changes, metrics = materialize_with_metrics(
        _diff_signals(
            affected_ranges.among(stored, "signal_date"),
            affected_ranges.among(recomputed, "signal_date"),
        ),
        n="count(*)",
        months=f"collect_set({month_of('signal_date')})",
    )
    existing = warehouse.read(SIGNAL_HISTORY, metrics["months"])
    unchanged = existing.join(
        broadcast_if_small(changes, metrics["n"]), SIGNAL_KEY, "anti"
    )
    merged = unchanged.unionByName(
        changes.where("new IS NOT NULL").select(*SIGNAL_KEY, "new.*")
    )
    return [
        replace_months(SIGNAL_HISTORY, merged, metrics["months"]),
        append(
            SIGNAL_CHANGES,
            changes.select(
                *SIGNAL_KEY, "change_type", *aliased_columns(**_CHANGE_LOG_COLUMNS)
            ),
        ),
    ]


def _compute_monthly_checksums(bars: DataFrame) -> DataFrame:
    # xxhash64 skips nulls, so it would miss a value that moves into an adjacent null column.
    values_sql = ", ".join(
        f"coalesce({name}, double('NaN'))" for name in NUMERIC_COLUMNS
    )
    return bars.groupBy(
        "symbol", *aliased_columns(month_start="trunc(tradedate, 'month')")
    ).agg(*aliased_columns(checksum=f"bit_xor(xxhash64(tradedate, {values_sql}))"))


def _diff_signals(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the signals that differ, with their `change_type` and `old` and `new` values."""
    value_types = {
        name: sql_type for name, sql_type in new.dtypes if name not in SIGNAL_KEY
    }

    def build_match_sql(name: str) -> str:
        within_tolerance = (
            f"abs(old.{name} - new.{name}) <= {TOLERANCE}"
            if value_types[name] == "double"
            else False
        )
        return f"old.{name} <=> new.{name} OR ({within_tolerance}) IS TRUE"

    def nest_values(signals: DataFrame, alias: str) -> DataFrame:
        return signals.selectExpr(
            *SIGNAL_KEY, f"struct({', '.join(value_types)}) AS {alias}"
        )

    joined = nest_values(old, "old").join(
        hint_shuffle_join(nest_values(new, "new")), SIGNAL_KEY, "full"
    )
    change_type = f"""CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                           WHEN NOT {all_of(map(build_match_sql, value_types))} THEN 'revised' END"""
    return with_expr_columns(joined, change_type=change_type).where(
        "change_type IS NOT NULL"
    )
