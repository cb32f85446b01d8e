"""Track which months of the feed a sync can skip because the store already holds their bars.

The feed redelivers its full history and may correct any part of it. Every sync publishes a digest
of each month's feed rows along with its bars. The next sync recomputes the digests in a scan that
shuffles one row per month, then cleans and compares only the months whose digest differs or whose
stored bars have since been modified by another writer.
"""

import dataclasses
from datetime import date
from functools import cache
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from barmill.functions.formulas import (
    with_expr_columns,
    literal,
    aliased_columns,
    is_in,
)
from barmill.functions.months import (
    day_bit,
    decode_day_bitmask,
    in_months,
    month_number,
    month_of,
)
from barmill.jobs.bar_store import BarBatch, LoadResult
from barmill.operators.calendar import TradingCalendar
from barmill.operators.quality import summarise_ratios_around_one, suspicious_years
from barmill.runtime import run_concurrently
from barmill.sources import feed
from barmill.sources.tables import BARS, SCHEMAS, SYNCED_MONTHS
from barmill.sources.warehouse import Warehouse, TableWrite, replace


class SyncedMonth(NamedTuple):
    """Sync state for one month of merged feed rows.

    Holds their digest, bar count and day bitmask, and the output of `summarise_ratios_around_one`.
    """

    month: int
    digest: str
    n_bars: int = 0
    days: int = 0
    surplus: int = 0
    nearest_below: float | None = None
    nearest_above: float | None = None


def plan_sync(warehouse: Warehouse, feed_rows: DataFrame) -> DataFrame:
    """Return `n_deliveries` and the sync `state` for each `month` in `feed_rows`.

    A month is `new` if no merge is recorded for it, `changed` if its rows differ from those merged,
    `overwritten` if its bars have been written since, and otherwise `settled`. Only settled months
    can be skipped.
    """
    synced_digests = warehouse.read(SYNCED_MONTHS).selectExpr(
        "month", "digest AS synced"
    )
    state = f"""CASE WHEN synced IS NULL THEN 'new' WHEN synced != digest THEN 'changed'
                     WHEN {_is_overwritten(warehouse)} THEN 'overwritten' ELSE 'settled' END"""
    compared = with_expr_columns(
        feed.compute_month_digests(feed_rows).join(synced_digests, "month", "left"),
        state=state,
    )
    return compared.select("month", "n_deliveries", "state")


@dataclasses.dataclass(frozen=True)
class SyncIncrement:
    """The part of a set of feed rows that still needs to be merged.

    `delivery` holds the bars of the `pending` months; `settled` months are already up to date.
    `elsewhere` carries forward the still-valid sync state of months that are not in the input.
    """

    delivery: BarBatch
    pending: list[SyncedMonth]
    settled: list[SyncedMonth]
    elsewhere: list[SyncedMonth]

    @classmethod
    def of(
        cls, warehouse: Warehouse, feed_rows: DataFrame, recheck: bool = False
    ) -> Self:
        """Build the increment by cleaning the unsettled months, or all months with `recheck`."""
        synced = {} if recheck else _get_valid_synced_months(warehouse)
        # Computed lazily: with no synced months to compare, cleaning need not wait for the digests.
        get_digests = cache(
            lambda: dict(
                feed.compute_month_digests(feed_rows)
                .select("month", "digest")
                .collect()
            )
        )
        settled_months = {
            month
            for month in synced
            if synced[month].digest == get_digests().get(month)
        }
        pending_rows = feed_rows.where(f"NOT {in_months('bar_time', settled_months)}")
        (batch, bar_stats), ratio_stats, digests = run_concurrently(
            warehouse.spark,
            lambda: _clean_feed_rows(pending_rows),
            lambda: _collect_by_month(summarise_ratios_around_one(pending_rows)),
            get_digests,
        )
        return cls(
            batch,
            [
                SyncedMonth(
                    month,
                    digests[month],
                    **bar_stats.get(month, {}),
                    **ratio_stats.get(month, {}),
                )
                for month in digests.keys() - settled_months
            ],
            [synced[month] for month in settled_months],
            [synced[month] for month in synced.keys() - digests.keys()],
        )

    @property
    def load(self) -> LoadResult:
        """The load result for all bars in the input, including those of settled months."""
        n_bars = sum(month.n_bars for month in self.pending + self.settled)
        return LoadResult.of("feed", n_bars, self._dates)

    def suspicious_years(self) -> list[int]:
        """Return the years in which the input's median adjclose/close is below 1."""
        years = suspicious_years(self._table(self.pending + self.settled))
        return sorted(year for (year,) in years.collect())

    def at_once(self) -> BarBatch:
        """Return the pending bars as a single batch."""
        return dataclasses.replace(self.delivery, through=self._dates.last)

    def by_year(self) -> list[BarBatch]:
        """Return the pending bars as one batch per year, oldest first."""
        year_ends = {day.year: day for day in self._dates.days}
        batches = self.delivery.split_by_year()
        return [
            dataclasses.replace(batch, through=year_ends[batch.dates.last.year])
            for batch in batches
        ]

    def record(self, merged_through: date = date.max) -> TableWrite:
        """Build the sync state write for bars up to `merged_through`. Later months stay pending."""
        merged = [
            month
            for month in self.pending
            if month.month <= month_number(merged_through)
        ]
        return replace(
            SYNCED_MONTHS, self._table(merged + self.settled + self.elsewhere)
        )

    def _table(self, months: list[SyncedMonth]) -> DataFrame:
        values_sql = ", ".join(
            f"({', '.join(map(literal, month))})" for month in sorted(months)
        )
        inline_sql = f"inline(CAST(array({values_sql}) AS ARRAY<STRUCT<{SCHEMAS[SYNCED_MONTHS]}>>))"
        return self.delivery.bars.sparkSession.sql(f"SELECT {inline_sql}")

    @property
    def _dates(self) -> TradingCalendar:
        months = sorted(self.pending + self.settled)
        return TradingCalendar(
            tuple(day for m in months for day in decode_day_bitmask(m.month, m.days))
        )


def _is_overwritten(warehouse: Warehouse) -> str:
    """Return a SQL predicate for whether a `month`'s bars may have changed since the last sync."""
    changed_months = warehouse.months_changed_after(BARS, SYNCED_MONTHS)
    return (
        "true"
        if changed_months is None or not warehouse.has(BARS)
        else is_in("month", changed_months)
    )


def _get_valid_synced_months(warehouse: Warehouse) -> dict[int, SyncedMonth]:
    """Return the sync state of the months that have not been overwritten.

    Safe to collect: there are at most twelve rows per year, regardless of the number of symbols.
    """
    rows = (
        warehouse.read(SYNCED_MONTHS)
        .where(f"NOT {_is_overwritten(warehouse)}")
        .collect()
    )
    return {row.month: SyncedMonth(*row) for row in rows}


def _clean_feed_rows(feed_rows: DataFrame) -> tuple[BarBatch, dict[int, dict]]:
    """Return the cleaned bars, and each month's `n_bars` and `days` bitmask."""
    batch = BarBatch.of("feed", feed.clean_bars(feed_rows))
    by_month = batch.bars.groupBy(*aliased_columns(month=month_of("tradedate")))
    bar_stats = by_month.agg(
        *aliased_columns(n_bars="count(*)", days=f"bit_or({day_bit('tradedate')})")
    )
    return batch, _collect_by_month(bar_stats)


def _collect_by_month(monthly_stats: DataFrame) -> dict[int, dict]:
    rows = (row.asDict() for row in monthly_stats.collect())
    return {row.pop("month"): row for row in rows}
