"""Precomputed bar store statistics that provide the calendar and profile without scanning the bars.

Every load publishes a partial profile of each rewritten bucket, and any new symbols, atomically
with its bars. Months written in any other way are detected and profiled on demand, so the results
are never stale.
"""

from copy import copy
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from barmill.functions.buckets import in_partitions
from barmill.operators import profiles
from barmill.operators.calendar import TradingCalendar
from barmill.operators.keyed import get_changed_rows
from barmill.operators.market import Market
from barmill.settings import Strategy
from barmill.sources.tables import BAR_PROFILES, BARS, STORED_SYMBOLS
from barmill.sources.warehouse import Warehouse, TableWrite, append, replace


def are_stats_current(warehouse: Warehouse) -> bool:
    """Return True if profiles and symbols were published with or after the last bar change."""
    return warehouse.months_changed_after(BARS, BAR_PROFILES) == set()


def get_bucket_profiles(warehouse: Warehouse) -> DataFrame:
    """Return the profile of every bucket, computing only those that are missing or stale."""
    stale_months = warehouse.months_changed_after(BARS, BAR_PROFILES)
    if stale_months == set():
        return warehouse.read(BAR_PROFILES)
    recomputed = profiles.profile_by_bucket(
        warehouse.read(BARS, stale_months), warehouse.layout(BARS)
    )
    if stale_months is None:
        return recomputed
    return (
        warehouse.read(BAR_PROFILES)
        .where(f"NOT {in_partitions(stale_months)}")
        .union(recomputed)
    )


def symbols(warehouse: Warehouse) -> DataFrame:
    """Return the store's distinct symbols."""
    if are_stats_current(warehouse):
        return warehouse.read(STORED_SYMBOLS)
    return warehouse.read(BARS).select("symbol").distinct()


def get_store_profile(warehouse: Warehouse) -> DataFrame:
    """Return one row of size and data quality metrics for the whole store."""
    return profiles.profile_overall(get_bucket_profiles(warehouse), symbols(warehouse))


def calendar(warehouse: Warehouse) -> TradingCalendar:
    """Return the store's trading calendar."""
    if not warehouse.has(BAR_PROFILES):
        return TradingCalendar.of(warehouse.read(BARS))
    return profiles.calendar(get_bucket_profiles(warehouse))


def market(
    warehouse: Warehouse, strategy: Strategy = Strategy(), as_of: date | None = None
) -> Market:
    """Like `Market.latest` on the store's current snapshot, but read only the required months."""
    bars = warehouse.read_span(BARS, last=as_of)
    return _StoredMarket(bars, strategy, warehouse=copy(warehouse), as_of=as_of)


def refresh_store_stats(warehouse: Warehouse) -> None:
    """Publish profiles and symbols for bars not written by a load, such as the initial data."""
    if not are_stats_current(warehouse):
        warehouse.publish(
            replace(BAR_PROFILES, get_bucket_profiles(warehouse)),
            replace(STORED_SYMBOLS, symbols(warehouse)),
        )


def build_profile_write(
    existing_profiles: DataFrame, bars_write: TableWrite
) -> TableWrite:
    """Build the write that updates the partial `existing_profiles` to reflect `bars_write`."""
    unchanged = existing_profiles.where(f"NOT {in_partitions(bars_write.dropped)}")
    recomputed = profiles.profile_by_bucket(bars_write.rows, bars_write.layout)
    return replace(BAR_PROFILES, unchanged.union(recomputed).hint("rebalance"))


def build_symbol_writes(
    warehouse: Warehouse, added_bars: DataFrame, n_added: int
) -> list[TableWrite]:
    """Build the writes that record new symbols in `added_bars`. Loads never remove a symbol."""
    existing = symbols(warehouse)
    incoming = added_bars.select("symbol").distinct()
    if not are_stats_current(warehouse):
        return [replace(STORED_SYMBOLS, existing.union(incoming).distinct())]
    new_symbols = get_changed_rows(existing, incoming, ["symbol"], n_added).select(
        "symbol"
    )
    return [append(STORED_SYMBOLS, new_symbols)] if n_added else []


@dataclass(kw_only=True)
class _StoredMarket(Market):
    warehouse: Warehouse
    as_of: date | None

    @cached_property
    def calendar(self) -> TradingCalendar:
        return calendar(self.warehouse).through(self.as_of or date.max)

    @cached_property
    def day(self) -> date | None:
        if self._knows("calendar") or are_stats_current(self.warehouse):
            return self.calendar.last
        return self.warehouse.latest_date(BARS, self.as_of)

    def bars_since(self, first: date) -> DataFrame:
        return self.warehouse.read_span(BARS, first, self.as_of)
