"""Maintain the bar store and its factor table, both partitioned by year, month and bucket.

A load first compares incoming bars with the stored ones, then rewrites only the buckets that
changed. A repeated load therefore rewrites no files, and a late-arriving bar rewrites one bucket
regardless of store size.
"""

import dataclasses
import logging
from collections.abc import Iterable, Sequence
from datetime import date
from itertools import product
from typing import Self

from pyspark.sql import DataFrame, Observation

from barmill.functions.buckets import (
    HASH_SLOT_SQL,
    BucketLayout,
    Partition,
    get_bucket_count,
)
from barmill.functions.formulas import (
    all_of,
    with_expr_columns,
    literal,
    aliased_columns,
)
from barmill.functions.months import month_number, month_of
from barmill.jobs import store_facts
from barmill.operators.adjust import compute_adjustment_factors
from barmill.operators.calendar import TradingCalendar
from barmill.operators.keyed import get_changed_rows, insert_missing, upsert
from barmill.runtime import materialize, materialize_with_metrics, new_scratch_path
from barmill.sources import legacy
from barmill.sources.tables import (
    BAR_CHANGES,
    BAR_KEY,
    BARS,
    FACTORS,
    NUMERIC_COLUMNS,
    SCHEMAS,
    empty_table,
)
from barmill.sources.warehouse import Warehouse, TableWrite, append, replace

log = logging.getLogger(__name__)

LAST_LOAD = "last_load"
QUARANTINED_BARS = "quarantined_bars"

_IS_ADDED = "effect = 'added'"


@dataclasses.dataclass(frozen=True)
class BarBatch:
    """Cleaned, deduplicated bars from one source, ready to merge. Falsy if empty.

    If already stored bars were filtered out, `through` is the last date including those bars.
    """

    source: str
    bars: DataFrame
    n_rows: int
    dates: TradingCalendar
    slots: tuple[int, ...]
    through: date | None = None

    @classmethod
    def of(cls, source: str, bars: DataFrame) -> Self:
        """Materialize the bars, collecting the row count, dates and hash slots in the same pass."""
        bars, metrics = materialize_with_metrics(
            bars,
            n_rows="count(*)",
            dates="sort_array(collect_set(tradedate))",
            slots=f"collect_set({HASH_SLOT_SQL})",
        )
        dates = TradingCalendar(tuple(metrics["dates"]))
        return cls(source, bars, metrics["n_rows"], dates, tuple(metrics["slots"]))

    def __bool__(self) -> bool:
        return self.n_rows > 0

    @property
    def months(self) -> set[int]:
        """The months covered by the batch."""
        return set(map(month_number, self.dates.days))

    def split_by_year(self) -> list[Self]:
        """Return one batch per year, oldest first, staged separately so each is read only once."""
        years = sorted({day.year for day in self.dates.days})
        if len(years) < 2:
            return [self] * len(years)
        spark = self.bars.sparkSession
        staging_path = new_scratch_path(spark)
        year_counts = Observation()
        with_year = with_expr_columns(self.bars, year="year(tradedate)")
        observed = with_year.observe(
            year_counts,
            *aliased_columns(**{str(y): f"count_if(year = {y})" for y in years}),
        )
        observed.write.partitionBy("year").parquet(staging_path)
        return [
            dataclasses.replace(
                self,
                bars=spark.read.schema(self.bars.schema).parquet(
                    f"{staging_path}/year={year}"
                ),
                n_rows=year_counts.get[str(year)],
                dates=TradingCalendar(
                    tuple(day for day in self.dates.days if day.year == year)
                ),
            )
            for year in years
        ]


@dataclasses.dataclass(frozen=True)
class LoadResult:
    """Summary of a load, with dates as ISO strings. Falsy if no rows were merged."""

    source: str
    n_rows: int = 0
    n_dates: int = 0
    first: str | None = None
    last: str | None = None

    @classmethod
    def of(cls, source: str, n_rows: int, dates: TradingCalendar) -> Self:
        """Build a result from the row count and the loaded dates."""
        if not n_rows:
            return cls(source)
        return cls(
            source, n_rows, len(dates), dates.first.isoformat(), dates.last.isoformat()
        )

    def __bool__(self) -> bool:
        return self.n_rows > 0

    def record(self, single_row_df: DataFrame) -> TableWrite:
        """Build the write that records this as the last load, with `single_row_df`'s columns."""
        record = with_expr_columns(
            single_row_df,
            source=literal(self.source),
            rows_written=f"bigint({self.n_rows})",
            dates_written=str(self.n_dates),
            first_written=f"DATE'{self.first}'",
            last_written=f"DATE'{self.last}'",
        )
        return replace(LAST_LOAD, record)

    def logged(self) -> Self:
        """Log the result, at error level if the load was empty, and return it."""
        if self:
            log.info("merged %d bars from %s to %s", self.n_rows, self.first, self.last)
        else:
            log.error("no usable bar arrived from the %s source", self.source)
        return self


def merge(warehouse: Warehouse, delivery: BarBatch) -> LoadResult:
    """Atomically upsert the batch's bars and adjustment factors and record the load."""
    result = LoadResult.of(delivery.source, delivery.n_rows, delivery.dates)
    if result:
        publish_load(warehouse, result, *merge_writes(warehouse, delivery))
    return result.logged()


def publish_load(warehouse: Warehouse, result: LoadResult, *writes: TableWrite) -> None:
    """Publish a load's writes together with its last-load record."""
    warehouse.publish(
        *writes, result.record(warehouse.spark.range(1, numPartitions=1).select())
    )


def merge_writes(
    warehouse: Warehouse, delivery: BarBatch, version: Sequence[str] = ()
) -> list[TableWrite]:
    """Build the writes that upsert a batch: bars, factors, change log, profiles and symbols.

    Returns an empty list if all its bars are already stored. A stored bar is also kept if its
    `version` columns compare greater than those of the incoming bar.
    """
    if not delivery:
        return []
    changes, metrics = materialize_with_metrics(
        _detect_changes(warehouse, delivery, version),
        n="count(*)",
        n_added=f"count_if({_IS_ADDED})",
        slots=f"collect_set(({month_of('tradedate')}, {HASH_SLOT_SQL}))",
    )
    if not metrics["n"]:
        return []
    profiles = store_facts.get_bucket_profiles(warehouse)
    layout = _expand_bucket_layout(warehouse, profiles, changes)

    def build_upsert_write(table: str, updates: DataFrame) -> TableWrite:
        partitions = _resolve_partitions(
            metrics["slots"], warehouse.layout(table), layout
        )
        merged = upsert(
            warehouse.read(table, partitions), updates, BAR_KEY, metrics["n"]
        )
        bucket_counts = {
            month: layout[month] for month, _ in metrics["slots"] if month in layout
        }
        return TableWrite(table, merged, partitions, bucket_counts)

    bar_write = build_upsert_write(BARS, changes.drop("effect"))
    new_factors = compute_adjustment_factors(changes, delivery.source)
    if warehouse.has(FACTORS):
        factor_write = build_upsert_write(FACTORS, new_factors)
    else:
        all_factors = upsert(
            _fill_missing_factors(warehouse), new_factors, BAR_KEY, metrics["n"]
        )
        factor_write = TableWrite(FACTORS, all_factors, None, layout)
    return [
        bar_write,
        factor_write,
        append(BAR_CHANGES, _count_changes(changes, delivery)),
        store_facts.build_profile_write(profiles, bar_write),
        *store_facts.build_symbol_writes(
            warehouse, changes.where(_IS_ADDED), metrics["n_added"]
        ),
    ]


def backfill_factors(warehouse: Warehouse) -> None:
    """Add an adjustment factor for every stored bar that is missing one."""
    warehouse.publish(replace(FACTORS, _fill_missing_factors(warehouse)))


def migrate_legacy_table(warehouse: Warehouse, legacy_table: str = BARS) -> bool:
    """Migrate a legacy-schema seed table to the bar store, quarantining key violations.

    Returns False, and changes nothing, if there is no such table or the store is already current.
    """
    path = warehouse.seed_path(legacy_table)
    if warehouse.has(BARS) or path is None:
        return False
    legacy_df = warehouse.spark.read.parquet(path)
    if not legacy.has_legacy_schema(legacy_df):
        return False
    converted = legacy.convert_schema(legacy_df)
    bars = materialize(legacy.deduplicate_bars(converted))
    empty_bars = empty_table(warehouse.spark, SCHEMAS[BARS])
    warehouse.publish(
        replace(BARS, empty_bars.unionByName(bars, allowMissingColumns=True)),
        replace(QUARANTINED_BARS, legacy.find_key_violations(converted, bars)),
    )
    store_facts.refresh_store_stats(warehouse)
    log.info(
        "migrated %s; rows that break the key are in %s", legacy_table, QUARANTINED_BARS
    )
    return True


def _fill_missing_factors(warehouse: Warehouse) -> DataFrame:
    derived_factors = compute_adjustment_factors(warehouse.read(BARS), "backfill")
    return insert_missing(warehouse.read(FACTORS), derived_factors, BAR_KEY)


def _detect_changes(
    warehouse: Warehouse, delivery: BarBatch, version: Sequence[str]
) -> DataFrame:
    """Return the incoming bars that are new or changed, with the change type in `effect`.

    The type is `added`, `revised`, or `confirmed` if another batch supplies the same numeric values.
    """
    layout = warehouse.layout(BARS)
    partitions = _resolve_partitions(
        product(delivery.months, delivery.slots), layout, layout
    )
    stored = warehouse.read(BARS, partitions).where(
        delivery.dates.contains("tradedate")
    )
    changes = get_changed_rows(stored, delivery.bars, BAR_KEY, delivery.n_rows)
    if version:
        stored_version = ", ".join(f"old.{name}" for name in version)
        changes = changes.where(
            f"struct({stored_version}) <= struct({', '.join(version)})"
        )
    values_match = all_of(f"old.{name} <=> {name}" for name in NUMERIC_COLUMNS)
    change_type = f"CASE WHEN old IS NULL THEN 'added' WHEN {values_match} THEN 'confirmed' ELSE 'revised' END"
    return with_expr_columns(changes, effect=change_type).drop("old")


def _resolve_partitions(
    slots: Iterable[tuple[int, int]],
    current_layout: BucketLayout,
    target_layout: BucketLayout,
) -> frozenset[Partition]:
    """Map (month, hash slot) pairs to partitions. A month being rebucketed is selected in full."""
    unchanged = dict(current_layout.items() & target_layout.items())
    return frozenset(
        (month, slot % unchanged[month]) if month in unchanged else month
        for month, slot in slots
    )


def _expand_bucket_layout(
    warehouse: Warehouse, profiles: DataFrame, changes: DataFrame
) -> BucketLayout:
    """Return each month's bucket count once the new bars are added. Counts never decrease."""
    added = changes.where(_IS_ADDED).select(
        *aliased_columns(month=month_of("tradedate"), n_rows="1L")
    )
    row_counts = (
        profiles.select(*added.columns)
        .union(added)
        .groupBy("month")
        .sum("n_rows")
        .collect()
    )
    current_layout = warehouse.layout(BARS)
    required = {
        month: get_bucket_count(n_rows, warehouse.bucket_rows)
        for month, n_rows in row_counts
    }
    return {
        **current_layout,
        **{
            month: n
            for month, n in required.items()
            if n > current_layout.get(month, 1)
        },
    }


def _count_changes(changes: DataFrame, delivery: BarBatch) -> DataFrame:
    group_cols = aliased_columns(
        source=literal(delivery.source),
        delivered_through=literal(delivery.through or delivery.dates.last),
        month_start="trunc(tradedate, 'month')",
    )
    change_types = ("added", "revised", "confirmed")
    counts = {
        f"n_{change_type}": f"count_if(effect = '{change_type}')"
        for change_type in change_types
    }
    return changes.groupBy(*group_cols).agg(*aliased_columns(**counts))
