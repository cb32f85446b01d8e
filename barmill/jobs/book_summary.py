"""Incrementally maintain the summary of the books across trading days.

Each trading day publishes the summary together with the books. Months modified by other writers
since then are detected and read from the source tables, so the summary is never stale.
"""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame

from barmill.functions.formulas import literal, is_in
from barmill.operators import activity
from barmill.sources.tables import BOOK_SUMMARY
from barmill.sources.warehouse import Warehouse, TableWrite, replace


def read(warehouse: Warehouse, in_detail: Collection[int] = ()) -> DataFrame:
    """Return the current book summary, with row-level entries for the months in `in_detail`."""
    dfs, reuse_filters = [], []
    for table in activity.SUMMARISED_TABLES:
        months = warehouse.months_changed_after(table, BOOK_SUMMARY)
        if months is not None:
            months = months.union(in_detail)
            reuse_filters.append(
                f"book = {literal(table)} AND NOT {is_in('month', months)}"
            )
        dfs.append(activity.to_summary_rows(table, warehouse.read(table, months)))
    if reuse_filters:
        dfs.append(warehouse.read(BOOK_SUMMARY).where(" OR ".join(reuse_filters)))
    return reduce(DataFrame.union, dfs)


def build_summary_write(summary: DataFrame, *writes: TableWrite) -> TableWrite:
    """Build the write that keeps the summary in sync with monthly overwrites and appends."""
    for write in writes:
        is_overwritten = (
            f"book = {literal(write.table)} AND {is_in('month', write.dropped)}"
        )
        summary = summary.where(f"NOT ({is_overwritten})")
    new_summaries = (
        activity.to_summary_rows(write.table, write.rows) for write in writes
    )
    return replace(BOOK_SUMMARY, activity.merged(summary, *new_summaries))


def refresh_book_summary(warehouse: Warehouse) -> None:
    """Publish the summary of the current books, e.g. before the first trading day."""
    warehouse.publish(build_summary_write(read(warehouse)))
