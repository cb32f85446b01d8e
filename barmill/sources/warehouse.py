"""A directory of Parquet tables with atomic multi-table commits.

Every write goes to a new directory. Tables with a date column are partitioned by year and month,
and large months are further split into buckets. Once all writes in a commit finish, a small
versioned JSON manifest records the directories that make up each table. Readers use the latest
manifest, so a job that fails partway leaves the previous snapshot intact. Nothing is overwritten
or deleted, and only one job at a time may write to a warehouse.
"""

import json
import threading
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from pathlib import PurePosixPath
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from barmill.functions.buckets import BucketLayout, Partition, bucket_expr
from barmill.functions.formulas import with_expr_columns, literal
from barmill.functions.months import (
    NULL_MONTH,
    in_months,
    month_number,
    month_of,
    month_start,
)
from barmill.runtime import run_concurrently, new_scratch_path
from barmill.settings import ROWS_PER_BUCKET
from barmill.sources.folders import Folder
from barmill.sources.tables import (
    DATE_COLUMN_BY_TABLE,
    SCHEMAS,
    empty_table,
    read_table,
    table_path,
)

# Number of same-generation appends that are compacted into one part of the next generation.
APPENDS_PER_FOLD = 16


@dataclass(frozen=True)
class TableWrite:
    """A write to one table: drop the `dropped` partitions (all if None), then insert `rows`.

    A month keeps its bucket count unless it is fully dropped and `layout` specifies a new one.
    """

    table: str
    rows: DataFrame
    dropped: frozenset[Partition] | None
    layout: BucketLayout = field(default_factory=dict)


def replace(table: str, rows: DataFrame) -> TableWrite:
    """Build a write that overwrites the whole table with `rows`."""
    return TableWrite(table, rows, None)


def append(table: str, rows: DataFrame) -> TableWrite:
    """Build a write that appends `rows` to the table."""
    return TableWrite(table, rows, frozenset())


def replace_months(table: str, rows: DataFrame, months: Iterable[int]) -> TableWrite:
    """Build a write that drops the given months and appends `rows`, which may be in any month."""
    return TableWrite(table, rows, frozenset(months))


class Warehouse:
    """Versioned tables stored under `root`.

    Each table starts from its data in the read-only `seed` directory, or empty if there is none.
    Seed rows are read in place until their month or the whole table is overwritten. Marks are small
    metadata values, such as the last booked date, committed atomically with the tables. Load jobs
    split each month of bars into buckets of up to roughly `bucket_rows` rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed: str | None = None,
        bucket_rows: int = ROWS_PER_BUCKET,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bucket_rows = bucket_rows
        self._seed = seed
        self._versions = Folder(spark, f"{self.root}/versions")
        self._switching = threading.Lock()
        self._state = {"version": 0, "tables": {}, "marks": {}}
        if manifest_files := self._versions.names():
            self._state = json.loads(self._versions.read_text(manifest_files[-1]))

    @classmethod
    def scratch(cls, spark: SparkSession, seed: str | None = None) -> Self:
        """Create a warehouse in the shared scratch directory as a copy-on-write clone of `seed`."""
        return cls(spark, new_scratch_path(spark), seed)

    def has(self, table: str) -> bool:
        """Return whether the table has been committed to this warehouse."""
        return table in self._state["tables"]

    def mark(self, name: str, default: Any = None) -> Any:
        """Return the last committed value of a mark, or `default` if it is unset."""
        return self._state["marks"].get(name, default)

    def seed_path(self, table: str) -> str | None:
        """Return the table's path in the seed directory, or None if it doesn't exist."""
        folder = (
            Folder(self.spark, table_path(self._seed, table)) if self._seed else None
        )
        return folder.absolute_path() if folder and folder.exists() else None

    def layout(self, table: str) -> BucketLayout:
        """Return the bucket count for each of the table's bucketed months."""
        return dict(self._state["tables"].get(table, {}).get("layout", []))

    def read(
        self, table: str, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Read the current table, or only the given months or buckets of a partitioned table."""
        entry = self._entry(table)
        if partitions is None:
            return self._read(table, entry, _get_folder_months(entry["parts"]))
        requested = set(partitions)
        folders = [
            folder
            for folder, month in _get_folder_months(entry["parts"]).items()
            if month in requested or (month, _parse_bucket(folder)) in requested
        ]
        seed_months = {p for p in requested if isinstance(p, int)} - set(
            entry["dropped"]
        )
        return self._read(
            table, entry, folders, in_months(DATE_COLUMN_BY_TABLE[table], seed_months)
        )

    def read_span(
        self, table: str, first: date | None = None, last: date | None = None
    ) -> DataFrame:
        """Read rows dated `first` through `last` inclusive, pruning other month partitions."""
        entry = self._entry(table)
        date_col = DATE_COLUMN_BY_TABLE[table]
        months = range(
            month_number(first or date.min), month_number(last or date.max) + 1
        )
        folders = [
            folder
            for folder, month in _get_folder_months(entry["parts"]).items()
            if month in months
        ]
        df = self._read(table, entry, folders)
        df = df.where(
            f"{date_col} >= {literal(first)}" if first else f"{date_col} IS NOT NULL"
        )
        return df.where(f"{date_col} <= {literal(last)}") if last else df

    def latest_date(self, table: str, as_of: date | None = None) -> date | None:
        """Return the table's latest date, up to `as_of` if given, scanning newest months first."""
        months = set(_get_folder_months(self._entry(table)["parts"]).values()) - {
            NULL_MONTH
        }
        month_starts = [
            start for start in map(month_start, months) if start <= (as_of or date.max)
        ]
        for first in (*sorted(month_starts, reverse=True), None):
            max_date_df = self.read_span(table, first, as_of).selectExpr(
                f"max({DATE_COLUMN_BY_TABLE[table]})"
            )
            if max_date := max_date_df.collect()[0][0]:
                return max_date
        return None

    def months_changed_after(self, table: str, derived_table: str) -> set[int] | None:
        """Return the months of `table` that changed since `derived_table` was last written.

        Compares two manifests without scanning any data. None means that any month may have
        changed.
        """
        version = self._state["tables"].get(derived_table, {}).get("version")
        if version is None:
            return None
        if self._state["tables"].get(table, {}).get("version", 0) <= version:
            return set()
        old_tables = json.loads(self._versions.read_text(_version_file_name(version)))[
            "tables"
        ]
        old = old_tables.get(table) or self._seed_entry(table)
        new = self._entry(table)
        if old["seed"] != new["seed"]:
            return None
        changed = (
            _get_folder_months(old["parts"]).items()
            ^ _get_folder_months(new["parts"]).items()
        )
        return {month for _, month in changed} | (
            set(new["dropped"]) - set(old["dropped"])
        )

    def publish(
        self, *writes: TableWrite, marks: Mapping[str, Any] | None = None
    ) -> None:
        """Run the writes concurrently, then commit them and the marks atomically.

        Setting a mark to None removes it.
        """
        entries = run_concurrently(
            self.spark, *(partial(self._store, write) for write in writes)
        )
        with self._switching:
            version = self._state["version"] + 1
            updated_tables = {
                write.table: {**entry, "version": version}
                for write, entry in zip(writes, entries, strict=True)
            }
            all_marks = {**self._state["marks"], **(marks or {})}
            state = {
                "version": version,
                "tables": {**self._state["tables"], **updated_tables},
                "marks": {
                    name: value
                    for name, value in all_marks.items()
                    if value is not None
                },
            }
            temp_name = f"_{uuid.uuid4().hex}"
            self._versions.write_text(temp_name, json.dumps(state, indent=1))
            self._versions.move(
                temp_name, f"{self._versions.path}/{_version_file_name(version)}"
            )
            self._state = state

    def detach(self) -> None:
        """Copy in the seed data that committed tables still use, so the seed can be deleted."""
        tables = [
            table for table, entry in self._state["tables"].items() if entry["seed"]
        ]
        self.publish(*(replace(table, self.read(table)) for table in tables))

    def unused_folders(self) -> list[str]:
        """List directories orphaned by overwrites or interrupted jobs, which can be cleaned up."""
        tables = self._state["tables"]
        in_use = {
            folder
            for entry in tables.values()
            for folder in _get_folder_months(entry["parts"])
        }
        ancestors = {
            str(parent) for folder in in_use for parent in PurePosixPath(folder).parents
        }

        def find_unused(parent: str) -> Iterable[str]:
            for name in Folder(self.spark, self._path(parent)).names():
                if f"{parent}/{name}" in ancestors:
                    yield from find_unused(f"{parent}/{name}")
                elif f"{parent}/{name}" not in in_use:
                    yield self._path(f"{parent}/{name}")

        return sorted(folder for table in tables for folder in find_unused(table))

    def _path(self, folder: str) -> str:
        return f"{self.root}/{folder}"

    def _entry(self, table: str) -> dict[str, Any]:
        """Return the manifest entry: `parts` (one per write), `seed` and its `dropped` months."""
        return self._state["tables"].get(table) or self._seed_entry(table)

    def _seed_entry(self, table: str) -> dict[str, Any]:
        seed = (self.seed_path(table) or "").rpartition("/")[0]
        return {"schema": SCHEMAS[table], "parts": [], "seed": seed, "dropped": []}

    def _read(
        self,
        table: str,
        entry: dict[str, Any],
        folders: Iterable[str],
        seed_filter: str = "true",
    ) -> DataFrame:
        """Union the rows in `folders` with the remaining seed rows that match `seed_filter`."""
        if not entry["seed"]:
            return self._read_folders(entry["schema"], folders)
        seed_df = read_table(self.spark, entry["seed"], table).where(seed_filter)
        if entry["dropped"]:
            seed_df = seed_df.where(
                f"NOT {in_months(DATE_COLUMN_BY_TABLE[table], entry['dropped'])}"
            )
        if not entry["parts"]:
            return seed_df
        return seed_df.unionByName(self._read_folders(entry["schema"], folders))

    def _read_folders(self, schema: str, folders: Iterable[str]) -> DataFrame:
        paths = list(map(self._path, folders))
        if not paths:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _store(self, write: TableWrite) -> dict[str, Any]:
        """Write the rows to a new directory and return the table's uncommitted manifest entry."""
        df, generation, layout = (
            write.rows,
            None,
            {**self.layout(write.table), **write.layout},
        )
        schema = ", ".join(f"`{name}` {sql_type}" for name, sql_type in df.dtypes)
        if write.dropped is None:
            parts, seed, dropped = [], "", set()
        else:
            entry = self._entry(write.table)
            seed, dropped = entry["seed"], write.dropped.union(entry["dropped"])
            parts = [_drop_partitions(part, write.dropped) for part in entry["parts"]]
            if not write.dropped:
                parts, to_compact, generation = _plan_compaction(parts)
                if to_compact:
                    df = df.unionByName(
                        self._read_folders(schema, _get_folder_months(to_compact))
                    )
        folder_months = self._write_rows(write.table, df, layout)
        parts.append({"generation": generation, "months": folder_months})
        return {
            "schema": schema,
            "parts": [part for part in parts if part["months"]],
            "layout": sorted(layout.items()),
            "seed": seed,
            "dropped": sorted(
                month for month in dropped if seed and isinstance(month, int)
            ),
        }

    def _write_rows(
        self, table: str, rows: DataFrame, layout: BucketLayout
    ) -> dict[str, int | None]:
        """Write `rows` as Parquet and return a mapping of each new leaf directory to its month."""
        folder = f"{table}/{uuid.uuid4().hex}"
        if table not in DATE_COLUMN_BY_TABLE:
            rows.write.parquet(self._path(folder))
            return {folder: None}
        month_expr = month_of(DATE_COLUMN_BY_TABLE[table])
        partition_cols = {"year": f"{month_expr} DIV 100", "month": month_expr}
        if layout:
            partition_cols["bucket"] = bucket_expr(month_expr, layout)
        rebalanced_df = with_expr_columns(rows, **partition_cols).hint(
            "rebalance", *partition_cols
        )
        # Sort by date so that date filters can skip Parquet pages.
        sorted_df = rebalanced_df.sortWithinPartitions(
            *partition_cols, DATE_COLUMN_BY_TABLE[table]
        )
        sorted_df.write.partitionBy(*partition_cols).parquet(self._path(folder))
        dirs = [folder]
        for _ in partition_cols:
            listings = (
                (parent, Folder(self.spark, self._path(parent)).names())
                for parent in dirs
            )
            dirs = [f"{parent}/{name}" for parent, names in listings for name in names]
        return {
            leaf: int(leaf.partition("/month=")[2].partition("/")[0]) for leaf in dirs
        }


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _get_folder_months(parts: list[dict]) -> dict[str, int | None]:
    return {folder: month for part in parts for folder, month in part["months"].items()}


def _parse_bucket(folder: str) -> int:
    return int(folder.partition("/bucket=")[2] or 0)


def _drop_partitions(part: dict, dropped: frozenset[Partition]) -> dict:
    remaining_folders = {
        folder: month
        for folder, month in part["months"].items()
        if month not in dropped and (month, _parse_bucket(folder)) not in dropped
    }
    return {**part, "months": remaining_folders}


def _plan_compaction(parts: list[dict]) -> tuple[list[dict], list[dict], int]:
    """Return the parts to keep, the parts to compact with an append, and the new generation."""
    n_keep, generation, n_merge = len(parts), 0, APPENDS_PER_FOLD - 1
    while [part["generation"] for part in parts[:n_keep][-n_merge:]] == [
        generation
    ] * n_merge:
        n_keep, generation = n_keep - n_merge, generation + 1
    return parts[:n_keep], parts[n_keep:], generation
