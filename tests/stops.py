"""Test helpers for simulating mid-job crashes and checking which files a job reads or rewrites."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from barmill.sources.warehouse import Warehouse


@contextmanager
def stopped_at(table: str, published: bool, time: int = 1) -> Iterator[None]:
    """Inject a failure when `table` is published and assert that the block raises it.

    `time` is the 1-based number of the first publish to fail. The error is raised right after
    the publish if `published` is true, and right before it otherwise.
    """
    original_publish = Warehouse.publish
    publish_counter = count(1)

    def publish_with_failure(warehouse: Warehouse, *writes, **options) -> None:
        should_fail = (
            any(write.table == table for write in writes)
            and next(publish_counter) >= time
        )
        if published or not should_fail:
            original_publish(warehouse, *writes, **options)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(Warehouse, "publish", publish_with_failure)
        yield


@contextmanager
def unreadable(files: Iterable[str]) -> Iterator[None]:
    """Temporarily zero out the files so that reading them fails. Use only on files the test owns."""
    paths = [Path(unquote(urlparse(file).path)) for file in files]
    original_contents = {path: path.read_bytes() for path in paths}
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)


def get_table_files(
    warehouse: Warehouse, *tables: str, months: Iterable[int] | None = None
) -> set[str]:
    """Return the data files of the given tables, optionally restricted to `months`."""
    return {
        file for table in tables for file in warehouse.read(table, months).inputFiles()
    }


def get_files_by_month(
    warehouse: Warehouse, table: str, months: Iterable[int]
) -> dict[int, set[str]]:
    """Return the data files for each given month of a month-partitioned table."""
    return {month: set(warehouse.read(table, [month]).inputFiles()) for month in months}


def get_changed_months(
    warehouse: Warehouse, table: str, before: dict[int, set[str]]
) -> list[int]:
    """Return the months whose files differ from an earlier `get_files_by_month` snapshot."""
    after = get_files_by_month(warehouse, table, before)
    return [month for month in before if after[month] != before[month]]
