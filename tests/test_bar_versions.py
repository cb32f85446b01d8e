"""Tests for bar version history: as-of lookups, segmentation, incremental loads and recovery."""

import random
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import pytest

from barmill.jobs import bar_versions
from barmill.operators import versions
from barmill.sources import feed
from barmill.sources.tables import BAR_VERSIONS, FEED, SCHEMAS, empty_table, read_table
from barmill.sources.warehouse import Warehouse
from tests.builders import LAST_DAY, delivery, write_tables
from tests.comparison import assert_matches_statement
from tests.stops import get_table_files, stopped_at


def timestamp_at_minute(minute: int | None) -> datetime | None:
    return (
        None if minute is None else datetime(2025, 6, 27, 8) + timedelta(minutes=minute)
    )


def test_versions_are_created_only_on_change_and_support_as_of_lookups(spark, tmp_path):
    events = [
        (1, 5.0, None, 10),
        (2, 5.001, None, 20),
        (3, 0.0, None, 30),
        (4, 5.0, 7.0, 40),
    ]
    events += [(4, 5.0, 7.0, 40), (5, 5.0, None, 35)]
    rows = [
        delivery(n, LAST_DAY, c, volume=v, received_at=timestamp_at_minute(t))
        for n, c, v, t in events
    ]
    warehouse = Warehouse.scratch(spark, write_tables(tmp_path, feature_bars=rows))
    for max_seq in (1, 2, 4, None):
        assert bar_versions.load(warehouse, max_seq)
    history = warehouse.read(BAR_VERSIONS)
    assert sorted(row[2:6] for row in history.collect()) == [
        (1, 1, timestamp_at_minute(10), timestamp_at_minute(40)),
        (2, 4, timestamp_at_minute(40), timestamp_at_minute(35)),
        (3, 5, timestamp_at_minute(35), None),
    ]
    snapshots = (
        versions.get_versions_as_of(history, timestamp_at_minute(n)).collect()
        for n in (9, 34, 35, 50)
    )
    assert [[row.version_no for row in rows] for rows in snapshots] == [
        [],
        [1],
        [3],
        [3],
    ]


@pytest.mark.parametrize("stretch", [1, 7, versions.SEGMENT_SIZE])
def test_hot_key_versions_are_independent_of_segment_size(spark, tmp_path, stretch):
    rng = random.Random(1)
    prices = [
        c for _ in range(60) for c in [rng.choice((1.0, 2.0))] * rng.randint(1, 9)
    ]
    rows = [
        delivery(n, LAST_DAY, c, received_at=timestamp_at_minute(n))
        for n, c in enumerate(prices, -20)
    ]
    raw_feed = read_table(spark, write_tables(tmp_path, feature_bars=rows), FEED)
    deliveries = feed.get_valid_versions(raw_feed, "received_at")
    actual = versions.merge_versions(
        empty_table(spark, SCHEMAS[BAR_VERSIONS]), deliveries, stretch
    )
    starts = [
        next(run)["ingest_seq"] for _, run in groupby(rows, lambda row: row["close"])
    ]
    assert sorted(actual.select("version_no", "ingest_seq", "valid_to").collect()) == [
        (n, start, timestamp_at_minute(end))
        for n, (start, end) in enumerate(pairwise([*starts, None]), 1)
    ]


def test_interrupted_incremental_and_repeated_loads_match_full_load(spark, awkward_dir):
    warehouse = Warehouse.scratch(spark, awkward_dir)
    for max_seq, published in ((300_000, False), (500_000, True)):
        with stopped_at(BAR_VERSIONS, published):
            bar_versions.load(warehouse, max_seq)
    restarted = Warehouse(spark, warehouse.root, awkward_dir)
    assert bar_versions.load(restarted)
    files = get_table_files(restarted, BAR_VERSIONS)
    assert not bar_versions.load(restarted)
    assert get_table_files(restarted, BAR_VERSIONS) == files
    assert_matches_statement(
        restarted.read(BAR_VERSIONS), "bar_version_history", awkward_dir
    )
