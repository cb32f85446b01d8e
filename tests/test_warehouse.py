"""Tests for atomic table publishing and the shared checkpoint directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from barmill.functions.months import NULL_MONTH
from barmill.runtime import materialize, get_checkpoint_dir
from barmill.sources.tables import ACCOUNTS, ORDERS, TRADES
from barmill.sources.warehouse import Warehouse, append, replace, replace_months
from tests.builders import account, make_df, write_tables
from tests.stops import get_table_files, unreadable


def ids(df) -> list[int]:
    return sorted(row[0] for row in df.collect())


def test_unpublished_tables_fall_back_to_seed_or_are_empty(spark, tmp_path):
    seed = write_tables(tmp_path / "seed", account_state=[account(1)])
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), seed)
    assert ids(warehouse.read(ACCOUNTS)) == [1]
    assert warehouse.read(ORDERS).select("account_id", "atr_pct").isEmpty()
    warehouse.publish(append(ACCOUNTS, make_df(spark, ACCOUNTS, [account(2)])))
    warehouse.publish(append(ACCOUNTS, make_df(spark, ACCOUNTS, [account(3)])))
    assert ids(warehouse.read(ACCOUNTS)) == [1, 2, 3]


def test_failed_write_leaves_all_tables_and_marks_unchanged(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.publish(
        replace("a", spark.range(1)), replace("b", spark.range(1)), marks={"day": 1}
    )
    failing_df = spark.range(5).selectExpr(
        "IF(id < 4, id, raise_error('disk full')) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.publish(
            replace("a", spark.range(5)), replace("b", failing_df), marks={"day": 2}
        )
    reopened = Warehouse(spark, str(tmp_path))
    assert (ids(reopened.read("a")), ids(reopened.read("b")), reopened.mark("day")) == (
        [0],
        [0],
        1,
    )


def trades(dates: dict[int, date | None]) -> list[dict]:
    return [
        {"account_id": account_id, "trade_date": day}
        for account_id, day in dates.items()
    ]


def test_replace_months_overwrites_only_listed_partitions_and_keeps_other_seed_rows(
    spark, tmp_path
):
    december = date(2024, 12, 31)
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    seed_rows = trades({1: december, 2: january, 3: february, 4: None})
    warehouse = Warehouse(
        spark, f"{tmp_path}/w", write_tables(tmp_path, trade_history=seed_rows)
    )

    def publish(months: list[int], dates: dict[int, date | None]) -> list[int]:
        warehouse.publish(
            replace_months(TRADES, make_df(spark, TRADES, trades(dates)), months)
        )
        return ids(Warehouse(spark, warehouse.root).read(TRADES))

    assert publish([202501], {5: january, 6: february}) == [1, 3, 4, 5, 6]
    assert ids(warehouse.read(TRADES, [202502, NULL_MONTH])) == [3, 4, 6]
    assert ids(warehouse.read(TRADES, [202412, 202501])) == [1, 5]
    assert ids(warehouse.read(TRADES, [])) == []
    assert publish([202502, NULL_MONTH], {7: None}) == [1, 5, 7]
    assert [Path(folder).name for folder in warehouse.unused_folders()] == [
        "month=202502"
    ]

    warehouse.detach()
    assert ids(warehouse.read(TRADES)) == [1, 5, 7]
    assert all("/w/" in file for file in warehouse.read(TRADES).inputFiles())


def test_appended_folders_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("barmill.sources.warehouse.APPENDS_PER_FOLD", 3)
    warehouse = Warehouse(spark, str(tmp_path))
    folder_counts = []
    for account_id in range(10):
        warehouse.publish(
            append(ACCOUNTS, make_df(spark, ACCOUNTS, [account(account_id)]))
        )
        folder_counts.append(
            len({Path(file).parent for file in warehouse.read(ACCOUNTS).inputFiles()})
        )
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert ids(warehouse.read(ACCOUNTS)) == list(range(10))


def test_replaced_snapshot_stays_readable_and_is_listed_as_unused(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.publish(replace("t", spark.range(2)))
    previous_df = warehouse.read("t")
    warehouse.publish(replace("t", previous_df.selectExpr("id + 10 AS id")))
    (unused_dir,) = warehouse.unused_folders()
    assert ids(previous_df) == ids(spark.read.parquet(unused_dir)) == [0, 1]
    assert ids(warehouse.read("t")) == [10, 11]


def test_detects_months_changed_since_derived_table_was_published(spark, tmp_path):
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    seed = write_tables(tmp_path, trade_history=trades({1: january, 2: february}))
    warehouse = Warehouse(spark, f"{tmp_path}/w", seed)

    def publish_and_get_changes(*writes) -> set[int] | None:
        warehouse.publish(*writes)
        return Warehouse(spark, warehouse.root, seed).months_changed_after(
            TRADES, "derived"
        )

    derived = replace("derived", spark.range(1))
    undated = make_df(spark, TRADES, trades({3: None}))
    assert publish_and_get_changes() is None
    assert publish_and_get_changes(derived) == set()
    assert publish_and_get_changes(
        replace_months(TRADES, undated.limit(0), [202501])
    ) == {202501}
    assert publish_and_get_changes(append(TRADES, undated)) == {202501, NULL_MONTH}
    assert publish_and_get_changes(append(TRADES, undated), derived) == set()
    assert publish_and_get_changes(replace(TRADES, undated)) is None


def test_unreadable_helper_temporarily_makes_reads_fail(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.publish(replace("t", spark.range(2)))
    with unreadable(get_table_files(warehouse, "t")), pytest.raises(
        Exception, match="FAILED_READ_FILE"
    ):
        warehouse.read("t").count()
    assert ids(warehouse.read("t")) == [0, 1]


def test_publish_from_stale_snapshot_is_rejected(spark, tmp_path):
    first_writer = Warehouse(spark, str(tmp_path))
    stale_writer = Warehouse(spark, str(tmp_path))
    first_writer.publish(marks={"by": "first"})
    with pytest.raises(FileExistsError):
        stale_writer.publish(marks={"by": "second"})
    assert Warehouse(spark, str(tmp_path)).mark("by") == "first"


def test_materialize_uses_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert (
        get_checkpoint_dir(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )
    assert ids(materialized_df) == [0, 1, 2]


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
