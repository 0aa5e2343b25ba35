"""Tests for versioned tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from guildhall.functions.dates import UNDATED_PERIOD
from guildhall.operators.frames import create_local_df
from guildhall.schemas import LONG, TEXT, layout
from guildhall.session import run_concurrently
from guildhall.storage.scratch import materialize, new_scratch_path, scratch_scope
from guildhall.storage.table import Table, publish
from guildhall.storage.versions import ConcurrentWriteError
from tests.support import values

SCHEMA = layout(report_period=TEXT, n=LONG)
ROWS = [(None, 0), ("2024-01", 1), ("2024-02", 2)]


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda partition_above=0: Table(
        spark, str(tmp_path / "with space"), SCHEMA, "report_period", partition_above
    )


def test_failed_write_leaves_table_unchanged(spark, open_table):
    open_table().replace(create_local_df(spark, SCHEMA, ROWS))
    failing_df = spark.range(9).selectExpr(
        "'2024-01' AS report_period", "IF(id < 8, id, raise_error('x')) AS n"
    )
    with pytest.raises(SparkRuntimeException):
        open_table().replace(failing_df)
    assert values(open_table().read()) == ROWS


def test_overwrite_replaces_only_target_partitions_and_preserves_reader_snapshots(
    spark, open_table
):
    table = open_table()
    table.replace(create_local_df(spark, SCHEMA, ROWS))
    snapshot_df = table.read()
    folders_before = table.folders
    scope = table.scope_of(["2024-02", UNDATED_PERIOD])
    table.publish(
        table.draft(
            table.read(scope).where("n > 0").selectExpr("report_period", "-n AS n"),
            scope,
        )
    )

    assert values(open_table().read()) == [("2024-01", 1), ("2024-02", -2)]
    assert [folder[-7:] for folder in table.folders if folder in folders_before] == [
        "2024-01"
    ]
    assert values(snapshot_df) == values(table.at(1).read()) == ROWS


def test_table_is_partitioned_by_month_above_size_threshold(spark, open_table):
    small_table = open_table(partition_above=1 << 30)
    small_table.append(create_local_df(spark, SCHEMA, ROWS[:2]))
    large_table = open_table(partition_above=1)
    large_table.append(create_local_df(spark, SCHEMA, ROWS[2:]))
    large_table.append(create_local_df(spark, SCHEMA, ROWS[2:]))
    assert (small_table.partitioned, large_table.partitioned) == (False, True)
    assert values(large_table.read()) == ROWS + ROWS[2:]
    assert values(large_table.read([UNDATED_PERIOD])) == ROWS[:1]


def test_unpublished_draft_can_be_audited_without_affecting_readers(spark, open_table):
    table = open_table()
    table.replace(create_local_df(spark, SCHEMA, ROWS[:1]))
    draft = table.draft(create_local_df(spark, SCHEMA, ROWS), highest=F.max("n"))
    assert (values(table.at(draft).read()), draft.totals) == (ROWS, {"highest": 2})
    assert values(table.read()) == values(open_table().read()) == ROWS[:1]


@pytest.mark.parametrize("above", [0, 1 << 30], ids=["by month", "whole"])
def test_repeated_appends_are_compacted(spark, open_table, monkeypatch, above):
    monkeypatch.setattr("guildhall.storage.table._MAX_FOLDERS", 2)
    table = open_table(above)
    for i in range(5):
        table.append(create_local_df(spark, SCHEMA, [("2024-01", i)]), appended=i)
        assert len(table.folders) <= 2
    assert values(open_table().read(), "n") == [(i,) for i in range(5)]
    assert open_table().properties == {"appended": 4}


def test_unused_folders_lists_only_folders_unreferenced_by_retained_versions(
    spark, open_table
):
    table = open_table()
    table.replace(create_local_df(spark, SCHEMA, ROWS))
    folders_before = table.folders
    table.publish(table.draft(table.read(["2024-02"]), ["2024-02"]))
    assert table.unused_folders(keep_versions=2) == []
    assert table.unused_folders(keep_versions=1) == [
        folder for folder in folders_before if folder.endswith("2024-02")
    ]


def test_table_opens_without_explicit_schema(spark, open_table, tmp_path):
    open_table().replace(create_local_df(spark, SCHEMA, ROWS))
    assert values(Table.open(spark, str(tmp_path / "with space")).read()) == ROWS
    assert Table.open(spark, str(tmp_path)) is None


def test_concurrent_write_is_rejected(open_table):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.create(writer="first")
    with pytest.raises(ConcurrentWriteError):
        second_writer.create(writer="second")
    assert open_table().properties == {"writer": "first"}


def test_republishing_overwrites_all_rows(spark, tmp_path):
    publish(create_local_df(spark, SCHEMA, ROWS), "summary", str(tmp_path))
    assert (
        values(
            publish(create_local_df(spark, SCHEMA, ROWS[:1]), "summary", str(tmp_path))
        )
        == ROWS[:1]
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    def write_scratch_dir():
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path).parent

    unscoped_dir = write_scratch_dir()
    with scratch_scope():
        scoped_dirs = [
            write_scratch_dir(),
            *run_concurrently(spark, [write_scratch_dir]),
        ]
        assert all(path.exists() for path in scoped_dirs)
    assert unscoped_dir.exists()
    assert not any(path.exists() for path in scoped_dirs)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    mock_sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=mock_sc), "step")
