"""Tests for table storage and the shared folder."""

import gc
import time
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from shelfcast.storage import table as table_module
from shelfcast.storage.table import Table
from shelfcast.storage.workspace import (
    SHARED_FOLDER_SETTING,
    checkpoint,
    unique_folder_path,
    list_folder,
    path_exists,
    scratch_folder,
    shared_folder,
    stored,
)


def make_range_df(spark, first_id: int, last_id: int, value_expr: str):
    return spark.range(first_id, last_id + 1, 1, 1).selectExpr(
        "id", f"{value_expr} AS value"
    )


def content(table: Table) -> list:
    return sorted(map(tuple, table.read().collect()))


def test_upserts_keep_latest_values_and_compact_into_snapshot(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["id"]).replace(
        make_range_df(spark, 1, 3, "'base'")
    )
    earlier_df = (
        table.upsert(make_range_df(spark, 2, 4, "'first'"))
        .upsert(make_range_df(spark, 3, 3, "'second'"))
        .read()
    )
    table.upsert(make_range_df(spark, 4, 5, "'third'"), compact_after=2)
    expected = [(1, "base"), (2, "first"), (3, "second"), (4, "third"), (5, "third")]
    assert content(Table(spark, str(tmp_path), ["id"])) == expected
    assert sorted(map(tuple, earlier_df.collect())) == [*expected[:3], (4, "first")]
    assert len(list(tmp_path.glob("*-snapshot"))) == 2


@pytest.mark.parametrize(
    ("limit", "join"), [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_changed_keys_are_broadcast_only_within_limit(
    spark, tmp_path, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(table_module, "MAX_BROADCAST_KEYS", limit)
    table = (
        Table(spark, str(tmp_path), ["id"])
        .replace(make_range_df(spark, 1, 2, "'base'"))
        .upsert(make_range_df(spark, 2, 4, "'new'"))
    )
    table.read().explain()
    assert join in capsys.readouterr().out
    assert content(table) == [(1, "base"), (2, "new"), (3, "new"), (4, "new")]
    assert sorted(table.matching(make_range_df(spark, 0, 2, "''")).collect()) == [
        (1, "base"),
        (2, "new"),
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["id"]).replace(
        make_range_df(spark, 1, 1, "'base'")
    )
    with pytest.raises(PySparkException):
        table.replace(
            make_range_df(spark, 1, 9, "if(id < 9, 'half', raise_error('stopped'))")
        )
    assert content(table) == [(1, "base")]
    assert content(table.append(make_range_df(spark, 2, 2, "'added'"))) == [
        (1, "base"),
        (2, "added"),
    ]


def test_unwritten_table_requires_schema_to_read_and_keys_to_upsert(spark, tmp_path):
    assert Table(spark, str(tmp_path), schema="id int").read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()
    with pytest.raises(ValueError, match="no keys"):
        Table(spark, str(tmp_path)).upsert(make_range_df(spark, 1, 1, "1"))


def make_mock_cluster_session(conf: dict):
    """Return a minimal mock of a cluster SparkSession for resolving the shared folder."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_work_folders_are_unique_and_under_configured_shared_folder():
    session = make_mock_cluster_session(
        {SHARED_FOLDER_SETTING: "hdfs://cluster/shared/"}
    )
    first = unique_folder_path(session, "job")
    second = unique_folder_path(session, "job")
    assert first != second and first.startswith("hdfs://cluster/shared/job-")


def test_cluster_never_falls_back_to_local_folder():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(make_mock_cluster_session({}))


def test_scratch_folder_and_tables_are_deleted_on_failure(spark):
    with pytest.raises(ZeroDivisionError), scratch_folder(spark, "work") as scratch:
        assert stored(
            make_range_df(spark, 1, 3, "'a'"), scratch
        ).count() == 3 and list_folder(spark, scratch)
        raise ZeroDivisionError
    assert not path_exists(spark, scratch) and path_exists(spark, shared_folder(spark))


def test_checkpoint_is_deleted_after_garbage_collection(spark):
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    existing_entries = set(list_folder(spark, checkpoint_dir))
    checkpointed_df = checkpoint(make_range_df(spark, 1, 3, "'a'"))
    (name,) = set(list_folder(spark, checkpoint_dir)) - existing_entries
    del checkpointed_df
    deadline = time.monotonic() + 60
    while (
        path_exists(spark, f"{checkpoint_dir}/{name}") and time.monotonic() < deadline
    ):
        gc.collect()
        spark._jvm.System.gc()
        time.sleep(0.5)
    assert not path_exists(spark, f"{checkpoint_dir}/{name}")
