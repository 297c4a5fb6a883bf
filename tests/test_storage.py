"""Test table storage and materialization of intermediate results."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from duebook.storage.files import HadoopPath
from duebook.storage.published import AppendOnlyTable, KeyedTable, PartitionedTable
from duebook.storage.scratch import materialize, get_checkpoint_dir, workspace
from tests.support import values


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(
        list(pairs), "key bigint, amount bigint"
    )


def test_partition_overwrite_keeps_other_partitions_and_deletes_no_files(
    spark, tmp_path, rows
):
    table = PartitionedTable(spark, tmp_path, "key")
    table.replace(rows((1, 10), (2, 20), (3, 30)))
    original_files = set(tmp_path.rglob("*"))
    table.replace(rows((1, 11)), parts=[1, 2])
    assert values(table.read(), "*") == [(1, 11), (3, 30)]
    assert table.parts() == {"1", "2", "3"}
    assert all("key=3" in path for path in table.read([3]).inputFiles())
    assert table.unused_runs() == []
    table.replace(rows((4, 40)))
    assert values(table.read(), "*") == [(4, 40)]
    assert len(table.unused_runs()) == 2
    assert original_files <= set(tmp_path.rglob("*"))


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = PartitionedTable(spark, tmp_path, "key")
    table.replace(rows((1, 10)))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            rows((1, 11), (2, 20)).filter("assert_true(key = 1, 'lost') IS NULL")
        )
    with pytest.raises(ValueError, match="outside"):
        table.replace(rows((1, 11), (2, 20)), parts=[1])
    assert values(table.read(), "*") == [(1, 10)]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, tmp_path, ["key"]).read()


@pytest.mark.parametrize("compact_after", [2, 16])
def test_batches_supersede_earlier_rows_and_are_idempotent(
    spark, tmp_path, rows, compact_after
):
    table = KeyedTable(spark, tmp_path, ["key"], compact_after)
    table.upsert(rows((1, 10), (2, 20), (3, 30), (None, 0)), batch=0)
    table.upsert(rows((1, 11), (None, 1)), batch=1, deleted=rows((2, 0), (3, 0)))
    table.upsert(rows((1, 12), (3, 33)), batch=2)
    table.upsert(rows((1, 99)), batch=1)
    for _ in range(2):
        table.accumulate(rows((None, 5), (2, 5), (4, 5)), batch=3, amounts=["amount"])
    assert values(table.read(), "*") == [(None, 6), (1, 12), (2, 5), (3, 33), (4, 5)]


def test_small_batches_are_compacted_without_rewriting_large_table(
    spark, tmp_path, rows
):
    table = KeyedTable(spark, tmp_path, ["key"], compact_after=2)
    table.upsert(
        spark.range(50_000).selectExpr("id AS key", "xxhash64(id) AS amount"), batch=0
    )
    original_files = set(table.read().inputFiles())
    for batch_id in (1, 2, 3):
        table.upsert(rows((0, batch_id)), batch_id, deleted=rows((batch_id, 0)))
    assert values(table.read().filter("key < 4"), "*") == [(0, 3)]
    assert original_files < set(table.read().inputFiles())


def test_compaction_limits_run_directories_across_appends(spark, tmp_path, rows):
    table = AppendOnlyTable(spark, tmp_path, ["key"], compact_after=3)
    for batch_id in range(12):
        table.append(rows((batch_id, 1), (batch_id, 1)), batch_id)
        assert len({Path(path).parent for path in table.read().inputFiles()}) <= 4
    assert values(table.read(), "key") == sorted(
        [(batch_id,) for batch_id in range(12)] * 2
    )
    assert values(table.read_last(), "key") == [(11,), (11,)]


def test_workspace_cleans_up_only_its_own_tables(spark):
    with workspace(spark) as store:
        temp_df = store(spark.range(3))
        materialized_df = materialize(temp_df)
        temp_files = temp_df.inputFiles()
    assert temp_files and not any(
        HadoopPath(spark, path).exists() for path in temp_files
    )
    assert materialized_df.count() == 3


def test_commit_file_cannot_be_overwritten(spark, tmp_path):
    commit_path = HadoopPath(spark, tmp_path) / "note.json"
    commit_path.create_json({"año": 1})
    with pytest.raises(FileExistsError):
        commit_path.create_json({"año": 2})
    assert commit_path.read_json() == {"año": 1}


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(path.startswith(checkpoint_uri) for path in files)


def test_checkpoint_dir_is_required_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))
