"""Tests for idempotent writes and crash recovery in stored tables and revisions."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit, when

from shipshelf.sources.folders import resolve_output_folder, get_shared_folder
from shipshelf.sources.revisions import RevisionStore
from shipshelf.sources.stored import BUCKETS_SETTING, StoredTable
from tests.support.faults import Stopped, stop_after_write
from tests.support.tables import records, settings

SCHEMA = "id int, version int, part int"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


@pytest.fixture(params=[[], ["part"]], ids=["bucketed", "partitioned"])
def table(request, folder, rows):
    stored_table = StoredTable(folder, SCHEMA, ["id"], request.param)
    stored_table.append_new(rows((1, 5, 1), (2, 5, 1), (3, 5, 2)))
    return stored_table


def test_missing_table_reads_as_empty(folder):
    assert records(StoredTable(folder, SCHEMA).read()) == []


def test_empty_table_is_readable_as_plain_parquet(spark, folder, rows):
    StoredTable(folder, SCHEMA, ["id"]).upsert(rows())
    assert records(spark.read.parquet(folder.path), "id") == []


def test_upsert_rejects_unbucketed_layout(folder, rows):
    rows((1, 1, 1)).write.parquet(folder.path)
    with pytest.raises(ValueError, match="without buckets"):
        StoredTable(folder, SCHEMA, ["id"]).upsert(rows((1, 2, 1)))


def test_append_new_skips_existing_keys(table, rows):
    table.append_new(rows((1, 9, 1), (4, 9, 3)))
    assert records(table.read()) == [(1, 5, 1), (2, 5, 1), (3, 5, 2), (4, 9, 3)]


def test_append_new_does_not_commit_temp_files_from_interrupted_append(folder, rows):
    table = StoredTable(folder, SCHEMA, ["id"])
    rows((1, 1, 1)).write.parquet(
        (folder / "_temporary/0/task_202603010000_0001_m_000000").path
    )
    table.append_new(rows((1, 1, 1)))
    assert records(table.read()) == [(1, 1, 1)]


def test_upsert_inserts_new_keys_without_rewriting_files(table, rows):
    files = set(Path(table.folder.path).rglob("*.parquet"))
    table.upsert(rows((4, 1, 1)))
    assert files < set(Path(table.folder.path).rglob("*.parquet"))
    assert records(table.read(), "id") == [(1,), (2,), (3,), (4,)]


def test_upsert_ignores_stale_versions(table, rows):
    table.upsert(rows((1, 4, 1), (2, 6, 1), (4, 1, 3)), version=["version"])
    assert records(table.read()) == [(1, 5, 1), (2, 6, 1), (3, 5, 2), (4, 1, 3)]


def test_replace_keys_can_empty_a_partition(table, rows):
    table.replace_keys(rows((5, 1, 4), (5, 2, 4)), outdated=rows((3, 0, 2)))
    assert records(table.read()) == [(1, 5, 1), (2, 5, 1), (5, 1, 4), (5, 2, 4)]


def test_delete_removes_rows_from_data_files(spark, table, tmp_path):
    table.delete(when(col("id") != 2, lit(True)))
    assert records(table.read()) == [(2, 5, 1)]
    assert records(
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True), "id"
    ) == [(2,)]


def test_untouched_partitions_are_not_rewritten(folder, rows):
    table = StoredTable(folder, SCHEMA, ["id"], ["part"])
    table.upsert(rows((1, 1, 1), (2, 1, 2)))
    files = set(Path(folder.path, "part=2").iterdir())
    table.upsert(rows((1, 2, 1)))
    assert set(Path(folder.path, "part=2").iterdir()) == files


@pytest.mark.parametrize("version", [[], ["version"]])
def test_upsert_rewrites_only_bucket_with_changed_row(spark, folder, rows, version):
    with settings(spark, {BUCKETS_SETTING: "5"}):
        StoredTable(folder, SCHEMA, ["id"]).upsert(
            rows(*[(key, 1, 0) for key in range(50)]), version
        )
    files = set(Path(folder.path).rglob("*.parquet"))
    table = StoredTable(folder, SCHEMA, ["id"])
    table.upsert(rows(*[(key, 1 + (key >= 49), 0) for key in range(99)]), version)
    assert (
        len(files) == 5 and len(files - set(Path(folder.path).rglob("*.parquet"))) == 1
    )
    assert records(table.read()) == [(key, 1 + (key >= 49), 0) for key in range(99)]


def test_emptying_a_partition_does_not_rewrite_other_partitions(spark, folder, rows):
    table = StoredTable(folder, SCHEMA, ["id"], ["part"])
    table.upsert(rows((1, 1, 1), (2, 1, 2), (3, 1, 3)))
    files = set(Path(folder.path, "part=3").glob("*.parquet"))
    table.delete(col("id") == 1)
    table.delete_matching(rows((2, 0, 0)).select("id"))
    assert set(Path(folder.path, "part=3").glob("*.parquet")) == files
    assert records(spark.read.parquet(folder.path)) == [(3, 1, 3)]


def test_delete_interrupted_before_partition_cleanup_is_recovered(folder, table):
    with stop_after_write(2, folder), pytest.raises(Stopped):
        table.delete(col("id") > 1)
    assert records(table.read()) == [(1, 5, 1)]


def test_upsert_interrupted_during_staging_leaves_table_unchanged(folder, table, rows):
    with stop_after_write(1, folder), pytest.raises(Stopped):
        table.upsert(rows((1, 6, 1)))
    assert records(table.read()) == [(1, 5, 1), (2, 5, 1), (3, 5, 2)]


def test_upsert_interrupted_during_publish_is_recovered_exactly_once(table, rows):
    original_overwrite = StoredTable._overwrite

    def fail_mid_overwrite(self, staged, mode):
        original_overwrite(self, staged.limit(1), mode)
        raise Stopped

    with patch.object(StoredTable, "_overwrite", fail_mid_overwrite), pytest.raises(
        Stopped
    ):
        table.upsert(rows((1, 6, 1)))
    assert records(table.read()) == [(1, 6, 1), (2, 5, 1), (3, 5, 2)]
    table.upsert(rows((1, 7, 1)))
    assert records(table.read()) == [(1, 7, 1), (2, 5, 1), (3, 5, 2)]


def test_revision_commit_is_atomic_across_tables(spark, folder):
    RevisionStore(folder).commit(
        replace={"state": spark.range(1)}, append={"log": spark.range(1)}
    )
    change = {
        "replace": {"state": spark.range(5, 6)},
        "append": {"log": spark.range(5, 6)},
    }
    with stop_after_write(2, folder), pytest.raises(Stopped):
        RevisionStore(folder).commit(**change)
    assert [records(RevisionStore(folder).read(name)) for name in ("state", "log")] == [
        [(0,)],
        [(0,)],
    ]
    RevisionStore(folder).commit(**change)
    assert [records(RevisionStore(folder).read(name)) for name in ("state", "log")] == [
        [(5,)],
        [(0,), (5,)],
    ]


def test_default_output_folders_are_unique_and_under_checkpoint_dir(spark):
    first = resolve_output_folder(spark, None)
    second = resolve_output_folder(spark, None)
    assert first.path != second.path
    assert first.path.startswith(spark.sparkContext.getCheckpointDir())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_rename_does_not_overwrite_existing_file(folder):
    folder.mark("a")
    folder.mark("b")
    folder.rename("a", "c")
    with pytest.raises(OSError, match="can't rename b to c"):
        folder.rename("b", "c")
    assert folder.find("*") == [("b",), ("c",)]
