"""Tests for replacing outputs and updating versioned tables without deleting earlier versions."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from stemwood.sources.files import exists
from stemwood.sources.outputs import read_output, list_superseded_outputs, write_output
from stemwood.sources.versioned import MAX_PATCHES, VersionedTable
from stemwood.workspace import materialize, releasing_intermediates, run_concurrently
from tests.builders import create_df, write_files
from tests.comparing import assert_same_rows

SCHEMA = "key string, value int"


def test_upsert_replaces_all_rows_for_key_and_compaction_preserves_rows(
    spark, tmp_path
):
    def make_df(*pairs):
        return create_df(spark, SCHEMA, pairs)

    table = VersionedTable(
        spark, str(tmp_path / "a [table]"), StructType.fromDDL(SCHEMA), ["key"]
    )
    assert table.read().isEmpty()
    table.replace(make_df(("a", 1), ("a", 2), ("b", 3), (None, 4), ("kept", 5)), 0)
    table.upsert(make_df(("a", 6), (None, 7)), 1, deleted=make_df(("b", None)))
    table.upsert(make_df(("repeated call", 0)), 1)
    table.upsert(make_df(("b", 8), ("b", 9)), 2, deleted=make_df((None, None)))
    table.upsert(make_df(), 3)
    with pytest.raises(ValueError, match="at version 3"):
        table.upsert(make_df(), 2)

    expected = [("a", 6), ("b", 8), ("b", 9), ("kept", 5)]
    pre_compaction_df = table.read()
    table.fold_if_needed()
    assert_same_rows(pre_compaction_df, expected)
    assert_same_rows(table.read(), expected)
    assert table.current()[1] == [] and len(table.superseded()) == 4


def test_partial_write_is_not_visible_to_readers(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA))
    failing_df = spark.range(8).selectExpr(
        "'a' key", "IF(id < 7, 1, raise_error('lost')) value"
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df, 0)
    table.upsert(create_df(spark, SCHEMA, [("b", 1)]), 0)
    assert_same_rows(table.read(), [("b", 1)])


def test_rerun_replaces_output_only_on_success(spark, tmp_path):
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_output(spark, output_dir, "result")

    first_df = write_output(spark.range(1), output_dir, "result")
    with pytest.raises(Exception, match="lost"):
        write_output(
            first_df.selectExpr("IF(id > 0, id, raise_error('lost')) id"),
            output_dir,
            "result",
        )
    assert read_output(spark, output_dir, "result").collect() == [(0,)]

    write_output(first_df.selectExpr("id + 1 AS id"), output_dir, "result")
    assert read_output(spark, output_dir, "result").collect() == [(1,)]
    assert pq.read_table(tmp_path / "result")["id"].to_pylist() == [1]
    assert spark.read.parquet(output_dir, recursiveFileLookup=True).collect() == [(1,)]
    _, previous_path = sorted(list_superseded_outputs(spark, output_dir, "result"))
    assert spark.read.parquet(previous_path).collect() == [(0,)]


def test_write_output_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    output_dir = write_files(tmp_path, {"result/notes.txt": "not ours"})
    with pytest.raises(FileExistsError):
        write_output(spark.range(1), output_dir, "result")
    assert (tmp_path / "result" / "notes.txt").exists()


def test_small_patches_are_compacted_without_rewriting_large_snapshot(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path / "a [table]"), StructType.fromDDL(SCHEMA), ["key"]
    )
    table.replace(
        spark.range(20_000).selectExpr("md5(string(id)) AS key", "-1 AS value"), 0
    )
    (snapshot,), _ = table.current()
    deletes_df = table.read().orderBy("key").limit(1)
    for version in range(1, MAX_PATCHES + 3):
        updates_df = create_df(spark, SCHEMA, [(f"k{version % 3}", version)])
        table.upsert(updates_df, version, deleted=deletes_df if version == 1 else None)
        table.fold_if_needed()
    assert table.current()[0] == [snapshot] and len(table.current()[1]) == 3
    for df in (table.read(), spark.sql(table.as_sql(["key", "value"]))):
        assert df.count() == 20_002
        assert_same_rows(df.filter("value > 0"), [("k1", 16), ("k2", 17), ("k0", 18)])


def test_intermediate_tables_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(1))
    with releasing_intermediates(spark):
        (inner_path,) = run_concurrently(
            spark, lambda: materialize(spark.range(1)).inputFiles()[0]
        )
        assert exists(spark, inner_path)
    assert not exists(spark, inner_path) and outer_df.count() == 1
