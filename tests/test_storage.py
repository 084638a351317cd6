from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom.sources import filesystem
from starloom.sources.versioned import VersionedTable
from starloom.sources.workspace import (
    frees_scratch,
    materialize,
    release,
    scratch_scope,
    get_shared_folder,
)
from tests.support import create_dataframe, collect_sorted_rows

PREDICTIONS_SCHEMA = "seq bigint, movie_id bigint, user_id bigint, pred_rating double"
PREDICTIONS_HEADER = "movie_id,user_id,pred_rating"


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    scratch_file = get_first_input_file(materialize(spark.range(3)))
    assert scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(outer_df))
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert outer_df.count() == 3


def test_release_deletes_only_scratch_tables(spark, out_dir):
    spark.range(3).write.parquet(out_dir)
    published_df = spark.read.parquet(out_dir)
    scratch_df = materialize(spark.range(3))
    files = [get_first_input_file(published_df), get_first_input_file(scratch_df)]
    release(published_df, scratch_df, scratch_df)
    assert [file.exists() for file in files] == [True, False]


def test_frees_scratch_deletes_intermediates_and_keeps_result(spark):
    intermediate_files = []

    @frees_scratch
    def double_ids(df):
        materialized_df = materialize(df)
        intermediate_files.append(get_first_input_file(materialized_df))
        return materialized_df.selectExpr("2 * id AS id")

    assert collect_sorted_rows(double_ids(spark.range(2))) == [(0,), (2,)]
    assert not intermediate_files[0].exists()


@pytest.fixture(params=["one task", "linking"])
def either_file_system(request, monkeypatch):
    """Run with and without checksums; the raw local file system uses the same concat call as HDFS."""
    original_resolve = filesystem._resolve

    def resolve_without_checksums(spark, path):
        fs, hadoop_path = original_resolve(spark, path)
        return fs.getRaw(), hadoop_path

    if request.param == "linking":
        monkeypatch.setattr(filesystem, "_resolve", resolve_without_checksums)


def create_key_value_dataframe(spark, *rows):
    return create_dataframe(spark, rows, "key int, value string")


def count_layers_read(table) -> int:
    return len({Path(file).parent for file in table.read().inputFiles()})


def test_keyed_table_preserves_upserts_and_deletes_across_compaction(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr("starloom.sources.versioned.LAYERS_PER_MERGE", 2)
    table = VersionedTable(spark, out_dir, ["key"])
    table.commit(create_key_value_dataframe(spark, (1, "a"), (2, "a"), (3, "a")))
    table.commit(
        create_key_value_dataframe(spark, (1, "b"), (4, "b")),
        create_dataframe(spark, [(2,), (3,)], "key int"),
        note=1,
    )
    previous_snapshot = table.read()
    table.commit(create_key_value_dataframe(spark, (1, None), (2, "c")))
    table.commit(create_key_value_dataframe(spark, (4, "d")))
    expected = [(1, None), (2, "c"), (4, "d")]

    reopened = VersionedTable(spark, out_dir)
    assert (reopened.version, reopened.notes) == (4, {"note": 1})
    assert (collect_sorted_rows(reopened.read()), count_layers_read(reopened)) == (
        expected,
        3,
    )
    reopened.compact()
    assert (collect_sorted_rows(reopened.read()), count_layers_read(reopened)) == (
        expected,
        1,
    )
    assert collect_sorted_rows(previous_snapshot) == [(1, "b"), (4, "b")]


def test_keyed_table_auto_compacts_after_repeated_updates(spark, out_dir):
    table = VersionedTable(spark, out_dir, ["key"])
    for version in range(5):
        table.commit(create_key_value_dataframe(spark, (1, str(version))))
    assert (
        collect_sorted_rows(table.read()),
        count_layers_read(table),
        table.version,
    ) == ([(1, "4")], 1, 5)


def test_appended_rows_keep_their_version_across_compaction(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr("starloom.sources.versioned.LAYERS_PER_MERGE", 2)
    table = VersionedTable(spark, out_dir)
    for version in range(1, 6):
        table.commit(create_key_value_dataframe(spark, (version, "")))
    assert count_layers_read(table) == 2
    assert collect_sorted_rows(table.appended_since(3), "key") == [(4,), (5,)]


def test_failed_commit_preserves_previous_version(spark, out_dir):
    table = VersionedTable(spark, out_dir)
    table.commit(spark.range(2), batch=0)
    with pytest.raises(PySparkException):
        table.commit(
            spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull()), batch=1
        )
    for reader in (table, VersionedTable(spark, out_dir)):
        assert collect_sorted_rows(reader.read()) == [(0,), (1,)]
        assert reader.has_batch(0)


def test_reading_table_without_commits_requires_schema(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, out_dir).read()
    assert VersionedTable(
        spark, out_dir, schema=spark.range(1).schema
    ).read().columns == ["id"]


def test_versioned_json_returns_latest_value_and_rejects_conflicting_write(
    spark, out_dir
):
    assert filesystem.VersionedJson(spark, out_dir).latest() is None
    for value in range(10):
        filesystem.VersionedJson(spark, out_dir).append(value)
        assert filesystem.VersionedJson(spark, out_dir).latest() == value

    first_writer = filesystem.VersionedJson(spark, out_dir)
    second_writer = filesystem.VersionedJson(spark, out_dir)
    first_writer.append("first")
    with pytest.raises(Py4JJavaError, match="already exists"):
        second_writer.append("second")
    assert filesystem.VersionedJson(spark, out_dir).latest() == "first"
