"""Tests for scratch storage and caching of intermediate results."""

from types import SimpleNamespace

import pytest
from pyspark import StorageLevel

from veleta import Lake
from veleta.sources import files
from veleta.sources.scratch import (
    cached,
    materialize,
    materialize_with_count,
    materialize_step,
    release,
    get_shared_dir,
)


def make_fake_session(master, **settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_tables_and_lakes_use_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df, count = materialize_with_count(spark.range(10))
    assert count == 10
    assert all(checkpoint_dir in path for path in materialized_df.inputFiles())
    assert Lake.scratch(spark).root.startswith(checkpoint_dir)
    assert Lake.scratch(spark).root != Lake.scratch(spark).root


def test_release_deletes_materialized_files(spark):
    materialized_df = materialize(spark.range(10))
    paths = materialized_df.inputFiles()
    release(materialized_df)
    assert paths and not any(files.exists(spark, path) for path in paths)


def test_materialize_step_deletes_only_intermediate_files(spark):
    input_df = materialize(spark.range(10))
    intermediate_paths = []

    def duplicate_rows(df):
        release(materialize(df))
        copy_df = materialize(df)
        intermediate_paths.extend(copy_df.inputFiles())
        return df.union(copy_df)

    assert (materialize_step(duplicate_rows, input_df).count(), input_df.count()) == (
        20,
        10,
    )
    assert intermediate_paths and not any(
        files.exists(spark, path) for path in intermediate_paths
    )


def test_shared_dir_never_falls_back_to_local_disk_on_cluster():
    assert (
        get_shared_dir(make_fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:/x"}))
        == "hdfs:/x"
    )
    assert get_shared_dir(make_fake_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("yarn"))


def test_nested_cache_context_preserves_outer_cache(spark):
    with cached(spark.range(17)) as df:
        with cached(df.select("id")):
            pass
        assert df.storageLevel != StorageLevel.NONE
    assert df.storageLevel == StorageLevel.NONE


def test_missing_or_partially_written_marker_reads_as_empty(spark, tmp_path):
    marker_path = tmp_path / "note"
    assert files.read_marker(spark, str(marker_path)) == ""
    files.write_marker(spark, str(marker_path), "año")
    assert files.read_marker(spark, str(marker_path)) == "año"
    (tmp_path / "cut").write_text("a")
    assert files.read_marker(spark, str(tmp_path / "cut")) == ""
