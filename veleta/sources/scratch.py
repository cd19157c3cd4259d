"""Scratch storage for intermediate results, in a shared directory that survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from veleta.session import is_local
from veleta.sources import files

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_session_dirs: dict[tuple[str, str], str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_step_scratch_paths: ContextVar[list[str]] = ContextVar("paths_of_step")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode has a default."""
    sc = spark.sparkContext
    if shared_dir := spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir():
        return shared_dir
    if is_local(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {SHARED_DIR_SETTING} to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Allocate a unique path in the shared directory, deleted when the application exits."""
    shared_dir = get_shared_dir(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _session_dirs:
        _session_dirs[cache_key] = files.create_session_dir(spark, shared_dir)
    path = files.new_temp_path(_session_dirs[cache_key], prefix)
    _step_scratch_paths.get([]).append(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This truncates the lineage, keeps generated IDs stable and gives the optimizer accurate sizes.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path, compression="zstd")
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files of `materialize` results that will not be read again."""
    for df in dfs:
        files.delete_temp_path(df.sparkSession, _materialized_paths.pop(df))


def materialize_step(step: Callable[..., DataFrame], *args) -> DataFrame:
    """Materialize the result of `step`, then delete the intermediate scratch files it created."""
    token = _step_scratch_paths.set(scratch_paths := [])
    try:
        df = step(*args)
    finally:
        _step_scratch_paths.reset(token)
    materialized_df = materialize(df)
    for path in filter(files.is_own, scratch_paths):
        files.delete_temp_path(df.sparkSession, path)
    return materialized_df


def materialize_with_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows, or those matching `condition`, in one pass."""
    observation = Observation()
    count_expr = count("*") if condition is None else count_if(condition)
    materialized_df = materialize(rows.observe(observation, count_expr.alias("rows")))
    return materialized_df, observation.get["rows"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a `with` block. Lost partitions are recomputed from lineage."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
