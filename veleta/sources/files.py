"""File utilities built on the Hadoop FileSystem API, so they work with any URI Spark can read."""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession

# Temporary paths allocated by this process. No other path is ever deleted.
_owned_paths: set[str] = set()


def _get_hadoop_path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def find_first_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the first data file, relative to `folder`, or None if there is none.

    The search is depth-first and stops at the first match without listing the rest of the table.
    """
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return None
    for entry in fs.listStatus(hadoop_path):
        name = entry.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if entry.isFile():
            return name
        if nested_path := find_first_data_file(spark, f"{folder}/{name}"):
            return f"{name}/{nested_path}"
    return None


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, relative to `folder`."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    matches = [entry.getPath().toString() for entry in fs.globStatus(hadoop_path)]
    return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in matches]


def move_all(spark: SparkSession, folder: str, moves: Iterable[Sequence[str]]) -> None:
    """Rename each source to its target in order; both are relative to `folder`.

    A move is skipped if its source is missing or its target exists, so the call can be retried.
    """
    (fs, _), path_cls = _get_fs_and_path(spark, folder), _get_hadoop_path_class(spark)
    for source, target in moves:
        source_path = path_cls(f"{folder}/{source}")
        target_path = path_cls(f"{folder}/{target}")
        if fs.exists(source_path) and not fs.exists(target_path):
            fs.mkdirs(target_path.getParent())
            if not fs.rename(source_path, target_path):
                raise OSError(f"Could not move {source} to {target} in {folder}")


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the line written by `write_marker`, or "" if the file is missing or incomplete."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        text = bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
    return text[:-1] if text.endswith("\n") else ""


def write_marker(spark: SparkSession, path: str, line: str) -> None:
    """Write a single-line marker file for a later process to read."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(f"{line}\n".encode())
    finally:
        stream.close()


def ensure_dir(spark: SparkSession, path: str) -> str:
    """Create a directory if needed and return its fully qualified path, including the scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def new_temp_path(parent: str, prefix: str) -> str:
    """Allocate a unique path under `parent` that this process can pass to `delete_temp_path`."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    _owned_paths.add(path)
    return path


def is_own(path: str) -> bool:
    """Return whether `path` was allocated by `new_temp_path` and has not been deleted."""
    return path in _owned_paths


def delete_temp_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a path from `new_temp_path`. Raise ValueError for any other path."""
    if not is_own(path):
        raise ValueError(f"{path} was not made by this process")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)
    _owned_paths.remove(path)


def create_session_dir(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory under `parent` that is deleted when the application exits."""
    path = new_temp_path(parent, "veleta")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
