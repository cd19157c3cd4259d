"""Size input splits and shuffle partitions so that each task can sort its hourly rows in memory.

An hourly row takes about 5 bytes on disk and about 250 in a sort, so Spark's default 128 MB split
would expand to gigabytes and spill to disk. Split size is configured on the session that opens
the files, so they are read in a separate session to leave the caller's config unchanged.
The same applies to the number of shuffle partitions, which has to scale with the input.
"""

import math
from collections.abc import Mapping
from contextlib import suppress
from weakref import WeakKeyDictionary

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SPLIT_BYTES = 6 << 20

# A split contains whole row groups, so row groups must be smaller than the split size.
ROW_GROUP_BYTES = SPLIT_BYTES // 2

# Approximate ratio of a split's shuffle size to its size on disk.
SHUFFLE_GROWTH = 5

# Beyond this many partitions, shuffle blocks become too small to fetch efficiently.
MAX_SHUFFLE_PARTITIONS = 20_000

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

_reader_sessions: WeakKeyDictionary[
    SparkSession, tuple[dict[str, str], SparkSession]
] = WeakKeyDictionary()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of `spark`, overridden by `settings`."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(settings)
    ).items() - session.conf.getAll.items():
        # Spark rejects changes to application-wide configs, which already apply to every session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


def get_reader_session(spark: SparkSession) -> SparkSession:
    """Return a cached clone of `spark` configured to read files in small splits."""
    reader_conf = spark.conf.getAll | {
        "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
        "spark.sql.files.openCostInBytes": str(SPLIT_BYTES // 128),
    }
    cached_conf, session = _reader_sessions.get(spark, (None, None))
    if cached_conf != reader_conf:
        session = clone_session(spark, reader_conf)
        _reader_sessions[spark] = reader_conf, session
    return session


def bind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind a DataFrame that was read in another session to `spark`."""
    if rows.sparkSession is spark:
        return rows
    return spark.range(1).select().limit(0).unionByName(rows, allowMissingColumns=True)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of a DataFrame's inputs in bytes, ignoring those of unknown size."""
    if rows.isStreaming:
        return 0
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    inputs = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    sizes = [int(str(leaf.stats().sizeInBytes())) for leaf in inputs.values()]
    default_size = _get_setting_bytes(rows.sparkSession, "spark.sql.defaultSizeInBytes")
    return sum(size for size in sizes if size != default_size)


def with_scaled_shuffle_partitions(rows: DataFrame) -> DataFrame:
    """Scale the shuffles in this plan and downstream to about one input split per task.

    If the input is too large for its session's config, the DataFrame is rebound to a clone.
    """
    spark = rows.sparkSession
    num_splits = math.ceil(estimate_input_bytes(rows) / SPLIT_BYTES)
    num_partitions = spark.conf.get(
        _INITIAL_PARTITIONS_SETTING, None
    ) or spark.conf.get("spark.sql.shuffle.partitions")
    if num_splits <= min(int(num_partitions), spark.sparkContext.defaultParallelism):
        return rows
    settings = {
        _INITIAL_PARTITIONS_SETTING: str(
            max(int(num_partitions), min(num_splits, MAX_SHUFFLE_PARTITIONS))
        ),
        _PARTITION_SIZE_SETTING: str(
            min(
                _get_setting_bytes(spark, _PARTITION_SIZE_SETTING),
                SHUFFLE_GROWTH * SPLIT_BYTES,
            )
        ),
    }
    return bind_to_session(clone_session(spark, settings), rows)


def _get_setting_bytes(spark: SparkSession, key: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )
