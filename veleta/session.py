"""Local-mode SparkSession helpers. On a cluster, pass your existing session to the library."""

import os

from pyspark.sql import SparkSession


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def local_session(
    cores: int | None = None, memory: str = "4g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a local session on `cores` threads (default: all); `settings` override defaults."""
    cores = cores or os.cpu_count() or 1
    defaults = {
        "spark.driver.memory": memory,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        # Hourly rows compress to a few bytes each, so even small inputs are worth splitting.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # In local mode, listing directories on the driver is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        # Recording the call site of every expression makes building a plan several times slower.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("veleta")
    return builder.config(map=defaults | (settings or {})).getOrCreate()
