"""Shared fixtures. Sample tables are read from the directory set in TEST_DATA_DIR."""

import os
import threading
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import write_inputs
from veleta import Lake
from veleta.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = local_session(
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.stage.maxConsecutiveAttempts": "20",
            # The inputs are tiny, so file I/O and code generation dominate the runtime.
            "spark.default.parallelism": "3",
            "spark.sql.codegen.cache.maxEntries": "3000",
            # The test data includes 2024-03-10 02:00, which falls in this time zone's DST gap.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.build(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shuffles_keep_getting_lost(spark):
    """Simulate executor loss by periodically unregistering all shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        for _ in range(10):
            if stop_event.wait(0.6):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()
