"""Helpers for starting streaming queries and replaying stored tables as streams."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, when
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from veleta.functions.clock import hour_number
from veleta.operators.slicing import build_range_predicates
from veleta.sources import files
from veleta.sources.lake import Lake
from veleta.sources.scratch import new_scratch_path
from veleta.sources.splits import ROW_GROUP_BYTES, get_reader_session

MAX_BYTES_PER_TRIGGER = 16 << 30


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    batch_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream Parquet files from `folder` and its subdirectories using the given schema.

    Each micro-batch is limited to `batch_bytes` but always includes at least one file. Remaining
    files are deferred to later batches.
    """
    # By default Spark would ignore a file that is a week older than the newest it has seen.
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
    reader = get_reader_session(spark).readStream.schema(schema).options(**options)
    return _bind_to_session(reader.parquet(folder, recursiveFileLookup=True), spark)


def start(
    df: DataFrame,
    lake: Lake,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its ID, checkpointing in the lake under `name`.

    If the trigger interval `every` is set (e.g. "5 minutes"), the query runs until stopped.
    Otherwise it terminates after processing all available data. The last batch may be reprocessed
    after a restart, so `process_batch` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", lake.stream_progress(name))
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def with_isolated_session(
    df: DataFrame, conf_overrides: Mapping[str, str]
) -> DataFrame:
    """Bind `df` to a copy of its session, so that `conf_overrides` do not affect other jobs."""
    spark = df.sparkSession
    session = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in (inherited_conf | dict(conf_overrides)).items():
        session.conf.set(key, value)
    return _bind_to_session(df, session)


def _bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    spark = df.sparkSession
    view_name = f"veleta_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def replay(
    df: DataFrame,
    arrival_col: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay `df` through a streaming query in batches ordered by the ISO timestamp `arrival_col`.

    The query is restarted for each batch, so it must resume from its persisted state.
    """
    spark = df.sparkSession
    predicates = build_range_predicates(df, hour_number(arrival_col), num_batches)
    if not predicates:
        return
    replay_dir = new_scratch_path(spark, "deliveries")
    batch_index = coalesce(
        *[when(predicate, index) for index, predicate in enumerate(predicates)]
    )
    writer = df.withColumn("delivery", batch_index).write.partitionBy("delivery")
    writer.option("parquet.block.size", ROW_GROUP_BYTES).option("compression", "zstd")
    writer.parquet(f"{replay_dir}/outbox")
    for index in range(len(predicates)):
        files.move_all(
            spark, replay_dir, [(f"outbox/delivery={index}", f"inbox/{index}")]
        )
        start_query(
            read_parquet_stream(spark, f"{replay_dir}/inbox", df.schema)
        ).awaitTermination()
