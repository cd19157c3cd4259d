"""Query entry points for the data lake jobs.

Each query reads a directory of input tables, writes to its own temporary lake and returns the
result read back from that lake. The inputs are never modified.
"""

from contextlib import suppress
from datetime import datetime

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veleta.functions.clock import extract_date
from veleta.operators.enrichment import processed_hours
from veleta.plans import backfill, incremental
from veleta.plans.polling import RUN_SIZE, Poll
from veleta.schemas import DAY_KEY
from veleta.sources.inputs import read_hours, read_input, read_locations, read_metadata
from veleta.sources.lake import BY_DATE, DAILY_SUMMARY, PROCESSED_HOURS, Lake
from veleta.sources.queries import RUN_DATE
from veleta.sources.scratch import materialize
from veleta.sources.services import Services
from veleta.sources.transport import ReplayTransport


class _InjectedFailure(Exception):
    """Raised to interrupt a job at its worst-case failure point when testing recovery."""


def _inject_failure(_progress: object) -> None:
    raise _InjectedFailure


def _read_raw_layer(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_hours(spark, data_dir), read_metadata(spark, data_dir)


def _create_replay_transport(spark: SparkSession, data_dir: str) -> ReplayTransport:
    return ReplayTransport.of_forecasts(
        read_input(spark, data_dir, "forecast_responses")
    )


def poll_to_lake(
    spark: SparkSession,
    data_dir: str,
    run_date: str = RUN_DATE,
    run_size: int = RUN_SIZE,
) -> DataFrame:
    """Ingest one day of recorded responses in small batches and return each request's outcome."""
    poll = Poll(Lake.scratch(spark), Services(), run_date, run_size)
    return poll.load_forecasts(
        read_locations(spark, data_dir), _create_replay_transport(spark, data_dir)
    )


def upsert_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recorded responses by city name and return each metadata row with its change type."""
    lake = Lake.scratch(spark)
    lake.raw_metadata.append(read_metadata(spark, data_dir))
    changes = incremental.merge_metadata(
        lake, read_input(spark, data_dir, "geocode_responses")
    )
    return incremental.with_change_type(
        lake.raw_metadata.read(), changes, ["ciudad_nombre"]
    )
