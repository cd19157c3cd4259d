"""Predefined queries that run the streaming jobs over a directory of input tables.

Each query replays an input table through its job in several batches, restarting the job between
batches, and returns the resulting table from a scratch lake.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from veleta.schemas import EXTRACTED_AT, WIND
from veleta.sources.inputs import read_hours, read_input, read_metadata
from veleta.sources.lake import Lake
from veleta.streaming import monitors, tables
from veleta.streaming.runner import replay


def stream_ingest_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw hourly table from a stream of forecast responses."""
    lake = Lake.scratch(spark)
    responses = read_input(spark, data_dir, "forecast_responses")
    replay(responses, "fetched_at", partial(tables.start_ingest, lake))
    return lake.raw_hours.read_or_empty()


def stream_wind_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all wind alerts, both active and retracted."""
    lake = Lake.scratch(spark)
    wind_readings = read_hours(spark, data_dir).select(
        "ciudad", "time", WIND, EXTRACTED_AT
    )
    replay(wind_readings, EXTRACTED_AT, partial(monitors.start_wind_alerts, lake))
    return monitors.wind_alerts_table(lake).read_or_empty().drop("fecha")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast service failure metrics over sliding six-hour windows."""
    lake = Lake.scratch(spark)
    statuses = read_input(spark, data_dir, "forecast_responses").select(
        "status", "fetched_at"
    )
    replay(statuses, "fetched_at", partial(monitors.start_fetch_health, lake))
    return monitors.fetch_health_table(lake).read_or_empty()


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uninterrupted polling sessions for each city."""
    lake = Lake.scratch(spark)
    polls = read_hours(spark, data_dir).select("ciudad", EXTRACTED_AT)
    replay(polls, EXTRACTED_AT, partial(monitors.start_feed_sessions, lake))
    return monitors.feed_sessions_table(lake).read_or_empty()
