"""Backfill the raw history by refetching incomplete days and appending their missing hours."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, sequence, when

from veleta.functions.clock import HOURS_PER_DAY, to_epoch_day, format_epoch_day
from veleta.operators import payloads
from veleta.plans.extraction import quarantine
from veleta.plans.polling import Poll
from veleta.quality.coverage import find_incomplete_ranges
from veleta.schemas import LOCATIONS
from veleta.sources.lake import Lake
from veleta.sources.scratch import materialize
from veleta.sources.services import Services, filter_with_coordinates
from veleta.sources.table import collect_distinct_dates
from veleta.sources.transport import Transport
from veleta.spatial.places import valid_places

log = logging.getLogger(__name__)

_DAY_KEY = ["nombre", "fecha"]


def get_backfill_ranges(raw_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Return each location's incomplete date ranges with its coordinates, or nulls if it has none."""
    return find_incomplete_ranges(raw_df, locations_df).join(
        valid_places(locations_df), "nombre", "left"
    )


def backfill(
    lake: Lake,
    locations_df: DataFrame,
    transport: Transport,
    services: Services = Services(),
) -> DataFrame:
    """Refetch every incomplete day for the given locations and append the missing hours.

    Each response is handled independently and existing rows never change, so reruns are idempotent.
    Returns each day's `hours_before` and `hours_after`, and its `outcome`: "no_position",
    "no_answer", "failed" for an invalid response, "partial" or "repaired".
    """
    table = lake.raw_hours
    table.recover()
    day_range = sequence(to_epoch_day(col("start_date")), to_epoch_day(col("end_date")))
    incomplete_days_df = materialize(
        get_backfill_ranges(table.read_or_empty(), locations_df)
        .withColumn("day", explode(day_range))
        .select(*LOCATIONS.names, format_epoch_day(col("day")).alias("fecha"))
    )
    dates = collect_distinct_dates(incomplete_days_df)
    date_col = col("fecha")

    def read_stored_hours() -> DataFrame:
        hourly_df = table.read_dates(dates).select(
            col("ciudad").alias("nombre"), "fecha", "time"
        )
        return materialize(
            hourly_df.distinct().join(incomplete_days_df, _DAY_KEY, "left_semi")
        )

    url = services.forecast_address(date_col, date_col, lake.variables)
    requests_df = (
        filter_with_coordinates(incomplete_days_df)
        .withColumn("url", url)
        .withColumnRenamed("fecha", "run_date")
    )
    responses_df = Poll(lake, services, services.today(), run_size=1).answers_to(
        requests_df, transport
    )
    validated_df = materialize(
        payloads.validate_forecasts(responses_df, lake.variables)
    )
    quarantine(lake, payloads.build_forecast_failure_report(validated_df))

    existing_df = read_stored_hours()
    fetched_df = payloads.hourly_rows(
        validated_df.filter(col("reason").isNull()), lake.variables
    )
    missing_df = fetched_df.filter(date_col == col("run_date")).join(
        existing_df.withColumnRenamed("nombre", "ciudad"),
        ["ciudad", "fecha", "time"],
        "left_anti",
    )
    added_count = table.append(missing_df.select(*table.schema.names))
    log.info("Added %d missing rows to %s", added_count, table.path)

    def count_hours_per_day(hourly_df: DataFrame, output_col: str) -> DataFrame:
        return hourly_df.groupBy(*_DAY_KEY).agg(count("*").alias(output_col))

    outcome = (
        when(col("latitud").isNull(), "no_position")
        .when(col("status").isNull(), "no_answer")
        .when(col("reason").isNotNull(), "failed")
        .when(col("hours_after") < HOURS_PER_DAY, "partial")
        .otherwise("repaired")
    )
    response_status_df = validated_df.select(
        "nombre", col("run_date").alias("fecha"), "status", "reason"
    )
    return (
        incomplete_days_df.join(response_status_df, _DAY_KEY, "left")
        .join(count_hours_per_day(existing_df, "hours_before"), _DAY_KEY, "left")
        .join(count_hours_per_day(read_stored_hours(), "hours_after"), _DAY_KEY, "left")
        .fillna(0, subset=["hours_before", "hours_after"])
        .select(*_DAY_KEY, outcome.alias("outcome"), "hours_before", "hours_after")
    )
