"""Query entry points that run the data quality reports on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from veleta.plans.backfill import get_backfill_ranges
from veleta.quality import audits, coverage, curation, drift, values
from veleta.sources.inputs import read_hours, read_input, read_locations, read_metadata
from veleta.sources.lake import Lake
from veleta.sources.services import Services


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the raw hourly data before and after filling."""
    return audits.count_missing_values(read_hours(spark, data_dir))


def row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count after each step of stage two."""
    return audits.compute_processing_counts(
        read_hours(spark, data_dir), read_metadata(spark, data_dir)
    )


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether stage one accepts or rejects each forecast run."""
    return audits.audit_forecast_runs(read_input(spark, data_dir, "forecast_responses"))


def metadata_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the metadata join's match status and row counts for each city."""
    return audits.audit_metadata_join(
        read_hours(spark, data_dir), read_metadata(spark, data_dir)
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing hours in each city's time series."""
    return coverage.find_gaps(read_hours(spark, data_dir))


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges to backfill for each listed city."""
    return coverage.find_incomplete_ranges(
        read_hours(spark, data_dir), read_locations(spark, data_dir)
    )


def backfill_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast URL for each backfill range, or the reason it cannot be built."""
    ranges_df = get_backfill_ranges(
        read_hours(spark, data_dir), read_locations(spark, data_dir)
    )
    has_coordinates = col("latitud").isNotNull()
    url = when(
        has_coordinates, Services().forecast_address(col("start_date"), col("end_date"))
    )
    reason = when(~has_coordinates, "no_position").alias("reason")
    return ranges_df.select(
        "nombre", "start_date", "end_date", url.alias("url"), reason
    )


def city_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data freshness and lag for each city."""
    return coverage.compute_freshness(
        read_hours(spark, data_dir), read_locations(spark, data_dir)
    )


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cities and city-hours per day, per week and overall."""
    return coverage.estimate_coverage(read_hours(spark, data_dir))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly temperatures that spike relative to both adjacent hours."""
    return values.find_spikes(read_hours(spark, data_dir))


def stuck_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours in which a feed reports the same temperature."""
    return values.find_stuck_runs(read_hours(spark, data_dir))


def code_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose weather code is inconsistent with their other measures."""
    return values.find_code_contradictions(read_hours(spark, data_dir))


def interpolate_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a regular hourly temperature series with short gaps interpolated."""
    return values.interpolated(read_hours(spark, data_dir))


def curate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the curated hourly table to a temporary lake and read it back."""
    return curation.publish_curated_table(
        Lake.scratch(spark), read_hours(spark, data_dir)
    ).read()


def zero_fill_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily bias introduced by zero-filling missing temperatures."""
    return values.compute_fill_bias(read_hours(spark, data_dir))


def displaced_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measurements that exist only in a superseded version of a record."""
    return values.find_superseded_values(read_hours(spark, data_dir))


def payload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the variables and units returned by the forecast API each day."""
    return drift.profile_hourly_variables(
        read_input(spark, data_dir, "forecast_responses")
    )


def metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each city's geocoder match history, which snapshot overwrites discard."""
    return drift.build_geocoder_history(
        read_input(spark, data_dir, "geocode_responses")
    )
