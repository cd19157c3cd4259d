"""Standalone queries for each step of the two pipeline stages, for inspecting intermediate data.

All queries are read-only.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from veleta.operators import cleaning, enrichment, payloads
from veleta.schemas import EXTRACTED_AT, HOUR_KEY, MEASURES
from veleta.sources.inputs import read_hours, read_input, read_metadata


def _load_decoded_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    responses_df = read_input(spark, data_dir, "forecast_responses")
    return payloads.explode_hours(payloads.good_forecasts(responses_df))


def _load_geocode_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.matched(read_input(spark, data_dir, "geocode_responses"))


def _load_derived_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.derive(dedup_keep_last(spark, data_dir))


def check_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recorded response that would cause its run to be rejected, with the reason."""
    failed_forecasts_df = payloads.get_failed_forecasts(
        read_input(spark, data_dir, "forecast_responses")
    )
    failed_geocodes_df = payloads.get_failed_geocodes(
        read_input(spark, data_dir, "geocode_responses")
    )
    return failed_forecasts_df.union(failed_geocodes_df).drop("run")


def explode_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the parallel arrays of each valid forecast response into one row per hour."""
    return _load_decoded_hours(spark, data_dir).select("response_id", "time", *MEASURES)


def stamp_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city, requested coordinates and extraction time of each decoded hourly record."""
    hourly_df = payloads.add_provenance(_load_decoded_hours(spark, data_dir))
    return hourly_df.select(
        "response_id", "time", "ciudad", "latitud", "longitud", EXTRACTED_AT
    )


def partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition keys of each decoded hourly record."""
    hourly_df = payloads.add_partition_keys(_load_decoded_hours(spark, data_dir))
    return hourly_df.select("response_id", "time", "fecha", "hora")


def drop_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geocoding responses that have at least one match."""
    return _load_geocode_matches(spark, data_dir).select(
        "response_id", "run_date", "nombre", "fetched_at"
    )


def first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked match in each geocoding response."""
    return _load_geocode_matches(spark, data_dir).select(
        "response_id",
        "nombre",
        col("match.id").try_cast("long").alias("geo_id"),
        col("match.name").alias("geo_nombre"),
    )


def flatten_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the first match of each geocoding response into a metadata row."""
    return payloads.to_metadata_rows(_load_geocode_matches(spark, data_dir))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union two batches with different weather variables by column name."""
    table_names = ("clima_lote", "clima_variante")
    return cleaning.union_by_name(
        read_input(spark, data_dir, name) for name in table_names
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw hourly columns to match the processed schema."""
    return cleaning.rename(read_hours(spark, data_dir))


def fill_numeric_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the renamed hourly records with missing numeric values filled with 0."""
    return cleaning.fill_numbers(rename_columns(spark, data_dir))


def fill_text_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the renamed hourly records with missing numeric and string values filled."""
    return cleaning.fill_text(fill_numeric_nulls(spark, data_dir))


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each city and hour, with missing values filled."""
    return enrichment.get_latest_hourly_records(read_hours(spark, data_dir))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the time of each deduplicated record as a timestamp without time zone."""
    return cleaning.parse_time(dedup_keep_last(spark, data_dir))


def format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the time of each deduplicated record as the string stored in the processed table."""
    return cleaning.format_time(parse_timestamp(spark, data_dir))


def cast_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate humidity and weather code to integers in the deduplicated records."""
    return cleaning.truncate(dedup_keep_last(spark, data_dir))


def temperature_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature and temperature category of each hourly record."""
    return _load_derived_hours(spark, data_dir).select(
        *HOUR_KEY, "temperatura_c", "temperatura_categoria"
    )


def wind_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wind speed and wind alert flag of each hourly record."""
    return _load_derived_hours(spark, data_dir).select(
        *HOUR_KEY, "viento_kmh", "alerta_viento"
    )


def wind_chill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature, wind speed and apparent temperature of each hourly record."""
    columns = ("temperatura_c", "viento_kmh", "sensacion_termica_c")
    return _load_derived_hours(spark, data_dir).select(*HOUR_KEY, *columns)


def enrich_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed hourly records enriched with city metadata."""
    metadata_df = read_metadata(spark, data_dir)
    return enrichment.build_processed_hours(
        dedup_keep_last(spark, data_dir), metadata_df
    )
