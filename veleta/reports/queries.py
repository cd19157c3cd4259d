"""Query entry points that build the weather reports from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from veleta.reports import days, hours, network
from veleta.sources.inputs import read_hours, read_metadata


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly and monthly summaries per city."""
    return days.summarize_weeks_and_months(read_hours(spark, data_dir))


def local_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily summaries in each city's local time zone."""
    return days.summarize_local_days(
        read_hours(spark, data_dir), read_metadata(spark, data_dir)
    )


def daily_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature bands, weather codes and the warmest hour per city and day."""
    return days.summarize_daily_conditions(read_hours(spark, data_dir))


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten hottest, coldest, windiest and wettest cities."""
    return days.rank_daily_extremes(read_hours(spark, data_dir))


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heating and cooling degree days, with running totals."""
    return days.compute_degree_days(read_hours(spark, data_dir))


def warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of days with highs above the 80th percentile of the city's daily highs."""
    return days.find_warm_spells(read_hours(spark, data_dir))


def wind_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive hours under a wind alert."""
    return hours.find_wind_episodes(read_hours(spark, data_dir))


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours with precipitation grouped into rain events."""
    return hours.find_rain_events(read_hours(spark, data_dir))


def rolling_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 24-hour rain, temperature and wind aggregates for each reading."""
    return hours.compute_rolling_24h(read_hours(spark, data_dir))


def hourly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature normals per city and hour of day."""
    return hours.compute_hourly_normals(read_hours(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature outliers relative to the same hour of day over the previous two weeks."""
    return hours.find_anomalies(read_hours(spark, data_dir))


def weather_code_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hour-to-hour transition probabilities between weather codes."""
    return hours.compute_code_transitions(read_hours(spark, data_dir))


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily weather aggregates per province, per country and overall."""
    return network.rollup_by_region(
        read_hours(spark, data_dir), read_metadata(spark, data_dir)
    )


def population_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population exposed to wind alerts or freezing conditions per hour."""
    return network.compute_population_exposure(
        read_hours(spark, data_dir), read_metadata(spark, data_dir)
    )


def approx_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily and overall quantiles of each measure across all cities."""
    return network.estimate_quantiles(read_hours(spark, data_dir))
