"""Query entry points that run each model on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from veleta.models import analogs, lapse_rate, patterns, prediction
from veleta.sources.inputs import read_hours, read_metadata

# Train/test split: predictive models train on earlier dates and are tested from this date onwards.
CUTOFF = "2024-03-25"


def fit_lapse_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each day's rate of temperature decrease with elevation and latitude."""
    return lapse_rate.fit_daily_lapse_rates(
        read_hours(spark, data_dir), read_metadata(spark, data_dir)
    )


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cities into five climate zones."""
    return patterns.cluster_climate_zones(read_hours(spark, data_dir))


def daily_curve_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three principal components of the daily temperature curves."""
    return patterns.compute_curve_pca(read_hours(spark, data_dir))


def unusual_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every city-day by how anomalous it is for that city."""
    return patterns.rank_anomalous_days(read_hours(spark, data_dir))


def approx_analog_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five earlier city-days most similar to each city's latest complete day."""
    return analogs.find_analog_days(read_hours(spark, data_dir))


def predict_next_day_temperature(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Return day-ahead temperature predictions with the actual values."""
    return prediction.held_out(
        prediction.TemperatureModel, read_hours(spark, data_dir), cutoff
    )


def predict_wind_alert(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Return the probability of a wind alert three hours ahead, with the actual outcome."""
    return prediction.held_out(
        prediction.WindAlertModel, read_hours(spark, data_dir), cutoff
    )


def impute_weather_code(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Impute missing weather codes, and predict held-out known codes for evaluation."""
    return prediction.held_out(
        prediction.WeatherCodeModel, read_hours(spark, data_dir), cutoff
    )
