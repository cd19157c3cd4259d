"""Hourly time series reports per city: episodes, rolling windows, normals and anomalies."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    percentile,
    stddev_samp,
    struct,
    try_divide,
)

from veleta.functions.clock import HOURS_PER_DAY, to_epoch_day, hour_text
from veleta.functions.numeric import truncated, round_float_error
from veleta.functions.weather import is_wind_alert
from veleta.operators.series import find_runs, value_at_offset, with_window_columns
from veleta.operators.versions import get_latest_readings, measured
from veleta.schemas import PRECIPITATION, TEMPERATURE, WEATHER_CODE, WIND


def find_wind_episodes(raw_df: DataFrame) -> DataFrame:
    """Find runs of consecutive wind alert hours, with the peak speed and when it first occurred."""
    alerts_df = get_latest_readings(raw_df, WIND).filter(is_wind_alert(WIND))
    peak_sort_key = struct(col(WIND).alias("kmh"), (-col("hour")).alias("earliness"))
    episodes_df = find_runs(
        alerts_df.withColumn("peak", peak_sort_key), totals={"peak": F.max}
    )
    return episodes_df.select(
        "ciudad",
        hour_text(col("first_hour")).alias("start_time"),
        hour_text(col("last_hour")).alias("end_time"),
        "n_hours",
        col("peak.kmh").alias("peak_kmh"),
        hour_text(-col("peak.earliness")).alias("peak_time"),
    )


def find_rain_events(raw_df: DataFrame, max_hours_apart: int = 6) -> DataFrame:
    """Sessionize wet hours into rain events, with totals and the time since the previous event."""
    rain = col(PRECIPITATION)
    wet_hours_df = get_latest_readings(raw_df, PRECIPITATION).filter(rain > 0)
    events_df = find_runs(
        wet_hours_df.withColumns({"total_mm": rain, "peak_mm": rain}),
        totals={"total_mm": F.sum, "peak_mm": F.max},
        max_step=max_hours_apart,
    )
    # Window partitions stay small: events are hours apart, so a city has at most a few per day.
    previous_end = lag("last_hour").over(
        Window.partitionBy("ciudad").orderBy("first_hour")
    )
    return events_df.select(
        "ciudad",
        hour_text(col("first_hour")).alias("start_time"),
        hour_text(col("last_hour")).alias("end_time"),
        col("n_hours").alias("wet_hours"),
        "total_mm",
        "peak_mm",
        (col("first_hour") - previous_end).alias("hours_since_previous"),
    )


def compute_rolling_24h(raw_df: DataFrame) -> DataFrame:
    """Compute trailing 24-hour aggregates and the 24-hour temperature change for each reading."""

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rangeBetween(1 - HOURS_PER_DAY, 0)
        return {
            "n_hours": count("*").over(trailing_window),
            "rain_24h": F.sum(PRECIPITATION).over(trailing_window),
            "temp_mean_24h": avg(TEMPERATURE).over(trailing_window),
            "wind_max_24h": F.max(WIND).over(trailing_window),
            "temp_change_24h": col(TEMPERATURE)
            - value_at_offset(TEMPERATURE, -HOURS_PER_DAY, window),
        }

    readings_df = get_latest_readings(raw_df, TEMPERATURE, WIND, PRECIPITATION)
    return with_window_columns(
        readings_df, build_rolling_columns, behind=HOURS_PER_DAY
    ).select(
        "ciudad",
        hour_text(col("hour")).alias("time"),
        "n_hours",
        "rain_24h",
        "temp_mean_24h",
        "wind_max_24h",
        "temp_change_24h",
    )


def compute_hourly_normals(raw_df: DataFrame) -> DataFrame:
    """Compute temperature mean, standard deviation and percentiles per city and hour of day.

    Each group has one value per calendar day, so exact percentiles are cheap to compute.
    """
    deciles = percentile(TEMPERATURE, [0.1, 0.5, 0.9])
    return (
        measured(raw_df, TEMPERATURE, "hora")
        .repartition("ciudad", "hora")
        .groupBy("ciudad", "hora")
        .agg(
            count("*").alias("n"),
            avg(TEMPERATURE).alias("temp_mean"),
            stddev_samp(TEMPERATURE).alias("temp_sd"),
            deciles[0].alias("temp_p10"),
            deciles[1].alias("temp_p50"),
            deciles[2].alias("temp_p90"),
        )
    )


def find_anomalies(
    raw_df: DataFrame,
    baseline_days: int = 14,
    min_samples: int = 7,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Find temperatures whose absolute z-score exceeds `z_threshold`.

    The baseline is the same city and hour of day over the preceding `baseline_days` days.
    """
    same_hour_window = Window.partitionBy("ciudad", "hora").orderBy("day")
    baseline_window = same_hour_window.rangeBetween(-baseline_days, -1)
    with_baseline_df = (
        measured(raw_df, TEMPERATURE, "fecha", "hora")
        .withColumn("day", to_epoch_day(col("fecha")))
        .withColumns(
            {
                "n_baseline": count("*").over(baseline_window),
                "baseline_mean": avg(TEMPERATURE).over(baseline_window),
                "baseline_sd": stddev_samp(TEMPERATURE).over(baseline_window),
            }
        )
    )
    # A constant baseline has a standard deviation of exactly zero, so the z-score is null.
    z_score = try_divide(col(TEMPERATURE) - col("baseline_mean"), col("baseline_sd"))
    is_anomaly = (col("n_baseline") >= min_samples) & (
        F.abs(round_float_error(z_score)) > z_threshold
    )
    return with_baseline_df.filter(is_anomaly).select(
        "ciudad",
        hour_text(col("hour")).alias("time"),
        TEMPERATURE,
        "n_baseline",
        "baseline_mean",
        "baseline_sd",
        z_score.alias("z"),
    )


def compute_code_transitions(raw_df: DataFrame) -> DataFrame:
    """Compute hour-to-hour transition counts and probabilities between weather codes."""
    codes_df = measured(raw_df, WEATHER_CODE).withColumn(
        "from_code", truncated(WEATHER_CODE)
    )
    transitions_df = with_window_columns(
        codes_df,
        lambda window: {"to_code": value_at_offset("from_code", 1, window)},
        ahead=1,
    )
    counts_df = (
        transitions_df.dropna(subset=["from_code", "to_code"])
        .groupBy("from_code", "to_code")
        .agg(count("*").alias("n"))
    )
    from_code_total = F.sum("n").over(Window.partitionBy("from_code"))
    return counts_df.withColumn("probability", col("n") / from_code_total)
