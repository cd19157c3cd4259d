"""Daily, weekly and monthly reports per city.

Unlike the processed tables, these reports exclude nulls instead of filling them with zero.
Window functions here run over daily rows, so a partition has at most 366 rows per city and year.
"""

import zoneinfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    col,
    convert_timezone,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    lit,
    row_number,
    split,
    struct,
    trunc,
    try_divide,
    try_make_timestamp,
    when,
)

from veleta.functions.clock import as_timestamp, to_epoch_day, hour_text
from veleta.functions.numeric import truncated, round_float_error
from veleta.functions.weather import COLD, MILD, WARM, is_wind_alert, temperature_band
from veleta.operators.versions import (
    get_latest_metadata,
    get_latest_readings,
    measured,
    top_n_per_key,
)
from veleta.schemas import PRECIPITATION, TEMPERATURE, WEATHER_CODE, WIND

# Stored times are in UTC-3; the Etc/GMT zone names use the opposite sign.
REQUEST_UTC_OFFSET = -3
REQUEST_ZONE = "Etc/GMT+3"

# A day with fewer temperature readings may be missing its high or low.
MIN_HOURS_PER_DAY = 18


def aggregate_city_days(raw_df: DataFrame) -> DataFrame:
    """Compute counts, sums and extremes per `ciudad` and `fecha` for use in coarser rollups."""
    return (
        get_latest_readings(raw_df, TEMPERATURE, WIND, PRECIPITATION, "fecha")
        .groupBy("ciudad", "fecha")
        .agg(
            count("*").alias("n_hours"),
            F.min(TEMPERATURE).alias("temp_min"),
            F.max(TEMPERATURE).alias("temp_max"),
            F.sum(TEMPERATURE).alias("temp_sum"),
            count(TEMPERATURE).alias("temp_count"),
            F.max(WIND).alias("wind_max"),
            F.sum(PRECIPITATION).alias("rain_total"),
            count_if(is_wind_alert(WIND)).alias("alert_hours"),
        )
    )


def summarize_weeks_and_months(raw_df: DataFrame) -> DataFrame:
    """Summarize each city's weather by week (starting on Monday) and by month."""
    date = col("fecha").cast("date")
    period_starts = create_map(
        lit("week"), trunc(date, "week"), lit("month"), trunc(date, "month")
    )
    return (
        aggregate_city_days(raw_df)
        .select("*", explode(period_starts).alias("period", "period_start"))
        .groupBy("ciudad", "period", "period_start")
        .agg(
            count("*").alias("n_days"),
            F.sum("n_hours").alias("n_hours"),
            F.min("temp_min").alias("temp_min"),
            F.max("temp_max").alias("temp_max"),
            try_divide(F.sum("temp_sum"), F.sum("temp_count")).alias("temp_mean"),
            F.max("wind_max").alias("wind_max"),
            F.sum("rain_total").alias("rain_total"),
            F.sum("alert_hours").alias("alert_hours"),
        )
        .withColumn("period_start", col("period_start").cast("string"))
    )


def summarize_local_days(raw_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Summarize each city by local date, using the request time zone if its own is unknown."""
    timezones_df = (
        get_latest_metadata(metadata_df)
        .filter(_is_valid_timezone(col("zona_horaria")))
        .select(col("ciudad_nombre").alias("ciudad"), col("zona_horaria").alias("zone"))
    )
    utc_hour = col("hour") - REQUEST_UTC_OFFSET
    local_ts = convert_timezone(lit("UTC"), col("zone"), as_timestamp(utc_hour))
    return (
        get_latest_readings(raw_df, TEMPERATURE, PRECIPITATION)
        .join(timezones_df, "ciudad", "left")
        .fillna({"zone": REQUEST_ZONE})
        .groupBy("ciudad", local_ts.cast("date").alias("local_date"), "zone")
        .agg(
            hour_text(F.min(utc_hour)).alias("first_utc"),
            count("*").alias("n_hours"),
            F.min(TEMPERATURE).alias("temp_min"),
            F.max(TEMPERATURE).alias("temp_max"),
            F.sum(PRECIPITATION).alias("rain_total"),
        )
        .withColumn("local_date", col("local_date").cast("string"))
    )


def summarize_daily_conditions(raw_df: DataFrame) -> DataFrame:
    """Summarize each city-day: hours per band, most frequent and worst codes, and warmest hour."""
    temp, code = col(TEMPERATURE), col("code")
    band = when(temp.isNotNull(), temperature_band(temp))
    band_conditions = {
        "hours_frio": band == COLD,
        "hours_templado": band == MILD,
        "hours_calido": band == WARM,
        "hours_unknown": temp.isNull(),
    }
    warmest_sort_key = when(temp.isNotNull(), struct(-temp, "hora"))
    per_code_df = (
        get_latest_readings(raw_df, TEMPERATURE, WEATHER_CODE, "fecha", "hora")
        .repartition("ciudad", "fecha")
        .groupBy("ciudad", "fecha", truncated(WEATHER_CODE).alias("code"))
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in band_conditions.items()
            ],
            count(WEATHER_CODE).alias("n_coded"),
            F.min(warmest_sort_key).alias("warmest"),
        )
    )
    return per_code_df.groupBy("ciudad", "fecha").agg(
        *[F.sum(name).alias(name) for name in band_conditions],
        F.max(struct("n_coded", code))["code"].alias("main_code"),
        F.max(code).alias("worst_code"),
        F.min("warmest")["hora"].alias("warmest_hora"),
    )


def rank_daily_extremes(raw_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's hottest, coldest, windiest and wettest cities, breaking ties by name."""
    scores_df = aggregate_city_days(raw_df).unpivot(
        ["ciudad", "fecha"],
        [
            col("temp_max").alias("hottest"),
            col("temp_min").alias("coldest"),
            col("wind_max").alias("windiest"),
            round_float_error(col("rain_total")).alias("wettest"),
        ],
        "metric",
        "score",
    )
    score = col("score")
    most_extreme_first = when(col("metric") == "coldest", score).otherwise(-score)
    ranked_df = top_n_per_key(
        scores_df.filter(score.isNotNull()),
        keys=("fecha", "metric"),
        order=(most_extreme_first, "ciudad"),
        count=top_n,
        rank="place",
    )
    return ranked_df.select("fecha", "metric", "place", "ciudad", score)


def compute_degree_days(raw_df: DataFrame, base_c: float = 18.0) -> DataFrame:
    """Compute heating and cooling degree days from the daily midrange, with running totals."""
    midrange = (col("low") + col("high")) / 2
    heating = greatest(base_c - midrange, lit(0.0))
    cooling = greatest(midrange - base_c, lit(0.0))
    cumulative_window = Window.partitionBy("ciudad").orderBy("fecha")
    return _get_days_with_min_coverage(raw_df).select(
        "ciudad",
        "fecha",
        midrange.alias("temp_mid"),
        heating.alias("heating"),
        cooling.alias("cooling"),
        F.sum(heating).over(cumulative_window).alias("heating_to_date"),
        F.sum(cooling).over(cumulative_window).alias("cooling_to_date"),
    )


def find_warm_spells(
    raw_df: DataFrame, percentile: int = 80, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive days with highs above a percentile of the city's daily highs."""
    city_window = Window.partitionBy("ciudad")
    rank = row_number().over(city_window.orderBy("high"))
    is_threshold = rank == ceil(count("*").over(city_window) * percentile / 100)
    warm_days_df = (
        _get_days_with_min_coverage(raw_df)
        .withColumn("threshold", when(is_threshold, col("high")))
        .withColumn("threshold", F.max("threshold").over(city_window))
        .filter(col("high") > col("threshold"))
    )
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    run_id = to_epoch_day(col("fecha")) - row_number().over(
        city_window.orderBy("fecha")
    )
    return (
        warm_days_df.withColumn("run", run_id)
        .groupBy("ciudad", "run")
        .agg(
            F.min("fecha").alias("start_date"),
            F.max("fecha").alias("end_date"),
            count("*").alias("n_days"),
            F.max("threshold").alias("threshold"),
            F.max("high").alias("peak_temp"),
        )
        .filter(col("n_days") >= min_days)
        .drop("run")
    )


def _get_days_with_min_coverage(raw_df: DataFrame) -> DataFrame:
    daily_df = (
        measured(raw_df, TEMPERATURE, "fecha")
        .groupBy("ciudad", "fecha")
        .agg(
            count("*").alias("n_hours"),
            F.min(TEMPERATURE).alias("low"),
            F.max(TEMPERATURE).alias("high"),
        )
    )
    return daily_df.filter(col("n_hours") >= MIN_HOURS_PER_DAY)


def _is_valid_timezone(zone: Column) -> Column:
    """Return whether `zone` is an IANA time zone name that Spark supports.

    Spark alone would also accept offsets and abbreviations such as "+03:00" or "PST".
    """
    sample_ts_parts = [lit(part) for part in (2000, 1, 1, 0, 0, 0)]
    is_supported = try_make_timestamp(*sample_ts_parts, zone).isNotNull()
    iana_names = split(lit(" ".join(sorted(zoneinfo.available_timezones()))), " ")
    return array_contains(iana_names, zone) & is_supported
