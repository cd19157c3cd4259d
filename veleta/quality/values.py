"""Checks for suspect or missing values, and the bias introduced by filling nulls with zero."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from veleta.functions.clock import hour_text
from veleta.functions.numeric import round_float_error
from veleta.functions.weather import null_if_out_of_range
from veleta.operators.series import (
    explode_hour_range,
    find_runs,
    value_at_offset,
    with_window_columns,
    with_next_reading,
)
from veleta.operators.slicing import prepare_for_skew_join
from veleta.operators.versions import (
    get_latest_readings,
    measured,
    select_city_versions,
)
from veleta.schemas import (
    EXTRACTED_AT,
    HUMIDITY,
    MEASURES,
    PRECIPITATION,
    TEMPERATURE,
    WEATHER_CODE,
)

# WMO weather codes for fog and snow, and the lowest code that indicates precipitation.
FOG_CODES = (45, 48)
SNOW_CODES = (71, 73, 75, 77, 85, 86)
MIN_PRECIPITATION_CODE = 50

SPIKE_JUMP_C = 8.0
STUCK_HOURS = 6
MAX_GAP_HOURS = 6


def is_spike(
    prev_temp: Column, temp: Column, next_temp: Column, threshold_c: float
) -> Column:
    """Return whether a temperature is more than `threshold_c` above or below both neighbors."""
    prev_diff = round_float_error(temp - prev_temp)
    next_diff = round_float_error(temp - next_temp)
    is_peak = (prev_diff > threshold_c) & (next_diff > threshold_c)
    return is_peak | (prev_diff < -threshold_c) & (next_diff < -threshold_c)


def find_spikes(raw_df: DataFrame, threshold_c: float = SPIKE_JUMP_C) -> DataFrame:
    """Find temperatures more than `threshold_c` above or below those of both adjacent hours."""
    with_neighbors_df = with_window_columns(
        measured(raw_df, TEMPERATURE),
        lambda window: {
            "temp_before": value_at_offset(TEMPERATURE, -1, window),
            "temp_after": value_at_offset(TEMPERATURE, 1, window),
        },
        behind=1,
        ahead=1,
    )
    temp_cols = map(col, ("temp_before", TEMPERATURE, "temp_after"))
    return with_neighbors_df.filter(is_spike(*temp_cols, threshold_c)).select(
        "ciudad",
        hour_text(col("hour")).alias("time"),
        TEMPERATURE,
        "temp_before",
        "temp_after",
    )


def find_stuck_runs(raw_df: DataFrame, min_hours: int = STUCK_HOURS) -> DataFrame:
    """Find runs of at least `min_hours` consecutive hours with a constant temperature."""
    runs_df = find_runs(
        measured(raw_df, TEMPERATURE), ("ciudad", TEMPERATURE), min_hours=min_hours
    )
    return runs_df.select(
        "ciudad",
        hour_text(col("first_hour")).alias("start_time"),
        hour_text(col("last_hour")).alias("end_time"),
        "n_hours",
        TEMPERATURE,
    )


def find_code_contradictions(
    raw_df: DataFrame, max_snow_temp_c: float = 5.0, min_fog_humidity: float = 80.0
) -> DataFrame:
    """Find readings whose weather code contradicts other measures, and list the violated rules.

    Each value may be valid on its own, so range checks alone would not catch these.
    """
    code = null_if_out_of_range(WEATHER_CODE)
    rain = col(PRECIPITATION)
    rules = {
        "rain_with_dry_code": (code < MIN_PRECIPITATION_CODE) & (rain > 0),
        "wet_code_without_rain": (code >= MIN_PRECIPITATION_CODE) & (rain <= 0),
        "snow_in_warm_air": code.isin(*SNOW_CODES)
        & (col(TEMPERATURE) > max_snow_temp_c),
        "fog_in_dry_air": code.isin(*FOG_CODES) & (col(HUMIDITY) < min_fog_humidity),
    }
    violations = concat_ws(",", *[when(rule, name) for name, rule in rules.items()])
    measure_cols = (WEATHER_CODE, TEMPERATURE, HUMIDITY, PRECIPITATION)
    return (
        get_latest_readings(raw_df, *measure_cols)
        .filter(violations != "")
        .select(
            "ciudad",
            hour_text(col("hour")).alias("time"),
            *measure_cols,
            violations.alias("broken")
        )
    )


def interpolated(raw_df: DataFrame, max_gap_hours: int = MAX_GAP_HOURS) -> DataFrame:
    """Return an hourly temperature series from each city's first measurement to its last.

    Gaps of up to `max_gap_hours` are linearly interpolated, and longer ones stay null.
    `origin` labels each row as measured, interpolated or missing.
    """
    hour = col("hour")
    target_hour = col("at")
    temp = col(TEMPERATURE)
    hours_to_next = col("next.hour") - hour
    intervals_df = with_next_reading(measured(raw_df, TEMPERATURE), TEMPERATURE)
    hourly_df = explode_hour_range(
        intervals_df, hour, coalesce(hour + hours_to_next - 1, hour), "at"
    )

    is_measured = target_hour == hour
    is_short_gap = hours_to_next - 1 <= max_gap_hours
    interpolated_temp = (
        temp + (col("next")[TEMPERATURE] - temp) * (target_hour - hour) / hours_to_next
    )
    origin = (
        when(is_measured, "measured")
        .when(is_short_gap, "interpolated")
        .otherwise("missing")
    )
    return hourly_df.select(
        "ciudad",
        hour_text(target_hour).alias("time"),
        when(is_measured, temp)
        .when(is_short_gap, interpolated_temp)
        .alias(TEMPERATURE),
        origin.alias("origin"),
    )


def compute_fill_bias(raw_df: DataFrame) -> DataFrame:
    """Compute statistics with and without zero-filling for city-days with a null temperature."""
    filled_temp = coalesce(TEMPERATURE, lit(0.0))
    daily_df = (
        get_latest_readings(raw_df, TEMPERATURE, "fecha")
        .groupBy("ciudad", "fecha")
        .agg(
            count("*").alias("n_hours"),
            count_if(col(TEMPERATURE).isNull()).alias("n_missing"),
            avg(filled_temp).alias("mean_filled"),
            F.min(filled_temp).alias("min_filled"),
            F.max(filled_temp).alias("max_filled"),
            avg(TEMPERATURE).alias("mean_measured"),
            F.min(TEMPERATURE).alias("min_measured"),
            F.max(TEMPERATURE).alias("max_measured"),
        )
    )
    return daily_df.filter(col("n_missing") > 0)


def find_superseded_values(raw_df: DataFrame) -> DataFrame:
    """Return the last non-null value of each measure that is null in an hour's latest version.

    Only the few hours where some version has a null measure are aggregated.
    """
    versions_df = select_city_versions(raw_df, *MEASURES)
    has_null_measure = reduce(or_, [col(name).isNull() for name in MEASURES])
    incomplete_keys_df = prepare_for_skew_join(
        versions_df.filter(has_null_measure).select("ciudad", "hour").distinct()
    )

    # Structs compare field by field, so the maximum is the latest version.
    version = struct(EXTRACTED_AT, *MEASURES)
    last_non_null_aggs = [
        F.max(when(col(name).isNotNull(), version)).alias(name) for name in MEASURES
    ]
    hourly_df = (
        versions_df.join(incomplete_keys_df, ["ciudad", "hour"], "left_semi")
        .withColumn("time", hour_text(col("hour")))
        .groupBy("ciudad", "time")
        .agg(F.max(version).alias("latest"), *last_non_null_aggs)
    )

    def build_recovery_struct(name: str) -> Column:
        source_version = col(name)
        recovery_struct = struct(
            lit(name).alias("variable"),
            source_version[name].alias("recovered"),
            source_version[EXTRACTED_AT].alias("recovered_from"),
            col("latest")[EXTRACTED_AT].alias("displaced_at"),
        )
        return when(col("latest")[name].isNull(), recovery_struct)

    recovered_df = hourly_df.select(
        "ciudad", "time", inline(array(*map(build_recovery_struct, MEASURES)))
    )
    return recovered_df.filter(col("recovered").isNotNull())
