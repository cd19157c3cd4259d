"""A quality-controlled hourly table for use cases where zero-filled processed data would mislead."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last, when

from veleta.functions.clock import hour_text, parse_timestamp_ntz
from veleta.functions.weather import null_if_out_of_range
from veleta.operators.series import value_at_offset, with_window_columns
from veleta.operators.versions import select_city_versions
from veleta.quality.values import MAX_GAP_HOURS, SPIKE_JUMP_C, STUCK_HOURS, is_spike
from veleta.schemas import DOUBLE, EXTRACTED_AT, MEASURES, TEMPERATURE, TEXT, struct
from veleta.sources.lake import Lake
from veleta.sources.table import Table

CURATED_HOURS = struct(
    ciudad=TEXT, time=TEXT, **dict.fromkeys(MEASURES, DOUBLE), temp_flag=TEXT
)


def publish_curated_table(lake: Lake, raw_df: DataFrame | None = None) -> Table:
    """Overwrite and return the curated table. `raw_df` defaults to the lake's raw hourly data."""
    table = lake.table("curated/clima_horario", CURATED_HOURS)
    table.overwrite(
        build_curated_hours(lake.raw_hours.read() if raw_df is None else raw_df)
    )
    return table


def build_curated_hours(
    raw_df: DataFrame,
    spike_threshold_c: float = SPIKE_JUMP_C,
    stuck_hours: int = STUCK_HOURS,
    max_gap_hours: int = MAX_GAP_HOURS,
) -> DataFrame:
    """Return one row per non-null city and stored hour, with each measure's latest in-range value.

    `temp_flag` is "missing", "spike", "stuck" or "good". Temperatures not flagged "good" are
    linearly interpolated between the nearest good readings if the gap is at most `max_gap_hours`,
    and set to null otherwise. Values are never zero-filled.
    """
    hour = col("hour")
    temp_c = col(TEMPERATURE)
    is_good = col("temp_flag") == "good"

    def get_latest_valid_value(measure: str) -> Column:
        version = F.struct("fetched", col(measure).alias("value"))
        return F.max(when(null_if_out_of_range(measure).isNotNull(), version))[
            "value"
        ].alias(measure)

    def detect_constant_runs(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rangeBetween(1 - stuck_hours, 0)
        is_full = count(temp_c).over(trailing_window) == stuck_hours
        is_constant = F.min(temp_c).over(trailing_window) == F.max(temp_c).over(
            trailing_window
        )
        return {"ends_repeat": is_full & is_constant}

    def flag_temperatures(window: WindowSpec) -> dict[str, Column]:
        prev_temp = value_at_offset(temp_c, -1, window)
        next_temp = value_at_offset(temp_c, 1, window)
        return {
            "temp_flag": when(temp_c.isNull(), "missing")
            .when(is_spike(prev_temp, temp_c, next_temp, spike_threshold_c), "spike")
            .when(
                F.max("ends_repeat").over(window.rangeBetween(0, stuck_hours - 1)),
                "stuck",
            )
            .otherwise("good")
        }

    def find_interpolation_bounds(window: WindowSpec) -> dict[str, Column]:
        good_reading = when(is_good, F.struct(hour, temp_c))
        last_good = last(good_reading, ignorenulls=True)
        return {
            "left": last_good.over(window),
            "right": last_good.over(window.orderBy(hour.desc())),
        }

    hourly_df = (
        select_city_versions(raw_df, *MEASURES)
        .withColumn("fetched", parse_timestamp_ntz(col(EXTRACTED_AT)))
        .groupBy("ciudad", "hour")
        .agg(*map(get_latest_valid_value, MEASURES))
    )
    context_hours = max_gap_hours + stuck_hours
    flagged_df = with_window_columns(
        hourly_df,
        detect_constant_runs,
        flag_temperatures,
        find_interpolation_bounds,
        behind=context_hours,
        ahead=context_hours,
    )
    left, right = col("left"), col("right")
    span_hours = right.hour - left.hour
    temp_delta = right[TEMPERATURE] - left[TEMPERATURE]
    interpolated_temp = left[TEMPERATURE] + temp_delta * (hour - left.hour) / span_hours
    curated_temp = when(is_good, temp_c).when(
        span_hours - 1 <= max_gap_hours, interpolated_temp
    )
    curated_df = flagged_df.withColumns(
        {"time": hour_text(hour), TEMPERATURE: curated_temp}
    )
    return curated_df.select(*CURATED_HOURS.names)
