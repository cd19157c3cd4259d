"""Hourly coverage and per-city freshness reports for the raw table.

These reports do not depend on any particular version of an hourly record, so they skip
deduplication. Their windows run over daily rows, at most 366 per city per year.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_prepend,
    arrays_zip,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    getbit,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    sequence,
    transform,
    trunc,
    when,
    xxhash64,
)

from veleta.functions.clock import (
    HOURS_PER_DAY,
    extract_date,
    to_epoch_day,
    format_epoch_day,
    hour_number,
    hour_text,
)
from veleta.operators.series import build_hour_bitmaps
from veleta.schemas import EXTRACTED_AT

# 2^14 registers give a standard error of 0.8% in a sketch of 8 KB.
_SKETCH_BITS = 14


def find_gaps(raw_df: DataFrame) -> DataFrame:
    """Return each range of missing hours between two recorded hours of a city."""
    hour_offsets = sequence(lit(0), lit(HOURS_PER_DAY - 1))
    present_offsets = F.filter(
        hour_offsets, lambda offset: getbit(col("present"), offset) == 1
    )
    epoch_hours = transform(
        present_offsets, lambda offset: col("day") * HOURS_PER_DAY + offset
    )
    prev_last_hour = lag(array_max("hours")).over(
        Window.partitionBy("ciudad").orderBy("day")
    )
    hour_pairs_df = (
        build_hour_bitmaps(_drop_null_cities(raw_df))
        .withColumn("hours", epoch_hours)
        .withColumn("previous", array_prepend("hours", prev_last_hour))
        .select(
            "ciudad", inline(arrays_zip("previous", "hours")).alias("before", "after")
        )
    )
    prev_hour = col("before")
    next_hour = col("after")
    return hour_pairs_df.filter(next_hour - prev_hour > 1).select(
        "ciudad",
        hour_text(prev_hour + 1).alias("gap_start"),
        hour_text(next_hour - 1).alias("gap_end"),
        (next_hour - prev_hour - 1).alias("n_hours"),
    )


def find_incomplete_ranges(raw_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Return each listed city's ranges of days with missing hours, within the table's date range.

    Ranges are derived from the gaps between complete days, which avoids a date spine per city.
    """
    first_day = raw_df.agg(to_epoch_day(F.min("fecha"))).scalar()
    last_day = raw_df.agg(to_epoch_day(F.max("fecha"))).scalar()
    cities_df = _get_distinct_city_names(locations_df)
    daily_counts_df = (
        build_hour_bitmaps(raw_df, "fecha")
        .join(cities_df, "ciudad", "left_semi")
        .groupBy("ciudad", to_epoch_day(col("fecha")).alias("day"))
        .agg(F.sum(bit_count("present")).alias("n_hours"))
    )
    # Complete sentinel days just before and after the table's dates bound the first and last ranges.
    sentinels_df = cities_df.withColumn(
        "ends", array(first_day - 1, last_day + 1)
    ).select(
        "ciudad", explode("ends").alias("day"), lit(HOURS_PER_DAY).alias("n_hours")
    )

    day = col("day")
    city_window = Window.partitionBy("ciudad").orderBy("day")
    is_complete = col("n_hours") >= HOURS_PER_DAY
    cumulative_partial_hours = F.sum(
        when(is_complete, 0).otherwise(col("n_hours"))
    ).over(city_window)
    ranges_df = (
        daily_counts_df.unionByName(sentinels_df)
        .withColumn("partial_hours", cumulative_partial_hours)
        .filter(is_complete)
        .withColumns(
            {
                "n_days": day - lag(day).over(city_window) - 1,
                "n_stored": col("partial_hours")
                - lag("partial_hours").over(city_window),
            }
        )
    )
    n_days = col("n_days")
    return ranges_df.filter(n_days > 0).select(
        col("ciudad").alias("nombre"),
        format_epoch_day(day - n_days).alias("start_date"),
        format_epoch_day(day - 1).alias("end_date"),
        n_days,
        (n_days * HOURS_PER_DAY - col("n_stored")).alias("missing_hours"),
    )


def compute_freshness(
    raw_df: DataFrame, locations_df: DataFrame, stale_threshold_hours: int = 24
) -> DataFrame:
    """Report freshness, extraction count and late-arriving rows for each listed or stored city."""
    extractions_df = (
        _drop_null_cities(raw_df)
        .groupBy("ciudad", EXTRACTED_AT)
        .agg(
            F.max(hour_number("time")).alias("last_hour"),
            count_if(extract_date(EXTRACTED_AT) > col("fecha")).alias("late_rows"),
        )
    )
    city_stats_df = extractions_df.groupBy("ciudad").agg(
        F.max("last_hour").alias("last_hour"),
        F.max(EXTRACTED_AT).alias("last_extraction"),
        count("*").alias("n_extractions"),
        F.sum("late_rows").alias("late_rows"),
    )
    listed_cities_df = _get_distinct_city_names(locations_df).withColumn(
        "listed", lit(True)
    )
    latest_hour = raw_df.agg(hour_number(F.max("time"))).scalar()
    state = (
        when(col("listed").isNull(), "unlisted")
        .when(col("last_hour").isNull(), "never")
        .when(col("hours_behind") >= stale_threshold_hours, "stale")
        .otherwise("fresh")
    )
    return (
        city_stats_df.join(listed_cities_df, "ciudad", "full")
        .withColumn("hours_behind", latest_hour - col("last_hour"))
        .fillna(0, subset=["n_extractions", "late_rows"])
        .select(
            "ciudad",
            state.alias("state"),
            hour_text(col("last_hour")).alias("last_time"),
            "last_extraction",
            "hours_behind",
            "n_extractions",
            "late_rows",
        )
    )


def estimate_coverage(raw_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct cities and city-hours per day, per week and overall.

    The table is scanned once to build daily HyperLogLog sketches, which are merged for longer periods.
    """

    def build_sketch(*columns: str) -> Column:
        # Hash first, because a sketch accepts only one column and would ignore an empty city name.
        return hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS)

    daily_sketches_df = (
        _drop_null_cities(raw_df)
        .groupBy("fecha")
        .agg(
            count("*").alias("n_rows"),
            build_sketch("ciudad").alias("cities"),
            build_sketch("ciudad", "time").alias("city_hours"),
        )
    )
    date = col("fecha").cast("date")
    period_starts = create_map(
        lit("day"), date, lit("week"), trunc(date, "week"), lit("all"), lit(None)
    )
    return (
        daily_sketches_df.select("*", explode(period_starts).alias("period", "start"))
        .groupBy("period", "start")
        .agg(
            coalesce(col("start").cast("string"), F.min("fecha")).alias("period_start"),
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("cities")).alias("n_cities"),
            hll_sketch_estimate(hll_union_agg("city_hours")).alias("n_city_hours"),
        )
        .drop("start")
    )


def _drop_null_cities(df: DataFrame) -> DataFrame:
    return df.filter(col("ciudad").isNotNull())


def _get_distinct_city_names(locations_df: DataFrame) -> DataFrame:
    return _drop_null_cities(
        locations_df.select(col("nombre").alias("ciudad"))
    ).distinct()
