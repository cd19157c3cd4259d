"""Reports across all cities: regional rollups, population exposure and distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    try_divide,
    when,
)

from veleta.functions.clock import hour_text
from veleta.functions.weather import felt_temperature, is_wind_alert
from veleta.operators.enrichment import add_latest_metadata
from veleta.operators.versions import get_latest_readings
from veleta.reports.days import aggregate_city_days
from veleta.schemas import CONTINUOUS_MEASURES, NO_DATA, TEMPERATURE, WIND

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# Gives a quantile rank error of about 0.15%, with a sketch of at most 50 KB.
_SKETCH_SIZE = 2048


def rollup_by_region(raw_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Aggregate daily weather per province, per country and overall.

    Readings are pre-aggregated to city-days before the join, so the rollup needs no distinct count.
    """
    city_days_df = add_latest_metadata(
        aggregate_city_days(raw_df), metadata_df, "pais", "provincia", "poblacion"
    )
    population = when(col("poblacion") > 0, col("poblacion").cast("double"))
    level = (
        when(grouping("pais") == 1, "all")
        .when(grouping("provincia") == 1, "country")
        .otherwise("province")
    )
    group_keys = ["fecha", "pais", "provincia"]
    aggregations = {
        "n_cities": count("*"),
        "n_hours": F.sum("n_hours"),
        "alert_hours": F.sum("alert_hours"),
        "temp_min": F.min("temp_min"),
        "temp_max": F.max("temp_max"),
        "temp_mean": try_divide(F.sum("temp_sum"), F.sum("temp_count")),
        "temp_weighted": try_divide(
            F.sum(population * col("temp_sum")), F.sum(population * col("temp_count"))
        ),
    }
    return (
        city_days_df.fillna(NO_DATA, subset=["pais", "provincia"])
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(
            level.alias("level"),
            *[expr.alias(name) for name, expr in aggregations.items()],
        )
        .select("fecha", "level", "pais", "provincia", *aggregations)
    )


def compute_population_exposure(raw_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Count cities and people under a wind alert or a sub-zero apparent temperature, per hour."""
    readings_df = add_latest_metadata(
        get_latest_readings(raw_df, TEMPERATURE, WIND), metadata_df, "poblacion"
    )
    is_alert = is_wind_alert(WIND)
    is_freezing = felt_temperature(col(TEMPERATURE), col(WIND)) < 0

    def sum_population(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("poblacion"))), lit(0))

    return (
        readings_df.groupBy("hour")
        .agg(
            hour_text(col("hour")).alias("time"),
            count("*").alias("n_cities"),
            count_if(is_alert).alias("alert_cities"),
            count_if(is_freezing).alias("freezing_cities"),
            sum_population(lit(True)).alias("people"),
            sum_population(is_alert).alias("alert_people"),
            sum_population(is_freezing).alias("freezing_people"),
        )
        .drop("hour")
    )


def estimate_quantiles(
    raw_df: DataFrame, variables: Sequence[str] = CONTINUOUS_MEASURES
) -> DataFrame:
    """Estimate daily and overall quantiles per measure; each estimate is an observed value.

    Tasks build one KLL sketch per day, so only sketches are shuffled. The overall quantiles
    come from merging the daily sketches.
    """
    daily_sketches_df = (
        get_latest_readings(raw_df, *variables, "fecha")
        .groupBy("fecha")
        .agg(
            *[
                kll_sketch_agg_double(name, _SKETCH_SIZE).alias(name)
                for name in variables
            ]
        )
        .unpivot("fecha", list(variables), "variable", "sketch")
    )
    periods = explode(array("fecha", lit("all"))).alias("fecha")
    merged_sketch = kll_merge_agg_double("sketch", _SKETCH_SIZE)
    get_value_count = kll_sketch_get_n_double
    return (
        daily_sketches_df.filter(get_value_count("sketch") > 0)
        .select(periods, "variable", "sketch")
        .groupBy("fecha", "variable")
        .agg(
            get_value_count(merged_sketch).alias("n"),
            *[
                kll_sketch_get_quantile_double(merged_sketch, lit(fraction)).alias(name)
                for name, fraction in QUANTILES.items()
            ],
        )
    )
