"""Deduplicate raw hourly records and enrich them with derived columns and city metadata."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, nullif, rint, row_number, when

from veleta.functions.weather import felt_temperature, is_wind_alert, temperature_band
from veleta.operators.cleaning import (
    clean,
    format_time,
    is_missing,
    parse_time,
    truncate,
)
from veleta.operators.versions import (
    keep_latest_summing,
    get_latest_metadata,
    reduce_hours_colocated,
)
from veleta.schemas import EXACT_COLUMNS, HOUR_KEY

CITY_ATTRIBUTES = ("elevacion_m", "provincia", "zona_horaria", "poblacion")

# Metric columns added by `tallied_hours`; summing them gives the row and null counts for the input.
METRIC_NAMES = (
    "hourly_rows_read",
    "nulls_found",
    "nulls_remaining",
    "rows_before_join",
)


def derive(hours: DataFrame) -> DataFrame:
    """Add the temperature band, wind alert and apparent temperature columns."""
    celsius = col("temperatura_c")
    kmh = col("viento_kmh")
    return hours.withColumns(
        {
            "temperatura_categoria": temperature_band(celsius),
            "alerta_viento": is_wind_alert(kmh),
            "sensacion_termica_c": felt_temperature(celsius, kmh),
        }
    )


def add_metadata(
    hours: DataFrame, metadata: DataFrame, attributes: Sequence[str] = CITY_ATTRIBUTES
) -> DataFrame:
    """Left-join city attributes by exact name. Duplicate names in `metadata` fan out the rows.

    There is no broadcast hint because the dimension grows with the number of places. Spark
    broadcasts it while it is under the session's threshold, and otherwise shuffles and splits
    skewed partitions.
    """
    cities = metadata.select("ciudad_nombre", *attributes)
    join_condition = col("city").eqNullSafe(col("ciudad_nombre"))
    return hours.join(cities, join_condition, "left").drop("ciudad_nombre")


def add_latest_metadata(
    df: DataFrame, metadata: DataFrame, *attributes: str
) -> DataFrame:
    """Left-join attributes from the latest metadata for each `ciudad`, without fan-out."""
    cities = get_latest_metadata(metadata).select(
        col("ciudad_nombre").alias("ciudad"), *attributes
    )
    return df.join(cities, "ciudad", "left")


def get_latest_hourly_records(raw: DataFrame) -> DataFrame:
    """Return the latest cleaned record for each city and hour.

    Nulls are filled before deduplication: a missing temperature counts as 0 °C, and a newer
    row with missing values replaces an older complete one.
    """
    return reduce_hours_colocated(clean(raw), HOUR_KEY)


def with_exact_values(latest: DataFrame) -> DataFrame:
    """Copy the fractional values that `build_processed_hours` truncates, as they can break ties."""
    return latest.withColumns(
        {
            exact_name: nullif(col(name), rint(name))
            for name, exact_name in EXACT_COLUMNS.items()
        }
    )


def build_processed_hours(
    latest: DataFrame, metadata: DataFrame, attributes: Sequence[str] = CITY_ATTRIBUTES
) -> DataFrame:
    """Build processed hourly rows by casting types, joining metadata and adding derived columns."""
    # Derive columns after the join, which shuffles the hourly rows when the metadata is large.
    hours = (
        latest.transform(parse_time)
        .transform(truncate)
        .transform(add_metadata, metadata, attributes)
        .transform(derive)
        .transform(format_time)
    )
    return hours.select(
        *[name for name in hours.columns if name not in attributes], *attributes
    )


def processed_hours(raw: DataFrame, metadata: DataFrame) -> DataFrame:
    """Build the processed hourly table. Despite its name, `time_utc` is the request's local time."""
    return build_processed_hours(get_latest_hourly_records(raw), metadata)


def exact_hours(raw: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return `processed_hours` with the untruncated value columns, as stored in the table."""
    return build_processed_hours(
        with_exact_values(get_latest_hourly_records(raw)), metadata
    )


def tallied_hours(raw: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return `exact_hours` with the per-row metric columns in `METRIC_NAMES`.

    Counters in earlier stages would double-count whenever Spark reruns one of their tasks.
    """

    def count_missing(df: DataFrame) -> Column:
        return sum(is_missing(field).cast("long") for field in df.schema)

    rows_read, nulls_found, nulls_remaining, rows_before_join = METRIC_NAMES
    filled = clean(
        raw.withColumns({rows_read: lit(1), nulls_found: count_missing(raw)})
    )
    versions = filled.withColumn(nulls_remaining, count_missing(filled))
    reducer = partial(
        keep_latest_summing, amounts=(rows_read, nulls_found, nulls_remaining)
    )
    latest = reduce_hours_colocated(versions, HOUR_KEY, reducer)
    match_number = row_number().over(
        Window.partitionBy("ciudad_nombre").orderBy("ciudad_nombre")
    )
    hours = build_processed_hours(
        with_exact_values(latest).withColumn(rows_before_join, lit(1)),
        metadata.withColumn("_match", match_number),
        (*CITY_ATTRIBUTES, "_match"),
    )
    # If the join fans out a row, keep its metrics only on the first match to avoid double-counting.
    metrics = {
        name: when(col("_match") > 1, 0).otherwise(col(name)) for name in METRIC_NAMES
    }
    return hours.withColumns(metrics).drop("_match")
