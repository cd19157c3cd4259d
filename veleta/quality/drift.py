"""Reports on schema drift and value changes in API responses over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    is_variant_null,
    lag,
    max_by,
    min_by,
    schema_of_variant,
    spark_partition_id,
    struct,
    try_element_at,
    try_variant_get,
    when,
)

from veleta.operators import payloads
from veleta.schemas import MEASURES, NO_DATA
from veleta.sources.scratch import materialize


def profile_hourly_variables(
    responses_df: DataFrame, expected_variables: Sequence[str] = MEASURES
) -> DataFrame:
    """Profile the hourly variables received each day, including their units and null counts.

    Response bodies are parsed without a schema so that unexpected keys are reported too.
    """
    parsed_df = payloads.with_parsed_json(
        responses_df.filter(col("status") == payloads.HTTP_OK)
    )
    hourly = try_variant_get("document", "$.hourly", "map<string,variant>")
    units = try_variant_get("document", "$.hourly_units", "map<string,variant>")
    variables_df = parsed_df.select(
        "run_date", units.alias("units"), hourly.alias("hourly")
    ).select("run_date", "units", explode("hourly").alias("variable", "content"))

    unit = try_element_at("units", col("variable"))
    is_string = schema_of_variant(unit) == "STRING"
    unit_text = when(is_string, unit.cast("string")).otherwise(NO_DATA)
    elements = coalesce(try_variant_get("content", "$", "array<variant>"), array())
    return (
        variables_df.withColumns({"unit": unit_text, "elements": elements})
        .groupBy("run_date", "variable", "unit")
        .agg(
            col("variable").isin("time", *expected_variables).alias("expected"),
            count("*").alias("n_answers"),
            F.sum(array_size("elements")).alias("n_values"),
            F.sum(array_size(F.filter("elements", is_variant_null))).alias("n_nulls"),
        )
    )


def build_geocoder_history(responses_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each city's geocoder ID, province and population.

    The data may be heavily skewed toward one city name, so responses are range-partitioned and
    changes are counted within each partition. The per-city window that assigns version numbers
    then only processes one summary row per partition.
    """
    order_columns = ("fetched_at", "response_id")
    tracked_values = struct(
        col("match.id").try_cast("long").alias("geo_id"),
        col("match.admin1").alias("provincia"),
        col("match.population").try_cast("long").alias("poblacion"),
    )
    matched_df = payloads.matched(responses_df.filter(col("nombre").isNotNull()))
    partitioned_df = (
        matched_df.select("nombre", *order_columns, tracked_values.alias("values"))
        .repartitionByRange("nombre", *order_columns)
        .withColumn("range", spark_partition_id())
    )

    partition_window = Window.partitionBy("nombre", "range").orderBy(*order_columns)
    has_changed = col("values") != lag("values").over(partition_window)
    segments_df = materialize(
        partitioned_df.withColumn(
            "changes", count_if(has_changed).over(partition_window)
        )
        .groupBy("nombre", "range", "changes", "values")
        .agg(F.min("fetched_at").alias("valid_from"), count("*").alias("n_answers"))
    )

    city_window = Window.partitionBy("nombre").orderBy("range")
    is_new_version = ~col("opening").eqNullSafe(lag("closing").over(city_window))
    last_version = F.sum(is_new_version.cast("long") + col("changes")).over(city_window)
    version_offsets_df = (
        segments_df.groupBy("nombre", "range")
        .agg(
            min_by("values", "changes").alias("opening"),
            max_by("values", "changes").alias("closing"),
            F.max("changes").alias("changes"),
        )
        .select(
            "nombre", "range", (last_version - col("changes")).alias("first_version")
        )
    )

    versions_df = (
        segments_df.join(version_offsets_df, ["nombre", "range"])
        .groupBy(
            "nombre", (col("first_version") + col("changes")).alias("version"), "values"
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("n_answers").alias("n_answers"),
        )
    )
    valid_to_df = versions_df.select(
        "nombre",
        (col("version") - 1).alias("version"),
        col("valid_from").alias("valid_to"),
    )
    return versions_df.join(valid_to_df, ["nombre", "version"], "left").select(
        "nombre", "version", "values.*", "valid_from", "valid_to", "n_answers"
    )
