"""Validate and parse JSON responses from the forecast and geocoding APIs.

`from_json` is too permissive for validation: it accepts trailing text after the object, and cannot
distinguish a missing array from a null or mistyped one. Responses are therefore validated as
VARIANT, which preserves their structure, and parsed with an explicit schema in the same pass.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    forall,
    from_json,
    get,
    inline,
    lit,
    schema_of_variant,
    substring,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DecimalType, StructType

from veleta.functions.clock import extract_date, extract_hour, is_minute_text
from veleta.schemas import (
    DOUBLE,
    EXTRACTED_AT,
    MEASURES,
    NO_DATA,
    RAW_METADATA,
    TEXT,
    struct,
)

HTTP_OK = 200
EXCERPT_LENGTH = 200

# A decimal type also parses integers written as 80.0 or 8e1.
_INTEGER_DECIMAL = DecimalType(19, 0)

# Maps each metadata column to its JSON key and type in a geocoder match.
MATCH_FIELDS = {
    "geo_id": ("id", _INTEGER_DECIMAL),
    "geo_nombre": ("name", TEXT),
    "latitud": ("latitude", DOUBLE),
    "longitud": ("longitude", DOUBLE),
    "elevacion_m": ("elevation", DOUBLE),
    "pais": ("country", TEXT),
    "codigo_pais": ("country_code", TEXT),
    "provincia": ("admin1", TEXT),
    "zona_horaria": ("timezone", TEXT),
    "poblacion": ("population", _INTEGER_DECIMAL),
}

GEOCODE_BODY_SCHEMA = struct(results=ArrayType(struct(**dict(MATCH_FIELDS.values()))))

_NUMERIC_ARRAY_PATTERN = r"^ARRAY<(VOID|BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))>$"


def forecast_body_schema(variables: Sequence[str] = MEASURES) -> StructType:
    """Return the read schema for a forecast response: parallel arrays under `hourly`."""
    arrays = dict.fromkeys(variables, ArrayType(DOUBLE))
    return struct(hourly=struct(time=ArrayType(TEXT), **arrays))


def _with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown through `value`, which would re-evaluate it for every reference."""
    return explode(array(value))


def with_parsed_json(responses: DataFrame) -> DataFrame:
    """Add `document`: the body as VARIANT, or null unless it is exactly one JSON object."""
    # The parser stops after the first value. To force it to consume the whole body, wrap the body
    # in an array that ends with a sentinel the body cannot itself contain.
    sentinel = xxhash64("body")
    wrapped = concat(lit("["), "body", lit(","), sentinel.cast("string"), lit("]"))
    is_complete = try_variant_get("_parsed", "$[1]", "long") == sentinel
    is_object = col("body").rlike(r"\A\s*\{")
    document = when(
        is_complete & is_object, try_variant_get("_parsed", "$[0]", "variant")
    )
    parsed = responses.withColumn("_parsed", try_parse_json(wrapped))
    return parsed.withColumn("document", _with_pushdown_barrier(document)).drop(
        "_parsed"
    )


def _response_error_reason() -> Column:
    return (
        when(col("status").isNull(), "no_answer")
        .when(col("status") != HTTP_OK, "http_status")
        .when(col("document").isNull(), "bad_json")
    )


def validate_forecasts(
    responses: DataFrame, variables: Sequence[str] = MEASURES
) -> DataFrame:
    """Add the parsed `hourly` arrays and `reason`: the first validation error, or null if valid.

    `body` is truncated to an excerpt for the failure report.
    """
    schema_columns = [
        schema_of_variant(
            try_variant_get("document", f"$.hourly.{key}", "variant")
        ).alias(key)
        for key in ("time", *variables)
    ]
    field_types = col("_shapes")
    hourly = col("hourly")

    # Evaluates to null for a missing variable, which is not treated as an error.
    def is_invalid_array(key: str) -> Column:
        return ~field_types[key].rlike(_NUMERIC_ARRAY_PATTERN) | (
            array_size(hourly[key]) != array_size(hourly["time"])
        )

    reason = (
        _response_error_reason()
        .when(
            field_types["time"].isNull() | ~field_types["time"].startswith("ARRAY"),
            "no_time",
        )
        .when(reduce(or_, map(is_invalid_array, variables)), "bad_arrays")
        .when(~forall(hourly["time"], is_minute_text), "bad_time")
    )
    arrays = from_json("body", forecast_body_schema(variables))["hourly"]
    return (
        with_parsed_json(responses)
        .withColumns({"_shapes": F.struct(*schema_columns), "hourly": arrays})
        .select(
            *responses.columns, "hourly", _with_pushdown_barrier(reason).alias("reason")
        )
        .withColumn("body", substring("body", 1, EXCERPT_LENGTH))
    )


def _build_failure_report(
    validated: DataFrame, endpoint: str, run_column: str
) -> DataFrame:
    return validated.filter(col("reason").isNotNull()).select(
        lit(endpoint).alias("endpoint"),
        col(run_column).cast("string").alias("run"),
        "response_id",
        concat(lit(f"{endpoint}/"), coalesce("nombre", lit(NO_DATA))).alias("context"),
        "status",
        "reason",
        substring("body", 1, EXCERPT_LENGTH).alias("excerpt"),
    )


def build_forecast_failure_report(validated: DataFrame) -> DataFrame:
    """Build the failure report from the output of `validate_forecasts`."""
    return _build_failure_report(validated, "forecast", "run_id")


def get_failed_forecasts(
    responses: DataFrame, variables: Sequence[str] = MEASURES
) -> DataFrame:
    """Return invalid forecast responses, each with its first validation error."""
    return build_forecast_failure_report(validate_forecasts(responses, variables))


def good_forecasts(
    responses: DataFrame, variables: Sequence[str] = MEASURES
) -> DataFrame:
    """Return responses that pass `validate_forecasts`, even if others in the same run failed."""
    return validate_forecasts(responses, variables).filter(col("reason").isNull())


def get_failed_geocodes(responses: DataFrame) -> DataFrame:
    """Return invalid geocoder responses. A response with no match is not a failure."""
    validated = with_parsed_json(responses).withColumn(
        "reason", _response_error_reason()
    )
    return _build_failure_report(validated, "geocoding", "run_date")


def explode_hours(
    responses: DataFrame, variables: Sequence[str] = MEASURES
) -> DataFrame:
    """Explode valid `validate_forecasts` rows into `time` and the variables, one row per index."""
    # A missing variable becomes an empty array, which `arrays_zip` pads with nulls.
    arrays = [coalesce(col("hourly")[name], array()).alias(name) for name in variables]
    exploded = inline(arrays_zip(col("hourly.time").alias("time"), *arrays))
    return responses.select("*", exploded).drop("hourly", "body", "reason")


def add_provenance(hours: DataFrame) -> DataFrame:
    """Rename the request's name and fetch time to the city and extraction time columns."""
    return hours.withColumnsRenamed({"nombre": "ciudad", "fetched_at": EXTRACTED_AT})


def add_partition_keys(hours: DataFrame) -> DataFrame:
    """Add `fecha` and `hora`, the date and two-digit hour of `time`."""
    return hours.withColumns(
        {"fecha": extract_date("time"), "hora": extract_hour("time")}
    )


def hourly_rows(responses: DataFrame, variables: Sequence[str] = MEASURES) -> DataFrame:
    """Convert valid `validate_forecasts` rows to raw hourly rows, keeping the response metadata.

    The coordinates come from the request; those in the body refer to the API's grid.
    """
    return add_partition_keys(add_provenance(explode_hours(responses, variables)))


def with_first_match(responses: DataFrame) -> DataFrame:
    """Return valid geocoder responses with their first `match`, or null if there is none.

    The lookup is by name only, so the first match may be a distant place with the same name.
    """
    valid_responses = with_parsed_json(responses).filter(
        _response_error_reason().isNull()
    )
    first_match = get(from_json("body", GEOCODE_BODY_SCHEMA)["results"], 0)
    return valid_responses.withColumn(
        "match", _with_pushdown_barrier(first_match)
    ).drop("document", "body")


def matched(responses: DataFrame) -> DataFrame:
    """Return valid geocoder responses that have a match."""
    return with_first_match(responses).filter(col("match").isNotNull())


def to_metadata_rows(matches: DataFrame) -> DataFrame:
    """Convert matched responses to metadata table rows. Missing keys become null."""
    attributes = [
        col("match")[key].try_cast(RAW_METADATA[column].dataType).alias(column)
        for column, (key, _) in MATCH_FIELDS.items()
    ]
    return matches.select(
        col("nombre").alias("ciudad_nombre"),
        *attributes,
        col("fetched_at").alias(EXTRACTED_AT),
    )
