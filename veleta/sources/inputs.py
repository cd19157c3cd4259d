"""Input readers for the built-in queries, from Parquet exports or the root of a Parquet lake."""

from pyspark.sql import DataFrame, SparkSession

from veleta import schemas
from veleta.sources import files, lake
from veleta.sources.splits import bind_to_session, get_reader_session

INPUT_SCHEMAS = {
    "ciudades": schemas.LOCATIONS,
    "forecast_responses": schemas.FORECAST_RESPONSES,
    "geocode_responses": schemas.GEOCODE_RESPONSES,
    "clima_horario": schemas.RAW_HOURS,
    "clima_lote": schemas.RAW_HOURS,
    # This batch is fetched with different variables, so its schema is read from the files.
    "clima_variante": None,
    "ciudades_metadata": schemas.RAW_METADATA,
}

# Paths of the inputs available in a lake, relative to its root.
_LAKE_PATHS = {
    "forecast_responses": f"{lake.FORECAST_ANSWERS}/[!_]*",
    "geocode_responses": f"{lake.GEOCODE_ANSWERS}/[!_]*",
    "clima_horario": lake.RAW_HOURS,
    "ciudades_metadata": lake.RAW_METADATA,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema, falling back to the lake table."""
    path = f"{data_dir}/{name}.parquet"
    if name in _LAKE_PATHS and not files.exists(spark, path):
        path = f"{data_dir}/{_LAKE_PATHS[name]}"
    schema = INPUT_SCHEMAS[name]
    if schema is None:
        return spark.read.parquet(path)
    session = get_reader_session(spark) if schema == schemas.RAW_HOURS else spark
    return bind_to_session(
        spark, session.read.schema(schema).parquet(path).select(*schema.names)
    )


def read_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw hourly history."""
    return read_input(spark, data_dir, "clima_horario")


def read_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the city metadata snapshot."""
    return read_input(spark, data_dir, "ciudades_metadata")


def read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the locations to poll."""
    return read_input(spark, data_dir, "ciudades")
