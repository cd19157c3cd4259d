"""Built-in queries for API requests, fetching and table writes over a directory of input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from veleta.operators.cleaning import clean
from veleta.operators.versions import get_latest_metadata
from veleta.plans.polling import Poll
from veleta.sources.inputs import read_input, read_locations, read_metadata
from veleta.sources.lake import Lake
from veleta.sources.services import Services
from veleta.sources.table import SchemaMismatchError
from veleta.sources.transport import HttpTransport, ReplayTransport, Transport

log = logging.getLogger(__name__)

RUN_DATE = "2024-04-01"


def forecast_requests(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Build each location's forecast request URL for `run_date`."""
    locations_df = read_locations(spark, data_dir)
    return Services().forecast_requests(locations_df, run_date).drop("run_date")


def geocode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geocoding request URL for each location name."""
    return Services().geocode_requests(read_locations(spark, data_dir))


def fetch_replayed_forecasts(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Replay the forecast poll for `run_date` from recorded responses."""
    transport = ReplayTransport.of_forecasts(
        read_input(spark, data_dir, "forecast_responses")
    )
    poll = Poll(Lake.scratch(spark), Services(), run_date, run_size=None)
    responses_df = poll.forecasts(read_locations(spark, data_dir), transport)
    return responses_df.select(
        "nombre", "latitud", "longitud", "status", "body", "fetched_at"
    )


def fetch_responses(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Replay the forecast and geocoding polls for `run_date` from recorded responses."""
    return _poll_both_services(
        Poll(Lake.scratch(spark), Services(), run_date, run_size=None),
        read_locations(spark, data_dir),
        ReplayTransport.of_forecasts(read_input(spark, data_dir, "forecast_responses")),
        ReplayTransport.of_geocodes(read_input(spark, data_dir, "geocode_responses")),
    )


def fetch_live_responses(
    spark: SparkSession, data_dir: str, transport: Transport = HttpTransport()
) -> DataFrame:
    """Poll both services over HTTP for today, using the endpoints in the session config.

    A request that fails to connect or times out is stored with a null status.
    """
    services = Services.from_session(spark)
    poll = Poll(Lake.scratch(spark), services, services.today())
    return _poll_both_services(
        poll, read_locations(spark, data_dir), transport, transport
    )


def _poll_both_services(
    poll: Poll,
    locations_df: DataFrame,
    forecast_transport: Transport,
    geocode_transport: Transport,
) -> DataFrame:
    def tag_with_endpoint(endpoint: str, responses_df: DataFrame) -> DataFrame:
        endpoint_col = lit(endpoint).alias("endpoint")
        return responses_df.select(
            endpoint_col, "nombre", "run_date", "status", "body", "fetched_at"
        )

    return tag_with_endpoint(
        "forecast", poll.forecasts(locations_df, forecast_transport)
    ).union(
        tag_with_endpoint("geocoding", poll.geocodes(locations_df, geocode_transport))
    )


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the next batch through a partitioned table; `fecha` and `hora` remain strings."""
    table = Lake.scratch(spark).raw_hours
    table.append(read_input(spark, data_dir, "clima_lote"))
    return table.read()


def overwrite_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata snapshot after overwriting it in place with the latest row per name."""
    table = Lake.scratch(spark).raw_metadata
    table.append(read_metadata(spark, data_dir))
    table.rewrite(get_latest_metadata(table.read()))
    return table.read()


def overwrite_with_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a processed table after overwriting its data and schema with the variant batch."""
    table = Lake.scratch(spark).processed_hours
    for name in ("clima_lote", "clima_variante"):
        table.overwrite(clean(read_input(spark, data_dir, name)))
    return table.read_as_stored()
