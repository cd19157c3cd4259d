"""Build DataFrames of forecast and geocoding API requests from a DataFrame of locations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit

from veleta.functions.text import plain_decimal, query_value
from veleta.schemas import MEASURES

FORECAST_URL_SETTING = "spark.veleta.forecastUrl"
GEOCODING_URL_SETTING = "spark.veleta.geocodingUrl"

# Locations to poll when none are provided, as (name, latitude, longitude).
DEFAULT_LOCATIONS = (
    ("Buenos Aires", -34.6037, -58.3816),
    ("Córdoba", -31.4201, -64.1888),
    ("Rosario", -32.9442, -60.6505),
    ("Viedma", -40.8135, -62.9967),
    ("Mendoza", -32.8908, -68.8272),
)


@dataclass(frozen=True)
class Services:
    """Endpoints and request settings for the forecast and geocoding APIs.

    The default URLs are placeholders that never resolve, so no request reaches a real service
    until a deployment configures its own endpoints.
    """

    forecast_url: str = "https://forecast.invalid/v1/forecast"
    geocoding_url: str = "https://geocoding.invalid/v1/search"
    timezone: str = "America/Argentina/Buenos_Aires"
    language: str = "es"
    timeout_seconds: float = 15.0

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Services":
        """Create an instance using the endpoints in the session config."""
        return cls(
            spark.conf.get(FORECAST_URL_SETTING, cls.forecast_url),
            spark.conf.get(GEOCODING_URL_SETTING, cls.geocoding_url),
        )

    def today(self) -> str:
        """Return the current date in the configured time zone, regardless of the host's."""
        return datetime.now(ZoneInfo(self.timezone)).date().isoformat()

    def forecast_address(
        self, start_date: Column, end_date: Column, variables: Sequence[str] = MEASURES
    ) -> Column:
        """Build the forecast URL for a date range from each row's `latitud` and `longitud`."""
        params = {
            "latitude": plain_decimal(col("latitud")),
            "longitude": plain_decimal(col("longitud")),
            "hourly": lit(",".join(variables)),
            "start_date": start_date,
            "end_date": end_date,
            "timezone": lit(self.timezone),
            "wind_speed_unit": lit("kmh"),
        }
        return _build_url(self.forecast_url, params)

    def forecast_requests(
        self,
        locations_df: DataFrame,
        run_date: str,
        variables: Sequence[str] = MEASURES,
    ) -> DataFrame:
        """Add `run_date` and that day's `url` to every location that has coordinates."""
        date = lit(run_date)
        return filter_with_coordinates(locations_df).withColumns(
            {"run_date": date, "url": self.forecast_address(date, date, variables)}
        )

    def geocode_requests(self, locations_df: DataFrame) -> DataFrame:
        """Return `nombre` and the `url` requesting its best match for each named location."""
        params = {
            "name": col("nombre"),
            "count": lit("1"),
            "language": lit(self.language),
            "format": lit("json"),
        }
        named_df = locations_df.filter(col("nombre").isNotNull())
        return named_df.select(
            "nombre", _build_url(self.geocoding_url, params).alias("url")
        )


def filter_with_coordinates(locations_df: DataFrame) -> DataFrame:
    """Drop locations missing either coordinate, since a forecast request needs both."""
    return locations_df.dropna(subset=["latitud", "longitud"])


def _build_url(base_url: str, params: Mapping[str, Column]) -> Column:
    pairs = [
        concat(lit(f"{name}="), query_value(value)) for name, value in params.items()
    ]
    return concat(
        lit(base_url + ("&" if "?" in base_url else "?")), concat_ws("&", *pairs)
    )
