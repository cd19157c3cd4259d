"""Physical limits, temperature bands, wind alerts and apparent temperature."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, when

from veleta.functions.numeric import nan_as_null, round_half_even
from veleta.schemas import HUMIDITY, PRECIPITATION, TEMPERATURE, WEATHER_CODE, WIND

# Temperature band labels, and the inclusive lower bounds in °C of the mild and warm bands.
COLD, MILD, WARM = "Frío", "Templado", "Cálido"
MILD_FROM_C, WARM_FROM_C = 10.0, 20.0

# Wind speeds above this threshold trigger an alert.
WIND_ALERT_THRESHOLD_KMH = 50.0

# The North American wind chill index (Osczevski and Bluestein, 2005): the coefficients of 1, T,
# V^0.16 and T·V^0.16, the exponent, and the conditions under which the index is defined.
WIND_CHILL_COEFFICIENTS = (13.12, 0.6215, -11.37, 0.3965)
WIND_CHILL_EXPONENT = 0.16
CHILL_UP_TO_C, CHILL_ABOVE_KMH = 10.0, 4.8


class ValidRange(NamedTuple):
    """Inclusive range of valid values for a measure, optionally restricted to integers."""

    least: float
    greatest: float
    whole: bool = False

    def is_broken_by(self, value: Column) -> Column:
        """Check whether the value violates this constraint, returning null for null input."""
        out_of_range = ~value.between(self.least, self.greatest)
        return out_of_range | (value != rint(value)) if self.whole else out_of_range


PHYSICAL_LIMITS = {
    TEMPERATURE: ValidRange(-90, 60),
    HUMIDITY: ValidRange(0, 100),
    WIND: ValidRange(0, 400),
    PRECIPITATION: ValidRange(0, 500),
    WEATHER_CODE: ValidRange(0, 99, whole=True),
}


def null_if_out_of_range(measure: str) -> Column:
    """Replace physically impossible values of a raw measure with null."""
    value = col(measure)
    return when(~PHYSICAL_LIMITS[measure].is_broken_by(value), value)


def temperature_band(
    celsius: Column, mild_from: float = MILD_FROM_C, warm_from: float = WARM_FROM_C
) -> Column:
    """Return the temperature band. Missing values map to `WARM`, so fill or filter them first."""
    return (
        when(celsius < mild_from, COLD).when(celsius < warm_from, MILD).otherwise(WARM)
    )


def is_wind_alert(kmh: Column | str, above: float = WIND_ALERT_THRESHOLD_KMH) -> Column:
    """Check whether wind speed is strictly above the threshold, returning false if missing."""
    return coalesce(nan_as_null(kmh) > above, lit(False))


def felt_temperature(celsius: Column, kmh: Column) -> Column:
    """Return wind chill rounded to one decimal where defined, otherwise the air temperature."""
    intercept, temp_coef, wind_coef, interaction_coef = WIND_CHILL_COEFFICIENTS
    wind_term = F.pow(kmh, WIND_CHILL_EXPONENT)
    wind_chill = (
        intercept
        + temp_coef * celsius
        + wind_coef * wind_term
        + interaction_coef * celsius * wind_term
    )
    is_defined = (celsius <= CHILL_UP_TO_C) & (nan_as_null(kmh) > CHILL_ABOVE_KMH)
    return when(is_defined, round_half_even(wind_chill, 1)).otherwise(celsius)
