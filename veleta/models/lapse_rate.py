"""Estimate temperature lapse rates by elevation and absolute latitude."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    sqrt,
    var_pop,
    when,
)

from veleta.functions.weather import null_if_out_of_range
from veleta.operators.enrichment import add_latest_metadata
from veleta.operators.versions import get_latest_readings
from veleta.schemas import TEMPERATURE
from veleta.sources.scratch import materialize

# Allow for float error: predictors are collinear if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_daily_lapse_rates(raw: DataFrame, metadata: DataFrame) -> DataFrame:
    """Fit a daily least-squares regression of temperature on elevation (km) and absolute latitude.

    All days are solved at once from their covariances. Residuals are computed in a second pass,
    since deriving them from the covariances would lose half the significant digits for a good fit.
    Days with constant or collinear predictors get null coefficients and a null RMSE.
    """
    readings = add_latest_metadata(
        get_latest_readings(raw, TEMPERATURE, "latitud", "fecha"),
        metadata,
        "elevacion_m",
    )
    regression_inputs = readings.select(
        "fecha",
        null_if_out_of_range(TEMPERATURE).alias("celsius"),
        (col("elevacion_m") / 1000).alias("km"),
        F.abs("latitud").alias("degrees"),
    )
    observations = materialize(regression_inputs.dropna())
    celsius = col("celsius")
    km = col("km")
    degrees = col("degrees")

    km_var = var_pop(km)
    degrees_var = var_pop(degrees)
    predictor_cov = covar_pop(km, degrees)
    km_temp_cov = covar_pop(km, celsius)
    degrees_temp_cov = covar_pop(degrees, celsius)
    determinant = km_var * degrees_var - predictor_cov * predictor_cov
    is_full_rank = (
        (F.min(km) < F.max(km))
        & (F.min(degrees) < F.max(degrees))
        & (determinant > _COLLINEARITY_TOLERANCE * km_var * degrees_var)
    )
    per_km = when(
        is_full_rank,
        (km_temp_cov * degrees_var - degrees_temp_cov * predictor_cov) / determinant,
    )
    per_degree = when(
        is_full_rank,
        (degrees_temp_cov * km_var - km_temp_cov * predictor_cov) / determinant,
    )
    coefficients = observations.groupBy("fecha").agg(
        count("*").alias("n"),
        (avg(celsius) - per_km * avg(km) - per_degree * avg(degrees)).alias(
            "intercept"
        ),
        per_km.alias("per_km"),
        per_degree.alias("per_degree"),
    )

    error = (
        col("intercept") + col("per_km") * km + col("per_degree") * degrees - celsius
    )
    # Safe to broadcast: there is one row per calendar day, regardless of the number of readings.
    return (
        observations.join(broadcast(coefficients), "fecha")
        .groupBy(*coefficients.columns)
        .agg(sqrt(avg(error * error)).alias("rmse"))
    )
