"""Unsupervised models: climate zone clustering, PCA of daily curves and anomaly detection."""

from concurrent.futures import ThreadPoolExecutor
from itertools import combinations_with_replacement

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    log1p,
    row_number,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from veleta.functions.clock import HOURS_PER_DAY, to_epoch_hour, zero_pad
from veleta.functions.numeric import round_half_even
from veleta.functions.weather import null_if_out_of_range
from veleta.operators.series import get_complete_curves, unbounded_window
from veleta.operators.slicing import with_global_row_number
from veleta.operators.versions import get_latest_readings
from veleta.reports.days import MIN_HOURS_PER_DAY
from veleta.schemas import (
    CONTINUOUS_MEASURES,
    HUMIDITY,
    MEASURES,
    PRECIPITATION,
    TEMPERATURE,
    WIND,
)
from veleta.sources.scratch import cached, materialize, materialize_with_count

_MIN_TASKS = 4
_CITIES_PER_TASK = 100_000


def cluster_climate_zones(
    raw: DataFrame, k: int = 5, min_hours: int = 7 * HOURS_PER_DAY, restarts: int = 4
) -> DataFrame:
    """Cluster the cities by k-means on five standardised climate features.

    Keeps the lowest-cost model from `restarts` seeded runs. Initialisation depends on row order, so
    the input is partitioned and sorted by city name to make the zones reproducible.
    """
    features = {
        "temp_mean": avg(TEMPERATURE),
        "temp_sd": stddev_pop(TEMPERATURE),
        "humidity_mean": avg(HUMIDITY),
        "wind_mean": avg(WIND),
        "wet_share": avg((col(PRECIPITATION) > 0).cast("double")),
    }
    city_features, num_cities = materialize_with_count(
        get_latest_readings(raw, *CONTINUOUS_MEASURES)
        .withColumn(TEMPERATURE, null_if_out_of_range(TEMPERATURE))
        .dropna()
        .groupBy("ciudad")
        .agg(
            count("*").alias("n_hours"),
            *[
                _round_for_determinism(feature).alias(name)
                for name, feature in features.items()
            ],
        )
        .filter(col("n_hours") >= min_hours)
    )
    if num_cities < 2:
        return city_features.select("ciudad", "n_hours", lit(0).alias("zone"))

    moments = [
        array(_round_for_determinism(avg(f)), _round_for_determinism(stddev_pop(f)))
        for f in features
    ]
    standardised = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(features, city_features.agg(*moments).first())
    ]
    vectors = city_features.withColumn(
        "features", array_to_vector(array(*standardised))
    )
    num_partitions = max(_MIN_TASKS, num_cities // _CITIES_PER_TASK)
    with (
        cached(
            vectors.repartition(num_partitions, "ciudad").sortWithinPartitions("ciudad")
        ) as training,
        ThreadPoolExecutor(restarts) as pool,
    ):
        estimators = [
            KMeans(k=k, seed=seed, maxIter=100, tol=1e-2, predictionCol="zone")
            for seed in range(restarts)
        ]
        fit = inheritable_thread_target(raw.sparkSession)(
            lambda estimator: estimator.fit(training)
        )
        models = list(pool.map(fit, estimators))
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / num_cities, 9)
    )
    return best_model.transform(vectors).select("ciudad", "n_hours", "zone")


def compute_curve_pca(raw: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` principal components of complete daily temperature curves.

    Each component has one row per hour and is signed so that its largest-magnitude loading is
    positive. The result is empty unless there are at least two distinct curves.
    """
    readings = get_latest_readings(raw, TEMPERATURE, "fecha", "hora").withColumns(
        {
            "hour": to_epoch_hour(col("fecha"), col("hora")),
            "celsius": null_if_out_of_range(TEMPERATURE),
        }
    )
    curves = materialize(get_complete_curves(readings, "celsius").select("curve"))
    n_days, curves_differ = curves.agg(
        count("*"), F.min("curve") < F.max("curve")
    ).first()

    rows = []
    if curves_differ:
        vectors = curves.select(array_to_vector(col("curve")).alias("curve"))
        model = PCA(k=k, inputCol="curve").fit(vectors)
        for index, loadings in enumerate(model.pc.toArray().T):
            signed = loadings * np.sign(loadings[np.abs(loadings).argmax()])
            variance_share = float(model.explainedVariance[index])
            rows += [
                (index + 1, hour, x, variance_share, n_days)
                for hour, x in enumerate(signed.tolist())
            ]
    schema = (
        "component int, hora int, loading double, variance_share double, n_days long"
    )
    components = raw.sparkSession.createDataFrame(rows, schema)
    return components.withColumn("hora", zero_pad(col("hora")))


def rank_anomalous_days(
    raw: DataFrame, min_days: int = 14, shrinkage: float = 0.1
) -> DataFrame:
    """Rank every city-day by an anomaly score computed from the five measures.

    `score` is the Mahalanobis distance of the daily means from the city's means, so a dry day with
    a storm code scores high even if neither value is rare alone. Correlations are shrunk towards
    zero by `shrinkage` to stabilise short histories. `main_measure` is the measure with the largest
    absolute z-score, and `main_z` is its z-score. `overall_rank` and `city_rank` rank by descending
    score.

    Out-of-range values count as missing. A day that cannot be scored has nulls and a `reason`:
    "too_few_hours", or "short_history" if its city has under `min_days` days with enough hours.
    """
    means = {name: avg(null_if_out_of_range(name)) for name in MEASURES}
    # Daily rain is so skewed that on a linear scale every wet day would be an outlier.
    means[PRECIPITATION] = log1p(means[PRECIPITATION] * HOURS_PER_DAY)
    min_valid_hours = least(*[count(null_if_out_of_range(name)) for name in MEASURES])
    daily_means = (
        get_latest_readings(raw, *MEASURES, "fecha")
        .groupBy("ciudad", "fecha")
        .agg(
            min_valid_hours.alias("n_hours"),
            *[_round_for_determinism(m).alias(n) for n, m in means.items()],
        )
    )

    city_window = unbounded_window(["ciudad"], "fecha")
    has_enough_hours = col("n_hours") >= MIN_HOURS_PER_DAY

    def z_score(name: str) -> Column:
        value = when(has_enough_hours, col(name))
        z = try_divide(
            value - avg(value).over(city_window), stddev_pop(value).over(city_window)
        )
        return when(has_enough_hours, coalesce(z, lit(0.0))).alias(name)

    def correlation(a: str, b: str) -> Column:
        return (
            lit(1.0)
            if a == b
            else (1 - shrinkage) * avg(col(a) * col(b)).over(city_window)
        )

    n_days = count_if(has_enough_hours).over(city_window).alias("n_days")
    standardised = daily_means.select(
        "ciudad", "fecha", "n_hours", n_days, *map(z_score, MEASURES)
    )
    deviations = [
        struct(
            F.abs(name).alias("size"), lit(name).alias("measure"), col(name).alias("z")
        )
        for name in MEASURES
    ]
    correlations = {
        f"{a}:{b}": correlation(a, b)
        for a, b in combinations_with_replacement(MEASURES, 2)
    }
    reason = when(~has_enough_hours, "too_few_hours").when(
        col("n_days") < min_days, "short_history"
    )

    def null_if_unscored(value: Column, name: str) -> Column:
        return when(col("reason").isNull(), value).alias(name)

    scoring_columns = {"main": greatest(*deviations), "reason": reason, **correlations}
    scored = _with_mahalanobis(standardised.withColumns(scoring_columns)).select(
        "ciudad",
        "fecha",
        null_if_unscored(col("score"), "score"),
        "main",
        "n_days",
        "reason",
    )
    rank_order = [desc("score"), "ciudad", "fecha"]
    city_rank = row_number().over(Window.partitionBy("ciudad").orderBy(*rank_order))
    ranked = materialize(scored.withColumn("in_city", city_rank))
    return with_global_row_number(ranked, rank_order, "overall").select(
        "ciudad",
        "fecha",
        null_if_unscored(col("overall"), "overall_rank"),
        null_if_unscored(col("in_city"), "city_rank"),
        "score",
        null_if_unscored(col("main.measure"), "main_measure"),
        null_if_unscored(col("main.z"), "main_z"),
        "n_days",
        "reason",
    )


def _round_for_determinism(value: Column) -> Column:
    """Round an aggregate to remove floating-point noise that depends on summation order."""
    return round_half_even(value, 9)


def _with_mahalanobis(df: DataFrame) -> DataFrame:
    """Add the Mahalanobis distance as `score`, from deviations and covariance columns named "a:b".

    Each measure in turn adds its squared deviation divided by its variance. The remaining measures
    are then replaced by their residuals after regressing on it, which avoids a matrix inversion.
    """
    df = df.withColumn("score", lit(0.0))
    for index, pivot in enumerate(MEASURES):
        remaining, deviation, variance = (
            MEASURES[index + 1 :],
            col(pivot),
            col(f"{pivot}:{pivot}"),
        )
        slopes = {name: col(f"{pivot}:{name}") / variance for name in remaining}
        df = df.withColumns(
            {
                "score": col("score") + deviation * deviation / variance,
                **{name: col(name) - slopes[name] * deviation for name in remaining},
                **{
                    f"{a}:{b}": col(f"{a}:{b}") - slopes[a] * col(f"{pivot}:{b}")
                    for a, b in combinations_with_replacement(remaining, 2)
                },
            }
        )
    return df.withColumn("score", sqrt("score"))
