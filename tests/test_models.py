"""Tests validating models and approximations against NumPy, brute force and held-out dates."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    make_df,
    hour_at,
    make_metadata_row,
    make_raw_df,
    raw_row,
    rows_of,
    run_sql,
)
from veleta.models import analogs, lapse_rate, patterns, prediction
from veleta.models import queries as models
from veleta.operators.sql import CITY_METADATA_CTE, READINGS_CTES
from veleta.quality.queries import approx_distinct_coverage
from veleta.reports.network import QUANTILES
from veleta.reports.queries import approx_daily_quantiles
from veleta.schemas import (
    CONTINUOUS_MEASURES,
    HUMIDITY,
    MEASURES,
    PRECIPITATION,
    RAW_METADATA,
    TEMPERATURE,
    WIND,
)
from veleta.sources.inputs import read_hours


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def readings(data_dir):
    statement = f"""
        WITH {READINGS_CTES}, {CITY_METADATA_CTE}
        SELECT r.*, elevacion_m FROM readings r LEFT JOIN city_metadata ON ciudad_nombre = ciudad"""
    return run_sql(statement, data_dir).to_pandas()


def filter_plausible_readings(readings):
    return readings[readings[TEMPERATURE].between(-90, 60)]


def pivot_daily_curves(readings):
    return readings.pivot_table(
        TEMPERATURE, ["ciudad", "fecha"], "hora", "max"
    ).dropna()


def join_offset_readings(readings, measure, offset_hours):
    """Inner-join each reading to the one `offset_hours` later, adding that value as `other`."""
    shifted_times = readings.moment - pd.Timedelta(hours=offset_hours)
    shifted_readings = readings.assign(moment=shifted_times, other=readings[measure])
    pairs = readings.merge(shifted_readings[["ciudad", "moment", "other"]]).dropna(
        subset=[measure, "other"]
    )
    return pairs.sort_values(["ciudad", "time"])


def to_sorted_pandas(df):
    return df.toArrow().to_pandas().sort_values(df.columns[:3], ignore_index=True)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, readings
):
    estimates = approx_daily_quantiles(spark, data_dir).collect()
    assert len(estimates) == (readings.fecha.nunique() + 1) * len(CONTINUOUS_MEASURES)
    for row in estimates:
        group = (
            readings if row.fecha == "all" else readings[readings.fecha == row.fecha]
        )
        values = group[row.variable].dropna().to_numpy()
        assert row.n == len(values)
        for name, fraction in QUANTILES.items():
            assert row[name] in values
            assert (values < row[name]).sum() <= (fraction + 0.005) * row.n + 1
            assert (values <= row[name]).sum() >= (fraction - 0.005) * row.n - 1


def test_coverage_estimates_are_within_five_percent(spark, data_dir):
    statement = """
        SELECT period, min(start)::VARCHAR AS period_start, count(*) AS n_rows,
               count(DISTINCT ciudad) AS n_cities, count(DISTINCT (ciudad, time)) AS n_city_hours
        FROM (SELECT *, unnest(['day', 'week', 'all']) AS period,
                     unnest([day, date_trunc('week', day)::DATE, day]) AS start
              FROM (SELECT *, fecha::DATE AS day FROM clima_horario WHERE ciudad IS NOT NULL))
        GROUP BY period, if(period = 'all', NULL, start) ORDER BY ALL"""
    expected = run_sql(statement, data_dir).to_pandas()
    result = to_sorted_pandas(approx_distinct_coverage(spark, data_dir))
    assert result.iloc[:, :3].equals(expected.iloc[:, :3])
    for name in ("n_cities", "n_city_hours"):
        assert (
            abs(result[name] - expected[name]) <= np.maximum(2, 0.05 * expected[name])
        ).all()


def test_lapse_rates_match_numpy_least_squares(spark, data_dir, readings):
    expected = []
    for _, day in (
        filter_plausible_readings(readings)
        .dropna(subset=["latitud", "elevacion_m"])
        .groupby("fecha")
    ):
        design = np.c_[np.ones(len(day)), day.elevacion_m / 1000, day.latitud.abs()]
        weights = np.linalg.lstsq(design, day[TEMPERATURE])[0]
        rmse = math.sqrt(((design @ weights - day[TEMPERATURE]) ** 2).mean())
        expected.append([len(day), *weights, rmse])
    result = to_sorted_pandas(models.fit_lapse_rate(spark, data_dir))
    np.testing.assert_allclose(result.iloc[:, 1:], expected, atol=1e-9)


def test_lapse_rates_require_full_rank_design_matrix(spark):
    elevations = {"a": 100.1, "b": 200.2, "c": 300.3, "d": 100.1, "e": 100.1}
    daily_latitudes = [
        {"a": -30.1, "b": 30.2, "c": -30.3},
        {"a": -30.1, "d": -35.0, "e": -41.0},
        {"a": -30.1, "b": -30.1, "c": 30.1},
        {"a": -30.1},
        {"a": -30.1, "b": -35.0, "c": -31.0},
    ]

    def compute_temperature(city, latitude):
        return 30 - elevations[city] / 200 + latitude / 2

    raw_rows = [
        raw_row(
            city,
            hour_at(24 * day + hour),
            compute_temperature(city, latitude),
            latitude=latitude,
        )
        for day, city_latitudes in enumerate(daily_latitudes)
        for city, latitude in city_latitudes.items()
        for hour in range(7)
    ]
    metadata_rows = [
        make_metadata_row(city, elevation=elevation)
        for city, elevation in elevations.items()
    ]
    metadata_df = make_df(spark, metadata_rows, RAW_METADATA)
    fits = rows_of(
        lapse_rate.fit_daily_lapse_rates(make_raw_df(spark, raw_rows), metadata_df)
    )
    assert [fit[2:] for fit in fits[:4]] == [(None,) * 4] * 4
    assert fits[4][2:] == pytest.approx((30, -5, -0.5, 0), abs=1e-9)


def test_climate_zone_clustering_is_near_optimal_and_deterministic(
    spark, data_dir, readings
):
    city_groups = (
        filter_plausible_readings(readings)
        .dropna(subset=CONTINUOUS_MEASURES)
        .groupby("ciudad")
    )
    features = pd.concat(
        [
            city_groups[[TEMPERATURE, HUMIDITY, WIND]].mean(),
            city_groups[TEMPERATURE].std(ddof=0),
            city_groups[PRECIPITATION].agg(lambda rain: (rain > 0).mean()),
        ],
        axis=1,
    )[city_groups.size() >= 168]
    points = features.to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(labels):
        for _ in range(20):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    result = to_sorted_pandas(models.climate_zones(spark, data_dir))
    labels = result.zone.to_numpy()
    rng = np.random.default_rng(0)
    assert result.ciudad.tolist() == features.index.tolist()
    assert result.n_hours.tolist() == city_groups.size()[features.index].tolist()
    assert set(labels) == set(range(5))
    assert (compute_squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.95
    best_cost = min(
        compute_kmeans_cost(rng.integers(0, 5, len(points))) for _ in range(300)
    )
    assert (
        compute_squared_distances(labels)[np.arange(len(labels)), labels].sum()
        <= 1.25 * best_cost
    )
    assert to_sorted_pandas(
        patterns.cluster_climate_zones(read_hours(spark, data_dir).repartition(5))
    ).equals(result)


def test_curve_pca_matches_covariance_eigenvectors(spark, data_dir, readings):
    curves = pivot_daily_curves(filter_plausible_readings(readings))
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(curves.T))
    top_components = [
        v * np.sign(v[np.abs(v).argmax()]) for v in eigenvectors.T[::-1][:3]
    ]
    result = to_sorted_pandas(models.daily_curve_components(spark, data_dir))
    assert result.hora.tolist() == curves.columns.tolist() * 3 and set(
        result.n_days
    ) == {len(curves)}
    np.testing.assert_allclose(
        result.loading, np.concatenate(top_components), atol=1e-8
    )
    np.testing.assert_allclose(
        result.variance_share[::24], eigenvalues[::-1][:3] / eigenvalues.sum()
    )


def test_curve_pca_is_empty_for_identical_curves(spark):
    raw_df = make_raw_df(
        spark, [raw_row("A", hour_at(hour), 0.1 * (hour % 24)) for hour in range(72)]
    )
    assert patterns.compute_curve_pca(raw_df).count() == 0


@pytest.mark.parametrize(
    "sizes", [{}, {"cell_rows": 12, "block_rows": 200}], ids=["usual", "deep"]
)
def test_analog_search_returns_earlier_days_with_high_recall(
    spark, data_dir, readings, sizes
):
    curves = pivot_daily_curves(
        readings.assign(fecha=readings.time.str[:10], hora=readings.time.str[11:13])
    )
    dates = curves.index.get_level_values("fecha")
    result = to_sorted_pandas(
        analogs.find_analog_days(read_hours(spark, data_dir), **sizes)
    )
    hits = []
    for target in curves.groupby("ciudad").tail(1).index:
        exact_distances = ((curves[dates < target[1]] - curves.loc[target]) ** 2).sum(
            axis=1
        ) ** 0.5
        matches = result[result.ciudad == target[0]]
        analog_keys = list(zip(matches.analog_ciudad, matches.analog_fecha))
        assert set(matches.fecha) <= {target[1]} and len(set(analog_keys)) == min(
            5, len(exact_distances)
        )
        assert matches.analog_rank.tolist() == list(range(1, len(matches) + 1))
        assert matches.distance.is_monotonic_increasing
        np.testing.assert_allclose(
            matches.distance, exact_distances[analog_keys], atol=1e-9
        )
        hits += list(matches.distance <= exact_distances.nsmallest(5).max() + 1e-6)
    assert len(hits) == len(result) and np.mean(hits) >= 0.9


def test_analog_search_handles_duplicate_curves_and_few_earlier_days(spark):
    city_days = [("first", 0), ("second", 1), ("also second", 1)] + [
        (str(n), 2) for n in range(30)
    ]
    raw_rows = [
        raw_row(city, hour_at(24 * day + hour))
        for city, day in city_days
        for hour in range(24)
    ]
    raw_rows += [raw_row("last", hour_at(72 + hour)) for hour in range(24)]
    counts = dict(
        rows_of(
            analogs.find_analog_days(make_raw_df(spark, raw_rows))
            .groupBy("ciudad")
            .count()
        )
    )
    assert counts == {"second": 1, "also second": 1, "last": 5} | {
        str(n): 3 for n in range(30)
    }


def test_anomaly_ranking_detects_multivariate_outlier(spark):
    rng = random.Random(4)
    temperature_factors = [rng.uniform(-1, 1) for _ in range(40)]
    days = [
        [15 + 8 * x, 60 - 30 * x + rng.random(), rng.uniform(5, 20), 0.0, 0.0]
        for x in temperature_factors
    ]
    days[17] = [21.0, 82.0, 12.0, 0.0, 0.0]
    raw_rows = [
        raw_row("A", hour_at(24 * n + h), *day)
        for n, day in enumerate(days)
        for h in range(24)
    ]
    raw_rows += [
        raw_row("A", hour_at(5), -99.9, *days[0][1:], fetched="2024-08-01T00:00:00")
    ]
    raw_rows += [raw_row("too short", hour_at(hour)) for hour in range(48)]

    z = np.array(days)[:, :3]
    z = (z - z.mean(axis=0)) / z.std(axis=0)
    regularized_corr = 0.9 * np.corrcoef(z.T) + 0.1 * np.eye(3)
    expected_scores = np.sqrt((z @ np.linalg.inv(regularized_corr) * z).sum(axis=1))

    raw_rows += [raw_row("A", hour_at(24 * 40 + hour), 55.0) for hour in range(17)]
    ranked_df = patterns.rank_anomalous_days(make_raw_df(spark, raw_rows))
    result = rows_of(ranked_df, "reason", "city_rank", "fecha", "score")
    assert result[0][1:3] == (1, "2024-07-18") and np.abs(z[17]).max() < 2
    assert [row[-1] for row in result[:40]] == pytest.approx(
        np.sort(expected_scores)[::-1]
    )
    assert result[40:] == [
        ("short_history", None, "2024-07-01", None),
        ("short_history", None, "2024-07-02", None),
        ("too_few_hours", None, "2024-08-10", None),
    ]


def test_every_city_day_has_rank_or_exclusion_reason(spark, data_dir, readings):
    result = to_sorted_pandas(models.unusual_weather_days(spark, data_dir))
    assert list(zip(result.ciudad, result.fecha)) == sorted(
        {*zip(readings.ciudad, readings.fecha)}
    )
    assert (result.score.isna() == result.reason.notna()).all()
    scored = result.dropna(subset="score").sort_values("overall_rank")
    assert scored.overall_rank.tolist() == list(range(1, len(scored) + 1)) != []
    assert np.isfinite(scored.score).all() and scored.score.is_monotonic_decreasing
    assert set(scored.main_measure) <= set(MEASURES)
    assert (scored.city_rank == scored.groupby("ciudad").cumcount() + 1).all()


def test_temperature_predictions_beat_persistence_baseline(spark, data_dir, readings):
    expected = join_offset_readings(
        filter_plausible_readings(readings), TEMPERATURE, -24
    ).query("fecha >= @models.CUTOFF")
    result = to_sorted_pandas(models.predict_next_day_temperature(spark, data_dir))
    columns = ["ciudad", "time", TEMPERATURE, "other"]
    assert result.iloc[:, :4].values.tolist() == expected[columns].values.tolist()
    assert np.isfinite(result.predicted).all()
    mae = result[["predicted", "baseline"]].sub(result.actual, axis=0).abs().mean()
    assert mae.predicted <= 0.9 * mae.baseline


def test_alert_probabilities_meet_auc_and_brier_score_thresholds(
    spark, data_dir, readings
):
    samples = join_offset_readings(readings, WIND, 3).assign(
        alert=lambda pairs: pairs.other > 50
    )
    result = to_sorted_pandas(models.predict_wind_alert(spark, data_dir))
    expected = samples[samples.time >= models.CUTOFF][["ciudad", "time", "alert"]]
    assert result.iloc[:, :3].values.tolist() == expected.values.tolist()
    assert result.probability.between(0, 1).all()

    n_positive = result.actual.sum()
    n_negative = (~result.actual).sum()
    positive_rank_sum = result.probability.rank()[result.actual].sum()
    auc = (positive_rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )
    base_rate = samples[
        samples.moment + pd.Timedelta(hours=3) < models.CUTOFF
    ].alert.mean()
    assert auc >= 0.9
    brier_score = ((result.probability - result.actual) ** 2).mean()
    assert brier_score <= 0.85 * ((base_rate - result.actual) ** 2).mean()


def test_imputed_codes_beat_majority_class_baseline(spark, data_dir, readings):
    samples = readings.dropna(subset=CONTINUOUS_MEASURES).sort_values(
        ["ciudad", "time"]
    )
    is_training = samples.weather_code.notna() & (samples.fecha < models.CUTOFF)
    training_codes = np.trunc(samples[is_training].weather_code)
    result = to_sorted_pandas(models.impute_weather_code(spark, data_dir))
    assert result.time.tolist() == samples[~is_training].time.tolist()
    assert (result.role == "imputed").tolist() == samples[
        ~is_training
    ].weather_code.isna().tolist()
    assert set(result.predicted) <= set(training_codes)
    test_set = result[result.role == "test"]
    assert (test_set.predicted == test_set.actual).mean() >= (
        test_set.actual == training_codes.mode()[0]
    ).mean() + 0.1


@pytest.mark.parametrize(
    ("model", "unaffected_before"),
    [
        (prediction.TemperatureModel, "2024-03-27"),
        (prediction.WindAlertModel, "2024-03-26"),
        (prediction.WeatherCodeModel, "2024-03-26"),
    ],
)
def test_predictions_do_not_leak_future_data(
    spark, awkward_dir, model, unaffected_before
):
    raw_df = read_hours(spark, awkward_dir)
    shift = when(col("time") >= "2024-03-26", 3.0).otherwise(0.0)
    in_range = {name: col(name).between(0, 50) for name in MEASURES}
    perturbed_df = raw_df.withColumns(
        {
            name: col(name) + when(in_range[name], shift).otherwise(0)
            for name in MEASURES
        }
    )

    def collect_predictions(df):
        predictions_df = prediction.held_out(model, df, models.CUTOFF)
        earlier_df = predictions_df.where(col("time") < unaffected_before)
        return rows_of(earlier_df, "ciudad", "time", predictions_df.columns[-1])

    assert (
        collect_predictions(perturbed_df.repartition(3))
        == collect_predictions(raw_df)
        != []
    )


def test_models_use_fallback_without_training_data(spark):
    raw_df = make_raw_df(
        spark, [raw_row("A", hour_at(hour), 7.0, wind=60.0) for hour in (0, 3, 24)]
    )
    assert (
        prediction.held_out(prediction.TemperatureModel, raw_df, "2024-07-01").first()[
            -1
        ]
        == 7.0
    )
    assert (
        prediction.held_out(prediction.WindAlertModel, raw_df, "2024-07-01").first()[-1]
        == 1.0
    )
    assert (
        prediction.held_out(prediction.WeatherCodeModel, raw_df, "2024-07-01").first()[
            -1
        ]
        is None
    )


def test_models_trained_on_constant_label_predict_that_label(spark):
    raw_df = make_raw_df(
        spark, [raw_row("A", hour_at(hour), 7.0, code=3.0) for hour in range(72)]
    )
    assert (
        prediction.held_out(prediction.TemperatureModel, raw_df, "2024-07-03").first()[
            -1
        ]
        == 7.0
    )
    assert (
        prediction.held_out(prediction.WindAlertModel, raw_df, "2024-07-03").first()[-1]
        == 0.0
    )
    assert (
        prediction.held_out(prediction.WeatherCodeModel, raw_df, "2024-07-03").first()[
            -1
        ]
        == 3
    )


@pytest.mark.parametrize(
    "query",
    [
        approx_daily_quantiles,
        approx_distinct_coverage,
        models.approx_analog_days,
        models.climate_zones,
        models.daily_curve_components,
        models.fit_lapse_rate,
        models.unusual_weather_days,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
