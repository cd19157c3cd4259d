"""Tests comparing column functions with Python and NumPy arithmetic, dates and encoders."""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from urllib.parse import quote_plus

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import NAN, make_df
from veleta.functions import clock, numeric, text, weather


def evaluate(spark, column_fn, data_type, *column_values):
    schema = ", ".join(f"x{index} {data_type}" for index in range(len(column_values)))
    df = make_df(spark, zip(*column_values), schema)
    return df.select(column_fn(*map(col, df.columns))).toArrow()[0].to_pylist()


def test_round_half_even_matches_numpy_on_ties(spark):
    values = (np.arange(-20_000, 20_001) / 1000).tolist()
    rounded = evaluate(spark, lambda x: numeric.round_half_even(x, 2), "double", values)
    assert rounded == np.round(values, 2).tolist()
    assert all(math.copysign(1, value) == 1 for value in rounded if value == 0)


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_sum_matches_decimal_sum(spark, partitions):
    rng = random.Random(partitions)
    values = [round(rng.uniform(-50, 50), 3) for _ in range(5000)]
    df = make_df(spark, zip(values), "x double").repartition(partitions)
    total = df.agg(numeric.exact_sum(col("x"))).first()[0]
    assert total == float(sum(Decimal(str(value)) for value in values))


def test_truncation_rounds_toward_zero(spark):
    values = [65.9, -1.9, -0.5, NAN, None, 1e300]
    assert evaluate(spark, numeric.truncated, "double", values) == [
        65,
        -1,
        0,
        None,
        None,
        None,
    ]


def test_epoch_hours_round_trip_across_dst_and_before_1970(spark):
    times = [
        "2024-03-10T02:00",
        "2024-11-03T01:00",
        "1969-12-31T23:00",
        "1900-03-01T00:00",
    ]
    epoch_hours = evaluate(spark, clock.hour_number, "string", times)
    epoch_offsets = [
        datetime.fromisoformat(time) - datetime(1970, 1, 1) for time in times
    ]
    assert epoch_hours == [offset // timedelta(hours=1) for offset in epoch_offsets]
    assert evaluate(spark, clock.hour_text, "long", epoch_hours) == times
    assert evaluate(spark, clock.as_timestamp, "long", epoch_hours) == [
        datetime.fromisoformat(time) for time in times
    ]


def test_temperature_band_lower_bounds_are_inclusive(spark):
    bands = evaluate(spark, weather.temperature_band, "double", [9.9, 10.0, 19.9, 20.0])
    assert bands == ["Frío", "Templado", "Templado", "Cálido"]


def test_missing_wind_speed_does_not_trigger_alert(spark):
    alerts = evaluate(spark, weather.is_wind_alert, "double", [50.0, 50.1, NAN, None])
    assert alerts == [False, True, False, False]


@pytest.mark.parametrize(
    ("celsius", "kmh", "felt"),
    [
        (-20.0, 30.0, -32.6),
        (10.0, 50.0, 5.5),
        (10.04, 50.0, 10.04),
        (-5.0, 4.8, -5.0),
        (-5.0, 4.9, -7.2),
        (-5.0, NAN, -5.0),
        (-5.0, None, -5.0),
        (None, 30.0, None),
    ],
)
def test_felt_temperature(spark, celsius, kmh, felt):
    assert evaluate(spark, weather.felt_temperature, "double", [celsius], [kmh]) == [
        felt
    ]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(), min_size=20, max_size=40))
def test_query_value_encoding_matches_quote_plus(spark, names):
    names = [*names, "a ~*+%7E%2A/,é🌵"]
    assert evaluate(spark, text.query_value, "string", names) == list(
        map(quote_plus, names)
    )


def test_coordinates_use_shortest_decimal_format_without_exponent(spark):
    rng = random.Random(1)
    values = [
        0.0,
        -0.0,
        5.0,
        1e-3,
        9.99e-4,
        -1e-5,
        1e7,
        2e23,
        2.0**-24,
        0.1 + 0.2,
        1e-300,
    ]
    values += [round(rng.uniform(-180, 180), rng.randint(0, 15)) for _ in range(5000)]
    values += [rng.random() * 10.0 ** rng.randint(-12, 12) for _ in range(5000)]
    expected = [np.format_float_positional(value, trim="0") for value in values]
    assert evaluate(spark, text.plain_decimal, "double", values) == expected


def test_name_normalization_strips_combining_marks_but_keeps_distinct_letters(spark):
    names = [" RÍO \u00a0Ñandu\u0301\t", "Łódź", "ﬁn", None]
    assert evaluate(spark, text.folded_name, "string", names) == [
        "rio nandu",
        "łodz",
        "ﬁn",
        None,
    ]
