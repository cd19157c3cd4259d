"""Tests comparing block-partitioned series operators with Python loops across block boundaries."""

import json
import random
from datetime import datetime
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tests.support import (
    make_df,
    rows_of,
    make_isolated_session,
    write_inputs,
)
from veleta.operators.series import (
    explode_hour_range,
    find_runs,
    value_at_offset,
    with_window_columns,
    with_next_reading,
)
from veleta.operators.slicing import build_range_predicates, with_global_row_number
from veleta.quality import drift
from veleta.schemas import GEOCODE_RESPONSES

_RANDOM = random.Random(3)
HOURS = {
    "dense": [hour for hour in range(-40, 90) if _RANDOM.random() < 0.85],
    "sparse": [hour for hour in range(-40, 400) if _RANDOM.random() < 0.1],
    "unbroken": list(range(100)),
    "single": [5],
}

parametrize_block_hours = pytest.mark.parametrize("block_hours", [1, 7, 1000])


@pytest.fixture(scope="module")
def series(spark):
    rows = [(city, hour, hour * 10) for city, hours in HOURS.items() for hour in hours]
    return make_df(spark, rows, "ciudad string, hour long, value long")


@parametrize_block_hours
def test_window_frames_span_block_boundaries(series, block_hours):
    def build_columns(window):
        return {
            "seen": count("*").over(window.rangeBetween(-9, 0)),
            "later": value_at_offset("value", 2, window),
        }

    result_df = with_window_columns(
        series, build_columns, behind=9, ahead=2, block_hours=block_hours
    )
    assert rows_of(result_df, "ciudad", "hour", "seen", "later") == sorted(
        (
            city,
            hour,
            sum(hour - 9 <= h <= hour for h in hours),
            hour * 10 + 20 if hour + 2 in hours else None,
        )
        for city, hours in HOURS.items()
        for hour in hours
    )


@parametrize_block_hours
def test_next_reading_skips_empty_blocks(series, block_hours):
    result_df = with_next_reading(series, "value", block_hours)
    assert rows_of(result_df, "ciudad", "hour", "next.hour") == sorted(
        (city, *pair)
        for city, hours in HOURS.items()
        for pair in pairwise([*hours, None])
    )


@parametrize_block_hours
@pytest.mark.parametrize(("max_step", "min_hours"), [(1, 1), (1, 9), (3, 2), (12, 1)])
def test_runs_are_merged_across_blocks(series, block_hours, max_step, min_hours):
    expected = []
    for city, hours in HOURS.items():
        runs = [[hours[0]]]
        for hour in hours[1:]:
            if hour - runs[-1][-1] > max_step:
                runs.append([])
            runs[-1].append(hour)
        expected += [
            (city, r[0], r[-1], len(r), sum(r) * 10)
            for r in runs
            if len(r) >= min_hours
        ]
    result_df = find_runs(
        series, ["ciudad"], {"value": F.sum}, max_step, min_hours, block_hours
    )
    assert rows_of(result_df) == sorted(expected)


@parametrize_block_hours
def test_explode_hour_range_emits_each_hour_once(spark, block_hours):
    ranges_df = make_df(spark, [(-3, 20), (30, 30)], "first long, last long")
    hours_df = explode_hour_range(
        ranges_df, col("first"), col("last"), "at", block_hours
    )
    assert [hour for (hour,) in rows_of(hours_df, "at")] == [*range(-3, 21), 30]


def test_range_predicates_cover_every_row_once_without_empty_ranges(spark):
    df = make_df(
        spark, zip([2**60 + 1] * 50 + [2**60 + n for n in range(50)]), "id long"
    )
    counts = [
        df.filter(predicate).count()
        for predicate in build_range_predicates(df, col("id"), 4)
    ]
    assert sum(counts) == 100 and len(counts) > 1 and all(counts)


def test_global_row_numbers_are_consecutive_across_range_partitions(spark):
    no_coalesce_session = make_isolated_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    numbered_df = with_global_row_number(
        no_coalesce_session.range(300), [desc("id")], "position"
    )
    assert rows_of(numbered_df) == [(row_id, 300 - row_id) for row_id in range(300)]


def test_geocoder_history_versions_are_consecutive_across_range_partitions(spark):
    geo_ids = [_RANDOM.choice([1, 2, None]) for _ in range(150)] + [7] * 150
    fetched_at = "2024-07-01T06:00:00"
    responses = [
        (
            response_id,
            "2024-07-01",
            "A",
            200,
            json.dumps({"results": [{"id": geo_id}]}),
            fetched_at,
        )
        for response_id, geo_id in enumerate(geo_ids)
    ]
    no_coalesce_session = make_isolated_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    history_df = drift.build_geocoder_history(
        make_df(no_coalesce_session, responses, GEOCODE_RESPONSES)
    )
    assert rows_of(history_df, "version", "geo_id", "n_answers") == [
        (version, geo_id, len(list(run)))
        for version, (geo_id, run) in enumerate(groupby(geo_ids), 1)
    ]
