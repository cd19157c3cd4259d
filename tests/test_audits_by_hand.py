"""Test the data-quality jobs against hand-computed cases at and around each threshold."""

from tests.support import (
    NAN,
    make_df,
    hour_at,
    make_raw_df,
    raw_row,
    rows_of,
    make_series_rows,
    write_inputs,
)
from veleta.operators.enrichment import get_latest_hourly_records
from veleta.quality import coverage, curation, queries, values
from veleta.schemas import HUMIDITY, LOCATIONS, TEMPERATURE, WIND

EARLIER = "2024-06-30T08:00:00"
LATER = "2024-07-09T08:00:00"


def test_spike_must_differ_from_both_neighbors_by_more_than_eight_degrees(spark):
    temps = [10.1, 18.1, 10.1, 18.2, 10.1, 10.1, 2.0, 10.1, None, 40.0, 10.0, 10.0]
    spikes_df = values.find_spikes(
        make_raw_df(spark, make_series_rows("A", celsius=temps))
    )
    assert rows_of(spikes_df, "time", TEMPERATURE) == [
        (hour_at(3), 18.2),
        (hour_at(6), 2.0),
    ]


def test_stuck_run_requires_six_consecutive_equal_readings(spark):
    temps = [1.0] * 5 + [2.0] * 6 + [3.0] * 3 + [None] + [3.0] * 3
    stuck_df = values.find_stuck_runs(
        make_raw_df(spark, make_series_rows("A", 15, celsius=temps))
    )
    assert rows_of(stuck_df) == [("A", hour_at(20), hour_at(25), 6, 2.0)]


def test_interpolates_gaps_of_at_most_six_hours(spark):
    raw = make_raw_df(
        spark, [raw_row("A", hour_at(hour), float(hour)) for hour in (0, 7, 15)]
    )
    filled = [
        celsius for _, celsius in rows_of(values.interpolated(raw), "time", TEMPERATURE)
    ]
    assert filled == [*range(8), *[None] * 7, 15]
    assert rows_of(coverage.find_gaps(raw), "gap_start", "n_hours") == [
        (hour_at(1), 6),
        (hour_at(8), 7),
    ]


def test_curation_recovers_flags_and_repairs_values_without_zero_filling(spark):
    temps = [0.0, *[3.0] * 6, 7.0, 30.0, 9.0, -99.9, 11.0, *[12.0] * 7, 13.0, None]
    rows = make_series_rows("A", celsius=temps) + [
        raw_row("A", hour_at(0), NAN, 127.0, 20.0, fetched=LATER)
    ]
    curated_df = curation.build_curated_hours(make_raw_df(spark, rows))
    assert [
        row[1:] for row in rows_of(curated_df, "time", TEMPERATURE, "temp_flag")
    ] == [
        (0.0, "good"),
        *[(celsius, "stuck") for celsius in range(1, 7)],
        *[
            (7.0, "good"),
            (8.0, "spike"),
            (9.0, "good"),
            (10.0, "missing"),
            (11.0, "good"),
        ],
        *[(None, "stuck")] * 7,
        *[(13.0, "good"), (None, "missing")],
    ]
    assert rows_of(curated_df, "time", HUMIDITY, WIND)[0] == (hour_at(0), 50.0, 20.0)


def test_newer_missing_value_supersedes_reading_and_biases_daily_mean(spark):
    newer_nan_row = raw_row("A", hour_at(0), NAN, fetched=LATER)
    raw = make_raw_df(
        spark, [*make_series_rows("A", celsius=[8.0, 6.0]), newer_nan_row]
    )
    assert rows_of(values.find_superseded_values(raw), "variable", "recovered") == [
        (TEMPERATURE, 8.0)
    ]
    assert rows_of(values.compute_fill_bias(raw), "mean_filled", "mean_measured") == [
        (3.0, 6.0)
    ]


def test_every_backfill_range_has_url_or_skip_reason(spark, tmp_path):
    history = make_series_rows("A", celsius=[1.0] * 47) + make_series_rows(
        "A", 48, celsius=[1.0] * 24
    )
    locations = [("A", 1.0, 2.0), ("nowhere", None, 2.0), ("off the globe", 91.0, 2.0)]
    data_dir = write_inputs(tmp_path, clima_horario=history, ciudades=locations)
    urls_df = queries.backfill_urls(spark, data_dir)
    assert rows_of(urls_df.withColumn("url", urls_df.url.contains("latitude=1.0"))) == [
        ("A", "2024-07-02", "2024-07-02", True, None),
        ("nowhere", "2024-07-01", "2024-07-03", None, "no_position"),
        ("off the globe", "2024-07-01", "2024-07-03", None, "no_position"),
    ]


def test_feed_is_stale_when_lag_reaches_24_hours(spark):
    latest_hours = {"gone": 24, "fresh": 1, "stale": 0}
    raw = make_raw_df(
        spark, [raw_row(city, hour_at(hour)) for city, hour in latest_hours.items()]
    )
    locations_df = make_df(
        spark, [(name, 0.0, 0.0) for name in ("fresh", "stale", "never")], LOCATIONS
    )
    states = dict(
        rows_of(coverage.compute_freshness(raw, locations_df), "ciudad", "state")
    )
    assert states == {
        "gone": "unlisted",
        "fresh": "fresh",
        "stale": "stale",
        "never": "never",
    }
