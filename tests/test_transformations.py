"""Tests for the stage two transformations against hand-calculated results."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tests.support import (
    NAN,
    make_df,
    hour_at,
    make_metadata_row,
    make_raw_df,
    raw_row,
    rows_of,
)
from veleta.operators import cleaning
from veleta.operators.enrichment import add_metadata, processed_hours
from veleta.operators.versions import get_latest_readings
from veleta.quality.audits import count_missing_values, compute_processing_counts
from veleta.schemas import (
    DAILY_SUMMARY,
    PROCESSED_HOURS,
    RAW_METADATA,
    TEMPERATURE,
    WIND,
)

EVENING = "2024-07-01T20:00:00"

RAW_ROWS = [
    raw_row("Bahía", hour_at(0), 4.0, 81.0, 18.0, 0.0, 3.0),
    raw_row("Bahía", hour_at(0), 5.0, 80.0, 20.0, 0.2, 61.0, EVENING),
    raw_row("Bahía", hour_at(1), 10.0, 65.9, 50.0, 0.0, 3.0),
    raw_row("Bahía", hour_at(2), 9.9, 70.0, 4.8, 1.1, 61.0),
    raw_row("Bahía", hour_at(3), 7.0, 60.0, 10.0, 0.4, 51.0),
    raw_row("Bahía", hour_at(3), None, None, 50.1, None, None, EVENING),
    raw_row("Bahía", hour_at(24), 20.0, 40.0, NAN, 0.0, 0.0),
    raw_row("Álamo", hour_at(0), -5.0, 90.0, 4.9, 2.5, 71.0),
    raw_row("Álamo", hour_at(23), 19.9, 55.0, 60.0, 0.0, 1.0),
    raw_row(None, hour_at(12), 10.1, 50.0, 30.0, 0.0, 2.0),
]


@pytest.fixture(scope="module")
def metadata(spark):
    return make_df(spark, [make_metadata_row("Bahía")], RAW_METADATA)


@pytest.fixture(scope="module")
def hours(spark, metadata):
    return processed_hours(make_raw_df(spark, RAW_ROWS), metadata)


def test_hours_are_filled_deduplicated_and_enriched(hours):
    assert hours.schema.simpleString() == PROCESSED_HOURS.simpleString()
    columns = (
        "humidity_pct temperatura_categoria alerta_viento sensacion_termica_c provincia"
    )
    assert rows_of(hours, "city", "time_utc", *columns.split()) == [
        ("Bahía", "2024-07-01 00:00:00", 80, "Frío", False, 1.1, "Llanura"),
        ("Bahía", "2024-07-01 01:00:00", 65, "Templado", False, 5.5, "Llanura"),
        ("Bahía", "2024-07-01 02:00:00", 70, "Frío", False, 9.9, "Llanura"),
        ("Bahía", "2024-07-01 03:00:00", 0, "Frío", True, -8.1, "Llanura"),
        ("Bahía", "2024-07-02 00:00:00", 40, "Cálido", False, 20.0, "Llanura"),
        ("Sin dato", "2024-07-01 12:00:00", 50, "Templado", False, 10.1, None),
        ("Álamo", "2024-07-01 00:00:00", 90, "Frío", False, -7.2, None),
        ("Álamo", "2024-07-01 23:00:00", 55, "Templado", True, 19.9, None),
    ]


def test_audits_report_missing_value_and_row_counts(spark, metadata):
    raw_df = make_raw_df(spark, RAW_ROWS)
    total_df = count_missing_values(raw_df).filter("column_name = 'total'")
    assert rows_of(total_df) == [("total", 120, 6, 6, 0, 3)]
    assert dict(rows_of(compute_processing_counts(raw_df, metadata))) == {
        "hourly_rows_read": 10,
        "metadata_rows_read": 1,
        "duplicates_removed": 2,
        "rows_before_join": 8,
        "rows_unmatched": 3,
        "rows_after_join": 8,
        "summary_rows": 4,
    }


def test_audit_reports_missing_values_remaining_after_fill(spark):
    df = make_df(spark, [(None, None, NAN)], "filled long, flag boolean, narrow float")
    assert rows_of(
        count_missing_values(df), "column_name", "replaced", "remaining"
    ) == [
        ("filled", 1, 0),
        ("flag", 0, 1),
        ("narrow", 0, 1),
        ("total", 1, 2),
    ]


def test_metadata_join_fans_out_on_duplicate_keys_and_is_null_safe(spark):
    metadata = [
        make_metadata_row("A", "Norte"),
        make_metadata_row("A", "Sur"),
        make_metadata_row(None, "Nada"),
    ]
    cities_df = make_df(spark, [("A",), ("a",), (None,)], "city string")
    joined_df = add_metadata(
        cities_df, make_df(spark, metadata, RAW_METADATA), ["provincia"]
    )
    assert rows_of(joined_df) == [
        (None, "Nada"),
        ("A", "Norte"),
        ("A", "Sur"),
        ("a", None),
    ]


def test_rename_is_simultaneous_and_case_sensitive(spark):
    df = make_df(spark, [], "a int, b int, Time int")
    assert cleaning.rename(df, {"a": "b", "b": "c", "time": "t"}).columns == [
        "b",
        "c",
        "Time",
    ]


def test_parse_time_raises_on_unparseable_timestamp(spark):
    with pytest.raises(SparkRuntimeException, match="Unparseable time_utc: Sin dato"):
        cleaning.parse_time(
            make_df(spark, [("Sin dato",)], "time_utc string")
        ).collect()


ROW_VERSION_STRATEGY = st.builds(
    raw_row,
    city=st.sampled_from(["A", "a", None]),
    time=st.sampled_from([hour_at(0), hour_at(1)]),
    celsius=st.sampled_from([None, NAN, -1.0, 2.0]),
    humidity=st.sampled_from([None, 1.0, 2.0]),
    wind=st.sampled_from([None, NAN, 1.0, 2.0]),
    rain=st.sampled_from([0.0, 9.0]),
    fetched=st.sampled_from([EVENING, EVENING + ".000001"]),
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(ROW_VERSION_STRATEGY, min_size=10, max_size=60), st.integers(1, 5))
def test_latest_readings_use_top_ranked_row_regardless_of_partitioning(
    spark, rows, num_partitions
):
    def sort_key(row):
        return row[9], [-1e9 if value is None else value for value in row[1:6]]

    cleaned_rows = [
        tuple(None if value != value else value for value in row) for row in rows
    ]
    latest_by_key = {
        (row[6], row[0]): row
        for row in sorted(cleaned_rows, key=sort_key)
        if row[6] is not None
    }
    readings_df = get_latest_readings(
        make_raw_df(spark, rows).repartition(num_partitions), TEMPERATURE, WIND
    )
    assert [
        row[2:] for row in rows_of(readings_df, "ciudad", "hour", TEMPERATURE, WIND)
    ] == [(row[1], row[3]) for _, row in sorted(latest_by_key.items())]
