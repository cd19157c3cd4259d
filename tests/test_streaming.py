"""Tests for streaming jobs with late data, duplicates, restarts and replayed micro-batches."""

import dataclasses
import os
import uuid
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    list_data_files,
    make_forecast_response,
    hour_at,
    raw_row,
    rows_of,
)
from veleta.operators.enrichment import processed_hours
from veleta.schemas import FORECAST_RESPONSES, RAW_HOURS, RAW_METADATA
from veleta.sources.lake import BY_DATE
from veleta.streaming import monitors
from veleta.streaming.runner import read_parquet_stream

EARLY = "2024-07-01T01:00:00"
LATE = "2024-07-12T01:00:00"


@pytest.fixture
def lake(lake):
    return dataclasses.replace(lake, processed_partitions=BY_DATE)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(spark, inbox):
    """Return a helper that writes rows to the source directory and runs a job to completion."""

    def write_and_run(job, rows, schema=RAW_HOURS):
        if rows:
            pq.write_table(
                make_arrow_table(rows, schema), inbox / f"{uuid.uuid4().hex}.parquet"
            )
        job(read_parquet_stream(spark, str(inbox), schema)).awaitTermination()

    return write_and_run


def drop_last_commit(lake):
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    last_commit = max(Path(lake.root).glob("state/streams/*/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_backlog_is_processed_in_bounded_batches_regardless_of_file_age(
    spark, lake, inbox
):
    def run_and_count_batches():
        stream_df = read_parquet_stream(spark, str(inbox), RAW_HOURS, batch_bytes=1)
        query = monitors.start_feed_sessions(lake, stream_df)
        query.awaitTermination()
        return len(query.recentProgress)

    for city in "AB":
        pq.write_table(
            make_arrow_table([raw_row(city, hour_at(0))], RAW_HOURS), inbox / city
        )
    assert run_and_count_batches() == 2
    initial_files = list_data_files(monitors.feed_sessions_table(lake))

    pq.write_table(
        make_arrow_table([raw_row("A", hour_at(0))], RAW_HOURS), inbox / "old"
    )
    os.utime(inbox / "old", (1e9, 1e9))
    assert run_and_count_batches() == 1
    sessions_table = monitors.feed_sessions_table(lake)
    assert rows_of(sessions_table.read(), "ciudad", "n_rows") == [("A", 2), ("B", 1)]
    assert len(initial_files & list_data_files(sessions_table)) == 1


def test_wind_alerts_handle_out_of_order_retractions(lake, deliver):
    job = partial(monitors.start_wind_alerts, lake)
    deliver(job, [raw_row("A", hour_at(0), wind=None, fetched=LATE)])
    assert monitors.wind_alerts_table(lake).read_or_empty().count() == 0

    alerts = [
        raw_row(city, hour_at(0), wind=70.0, fetched=EARLY) for city in ("A", "B", None)
    ]
    deliver(job, alerts)
    drop_last_commit(lake)
    deliver(
        job, [raw_row("B", hour_at(0), wind=kmh, fetched=LATE) for kmh in (5.0, 55.0)]
    )
    assert rows_of(monitors.wind_alerts_table(lake).read().drop("time", "fecha")) == [
        ("A", EARLY, 70.0, LATE, False),
        ("B", EARLY, 70.0, LATE, True),
    ]


def test_late_responses_are_counted_in_event_time_windows(spark, lake, deliver):
    job = partial(monitors.start_fetch_health, lake)
    deliver(
        job,
        [make_forecast_response(1, fetched="2024-03-10T07:00:00")],
        FORECAST_RESPONSES,
    )
    drop_last_commit(lake)
    late_response = make_forecast_response(
        2, status=None, fetched="2024-03-10T02:59:59.999999"
    )
    deliver(job, [late_response], FORECAST_RESPONSES)

    windows = rows_of(monitors.fetch_health_table(lake).read())
    assert len(windows) == 11 and windows[5] == ("2024-03-10T02:00", 2, 1, 0, 1, 0.5)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_late_row_merges_two_sessions(lake, deliver):
    job = partial(monitors.start_feed_sessions, lake)
    first_ts = "2024-03-09T02:30:00"
    middle_ts = "2024-03-10T02:30:00.5"
    last_ts = "2024-03-10T14:30:00"
    deliver(job, [raw_row("A", hour_at(0), fetched=ts) for ts in (first_ts, last_ts)])
    assert monitors.feed_sessions_table(lake).read().count() == 2
    drop_last_commit(lake)
    deliver(job, [raw_row("A", hour_at(0), fetched=middle_ts)])
    assert rows_of(monitors.feed_sessions_table(lake).read()) == [
        ("A", first_ts, last_ts, 3)
    ]
