"""Tests for request building and transports. All responses are mocked, so no network is used."""

import socket
import threading
import time
import uuid
from datetime import datetime
from http.client import HTTPException, HTTPResponse
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlsplit

import pyarrow as pa
import pytest

from tests.support import (
    NAN,
    make_forecast_response,
    make_df,
    make_raw_df,
    rows_of,
    make_series_rows,
    make_isolated_session,
    write_inputs,
)
from veleta.plans.backfill import backfill
from veleta.plans.polling import Poll
from veleta.schemas import FORECAST_RESPONSES, LOCATIONS, TEMPERATURE
from veleta.sources import http
from veleta.sources.queries import fetch_live_responses
from veleta.sources.services import Services
from veleta.sources.transport import TASKS_SETTING, HttpTransport, ReplayTransport

PLACES = [
    ("Año *", -0.00005, 10.0),
    ("Año *", -0.00005, 10.0),
    (None, 1.0, 2.0),
    ("B", NAN, 2.0),
]


def make_recording_transport(folder):
    """Return a transport that logs each request to its own file and fails to connect for name B."""

    def get(url, timeout):
        (folder / uuid.uuid4().hex).write_text(url)
        if "name=B&" in url:
            raise ConnectionRefusedError
        return (429 if "latitude=1.0" in url else 200), f"within {timeout}"

    folder.mkdir()
    return HttpTransport(tasks=2, get=get)


def test_forecast_url_includes_coordinates_variables_and_date(spark):
    services = Services(forecast_url="https://weather.invalid/hours?plan=free")
    requests_df = services.forecast_requests(
        make_df(spark, PLACES[:1], LOCATIONS), "2024-07-01", "ab"
    )
    assert parse_qs(urlsplit(requests_df.first().url).query) == {
        "plan": ["free"],
        "latitude": ["-0.00005"],
        "longitude": ["10.0"],
        "hourly": ["a,b"],
        "start_date": ["2024-07-01"],
        "end_date": ["2024-07-01"],
        "timezone": ["America/Argentina/Buenos_Aires"],
        "wind_speed_unit": ["kmh"],
    }


def test_live_poll_requests_each_location_once_and_keeps_failures(spark, tmp_path):
    transport = make_recording_transport(tmp_path / "calls")
    responses_df = fetch_live_responses(
        spark, write_inputs(tmp_path, ciudades=PLACES), transport
    )
    assert rows_of(responses_df, "endpoint", "nombre", "status", "body") == [
        ("forecast", None, 429, "within 15.0"),
        *[("forecast", "Año *", 200, "within 15.0")] * 2,
        *[("geocoding", "Año *", 200, "within 15.0")] * 2,
        ("geocoding", "B", None, None),
    ]
    assert all(
        datetime.fromisoformat(row.fetched_at).tzinfo is None
        for row in responses_df.collect()
    )
    assert len(list((tmp_path / "calls").iterdir())) == 6


def test_poll_rerun_returns_stored_responses(spark, lake, tmp_path):
    transport = make_recording_transport(tmp_path / "calls")
    locations_df = make_df(spark, PLACES, LOCATIONS)
    first_rows = rows_of(
        Poll(lake, Services(), "2024-07-01", poll_id=7).forecasts(
            locations_df, transport
        )
    )
    rerun_rows = rows_of(
        Poll(lake, Services(), "2024-07-01", poll_id=7).forecasts(
            locations_df, transport
        )
    )
    assert first_rows == rerun_rows
    assert len({response_id for response_id, *_ in first_rows}) == 3
    assert len(list((tmp_path / "calls").iterdir())) == 3


def test_failed_response_rejects_only_its_own_run(spark, lake):
    def get(url, _timeout):
        body = '{"hourly": {"time": ["2024-07-01T00:00"]}}'
        return 500 if "longitude=0.007&" in url else 200, body

    locations_df = make_df(
        spark, [(str(n), 0.0, n / 1000) for n in range(999, -1, -1)], LOCATIONS
    )
    report_df = Poll(lake, Services(), "2024-07-01").load_forecasts(
        locations_df, HttpTransport(get=get)
    )
    rejected_rows = rows_of(
        report_df.filter("outcome <> 'stored'"), "nombre", "run_no", "outcome", "n_rows"
    )
    assert rejected_rows == [
        (name, 2, "failed" if name == "7" else "refused", 0) for name in "56789"
    ]
    assert (
        lake.raw_hours.read().count()
        == report_df.groupBy().sum("n_rows").first()[0]
        == 995
    )
    assert rows_of(lake.failed_answers.read(), "context", "status") == [
        ("forecast/7", 500)
    ]


def test_failed_response_rejects_all_locations_without_run_size(spark, lake):
    def get(url, _timeout):
        return (
            500 if "longitude=7.0&" in url else 200
        ), '{"hourly": {"time": ["2024-07-01T00:00"]}}'

    locations_df = make_df(
        spark, [(str(n), 0.0, float(n)) for n in range(9)], LOCATIONS
    )
    poll = Poll(lake, Services(), "2024-07-01", run_size=None)
    report_df = poll.load_forecasts(locations_df, HttpTransport(get=get))
    assert rows_of(report_df, "run_no", "outcome") == [
        (1, "failed"),
        *[(1, "refused")] * 8,
    ]
    assert lake.raw_hours.read_or_empty().isEmpty()


def test_request_partition_count_uses_default_parallelism_unless_configured(spark):
    def count_partitions(session):
        requests_df = Services().geocode_requests(make_df(session, PLACES, LOCATIONS))
        return HttpTransport().send(requests_df, Services()).rdd.getNumPartitions()

    assert count_partitions(spark) == spark.sparkContext.defaultParallelism
    assert count_partitions(make_isolated_session(spark, {TASKS_SETTING: "11"})) == 11


def test_backfill_inserts_only_missing_hours_for_requested_date(spark, lake):
    lake.raw_hours.append(make_raw_df(spark, make_series_rows("A", celsius=[1.0] * 20)))
    responses_df = make_df(
        spark, [make_forecast_response(1, celsius=[9.0] * 30)], FORECAST_RESPONSES
    )
    locations_df = make_df(
        spark, [("A", -40.0, -63.0), ("B", 1.0, 1.0), ("C", None, 1.0)], LOCATIONS
    )
    unrepaired = [("B", "no_answer", 0, 0), ("C", "no_position", 0, 0)]
    for expected in ([("A", "repaired", 20, 24), *unrepaired], unrepaired):
        report_df = backfill(
            lake, locations_df, ReplayTransport.of_forecasts(responses_df)
        )
        assert rows_of(report_df.drop("fecha")) == expected
        assert (
            rows_of(lake.raw_hours.read(), TEMPERATURE) == [(1.0,)] * 20 + [(9.0,)] * 4
        )


@pytest.fixture
def respond():
    """Yield a factory for HTTP responses that read the given bytes from a local socket pair."""
    client_socket, server_socket = socket.socketpair()

    def make_response(data: bytes) -> HTTPResponse:
        server_socket.sendall(data)
        response = HTTPResponse(client_socket)
        response.begin()
        return response

    with client_socket, server_socket:
        yield make_response


def test_http_get_returns_error_status_and_body(monkeypatch, respond):
    def raise_http_error(url, timeout):
        headers = b"HTTP/1.1 503 Unavailable\r\nContent-Length: 11\r\n\r\n"
        raise HTTPError(
            url,
            503,
            "Unavailable",
            {},
            respond(headers + "más tarde".encode() + b"\xff"),
        )

    monkeypatch.setattr(http.request, "urlopen", raise_http_error)
    assert http.http_get("https://weather.invalid", 5) == (503, "más tarde\ufffd")


def test_stalled_response_is_closed_on_timeout(monkeypatch, respond):
    stalled_response = respond(b"HTTP/1.1 200 OK\r\n\r\n{")
    monkeypatch.setattr(http.request, "urlopen", lambda url, timeout: stalled_response)
    with pytest.raises((OSError, HTTPException)):
        http.http_get("https://weather.invalid", 0.05)
    assert stalled_response.closed


def test_timed_out_requests_count_against_connection_limit():
    in_flight, in_flight_counts = [], []

    def get(url, _timeout):
        in_flight.append(url)
        in_flight_counts.append(len(in_flight))
        time.sleep(0.1)
        in_flight.remove(url)
        return 200, ""

    requests = pa.record_batch({"url": list("abcdef")})
    list(
        http.answer_batches(
            [requests], get, timeout=0.01, connections=2, timezone="UTC"
        )
    )
    assert len(in_flight_counts) == 6 and max(in_flight_counts) <= 2


def test_slow_response_times_out():
    unblock_event = threading.Event()
    start_time = time.monotonic()
    assert http.get_with_timeout(lambda *_: unblock_event.wait(30), "url", 0.05) == (
        None,
        None,
    )
    assert time.monotonic() - start_time < 5
    unblock_event.set()


def test_get_with_timeout_suppresses_only_network_errors():
    def make_failing_get(error):
        def get(_url, _timeout):
            raise error

        return get

    assert http.get_with_timeout(
        make_failing_get(URLError("unknown host")), "url", 5
    ) == (None, None)
    with pytest.raises(ValueError):
        http.get_with_timeout(make_failing_get(ValueError("not a URL")), "url", 5)
