"""HTTP client code that runs on executors. This module imports nothing else from the package."""

import os
import socket
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, suppress
from datetime import datetime
from http.client import HTTPException
from urllib import request
from urllib.error import HTTPError
from zoneinfo import ZoneInfo

import pyarrow as pa

HttpGet = Callable[[str, float], tuple[int, str]]

_RESPONSE_ARROW_SCHEMA = pa.schema(
    [("status", pa.int32()), ("body", pa.string()), ("fetched_at", pa.string())]
)


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return its status and body. HTTP error statuses do not raise."""
    deadline = time.monotonic() + timeout
    try:
        response = request.urlopen(url, timeout=timeout)
    except HTTPError as error:
        response = error
    with response, _disconnect_at_deadline(response, deadline):
        return response.status, response.read().decode("utf-8", errors="replace")


@contextmanager
def _disconnect_at_deadline(response, deadline: float) -> Iterator[None]:
    """Shut down the socket at the deadline. A socket timeout would reset on every byte received."""
    with socket.socket(fileno=os.dup(response.fileno())) as connection:

        def disconnect() -> None:
            with suppress(OSError):
                connection.shutdown(socket.SHUT_RDWR)

        timer = threading.Timer(deadline - time.monotonic(), disconnect)
        timer.start()
        try:
            yield
        finally:
            timer.cancel()
            timer.join()
    if time.monotonic() >= deadline:
        raise TimeoutError


def get_with_timeout(
    get: HttpGet, url: str, timeout: float, semaphore: threading.Semaphore | None = None
) -> tuple[int | None, str | None]:
    """Return the response from `get`, or `(None, None)` on connection failure or timeout.

    The request runs in a separate thread so that the timeout also covers DNS resolution and
    waiting for headers. It holds a `semaphore` permit until it finishes, even after timing out.
    """
    future: Future = Future()
    semaphore = semaphore or threading.Semaphore()

    def send_request() -> None:
        try:
            future.set_result(get(url, timeout))
        except Exception as error:
            future.set_exception(error)
        finally:
            semaphore.release()

    semaphore.acquire()
    threading.Thread(target=send_request, daemon=True).start()
    try:
        return future.result(timeout)
    except (OSError, HTTPException):
        return None, None


def answer_batches(
    batches: Iterator[pa.RecordBatch],
    get: HttpGet,
    timeout: float,
    connections: int,
    timezone: str,
) -> Iterator[pa.RecordBatch]:
    """Fetch each row's `url`, up to `connections` at a time, and append the response columns."""
    tz = ZoneInfo(timezone)
    semaphore = threading.Semaphore(connections)

    def fetch_response(url: str) -> dict:
        status, body = get_with_timeout(get, url, timeout, semaphore)
        fetched_at = datetime.now(tz).replace(tzinfo=None).isoformat()
        return {"status": status, "body": body, "fetched_at": fetched_at}

    with ThreadPoolExecutor(connections) as pool:
        for batch in batches:
            rows = list(pool.map(fetch_response, batch["url"].to_pylist()))
            responses = pa.RecordBatch.from_pylist(rows, _RESPONSE_ARROW_SCHEMA)
            column_names = batch.schema.names + responses.schema.names
            yield pa.RecordBatch.from_arrays(
                batch.columns + responses.columns, column_names
            )
