"""Transports that turn a DataFrame of requests into a DataFrame of responses."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from veleta.operators.slicing import get_target_parallelism, prepare_for_skew_join
from veleta.operators.versions import first_row
from veleta.schemas import INT, TEXT, struct
from veleta.sources import http
from veleta.sources.services import Services

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(http)

TASKS_SETTING = "spark.veleta.fetchTasks"

RESPONSE_SCHEMA = struct(status=INT, body=TEXT, fetched_at=TEXT)


class Transport(Protocol):
    """Returns one response per request. Failures are returned as rows, not retried or raised."""

    def send(self, requests: DataFrame, services: Services) -> DataFrame:
        """Add `status`, `body` and `fetched_at` to each request; no response gives a null status."""


@dataclass(frozen=True)
class HttpTransport:
    """Fetches each `url` on the executors, with at most `tasks * connections` concurrent requests.

    `tasks` defaults to the session's `spark.veleta.fetchTasks`, or else to the cluster parallelism.
    The result is lazy and every action resends the requests, so write it to storage first.
    """

    tasks: int | None = None
    connections: int = 4
    get: http.HttpGet = http.http_get

    def send(self, requests: DataFrame, services: Services) -> DataFrame:
        fetch_batches = partial(
            http.answer_batches,
            get=self.get,
            timeout=services.timeout_seconds,
            connections=self.connections,
            timezone=services.timezone,
        )
        spark = requests.sparkSession
        schema = StructType([*requests.schema, *RESPONSE_SCHEMA])
        num_tasks = self.tasks or int(
            spark.conf.get(TASKS_SETTING, None) or get_target_parallelism(spark)
        )
        return requests.repartition(num_tasks).mapInArrow(fetch_batches, schema)


@dataclass(frozen=True)
class ReplayTransport:
    """Returns the latest recorded response that matches each request on the join keys `on`.

    The lookup is a join, so it scales to any number of recordings and makes no HTTP requests.
    """

    recorded: DataFrame
    on: Sequence[str]

    @classmethod
    def of_forecasts(cls, recorded: DataFrame) -> "ReplayTransport":
        """Replay forecasts by coordinates and date, since place names are not sent to the service."""
        return cls(recorded, ("latitud", "longitud", "run_date"))

    @classmethod
    def of_geocodes(cls, recorded: DataFrame) -> "ReplayTransport":
        """Replay geocoder responses by name and date."""
        return cls(recorded, ("nombre", "run_date"))

    def send(self, requests: DataFrame, services: Services) -> DataFrame:
        latest_df = first_row(
            self.recorded, self.on, [desc("fetched_at"), desc("response_id")]
        )
        responses = prepare_for_skew_join(
            latest_df.select(*self.on, *RESPONSE_SCHEMA.names)
        )
        joined_df = requests.join(responses, list(self.on), "left")
        return joined_df.select(*requests.columns, *RESPONSE_SCHEMA.names)
