"""Asking the services, and storing their answers before anything reads them.

Each poll has its own folder under `landing/`. Checking, decoding and any repeated load read that
folder, so no later action sends a request.
"""

import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from veleta import schemas
from veleta.operators import payloads
from veleta.operators.slicing import with_global_row_number
from veleta.plans.extraction import load_checked, run_verdicts
from veleta.sources.lake import FORECAST_ANSWERS, GEOCODE_ANSWERS, Lake
from veleta.sources.scratch import materialize
from veleta.sources.services import Services
from veleta.sources.transport import Transport

RUN_SIZE = 5

_POLLED_FORECASTS = StructType(
    [*schemas.FORECAST_RESPONSES, *schemas.struct(run_no=schemas.LONG)]
)


@dataclass(frozen=True)
class Poll:
    """One pass over a list of locations, for one date.

    Forecasts are loaded in runs, each wholly or not at all. A poll makes a run of every `run_size`
    locations in order of position, so that in a long list a bad answer costs only a few others.
    With a `run_size` of None the whole list is one run, and is not sorted.

    `poll_id` defaults to the current time in microseconds. A poll that is repeated with the same
    id returns the stored answers instead of asking again.
    """

    lake: Lake
    services: Services
    run_date: str
    run_size: int | None = RUN_SIZE
    poll_id: int = field(default_factory=lambda: time.time_ns() // 1000)

    def __post_init__(self) -> None:
        if self.run_size is not None and self.run_size < 1:
            raise ValueError("run_size must be at least 1")

    def forecasts(self, locations: DataFrame, transport: Transport) -> DataFrame:
        """One stored forecast answer per location that has coordinates."""
        requests = self.services.forecast_requests(
            locations, self.run_date, self.lake.variables
        )
        return self.answers_to(requests, transport)

    def answers_to(self, requests: DataFrame, transport: Transport) -> DataFrame:
        """One stored answer per forecast request of any date, with its `run_no` from 1."""

        def ask() -> DataFrame:
            run_id = xxhash64(lit(self.poll_id), "run_no")
            in_runs = self._with_run_no(requests).withColumn("run_id", run_id)
            return transport.send(in_runs, self.services)

        return self._stored(FORECAST_ANSWERS, _POLLED_FORECASTS, ask)

    def geocodes(self, locations: DataFrame, transport: Transport) -> DataFrame:
        """One stored geocoder answer per location that has a name."""
        requests = self.services.geocode_requests(locations)
        dated = requests.withColumn("run_date", lit(self.run_date))
        return self._stored(
            GEOCODE_ANSWERS,
            schemas.GEOCODE_RESPONSES,
            lambda: transport.send(dated, self.services),
        )

    def load_forecasts(self, locations: DataFrame, transport: Transport) -> DataFrame:
        """Ask for the forecasts, append the hours of the good runs, and report on each request.

        Its `outcome` is "failed" if its own answer is bad, "refused" if another in its run is, and
        otherwise "stored". `n_rows` counts the raw rows that it added.
        """
        answers = self.forecasts(locations, transport)
        checked = materialize(payloads.validate_forecasts(answers, self.lake.variables))
        load_checked(self.lake, checked)
        accepted = col("accepted")
        is_bad = col("reason").isNotNull()
        outcome = when(is_bad, "failed").when(accepted, "stored").otherwise("refused")
        added = when(accepted, array_size("hourly.time")).otherwise(0).cast("long")
        return checked.join(run_verdicts(checked), "run_id").select(
            "run_no",
            *schemas.LOCATIONS.names,
            outcome.alias("outcome"),
            added.alias("n_rows"),
        )

    def _with_run_no(self, requests: DataFrame) -> DataFrame:
        if self.run_size is None:
            return requests.withColumn("run_no", lit(1).cast("long"))
        in_order = with_global_row_number(
            requests, ["latitud", "longitud", "nombre", "run_date"], "at"
        )
        return in_order.withColumn("run_no", expr(f"(at - 1) div {self.run_size} + 1"))

    def _stored(
        self, folder: str, schema: StructType, ask: Callable[[], DataFrame]
    ) -> DataFrame:
        table = self.lake.table(f"{folder}/{self.poll_id}", schema)
        table.recover()
        if not table.is_committed():
            response_id = xxhash64(lit(self.poll_id), monotonically_increasing_id())
            table.overwrite(
                ask().withColumn("response_id", response_id).select(*schema.names)
            )
        return table.read()
