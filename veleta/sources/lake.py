"""Data lake table definitions: paths, schemas and partitioning."""

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from veleta import schemas
from veleta.operators.slicing import get_target_parallelism
from veleta.schemas import LONG, TEXT, struct
from veleta.sources.scratch import new_scratch_path
from veleta.sources.table import FORMATS, Table

# Paths of the four main tables under the lake root.
RAW_HOURS = "raw/clima_horario"
RAW_METADATA = "raw/ciudades_metadata"
PROCESSED_HOURS = "processed/clima_horario"
DAILY_SUMMARY = "processed/resumen_diario"

# Landing directories, with one table of API responses per poll.
FORECAST_ANSWERS = "landing/forecast_responses"
GEOCODE_ANSWERS = "landing/geocode_responses"

BY_DATE = ("fecha",)
BY_DATE_AND_HOUR = ("fecha", "hora")


@dataclass(frozen=True)
class Lake:
    """Data lake configuration. It is stateless, so a restarted job can create a new instance.

    Attributes:
        root: Any directory or URI that Spark can write to.
        format: "parquet", "orc" or "delta". Delta needs its Spark package and is untested.
        variables: The hourly variables to request and store. The processing stage requires the
            five defaults.
        raw_partitions: Partition columns of the raw hourly table.
        processed_partitions: Partition columns of the two processed tables. Use `BY_DATE` if they
            receive upserts, which otherwise have to rewrite most of a table.
        city_buckets: Number of city buckets per date in a partitioned processed table. An upsert
            rewrites only the files in the affected buckets. Defaults to one per eight cores.
    """

    spark: SparkSession
    root: str
    format: str = "parquet"
    variables: tuple[str, ...] = schemas.MEASURES
    raw_partitions: tuple[str, ...] = BY_DATE_AND_HOUR
    processed_partitions: tuple[str, ...] = ()
    city_buckets: int | None = None

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(f"format must be one of {FORMATS}, not {self.format!r}")

    @classmethod
    def scratch(cls, spark: SparkSession, **settings) -> "Lake":
        """Create an empty lake in the shared directory, deleted when the application exits."""
        return cls(spark, new_scratch_path(spark, "lake"), **settings)

    def path(self, name: str) -> str:
        """Return the path of `name` under the lake root."""
        return f"{self.root.rstrip('/')}/{name}"

    def stream_progress(self, name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return self.path(f"state/streams/{name}")

    def table(
        self,
        name: str,
        schema: StructType,
        partition_by: tuple[str, ...] = (),
        city: str | None = None,
    ) -> Table:
        """Return a table under the root in the lake's format, clustered by `city` if given."""
        num_buckets = self.city_buckets or math.ceil(
            get_target_parallelism(self.spark) / 8
        )
        return Table(
            self.spark,
            self.path(name),
            schema,
            partition_by,
            self.format,
            city,
            num_buckets,
        )

    @property
    def raw_hours(self) -> Table:
        """Raw hourly records, including every fetched version of each city and hour."""
        return self.table(
            RAW_HOURS, schemas.raw_hours(self.variables), self.raw_partitions
        )

    @property
    def raw_metadata(self) -> Table:
        """The first geocoding match for each location name."""
        return self.table(RAW_METADATA, schemas.RAW_METADATA)

    @property
    def processed_hours(self) -> Table:
        """The latest record per city and hour, with nulls filled, derived columns and metadata."""
        return self._processed(PROCESSED_HOURS, schemas.processed_hours(self.variables))

    @property
    def exact_hours(self) -> Table:
        """The processed hourly table plus the full-precision columns used as tiebreakers."""
        exact_columns = dict.fromkeys(schemas.EXACT_COLUMNS.values(), schemas.DOUBLE)
        return self.processed_hours.with_columns(**exact_columns)

    @property
    def daily_summary(self) -> Table:
        """Daily aggregates, with one row per city and date."""
        return self._processed(DAILY_SUMMARY, schemas.DAILY_SUMMARY)

    @property
    def failed_answers(self) -> Table:
        """Quarantined responses, with context, status, failure reason and a body excerpt."""
        return self.table("quarantine/failed_answers", schemas.FAILED_RESPONSES)

    @property
    def unmatched_names(self) -> Table:
        """Location names for which a metadata refresh found no match."""
        return self.table(
            "quarantine/unmatched_names", struct(run_date=TEXT, nombre=TEXT)
        )

    @property
    def misfiled_hours(self) -> Table:
        """Copies of the imported raw rows whose `fecha` or `hora` does not match their `time`."""
        return self.table("state/misfiled_hours", schemas.raw_hours(self.variables))

    @property
    def misdated_days(self) -> Table:
        """Each incorrect `fecha` under which records for a city and `own_date` were stored."""
        return self.table(
            "state/misdated_days", struct(city=TEXT, own_date=TEXT, fecha=TEXT)
        )

    @property
    def processing_runs(self) -> Table:
        """One row per rebuild of the processed tables, finished or failed."""
        return self.table("state/processing_runs", schemas.PROCESSING_RUNS)

    @property
    def started_runs(self) -> Table:
        """Runs that a resumable load has started writing."""
        return self.table("state/started_runs", struct(run_id=LONG))

    @property
    def finished_runs(self) -> Table:
        """Runs that a resumable load has written or rejected."""
        return self.table(
            "state/finished_runs", struct(run_id=LONG, accepted=schemas.BOOLEAN)
        )

    def _processed(self, name: str, schema: StructType) -> Table:
        city_column = "city" if self.processed_partitions else None
        return self.table(name, schema, self.processed_partitions, city_column)
