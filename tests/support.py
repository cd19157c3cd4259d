"""Helpers for building small test inputs and comparing results."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from veleta.schemas import DOUBLE, LONG, RAW_HOURS, TEXT, struct
from veleta.sources.inputs import INPUT_SCHEMAS
from veleta.sources.table import Table

NAN = float("nan")

VARIANT_HOURS_SCHEMA = struct(
    ciudad=TEXT,
    time=TEXT,
    wind_speed_10m=DOUBLE,
    wind_gusts_10m=DOUBLE,
    temperature_2m=DOUBLE,
    relative_humidity_2m=LONG,
    weather_code=LONG,
    latitud=DOUBLE,
    longitud=DOUBLE,
    fecha_extraccion=TEXT,
    fecha=TEXT,
    hora=TEXT,
)


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from rows via Arrow, so that no Python worker is needed."""
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def hour_at(hours: int, start: str = "2024-07-01") -> str:
    """Return the ISO timestamp string `hours` hours after midnight on `start`."""
    return (datetime.fromisoformat(start) + timedelta(hours=hours)).isoformat(
        timespec="minutes"
    )


def raw_row(
    city: str | None,
    time: str,
    celsius: float | None = 15.0,
    humidity: float | None = 50.0,
    wind: float | None = 10.0,
    rain: float | None = 0.0,
    code: float | None = 0.0,
    fetched: str = "2024-07-01T08:00:00",
    latitude: float | None = -40.0,
) -> tuple:
    """Build a raw hourly row, with typical defaults for unspecified fields."""
    measurements = (celsius, humidity, wind, rain, code)
    return (time, *measurements, city, latitude, -63.0, fetched, time[:10], time[11:13])


def make_series_rows(
    city: str, first_hour: int = 0, step: int = 1, **values: Sequence
) -> list[tuple]:
    """Build raw rows for one city, `step` hours apart, from a list of values per measurement."""
    return [
        raw_row(city, hour_at(first_hour + step * i), **dict(zip(values, measurements)))
        for i, measurements in enumerate(zip(*values.values(), strict=True))
    ]


def make_metadata_row(
    name: str | None,
    province: str | None = "Llanura",
    elevation: float | None = 12.0,
    fetched: str = "2024-06-01T06:00:00",
    timezone: str = "UTC",
    population: int = 500,
) -> tuple:
    """Build a raw metadata row, with typical defaults for unspecified fields."""
    return (
        name,
        1,
        name,
        -40.0,
        -63.0,
        elevation,
        "Sur",
        "XX",
        province,
        timezone,
        population,
        fetched,
    )


def make_forecast_response(
    response_id: int,
    run_id: int = 1,
    name: str | None = "A",
    status: int | None = 200,
    celsius: Sequence[float | None] = (5.0, 6.0),
    fetched: str = "2024-07-01T08:00:00",
    **overrides: str | None,
) -> tuple:
    """Build a synthetic forecast response with one hour per temperature, or a custom `body`."""
    hourly = {
        "time": list(map(hour_at, range(len(celsius)))),
        "temperature_2m": celsius,
    }
    body = overrides.get("body", json.dumps({"hourly": hourly}))
    return (
        response_id,
        run_id,
        name,
        -40.0,
        -63.0,
        "2024-07-01",
        status,
        body,
        fetched,
    )


def make_raw_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, RAW_HOURS)


def write_inputs(folder: Path, **tables: list[tuple]) -> str:
    """Write every input table to `folder` as Parquet; unspecified tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        table = make_arrow_table(tables.get(name, []), schema or VARIANT_HOURS_SCHEMA)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir` and return the result."""
    with duckdb.connect() as conn:
        # Parquet statistics exclude NaN, so DuckDB would wrongly infer that the data has no NaNs.
        conn.execute("SET disabled_optimizers = 'statistics_propagation'")
        for name in INPUT_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(sql))


def rows_of(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    df = rows.select(*columns) if columns else rows
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(x is not None, x) for x in row]
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order.

    Floats are compared with a tolerance of 1e-10, and NaN is distinct from null.
    """
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        actual_arr = actual[name].to_numpy()
        expected_arr = expected[name].to_numpy()
        np.testing.assert_allclose(
            actual_arr, expected_arr, rtol=1e-10, atol=1e-10, err_msg=name
        )


def list_data_files(table: Table) -> set[Path]:
    return set(Path(table.path).rglob("part-*"))


def make_isolated_session(
    spark: SparkSession, settings: dict[str, str]
) -> SparkSession:
    """Create a session with the given settings, leaving the shared session unchanged."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def plan_of(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()
