"""Column names and explicit schemas. Nothing is inferred from data, which prevents schema drift."""

from collections.abc import Sequence

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Hourly variables, using the forecast API's names.
TEMPERATURE = "temperature_2m"
HUMIDITY = "relative_humidity_2m"
WIND = "wind_speed_10m"
PRECIPITATION = "precipitation"
WEATHER_CODE = "weather_code"
MEASURES = (TEMPERATURE, HUMIDITY, WIND, PRECIPITATION, WEATHER_CODE)
CONTINUOUS_MEASURES = (TEMPERATURE, HUMIDITY, WIND, PRECIPITATION)

# Extraction timestamp. Stored as an ISO 8601 string, so it sorts chronologically.
EXTRACTED_AT = "fecha_extraccion"

# Fill value for null strings.
NO_DATA = "Sin dato"

# Mapping from raw to processed column names.
PROCESSED_NAMES = {
    "time": "time_utc",
    "temperature_2m": "temperatura_c",
    "relative_humidity_2m": "humidity_pct",
    "wind_speed_10m": "viento_kmh",
    "precipitation": "precipitacion_mm",
    "ciudad": "city",
}

# Processed measures that are stored as integers.
INTEGER_COLUMNS = ("humidity_pct", "weather_code")

# Internal columns that preserve the original values of those measures when they are fractional.
EXACT_COLUMNS = {name: f"_exact_{name}" for name in INTEGER_COLUMNS}

# Primary keys of the two processed tables.
HOUR_KEY = ("city", "time_utc")
DAY_KEY = ("city", "fecha")

TEXT = StringType()
DOUBLE = DoubleType()
LONG = LongType()
INT = IntegerType()
BOOLEAN = BooleanType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def raw_hours(variables: Sequence[str] = MEASURES) -> StructType:
    """Return the raw hourly schema for `variables` (one row per city, hour and extraction)."""
    return struct(
        time=TEXT,
        **dict.fromkeys(variables, DOUBLE),
        ciudad=TEXT,
        latitud=DOUBLE,
        longitud=DOUBLE,
        fecha_extraccion=TEXT,
        fecha=TEXT,
        hora=TEXT,
    )


def processed_hours(variables: Sequence[str] = MEASURES) -> StructType:
    """Return the processed hourly schema: raw columns, derived columns, then city attributes."""
    raw_schema = raw_hours(variables)
    renamed = {
        PROCESSED_NAMES.get(field.name, field.name): field.dataType
        for field in raw_schema
    }
    return struct(
        **(renamed | dict.fromkeys(INTEGER_COLUMNS, LONG)),
        temperatura_categoria=TEXT,
        alerta_viento=BOOLEAN,
        sensacion_termica_c=DOUBLE,
        elevacion_m=DOUBLE,
        provincia=TEXT,
        zona_horaria=TEXT,
        poblacion=LONG,
    )


RAW_HOURS = raw_hours()

RAW_METADATA = struct(
    ciudad_nombre=TEXT,
    geo_id=LONG,
    geo_nombre=TEXT,
    latitud=DOUBLE,
    longitud=DOUBLE,
    elevacion_m=DOUBLE,
    pais=TEXT,
    codigo_pais=TEXT,
    provincia=TEXT,
    zona_horaria=TEXT,
    poblacion=LONG,
    fecha_extraccion=TEXT,
)

PROCESSED_HOURS = processed_hours()

DAILY_SUMMARY = struct(
    city=TEXT,
    fecha=TEXT,
    temp_max_c=DOUBLE,
    temp_min_c=DOUBLE,
    temp_promedio_c=DOUBLE,
    sensacion_max_c=DOUBLE,
    sensacion_min_c=DOUBLE,
    humedad_promedio=DOUBLE,
    viento_max_kmh=DOUBLE,
    viento_promedio=DOUBLE,
    precipitacion_total=DOUBLE,
    horas_con_alerta=LONG,
    registros_horarios=LONG,
)

LOCATIONS = struct(nombre=TEXT, latitud=DOUBLE, longitud=DOUBLE)

FORECAST_RESPONSES = struct(
    response_id=LONG,
    run_id=LONG,
    nombre=TEXT,
    latitud=DOUBLE,
    longitud=DOUBLE,
    run_date=TEXT,
    status=INT,
    body=TEXT,
    fetched_at=TEXT,
)

GEOCODE_RESPONSES = struct(
    response_id=LONG, run_date=TEXT, nombre=TEXT, status=INT, body=TEXT, fetched_at=TEXT
)

FAILED_RESPONSES = struct(
    endpoint=TEXT,
    run=TEXT,
    response_id=LONG,
    context=TEXT,
    status=INT,
    reason=TEXT,
    excerpt=TEXT,
)

PROCESSING_RUNS = struct(
    run_no=INT,
    state=TEXT,
    hourly_rows_read=LONG,
    metadata_rows_read=LONG,
    nulls_replaced=LONG,
    nulls_remaining=LONG,
    duplicates_removed=LONG,
    rows_before_join=LONG,
    rows_after_join=LONG,
    hourly_stored=LONG,
    summary_stored=LONG,
)
