"""DuckDB SQL reference queries that independently verify each step of the two pipeline stages.

The first half holds definitions shared by the SQL statements of all packages. The input tables
must be registered as views under their own names.
"""

from veleta.schemas import MEASURES

MEASURE_LIST = ", ".join(MEASURES)
RAW_COLUMNS = (
    f"time, {MEASURE_LIST}, ciudad, latitud, longitud, fecha_extraccion, fecha, hora"
)
LATEST_FIRST_ORDER = ", ".join(
    f"{name} DESC NULLS LAST"
    for name in ("fecha_extraccion", *MEASURES, "latitud", "longitud", "fecha", "hora")
)


def select_nan_as_null(*columns: str) -> str:
    """Build a select list of all columns that replaces NaN with null in the given ones."""
    replacements = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in columns
    )
    return f"* REPLACE ({replacements})"


def zero_if_missing(column: str) -> str:
    """Build a SQL expression that replaces null and NaN with 0."""
    return f"if(NOT isnan({column}), {column}, 0)"


def felt(temp_c: str, wind_kmh: str) -> str:
    """Build a SQL expression for the apparent temperature (wind chill)."""
    return f"""
        CASE WHEN {temp_c} <= 10 AND {wind_kmh} > 4.8
             THEN round(13.12 + 0.6215 * {temp_c} - 11.37 * pow({wind_kmh}, 0.16)
                        + 0.3965 * {temp_c} * pow({wind_kmh}, 0.16), 1) + 0.0
             ELSE {temp_c} END"""


def _exact_sum(column: str) -> str:
    return f"sum({column}::DECIMAL(24, 6))::DOUBLE"


def _round_to_two_decimals(*columns: str) -> str:
    return ", ".join(
        f"round_even({name} * 100, 0) / 100 + 0.0 AS {name}" for name in columns
    )


_NUMERIC_COLUMNS = (
    "temperatura_c",
    "humidity_pct",
    "viento_kmh",
    "precipitacion_mm",
    "weather_code",
    "latitud",
    "longitud",
)
_ZERO_FILL_EXPRS = ", ".join(
    f"{zero_if_missing(name)} AS {name}" for name in _NUMERIC_COLUMNS
)


def build_stage_two_ctes(
    raw_table: str, metadata_table: str = "ciudades_metadata", prefix: str = ""
) -> str:
    """Build the `renamed`, `filled`, `latest`, `hourly`, `unrounded` and `summary` CTEs."""
    rounding_exprs = _round_to_two_decimals(
        "temp_promedio_c",
        "sensacion_max_c",
        "sensacion_min_c",
        "humedad_promedio",
        "viento_promedio",
        "precipitacion_total",
    )
    tiebreak_order = ", ".join(
        f"{name} DESC" for name in (*_NUMERIC_COLUMNS, "fecha", "hora")
    )
    return f"""
{prefix}renamed AS (
    SELECT time AS time_utc, temperature_2m AS temperatura_c, relative_humidity_2m AS humidity_pct,
           wind_speed_10m AS viento_kmh, precipitation AS precipitacion_mm, weather_code,
           ciudad AS city, latitud, longitud, fecha_extraccion, fecha, hora
    FROM {raw_table}),
{prefix}filled AS (
    SELECT * REPLACE ({_ZERO_FILL_EXPRS}, coalesce(city, 'Sin dato') AS city) FROM {prefix}renamed),
{prefix}latest AS (
    SELECT * FROM {prefix}filled
    QUALIFY row_number() OVER (
        PARTITION BY city, time_utc ORDER BY fecha_extraccion DESC, {tiebreak_order}) = 1),
{prefix}hourly AS (
    SELECT replace(time_utc, 'T', ' ') || ':00' AS time_utc, temperatura_c,
           trunc(humidity_pct)::BIGINT AS humidity_pct, viento_kmh, precipitacion_mm,
           trunc(weather_code)::BIGINT AS weather_code, city, h.latitud, h.longitud,
           h.fecha_extraccion, fecha, hora,
           CASE WHEN temperatura_c < 10 THEN 'Frío' WHEN temperatura_c < 20 THEN 'Templado'
                ELSE 'Cálido' END AS temperatura_categoria,
           viento_kmh > 50 AS alerta_viento,
           {felt("temperatura_c", "viento_kmh")} AS sensacion_termica_c,
           elevacion_m, provincia, zona_horaria, poblacion
    FROM {prefix}latest h LEFT JOIN {metadata_table} m ON m.ciudad_nombre = h.city),
{prefix}unrounded AS (
    SELECT city, fecha, max(temperatura_c) AS temp_max_c, min(temperatura_c) AS temp_min_c,
           {_exact_sum("temperatura_c")} / count(*) AS temp_promedio_c,
           max(sensacion_termica_c) AS sensacion_max_c, min(sensacion_termica_c) AS sensacion_min_c,
           {_exact_sum("humidity_pct")} / count(*) AS humedad_promedio,
           max(viento_kmh) AS viento_max_kmh,
           {_exact_sum("viento_kmh")} / count(*) AS viento_promedio,
           {_exact_sum("precipitacion_mm")} AS precipitacion_total,
           count(*) FILTER (alerta_viento) AS horas_con_alerta, count(*) AS registros_horarios
    FROM {prefix}hourly GROUP BY city, fecha),
{prefix}summary AS (SELECT * REPLACE ({rounding_exprs}) FROM {prefix}unrounded)"""


def _is_malformed_array(name: str) -> str:
    array = f"(doc -> '$.hourly.{name}')"
    return f"""
        (json_exists(doc, '$.hourly.{name}') AND (
            json_type(doc, '$.hourly.{name}') <> 'ARRAY'
            OR json_array_length({array}) <> json_array_length(doc, '$.hourly.time')
            OR NOT list_has_all(['UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'],
                                json_type(doc, '$.hourly.{name}[*]'))))"""


_PARSED_JSON = """
    CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END"""
_RESPONSE_ERROR_CASES = """
    WHEN status IS NULL THEN 'no_answer'
    WHEN status <> 200 THEN 'http_status'
    WHEN doc IS NULL THEN 'bad_json'"""
_UNNESTED_MEASURES = ", ".join(
    f"unnest((doc ->> '$.hourly.{name}[*]')::DOUBLE[]) AS {name}" for name in MEASURES
)

RESPONSE_CTES = rf"""
forecasts AS (
    SELECT *, CASE {_RESPONSE_ERROR_CASES}
        WHEN json_type(doc, '$.hourly.time') IS DISTINCT FROM 'ARRAY' THEN 'no_time'
        WHEN {" OR ".join(map(_is_malformed_array, MEASURES))} THEN 'bad_arrays'
        WHEN len(list_filter(doc ->> '$.hourly.time[*]', lambda t:
                 t IS NULL OR NOT regexp_full_match(t, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d')
                 OR try_strptime(t, '%Y-%m-%dT%H:%M') IS NULL)) > 0 THEN 'bad_time'
        END AS reason
    FROM (SELECT *, {_PARSED_JSON} AS doc FROM forecast_responses)),
good_forecasts AS MATERIALIZED (SELECT * FROM forecasts WHERE reason IS NULL),
decoded AS (
    SELECT *, time[1:10] AS fecha, time[12:13] AS hora FROM (
        SELECT response_id, run_id, unnest(doc ->> '$.hourly.time[*]') AS time,
               {_UNNESTED_MEASURES},
               nombre AS ciudad, latitud, longitud, fetched_at AS fecha_extraccion
        FROM good_forecasts)),
geocodes AS (
    SELECT *, CASE {_RESPONSE_ERROR_CASES} END AS reason
    FROM (SELECT *, {_PARSED_JSON} AS doc FROM geocode_responses)),
matches AS (
    SELECT response_id, run_date, nombre AS ciudad_nombre, (best ->> 'id')::BIGINT AS geo_id,
           best ->> 'name' AS geo_nombre, (best ->> 'latitude')::DOUBLE AS latitud,
           (best ->> 'longitude')::DOUBLE AS longitud,
           (best ->> 'elevation')::DOUBLE AS elevacion_m,
           best ->> 'country' AS pais, best ->> 'country_code' AS codigo_pais,
           best ->> 'admin1' AS provincia, best ->> 'timezone' AS zona_horaria,
           (best ->> 'population')::BIGINT AS poblacion, fetched_at AS fecha_extraccion
    FROM (SELECT *, doc -> '$.results[0]' AS best FROM geocodes
          WHERE reason IS NULL AND json_array_length(doc, '$.results') > 0))"""

_METADATA_LATEST_FIRST_ORDER = ", ".join(
    f"{name} DESC NULLS LAST"
    for name in (
        "fecha_extraccion geo_id geo_nombre latitud longitud elevacion_m pais codigo_pais"
        " provincia zona_horaria poblacion"
    ).split()
)

READINGS_CTES = f"""
raw AS (
    SELECT {select_nan_as_null(*MEASURES, "latitud", "longitud")}, time::TIMESTAMP AS moment
    FROM clima_horario),
readings AS (
    SELECT * FROM raw WHERE ciudad IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ciudad, time ORDER BY {LATEST_FIRST_ORDER}) = 1)"""

CITY_METADATA_CTE = f"""
city_metadata AS (
    SELECT * FROM (
        SELECT {select_nan_as_null("latitud", "longitud", "elevacion_m")} FROM ciudades_metadata)
    QUALIFY row_number() OVER (PARTITION BY ciudad_nombre ORDER BY {_METADATA_LATEST_FIRST_ORDER}) = 1)"""

STAGE_TWO_CTES = build_stage_two_ctes("clima_horario")

FAILED_RESPONSES = f"""
WITH {RESPONSE_CTES}
SELECT endpoint, response_id, endpoint || '/' || coalesce(nombre, 'Sin dato') AS context, status,
       reason, left(body, 200) AS excerpt
FROM (SELECT 'forecast' AS endpoint, * FROM forecasts
      UNION ALL BY NAME SELECT 'geocoding' AS endpoint, * FROM geocodes)
WHERE reason IS NOT NULL"""

EXPLODED_HOURS = (
    f"WITH {RESPONSE_CTES} SELECT response_id, time, {MEASURE_LIST} FROM decoded"
)

HOUR_PROVENANCE = f"""
WITH {RESPONSE_CTES} SELECT response_id, time, ciudad, latitud, longitud, fecha_extraccion FROM decoded"""

PARTITION_KEYS = (
    f"WITH {RESPONSE_CTES} SELECT response_id, time, fecha, hora FROM decoded"
)

MATCHED_RESPONSES = f"""
WITH {RESPONSE_CTES}
SELECT response_id, run_date, ciudad_nombre AS nombre, fecha_extraccion AS fetched_at
FROM matches"""

FIRST_MATCHES = f"""
WITH {RESPONSE_CTES} SELECT response_id, ciudad_nombre AS nombre, geo_id, geo_nombre FROM matches"""

FLATTENED_MATCHES = (
    f"WITH {RESPONSE_CTES} SELECT * EXCLUDE (response_id, run_date) FROM matches"
)

COMBINED_BATCHES = f"""
SELECT {select_nan_as_null(*MEASURES, "latitud", "longitud", "wind_gusts_10m")}
FROM (SELECT * FROM clima_lote UNION ALL BY NAME SELECT * FROM clima_variante)"""

RENAMED_HOURS = f"WITH {STAGE_TWO_CTES} SELECT * FROM renamed"

ZERO_FILLED_HOURS = (
    f"WITH {STAGE_TWO_CTES} SELECT * REPLACE ({_ZERO_FILL_EXPRS}) FROM renamed"
)

FILLED_HOURS = f"WITH {STAGE_TWO_CTES} SELECT * FROM filled"

LATEST_HOURS = f"WITH {STAGE_TWO_CTES} SELECT * FROM latest"

TIMESTAMPED_HOURS = f"""
WITH {STAGE_TWO_CTES} SELECT * REPLACE (time_utc::TIMESTAMP AS time_utc) FROM latest"""

FORMATTED_HOURS = f"""
WITH {STAGE_TWO_CTES} SELECT * REPLACE (time_utc::TIMESTAMP::VARCHAR AS time_utc) FROM latest"""

TRUNCATED_HOURS = f"""
WITH {STAGE_TWO_CTES}
SELECT * REPLACE (trunc(humidity_pct)::BIGINT AS humidity_pct,
                  trunc(weather_code)::BIGINT AS weather_code)
FROM latest"""

TEMPERATURE_BANDS = f"""
WITH {STAGE_TWO_CTES}
SELECT city, time_utc, temperatura_c,
       ['Frío', 'Templado', 'Cálido'][1 + (temperatura_c >= 10)::INT + (temperatura_c >= 20)::INT]
           AS temperatura_categoria
FROM latest"""

WIND_ALERT_FLAGS = f"""
WITH {STAGE_TWO_CTES} SELECT city, time_utc, viento_kmh, viento_kmh > 50 AS alerta_viento FROM latest"""

APPARENT_TEMPERATURES = f"""
WITH {STAGE_TWO_CTES}
SELECT city, time_utc, temperatura_c, viento_kmh,
       {felt("temperatura_c", "viento_kmh")} AS sensacion_termica_c
FROM latest"""

PROCESSED_HOURS = f"WITH {STAGE_TWO_CTES} SELECT * FROM hourly"

UNROUNDED_SUMMARY = f"WITH {STAGE_TWO_CTES} SELECT * FROM unrounded"

DAILY_SUMMARY = f"WITH {STAGE_TWO_CTES} SELECT * FROM summary ORDER BY city, fecha"

REPORT_COLUMNS = "city, fecha, temp_max_c, temp_min_c, temp_promedio_c, precipitacion_total, horas_con_alerta"

DAILY_REPORT = f"WITH {STAGE_TWO_CTES} SELECT {REPORT_COLUMNS} FROM summary"
