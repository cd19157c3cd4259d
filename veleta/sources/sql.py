"""DuckDB SQL used to independently validate requests, replayed responses and table writes."""

from veleta.operators.sql import CITY_METADATA_CTE, zero_if_missing


def _format_coordinate(column: str) -> str:
    # DuckDB also prints the shortest representation, but uses scientific notation below 0.0001.
    return f"""
        CASE WHEN {column} <> 0 AND abs({column}) < 0.0001
             THEN rtrim({column}::VARCHAR::DECIMAL(38, 36)::VARCHAR, '0')
             ELSE {column}::VARCHAR END"""


def forecast_url(start_date: str, end_date: str) -> str:
    """Return a SQL expression that builds the forecast URL from a row's coordinates."""
    return f"""
        'https://forecast.invalid/v1/forecast?latitude=' || {_format_coordinate("latitud")}
        || '&longitude=' || {_format_coordinate("longitud")}
        || '&hourly=temperature_2m%2Crelative_humidity_2m%2Cwind_speed_10m%2Cprecipitation'
        || '%2Cweather_code&start_date=' || {start_date} || '&end_date=' || {end_date}
        || '&timezone=America%2FArgentina%2FBuenos_Aires&wind_speed_unit=kmh'"""


_RUN_DATE = "'2024-04-01'"
_LOCATIONS_WITH_COORDINATES = (
    "(SELECT * FROM ciudades WHERE NOT isnan(latitud) AND NOT isnan(longitud))"
)

FORECAST_URLS = f"SELECT *, {forecast_url(_RUN_DATE, _RUN_DATE)} AS url FROM {_LOCATIONS_WITH_COORDINATES}"

GEOCODE_URLS = """
SELECT nombre,
       'https://geocoding.invalid/v1/search?name=' || replace(url_encode(nombre), '%20', '+')
       || '&count=1&language=es&format=json' AS url
FROM ciudades WHERE nombre IS NOT NULL"""

REPLAYED_FORECASTS = f"""
SELECT c.nombre, c.latitud, c.longitud, status, body, fetched_at
FROM {_LOCATIONS_WITH_COORDINATES} c LEFT JOIN (
    SELECT * FROM forecast_responses WHERE run_date = {_RUN_DATE}
    QUALIFY row_number() OVER (
        PARTITION BY latitud, longitud ORDER BY fetched_at DESC, response_id DESC) = 1
) r ON c.latitud = r.latitud AND c.longitud = r.longitud"""

REPLAYED_POLL = f"""
SELECT 'forecast' AS endpoint, nombre, {_RUN_DATE} AS run_date, status, body, fetched_at
FROM ({REPLAYED_FORECASTS})
UNION ALL
SELECT 'geocoding', nombre, {_RUN_DATE}, status, body, fetched_at
FROM ciudades LEFT JOIN (
    SELECT * FROM geocode_responses WHERE run_date = {_RUN_DATE}
    QUALIFY row_number() OVER (PARTITION BY nombre ORDER BY fetched_at DESC, response_id DESC) = 1
) USING (nombre)
WHERE nombre IS NOT NULL"""

STORED_BATCH = "SELECT * FROM clima_lote"

PARTITION_STATS = """
SELECT fecha, hora, count(*) AS n_rows, count(DISTINCT [ciudad]) AS n_cities,
       n_rows - n_cities AS n_superseded,
       min(fecha_extraccion) AS first_extraction, max(fecha_extraccion) AS last_extraction
FROM (FROM clima_horario UNION ALL FROM clima_lote UNION ALL FROM clima_lote)
GROUP BY fecha, hora"""

LATEST_METADATA = f"WITH {CITY_METADATA_CTE} SELECT * FROM city_metadata"

CLEANED_VARIANT = f"""
SELECT coalesce(ciudad, 'Sin dato') AS city, time AS time_utc,
       {zero_if_missing("wind_speed_10m")} AS viento_kmh,
       {zero_if_missing("wind_gusts_10m")} AS wind_gusts_10m,
       {zero_if_missing("temperature_2m")} AS temperatura_c,
       coalesce(relative_humidity_2m, 0) AS humidity_pct, coalesce(weather_code, 0) AS weather_code,
       {zero_if_missing("latitud")} AS latitud,
       {zero_if_missing("longitud")} AS longitud, fecha_extraccion, fecha, hora
FROM clima_variante"""
