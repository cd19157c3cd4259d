"""DuckDB reference queries used to independently verify the output of the data lake jobs."""

from veleta.operators.sql import (
    RESPONSE_CTES,
    CITY_METADATA_CTE,
    LATEST_FIRST_ORDER,
    RAW_COLUMNS,
    READINGS_CTES,
    REPORT_COLUMNS,
    STAGE_TWO_CTES,
    build_stage_two_ctes,
)
from veleta.quality.sql import INCOMPLETE_RANGES
from veleta.spatial.sql import PLACES_CTE

_STAGE_ONE_CTES = f"""
{RESPONSE_CTES},
runs AS (SELECT run_id, count(reason) = 0 AS accepted FROM forecasts GROUP BY run_id),
ingested AS (
    SELECT {RAW_COLUMNS} FROM decoded WHERE run_id IN (SELECT run_id FROM runs WHERE accepted)),
refreshes AS (
    SELECT run_date, count(reason) = 0 AND run_date IN (SELECT run_date FROM matches) AS accepted
    FROM geocodes GROUP BY run_date),
snapshot AS (
    SELECT * EXCLUDE (response_id, run_date) FROM matches
    WHERE run_date = (SELECT max(run_date) FROM refreshes WHERE accepted))"""

_STAGE_TWO_WITH_BATCH_CTES = build_stage_two_ctes(
    "(FROM clima_horario UNION ALL FROM clima_lote)", prefix="new_"
)

INGESTED_HOURS = f"WITH {_STAGE_ONE_CTES} SELECT * FROM ingested"

_RECORDINGS_CTES = f"""
{RESPONSE_CTES},
recordings AS (
    SELECT * EXCLUDE (nombre) FROM forecasts
    QUALIFY row_number() OVER (
        PARTITION BY latitud, longitud, run_date ORDER BY fetched_at DESC, response_id DESC) = 1)"""

POLL_OUTCOMES = f"""
WITH {_RECORDINGS_CTES},
requests AS (
    SELECT *, '2024-04-01' AS run_date,
           (row_number() OVER (ORDER BY latitud, longitud, nombre NULLS FIRST) + 4) // 5 AS run_no
    FROM ciudades WHERE NOT isnan(latitud) AND NOT isnan(longitud)),
judged AS (
    SELECT q.*, doc, response_id IS NULL OR reason IS NOT NULL AS is_bad,
           bool_or(is_bad) OVER (PARTITION BY run_no) AS is_refused
    FROM requests q LEFT JOIN recordings USING (latitud, longitud, run_date))
SELECT run_no, nombre, latitud, longitud,
       CASE WHEN is_bad THEN 'failed' WHEN is_refused THEN 'refused' ELSE 'stored' END AS outcome,
       if(is_refused, 0, json_array_length(doc, '$.hourly.time'))::BIGINT AS n_rows
FROM judged"""

BACKFILLED_DAYS = f"""
WITH {_RECORDINGS_CTES}, {PLACES_CTE},
wanted AS (
    SELECT nombre, unnest(generate_series(start_date::DATE, end_date::DATE, INTERVAL 1 DAY))
                       ::DATE::VARCHAR AS run_date
    FROM ({INCOMPLETE_RANGES})),
asked AS MATERIALIZED (
    SELECT nombre, run_date AS fecha, p.latitud, status, reason, response_id
    FROM wanted LEFT JOIN places p USING (nombre)
    LEFT JOIN recordings USING (latitud, longitud, run_date)),
hours AS (
    SELECT ciudad AS nombre, fecha, time, true AS was_stored FROM clima_horario
    UNION ALL SELECT nombre, fecha, time, false FROM asked JOIN decoded USING (response_id, fecha))
SELECT nombre, fecha,
       CASE WHEN latitud IS NULL THEN 'no_position' WHEN status IS NULL THEN 'no_answer'
            WHEN reason IS NOT NULL THEN 'failed' WHEN count(DISTINCT time) < 24 THEN 'partial'
            ELSE 'repaired' END AS outcome,
       count(DISTINCT time) FILTER (was_stored) AS hours_before, count(DISTINCT time) AS hours_after
FROM asked LEFT JOIN hours USING (nombre, fecha) GROUP BY nombre, fecha, latitud, status, reason"""

REFRESHED_METADATA = f"WITH {_STAGE_ONE_CTES} SELECT * FROM snapshot"

RAW_LAYER_REPORT = f"""
WITH {_STAGE_ONE_CTES}
SELECT 'raw/clima_horario' AS table_name, (SELECT count(*) FROM clima_horario) AS rows_before,
       (SELECT count(*) FROM runs WHERE accepted) AS runs_accepted,
       (SELECT count(*) FROM runs WHERE NOT accepted) AS runs_refused,
       count(*) AS rows_after, count(DISTINCT ciudad) AS cities_after,
       max(fecha_extraccion) AS last_extraction
FROM (FROM clima_horario UNION ALL FROM ingested)
UNION ALL
SELECT 'raw/ciudades_metadata', (SELECT count(*) FROM ciudades_metadata),
       (SELECT count(*) FROM refreshes WHERE accepted),
       (SELECT count(*) FROM refreshes WHERE NOT accepted),
       count(*), count(DISTINCT ciudad_nombre), max(fecha_extraccion)
FROM (FROM snapshot UNION ALL FROM ciudades_metadata WHERE NOT EXISTS (FROM snapshot))"""

PROCESSED_LAYER_REPORT = f"""
WITH {STAGE_TWO_CTES}
SELECT 'processed/clima_horario' AS table_name, count(*) AS n_rows,
       count(DISTINCT city) AS n_cities, min(fecha) AS first_date, max(fecha) AS last_date
FROM hourly
UNION ALL
SELECT 'processed/resumen_diario', count(*), count(DISTINCT city), min(fecha), max(fecha)
FROM summary"""

REPORT_FROM_RESPONSES = f"""
WITH {_STAGE_ONE_CTES}, {build_stage_two_ctes("ingested", "snapshot")}
SELECT {REPORT_COLUMNS} FROM summary ORDER BY city, fecha"""

INGESTED_PARTITION_STATS = f"""
WITH {_STAGE_ONE_CTES}
SELECT fecha, hora, count(*) AS n_rows, count(DISTINCT ciudad) AS n_cities,
       count(temperature_2m) AS n_temperatures, max(fecha_extraccion) AS last_extraction
FROM ingested GROUP BY fecha, hora"""

RESUMED_REBUILD_COUNTS = f"""
WITH {STAGE_TWO_CTES}, {_STAGE_TWO_WITH_BATCH_CTES}
SELECT fecha, count(*) AS hourly_rows, count(DISTINCT city) AS summary_rows,
       count(*) AS summarised_hours,
       (SELECT count(*) FROM hourly WHERE hourly.fecha = new_hourly.fecha) AS hours_at_stop
FROM new_hourly GROUP BY fecha"""


def _completed_run_sql(run_no: int, prefix: str) -> str:
    numeric_columns = "temperatura_c humidity_pct viento_kmh precipitacion_mm weather_code latitud longitud"
    missing_count_sql = " + ".join(
        f"coalesce(isnan({name}), true)::INT" for name in numeric_columns.split()
    )
    return f"""
        SELECT {run_no} AS run_no, 'done' AS state, count(*) AS hourly_rows_read,
               (SELECT count(*) FROM ciudades_metadata) AS metadata_rows_read,
               coalesce(sum({missing_count_sql} + (city IS NULL)::INT), 0)::BIGINT AS nulls_replaced,
               0::BIGINT AS nulls_remaining,
               count(*) - (SELECT count(*) FROM {prefix}latest) AS duplicates_removed,
               (SELECT count(*) FROM {prefix}latest) AS rows_before_join,
               (SELECT count(*) FROM {prefix}hourly) AS rows_after_join,
               (SELECT count(*) FROM {prefix}hourly) AS hourly_stored,
               (SELECT count(*) FROM {prefix}summary) AS summary_stored
        FROM {prefix}renamed"""


# If the raw table is empty, nothing triggers the failure and the second run succeeds.
PROCESSING_RUNS = f"""
WITH {STAGE_TWO_CTES}, {_STAGE_TWO_WITH_BATCH_CTES},
first_run AS ({_completed_run_sql(1, "")}),
last_run AS ({_completed_run_sql(3, "new_")})
FROM first_run
UNION ALL BY NAME FROM last_run
UNION ALL BY NAME SELECT * REPLACE (2 AS run_no) FROM last_run WHERE hourly_rows_read = 0
UNION ALL BY NAME SELECT 2 AS run_no, 'failed' AS state, hourly_stored, summary_stored
                  FROM first_run WHERE EXISTS (FROM new_renamed)"""

_RETRACTED_FILTER = (
    "fecha_extraccion >= '2024-03-18T12' AND fecha_extraccion < '2024-03-21'"
)

RETRACTED_HOURS = f"""
WITH {build_stage_two_ctes(f"(FROM clima_horario WHERE NOT ({_RETRACTED_FILTER}))")},
lost AS (
    SELECT coalesce(ciudad, 'Sin dato') AS city, time, count(*) AS rows_retracted
    FROM clima_horario WHERE {_RETRACTED_FILTER} GROUP BY ALL)
SELECT lost.*,
       CASE WHEN fecha_extraccion IS NULL THEN 'removed'
            WHEN fecha_extraccion > '2024-03-21' THEN 'unchanged' ELSE 'restored' END AS outcome,
       fecha_extraccion, temperatura_c, viento_kmh > 50 AS alerta_viento, temp_promedio_c,
       registros_horarios
FROM lost LEFT JOIN latest h ON (h.city, h.time_utc) = (lost.city, time)
          LEFT JOIN summary s ON (s.city, s.fecha) = (lost.city, time[1:10])"""

MERGED_HOURS = f"""
WITH {STAGE_TWO_CTES}, {build_stage_two_ctes("clima_lote", prefix="batch_")}
SELECT t.* FROM hourly t ANTI JOIN batch_hourly s
    ON (s.city, s.time_utc) = (t.city, t.time_utc) AND s.fecha_extraccion > t.fecha_extraccion
UNION ALL
SELECT s.* FROM batch_hourly s ANTI JOIN hourly t
    ON (s.city, s.time_utc) = (t.city, t.time_utc) AND s.fecha_extraccion <= t.fecha_extraccion"""

REFRESHED_SUMMARY = f"""
WITH {_STAGE_TWO_WITH_BATCH_CTES},
touched AS (SELECT DISTINCT coalesce(ciudad, 'Sin dato') AS city, fecha FROM clima_lote),
known AS (SELECT DISTINCT coalesce(ciudad, 'Sin dato') AS city, fecha FROM clima_horario)
SELECT s.*, CASE WHEN touched.city IS NULL THEN 'kept' WHEN known.city IS NULL THEN 'inserted'
                 ELSE 'recomputed' END AS change
FROM new_summary s LEFT JOIN touched USING (city, fecha) LEFT JOIN known USING (city, fecha)"""

MERGED_METADATA = f"""
WITH {RESPONSE_CTES}, {CITY_METADATA_CTE},
newest AS (
    SELECT * EXCLUDE (response_id, run_date) FROM matches WHERE ciudad_nombre IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ciudad_nombre ORDER BY fecha_extraccion DESC, response_id DESC) = 1)
SELECT * EXCLUDE (stored),
       CASE WHEN stored THEN 'kept'
            WHEN count(*) OVER (PARTITION BY ciudad_nombre) = 1 THEN 'inserted'
            ELSE 'updated' END AS change
FROM (SELECT *, true AS stored FROM city_metadata UNION ALL SELECT *, false FROM newest)
QUALIFY row_number() OVER (
    PARTITION BY ciudad_nombre ORDER BY fecha_extraccion DESC, stored DESC) = 1"""

HOURS_IN_WINDOW = f"""
WITH {STAGE_TWO_CTES}
SELECT * FROM hourly WHERE time_utc >= '2024-03-08 18:00:00' AND time_utc < '2024-03-12 06:00:00'"""

_AS_OF_FILTER = "fecha_extraccion::TIMESTAMP <= TIMESTAMP '2024-03-15 12:00:00'"

SUMMARY_AS_OF = f"""
WITH {build_stage_two_ctes(f"(FROM clima_horario WHERE {_AS_OF_FILTER})")},
later AS (
    SELECT coalesce(ciudad, 'Sin dato') AS city, fecha, count(*) AS n
    FROM clima_horario WHERE NOT {_AS_OF_FILTER} GROUP BY ALL)
SELECT s.*, coalesce(n, 0) AS later_rows FROM summary s LEFT JOIN later USING (city, fecha)"""

COMPACTED_HOURS = f"""
WITH {READINGS_CTES}
SELECT {RAW_COLUMNS} FROM raw
QUALIFY row_number() OVER (PARTITION BY ciudad, time ORDER BY {LATEST_FIRST_ORDER}) = 1"""

QUARANTINED_HOURS = f"""
WITH {READINGS_CTES}
SELECT {RAW_COLUMNS}, concat_ws(',',
    CASE WHEN temperature_2m < -90 OR temperature_2m > 60 THEN 'temperature_2m' END,
    CASE WHEN relative_humidity_2m < 0 OR relative_humidity_2m > 100
         THEN 'relative_humidity_2m' END,
    CASE WHEN wind_speed_10m < 0 OR wind_speed_10m > 400 THEN 'wind_speed_10m' END,
    CASE WHEN precipitation < 0 OR precipitation > 500 THEN 'precipitation' END,
    CASE WHEN weather_code < 0 OR weather_code > 99 OR weather_code <> floor(weather_code)
         THEN 'weather_code' END) AS broken
FROM raw WHERE broken <> ''"""
