"""DuckDB SQL equivalents of the data quality reports, used as an independent check."""

from veleta.operators.sql import (
    RESPONSE_CTES,
    MEASURE_LIST,
    LATEST_FIRST_ORDER,
    READINGS_CTES,
    STAGE_TWO_CTES,
    build_stage_two_ctes,
)
from veleta.schemas import CONTINUOUS_MEASURES, MEASURES, RAW_HOURS
from veleta.sources.sql import forecast_url
from veleta.spatial.sql import PLACES_CTE

_HOUR_FORMAT = "'%Y-%m-%dT%H:00'"

_VERSIONS_CTES = f"""
{READINGS_CTES},
versions AS (
    SELECT * FROM raw WHERE ciudad IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ciudad, time, fecha_extraccion ORDER BY {LATEST_FIRST_ORDER}) = 1)"""


def _missing_value_counts_sql(label: str, columns: list[str]) -> str:
    null_count_expr = " + ".join(f"({name} IS NULL)::INT" for name in columns)
    return f"""
        SELECT '{label}' AS column_name, count(*) * {len(columns)} AS n_cells,
               coalesce(sum({null_count_expr}), 0)::BIGINT AS missing_before, missing_before AS replaced,
               0::BIGINT AS remaining, count(*) FILTER ({null_count_expr} > 0) AS rows_affected
        FROM raw"""


MISSING_VALUE_COUNTS = f"WITH {READINGS_CTES} " + " UNION ALL ".join(
    [_missing_value_counts_sql(name, [name]) for name in RAW_HOURS.names]
    + [_missing_value_counts_sql("total", RAW_HOURS.names)]
)

PROCESSING_COUNTS = f"""
WITH {STAGE_TWO_CTES}
SELECT 'hourly_rows_read' AS metric, count(*) AS n FROM clima_horario
UNION ALL SELECT 'metadata_rows_read', count(*) FROM ciudades_metadata
UNION ALL SELECT 'duplicates_removed', (SELECT count(*) FROM clima_horario) - count(*) FROM latest
UNION ALL SELECT 'rows_before_join', count(*) FROM latest
UNION ALL SELECT 'rows_unmatched', count(*) FROM latest
          WHERE city NOT IN (SELECT ciudad_nombre FROM ciudades_metadata)
UNION ALL SELECT 'rows_after_join', count(*) FROM hourly
UNION ALL SELECT 'summary_rows', count(DISTINCT (city, fecha)) FROM filled"""

RUN_OUTCOMES = f"""
WITH {RESPONSE_CTES}
SELECT run_id, count(reason) = 0 AS accepted, count(*) AS n_answers, count(reason) AS n_failed,
       CASE WHEN accepted THEN 0 ELSE n_answers - n_failed END AS good_answers_lost,
       first(reason ORDER BY response_id) FILTER (reason IS NOT NULL) AS first_reason
FROM forecasts GROUP BY run_id"""

JOIN_OUTCOMES = """
SELECT city,
       CASE WHEN count(time) = 0 THEN 'unused' WHEN count(is_match) = 0 THEN 'unmatched'
            WHEN count(is_match) = 1 THEN 'matched' ELSE 'repeated' END AS state,
       count(DISTINCT time) AS n_hours, count(is_match) AS n_matches,
       n_hours * greatest(n_matches, 1) AS joined_rows
FROM (SELECT coalesce(ciudad, 'Sin dato') AS city, time FROM clima_horario
      UNION ALL BY NAME SELECT ciudad_nombre AS city, true AS is_match FROM ciudades_metadata)
GROUP BY city"""

COVERAGE_GAPS = f"""
SELECT ciudad, strftime(previous + INTERVAL 1 HOUR, {_HOUR_FORMAT}) AS gap_start,
       strftime(moment - INTERVAL 1 HOUR, {_HOUR_FORMAT}) AS gap_end,
       date_diff('hour', previous, moment) - 1 AS n_hours
FROM (SELECT *, lag(moment) OVER (PARTITION BY ciudad ORDER BY moment) AS previous
      FROM (SELECT DISTINCT ciudad, time::TIMESTAMP AS moment FROM clima_horario))
WHERE ciudad IS NOT NULL AND n_hours > 0"""

INCOMPLETE_RANGES = """
WITH calendar AS (
    SELECT unnest(generate_series(min(fecha)::DATE, max(fecha)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM clima_horario),
stored AS (
    SELECT ciudad AS nombre, fecha::DATE AS day, count(DISTINCT time) AS n
    FROM clima_horario GROUP BY ALL),
incomplete AS (
    SELECT nombre, day, 24 - coalesce(n, 0) AS missing,
           day - row_number() OVER (PARTITION BY nombre ORDER BY day)::INT AS run
    FROM (SELECT DISTINCT nombre, day FROM ciudades, calendar WHERE nombre IS NOT NULL)
    LEFT JOIN stored USING (nombre, day) WHERE coalesce(n, 0) < 24)
SELECT nombre, min(day)::VARCHAR AS start_date, max(day)::VARCHAR AS end_date, count(*) AS n_days,
       sum(missing)::BIGINT AS missing_hours
FROM incomplete GROUP BY nombre, run"""

BACKFILL_URLS = f"""
WITH {PLACES_CTE}
SELECT nombre, start_date, end_date, {forecast_url("start_date", "end_date")} AS url,
       CASE WHEN latitud IS NULL THEN 'no_position' END AS reason
FROM ({INCOMPLETE_RANGES}) LEFT JOIN places USING (nombre)"""

FRESHNESS = """
WITH stored AS (
    SELECT ciudad, max(time) AS last_time, max(fecha_extraccion) AS last_extraction,
           date_diff('hour', max(time)::TIMESTAMP,
                     (SELECT max(time)::TIMESTAMP FROM clima_horario)) AS hours_behind,
           count(DISTINCT fecha_extraccion) AS polls,
           count(*) FILTER (fecha_extraccion::TIMESTAMP::DATE > fecha::DATE) AS late
    FROM clima_horario WHERE ciudad IS NOT NULL GROUP BY ciudad),
listed AS (SELECT DISTINCT nombre FROM ciudades WHERE nombre IS NOT NULL)
SELECT coalesce(ciudad, nombre) AS ciudad,
       CASE WHEN nombre IS NULL THEN 'unlisted' WHEN last_time IS NULL THEN 'never'
            WHEN hours_behind >= 24 THEN 'stale' ELSE 'fresh' END AS state,
       last_time, last_extraction, hours_behind, coalesce(polls, 0) AS n_extractions,
       coalesce(late, 0) AS late_rows
FROM stored FULL JOIN listed ON ciudad = nombre"""

TEMPERATURE_SPIKES = f"""
WITH {READINGS_CTES}
SELECT r.ciudad, r.time, r.temperature_2m, b.temperature_2m AS temp_before,
       a.temperature_2m AS temp_after
FROM readings r
JOIN readings b ON b.ciudad = r.ciudad AND b.moment = r.moment - INTERVAL 1 HOUR
JOIN readings a ON a.ciudad = r.ciudad AND a.moment = r.moment + INTERVAL 1 HOUR
WHERE (round(r.temperature_2m - temp_before, 6) > 8 AND round(r.temperature_2m - temp_after, 6) > 8)
   OR (round(temp_before - r.temperature_2m, 6) > 8 AND round(temp_after - r.temperature_2m, 6) > 8)
"""

STUCK_RUNS = f"""
WITH {READINGS_CTES}
SELECT ciudad, min(time) AS start_time, max(time) AS end_time, count(*) AS n_hours, temperature_2m
FROM (SELECT *, moment - to_hours(row_number() OVER (
                    PARTITION BY ciudad, temperature_2m ORDER BY moment)) AS run
      FROM readings WHERE temperature_2m IS NOT NULL)
GROUP BY ciudad, temperature_2m, run HAVING n_hours >= 6"""

CODE_CONTRADICTIONS = f"""
WITH {READINGS_CTES}
SELECT ciudad, time, weather_code, temperature_2m, relative_humidity_2m, precipitation,
       concat_ws(',',
           CASE WHEN weather_code < 50 AND precipitation > 0 THEN 'rain_with_dry_code' END,
           CASE WHEN weather_code >= 50 AND precipitation <= 0 THEN 'wet_code_without_rain' END,
           CASE WHEN weather_code IN (71, 73, 75, 77, 85, 86) AND temperature_2m > 5
                THEN 'snow_in_warm_air' END,
           CASE WHEN weather_code IN (45, 48) AND relative_humidity_2m < 80
                THEN 'fog_in_dry_air' END) AS broken
FROM readings WHERE weather_code IN (FROM range(100)) AND broken <> ''"""

INTERPOLATED_TEMPERATURES = f"""
WITH {READINGS_CTES},
measured AS (SELECT ciudad, moment, temperature_2m AS t FROM readings WHERE t IS NOT NULL),
hours AS (
    SELECT ciudad, unnest(generate_series(min(moment), max(moment), INTERVAL 1 HOUR)) AS moment
    FROM measured GROUP BY ciudad),
flanked AS (
    SELECT h.ciudad, h.moment, b.t AS t0, a.t AS t1, date_diff('hour', b.moment, h.moment) AS past,
           date_diff('hour', b.moment, a.moment) AS span
    FROM hours h ASOF JOIN measured b ON b.ciudad = h.ciudad AND b.moment <= h.moment
                 ASOF JOIN measured a ON a.ciudad = h.ciudad AND a.moment >= h.moment)
SELECT ciudad, strftime(moment, {_HOUR_FORMAT}) AS time,
       CASE WHEN span = 0 THEN t0 WHEN span <= 7 THEN t0 + (t1 - t0) * past / span END
           AS temperature_2m,
       CASE WHEN span = 0 THEN 'measured' WHEN span <= 7 THEN 'interpolated' ELSE 'missing' END
           AS origin
FROM flanked"""

_LATEST_VALID_MEASURES = ", ".join(
    f"first({name} ORDER BY fecha_extraccion DESC, {name} DESC) FILTER ({name} {predicate}) AS {name}"
    for name, predicate in {
        "temperature_2m": "BETWEEN -90 AND 60",
        "relative_humidity_2m": "BETWEEN 0 AND 100",
        "wind_speed_10m": "BETWEEN 0 AND 400",
        "precipitation": "BETWEEN 0 AND 500",
        "weather_code": "BETWEEN 0 AND 99 AND weather_code = floor(weather_code)",
    }.items()
)

CURATED_HOURS = f"""
WITH {READINGS_CTES},
hours AS MATERIALIZED (
    SELECT ciudad, time, moment, {_LATEST_VALID_MEASURES} FROM raw WHERE ciudad IS NOT NULL GROUP BY ALL),
runs AS (
    SELECT *, temperature_2m AS t, moment - to_hours(row_number() OVER (
                  PARTITION BY ciudad, temperature_2m ORDER BY moment)) AS run
    FROM hours),
flagged AS MATERIALIZED (
    SELECT r.*, round(t - b.temperature_2m, 6) AS up, round(t - a.temperature_2m, 6) AS down,
           CASE WHEN t IS NULL THEN 'missing'
                WHEN (up > 8 AND down > 8) OR (up < -8 AND down < -8) THEN 'spike'
                WHEN count(*) OVER (PARTITION BY r.ciudad, t, run) >= 6 THEN 'stuck'
                ELSE 'good' END AS temp_flag
    FROM runs r LEFT JOIN hours b ON b.ciudad = r.ciudad AND b.moment = r.moment - INTERVAL 1 HOUR
                LEFT JOIN hours a ON a.ciudad = r.ciudad AND a.moment = r.moment + INTERVAL 1 HOUR),
good AS (SELECT ciudad, moment, t FROM flagged WHERE temp_flag = 'good'),
flanked AS (
    SELECT h.*, b.t AS t0, a.t AS t1, date_diff('hour', b.moment, h.moment) AS past,
           date_diff('hour', b.moment, a.moment) AS span
    FROM flagged h ASOF LEFT JOIN good b ON b.ciudad = h.ciudad AND b.moment <= h.moment
                   ASOF LEFT JOIN good a ON a.ciudad = h.ciudad AND a.moment >= h.moment)
SELECT ciudad, time,
       CASE WHEN span = 0 THEN t WHEN span <= 7 THEN t0 + (t1 - t0) * past / span END
           AS temperature_2m,
       relative_humidity_2m, wind_speed_10m, precipitation, weather_code, temp_flag
FROM flanked"""

FILL_BIAS = f"""
WITH {READINGS_CTES}
SELECT ciudad, fecha, count(*) AS n_hours, count(*) - count(t) AS n_missing,
       avg(coalesce(t, 0)) AS mean_filled, min(coalesce(t, 0)) AS min_filled,
       max(coalesce(t, 0)) AS max_filled,
       avg(t) AS mean_measured, min(t) AS min_measured, max(t) AS max_measured
FROM (SELECT *, temperature_2m AS t FROM readings) GROUP BY ciudad, fecha HAVING n_missing > 0"""

SUPERSEDED_VALUES = f"""
WITH {READINGS_CTES},
ranked AS (
    SELECT *, row_number() OVER hour AS age, first_value(fecha_extraccion) OVER hour AS displaced_at
    FROM raw WHERE ciudad IS NOT NULL
    WINDOW hour AS (PARTITION BY ciudad, time ORDER BY {LATEST_FIRST_ORDER}))
SELECT ciudad, time, variable, arg_min(value, age) AS recovered,
       arg_min(fecha_extraccion, age) AS recovered_from, displaced_at
FROM ranked UNPIVOT (value FOR variable IN ({MEASURE_LIST}))
GROUP BY ciudad, time, variable, displaced_at HAVING min(age) > 1"""

REVISION_COUNTS = f"""
WITH {_VERSIONS_CTES},
steps AS (
    SELECT *, lag(temperature_2m IGNORE NULLS) OVER hour AS temp_before,
           lag(wind_speed_10m IGNORE NULLS) OVER hour AS wind_before
    FROM versions WINDOW hour AS (PARTITION BY ciudad, time ORDER BY fecha_extraccion))
SELECT ciudad, time, count(*) AS n_versions,
       arg_min(temperature_2m, fecha_extraccion) AS first_temp,
       arg_max(temperature_2m, fecha_extraccion) AS last_temp,
       count(*) FILTER (temperature_2m <> temp_before) AS temp_changes,
       count(*) FILTER (wind_before <= 50 AND wind_speed_10m > 50) AS alerts_raised,
       count(*) FILTER (wind_before > 50 AND wind_speed_10m <= 50) AS alerts_withdrawn
FROM steps GROUP BY ciudad, time HAVING n_versions > 1"""

ERRORS_BY_LEAD = f"""
WITH {_VERSIONS_CTES},
errors AS (
    SELECT date_sub('hour', f.fecha_extraccion::TIMESTAMP, f.moment) AS lead_hours,
           {", ".join(f"f.{name} - o.{name} AS {name}" for name in CONTINUOUS_MEASURES)}
    FROM versions f JOIN readings o USING (ciudad, time)
    WHERE f.fecha_extraccion::TIMESTAMP < f.moment AND o.fecha_extraccion::TIMESTAMP >= o.moment)
SELECT variable, lead_hours, count(*) AS n, avg(miss) AS bias, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse
FROM errors UNPIVOT (miss FOR variable IN ({", ".join(CONTINUOUS_MEASURES)}))
GROUP BY variable, lead_hours"""

ALERT_SKILL = f"""
WITH {_VERSIONS_CTES},
verified AS (
    SELECT date_sub('hour', f.fecha_extraccion::TIMESTAMP, f.moment) AS lead_hours,
           f.wind_speed_10m > 50 AS forecast, o.wind_speed_10m > 50 AS came
    FROM versions f JOIN readings o USING (ciudad, time)
    WHERE f.fecha_extraccion::TIMESTAMP < f.moment AND o.fecha_extraccion::TIMESTAMP >= o.moment)
SELECT lead_hours, count(*) AS n, count(*) FILTER (forecast AND came) AS hits,
       count(*) FILTER (came AND NOT forecast) AS misses,
       count(*) FILTER (forecast AND NOT came) AS false_alarms,
       avg(forecast::INT) FILTER (came) AS detection_rate,
       avg((NOT came)::INT) FILTER (forecast) AS false_alarm_ratio
FROM verified WHERE forecast IS NOT NULL AND came IS NOT NULL GROUP BY lead_hours"""

_SAME_MEASURES = " AND ".join(
    f"n.{name} = o.{name}"
    for name in (
        "temperatura_c",
        "humidity_pct",
        "viento_kmh",
        "precipitacion_mm",
        "weather_code",
    )
)

BATCH_OUTCOMES = f"""
WITH {STAGE_TWO_CTES}, {build_stage_two_ctes("clima_lote", prefix="batch_")}
SELECT time_utc[1:10] AS fecha,
       CASE WHEN o.fecha_extraccion IS NULL THEN 'new'
            WHEN n.fecha_extraccion < o.fecha_extraccion THEN 'outdated'
            WHEN n.fecha_extraccion > o.fecha_extraccion
                THEN if({_SAME_MEASURES}, 'confirmed', 'revised')
            ELSE if({_SAME_MEASURES}, 'repeated', 'conflicting') END AS outcome,
       count(*) AS n_hours, count(DISTINCT city) AS n_cities
FROM batch_latest n LEFT JOIN latest o USING (city, time_utc) GROUP BY 1, 2"""

HOURLY_VARIABLE_PROFILE = f"""
WITH {RESPONSE_CTES},
variables AS (
    SELECT run_date, doc, variable,
           '/' || replace(replace(variable, '~', '~0'), '/', '~1') AS pointer
    FROM (SELECT run_date, doc, unnest(json_keys(doc, '$.hourly')) AS variable
          FROM forecasts WHERE status = 200)),
described AS (
    SELECT run_date, variable,
           CASE WHEN json_type(doc, '/hourly_units' || pointer) = 'VARCHAR'
                THEN doc ->> ('/hourly_units' || pointer) ELSE 'Sin dato' END AS unit,
           coalesce(json_type(doc -> ('/hourly' || pointer), '$[*]'), []) AS kinds
    FROM variables)
SELECT run_date, variable, unit, variable IN {("time", *MEASURES)} AS expected,
       count(*) AS n_answers, sum(len(kinds))::BIGINT AS n_values,
       sum(len(list_filter(kinds, lambda kind: kind = 'NULL')))::BIGINT AS n_nulls
FROM described GROUP BY run_date, variable, unit"""

GEOCODER_HISTORY = f"""
WITH {RESPONSE_CTES},
marked AS (
    SELECT *, (geo_id, provincia, poblacion) IS DISTINCT FROM lag((geo_id, provincia, poblacion))
              OVER (PARTITION BY ciudad_nombre ORDER BY fecha_extraccion, response_id) AS is_new
    FROM matches WHERE ciudad_nombre IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (
                  PARTITION BY ciudad_nombre ORDER BY fecha_extraccion, response_id) AS version
    FROM marked)
SELECT ciudad_nombre AS nombre, version, geo_id, provincia, poblacion,
       min(fecha_extraccion) AS valid_from,
       lead(min(fecha_extraccion)) OVER (PARTITION BY ciudad_nombre ORDER BY version) AS valid_to,
       count(*) AS n_answers
FROM numbered GROUP BY ciudad_nombre, version, geo_id, provincia, poblacion"""
