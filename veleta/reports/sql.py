"""DuckDB SQL equivalents of the weather reports, used to validate the results independently."""

from veleta.operators.sql import CITY_METADATA_CTE, READINGS_CTES, felt

_ENRICHED_READINGS_CTES = f"""
{READINGS_CTES}, {CITY_METADATA_CTE},
described AS (
    SELECT r.*, pais, provincia, zona_horaria, poblacion
    FROM readings r LEFT JOIN city_metadata ON ciudad_nombre = ciudad)"""

_MIN_COVERAGE_DAYS_CTES = f"""
{READINGS_CTES},
days AS (
    SELECT ciudad, fecha, min(temperature_2m) AS low, max(temperature_2m) AS high
    FROM readings GROUP BY ciudad, fecha HAVING count(temperature_2m) >= 18)"""

WEEKS_AND_MONTHS = f"""
WITH {READINGS_CTES}
SELECT ciudad, period, strftime(date_trunc(period, fecha::DATE), '%Y-%m-%d') AS period_start,
       count(DISTINCT fecha) AS n_days, count(*) AS n_hours, min(temperature_2m) AS temp_min,
       max(temperature_2m) AS temp_max, avg(temperature_2m) AS temp_mean,
       max(wind_speed_10m) AS wind_max, sum(precipitation) AS rain_total,
       count(*) FILTER (wind_speed_10m > 50) AS alert_hours
FROM (SELECT *, unnest(['week', 'month']) AS period FROM readings) GROUP BY ALL"""

# Besides the IANA names, DuckDB recognizes the SystemV zones and some three-letter abbreviations.
LOCAL_DAYS = f"""
WITH {_ENRICHED_READINGS_CTES},
zones AS (
    SELECT name FROM pg_timezone_names()
    WHERE name NOT LIKE 'SystemV/%' AND (length(name) <> 3 OR name IN (
        'CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROK', 'UCT', 'UTC', 'WET'))),
zoned AS (
    SELECT *, coalesce(name, 'Etc/GMT+3') AS zone, moment + INTERVAL 3 HOUR AS utc
    FROM described LEFT JOIN zones ON name = zona_horaria)
SELECT ciudad, strftime(timezone(zone, timezone('UTC', utc)), '%Y-%m-%d') AS local_date, zone,
       strftime(min(utc), '%Y-%m-%dT%H:00') AS first_utc, count(*) AS n_hours,
       min(temperature_2m) AS temp_min, max(temperature_2m) AS temp_max,
       sum(precipitation) AS rain_total
FROM zoned GROUP BY ALL"""

DAILY_CONDITIONS = f"""
WITH {READINGS_CTES},
coded AS (
    SELECT ciudad, fecha, hora, temperature_2m AS t, trunc(weather_code)::BIGINT AS code,
           count(weather_code) OVER (PARTITION BY ciudad, fecha, trunc(weather_code)) AS frequency
    FROM readings)
SELECT ciudad, fecha, count(*) FILTER (t < 10) AS hours_frio,
       count(*) FILTER (t >= 10 AND t < 20) AS hours_templado,
       count(*) FILTER (t >= 20) AS hours_calido, count(*) - count(t) AS hours_unknown,
       first(code ORDER BY frequency DESC, code DESC) AS main_code, max(code) AS worst_code,
       first(hora ORDER BY t DESC, hora) FILTER (t IS NOT NULL) AS warmest_hora
FROM coded GROUP BY ciudad, fecha"""

DAILY_EXTREMES = f"""
WITH {READINGS_CTES},
days AS (
    SELECT ciudad, fecha, max(temperature_2m) AS hottest, min(temperature_2m) AS coldest,
           max(wind_speed_10m) AS windiest, round(sum(precipitation), 6) + 0.0 AS wettest
    FROM readings GROUP BY ALL)
SELECT fecha, metric,
       row_number() OVER (
           PARTITION BY fecha, metric ORDER BY if(metric = 'coldest', score, -score), ciudad
       )::INT AS place,
       ciudad, score
FROM days UNPIVOT (score FOR metric IN (hottest, coldest, windiest, wettest)) QUALIFY place <= 10"""

DEGREE_DAYS = f"""
WITH {_MIN_COVERAGE_DAYS_CTES}
SELECT *, sum(heating) OVER to_date AS heating_to_date, sum(cooling) OVER to_date AS cooling_to_date
FROM (SELECT ciudad, fecha, (low + high) / 2 AS temp_mid, greatest(18 - temp_mid, 0) AS heating,
             greatest(temp_mid - 18, 0) AS cooling FROM days)
WINDOW to_date AS (PARTITION BY ciudad ORDER BY fecha)"""

WARM_SPELLS = f"""
WITH {_MIN_COVERAGE_DAYS_CTES},
thresholds AS (
    SELECT ciudad, list_sort(list(high))[(4 * count(*) + 4) // 5] AS threshold
    FROM days GROUP BY ciudad),
warm AS (
    SELECT *, fecha::DATE - row_number() OVER (PARTITION BY ciudad ORDER BY fecha)::INT AS run
    FROM days JOIN thresholds USING (ciudad) WHERE high > threshold)
SELECT ciudad, min(fecha) AS start_date, max(fecha) AS end_date, count(*) AS n_days, threshold,
       max(high) AS peak_temp
FROM warm GROUP BY ciudad, threshold, run HAVING n_days >= 3"""

WIND_EPISODES = f"""
WITH {READINGS_CTES}
SELECT ciudad, min(time) AS start_time, max(time) AS end_time, count(*) AS n_hours,
       max(wind_speed_10m) AS peak_kmh, first(time ORDER BY wind_speed_10m DESC, time) AS peak_time
FROM (SELECT *, moment - to_hours(row_number() OVER (PARTITION BY ciudad ORDER BY moment)) AS run
      FROM readings WHERE wind_speed_10m > 50)
GROUP BY ciudad, run"""

RAIN_EVENTS = f"""
WITH {READINGS_CTES},
wet AS (
    SELECT *, date_diff('hour', lag(moment) OVER (PARTITION BY ciudad ORDER BY moment), moment)
              AS apart
    FROM readings WHERE precipitation > 0)
SELECT ciudad, min(time) AS start_time, max(time) AS end_time, count(*) AS wet_hours,
       sum(precipitation) AS total_mm, max(precipitation) AS peak_mm,
       first(apart ORDER BY moment) AS hours_since_previous
FROM (SELECT *, count(*) FILTER (apart > 6) OVER (PARTITION BY ciudad ORDER BY moment) AS run
      FROM wet)
GROUP BY ciudad, run"""

ROLLING_24H = f"""
WITH {READINGS_CTES}
SELECT r.ciudad, r.time, count(*) OVER last_day AS n_hours,
       sum(r.precipitation) OVER last_day AS rain_24h,
       avg(r.temperature_2m) OVER last_day AS temp_mean_24h,
       max(r.wind_speed_10m) OVER last_day AS wind_max_24h,
       r.temperature_2m - b.temperature_2m AS temp_change_24h
FROM readings r LEFT JOIN readings b
    ON b.ciudad = r.ciudad AND b.moment = r.moment - INTERVAL 24 HOUR
WINDOW last_day AS (PARTITION BY r.ciudad ORDER BY r.moment RANGE INTERVAL 23 HOUR PRECEDING)"""

HOURLY_NORMALS = f"""
WITH {READINGS_CTES}
SELECT ciudad, hora, count(*) AS n, avg(t) AS temp_mean, stddev_samp(t) AS temp_sd,
       quantile_cont(t, 0.1) AS temp_p10, quantile_cont(t, 0.5) AS temp_p50,
       quantile_cont(t, 0.9) AS temp_p90
FROM (SELECT *, temperature_2m AS t FROM readings) WHERE t IS NOT NULL GROUP BY ciudad, hora"""

TEMPERATURE_ANOMALIES = f"""
WITH {READINGS_CTES}
SELECT r.ciudad, r.time, r.temperature_2m, count(b.temperature_2m) AS n_baseline,
       avg(b.temperature_2m) AS baseline_mean, stddev_samp(b.temperature_2m) AS baseline_sd,
       (r.temperature_2m - baseline_mean) / baseline_sd AS z
FROM readings r JOIN readings b USING (ciudad, hora)
WHERE r.fecha::DATE - b.fecha::DATE BETWEEN 1 AND 14
GROUP BY r.ciudad, r.time, r.temperature_2m
HAVING n_baseline >= 7 AND min(b.temperature_2m) < max(b.temperature_2m) AND abs(round(z, 6)) > 3"""

CODE_TRANSITIONS = f"""
WITH {READINGS_CTES},
coded AS (SELECT ciudad, moment, trunc(weather_code)::BIGINT AS code FROM readings
          WHERE weather_code IS NOT NULL)
SELECT a.code AS from_code, b.code AS to_code, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY a.code) AS probability
FROM coded a JOIN coded b ON b.ciudad = a.ciudad AND b.moment = a.moment + INTERVAL 1 HOUR
GROUP BY a.code, b.code"""

REGION_ROLLUP = f"""
WITH {_ENRICHED_READINGS_CTES}
SELECT fecha, CASE grouping(pais, provincia) WHEN 0 THEN 'province' WHEN 1 THEN 'country'
              ELSE 'all' END AS level,
       pais, provincia, count(DISTINCT ciudad) AS n_cities, count(*) AS n_hours,
       count(*) FILTER (wind_speed_10m > 50) AS alert_hours,
       min(t) AS temp_min, max(t) AS temp_max, avg(t) AS temp_mean,
       sum(t * poblacion) FILTER (poblacion > 0)
           / sum(poblacion) FILTER (poblacion > 0 AND t IS NOT NULL) AS temp_weighted
FROM (SELECT * REPLACE (coalesce(pais, 'Sin dato') AS pais,
                        coalesce(provincia, 'Sin dato') AS provincia), temperature_2m AS t
      FROM described)
GROUP BY fecha, ROLLUP (pais, provincia)"""

POPULATION_EXPOSURE = f"""
WITH {_ENRICHED_READINGS_CTES}
SELECT time, count(*) AS n_cities, count(*) FILTER (windy) AS alert_cities,
       count(*) FILTER (freezing) AS freezing_cities, coalesce(sum(poblacion), 0)::BIGINT AS people,
       coalesce(sum(poblacion) FILTER (windy), 0)::BIGINT AS alert_people,
       coalesce(sum(poblacion) FILTER (freezing), 0)::BIGINT AS freezing_people
FROM (SELECT *, wind_speed_10m > 50 AS windy,
             {felt("temperature_2m", "wind_speed_10m")} < 0 AS freezing
      FROM described)
GROUP BY time"""
