"""DuckDB reference queries that compute each stream's expected output from the full input."""

from veleta.operators.sql import RESPONSE_CTES, RAW_COLUMNS, READINGS_CTES

DECODED_HOURLY_FORECASTS = f"WITH {RESPONSE_CTES} SELECT {RAW_COLUMNS} FROM decoded"

WIND_ALERT_REGISTER = f"""
WITH {READINGS_CTES}
SELECT ciudad, time, min(fecha_extraccion) AS raised_at, max(wind_speed_10m) AS peak_kmh,
       checked_at, bool_or(fecha_extraccion = checked_at) AS active
FROM (SELECT *, max(fecha_extraccion) OVER (PARTITION BY ciudad, time) AS checked_at FROM raw)
WHERE ciudad IS NOT NULL AND wind_speed_10m > 50 GROUP BY ciudad, time, checked_at"""

FETCH_HEALTH = """
SELECT strftime(fetched_at::TIMESTAMP - to_hours(back), '%Y-%m-%dT%H:00') AS window_start,
       count(*) AS n_answers, count(*) FILTER (status IS DISTINCT FROM 200) AS n_failed,
       count(*) FILTER (status = 429) AS n_limited, count(*) - count(status) AS n_timeouts,
       n_failed / n_answers AS failure_rate
FROM (SELECT fetched_at, status, unnest(range(6)) AS back FROM forecast_responses)
GROUP BY window_start"""

FEED_SESSIONS = """
WITH polls AS (
    SELECT ciudad, fecha_extraccion, fecha_extraccion::TIMESTAMP AS moment, count(*) AS n
    FROM clima_horario WHERE ciudad IS NOT NULL GROUP BY ALL),
marked AS (
    SELECT *, moment >= lag(moment) OVER (PARTITION BY ciudad ORDER BY moment) + INTERVAL 36 HOUR
              AS after_outage
    FROM polls)
SELECT ciudad, min(fecha_extraccion) AS first_extraction, max(fecha_extraccion) AS last_extraction,
       sum(n)::BIGINT AS n_rows
FROM (SELECT *, count(*) FILTER (after_outage) OVER (PARTITION BY ciudad ORDER BY moment) AS run
      FROM marked)
GROUP BY ciudad, run"""
