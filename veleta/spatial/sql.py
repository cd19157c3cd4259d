"""Brute-force DuckDB reference queries for validating the spatial analyses on small inputs."""

from veleta.operators.sql import READINGS_CTES


def _haversine_km(a: str, b: str) -> str:
    return f"""
        2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians({b}.latitud - {a}.latitud) / 2), 2)
            + cos(radians({a}.latitud)) * cos(radians({b}.latitud))
              * pow(sin(radians({b}.longitud - {a}.longitud) / 2), 2))))"""


def _has_valid_coordinates(table: str) -> str:
    return f"abs({table}.latitud) <= 90 AND abs({table}.longitud) <= 180"


PLACES_CTE = f"""
places AS (
    SELECT * FROM ciudades WHERE nombre IS NOT NULL AND {_has_valid_coordinates("ciudades")}
    QUALIFY row_number() OVER (PARTITION BY nombre ORDER BY latitud, longitud) = 1)"""

_DISTANCES_CTES = f"""
{PLACES_CTE},
distances AS (SELECT a.nombre AS a, b.nombre AS b, {_haversine_km("a", "b")} AS km FROM places a, places b)"""

_TEMPERATURES_CTES = f"""
{READINGS_CTES},
temperatures AS (
    SELECT ciudad, time, fecha, temperature_2m AS t FROM readings WHERE t IS NOT NULL)"""

NEAREST_PLACES = f"""
WITH {_DISTANCES_CTES}
SELECT a AS nombre,
       row_number() OVER (PARTITION BY a ORDER BY round(km, 6), b)::INT AS neighbor_rank,
       b AS neighbor, km AS distance_km
FROM distances WHERE a <> b QUALIFY neighbor_rank <= 3"""

GEOCODER_DISTANCES = f"""
SELECT c.nombre, c.latitud, c.longitud, geo_id, pais,
       CASE WHEN {_has_valid_coordinates("c")} AND {_has_valid_coordinates("m")} THEN {_haversine_km("c", "m")} END AS distance_km,
       distance_km > 50 AS suspect
FROM ciudades c JOIN ciudades_metadata m ON c.nombre = m.ciudad_nombre"""

DUPLICATE_GROUPS = rf"""
WITH RECURSIVE {_DISTANCES_CTES},
folded AS (
    SELECT nombre, trim(regexp_replace(lower(strip_accents(nombre)), '[\s\pZ]+', ' ', 'g')) AS name
    FROM places),
links AS (
    SELECT a, b FROM distances JOIN folded x ON x.nombre = a JOIN folded y ON y.nombre = b
    WHERE km <= 1 OR (km <= 25 AND x.name = y.name)),
connected(a, b) AS (
    SELECT a, b FROM links UNION SELECT c.a, l.b FROM connected c JOIN links l ON c.b = l.a)
SELECT a AS nombre, min(b) AS canonical, count(*) AS group_size FROM connected GROUP BY a"""

PROPAGATED_PROVINCES = f"""
WITH RECURSIVE {_DISTANCES_CTES},
reached(nombre, provincia, hops) USING KEY (nombre) AS (
    SELECT nombre, min(provincia), 0 FROM places JOIN ciudades_metadata ON ciudad_nombre = nombre
    WHERE provincia IS NOT NULL GROUP BY nombre
    UNION ALL
    SELECT a, first(provincia ORDER BY votes DESC, provincia), max(hops) + 1 FROM (
        SELECT a, provincia, count(*) AS votes, max(hops) AS hops
        FROM distances JOIN recurring.reached ON nombre = b
        WHERE km <= 50 AND a NOT IN (SELECT nombre FROM recurring.reached)
        GROUP BY a, provincia)
    GROUP BY a)
SELECT nombre, provincia, hops FROM places LEFT JOIN reached USING (nombre)"""

NEIGHBOR_DISAGREEMENTS = f"""
WITH {_DISTANCES_CTES}, {_TEMPERATURES_CTES}
SELECT x.ciudad, x.time, x.t AS temperature_2m, count(*) AS n_neighbors,
       median(y.t) AS neighbor_median
FROM distances JOIN temperatures x ON x.ciudad = a
               JOIN temperatures y ON y.ciudad = b AND y.time = x.time
WHERE a <> b AND km <= 50 GROUP BY x.ciudad, x.time, x.t
HAVING n_neighbors >= 3 AND round(abs(x.t - neighbor_median), 6) > 8"""

NEIGHBOR_AGREEMENT = f"""
WITH {_DISTANCES_CTES}, {_TEMPERATURES_CTES}
SELECT a AS ciudad_a, b AS ciudad_b, km AS distance_km, count(*) AS n_hours,
       CASE WHEN min(x.t) < max(x.t) AND min(y.t) < max(y.t) THEN corr(x.t, y.t) END AS correlation,
       avg(abs(x.t - y.t)) AS mean_abs_diff
FROM distances JOIN temperatures x ON x.ciudad = a
               JOIN temperatures y ON y.ciudad = b AND y.time = x.time
WHERE a < b AND km <= 50 GROUP BY a, b, km HAVING n_hours >= 48"""

IMPUTED_TEMPERATURES = f"""
WITH {_DISTANCES_CTES}, {_TEMPERATURES_CTES},
possible AS MATERIALIZED (SELECT *, time[1:10] AS day FROM temperatures WHERE t BETWEEN -90 AND 60),
partial AS MATERIALIZED (
    SELECT ciudad, day, count(*) AS n_hours FROM possible GROUP BY ALL HAVING n_hours < 24),
gaps AS (
    SELECT * FROM (SELECT p.*, printf('%sT%02d:00', day, h) AS time FROM partial p, range(24) r(h))
    ANTI JOIN possible USING (ciudad, time)),
offers AS (
    SELECT a AS ciudad, y.time, y.t + avg(x.t - y.t) OVER shared AS temperature_2m, b AS neighbor,
           km AS distance_km, count(x.t) OVER shared AS shared_hours
    FROM partial p JOIN distances ON a = p.ciudad JOIN possible y ON y.ciudad = b AND y.day = p.day
    LEFT JOIN possible x ON x.ciudad = a AND x.time = y.time
    WINDOW shared AS (PARTITION BY a, b, p.day) QUALIFY shared_hours >= 6)
SELECT ciudad, time, temperature_2m, neighbor, distance_km, shared_hours,
       CASE WHEN ciudad NOT IN (SELECT nombre FROM places) THEN 'no_position'
            WHEN n_hours < 6 THEN 'too_few_hours'
            WHEN neighbor IS NULL THEN 'no_donor' END AS reason
FROM gaps LEFT JOIN offers USING (ciudad, time)
QUALIFY row_number() OVER (PARTITION BY ciudad, time ORDER BY round(distance_km, 6), neighbor) = 1
"""

TEMPERATURE_GRID = f"""
WITH {PLACES_CTE}, {_TEMPERATURES_CTES},
nodes AS (
    SELECT i::INT AS lat_index, j::INT AS lon_index, i / 2 AS latitud, j / 2 AS longitud
    FROM range(-180, 181) r(i), range(-360, 360) s(j)),
near AS MATERIALIZED (
    SELECT nombre AS ciudad, lat_index, lon_index, {_haversine_km("p", "n")} AS km
    FROM places p JOIN nodes n ON n.latitud BETWEEN p.latitud - 0.5 AND p.latitud + 0.5
    WHERE km <= 50),
means AS (SELECT ciudad, fecha, avg(t) AS t FROM temperatures GROUP BY ALL)
SELECT fecha, lat_index, lon_index, count(*) AS n_cities,
       sum(t / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS temp_mean
FROM means JOIN near USING (ciudad) GROUP BY ALL"""

WIND_STORMS = f"""
WITH RECURSIVE {_DISTANCES_CTES}, {READINGS_CTES},
alerts AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY time, ciudad) AS id, ciudad, time, moment, wind_speed_10m
    FROM readings WHERE wind_speed_10m > 50 AND ciudad IN (SELECT nombre FROM places)),
links AS MATERIALIZED (
    SELECT x.id AS one, y.id AS other
    FROM distances JOIN alerts x ON x.ciudad = a JOIN alerts y ON y.ciudad = b
    WHERE km <= 50 AND abs(date_diff('hour', x.moment, y.moment)) <= 1),
labels(id, storm) USING KEY (id) AS (
    SELECT id, id FROM alerts
    UNION ALL
    SELECT other, min(changed.storm)
    FROM labels changed JOIN links ON one = changed.id
         JOIN recurring.labels held ON held.id = other
    WHERE changed.storm < held.storm GROUP BY other)
SELECT min(time) AS start_time, arg_min(ciudad, id) AS first_city, max(time) AS end_time,
       count(*) AS n_alerts, count(DISTINCT ciudad) AS n_cities, max(wind_speed_10m) AS peak_kmh
FROM alerts JOIN labels USING (id) GROUP BY storm"""
