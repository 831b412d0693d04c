"""The jobs over the whole network stated as plain SQL: all pairs, measured (DuckDB dialect)."""

from wxspark.plans.places_sql import km_between

_MEANS = """means AS (
  SELECT station, year, month, avg(CAST(temperature_fahrenheit AS DOUBLE)) AS mean
  FROM observations SEMI JOIN station_list USING (station) WHERE temperature_fahrenheit IS NOT NULL GROUP BY station, year, month
)"""

GAP_FILLED_MONTHLY_SERIES_SQL = f"""
WITH {_MEANS},
months AS (
  SELECT n // 12 AS year, n % 12 + 1 AS month
  FROM (SELECT unnest(range(min(year * 12 + month - 1), max(year * 12 + month - 1) + 1)) AS n FROM means)
),
shared AS (
  SELECT a.station, b.station AS donor, month, count(*) AS shared_years, avg(a.mean - b.mean) AS apart
  FROM means a JOIN means b USING (year, month) WHERE a.station <> b.station GROUP BY ALL HAVING count(*) >= 3
),
offers AS (
  SELECT s.station, d.year, d.month, d.mean + s.apart AS mean, s.donor, s.shared_years,
         row_number() OVER (PARTITION BY s.station, d.year, d.month ORDER BY {km_between("p", "q")}, q.list_pos, q.station) AS rank
  FROM shared s JOIN means d ON d.station = s.donor AND d.month = s.month
  JOIN station_list p ON p.station = s.station JOIN station_list q ON q.station = s.donor
)
SELECT l.station, t.year, t.month, coalesce(m.mean, o.mean) AS mean,
       CASE WHEN m.mean IS NOT NULL THEN 'observed' WHEN o.mean IS NOT NULL THEN 'estimated' ELSE 'missing' END AS source,
       CASE WHEN m.mean IS NULL THEN o.donor END AS donor, CASE WHEN m.mean IS NULL THEN o.shared_years END AS shared_years
FROM station_list l CROSS JOIN months t
LEFT JOIN means m ON (m.station, m.year, m.month) = (l.station, t.year, t.month)
LEFT JOIN offers o ON (o.station, o.year, o.month) = (l.station, t.year, t.month) AND o.rank = 1
"""

MONTHLY_TEMPERATURE_GRID_SQL = f"""
WITH {_MEANS},
grid AS (SELECT 19.25 + x * 0.25::DOUBLE AS longitude, 59.5 + y * 0.25::DOUBLE AS latitude FROM range(50) a(x), range(43) b(y)),
near AS (SELECT g.longitude, g.latitude, s.station, {km_between("g", "s")} AS km FROM grid g, station_list s WHERE {km_between("g", "s")} <= 200)
SELECT longitude, latitude, year, month,
       coalesce(avg(mean) FILTER (km <= 0.001), sum(mean / (km * km)) FILTER (km > 0.001) / sum(1 / (km * km)) FILTER (km > 0.001)) AS value,
       count(*) AS stations, min(km) AS nearest_km
FROM near JOIN means USING (station) GROUP BY longitude, latitude, year, month
"""

STORM_EVENTS_SQL = f"""
WITH RECURSIVE gales AS (
  SELECT station, make_timestamp(year, month, day, hour, 0, 0) AS clock, max(CAST(wind_gust AS DOUBLE)) AS gust, any_value(latitude) AS latitude,
         any_value(longitude) AS longitude
  FROM (SELECT o.* EXCLUDE (latitude, longitude), s.latitude, s.longitude FROM observations o JOIN station_list s USING (station))
  WHERE wind_gust >= 34 GROUP BY ALL
),
numbered AS (SELECT *, row_number() OVER (ORDER BY clock, station) AS id FROM gales),
links AS (
  SELECT a.id AS a, b.id AS b FROM numbered a JOIN numbered b
  ON b.clock BETWEEN a.clock - INTERVAL 6 HOURS AND a.clock + INTERVAL 6 HOURS AND {km_between("a", "b")} <= 300
),
reached AS (SELECT id AS a, id AS b FROM numbered UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
storms AS (SELECT a AS id, min(b) AS storm FROM reached GROUP BY a)
SELECT min(clock) AS started, arg_min(station, id) AS first_station, max(clock) AS ended, count(DISTINCT station) AS stations,
       count(*) AS station_hours, max(gust) AS peak_gust, first(station ORDER BY gust DESC, clock, station) AS peak_station
FROM numbered JOIN storms USING (id) GROUP BY storm
"""
