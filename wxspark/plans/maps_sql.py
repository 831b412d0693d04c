"""The map jobs stated as plain SQL over the stored tables (DuckDB dialect)."""

import math

from wxspark.plans.ingest_sql import INGEST_MINUTE_TABLE_SQL

_ORIGIN_Y = math.log(math.tan(math.pi / 4 + math.radians(59.45) / 2))


def _kept(indicator: str, extra_filter: str = "") -> str:
    return f"""
kept AS (
  SELECT station, year, month, day, hour, minute, ingest_seq,
         CAST({indicator} AS DOUBLE) AS v,
         CAST(longitude AS DOUBLE) AS lon, CAST(latitude AS DOUBLE) AS lat
  FROM observations
  WHERE station IS NOT NULL AND station <> ''
    AND longitude IS NOT NULL AND longitude <> 0 AND latitude IS NOT NULL AND latitude <> 0
    AND {indicator} IS NOT NULL AND {indicator} <> 0 {extra_filter}
)"""


_BLEND = """
blended AS (
  SELECT station, year, month, day, hour,
         list_reduce(list(v ORDER BY minute, ingest_seq), lambda acc, x: (acc + x) / 2) AS value,
         count(*) AS readings,
         list(lon ORDER BY minute, ingest_seq)[1] AS longitude,
         list(lat ORDER BY minute, ingest_seq)[1] AS latitude
  FROM kept GROUP BY station, year, month, day, hour
)"""

_MAP = f"""
6370997.0 * radians(longitude - 19.08) AS x_m,
6370997.0 * (ln(tan(pi() / 4 + radians(latitude) / 2)) - {_ORIGIN_Y!r}) AS y_m,
coalesce(longitude BETWEEN 19.08 AND 31.59 AND latitude BETWEEN 59.45 AND 70.09, false) AS in_view,
coalesce((value - min(value) OVER h) / nullif(max(value) OVER h - min(value) OVER h, 0), 0.0) AS scale"""

HOURLY_BLEND_SQL = f"""
WITH {_kept("wind_speed")}, {_BLEND}
SELECT * FROM blended
"""

HOURLY_MEAN_SQL = """
SELECT station, year, month, day, hour, avg(CAST(wind_speed AS DOUBLE)) AS value, count(*) AS readings,
       CAST(arg_min(longitude, (minute, ingest_seq)) AS DOUBLE) AS longitude,
       CAST(arg_min(latitude, (minute, ingest_seq)) AS DOUBLE) AS latitude
FROM observations
WHERE station IS NOT NULL AND station <> '' AND longitude IS NOT NULL AND latitude IS NOT NULL
  AND wind_speed IS NOT NULL
GROUP BY station, year, month, day, hour
"""

HOURLY_SNAPSHOT_ALL_SQL = f"""
WITH {_kept("temperature_fahrenheit")}, {_BLEND}
SELECT year, month, day, hour, station, value, readings, longitude, latitude, {_MAP}
FROM blended WINDOW h AS (PARTITION BY year, month, day, hour)
"""

INDICATOR_SNAPSHOT_SQL = f"""
WITH {_kept("temperature_fahrenheit", "AND year = 2012 AND month = 1 AND day = 15 AND hour = 12")}, {_BLEND}
SELECT station, value, readings, longitude, latitude, {_MAP}
FROM blended WINDOW h AS (PARTITION BY year, month, day, hour)
"""

SNAPSHOT_COVERAGE_SQL = f"""
WITH {_kept("temperature_fahrenheit")}, {_BLEND}
SELECT year, month, day, hour, count(*) AS stations, min(value) AS min_value, max(value) AS max_value
FROM blended GROUP BY year, month, day, hour
"""

REPORTS_AT_INSTANT_SQL = """
SELECT ingest_seq, station, minute, CAST(longitude AS DOUBLE) AS longitude,
       CAST(latitude AS DOUBLE) AS latitude, CAST(temperature_fahrenheit AS DOUBLE) AS value
FROM observations WHERE year = 2012 AND month = 1 AND day = 15 AND hour = 12
"""

# The stored time table stands in for the archive; its one report a minute needs no load order.
MAP_AFTER_LOAD_SQL = f"""
WITH observations AS (SELECT *, 0 AS ingest_seq FROM ({INGEST_MINUTE_TABLE_SQL})), {_kept("temperature_fahrenheit")}, {_BLEND}
SELECT year, month, day, hour, station, value, readings, longitude, latitude, {_MAP}
FROM blended WINDOW h AS (PARTITION BY year, month, day, hour)
"""
