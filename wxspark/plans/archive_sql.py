"""The archive and catalog checks stated as plain SQL (DuckDB dialect)."""

import math

from wxspark.plans.reports_sql import HAVERSINE
from wxspark.schema import REPORT_COLUMNS

_ALL = ", ".join(REPORT_COLUMNS)
_ALL_ROWS = "ingest_seq, " + _ALL
_ORIGIN_Y = math.log(math.tan(math.pi / 4 + math.radians(59.45) / 2))

LAST_READING_PER_STATION_DAY_SQL = f"""
SELECT {_ALL_ROWS} FROM observations
WHERE station IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
  AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY station, longitude, latitude, year, month, day ORDER BY ingest_seq DESC) = 1
"""

LAST_READING_PER_MINUTE_SQL = f"""
SELECT {_ALL_ROWS} FROM observations
QUALIFY row_number() OVER (PARTITION BY year, month, day, hour, minute ORDER BY ingest_seq DESC) = 1
"""

CONFLICTING_READINGS_SQL = f"""
WITH counts AS (
  SELECT station, year, month, day, hour, minute, count(*) AS rows,
         max(CAST(temperature_fahrenheit AS DOUBLE)) - min(CAST(temperature_fahrenheit AS DOUBLE))
           AS temperature_spread,
         max(ingest_seq) AS last_seq
  FROM observations GROUP BY station, year, month, day, hour, minute HAVING count(*) >= 2
),
versions AS (
  SELECT station, year, month, day, hour, minute, count(*) AS versions
  FROM (SELECT DISTINCT {_ALL} FROM observations)
  GROUP BY station, year, month, day, hour, minute
)
SELECT c.station, c.year, c.month, c.day, c.hour, c.minute, c.rows, v.versions,
       c.temperature_spread, c.last_seq
FROM counts c JOIN versions v
  ON c.station IS NOT DISTINCT FROM v.station AND c.year = v.year AND c.month = v.month
 AND c.day = v.day AND c.hour = v.hour AND c.minute = v.minute
"""

KEY_LOSS_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT {_ALL} FROM observations),
r AS (SELECT year, count(*) AS rows FROM observations GROUP BY year),
k AS (
  SELECT year,
    (SELECT count(*) FROM (SELECT DISTINCT station, longitude, latitude, month, day FROM d d2
       WHERE d2.year = d.year AND longitude IS NOT NULL AND latitude IS NOT NULL)) AS station_day_keys,
    (SELECT count(*) FROM (SELECT DISTINCT month, day, hour, minute FROM d d2 WHERE d2.year = d.year))
      AS minute_keys,
    (SELECT count(*) FROM (SELECT DISTINCT station, month, day, hour, minute FROM d d2
       WHERE d2.year = d.year)) AS station_minute_keys,
    count(*) AS distinct_rows
  FROM d GROUP BY year
)
SELECT r.year, r.rows, k.station_day_keys, k.minute_keys, k.station_minute_keys,
       r.rows - k.distinct_rows AS exact_repeats
FROM r JOIN k ON r.year IS NOT DISTINCT FROM k.year
"""

INDICATOR_COLUMNS = [
    "temperature_fahrenheit", "dew_point_temperature", "relative_humidity", "wind_direction",
    "wind_speed", "one_hour_precipitation", "pressure_altimeter", "sea_level_pressure",
    "visibility", "wind_gust", "feel",
]

INDICATOR_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS indicator, count(*) AS rows, count(*) - count({c}) AS nulls,
       count(*) FILTER (WHERE {c} = 0) AS zeros, min(CAST({c} AS DOUBLE)) AS min,
       max(CAST({c} AS DOUBLE)) AS max, avg(CAST({c} AS DOUBLE)) AS mean,
       CAST(count(*) FILTER (WHERE {c} = 0) AS DOUBLE) / nullif(count({c}), 0) AS zero_share
    FROM observations"""
    for c in INDICATOR_COLUMNS
)

STATION_YEAR_COVERAGE_SQL = """
SELECT station, year, count(*) AS reports,
       count(DISTINCT (month, day)) AS days, count(DISTINCT (month, day, hour)) AS hours,
       min(make_timestamp(year, month, day, hour, minute, 0)) AS first_report,
       max(make_timestamp(year, month, day, hour, minute, 0)) AS last_report
FROM observations GROUP BY station, year
"""

STATION_POSITION_HISTORY_SQL = """
WITH p AS (
  SELECT station, longitude, latitude, count(*) AS reports,
         min(make_timestamp(year, month, day, hour, minute, 0)) AS first_seen,
         max(make_timestamp(year, month, day, hour, minute, 0)) AS last_seen
  FROM observations WHERE longitude IS NOT NULL AND latitude IS NOT NULL
  GROUP BY station, longitude, latitude
)
SELECT *, CAST(row_number() OVER (PARTITION BY station ORDER BY first_seen, longitude, latitude)
               AS INTEGER) AS position_rank
FROM p
"""

CATALOG_RECONCILIATION_SQL = (
    """
WITH codes AS (SELECT station FROM station_list UNION SELECT station FROM observations),
obs AS (
  SELECT o.station, count(*) AS reports,
         count(DISTINCT (o.longitude, o.latitude)) FILTER (WHERE o.longitude IS NOT NULL AND o.latitude IS NOT NULL)
           AS positions,
         max("""
    + HAVERSINE.format(lat1="c.latitude", lon1="c.longitude", lat2="o.latitude", lon2="o.longitude")
    + """) AS max_offset_km
  FROM observations o LEFT JOIN station_list c ON c.station = o.station
  GROUP BY o.station
)
SELECT k.station, k.station IN (SELECT station FROM station_list) AS in_catalog,
       coalesce(obs.reports, 0) AS reports, coalesce(obs.positions, 0) AS positions,
       obs.max_offset_km
FROM codes k LEFT JOIN obs ON obs.station = k.station
WHERE k.station IS NOT NULL
"""
)

STATION_MAP_COORDINATES_SQL = f"""
SELECT station, longitude, latitude,
       6370997.0 * radians(longitude - 19.08) AS x_m,
       6370997.0 * (ln(tan(pi() / 4 + radians(latitude) / 2)) - {_ORIGIN_Y!r}) AS y_m,
       longitude BETWEEN 19.08 AND 31.59 AND latitude BETWEEN 59.45 AND 70.09 AS in_view
FROM station_list
"""

STATION_NEIGHBORS_SQL = (
    """
SELECT a.station, CAST(row_number() OVER (PARTITION BY a.station ORDER BY d, b.list_pos) AS INTEGER) AS rank,
       b.station AS neighbor, d AS distance_km
FROM station_list a JOIN station_list b ON a.station <> b.station,
     LATERAL (SELECT """
    + HAVERSINE.format(lat1="a.latitude", lon1="a.longitude", lat2="b.latitude", lon2="b.longitude")
    + """ AS d)
QUALIFY rank <= 3
"""
)
