"""The jobs between places and stations stated as plain SQL: all pairs, measured (DuckDB dialect)."""

from wxspark.plans.maps_sql import HOURLY_SNAPSHOT_ALL_SQL


def km_between(a: str, b: str) -> str:
    return f"""12742.0 * asin(sqrt(least(1.0, pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2))))"""


def _nearest(moment: str) -> str:
    """The nearest station with a row in ``reported`` for every point and moment."""
    return f"""
places AS (SELECT DISTINCT longitude, latitude FROM query_points WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
ranked AS (
  SELECT p.longitude, p.latitude, s.station, {km_between("p", "s")} AS distance_km,
         row_number() OVER (PARTITION BY p.longitude, p.latitude ORDER BY {km_between("p", "s")}, s.list_pos, s.station) AS rank
  FROM places p, station_list s
),
near AS (
  SELECT longitude, latitude, {moment}, arg_min(station, rank) AS station, min(distance_km) AS distance_km, arg_min(value, rank) AS value
  FROM ranked JOIN reported USING (station) GROUP BY ALL
)"""


HOURLY_SNAPSHOT_NEAREST_FILL_SQL = f"""
WITH reported AS (SELECT station, year, month, day, hour, value FROM ({HOURLY_SNAPSHOT_ALL_SQL})), {_nearest("year, month, day, hour")}
SELECT point_id, year, month, day, hour, station, distance_km, value
FROM query_points JOIN near USING (longitude, latitude)
"""

SITE_DEGREE_DAYS_SQL = f"""
WITH reported AS (
  SELECT station, year, month, day, (max(CAST(temperature_fahrenheit AS DOUBLE)) + min(CAST(temperature_fahrenheit AS DOUBLE))) / 2 AS value
  FROM observations WHERE temperature_fahrenheit IS NOT NULL GROUP BY station, year, month, day
), {_nearest("year, month, day")}
SELECT point_id, year, month, count(*) AS days, sum(greatest(0, 65 - value)) AS heating, sum(greatest(0, value - 65)) AS cooling,
       count(DISTINCT station) AS stations, max(distance_km) AS max_distance_km
FROM query_points JOIN near USING (longitude, latitude) GROUP BY point_id, year, month
"""

NEIGHBOR_TEMPERATURE_CHECK_SQL = f"""
WITH daily AS (
  SELECT station, year, month, day, avg(CAST(temperature_fahrenheit AS DOUBLE)) AS mean
  FROM observations WHERE temperature_fahrenheit IS NOT NULL GROUP BY station, year, month, day
),
pairs AS (SELECT a.station, b.station AS neighbor FROM station_list a, station_list b WHERE a.station <> b.station AND {km_between("a", "b")} <= 200)
SELECT own.station, own.year, own.month, own.day, any_value(own.mean) AS mean, count(*) AS neighbors,
       median(other.mean) AS neighbor_median, any_value(own.mean) - median(other.mean) AS difference
FROM daily own JOIN pairs USING (station)
JOIN daily other ON other.station = pairs.neighbor AND (other.year, other.month, other.day) = (own.year, own.month, own.day)
GROUP BY own.station, own.year, own.month, own.day
"""
