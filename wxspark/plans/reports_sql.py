"""The report jobs stated as plain SQL over the stored tables (DuckDB dialect).

Each constant computes the same table as the job of the same name in
:mod:`wxspark.plans.reports`, directly from the definitions, with views named
after the tables (``observations``, ``station_list``, ``query_points``). The
tests run them in DuckDB and compare.
"""

# Station-day rows: last-loaded report per station, position and day.
STATION_DAY_ROWS = """
station_day AS (
  SELECT * FROM observations
  WHERE station IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
    AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY station, longitude, latitude, year, month, day ORDER BY ingest_seq DESC) = 1
)"""


def _stats(v: str = "v") -> str:
    return (
        f"count({v}) AS n, avg({v}) AS mean, min({v}) AS min, max({v}) AS max, "
        f"stddev_pop({v}) AS std"
    )


MONTHLY_STATS_SQL = f"""
SELECT station, year, month, {_stats()}
FROM (SELECT station, year, month, CAST(temperature_fahrenheit AS DOUBLE) AS v FROM observations)
WHERE v IS NOT NULL
GROUP BY station, year, month
"""

QUARTERLY_STATS_SQL = f"""
SELECT station, year, quarter, {_stats()}
FROM (SELECT station, year, (month - 1) // 3 + 1 AS quarter,
             CAST(temperature_fahrenheit AS DOUBLE) AS v FROM observations)
WHERE v IS NOT NULL
GROUP BY station, year, quarter
"""

QUARTERLY_BANDS_SQL = f"""
SELECT station, year, quarter, mean, std, mean - std AS mean_minus_std, mean + std AS mean_plus_std,
       mean - min AS whisker_low, max - mean AS whisker_high
FROM ({QUARTERLY_STATS_SQL})
"""

_ARCHIVE_MONTHLY_MEANS = """
monthly AS (
  SELECT station, year, month, avg(CAST(temperature_fahrenheit AS DOUBLE)) AS mean
  FROM observations WHERE temperature_fahrenheit IS NOT NULL
  GROUP BY station, year, month
)"""

MONTHLY_CLIMATOLOGY_SQL = f"""
WITH {_ARCHIVE_MONTHLY_MEANS}
SELECT station, month, count(mean) AS years, avg(mean) AS climatology,
       min(mean) AS lowest, max(mean) AS highest
FROM monthly GROUP BY station, month
"""

MONTHLY_ANOMALIES_SQL = f"""
WITH {_ARCHIVE_MONTHLY_MEANS}
SELECT station, year, month, mean, climatology, mean - climatology AS anomaly
FROM (SELECT *, avg(mean) OVER (PARTITION BY station, month) AS climatology FROM monthly)
"""


def _decomposition(monthly_cte: str, period: int, extra: str) -> str:
    half = period // 2
    terms = [f"lag(mean, {half}) OVER w / 2"]
    terms += [f"lag(mean, {j}) OVER w" for j in range(half - 1, 0, -1)]
    terms += ["mean"]
    terms += [f"lead(mean, {j}) OVER w" for j in range(1, half)]
    terms += [f"lead(mean, {half}) OVER w / 2"]
    trend = "(" + " + ".join(terms) + f") / {period}"
    return f"""
WITH {monthly_cte},
series AS (
  SELECT *, row_number() OVER w - 1 AS i, count(*) OVER (PARTITION BY station) AS cnt,
         {trend} AS trend
  FROM monthly WINDOW w AS (PARTITION BY station ORDER BY year, month)
),
phases AS (
  SELECT station, i % {period} AS phase, avg(mean - trend) AS phase_avg
  FROM series WHERE cnt >= {2 * period} GROUP BY station, i % {period}
),
seasonal AS (
  SELECT station, phase, phase_avg - avg(phase_avg) OVER (PARTITION BY station) AS seasonal
  FROM phases
)
SELECT s.station, s.year, s.month, {extra} s.mean, s.trend, z.seasonal,
       s.mean - s.trend - z.seasonal AS residual
FROM series s LEFT JOIN seasonal z ON s.station = z.station AND s.i % {period} = z.phase
"""


SEASONAL_DECOMPOSITION_SQL = _decomposition(_ARCHIVE_MONTHLY_MEANS, 12, "")

INDICATOR_COLUMNS = [
    "temperature_fahrenheit", "dew_point_temperature", "relative_humidity", "wind_direction",
    "wind_speed", "one_hour_precipitation", "pressure_altimeter", "sea_level_pressure",
    "visibility", "wind_gust", "feel",
]

MONTHLY_STATS_ALL_INDICATORS_SQL = (
    "SELECT station, year, month, indicator, " + _stats() + " FROM ("
    + " UNION ALL ".join(
        f"SELECT station, year, month, '{c}' AS indicator, CAST({c} AS DOUBLE) AS v FROM observations"
        for c in INDICATOR_COLUMNS
    )
    + ") WHERE v IS NOT NULL GROUP BY station, year, month, indicator"
)

_INTERVAL_MONTHLY = f"""{STATION_DAY_ROWS},
monthly AS (
  SELECT station, year, month, {_stats()}
  FROM (SELECT station, year, month, CAST(dew_point_temperature AS DOUBLE) AS v FROM station_day
        WHERE year BETWEEN 2006 AND 2012)
  WHERE v IS NOT NULL GROUP BY station, year, month
)"""

STATION_INTERVAL_REPORT_SQL = _decomposition(_INTERVAL_MONTHLY, 4, "s.n, s.min, s.max, s.std,")

STATION_YEAR_REPORT_SQL = f"""
WITH {STATION_DAY_ROWS}
SELECT station, month, {_stats()}
FROM (SELECT station, month, CAST(temperature_fahrenheit AS DOUBLE) AS v FROM station_day WHERE year = 2010)
WHERE v IS NOT NULL GROUP BY station, month
"""

STATION_QUARTER_REPORT_SQL = f"""
WITH {STATION_DAY_ROWS},
q AS (
  SELECT station, quarter, {_stats()}
  FROM (SELECT station, (month - 1) // 3 + 1 AS quarter, CAST(temperature_fahrenheit AS DOUBLE) AS v
        FROM station_day WHERE year = 2010)
  WHERE v IS NOT NULL GROUP BY station, quarter
)
SELECT *, mean - std AS mean_minus_std, mean + std AS mean_plus_std,
       mean - min AS whisker_low, max - mean AS whisker_high FROM q
"""

MONTH_YEAR_MATRIX_SQL = f"""
WITH {_INTERVAL_MONTHLY},
months AS (SELECT DISTINCT station, month FROM monthly),
years AS (SELECT DISTINCT station, year FROM monthly)
SELECT m.station, m.month, y.year, coalesce(d.mean, 0.0) AS value, d.mean IS NULL AS filled
FROM months m JOIN years y ON m.station = y.station
LEFT JOIN monthly d ON d.station = m.station AND d.month = m.month AND d.year = y.year
"""

MONTHLY_SERIES_SQL = f"""
WITH {_INTERVAL_MONTHLY}
SELECT station, make_date(year, month, 1) AS month_start,
       CAST(row_number() OVER (PARTITION BY station ORDER BY year, month) - 1 AS INTEGER) AS position,
       mean
FROM monthly
"""

HAVERSINE = """2 * 6371.0 * asin(sqrt(
    pow(sin(radians({lat2} - {lat1}) / 2), 2)
    + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))"""

NEAREST = (
    """
nearest AS (
  SELECT p.point_id, s.station, """
    + HAVERSINE.format(lat1="p.latitude", lon1="p.longitude", lat2="s.latitude", lon2="s.longitude")
    + """ AS distance_km, s.list_pos
  FROM query_points p, station_list s
  WHERE p.longitude IS NOT NULL AND p.latitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY p.point_id ORDER BY distance_km, s.list_pos) = 1
)"""
)

NEAREST_STATION_SQL = f"WITH {NEAREST} SELECT point_id, station, distance_km FROM nearest"

OBSERVATIONS_NEAR_POINTS_SQL = f"""
WITH {NEAREST}
SELECT n.point_id, o.ingest_seq, o.station, o.year, o.month, o.day, o.hour, o.minute,
       CAST(o.temperature_fahrenheit AS DOUBLE) AS temperature_fahrenheit,
       CAST(o.dew_point_temperature AS DOUBLE) AS dew_point_temperature
FROM nearest n JOIN observations o ON o.station = n.station
"""

LOCATION_INTERVAL_REPORT_SQL = f"""
WITH {NEAREST}, report AS ({STATION_INTERVAL_REPORT_SQL})
SELECT n.point_id, r.station, n.distance_km, r.year, r.month, r.n, r.mean, r.min, r.max, r.std,
       r.trend, r.seasonal, r.residual
FROM nearest n JOIN report r ON r.station = n.station
"""

_PLACE_YEAR_MONTHLY = STATION_YEAR_REPORT_SQL.replace("year = 2010", "year = 2011")
_PLACE_YEAR_QUARTERS = STATION_QUARTER_REPORT_SQL.replace("year = 2010", "year = 2011")

LOCATION_YEAR_REPORT_SQL = f"""
WITH {NEAREST}, report AS ({_PLACE_YEAR_MONTHLY})
SELECT n.point_id, r.station, n.distance_km, r.month, r.n, r.mean, r.min, r.max, r.std
FROM nearest n JOIN report r ON r.station = n.station
"""

LOCATION_QUARTER_REPORT_SQL = f"""
WITH {NEAREST}, report AS ({_PLACE_YEAR_QUARTERS})
SELECT n.point_id, r.station, r.quarter, r.n, r.mean, r.min, r.max, r.std, r.mean_minus_std,
       r.mean_plus_std, r.whisker_low, r.whisker_high
FROM nearest n JOIN report r ON r.station = n.station
"""

POINT_YEAR_MATRIX_SQL = f"""
WITH {NEAREST}, matrix AS ({MONTH_YEAR_MATRIX_SQL})
SELECT n.point_id, m.station, m.month, m.year, m.value, m.filled
FROM nearest n JOIN matrix m ON m.station = n.station
"""

STATION_DAILY_EXTREMES_SQL = """
SELECT station, year, month, day, count(v) AS readings, min(v) AS low, max(v) AS high
FROM (SELECT station, year, month, day, CAST(temperature_fahrenheit AS DOUBLE) AS v FROM observations)
WHERE v IS NOT NULL GROUP BY station, year, month, day
"""

FROST_DAYS_SQL = f"""
SELECT station, year, count(*) AS days, count(*) FILTER (WHERE low < 32.0) AS frost_days,
       min(low) AS lowest
FROM ({STATION_DAILY_EXTREMES_SQL}) GROUP BY station, year
"""
