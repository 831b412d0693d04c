"""The weather jobs stated as plain SQL (DuckDB dialect)."""

FLIGHT_CATEGORY_HOURS_SQL = """
WITH layers AS (
  SELECT *, list_min(list_transform(
      list_filter([{'c': sky_cover_level_1, 'a': sky_altitude_level_1}, {'c': sky_cover_level_2, 'a': sky_altitude_level_2},
                   {'c': sky_cover_level_3, 'a': sky_altitude_level_3}, {'c': sky_cover_level_4, 'a': sky_altitude_level_4}],
                  lambda x: trim(x.c) IN ('BKN', 'OVC', 'VV') AND x.a IS NOT NULL), lambda x: x.a)) AS ceiling
  FROM observations WHERE visibility IS NOT NULL
),
worst AS (
  SELECT station, year, month, day, hour,
         max(CASE WHEN ceiling < 500 OR visibility < 1 THEN 3 WHEN ceiling < 1000 OR visibility < 3 THEN 2
                  WHEN ceiling <= 3000 OR visibility <= 5 THEN 1 ELSE 0 END) AS c
  FROM layers GROUP BY station, year, month, day, hour
)
SELECT station, month, hour, count(*) AS hours, count(*) FILTER (c = 0) AS vfr, count(*) FILTER (c = 1) AS mvfr,
       count(*) FILTER (c = 2) AS ifr, count(*) FILTER (c = 3) AS lifr
FROM worst GROUP BY station, month, hour
"""

RAINFALL_REPORT_SQL = """
WITH hours AS (
  SELECT station, year, month, day, hour, max(CAST(one_hour_precipitation AS DOUBLE)) AS rain, make_timestamp(year, month, day, hour, 0, 0) AS clock
  FROM observations WHERE one_hour_precipitation IS NOT NULL GROUP BY station, year, month, day, hour
),
past AS (
  SELECT *, sum(rain) OVER (PARTITION BY station ORDER BY clock RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW) AS past_day FROM hours
),
days AS (SELECT station, year, month, day, count(*) AS hours, sum(rain) AS rain, max(past_day) AS past_day FROM past GROUP BY ALL)
SELECT station, year, month, sum(hours) AS hours, sum(rain) AS total, count(*) FILTER (rain > 0) AS wet_days,
       max(rain) AS wettest_day, max(past_day) AS heaviest_24h
FROM days GROUP BY station, year, month
"""

STATION_TEMPERATURE_TREND_SQL = """
WITH means AS (
  SELECT station, year, month, avg(CAST(temperature_fahrenheit AS DOUBLE)) AS mean
  FROM observations WHERE temperature_fahrenheit IS NOT NULL GROUP BY station, year, month
),
slopes AS (
  SELECT a.station, (b.mean - a.mean) / (b.year - a.year) AS slope
  FROM means a JOIN means b ON a.station = b.station AND a.month = b.month AND a.year < b.year
)
SELECT station, any_value(m.months) AS months, count(*) AS pairs, 10 * median(slope) AS trend_per_decade
FROM slopes JOIN (SELECT station, count(*) AS months FROM means GROUP BY station) m USING (station) GROUP BY station
"""
