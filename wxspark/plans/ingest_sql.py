"""The load and merge jobs stated as plain SQL (DuckDB dialect)."""

from wxspark.plans.feed_sql import PARSED
from wxspark.schema import REPORT_COLUMNS

_ALL = ", ".join(REPORT_COLUMNS)


def _last_line(key: str, where: str = "") -> str:
    return f"""
WITH {PARSED}
SELECT {_ALL}, batch_id, line_no FROM parsed {where}
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY batch_id DESC, line_no DESC) = 1
"""


INGEST_STATION_DAY_TABLE_SQL = _last_line(
    "station, longitude, latitude, year, month, day",
    "WHERE station IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL",
)
INGEST_MINUTE_TABLE_SQL = _last_line("year, month, day, hour, minute")
INGEST_STATION_MINUTE_TABLE_SQL = _last_line("station, year, month, day, hour, minute")


def _merged(key: str, archive_where: str, feed_where: str) -> str:
    return f"""
WITH {PARSED},
rows AS (
  SELECT {_ALL}, 'observations' AS source, 0 AS r, ingest_seq AS s, 0 AS l
  FROM observations {archive_where}
  UNION ALL
  SELECT {_ALL}, 'metar_feed' AS source, 1 AS r, batch_id AS s, line_no AS l
  FROM parsed {feed_where}
)
SELECT {_ALL}, source FROM rows
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY r DESC, s DESC, l DESC) = 1
"""


UPSERT_FEED_BATCHES_SQL = _merged("station, year, month, day, hour, minute", "", "")
UPSERT_STATION_DAY_TABLE_SQL = _merged(
    "station, longitude, latitude, year, month, day",
    "WHERE station IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL "
    "AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL",
    "WHERE longitude IS NOT NULL AND latitude IS NOT NULL",
)
RESUME_FEED_INGEST_SQL = UPSERT_FEED_BATCHES_SQL

REPORT_AFTER_LOAD_SQL = f"""
WITH merged AS ({UPSERT_STATION_DAY_TABLE_SQL}),
archived AS (
  SELECT * FROM observations
  WHERE station IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station, longitude, latitude, year, month, day ORDER BY ingest_seq DESC) = 1
),
old AS (
  SELECT station, year, month, count(temperature_fahrenheit) AS old_n, avg(CAST(temperature_fahrenheit AS DOUBLE)) AS old_mean
  FROM archived GROUP BY station, year, month
)
SELECT station, year, month, coalesce(any_value(old_n), 0) AS old_n, any_value(old_mean) AS old_mean,
       count(v) AS n, avg(v) AS mean, min(v) AS min, max(v) AS max, stddev_pop(v) AS std
FROM (SELECT *, CAST(temperature_fahrenheit AS DOUBLE) AS v FROM merged) LEFT JOIN old USING (station, year, month)
GROUP BY station, year, month HAVING bool_or(source = 'metar_feed')
"""

# The feed with its repairs takes the place of the feed table for the statement of the plain load.
REPAIR_FEED_LINES_SQL = f"""
WITH raw AS (SELECT * FROM metar_feed QUALIFY row_number() OVER (PARTITION BY batch_id, line_no) = 1),
parts AS (
  SELECT *, regexp_extract(valid, '^([0-9]+)-([0-9]+)-([0-9]+) [0-9]+:[0-9]+', ['y', 'm', 'd']) AS v,
         regexp_extract(metar, '^\\s*\\S+\\s+([0-9][0-9])([0-9][0-9])([0-9][0-9])Z(\\s|$)', ['d', 'h', 'i']) AS t,
         CASE WHEN station IS NULL OR station = 'null' THEN regexp_extract(metar, '^\\s*(\\S+)', 1)
              ELSE upper(regexp_replace(station, '^\\s+|\\s+$', '', 'g')) END AS meant
  FROM raw
),
fixed AS (
  SELECT * EXCLUDE (v, t, meant),
         CASE WHEN meant IN (SELECT station FROM station_list) THEN meant ELSE station END AS new_station,
         CASE WHEN regexp_matches(valid, '^[0-9]+/[0-9]+/[0-9]+ [0-9]+:[0-9]+')
              THEN regexp_replace(valid, '^([0-9]+)/([0-9]+)/([0-9]+) ', '\\3-\\2-\\1 ')
              WHEN v.y <> '' AND try_cast(v.y || '-' || v.m || '-01' AS DATE) IS NOT NULL
               AND try_cast(v.y || '-' || v.m || '-' || v.d AS DATE) IS NULL
               AND try_cast(v.y || '-' || v.m || '-' || t.d || ' ' || t.h || ':' || t.i || ':00' AS TIMESTAMP) IS NOT NULL
              THEN v.y || '-' || v.m || '-' || t.d || ' ' || t.h || ':' || t.i
              ELSE valid END AS new_valid
  FROM parts
),
metar_feed AS (SELECT * EXCLUDE (station, valid, new_station, new_valid), new_station AS station, new_valid AS valid FROM fixed)
SELECT loaded.* FROM ({INGEST_STATION_MINUTE_TABLE_SQL}) loaded JOIN fixed USING (batch_id, line_no)
WHERE fixed.station IS DISTINCT FROM new_station OR fixed.valid IS DISTINCT FROM new_valid
"""
