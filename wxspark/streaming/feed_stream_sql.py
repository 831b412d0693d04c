"""Final results of the feed streams stated as plain SQL over the whole feed (DuckDB dialect).

After every delivery has streamed through, each stream's table equals these
batch statements.
"""

from wxspark.plans.feed_sql import PARSED
from wxspark.plans.ingest_sql import UPSERT_FEED_BATCHES_SQL

STREAM_FEED_TO_STATION_MINUTE_SQL = UPSERT_FEED_BATCHES_SQL

_KEPT = f"""{PARSED},
kept AS (
  SELECT *, CAST(temperature_fahrenheit AS DOUBLE) AS v FROM parsed
  WHERE longitude IS NOT NULL AND longitude <> 0 AND latitude IS NOT NULL AND latitude <> 0
    AND temperature_fahrenheit IS NOT NULL AND temperature_fahrenheit <> 0
)"""

STREAM_HOURLY_BLEND_SQL = f"""
WITH {_KEPT}
SELECT station, year, month, day, hour,
       list_reduce(list(v ORDER BY minute, batch_id, line_no), lambda acc, x: (acc + x) / 2) AS value,
       count(*) AS readings,
       CAST(list(longitude ORDER BY minute, batch_id, line_no)[1] AS DOUBLE) AS longitude,
       CAST(list(latitude ORDER BY minute, batch_id, line_no)[1] AS DOUBLE) AS latitude
FROM kept GROUP BY station, year, month, day, hour
"""

STREAM_SNAPSHOT_COVERAGE_SQL = f"""
WITH {_KEPT}
SELECT year, month, day, hour, count(DISTINCT station) AS stations, count(*) AS readings,
       min(v) AS min_value, max(v) AS max_value
FROM kept GROUP BY year, month, day, hour
"""

STREAM_MONTHLY_STATS_SQL = f"""
WITH {PARSED}
SELECT station, year, month, count(v) AS n, avg(v) AS mean, min(v) AS min, max(v) AS max,
       stddev_pop(v) AS std
FROM (SELECT station, year, month, CAST(temperature_fahrenheit AS DOUBLE) AS v FROM parsed)
WHERE v IS NOT NULL GROUP BY station, year, month
"""

STREAM_LATE_REPORTS_SQL = f"""
WITH {PARSED},
d AS (
  SELECT p.batch_id,
         CAST(trunc((epoch(b.received_at) - epoch(make_timestamp(p.year, p.month, p.day, p.hour, p.minute, 0))) / 60)
              AS BIGINT) AS delay
  FROM parsed p JOIN feed_batches b ON b.batch_id = p.batch_id
)
SELECT batch_id, count(*) AS lines, count(*) FILTER (WHERE delay > 1440) AS late_lines,
       max(delay) AS max_delay_minutes
FROM d GROUP BY batch_id
"""
