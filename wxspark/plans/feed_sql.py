"""The feed jobs stated as plain SQL over the raw tables (DuckDB dialect)."""

from wxspark.schema import FEED_TO_REPORT, NUMERIC_FEED_FIELDS, REPORT_COLUMNS, REPORT_FIELDS

_TYPES = dict(REPORT_FIELDS)
_PATTERN = "^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+)"
_NUMBER = "[+-]?[0-9]+(\\.[0-9]+)?"


def _field(feed: str, column: str) -> str:
    if _TYPES[column].typeName() == "float":
        return f"CASE WHEN regexp_full_match({feed}, '{_NUMBER}') THEN CAST({feed} AS FLOAT) END AS {column}"
    return f"CASE WHEN {feed} = 'null' THEN NULL ELSE {feed} END AS {column}"


_PARTS = ", ".join(
    f"TRY_CAST(CASE WHEN regexp_matches(valid, '{_PATTERN}') THEN regexp_extract(valid, '{_PATTERN}', {i}) END AS INTEGER) AS {n}"
    for i, n in enumerate(["year", "month", "day", "hour", "minute"], start=1)
)

_CHECKED = f"""
lines AS (
  SELECT * FROM metar_feed QUALIFY row_number() OVER (PARTITION BY batch_id, line_no) = 1
),
checked AS (
  SELECT *, coalesce(regexp_matches(valid, '{_PATTERN}'), false) AS shape_ok,
         {_PARTS}
  FROM lines
),
timed AS (
  SELECT *, shape_ok AND hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59
            AND year BETWEEN 1 AND 9999
            AND TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) IS NOT NULL
            AND month BETWEEN 1 AND 12 AS time_ok
  FROM checked
)"""

_MAPPED = {column: _field(feed, column) for feed, column in FEED_TO_REPORT}
_SELECT = ", ".join(
    column if column in ("year", "month", "day", "hour", "minute") else _MAPPED[column]
    for column in REPORT_COLUMNS
)

PARSED = f"""{_CHECKED},
parsed AS (
  SELECT batch_id, line_no, {_SELECT}
  FROM timed WHERE coalesce(time_ok, false) AND station IS NOT NULL AND station <> 'null'
)"""

PARSE_FEED_ROWS_SQL = f"WITH {PARSED} SELECT * FROM parsed"

QUARANTINE_FEED_ROWS_SQL = f"""
WITH {_CHECKED}
SELECT batch_id, line_no, station, valid,
       CASE WHEN NOT shape_ok THEN 'bad_time_shape'
            WHEN NOT coalesce(time_ok, false) THEN 'impossible_time'
            WHEN station IS NULL OR station = 'null' THEN 'null_station' END AS reason
FROM timed
WHERE NOT shape_ok OR NOT coalesce(time_ok, false) OR station IS NULL OR station = 'null'
"""

FEED_BAD_TOKENS_SQL = (
    "WITH lines AS (SELECT * FROM metar_feed QUALIFY row_number() OVER (PARTITION BY batch_id, line_no) = 1) "
    "SELECT field, token, count(*) AS lines FROM ("
    + " UNION ALL ".join(
        f"SELECT '{f}' AS field, {f} AS token FROM lines WHERE {f} IS NOT NULL AND {f} <> 'null' "
        f"AND NOT regexp_full_match({f}, '{_NUMBER}')"
        for f in NUMERIC_FEED_FIELDS
    )
    + ") GROUP BY field, token"
)

FEED_BATCH_STATUS_SQL = """
WITH got AS (
  SELECT batch_id, count(DISTINCT line_no) AS lines_received, count(*) AS copies
  FROM metar_feed GROUP BY batch_id
)
SELECT b.batch_id, b.file_name, b.received_at, b.declared_rows,
       coalesce(g.lines_received, 0) AS lines_received,
       coalesce(g.copies - g.lines_received, 0) AS duplicate_lines,
       CASE WHEN b.declared_rows = 0 AND coalesce(g.lines_received, 0) = 0 THEN 'empty'
            WHEN coalesce(g.lines_received, 0) < b.declared_rows THEN 'short'
            WHEN coalesce(g.lines_received, 0) > b.declared_rows THEN 'excess'
            ELSE 'complete' END AS status,
       row_number() OVER (PARTITION BY b.file_name ORDER BY b.received_at, b.batch_id) > 1 AS redelivery
FROM feed_batches b LEFT JOIN got g ON g.batch_id = b.batch_id
"""

LATE_REPORTS_SQL = f"""
WITH {PARSED},
d AS (
  SELECT p.batch_id, p.line_no, p.station,
         make_timestamp(p.year, p.month, p.day, p.hour, p.minute, 0) AS report_time,
         b.received_at,
         CAST(trunc((epoch(b.received_at) - epoch(make_timestamp(p.year, p.month, p.day, p.hour, p.minute, 0))) / 60)
              AS BIGINT) AS delay_minutes
  FROM parsed p JOIN feed_batches b ON b.batch_id = p.batch_id
)
SELECT * FROM d WHERE delay_minutes > 1440
"""

STATION_CODE_VARIANTS_SQL = """
WITH lines AS (
  SELECT * FROM metar_feed WHERE station IS NOT NULL AND station <> 'null'
  QUALIFY row_number() OVER (PARTITION BY batch_id, line_no) = 1
),
v AS (
  SELECT station AS raw, upper(regexp_replace(station, '^\\s+|\\s+$', '', 'g')) AS normalized,
         count(*) AS lines
  FROM lines GROUP BY station
)
SELECT raw, normalized, lines, normalized IN (SELECT station FROM station_list) AS in_catalog
FROM v WHERE normalized <> raw
"""
