"""Every query with a plain-SQL statement gives the same rows as DuckDB running it."""

import pytest

from compare import assert_same, duck
from wxspark.plans import (
    archive,
    archive_sql,
    feed,
    feed_sql,
    ingest,
    ingest_sql,
    maps,
    maps_sql,
    reports,
    reports_sql,
    weather,
    weather_sql,
)

CASES = {
    "monthly_stats": (reports.monthly_stats, reports_sql.MONTHLY_STATS_SQL, ["station", "year", "month"]),
    "quarterly_stats": (reports.quarterly_stats, reports_sql.QUARTERLY_STATS_SQL, ["station", "year", "quarter"]),
    "quarterly_bands": (reports.quarterly_bands, reports_sql.QUARTERLY_BANDS_SQL, ["station", "year", "quarter"]),
    "monthly_stats_all_indicators": (
        reports.monthly_stats_all_indicators,
        reports_sql.MONTHLY_STATS_ALL_INDICATORS_SQL,
        ["station", "year", "month", "indicator"],
    ),
    "monthly_climatology": (reports.monthly_climatology, reports_sql.MONTHLY_CLIMATOLOGY_SQL, ["station", "month"]),
    "monthly_anomalies": (reports.monthly_anomalies, reports_sql.MONTHLY_ANOMALIES_SQL, ["station", "year", "month"]),
    "seasonal_decomposition": (
        reports.seasonal_decomposition,
        reports_sql.SEASONAL_DECOMPOSITION_SQL,
        ["station", "year", "month"],
    ),
    "station_interval_report": (
        reports.station_interval_report,
        reports_sql.STATION_INTERVAL_REPORT_SQL,
        ["station", "year", "month"],
    ),
    "station_year_report": (reports.station_year_report, reports_sql.STATION_YEAR_REPORT_SQL, ["station", "month"]),
    "station_quarter_report": (
        reports.station_quarter_report,
        reports_sql.STATION_QUARTER_REPORT_SQL,
        ["station", "quarter"],
    ),
    "month_year_matrix": (reports.month_year_matrix, reports_sql.MONTH_YEAR_MATRIX_SQL, ["station", "month", "year"]),
    "monthly_series": (reports.monthly_series, reports_sql.MONTHLY_SERIES_SQL, ["station", "month_start"]),
    "nearest_station": (reports.nearest_station, reports_sql.NEAREST_STATION_SQL, ["point_id"]),
    "observations_near_points": (
        reports.observations_near_points,
        reports_sql.OBSERVATIONS_NEAR_POINTS_SQL,
        ["point_id", "ingest_seq"],
    ),
    "location_interval_report": (
        reports.location_interval_report,
        reports_sql.LOCATION_INTERVAL_REPORT_SQL,
        ["point_id", "year", "month"],
    ),
    "location_year_report": (reports.location_year_report, reports_sql.LOCATION_YEAR_REPORT_SQL, ["point_id", "month"]),
    "location_quarter_report": (
        reports.location_quarter_report,
        reports_sql.LOCATION_QUARTER_REPORT_SQL,
        ["point_id", "quarter"],
    ),
    "point_year_matrix": (reports.point_year_matrix, reports_sql.POINT_YEAR_MATRIX_SQL, ["point_id", "month", "year"]),
    "station_daily_extremes": (
        reports.station_daily_extremes,
        reports_sql.STATION_DAILY_EXTREMES_SQL,
        ["station", "year", "month", "day"],
    ),
    "frost_days": (reports.frost_days, reports_sql.FROST_DAYS_SQL, ["station", "year"]),
    "hourly_blend": (maps.hourly_blend, maps_sql.HOURLY_BLEND_SQL, ["station", "year", "month", "day", "hour"]),
    "hourly_mean": (maps.hourly_mean, maps_sql.HOURLY_MEAN_SQL, ["station", "year", "month", "day", "hour"]),
    "hourly_snapshot_all": (
        maps.hourly_snapshot_all,
        maps_sql.HOURLY_SNAPSHOT_ALL_SQL,
        ["year", "month", "day", "hour", "station"],
    ),
    "indicator_snapshot": (maps.indicator_snapshot, maps_sql.INDICATOR_SNAPSHOT_SQL, ["station"]),
    "snapshot_coverage": (maps.snapshot_coverage, maps_sql.SNAPSHOT_COVERAGE_SQL, ["year", "month", "day", "hour"]),
    "reports_at_instant": (maps.reports_at_instant, maps_sql.REPORTS_AT_INSTANT_SQL, ["ingest_seq"]),
    "last_reading_per_station_day": (
        archive.last_reading_per_station_day,
        archive_sql.LAST_READING_PER_STATION_DAY_SQL,
        ["station", "longitude", "latitude", "year", "month", "day"],
    ),
    "last_reading_per_minute": (
        archive.last_reading_per_minute,
        archive_sql.LAST_READING_PER_MINUTE_SQL,
        ["year", "month", "day", "hour", "minute"],
    ),
    "conflicting_readings": (
        archive.conflicting_readings,
        archive_sql.CONFLICTING_READINGS_SQL,
        ["station", "year", "month", "day", "hour", "minute"],
    ),
    "key_loss_summary": (archive.key_loss_summary, archive_sql.KEY_LOSS_SUMMARY_SQL, ["year"]),
    "indicator_profile": (archive.indicator_profile, archive_sql.INDICATOR_PROFILE_SQL, ["indicator"]),
    "station_year_coverage": (archive.station_year_coverage, archive_sql.STATION_YEAR_COVERAGE_SQL, ["station", "year"]),
    "station_position_history": (
        archive.station_position_history,
        archive_sql.STATION_POSITION_HISTORY_SQL,
        ["station", "longitude", "latitude"],
    ),
    "catalog_reconciliation": (
        archive.catalog_reconciliation,
        archive_sql.CATALOG_RECONCILIATION_SQL,
        ["station"],
    ),
    "station_map_coordinates": (
        archive.station_map_coordinates,
        archive_sql.STATION_MAP_COORDINATES_SQL,
        ["station"],
    ),
    "station_neighbors": (archive.station_neighbors, archive_sql.STATION_NEIGHBORS_SQL, ["station", "rank"]),
    "parse_feed_rows": (feed.parse_feed_rows, feed_sql.PARSE_FEED_ROWS_SQL, ["batch_id", "line_no"]),
    "quarantine_feed_rows": (feed.quarantine_feed_rows, feed_sql.QUARANTINE_FEED_ROWS_SQL, ["batch_id", "line_no"]),
    "feed_bad_tokens": (feed.feed_bad_tokens, feed_sql.FEED_BAD_TOKENS_SQL, ["field", "token"]),
    "feed_batch_status": (feed.feed_batch_status, feed_sql.FEED_BATCH_STATUS_SQL, ["batch_id"]),
    "late_reports": (feed.late_reports, feed_sql.LATE_REPORTS_SQL, ["batch_id", "line_no"]),
    "station_code_variants": (feed.station_code_variants, feed_sql.STATION_CODE_VARIANTS_SQL, ["raw"]),
    "ingest_station_day_table": (
        ingest.ingest_station_day_table,
        ingest_sql.INGEST_STATION_DAY_TABLE_SQL,
        ["station", "longitude", "latitude", "year", "month", "day"],
    ),
    "ingest_minute_table": (
        ingest.ingest_minute_table,
        ingest_sql.INGEST_MINUTE_TABLE_SQL,
        ["year", "month", "day", "hour", "minute"],
    ),
    "ingest_station_minute_table": (
        ingest.ingest_station_minute_table,
        ingest_sql.INGEST_STATION_MINUTE_TABLE_SQL,
        ["station", "year", "month", "day", "hour", "minute"],
    ),
    "upsert_feed_batches": (
        ingest.upsert_feed_batches,
        ingest_sql.UPSERT_FEED_BATCHES_SQL,
        ["station", "year", "month", "day", "hour", "minute"],
    ),
    "flight_category_hours": (weather.flight_category_hours, weather_sql.FLIGHT_CATEGORY_HOURS_SQL, ["station", "month", "hour"]),
    "rainfall_report": (weather.rainfall_report, weather_sql.RAINFALL_REPORT_SQL, ["station", "year", "month"]),
    "station_temperature_trend": (weather.station_temperature_trend, weather_sql.STATION_TEMPERATURE_TREND_SQL, ["station"]),
    "repair_feed_lines": (ingest.repair_feed_lines, ingest_sql.REPAIR_FEED_LINES_SQL, ["station", "year", "month", "day", "hour", "minute"]),
    "report_after_load": (reports.report_after_load, ingest_sql.REPORT_AFTER_LOAD_SQL, ["station", "year", "month"]),
    "map_after_load": (maps.map_after_load, maps_sql.MAP_AFTER_LOAD_SQL, ["year", "month", "day", "hour", "station"]),
    "upsert_station_day_table": (
        ingest.upsert_station_day_table,
        ingest_sql.UPSERT_STATION_DAY_TABLE_SQL,
        ["station", "longitude", "latitude", "year", "month", "day"],
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, sf001, name):
    job, sql, key = CASES[name]
    assert_same(job(spark, sf001), duck(sf001), sql, key)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement_on_odd_rows(spark, odd, name):
    """The copy of the tables with NULLs, repeated rows and repeated keys."""
    job, sql, key = CASES[name]
    assert_same(job(spark, odd), duck(odd), sql, key)
